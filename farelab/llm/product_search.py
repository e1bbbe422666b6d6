"""Approximate search for the largest inner products by multiprobe p-stable hashing.

A hash function projects vectors on a random direction and cuts the line into cells; the cells of
several functions name a bucket. Vectors of similar length share a band. Within it they are scaled and
given one more number, so that all lie on a unit sphere and the nearest to a query's direction has the
largest inner product with it.

A query visits its own bucket and perturbed ones. How far a neighbour at distance r moves on a line is
normally distributed with deviation r, which gives the chance of finding it in each bucket; buckets
are visited in that order. The first few visits show how large the k-th product is at least. From it
follow the distance that counts and the number of buckets that hold a neighbour that far away with the
chance asked for. What buckets of all tables offer is ranked by its exact product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelab.llm.storage import table_store
from farelab.llm.vectors import in_parts, is_whole, matrix, usual_length

#: Width of a cell on the unit sphere, where the deviation of all vectors on a line is 1.
WIDTH = 1.5
#: Bits by which one function divides the vectors.
FUNCTION_BITS = 1.4
#: Buckets of each table that a query visits to learn how near its neighbours are.
FIRST_VISITS = 6
#: Vectors and queries of a bucket that meet in one task.
SHARD_ROWS = 1 << 13
BLOCK_QUERIES = 1 << 10
#: Relative error by which a matrix product may differ from the exact one.
ROUNDING = 1e-12


@dataclass(frozen=True)
class Band:
    """Vectors with lengths between ``longest / sqrt(2)`` and ``longest``, and their hash functions."""

    number: int
    longest: float
    functions: int
    tables: int
    dimensions: int

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Directions, offsets in cells and multipliers for bucket names, by table and function."""
        random = np.random.default_rng([self.number & 0xFFFF, self.functions])
        lines = random.normal(size=(self.tables, self.functions, self.dimensions + 1))
        lines *= np.sqrt(self.dimensions + 1) / np.linalg.norm(lines, axis=2, keepdims=True)
        return lines, random.random((self.tables, self.functions)), random.integers(0, 1 << 63, (self.tables, self.functions + 1), np.uint64) | np.uint64(1)

    def cells(self, table: int, points: np.ndarray) -> np.ndarray:
        """Place of each point on each line, in cells."""
        lines, offsets, _ = self.lines
        return points @ lines[table].T / WIDTH + offsets[table]

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Names of the vectors' buckets, a row for each table."""
        scaled = vectors / self.longest
        rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(1)))
        points, names = np.c_[scaled, rest], self.lines[2]
        cells = [np.floor(self.cells(t, points)).astype(np.int64).view(np.uint64) for t in range(self.tables)]
        return np.array([(c * names[t, 1:]).sum(1) + names[t, 0] for t, c in enumerate(cells)])

    def visits(self, table: int, directions: np.ndarray, distances: np.ndarray, chance: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Buckets to visit so that neighbours at ``distances`` are found with ``chance``: (query, bucket, chance), likeliest first."""
        places, names = self.cells(table, np.c_[directions, np.zeros(len(directions))]), self.lines[2][table]
        query, bucket, found = np.arange(len(directions)), np.full(len(directions), names[0]), np.ones(len(directions))
        reach = int(np.ceil(4 * distances.max(initial=0) / WIDTH))
        steps = np.arange(-reach, reach + 1)
        for f in range(self.functions):
            home = np.floor(places[:, f])
            edges = (home[:, None] + np.arange(-reach, reach + 2) - places[:, f, None]) * WIDTH / distances[:, None]
            share = np.diff(_normal(edges), axis=1)
            cells = (home[:, None].astype(np.int64) + steps).view(np.uint64) * names[f + 1]
            found = (found[:, None] * share[query]).ravel()
            bucket = (bucket[:, None] + cells[query]).ravel()
            query = np.repeat(query, len(steps))
            # Each function may lose its part of what is missed in all.
            order = np.lexsort((-found, query))
            query, bucket, found = query[order], bucket[order], found[order]
            before = np.cumsum(found) - found
            firsts = np.searchsorted(query, np.arange(len(directions)))
            kept = before - before[firsts][query] < 1 - (1 - chance) * (f + 1) / self.functions
            query, bucket, found = query[kept], bucket[kept], found[kept]
        return query, bucket, found


def _normal(x: np.ndarray) -> np.ndarray:
    """Normal distribution function, within 2e-4."""
    return (1 + np.tanh(0.7988 * x + 0.03528 * x**3)) / 2


def _products(near: pa.Table, asked: pa.Table, places: int, length: int) -> pa.Table:
    """The ``places`` largest products of each query with the vectors of one bucket, none below the query's ``floor``."""
    points, queries = matrix(near["vector"], length), matrix(asked["vector"], length)
    floors = asked["floor"].to_numpy()
    rough = queries @ points.T
    slack = ROUNDING * np.linalg.norm(queries, axis=1) * np.linalg.norm(points, axis=1).max(initial=0)
    limit = np.maximum(floors, np.partition(rough, -places, axis=1)[:, -places]) if len(points) > places else floors
    query, point = np.nonzero(rough >= (limit - slack)[:, None])
    score = np.concatenate([(queries[query[i : i + 65536]] * points[point[i : i + 65536]]).sum(1) for i in range(0, len(query) or 1, 65536)])
    first = near["first_id"].to_numpy()[point]
    order = np.lexsort((first, -score, query))
    query, point, score, first = (x[order] for x in (query, point, score, first))
    kept = (np.arange(len(query)) - np.searchsorted(query, query) < places) & (score >= floors[query])
    return pa.table({
        "query": asked["query"].to_numpy()[query[kept]], "point": near["point"].to_numpy()[point[kept]],
        "first_id": first[kept], "score": score[kept],
    })


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 20, chance: float = 0.95, tables: int = 2, bucket_rows: int = 4096) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, without the query itself.

    Both frames have ``vec_id`` and ``embedding``; other columns are ignored. Returns ``vec_id`` of the
    query, ``rank`` from 1, ``neighbour_id`` and ``score``, the inner product in double precision; of
    equal scores the smaller id comes first. A neighbour as far away as the last one is found with about
    the given ``chance``, nearer ones more often. Vectors that are null or zero, hold null or non-finite
    numbers or have an unusual length take no part. Rows equal in id and vector count once. Equal
    vectors are searched once, so many copies of a vector cost no more than one.
    """
    store, length = table_store(vectors.sparkSession, "largest-products"), usual_length(vectors)
    # The query itself takes one more place.
    places = k + 1

    def usable(frame: DataFrame) -> DataFrame:
        whole = frame.where(is_whole(F.col("embedding")) & (F.size("embedding") == length) & F.exists("embedding", lambda x: x != 0))
        return whole.where("vec_id is not null").select("vec_id", F.col("embedding").alias("vector")).distinct()

    first_ids = Window.partitionBy("vector").orderBy("vec_id")
    some = usable(vectors).withColumn("place", F.row_number().over(first_ids)).where(F.col("place") <= places)
    points = store(some.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).withColumn("point", F.monotonically_increasing_id()))
    asked = store(usable(queries))
    wanted = store(asked.select("vector").distinct().withColumn("query", F.monotonically_increasing_id()))
    size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    # Half steps of the binary logarithm; lengths around 1 share a band.
    band = F.round(2 * F.log2(size)).cast("int")
    found = points.groupBy(band.alias("band")).agg(F.max(size).alias("longest"), F.count("*").alias("rows")).orderBy("band").collect()
    bands = [Band(b["band"], b["longest"] * (1 + 1e-9), max(0, round(log2(b["rows"] / bucket_rows) / FUNCTION_BITS)), tables, length) for b in found]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, values = batch["band"].to_numpy(), matrix(batch["vector"], length)
            for one in bands:
                rows = np.flatnonzero(numbers == one.number)
                for names in one.buckets(values[rows])[: tables if one.functions else 1] if len(rows) else []:
                    yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), *(batch[c].take(pa.array(rows)) for c in ("point", "first_id", "vector"))], ["bucket", "point", "first_id", "vector"])

    kind = wanted.schema["vector"].dataType.simpleString()
    known = points.select("point", F.get("ids", F.lit(0)).alias("first_id"), "vector", band.alias("band"))
    placed = store(known.mapInArrow(place, f"bucket long, point long, first_id long, vector {kind}"))

    def visit(first: bool):
        def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)):
                values, floors = matrix(batch["vector"], length), batch["floor"].to_numpy()
                sizes = np.linalg.norm(values, axis=1)
                for one in bands:
                    # A band whose longest vector cannot reach the floor needs no visit.
                    least = np.clip(floors / (sizes * one.longest), -1, None)
                    open_ = np.flatnonzero(least <= 1 + ROUNDING)
                    distances = np.full(len(open_), 1.0) if first else np.sqrt(np.maximum(2 - 2 * least[open_], 1e-6))
                    for table in range(tables if one.functions else 1):
                        query, bucket, _ = one.visits(table, values[open_] / sizes[open_, None], distances, 1 - (1 - chance) ** (1 / tables))
                        if first:
                            near = np.arange(len(query)) - np.searchsorted(query, query) < FIRST_VISITS
                            query, bucket = query[near], bucket[near]
                        rows = pa.array(open_[query])
                        yield pa.RecordBatch.from_arrays([pa.array(bucket.view(np.int64)), *(batch[c].take(rows) for c in ("query", "floor", "vector"))], ["bucket", "query", "floor", "vector"])

        return visits

    def meet(placed: DataFrame, visiting: DataFrame) -> DataFrame:
        """The best of all buckets for each query. Crowded buckets are split, and so are the queries that visit them."""

        def search(near: pa.Table, asked: pa.Table) -> pa.Table:
            return _products(near, asked, places, length)

        pairs = in_parts(placed, visiting, "bucket", SHARD_ROWS, BLOCK_QUERIES).applyInArrow(search, "query long, point long, first_id long, score double").distinct()
        best = Window.partitionBy("query").orderBy(F.desc("score"), "first_id", "point")
        return pairs.withColumn("place", F.row_number().over(best)).where(F.col("place") <= places)

    none = F.lit(float("-inf"))
    visits_schema = f"bucket long, query long, floor double, vector {kind}"
    start = store(wanted.withColumn("floor", none).mapInArrow(visit(first=True), visits_schema))
    floors = store(meet(placed, start)).where(F.col("place") == places).select("query", F.col("score").alias("floor"))
    ready = wanted.join(floors, "query", "left").withColumn("floor", F.coalesce("floor", none))
    near = store(meet(placed, store(ready.mapInArrow(visit(first=False), visits_schema))))
    # Queries with too few neighbours in their buckets are compared with all vectors.
    full = near.where(F.col("place") == places).select("query")
    everywhere = F.lit(0).cast("long").alias("bucket")
    rest = wanted.join(full, "query", "left_anti").select(everywhere, "query", none.alias("floor"), "vector")
    near = near.join(full, "query", "left_semi").unionByName(meet(known.select(everywhere, "point", "first_id", "vector"), store(rest)))
    ranked = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("low"), F.col("vec_id").alias("neighbour_id")))), 1, places)
    rows = near.join(points.select("point", F.explode("ids").alias("vec_id")), "point")
    lists = wanted.join(rows.groupBy("query").agg(ranked.alias("near")), "query").select("vector", "near")
    others = asked.join(store(lists), "vector").select("vec_id", F.slice(F.filter("near", lambda x: x["neighbour_id"] != F.col("vec_id")), 1, k).alias("near"))
    return others.select("vec_id", F.posexplode("near").alias("at", "x")).select("vec_id", (F.col("at") + 1).alias("rank"), "x.neighbour_id", (-F.col("x.low")).alias("score"))
