"""Exact nearest neighbours of binary codes by multi-index hashing.

A vector's code has one bit for the sign of each dimension. Codes are cut into segments, and each
segment has an index of its values. A search looks up the query's own segments first, then all values
one bit away, two bits away, and so on. After radius r every code within ``segments * (r + 1) - 1``
bits has been seen, so the search ends as soon as the k-th best distance found is no larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelab.llm.storage import table_store

SEGMENTS = 4
SEGMENT_BITS = 16
BITS = SEGMENTS * SEGMENT_BITS
#: Codes and queries that meet in one task.
SHARD_CODES = 1 << 15
BLOCK_QUERIES = 1 << 10
#: Candidates that a search checks at a time.
CANDIDATES = 1 << 21


def sign_code(vector: Column) -> Column:
    """Code of a vector as a long: bit i is set if dimension i is positive. Null for null and other lengths."""

    @F.arrow_udf("long")
    def codes(vectors: pa.Array) -> pa.Array:
        sizes = pa.compute.fill_null(pa.compute.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
        whole = vectors.filter(pa.array(sizes == BITS))
        values = pa.compute.fill_null(whole.flatten(), 0).to_numpy(zero_copy_only=False).reshape(-1, BITS)
        out = np.zeros(len(vectors), np.int64)
        out[sizes == BITS] = np.packbits(values > 0, axis=1, bitorder="little").view(np.int64)[:, 0]
        return pa.array(out, mask=sizes != BITS)

    return codes(vector)


def _segment(codes: np.ndarray, k: int) -> np.ndarray:
    return ((codes >> np.uint64(k * SEGMENT_BITS)) & np.uint64((1 << SEGMENT_BITS) - 1)).astype(np.int64)


def _candidates(index: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Queries and codes that have a segment at exactly ``radius`` differing bits."""
    flips = np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)], np.int64)
    for k, (begins, order) in enumerate(index):
        values = _segment(queries, k)
        for part in np.array_split(np.arange(len(queries)), max(1, len(queries) * len(flips) // CANDIDATES)):
            wanted = (values[part, None] ^ flips).ravel()
            sizes = begins[wanted + 1] - begins[wanted]
            hit = np.flatnonzero(sizes)
            sizes = sizes[hit]
            place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            yield np.repeat(part[hit // len(flips)], sizes), order[np.repeat(begins[wanted[hit]], sizes) + place]


def nearest_codes(codes: np.ndarray, ranks: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest of distinct ``codes`` for each query, as (query, code, distance); lower ``ranks`` win ties."""
    index = []
    for s in range(SEGMENTS):
        values = _segment(codes, s)
        index.append((np.searchsorted(np.sort(values), np.arange((1 << SEGMENT_BITS) + 1)), np.argsort(values, kind="stable")))
    query, code, distance = np.zeros((3, 0), np.int64)
    limit, waiting = np.full(len(queries), BITS), np.arange(len(queries))
    for radius in range(SEGMENT_BITS + 1):
        found = [(query, code, distance)]
        for some, met in _candidates(index, queries[waiting], radius):
            some = waiting[some]
            apart = np.bitwise_count(queries[some] ^ codes[met]).astype(np.int64)
            near = apart <= limit[some]
            found.append((some[near], met[near], apart[near]))
        query, code, distance = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((ranks[code], distance, query))
        query, code, distance = query[order], code[order], distance[order]
        # A code is met once for each of its near segments; those meetings are now neighbours.
        new = np.r_[True, (query[1:] != query[:-1]) | (code[1:] != code[:-1])][: len(query)]
        query, code, distance = query[new], code[new], distance[new]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        limit[query[place == k - 1]] = distance[place == k - 1]
        query, code, distance = query[place < k], code[place < k], distance[place < k]
        waiting = np.flatnonzero(limit > SEGMENTS * (radius + 1) - 1)
        if not len(waiting):
            break
    return query, code, distance


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_codes: int = SHARD_CODES, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` vectors whose codes differ least from each query's, without the query itself.

    Both frames have ``vec_id`` and ``embedding`` (64 numbers); other columns are ignored. Returns
    ``vec_id`` of the query, ``rank`` from 1, ``neighbour_id`` and ``distance`` in bits; of equal
    distances the smaller id comes first. Vectors that are null or of another length neither find nor
    are found, and null numbers count as zero. Equal codes are searched once, so many copies of a
    vector cost no more than one.
    """
    store = table_store(vectors.sparkSession, "nearest-vectors")
    known = store(vectors.select("vec_id", sign_code(F.col("embedding")).alias("code")).where("code is not null and vec_id is not null"))
    asked = store(queries.select("vec_id", sign_code(F.col("embedding")).alias("code")).where("code is not null and vec_id is not null"))
    # The query itself takes one more place.
    places = k + 1
    first_ids = Window.partitionBy("code").orderBy("vec_id")
    ids = store(known.distinct().withColumn("place", F.row_number().over(first_ids)).where(F.col("place") <= places))
    codes, wanted = ids.where("place = 1").select("code", "vec_id"), store(asked.select("code").distinct())
    shards, blocks = max(1, -(-codes.count() // shard_codes)), max(1, -(-wanted.count() // block_queries))

    def dealt(frame: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return frame.withColumn(own, F.pmod(F.xxhash64("code"), F.lit(parts).cast("long"))).withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))

    def search(codes: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        values, asked = (x["code"].to_numpy(np.int64).view(np.uint64) for x in (codes, queries))
        query, code, distance = nearest_codes(values, codes["vec_id"].to_numpy(), asked, places) if len(values) and len(asked) else np.zeros((3, 0), np.int64)
        return pd.DataFrame({"query": asked.view(np.int64)[query], "code": values.view(np.int64)[code], "first_id": codes["vec_id"].to_numpy()[code], "distance": distance})

    met = dealt(codes, "shard", shards, "block", blocks).groupBy("shard", "block").cogroup(dealt(wanted, "block", blocks, "shard", shards).groupBy("shard", "block"))
    found = met.applyInPandas(search, "query long, code long, first_id long, distance int")
    best = Window.partitionBy("query").orderBy("distance", "first_id")
    near = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= places).drop("place")
    ranked = F.slice(F.array_sort(F.collect_list(F.struct("distance", F.col("vec_id").alias("neighbour_id")))), 1, places)
    lists = store(near.join(ids.select("code", "vec_id"), "code").groupBy("query").agg(ranked.alias("near")))
    others = asked.join(lists, F.col("code") == F.col("query")).select("vec_id", F.slice(F.filter("near", lambda x: x["neighbour_id"] != F.col("vec_id")), 1, k).alias("near"))
    return others.select("vec_id", F.posexplode("near").alias("at", "x")).select("vec_id", (F.col("at") + 1).alias("rank"), "x.neighbour_id", "x.distance")
