"""Vectors that searches can use."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps


def is_whole(vector: Column) -> Column:
    """Whether a vector and all its numbers are present and finite."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def usual_length(vectors: DataFrame) -> int:
    """The most frequent length of the whole vectors in ``embedding``, the longer of equals; 0 without any."""
    lengths = vectors.where(is_whole(F.col("embedding"))).groupBy(F.size("embedding").alias("n")).count()
    first = lengths.orderBy(F.desc("count"), F.desc("n")).first()
    return first["n"] if first else 0


def matrix(vectors: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """One row of doubles for each vector of an Arrow column."""
    whole = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return whole.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)


def in_parts(near: DataFrame, asked: DataFrame, key: str, near_rows: int, asked_rows: int) -> PandasCogroupedOps:
    """Cogroup the rows of both frames that have the same ``key``.

    A key with more rows than given is split on either side, and every part of one side meets every part
    of the other, so no task holds more than one part of each. Needs the columns ``point`` and ``query``.
    """
    parts = near.groupBy(key).agg(F.ceil(F.count("*") / near_rows).alias("shards")).join(
        asked.groupBy(key).agg(F.ceil(F.count("*") / asked_rows).alias("blocks")), key)

    def dealt(frame: DataFrame, row: str, own: str, other: str) -> GroupedData:
        part = F.pmod(F.xxhash64(row), F.col(f"{own}s")).alias(own)
        copies = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1)).alias(other)
        return frame.join(parts, key).select(*frame.columns, part, copies).groupBy(key, "shard", "block")

    return dealt(near, "point", "shard", "block").cogroup(dealt(asked, "query", "block", "shard"))
