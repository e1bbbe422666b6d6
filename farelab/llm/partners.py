"""Thin out a large table before a join, in an amount of memory that does not grow with the data.

A bit table marks the hashes of all keys of the other side. It lets through every row with a partner
and, the fuller it is, more of those without. The join that follows stays exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Leading bits of a hash that the table tells apart: 32 MB, whatever the data.
HASH_BITS = 28


def partner_bits(keys: DataFrame) -> Broadcast:
    """Bit table of the long column ``key``, a hash."""
    at = keys.select(F.shiftrightunsigned("key", 64 - HASH_BITS).alias("at"))
    words = at.groupBy(F.shiftright("at", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(1 << (HASH_BITS - 6), np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(table)


def may_match(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the unsigned ``keys`` may have a partner."""
    at = keys >> np.uint64(64 - HASH_BITS)
    return (table[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) > 0


def has_partner(key: Column, table: Broadcast) -> Column:
    """``may_match`` for a column without nulls."""

    @F.arrow_udf("boolean")
    def matches(keys: pa.Array) -> pa.Array:
        return pa.array(may_match(table.value, keys.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)))

    return matches(key)
