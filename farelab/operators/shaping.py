"""Plan shaping helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column ``name`` = ``expr``, computed exactly once per row.

    The value is produced by a one-row generator, so it is a new attribute:
    later filters cannot be rewritten to re-derive it (the optimizer would
    otherwise inline an expensive parse into every pushed-down predicate,
    ahead of any repartitioning). Use for parsing large text such as JSON.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))
