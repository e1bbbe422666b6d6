"""Connected components of a distributed link table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two long columns ``a`` and ``b``; the result has ``node`` and ``label``. Each pass
    first hangs a node's larger neighbours, then its smaller ones, on the smallest neighbour, so the
    number of passes follows the logarithm of the longest chain. Minima combine before the shuffle,
    and no node's neighbours are gathered in one place. ``store`` writes a pass's links to shared
    storage, which cuts the lineage and survives a lost executor.
    """
    links = store(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
            )
        seen = state
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = store(smaller.union(lowest).distinct())
