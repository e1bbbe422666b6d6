"""Corrections to the silver and gold tables for fares that came too late for the streams.

The streams own their tables and go on writing them. Corrections are therefore kept beside a table, in
``corrections/<layer>``, numbered by run: where a key has one, its newest correction counts instead of the
stream's row. A stopped run leaves each row readable once, and the next run corrects what is still wrong.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelab.operators.events import dedup_events, standardize_fares, valid_fares
from farelab.operators.metrics import WINDOW_KEYS, closed_windows, route_price_windows
from farelab.sources.sinks import path_exists
from farelab.streaming.layers import read_layer

KEYS = {"silver": ("event_id",), "gold": ("window_start", *WINDOW_KEYS)}
# Means of the same fares differ by rounding when they are added in another order.
ROUNDING = 1e-9


@dataclass(frozen=True)
class Repair:
    """What a repair changed."""

    fares_added: int
    fares_replaced: int
    windows_rewritten: int


def _folder(root: str, layer: str) -> str:
    return f"{root}/corrections/{layer}"


def _corrections(spark: SparkSession, root: str, layer: str, columns: T.StructType) -> DataFrame:
    """All corrections of a layer with the ``run`` that made them."""
    schema = T.StructType([*columns.fields, T.StructField("run", T.IntegerType())])
    if not path_exists(spark, _folder(root, layer)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_folder(root, layer))


def read_repaired(spark: SparkSession, root: str, layer: str) -> DataFrame:
    """The silver or gold table with its corrections.

    Only corrections are ranked; the table itself is filtered by a join with their keys, which Spark
    broadcasts while they are few.
    """
    rows, keys = read_layer(spark, root, layer), KEYS[layer]
    newest = Window.partitionBy(*keys).orderBy(F.desc("run"))
    corrections = _corrections(spark, root, layer, rows.schema).withColumn("place", F.row_number().over(newest)).where("place = 1").drop("place", "run")
    corrected = corrections.select(*(F.col(k).alias(f"corrected_{k}") for k in keys))
    same_key = reduce(and_, (F.col(k).eqNullSafe(F.col(f"corrected_{k}")) for k in keys))
    repaired = rows.join(corrected, same_key, "left_anti").unionByName(corrections)
    # A window that has lost its only fare is kept as a correction without fares.
    return repaired.where("fare_event_count > 0") if layer == "gold" else repaired


def _store(spark: SparkSession, root: str, layer: str, changed: DataFrame) -> DataFrame:
    """Write the corrections of one run and return them as stored."""
    before = _corrections(spark, root, layer, read_layer(spark, root, layer).schema)
    run = (before.agg(F.max("run")).first()[0] or 0) + 1
    # The folder can exist: a run without corrections leaves no row that tells its number.
    changed.write.mode("append").parquet(f"{_folder(root, layer)}/run={run}")
    return spark.read.schema(changed.schema).parquet(f"{_folder(root, layer)}/run={run}")


def silver_corrections(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Events that silver lacks, or holds as another copy than the earliest; ``is_new`` tells which.

    Equal payloads are the same event, so only ids and payloads of silver are read.
    """
    stored = silver.select("event_id", F.col("payload").alias("stored"))
    events = standardize_fares(dedup_events(valid_fares(bronze)))
    return events.join(stored, "event_id", "left").where("stored is null or stored != payload").select(*events.columns, F.isnull("stored").alias("is_new"))


def _differs(before: Column, after: Column) -> Column:
    """Whether two versions of a window disagree by more than rounding; a missing one always does."""
    exact = [before[c].eqNullSafe(after[c]) for c in ("fare_event_count", "min_price", "max_price")]
    means = [F.abs(before[c] - after[c]) <= ROUNDING * F.abs(before[c]) for c in ("avg_price", "avg_duration")]
    return ~F.coalesce(reduce(and_, [*exact, *means]), F.lit(False))


def gold_corrections(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Windows of ``gold`` as they follow from ``silver``, where they differ or are missing.

    One that no longer follows from silver comes without fares.
    """
    keys, values = KEYS["gold"], [c for c in gold.columns if c not in KEYS["gold"]]
    after = closed_windows(route_price_windows(silver), silver).withColumn("is_stored", F.lit(False))
    both = after.unionByName(gold.withColumn("is_stored", F.lit(True))).withColumn("version", F.struct(*values))
    pairs = both.groupBy(*keys).agg(
        F.max(F.when(F.col("is_stored"), F.col("version"))).alias("before"),
        F.max(F.when(~F.col("is_stored"), F.col("version"))).alias("after"),
    )
    emptied = F.col("before").withField("fare_event_count", F.lit(0).cast("bigint"))
    changed = pairs.where(_differs(F.col("before"), F.col("after"))).withColumn("version", F.coalesce("after", emptied))
    return changed.select(*(c if c in keys else F.col(f"version.{c}") for c in gold.columns))


def repair_layers(spark: SparkSession, root: str) -> Repair:
    """Bring the silver and gold tables under ``root`` to what all of bronze gives when nothing is late.

    Run it while the streams rest: fares that they have yet to read would count as missing. What it
    changed is added to the table ``repairs``.
    """
    fares = silver_corrections(read_layer(spark, root, "bronze"), read_repaired(spark, root, "silver"))
    is_new = F.count_if("is_new")
    stored = _store(spark, root, "silver", fares)
    added, replaced = stored.agg(is_new, F.count(F.lit(1)) - is_new).first()
    windows = _store(spark, root, "gold", gold_corrections(read_repaired(spark, root, "silver"), read_repaired(spark, root, "gold")))
    repair = Repair(added, replaced, windows.count())
    spark.createDataFrame([asdict(repair)]).coalesce(1).write.mode("append").parquet(f"{root}/repairs")
    return repair
