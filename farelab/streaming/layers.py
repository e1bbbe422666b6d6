"""Bronze, silver and gold as three chained streaming queries.

Each layer is its own query with its own checkpoint; layers meet only
through stored tables. The file sink and the checkpoint make every layer
exactly-once: stopping a query at any point and restarting it writes no row
twice and loses none.

``mode="backfill"`` processes what is available and stops (layer by layer,
so each layer sees all of its input); ``mode="live"`` triggers every 30 s
(bronze, silver) and 60 s (gold).
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelab.operators.events import bronze_events, is_valid_fare, standardize_fares
from farelab.operators.metrics import route_price_windows
from farelab.sources.schemas import BRONZE_SCHEMA, GOLD_WINDOW_SCHEMA, SILVER_SCHEMA

WATERMARK_DELAY = "10 minutes"
# Settings under which the silver query starts. With support for several stateful steps, Spark drops late
# rows one micro-batch later; silver has a single one. The check of operations refuses every sort on a
# stream, also one within a micro-batch's partitions.
SILVER_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.unsupportedOperationCheck": "false",
}
WINDOW_SIZE = "15 minutes"
WINDOW_SLIDE = "5 minutes"
LIVE_TRIGGERS = {"bronze": "30 seconds", "silver": "30 seconds", "gold": "60 seconds"}


@dataclass(frozen=True)
class LayerPaths:
    """Table and checkpoint folders of the three layers under one root."""

    root: str

    def table(self, layer: str) -> str:
        return f"{self.root}/tables/{layer}"

    def checkpoint(self, layer: str) -> str:
        return f"{self.root}/checkpoints/{layer}"


def _sink(df: DataFrame, path: str, checkpoint: str, name: str, trigger: str | None, partition_by=()):
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def bronze_query(messages: DataFrame, paths: LayerPaths, trigger: str | None = None) -> StreamingQuery:
    """Stream broker messages into the bronze table; nothing is dropped."""
    return _sink(
        bronze_events(messages), paths.table("bronze"), paths.checkpoint("bronze"),
        f"bronze_{id(paths)}", trigger,
    )


def earliest_copies_first(events: DataFrame) -> DataFrame:
    """Order the copies of each event id in a micro-batch by event time, then payload.

    The rows are dealt by id as ``dropDuplicates`` needs them, so it follows in the same task without
    another shuffle and meets the earliest copy first. The sort spills to disk like any other.
    """
    return events.repartition("event_id").sortWithinPartitions("event_id", F.asc_nulls_last("event_time"), "payload")


def silver_stream(
    bronze: DataFrame, delay: str = WATERMARK_DELAY, bounded_state: bool = False
) -> DataFrame:
    """Streaming silver: watermark, validation, dedup by id, standardisation.

    Of the copies in the first micro-batch that has an id, the earliest that is
    not late stays. Default dedup keeps every id for the life of the query
    (exactly one row per id ever); with ``bounded_state`` an id's state expires
    once the watermark passes its event time plus the delay, so state stays
    bounded on a long-running stream but an id that reappears after that is
    admitted again. Start the query within ``silver_settings``.
    """
    w = earliest_copies_first(bronze.filter(is_valid_fare()).withWatermark("event_time", delay))
    deduped = w.dropDuplicatesWithinWatermark(["event_id"]) if bounded_state else w.dropDuplicates(["event_id"])
    return standardize_fares(deduped)


@contextmanager
def silver_settings(spark: SparkSession):
    """The session's settings while a query over ``silver_stream`` starts; the query keeps them."""
    before = {name: spark.conf.get(name) for name in SILVER_SETTINGS}
    try:
        for name, value in SILVER_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def silver_query(
    spark: SparkSession, paths: LayerPaths, trigger: str | None = None,
    delay: str = WATERMARK_DELAY, bounded_state: bool = False,
) -> StreamingQuery:
    """Stream the bronze table into the silver table."""
    bronze = spark.readStream.schema(BRONZE_SCHEMA).parquet(paths.table("bronze"))
    with silver_settings(spark):
        return _sink(
            silver_stream(bronze, delay, bounded_state), paths.table("silver"),
            paths.checkpoint("silver"), f"silver_{id(paths)}", trigger,
        )


def gold_stream(silver: DataFrame, delay: str = WATERMARK_DELAY,
                size: str = WINDOW_SIZE, slide: str = WINDOW_SLIDE) -> DataFrame:
    """Streaming gold windows; a window is appended once the watermark passes its end."""
    return route_price_windows(silver.withWatermark("event_time", delay), size, slide)


def gold_query(spark: SparkSession, paths: LayerPaths, trigger: str | None = None,
               delay: str = WATERMARK_DELAY) -> StreamingQuery:
    """Stream the silver table into the gold windows table."""
    silver = spark.readStream.schema(SILVER_SCHEMA).parquet(paths.table("silver"))
    return _sink(gold_stream(silver, delay), paths.table("gold"), paths.checkpoint("gold"),
                 f"gold_{id(paths)}", trigger)


def _prepare(spark: SparkSession, paths: LayerPaths) -> None:
    """Create empty upstream tables so a downstream query can start first."""
    for layer, schema in (("bronze", BRONZE_SCHEMA), ("silver", SILVER_SCHEMA), ("gold", GOLD_WINDOW_SCHEMA)):
        path = paths.table(layer)
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            spark.createDataFrame([], schema).write.mode("append").parquet(path)


def run_layers(
    spark: SparkSession,
    messages: DataFrame,
    root: str,
    mode: str = "backfill",
    layers: tuple[str, ...] = ("bronze", "silver", "gold"),
    bounded_state: bool = False,
) -> list[StreamingQuery]:
    """Run the chained layers from a message stream.

    In backfill mode each query drains its input and stops before the next
    layer starts; the stopped queries are returned. In live mode all three
    are started with their triggers and returned running.
    """
    paths = LayerPaths(root)
    if mode not in ("backfill", "live"):
        raise ValueError("mode must be 'backfill' or 'live'")
    live = mode == "live"
    if live:
        _prepare(spark, paths)
    queries = []
    for layer in layers:
        trigger = LIVE_TRIGGERS[layer] if live else None
        if layer == "bronze":
            q = bronze_query(messages, paths, trigger)
        elif layer == "silver":
            q = silver_query(spark, paths, trigger, bounded_state=bounded_state)
        else:
            q = gold_query(spark, paths, trigger)
        if not live:
            q.awaitTermination()
            if q.exception() is not None:
                raise RuntimeError(f"{layer} query failed") from None
        queries.append(q)
    return queries


def dropped_rows(query: StreamingQuery) -> int:
    """Rows that a query's watermark has dropped as late, from the progress that Spark keeps of it."""
    return sum(state.numRowsDroppedByWatermark for progress in query.recentProgress for state in progress.stateOperators)


def late_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid events of the stored bronze table of which the silver table has no copy.

    Once both queries have read all their input, these are the events that silver's watermark dropped.
    """
    bronze = read_layer(spark, root, "bronze").filter(is_valid_fare())
    return bronze.join(read_layer(spark, root, "silver").select("event_id"), "event_id", "left_anti")


def read_layer(spark: SparkSession, root: str, layer: str) -> DataFrame:
    """Read a stored layer table (batch snapshot)."""
    schema = {"bronze": BRONZE_SCHEMA, "silver": SILVER_SCHEMA, "gold": GOLD_WINDOW_SCHEMA}[layer]
    return spark.read.schema(schema).parquet(LayerPaths(root).table(layer))


def flat_gold(df: DataFrame) -> DataFrame:
    """Gold windows in their stored column order."""
    return df.select(
        "window_start", "window_end", "airline", "source_city", "destination_city", "route",
        "fare_event_count", "avg_price", "min_price", "max_price", "avg_duration",
        F.col("gold_updated_at"),
    )
