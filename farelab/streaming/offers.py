"""Keyed streams over archived search responses.

``latest_fares_query`` keeps a lookup table of the latest fare per offer key
current by writing the latest fares of each micro-batch and merging them in steps. ``surge_alerts_query`` compares each offer with its previous
observation in event-time order across micro-batches, with keyed state.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from farelab.operators.offers import flatten_offers, offers
from farelab.operators.pricing import OFFER_KEY, SURGE_THRESHOLD_PERCENT, latest_from_history, observations
from farelab.sources.sinks import path_exists

LATEST_SCHEMA = T.StructType(
    [
        T.StructField("route", T.StringType()),
        T.StructField("travel_date", T.DateType()),
        T.StructField("flight_number", T.StringType()),
        T.StructField("travel_class", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("scrape_timestamp", T.TimestampType()),
        T.StructField("price", T.LongType()),
    ]
)


# Runs of one level that are merged into one of the next level.
MERGED_RUNS = 8


def _run(table_path: str, level: int, last: int) -> str:
    """Folder with the latest fares of the ``MERGED_RUNS ** level`` micro-batches that end with ``last``."""
    return f"{table_path}/level={level}/last={last}"


def _is_complete(spark: SparkSession, run: str) -> bool:
    return path_exists(spark, f"{run}/_SUCCESS")


def current_runs(spark: SparkSession, table_path: str) -> list[str]:
    """The fewest runs that hold all micro-batches: at most ``MERGED_RUNS`` per level."""
    level = 0
    while _is_complete(spark, _run(table_path, level + 1, MERGED_RUNS ** (level + 1) - 1)):
        level += 1
    runs, batches = [], 0
    while level >= 0:
        run = _run(table_path, level, batches + MERGED_RUNS**level - 1)
        if _is_complete(spark, run):
            runs.append(run)
            batches += MERGED_RUNS**level
        else:
            level -= 1
    return runs


def read_latest(spark: SparkSession, table_path: str) -> DataFrame:
    """The lookup table: one row per offer key with its latest fare."""
    runs = current_runs(spark, table_path)
    if not runs:
        return spark.createDataFrame([], LATEST_SCHEMA)
    return latest_from_history(spark.read.schema(LATEST_SCHEMA).parquet(*runs))


def upsert_latest(batch: DataFrame, batch_id: int, table_path: str) -> None:
    """Add the latest fares of one micro-batch to the lookup table.

    A micro-batch reads nothing of the table: its fares become a run of their own, and the newest fare of
    a key counts when the table is read. Each ``MERGED_RUNS`` runs of a level are merged into one of the
    next, so a fare is rewritten a few times only and a reader opens few runs, however many micro-batches
    there were. Merged runs stay for readers that still use them; a retention rule may delete them later.

    A replayed micro-batch finds its run complete and only makes up for merges that were cut short. The
    table belongs to one checkpoint, whose micro-batches are numbered from 0.
    """
    spark = batch.sparkSession

    def store(fares: DataFrame, level: int) -> None:
        run = _run(table_path, level, batch_id)
        if not _is_complete(spark, run):
            # Rows that a broken attempt may have left do no harm: they are the same fares.
            fares.write.mode("append").parquet(run)

    store(latest_from_history(observations(offers(batch))), 0)
    level, width = 1, MERGED_RUNS
    while (batch_id + 1) % width == 0:
        size = width // MERGED_RUNS
        parts = [_run(table_path, level - 1, batch_id - k * size) for k in range(MERGED_RUNS)]
        store(latest_from_history(spark.read.schema(LATEST_SCHEMA).parquet(*parts)), level)
        level, width = level + 1, width * MERGED_RUNS


def latest_fares_query(
    files: DataFrame, table_path: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Keep the latest-fare table current from a stream of stored responses."""
    writer = (
        files.writeStream.foreachBatch(lambda df, bid: upsert_latest(df, bid, table_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


ALERT_SCHEMA = T.StructType(
    [
        T.StructField("route", T.StringType()),
        T.StructField("travel_date", T.DateType()),
        T.StructField("flight_number", T.StringType()),
        T.StructField("travel_class", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("scrape_timestamp", T.TimestampType()),
        T.StructField("price", T.LongType()),
        T.StructField("previous_price", T.LongType()),
        T.StructField("price_change_percent", T.DoubleType()),
    ]
)

# Offers are compared within their route and travel date: each group is one call of a Python function, and
# there are far fewer of these groups than offers.
SEARCH_KEY = OFFER_KEY[:2]
_OFFER = OFFER_KEY[2:]

# Per route and travel date: the observations waiting for the watermark and the last compared one of each offer.
_STATE_FIELDS = (*_OFFER, "micros", "price", "waiting")
_STATE_SCHEMA = T.StructType(
    [T.StructField(c, T.ArrayType(T.StringType())) for c in _OFFER]
    + [
        T.StructField("micros", T.ArrayType(T.LongType())),
        T.StructField("price", T.ArrayType(T.LongType())),
        T.StructField("waiting", T.ArrayType(T.BooleanType())),
    ]
)


def surge_state_function(threshold_percent: float = SURGE_THRESHOLD_PERCENT, flush: bool = False):
    """State function for ``applyInPandasWithState`` over the offers of a route and travel date.

    Observations wait in state until the watermark passes them, then are
    compared in scrape-time order with the offer's previous observation; an
    arriving observation already behind the watermark is dropped as late.
    The state is removed once nothing waits and the travel date has
    passed the watermark. With ``flush`` every waiting observation is
    compared at once (used to drain state when input has ended).
    """

    def fn(key, frames: Iterator[pd.DataFrame], state):
        route, travel_date = key
        wm_us = state.getCurrentWatermarkMs() * 1000
        last, pending = {}, {}
        if state.exists:
            for *offer, us, price, waiting in zip(*state.get, strict=True):
                if waiting:
                    pending.setdefault(tuple(offer), {})[us] = price
                else:
                    last[tuple(offer)] = (us, price)
        for pdf in frames:
            for *offer, ts, price in pdf[[*_OFFER, "scrape_timestamp", "price"]].itertuples(index=False, name=None):
                if pd.isna(ts) or pd.isna(price):
                    continue
                us = int(pd.Timestamp(ts).value // 1000)
                if wm_us > 0 and us < wm_us:
                    continue
                p = int(price)
                prices = pending.setdefault(tuple(None if pd.isna(text) else text for text in offer), {})
                prices[us] = min(prices.get(us, p), p)
        out = []
        for offer, prices in pending.items():
            for us in sorted(u for u in prices if flush or u <= wm_us):
                p = prices.pop(us)
                _, last_price = last.get(offer, (None, None))
                if last_price is not None and 100 * (p - last_price) >= threshold_percent * last_price:
                    pct = 100.0 * (p - last_price) / last_price if last_price != 0 else None
                    out.append((route, travel_date, *offer, pd.Timestamp(us * 1000, unit="ns", tz="UTC"), p, last_price, pct))
                last[offer] = (us, p)
        travel_end_us = (
            int(pd.Timestamp(travel_date).tz_localize("UTC").value // 1000) + 86_400_000_000
            if travel_date is not None else None
        )
        waiting = [(*offer, us, p, True) for offer, prices in pending.items() for us, p in prices.items()]
        if not waiting and travel_end_us is not None and wm_us >= travel_end_us:
            state.remove()
        elif waiting or last:
            kept = waiting + [(*offer, us, p, False) for offer, (us, p) in last.items()]
            state.update(tuple(list(column) for column in zip(*kept, strict=True)))
            wake_ms = min(us for *_, us, _, _ in waiting) // 1000 if waiting else (travel_end_us // 1000 if travel_end_us else None)
            if wake_ms is not None and wake_ms >= state.getCurrentWatermarkMs():
                state.setTimeoutTimestamp(wake_ms)
        if out:
            out.sort(key=lambda alert: alert[len(OFFER_KEY)])
            yield pd.DataFrame(out, columns=ALERT_SCHEMA.fieldNames())

    return fn


def surge_alerts_stream(
    files: DataFrame, delay: str = "1 hour", threshold_percent: float = SURGE_THRESHOLD_PERCENT,
    flush: bool = False,
) -> DataFrame:
    """Alerts from a stream of stored responses (append output)."""
    obs = offers(files).filter(F.col("price").isNotNull() & F.col("flight_number").isNotNull())
    return (
        obs.select(*OFFER_KEY, "scrape_timestamp", "price")
        .withWatermark("scrape_timestamp", delay)
        .groupBy(*SEARCH_KEY)
        .applyInPandasWithState(
            surge_state_function(threshold_percent, flush),
            ALERT_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )


def drain_surge_state(
    spark: SparkSession, checkpoint: str, threshold_percent: float = SURGE_THRESHOLD_PERCENT
) -> DataFrame:
    """Alerts for observations still waiting in state when input has ended.

    Reads the query's keyed state through Spark's state data source and
    compares each waiting observation, in scrape-time order, with the one
    before it (the key's last compared observation first). Use it to finish
    a backfill whose input is complete; the drained query is then done and
    must not be resumed, or it would compare those observations again.
    """
    state = spark.read.format("statestore").load(checkpoint)
    fields = F.arrays_zip(*(f"value.groupState.{c}" for c in _STATE_FIELDS))
    kept = state.select(*(F.col(f"key.{c}").alias(c) for c in SEARCH_KEY), F.explode(fields).alias("o"))
    observed = kept.select(*SEARCH_KEY, *(F.col(f"o.{c}").alias(c) for c in _STATE_FIELDS)).withColumnRenamed("micros", "us")
    w = Window.partitionBy(*OFFER_KEY).orderBy("us")
    rows = observed.withColumn("previous_price", F.lag("price").over(w))
    surge = (
        F.col("waiting")
        & F.col("previous_price").isNotNull()
        & (F.lit(100) * (F.col("price") - F.col("previous_price")) >= F.lit(threshold_percent) * F.col("previous_price"))
    )
    return rows.filter(surge).select(
        *OFFER_KEY,
        F.timestamp_micros("us").alias("scrape_timestamp"),
        "price",
        "previous_price",
        F.when(
            F.col("previous_price") != 0,
            F.lit(100.0) * (F.col("price") - F.col("previous_price")) / F.col("previous_price"),
        ).alias("price_change_percent"),
    )


def offer_collection_query(
    files: DataFrame,
    routes: DataFrame,
    holidays: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = None,
) -> StreamingQuery:
    """Flatten arriving responses into the offers table, continuously.

    Every offer column is computed within its own response (the cheapest
    flag included), so each micro-batch appends its offers without state;
    the route and holiday dimensions join as static tables. Offers are
    stored partitioned by scrape date.
    """
    flat = flatten_offers(files, routes, holidays)
    writer = (
        flat.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("scrape_date")
    )
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()
