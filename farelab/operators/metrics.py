"""Route fare metrics: gold windows, gold daily and dashboard reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelab.functions.calendar import lead_bucket, utc_date
from farelab.functions.prices import price_band
from farelab.sources.tables import with_scalars

WINDOW_KEYS = ("airline", "source_city", "destination_city", "route")
DAILY_KEYS = ("travel_date", "airline", "source_city", "destination_city", "route")


def interval_micros(text: str) -> int:
    """Microseconds in an interval such as '15 minutes'."""
    amount, unit = text.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(amount) * scale * 1_000_000


def route_price_windows(
    silver: DataFrame,
    size: str = "15 minutes",
    slide: str = "5 minutes",
    updated_at: Column | None = None,
) -> DataFrame:
    """Sliding event-time windows per airline and route.

    Windows are [start, start + size) with start a multiple of ``slide``
    since the epoch, so each event lies in size/slide windows. Rows without
    ``event_time`` are ignored; NULL keys form their own groups. Works on a
    batch or a streaming (watermarked) DataFrame.
    """
    stamp = updated_at if updated_at is not None else F.current_timestamp()
    agg = (
        silver.filter(F.col("event_time").isNotNull())
        .groupBy(F.window("event_time", size, slide).alias("window"), *WINDOW_KEYS)
        .agg(
            F.count(F.lit(1)).alias("fare_event_count"),
            F.avg("price").alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.avg("duration").alias("avg_duration"),
        )
    )
    return agg.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *WINDOW_KEYS,
        "fare_event_count",
        "avg_price",
        "min_price",
        "max_price",
        "avg_duration",
        stamp.alias("gold_updated_at"),
    )


def closed_windows(windows: DataFrame, silver: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Windows an append-mode stream has written once all input is read:
    those ending at or before the largest event time minus ``delay``."""
    cutoff = silver.agg(
        (F.max("event_time") - F.expr(f"INTERVAL {delay}")).alias("_cutoff")
    )
    return with_scalars(windows, cutoff).filter(F.col("window_end") <= F.col("_cutoff")).drop("_cutoff")


def daily_route_metrics(silver: DataFrame) -> DataFrame:
    """Per travel date, airline and route: event count, mean price and duration."""
    return silver.groupBy(*DAILY_KEYS).agg(
        F.count(F.lit(1)).alias("total_fare_events"),
        F.avg("price").alias("avg_price"),
        F.avg("duration").alias("avg_duration"),
    )


def route_airline_fares(windows: DataFrame) -> DataFrame:
    """Mean of window means and event-weighted mean per route and airline."""
    return (
        windows.groupBy("route", "airline")
        .agg(
            F.avg("avg_price").alias("avg_fare"),
            (F.sum(F.col("fare_event_count") * F.col("avg_price")) / F.sum("fare_event_count")).alias(
                "weighted_avg_fare"
            ),
            F.count(F.lit(1)).alias("windows"),
        )
        .orderBy(F.col("avg_fare").desc())
    )


def _aligned(window_start: Column, size: str) -> Column:
    """True for windows that tile time without overlap (start % size == 0)."""
    return F.unix_micros(window_start) % F.lit(interval_micros(size)) == 0


def headline_kpis(windows: DataFrame, size: str = "15 minutes") -> DataFrame:
    """Routes, airlines, mean window fare, and event totals with and without overlap."""
    return windows.agg(
        F.count_distinct("route").alias("routes"),
        F.count_distinct("airline").alias("airlines"),
        F.avg("avg_price").alias("avg_fare"),
        F.sum("fare_event_count").cast("bigint").alias("window_event_total"),
        F.coalesce(
            F.sum(F.when(_aligned(F.col("window_start"), size), F.col("fare_event_count"))), F.lit(0)
        ).cast("bigint").alias("event_count"),
    ).withColumn("window_event_total", F.coalesce("window_event_total", F.lit(0).cast("bigint")))


def window_fare_series(windows: DataFrame) -> DataFrame:
    """Window mean fare by route and airline, in time order."""
    return windows.select(
        "window_start", "route", "airline", "source_city", "destination_city", "avg_price"
    ).orderBy("window_start", "route", "airline")


def route_event_volume(windows: DataFrame, size: str = "15 minutes") -> DataFrame:
    """Overlapping-window total and true event count per route."""
    return (
        windows.filter(F.col("route").isNotNull())
        .groupBy("route")
        .agg(
            F.sum("fare_event_count").cast("bigint").alias("window_event_total"),
            F.coalesce(
                F.sum(F.when(_aligned(F.col("window_start"), size), F.col("fare_event_count"))),
                F.lit(0),
            ).cast("bigint").alias("event_count"),
        )
        .orderBy(F.col("window_event_total").desc(), F.col("route").asc())
    )


def distinct_routes(daily: DataFrame) -> DataFrame:
    """Sorted distinct non-null routes."""
    return daily.select("route").filter(F.col("route").isNotNull()).distinct().orderBy("route")


def busiest_route(daily: DataFrame) -> DataFrame:
    """One-row frame: the route with most fare events, ties to the smaller name."""
    return (
        daily.filter(F.col("route").isNotNull())
        .groupBy("route")
        .agg(F.sum("total_fare_events").alias("_events"))
        .orderBy(F.col("_events").desc(), F.col("route").asc())
        .limit(1)
        .select("route")
    )


def route_drilldown(daily: DataFrame, route: str | DataFrame) -> DataFrame:
    """One route's daily rows, unchanged; ``route`` is a name or a one-row frame."""
    cols = [
        "travel_date", "airline", "source_city", "destination_city",
        "avg_price", "avg_duration", "total_fare_events",
    ]
    if isinstance(route, str):
        return daily.filter(F.col("route") == F.lit(route)).select(*cols)
    # A one-row frame (limit 1) is safe to broadcast.
    return daily.join(F.broadcast(route.select("route")), "route").select(*cols)


def daily_fare_series(daily: DataFrame) -> DataFrame:
    """Mean fare by travel date, route and airline, in date order."""
    return (
        daily.filter(F.col("travel_date").isNotNull())
        .select("travel_date", "route", "airline", "source_city", "destination_city", "avg_price")
        .orderBy("travel_date", "route", "airline")
    )


def route_fare_trends(daily: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Event-weighted fare per route and travel date, its change from the
    previous observed date and a trailing mean over ``trailing_days`` days."""
    per_day = (
        daily.filter(F.col("route").isNotNull() & F.col("travel_date").isNotNull())
        .groupBy("route", "travel_date")
        .agg(
            F.sum("total_fare_events").cast("bigint").alias("fare_events"),
            F.sum(F.col("total_fare_events") * F.col("avg_price")).alias("_weighted"),
        )
    )
    by_date = Window.partitionBy("route").orderBy("travel_date")
    trailing = (
        Window.partitionBy("route")
        .orderBy(F.unix_date(F.col("travel_date")))
        .rangeBetween(-(trailing_days - 1), 0)
    )
    avg = F.col("_weighted") / F.col("fare_events")
    out = per_day.withColumn("avg_price", avg).withColumns(
        {
            "previous_avg_price": F.lag("avg_price").over(by_date),
            "trailing_7d_avg": F.sum("_weighted").over(trailing) / F.sum("fare_events").over(trailing),
        }
    )
    return out.select(
        "route",
        "travel_date",
        "fare_events",
        "avg_price",
        "previous_avg_price",
        (F.col("avg_price") - F.col("previous_avg_price")).alias("change"),
        "trailing_7d_avg",
    )


def cheapest_airline(silver: DataFrame) -> DataFrame:
    """Airline(s) with the lowest mean fare on each route; ties kept."""
    per_airline = (
        silver.filter(F.col("route").isNotNull() & F.col("airline").isNotNull())
        .groupBy("route", "airline")
        .agg(F.avg("price").alias("avg_price"), F.count(F.lit(1)).alias("fare_events"))
    )
    w = Window.partitionBy("route")
    return (
        per_airline.withColumn("_best", F.min("avg_price").over(w))
        .filter(F.col("avg_price") == F.col("_best"))
        .drop("_best")
    )


def lead_days() -> Column:
    """Days from the UTC event date to the travel date."""
    return F.datediff(F.col("travel_date"), utc_date(F.col("event_time")))


def booking_windows(silver: DataFrame) -> DataFrame:
    """Fare statistics per route and lead-time bucket (0-3, 4-7, 8-14, 15-30, 31+)."""
    lead = lead_days()
    rows = silver.withColumn("_lead", lead).filter(
        F.col("_lead").isNotNull() & (F.col("_lead") >= 0) & F.col("route").isNotNull()
    )
    return rows.groupBy("route", lead_bucket(F.col("_lead")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("fare_events"),
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def event_price_bands(silver: DataFrame) -> DataFrame:
    """Silver events per route in the low, medium and high bands."""
    return (
        silver.filter(F.col("route").isNotNull())
        .groupBy("route", price_band(F.col("price")).alias("band"))
        .agg(F.count(F.lit(1)).alias("fare_events"))
    )


def typical_fare_range(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of fare per route.

    ``percentile_approx`` merges per-partition sketches, so a hot route is
    summarised map-side rather than gathered; each value is an observed price
    with rank error at most ``fare_events / accuracy``.
    """
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (
        silver.filter(F.col("route").isNotNull())
        .groupBy("route")
        .agg(F.count(F.lit(1)).alias("fare_events"), q.alias("_q"))
        .select(
            "route",
            "fare_events",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
        )
    )
