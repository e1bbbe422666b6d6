"""Jobs over fare events: bronze, silver, gold, reports and quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelab.operators import events as E
from farelab.operators import metrics as M
from farelab.operators import quality as Q
from farelab.plans import common as C
from farelab.sources import sinks
from farelab.sources.schemas import GOLD_DAILY_SCHEMA, SILVER_SCHEMA
from farelab.sources.tables import run_dir

# Required cities of the fare-coverage check, and those the replay requires.
COVERAGE_CITIES = (
    "Ambervale", "Brightwater", "Cedarport", "Dunmore", "Eastmarsh",
    "Fernhill", "Glenrock", "Saint Rowan", "Quillmouth",
)


def cheapest_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airline with the lowest mean fare on each route; ties kept."""
    return M.cheapest_airline(C.silver(spark, data_dir))


def booking_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare statistics per route by lead-time bucket."""
    return M.booking_windows(C.silver(spark, data_dir))


def route_fare_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-weighted daily fare per route, change and trailing 7-day mean."""
    return M.route_fare_trends(C.gold_daily(spark, data_dir))


def event_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver events per route in the low, medium and high bands."""
    return M.event_price_bands(C.silver(spark, data_dir))


def typical_fare_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fare quartiles per route."""
    return M.typical_fare_range(C.silver(spark, data_dir))


def route_airline_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean window fare per route and airline, highest first."""
    return M.route_airline_fares(C.gold_windows(spark, data_dir))


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard headline figures over the gold windows."""
    return M.headline_kpis(C.gold_windows(spark, data_dir))


def window_fare_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window mean fare by route and airline for the live chart."""
    return M.window_fare_series(C.gold_windows(spark, data_dir))


def route_event_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping-window total and true event count per route."""
    return M.route_event_volume(C.gold_windows(spark, data_dir))


def distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted routes of the gold daily table."""
    return M.distinct_routes(C.gold_daily(spark, data_dir))


def route_drilldown(spark: SparkSession, data_dir: str, route: str | None = None) -> DataFrame:
    """Daily rows of one route; by default the route with most fare events.

    Finding that route reads the daily table once more, so the table is stored first.
    """
    if route is not None:
        return M.route_drilldown(C.gold_daily(spark, data_dir), route)
    daily = daily_metrics_job(spark, data_dir)
    return M.route_drilldown(daily, M.busiest_route(daily))


def daily_fare_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare by travel date, route and airline."""
    return M.daily_fare_series(C.gold_daily(spark, data_dir))


def missing_cities(spark: SparkSession, data_dir: str, required=COVERAGE_CITIES) -> DataFrame:
    """Required cities the historical fare file lacks."""
    return Q.missing_cities(spark, C.fare_history(spark, data_dir), required)


def limit_fares(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` lines of the historical fare file."""
    return E.limit_lines(C.fare_history(spark, data_dir), n)


def dataset_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and column names of the historical fare file; fails when empty."""
    return Q.dataset_profile(C.table(spark, data_dir, "fare_history"))


def quality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Failures per rule over bronze; rejected rows are written aside.

    One pass: the rule counts are gathered while the rejected rows are written.
    """
    out = out_dir or run_dir(spark, "quality")
    return Q.write_rejects_and_report(C.bronze(spark, data_dir), f"{out}/rejected")


def daily_metrics_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the gold daily table from a silver snapshot (overwrite)."""
    path = f"{out_dir or run_dir(spark, 'daily')}/gold_daily"
    sinks.overwrite_table(C.gold_daily(spark, data_dir), path)
    return spark.read.schema(GOLD_DAILY_SCHEMA).parquet(path)


def partitioned_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store silver partitioned by travel date and route; rows per partition.

    Rewrites replace only the partitions present in the written rows.
    """
    path = f"{out_dir or run_dir(spark, 'partitioned')}/silver"
    sinks.write_partitions(C.silver(spark, data_dir), path, ["travel_date", "route"])
    stored = spark.read.schema(SILVER_SCHEMA).parquet(path)
    return stored.groupBy("travel_date", "route").agg(F.count(F.lit(1)).alias("rows"))


def fare_replay_job(
    spark: SparkSession,
    data_dir: str,
    required=Q.REQUIRED_CITIES,
    limit: int = 0,
    out_dir: str | None = None,
) -> DataFrame:
    """Replay the historical fare file as events published keyed by route.

    Fails, publishing nothing, when a required city is missing. The events
    are stored once so their run instant is fixed, then published as
    messages (key = route, value = event JSON).
    """
    history = C.fare_history(spark, data_dir)
    Q.require_cities(Q.missing_cities(spark, history, required))
    out = out_dir or run_dir(spark, "replay")
    events = E.history_to_events(E.limit_lines(history, limit))
    events.write.mode("overwrite").parquet(f"{out}/events")
    stored = spark.read.parquet(f"{out}/events")
    sinks.publish_messages(E.events_to_messages(stored), f"{out}/messages")
    return stored


def message_accounting(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outcome of every broker message per day, reconciled with the stored bronze and silver tables."""
    out = out_dir or run_dir(spark, "accounting")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{out}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{out}/{name}")

    bronze = stored(C.bronze(spark, data_dir), "bronze")
    silver = stored(E.silver_events(bronze), "silver")
    days = stored(Q.message_accounting(bronze), "days")
    counted = days.agg(F.coalesce(F.sum("messages"), F.lit(0)), F.coalesce(F.sum("kept"), F.lit(0))).first()
    rows = (bronze.count(), silver.count())
    if tuple(counted) != rows:
        raise ValueError(f"accounted for {tuple(counted)} bronze and silver rows; the stored tables have {rows}")
    return days
