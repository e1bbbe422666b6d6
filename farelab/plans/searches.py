"""Jobs over archived flight-search responses and their offers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelab.operators import offers as O
from farelab.operators import pricing as P
from farelab.operators.unified import unify_fares
from farelab.plans import common as C
from farelab.sources import sinks
from farelab.sources.schemas import OFFER_SCHEMA
from farelab.sources.tables import run_dir

# Fixed options of a one-way economy search for one adult, priced in rupees.
SEARCH_OPTIONS = {
    "trip_type": "one_way",
    "currency": "INR",
    "country": "in",
    "language": "en",
    "travel_class": 1,
    "adults": 1,
}
# Options that a request has only if they are set.
EXTRA_OPTIONS = {"deep_search": False, "no_cache": False}


def _with_options(requests: DataFrame, options: dict, defaults: dict) -> DataFrame:
    """Add a column for each search option: that in ``options``, else the default."""
    unknown = options.keys() - (SEARCH_OPTIONS | EXTRA_OPTIONS).keys()
    if unknown:
        raise ValueError(f"no such search option: {sorted(unknown)}")
    return requests.select("*", *(F.lit(value).alias(name) for name, value in (defaults | options).items()))


def read_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured routes with their archive route code and airport route label.

    A row lacking one of its four values is an error.
    """
    routes = C.routes(spark, data_dir)
    cols = ["source_airport", "source_city", "destination_airport", "destination_city"]
    incomplete = routes.filter(" OR ".join(f"{c} IS NULL" for c in cols)).limit(1).count()
    if incomplete:
        raise ValueError("a configured route lacks an airport or city")
    return routes.select(
        *cols,
        F.concat_ws("_", "source_airport", "destination_airport").alias("route_code"),
        F.concat_ws("-", "source_airport", "destination_airport").alias("route"),
    )


def search_plan(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = dt.date(2026, 3, 1),
    days_ahead: int = 1,
    days_count: int = 7,
    **options: str | int,
) -> DataFrame:
    """One search request per configured route and travel date.

    Each route row is expanded over ``days_count`` consecutive dates from
    ``run_date + days_ahead``; no join is needed. ``options`` replace the
    usual search options of the same names, such as ``currency`` or ``adults``; ``deep_search`` and
    ``no_cache`` add a column of their own.
    """
    routes = C.routes(spark, data_dir)
    offsets = (
        F.sequence(F.lit(0), F.lit(days_count - 1)) if days_count > 0 else F.array().cast("array<int>")
    )
    first = F.date_add(F.lit(run_date), days_ahead)
    plan = routes.select(
        F.col("source_airport").alias("departure_id"),
        F.col("destination_airport").alias("arrival_id"),
        F.explode(offsets).alias("_offset"),
    )
    requests = plan.select(
        F.concat_ws("_", "departure_id", "arrival_id").alias("route_code"),
        "departure_id",
        "arrival_id",
        F.date_add(first, F.col("_offset")).alias("outbound_date"),
    )
    return _with_options(requests, options, SEARCH_OPTIONS)


def search_retry_plan(spark: SparkSession, data_dir: str, **options: str | int | bool) -> DataFrame:
    """A new search request for every route and travel date whose latest stored response is unusable.

    ``options`` are those of ``search_plan``. By default stored results are not used again, since the
    stored result is the failure.
    """
    failed = O.failed_searches(C.search_files(spark, data_dir))
    return _with_options(failed, options, SEARCH_OPTIONS | EXTRA_OPTIONS | {"no_cache": True})


def payload_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unusable responses with their reason, also written to a quarantine."""
    rejects = O.payload_rejects(C.search_files(spark, data_dir))
    path = f"{out_dir or run_dir(spark, 'quarantine')}/rejects"
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("path", "reason", "error_message")


def explode_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per itinerary with legs of every usable response."""
    return C.offer_table(spark, data_dir).select(
        "path", "itinerary_index", "search_id", "scrape_timestamp", "route",
        "travel_date", "currency", "list_name", "leg_count",
    )


def offer_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local departure and arrival date-times and hours of each offer."""
    return C.offer_table(spark, data_dir).select(
        "path", "itinerary_index", "departure_datetime", "arrival_datetime",
        "departure_hour", "arrival_hour",
    )


def offer_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-number fare of each offer, in the search's currency."""
    return C.offer_table(spark, data_dir).select("path", "itinerary_index", "currency", "price")


def offer_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airlines, aircraft, flight numbers and cabin of each offer across its legs."""
    return C.offer_table(spark, data_dir).select(
        "path", "itinerary_index", "airline", "aircraft", "flight_number", "travel_class"
    )


def offer_stops_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops, stop airports and duration in minutes of each offer."""
    return C.offer_table(spark, data_dir).select(
        "path", "itinerary_index", "stops", "stop_airports", "duration_minutes"
    )


def offer_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar facts of each usable response's travel date."""
    cal = O.search_calendar(C.searches(spark, data_dir), C.table(spark, data_dir, "holidays"))
    return cal.select(
        "path", "travel_date", "scrape_date", "days_left", "day_of_week", "is_weekend", "is_holiday"
    )


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low, medium or high band of each offer's fare."""
    return C.offer_table(spark, data_dir).select("path", "itinerary_index", "price", "price_category")


def cheapest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers at the lowest fare of their own response; ties all flagged."""
    return C.offer_table(spark, data_dir).select("path", "itinerary_index", "price", "cheapest_flag")


def offer_collection_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Responses to the flat 31-column offers table, appended by scrape date.

    Unusable responses go to a quarantine; offers are appended as CSV with
    header, one folder per scrape date, and read back with the fixed schema.
    """
    out = out_dir or run_dir(spark, "collection")
    files = C.search_files(spark, data_dir)
    O.payload_rejects(files).write.mode("overwrite").parquet(f"{out}/quarantine")
    flat = O.flatten_offers(files, C.routes(spark, data_dir), C.table(spark, data_dir, "holidays"))
    sinks.append_offers_csv(flat, f"{out}/offers")
    schema = T.StructType([*OFFER_SCHEMA.fields, T.StructField("scrape_date", T.DateType())])
    return sinks.read_csv_export(spark, f"{out}/offers", schema).select(*OFFER_SCHEMA.fieldNames())


def archive_search_payloads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive usable responses by UTC scrape date and route code; read back."""
    path = f"{out_dir or run_dir(spark, 'archive')}/payloads"
    sinks.archive_payloads(O.archive_rows(C.search_files(spark, data_dir)), path)
    return spark.read.parquet(path).select(
        F.col("scrape_date").cast("date"), F.col("route_code").cast("string"),
        "travel_date", "scrape_stamp", "search_id", "content",
    )


def _observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.observations(C.offer_table(spark, data_dir))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each observation with its previous price and the change."""
    return P.price_changes(_observations(spark, data_dir))


def fare_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations flagged when they rose at least 20 % over the previous."""
    return P.fare_surges(price_changes(spark, data_dir))


def latest_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest observation per offer key."""
    return P.latest_fares(_observations(spark, data_dir))


def route_date_cheapest_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheapest latest fare per route, travel date and currency, with its flights."""
    return P.route_date_cheapest_fares(latest_fares(spark, data_dir))


def route_surge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily observations, surges and surge rate per route."""
    return P.route_surge_summary(fare_surges(spark, data_dir))


def normalize_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced offers in rupees at the rate valid on their scrape date."""
    return P.normalize_currency(C.offer_table(spark, data_dir), C.table(spark, data_dir, "fx_rates"))


def offers_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers in the fare-event schema."""
    return O.offers_to_events(C.offer_table(spark, data_dir), C.table(spark, data_dir, "city_aliases"))


def weekend_holiday_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rupee fare per route on holiday, weekend and weekday dates."""
    offers = O.search_calendar(C.offer_table(spark, data_dir), C.table(spark, data_dir, "holidays"))
    return P.weekend_holiday_premium(offers)


def approx_distinct_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct offer keys and searches per route (sketches)."""
    return P.approx_distinct_offers(C.offer_table(spark, data_dir))


def price_insight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare history reported inside the responses, one row per route,
    travel date, currency and day."""
    return O.price_insight_history(C.search_files(spark, data_dir))


def price_level_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses' reported price level and typical range against their
    cheapest offer, per route and level."""
    return O.price_level_check(C.search_files(spark, data_dir))


def unified_fares_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write fare events, collected offers and bookings as one fare table, partitioned by source."""
    aliases = C.table(spark, data_dir, "city_aliases")
    keep = ("scrape_timestamp", "airline", "departure_id", "arrival_id", "departure_hour", "arrival_hour", "duration_minutes", "stops", "travel_date")
    rupees = P.normalize_currency(C.offer_table(spark, data_dir), C.table(spark, data_dir, "fx_rates"), keep=keep)
    offers = O.offers_to_events(rupees.withColumn("price", F.col("price_inr")), aliases)
    fares = unify_fares(C.silver(spark, data_dir), offers, C.table(spark, data_dir, "bookings"), aliases)
    path = f"{out_dir or run_dir(spark, 'unified')}/fares"
    fares.write.mode("overwrite").partitionBy("source").parquet(path)
    return spark.read.schema(fares.schema).parquet(path).select(*fares.columns)
