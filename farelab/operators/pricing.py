"""Fare observations over repeated searches: changes, surges, latest fares,
currency normalisation and calendar premiums.

An offer key is (route, travel_date, flight_number, travel_class, currency).
An observation is the lowest price of one key at one scrape_timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelab.functions.calendar import utc_date

OFFER_KEY = ("route", "travel_date", "flight_number", "travel_class", "currency")

# Default rise, in percent of the previous price, that counts as a surge.
SURGE_THRESHOLD_PERCENT = 20


def observations(offer_df: DataFrame) -> DataFrame:
    """Lowest price per offer key and scrape time.

    The minimum combines map-side before the shuffle, so repeated copies of
    an offer (an itinerary listed twice, a response stored twice) are
    reduced where they are read instead of being moved.
    """
    priced = offer_df.filter(F.col("price").isNotNull() & F.col("flight_number").isNotNull())
    return priced.groupBy(*OFFER_KEY, "scrape_timestamp").agg(F.min("price").alias("price"))


def price_changes(obs: DataFrame) -> DataFrame:
    """Previous observation's price, the change and the change in percent."""
    w = Window.partitionBy(*OFFER_KEY).orderBy("scrape_timestamp")
    prev = F.lag("price").over(w)
    out = obs.withColumn("previous_price", prev)
    change = F.col("price") - F.col("previous_price")
    return out.select(
        *OFFER_KEY,
        "scrape_timestamp",
        "price",
        "previous_price",
        change.alias("price_change"),
        F.when(
            F.col("previous_price") != 0,
            F.lit(100.0) * change / F.col("previous_price"),
        ).alias("price_change_percent"),
    )


def surge_flag(threshold_percent: float = SURGE_THRESHOLD_PERCENT):
    """True when the price rose by at least ``threshold_percent`` percent."""
    return F.coalesce(
        F.col("previous_price").isNotNull()
        & (F.lit(100) * F.col("price_change") >= F.lit(threshold_percent) * F.col("previous_price")),
        F.lit(False),
    )


def fare_surges(changes: DataFrame, threshold_percent: float = SURGE_THRESHOLD_PERCENT) -> DataFrame:
    """Price changes with ``surge_flag`` added."""
    return changes.withColumn("surge_flag", surge_flag(threshold_percent))


def latest_fares(obs: DataFrame) -> DataFrame:
    """Newest observation per offer key, with the key's observation count."""
    return obs.groupBy(*OFFER_KEY).agg(
        F.max("scrape_timestamp").alias("scrape_timestamp"),
        F.max_by("price", "scrape_timestamp").alias("price"),
        F.count(F.lit(1)).alias("observations"),
    )


def latest_from_history(obs: DataFrame) -> DataFrame:
    """Latest observation per key from possibly repeated observations.

    The newest scrape time wins; among equal times the lowest price, so the
    result does not depend on the order observations were stored in.
    """
    newest = F.max_by(
        F.struct("scrape_timestamp", "price"),
        F.struct(F.col("scrape_timestamp"), -F.col("price")),
    )
    return obs.groupBy(*OFFER_KEY).agg(newest.alias("_n")).select(
        *OFFER_KEY, F.col("_n.scrape_timestamp").alias("scrape_timestamp"), F.col("_n.price").alias("price")
    )


def route_date_cheapest_fares(latest: DataFrame) -> DataFrame:
    """Lowest latest price per route, travel date and currency, and the
    flights offering it."""
    group = ("route", "travel_date", "currency")
    w = Window.partitionBy(*group)
    marked = latest.withColumns(
        {"_min": F.min("price").over(w), "_keys": F.count(F.lit(1)).over(w)}
    )
    at_min = marked.filter(F.col("price") == F.col("_min"))
    return at_min.groupBy(*group).agg(
        F.first("_min").alias("min_price"),
        F.array_join(F.array_sort(F.collect_set("flight_number")), ", ").alias("flight_numbers"),
        F.first("_keys").alias("offer_keys"),
    ).select(*group, "min_price", "flight_numbers", F.col("offer_keys").cast("bigint"))


def route_surge_summary(surges: DataFrame) -> DataFrame:
    """Daily observations, surges and surge rate per route (UTC scrape date)."""
    return (
        surges.groupBy("route", utc_date(F.col("scrape_timestamp")).alias("scrape_date"))
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.count_if(F.col("surge_flag")).alias("surges"),
        )
        .withColumn("surge_rate", F.col("surges") / F.col("observations"))
    )


def rate_intervals(rates: DataFrame) -> DataFrame:
    """Turn dated rates into [valid_from, valid_to) intervals per currency."""
    w = Window.partitionBy("currency").orderBy("valid_from")
    return rates.select("currency", "valid_from", "rate").distinct().withColumn(
        "valid_to", F.lead("valid_from").over(w)
    )


def normalize_currency(offer_df: DataFrame, rates: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each priced offer in rupees at the latest rate on or before its UTC
    scrape date; NULL rate and price when none qualifies. ``keep`` names
    further offer columns to carry along.

    An as-of join: rates become intervals and join on currency equality plus
    an interval condition. The rate table is broadcast when small (it grows
    by one row per currency per week); otherwise the same join shuffles.
    """
    intervals = rate_intervals(rates).withColumnRenamed("currency", "_cur")
    o = offer_df.filter(F.col("price").isNotNull()).withColumn(
        "_day", utc_date(F.col("scrape_timestamp"))
    )
    cond = (
        (o["currency"] == intervals["_cur"])
        & (o["_day"] >= intervals["valid_from"])
        & (intervals["valid_to"].isNull() | (o["_day"] < intervals["valid_to"]))
    )
    j = o.join(intervals, cond, "left")
    return j.select(
        "path",
        "itinerary_index",
        "currency",
        "price",
        F.col("rate").cast("decimal(18,6)").alias("rate"),
        (F.col("price").cast("double") * F.col("rate").cast("double")).alias("price_inr"),
        *keep,
    )


def weekend_holiday_premium(calendar_offers: DataFrame, currency: str = "INR") -> DataFrame:
    """Mean rupee fare per route on holiday, weekend and ordinary weekday dates."""
    day_type = (
        F.when(F.col("is_holiday"), F.lit("holiday"))
        .when(F.col("is_weekend"), F.lit("weekend"))
        .otherwise(F.lit("weekday"))
    )
    return (
        calendar_offers.filter((F.col("currency") == currency) & F.col("price").isNotNull())
        .groupBy("route", day_type.alias("day_type"))
        .agg(F.count(F.lit(1)).alias("offers"), F.avg("price").alias("avg_price"))
    )


def approx_distinct_offers(offer_df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct offer keys and searches per route (HyperLogLog++).

    Sketches merge map-side, so the cost does not grow with the number of
    distinct values per route.
    """
    priced = offer_df.filter(F.col("price").isNotNull())
    key_hash = F.when(F.col("flight_number").isNotNull(), F.xxhash64(*OFFER_KEY))
    return priced.groupBy("route").agg(
        F.approx_count_distinct(key_hash, rsd).alias("offer_keys"),
        F.approx_count_distinct("path", rsd).alias("searches"),
    )
