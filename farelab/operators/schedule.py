"""Flight schedule analytics and matching of fares and offers to it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelab.functions.calendar import weekday_number
from farelab.functions.text import capitalize_words, strip
from farelab.sources.tables import with_scalars

EARTH_RADIUS_KM = 6371.0


def schedule_city(c):
    """Stripped, per-word capitalised city; NULL when missing or empty."""
    s = strip(c)
    return F.when(s != "", capitalize_words(s))


def _with_cities(schedule: DataFrame) -> DataFrame:
    return schedule.withColumns(
        {"src": schedule_city(F.col("source_city")), "dst": schedule_city(F.col("destination_city"))}
    )


def airline_coverage(schedule: DataFrame) -> DataFrame:
    """Distinct routes each airline serves and its share of all served routes."""
    served = (
        _with_cities(schedule)
        .filter(F.col("airline").isNotNull() & F.col("src").isNotNull() & F.col("dst").isNotNull())
        .select("airline", "src", "dst")
        .distinct()
    )
    per_airline = served.groupBy("airline").agg(F.count(F.lit(1)).alias("routes"))
    total = served.select("src", "dst").distinct().agg(F.count(F.lit(1)).alias("_all"))
    return with_scalars(per_airline, total).select(
        "airline", "routes", (F.col("routes") / F.col("_all")).alias("route_share")
    )


def _flight_days(schedule: DataFrame) -> DataFrame:
    """Distinct (airline, src, dst, flight_number, day) with day in 1-7."""
    s = _with_cities(schedule).filter(
        F.col("airline").isNotNull()
        & F.col("src").isNotNull()
        & F.col("dst").isNotNull()
        & F.col("flight_number").isNotNull()
    )
    days = s.select(
        "airline", "src", "dst", "flight_number",
        F.explode(F.array_distinct(F.col("days_of_week"))).alias("day_of_week"),
    )
    return days.filter(F.col("day_of_week").between(1, 7)).distinct()


def schedule_frequency(schedule: DataFrame) -> DataFrame:
    """Distinct scheduled flight numbers per airline, route and weekday."""
    return (
        _flight_days(schedule)
        .groupBy("airline", F.concat_ws("-", "src", "dst").alias("route"), "day_of_week")
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def schedule_time_profile(schedule: DataFrame) -> DataFrame:
    """Planned departures and arrivals per city and hour of day.

    Each distinct flight contributes one departure end and one arrival end;
    both ends are counted in one aggregation, without a join.
    """
    flights = _with_cities(schedule).select(
        "airline", "flight_number", "src", "dst", "departure_hour", "arrival_hour"
    ).distinct()
    ends = flights.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("src").alias("city"), F.col("departure_hour").alias("hour"),
                    F.lit(1).alias("d"), F.lit(0).alias("a"),
                ),
                F.struct(
                    F.col("dst").alias("city"), F.col("arrival_hour").alias("hour"),
                    F.lit(0).alias("d"), F.lit(1).alias("a"),
                ),
            )
        )
    )
    return (
        ends.filter(F.col("city").isNotNull() & F.col("hour").between(0, 23))
        .groupBy("city", "hour")
        .agg(F.sum("d").cast("bigint").alias("departures"), F.sum("a").cast("bigint").alias("arrivals"))
    )


def fares_with_schedule(silver: DataFrame, schedule: DataFrame) -> DataFrame:
    """Each fare with the flights its airline schedules on that route and
    travel weekday; 0 when none. A left join to a pre-aggregated schedule,
    so fares never multiply."""
    counts = (
        _flight_days(schedule)
        .groupBy("airline", "src", "dst", "day_of_week")
        .agg(F.count(F.lit(1)).alias("scheduled_flights"))
        .withColumnRenamed("airline", "_airline")
    )
    fares = silver.withColumns(
        {
            "_src": schedule_city(F.col("source_city")),
            "_dst": schedule_city(F.col("destination_city")),
            "_dow": weekday_number(F.col("travel_date")),
        }
    )
    cond = (
        (fares["airline"] == counts["_airline"])
        & (fares["_src"] == counts["src"])
        & (fares["_dst"] == counts["dst"])
        & (fares["_dow"] == counts["day_of_week"])
    )
    return fares.join(counts, cond, "left").select(
        "event_id",
        "travel_date",
        "airline",
        "route",
        F.coalesce(F.col("scheduled_flights"), F.lit(0)).cast("bigint").alias("scheduled_flights"),
    )


def offer_schedule_match(offer_df: DataFrame, schedule: DataFrame) -> DataFrame:
    """Direct offers per flight number: is it scheduled, and on the weekday?"""
    direct = offer_df.filter((F.col("leg_count") == 1) & F.col("flight_number").isNotNull()).select(
        "flight_number", weekday_number(F.col("travel_date")).alias("_dow")
    )
    known = (
        schedule.filter(F.col("flight_number").isNotNull())
        .select(F.col("flight_number").alias("_fn"))
        .distinct()
    )
    days = (
        schedule.filter(F.col("flight_number").isNotNull())
        .select(
            F.col("flight_number").alias("_dfn"),
            F.explode(F.col("days_of_week")).alias("_day"),
        )
        .distinct()
    )
    j = direct.join(known, direct["flight_number"] == known["_fn"], "left")
    j = j.join(days, (j["flight_number"] == days["_dfn"]) & (j["_dow"] == days["_day"]), "left")
    return j.groupBy("flight_number").agg(
        F.count(F.lit(1)).alias("offers"),
        F.max(F.col("_fn").isNotNull()).alias("scheduled"),
        F.count_if(F.col("_dfn").isNotNull()).alias("offers_on_scheduled_day"),
    )


def eligible_airports(
    airports: DataFrame,
    country: str = "IN",
    types: tuple[str, ...] = ("large_airport", "medium_airport"),
    regions: tuple[str, ...] = (),
) -> DataFrame:
    """Airports in ``country`` with scheduled service and one of ``types``.

    ``regions`` lists the admitted ``iso_region`` codes; empty admits all.
    """
    return airports.filter(
        (F.col("iso_country") == country)
        & F.coalesce(F.col("scheduled_service"), F.lit(False))
        & F.col("type").isin(*types)
        & (F.col("iso_region").isin(*regions) if regions else F.lit(True))
    )


def airport_enrichment(searches: DataFrame, airports: DataFrame, **eligibility) -> DataFrame:
    """Names and coordinates of both endpoint airports of each search."""
    ok = eligible_airports(airports, **eligibility)
    dep = ok.select(
        F.col("iata_code").alias("_d"), F.col("name").alias("departure_name"),
        F.col("latitude").alias("departure_latitude"), F.col("longitude").alias("departure_longitude"),
    )
    arr = ok.select(
        F.col("iata_code").alias("_a"), F.col("name").alias("arrival_name"),
        F.col("latitude").alias("arrival_latitude"), F.col("longitude").alias("arrival_longitude"),
    )
    s = searches.select("path", "departure_id", "arrival_id")
    s = s.join(dep, s["departure_id"] == dep["_d"], "left")
    s = s.join(arr, s["arrival_id"] == arr["_a"], "left")
    return s.select(
        "path", "departure_id", "arrival_id",
        "departure_name", "departure_latitude", "departure_longitude",
        "arrival_name", "arrival_latitude", "arrival_longitude",
        (F.col("_d").isNotNull() & F.col("_a").isNotNull()).alias("both_known"),
    )


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on the sphere by the haversine formula; NULL when a coordinate is NULL or NaN."""
    a = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(F.radians(lon2 - lon1) / 2), 2
    )
    km = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(a, F.lit(1.0))))
    known = lat1 + lon1 + lat2 + lon2
    return F.when(known.isNotNull() & ~F.isnan(known), km)


def route_map_fares(searches: DataFrame, rupee_offers: DataFrame, airports: DataFrame, **eligibility) -> DataFrame:
    """Places, distance and rupee fares of every searched route between eligible airports.

    ``rupee_offers`` has ``departure_id``, ``arrival_id`` and ``price_inr``; a
    route without a priced offer stays, with NULL fares. Of several airports with
    one code, that with the lowest region and place counts.
    """
    place = F.min(F.struct("iso_region", "latitude", "longitude")).alias("at")
    ok = eligible_airports(airports, **eligibility).groupBy("iata_code").agg(place)
    ends = [
        ok.select(
            F.col("iata_code").alias(f"{end}_id"), F.col("at.iso_region").alias(f"{end}_region"),
            F.col("at.latitude").alias(f"{end}_latitude"), F.col("at.longitude").alias(f"{end}_longitude"),
        )
        for end in ("departure", "arrival")
    ]
    routes = searches.select("departure_id", "arrival_id").distinct().join(ends[0], "departure_id").join(ends[1], "arrival_id")
    fares = rupee_offers.groupBy("departure_id", "arrival_id").agg(
        F.count("price_inr").alias("offers"),
        F.min("price_inr").alias("min_price_inr"),
        F.avg("price_inr").alias("avg_price_inr"),
    )
    places = ("departure_latitude", "departure_longitude", "arrival_latitude", "arrival_longitude")
    km = F.col("distance_km")
    return routes.withColumn("distance_km", great_circle_km(*map(F.col, places))).join(
        fares, ["departure_id", "arrival_id"], "left"
    ).select(
        "departure_id", "arrival_id", "departure_region", "arrival_region", *places, "distance_km",
        F.coalesce("offers", F.lit(0)).alias("offers"), "min_price_inr", "avg_price_inr",
        F.when(km > 0, F.col("avg_price_inr") / km).alias("price_per_km"),
    )


def dated_flights(schedule: DataFrame, run_date: dt.date, days: int) -> DataFrame:
    """Scheduled flights on each of the ``days`` dates after ``run_date``.

    A flight is known by airline, number, cities and departure hour, and listings that lack one of them
    are left out. It flies on the weekdays (1 = Sunday) of all its listings.
    """
    flight = ("airline", "flight_number", "source_city", "destination_city", "departure_hour")
    cities = {c: schedule_city(F.col(c)) for c in ("source_city", "destination_city")}
    listed = schedule.withColumns(cities).na.drop(subset=list(flight)).select(*flight, F.explode("days_of_week").alias("weekday")).distinct()
    dates = F.transform(F.sequence(F.lit(1), F.lit(days)), lambda k: F.date_add(F.lit(run_date), k))
    flown = F.filter(dates, lambda date: F.dayofweek(date) == F.col("weekday"))
    return listed.select(*flight, F.explode(flown).alias("travel_date"))
