"""One fare table from fare events, collected offers and bookings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelab.functions.prices import is_positive_finite
from farelab.functions.text import capitalize_words, clean_text, join_route
from farelab.operators.offers import stops_word

UNIFIED_COLUMNS = ("source", "event_time", "travel_date", "airline", "source_city", "destination_city", "route", "total_stops", "duration", "price")


def common_city_names(aliases: DataFrame) -> DataFrame:
    """The common name of every known spelling: ``spelling`` in lower case and ``city``.

    Cities are spellings of themselves. Of several cities for one spelling the first by code point counts.
    """
    known = aliases.select(F.lower("alias").alias("spelling"), "city").union(aliases.select(F.lower("city"), "city"))
    return known.where("spelling is not null").groupBy("spelling").agg(F.min("city").alias("city"))


def with_common_cities(fares: DataFrame, aliases: DataFrame, columns: tuple[str, ...] = ("source_city", "destination_city")) -> DataFrame:
    """Replace city names by common ones; unknown names are capitalised, missing ones null."""
    names = common_city_names(aliases)
    for column in columns:
        known = names.select(F.col("spelling").alias("_spelling"), F.col("city").alias("_city"))
        name = clean_text(F.col(column))
        joined = fares.join(known, F.lower(name) == known["_spelling"], "left")
        fares = joined.withColumn(column, F.coalesce("_city", capitalize_words(name))).drop("_spelling", "_city")
    return fares


def unify_fares(events: DataFrame, offers: DataFrame, bookings: DataFrame, aliases: DataFrame) -> DataFrame:
    """All rows of three sources with a real price, in rupees and with common city names.

    ``events`` are silver events, ``offers`` offers in the form of fare events with rupee prices, and
    ``bookings`` the booking history. Repeated rows stay.
    """

    def part(source: str, rows: DataFrame, **columns: Column) -> DataFrame:
        return rows.withColumns(columns).select(F.lit(source).alias("source"), *(c for c in UNIFIED_COLUMNS if c not in ("source", "route")))

    parts = [
        part("events", events),
        part("offers", offers, travel_date=F.to_date("date")),
        part(
            "bookings", bookings, event_time=F.col("booked_at"), travel_date=F.col("journey_date"),
            duration=F.col("duration_minutes") / 60, total_stops=stops_word(F.col("stops")),
        ),
    ]
    fares = with_common_cities(reduce(DataFrame.unionByName, parts).where(is_positive_finite(F.col("price"))), aliases)
    return fares.withColumn("route", join_route(F.col("source_city"), F.col("destination_city"))).select(*UNIFIED_COLUMNS)
