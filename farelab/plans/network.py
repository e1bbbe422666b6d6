"""Jobs over the flight schedule, airports and bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelab.operators import model as ML
from farelab.operators import schedule as S
from farelab.operators.pricing import normalize_currency
from farelab.plans import common as C


def airline_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct scheduled routes per airline and its share of all routes."""
    return S.airline_coverage(C.table(spark, data_dir, "flight_schedule"))


def schedule_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled flight numbers per airline, route and weekday."""
    return S.schedule_frequency(C.table(spark, data_dir, "flight_schedule"))


def schedule_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned departures and arrivals per city and hour of day."""
    return S.schedule_time_profile(C.table(spark, data_dir, "flight_schedule"))


def fares_with_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each silver fare with its airline's scheduled flights on that route and weekday."""
    return S.fares_with_schedule(C.silver(spark, data_dir), C.table(spark, data_dir, "flight_schedule"))


def airport_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names and coordinates of both endpoint airports of each usable response."""
    return S.airport_enrichment(C.searches(spark, data_dir), C.table(spark, data_dir, "airports"))


def route_map_fares(spark: SparkSession, data_dir: str, **eligibility) -> DataFrame:
    """Distance and rupee fare per kilometre of every searched route; ``eligibility`` picks country, types and regions."""
    rates = C.table(spark, data_dir, "fx_rates")
    fares = normalize_currency(C.offer_table(spark, data_dir), rates, keep=("departure_id", "arrival_id"))
    return S.route_map_fares(C.searches(spark, data_dir), fares, C.table(spark, data_dir, "airports"), **eligibility)


def offer_schedule_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct offers per flight number checked against the schedule and weekday."""
    return S.offer_schedule_match(C.offer_table(spark, data_dir), C.table(spark, data_dir, "flight_schedule"))


def booking_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking-time features of every booking: hour, slot, lead days, journey day and month."""
    return ML.booking_features(C.table(spark, data_dir, "bookings"))


def booking_lead_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking fare statistics per route and lead time in days."""
    return ML.booking_lead_curve(C.table(spark, data_dir, "bookings"))
