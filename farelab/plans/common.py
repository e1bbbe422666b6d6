"""Table loading shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelab.operators.events import bronze_events, silver_events
from farelab.operators.metrics import daily_route_metrics, route_price_windows
from farelab.operators.offers import offers, valid_searches
from farelab.sources.schemas import (
    FARE_HISTORY_SCHEMA,
    MESSAGE_SCHEMA,
    ROUTE_SCHEMA,
    SEARCH_FILE_SCHEMA,
)
from farelab.sources.tables import read_table


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker messages."""
    return read_table(spark, data_dir, "fare_messages", MESSAGE_SCHEMA)


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows of every message, in batch."""
    return bronze_events(messages(spark, data_dir))


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch silver: valid events, one per id, standardised."""
    return silver_events(bronze(spark, data_dir))


def gold_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch gold windows over all silver rows, without the closing rule."""
    return route_price_windows(silver(spark, data_dir))


def gold_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold daily route metrics from batch silver."""
    return daily_route_metrics(silver(spark, data_dir))


def fare_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The historical fare file with its fixed text schema."""
    return read_table(spark, data_dir, "fare_history", FARE_HISTORY_SCHEMA)


def search_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored search responses."""
    return read_table(spark, data_dir, "search_files", SEARCH_FILE_SCHEMA)


def searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable responses with their search-level columns."""
    return valid_searches(search_files(spark, data_dir))


def offer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every offer of every usable response, with all per-offer columns."""
    return offers(search_files(spark, data_dir))


def routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured routes with their fixed schema."""
    return read_table(spark, data_dir, "routes", ROUTE_SCHEMA)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any stored table by name."""
    return read_table(spark, data_dir, name)
