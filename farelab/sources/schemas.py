"""Fixed schemas of the fare tables.

Every read of loosely typed input uses one of these, so a missing field is
NULL instead of a change of schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 fields of a fare event, in message order.
EVENT_FIELDS = (
    ("event_id", T.StringType()),
    ("event_time", T.TimestampType()),
    ("airline", T.StringType()),
    ("source_city", T.StringType()),
    ("destination_city", T.StringType()),
    ("departure_time", T.StringType()),
    ("arrival_time", T.StringType()),
    ("duration", T.DoubleType()),
    ("total_stops", T.StringType()),
    ("route", T.StringType()),
    ("date", T.StringType()),
    ("price", T.DoubleType()),
    ("ingestion_source", T.StringType()),
)
EVENT_COLUMNS = tuple(name for name, _ in EVENT_FIELDS)
EVENT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in EVENT_FIELDS])

# Broker message as a Kafka source or a stored copy of one delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("kafka_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("kafka_timestamp", T.TimestampType()),
        *EVENT_SCHEMA.fields,
        T.StructField("bronze_ingested_at", T.TimestampType()),
    ]
)

SILVER_SCHEMA = T.StructType(
    [
        *BRONZE_SCHEMA.fields,
        T.StructField("travel_date", T.DateType()),
        T.StructField("silver_updated_at", T.TimestampType()),
    ]
)

GOLD_WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("airline", T.StringType()),
        T.StructField("source_city", T.StringType()),
        T.StructField("destination_city", T.StringType()),
        T.StructField("route", T.StringType()),
        T.StructField("fare_event_count", T.LongType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("min_price", T.DoubleType()),
        T.StructField("max_price", T.DoubleType()),
        T.StructField("avg_duration", T.DoubleType()),
        T.StructField("gold_updated_at", T.TimestampType()),
    ]
)

GOLD_DAILY_SCHEMA = T.StructType(
    [
        T.StructField("travel_date", T.DateType()),
        T.StructField("airline", T.StringType()),
        T.StructField("source_city", T.StringType()),
        T.StructField("destination_city", T.StringType()),
        T.StructField("route", T.StringType()),
        T.StructField("total_fare_events", T.LongType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("avg_duration", T.DoubleType()),
    ]
)

FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("airline", T.StringType()),
        T.StructField("source_city", T.StringType()),
        T.StructField("destination_city", T.StringType()),
        T.StructField("departure_time", T.StringType()),
        T.StructField("total_stops", T.StringType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("days_to_departure", T.IntegerType()),
        T.StructField("travel_month", T.IntegerType()),
        T.StructField("travel_day_of_week", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
    ]
)

PREDICTION_SCHEMA = T.StructType(
    [*FEATURE_SCHEMA.fields, T.StructField("predicted_price", T.DoubleType())]
)

# Stored flight-search response, one row per archived file.
SEARCH_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.StringType()),
    ]
)

# The historical fare file as read: every column text, plus its line number.
FARE_HISTORY_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType())]
    + [
        T.StructField(n, T.StringType())
        for n in (
            "airline", "source_city", "destination_city", "departure_time", "arrival_time",
            "duration", "stops", "price", "journey_date", "flight", "cabin",
        )
    ]
)

# Logical event field -> physical column of the historical fare file.
FARE_HISTORY_COLUMN_MAP = {
    "airline": "airline",
    "source_city": "source_city",
    "destination_city": "destination_city",
    "departure_time": "departure_time",
    "arrival_time": "arrival_time",
    "duration": "duration",
    "total_stops": "stops",
    "price": "price",
    "date": "journey_date",
}

ROUTE_SCHEMA = T.StructType(
    [
        T.StructField("source_airport", T.StringType()),
        T.StructField("source_city", T.StringType()),
        T.StructField("destination_airport", T.StringType()),
        T.StructField("destination_city", T.StringType()),
    ]
)

# The flat offers table written by the collection job, in column order.
OFFER_SCHEMA = T.StructType(
    [
        T.StructField("scrape_timestamp", T.TimestampType()),
        T.StructField("search_id", T.StringType()),
        T.StructField("source_airport", T.StringType()),
        T.StructField("destination_airport", T.StringType()),
        T.StructField("source_city", T.StringType()),
        T.StructField("destination_city", T.StringType()),
        T.StructField("route", T.StringType()),
        T.StructField("travel_date", T.DateType()),
        T.StructField("departure_datetime", T.TimestampNTZType()),
        T.StructField("arrival_datetime", T.TimestampNTZType()),
        T.StructField("departure_hour", T.IntegerType()),
        T.StructField("arrival_hour", T.IntegerType()),
        T.StructField("airline", T.StringType()),
        T.StructField("flight_number", T.StringType()),
        T.StructField("aircraft", T.StringType()),
        T.StructField("travel_class", T.StringType()),
        T.StructField("duration_minutes", T.IntegerType()),
        T.StructField("stops", T.IntegerType()),
        T.StructField("stop_airports", T.StringType()),
        T.StructField("price", T.LongType()),
        T.StructField("currency", T.StringType()),
        T.StructField("days_left", T.IntegerType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("is_holiday", T.BooleanType()),
        T.StructField("price_category", T.StringType()),
        T.StructField("previous_price", T.LongType()),
        T.StructField("price_change", T.LongType()),
        T.StructField("price_change_percent", T.DoubleType()),
        T.StructField("surge_flag", T.BooleanType()),
        T.StructField("cheapest_flag", T.BooleanType()),
    ]
)
