"""Fare events: broker messages to bronze, bronze to silver, and replay.

Bronze keeps every message with its 13 event fields expanded. Silver keeps
valid events, one row per ``event_id``, with standardised cities, a rebuilt
route and a parsed travel date.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelab.functions.calendar import iso_date
from farelab.functions.json import accept_repeated_keys, is_complete, json_number, json_text, object_items
from farelab.functions.prices import is_positive_finite
from farelab.operators.shaping import evaluate_once
from farelab.functions.text import capitalize_words, clean_text, join_route, standard_city
from farelab.sources.schemas import (
    BRONZE_SCHEMA,
    EVENT_COLUMNS,
    EVENT_SCHEMA,
    FARE_HISTORY_COLUMN_MAP,
    SILVER_SCHEMA,
)


def bronze_events(messages: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Expand broker messages into bronze rows; nothing is dropped.

    Key and value are decoded as UTF-8; the value is read as a JSON object
    with the fixed event schema, so an absent or wrongly typed field is NULL
    and a payload that is not one complete object gives NULL in every field.
    """
    stamp = ingested_at if ingested_at is not None else F.current_timestamp()
    decoded = accept_repeated_keys(messages).select(
        F.col("key").cast("string").alias("kafka_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("kafka_timestamp"),
    )
    parsed = evaluate_once(decoded, "e", object_items(F.col("payload"), EVENT_COLUMNS))
    # Checked once for all fields, not once in each.
    whole = evaluate_once(parsed, "event", F.when(is_complete(F.col("e"), F.col("payload")), F.get("e", F.lit(0))))
    event = F.col("event")
    numbers = [f.name for f in EVENT_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)]
    fields = {c: json_number(event[c]) if c in numbers else json_text(event[c]) for c in EVENT_COLUMNS}
    fields["event_time"] = instant_with_offset(fields["event_time"])
    # What decides on validity is read once, not again for each condition of a filter.
    checked = ("event_id", *numbers)
    read = evaluate_once(whole, "checked", F.struct(*[fields[c].alias(c) for c in checked]))
    fields |= {c: F.col("checked")[c] for c in checked}
    return read.select(
        "kafka_key",
        "payload",
        "kafka_timestamp",
        *[fields[c].alias(c) for c in EVENT_COLUMNS],
        stamp.alias("bronze_ingested_at"),
    )


def instant_with_offset(text: Column) -> Column:
    """An ISO-8601 instant that ends in 'Z' or an offset such as '+05:30';
    a time without an offset, or anything unparsable, is NULL. The result
    does not depend on the session time zone."""
    return F.when(text.rlike(r"(Z|[+-]\d{2}:\d{2})$"), F.try_to_timestamp(text))


def is_valid_fare() -> Column:
    """Silver validity: an event id, and finite positive price and duration."""
    return (
        F.col("event_id").isNotNull()
        & is_positive_finite(F.col("price"))
        & is_positive_finite(F.col("duration"))
    )


def valid_fares(bronze: DataFrame) -> DataFrame:
    """Bronze rows that may enter silver."""
    return bronze.filter(is_valid_fare())


def standardize_fares(df: DataFrame, updated_at: Column | None = None) -> DataFrame:
    """Capitalise cities per word (no trimming), rebuild route, parse the date."""
    src = capitalize_words(F.col("source_city"))
    dst = capitalize_words(F.col("destination_city"))
    stamp = updated_at if updated_at is not None else F.current_timestamp()
    out = df.withColumns(
        {
            "source_city": src,
            "destination_city": dst,
            "route": join_route(src, dst),
            "travel_date": iso_date(F.col("date")),
            "silver_updated_at": stamp,
        }
    )
    return out.select(*SILVER_SCHEMA.fieldNames())


def dedup_events(df: DataFrame, *ties: str) -> DataFrame:
    """One row per ``event_id``: the earliest ``event_time``, then smallest payload, then lowest ``ties`` columns.

    ``row_number() = 1`` lets Spark cut each id's rows to one before the
    shuffle (a partial window group limit), so re-delivered copies cost little.
    """
    w = Window.partitionBy("event_id").orderBy(
        F.col("event_time").asc_nulls_last(), F.col("payload").asc_nulls_last(), *(F.col(c).asc_nulls_last() for c in ties)
    )
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def silver_events(bronze: DataFrame, updated_at: Column | None = None) -> DataFrame:
    """Batch silver: validate, then deduplicate, then standardise."""
    return standardize_fares(dedup_events(valid_fares(bronze)), updated_at)


def fare_messages_to_silver(messages: DataFrame) -> DataFrame:
    """Batch silver straight from broker messages."""
    return silver_events(bronze_events(messages))


def history_to_events(
    history: DataFrame,
    column_map: dict[str, str] | None = None,
    source_tag: str = "csv_replay",
    event_time: Column | None = None,
) -> DataFrame:
    """Convert lines of the historical fare file into fare events.

    Text is stripped and empty or "nan" values become NULL; cities are
    capitalised per word; the route joins them with "-". ``event_id`` is a
    hash of the line number, so a rerun gives the same ids. ``key`` is the
    route, as published.
    """
    cmap = dict(FARE_HISTORY_COLUMN_MAP if column_map is None else column_map)
    missing = [logical for logical, physical in cmap.items() if physical not in history.columns]
    if missing:
        raise ValueError(f"fare file lacks columns for: {', '.join(sorted(missing))}")

    def text(field: str) -> Column:
        return clean_text(F.col(cmap[field]))

    src = standard_city(F.col(cmap["source_city"]))
    dst = standard_city(F.col(cmap["destination_city"]))
    route = join_route(src, dst)
    stamp = event_time if event_time is not None else F.current_timestamp()
    return history.select(
        F.col("line_no"),
        route.alias("key"),
        F.sha2(F.concat(F.lit("fare-line:"), F.col("line_no").cast("string")), 256)
        .substr(1, 32)
        .alias("event_id"),
        stamp.alias("event_time"),
        text("airline").alias("airline"),
        src.alias("source_city"),
        dst.alias("destination_city"),
        text("departure_time").alias("departure_time"),
        text("arrival_time").alias("arrival_time"),
        text("duration").try_cast("double").alias("duration"),
        text("total_stops").alias("total_stops"),
        route.alias("route"),
        text("date").alias("date"),
        text("price").try_cast("double").alias("price"),
        F.lit(source_tag).alias("ingestion_source"),
    )


def events_to_messages(events: DataFrame, timestamp: Column | None = None) -> DataFrame:
    """Encode events as broker messages: key = route, value = event JSON.

    Instants are written with microseconds and an explicit offset so that
    ``bronze_events`` reads them back exactly.
    """
    value = F.to_json(
        F.struct(*[F.col(c) for c in EVENT_COLUMNS]),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    )
    return events.select(
        F.col("route").cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        (timestamp if timestamp is not None else F.current_timestamp()).alias("timestamp"),
    )


def merge_events(*frames: DataFrame) -> DataFrame:
    """Union fare events from several sources by column name.

    Each frame needs the 13 event fields (extra columns are dropped); the
    result keeps every row, so the same event from two sources stays twice
    until silver deduplicates by ``event_id``.
    """
    out = None
    for f in frames:
        part = f.select(*[F.col(c).cast(t) for c, t in ((fld.name, fld.dataType) for fld in EVENT_SCHEMA.fields)])
        out = part if out is None else out.unionByName(part)
    return out


def limit_lines(history: DataFrame, n: int, order_by: Iterable[str] = ("line_no",)) -> DataFrame:
    """The ``n`` first lines in file order; ``n <= 0`` keeps every line."""
    if n <= 0:
        return history
    return history.orderBy(*order_by).limit(n)


__all__ = [
    "BRONZE_SCHEMA",
    "bronze_events",
    "dedup_events",
    "events_to_messages",
    "fare_messages_to_silver",
    "history_to_events",
    "is_valid_fare",
    "limit_lines",
    "merge_events",
    "silver_events",
    "standardize_fares",
    "valid_fares",
]
