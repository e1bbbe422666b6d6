"""Readers for the raw forms the fare sources arrive in.

Besides stored tables, fares arrive as a historical CSV file, as archived
JSON response files (``<scrape date>/<SRC_DST>/<name>.json``) and as broker
messages. Each reader returns a DataFrame in the shape the operators take.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelab.sources.schemas import FARE_HISTORY_COLUMN_MAP, MESSAGE_SCHEMA


def read_fare_csv(
    spark: SparkSession,
    path: str,
    column_map: dict[str, str] | None = None,
) -> DataFrame:
    """Read a fare CSV with a header, every column as text.

    ``column_map`` maps logical event fields to the file's physical column
    names; the result has a ``line_no`` (file order within each input split,
    unique) and the physical columns, ready for ``history_to_events``. A
    missing file raises; a missing mapped column raises naming it.
    """
    cmap = FARE_HISTORY_COLUMN_MAP if column_map is None else column_map
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    missing = sorted(p for p in cmap.values() if p not in raw.columns)
    if missing:
        raise ValueError(f"fare file lacks columns: {', '.join(missing)}")
    return raw.withColumn("line_no", F.monotonically_increasing_id() + 1)


def read_search_payloads(spark: SparkSession, root: str, streaming: bool = False) -> DataFrame:
    """Read archived response files, one row per file: path, content, size, time.

    Files are read whole (one JSON document each) from every folder under
    ``root``; ``path`` is relative to ``root`` so it keeps the
    ``<scrape date>/<SRC_DST>/<name>.json`` identity.
    """
    base = root.rstrip("/") + "/"
    if streaming:
        reader = (
            spark.readStream.format("text")
            .option("wholetext", True)
            .option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.json")
        )
    else:
        reader = (
            spark.read.format("text")
            .option("wholetext", True)
            .option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.json")
        )
    df = reader.load(root)
    full = F.col("_metadata.file_path")
    return df.select(
        F.regexp_replace(full, r"^.*?" + _literal(base.split("://")[-1]), "").alias("path"),
        F.col("_metadata.file_modification_time").alias("modification_time"),
        F.col("_metadata.file_size").alias("length"),
        F.col("value").alias("content"),
    )


def _literal(text: str) -> str:
    """Escape ``text`` for use inside a Java regular expression."""
    return r"\Q" + text + r"\E"


def read_fare_messages(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    options: dict | None = None,
    streaming: bool = True,
) -> DataFrame:
    """Broker messages with Kafka's columns, from Kafka or from stored files.

    ``fmt="kafka"`` subscribes with ``options`` (servers, topic; earliest
    offsets unless given); otherwise ``source`` is a folder of message files.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        reader = spark.readStream if streaming else spark.read
        return reader.format("kafka").options(**opts).load().select(*MESSAGE_SCHEMA.fieldNames())
    reader = (spark.readStream if streaming else spark.read).schema(MESSAGE_SCHEMA).options(**opts)
    return reader.format(fmt).load(source)
