"""Writers: layer tables, catalog registration, CSV exchange, partitioned
storage, the search-response archive and message publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Exact text forms for CSV exchange: microsecond instants with offset, text as
# it is (outer blanks, line breaks, doubled quotes), null apart from empty text.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "nullValue": "\\N",
    # A file with line breaks inside values is read by one task.
    "maxRecordsPerFile": "1000000",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=()) -> None:
    """Replace a table's rows and schema."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "delta":
        writer = writer.option("overwriteSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df``; others stay untouched.

    Rows are rebalanced by the partition columns first: adaptive execution
    groups each stored partition into few files, splits a skewed one (a hot
    route) across several tasks and merges small ones.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .format(fmt)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .save(path)
    )


def register_tables(
    spark: SparkSession,
    tables: list[tuple[str, str, str, str]],
    fmt: str = "parquet",
) -> DataFrame:
    """Create databases and external tables if absent; data stays in place.

    ``tables`` holds (layer, database, table_name, location). Returns one row
    per table with its row count read through the catalog. A rerun creates
    nothing and raises nothing; a table of that name at another location is an error.
    """
    rows = []
    for layer, database, name, location in tables:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` USING {fmt} LOCATION '{location}'"
        )
        described = spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`{name}`")
        stored = described.filter("col_name = 'Location'").first()["data_type"]
        if stored.split(":", 1)[-1].rstrip("/").lstrip("/") != location.split(":", 1)[-1].rstrip("/").lstrip("/"):
            raise ValueError(f"table {database}.{name} already exists at {stored}")
        rows.append(
            spark.table(f"`{database}`.`{name}`").agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def _replace_in_texts(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    texts = [f.name for f in df.schema if isinstance(f.dataType, StringType)]
    return df.withColumns({name: F.regexp_replace(F.col(f"`{name}`"), pattern, replacement) for name in texts})


def _with_marked_texts(df: DataFrame) -> DataFrame:
    """Texts that look like the null marker get one more backslash, which reading takes away."""
    return _replace_in_texts(df, r"^(\\+N)\z", r"\\$1")


def write_csv_export(df: DataFrame, path: str) -> None:
    """Export a table as CSV with a header row."""
    _with_marked_texts(df).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export back with its schema; a missing export is an empty table."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return _replace_in_texts(spark.read.schema(schema).options(**CSV_OPTIONS).csv(path), r"^\\(\\+N)\z", "$1")


def archive_payloads(archive: DataFrame, path: str) -> None:
    """Append responses partitioned by scrape date and route code.

    Rebalancing by the partition columns makes many responses share a file,
    while adaptive execution still splits a hot route over several tasks.
    """
    (
        archive.hint("rebalance", "scrape_date", "route_code")
        .write.mode("append")
        .partitionBy("scrape_date", "route_code")
        .parquet(path)
    )


def append_offers_csv(offers: DataFrame, path: str) -> None:
    """Append offers as CSV with header, one folder per scrape date."""
    (
        _with_marked_texts(offers).hint("rebalance", "scrape_date")
        .write.mode("append")
        .options(**CSV_OPTIONS)
        .partitionBy("scrape_date")
        .csv(path)
    )


def publish_messages(messages: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Publish key/value messages.

    ``fmt="kafka"`` sends them to a broker (``options`` carry the servers and
    topic); the default stores them as files with the same columns, which
    the message readers stream from.
    """
    if fmt == "kafka":
        messages.write.format("kafka").options(**(options or {})).save()
    else:
        messages.write.mode("append").format(fmt).save(target)
