"""Reading stored tables and choosing where a job writes.

Tables live in one folder as ``<name>.parquet`` (a file or a folder of
parts). Jobs that write keep their output, checkpoints and models under the
shared folder the session names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Batch read of one stored table, optionally with an explicit schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, schema: StructType, max_files: int | None = None
):
    """Streaming read of one stored table; new files become new micro-batches."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return reader.parquet(path)
    # A single-file table: stream its folder, restricted to that file.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local-mode session without either gets a fresh private folder, because a
    machine-local folder is not visible to executors on a cluster.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        ctx_dir = spark.sparkContext.getCheckpointDir()
        base = ctx_dir or None
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="farelab-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/farelab/{job}-{uuid.uuid4().hex[:12]}"


def with_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row of ``df``.

    The one-row side is broadcast and joined on a constant key, so this is a
    hash join against a single row, not a pairing of two tables. More than
    one row is an error.
    """
    key = "_scalar_key"
    rows = scalars.agg(F.collect_list(F.struct("*")).alias("rows")).filter(F.size("rows") > 0)
    only = F.when(F.size("rows") == 1, F.get("rows", F.lit(0))).otherwise(F.raise_error("expected a single row"))
    single = rows.select(only.alias("row")).select("row.*", F.lit(1).alias(key))
    return df.withColumn(key, F.lit(1)).join(F.broadcast(single), key).drop(key)
