"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farelab.sources.tables import run_dir


def table_store(spark: SparkSession, job: str) -> Callable[[DataFrame], DataFrame]:
    """A function that writes a frame under the shared folder and returns the frame read back.

    Reading a written table again needs none of the work that made it, also after an executor is lost.
    """
    folder, written = run_dir(spark, job), []

    def store(frame: DataFrame) -> DataFrame:
        written.append(f"{folder}/{len(written)}")
        frame.write.parquet(written[-1])
        return spark.read.schema(frame.schema).parquet(written[-1])

    return store
