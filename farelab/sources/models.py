"""A versioned store for fitted pipelines.

Each fit is saved to its own folder and recorded in an append-only index;
the latest entry for a name is the current model. Publishing a new fit
replaces the current model without deleting earlier ones, and a reader never
sees a half-written model because the index row is added only after saving.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelab.sources.sinks import path_exists
from farelab.sources.tables import shared_dir


def registry_dir(spark: SparkSession) -> str:
    """The model store under the session's shared folder."""
    return f"{shared_dir(spark)}/farelab/models"


def predictions_path(model_path: str) -> str:
    """Where the test predictions of a published model are stored."""
    return f"{model_path}-test-predictions"


def publish_model(
    spark: SparkSession, model: PipelineModel, name: str, registry: str | None = None, predictions: DataFrame | None = None
) -> str:
    """Save ``model``, and its test ``predictions``, as the new current version of ``name``; return its path."""
    root = registry or registry_dir(spark)
    path = f"{root}/{name}/{uuid.uuid4().hex}"
    model.write().save(path)
    if predictions is not None:
        predictions.write.parquet(predictions_path(path))
    spark.createDataFrame([(name, path)], "name string, path string").withColumn(
        "published_at", F.current_timestamp()
    ).write.mode("append").parquet(f"{root}/_index")
    return path


def latest_model_path(spark: SparkSession, name: str, registry: str | None = None) -> str:
    """Path of the current version of ``name`` (one row read from the index)."""
    root = registry or registry_dir(spark)
    if not path_exists(spark, f"{root}/_index"):
        raise FileNotFoundError(f"no model named {name} has been published")
    row = (
        spark.read.parquet(f"{root}/_index")
        .filter(F.col("name") == name)
        .agg(F.max_by("path", "published_at").alias("path"))
        .first()
    )
    if row is None or row.path is None:
        raise FileNotFoundError(f"no model named {name} has been published")
    return row.path


def load_latest_model(spark: SparkSession, name: str, registry: str | None = None) -> PipelineModel:
    """Load the current version of model ``name``."""
    return PipelineModel.load(latest_model_path(spark, name, registry))
