"""Model jobs: feature table, split, training, scoring, drift."""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelab.functions.calendar import hour_slot, utc_date
from farelab.functions.text import capitalize_words
from farelab.operators import model as ML
from farelab.operators.offers import offers_to_events
from farelab.operators.pricing import normalize_currency
from farelab.operators.schedule import dated_flights
from farelab.plans import common as C
from farelab.sources import sinks
from farelab.sources.schemas import FEATURE_SCHEMA
from farelab.sources.models import latest_model_path, predictions_path, publish_model
from farelab.sources.tables import run_dir, with_scalars


# Names of the published models in the model store.
FARE_MODEL = "fare_price_forest"
BOOKING_MODEL = "booking_price_forest"


@dataclass(frozen=True)
class TrainedModel:
    """Where a training run stored its outputs, and its metrics row."""

    model_path: str
    predictions_path: str
    metrics: DataFrame


def feature_table_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the model feature table from a silver snapshot (overwrite)."""
    path = f"{out_dir or run_dir(spark, 'features')}/gold_features"
    sinks.overwrite_table(ML.fare_features(C.silver(spark, data_dir)), path)
    return spark.read.schema(FEATURE_SCHEMA).parquet(path)


def train_regression(
    spark: SparkSession,
    rows: DataFrame,
    categorical,
    numeric,
    out_dir: str,
    model_name: str | None = None,
) -> TrainedModel:
    """Drop incomplete rows, split 80/20 by hash, fit, score test rows.

    The labelled rows are written once so the several passes of fitting do
    not recompute their lineage; encoders are fitted on training rows only.
    With ``model_name`` the fit is published as the current model of that
    name in the model store; otherwise it is kept in ``out_dir`` only.
    """
    clean = ML.complete_rows(rows.select(*categorical, *numeric, "price"))
    split_path = f"{out_dir}/split"
    ML.train_test_split(clean).write.mode("overwrite").parquet(split_path)
    labelled = spark.read.parquet(split_path)
    train = labelled.filter(F.col("split") == "train").drop("split")
    test = labelled.filter(F.col("split") == "test").drop("split")
    model = ML.fit_regression(train, categorical, numeric)
    tested = ML.predict(model, ML.spread_rows(test, [*categorical, *numeric]))
    if model_name:
        model_path = publish_model(spark, model, model_name, predictions=tested)
        pred_path = predictions_path(model_path)
    else:
        model_path, pred_path = f"{out_dir}/model", f"{out_dir}/test_predictions"
        model.write().save(model_path)
        tested.write.mode("overwrite").parquet(pred_path)
    predictions = spark.read.parquet(pred_path)
    counts = labelled.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
    )
    metrics = with_scalars(ML.regression_metrics(predictions), counts)
    return TrainedModel(model_path, pred_path, metrics)


def fare_model_name(data_dir: str) -> str:
    """Name of the fare model that is trained on the tables in ``data_dir``."""
    return f"{FARE_MODEL}-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:10]}"


def fit_fare_model(spark: SparkSession, data_dir: str, out_dir: str | None) -> TrainedModel:
    """Build the feature table, train the fare forest and publish it."""
    out = out_dir or run_dir(spark, "fare_model")
    features = feature_table_job(spark, data_dir, out)
    return train_regression(
        spark, features, ML.FARE_CATEGORICAL, ML.FARE_NUMERIC, out, model_name=fare_model_name(data_dir)
    )


def current_fare_model(spark: SparkSession, data_dir: str) -> str:
    """Path of the saved fare model of ``data_dir``; trains one only if there is none."""
    try:
        return latest_model_path(spark, fare_model_name(data_dir))
    except FileNotFoundError:
        return fit_fare_model(spark, data_dir, None).model_path


def price_model_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train the fare forest; one row of rmse, r2, train_rows, test_rows."""
    return fit_fare_model(spark, data_dir, out_dir).metrics.select("rmse", "r2", "train_rows", "test_rows")


def fare_scoring_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every complete feature row with the current saved fare model."""
    out = out_dir or run_dir(spark, "fare_scoring")
    model = PipelineModel.load(current_fare_model(spark, data_dir))
    clean = ML.complete_rows(feature_table_job(spark, data_dir, out))
    scored_path = f"{out}/scored"
    features = [*ML.FARE_CATEGORICAL, *ML.FARE_NUMERIC]
    ML.predict(model, ML.spread_rows(clean, features)).write.mode("overwrite").parquet(scored_path)
    return spark.read.parquet(scored_path)


def prediction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted mean fare per airline over the held-out rows of the saved fare model."""
    return ML.prediction_sample(spark.read.parquet(predictions_path(current_fare_model(spark, data_dir))))


def prediction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every held-out row of the saved fare model with its features, price and predicted price."""
    predictions = spark.read.parquet(predictions_path(current_fare_model(spark, data_dir)))
    return predictions.select(*ML.FARE_CATEGORICAL, *ML.FARE_NUMERIC, "price", "predicted_price")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete feature rows labelled 'train' or 'test'."""
    features = ML.fare_features(C.silver(spark, data_dir))
    return ML.train_test_split(ML.complete_rows(features))


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of each category value of the five categorical features."""
    features = ML.complete_rows(ML.fare_features(C.silver(spark, data_dir)))
    return ML.category_indexes(features, ML.FARE_CATEGORICAL)


def booking_price_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fare forest on booking-history features; one metrics row."""
    out = out_dir or run_dir(spark, "booking_model")
    feats = ML.booking_features(C.table(spark, data_dir, "bookings"))
    cols = [*ML.BOOKING_CATEGORICAL, *ML.BOOKING_NUMERIC, "price"]
    usable = ML.complete_rows(feats.select(*cols)).filter(F.col("lead_days") >= 0)
    trained = train_regression(
        spark, usable, ML.BOOKING_CATEGORICAL, ML.BOOKING_NUMERIC, out, model_name=BOOKING_MODEL
    )
    return trained.metrics.select("rmse", "r2", "train_rows", "test_rows")


def model_drift(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feature stability and model error of a current period against a baseline.

    The baseline is the events before the median UTC event date, the current
    period the rest. A forest fitted on the baseline's training split scores
    the baseline's test split and the whole current period. Rows:
    ('psi', feature, index) per feature and ('rmse', period, error) per period.
    """
    out = out_dir or run_dir(spark, "drift")
    feats = ML.complete_rows(ML.fare_features(C.silver(spark, data_dir), keep_event_date=True))
    feats.write.mode("overwrite").parquet(f"{out}/features")
    feats = spark.read.parquet(f"{out}/features")
    cutoff = feats.agg(
        F.percentile_approx(F.unix_date("event_date"), 0.5, 10_000).alias("_cut")
    )
    tagged = with_scalars(feats, cutoff).withColumn(
        "period", F.when(F.unix_date("event_date") < F.col("_cut"), "baseline").otherwise("current")
    ).drop("_cut", "event_date")
    base = tagged.filter(F.col("period") == "baseline").drop("period")
    cur = tagged.filter(F.col("period") == "current").drop("period")
    trained = train_regression(spark, base, ML.FARE_CATEGORICAL, ML.FARE_NUMERIC, f"{out}/baseline")
    model = PipelineModel.load(trained.model_path)
    base_err = ML.regression_metrics(spark.read.parquet(trained.predictions_path)).select(
        F.lit("rmse").alias("metric"), F.lit("baseline").alias("name"), F.col("rmse").alias("value")
    )
    cur_err = ML.regression_metrics(ML.predict(model, cur)).select(
        F.lit("rmse").alias("metric"), F.lit("current").alias("name"), F.col("rmse").alias("value")
    )
    psi = ML.population_stability(base, cur, ML.FARE_CATEGORICAL, ML.FARE_NUMERIC).select(
        F.lit("psi").alias("metric"), F.col("feature").alias("name"), F.col("psi").alias("value")
    )
    return psi.unionByName(base_err).unionByName(cur_err)


def model_backtest_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Error of a fare model per month of events, trained on all earlier months.

    The features are stored by month, so each training reads the months it needs. Only the list of
    months comes to the driver.
    """
    out = out_dir or run_dir(spark, "backtest")
    features = ML.complete_rows(ML.fare_features(C.silver(spark, data_dir), keep_event_date=True))
    months = features.withColumn("month", F.trunc("event_date", "month")).drop("event_date")
    sinks.write_partitions(months, f"{out}/features", ["month"])
    stored = spark.read.schema(months.schema).parquet(f"{out}/features")
    counts = stored.groupBy("month").agg(F.count(F.lit(1)).alias("rows")).orderBy("month").collect()
    earlier, tested = 0, []
    for month, rows in counts:
        if earlier:
            model = ML.fit_regression(stored.where(F.col("month") < F.lit(month)), ML.FARE_CATEGORICAL, ML.FARE_NUMERIC)
            test = ML.spread_rows(stored.where(F.col("month") == F.lit(month)).drop("month"), [*ML.FARE_CATEGORICAL, *ML.FARE_NUMERIC])
            ML.predict(model, test).write.parquet(f"{out}/predictions/test_month={month}")
            tested.append((month, earlier, rows))
        earlier += rows
    sizes = spark.createDataFrame(tested, "test_month date, train_rows bigint, test_rows bigint")
    if not tested:
        return sizes.select("*", F.lit(None).cast("double").alias("rmse"), F.lit(None).cast("double").alias("r2"))
    predictions = spark.read.parquet(f"{out}/predictions")
    return sizes.join(ML.regression_metrics(predictions, by=["test_month"]), "test_month")


def offer_deals_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collected offers with the fare that the saved model expects and the gap to it in percent; cheap offers lie below zero."""
    keep = (
        "scrape_timestamp", "airline", "flight_number", "departure_id", "arrival_id",
        "departure_hour", "arrival_hour", "duration_minutes", "stops", "travel_date",
    )
    rupees = normalize_currency(C.offer_table(spark, data_dir), C.table(spark, data_dir, "fx_rates"), keep=keep)
    offers = offers_to_events(rupees, C.table(spark, data_dir, "city_aliases"), keep=("flight_number", "travel_date", "price_inr"))
    features = offers.withColumns(
        {
            "source_city": capitalize_words(F.col("source_city")),
            "destination_city": capitalize_words(F.col("destination_city")),
            **ML.travel_features(F.col("travel_date"), utc_date(F.col("event_time"))),
        }
    )
    usable = ML.complete_rows(features, [*ML.FARE_CATEGORICAL, *ML.FARE_NUMERIC]).where("price_inr > 0 and duration > 0 and days_to_departure >= 0")
    path = f"{out_dir or run_dir(spark, 'deals')}/offers"
    gap = 100 * (F.col("price_inr") - F.col("predicted_price")) / F.col("predicted_price")
    ML.predict(PipelineModel.load(current_fare_model(spark, data_dir)), usable).select(
        "event_id", "airline", "flight_number", "source_city", "destination_city", "travel_date", "departure_time", "total_stops",
        "duration", "days_to_departure", "price_inr", "predicted_price", gap.alias("price_gap_percent"),
    ).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fare_forecast_job(
    spark: SparkSession, data_dir: str, run_date: dt.date = dt.date(2026, 6, 1), days: int = 7, out_dir: str | None = None
) -> DataFrame:
    """Predict the fare of every scheduled flight on the ``days`` after ``run_date`` with the saved fare model.

    A flight takes as long as direct events between its cities do on average; without any it is left out.
    """
    cities = ("source_city", "destination_city")
    times = C.silver(spark, data_dir).where("total_stops = 'zero'").groupBy(*cities).agg(F.avg("duration").alias("duration"))
    flights = dated_flights(C.table(spark, data_dir, "flight_schedule"), run_date, days).join(times, list(cities))
    features = flights.withColumns(
        {
            "departure_time": hour_slot(F.col("departure_hour")),
            "total_stops": F.lit("zero"),
            **ML.travel_features(F.col("travel_date"), F.lit(run_date)),
        }
    )
    path = f"{out_dir or run_dir(spark, 'forecast')}/fares"
    ML.predict(PipelineModel.load(current_fare_model(spark, data_dir)), features).select(
        "airline", "flight_number", *cities, "departure_hour", "travel_date", "departure_time", "duration", "days_to_departure", "predicted_price"
    ).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
