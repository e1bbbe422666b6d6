"""Fare model: encoding rules, split, held-out accuracy and reloading."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.sql import functions as F

from farelab.operators import model as ML
from farelab.plans import common as C
from farelab.plans import modeling


def test_unseen_category_encodes_as_zeros_and_order_matches_indexes(spark):
    # Made-up category values with ties in frequency.
    rows = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), ("b",)], "x string")
    pipe = Pipeline(stages=[
        StringIndexer(inputCols=["x"], outputCols=["i"], handleInvalid="keep", stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=["i"], outputCols=["v"], dropLast=True),
    ]).fit(rows)
    assert pipe.stages[0].labelsArray[0] == ["b", "c", "a"]
    idx = {r.value: r.category_index for r in ML.category_indexes(rows, ["x"]).collect()}
    assert idx == {"b": 0, "c": 1, "a": 2}
    unseen = pipe.transform(spark.createDataFrame([("z",), ("a",)], "x string")).collect()
    assert unseen[0].v.numNonzeros() == 0 and unseen[1].v.numNonzeros() == 1
    # The same encoding inside the fare pipeline's stages.
    stages = ML.regression_pipeline(["x"], []).getStages()[:2]
    enc = Pipeline(stages=stages).fit(rows).transform(spark.createDataFrame([("z",)], "x string")).first()
    assert enc.x__ohe.numNonzeros() == 0 and enc.x__ohe.size == 3


def test_trained_model_bounds_and_reload(spark, sf_dir, scratch):
    features = modeling.feature_table_job(spark, sf_dir, scratch)
    trained = modeling.train_regression(spark, features, ML.FARE_CATEGORICAL, ML.FARE_NUMERIC, scratch)
    m = trained.metrics.first()
    total = ML.complete_rows(features).count()
    assert m.train_rows + m.test_rows == total
    assert 0.19 <= m.test_rows / total <= 0.21
    assert m.r2 >= 0.5
    preds = spark.read.parquet(trained.predictions_path)
    std = preds.agg(F.stddev_pop("price")).first()[0]
    assert m.rmse < std
    train_range = (
        spark.read.parquet(f"{scratch}/split").filter("split = 'train'").agg(F.min("price"), F.max("price")).first()
    )
    lo, hi = preds.agg(F.min("predicted_price"), F.max("predicted_price")).first()
    assert train_range[0] <= lo and hi <= train_range[1]
    model = PipelineModel.load(trained.model_path)
    again = ML.predict(model, spark.read.parquet(f"{scratch}/split").filter("split = 'test'").drop("split"))
    cols = [*ML.FARE_CATEGORICAL, *ML.FARE_NUMERIC, "price", "predicted_price"]
    assert again.select(cols).exceptAll(preds.select(cols)).count() == 0
    same = again.groupBy(*ML.FARE_CATEGORICAL, *ML.FARE_NUMERIC).agg(F.countDistinct("predicted_price").alias("n"))
    assert same.filter("n > 1").count() == 0


def test_drift_reports_every_feature_and_both_periods(spark, sf_dir, scratch):
    rows = {(r.metric, r.name): r.value for r in modeling.model_drift(spark, sf_dir, scratch).collect()}
    assert {name for metric, name in rows if metric == "psi"} == set(ML.FARE_CATEGORICAL) | set(ML.FARE_NUMERIC)
    assert {name for metric, name in rows if metric == "rmse"} == {"baseline", "current"}
    assert all(v >= 0 for v in rows.values())


def test_booking_features_derivations(spark):
    import datetime as dt

    bookings = spark.createDataFrame(
        [("Acme", "alder", "Birch", 1, dt.datetime(2026, 3, 1, 23, 30), dt.date(2026, 3, 4), 90, 5000.0),
         (None, None, None, None, None, None, None, None)],
        "airline string, source_city string, destination_city string, stops int, booked_at timestamp,"
        " journey_date date, duration_minutes int, price double",
    )
    got = ML.booking_features(bookings).collect()
    assert (got[0].booking_hour, got[0].booking_slot, got[0].lead_days, got[0].journey_day, got[0].journey_month) == (
        23, "Night", 3, 4, 3)
    assert got[1].booking_slot is None and got[1].lead_days is None
    curve = ML.booking_lead_curve(bookings).collect()
    assert [(r.route, r.lead_days, r.bookings) for r in curve] == [("Alder-Birch", 3, 1)]


def test_feature_rows_keep_same_day_and_drop_past(spark, sf_dir):
    feats = ML.fare_features(C.silver(spark, sf_dir))
    assert feats.filter(F.col("days_to_departure") < 0).count() == 0
    assert feats.filter(F.col("days_to_departure") == 0).count() > 0


def test_rows_of_one_file_train_and_score_in_many_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(ML, "FEW_ROWS", 100)
    monkeypatch.setattr(ML, "ROWS_PER_TASK", 100)
    # Made-up fares in a single file.
    made = spark.range(2000).selectExpr("concat('A', id % 3) AS airline", "cast(id % 7 AS int) AS stops", "cast(100 * (id % 7) + id % 3 AS double) AS price")
    made.coalesce(1).write.parquet(f"{scratch}/fares")
    stored = spark.read.parquet(f"{scratch}/fares")
    spread = ML.spread_rows(stored, ["airline", "stops"])
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert stored.rdd.getNumPartitions() == 1 and sum(sizes) == 2000 and max(sizes) <= 110
    assert spread.exceptAll(stored).isEmpty() and stored.exceptAll(spread).isEmpty()
    assert ML.spread_rows(stored.limit(100), ["airline"]).rdd.getNumPartitions() == 1
    tasks = []
    fit = ML.RandomForestRegressor.fit
    monkeypatch.setattr(ML.RandomForestRegressor, "fit", lambda forest, rows: (tasks.append(rows.rdd.getNumPartitions()), fit(forest, rows))[1])
    model = ML.fit_regression(stored, ["airline"], ["stops"])
    assert tasks == [20] and ML.regression_metrics(ML.predict(model, spread)).first().r2 > 0.9
