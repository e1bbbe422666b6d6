"""Jobs over small table folders built here: failures they must raise and
what they write."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from farelab.plans import fares, searches
from farelab.sources.schemas import FARE_HISTORY_SCHEMA, ROUTE_SCHEMA


def _history(spark, folder, rows):
    # Made-up historical fare lines.
    spark.createDataFrame(rows, FARE_HISTORY_SCHEMA).write.parquet(os.path.join(folder, "fare_history.parquet"))


def _line(n, src, dst):
    return (n, "Acme", src, dst, "Morning", "Night", "2.0", "zero", "4000", "2026-03-05", "AC-1", "Economy")


def test_replay_fails_naming_missing_cities_and_publishes_nothing(spark, scratch):
    data = os.path.join(scratch, "data")
    _history(spark, data, [_line(1, " alder", "BIRCH"), _line(2, "nan", "Cedar")])
    out = os.path.join(scratch, "out")
    with pytest.raises(ValueError, match="Dunmore, Elm"):
        fares.fare_replay_job(spark, data, required=["Elm", "Alder", "Dunmore", "Birch"], out_dir=out)
    assert not os.path.exists(out)


def test_replay_publishes_one_message_per_line(spark, scratch):
    data = os.path.join(scratch, "data")
    _history(spark, data, [_line(1, "Alder", "Birch"), _line(2, "Alder", "Birch"), _line(3, "Birch", "Alder")])
    out = os.path.join(scratch, "out")
    events = fares.fare_replay_job(spark, data, required=["Alder", "Birch"], limit=2, out_dir=out)
    assert sorted(r.line_no for r in events.collect()) == [1, 2]
    msgs = spark.read.parquet(os.path.join(out, "messages"))
    assert msgs.count() == 2
    assert {r.k for r in msgs.select(F.col("key").cast("string").alias("k")).collect()} == {"Alder-Birch"}


def test_validation_fails_on_empty_or_missing(spark, scratch):
    data = os.path.join(scratch, "data")
    _history(spark, data, [])
    with pytest.raises(ValueError):
        fares.dataset_validation_job(spark, data)
    with pytest.raises(Exception):
        fares.dataset_validation_job(spark, os.path.join(scratch, "absent"))


def test_routes_with_missing_values_are_rejected(spark, scratch):
    data = os.path.join(scratch, "data")
    spark.createDataFrame([("AAA", "Alder", "BBB", None)], ROUTE_SCHEMA).write.parquet(
        os.path.join(data, "routes.parquet"))
    with pytest.raises(ValueError):
        searches.read_routes(spark, data)


def test_search_plan_edges(spark, scratch):
    data = os.path.join(scratch, "data")
    spark.createDataFrame([("AAA", "Alder", "BBB", "Birch")] * 2, ROUTE_SCHEMA).write.parquet(
        os.path.join(data, "routes.parquet"))
    assert searches.search_plan(spark, data, days_count=0).count() == 0
    plan = searches.search_plan(spark, data, days_count=3)
    assert plan.count() == 6 and plan.select("outbound_date").distinct().count() == 3
