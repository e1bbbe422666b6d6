"""Fares that came too late for the streams are brought into silver and gold."""

from __future__ import annotations

from pyspark.sql import functions as F
from farelab.operators import metrics as M
from farelab.streaming.repair import gold_corrections

COUNTED = ["window_start", "window_end", *M.WINDOW_KEYS, "fare_event_count", "min_price", "max_price"]


def _rounded(windows):
    return sorted(map(str, windows.select(*COUNTED, F.round("avg_price", 6), F.round("avg_duration", 6)).collect()))


def test_only_windows_with_other_fares_are_rewritten(spark):
    # Made-up fares on one route; the last one closes the windows of the others.
    rows = [("09:01", "X", 10.0), ("09:01", None, 30.0), ("12:00", "X", 50.0)]
    event = "to_timestamp('2026-03-01 ' || time || ':00') event_time", "airline", "'A' source_city", "'B' destination_city", "'A-B' route", "price", "1D duration"
    silver = spark.createDataFrame(rows, "time string, airline string, price double").selectExpr(*event)
    gold = M.route_price_windows(silver.where("event_time < '2026-03-01 12:00:00'"))
    assert gold_corrections(silver, gold).count() == 0
    missing = gold.where("airline = 'X'")
    assert {(r.airline, r.fare_event_count) for r in gold_corrections(silver, missing).collect()} == {(None, 1)}
    emptied = gold_corrections(silver.where("airline = 'X'"), gold).collect()
    assert [(r.airline, r.fare_event_count) for r in emptied] == [(None, 0)] * 3
