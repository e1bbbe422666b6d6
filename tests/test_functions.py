"""Column helpers: text, calendar, leg times, prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farelab.functions.calendar import hour_slot, lead_bucket, utc_date, utc_hour
from farelab.functions.prices import is_positive_finite, price_band, variant_price
from farelab.functions.text import clean_text, join_route, standard_city
from farelab.functions.times import parse_leg_time


def test_clean_text_and_cities(spark):
    df = spark.createDataFrame(
        [("  new DELHI\t",), ("nan",), ("Nan",), ("   ",), (None,), ("port-alder",)], "c string"
    )
    got = [r[0] for r in df.select(standard_city(F.col("c"))).collect()]
    assert got == ["New Delhi", None, None, None, None, "Port-alder"]
    assert [r[0] for r in df.select(clean_text(F.col("c"))).collect()][:2] == ["new DELHI", None]


def test_join_route_skips_null_side(spark):
    df = spark.createDataFrame([("A", "B"), ("A", None), (None, None)], "s string, d string")
    got = [r[0] for r in df.select(join_route(F.col("s"), F.col("d"))).collect()]
    assert got == ["A-B", "A", None]


def test_leg_time_formats(spark):
    day = dt.date(2026, 3, 1)
    texts = [
        "2026-03-01 18:05", "2026-3-1 6:05 PM", "18:05", "6:05 pm", "2026-03-01 12:00 am",
        "", None, "24:05", "2026-03-01T18:05", "2026-02-30 10:00", "13:05 PM",
    ]
    df = spark.createDataFrame([(t, day) for t in texts], "t string, d date")
    got = [r[0] for r in df.select(parse_leg_time(F.col("t"), F.col("d"))).collect()]
    want = dt.datetime(2026, 3, 1, 18, 5)
    assert got[:4] == [want] * 4
    assert got[4] == dt.datetime(2026, 3, 1, 0, 0)
    assert got[5:] == [None] * 6


def test_bare_time_never_rolls_over(spark):
    df = spark.createDataFrame([("1:30", dt.date(2026, 3, 1))], "t string, d date")
    assert df.select(parse_leg_time(F.col("t"), F.col("d"))).first()[0] == dt.datetime(2026, 3, 1, 1, 30)


def test_variant_price_rules(spark):
    docs = [
        '{"p": 4200}', '{"p": 4200.9}', '{"p": "\\u20b94,200"}', '{"p": "-4200"}',
        '{"p": "4,200.50"}', '{"p": "n/a"}', '{}', '{"p": null}', '{"p": -4138.9}',
    ]
    df = spark.createDataFrame([(d,) for d in docs], "j string")
    got = [
        r[0]
        for r in df.select(variant_price(F.try_variant_get(F.parse_json("j"), "$.p", "variant"))).collect()
    ]
    assert got == [4200, 4200, 4200, 4200, 420050, None, None, None, -4138]


def test_price_band_edges(spark):
    df = spark.createDataFrame([(5000,), (5001,), (10000,), (10001,), (None,)], "p long")
    got = [r[0] for r in df.select(price_band(F.col("p"))).collect()]
    assert got == ["low", "medium", "medium", "high", None]


def test_positive_finite(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (-1.0,), (None,), (float("nan"),), (float("inf"),)], "x double")
    got = [r[0] for r in df.select(F.coalesce(is_positive_finite(F.col("x")), F.lit(False))).collect()]
    assert got == [True, False, False, False, False, False]


def test_slots_and_buckets(spark):
    df = spark.createDataFrame([(h,) for h in (0, 4, 5, 11, 12, 16, 17, 20, 21, 23)], "h int")
    got = [r[0] for r in df.select(hour_slot(F.col("h"))).collect()]
    assert got == ["Late Night", "Late Night", "Morning", "Morning", "Afternoon", "Afternoon",
                   "Evening", "Evening", "Night", "Night"]
    days = spark.createDataFrame([(d,) for d in (0, 3, 4, 7, 8, 14, 15, 30, 31, -1)], "d int")
    got = [r[0] for r in days.select(lead_bucket(F.col("d"))).collect()]
    assert got == ["0-3", "0-3", "4-7", "4-7", "8-14", "8-14", "15-30", "15-30", "31+", None]


def test_utc_helpers_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.sql("select timestamp'2026-03-01 23:30:00+00:00' as t")
        row = df.select(utc_date(F.col("t")), utc_hour(F.col("t"))).first()
        assert row[0] == dt.date(2026, 3, 1) and row[1] == 23
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
