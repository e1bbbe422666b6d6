"""Exact exchange: complete JSON objects, CSV exports, registered tables, resumed alerts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farelab.functions.json import accept_repeated_keys, is_object, parse_object
from farelab.plans import searches
from farelab.sources import sinks
from farelab.sources.tables import with_scalars

# Made-up payloads: complete objects, then damaged ones.
WHOLE = ['{"event_id":"a","price":5}', ' {"a":{"b":[1]}} \n', '{"a":1,"a":2}', '{"a":{"b":1,"b":2}}']
BROKEN = ['{"a":1} x', '{"a":1} {"b":2}', '{"a":1} x}', '{"a":1}] {"b":2}', '{"a":1}, {"b":2}', '{"a":1', "[1]", "", "5", None]


def test_only_one_complete_object_is_read(spark):
    rows = spark.createDataFrame([(k, x) for k, x in enumerate(WHOLE + BROKEN)], "k int, text string")
    got = accept_repeated_keys(rows).select("k", is_object(F.col("text")).alias("whole"), parse_object(F.col("text")).isNotNull().alias("parsed")).orderBy("k").collect()
    assert [r.whole for r in got] == [True] * len(WHOLE) + [False] * len(BROKEN)
    assert [r.parsed for r in got] == [True] * len(WHOLE) + [False] * len(BROKEN)


def test_csv_export_reads_back_the_same_rows(spark, scratch):
    # Made-up texts with everything that CSV can spoil.
    texts = [" a ", 'say "hi"', "back\\slash", "two\nlines", "", None, "a,b", "\t", "ü", "\\N", "\\\\N", "\\N\n", "N"]
    df = spark.createDataFrame([(k, x) for k, x in enumerate(texts)], "k int, text string")
    sinks.write_csv_export(df, f"{scratch}/csv")
    back = sinks.read_csv_export(spark, f"{scratch}/csv", df.schema).orderBy("k").collect()
    assert [r.text for r in back] == texts


def test_scalars_must_be_one_row(spark):
    with pytest.raises(Exception, match="single row"):
        with_scalars(spark.range(3), spark.range(2).withColumnRenamed("id", "x")).collect()


def test_search_options_can_be_set(spark, sf_dir):
    assert {r.currency for r in searches.search_plan(spark, sf_dir, currency="EUR").select("currency").collect()} == {"EUR"}
    with pytest.raises(ValueError):
        searches.search_plan(spark, sf_dir, colour="red")
