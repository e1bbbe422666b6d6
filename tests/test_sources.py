"""Raw-form readers and writers: CSV fare file, response files, messages,
CSV exchange, partitioned storage and catalog registration."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from farelab.functions.prices import variant_price
from farelab.operators import events as E
from farelab.operators import offers as O
from farelab.sources import readers, sinks
from farelab.sources.schemas import GOLD_DAILY_SCHEMA, MESSAGE_SCHEMA


def test_read_fare_csv_and_replay(spark, scratch):
    # A made-up fare file with the physical column names.
    path = os.path.join(scratch, "fares.csv")
    with open(path, "w") as fh:
        fh.write("airline,source_city,destination_city,departure_time,arrival_time,duration,stops,price,journey_date\n")
        fh.write("Acme, alder ,birch,Morning,Night,2.5,zero,4000,2026-03-05\n")
        fh.write("Bolt,nan,Birch,Morning,Night,x,one,,2026-03-06\n")
    fares = readers.read_fare_csv(spark, path)
    events = {r.airline: r for r in E.history_to_events(fares).collect()}
    assert events["Acme"].route == "Alder-Birch" and events["Acme"].price == 4000.0
    assert events["Bolt"].source_city is None and events["Bolt"].duration is None
    assert fares.select("line_no").distinct().count() == 2


def test_read_search_payloads_from_files(spark, scratch):
    root = os.path.join(scratch, "archive")
    folder = os.path.join(root, "2026-03-01", "AAA_BBB")
    os.makedirs(folder)
    # A made-up response file.
    doc = {"search_metadata": {"id": "s1", "created_at": "2026-03-01 10:00:00 UTC"},
           "search_parameters": {"departure_id": "AAA", "arrival_id": "BBB", "outbound_date": "2026-03-05",
                                 "currency": "INR"},
           "best_flights": [{"flights": [{"departure_airport": {"id": "AAA", "time": "8:00"},
                                          "arrival_airport": {"id": "BBB", "time": "9:00"},
                                          "flight_number": "A1"}], "price": 100}]}
    with open(os.path.join(folder, "2026-03-05_20260301T100000Z_s1.json"), "w") as fh:
        json.dump(doc, fh, indent=2)
    files = readers.read_search_payloads(spark, root)
    row = files.first()
    assert row.path == "2026-03-01/AAA_BBB/2026-03-05_20260301T100000Z_s1.json"
    offer = O.offers(files).first()
    assert (offer.price, offer.flight_number, offer.departure_datetime) == (100, "A1", dt.datetime(2026, 3, 5, 8, 0))


def test_message_files_round_trip(spark, scratch):
    events = spark.createDataFrame(
        [("e1", dt.datetime(2026, 3, 1, 10, 0, 0, 123456), "Acme", "Alder", "Birch", "Alder-Birch", 1.5, 99.0)],
        "event_id string, event_time timestamp, airline string, source_city string, destination_city string,"
        " route string, duration double, price double",
    )
    full = E.merge_events(events.select("*", *[F.lit(None).cast("string").alias(c) for c in
                                              ("departure_time", "arrival_time", "total_stops", "date",
                                               "ingestion_source")]))
    target = os.path.join(scratch, "messages")
    sinks.publish_messages(E.events_to_messages(full), target)
    msgs = readers.read_fare_messages(spark, target, streaming=False)
    b = E.bronze_events(msgs.select(*MESSAGE_SCHEMA.fieldNames())).first()
    assert b.kafka_key == "Alder-Birch" and b.event_time == dt.datetime(2026, 3, 1, 10, 0, 0, 123456)
    assert b.price == 99.0


def test_csv_exchange_round_trip_and_missing(spark, scratch):
    daily = spark.createDataFrame(
        [(dt.date(2026, 3, 5), "Acme", "Alder", "Birch", "Alder-Birch", 3, 1234.5678901234, 0.1 + 0.2)],
        GOLD_DAILY_SCHEMA,
    )
    path = os.path.join(scratch, "daily")
    sinks.write_csv_export(daily, path)
    back = sinks.read_csv_export(spark, path, GOLD_DAILY_SCHEMA)
    assert back.collect() == daily.collect()
    empty = sinks.read_csv_export(spark, os.path.join(scratch, "absent"), GOLD_DAILY_SCHEMA)
    assert empty.count() == 0 and empty.schema == GOLD_DAILY_SCHEMA


def test_partitions_replace_only_touched(spark, scratch):
    rows = spark.createDataFrame(
        [(dt.date(2026, 3, 1), "R", 1), (dt.date(2026, 3, 2), "R", 2), (None, "R", 3)],
        "travel_date date, route string, v int",
    )
    path = os.path.join(scratch, "parts")
    sinks.write_partitions(rows, path, ["travel_date", "route"])
    sinks.write_partitions(rows.filter("v = 2").withColumn("v", F.lit(20)), path, ["travel_date", "route"])
    stored = spark.read.schema("v int, travel_date date, route string").parquet(path).collect()
    got = sorted(((r.travel_date, r.v) for r in stored), key=str)
    assert got == sorted([(dt.date(2026, 3, 1), 1), (dt.date(2026, 3, 2), 20), (None, 3)], key=str)
    pruned = spark.read.parquet(path).filter(F.col("travel_date") == dt.date(2026, 3, 1))
    assert "PartitionFilters: [isnotnull(travel_date" in pruned._jdf.queryExecution().executedPlan().toString()


def test_register_tables_twice(spark, scratch):
    path = os.path.join(scratch, "t")
    spark.range(5).write.parquet(path)
    first = sinks.register_tables(spark, [("gold", "farelab_test_db", "numbers", path)]).collect()
    again = sinks.register_tables(spark, [("gold", "farelab_test_db", "numbers", path)]).collect()
    assert first == again and first[0].row_count == 5


def test_decimal_aware_text_price(spark):
    df = spark.createDataFrame([('{"p": "6,200.50"}',), ('{"p": "-4200"}',), ('{"p": 12.9}',)], "j string")
    got = [r[0] for r in df.select(
        variant_price(F.try_variant_get(F.parse_json("j"), "$.p", "variant"), decimal_text=True)).collect()]
    assert got == [6200, -4200, 12]


def test_model_store_keeps_versions_and_serves_latest(spark, scratch):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StringIndexer

    from farelab.sources import models

    data = spark.createDataFrame([("a",), ("b",), ("b",)], "c string")
    first = Pipeline(stages=[StringIndexer(inputCol="c", outputCol="i")]).fit(data)
    second = Pipeline(stages=[StringIndexer(inputCol="c", outputCol="i", stringOrderType="alphabetAsc")]).fit(data)
    reg = os.path.join(scratch, "models")
    p1 = models.publish_model(spark, first, "m", reg)
    p2 = models.publish_model(spark, second, "m", reg)
    assert p1 != p2 and os.path.isdir(p1)
    assert models.latest_model_path(spark, "m", reg) == p2
    assert models.load_latest_model(spark, "m", reg).stages[0].labels == ["a", "b"]
