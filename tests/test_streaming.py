"""Streaming jobs: batch equivalence, restarts, late data, keyed state."""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd
from pyspark.sql import functions as F

from farelab.operators import events as E
from farelab.operators import metrics as M
from farelab.plans import common as C
from farelab.plans import searches
from farelab.sources.schemas import MESSAGE_SCHEMA
from farelab.streaming import layers as L
from farelab.streaming import offers as streaming_offers
from farelab.streaming.offers import latest_from_history, read_latest, upsert_latest

GOLD_COLS = ["window_start", "window_end", "airline", "source_city", "destination_city", "route",
             "fare_event_count", "avg_price", "min_price", "max_price", "avg_duration"]


def _split_messages(spark, sf_dir, folder, parts=3):
    """Store the message table as ``parts`` files in broker-time order."""
    msgs = C.messages(spark, sf_dir).withColumn(
        "_part", F.ntile(parts).over(__import__("pyspark.sql").sql.Window.orderBy("timestamp", "partition", "offset"))
    )
    for i in range(1, parts + 1):
        msgs.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_backfill_layers_equal_batch(spark, data_root, scratch):
    sf = f"{data_root}/sf0.001"
    src = f"{scratch}/messages"
    _split_messages(spark, sf, src, parts=1)
    stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(src)
    L.run_layers(spark, stream, f"{scratch}/layers")
    gold = L.read_layer(spark, f"{scratch}/layers", "gold").select(*GOLD_COLS)
    silver = C.silver(spark, sf)
    want = M.closed_windows(M.route_price_windows(silver), silver).select(*GOLD_COLS)
    assert gold.count() == want.count() > 0
    assert gold.exceptAll(want).count() == 0 and want.exceptAll(gold).count() == 0


def test_restart_writes_nothing_twice(spark, data_root, scratch):
    sf = f"{data_root}/sf0.001"
    src = f"{scratch}/messages"
    _split_messages(spark, sf, src, parts=3)
    root = f"{scratch}/layers"
    for _ in range(2):  # the second run restarts from the checkpoints with nothing new
        stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        L.run_layers(spark, stream, root, layers=("bronze", "silver"))
    bronze = L.read_layer(spark, root, "bronze")
    silver = L.read_layer(spark, root, "silver")
    assert bronze.count() == C.messages(spark, sf).count()
    assert silver.count() == silver.select("event_id").distinct().count()


def _event(eid, minute):
    t = dt.datetime(2026, 3, 1, 10, 0) + dt.timedelta(minutes=minute)
    return json.dumps({
        "event_id": eid, "event_time": t.strftime("%Y-%m-%dT%H:%M:%S+00:00"), "airline": "Acme",
        "source_city": "Alder", "destination_city": "Birch", "duration": 1.0, "price": 10.0,
        "date": "2026-03-05",
    })


def test_silver_drops_late_events_across_batches(spark, scratch):
    # Made-up events: three micro-batches, minutes after 10:00.
    batches = [[("a", 0), ("b", 60)], [("c", 120), ("d", 55)], [("e", 30), ("f", 121)]]
    src = f"{scratch}/late"
    for i, batch in enumerate(batches):
        rows = [(b"K", _event(e, m).encode(), "t", 0, i * 10 + j, dt.datetime(2026, 3, 1, 12), 0)
                for j, (e, m) in enumerate(batch)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    silver = L.silver_stream(E.bronze_events(stream))
    with L.silver_settings(spark):
        q = (silver.writeStream.format("parquet").option("path", f"{scratch}/silver")
             .option("checkpointLocation", f"{scratch}/ckpt").trigger(availableNow=True).start())
    q.awaitTermination()
    ids = sorted(r.event_id for r in spark.read.parquet(f"{scratch}/silver").collect())
    # e (10:30) arrives after 12:00 was seen: more than 10 minutes behind, dropped.
    assert ids == ["a", "b", "c", "d", "f"]
    assert L.dropped_rows(q) == 1


def test_silver_keeps_the_earliest_copy_of_the_first_batch(spark, scratch):
    # Made-up events: id, minute and price; batches are read one after the other.
    batches = [
        [("a", "10:09", 1.0), ("a", "10:03", 2.0), ("a", "10:03", 3.0), ("b", None, 4.0), ("b", "10:05", 5.0), ("c", None, 6.0), ("d", "10:00", 0.0)],
        [("a", "10:02", 7.0), ("d", "10:08", 8.0), ("e", "09:58", 9.0), ("f", "09:58", 10.0), ("f", "10:07", 11.0), ("g", None, 12.0)],
    ]
    schema = "key binary, value binary, timestamp timestamp"
    os.makedirs(f"{scratch}/in")
    stream = spark.readStream.schema(schema).parquet(f"{scratch}/in")
    silver = L.silver_stream(E.bronze_events(stream))
    for rows in batches:
        events = [{"event_id": i, "event_time": t and f"2025-01-01T{t}:00Z", "price": p, "duration": 1.0} for i, t, p in rows]
        values = [(None, bytearray(json.dumps(e).encode()), None) for e in events]
        spark.createDataFrame(values, schema).repartition(3).write.mode("append").parquet(f"{scratch}/in")
        with L.silver_settings(spark):
            silver.writeStream.format("parquet").option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/check").trigger(availableNow=True).start().awaitTermination()
    got = {r.event_id: (r.price, r.event_time is None, r.kafka_timestamp) for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got == {"a": (2.0, False, None), "b": (5.0, False, None), "c": (6.0, True, None), "d": (8.0, False, None), "f": (11.0, False, None), "g": (12.0, True, None)}


def test_latest_fares_upsert_is_idempotent(spark, sf_dir, scratch):
    files = C.search_files(spark, sf_dir)
    table = f"{scratch}/latest"
    upsert_latest(files.filter(F.col("path") < "2026-04"), 0, table)
    upsert_latest(files.filter(F.col("path") >= "2026-04"), 1, table)
    first = sorted(read_latest(spark, table).collect())
    upsert_latest(files.filter(F.col("path") >= "2026-04"), 1, table)  # replayed batch
    again = sorted(read_latest(spark, table).collect())
    want = sorted(searches.latest_fares(spark, sf_dir).drop("observations").collect())
    assert again == first == want
    assert latest_from_history(spark.read.parquet(table)).count() == len(want)


def test_latest_fares_of_many_batches_are_read_from_few_runs(spark, sf_dir, scratch, monkeypatch):
    monkeypatch.setattr(streaming_offers, "MERGED_RUNS", 2)
    files, table = C.search_files(spark, sf_dir), f"{scratch}/latest"
    for batch in range(7):
        upsert_latest(files.where(F.pmod(F.xxhash64("path"), F.lit(7)) == batch), batch, table)
    runs = [run.removeprefix(f"{table}/") for run in streaming_offers.current_runs(spark, table)]
    assert runs == ["level=2/last=3", "level=1/last=5", "level=0/last=6"]
    want = sorted(searches.latest_fares(spark, sf_dir).drop("observations").collect())
    assert sorted(read_latest(spark, table).collect()) == want


class _State:
    """The parts of a stream's group state that the surge function uses."""

    exists, get = False, None

    def __init__(self, watermark):
        self.watermark = watermark

    def getCurrentWatermarkMs(self):
        return self.watermark

    def update(self, value):
        self.exists, self.get = True, value

    def setTimeoutTimestamp(self, wake):
        self.wake = wake


def test_surge_state_is_kept_per_route_and_travel_date():
    # Made-up fares of two flights, of which one has no currency.
    seen = [("F1", "Economy", "INR", 1, 100), ("F2", "Economy", None, 2, 300), ("F1", "Economy", "INR", 3, 150), ("F2", "Economy", None, 4, 310), ("F1", "Economy", "INR", 5, 300)]
    rows = pd.DataFrame(seen, columns=["flight_number", "travel_class", "currency", "scrape_timestamp", "price"])
    rows["scrape_timestamp"] = pd.to_datetime(rows["scrape_timestamp"], unit="s")
    compare, state, group = streaming_offers.surge_state_function(), _State(0), ("AAA-BBB", dt.date(2026, 4, 1))
    assert list(compare(group, iter([rows]), state)) == []
    state.watermark = 4000
    early = pd.concat(compare(group, iter([]), state))
    assert early[["flight_number", "price", "previous_price"]].values.tolist() == [["F1", 150, 100]] and state.wake == 5000
    state.watermark = 6000
    late = pd.concat(compare(group, iter([]), state))
    assert late[["flight_number", "price", "previous_price"]].values.tolist() == [["F1", 300, 150]]


def test_surge_stream_restart_repeats_no_alert(spark, sf_dir, scratch):
    from farelab.sources.schemas import SEARCH_FILE_SCHEMA
    from farelab.streaming.offers import ALERT_SCHEMA, drain_surge_state, surge_alerts_stream

    files = C.search_files(spark, sf_dir)
    src, out, ckpt = f"{scratch}/files", f"{scratch}/alerts", f"{scratch}/ckpt"
    # Responses arrive in scrape-date order (the path starts with the scrape date).
    files.filter(F.col("path") < "2026-04-15").coalesce(1).write.parquet(src, mode="append")

    def run():
        stream = spark.readStream.schema(SEARCH_FILE_SCHEMA).parquet(src)
        q = (surge_alerts_stream(stream).writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
        q.awaitTermination()

    run()
    files.filter(F.col("path") >= "2026-04-15").coalesce(1).write.parquet(src, mode="append")
    run()  # restarted from the checkpoint with the rest of the input
    drained = drain_surge_state(spark, ckpt)
    alerts = spark.read.schema(ALERT_SCHEMA).parquet(out).unionByName(drained)
    keys = ["route", "travel_date", "flight_number", "travel_class", "currency", "scrape_timestamp"]
    assert alerts.count() == alerts.select(keys).distinct().count()
    batch = searches.fare_surges(spark, sf_dir).filter("surge_flag").select(*keys)
    assert sorted(alerts.select(keys).collect()) == sorted(batch.collect())


def test_live_mode_runs_and_stops(spark, data_root, scratch):
    sf = f"{data_root}/sf0.001"
    src = f"{scratch}/messages"
    _split_messages(spark, sf, src, parts=1)
    stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(src)
    queries = L.run_layers(spark, stream, f"{scratch}/layers", mode="live", layers=("bronze", "silver"))
    try:
        assert [q.isActive for q in queries] == [True, True]
        for q in queries:
            q.processAllAvailable()
        silver = L.read_layer(spark, f"{scratch}/layers", "silver")
        assert silver.count() == E.silver_events(C.bronze(spark, sf)).count()
    finally:
        for q in queries:
            q.stop()
    assert not any(q.isActive for q in queries)


def test_offer_collection_stream_equals_batch(spark, sf_dir, scratch):
    from farelab.operators.offers import flatten_offers
    from farelab.sources.schemas import OFFER_SCHEMA, SEARCH_FILE_SCHEMA
    from farelab.streaming.offers import offer_collection_query

    files = C.search_files(spark, sf_dir)
    src = f"{scratch}/files"
    files.coalesce(2).write.parquet(src)
    stream = spark.readStream.schema(SEARCH_FILE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    routes, holidays = C.routes(spark, sf_dir), C.table(spark, sf_dir, "holidays")
    offer_collection_query(stream, routes, holidays, f"{scratch}/offers", f"{scratch}/ckpt").awaitTermination()
    cols = OFFER_SCHEMA.fieldNames()
    got = spark.read.parquet(f"{scratch}/offers").select(*cols)
    want = flatten_offers(files, routes, holidays).select(*cols)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0
