"""Properties: deduplication, partition independence, window laws, and the
error bounds of the approximate reports against exact answers."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farelab.operators import events as E
from farelab.operators import metrics as M
from farelab.operators import model as ML
from farelab.plans import common as C
from farelab.plans import fares, searches
from farelab.sources.schemas import MESSAGE_SCHEMA

T0 = dt.datetime(2026, 3, 1)

# Made-up events: (id number, minute offset, price); ids repeat on purpose.
events_strategy = st.lists(
    st.tuples(st.integers(0, 15), st.integers(0, 600), st.integers(1, 20_000)), min_size=1, max_size=40
)


def _messages(spark, rows, partitions=1):
    data = []
    for i, (eid, minute, price) in enumerate(rows):
        payload = {
            "event_id": f"e{eid}",
            "event_time": (T0 + dt.timedelta(minutes=minute)).strftime("%Y-%m-%dT%H:%M:%S+00:00"),
            "airline": "Acme" if eid % 2 else "Bolt", "source_city": "Alder", "destination_city": "Birch",
            "duration": 1.5, "price": float(price), "date": "2026-03-09",
        }
        data.append((b"K", json.dumps(payload).encode(), "t", 0, i, T0, 0))
    return spark.createDataFrame(data, MESSAGE_SCHEMA).repartition(partitions)


@settings(max_examples=8, deadline=None)
@given(events_strategy)
def test_dedup_is_idempotent_and_partition_independent(spark, rows):
    one = E.silver_events(E.bronze_events(_messages(spark, rows, 1)))
    many = E.silver_events(E.bronze_events(_messages(spark, rows, 5)))
    cols = ["event_id", "event_time", "price"]
    a = sorted(one.select(cols).collect())
    assert a == sorted(many.select(cols).collect())
    assert len(a) == len({r.event_id for r in a})
    again = E.dedup_events(one)
    assert sorted(again.select(cols).collect()) == a


@settings(max_examples=8, deadline=None)
@given(events_strategy)
def test_each_event_counted_in_three_windows(spark, rows):
    silver = E.silver_events(E.bronze_events(_messages(spark, rows, 3)))
    windows = M.route_price_windows(silver)
    total = windows.agg(F.sum("fare_event_count")).first()[0]
    assert total == 3 * silver.count()


def test_split_ignores_partitioning(spark, sf_dir):
    feats = ML.complete_rows(ML.fare_features(C.silver(spark, sf_dir)))
    a = ML.train_test_split(feats.repartition(1)).groupBy("split").count().collect()
    b = ML.train_test_split(feats.repartition(7)).groupBy("split").count().collect()
    assert sorted(a) == sorted(b)
    share = dict((r.split, r["count"]) for r in a)
    assert 0.17 <= share["test"] / (share["test"] + share["train"]) <= 0.23


def test_quartiles_within_rank_error(spark, sf_dir):
    silver = C.silver(spark, sf_dir).filter(F.col("route").isNotNull())
    got = {r.route: r for r in fares.typical_fare_range(spark, sf_dir).collect()}
    prices = {}
    for r in silver.select("route", "price").collect():
        prices.setdefault(r.route, []).append(r.price)
    for route, values in prices.items():
        values.sort()
        n = len(values)
        row = got[route]
        assert row.fare_events == n and row.p25 <= row.p50 <= row.p75
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = q * n
            distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert distance <= max(1, 0.01 * n)


def test_distinct_counts_within_five_percent(spark, sf_dir):
    offers = C.offer_table(spark, sf_dir).filter(F.col("price").isNotNull())
    exact = offers.groupBy("route").agg(
        F.count_distinct(F.when(F.col("flight_number").isNotNull(),
                                F.struct("route", "travel_date", "flight_number", "travel_class", "currency")))
        .alias("keys"),
        F.count_distinct("path").alias("paths"),
    )
    want = {r.route: (r["keys"], r.paths) for r in exact.collect()}
    got = {r.route: (r.offer_keys, r.searches) for r in searches.approx_distinct_offers(spark, sf_dir).collect()}
    assert set(got) == set(want)
    for route, (k, p) in want.items():
        assert abs(got[route][0] - k) <= 0.05 * k and abs(got[route][1] - p) <= 0.05 * p
