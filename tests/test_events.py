"""Bronze, silver, windows and reports on small event sets built here.

Event ids, airlines and cities below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from farelab.operators import events as E
from farelab.operators import metrics as M
from farelab.sources.schemas import MESSAGE_SCHEMA

T0 = dt.datetime(2026, 3, 1, 10, 0)


def message(payload, key="K", minutes=0):
    value = payload if isinstance(payload, str) else json.dumps(payload)
    return (key.encode() if key else None, value.encode(), "fares", 0, minutes, T0 + dt.timedelta(minutes=minutes), 0)


def event(eid, minutes=0, price=100.0, duration=2.0, src="Alder", dst="Birch", airline="Acme", date="2026-03-05"):
    return {
        "event_id": eid,
        "event_time": (T0 + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%dT%H:%M:%S.%f+00:00"),
        "airline": airline, "source_city": src, "destination_city": dst,
        "departure_time": "Morning", "arrival_time": "Night", "duration": duration,
        "total_stops": "zero", "route": f"{src}-{dst}", "date": date, "price": price,
        "ingestion_source": "csv_replay",
    }


def messages(spark, payloads):
    return spark.createDataFrame([message(p, minutes=i) for i, p in enumerate(payloads)], MESSAGE_SCHEMA)


def test_bronze_keeps_everything(spark):
    quoted = event("q")
    quoted["price"] = "12"
    rows = messages(spark, [event("a"), '{"event_id": "b", "pri', json.dumps(quoted),
                            '{"event_id": "n", "price": NaN, "duration": 1.0}'])
    b = E.bronze_events(rows).orderBy("kafka_timestamp").collect()
    assert len(b) == 4
    assert b[0].event_id == "a" and b[0].event_time == T0 and b[0].price == 100.0
    assert b[1].event_id is None and b[1].payload.startswith('{"event_id": "b"')
    assert b[2].event_id == "q" and b[2].price is None and b[2].airline == "Acme"
    assert b[3].price != b[3].price  # NaN is kept


def test_silver_validation_dedup_and_standardisation(spark):
    payloads = [
        event("a", minutes=5),
        event("a", minutes=1, src="new DELHI", dst="goa"),
        event("z", price=0.0), event("y", price=-1.0), event(None),
        event("x", duration=0.0), event("w", price=float("nan")),
        event("d", date="01/06/2026"),
    ]
    text = [json.dumps(p).replace("NaN", "NaN") for p in payloads]
    silver = E.silver_events(E.bronze_events(messages(spark, text)))
    got = {r.event_id: r for r in silver.collect()}
    assert set(got) == {"a", "d"}
    a = got["a"]
    assert a.event_time == T0 + dt.timedelta(minutes=1)
    assert (a.source_city, a.destination_city, a.route) == ("New Delhi", "Goa", "New Delhi-Goa")
    assert a.travel_date == dt.date(2026, 3, 5)
    assert got["d"].travel_date is None


def test_invalid_copy_does_not_hide_valid_one(spark):
    silver = E.silver_events(E.bronze_events(messages(spark, [event("a", price=0.0), event("a", minutes=3)])))
    assert [r.price for r in silver.collect()] == [100.0]


def test_event_in_three_windows(spark):
    silver = E.silver_events(E.bronze_events(messages(spark, [event("a")])))
    w = M.route_price_windows(silver).orderBy("window_start").collect()
    assert [r.window_end for r in w] == [T0 + dt.timedelta(minutes=m) for m in (5, 10, 15)]
    assert all(r.fare_event_count == 1 for r in w)


def test_route_airline_fares_means(spark):
    windows = spark.createDataFrame(
        [("R", "A", 1, 100.0), ("R", "A", 3, 200.0)], "route string, airline string, fare_event_count long, avg_price double"
    )
    r = M.route_airline_fares(windows).first()
    assert (r.avg_fare, r.weighted_avg_fare, r.windows) == (150.0, 175.0, 2)


def test_headline_and_volume_laws(spark):
    payloads = [event(f"e{i}", minutes=7 * i, airline="Acme" if i % 2 else "Bolt") for i in range(20)]
    windows = M.route_price_windows(E.silver_events(E.bronze_events(messages(spark, payloads))))
    k = M.headline_kpis(windows).first()
    assert k.event_count == 20 and k.window_event_total == 60 and k.routes == 1 and k.airlines == 2
    v = M.route_event_volume(windows).first()
    assert (v.window_event_total, v.event_count) == (60, 20)


def test_closed_windows_rule(spark):
    payloads = [event("a"), event("b", minutes=30)]
    silver = E.silver_events(E.bronze_events(messages(spark, payloads)))
    closed = M.closed_windows(M.route_price_windows(silver), silver)
    cutoff = T0 + dt.timedelta(minutes=20)
    assert closed.count() == 3 and closed.filter(F.col("window_end") > cutoff).count() == 0


def test_history_to_events(spark):
    # A made-up historical fare file.
    history = spark.createDataFrame(
        [(1, "Acme ", "  alder\t", "birch", "Morning", "Night", "2.50", " one ", "4795", "2026-03-13", "AC-1", "Economy"),
         (2, "nan", "Nan", "", "Morning", "Night", "x", "zero", "", "13/03/2026", "AC-2", "Economy")],
        "line_no long, airline string, source_city string, destination_city string, departure_time string,"
        " arrival_time string, duration string, stops string, price string, journey_date string,"
        " flight string, cabin string",
    )
    ev = {r.line_no: r for r in E.history_to_events(history).collect()}
    one = ev[1]
    assert (one.airline, one.source_city, one.destination_city, one.route, one.key) == (
        "Acme", "Alder", "Birch", "Alder-Birch", "Alder-Birch")
    assert one.duration == 2.5 and one.price == 4795.0 and one.total_stops == "one"
    assert one.ingestion_source == "csv_replay" and len(one.event_id) == 32
    two = ev[2]
    assert (two.airline, two.source_city, two.route, two.price, two.duration) == (None, None, None, None, None)
    again = {r.line_no: r.event_id for r in E.history_to_events(history).collect()}
    assert again[1] == one.event_id and again[2] != one.event_id


def test_event_time_needs_an_offset(spark):
    texts = ["2026-03-01T10:00:00Z", "2026-03-01T15:30:00.5+05:30", "2026-03-01T10:00:00", "garbage", None]
    payloads = [json.dumps({"event_id": str(i), "event_time": t}) for i, t in enumerate(texts)]
    payloads.append('{"event_id": "n", "event_time": 1772359200}')
    got = {r.event_id: r.event_time for r in E.bronze_events(messages(spark, payloads)).collect()}
    assert got["0"] == T0 and got["1"] == dt.datetime(2026, 3, 1, 10, 0, 0, 500000)
    assert got["2"] is None and got["3"] is None and got["4"] is None and got["n"] is None


def test_filters_do_not_read_a_field_again(spark):
    # A made-up message.
    event = '{"event_id": "a", "price": 5, "duration": 2.5, "airline": "Acme"}'
    messages = spark.createDataFrame([(None, event.encode(), None)], "key binary, value binary, timestamp timestamp")
    valid = E.valid_fares(E.bronze_events(messages)).select("event_id", "price", "duration")
    assert valid.collect() == [("a", 5.0, 2.5)]
    plan = valid._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("variant_get(") == 3
