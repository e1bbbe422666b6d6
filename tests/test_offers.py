"""Search responses to offers, on small responses built here.

All responses, airports, airlines and flight numbers below are made up for
the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from farelab.operators import offers as O
from farelab.sources.schemas import SEARCH_FILE_SCHEMA


def leg(dep, arr, dep_time, arr_time, airline="Alpha", number="A1", plane="Jet", duration=60, cabin="Economy"):
    return {
        "departure_airport": {"name": dep, "id": dep, "time": dep_time},
        "arrival_airport": {"name": arr, "id": arr, "time": arr_time},
        "duration": duration, "airplane": plane, "airline": airline,
        "travel_class": cabin, "flight_number": number,
    }


def response(sid, created, dep, arr, date, best=None, other=None, currency="INR", **extra):
    doc = {
        "search_metadata": {"id": sid, "status": "Success", "created_at": created},
        "search_parameters": {
            "departure_id": dep, "arrival_id": arr, "outbound_date": date, "currency": currency,
        },
    }
    if best is not Ellipsis:
        doc["best_flights"] = best
    if other is not Ellipsis:
        doc["other_flights"] = other
    doc.update(extra)
    return json.dumps(doc, indent=2)


@pytest.fixture()
def files(spark):
    one = {"flights": [leg("AAA", "BBB", "2026-03-05 8:00", "9:30 AM")], "price": 100, "total_duration": 90}
    rows = [
        # Two tied cheapest offers, one repeated in both lists, an unpriced one.
        ("f1", response("s1", "2026-03-01 10:00:00 UTC", "AAA", "BBB", "2026-03-05",
                        best=[one, {"flights": [leg("AAA", "BBB", "10:00", "11:00")], "price": "₹100"}],
                        other=[one, {"flights": [leg("AAA", "BBB", "12:00", "13:00")], "price": 200},
                               {"flights": [leg("AAA", "BBB", "14:00", "15:00")]},
                               {"flights": []}])),
        # Connections: carriers, stops, duration fallback; best list null.
        ("f2", response("", "2026-03-01 11:00:00 UTC", "AAA", "CCC", "2026-08-15", best=None,
                        other=[{"flights": [
                            leg("AAA", "X1", "6:05 pm", "19:00", airline="Zed", number="Z2", plane="B"),
                            leg("X1", " ", "20:00", "21:00", airline="Alpha", number="A1", plane="A", duration=90),
                            leg(" ", "CCC", "22:00", "23:00", airline="Zed", number="Z9", plane="B"),
                        ], "total_duration": 0, "price": 4138.9}])),
        ("f3", response("s3", "2026-03-01 12:00:00 UTC", "AAA", "BBB", "2026-03-05",
                        best=[one], other=..., error="No results.")),
        ("f4", '{"search_metadata": {"id": "s4"'),
        ("f5", ""),
        ("f6", response("s6", "2026-03-02 09:00:00 UTC", "AAA", "BBB", "2026-03-06", best=..., other=...)),
    ]
    data = [(p, dt.datetime(2026, 3, 1), len(c), c) for p, c in rows]
    return spark.createDataFrame(data, SEARCH_FILE_SCHEMA)


def test_rejects(files):
    got = {r.path: (r.reason, r.error_message) for r in O.payload_rejects(files).collect()}
    assert got == {"f3": ("error", "No results."), "f4": ("corrupt", None), "f5": ("corrupt", None)}


def test_explode_keeps_list_order_and_index(files):
    rows = O.offer_rows(files).orderBy("path", "itinerary_index").collect()
    got = [(r.path, r.itinerary_index, r.list_name, r.leg_count) for r in rows]
    assert got == [
        ("f1", 0, "best", 1), ("f1", 1, "best", 1), ("f1", 2, "other", 1),
        ("f1", 3, "other", 1), ("f1", 4, "other", 1), ("f2", 0, "other", 3),
    ]
    first = rows[0]
    assert first.search_id == "s1" and first.route == "AAA-BBB" and first.currency == "INR"
    assert first.scrape_timestamp == dt.datetime(2026, 3, 1, 10, 0)
    assert rows[-1].search_id is None


def test_offer_columns(files):
    rows = {(r.path, r.itinerary_index): r for r in O.offers(files).collect()}
    f1 = [rows[("f1", i)] for i in range(5)]
    assert [r.price for r in f1] == [100, 100, 100, 200, None]
    assert [r.cheapest_flag for r in f1] == [True, True, True, False, False]
    assert [r.price_category for r in f1] == ["low", "low", "low", "low", None]
    assert f1[0].departure_datetime == dt.datetime(2026, 3, 5, 8, 0)
    assert f1[0].arrival_datetime == dt.datetime(2026, 3, 5, 9, 30)
    assert f1[0].duration_minutes == 90 and f1[0].stops == 0 and f1[0].stop_airports is None
    c = rows[("f2", 0)]
    assert c.airline == "Alpha + Zed" and c.aircraft == "A + B"
    assert c.flight_number == "Z2 + A1 + Z9"
    assert c.stops == 2 and c.stop_airports == "X1"
    assert c.duration_minutes == 60
    assert c.price == 4138 and c.cheapest_flag
    assert c.departure_datetime == dt.datetime(2026, 8, 15, 18, 5)


def test_calendar_counts_holiday_once(spark, files):
    holidays = spark.createDataFrame(
        [(dt.date(2026, 8, 15), "Day A"), (dt.date(2026, 8, 15), "Day B")], "holiday_date date, name string"
    )
    cal = O.search_calendar(O.valid_searches(files), holidays)
    got = {r.path: r for r in cal.collect()}
    assert set(got) == {"f1", "f2", "f6"}
    assert (got["f2"].day_of_week, got["f2"].is_weekend, got["f2"].is_holiday) == ("Saturday", True, True)
    assert got["f1"].days_left == 4 and got["f1"].scrape_date == dt.date(2026, 3, 1)
    assert not got["f1"].is_holiday


def test_offers_to_events(spark, files):
    aliases = spark.createDataFrame([("AAA", "Alder"), ("BBB", "Birch")], "alias string, city string")
    ev = {r.event_id: r for r in O.offers_to_events(O.offers(files), aliases).collect()}
    e = ev["f1#0"]
    assert (e.source_city, e.destination_city, e.route) == ("Alder", "Birch", "Alder-Birch")
    assert (e.departure_time, e.arrival_time, e.total_stops) == ("Morning", "Morning", "zero")
    assert e.duration == 1.5 and e.price == 100.0 and e.date == "2026-03-05"
    c = ev["f2#0"]
    assert (c.source_city, c.destination_city, c.route, c.total_stops) == ("Alder", None, "Alder", "two_or_more")


def test_archive_identity(files):
    got = {r.search_id: r for r in O.archive_rows(files).collect()}
    assert set(got) == {"s1", "no_search_id", "s6"}
    assert got["s1"].scrape_stamp == "20260301T100000Z" and got["s1"].route_code == "AAA_BBB"


def test_flatten_has_31_columns(spark, files):
    routes = spark.createDataFrame(
        [("AAA", "Alder", "BBB", "Birch"), ("AAA", "Alder", "BBB", "Birch")],
        "source_airport string, source_city string, destination_airport string, destination_city string",
    )
    holidays = spark.createDataFrame([], "holiday_date date, name string")
    flat = O.flatten_offers(files, routes, holidays)
    assert len(flat.columns) == 32 and flat.count() == 6
    assert flat.filter(F.col("source_city") == "Alder").count() == 5


def test_price_insight_history_merges_searches(spark):
    # Made-up responses: two searches of one route and date report overlapping histories.
    day = 86_400
    a = response("s1", "2026-03-01 10:00:00 UTC", "AAA", "BBB", "2026-03-20", best=..., other=...,
                 price_insights={"price_history": [[20 * day, 500], [21 * day, 510], [22 * day]]})
    b = response("s2", "2026-03-02 10:00:00 UTC", "AAA", "BBB", "2026-03-20", best=..., other=...,
                 price_insights={"price_history": [[21 * day + 60, 520], [23 * day, 530]]})
    files = spark.createDataFrame(
        [("a", dt.datetime(2026, 3, 1), len(a), a), ("b", dt.datetime(2026, 3, 2), len(b), b)], SEARCH_FILE_SCHEMA
    )
    got = {r.history_date: (r.price, r.searches) for r in O.price_insight_history(files).collect()}
    epoch = dt.date(1970, 1, 1)
    assert got == {
        epoch + dt.timedelta(days=20): (500.0, 1),
        epoch + dt.timedelta(days=21): (520.0, 2),
        epoch + dt.timedelta(days=23): (530.0, 1),
    }


def test_price_insight_history_matches_brute_force(spark, sf_dir):
    """Compare with a plain-Python reading of every stored response."""
    import json as _json

    from farelab.plans import common as C
    from farelab.plans import searches as S

    best = {}
    for r in C.search_files(spark, sf_dir).select("content").collect():
        try:
            doc = _json.loads(r.content)
        except ValueError:
            continue
        if not isinstance(doc, dict) or doc.get("error") is not None:
            continue
        p = doc["search_parameters"]
        stamp = doc["search_metadata"]["created_at"]
        for pair in (doc.get("price_insights") or {}).get("price_history") or []:
            key = (f"{p['departure_id']}-{p['arrival_id']}", p["outbound_date"], p["currency"], int(pair[0]) // 86_400)
            cur = best.get(key)
            cand = (stamp, -pair[1])
            best[key] = (max(cur[0], cand), cur[1] + 1) if cur else (cand, 1)
    got = S.price_insight_history(spark, sf_dir).collect()
    assert len(got) == len(best)
    for r in got:
        key = (r.route, r.travel_date.isoformat(), r.currency, (r.history_date - dt.date(1970, 1, 1)).days)
        (stamp, neg_price), n = best[key]
        assert r.price == -neg_price and r.searches == n


def test_price_level_check_matches_brute_force(spark, sf_dir):
    """Compare with a plain-Python reading of every stored response."""
    import json as _json

    from farelab.plans import common as C
    from farelab.plans import searches as S

    want = {}
    for r in C.search_files(spark, sf_dir).select("content").collect():
        try:
            doc = _json.loads(r.content)
        except ValueError:
            continue
        if not isinstance(doc, dict) or doc.get("error") is not None:
            continue
        p = doc["search_parameters"]
        its = (doc.get("best_flights") or []) + (doc.get("other_flights") or [])
        prices = [it.get("price") for it in its if it.get("flights")]
        prices = [int(x) if not isinstance(x, str) else (int("".join(c for c in x if c.isdigit())) if any(c.isdigit() for c in x) else None) for x in prices if x is not None]
        prices = [x for x in prices if x is not None]
        best = min(prices) if prices else None
        ins = doc.get("price_insights") or {}
        lo, hi = (ins.get("typical_price_range") or [None, None])[:2]
        key = (f"{p['departure_id']}-{p['arrival_id']}", ins.get("price_level"))
        c = want.setdefault(key, [0, 0, 0, 0, 0])
        c[0] += 1
        if best is not None and lo is not None and hi is not None:
            c[1] += best < lo
            c[2] += lo <= best <= hi
            c[3] += best > hi
        c[4] += best is not None and ins.get("lowest_price") == best
    got = {(r.route, r.price_level): [r.searches, r.below_typical, r.within_typical, r.above_typical, r.lowest_matches]
           for r in S.price_level_check(spark, sf_dir).collect()}
    assert got == want
