"""Observations, changes, surges, latest fares and currency, on rows built here."""

from __future__ import annotations

import datetime as dt

from farelab.operators import pricing as P

D = dt.date(2026, 4, 1)
S = "route string, travel_date date, flight_number string, travel_class string, currency string, scrape_timestamp timestamp, price long"


def ts(h):
    return dt.datetime(2026, 3, 1, h)


def offer_rows(spark, rows):
    return spark.createDataFrame(rows, S)


def test_changes_and_surges(spark):
    rows = [("R", D, "F1", "Economy", "INR", ts(h), p) for h, p in ((1, 100), (2, 120), (3, 90))]
    rows += [("R", D, "F1", "Economy", "INR", ts(2), 150)]  # a dearer copy at the same time
    rows += [("R", D, "F1", None, "INR", ts(1), 50), ("R", D, None, "Economy", "INR", ts(1), 1)]
    changes = P.fare_surges(P.price_changes(P.observations(offer_rows(spark, rows))))
    got = [
        (r.price, r.previous_price, r.price_change, r.surge_flag)
        for r in changes.filter("travel_class = 'Economy'").orderBy("scrape_timestamp").collect()
    ]
    assert got == [(100, None, None, False), (120, 100, 20, True), (90, 120, -30, False)]
    assert changes.count() == 4


def test_zero_previous_price(spark):
    rows = [("R", D, "F1", "E", "INR", ts(1), 0), ("R", D, "F1", "E", "INR", ts(2), 10)]
    r = P.price_changes(P.observations(offer_rows(spark, rows))).orderBy("scrape_timestamp").collect()[1]
    assert r.price_change_percent is None and r.price_change == 10


def test_latest_and_route_cheapest(spark):
    rows = [
        ("R", D, "F1", "E", "INR", ts(1), 100), ("R", D, "F1", "E", "INR", ts(3), 80),
        ("R", D, "F2", "E", "INR", ts(2), 80), ("R", D, "F3", "E", "INR", ts(2), 95),
    ]
    latest = P.latest_fares(P.observations(offer_rows(spark, rows)))
    got = {r.flight_number: (r.price, r.observations) for r in latest.collect()}
    assert got == {"F1": (80, 2), "F2": (80, 1), "F3": (95, 1)}
    cheap = P.route_date_cheapest_fares(latest).first()
    assert (cheap.min_price, cheap.flight_numbers, cheap.offer_keys) == (80, "F1, F2", 3)


def test_latest_from_history_ignores_arrival_order(spark):
    rows = [("R", D, "F1", "E", "INR", ts(2), 70), ("R", D, "F1", "E", "INR", ts(3), 90),
            ("R", D, "F1", "E", "INR", ts(3), 85)]
    r = P.latest_from_history(offer_rows(spark, rows)).first()
    assert (r.scrape_timestamp, r.price) == (ts(3), 85)


def test_normalize_currency_as_of(spark):
    offers = spark.createDataFrame(
        [("p", 0, "USD", 10, dt.datetime(2026, 3, 8, 1)), ("p", 1, "USD", 10, dt.datetime(2026, 3, 1)),
         ("p", 2, "EUR", 10, dt.datetime(2026, 3, 8)), ("p", 3, "INR", 10, dt.datetime(2026, 3, 8)),
         ("p", 4, "GBP", 10, dt.datetime(2026, 3, 8)), ("p", 5, "USD", None, dt.datetime(2026, 3, 8))],
        "path string, itinerary_index int, currency string, price long, scrape_timestamp timestamp",
    )
    rates = spark.createDataFrame(
        [("USD", dt.date(2026, 3, 2), 80.0), ("USD", dt.date(2026, 3, 9), 90.0),
         ("EUR", dt.date(2026, 3, 9), 95.0), ("INR", dt.date(2026, 1, 1), 1.0)],
        "currency string, valid_from date, rate double",
    ).selectExpr("currency", "valid_from", "cast(rate as decimal(18,6)) rate")
    got = {r.itinerary_index: r.price_inr for r in P.normalize_currency(offers, rates).collect()}
    assert got == {0: 800.0, 1: None, 2: None, 3: 10.0, 4: None}


def test_surge_summary_and_premium(spark):
    surges = spark.createDataFrame(
        [("R", ts(1), True), ("R", ts(2), False), ("Q", ts(1), False)],
        "route string, scrape_timestamp timestamp, surge_flag boolean",
    )
    got = {r.route: (r.observations, r.surges, r.surge_rate) for r in P.route_surge_summary(surges).collect()}
    assert got == {"R": (2, 1, 0.5), "Q": (1, 0, 0.0)}
    cal = spark.createDataFrame(
        [("R", "INR", 100, True, True), ("R", "INR", 300, False, True), ("R", "USD", 5, False, False),
         ("R", "INR", 200, False, False), ("R", "INR", None, False, False)],
        "route string, currency string, price long, is_holiday boolean, is_weekend boolean",
    )
    got = {r.day_type: (r.offers, r.avg_price) for r in P.weekend_holiday_premium(cal).collect()}
    assert got == {"holiday": (1, 100.0), "weekend": (1, 300.0), "weekday": (1, 200.0)}
