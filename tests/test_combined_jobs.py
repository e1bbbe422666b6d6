"""Jobs that combine several sources: one fare table, a fare forecast and repeated searches."""

from __future__ import annotations

import datetime as dt

from farelab.operators import model as ML
from farelab.operators.offers import failed_searches
from farelab.operators.schedule import dated_flights
from farelab.operators.unified import unify_fares
from farelab.plans import common as C
from farelab.plans import modeling, searches

NOON = dt.datetime(2026, 3, 1, 12)
DAY = dt.date(2026, 3, 9)


def test_repeated_searches_count_failures_since_the_last_success(spark):
    # Made-up responses: usable, reporting an error, and cut off.
    content = {"valid": "{}", "failed": '{"error": "no results"}', "broken": '{"a": '}
    runs = {"AAA": ["valid", "failed", "broken"], "BBB": ["failed", "valid"], "CCC": ["broken"], "DDD": ["valid"]}
    rows = [(f"2026-03-01/{src}_ZZZ/2026-04-01_2026030{k}T000000Z_id_{k}.json", content[c]) for src, cs in runs.items() for k, c in enumerate(cs, 1)]
    # Two responses of one stamp, of which one is usable, and a name that is no search.
    rows += [("2026-03-01/EEE_ZZZ/2026-04-01_20260301T000000Z_a.json", "{}"), ("2026-03-01/EEE_ZZZ/2026-04-01_20260301T000000Z_b.json", ""), ("notes.json", "")]
    got = failed_searches(spark.createDataFrame(rows, "path string, content string")).collect()
    assert sorted((r.departure_id, r.arrival_id, r.outbound_date, r.failed_searches) for r in got) == [
        ("AAA", "ZZZ", dt.date(2026, 4, 1), 2), ("CCC", "ZZZ", dt.date(2026, 4, 1), 1),
    ]


def test_retry_options_can_be_set(spark, data_root):
    sf_dir = f"{data_root}/sf0.1"
    plan = searches.search_retry_plan(spark, sf_dir, deep_search=True, currency="EUR")
    assert {(r.deep_search, r.no_cache, r.currency, r.trip_type) for r in plan.collect()} == {(True, True, "EUR", "one_way")}
    assert "no_cache" in searches.search_plan(spark, sf_dir, no_cache=True).columns
    assert "no_cache" not in searches.search_plan(spark, sf_dir).columns


def test_sources_share_names_units_and_rules(spark):
    # Made-up fares of three sources.
    event = "event_time timestamp, airline string, source_city string, destination_city string, total_stops string, duration double, price double"
    events = spark.createDataFrame([(NOON, "X", "old TOWN", "nan", "zero", 1.5, 10.0, DAY)] * 2, f"{event}, travel_date date")
    offers = spark.createDataFrame([(NOON, "Y", "Newport", None, "one", 2.0, 20.0, "2026-03-09"), (NOON, "Y", "a", "b", "one", 2.0, None, "2026-03-09")], f"{event}, date string")
    booked = "airline string, source_city string, destination_city string, stops int, booked_at timestamp, journey_date date, duration_minutes int, price double"
    bookings = spark.createDataFrame([("Z", "\tnpt ", "big  city", 3, NOON, DAY, 90, 30.0), ("Z", "NPT", "x", 0, NOON, DAY, 90, float("nan")), ("Z", "", " ", None, NOON, DAY, None, 5.0)], booked)
    aliases = spark.createDataFrame([("NPT", "Newport"), ("npt", "Zewport"), ("OT", "Old town")], "alias string, city string")
    got = unify_fares(events, offers, bookings, aliases).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("events", NOON, DAY, "X", "Old town", None, "Old town", "zero", 1.5, 10.0),
        ("events", NOON, DAY, "X", "Old town", None, "Old town", "zero", 1.5, 10.0),
        ("offers", NOON, DAY, "Y", "Newport", None, "Newport", "one", 2.0, 20.0),
        ("bookings", NOON, DAY, "Z", "Newport", "Big  City", "Newport-Big  City", "two_or_more", 1.5, 30.0),
        ("bookings", NOON, DAY, "Z", None, None, None, None, None, 5.0),
    ], key=str)


def test_flights_fly_on_the_days_of_all_their_listings(spark):
    listings = [("X", "X-1", "old town ", "Newport", [1, 2, 2], 9), ("X", "X-1", "Old Town", "Newport", [3], 9), ("X", "X-2", None, "Newport", [1], 9), ("X", "X-3", "A", "B", None, 9)]
    schedule = spark.createDataFrame(listings, "airline string, flight_number string, source_city string, destination_city string, days_of_week array<int>, departure_hour int")
    # The first of March 2026 is a Sunday.
    got = dated_flights(schedule, dt.date(2026, 3, 1), 8).collect()
    assert sorted((r.flight_number, r.source_city, r.travel_date.day) for r in got) == [("X-1", "Old Town", 2), ("X-1", "Old Town", 3), ("X-1", "Old Town", 8), ("X-1", "Old Town", 9)]


def test_forecast_lies_within_the_fares_learned_from(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = modeling.fare_forecast_job(spark, folder).toPandas()
    fares = modeling.feature_table_job(spark, folder).toPandas()["price"]
    assert len(got) and got["predicted_price"].between(fares.min(), fares.max()).all()
    assert set(got["days_to_departure"]) <= set(range(1, 8)) and not got.duplicated(["airline", "flight_number", "source_city", "destination_city", "departure_hour", "travel_date"]).any()


def test_offers_are_compared_with_the_fare_to_be_expected(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = modeling.offer_deals_job(spark, folder).toPandas()
    fares = modeling.feature_table_job(spark, folder).toPandas()["price"]
    assert len(got) and got["predicted_price"].between(fares.min(), fares.max()).all()
    assert ((got["price_gap_percent"] < 0) == (got["price_inr"] < got["predicted_price"])).all()
    offers = searches.normalize_currency(spark, folder).toPandas()
    prices = dict(zip(offers["path"] + "#" + offers["itinerary_index"].astype(str), offers["price_inr"], strict=True))
    assert got["event_id"].is_unique and all(prices[r.event_id] == r.price_inr for r in got.itertuples())


def test_each_month_is_predicted_from_all_earlier_ones(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = modeling.model_backtest_job(spark, folder).toPandas().sort_values("test_month")
    assert (got["train_rows"] + got["test_rows"]).tolist()[:-1] == got["train_rows"].tolist()[1:]
    total = ML.complete_rows(ML.fare_features(C.silver(spark, folder))).count()
    assert got.iloc[-1][["train_rows", "test_rows"]].sum() == total and (got["rmse"] > 0).all()
