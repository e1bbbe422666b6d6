"""Schedule analytics on a small made-up schedule."""

from __future__ import annotations

import datetime as dt

from farelab.operators import schedule as S

SCHEMA = (
    "airline string, flight_number string, source_city string, destination_city string,"
    " days_of_week array<int>, departure_hour int, arrival_hour int"
)


def schedule(spark):
    return spark.createDataFrame(
        [
            ("Acme", "AC 1", "Alder", "Birch", [1, 2, 2], 8, 10),
            ("Acme", "AC 1", "Alder", "Birch", [1, 2, 2], 8, 10),
            ("Acme", "AC 2", " alder ", "BIRCH", [2, 9], 9, None),
            ("Acme", "AC 3", "Birch", "Cedar", None, 12, 14),
            ("Bolt", "BO 1", "Alder", "Birch", [], 8, 11),
            (None, "ZZ 1", "Alder", "Birch", [1], 1, 2),
            ("Bolt", "BO 2", "", "Birch", [3], 5, 6),
        ],
        SCHEMA,
    )


def test_coverage(spark):
    got = {r.airline: (r.routes, r.route_share) for r in S.airline_coverage(schedule(spark)).collect()}
    assert got == {"Acme": (2, 1.0), "Bolt": (1, 0.5)}


def test_frequency(spark):
    got = {(r.airline, r.route, r.day_of_week): r.flights for r in S.schedule_frequency(schedule(spark)).collect()}
    assert got == {("Acme", "Alder-Birch", 1): 1, ("Acme", "Alder-Birch", 2): 2}


def test_time_profile(spark):
    got = {(r.city, r.hour): (r.departures, r.arrivals) for r in S.schedule_time_profile(schedule(spark)).collect()}
    assert got[("Alder", 8)] == (2, 0)
    assert got[("Birch", 10)] == (0, 1) and got[("Birch", 11)] == (0, 1) and got[("Birch", 12)] == (1, 0)
    assert ("Birch", None) not in got and got[("Alder", 9)] == (1, 0)


def test_fares_with_schedule(spark):
    silver = spark.createDataFrame(
        [("e1", dt.date(2026, 3, 2), "Acme", "Alder", "Birch", "Alder-Birch"),  # Monday = 2
         ("e2", dt.date(2026, 3, 3), "Acme", "Alder", "Birch", "Alder-Birch"),
         ("e3", None, "Acme", "Alder", "Birch", "Alder-Birch"),
         ("e4", dt.date(2026, 3, 2), "acme", "Alder", "Birch", "Alder-Birch")],
        "event_id string, travel_date date, airline string, source_city string, destination_city string, route string",
    )
    got = {r.event_id: r.scheduled_flights for r in S.fares_with_schedule(silver, schedule(spark)).collect()}
    assert got == {"e1": 2, "e2": 0, "e3": 0, "e4": 0}


def test_offer_schedule_match(spark):
    offers = spark.createDataFrame(
        [("AC 1", dt.date(2026, 3, 1), 1), ("AC 1", dt.date(2026, 3, 4), 1), ("XX 9", dt.date(2026, 3, 1), 1),
         ("AC 1", dt.date(2026, 3, 1), 2)],
        "flight_number string, travel_date date, leg_count int",
    )
    got = {r.flight_number: (r.offers, r.scheduled, r.offers_on_scheduled_day)
           for r in S.offer_schedule_match(offers, schedule(spark)).collect()}
    assert got == {"AC 1": (2, True, 1), "XX 9": (1, False, 0)}


def test_airport_enrichment(spark):
    airports = spark.createDataFrame(
        [("AAA", "Alder Intl", "large_airport", "IN", True, 1.0, 2.0),
         ("BBB", "Birch Field", "small_airport", "IN", True, 3.0, 4.0),
         ("CCC", "Cedar Intl", "large_airport", "XX", True, 5.0, 6.0)],
        "iata_code string, name string, type string, iso_country string, scheduled_service boolean,"
        " latitude double, longitude double",
    )
    searches = spark.createDataFrame([("p1", "AAA", "BBB"), ("p2", "AAA", "AAA")], "path string, departure_id string, arrival_id string")
    got = {r.path: r for r in S.airport_enrichment(searches, airports).collect()}
    assert got["p1"].departure_name == "Alder Intl" and got["p1"].arrival_name is None and not got["p1"].both_known
    assert got["p2"].both_known


def test_route_map_fares(spark):
    searches = spark.createDataFrame([("AAA", "BBB"), ("AAA", "BBB"), ("BBB", "AAA"), ("AAA", "CCC"), ("AAA", "XXX")], "departure_id string, arrival_id string")
    offers = spark.createDataFrame(
        [("AAA", "BBB", 100.0), ("AAA", "BBB", 300.0), ("AAA", "BBB", None)], "departure_id string, arrival_id string, price_inr double"
    )
    big = ("IN", True, "large_airport")
    airports = spark.createDataFrame(
        [("AAA", "a", "IN-A", 0.0, 0.0, *big), ("AAA", "a", "IN-A", 0.0, 0.0, *big), ("BBB", "b", "IN-B", 0.0, 90.0, *big), ("CCC", "c", None, None, 1.0, *big)],
        "iata_code string, name string, iso_region string, latitude double, longitude double, iso_country string, scheduled_service boolean, type string",
    )
    got = {(r.departure_id, r.arrival_id): r for r in S.route_map_fares(searches, offers, airports).collect()}
    assert set(got) == {("AAA", "BBB"), ("BBB", "AAA"), ("AAA", "CCC")}
    there, back, unknown = got["AAA", "BBB"], got["BBB", "AAA"], got["AAA", "CCC"]
    # A quarter of a great circle.
    assert abs(there.distance_km - 10007.543) < 0.001
    assert (there.offers, there.min_price_inr, there.avg_price_inr) == (2, 100.0, 200.0)
    assert abs(there.price_per_km - 200 / 10007.543) < 1e-6
    assert (back.offers, back.avg_price_inr, back.price_per_km) == (0, None, None)
    assert unknown.distance_km is None
    assert S.route_map_fares(searches, offers, airports, regions=("IN-A", "IN-B")).count() == 2
