"""The offer history with price changes, fed by a stream of offers in any order."""

from __future__ import annotations

import datetime as dt
import json

from farelab.plans import searches
from farelab.streaming import live


def _publish(spark, folder, offers):
    # Made-up offers: id, hour of the search, price and flight.
    rows = []
    for offer_id, hour, price, flight in offers:
        offer = {"offer_id": offer_id, "scrape_timestamp": f"2026-03-01T{hour:02d}:00:00.000000Z", "price": price, "flight_number": flight, "route": "AAA-BBB"}
        rows.append((b"AAA-BBB", json.dumps(offer).encode()))
    spark.createDataFrame(rows, live.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/topic")


def _run(spark, folder, files=None):
    reader = spark.readStream.schema(live.MESSAGE_SCHEMA)
    messages = (reader.option("maxFilesPerTrigger", files) if files else reader).parquet(f"{folder}/topic")
    return live.price_history_query(messages, f"{folder}/history", f"{folder}/checkpoint")


def _history(spark, folder):
    # Offer ids leave with the history's own columns, so offers are told apart by time and price here.
    rows = live.read_price_history(spark, f"{folder}/history").collect()
    return sorted((r.scrape_timestamp.hour, r.price or 0, r.previous_price, r.price_change_percent, r.surge_flag) for r in rows)


def test_offers_in_any_order_and_restarts(spark, scratch):
    _publish(spark, scratch, [("a", 3, 120, "F1"), ("b", 3, 130, "F1"), ("x", 3, None, "F1"), ("y", 3, 50, None)])
    _run(spark, scratch).awaitTermination()
    assert _history(spark, scratch) == [(3, 0, None, None, False), (3, 50, None, None, False), (3, 120, None, None, False), (3, 130, None, None, False)]
    # An earlier search arrives late, one offer is published again, and a later search follows.
    _publish(spark, scratch, [("c", 1, 100, "F1"), ("a", 3, 120, "F1")])
    _publish(spark, scratch, [("d", 5, 0, "F1"), ("e", 6, 7, "F1")])
    _run(spark, scratch, files=1).awaitTermination()
    _run(spark, scratch).awaitTermination()
    assert _history(spark, scratch) == [
        (1, 100, None, None, False), (3, 0, None, None, False), (3, 50, None, None, False), (3, 120, 100, 20.0, True), (3, 130, 100, 30.0, True),
        (5, 0, 120, -100.0, False), (6, 7, 0, None, True),
    ]


def test_flights_of_a_route_and_date_share_one_state(spark, scratch):
    _publish(spark, scratch, [("a", 1, 100, "F1"), ("b", 2, 300, "F2"), ("c", 3, 110, "F1"), ("d", 4, 600, "F2")])
    _run(spark, scratch).awaitTermination()
    assert _history(spark, scratch) == [(1, 100, None, None, False), (2, 300, None, None, False), (3, 110, 100, 10.0, False), (4, 600, 300, 100.0, True)]
    assert spark.read.format("statestore").load(f"{scratch}/checkpoint").count() == 1
