"""Physical-plan properties: no Python evaluation in batch jobs, no shuffle
while flattening offers, pushed filters and pruned columns at the scan."""

from __future__ import annotations

import pytest

from farelab.operators import metrics as M
from farelab.operators import offers as O
from farelab.plans import common as C
from farelab.plans import fares, network, searches

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

BATCH_JOBS = [
    fares.cheapest_airline, fares.booking_windows, fares.route_fare_trends, fares.event_price_bands,
    fares.typical_fare_range, fares.route_airline_fares, fares.headline_kpis, fares.route_event_volume,
    fares.distinct_routes, fares.route_drilldown, fares.daily_fare_series, fares.missing_cities,
    searches.offer_prices, searches.cheapest_offers, searches.price_changes, searches.fare_surges,
    searches.latest_fares, searches.route_date_cheapest_fares, searches.normalize_currency,
    searches.offers_to_events, searches.weekend_holiday_premium, searches.approx_distinct_offers,
    searches.price_insight_history, network.fares_with_schedule, network.airport_enrichment,
    network.offer_schedule_match, network.schedule_frequency, network.booking_lead_curve,
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, data_root, job):
    text = plan(job(spark, f"{data_root}/sf0.001"))
    assert not any(node in text for node in PYTHON_NODES)


def test_flattening_offers_does_not_shuffle(spark, data_root):
    d = f"{data_root}/sf0.001"
    assert "hashpartitioning" not in plan(O.offers(C.search_files(spark, d)))
    # With the dimensions: joined by broadcast; only the tiny dimension sides
    # are deduplicated before they are broadcast.
    flat = O.flatten_offers(C.search_files(spark, d), C.routes(spark, d), C.table(spark, d, "holidays"))
    text = plan(flat)
    assert "SortMergeJoin" not in text and "ShuffledHashJoin" not in text
    assert text.count("BroadcastHashJoin") == 2


def test_scan_reads_only_needed_columns(spark, data_root):
    text = plan(searches.offer_prices(spark, f"{data_root}/sf0.001"))
    scan = [line for line in text.split("\n") if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<path:string,content:string>" in scan
    text = plan(fares.cheapest_airline(spark, f"{data_root}/sf0.001"))
    scan = [line for line in text.split("\n") if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<value:binary>" in scan


def test_route_filter_reaches_stored_daily_scan(spark, data_root, scratch):
    daily = fares.daily_metrics_job(spark, f"{data_root}/sf0.001", scratch)
    text = plan(M.route_drilldown(daily, "Ambervale-Larkfield"))
    assert "PushedFilters: [IsNotNull(route), EqualTo(route,Ambervale-Larkfield)]" in text


def test_dedup_trims_copies_before_its_shuffle(spark, data_root):
    text = plan(C.silver(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in text and "Partial" in text
