"""Flight-search responses to offers.

A stored response is parsed once into a VARIANT. Its itineraries (best list
first, then other) are parsed into typed structs inside the response row, so
the per-search cheapest fare is an array minimum and flattening needs no
shuffle; one ``posexplode`` then yields one row per offer.

Offer rows are keyed by ``(path, itinerary_index)``, the itinerary's position
in the concatenated lists before itineraries without legs are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelab.functions.calendar import hour_slot, is_weekend, iso_date, utc_date, weekday_name
from farelab.functions.json import accept_repeated_keys, parse_object
from farelab.functions.prices import price_band, variant_price
from farelab.functions.text import join_route
from farelab.functions.times import parse_leg_time
from farelab.operators.shaping import evaluate_once
from farelab.sources.schemas import OFFER_SCHEMA

_BLANK = r"^\s*$"


def _get(v: Column, path: str, kind: str = "string") -> Column:
    return F.try_variant_get(v, path, kind)


def parse_searches(files: DataFrame) -> DataFrame:
    """Parse each stored response; classify it as ok, corrupt or error.

    Adds ``doc`` (VARIANT, NULL when corrupt), ``status`` and
    ``error_message``. ``corrupt``: the content is not exactly one complete
    JSON object. ``error``: it parses and has a non-null top-level ``error``.
    """
    files = evaluate_once(accept_repeated_keys(files), "doc", parse_object(F.col("content")))
    doc = F.col("doc")
    err = _get(doc, "$.error", "variant")
    has_error = err.isNotNull() & ~F.is_variant_null(err)
    status = F.when(doc.isNull(), F.lit("corrupt")).when(has_error, F.lit("error")).otherwise(F.lit("ok"))
    message = F.when(
        has_error, F.coalesce(_get(doc, "$.error", "string"), F.to_json(err))
    )
    return files.withColumns({"status": status, "error_message": message})


def payload_rejects(files: DataFrame) -> DataFrame:
    """Responses that cannot be used, with ``reason`` 'corrupt' or 'error' and their ``content``."""
    parsed = parse_searches(files.select("path", "content"))
    return parsed.filter(F.col("status") != "ok").select(
        "path", F.col("status").alias("reason"), "error_message", "content"
    )


def search_fields(doc: Column) -> dict[str, Column]:
    """Search-level columns of a parsed response."""
    created = _get(doc, "$.search_metadata.created_at")
    dep = _get(doc, "$.search_parameters.departure_id")
    arr = _get(doc, "$.search_parameters.arrival_id")
    # 'yyyy-MM-dd HH:mm:ss UTC' read as an instant whatever the session zone.
    scrape_ts = F.try_to_timestamp(
        F.regexp_replace(created, r" UTC$", "+00:00"), F.lit("yyyy-MM-dd HH:mm:ssXXX")
    )
    return {
        "search_id": F.nullif(_get(doc, "$.search_metadata.id"), F.lit("")),
        "created_at": created,
        "scrape_timestamp": scrape_ts,
        "departure_id": dep,
        "arrival_id": arr,
        "route": F.concat(dep, F.lit("-"), arr),
        "route_code": F.concat(dep, F.lit("_"), arr),
        "outbound_date": _get(doc, "$.search_parameters.outbound_date"),
        "travel_date": iso_date(_get(doc, "$.search_parameters.outbound_date")),
        "currency": _get(doc, "$.search_parameters.currency"),
    }


def valid_searches(files: DataFrame) -> DataFrame:
    """One row per usable response with its search-level columns and ``doc``."""
    parsed = parse_searches(files.select("path", "content")).filter(F.col("status") == "ok")
    return parsed.select("path", "content", "doc").withColumns(search_fields(F.col("doc"))).withColumn(
        "scrape_date", utc_date(F.col("scrape_timestamp"))
    )


def _leg(v: Column) -> Column:
    return F.struct(
        _get(v, "$.departure_airport.id").alias("dep_id"),
        _get(v, "$.departure_airport.time").alias("dep_time"),
        _get(v, "$.arrival_airport.id").alias("arr_id"),
        _get(v, "$.arrival_airport.time").alias("arr_time"),
        _get(v, "$.duration", "bigint").alias("duration"),
        _get(v, "$.airplane").alias("airplane"),
        _get(v, "$.airline").alias("airline"),
        _get(v, "$.travel_class").alias("travel_class"),
        _get(v, "$.flight_number").alias("flight_number"),
    )


def _itinerary(list_name: str, v: Column) -> Column:
    legs = F.transform(_get(v, "$.flights", "array<variant>"), _leg)
    return F.struct(
        F.lit(list_name).alias("list_name"),
        legs.alias("legs"),
        variant_price(_get(v, "$.price", "variant")).alias("price"),
        _get(v, "$.total_duration", "bigint").alias("total_duration"),
    )


def _itineraries(doc: Column) -> Column:
    empty = F.array().cast("array<variant>")
    best = F.coalesce(_get(doc, "$.best_flights", "array<variant>"), empty)
    other = F.coalesce(_get(doc, "$.other_flights", "array<variant>"), empty)
    return F.concat(
        F.transform(best, lambda v: _itinerary("best", v)),
        F.transform(other, lambda v: _itinerary("other", v)),
    )


def _has_legs(it: Column) -> Column:
    return F.coalesce(F.size(it["legs"]) > 0, F.lit(False))


def _join_values(values: Column, sep: str, distinct_sorted: bool = False) -> Column:
    kept = F.filter(values, lambda x: ~x.rlike(_BLANK))
    if distinct_sorted:
        kept = F.array_sort(F.array_distinct(kept))
    return F.nullif(F.array_join(kept, sep), F.lit(""))


def offer_rows(files: DataFrame) -> DataFrame:
    """One row per itinerary with legs of every usable response.

    Columns: path, itinerary_index, list_name, leg_count, the search-level
    columns, ``legs`` (typed), ``price`` (whole number, search currency),
    ``total_duration`` and ``min_search_price`` (lowest price of the file).
    """
    searches = valid_searches(files)
    its = _itineraries(F.col("doc"))
    with_min = evaluate_once(searches, "_its", its).withColumn(
        "min_search_price",
        F.array_min(F.transform(F.filter(F.col("_its"), _has_legs), lambda it: it["price"])),
    )
    exploded = with_min.select(
        *[c for c in with_min.columns if c not in ("_its", "doc", "content")],
        F.posexplode(F.col("_its")).alias("itinerary_index", "it"),
    ).filter(_has_legs(F.col("it")))
    return exploded.select(
        "path",
        F.col("itinerary_index").cast("int").alias("itinerary_index"),
        *[c for c in exploded.columns if c not in ("path", "itinerary_index", "it")],
        F.col("it.list_name").alias("list_name"),
        F.size(F.col("it.legs")).alias("leg_count"),
        F.col("it.legs").alias("legs"),
        F.col("it.price").alias("price"),
        F.col("it.total_duration").alias("total_duration"),
    )


def with_offer_columns(offers: DataFrame) -> DataFrame:
    """Add the derived per-offer columns to ``offer_rows`` output.

    Times, carriers, stops and duration, band and cheapest flag. All are
    row-local expressions; Spark evaluates only those a query selects.
    """
    legs = F.col("legs")
    first = F.try_element_at(legs, F.lit(1))
    last = F.try_element_at(legs, F.lit(-1))
    dep = parse_leg_time(first["dep_time"], F.col("travel_date"))
    arr = parse_leg_time(last["arr_time"], F.col("travel_date"))
    stop_ids = F.transform(F.slice(legs, 1, F.size(legs) - 1), lambda leg: leg["arr_id"])
    return offers.withColumns(
        {
            "departure_datetime": dep,
            "arrival_datetime": arr,
            "departure_hour": F.hour(dep),
            "arrival_hour": F.hour(arr),
            "airline": _join_values(F.transform(legs, lambda leg: leg["airline"]), " + ", True),
            "aircraft": _join_values(F.transform(legs, lambda leg: leg["airplane"]), " + ", True),
            "flight_number": _join_values(F.transform(legs, lambda leg: leg["flight_number"]), " + "),
            "travel_class": first["travel_class"],
            "stops": (F.size(legs) - 1).cast("int"),
            "stop_airports": _join_values(stop_ids, "|"),
            "duration_minutes": F.coalesce(
                F.nullif(F.col("total_duration"), F.lit(0)), first["duration"]
            ).try_cast("int"),
            "price_category": price_band(F.col("price")),
            "cheapest_flag": F.coalesce(F.col("price") == F.col("min_search_price"), F.lit(False)),
        }
    )


def offers(files: DataFrame) -> DataFrame:
    """Offer rows with every per-offer column."""
    return with_offer_columns(offer_rows(files))


def search_calendar(searches: DataFrame, holidays: DataFrame) -> DataFrame:
    """Calendar facts of each search's travel date.

    ``days_left`` counts from the UTC scrape date and may be negative. A
    holiday listed twice (two names) still counts once and adds no row.
    """
    days = holidays.select(F.col("holiday_date").alias("_holiday")).distinct()
    joined = searches.join(days, searches["travel_date"] == days["_holiday"], "left")
    return joined.withColumns(
        {
            "days_left": F.datediff(F.col("travel_date"), F.col("scrape_date")),
            "day_of_week": weekday_name(F.col("travel_date")),
            "is_weekend": is_weekend(F.col("travel_date")),
            "is_holiday": F.col("_holiday").isNotNull(),
        }
    ).drop("_holiday")


def flatten_offers(files: DataFrame, routes: DataFrame, holidays: DataFrame, keep: tuple[str, ...] = ("scrape_date",)) -> DataFrame:
    """The 31-column offers table, plus the offer columns in ``keep``; ``scrape_date`` is for partitioning.

    Cities come from the configured routes by airport pair (NULL for a
    search outside them). The change columns are filled by the price-change
    operators; here they are NULL and ``surge_flag`` is false.
    """
    pairs = routes.groupBy("source_airport", "destination_airport").agg(
        F.min("source_city").alias("_src_city"), F.min("destination_city").alias("_dst_city")
    )
    rows = search_calendar(offers(files), holidays)
    rows = rows.join(
        pairs,
        (rows["departure_id"] == pairs["source_airport"]) & (rows["arrival_id"] == pairs["destination_airport"]),
        "left",
    )
    out = rows.withColumns(
        {
            "source_airport": F.col("departure_id"),
            "destination_airport": F.col("arrival_id"),
            "source_city": F.col("_src_city"),
            "destination_city": F.col("_dst_city"),
            "previous_price": F.lit(None).cast("bigint"),
            "price_change": F.lit(None).cast("bigint"),
            "price_change_percent": F.lit(None).cast("double"),
            "surge_flag": F.lit(False),
        }
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in OFFER_SCHEMA.fields], *keep)


def stops_word(stops: Column) -> Column:
    """A number of stops as fare events name it; null for null and negative numbers."""
    return F.when(stops == 0, F.lit("zero")).when(stops == 1, F.lit("one")).when(stops >= 2, F.lit("two_or_more"))


def offers_to_events(offer_df: DataFrame, city_aliases: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Offers in the fare-event schema, so collected offers join the stream.

    Airport codes become cities through exact alias matches; hours become
    time-of-day buckets; minutes become hours. ``keep`` names offer columns to carry along.
    """
    aliases = city_aliases.select("alias", "city")
    src = aliases.select(F.col("alias").alias("_sa"), F.col("city").alias("_src"))
    dst = aliases.select(F.col("alias").alias("_da"), F.col("city").alias("_dst"))
    o = offer_df.join(src, offer_df["departure_id"] == src["_sa"], "left")
    o = o.join(dst, o["arrival_id"] == dst["_da"], "left")
    return o.select(
        F.concat(F.col("path"), F.lit("#"), F.col("itinerary_index").cast("string")).alias("event_id"),
        F.col("scrape_timestamp").alias("event_time"),
        "airline",
        F.col("_src").alias("source_city"),
        F.col("_dst").alias("destination_city"),
        hour_slot(F.col("departure_hour")).alias("departure_time"),
        hour_slot(F.col("arrival_hour")).alias("arrival_time"),
        (F.col("duration_minutes") / F.lit(60.0)).alias("duration"),
        stops_word(F.col("stops")).alias("total_stops"),
        join_route(F.col("_src"), F.col("_dst")).alias("route"),
        F.date_format(F.col("travel_date"), "yyyy-MM-dd").alias("date"),
        F.col("price").cast("double").alias("price"),
        F.lit("collector_offers").alias("ingestion_source"),
        *keep,
    )


def archive_rows(files: DataFrame) -> DataFrame:
    """Usable responses with their archive identity.

    ``scrape_stamp`` is the creation instant as yyyyMMdd'T'HHmmss'Z' and
    ``search_id`` falls back to "no_search_id".
    """
    s = valid_searches(files)
    created = F.col("created_at")
    stamp = F.when(
        F.col("scrape_timestamp").isNotNull(),
        F.concat(
            F.regexp_replace(F.substring(created, 1, 10), "-", ""),
            F.lit("T"),
            F.regexp_replace(F.substring(created, 12, 8), ":", ""),
            F.lit("Z"),
        ),
    )
    return s.select(
        "scrape_date",
        "route_code",
        "travel_date",
        stamp.alias("scrape_stamp"),
        F.coalesce(F.col("search_id"), F.lit("no_search_id")).alias("search_id"),
        "content",
    )


def price_insight_history(files: DataFrame) -> DataFrame:
    """The fare history each response reports, merged across searches.

    Every response carries ``price_insights.price_history`` as
    [epoch seconds, price] pairs; repeated searches of a route and travel
    date report overlapping histories. One row per route, travel date,
    currency and UTC history date: the price reported by the newest search
    (ties to the lower price) and the number of searches reporting that day.
    Pairs that are not two numbers are ignored.
    """
    s = valid_searches(files)
    pairs = _get(F.col("doc"), "$.price_insights.price_history", "array<array<double>>")
    points = s.select(
        "route", "travel_date", "currency", "scrape_timestamp", F.explode(pairs).alias("pair")
    ).filter(
        (F.size("pair") == 2) & F.col("pair")[0].isNotNull() & F.col("pair")[1].isNotNull()
    )
    day = F.date_from_unix_date(F.floor(F.col("pair")[0] / F.lit(86_400)).cast("int"))
    rows = points.select(
        "route", "travel_date", "currency", "scrape_timestamp",
        day.alias("history_date"), F.col("pair")[1].alias("price"),
    )
    newest = F.max_by(F.col("price"), F.struct(F.col("scrape_timestamp"), -F.col("price")))
    return rows.groupBy("route", "travel_date", "currency", "history_date").agg(
        newest.alias("price"), F.count(F.lit(1)).alias("searches")
    )


def search_price_summary(files: DataFrame) -> DataFrame:
    """Per usable response: its cheapest offer and the insights it reports.

    ``min_offer_price`` is the lowest price among itineraries with legs;
    ``lowest_price``, ``price_level`` and the typical range come from the
    response's own ``price_insights`` (NULL when absent).
    """
    s = valid_searches(files)
    with_its = evaluate_once(s, "_its", _itineraries(F.col("doc")))
    legged = F.filter(F.col("_its"), _has_legs)
    doc = F.col("doc")
    return with_its.select(
        "path", "route", "travel_date", "currency",
        F.size(legged).alias("offers"),
        F.array_min(F.transform(legged, lambda it: it["price"])).alias("min_offer_price"),
        variant_price(_get(doc, "$.price_insights.lowest_price", "variant")).alias("lowest_price"),
        _get(doc, "$.price_insights.price_level").alias("price_level"),
        variant_price(_get(doc, "$.price_insights.typical_price_range[0]", "variant")).alias("typical_low"),
        variant_price(_get(doc, "$.price_insights.typical_price_range[1]", "variant")).alias("typical_high"),
    )


def price_level_check(files: DataFrame) -> DataFrame:
    """How the responses' own price labels compare with the offers returned.

    Per route and reported price level: responses, and how many had their
    cheapest offer below, within or above the reported typical range, and
    how many reported a lowest price equal to that cheapest offer. Responses
    without a priced offer or without a range count only in ``searches``.
    """
    s = search_price_summary(files)
    low, high, best = F.col("typical_low"), F.col("typical_high"), F.col("min_offer_price")
    return s.groupBy("route", "price_level").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if(best < low).alias("below_typical"),
        F.count_if((best >= low) & (best <= high)).alias("within_typical"),
        F.count_if(best > high).alias("above_typical"),
        F.count_if(F.col("lowest_price") == best).alias("lowest_matches"),
    )


# <scrape date>/<SRC>_<DST>/<travel date>_<stamp>_<search id>.json
_ARCHIVE_PATH = r"^\d{4}-\d\d-\d\d/([^/_]+)_([^/_]+)/(\d{4}-\d\d-\d\d)_(\d{8}T\d{6}Z)_[^/]+\.json$"


def failed_searches(files: DataFrame) -> DataFrame:
    """Routes and travel dates whose latest response is unusable, from the archive's file names.

    ``failed_searches`` counts the unusable responses since the last usable one. A date is served if any
    response of its latest stamp is usable. Files with other names are left out.
    """
    part = [F.regexp_extract("path", _ARCHIVE_PATH, k) for k in range(1, 5)]
    named = parse_searches(files).where(F.col("path").rlike(_ARCHIVE_PATH)).select(
        part[0].alias("departure_id"), part[1].alias("arrival_id"), iso_date(part[2]).alias("outbound_date"), part[3].alias("stamp"), (F.col("status") == "ok").alias("usable")
    ).where("outbound_date is not null")
    route = ("departure_id", "arrival_id", "outbound_date")
    # Stamps sort as text.
    last = F.coalesce(F.max(F.when(F.col("usable"), F.col("stamp"))).over(Window.partitionBy(*route)), F.lit(""))
    since = named.withColumn("last_usable", last).where(F.col("stamp") > F.col("last_usable"))
    return since.groupBy(*route).agg(F.count("*").alias("failed_searches"))
