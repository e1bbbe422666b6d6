"""Collected offers as a live topic, and the offer history with price changes that grows from it.

Each offer is one message keyed by its route. A keyed stream compares an offer with the latest earlier
search of the same offer key and appends it to the history at once. Searches may arrive in any order:
an offer whose earlier price only becomes known later is appended again with a higher version, and
readers take the newest version of each offer.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from farelab.operators.offers import flatten_offers
from farelab.operators.pricing import OFFER_KEY, SURGE_THRESHOLD_PERCENT, surge_flag
from farelab.sources.schemas import OFFER_SCHEMA

MESSAGE_SCHEMA = T.StructType([T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType())])
#: Searches may be so much older than the newest one. An offer key not seen for longer is forgotten.
LONGEST_DELAY_DAYS = 400
_JSON_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CHANGES = ("previous_price", "price_change", "price_change_percent", "surge_flag")
_OFFER = T.StructType([T.StructField("offer_id", T.StringType()), *(f for f in OFFER_SCHEMA.fields if f.name not in _CHANGES)])
_VERSIONED = "value string, previous_price bigint, version int"
HISTORY_SCHEMA = T.StructType([*_OFFER.fields, *(OFFER_SCHEMA[c] for c in _CHANGES), T.StructField("version", T.IntegerType())])


def offer_messages(files: DataFrame, routes: DataFrame, holidays: DataFrame) -> DataFrame:
    """One message per offer: the route as key, the offer and its id as a JSON object."""
    rows = flatten_offers(files, routes, holidays, keep=("path", "itinerary_index"))
    rows = rows.withColumn("offer_id", F.concat_ws("#", "path", "itinerary_index"))
    value = F.to_json(F.struct(*_OFFER.fieldNames()), _JSON_TIMES)
    return rows.select(F.col("route").cast("binary").alias("key"), value.cast("binary").alias("value"))


def _compare(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Append the new offers of one route and travel date, and those known ones whose earlier price has changed.

    The state holds each offer once: id, flight, time, price, message, earlier price and version. Offers are
    compared within their flight, which stands for the rest of the offer key.
    """
    if state.hasTimedOut:
        state.remove()
        return
    known = {offer[:2]: offer for offer in zip(*state.get, strict=True)} if state.exists else {}
    for frame in frames:
        for offer_id, flight, micros, price, value in frame[["offer_id", "flight", "micros", "price", "value"]].itertuples(index=False):
            # An offer that is published again stays as it is.
            known.setdefault((offer_id, flight), (offer_id, flight, int(micros), int(price), value, None, 0))
    lowest: dict[str, dict[int, int]] = {}
    for _, flight, micros, price, *_ in known.values():
        prices = lowest.setdefault(flight, {})
        prices[micros] = min(price, prices.get(micros, price))
    times, offers, changed = {flight: sorted(prices) for flight, prices in lowest.items()}, [], []
    for offer_id, flight, micros, price, value, previous, version in known.values():
        before = bisect_left(times[flight], micros)
        now = lowest[flight][times[flight][before - 1]] if before else None
        if version == 0 or now != previous:
            version += 1
            changed.append((value, now, version))
        offers.append((offer_id, flight, micros, price, value, now, version))
    state.update(tuple(list(column) for column in zip(*offers, strict=True)))
    state.setTimeoutTimestamp(max(seen[-1] for seen in times.values()) // 1000 + 86_400_000)
    yield pd.DataFrame(changed, columns=["value", "previous_price", "version"]).astype({"previous_price": "Int64"})


def price_history(messages: DataFrame, threshold_percent: float = SURGE_THRESHOLD_PERCENT) -> DataFrame:
    """The offers of a message stream with their price changes and surge flags, and a ``version``.

    Offers without a price or flight number have no earlier price and need no state.
    """
    value = F.col("value").cast("string")
    read = messages.select(value.alias("value"), F.from_json(value, _OFFER, _JSON_TIMES).alias("o"))
    comparable = F.col("o.price").isNotNull() & F.col("o.flight_number").isNotNull() & F.col("o.scrape_timestamp").isNotNull()
    flight = F.to_json(F.struct(*(F.col(f"o.{c}") for c in OFFER_KEY[2:])))
    keyed = read.where(comparable).select("o.route", "o.travel_date", flight.alias("flight"), "o.scrape_timestamp", "o.offer_id", F.unix_micros("o.scrape_timestamp").alias("micros"), "o.price", "value")
    state = "ids array<string>, flights array<string>, micros array<bigint>, prices array<bigint>, messages array<string>, previous array<bigint>, versions array<int>"
    compared = keyed.withWatermark("scrape_timestamp", f"{LONGEST_DELAY_DAYS} days").groupBy("route", "travel_date").applyInPandasWithState(_compare, _VERSIONED, state, "append", GroupStateTimeout.EventTimeTimeout)
    single = read.where(~comparable).select("value", F.lit(None).cast("bigint").alias("previous_price"), F.lit(1).alias("version"))
    rows = compared.unionByName(single).withColumn("o", F.from_json("value", _OFFER, _JSON_TIMES)).select("o.*", "previous_price", "version")
    rows = rows.withColumn("price_change", F.col("price") - F.col("previous_price"))
    percent = F.when(F.col("previous_price") != 0, 100.0 * F.col("price_change") / F.col("previous_price"))
    return rows.withColumns({"price_change_percent": percent, "surge_flag": surge_flag(threshold_percent)}).select(*HISTORY_SCHEMA.fieldNames())


def price_history_query(messages: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Append the offers of a message stream to the history table at ``path``.

    Without a trigger interval the query reads what there is and stops; it goes on from its checkpoint.
    """
    writer = price_history(messages).writeStream.format("parquet").outputMode("append").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def read_price_history(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of each offer in the history table."""
    newest = spark.read.schema(HISTORY_SCHEMA).parquet(path).groupBy("offer_id").agg(F.max_by(F.struct(*OFFER_SCHEMA.fieldNames()), "version").alias("offer"))
    return newest.select("offer.*")
