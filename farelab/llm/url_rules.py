"""Judge URLs by an allow and block list held as Bloom filter cascades.

A rule names a host and the start of a path, and covers all subdomains; the longest rule that fits a
URL decides. The rules are looked up without a join: a cascade of Bloom filters answers exactly
whether a key is listed, for every key that occurs in the corpus. The first filter holds the listed
keys, the second the unlisted keys that pass the first by mistake, the third the listed keys that
pass the second by mistake, and so on until a filter makes no mistake.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelab.llm.buffers import mixed
from farelab.llm.storage import table_store

#: Largest filter, in bytes, that is gathered and sent to every executor: a list of about 100 million rules.
MAX_FILTER_BYTES = 256 << 20


@dataclass
class BloomFilter:
    """A bit table of 64-bit words; ``level`` makes its hashes differ from those of other filters."""

    words: np.ndarray
    hashes: int
    level: int

    def positions(self, a: np.ndarray, b: np.ndarray) -> Iterator[np.ndarray]:
        """The bits of keys with the hashes ``a`` and ``b``."""
        start = mixed(a + np.uint64(self.level * 0x9E3779B97F4A7C15 % 2**64))
        for k in range(self.hashes):
            yield (start + np.uint64(k) * (b | np.uint64(1))) % np.uint64(64 * len(self.words))

    def holds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        found = np.ones(len(a), bool)
        for at in self.positions(a, b):
            found &= (self.words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) > 0
        return found


def _hashes(a: pa.Array, b: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return tuple(x.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) for x in (a, b))


def _bloom_filter(keys: DataFrame, count: int, mistakes: float, level: int) -> BloomFilter:
    """Filter of ``count`` keys (columns ``a``, ``b``) that passes about the share ``mistakes`` of others."""
    hashes = max(1, round(-math.log2(mistakes)))
    size = math.ceil(count * hashes / math.log(2) / 64) + 1
    if 8 * size > MAX_FILTER_BYTES:
        raise ValueError(f"{count} keys need a filter of {8 * size} bytes; at most {MAX_FILTER_BYTES} are sent to executors")
    empty = BloomFilter(np.zeros(size, np.uint64), hashes, level)

    def bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = np.concatenate(list(empty.positions(batch["a"].to_numpy().view(np.uint64), batch["b"].to_numpy().view(np.uint64))))
            yield pd.DataFrame({"word": (at >> np.uint64(6)).view(np.int64), "bits": (np.uint64(1) << (at & np.uint64(63))).view(np.int64)})

    found = keys.select("a", "b").mapInPandas(bits, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    empty.words[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return empty


def _held(found: Broadcast) -> Column:
    @F.arrow_udf("boolean")
    def holds(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(found.value.holds(*_hashes(a, b)))

    return holds("a", "b")


def filter_cascade(keys: DataFrame, store: Callable[[DataFrame], DataFrame]) -> list[BloomFilter]:
    """Filters that tell the listed ones among ``keys`` (``a``, ``b``: two hashes of a key; ``listed``)."""
    context = keys.sparkSession.sparkContext
    counts = {r["listed"]: r["count"] for r in keys.groupBy("listed").count().collect()}
    inside, outside = keys.where("listed"), keys.where("not listed")
    count, cascade = counts.get(True, 0), []
    # The first filter is as strict as makes the second about as small as the first.
    mistakes = min(0.5, math.sqrt(0.5) * count / max(1, counts.get(False, 0)))
    while count:
        cascade.append(_bloom_filter(inside, count, mistakes, len(cascade)))
        inside, outside, mistakes = store(outside.where(_held(context.broadcast(cascade[-1])))), inside, 0.5
        count = inside.count()
    return cascade


def in_cascade(cascade: list[BloomFilter], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether keys are listed: they are if the first filter that stops them is an even one."""
    listed, passed = np.zeros(len(a), bool), np.arange(len(a))
    for level, bloom in enumerate(cascade):
        passed = passed[bloom.holds(a[passed], b[passed])]
        listed[passed] = level % 2 == 0
    return listed


def url_host(url: Column) -> Column:
    """Host of a URL in lower case (A-Z): what follows the first ``://``; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL, from the end of the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_keys(host: Column, path: Column, host_labels: list[int], path_lengths: list[int]) -> Column:
    """Every rule that could fit a URL, longest first, as an array of host and start of path joined."""
    labels = F.split(host, r"\.")
    # Only ends of the host with as many labels as some rule has, so that a long host costs no more.
    depths = F.filter(F.array(*(F.lit(n) for n in host_labels)), lambda n: n <= F.size(labels))
    hosts = F.transform(depths, lambda n: F.array_join(F.slice(labels, -n, n), "."))
    fitting = F.filter(F.array(*(F.lit(n) for n in path_lengths)), lambda n: n <= F.length(path))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(fitting, lambda n: F.concat(h, F.substring(path, F.lit(1), n)))))
    ranked = F.transform(keys, lambda key: F.struct((-F.length(key)).alias("rank"), key.alias("key")))
    return F.transform(F.array_sort(ranked), lambda x: x["key"])


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Allow or block every page by the longest fitting rule.

    Takes ``page_id`` and ``url`` of ``pages``, and ``host``, ``path`` and ``verdict`` (``allow`` or
    ``block``) of ``rules``; other columns are ignored. Returns one row per page: ``page_id``,
    ``host``, ``path``, ``rule`` (host and path joined, null if none fits) and ``verdict``. A URL on no
    list is allowed. Null URLs and those without ``://`` have an empty host and path. Rules with a null
    are skipped; of two opposite rules for the same key the block holds.
    """
    store = table_store(pages.sparkSession, "url-rules")
    listed = (
        rules.where("host is not null and path is not null and verdict in ('allow', 'block')")
        .groupBy(F.concat("host", "path").alias("key"), F.length("path").alias("length"), F.size(F.split("host", r"\.")).alias("labels"))
        .agg(F.max(F.col("verdict") == "block").alias("blocked"))
    )
    shapes = listed.select("labels", "length").distinct().collect()
    depths, lengths = (sorted({r[name] for r in shapes}) for name in ("labels", "length"))
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    if not lengths:
        return parts.select("*", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    keyed = parts.withColumn("keys", rule_keys(F.col("host"), F.col("path"), depths, lengths))
    hashed = (F.xxhash64("key").alias("a"), F.xxhash64(F.lit("second"), "key").alias("b"))
    known = keyed.select(F.explode("keys").alias("key")).distinct().join(listed.select("key", "blocked"), "key", "left")
    universe = store(known.select(*hashed, F.col("blocked").isNotNull().alias("listed"), F.coalesce("blocked", F.lit(False)).alias("blocked")))
    on_list = filter_cascade(universe.select("a", "b", "listed"), store)
    on_block = filter_cascade(universe.where("listed").select("a", "b", F.col("blocked").alias("listed")), store)
    cascades = pages.sparkSession.sparkContext.broadcast((on_list, on_block))

    @F.arrow_udf("place int, blocked boolean")
    def first_listed(a: pa.Array, b: pa.Array) -> pa.Array:
        """Place (from 1) of the first listed key in each row, 0 if there is none."""
        x, y = _hashes(a.flatten(), b.flatten())
        row = np.repeat(np.arange(len(a)), pa.compute.list_value_length(a).to_numpy(zero_copy_only=False))
        begins = np.searchsorted(row, np.arange(len(a)))
        hits = np.flatnonzero(in_cascade(cascades.value[0], x, y))
        rows, first = np.unique(row[hits], return_index=True)
        place, blocked = np.zeros(len(a), np.int32), np.zeros(len(a), bool)
        place[rows] = hits[first] - begins[rows] + 1
        blocked[rows] = in_cascade(cascades.value[1], x[hits[first]], y[hits[first]])
        return pa.StructArray.from_arrays([pa.array(place), pa.array(blocked)], ["place", "blocked"])

    a, b = (F.transform("keys", f) for f in (lambda key: F.xxhash64(key), lambda key: F.xxhash64(F.lit("second"), key)))
    found = keyed.withColumn("found", first_listed(a, b))
    return found.select(
        "page_id",
        "host",
        "path",
        F.when(F.col("found.place") > 0, F.get("keys", F.col("found.place") - 1)).alias("rule"),
        F.when(F.col("found.blocked"), "block").otherwise("allow").alias("verdict"),
    )
