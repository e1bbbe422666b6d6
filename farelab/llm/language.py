"""Language identification with one Kneser-Ney character model per language.

Letters are read as their UTF-8 bytes, lower-cased where they are ASCII; everything else counts as
one space. N-grams of up to seven bytes fit into one integer, so a model is a few sorted arrays of
exact n-grams, with a column of log-probabilities for each language. A text gets the language with
the lowest cross-entropy per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelab.llm.buffers import spans, text_bytes
from farelab.llm.storage import table_store

ORDER = 4
#: N-grams with at least this share of their length and language stay in the model; others back off to shorter ones.
LEAST_SHARE = 1e-5
#: A text is accepted up to so many standard deviations above the mean cross-entropy of its language.
REJECT_DEVIATIONS = 4.0
SPAN_BYTES = 1 << 19
UNKNOWN = "und"

_SPACE = 32
_LETTERS = np.array([b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() and b < 128 else _SPACE for b in range(256)], np.uint8)


def _letters(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the letters with single spaces before, between and after words, and the text each is in."""
    found = _LETTERS[data]
    texts = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    gap = found == _SPACE
    keep = ~gap
    keep[1:] |= ~gap[:-1] & (texts[1:] == texts[:-1])
    found, texts = found[keep], texts[keep]
    # Each text starts with a space.
    heads = np.flatnonzero(np.r_[True, texts[1:] != texts[:-1]]) if len(texts) else np.zeros(0, np.int64)
    return np.insert(found, heads, _SPACE), np.insert(texts, heads, texts[heads])


def _grams(letters: np.ndarray, texts: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of ``order`` bytes within a text, packed into integers, and their texts."""
    size = max(0, len(letters) - order + 1)
    packed = np.zeros(size, np.int64)
    for k in range(order):
        packed = (packed << 8) | letters[k : k + size]
    inside = texts[:size] == texts[order - 1 :]
    return packed[inside], texts[:size][inside]


def _each_span(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, starts = text_bytes(texts)
    for a, b in spans(starts, SPAN_BYTES):
        yield a, b, *_letters(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a])


def count_ngrams(documents: DataFrame, order: int = ORDER) -> DataFrame:
    """How often each n-gram of ``order`` bytes occurs in the texts of each ``lang``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            codes, names = langs.indices.to_numpy(zero_copy_only=False), langs.dictionary
            for a, _, letters, texts in _each_span(batch.column(1)):
                grams, text = _grams(letters, texts, order)
                found, counts = np.unique((codes[a + text].astype(np.int64) << 8 * order) | grams, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(found >> 8 * order)), pa.array(found & ((1 << 8 * order) - 1)), pa.array(counts)], ["lang", "gram", "n"]
                )

    return documents.select("lang", "text").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModel:
    """N-grams of each length in sorted arrays, with a row of figures and a column for each language.

    ``tables[k]`` has the n-grams of ``k + 1`` bytes, their log-probabilities, and the log-weight that
    they, as a context, leave to shorter n-grams. ``limits`` are the highest accepted cross-entropies.
    """

    languages: list[str]
    tables: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    limits: np.ndarray

    def log_probabilities(self, grams: np.ndarray, order: int) -> np.ndarray:
        known, values, _ = self.tables[order - 1]
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        out = values[at]
        missed = np.flatnonzero(known[at] != grams)
        if not len(missed):
            return out
        if order == 1:
            out[missed] = np.log(1 / 256)
            return out
        rest = self.log_probabilities(grams[missed] & ((1 << 8 * (order - 1)) - 1), order - 1)
        contexts, _, left = self.tables[order - 2]
        context = grams[missed] >> 8
        at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
        out[missed] = rest + np.where((contexts[at] == context)[:, None], left[at], 0)
        return out

    def entropies(self, texts: pa.Array) -> np.ndarray:
        """Cross-entropy per byte of each text under each language; NaN for texts without letters."""
        out = np.full((len(texts), len(self.languages)), np.nan)
        order = len(self.tables)
        for a, b, letters, text in _each_span(texts):
            grams, text = _grams(letters, text, order)
            # Texts shorter than the longest n-gram are judged by their shorter ones.
            found = self.log_probabilities(grams, order)
            counts = np.bincount(text, minlength=b - a)
            with np.errstate(invalid="ignore"):
                for k in range(len(self.languages)):
                    out[a:b, k] = -np.bincount(text, found[:, k], b - a) / counts
            if order > 2 and (counts == 0).any():
                short = np.flatnonzero(counts == 0)
                out[a + short] = LanguageModel(self.languages, self.tables[: order - 1], self.limits).entropies(texts.take(pa.array(a + short)))
        return out


def count_shorter(counted: DataFrame, order: int) -> DataFrame:
    """N-grams of all lengths up to ``order``, from those of ``order`` bytes.

    Shorter n-grams are counted by the number of different bytes seen before them. Adds ``length`` and
    ``total``, the sum of ``n`` over all n-grams that differ in the last byte only.
    """
    store = table_store(counted.sparkSession, "ngrams")
    levels = [store(counted)]
    for length in range(order - 1, 0, -1):
        gram = F.col("gram").bitwiseAND(F.lit((1 << 8 * length) - 1).cast("long"))
        levels.append(store(levels[-1].groupBy("lang", gram.alias("gram")).agg(F.count("*").alias("n"))))
    rows = reduce(DataFrame.union, (level.withColumn("length", F.lit(order - k)) for k, level in enumerate(levels)))
    return store(rows.withColumn("total", F.sum("n").over(Window.partitionBy("length", "lang", F.shiftright("gram", 8)))))


def kneser_ney(languages: list[str], levels: list[pd.DataFrame], discounts: np.ndarray) -> LanguageModel:
    """Interpolated Kneser-Ney models from n-grams of each length, their counts and totals.

    ``discounts`` has a row for each length and a column for each language. N-grams can be left out: a
    context passes on to shorter n-grams all that those given here do not take of its total.
    """
    width = len(languages)
    model = LanguageModel(languages, [], np.full(width, np.inf))
    for length, (level, discount) in enumerate(zip(levels, discounts, strict=True), 1):
        code = pd.Index(languages).get_indexer(level["lang"])
        known, row = np.unique(level["gram"].to_numpy(), return_inverse=True)
        share = np.zeros((len(known), width))
        share[row, code] = (level["n"].to_numpy() - discount[code]) / level["total"].to_numpy()
        contexts, at = np.unique(known >> 8, return_inverse=True)
        left = np.ones((len(contexts), width))
        np.subtract.at(left, at, share)
        left = np.maximum(left, 1e-12)
        if length == 1:
            lower = np.full((len(known), width), 1 / 256)
        else:
            # A context must be in the table of its length to have a weight there, even if it was left out.
            shorter = np.union1d(model.tables[-1][0], contexts)
            passed_on = np.zeros((len(shorter), width))
            passed_on[np.searchsorted(shorter, contexts)] = np.log(left)
            model.tables[-1] = (shorter, model.log_probabilities(shorter, length - 1), passed_on)
            lower = np.exp(model.log_probabilities(known & ((1 << 8 * (length - 1)) - 1), length - 1))
        model.tables.append((known, np.log(share + left[at] * lower), np.zeros((len(known), width))))
    model.tables = [(known, log_p.astype(np.float32), left.astype(np.float32)) for known, log_p, left in model.tables]
    return model


def fit_languages(documents: DataFrame, order: int = ORDER, least_share: float = LEAST_SHARE) -> LanguageModel | None:
    """Train on all rows with ``text`` and ``lang``; None if there are none.

    N-grams are counted where the texts are read, and discounts, the usual estimate from the n-grams
    seen once and twice, come from all of them; the driver receives those that make up at least
    ``least_share`` of their length and language, which are no more than 1 / ``least_share`` of each, and all single bytes. The rejection limits come from all of the same texts; a language whose
    texts do not differ, or that has only one, gets none.
    """
    known = documents.where("lang is not null and text is not null").select("lang", "text")
    counted = count_shorter(count_ngrams(known, order), order)
    sums = counted.groupBy("length", "lang").agg(F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice"), F.sum("n").alias("all"))
    seen = sums.toPandas()
    if seen.empty:
        return None
    seen["discount"] = (seen["once"] / np.maximum(1, seen["once"] + 2 * seen["twice"])).clip(0.1, 0.9)
    discounts = seen.pivot(index="length", columns="lang", values="discount").sort_index().sort_index(axis=1)
    languages = list(discounts.columns)
    rows = counted.join(sums.select("length", "lang", "all"), ["length", "lang"]).where((F.col("length") == 1) | (F.col("n") >= least_share * F.col("all"))).drop("all").toPandas()
    model = kneser_ney(languages, [rows[rows["length"] == length] for length in discounts.index], discounts.to_numpy())
    shared = documents.sparkSession.sparkContext.broadcast(model)
    own = known.select("lang", language(F.col("text"), shared)["entropy"].alias("entropy"))
    measured = own.groupBy("lang").agg(F.mean("entropy").alias("mean"), F.stddev("entropy").alias("spread")).where("spread > 0").collect()
    limits = {r["lang"]: r["mean"] + REJECT_DEVIATIONS * r["spread"] for r in measured}
    model.limits = np.array([limits.get(name, np.inf) for name in languages])
    return model


def language(text: Column, model: Broadcast) -> Column:
    """Best language of a text column, its share among all languages, cross-entropy, and whether it passes the limit."""

    @F.arrow_udf("lang string, score double, entropy double, accepted boolean")
    def identify(texts: pa.Array) -> pa.Array:
        entropies = model.value.entropies(texts)
        without = np.isnan(entropies[:, 0])
        entropies[without] = 0
        best = entropies.argmin(1)
        lowest = entropies[np.arange(len(best)), best]
        shares = 1 / np.exp(-8 * (entropies - lowest[:, None])).sum(1)
        names = pa.array(model.value.languages).take(pa.array(best))
        return pa.StructArray.from_arrays(
            [
                pa.compute.if_else(pa.array(without), UNKNOWN, names),
                pa.array(np.where(without, 0.0, shares)),
                pa.array(lowest, mask=without),
                pa.array(~without & (lowest <= model.value.limits[best])),
            ],
            ["lang", "score", "entropy", "accepted"],
        )

    return identify(text)


def identify_languages(documents: DataFrame, folds: int = 3) -> DataFrame:
    """Predict the language of every document, leaving one fold out of the training.

    Takes ``doc_id``, ``text`` and ``lang``; other columns are ignored. A document is held out if the
    CRC-32 of its id leaves remainder 1 when divided by ``folds``. Returns one row per input row:
    ``doc_id``, ``held_out``, ``lang_pred`` (``und`` for null texts and texts without a letter, and for
    all if there is nothing to learn from), ``score`` (0 to 1) and ``accepted``, false where even the
    best language explains the text unusually badly.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 1, F.lit(False))
    rows = documents.select("doc_id", held_out.alias("held_out"), "text")
    model = fit_languages(documents.where(~held_out))
    if model is None:
        return rows.select("doc_id", "held_out", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    found = rows.select(
        "doc_id",
        "held_out",
        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"),
        language(F.col("text"), documents.sparkSession.sparkContext.broadcast(model)).alias("found"),
    )
    return found.select(
        "doc_id",
        "held_out",
        F.when(F.col("letters"), F.col("found.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("letters"), F.col("found.score")).otherwise(0.0).alias("score"),
        (F.col("letters") & F.col("found.accepted")).alias("accepted"),
    )
