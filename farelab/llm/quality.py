"""Text-quality scores: logistic regression on hashed word n-grams, trained online.

A text becomes the words and word pairs it holds, each hashed to one of ``2 ** BUCKET_BITS`` weights.
Training follows the regularised leader (FTRL-proximal), which keeps rare and useless weights at
zero; a score is the sparse dot product of a text's n-gram shares and the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelab.llm.buffers import mixed, spans, text_bytes

BUCKET_BITS = 18
#: Bytes of text whose n-grams are hashed at a time.
SPAN_BYTES = 1 << 19
#: Labelled texts that training takes at most, about; the sample is drawn by a hash of the id.
MAX_EXAMPLES = 12_000
EPOCHS = 3
#: FTRL-proximal: learning rate, its offset, and the two penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)
#: Kinds of bytes: white space, letters and digits (also all beyond ASCII), other signs. A word is a run of one kind.
_KINDS = np.array([0 if chr(b) in "\t\n\v\f\r " else 1 if b >= 128 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)
_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))


def _powers(base: int, count: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(count, base, np.uint64))])


def ngrams(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word pairs of neighbouring texts, and the text (0, 1, ...) that each is in.

    A word followed by itself counts as the pair "same word again", whatever the word.
    """
    kinds = _KINDS[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kinds[1:] != kinds[:-1]
    edge[starts] = True
    edges = np.flatnonzero(edge)
    first, last = edges[:-1], edges[1:]
    words = kinds[first] > 0
    first, last = first[words], last[words]
    if not len(first):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[data] * _powers(_FACTOR, len(data) - 1))])
    names = mixed((sums[last] - sums[first]) * _powers(_INVERSE, len(data) - 1)[first])
    text = np.searchsorted(starts, first, "right") - 1
    near = text[1:] == text[:-1]
    pairs = mixed(names[:-1] * np.uint64(3) + names[1:])
    pairs[names[1:] == names[:-1]] = 1 << 63
    found = np.concatenate([names, pairs[near]])
    return (found >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.concatenate([text, text[1:][near]])


def _each_span(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, starts = text_bytes(texts)
    for a, b in spans(starts, SPAN_BYTES):
        yield a, b, *ngrams(data[starts[a] : starts[b]], starts[a : b + 1] - starts[a])


@dataclass
class QualityModel:
    """Weights by n-gram bucket, and the bias."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of good quality; texts without words get that of the bias alone."""
        logits = np.full(len(texts), self.bias)
        for a, b, buckets, text in _each_span(texts):
            counts = np.bincount(text, minlength=b - a)
            logits[a:b] += np.bincount(text, self.weights[buckets], b - a) / np.sqrt(np.maximum(counts, 1))
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def train(texts: pa.Array, good: np.ndarray, epochs: int = EPOCHS) -> QualityModel:
    """Fit the weights, one text after the other in the given order."""
    # The n-grams of a span stay in one array: an array for each text would take several times the memory.
    examples = []
    for a, b, buckets, text in _each_span(texts):
        found, counts = np.unique(text << BUCKET_BITS | buckets, return_counts=True)
        ends = np.searchsorted(found, np.arange(b - a + 1) << BUCKET_BITS)
        examples.append((a, ends, (found & ((1 << BUCKET_BITS) - 1)).astype(np.int32), counts.astype(np.int32)))
    lead, squares = np.zeros((1 << BUCKET_BITS) + 1), np.zeros((1 << BUCKET_BITS) + 1)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    for a, ends, buckets, counts in examples * epochs:
        for k, (first, last) in enumerate(pairwise(ends)):
            found, own = np.append(buckets[first:last], 1 << BUCKET_BITS), counts[first:last]
            shares = np.append(own / np.sqrt(max(1, own.sum())), 1.0)
            z, n = lead[found], squares[found]
            w = weights(z, n)
            gradient = (1 / (1 + np.exp(-np.clip(w @ shares, -30, 30))) - good[a + k]) * shares
            lead[found] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / ALPHA * w
            squares[found] += gradient**2
    fitted = weights(lead, squares)
    return QualityModel(fitted[:-1].astype(np.float32), float(fitted[-1]))


def fit_quality(documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> QualityModel:
    """Train on documents (``doc_id``, ``text``) with a ``quality`` of 0 or 1 in ``labels``.

    At most about ``max_examples`` labelled texts are used, so that one task can read them in turn:
    those with the lowest hashes of their ids. Only the fitted weights reach the driver. Without any
    usable label every text scores 0.5.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = min(1.0, max_examples / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64(F.lit("draw"), "doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # One text of each id, so that repeated rows don't enlarge the sample.
    sample = documents.select("doc_id", "text").join(drawn, "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.min("quality").alias("quality"))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("turn")
        model = train(pa.array(rows["text"], pa.string()), rows["quality"].to_numpy())
        return pd.DataFrame({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    rows = sample.select("text", "quality", F.xxhash64("doc_id", "text").alias("turn"), F.lit(0).alias("all"))
    fitted = rows.groupBy("all").applyInPandas(fit, "weights binary, bias double").first()
    if fitted is None:
        return QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), 0.0)
    return QualityModel(np.frombuffer(fitted["weights"], np.float32), fitted["bias"])


def quality_score(text: Column, model: Broadcast) -> Column:
    """Score of a text column between 0 and 1 with a broadcast ``QualityModel``."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.value.scores(texts))

    return score(text)


def score_quality(documents: DataFrame, labels: DataFrame, folds: int = 5, threshold: float = 0.3) -> DataFrame:
    """Score every document for quality, leaving one fold of the labels out of the training.

    Takes ``doc_id`` and ``text`` of ``documents``, ``doc_id`` and ``quality`` of ``labels``; other
    columns are ignored. A document is held out if the CRC-32 of its id is divisible by ``folds``.
    Returns one row per input row: ``doc_id``, ``held_out``, ``score`` (0 to 1; null and empty texts
    get the model's bias) and ``predicted``, 1 from ``threshold`` on.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False))
    model = documents.sparkSession.sparkContext.broadcast(fit_quality(documents, labels.where(~held_out)))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
