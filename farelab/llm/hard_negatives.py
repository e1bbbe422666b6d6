"""Hard negatives: rows of another label that score just below an anchor's positives.

Vectors are searched dimension by dimension. For each anchor a task reads whole columns of its part of
the rows, those first where the anchor's own numbers are largest. What the unread columns can still add
to a row's score lies between sums of their smallest and largest contributions, so rows whose score can
no longer matter leave early. Scores of the rows that stay are complete in the end.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelab.llm.storage import table_store
from farelab.llm.vectors import in_parts, is_whole, matrix, usual_length

#: Columns that are read between two looks at the candidates.
STEP = 16
#: Rows and anchors that meet in one task.
SHARD_ROWS = 1 << 15
BLOCK_ANCHORS = 1 << 13


def vertical_scan(columns: np.ndarray, anchor: np.ndarray, live: np.ndarray, narrow: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Candidates that stay, and their inner products with ``anchor``.

    ``columns`` has a row for each dimension and ``live`` marks the candidates. ``narrow`` gets the lowest
    and highest score that each candidate can still reach and tells which ones stay.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort([anchor * columns.min(1), anchor * columns.max(1)], axis=0)[:, order]
    left = ends.sum(1, keepdims=True) - np.cumsum(ends, axis=1)
    rows = np.flatnonzero(live)
    scores = np.zeros(len(rows))
    for first in range(0, len(order), STEP):
        read = order[first : first + STEP]
        scores += anchor[read] @ columns[read[:, None], rows]
        low, high = left[:, min(first + STEP, len(order)) - 1]
        stay = narrow(scores + low, scores + high)
        rows, scores = rows[stay], scores[stay]
    return rows, scores


def _highest(count: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Keep what can be among the ``count`` highest scores."""
    return lambda low, high: high >= (np.partition(low, -count)[-count] if len(low) > count else -np.inf)


def _windows(lows: np.ndarray, highs: np.ndarray, count: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Keep what can be among the ``count`` highest scores of any window from ``lows`` to ``highs``."""

    def narrow(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        stay = np.zeros(len(low), bool)
        for least, most in {*zip(lows.tolist(), highs.tolist(), strict=True)}:
            sure = low[(low >= least) & (high <= most)]
            best = np.partition(sure, -count)[-count] if len(sure) > count else least
            stay |= (high >= best) & (low <= most)
        return stay

    return narrow


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:count]


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80, levels: int = 256,
) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score nearly as high.

    Both frames have ``vec_id``, ``embedding`` and ``label``; other columns are ignored. A number x counts
    as the integer ``floor(levels * x)``, and scores are inner products of these integers, exact up to
    2**53. Positives are the ``positives`` rows of the anchor's label with the highest scores, the smaller
    id first among equals. Negatives have another label and at least ``least_percent`` of the positive's
    score, but no more than that score. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``; pairs without a negative have no row.

    Rows without an id or a label take no part, nor do vectors that are null, of an unusual length or
    with null or non-finite numbers. Repeated rows count once, and rows with the anchor's own id never.
    """
    store, length = table_store(vectors.sparkSession, "hard-negatives"), usual_length(vectors)

    def usable(frame: DataFrame) -> DataFrame:
        whole = frame.where(is_whole(F.col("embedding")) & (F.size("embedding") == length) & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
        return whole.select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * levels)).alias("vector")).distinct()

    rows = store(usable(vectors).withColumn("point", F.monotonically_increasing_id()))
    asked = store(usable(anchors).withColumn("query", F.monotonically_increasing_id()))

    def same_label(near: pa.Table, asked: pa.Table) -> pa.Table:
        columns, ids, found = np.ascontiguousarray(matrix(near["vector"], length).T), near["vec_id"].to_numpy(), []
        for query, anchor_id, anchor in zip(asked["query"].to_pylist(), asked["vec_id"].to_pylist(), matrix(asked["vector"], length), strict=True):
            some, scores = vertical_scan(columns, anchor, ids != anchor_id, _highest(positives)) if len(ids) else ([], [])
            found += [(query, int(ids[some[i]]), int(scores[i])) for i in (_best(scores, ids[some], positives) if len(some) else [])]
        return _table(found, ["query", "positive_id", "positive_score"])

    def firsts(frame: DataFrame, keys: list[str], name: str, count: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(f"{name}_score"), f"{name}_id")
        return frame.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    met = in_parts(rows, asked, "label", SHARD_ROWS, BLOCK_ANCHORS)
    pairs = firsts(met.applyInArrow(same_label, "query long, positive_id long, positive_score long").distinct(), ["query"], "positive", positives)
    windows = pairs.groupBy("query").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))

    def other_labels(near: pa.Table, asked: pa.Table) -> pa.Table:
        columns, ids, found = np.ascontiguousarray(matrix(near["vector"], length).T), near["vec_id"].to_numpy(), []
        labels = near["label"].to_numpy()
        for a, anchor in zip(asked.select(["query", "vec_id", "label", "positives"]).to_pylist(), matrix(asked["vector"], length), strict=True):
            highs = np.array([p["positive_score"] for p in a["positives"]])
            # The least whole score that reaches the share.
            lows = -(-highs * least_percent // 100)
            live = (labels != a["label"]) & (ids != a["vec_id"])
            some, scores = vertical_scan(columns, anchor, live, _windows(lows, highs, negatives))
            for p, least, most in zip(a["positives"], lows, highs, strict=True):
                inside = np.flatnonzero((scores >= least) & (scores <= most))
                for i in inside[_best(scores[inside], ids[some[inside]], negatives)]:
                    found.append((a["query"], p["positive_id"], p["positive_score"], int(ids[some[i]]), int(scores[i])))
        return _table(found, ["query", "positive_id", "positive_score", "negative_id", "negative_score"])

    everything = F.lit(0).alias("all")
    met = in_parts(rows.withColumn("all", everything), store(asked.join(windows, "query")).withColumn("all", everything), "all", SHARD_ROWS, BLOCK_ANCHORS)
    near = met.applyInArrow(other_labels, "query long, positive_id long, positive_score long, negative_id long, negative_score long").distinct()
    best = firsts(near, ["query", "positive_id", "positive_score"], "negative", negatives)
    return best.join(asked.select("query", F.col("vec_id").alias("anchor_id")), "query").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    """A table of whole numbers."""
    return pa.table({name: pa.array([row[i] for row in rows], pa.int64()) for i, name in enumerate(names)})
