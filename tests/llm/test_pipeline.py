"""Stages of the corpus pipeline."""

from __future__ import annotations

import random

import pytest

from corpus_pipeline import drop_exact_copies, drop_near_copies, mix, run


@pytest.mark.parametrize("stage", [drop_exact_copies, drop_near_copies])
def test_copies_without_unique_ids(spark, stage):
    # Made-up texts; some rows have no id, and some share one.
    random.seed(4)
    a, b, c, d, e = (" ".join(random.choices("abcdefghijklmnopqrstuvwxyz", k=60)) for _ in range(5))
    rows = [(None, a), (None, a), (None, b), (None, c), (1, c), (2, c), (2, d), (3, e), (3, e), (4, None), (4, "")]
    left = stage(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.text or "", r.doc_id or 0) for r in left) == sorted([(a, 0), (b, 0), (c, 1), (d, 2), (e, 3), ("", 4)])


def test_stages_keep_columns_of_any_name(spark):
    # Made-up texts; half of the rows have no id.
    rows = [(k if k % 2 else None, f"text {k // 2 * 2}", "large" if k % 5 else "small", k, "x") for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, key int, mark string")
    for stage in (drop_exact_copies, drop_near_copies, mix):
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "source", "key", "mark"]
    assert {(r.text, r.key, r.mark) for r in docs.collect()} <= {(r[1], r[3], r[4]) for r in rows}


def test_whole_pipeline(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = run(spark, folder).toPandas()
    assert set(got["doc_id"]) <= set(texts) and len(got) > len(texts) / 3
    left = [" ".join((texts[i] or "").split()) for i in set(got["doc_id"])]
    assert len(left) == len(set(left))
