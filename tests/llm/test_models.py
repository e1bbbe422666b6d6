"""Quality and language models by held-out accuracy, and SentencePiece against its library."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as proto

from farelab.llm.language import REJECT_DEVIATIONS, fit_languages, identify_languages
from farelab.llm.pieces import PART_BYTES, encode_parts, piece_table, read_pieces, tokenize
from farelab.llm.quality import score_quality

# Made-up texts with odd white space, scripts and characters that no piece has.
ODD = [None, "", " ", "  a", "x\n\n  y\t z", "日本語 テスト", "\x00 é́ 🎉", "a" * 70, " " * 40 + "x" + " " * 17, "f(x)  {return 1;}"]


def test_quality_of_held_out_documents(spark, data_root):
    data = {t: spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels")}
    scored = score_quality(data["documents"], data["labels"]).join(data["labels"], "doc_id").where("held_out").toPandas()
    assert (scored["predicted"] == scored["quality"]).mean() > 0.97


def test_quality_without_labels_and_texts(spark):
    documents = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in score_quality(documents, none).collect()} == {0.5}


def test_language_of_held_out_documents(spark, sf_dir):
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = identify_languages(documents).join(documents.select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert (found["lang_pred"] == found["lang"]).mean() > 0.97


def test_language_of_texts_without_letters(spark, odd_dir):
    rows = [(k, x, "en") for k, x in enumerate([None, "", "12 — 3", "the", "a"])]
    known = spark.read.parquet(f"{odd_dir}/documents.parquet").selectExpr("doc_id + 10", "text", "lang")
    found = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string").union(known)).where("doc_id < 5")
    assert [r.lang_pred == "und" for r in found.orderBy("doc_id").collect()] == [True, True, True, False, False]


def test_language_limits_of_all_texts(spark):
    """A rare language among many texts of another one, and one with a single text."""
    random.seed(6)
    texts = {"xx": ["".join(random.choices("abcd ", k=20)) for _ in range(40_000)], "yy": ["".join(random.choices("stuv ", k=20)) for _ in range(30)], "zz": ["klmnklmn"]}
    rows = [(x, lang) for lang, each in texts.items() for x in each]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    for k, lang in enumerate(["xx", "yy"]):
        entropy = model.entropies(pa.array(texts[lang])).min(1)
        assert np.isclose(model.limits[k], entropy.mean() + REJECT_DEVIATIONS * entropy.std(ddof=1), rtol=1e-6)
    assert model.limits[2] == np.inf


def test_language_model_with_few_ngrams(spark, sf_dir):
    """What is left out counts for discounts and shorter n-grams, and its share goes to these."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").limit(200)
    whole, cut = fit_languages(documents), fit_languages(documents, least_share=2e-3)
    assert np.allclose(whole.tables[0][1], cut.tables[0][1])
    following = np.arange(256)
    for model in (whole, cut):
        seen = np.isin(following, model.tables[0][0])
        # What the shortest n-grams leave to bytes that no text has, relative to an even share.
        unseen = (1 - np.exp(model.tables[0][1]).sum(0)) / (~seen).mean()
        for context in (b" th", b"the", b"ing", b"qxz"):
            shares = np.exp(model.log_probabilities((int.from_bytes(context, "big") << 8) + following, 4))
            assert np.allclose(shares[seen].sum(0) + unseen * shares[~seen].sum(0), 1, atol=1e-4)


def _check(spark, table, library, texts, max_words):
    got = tokenize(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), table, max_words).orderBy("doc_id").collect()
    assert all(r.restored for r in got)
    assert [r.pieces for r in got] == [library.encode(x or "") for x in texts]


def test_merging_pieces_like_the_library(spark, sf_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ODD + [r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").limit(50).collect()]
    # Words just below and above the length up to which rare words are merged together.
    texts += ["the" * 20 + x for x in ("", "a", "an", "ant", "ants", "é", "日本")]
    for max_words in (1_000_000, 0):
        _check(spark, read_pieces(path), sentencepiece.SentencePieceProcessor(model_file=path), texts, max_words)


def test_most_likely_pieces_like_the_library(spark):
    """A made-up unigram vocabulary, with scores without ties."""
    model = proto.ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = 1, True
    model.normalizer_spec.add_dummy_prefix, model.normalizer_spec.remove_extra_whitespaces = True, False
    model.pieces.add(piece="<unk>", score=0, type=2)
    for byte in range(256):
        model.pieces.add(piece=f"<0x{byte:02X}>", score=0, type=6)
    for k, piece in enumerate(["▁", "a", "b", "c", "ab", "bc", "abc", "▁a", "▁ab", "ca", "bca", "cc"]):
        model.pieces.add(piece=piece, score=-1 - 0.713 * k - 0.01 * k * k, type=1)
    random.seed(3)
    texts = ["".join(random.choices("abc ", k=random.randint(1, 30))) for _ in range(60)] + ["", "aéb"]
    for max_words in (1000, 0):
        _check(spark, piece_table(model), sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString()), texts, max_words)


def test_pieces_leave_in_parts_of_a_batch():
    """Made-up texts that are too long together for one part; ids stay with their texts."""
    table = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["word " * (PART_BYTES // 12) + str(k) for k in range(5)] + [None]
    batch = pa.RecordBatch.from_arrays([pa.array(range(6)), pa.array(texts)], ["doc_id", "text"])
    parts = list(encode_parts(iter([batch]), table))
    assert len(parts) > 1 and max(part.num_rows for part in parts) < 6
    whole = pa.Table.from_batches(parts).to_pydict()
    assert whole["doc_id"] == list(range(6)) and all(whole["restored"])
    assert len({tuple(x) for x in whole["pieces"]}) == 6 and whole["pieces"][5] == []
