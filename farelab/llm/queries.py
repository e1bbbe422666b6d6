"""Corpus jobs over the stored tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelab.llm.alignment import TokenizerPair, align_tokenizers, count_links
from farelab.llm.hamming_search import nearest_vectors
from farelab.llm.identity import exact_duplicates
from farelab.llm.language import identify_languages
from farelab.llm.mixing import MixtureTarget, mix_sources
from farelab.llm.passages import remove_repeats
from farelab.llm.pieces import PieceTable, read_pieces, tokenize
from farelab.llm.product_search import largest_products
from farelab.llm.quality import score_quality
from farelab.llm.simhash import near_duplicates
from farelab.llm.surrogates import replace_private
from farelab.llm.url_rules import judge_urls
from farelab.sources.tables import read_table

#: Sources are evened out until the smallest is read one and a half times.
MIXTURE = MixtureTarget(evenness=0.99, max_repetition=1.5)
#: Host, start of path and verdict; the longest rule that fits a URL decides.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading list that mixes the sources of all documents to target weights."""
    return mix_sources(read_table(spark, data_dir, "documents"), MIXTURE)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by host and path rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere."""
    left = remove_repeats(read_table(spark, data_dir, "documents"), length=200)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), folds=5, threshold=0.3)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stands for every document with the same text."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document."""
    return identify_languages(read_table(spark, data_dir, "documents"), folds=3)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest codes of every twentieth embedding among all embeddings."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=10)


def private_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates for personal data and secrets.

    The key is that of the environment variable SURROGATE_KEY, so that whoever has the texts alone
    cannot recompute surrogates. Without it, a run draws its own, and surrogates differ between runs.
    """
    key = os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)
    return replace_private(read_table(spark, data_dir, "documents"), key)


def piece_vocabulary(name: str = "piece_bpe_32k.model") -> PieceTable:
    """A SentencePiece model from the folder in the environment variable TOKENIZER_DIR."""
    return read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], name))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them."""
    return tokenize(read_table(spark, data_dir, "documents"), piece_vocabulary())


def closest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty embeddings with the largest inner product with every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    found = largest_products(vectors, vectors.where("vec_id % 20 = 0"), k=20)
    return found.select(F.col("vec_id").alias("query_id"), "rank", F.col("neighbour_id").alias("vec_id"), "score")


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer split every document alike.

    Their files are in the folder that the environment variable TOKENIZER_DIR names.
    """
    folder = os.environ["TOKENIZER_DIR"]
    pair = TokenizerPair.read(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    aligned = align_tokenizers(read_table(spark, data_dir, "documents"), pair)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
