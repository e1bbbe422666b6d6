"""Prepare a text corpus for training: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is written and read again as
the next one's documents. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelab.llm.identity import exact_duplicates
from farelab.llm.mixing import count_tokens, deal_documents, plan_mixture
from farelab.llm.pieces import tokenize
from farelab.llm.quality import fit_quality, quality_score
from farelab.llm.queries import MIXTURE, piece_vocabulary
from farelab.llm.simhash import near_duplicates
from farelab.llm.storage import table_store
from farelab.sources.tables import read_table

LEAST_QUALITY = 0.3


def _key(docs: DataFrame) -> Column:
    """What tells rows apart even if ids are missing or repeated: id and text. Rows without an id come last."""
    return F.struct(docs["doc_id"].isNull().alias("unknown"), docs["doc_id"], F.sha2(F.coalesce(docs["text"], F.lit("")), 256).alias("text_sha256"))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(_key(docs).alias("doc_id"), "text")


def _without(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Rows of ``docs`` that stay by ``doc_id``, here the key of a row, and ``kept``; of rows with the same key one stays."""
    changed = verdicts.groupBy(F.col("doc_id").alias("key")).agg(F.max("kept").alias("kept"), F.count("*").alias("rows")).where("not kept or rows > 1")
    changed = table_store(docs.sparkSession, "dropped")(changed)
    left = docs.join(changed, _key(docs) == changed["key"], "left_anti")
    repeated = changed.where("kept")
    if repeated.isEmpty():
        return left
    again = docs.join(repeated, _key(docs) == repeated["key"], "left_semi")
    return left.union(again.select(F.struct("*").alias("row"), _key(again).alias("key")).dropDuplicates(["key"]).select("row.*"))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the classifier, trained on the table ``labels``, finds bad."""
    model = spark.sparkContext.broadcast(fit_quality(docs, read_table(spark, sf_dir, "labels")))
    return docs.where(quality_score(F.col("text"), model) >= LEAST_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each text."""
    return _without(docs, exact_duplicates(_keyed(docs)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    groups = near_duplicates(_keyed(docs), shingle_words=3, max_bits=2)
    return _without(docs, groups.select("doc_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, and put all in the order in which they are to be read."""
    # Rows without an id are told apart by their texts, which all differ after deduplication.
    mark = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    counted = table_store(spark, "counted")(docs.select("doc_id", mark.alias("mark"), "source", count_tokens(F.col("text")).alias("tokens")))
    mixed = deal_documents(docs, plan_mixture(counted, MIXTURE), mark)
    return mixed.repartitionByRange("mixed.block", "mixed.turn").sortWithinPartitions("mixed.block", "mixed.turn").drop("mixed")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of each document."""
    return tokenize(docs, piece_vocabulary())


STAGES = [
    ("quality", filter_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixture", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    store = table_store(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
