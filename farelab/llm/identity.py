"""Exact duplicates by naming blocks of text until each document has one name.

A text is cut into blocks of fixed size. Equal blocks get the same name and different blocks
different ones; then neighbouring names are joined in pairs, which are named in the same way, until
one name is left. Two texts of as many blocks are equal exactly if their last names are.

A name is a hash and a place: all distinct values with the same hash are sorted, and the place tells
them apart. So names are free of collisions, hold no matter how the data is partitioned, and only
values that do share a hash (about one in 10^19 pairs) must be looked up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelab.llm.storage import table_store

BLOCK_CHARS = 4096


def plain_text(text: Column) -> Column:
    """Text with each run of white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_blocks(text: Column, size: int) -> Column:
    """Blocks of ``size`` characters; an empty text is one empty block."""
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0))
    return F.when(F.length(text) > 0, blocks).otherwise(F.array(F.lit("")))


def value_hash(value: Column) -> Column:
    """Hash under which a block, or a pair of names, is filed."""
    return F.xxhash64(value)


def name_values(values: DataFrame) -> Callable[[Column], Column]:
    """A function from a value to its name, collision-free over the column ``value``.

    Only the values that share their hash with another one are fetched; there are next to none.
    """
    filed = values.distinct().withColumn("hash", value_hash(F.col("value")))
    shared = filed.groupBy("hash").count().where("count > 1").select("hash")
    same_hash = Window.partitionBy("hash").orderBy("value")
    places = [] if shared.isEmpty() else filed.join(shared, "hash").withColumn("place", F.row_number().over(same_hash)).where("place > 1")
    place = F.lit(1)
    if places:
        known = places.agg(F.map_from_entries(F.collect_list(F.struct("value", "place"))).alias("places")).first()["places"]
        kind = values.schema["value"].dataType
        table = F.map_from_arrays(F.array(*(F.lit(v) if isinstance(v, str) else _constant(v) for v in known)).cast(f"array<{kind.simpleString()}>"), F.array(*map(F.lit, known.values())))
        return lambda value: F.struct(value_hash(value).alias("hash"), F.coalesce(F.try_element_at(table, value), place).alias("place"))
    return lambda value: F.struct(value_hash(value).alias("hash"), place.alias("place"))


def _constant(value: object) -> Column:
    """A pair of names as a constant column."""
    if isinstance(value, tuple):
        return F.struct(*(_constant(part).alias(name) for name, part in value.asDict(recursive=False).items()))
    return F.lit(value)


def document_names(documents: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add to each row its ``identity``, equal exactly for equal texts, and ``text_sha256`` of the plain text.

    Returns ``doc_id``, ``row`` (tells repeated rows apart), ``text_sha256`` and ``identity``.
    """
    store = table_store(documents.sparkSession, "document-names")
    texts = documents.select("doc_id", plain_text(F.col("text")).alias("plain"))
    blocks = texts.select(F.explode(text_blocks(F.col("plain"), block_chars)).alias("value"))
    name = name_values(blocks)
    named = store(texts.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        F.sha2("plain", 256).alias("text_sha256"),
        F.transform(text_blocks(F.col("plain"), block_chars), name).alias("names"),
    ).withColumn("blocks", F.size("names")))
    longest = named.agg(F.max("blocks")).first()[0] or 1
    while longest > 1:
        pairs = F.transform(
            F.sequence(F.lit(0), F.floor((F.size("names") - 1) / 2)),
            lambda k: F.struct(F.get("names", (2 * k).cast("int")).alias("left"), F.get("names", (2 * k + 1).cast("int")).alias("right")),
        )
        paired = named.withColumn("pairs", F.when(F.size("names") > 1, pairs))
        name = name_values(paired.select(F.explode("pairs").alias("value")))
        named = store(paired.withColumn("names", F.when(F.size("names") > 1, F.transform("pairs", name)).otherwise(F.col("names"))).drop("pairs"))
        longest = (longest + 1) // 2
    return named.select("doc_id", "row", "text_sha256", F.struct("blocks", F.get("names", F.lit(0)).alias("name")).alias("identity"))


def exact_duplicates(documents: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Find documents with the same text, apart from the kind and amount of white space.

    Takes ``doc_id`` and ``text``; other columns are ignored, and a null text counts as empty. Returns
    one row per input row: ``doc_id``, ``keep_id`` (the smallest ``doc_id`` with this text),
    ``group_size``, ``kept`` (true for one row of each group) and ``text_sha256``. Of repeated rows
    one is kept; a null ``doc_id`` counts as the largest.
    """
    store = table_store(documents.sparkSession, "exact-duplicates")
    named = document_names(documents, block_chars)
    rank = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row")
    groups = store(named.groupBy("identity").agg(F.min(rank).alias("first"), F.count("*").alias("group_size")))
    return named.join(groups, "identity").select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )
