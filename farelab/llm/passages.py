"""Remove every passage that occurs more than once in a corpus, byte for byte.

A passage is any string of ``length`` bytes; two equal strings that start anywhere, in one document or
two, are both removed. Strings are compared by names of 64 bits: the name of 2n bytes is a hash of the
names of its two halves, so every step reuses the one before. Strings with the same name count as equal;
their bytes are not compared, and two different ones share a name about once in 10^19 pairs.

Not every passage has to be compared. Of the strings of ``GRAM`` bytes that a passage runs through, the
one with the lowest name marks it, and equal passages have the same mark. Passages in a row with one
mark form a stretch, and only stretches are dealt out first. A mark that occurs once ends there.
Where whole stretches are equal, all their passages are repeated. Only the remaining stretches, at
the edges of repeated text, are compared passage by passage.

Marks are counted first. The stretches are then found anew and leave the task that finds them only if
their mark is repeated, and a text is moved only if something was found in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelab.llm.buffers import mixed, spans, text_bytes
from farelab.llm.partners import has_partner, may_match, partner_bits
from farelab.llm.storage import table_store

LENGTH = 200
GRAM = 32
#: Stretches under one mark that a task compares in memory; the passages of more are counted by Spark.
CROWDED = 20_000
SPAN_BYTES = 1 << 18

_BYTE_NAMES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mixed(left * np.uint64(0x2545F4914F6CDD1D) + right)


def bucket_names(data: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """For each length, the names of the strings of so many bytes that start at each byte."""
    found, names, size = {}, _BYTE_NAMES[data], 1
    for length in sorted(lengths):
        while 2 * size <= length:
            names, size = _joined(names[: len(names) - size], names[size:]), 2 * size
        rest = length - size
        found[length] = _joined(names[: len(names) - rest], names[rest:]) if rest else names
    return [found[length] for length in lengths]


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Lowest of each ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[: len(values) - size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def marked_passages(data: np.ndarray, starts: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, name, mark and text of each passage of neighbouring texts, and the names of all grams."""
    if len(data) < length:
        return (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    grams, names = bucket_names(data, (gram, length))
    # Equal grams: the one furthest left is the mark.
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    marks = (_lowest(ranked, length - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    ends = np.repeat(starts[1:], np.diff(starts))[: len(names)]
    at = np.flatnonzero(np.arange(len(names)) + length <= ends)
    return at, names[at], marks[at], grams


def _as_lists(texts: np.ndarray, count: int, columns: dict[str, np.ndarray]) -> pa.Array:
    """Rows in the order of their text as one list of structs for each text."""
    offsets = np.searchsorted(texts, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(x) for x in columns.values()], list(columns)))


def find_stretches(length: int, gram: int, marks: Broadcast | None = None):
    """UDF: the stretches of each text from the first to the last start of a passage, with the names of mark and stretch.

    With the bit table ``marks``, stretches whose mark is not in it are left out.
    """

    @F.arrow_udf("array<struct<first: int, last: int, mark: bigint, stretch: bigint>>")
    def stretches(texts: pa.Array) -> pa.Array:
        data, starts = text_bytes(texts)
        found = []
        for a, b in spans(starts, SPAN_BYTES):
            own = starts[a : b + 1] - starts[a]
            at, names, mark, grams = marked_passages(data[starts[a] : starts[b]], own, length, gram)
            if not len(at):
                continue
            text = np.searchsorted(own, at, "right") - 1
            begins = np.flatnonzero(np.r_[True, (mark[1:] != mark[:-1]) | (text[1:] != text[:-1])])
            ends = np.r_[begins[1:], len(at)] - 1
            # The passages of a stretch overlap, so its first and last one and its size name it.
            named = grams[mark[begins]]
            if marks is not None:
                kept = may_match(marks.value, named)
                begins, ends, named = begins[kept], ends[kept], named[kept]
            stretch = _joined(_joined(names[begins], names[ends]), (ends - begins).astype(np.uint64))
            text = text[begins]
            found.append((a + text, at[begins] - own[text], at[ends] - own[text], named.view(np.int64), stretch.view(np.int64)))
        text, first, last, mark, stretch = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 5
        return _as_lists(text, len(texts), {"first": first.astype(np.int32), "last": last.astype(np.int32), "mark": mark, "stretch": stretch})

    return stretches


def _cut_out(texts: pa.Array, first: pa.Array, end: pa.Array) -> pa.Array:
    """The bytes of each text between given starts and ends."""
    data, starts = text_bytes(texts)
    whole = memoryview(data)
    return pa.array(
        [[bytes(whole[at + a : at + b]) for a, b in zip(x, y, strict=True)] for at, x, y in zip(starts.tolist(), first.to_pylist(), end.to_pylist(), strict=False)],
        pa.list_(pa.binary()),
    )


def _passage_names(pieces: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of all passages in each piece, their pieces and their places in them."""
    data, starts = text_bytes(pieces)
    (names,) = bucket_names(data, (length,))
    piece = np.repeat(np.arange(len(pieces)), np.diff(starts))[: len(names)]
    at = np.flatnonzero(np.arange(len(names)) + length <= starts[piece + 1])
    return names[at], piece[at], at - starts[piece[at]]


def _repeated_in_pieces(pieces: DataFrame, length: int, crowded: int) -> DataFrame:
    """Passages that several pieces with the same mark have, as spans of the documents.

    ``pieces`` are all different: ``mark``, ``piece``, and the ``doc_id``, ``version`` and ``first`` where
    it begins.
    """
    sizes = pieces.groupBy("mark").count()
    tasks = max(1, pieces.count() // crowded)
    many = sizes.where(F.col("count") > crowded).select("mark")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        names, piece, place = _passage_names(pa.array(rows["piece"], pa.binary()), length)
        names = _joined(rows["mark"].to_numpy().view(np.uint64)[piece], names)
        # A passage that a piece has twice counts too.
        _, which, counts = np.unique(names, return_inverse=True, return_counts=True)
        again = counts[which] > 1
        piece, begin = piece[again], place[again] + rows["first"].to_numpy()[piece[again]]
        heads = np.flatnonzero(np.r_[True, (piece[1:] != piece[:-1]) | (begin[1:] != begin[:-1] + 1)]) if len(piece) else np.zeros(0, np.int64)
        tails = np.r_[heads[1:], len(piece)][: len(heads)] - 1
        found = rows[["doc_id", "version"]].iloc[piece[heads]]
        return found.assign(first=begin[heads], last=begin[tails])

    kind = pieces.schema["doc_id"].dataType.simpleString()
    few = pieces.join(many, "mark", "left_anti").groupBy(F.pmod("mark", F.lit(tasks))).applyInPandas(compare, f"doc_id {kind}, version long, first int, last int")

    @F.arrow_udf("array<bigint>")
    def names_of(column: pa.Array) -> pa.Array:
        names, piece, _ = _passage_names(column, length)
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(piece, np.arange(len(column) + 1)).astype(np.int32)), pa.array(names.view(np.int64)))

    passages = pieces.join(many, "mark", "left_semi").select("doc_id", "version", "first", F.posexplode(names_of("piece")).alias("place", "name"))
    again = passages.groupBy("name").count().where("count > 1").select("name")
    begin = (F.col("first") + F.col("place")).alias("first")
    return few.union(passages.join(again, "name").select("doc_id", "version", begin, begin.alias("last")))


def repeated_spans(documents: DataFrame, length: int = LENGTH, gram: int = GRAM, crowded: int = CROWDED) -> DataFrame:
    """First and last start of repeated passages: ``doc_id``, ``version`` (hash of the text), ``first``, ``last``."""
    store = table_store(documents.sparkSession, "repeated-passages")
    rows = documents.select("doc_id", F.xxhash64("text").alias("version"), "text")
    named = rows.select(F.inline(find_stretches(length, gram)("text")))
    counts = named.groupBy("mark").agg(F.count("*").alias("n"), (F.min("stretch") != F.max("stretch")).alias("mixed"))
    marks = store(counts.where("n > 1").select("mark", "mixed"))
    again = find_stretches(length, gram, partner_bits(marks.select(F.col("mark").alias("key"))))
    repeated = store(rows.select("doc_id", "version", F.inline(again("text"))).join(marks, "mark"))
    one = F.min(F.struct("doc_id", "version", "first", "last")).alias("one")
    different = store(repeated.where("mixed").groupBy("mark", "stretch").agg(F.count("*").alias("n"), one))
    whole = repeated.where("not mixed").union(repeated.where("mixed").join(different.where("n > 1").select("mark", "stretch"), ["mark", "stretch"]).select(repeated.columns))
    wanted = store(different.select("one.*", "mark").groupBy("doc_id", "version").agg(F.collect_list(F.struct("first", (F.col("last") + length).alias("end"), "mark")).alias("cut")))
    cut = _with_text(rows.where(has_partner(_text_key(), _texts_of(wanted))), wanted, "cut").select("doc_id", "version", F.explode(F.arrays_zip("cut", F.arrow_udf(_cut_out, "array<binary>")("text", F.col("cut.first"), F.col("cut.end")).alias("piece"))).alias("x"))
    pieces = store(cut.select("doc_id", "version", "x.cut.mark", "x.cut.first", "x.piece").dropDuplicates(["doc_id", "version", "first"]))
    return whole.select("doc_id", "version", "first", "last").union(_repeated_in_pieces(pieces, length, crowded))


def _text_key() -> Column:
    return F.xxhash64("doc_id", "version")


def _texts_of(found: DataFrame) -> Broadcast:
    """Bit table of the texts in which something was found."""
    return partner_bits(found.select(_text_key().alias("key")))


def _with_text(rows: DataFrame, found: DataFrame, column: str, how: str = "inner") -> DataFrame:
    """Join rows of texts with what was found in them; null ids match."""
    key = F.struct("doc_id", "version").alias("key")
    return rows.select(key, "text").join(found.select(key, column), "key", how).select("key.*", "text", column)


def _without(texts: pa.Array, first: pa.Array, end: pa.Array) -> pa.Array:
    """Each text without the bytes between the given starts and ends."""
    data, starts = text_bytes(texts)
    rows = []
    for a, b, x, y in zip(starts[:-1].tolist(), starts[1:].tolist(), first.to_pylist(), end.to_pylist(), strict=True):
        own, inside = data[a:b], np.zeros(b - a + 1, np.int32)
        np.add.at(inside, np.array(x or [], np.int64), 1)
        np.add.at(inside, np.array(y or [], np.int64), -1)
        gone = np.cumsum(inside[:-1]) > 0
        rows.append((b - a, int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum()), own[~gone].tobytes()))
    columns = list(zip(*rows, strict=True)) or [()] * 4
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.StructArray.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], ["n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(documents: DataFrame, length: int = LENGTH, gram: int = GRAM, crowded: int = CROWDED) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else.

    Takes ``doc_id`` and ``text``; other columns are ignored. All strings are judged on the input, none
    crosses documents, and overlapping ones count. Returns one row per input row: ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken removed runs) and ``kept``, the remaining bytes,
    which may split a character. Null and shorter texts stay as they are, null as empty.
    """
    rows = documents.select("doc_id", F.xxhash64("text").alias("version"), "text")
    found = repeated_spans(documents, length, gram, crowded)
    store = table_store(documents.sparkSession, "repeats-by-text")
    by_text = store(found.groupBy("doc_id", "version").agg(F.collect_list(F.struct("first", (F.col("last") + length).alias("end"))).alias("spans")))
    listed = has_partner(_text_key(), _texts_of(by_text))
    joined = _with_text(rows.where(listed), by_text, "spans", "left")
    without = F.arrow_udf(_without, "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    changed = joined.select("doc_id", without("text", F.col("spans.first"), F.col("spans.end")).alias("x")).select("doc_id", "x.*")
    whole = F.coalesce("text", F.lit("")).cast("binary")
    nothing = F.lit(0).cast("long")
    unchanged = rows.where(~listed).select("doc_id", F.octet_length(whole).cast("long").alias("n_bytes"), nothing.alias("n_removed"), nothing.alias("n_spans"), whole.alias("kept"))
    return changed.union(unchanged)
