"""Which tokens of two tokenizers cover the same text.

Both tokenizers read a whole document. Two tokens are linked where their bytes overlap. Every stretch
between two neighbouring token ends, of either side, lies in one token of each, so each stretch is one
link. Bytes where both tokenizers end a token separate groups, the smallest stretches that both cut alike.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelab.llm.buffers import spans, text_bytes
from farelab.llm.storage import table_store

#: Text that is aligned at a time, in bytes.
CHUNK_BYTES = 1 << 22
#: Links whose corpus-wide counts every task holds; the counts of all others are joined.
HELD_LINKS = 1 << 20
#: How byte-level tokenizers split text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The regular expressions of the faster library fail on very long runs of white space.
_LONG_SPACE = re.compile(r"\s{2000}")
_B_BITS = 32


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable characters stand for themselves, the other bytes for the characters from U+0100 on.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """A byte-level BPE tokenizer of the ``tokenizers`` library, from the text of its file."""

    def __init__(self, definition: str):
        self._exact = tokenizers.Tokenizer.from_str(definition)
        self._exact.encode_special_tokens = True
        model, byte = json.loads(definition)["model"], byte_symbols()
        self.tokens = [b""] * (max(self._exact.get_vocab(with_added_tokens=True).values()) + 1)
        for token, i in model["vocab"].items():
            self.tokens[i] = bytes(byte[c] for c in token)
        # With ids in the order of merging, a faster library gives the same ids.
        merged = ["".join(pair if isinstance(pair, list) else pair.split(" ")) for pair in model["merges"]]
        ordered = [model["vocab"][token] for token in merged] == list(range(256, 256 + len(merged)))
        ranks = {token: i for i, token in enumerate(self.tokens) if token}
        self._fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}) if ordered else None

    def encode(self, text: str) -> list[int]:
        if self._fast is None or _LONG_SPACE.search(text):
            return self._exact.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)


class PieceTokenizer:
    """A SentencePiece tokenizer, from the bytes of its model file."""

    def __init__(self, model: bytes):
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.tokens = [
            bytes([int(piece[3:-1], 16)]) if self._pieces.IsByte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(self._pieces.IdToPiece(list(range(self._pieces.GetPieceSize()))))
        ]

    def encode(self, text: str) -> list[int]:
        return self._pieces.encode(text, num_threads=1)


@dataclass(frozen=True)
class TokenizerPair:
    """The files of both tokenizers; tasks build the tokenizers from them."""

    byte_definition: str
    piece_model: bytes

    @classmethod
    def read(cls, byte_file: str, piece_file: str) -> TokenizerPair:
        with open(byte_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
            return cls(a.read(), b.read())


class _Alignment:
    """Aligns the tokens of both tokenizers over the same text."""

    def __init__(self, a_side: ByteTokenizer, b_side: PieceTokenizer):
        self.a_side, self.b_side = a_side, b_side
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side.tokens], np.int64) for side in (a_side, b_side))
        # How an id is written: each twice, inside a group and at the end of its side of the group.
        self.written = [f"{i}{mark}" for side, marks in ((a_side, ",|"), (b_side, ",;")) for i in range(len(side.tokens)) for mark in marks]

    def groups_and_links(self, a: np.ndarray, b: np.ndarray) -> tuple[str, np.ndarray]:
        """Groups as text, and each link as ``a id * 2**32 + b id``."""
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        both = np.sort(np.r_[a_ends, b_ends], kind="stable")
        again = both[1:] == both[:-1]
        ends, shared = both[np.r_[True, ~again]], both[1:][again]
        links = (a[np.searchsorted(a_ends, ends)] << _B_BITS) + b[np.searchsorted(b_ends, ends)]
        a_group, b_group = np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)
        a_written = 2 * a + (shared[a_group] == a_ends)
        b_written = 2 * (b + len(self.a_sizes)) + (shared[b_group] == b_ends)
        # In each group the ids of a, then those of b.
        order = np.argsort(np.r_[2 * a_group, 2 * b_group + 1], kind="stable")
        return "".join(map(self.written.__getitem__, np.r_[a_written, b_written][order].tolist()))[:-1], links

    def row(self, text: str | None) -> tuple:
        """The columns of ``align_tokenizers`` for one text."""
        none = (0, 0, 0, 0, "", [], [])
        if not text:
            return none
        a, b, whole = self.a_side.encode(" " + text), self.b_side.encode(text), b" " + text.encode()
        if any(b"".join(map(side.tokens.__getitem__, ids)) != whole for side, ids in ((self.a_side, a), (self.b_side, b))):
            return none
        groups, each = self.groups_and_links(np.array(a, np.int64), np.array(b, np.int64))
        links, times = np.unique(each, return_counts=True)
        return len(a), len(b), groups.count("|"), len(each), groups, links, times


@lru_cache(maxsize=1)
def _alignment(pair: TokenizerPair) -> _Alignment:
    return _Alignment(ByteTokenizer(pair.byte_definition), PieceTokenizer(pair.piece_model))


_ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>, times array<long>"


def align_tokenizers(documents: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Token groups and links of every document.

    The byte-level tokenizer (a) reads a space and the text, the SentencePiece tokenizer (b) the text,
    to which it adds a space itself; names of special tokens are plain text. Returns ``doc_id``, the
    numbers of tokens, groups and links, ``groups`` as ``a ids|b ids`` separated by semicolons, and
    the distinct ``links`` (``a id * 2**32 + b id``) with how many ``times`` each occurs. Other columns
    are ignored. Null and empty texts, and texts that tokens of either side do not spell exactly, have
    no tokens: zeros and an empty text. Repeated rows and ids stay as they are.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alignment = _alignment(pair)
        for batch in batches:
            _, starts = text_bytes(batch.column(1))
            for first, last in spans(starts, CHUNK_BYTES):
                rows = [alignment.row(text) for text in batch.column(1)[first:last].to_pylist()]
                columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), _ARROW, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], *columns], ["doc_id", *_NAMES])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(align, f"doc_id {kind}, {_ALIGNED}")


_ARROW = [pa.int64()] * 4 + [pa.string()] + [pa.list_(pa.int64())] * 2
_NAMES = [column.split()[0] for column in _ALIGNED.split(", ")]


def count_links(aligned: DataFrame, held: int = HELD_LINKS) -> DataFrame:
    """Add how common each document's links are in the whole corpus.

    ``count_sum`` adds up the corpus-wide count of every link, and ``n_best`` counts the links that are
    the most frequent of their b token, ties included. ``links`` and ``times`` are dropped. The counts
    of the ``held`` most frequent links go to every task; documents' other links are joined with theirs.
    """
    spark = aligned.sparkSession
    store = table_store(spark, "token-alignment")
    rows = store(aligned.withColumn("row", F.monotonically_increasing_id()))
    each = rows.select(F.explode(F.arrays_zip("links", "times")).alias("x")).groupBy(F.col("x.links").alias("link"))
    counts = store(each.agg(F.sum("x.times").alias("count")))
    # At most one row for each b token of the vocabulary.
    b_token = F.col("link").bitwiseAND((1 << _B_BITS) - 1)
    highest = counts.groupBy(b_token.alias("b")).agg(F.max("count").alias("highest"))
    counts = store(counts.withColumn("b", b_token).join(highest, "b").select("link", "count", (F.col("count") == F.col("highest")).alias("best")))
    frequent = counts.orderBy(F.desc("count"), "link").limit(held).orderBy("link").toArrow()
    keys, totals, best = (frequent.column(i).to_numpy() for i in range(3))

    @F.arrow_udf("n_best long, count_sum long, others array<struct<link: long, times: long>>")
    def known(links: pa.Array, times: pa.Array) -> pa.Array:
        link, often = (x.flatten().to_numpy(zero_copy_only=False) for x in (links, times))
        starts = np.r_[0, np.cumsum(links.value_lengths().to_numpy(zero_copy_only=False))]
        at = np.minimum(np.searchsorted(keys, link), max(len(keys) - 1, 0))
        met = keys[at] == link if len(keys) else np.zeros(len(link), bool)

        def per_row(x: np.ndarray) -> np.ndarray:
            return np.diff(np.r_[0, np.cumsum(x)][starts])

        sums = [np.zeros(len(links), np.int64)] * 2
        if len(keys):
            sums = [per_row(often * (met & best[at])), per_row(np.where(met, often * totals[at], 0))]
        left = np.r_[0, np.cumsum(~met)][starts].astype(np.int32)
        others = pa.StructArray.from_arrays([pa.array(link[~met]), pa.array(often[~met])], ["link", "times"])
        return pa.StructArray.from_arrays([pa.array(sums[0]), pa.array(sums[1]), pa.ListArray.from_arrays(pa.array(left), others)], ["n_best", "count_sum", "others"])

    counted = store(rows.withColumn("x", known("links", "times")).drop("links", "times").select("*", "x.*").drop("x"))
    rare = counted.select("row", F.inline("others")).join(counts, "link").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"), F.sum(F.col("times") * F.col("count")).alias("rare_sum")
    )

    def both(name: str, other: str) -> Column:
        return (F.col(name) + F.coalesce(F.col(other), F.lit(0))).alias(name)

    kept = [c for c in counted.columns if c not in ("row", "n_best", "count_sum", "others")]
    return counted.join(rare, "row", "left").select(*kept, both("n_best", "rare_best"), both("count_sum", "rare_sum"))
