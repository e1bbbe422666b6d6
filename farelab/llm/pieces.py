"""SentencePiece encoding and decoding as a relational lattice.

Texts are cut where no piece of the vocabulary can reach across. The different words this leaves are
encoded once each: every substring up to the longest piece is looked up by an equi-join with the piece
table, which gives the edges of the word's lattice, and one fold over a word's edges finds its best
path. Unigram models take the path of the highest total score (Viterbi). BPE models take the edge with
the best rank first and merge along it, which is the same as merging pair after pair.

Documents then look their words up. The most frequent ``MAX_WORDS`` words are sent to the executors;
rarer and very long ones are merged on the spot, by the same lattice and the same fold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelab.llm.buffers import mixed, spans, text_bytes
from farelab.llm.storage import table_store

MAX_WORDS = 400_000
#: Longest word, in characters, that the dictionary takes.
MAX_WORD_CHARS = 60
#: Longest word outside the dictionary, in bytes, that is merged together with others: its places fit into 64 bits.
MAX_MASK_BYTES = 63
#: Leading bits of a name that rule out most strings that are no piece.
NAME_BITS = 20
SPAN_BYTES = 1 << 19
COUNT_BYTES = 1 << 20
PART_BYTES = 1 << 22
#: Pieces that are spelled out at a time.
SPAN_PIECES = 1 << 17
#: How SentencePiece writes a space.
SPACE = "▁"
#: Penalty below the worst score for a character that no piece has, as in the SentencePiece library.
UNKNOWN_PENALTY = 10.0

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)
_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))


def substring_names(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from starts and ends of substrings to their names (hashes), the same wherever a substring stands."""
    powers = np.cumprod(np.r_[np.ones(1, np.uint64), np.full(len(data), _FACTOR, np.uint64)])
    inverse = np.cumprod(np.r_[np.ones(1, np.uint64), np.full(len(data), _INVERSE, np.uint64)])
    sums = np.r_[np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[data] * powers[:-1])]
    return lambda first, last: mixed((sums[last] - sums[first]) * inverse[first] + (last - first).astype(np.uint64))


@dataclass
class PieceTable:
    """Vocabulary of a SentencePiece model: each text piece with its id and score, and the id of byte 0."""

    pieces: dict[str, tuple[int, float]]
    size: int
    first_byte: int
    merges: bool
    words: tuple[np.ndarray, np.ndarray, np.ndarray] = field(default_factory=lambda: (np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.int32)))

    @cached_property
    def longest(self) -> int:
        """Characters of the longest piece."""
        return max(map(len, self.pieces), default=1)

    @cached_property
    def longest_bytes(self) -> int:
        """UTF-8 bytes of the longest piece."""
        return max((len(piece.encode()) for piece in self.pieces), default=1)

    @cached_property
    def named(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Names of all text pieces, sorted, with ids and ranks (0 is merged first), and which leading bits names have."""
        texts = [piece.encode() for piece in self.pieces]
        ends = np.cumsum([len(x) for x in texts], dtype=np.int64)
        names = substring_names(np.frombuffer(b"".join(texts), np.uint8))(np.r_[0, ends[:-1]], ends)
        ids, scores = (np.array(x) for x in zip(*self.pieces.values(), strict=True))
        order = np.argsort(names)
        known = np.zeros(1 << NAME_BITS, bool)
        known[names >> np.uint64(64 - NAME_BITS)] = True
        return names[order], ids[order].astype(np.int32), np.unique(-scores, return_inverse=True)[1][order], known

    def find(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the names are pieces, and the places of those in ``named``."""
        pieces, _, _, known = self.named
        maybe = np.flatnonzero(known[names >> np.uint64(64 - NAME_BITS)])
        at = np.minimum(np.searchsorted(pieces, names[maybe]), len(pieces) - 1)
        same = pieces[at] == names[maybe]
        return maybe[same], at[same]

    @cached_property
    def joins(self) -> np.ndarray:
        """Whether a piece has two ASCII characters side by side; other neighbours are never cut apart."""
        table = np.zeros((256, 256), bool)
        table[128:], table[:, 128:] = True, True
        # A run of spaces stays with the word behind it.
        table[32] = True
        for piece in self.pieces:
            for a, b in zip(piece, piece[1:], strict=False):
                if a < "\x80" and b < "\x80":
                    table[ord(a), ord(b)] = True
        return table.ravel()

    @cached_property
    def spelled(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all pieces by id, joined, and where each starts."""
        texts = [b""] * self.size
        for piece, (number, _) in self.pieces.items():
            texts[number] = piece.encode()
        for byte in range(256):
            texts[self.first_byte + byte] = bytes([byte])
        return np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(x) for x in texts])])


def read_pieces(model_file: str) -> PieceTable:
    """Read a model with byte fallback, no normalisation and a space put before the text."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    with open(model_file, "rb") as file:
        model.ParseFromString(file.read())
    return piece_table(model)


def piece_table(model) -> PieceTable:
    """The vocabulary of a parsed model."""
    rules, kinds = model.normalizer_spec, type(model).SentencePiece
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or not model.trainer_spec.byte_fallback:
        raise ValueError("only models with byte fallback, a leading space and texts as they are")
    pieces = {x.piece.replace(SPACE, " "): (k, x.score) for k, x in enumerate(model.pieces) if x.type in (kinds.NORMAL, kinds.USER_DEFINED)}
    first_byte = next(k for k, x in enumerate(model.pieces) if x.type == kinds.BYTE)
    return PieceTable(pieces, len(model.pieces), first_byte, model.trainer_spec.model_type == 2)


def _words(texts: pa.Array, joins: np.ndarray, size: int = SPAN_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of texts: first and last text, their bytes with a leading space each, and each word's text, start, end and name."""
    # A literal U+2581 is a space to SentencePiece.
    data, starts = text_bytes(pa.compute.replace_substring(texts.cast(pa.large_string()), SPACE, " "))
    for a, b in spans(starts, size):
        own = starts[a : b + 1] - starts[a]
        filled = np.flatnonzero(np.diff(own))
        if not len(filled):
            continue
        run = np.insert(data[starts[a] : starts[b]], own[filled], 32)
        heads = own[filled] + np.arange(len(filled))
        cut = np.ones(len(run) + 1, bool)
        cut[1:-1] = ~joins[run[:-1].astype(np.int64) * 256 + run[1:]] | ((run[1:] == 32) & (run[:-1] != 32))
        cut[heads] = True
        edges = np.flatnonzero(cut)
        first, last = edges[:-1], edges[1:]
        yield a, b, run, a + filled[np.searchsorted(heads, first, "right") - 1], first, last, substring_names(run)(first, last)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices with about ``PART_BYTES`` bytes of ``text``, so that what is made of them never fills the memory for a whole batch."""
    for batch in batches:
        for a, b in spans(text_bytes(batch.column("text"))[1], PART_BYTES):
            yield batch.slice(a, b - a)


def count_words(texts: DataFrame, table: PieceTable) -> DataFrame:
    """The different words of the column ``text``: ``name`` (hash), ``word`` and ``count``."""
    joins = table.joins

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            for _, _, run, _, first, last, names in _words(part.column("text"), joins, COUNT_BYTES):
                found, at, counts = np.unique(names, return_index=True, return_counts=True)
                whole = run.tobytes()
                words = [whole[a:b].decode() for a, b in zip(first[at].tolist(), last[at].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(words, pa.string()), pa.array(counts)], ["name", "word", "count"])

    return texts.select("text").mapInArrow(count, "name long, word string, count long").groupBy("name", "word").agg(F.sum("count").alias("count"))


def _merged(edges: Column, size: Column) -> Column:
    """Fold a word's edges, best rank first, into the pieces that BPE merging ends with.

    The state has a bit for each place between two characters where pieces still meet. An edge merges
    if they meet at both its ends and at one place between.
    """
    def merge(cuts: Column, edge: Column) -> Column:
        fits = (cuts.bitwiseAND(edge["ends"]) == edge["ends"]) & (F.bit_count(cuts.bitwiseAND(edge["inside"])) == 1)
        return F.when(fits, cuts.bitwiseAND(F.bitwise_not(edge["inside"]))).otherwise(cuts)

    joined = F.array_sort(F.filter(edges, lambda x: x["inside"] != 0))
    return F.aggregate(joined, F.expr("shiftleft(1L, size + 1) - 1"), merge)


def _viterbi(edges: Column, size: Column, unknown: float) -> Column:
    """Fold a word's edges, by their ends, into the path with the highest total score."""
    def reach(best: Column, edge: Column) -> Column:
        score = F.get(best, edge["start"])["score"] + edge["score"]
        return F.transform(best, lambda x, k: F.when((k == edge["end"]) & (score > x["score"]), F.struct(score.alias("score"), edge["start"].alias("at"), edge["id"].alias("id"))).otherwise(x))

    def back(path: Column, k: Column) -> Column:
        step = F.get(best, k)
        longer = F.struct(step["at"].alias("at"), F.concat(F.array(F.struct(step["at"].alias("at"), step["id"].alias("id"))), path["path"]).alias("path"))
        return F.when(path["at"] == k, longer).otherwise(path)

    # Every character can also stand for itself, spelled in bytes.
    alone = F.transform(F.sequence(F.lit(0), size - 1), lambda k: F.struct((k + 1).alias("end"), k.alias("start"), F.lit(-1).alias("id"), F.lit(unknown).alias("score")))
    start = F.transform(F.sequence(F.lit(0), size), lambda k: F.struct(F.when(k == 0, 0.0).otherwise(float("-inf")).alias("score"), F.lit(0).alias("at"), F.lit(-1).alias("id")))
    best = F.aggregate(F.array_sort(F.concat(edges, alone)), start, reach)
    nothing = F.array().cast("array<struct<at: int, id: int>>")
    return F.aggregate(F.sequence(size, F.lit(1), F.lit(-1)), F.struct(size.alias("at"), nothing.alias("path")), back)["path"]


def encode_words(words: DataFrame, table: PieceTable) -> DataFrame:
    """Piece ids of each ``word``, by the lattice of all pieces in it: ``name`` and ``ids``."""
    spark = words.sparkSession
    # The piece table is as large as the vocabulary, whatever the data.
    pieces = F.broadcast(spark.createDataFrame([(p, k, float(s)) for p, (k, s) in table.pieces.items()], "piece string, id int, score double"))
    sized = words.select("name", "word", F.length("word").alias("size")).where(F.col("size") <= MAX_WORD_CHARS).repartition("name")
    starts = sized.select("*", F.explode(F.sequence(F.lit(0), F.col("size") - 1)).alias("start"))
    parts = starts.select("*", F.explode(F.sequence(F.col("start") + 1, F.least(F.col("size"), F.col("start") + table.longest))).alias("end"))
    found = parts.withColumn("piece", F.substring("word", F.col("start") + 1, F.col("end") - F.col("start"))).join(pieces, "piece", "left").where("id is not null or end = start + 1")
    if table.merges:
        # By rank and from the left; of edges to one place, the shortest.
        ends, inside = F.expr("shiftleft(1L, start) | shiftleft(1L, end)"), F.expr("shiftleft(1L, end) - shiftleft(2L, start)")
        edge = F.struct((-F.col("score")).alias("rank"), "end", (-F.col("start")).alias("back"), "start", "id", ends.alias("ends"), inside.alias("inside"))
    else:
        edge = F.struct("end", "start", "id", "score")
    lattice = found.groupBy("name", "word", "size").agg(F.collect_list(edge).alias("edges"))

    def spelled(at: Column) -> Column:
        digits = F.hex(F.encode(F.substring("word", at + 1, F.lit(1)), "UTF-8"))
        return F.transform(F.sequence(F.lit(1), F.length(digits), F.lit(2)), lambda k: F.conv(F.substring(digits, k, F.lit(2)), 16, 10).cast("int") + table.first_byte)

    if table.merges:
        cut = lattice.withColumn("cuts", _merged(F.col("edges"), F.col("size")))
        left = F.filter("edges", lambda x: (F.col("cuts").bitwiseAND(x["ends"]) == x["ends"]) & (F.col("cuts").bitwiseAND(x["inside"]) == 0))
        path = cut.withColumn("path", F.array_sort(F.transform(left, lambda x: F.struct(x["start"].alias("at"), x["id"].alias("id")))))
    else:
        unknown = min((s for _, s in table.pieces.values()), default=0.0) - UNKNOWN_PENALTY
        path = lattice.withColumn("path", _viterbi(F.filter("edges", lambda x: x["id"].isNotNull()), F.col("size"), unknown))
    ids = F.flatten(F.transform("path", lambda x: F.when(x["id"] >= 0, F.array(x["id"])).otherwise(spelled(x["at"]))))
    return path.select("name", ids.alias("ids"))


def merge_word(word: str, table: PieceTable) -> list[int]:
    """Piece ids of one word: the lattice and the fold of ``encode_words`` for a word that is not in the dictionary."""
    size, longest, find = len(word), table.longest, table.pieces.get
    shortest = 2 if table.merges else 1
    spans_of = ((a, b, find(word[a:b])) for a in range(size) for b in range(a + shortest, min(size, a + longest) + 1))
    if table.merges:
        # By rank and from the left; `after` has the next place where pieces meet, 0 for places within one.
        after, number = list(range(1, size + 1)), [find(x, (-1,))[0] for x in word]
        for _, end, back, k in sorted((-piece[1], b, -a, piece[0]) for a, b, piece in spans_of if piece):
            middle = after[-back]
            if 0 < middle < end and after[middle] == end:
                after[middle], after[-back], number[-back] = 0, end, k
        path = [(k, number[k]) for k in range(size) if after[k]]
    else:
        worst = min(s for _, s in table.pieces.values()) - UNKNOWN_PENALTY
        edges = [(a, b, *piece) for a, b, piece in spans_of if piece]
        best = [(0.0, 0, -1)] + [(float("-inf"), 0, -1)] * size
        for start, end, k, score in sorted([*edges, *((a, a + 1, -1, worst) for a in range(size))], key=lambda x: (x[1], x[0], x[2])):
            if best[start][0] + score > best[end][0]:
                best[end] = (best[start][0] + score, start, k)
        path, at = [], size
        while at:
            path.append(best[at][1:])
            at = best[at][1]
        path.reverse()
    return [n for at, k in path for n in ([k] if k >= 0 else [table.first_byte + b for b in word[at].encode()])]


def merge_words(data: np.ndarray, starts: np.ndarray, table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of many words of at most ``MAX_MASK_BYTES`` bytes at once, joined, and how many each word has.

    The lattice and the fold of ``encode_words`` for BPE models: the words' best edges merge first, then
    their second ones, and so on. Places are counted in bytes.
    """
    _, ids, ranks, _ = table.named
    name_of, one = substring_names(data), np.uint64(1)
    sizes, everywhere = np.diff(starts), np.arange(len(data))
    word = np.repeat(np.arange(len(sizes)), sizes)
    place, left = (everywhere - starts[word]).astype(np.uint64), starts[word + 1] - everywhere
    cuts = np.bitwise_or.reduceat(np.where(data & 0xC0 != 0x80, one << place, np.uint64(0)), starts[:-1]) | (one << sizes.astype(np.uint64))
    edges = []
    for length in range(2, min(table.longest_bytes, sizes.max()) + 1):
        at = np.flatnonzero(left >= length)
        hit, piece = table.find(name_of(at, at + length))
        edges.append((at[hit], np.full(len(hit), length), ranks[piece]))
    first, length, rank = (np.concatenate(x) for x in zip(*edges, strict=True)) if edges else np.zeros((3, 0), np.int64)
    order = np.lexsort((length, first + length, rank, word[first]))
    first, length = first[order], length[order].astype(np.uint64)
    start, end = one << place[first], one << (place[first] + length)
    ends, inside = start | end, end - (start << one)
    begins = np.searchsorted(word[first], np.arange(len(sizes) + 1))
    waiting, turn = np.flatnonzero(np.diff(begins)), 0
    while len(waiting):
        edge, cut = begins[waiting] + turn, cuts[waiting]
        fits = (cut & ends[edge] == ends[edge]) & (np.bitwise_count(cut & inside[edge]) == 1)
        cuts[waiting[fits]] &= ~inside[edge[fits]]
        turn += 1
        waiting = waiting[begins[waiting] + turn < begins[waiting + 1]]
    heads = np.flatnonzero((cuts[word] >> place) & one)
    tails = np.r_[heads[1:], len(data)]
    hit, piece = table.find(name_of(heads, tails))
    number = np.full(len(heads), -1, np.int32)
    number[hit] = ids[piece]
    # A character that is no piece is spelled in bytes.
    counts = np.where(number >= 0, 1, tails - heads)
    spelled = table.first_byte + data[_gathered(heads, counts)].astype(np.int32)
    number = np.repeat(number, counts)
    return np.where(number >= 0, number, spelled), np.bincount(word[heads], counts, len(sizes)).astype(np.int64)


def merge_rare(data: np.ndarray, first: np.ndarray, last: np.ndarray, table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of the words between ``first`` and ``last`` in ``data``, joined, and how many each word has."""
    together = (last - first <= MAX_MASK_BYTES) & table.merges
    short, long = np.flatnonzero(together), np.flatnonzero(~together)
    found, counts = [np.zeros(0, np.int32)], np.zeros(len(first), np.int64)
    if len(short):
        sizes = last[short] - first[short]
        ids, counts[short] = merge_words(data[_gathered(first[short], sizes)], np.r_[0, np.cumsum(sizes)], table)
        found.append(ids)
    for k in long:
        found.append(np.array(merge_word(data[first[k] : last[k]].tobytes().decode(), table), np.int32))
        counts[k] = len(found[-1])
    order = np.r_[short, long]
    starts = np.empty(len(first), np.int64)
    starts[order] = np.r_[0, np.cumsum(counts[order])][:-1]
    return np.concatenate(found)[_gathered(starts, counts)], counts


def learn_words(texts: DataFrame, table: PieceTable, max_words: int = MAX_WORDS) -> PieceTable:
    """The table with a dictionary of the most frequent words of the column ``text``, at most ``max_words``."""
    words = table_store(texts.sparkSession, "words")(count_words(texts, table))
    least, room = 1, max_words
    for row in words.groupBy("count").agg(F.count("*").alias("words")).orderBy(F.desc("count")).toLocalIterator():
        room -= row["words"]
        if room < 0:
            least = row["count"] + 1
            break
    known = encode_words(words.where(F.col("count") >= least), table).toArrow().combine_chunks()
    names = known["name"].to_numpy().view(np.uint64)
    lists = known["ids"].combine_chunks()
    order = np.argsort(names)
    lists = lists.take(pa.array(order)) if len(order) else lists
    sizes = pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False)
    table.words = (names[order], np.r_[0, np.cumsum(sizes)].astype(np.int64), lists.flatten().to_numpy().astype(np.int32))
    return table


def _gathered(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places start, start + 1, ... for each run."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def encode_texts(texts: pa.Array, table: PieceTable) -> pa.ListArray:
    """Piece ids of each text; null and empty texts have none."""
    names, begins, numbers = table.words
    counts, out = np.zeros(len(texts), np.int64), [np.zeros(0, np.int32)]
    for _, _, run, text, first, last, own in _words(texts, table.joins):
        different, at, which = np.unique(own, return_index=True, return_inverse=True)
        place = np.minimum(np.searchsorted(names, different), max(0, len(names) - 1))
        rare = np.flatnonzero(names[place] != different) if len(names) else np.arange(len(different))
        merged, lengths = merge_rare(run, first[at[rare]], last[at[rare]], table)
        starts, sizes = (begins[place], begins[place + 1] - begins[place]) if len(names) else np.zeros((2, len(different)), np.int64)
        # Rare words stand behind those of the dictionary that this run uses.
        common = np.ones(len(different), bool)
        common[rare] = False
        local = np.r_[numbers[_gathered(starts[common], sizes[common])], merged].astype(np.int32)
        sizes[rare] = lengths
        starts = np.empty(len(different), np.int64)
        starts[np.r_[np.flatnonzero(common), rare]] = np.r_[0, np.cumsum(np.r_[sizes[common], lengths])][:-1]
        out.append(local[_gathered(starts[which], sizes[which])])
        counts += np.bincount(text, sizes[which], len(texts)).astype(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), pa.array(np.concatenate(out)))


def decode_texts(ids: pa.ListArray, table: PieceTable) -> pa.Array:
    """Text of each list of piece ids, without the leading space; bytes that are no UTF-8 become U+FFFD."""
    data, starts = table.spelled
    sizes = np.diff(starts)
    numbers = ids.flatten().to_numpy(zero_copy_only=False)
    ends = np.r_[0, np.cumsum(pa.compute.fill_null(pa.compute.list_value_length(ids), 0).to_numpy(zero_copy_only=False))]
    out = []
    for a, b in spans(ends, SPAN_PIECES):
        own = numbers[ends[a] : ends[b]]
        lengths = sizes[own]
        whole = data[_gathered(starts[own], lengths)].tobytes()
        edges = np.r_[0, np.cumsum(lengths)][ends[a : b + 1] - ends[a]].tolist()
        out += [whole[x:y].removeprefix(b" ").decode("utf-8", "replace") for x, y in zip(edges, edges[1:], strict=False)]
    return pa.array(out, pa.string())


def encode(text: Column, table: Broadcast) -> Column:
    """``encode_texts`` for a text column."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return encode_texts(texts, table.value)

    return ids(text)


def decode(ids: Column, table: Broadcast) -> Column:
    """``decode_texts`` for a column of piece ids."""

    @F.arrow_udf("string")
    def texts(column: pa.Array) -> pa.Array:
        return decode_texts(column, table.value)

    return texts(ids)


def encode_parts(batches: Iterator[pa.RecordBatch], table: PieceTable) -> Iterator[pa.RecordBatch]:
    """``doc_id``, piece ids of ``text`` and whether decoding them gives the text back (null as empty).

    Ids leave part by part, so neither Python nor Spark holds those of a whole batch.
    """
    for part in _parts(batches):
        texts = part.column("text")
        ids = encode_texts(texts, table)
        same = pa.compute.equal(decode_texts(ids, table), pa.compute.fill_null(texts, "").cast(pa.string()))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, same], ["doc_id", "pieces", "restored"])


def tokenize(documents: DataFrame, table: PieceTable, max_words: int = MAX_WORDS) -> DataFrame:
    """Encode every document, and decode it again as a check.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row: ``doc_id``,
    ``n_pieces``, ``pieces`` (ids) and ``restored``, whether decoding gives the text back. It does for
    every text without U+2581, which SentencePiece reads as a space. Null counts as empty.
    """
    spark: SparkSession = documents.sparkSession
    shared = spark.sparkContext.broadcast(learn_words(documents, table, max_words))
    kind = documents.schema["doc_id"].dataType.simpleString()
    encoded = documents.select("doc_id", "text").mapInArrow(lambda batches: encode_parts(batches, shared.value), f"doc_id {kind}, pieces array<int>, restored boolean")
    return encoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", "restored")
