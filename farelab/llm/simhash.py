"""Near-duplicate documents by SimHash fingerprints, joined as a binary trie with itself.

A fingerprint sums up a document's word shingles in 64 bits; documents whose fingerprints differ in
few bits share most shingles. All fingerprints form a binary trie. The join walks pairs of trie
nodes from the top: it adds up the bits in which the two paths differ and leaves a pair as soon as
they are too many.

To deal the walk out, each fingerprint is turned so that each of ``max_bits + 1`` segments leads
once. Of two linked fingerprints at least one segment is equal, so every link lies below one node
of that segment's trie, and nodes are walked independently. A node with very many fingerprints is
dealt out again as pairs of its descendants.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from farelab.llm.buffers import text_bytes
from farelab.llm.graphs import connected_components
from farelab.llm.storage import table_store

BITS = 64
HASH_SEED = 42
#: Fingerprints that one task walks at a time.
NODE_ROWS = 100_000
#: Further bits by which a node with more fingerprints is dealt out.
SPLIT_BITS = 10
#: Node pairs that a walk holds at a time.
WALK_PAIRS = 1_000_000


def simhash(text: bytes, words: int) -> int:
    """SimHash of a text's lower-cased word shingles as an unsigned number; 0 without words."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)), strict=False)) if len(tokens) > words else [b" ".join(tokens)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    ones = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, words: int) -> Column:
    """SimHash of a text column as a long."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        data, starts = text_bytes(texts)
        whole = data.tobytes()
        found = [simhash(whole[a:b], words) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return prints(text)


def close_pairs(values: np.ndarray, first: np.ndarray, last: np.ndarray, depth: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of distinct values in the same range that differ in at most ``max_bits`` bits.

    ``values`` are unsigned and sorted within each range ``first`` to ``last``, whose members agree in
    the first ``depth`` bits. A trie node is a range of positions.
    """
    waiting = [(depth, np.stack([first, last, first, last, np.zeros_like(first)]))]
    while waiting:
        depth, nodes = waiting.pop()
        if nodes.shape[1] > WALK_PAIRS:
            waiting += [(depth, part) for part in np.array_split(nodes, nodes.shape[1] // WALK_PAIRS + 1, axis=1)]
            continue
        a, a_end, b, b_end, differ = nodes
        leaves = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[leaves], b[leaves]
        near = np.bitwise_count(values[x] ^ values[y]) <= max_bits
        yield x[near & (x != y)], y[near & (x != y)]
        if leaves.all():
            continue
        a, a_end, b, b_end, differ = nodes[:, ~leaves]
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(BITS - 1 - depth)) & np.uint64(1), dtype=np.int64)])
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        itself = a == b
        below = [
            (a, a_mid, b, b_mid, differ),
            (a_mid, a_end, b_mid, b_end, differ),
            (a, a_mid, b_mid, b_end, differ + 1),
            tuple(part[~itself] for part in (a_mid, a_end, b, b_mid, differ + 1)),
        ]
        nodes = np.concatenate([np.stack(part) for part in below], axis=1)
        a, a_end, b, b_end, differ = nodes
        waiting.append((depth + 1, nodes[:, (a < a_end) & (b < b_end) & (differ <= max_bits) & ~((a == b) & (a_end - a == 1))]))


def _forest(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``count`` positions reaches over the pairs."""
    low = np.arange(count)
    while True:
        least = np.minimum(low[a], low[b])
        new = low.copy()
        np.minimum.at(new, low[a], least)
        np.minimum.at(new, low[b], least)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def fingerprint_links(prints: DataFrame, max_bits: int, node_rows: int = NODE_ROWS) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct long column ``fingerprint`` within ``max_bits`` bits.

    Each task returns a spanning forest of the links it finds: the same components, fewer rows.
    """
    width = BITS // (max_bits + 1)
    turns = F.array(*(
        F.struct(
            F.lit(turn).alias("turn"),
            (F.shiftleft("fingerprint", turn * width).bitwiseOR(F.shiftrightunsigned("fingerprint", BITS - turn * width)) if turn else F.col("fingerprint")).alias("turned"),
        )
        for turn in range(max_bits + 1)
    ))
    turned = prints.select("fingerprint", F.explode(turns).alias("t")).select(
        "fingerprint", "t.turned", F.xxhash64("t.turn", F.shiftrightunsigned("t.turned", BITS - width)).alias("node")
    )
    crowded = turned.groupBy("node").count().where(F.col("count") > node_rows).select("node", F.lit(True).alias("crowded"))
    # A descendant meets itself and every sibling that the error budget lets it reach.
    path = F.shiftrightunsigned("turned", BITS - width - SPLIT_BITS).bitwiseAND(F.lit(2**SPLIT_BITS - 1))
    reach = F.array(*(F.lit(flip) for flip in range(2**SPLIT_BITS) if flip.bit_count() <= max_bits))
    pairs = F.transform(reach, lambda flip: F.xxhash64("node", F.least(path, path.bitwiseXOR(flip)), F.greatest(path, path.bitwiseXOR(flip))))
    dealt = turned.join(crowded, "node", "left").withColumn("node", F.explode(F.when(F.col("crowded"), pairs).otherwise(F.array("node"))))
    tasks = max(1, (max_bits + 1) * prints.count() // node_rows)

    def walk(rows: pd.DataFrame) -> pd.DataFrame:
        node, values, own = rows["node"].to_numpy(), rows["turned"].to_numpy().view(np.uint64), rows["fingerprint"].to_numpy()
        order = np.lexsort((values, node))
        node, values, own = node[order], values[order], own[order]
        first = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
        last = np.r_[first[1:], len(node)]
        many = last - first > 1
        found = [np.stack(pair) for pair in close_pairs(values, first[many], last[many], width, max_bits)]
        a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        low = _forest(len(own), a, b)
        hung = np.flatnonzero(low != np.arange(len(own)))
        return pd.DataFrame({"a": own[hung], "b": own[low[hung]]})

    return dealt.select("node", "turned", "fingerprint").groupBy(F.pmod("node", F.lit(tasks)).alias("task")).applyInPandas(walk, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2, node_rows: int = NODE_ROWS) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked, directly or over others.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id`` of the
    group. Shingles are lower-cased (A-Z) runs of ``shingle_words`` words, a shorter text is one
    shingle, and null, empty and blank texts have fingerprint zero. Repeated rows stay; a null
    ``doc_id`` counts as the largest.
    """
    store = table_store(documents.sparkSession, "near-duplicates")
    prints = store(documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    nodes = store(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    labels = connected_components(fingerprint_links(nodes.select("fingerprint"), max_bits, node_rows), store)
    labelled = store(nodes.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint")))
    groups = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    named = store(labelled.join(groups, "label").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
