"""Tokens of two tokenizers over the same text, against a comparison of all their byte ranges."""

from __future__ import annotations

import os
import sys
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
import tokenizers

from farelab.llm import alignment
from farelab.llm.alignment import TokenizerPair, align_tokenizers, byte_symbols, count_links

# Made-up texts; the last ones hold names of special tokens, the mark for a space and a very long blank.
TEXTS = [
    "the fare to the harbour", "the fare", "the fare", None, "", " ", "  two  blanks \n\t x", "unbelievably supercalifragilistic",
    "Überfahrt nach Münster, 12,50 €", "中文 text 🛫🛬 ok", "á ﬁ \xa0nbsp", "<|endoftext|> <s> </s> <0x41> <unk>", "a▁b", "x" + " " * 5000 + "y", "\x00 null\x7f",
]


def _all_pairs(texts: list[str | None]) -> list[tuple]:
    folder, symbols = os.environ["TOKENIZER_DIR"], byte_symbols()
    a_side = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    documents = []
    for text in texts:
        a = a_side.encode(" " + (text or ""), add_special_tokens=False)
        b = b_side.encode(text or "")
        a_bytes = [bytes(symbols[c] for c in t) for t in a.tokens]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_side.IsByte(i) else p.replace("▁", " ").encode() for i in b for p in [b_side.IdToPiece(i)]]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            documents.append(([], [], [], ""))
            continue
        a_ends, b_ends = list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))
        links = [
            (x, y) for x, xs, x_end in zip(a.ids, a_bytes, a_ends, strict=True) for y, ys, y_end in zip(b, b_bytes, b_ends, strict=True)
            if max(x_end - len(xs), y_end - len(ys)) < min(x_end, y_end)
        ]
        groups, begin = [], 0
        for end in sorted(set(a_ends) & set(b_ends)):
            sides = [",".join(str(i) for i, e in zip(ids, ends, strict=True) if begin < e <= end) for ids, ends in ((a.ids, a_ends), (b, b_ends))]
            groups.append("|".join(sides))
            begin = end
        documents.append((a.ids, b, links, ";".join(groups)))
    counts = Counter(link for d in documents for link in d[2])
    highest: dict[int, int] = {}
    for (_, y), n in counts.items():
        highest[y] = max(highest.get(y, 0), n)
    return [
        (len(a), len(b), groups.count("|"), len(links), groups, sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links))
        for a, b, links, groups in documents
    ]


@pytest.fixture(scope="module")
def pair():
    folder = os.environ["TOKENIZER_DIR"]
    return TokenizerPair.read(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")


@pytest.mark.parametrize("held", [0, 5, 1000])
def test_links_equal_those_of_all_byte_ranges(spark, pair, held):
    rows = [(i, text, "x", 1) for i, text in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, groups string, count int")
    got = count_links(align_tokenizers(documents, pair), held).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == _all_pairs(TEXTS)


def test_ids_may_repeat_and_tables_be_empty(spark, pair):
    twice = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one")], "doc_id long, text string")
    assert sorted(r.count_sum for r in count_links(align_tokenizers(twice, pair)).collect()) == sorted(x[6] for x in _all_pairs(["one two", "one two", "one"]))
    assert count_links(align_tokenizers(twice.limit(0), pair)).count() == 0


def test_new_words_need_no_calls_of_their_own(pair):
    aligner = alignment._alignment(pair)

    def calls(words: int) -> int:
        # Made-up words of which none returns.
        text, seen = " ".join(f"w{chr(97 + i % 26)}{i}q" for i in range(words)), []
        sys.setprofile(lambda frame, event, arg: seen.append(event) if event == "call" else None)
        try:
            aligner.row(text)
        finally:
            sys.setprofile(None)
        return len(seen)

    assert calls(2000) == calls(20) < 100
