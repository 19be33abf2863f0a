"""Alignment of two tokenizers against a plain comparison of byte ranges."""

from __future__ import annotations

import os
import tracemalloc
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wardhouse.llm import alignment
from wardhouse.llm.bpe import byte_letters

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
#: Made-up odd texts: missing, empty, spaces of all kinds, repeated, special tokens written out, a mark that one tokenizer changes.
TEXTS = [
    None, "", " ", "one two  three", "one two  three", " lead and tail ", "a\n b\n\n  c\td\r\n", "é 中文 𝄞 ﬁ", "<|endoftext|> </s> x", "it's 1,234.5%",
    "a▁b", " wide   spaces \x1c here", "unbelievable" * 400, "word " * 3000,
]


def byte_ranges(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = [0]
    for t in tokens:
        ends.append(ends[-1] + len(t))
    return list(zip(ends, ends[1:]))


def plainly(text: str | None, a: Tokenizer, b: SentencePieceProcessor):
    """Groups and links by comparing all byte ranges."""
    if not text:
        return "", []
    letters = byte_letters()
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    tokens_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
    tokens_b = [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if {b"".join(tokens_a), b"".join(tokens_b)} != {(" " + text).encode()}:
        return "", []
    ranges_a, ranges_b = byte_ranges(tokens_a), byte_ranges(tokens_b)
    links, first = [], 0
    for i, (start, end) in zip(ids_a, ranges_a):
        while ranges_b[first][1] <= start:
            first += 1
        links += [(i, k) for k, (s, _) in zip(ids_b[first : first + end - start], ranges_b[first:]) if s < end]
    shared = {e for _, e in ranges_a} & {e for _, e in ranges_b}
    sides = []
    for ids, ranges in ((ids_a, ranges_a), (ids_b, ranges_b)):
        groups = [[]]
        for i, (_, end) in zip(ids, ranges):
            groups[-1].append(str(i))
            if end in shared:
                groups.append([])
        sides.append([",".join(g) for g in groups[:-1]])
    return ";".join(map("|".join, zip(*sides))), links


def test_groups_links_and_counts_equal_a_plain_comparison(spark, monkeypatch):
    monkeypatch.setattr(alignment, "LINKS_AT_ONCE", 20)
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    expected = [plainly(t, a, b) for t in TEXTS]
    held = Counter(link for _, links in expected for link in set(links))
    most = Counter()
    for (one, _), n in held.items():
        most[one] = max(most[one], n)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "'x' as groups", "1 as block").repartition(3)
    found = alignment.aligned(docs, *FILES)
    rows = {r["doc_id"]: r for r in found.collect()}
    scores = {r["doc_id"]: r for r in alignment.scored(found).collect()}
    assert len(rows) == len(scores) == len(TEXTS)
    for i, (groups, links) in enumerate(expected):
        assert rows[i]["groups"] == groups and rows[i]["n_links"] == len(links)
        assert dict(zip(rows[i]["links"], rows[i]["times"])) == Counter(x << 32 | y for x, y in links)
        assert scores[i]["n_best"] == sum(held[link] == most[link[0]] for link in links)
        assert scores[i]["count_sum"] == sum(held[link] for link in links)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_tables_without_tokens(spark, rows):
    found = alignment.aligned(spark.createDataFrame(rows, "doc_id long, text string"), *FILES)
    assert [tuple(r)[1:] for r in alignment.scored(found).collect()] == [(0, 0)] * len(rows)


def test_memory_does_not_grow_with_the_texts_read():
    with open(FILES[0], encoding="utf-8") as a, open(FILES[1], "rb") as b:
        aligner = alignment.Aligner(a.read(), b.read())
    aligner.align(["first"])
    tracemalloc.start()
    try:
        for start in range(0, 50_000, 5_000):
            aligner.align([" ".join(f"word{i}" for i in range(start, start + 5_000))])
        assert tracemalloc.get_traced_memory()[0] < 1 << 20
    finally:
        tracemalloc.stop()
