"""Byte-level BPE: encode texts to token ids and decode them back.

Words are merged many at a time.  Each word has a segment tree over the ranks
of its adjacent pairs; the root names the leftmost pair of the lowest rank,
merging it changes three leaves, and each change climbs to the root in as many
steps as the tree has levels.  A word is done when its root holds no pair.
The trees of words of like length are the rows of one array, so a step is
taken for all of them at once.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wardhouse.llm.words import slices

#: How byte-level BPE splits a text into words before merging.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Words whose ids a task remembers; beyond this it starts afresh.
REMEMBERED = 300_000
#: Leaves of all the trees that are merged at once: as many as a processor's cache holds.
LEAVES_AT_ONCE = 1 << 15
NO_PAIR = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file: itself, or one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Codec:
    """Encoder and decoder for one vocabulary file of the tokenizers library."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        self.bytes_of = [b""] * self.size
        for token, i in vocab.items():
            self.bytes_of[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self.id_of_byte = np.zeros(256, dtype=np.int64)
        for letter, byte in letters.items():
            self.id_of_byte[byte] = vocab[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        self.known: dict[str, list[int]] = {}

    def _keys(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Rank and place of pairs as one number that sorts by rank, then from the left; NO_PAIR for what doesn't merge."""
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), (self.ranks[at] << 32) | place, NO_PAIR)

    def _merge(self, words: list[bytes], width: int) -> list[list[int]]:
        """Token ids of words of at most ``width`` bytes; ``width`` is a power of two."""
        n, lengths = len(words), np.fromiter(map(len, words), np.int64, len(words))
        inside = np.arange(width) < lengths[:, None]
        # A column more at each end, so that neighbours of the first and last symbol can be looked up.
        symbols = np.full((n, width + 2), -1, dtype=np.int64)
        symbols[:, 1:-1][inside] = self.id_of_byte[np.frombuffer(b"".join(words), np.uint8)]
        after = np.broadcast_to(np.arange(1, width + 3), symbols.shape).copy()
        before = np.broadcast_to(np.arange(-1, width + 1), symbols.shape).copy()
        tree = np.full((n, 2 * width), NO_PAIR)
        tree[:, width:] = self._keys(symbols[:, 1:-1], symbols[:, 2:], np.arange(1, width + 1))
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2

        def put(row: np.ndarray, place: np.ndarray, key: np.ndarray) -> None:
            node = place - 1 + width
            tree[row, node] = key
            for _ in range(width.bit_length() - 1):
                key = np.minimum(key, tree[row, node ^ 1])
                node >>= 1
                tree[row, node] = key

        row = np.flatnonzero(tree[:, 1] != NO_PAIR)
        while len(row):
            root = tree[row, 1]
            place = root & 0xFFFFFFFF
            gone = after[row, place]
            right = after[row, gone]
            left = before[row, place]
            symbol = self.merged[root >> 32]
            symbols[row, place], symbols[row, gone] = symbol, -1
            after[row, place], before[row, np.minimum(right, width + 1)] = right, place
            put(row, gone, np.full(len(row), NO_PAIR))
            put(row, place, self._keys(symbol, symbols[row, np.minimum(right, width + 1)], place))
            has_left = left > 0
            if has_left.any():
                r, p = row[has_left], left[has_left]
                put(r, p, self._keys(symbols[r, p], symbol[has_left], p))
            row = row[tree[row, 1] != NO_PAIR]
        kept = symbols >= 0
        ids, ends = symbols[kept].tolist(), np.cumsum(kept.sum(axis=1)).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _words_to_ids(self, words: set[str]) -> dict[str, list[int]]:
        found = {s: [i] for s, i in self.special.items()}
        by_width: dict[int, list[str]] = {}
        for w in words.difference(found):
            by_width.setdefault(max(2, 1 << (len(w.encode("utf-8", "replace")) - 1).bit_length()), []).append(w)
        for width, group in by_width.items():
            step = max(1, LEAVES_AT_ONCE // width)
            for i in range(0, len(group), step):
                part = group[i : i + step]
                found.update(zip(part, self._merge([w.encode("utf-8", "replace") for w in part], width)))
        return found

    def _split(self, text: str) -> list[str]:
        if any(s in text for s in self.special):
            return list(chain.from_iterable([p] if p in self.special else SPLIT.findall(p) for p in self.special_split.split(text)))
        return SPLIT.findall(text)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text.  Special tokens written out in a text become their ids.

        A piece between single spaces is split into words the same way
        wherever it stands, so its ids are looked up as a whole.  That doesn't
        hold where white space meets a space or a special token may cross one;
        texts with such places are split as a whole.
        """
        if len(self.known) > REMEMBERED:
            self.known.clear()
        pieces = [text.split(" ") for text in texts]
        fresh = set().union(*(p[1:] for p in pieces)).difference(self.known)
        awkward = {p for p in fresh if not p or p[0].isspace() or p[-1].isspace()}
        whole = {i: self._split(t) for i, (t, p) in enumerate(zip(texts, pieces))
                 if not awkward.isdisjoint(p[1:]) or any(s in t for s in self.special)}
        firsts = [[] if i in whole else SPLIT.findall(p[0]) for i, p in enumerate(pieces)]
        split = {p: SPLIT.findall(" " + p) for p in fresh - awkward}
        ids = self._words_to_ids(set().union(*whole.values(), *firsts, *split.values()))
        self.known.update((p, list(chain.from_iterable(map(ids.__getitem__, words)))) for p, words in split.items())
        return [
            list(chain.from_iterable(map(ids.__getitem__, whole[i]) if i in whole
                                     else chain(map(ids.__getitem__, firsts[i]), map(self.known.__getitem__, islice(p, 1, None)))))
            for i, p in enumerate(pieces)
        ]

    def decode(self, ids: list[int]) -> str:
        """The text of token ids, special tokens included."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(definition: str) -> Codec:
    return Codec(definition)


def _texts(column: pa.Array) -> list[str]:
    return [t or "" for t in column.to_pylist()]


def _mapped(docs: DataFrame, column: str, vocabulary: str, added: str, work) -> DataFrame:
    """``docs`` with the columns ``added`` (a schema as text), which ``work(codec, values)`` makes from those of ``column``."""
    with open(vocabulary, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    new = StructType.fromDDL(added)
    names = docs.drop(*new.names).columns
    schema = StructType([*docs.select(names).schema, *new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(definition.value)
        for batch in batches:
            for part in slices(batch, column):
                made = work(codec, part.column(column))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), *made], schema.names)

    return docs.mapInArrow(run, schema)


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of ``text`` as an array.  Null and empty texts have none.

    ``vocabulary`` is the path of a byte-level BPE file of the tokenizers
    library.  A column named as ``ids`` is replaced.
    """
    return _mapped(docs, text, vocabulary, f"`{ids}` array<int>", lambda codec, column: [pa.array(codec.encode(_texts(column)), pa.list_(pa.int32()))])


def decode(encoded: DataFrame, vocabulary: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that token ids stand for; a null array gives an empty text."""
    return _mapped(encoded, ids, vocabulary, f"`{text}` string", lambda codec, column: [pa.array([codec.decode(x or []) for x in column.to_pylist()], pa.string())])


def round_trip(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Encode and decode in one pass; add ``n_tokens`` and SHA-256 sums of the ids, joined by commas, and of the decoded text."""

    def digests(codec: Codec, column: pa.Array) -> list[pa.Array]:
        decimal = _decimals(codec.size)
        encoded = codec.encode(_texts(column))
        sums = [hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest() for ids in encoded]
        back = [hashlib.sha256(codec.decode(ids).encode()).hexdigest() for ids in encoded]
        return [pa.array(map(len, encoded), pa.int64()), pa.array(sums, pa.string()), pa.array(back, pa.string())]

    return _mapped(docs, text, vocabulary, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


@lru_cache(maxsize=1)
def _decimals(n: int) -> list[str]:
    return list(map(str, range(n)))
