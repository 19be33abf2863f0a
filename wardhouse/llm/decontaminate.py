"""Find benchmark items that occur in documents, also with some words changed.

Words are symbols and a passage matches an item within a number of word edits.
The CGK random walk turns edit distance into Hamming distance: it reads a
window word by word and stays on a word or moves on as a random bit of that
word and step says, so two windows with few edits mostly write the same
symbols.  Sampling some steps of the walk gives a hash that similar windows
share.  This is repeated with other walks until the wanted share of edited
items is found, and every hit is verified by exact edit distance.

An item is indexed from each of its words on, so an edit near its start only
spoils the walks that read it; the window compared is always the whole item's.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardhouse.llm.words import MIX, SPACES, SPREAD, mixed, slices, word_hashes

#: Steps of a walk, how many of them are sampled, and the fewest words a sampled walk must span.
STEPS, SAMPLED, LEAST_SPAN = 12, 6, 3
#: Walks are repeated until this share of items is found at the highest number of edits.  So many walks without reaching it are an error.
RECALL = 0.99
HOPELESS = 100
#: Edits allowed, as a share of the item's words.
EDITS = 0.2
#: Shorter items are looked for as they are, without edits.
LEAST_WORDS = 8
#: Scripts written without spaces, of which every character is a word.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
#: Text of items that one pass over the documents looks for.
ITEM_BYTES = 32 << 20
SEPARATORS = SPACES + string.punctuation.encode()
FILTER_BITS = 20


def walk(words: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The sampled hash of the walk from every word on, and how many words on it ended."""
    coins = mixed(np.arange(1, STEPS + 1, dtype=np.uint64) * SPREAD + np.uint64(seed)) | np.uint64(1)
    sampled = np.zeros(STEPS, bool)
    sampled[np.random.default_rng(seed).choice(STEPS, SAMPLED, replace=False)] = True
    padded = np.concatenate([words, np.zeros(STEPS, np.uint64)])
    at = np.arange(len(words))
    key = np.full(len(words), np.uint64(seed))
    for step in range(int(np.flatnonzero(sampled)[-1]) + 1):
        word = padded[at]
        if sampled[step]:
            key = key * MIX + word
        end = at
        at = at + ((word * coins[step]) >> np.uint64(63)).astype(np.int64)
    return mixed(key), end - np.arange(len(words))


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and where each text's begin."""
    return word_hashes(pc.replace_substring_regex(texts.cast(pa.large_string()), UNSPACED, r" \1 "), SEPARATORS, fold_case=True)


def runs_of(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from every word on that has as many."""
    key = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for k in range(length):
        key = mixed(key * MIX + words[k : k + len(key)])
    return key


def fewest_edits(item: list[int], passage: list[int]) -> int:
    """Word edits that turn ``item`` into some part of ``passage`` (bit-parallel dynamic programming)."""
    places: dict[int, int] = {}
    for i, w in enumerate(item):
        places[w] = places.get(w, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, edits = full, 0, len(item)
    best = edits
    for w in passage:
        equal = places.get(w, 0)
        across = (((equal & up) + up) ^ up) | equal
        more, less = down | (full & ~(across | up)), up & across
        edits += bool(more & top) - bool(less & top)
        best = min(best, edits)
        more, less = more << 1 & full, less << 1 & full
        equal |= down
        up, down = less | (full & ~(equal | more)), more & equal
    return best


class Items:
    """An index of benchmark items by the hashes of their walks."""

    def __init__(self, ids: list[int], texts: list[str], edits: float = EDITS, recall: float = RECALL):
        h, rows = words_of(pa.array(texts, pa.string()))
        known = sorted(((i, h[a:b]) for i, a, b in zip(ids, rows, rows[1:]) if b > a), key=lambda item: len(item[1]) < LEAST_WORDS)
        self.ids, every = [i for i, _ in known], [w for _, w in known]
        #: Items long enough for walks come first, the others after them.
        self.words = [w for w in every if len(w) >= LEAST_WORDS]
        self.sizes = [len(w) for w in every]
        self.short: dict[int, dict[int, list[int]]] = {}
        for i, w in enumerate(every):
            if len(w) < LEAST_WORDS:
                self.short.setdefault(len(w), {}).setdefault(int(runs_of(w, len(w))[0]), []).append(i)
        self.edits = [int(edits * len(w)) for w in self.words]
        self.tables: list[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        trial = self._edited()
        found = np.zeros(len(trial), bool)
        while self.words and found.mean() < recall:
            if len(self.tables) == HOPELESS:
                raise ValueError(f"{HOPELESS} walks find {found.mean():.1%} of the edited items, less than {recall:.1%}")
            self._add(len(self.tables) + 1)
            found |= np.array([any(k == i for _, k, _ in self._hits(w, self.tables[-1:])) for i, w in trial])

    def _edited(self) -> list[tuple[int, np.ndarray]]:
        """About 1,000 times an item with as many random words replaced as are allowed, to measure recall on."""
        rng = np.random.default_rng(7)
        out = []
        for i in rng.integers(0, max(1, len(self.words)), 1000 if self.words else 0):
            w = self.words[i].copy()
            w[rng.choice(len(w), self.edits[i], replace=False)] = rng.integers(1, 2**63, self.edits[i], dtype=np.uint64)
            out.append((int(i), w))
        return out

    def _add(self, seed: int) -> None:
        keys, items, offsets = [], [], []
        for i, w in enumerate(self.words):
            key, span = walk(w, seed)
            fits = np.flatnonzero((span >= LEAST_SPAN) & (np.arange(len(w)) + span < len(w)))
            keys.append(key[fits])
            items.append(np.full(len(fits), i))
            offsets.append(fits)
        key = np.concatenate(keys)
        order = np.argsort(key, kind="stable")
        key = key[order]
        maybe = np.zeros(1 << FILTER_BITS, bool)
        maybe[key >> np.uint64(64 - FILTER_BITS)] = True
        self.tables.append((seed, maybe, key, np.concatenate(items)[order], np.concatenate(offsets)[order]))

    def _hits(self, words: np.ndarray, tables: list) -> Iterator[tuple[int, int, int]]:
        """Distinct (place of the item's first word, item, words to look around it) for all hashes in common."""
        seen = set()
        for seed, maybe, keys, items, offsets in tables:
            key, _ = walk(words, seed)
            at = np.flatnonzero(maybe[key >> np.uint64(64 - FILTER_BITS)])
            a, b = np.searchsorted(keys, key[at], "left"), np.searchsorted(keys, key[at], "right")
            for place, lo, hi in zip(at[b > a].tolist(), a[b > a].tolist(), b[b > a].tolist()):
                for item, offset in zip(items[lo:hi].tolist(), offsets[lo:hi].tolist()):
                    around = self.edits[item] + 1
                    start = (place - offset) // around * around
                    if (start, item) not in seen:
                        seen.add((start, item))
                        yield start, item, around

    def _short_in(self, h: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int]]:
        """Every (row, item) for the short items that occur."""
        for length, items in self.short.items():
            keys = runs_of(h, length)
            at = np.flatnonzero(np.isin(keys, np.array(list(items), np.uint64)))
            row = np.searchsorted(rows, at, "right") - 1
            inside = at + length <= rows[row + 1]
            for r, key in set(zip(row[inside].tolist(), keys[at[inside]].tolist())):
                yield from ((r, i) for i in items[key])

    def search(self, texts: pa.Array) -> dict[tuple[int, int], int]:
        """The fewest edits for every (row, item) that matches."""
        h, rows = words_of(texts)
        found = dict.fromkeys(self._short_in(h, rows), 0)
        for start, item, around in self._hits(h, self.tables) if len(h) else ():
            words = self.words[item]
            # The hit's hash may begin in one text's last words and end in the next; it counts for the texts it touches.
            first, last = np.searchsorted(rows, [max(start, 0), min(start + len(words) + around, len(h) - 1)], "right") - 1
            for row in range(first, last + 1):
                if found.get((row, item)) == 0:
                    continue
                a, b = max(start - around, rows[row]), min(start + len(words) + 2 * around, rows[row + 1])
                if b - a >= len(words) - self.edits[item]:
                    edits = fewest_edits(words.tolist(), h[a:b].tolist())
                    if edits <= self.edits[item]:
                        found[row, item] = min(edits, found.get((row, item), edits))
        return found


def indexes(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> Iterator[Items]:
    """Indexes that together hold all items, each of about ITEM_BYTES of text, so that one can go to every task."""
    rows = benchmark.select(F.col(item).alias("id"), F.col(text).alias("text")).where("text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // ITEM_BYTES)
    for part in range(parts):
        some = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).orderBy("id", "text").collect()
        yield Items([r["id"] for r in some], [r["text"] for r in some])


def leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document and benchmark item it contains: ``key``, ``item_id``, ``edits`` and ``item_words``.

    Case, punctuation and spacing don't matter; up to a fifth of an item's
    words may be changed, added or missing.  Items of fewer than LEAST_WORDS
    words must occur as they are.  Each character of a script without spaces is
    a word.  Null texts contain nothing; null and empty items are not looked for.
    Repeated documents and items are reported each.
    """
    schema = StructType([*docs.select(F.col(key)).schema, *StructType.fromDDL("item_id long, edits int, item_words int")])
    found = docs.sparkSession.createDataFrame([], schema)
    for index in indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in batches:
                for part in slices(batch, text):
                    hits = sorted(items.search(part.column(text)).items())
                    yield pa.RecordBatch.from_arrays([
                        part.column(key).take(pa.array([r for (r, _), _ in hits], pa.int64())),
                        pa.array([items.ids[i] for (_, i), _ in hits], pa.int64()),
                        pa.array([e for _, e in hits], pa.int32()),
                        pa.array([items.sizes[i] for (_, i), _ in hits], pa.int32())], schema.names)

        found = found.unionByName(docs.select(key, text).mapInArrow(run, schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the rows that contain a benchmark item, as ``leaks`` defines it.  Rows don't move between tasks."""
    for index in indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, text):
                    clean = np.ones(part.num_rows, bool)
                    clean[[row for row, _ in shared.value.search(part.column(text))]] = False
                    yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
