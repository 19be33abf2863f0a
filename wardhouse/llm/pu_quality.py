"""Score the quality of texts, learning from trusted good ones and unlabelled ones only.

Positive-unlabelled learning: the share of good texts among the unlabelled is
estimated first; the classifier then minimises the unbiased risk that follows
from it, whose negative part is kept from falling below zero, as no real risk
can.  The classifier adds up a weight per feature and the bin its value lies in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardhouse.llm.jaccard_join import sequences
from wardhouse.llm.words import slices, word_hashes

#: Trusted texts, and as many unlabelled ones, that are learnt from at most.
LEARNT_FROM = 20_000
BINS = 24
#: Steps of the score by which all documents are counted to estimate the share of good ones.
SCORES = 1000
STEPS, RATE, DECAY = 400, 0.05, 1e-4
#: Characters counted per text.
CLASSES = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "mark": b".,;:'\"-()?", "shout": b"!", "symbol": b"#*$%&|<>@=_{}[]\\/~^+`",
    "beyond_ascii": range(128, 256), "newline": b"\n",
}


def _distinct(h: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """How many different values each run of ``h`` has."""
    owner = np.repeat(np.arange(len(begins) - 1, dtype=np.uint64), np.diff(begins))
    ordered = np.sort((owner << np.uint64(40)) | (h >> np.uint64(24)))
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return np.bincount((ordered[new] >> np.uint64(40)).astype(np.int64), minlength=len(begins) - 1)


def features(texts: pa.Array) -> np.ndarray:
    """A row of features for each text: shares of kinds of characters, repetition of words and word sequences, and lengths."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    size = np.maximum(np.diff(offsets), 1)
    out = []
    for members in CLASSES.values():
        counted = np.zeros(256, np.uint8)
        counted[list(members)] = 1
        totals = np.zeros(len(texts), np.int64)
        some = np.flatnonzero(np.diff(offsets))
        if len(some):
            totals[some] = np.add.reduceat(counted[data], offsets[some], dtype=np.int64)
        out.append(totals / size)
    h, begins = word_hashes(texts)
    triples, triple_begins = sequences(texts, 3)
    words, runs = np.diff(begins), np.diff(triple_begins)
    out += [_distinct(h, begins) / np.maximum(words, 1), _distinct(triples, triple_begins) / np.maximum(runs, 1), size / np.maximum(words, 1), np.log1p(words)]
    return np.stack(out, axis=1)


class Classifier:
    """Adds up weights by feature and bin."""

    def __init__(self, sample: np.ndarray):
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in sample.T]
        self.weights = np.zeros((sample.shape[1], BINS))
        self.base = 0.0

    def binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, column, "right") for e, column in zip(self.edges, x.T)], axis=1)

    def score(self, bins: np.ndarray) -> np.ndarray:
        margin = self.base + sum(self.weights[k, bins[:, k]] for k in range(bins.shape[1]))
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))

    def fit(self, positive: np.ndarray, unlabelled: np.ndarray, prior: float | None) -> None:
        """Minimise the non-negative risk for a ``prior``; without one, just tell the two samples apart.

        With the logistic loss the gradient of a margin is its score less the
        class it is counted as, which may be both, with opposite signs.
        """
        speed, size, base_speed, base_size = np.zeros_like(self.weights), np.zeros_like(self.weights), 0.0, 0.0
        for step in range(1, STEPS + 1):
            p, u = self.score(positive), self.score(unlabelled)
            if prior is None:
                on_p, on_u = (p - 1) / len(p), u / len(u)
            else:
                negative = -np.log(1 - u + 1e-12).mean() + prior * np.log(1 - p + 1e-12).mean()
                if negative >= 0:
                    on_p, on_u = prior * (p - 1 - p) / len(p), u / len(u)
                else:  # step back from a negative risk below zero
                    on_p, on_u = prior * p / len(p), -u / len(u)
            slope = DECAY * self.weights
            for k in range(self.weights.shape[0]):
                slope[k] += np.bincount(positive[:, k], on_p, BINS) + np.bincount(unlabelled[:, k], on_u, BINS)
            base_slope = on_p.sum() + on_u.sum()
            speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
            base_speed, base_size = 0.9 * base_speed + 0.1 * base_slope, 0.99 * base_size + 0.01 * base_slope**2
            fix = np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            self.weights = self.weights - RATE * fix * speed / (np.sqrt(size) + 1e-8)
            self.base -= RATE * fix * base_speed / (np.sqrt(base_size) + 1e-8)


def class_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled, from scores that tell the two apart.

    Both are given as numbers of texts by score, in rising order.  Above a high
    enough score there are only good texts, so the ratio of what the two have
    there is that share; elsewhere it is larger.  A margin for chance keeps
    thin tails from winning.
    """
    p, u = (np.cumsum(counts[::-1])[::-1] / counts.sum() for counts in (positive, unlabelled))
    slack = np.sqrt(np.log(20) / 2) * (1 / np.sqrt(positive.sum()) + 1 / np.sqrt(unlabelled.sum()))
    p, u = p[p >= 0.05], u[p >= 0.05]
    best = int(np.argmin((u + slack) / p))
    return float(np.clip(u[best] / p[best], 0.01, 0.99))


def _by_score(docs: DataFrame, classifier: Classifier, text: str) -> np.ndarray:
    """How many of all ``docs`` have each score, in SCORES steps."""
    step = F.least(F.floor(F.col("score") * SCORES), F.lit(SCORES - 1)).cast("int")
    counts = np.zeros(SCORES)
    for r in scored(docs.select(text), classifier, text).groupBy(step.alias("step")).count().collect():
        counts[r["step"]] = r["count"]
    return counts


def _sample(docs: DataFrame, ids: DataFrame, text: str, key: str, most: int) -> np.ndarray:
    """Features of the texts of at most ``most`` of ``ids``, picked by hash; other texts don't move."""
    picked = ids.select(key).where(F.col(key).isNotNull()).distinct().orderBy(F.xxhash64(key, F.lit("sample")), key).limit(most)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([pa.array(features(part.column("text")).tolist(), pa.list_(pa.float64()))], ["f"])

    texts = docs.select(key, F.col(text).alias("text")).join(F.broadcast(picked), key, "left_semi").select("text")
    found = texts.mapInArrow(run, "f array<double>").collect()
    return np.array(sorted(r["f"] for r in found)).reshape(len(found), -1)


def trained(docs: DataFrame, trusted: DataFrame, text: str = "text", key: str = "doc_id", most: int = LEARNT_FROM) -> Classifier:
    """A classifier learnt from ``docs``, those that ``trusted`` lists by ``key`` being good.

    At most ``most`` ids are drawn of the trusted and of all documents to fit
    on; the share of good texts is estimated from the scores of all documents.
    Without trusted documents among ``docs`` there is nothing to learn from,
    which is an error.
    """
    p, u = _sample(docs, trusted, text, key, most), _sample(docs, docs, text, key, most)
    if not len(p):
        raise ValueError("learning needs trusted documents")
    apart = Classifier(np.concatenate([p, u]))
    p, u = apart.binned(p), apart.binned(u)
    odd = np.arange(len(p)) % 2 == 1
    if odd.any():
        apart.fit(p[~odd], u, None)
        held = np.minimum(apart.score(p[odd]) * SCORES, SCORES - 1).astype(int)
        prior = class_prior(np.bincount(held, minlength=SCORES), _by_score(docs, apart, text))
    else:
        prior = 0.5
    final = apart
    final.weights, final.base = np.zeros_like(apart.weights), 0.0
    final.fit(p, u, prior)
    return final


def scored(docs: DataFrame, classifier: Classifier, text: str = "text") -> DataFrame:
    """Add ``score``, the likelihood that a text is good.  Null texts score as empty ones; a column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(classifier)
    names = docs.drop("score").columns
    schema = StructType([*docs.select(names).schema, *StructType.fromDDL("score double")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch, text):
                score = model.score(model.binned(features(part.column(text))))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), pa.array(score)], schema.names)

    return docs.mapInArrow(run, schema)
