"""Tell the language of texts with a small recurrent network that reads their bytes in both directions.

A text is cut into windows.  In each, one gated recurrent unit reads forwards
and one backwards; together they give every byte the probability of each
language.  A document's probabilities are the mean over all its bytes.  The
network is trained in numpy by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardhouse.llm.words import slices

#: Bytes in a window, and the state's size for each direction.
WINDOW, STATE = 64, 8
#: Windows read at once.
TOGETHER = 1024
#: Labelled texts per language that are learnt from, about, and excerpts taken of each.
LEARNT_FROM, EXCERPTS = 1500, 6
STEPS, BATCH, RATE = 150, 384, 0.01
UNKNOWN = "und"


def _squashed(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


class Network:
    """Two gated recurrent units over bytes and the classifier over both states.

    All weights have one part for each direction.  ``inputs`` holds what each
    byte adds to the gates: update, reset, and new state.
    """

    def __init__(self, languages: list[str], size: int = STATE, seed: int = 1):
        draw = np.random.default_rng(seed).normal
        self.languages = languages
        self.weights = {
            "inputs": draw(0, 0.3, (2, 256, 3 * size)), "states": draw(0, 1 / np.sqrt(size), (2, size, 3 * size)),
            "out": draw(0, 1 / np.sqrt(size), (2, size, len(languages))), "bias": np.zeros(len(languages)),
        }
        self.cast(np.float32)

    def cast(self, kind: type) -> None:
        self.weights = {k: w.astype(kind) for k, w in self.weights.items()}

    def forward(self, windows: np.ndarray, trace: list | None = None) -> np.ndarray:
        """A score for each place, window and language; ``trace`` collects what :meth:`slopes` needs."""
        w, size = self.weights, self.weights["states"].shape[1]
        count, length = windows.shape
        both = np.stack([windows, windows[:, ::-1]])
        h = np.zeros((2, count, size), w["states"].dtype)
        scores = np.tile(w["bias"], (length, count, 1))
        for t in range(length):
            read = both[:, :, t]
            x = np.stack([w["inputs"][0].take(read[0], 0), w["inputs"][1].take(read[1], 0)])
            u = np.matmul(h, w["states"])
            gates = _squashed(x[:, :, : 2 * size] + u[:, :, : 2 * size])
            keep, reset = gates[:, :, :size], gates[:, :, size:]
            # tanh(x) is 2 / (1 + exp(-2x)) - 1
            new = 2 * _squashed(2 * (x[:, :, 2 * size :] + reset * u[:, :, 2 * size :])) - 1
            if trace is not None:
                trace.append((read, h, keep, reset, u[:, :, 2 * size :], new))
            h = new + keep * (h - new)
            scores[t] += h[0] @ w["out"][0]
            scores[length - 1 - t] += h[1] @ w["out"][1]
        return scores

    def slopes(self, windows: np.ndarray, language: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean loss over all bytes of windows in a known ``language``, and its slope by each weight."""
        w, size = self.weights, self.weights["states"].shape[1]
        trace: list = []
        p = probabilities(self.forward(windows, trace))
        there = (windows > 0).T
        total = max(there.sum(), 1)
        row = np.arange(len(language))
        loss = -(np.log(p[:, row, language] + 1e-12) * there).sum() / total
        p[:, row, language] -= 1
        off = p * (there / total)[:, :, None]
        slope = {k: np.zeros_like(v) for k, v in w.items()}
        slope["bias"] = off.sum((0, 1))
        back = np.zeros_like(trace[0][1])
        for t in reversed(range(len(trace))):
            read, h, keep, reset, u_new, new = trace[t]
            state = new + keep * (h - new)
            here = np.stack([off[t], off[len(trace) - 1 - t]]).astype(back.dtype)
            slope["out"] += np.matmul(state.transpose(0, 2, 1), here)
            back = back + np.matmul(here, w["out"].transpose(0, 2, 1))
            by_new = back * (1 - keep) * (1 - new * new)
            by_keep = back * (h - new) * keep * (1 - keep)
            by_reset = by_new * u_new * reset * (1 - reset)
            by_x = np.concatenate([by_keep, by_reset, by_new], 2)
            by_u = np.concatenate([by_keep, by_reset, by_new * reset], 2)
            for d in range(2):
                np.add.at(slope["inputs"][d], read[d], by_x[d])
            slope["states"] += np.matmul(h.transpose(0, 2, 1), by_u)
            back = back * keep + np.matmul(by_u, w["states"].transpose(0, 2, 1))
        return float(loss), slope

    def fit(self, windows: np.ndarray, language: np.ndarray, steps: int = STEPS, seed: int = 1) -> None:
        """Train on ``windows`` drawn evenly from all languages."""
        random = np.random.default_rng(seed)
        members = [np.flatnonzero(language == k) for k in range(len(self.languages))]
        each = max(1, BATCH // len(members))
        speed, spread = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            rows = np.concatenate([random.choice(m, each) for m in members])
            _, slope = self.slopes(windows[rows], language[rows])
            rate = RATE * (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for k, g in slope.items():
                speed[k] = 0.9 * speed[k] + 0.1 * g
                spread[k] = 0.99 * spread[k] + 0.01 * g * g
                self.weights[k] = (self.weights[k] - rate * speed[k] / (np.sqrt(spread[k]) + 1e-8)).astype(g.dtype)

    def documents(self, texts: list[bytes]) -> np.ndarray:
        """The probability of each language for each text, over all its bytes; an empty text has none."""
        pieces = [-(-len(t) // WINDOW) for t in texts]
        ends = np.cumsum([n * WINDOW for n in pieces])
        data = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
        for t, n, end in zip(texts, pieces, ends):
            data[end - n * WINDOW : end - n * WINDOW + len(t)] = np.frombuffer(t, np.uint8)
        windows, of = data.reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), pieces)
        total = np.zeros((len(texts), len(self.languages)))
        for i in range(0, len(windows), TOGETHER):
            part = windows[i : i + TOGETHER]
            p = probabilities(self.forward(part))
            np.add.at(total, of[i : i + TOGETHER], np.einsum("tnk,nt->nk", p, (part > 0).astype(p.dtype)))
        return total / np.maximum(total.sum(1, keepdims=True), 1e-12)


def probabilities(scores: np.ndarray) -> np.ndarray:
    """Scores are sums of a few bounded states, so their exponentials stay finite."""
    p = np.exp(scores)
    p /= (p @ np.ones(p.shape[-1], p.dtype))[..., None]
    return p


def trained(docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id") -> Network | None:
    """A network learnt from documents whose ``language`` is known.

    About ``LEARNT_FROM`` texts of each language are drawn by hash of ``key``,
    and ``EXCERPTS`` excerpts of each go to the driver.  Texts without letters
    teach nothing.  Without any labelled text there is no network, but None.
    """
    known = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("language")).where(
        F.col("language").isNotNull() & has_letters("text"))
    share = known.groupBy("language").agg((F.lit(LEARNT_FROM) / F.count(F.lit(1))).alias("share"))
    # As many rows as there are languages.
    drawn = known.join(F.broadcast(share), "language").where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < F.col("share") * (1 << 30))
    start = F.pmod(F.xxhash64("key", "i"), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    found = drawn.withColumn("i", F.explode(F.sequence(F.lit(1), F.lit(EXCERPTS)))).select(
        "language", F.substring(F.col("text"), start, F.lit(WINDOW)).alias("t")).collect()
    if not found:
        return None
    rows = sorted((r["language"], r["t"]) for r in found)
    languages = sorted({r[0] for r in rows})
    windows = np.zeros((len(rows), WINDOW), np.uint8)
    for row, (_, t) in zip(windows, rows):
        data = t.encode("utf-8", "replace")[:WINDOW]
        row[: len(data)] = np.frombuffer(data, np.uint8)
    network = Network(languages)
    network.fit(windows, np.array([languages.index(r[0]) for r in rows]))
    return network


def has_letters(text: str) -> F.Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identified(docs: DataFrame, network: Network | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, from the whole of each text.

    Texts that are null or have no letter are ``und`` with score 0, and so are
    all texts without a ``network``.  Columns of these names are replaced, all
    others stay.
    """
    if network is None:
        return docs.drop("lang_pred", "score").withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(network)
    base = docs.drop("lang_pred", "score", "_letters")
    schema = StructType([*base.schema, *StructType.fromDDL("lang_pred string, score double")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch, text):
                letters = part.column(part.num_columns - 1).to_pylist()
                texts = part.column(text).cast(pa.binary()).to_pylist()
                p = model.documents([t if some else b"" for t, some in zip(texts, letters)])
                names = [model.languages[k] if some else UNKNOWN for k, some in zip(p.argmax(1).tolist(), letters)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(names, pa.string()), pa.array(p.max(1))], schema.names)

    return base.withColumn("_letters", has_letters(text)).mapInArrow(run, schema)
