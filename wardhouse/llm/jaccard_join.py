"""Find texts that share most of their five-word sequences, among all texts.

Equal texts are one text with a count.  MinHash bands give candidates: texts
that agree in all values of one band.  How many bands of how many values
follows from the recall wanted at the similarity sought.  Texts connected by
candidates are then brought together in bounded blocks, where the similarity
of every two of them is worked out on their full sets of word sequences.
Blocks return counts and a spanning forest, so no list of pairs ever exists.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.components import components
from wardhouse.llm.tables import staged
from wardhouse.llm.words import MIX, SPREAD, mixed, slices, word_hashes

#: Words in a sequence, the least similarity of a link, and the share of such links to find.
SEQUENCE = 5
SIMILARITY = 0.8
RECALL = 0.999
#: Hash values per text that the choice of bands may use.
MOST_HASHES = 128
#: Texts of one block; larger groups are compared block by block.
BLOCK = 256
#: Columns of the incidence matrix that are multiplied at once.
COLUMNS = 8192


def bands_and_rows(similarity: float, recall: float, most: int = MOST_HASHES) -> tuple[int, int]:
    """Bands, and values in each, that find ``recall`` of the pairs at ``similarity``.

    Of the choices within ``most`` values, the one with the longest bands is
    taken, as it gives the fewest needless candidates.
    """
    best = None
    for rows in range(1, most + 1):
        bands = int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows))) if similarity < 1 else 1
        if bands * rows <= most:
            best = (bands, rows)
    if best is None:
        raise ValueError(f"{most} hash values can't reach a recall of {recall} at similarity {similarity}")
    return best


def sequences(texts: pa.Array, words: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``words``-word sequences of each text, and where each text's begin.

    A shorter text is one sequence; a text without words has none.
    """
    h, rows = word_hashes(texts)
    count = np.diff(rows)
    n = np.where(count >= words, count - words + 1, np.minimum(count, 1))
    begins = np.concatenate([[0], np.cumsum(n)])
    first = np.repeat(rows[:-1] - begins[:-1], n) + np.arange(begins[-1])
    stop = np.repeat(rows[1:], n)
    total = np.zeros(len(first), np.uint64)
    padded = np.concatenate([h, np.zeros(words, np.uint64)])
    for k in range(words):
        total = total * MIX + np.where(first + k < stop, padded[first + k], np.uint64(k))
    return mixed(total), begins


def _signatures(docs: DataFrame, key: str, text: str, bands: int, rows: int) -> DataFrame:
    """Per row with a text: its key, a digest of the text, and the hash of each band."""
    salts = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64) * SPREAD)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                texts = part.column(text)
                h, begins = sequences(texts)
                some = np.flatnonzero(np.diff(begins))
                found = np.zeros((len(some), bands), np.uint64)
                for b in range(bands if len(some) else 0):
                    for r in range(rows):
                        values = (h ^ salts[b * rows + r]) * SPREAD
                        found[:, b] = found[:, b] * MIX + np.minimum.reduceat(values, begins[some])
                    found[:, b] = mixed(found[:, b] + np.uint64(b))
                per_row = np.zeros(len(texts) + 1, np.int32)
                per_row[some + 1] = bands
                digests = [hashlib.blake2b(t.encode(), digest_size=16).digest() for t in texts.to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(key), pa.array(digests, pa.binary()), pa.ListArray.from_arrays(np.cumsum(per_row, dtype=np.int32), pa.array(found.reshape(-1).view(np.int64)))],
                    [key, "digest", "bands"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).where(F.col(text).isNotNull()).mapInArrow(run, f"`{key}` {kind}, digest binary, bands array<long>")


def _linked(h: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which two of the sets ``h`` of sequence hashes are at least so similar."""
    sizes = np.array([len(x) for x in h])
    owner = np.repeat(np.arange(len(h)), sizes)
    _, column, times = np.unique(np.concatenate(h), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    common = np.zeros((len(h), len(h)), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [at, at + COLUMNS])
        has = np.zeros((len(h), min(COLUMNS, int(column[b - 1]) + 1 - at)), np.float32)
        has[owner[a:b], column[a:b] - at] = 1
        common += has @ has.T
    links = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6 * np.maximum(common, 1)
    np.fill_diagonal(links, False)
    return links


def _forest(links: np.ndarray) -> np.ndarray:
    """For each text, the first one it is connected to."""
    root = np.arange(len(links))
    while True:
        least = np.where(links, root[None, :], len(links)).min(axis=1, initial=len(links))
        least = np.minimum(root, least)
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _compare(similarity: float):
    """Compares the texts of one task; ``side`` says which of two blocks a text is of, if it holds two."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, g in group.sort_values("node").groupby(["component", "block_a", "block_b"], sort=False):
            h, begins = sequences(pa.array(g["text"], pa.string()))
            sets = [np.unique(h[a:b]) for a, b in zip(begins, begins[1:])]
            links = _linked(sets, similarity)
            side = g["block"].to_numpy()
            if g["block_a"].iat[0] != g["block_b"].iat[0]:
                links &= side[:, None] != side[None, :]
            out.append(pd.DataFrame({"node": g["node"].to_numpy(), "links": links @ g["copies"].to_numpy(), "root": g["node"].to_numpy()[_forest(links)]}))
        return pd.concat(out)

    return run


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``class_id``, ``links`` and ``copies``.

    ``class_id`` is the smallest key among all texts connected by links of at
    least ``similarity``; ``links`` counts the other rows whose text is that
    similar, equal ones included; ``copies`` counts the rows with the same
    text.  Texts of fewer than five words are one sequence each.  Texts without
    words link only to equal ones.  A null text links to nothing and its class
    is its own key.  ``key`` names a text: rows that repeat a key repeat its
    text.  Rows with a null key are compared with each other only as texts of
    other rows, that is, not counted.  Other columns don't matter.
    """
    bands, rows = bands_and_rows(similarity, recall)
    keyed = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    signed = staged(_signatures(keyed.where("doc is not null"), "doc", "text", bands, rows), "band-hashes")
    texts = staged(signed.groupBy("digest").agg(F.min("doc").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands")), "distinct-texts")

    banded = texts.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("most")).where("a < most").drop("most")
    candidates = components(banded.join(shared, "band").select("a", F.col("node").alias("b")))
    compared = staged(_blocks(candidates, keyed, texts).groupBy("task").applyInPandas(_compare(similarity), "node long, links long, root long"), "links")
    classes = components(compared.select(F.col("root").alias("a"), F.col("node").alias("b")))
    linked = compared.groupBy("node").agg(F.sum("links").alias("links"))

    known = (
        texts.select("digest", "node", "copies")
        .join(linked, "node", "left").join(classes, "node", "left")
        .select("digest", "copies", F.coalesce("component", "node").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    with_text = signed.select("doc", "digest").join(known, "digest").select(F.col("doc").alias(key), "class_id", "links", "copies")
    without = docs.where(F.col(text).isNull() | F.col(key).isNull()).select(
        key, F.col(key).alias("class_id"), F.lit(0).cast("long").alias("links"), F.lit(1).cast("long").alias("copies"))
    return with_text.unionByName(without)


def _blocks(candidates: DataFrame, keyed: DataFrame, texts: DataFrame) -> DataFrame:
    """Candidates with their texts, dealt to tasks so that every two of a component meet in exactly one.

    Components of up to BLOCK texts stay whole, several to a task; larger ones
    are cut into blocks by hash, with a task for every two blocks.
    """
    candidates = staged(candidates, "candidates")
    sizes = candidates.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    tasks = max(1, candidates.count() // BLOCK)
    dealt = (
        candidates.join(sizes, "component")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("node", "component", "block", F.least("block", "other").alias("block_a"), F.greatest("block", "other").alias("block_b"),
                F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks))).otherwise(F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other"))).alias("task"))
    )
    bodies = keyed.join(candidates.select(F.col("node").alias("doc")), "doc", "left_semi").dropDuplicates(["doc"])
    return dealt.join(texts.select("node", "copies"), "node").join(bodies.withColumnRenamed("doc", "node"), "node")


def one_of_each(docs: DataFrame, text: str = "text", key: str = "doc_id", similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without all but the first row, by ``key``, of every group of similar texts.

    Rows without a key or a text are kept.  Rows that repeat a kept key stay as well.
    """
    found = near_duplicates(docs, text, key, similarity)
    others = found.where(F.col(key) != F.col("class_id")).select(F.col(key)).distinct()
    return docs.join(others, key, "left_anti")
