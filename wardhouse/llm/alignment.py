"""Align the tokens that two tokenizers make of the same text, and count which tokens stand for one another.

Every text is tokenized whole by both, a byte-level BPE (A) and a sentencepiece
model (B).  Places where a token of each ends at the same byte anchor the two
to each other: tokens fall into groups between them.  Two tokens whose bytes
overlap are linked.  The tokens of many texts are aligned at once, as arrays,
and nothing is remembered afterwards, so a task's memory doesn't grow with the
texts it reads.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wardhouse.llm.bpe import SPLIT, byte_letters
from wardhouse.llm.tables import staged
from wardhouse.llm.words import slices

#: Bytes of text that are aligned at once; a single longer text is aligned whole.
TEXT_AT_ONCE = 1 << 19
#: Different links, summed over documents, that are looked up together.
LINKS_AT_ONCE = 500_000
ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>, times array<int>, block long"
#: What is returned for texts without tokens.
NOTHING = (0, 0, 0, 0, "", [], [])


class Aligner:
    """Both tokenizers, with what each of their tokens stands for."""

    def __init__(self, definition: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        model, letters = json.loads(definition)["model"], byte_letters()
        ids = {"".join(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(model["merges"])}
        ids = [model["vocab"][token] for token in ids]
        if ids != sorted(ids):
            raise ValueError("the ids of the byte-level BPE must follow the order of its merges")
        ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if letters.keys() >= set(token) and i <= ids[-1]}
        self.a = Encoding("a", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=pieces)
        bytes_a = [b""] * (ids[-1] + 1)
        for token, i in ranks.items():
            bytes_a[i] = token
        pieces = [(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.get_piece_size())]
        bytes_b = [bytes([int(p[1:-1], 16)]) if is_byte else p.replace("▁", " ").encode() for p, is_byte in pieces]
        self.bytes_a, self.bytes_b = pa.array(bytes_a), pa.array(bytes_b)
        self.size_a, self.size_b = (np.array([len(t) for t in x]) for x in (bytes_a, bytes_b))
        self.spaced_a, self.spaced_b = (np.array([t.startswith(b" ") for t in x]) for x in (bytes_a, bytes_b))
        self.numbers = pa.array(map(str, range(max(len(bytes_a), len(bytes_b)))))

    def _tokens(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """Ids by A and B of a space and each text, as packed 32-bit numbers.  Special tokens written out are ordinary text."""
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            yield self.a.encode_to_numpy(" " + text, disallowed_special=()).tobytes(), array("I", b).tobytes()

    def align(self, texts: list[str]) -> list[tuple]:
        """For each text its counts, groups, and different links with how often each occurs.  Nothing where the tokens don't spell the text."""
        tokens = []
        for text, (a, b) in zip(texts, self._tokens(texts)):
            spelt = (" " + text).encode("utf-8", "replace")
            tokens.append((a, b) if _spelt(self.bytes_a, a) == spelt and _spelt(self.bytes_b, b) == spelt else None)
        found = iter(self._aligned([pair for pair in tokens if pair]))
        return [next(found) if pair else NOTHING for pair in tokens]

    def _aligned(self, tokens: list[tuple[bytes, bytes]]) -> Iterator[tuple]:
        """Align the tokens of texts, laid end to end: write out the groups of each, and count its links."""
        if not tokens:
            return
        a, b = (np.frombuffer(b"".join(side), np.uint32) for side in zip(*tokens))
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        text_ends = ends_a[np.cumsum([len(ids) // 4 for ids, _ in tokens]) - 1]
        # Wherever a token of either ends, the tokens there overlap.
        every, shared = np.union1d(ends_a, ends_b), np.intersect1d(ends_a, ends_b, assume_unique=True)
        links = a[np.searchsorted(ends_a, every)].astype(np.int64) << 32 | b[np.searchsorted(ends_b, every)]
        sides = [_joined(self.numbers.take(pa.array(ids)), np.searchsorted(ends, shared), ",") for ids, ends in ((a, ends_a), (b, ends_b))]
        last = np.searchsorted(shared, text_ends)
        groups = _joined(pc.binary_join_element_wise(*sides, "|"), last, ";").to_pylist()
        n_groups, cuts = np.diff(last, prepend=-1).tolist(), (np.searchsorted(every, text_ends) + 1).tolist()
        for (ids_a, ids_b), n, written, i, j in zip(tokens, n_groups, groups, [0, *cuts], cuts):
            different, times = np.unique(links[i:j], return_counts=True)
            yield len(ids_a) // 4, len(ids_b) // 4, n, j - i, written, different, times.astype(np.int32)


def _spelt(tokens: pa.Array, ids: bytes) -> bytes:
    """The bytes that packed ``ids`` stand for."""
    taken = tokens.take(pa.array(np.frombuffer(ids, np.uint32)))
    return taken.buffers()[2][: np.frombuffer(taken.buffers()[1], np.int32)[len(taken)]].to_pybytes()


def _joined(texts: pa.Array, last: np.ndarray, mark: str) -> pa.Array:
    """Runs of ``texts``, each ending with the one at ``last``, joined by ``mark``."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], last + 1]).astype(np.int32)), texts), mark)


def aligned(docs: DataFrame, bpe_file: str, piece_file: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The alignment of each document's tokens, written to the shared folder.

    Returns ``key``, the numbers of tokens, groups and links, ``groups`` as
    ``a1,a2|b1;a3|b2`` (ids of A and B, groups in order), the different
    ``links`` (A's id times 2^32 plus B's) with the ``times`` each occurs, and
    the ``block`` of documents it was read with.  Null and empty texts, and
    those that either tokenizer changes, have no tokens: zeros, and an empty
    ``groups``.  Other columns are left out; equal rows are kept.
    """
    spark = docs.sparkSession
    with open(bpe_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.spark_partition_id().alias("part"))
    schema = StructType([StructField(key, docs.schema[key].dataType), *StructType.fromDDL(ALIGNED)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block, seen = Aligner(*files.value), 0, 0
        for batch in batches:
            for part in slices(batch, "text", TEXT_AT_ONCE):
                texts = part.column("text").to_pylist()
                found = iter(aligner.align([t for t in texts if t]))
                rows = [next(found) if t else NOTHING for t in texts]
                blocks = []
                for row, number in zip(rows, part.column("part").to_pylist()):
                    if seen > LINKS_AT_ONCE:
                        block, seen = block + 1, 0
                    seen += len(row[5])
                    blocks.append(number << 32 | block)
                columns = [pa.array(c, t) for c, t in zip([*zip(*rows), blocks], types)]
                yield pa.RecordBatch.from_arrays([part.column("key"), *columns], schema.names)

    types = [*[pa.int64()] * 4, pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int64()]
    return staged(source.mapInArrow(run, schema), "alignments")


def link_counts(alignments: DataFrame) -> DataFrame:
    """How many documents hold each link, as (link, documents, best); ``best`` marks the most frequent ones of an A token.

    Documents are counted by block first, so that a link found everywhere is
    one row for each block.
    """
    by_link = _by_block(alignments).groupBy("link").agg(F.sum("held").alias("documents"))
    # An A token has as many rows as the other vocabulary has tokens, at most.
    most = F.max("documents").over(Window.partitionBy(F.shiftright("link", 32)))
    return by_link.withColumn("best", F.col("documents") == most)


def _by_block(alignments: DataFrame) -> DataFrame:
    return alignments.select("block", F.explode("links").alias("link")).groupBy("block", "link").agg(F.count(F.lit(1)).alias("held"))


def scored(alignments: DataFrame, key: str = "doc_id") -> DataFrame:
    """For each document ``n_best``, its links that are their A token's most frequent, and ``count_sum``, the documents that hold each link, summed.

    Each block of documents is sent the counts of its own links only.
    """
    counts = _by_block(alignments).join(link_counts(alignments), "link").select("block", "link", "documents", "best")
    rows = alignments.select(F.col("block").alias("part"), F.col(key).alias("key"), "links", "times")
    schema = StructType([StructField(key, alignments.schema[key].dataType), *StructType.fromDDL("n_best long, count_sum long")])

    def run(docs: pa.Table, known: pa.Table) -> pa.Table:
        link = known.column("link").to_numpy()
        order = np.argsort(link)
        link, documents, best = link[order], known.column("documents").to_numpy()[order], known.column("best").to_numpy()[order]
        lists = docs.column("links").combine_chunks()
        times = docs.column("times").combine_chunks().flatten().to_numpy()
        at = np.searchsorted(link, lists.flatten().to_numpy())
        ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])

        def total(values: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(values)])[ends])

        if not len(times):
            at = np.zeros(0, np.int64)
            documents, best = np.zeros(0, np.int64), np.zeros(0, bool)
        return pa.table([docs.column("key"), total(times * best[at]), total(times * documents[at])], schema.names)

    return rows.groupBy("part").cogroup(counts.groupBy("block")).applyInArrow(run, schema)
