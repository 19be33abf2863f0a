"""Put rows into shards that are balanced in bytes, tokens and rows at once.

This is vector bin packing: every group of equal texts is a vector (bytes,
tokens, rows), every shard has a capacity in each dimension, and a group goes
to the shard whose residual capacity has the largest dot product with it.
Groups are first bundled by size class and text hash, so the packing itself
looks at a bounded number of bundles, however many rows there are.  Groups stay
whole, apart from those without which the shards could not be balanced.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.llm.tables import staged

#: Bundles per size class; there is one class for each power of two of a group's bytes.
BUNDLES_PER_CLASS = 512
#: A group above this share of one shard's capacity, in any dimension, is a bundle of its own, in pieces of about this share.
PIECE_SHARE = 1 / 64
#: Shards are balanced if none is further than this from its even share, in any dimension.
UNEVEN = 0.05
#: Pieces in which rows are numbered, per shard.
NUMBERING_PIECES = 1024


def pack(vectors: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each row of ``vectors``, largest first, by the dot product with what is left."""
    total = np.maximum(vectors.sum(axis=0), 1)
    items = vectors / total
    left = np.full((shards, vectors.shape[1]), 1 / shards)
    placed = np.zeros(len(vectors), dtype=np.int64)
    for i in np.lexsort((np.arange(len(items)), -items.max(axis=1))):
        best = int(np.argmax(left @ items[i]))
        placed[i] = best
        left[best] -= items[i]
    return placed


def pack_whole(vectors: np.ndarray, groups: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each row of ``vectors``, the same for all rows of a group unless it is too large for that.

    The largest groups are split, as few as leave the shards balanced, or as
    even as they get with every group split.
    """
    _, group = np.unique(groups, return_inverse=True)
    total = np.maximum(vectors.sum(axis=0), 1)
    whole = np.zeros((group.max() + 1, vectors.shape[1]))
    np.add.at(whole, group, vectors)
    share = (whole / total).max(axis=1)
    parted = np.flatnonzero(np.bincount(group) > 1)
    parted = parted[np.argsort(-share[parted], kind="stable")]

    def split(n: int) -> tuple[np.ndarray, float]:
        """The shards with the ``n`` largest groups split, and how far they are from even."""
        alone = np.isin(group, parted[:n])
        _, item = np.unique(np.where(alone, len(whole) + np.arange(len(group)), group), return_inverse=True)
        items = np.zeros((item.max() + 1, vectors.shape[1]))
        np.add.at(items, item, vectors)
        placed = pack(items, shards)[item]
        loads = np.zeros((shards, vectors.shape[1]))
        np.add.at(loads, placed, vectors / total)
        return placed, float(np.abs(loads * shards - 1).max())

    least = int((share[parted] > 1 / shards).sum())
    placed, uneven = split(least)
    if uneven <= UNEVEN:
        return placed
    allowed = max(UNEVEN, split(len(parted))[1])
    return split(bisect_left(range(len(parted)), True, lo=least, key=lambda n: split(n)[1] <= allowed))[0]


def sized(docs: DataFrame, text: str) -> DataFrame:
    """The id and measures of each row; a null text counts as an empty one."""
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns({
        "text_hash": F.xxhash64(body),
        "size": (F.octet_length(body) + 1).cast("long"),
        "tokens": (F.length(body) - F.length(F.translate(body, " \n", "")) + 1).cast("long"),
    })


def _piece(row_key: Column, pieces: Column) -> Column:
    return F.pmod(F.xxhash64(row_key, F.lit("piece")), pieces)


def pack_shards(docs: DataFrame, shards: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Add ``size`` (bytes of the text plus 1), ``tokens``, ``text_hash``, ``shard`` and ``slot`` to the
    columns ``docs`` has besides ``text``.

    Equal texts share a shard, unless their group is too large for one shard to
    hold while all stay balanced; then its rows are dealt out by a hash of ``key``.  ``slot`` numbers
    the rows of a shard from 0 without gaps.  Null and empty texts are one
    group of size-1 rows; repeated rows are packed as often as they occur; an
    empty table gives an empty result.  Columns of ``docs`` with these names are
    replaced, all others are carried along.
    """
    narrow = staged(sized(docs, text).drop(text, "shard", "slot"), "shard-sizes")
    totals = narrow.agg(F.sum("size"), F.sum("tokens"), F.count(F.lit(1))).first()
    if not totals[2]:
        return narrow.select("*", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    limits = [t / shards * PIECE_SHARE for t in totals]

    measures = [F.sum("size").alias("g_size"), F.sum("tokens").alias("g_tokens"), F.count(F.lit(1)).alias("g_rows")]
    groups = narrow.groupBy("text_hash").agg(*measures)
    pieces = F.greatest(*(F.ceil(F.col(c) / F.lit(n)) for c, n in zip(("g_size", "g_tokens", "g_rows"), limits)))
    # A large group takes at least 1/64 of a shard in one dimension: there are at most 3 * 64 * shards of them.
    large = groups.where(pieces > 1).select("text_hash", F.least(pieces, "g_rows").cast("long").alias("_pieces"))

    size_class = F.ceil(F.log2(F.col("size"))).cast("int")
    bundled = (
        narrow.join(F.broadcast(large), "text_hash", "left")
        .withColumn("_bundle", F.concat_ws(
            "/",
            size_class,
            F.pmod("text_hash", F.lit(BUNDLES_PER_CLASS)),
            F.when(F.col("_pieces").isNotNull(), F.concat_ws("/", "text_hash", _piece(F.col(key), F.col("_pieces")))),
        ))
        .drop("_pieces")
    )
    bundles = bundled.groupBy("_bundle").agg(*measures).orderBy("_bundle").collect()
    # The piece is the fourth part of a large group's bundle; the others have two.
    groups_of = np.array(["/".join(r["_bundle"].split("/")[:3]) for r in bundles])
    placed = pack_whole(np.array([[r.g_size, r.g_tokens, r.g_rows] for r in bundles], dtype=float), groups_of, shards)
    plan = narrow.sparkSession.createDataFrame([(r["_bundle"], int(s)) for r, s in zip(bundles, placed)], "_bundle string, shard int")
    return numbered(bundled.join(F.broadcast(plan), "_bundle").drop("_bundle"), key)


def numbered(rows: DataFrame, key: str) -> DataFrame:
    """Add ``slot``: each shard's rows counted from 0, in pieces that are numbered apart and then offset."""
    pieced = rows.withColumn("_piece", F.pmod(F.xxhash64(key, "text_hash"), F.lit(NUMBERING_PIECES)))
    order = Window.partitionBy("shard").orderBy("_piece")
    offsets = (
        pieced.groupBy("shard", "_piece").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.sum("_n").over(order) - F.col("_n"))
        .drop("_n")
    )
    within = Window.partitionBy("shard", "_piece").orderBy(key, "text_hash")
    return (
        pieced.withColumn("_rank", F.row_number().over(within))
        .join(F.broadcast(offsets), ["shard", "_piece"])
        .withColumn("slot", (F.col("_before") + F.col("_rank") - 1).cast("long"))
        .drop("_piece", "_rank", "_before")
    )
