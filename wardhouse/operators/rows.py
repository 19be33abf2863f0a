"""Row selection: first or latest row per key, idempotent insert.

All per-key choices are aggregates of a struct that leads with the ordering
columns, so Spark combines them map-side before the shuffle; a hot key costs
one partial row per task instead of a giant window partition.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: list[str], order: list[str], latest: bool) -> DataFrame:
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in rest]
    )
    agg = F.max(packed) if latest else F.min(packed)
    picked = df.groupBy(*keys).agg(agg.alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` values.

    Ties on ``order`` are broken by the remaining columns, so the choice is
    deterministic.  ``order`` columns must not be null where the choice matters.
    """
    return _pick(df, keys, order, latest=False)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` values."""
    return _pick(df, keys, order, latest=True)


def insert_if_absent(
    target: DataFrame, incoming: DataFrame, keys: list[str], order: list[str]
) -> DataFrame:
    """Idempotent insert: rows of ``target`` unchanged, plus one row per new key.

    Of the incoming rows whose key ``target`` lacks, the first by ``order``
    is kept.  Inserting the same rows again changes nothing.
    """
    new_rows = first_per_key(incoming.select(*target.columns), keys, order).join(
        target.select(*keys), keys, "left_anti"
    )
    return target.unionByName(new_rows)


#: Keys that are looked up by value, and how many Spark passes on to the files as single values.
FEW_KEYS, PASSED_ON = 1000, 10


def rows_of_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``keys``.

    Few keys become plain comparisons, by which files with a Bloom filter on
    ``key`` are skipped; more are joined.  Null keys match nothing.
    """
    wanted = keys.select(key).where(F.col(key).isNotNull()).distinct()
    few = sorted(r[0] for r in wanted.limit(FEW_KEYS + 1).collect())
    if len(few) > FEW_KEYS:
        return df.join(wanted, key, "left_semi")
    tens = [F.col(key).isin(few[i : i + PASSED_ON]) for i in range(0, len(few), PASSED_ON)]
    return df.where(reduce(or_, tens, F.lit(False)))


#: Rows that one task groups or sorts at once.
ROWS_OF_A_TASK = 1_000_000


def dealt(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` dealt by ``keys`` to as many tasks as its rows need.

    For grouping by keys that hardly repeat: each task then holds about a
    million of them at any size of the table, while adaptive execution would
    merge small-looking partitions of long ones into a few.  There are two tasks
    at least: aggregates over a single partition need no exchange, and a union of
    them would run in one task that holds the memory of all.  Counts the rows
    first, which is quick for a table read from files.
    """
    return df.repartition(2 + df.count() // ROWS_OF_A_TASK, *keys)
