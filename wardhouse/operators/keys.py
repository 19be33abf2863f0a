"""Surrogate keys that are stable across loads and independent of partitioning.

Members already in a prior key map keep their key.  New members are numbered
``max(prior key) + rank``, where ``rank`` is the member's position among the
new members in natural-key order, so the keys of a load are a pure function
of its inputs.

The rank is computed without a global sort or a single-partition window:
integral natural keys are cut into at most ``buckets`` contiguous value ranges,
each range is numbered by its own window, and each range's offset is the
running total of the range sizes (a table of at most ``buckets`` rows, so
broadcasting it is safe at any data size).  Approximate quantiles place the
ranges, so a few far-off keys or gaps between blocks of keys leave them even.
Since the ranges are contiguous, offset + position is exactly the global rank,
wherever they are cut.  Natural keys that are not a single integral column
(tiny dimensions such as encounter types) use one range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BUCKETS = 1024

_INTEGRAL = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)


def _bucketed(df: DataFrame, natural_key: list[str], buckets: int) -> DataFrame:
    if len(natural_key) != 1 or not isinstance(df.schema[natural_key[0]].dataType, _INTEGRAL):
        return df.withColumn("_bucket", F.lit(0).cast("long"))
    k = F.col(natural_key[0]).cast("long")
    cuts = df.agg(F.percentile_approx(k, [i / buckets for i in range(1, buckets)], 4 * buckets).alias("_cuts"))
    found = df.crossJoin(F.broadcast(cuts)).withColumn("_bucket", F.lit(0))
    # Binary search for the number of cuts up to the key; places past the last cut are null and never taken.
    for step in (1 << i for i in reversed(range((buckets - 1).bit_length()))):
        passed = k >= F.get("_cuts", F.col("_bucket") + (step - 1))
        found = found.withColumn("_bucket", F.col("_bucket") + F.when(passed, step).otherwise(0))
    return found.withColumn("_bucket", F.col("_bucket").cast("long")).drop("_cuts")


def assign_surrogate_keys(
    members: DataFrame,
    natural_key: list[str],
    key_col: str,
    prior: DataFrame | None = None,
    buckets: int = DEFAULT_BUCKETS,
    all_new: bool = False,
) -> DataFrame:
    """Add ``key_col`` to ``members`` (one row per natural key).

    ``prior`` is an optional key map holding ``natural_key`` columns and
    ``key_col``.  Prior members keep their keys; every other member gets a
    unique positive key above the largest prior key.  With ``all_new`` the
    caller has left out prior members already, and they aren't looked up again.
    """
    cols = members.columns
    known, fresh, base = None, members, None
    if prior is not None:
        key_map = prior.select(*natural_key, key_col)
        if not all_new:
            known = members.join(key_map, natural_key, "inner")
            fresh = members.join(key_map.select(*natural_key), natural_key, "left_anti")
        base = key_map.agg(F.coalesce(F.max(key_col), F.lit(0)).cast("long").alias("_base"))

    bucketed = _bucketed(fresh, natural_key, buckets)
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # At most `buckets` rows: a single-partition running sum is cheap here.
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = bucketed.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(*natural_key))
    ).join(F.broadcast(offsets), "_bucket")
    if base is not None:
        numbered = numbered.crossJoin(F.broadcast(base))
        key = F.col("_base") + F.col("_offset") + F.col("_rank")
    else:
        key = F.col("_offset") + F.col("_rank")
    fresh_keyed = numbered.withColumn(key_col, key.cast("long")).select(*cols, key_col)
    if known is None:
        return fresh_keyed
    return known.select(*cols, key_col).unionByName(fresh_keyed)
