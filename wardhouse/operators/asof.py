"""Forward as-of lookup: the first event strictly after each probe.

For every probe row (a partition key and a time) this finds the event with
the same partition key whose time is the smallest one strictly greater than
the probe's, ties broken by the lowest event id.  It is the distributed form
of ``LEFT JOIN LATERAL (... WHERE t > probe ORDER BY t LIMIT 1)``.

A self-join on a range would be quadratic per key, and a single window per
key would put a hot key (one patient with millions of visits) into one task.
Instead the time line is cut into chunks (one day by default):

1. probes and the events of chunks that hold a probe are unioned and
   sorted per (key, chunk); a running minimum over later rows gives the
   first event after the probe inside its own chunk;
2. the first event of every non-empty (key, chunk) is aggregated map-side,
   and a running minimum over later chunks of the same key (one row per chunk,
   so bounded by the time span, not the data volume) gives the first event in
   any later chunk;
3. the answer is the in-chunk event when there is one, else the later-chunk one.

Everything is sorts and aggregates; there is no Cartesian product and no
group larger than one key's events within one chunk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_chunk(t: Column) -> Column:
    """Days since the epoch of a timestamp or date (time-zone free for NTZ)."""
    return F.unix_date(F.to_date(t))


def next_event_after(
    probes: DataFrame,
    events: DataFrame,
    by: list[str],
    probe_time: str,
    event_time: str,
    event_id: str,
    chunk: Callable[[Column], Column] = day_chunk,
    next_time: str = "next_time",
    next_id: str = "next_id",
    search_own_chunk: bool = True,
) -> DataFrame:
    """Probes with ``next_time`` / ``next_id`` of the first later event (null when none).

    Probes and events with a null key or time never match; such probes are
    returned with null results.  With ``search_own_chunk=False`` step 1 is
    skipped: right when a chunk is one time unit (whole days chunked by day),
    since a strictly later event can then never share the probe's chunk.
    """
    payload_cols = probes.columns
    valid = F.lit(True)
    for c in by:
        valid = valid & F.col(c).isNotNull()
    good = probes.where(valid & F.col(probe_time).isNotNull())
    bad = probes.where(~(valid & F.col(probe_time).isNotNull()))

    p = good.select(
        *by,
        F.col(probe_time).alias("_t"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast(events.schema[event_id].dataType).alias("_eid"),
        F.struct(*[F.col(c) for c in payload_cols]).alias("_probe"),
    )
    e_valid = F.lit(True)
    for c in by:
        e_valid = e_valid & F.col(c).isNotNull()
    e = events.where(e_valid & F.col(event_time).isNotNull()).select(
        *by,
        F.col(event_time).alias("_t"),
        F.lit(1).alias("_kind"),
        F.col(event_id).alias("_eid"),
        F.lit(None).cast(p.schema["_probe"].dataType).alias("_probe"),
    )
    p = p.withColumn("_chunk", chunk(F.col("_t")))
    e = e.withColumn("_chunk", chunk(F.col("_t")))
    probe_chunks = p.select(*by, "_chunk").distinct()
    pair_type = F.struct(F.col("_t"), F.col("_eid"))
    if search_own_chunk:
        # Only events sharing a (key, chunk) with some probe can answer inside a chunk.
        near = e.join(probe_chunks, [*by, "_chunk"], "left_semi")
        unioned = p.unionByName(near)

        # 1. first later event inside the probe's own chunk.  Descending time with
        # probes before events on equal times keeps the match strictly later.
        w_in = (
            Window.partitionBy(*by, "_chunk")
            .orderBy(F.col("_t").desc(), F.col("_kind").asc(), F.col("_eid").desc())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        local = unioned.withColumn(
            "_local", F.min(F.when(F.col("_kind") == 1, pair_type)).over(w_in)
        ).where(F.col("_kind") == 0)
    else:
        local = p.withColumn("_local", F.when(F.lit(False), pair_type))

    # 2. first event of any later chunk of the same key.
    firsts = e.groupBy(*by, "_chunk").agg(F.min(F.struct("_t", "_eid")).alias("_first"))
    chunk_rows = firsts.select(*by, "_chunk", F.lit(1).alias("_kind"), "_first").unionByName(
        probe_chunks.select(
            *by,
            "_chunk",
            F.lit(0).alias("_kind"),
            F.lit(None).cast(firsts.schema["_first"].dataType).alias("_first"),
        )
    )
    w_later = (
        Window.partitionBy(*by)
        .orderBy(F.col("_chunk").desc(), F.col("_kind").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    later = (
        chunk_rows.withColumn("_later", F.min("_first").over(w_later))
        .where(F.col("_kind") == 0)
        .select(*by, "_chunk", "_later")
    )

    # 3. combine.
    found = local.join(later, [*by, "_chunk"], "left").withColumn(
        "_next", F.coalesce(F.col("_local"), F.col("_later"))
    )
    result = found.select(
        *[F.col(f"_probe.{c}").alias(c) for c in payload_cols],
        F.col("_next._t").alias(next_time),
        F.col("_next._eid").alias(next_id),
    )
    missing = bad.select(
        *payload_cols,
        F.lit(None).cast(events.schema[event_time].dataType).alias(next_time),
        F.lit(None).cast(events.schema[event_id].dataType).alias(next_id),
    )
    return result.unionByName(missing)
