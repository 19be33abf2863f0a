"""Generic operators against brute force: keys, per-key choice, as-of lookup."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from wardhouse.operators import rows as row_operators
from wardhouse.operators.asof import next_event_after
from wardhouse.operators.keys import _bucketed, assign_surrogate_keys
from wardhouse.operators.rows import dealt, first_per_key, insert_if_absent, latest_per_key
from wardhouse.plans.quality import duplicates


def test_keys_are_dense_ranks_and_ignore_partitioning(spark):
    ids = list(range(5, 5000, 7)) + [10**12]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    a = {r["id"]: r["k"] for r in assign_surrogate_keys(df.repartition(7), ["id"], "k", buckets=16).collect()}
    b = {r["id"]: r["k"] for r in assign_surrogate_keys(df.coalesce(1).orderBy(F.desc("id")), ["id"], "k", buckets=3).collect()}
    assert a == b == {i: n + 1 for n, i in enumerate(sorted(ids))}


def test_outliers_and_gaps_leave_key_ranges_even(spark):
    ids = spark.range(20_000).select(F.when(F.col("id") == 7, 10**15).when(F.col("id") % 2 == 0, F.col("id") + 10**9).otherwise(F.col("id")).alias("id"))
    sizes = [r["count"] for r in _bucketed(ids, ["id"], 256).groupBy("_bucket").count().collect()]
    assert len(sizes) > 100 and max(sizes) < 20_000 / 32
    got = [r["k"] for r in assign_surrogate_keys(ids, ["id"], "k", buckets=256).orderBy("id").collect()]
    assert got == list(range(1, 20_001))


def test_prior_keys_are_kept_and_new_ones_follow(spark):
    prior = spark.createDataFrame([(3, 100), (1, 7)], "id long, k long")
    members = spark.createDataFrame([(i,) for i in [1, 2, 3, 4]], "id long")
    got = {r["id"]: r["k"] for r in assign_surrogate_keys(members, ["id"], "k", prior=prior).collect()}
    assert got == {1: 7, 3: 100, 2: 101, 4: 102}
    again = assign_surrogate_keys(members, ["id"], "k", prior=spark.createDataFrame(list(got.items()), "id long, k long"))
    assert {r["id"]: r["k"] for r in again.collect()} == got


def test_string_keys_use_one_range(spark):
    names = spark.createDataFrame([("ER",), ("ER ",), ("Inpatient",), ("inpatient",)], "n string")
    got = sorted((r["n"], r["k"]) for r in assign_surrogate_keys(names, ["n"], "k").collect())
    assert [k for _, k in got] == [1, 2, 3, 4]


def test_first_and_latest_per_key(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 3, "b"), (2, 9, "c"), (1, 3, "b")], "k long, t long, v string")
    assert {r["k"]: r["v"] for r in first_per_key(df, ["k"], ["t"]).collect()} == {1: "b", 2: "c"}
    assert {r["k"]: r["v"] for r in latest_per_key(df, ["k"], ["t"]).collect()} == {1: "a", 2: "c"}


def test_insert_if_absent_is_idempotent(spark):
    target = spark.createDataFrame([(1, "old")], "k long, v string")
    incoming = spark.createDataFrame([(1, "new"), (2, "x"), (2, "y")], "k long, v string")
    once = insert_if_absent(target, incoming, ["k"], ["v"])
    twice = insert_if_absent(once, incoming, ["k"], ["v"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == [(1, "old"), (2, "x")]


def test_next_event_after_matches_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    # One hot key with many events plus a long tail, ties and null times included.
    events = []
    for i in range(1500):
        key = 1 if i % 3 == 0 else rng.randint(2, 60)
        t = None if i % 97 == 0 else base + dt.timedelta(hours=rng.randint(0, 24 * 90))
        events.append((key, t, i))
    events.append((5, base + dt.timedelta(hours=10), 5000))
    events.append((5, base + dt.timedelta(hours=10), 4999))
    probes = [(rng.randint(1, 60) if p % 50 else None, base + dt.timedelta(hours=rng.randint(0, 24 * 90)), p) for p in range(400)]
    probes.append((5, base + dt.timedelta(hours=9), 9999))
    ev = spark.createDataFrame(events, "key long, t timestamp_ntz, eid long")
    pr = spark.createDataFrame(probes, "key long, pt timestamp_ntz, pid long")
    got = {r["pid"]: (r["next_time"], r["next_id"]) for r in next_event_after(pr, ev, ["key"], "pt", "t", "eid").collect()}
    for key, pt, pid in probes:
        later = sorted((t, i) for k, t, i in events if key is not None and k == key and t is not None and t > pt)
        expect = later[0] if later else (None, None)
        assert got[pid] == expect, pid


def test_day_level_lookup_without_own_chunk(spark):
    rng = random.Random(11)
    base = dt.date(2024, 1, 1)
    events = [(rng.randint(1, 20), base + dt.timedelta(days=rng.randint(0, 200)), i) for i in range(800)]
    probes = [(rng.randint(1, 20), base + dt.timedelta(days=rng.randint(0, 200)), p) for p in range(300)]
    ev = spark.createDataFrame(events, "key long, t date, eid long")
    pr = spark.createDataFrame(probes, "key long, pt date, pid long")
    got = {
        r["pid"]: (r["next_time"], r["next_id"])
        for r in next_event_after(pr, ev, ["key"], "pt", "t", "eid", search_own_chunk=False).collect()
    }
    for key, pt, pid in probes:
        later = sorted((t, i) for k, t, i in events if k == key and t > pt)
        assert got[pid] == (later[0] if later else (None, None))


def test_ages_round_down_before_birth_too(spark):
    from wardhouse.functions.columns import completed_years

    births = [dt.date(2025, 7, 1), dt.date(2025, 1, 1), dt.date(2026, 1, 1), dt.date(2004, 2, 29), dt.date(2000, 1, 2)]
    days = spark.createDataFrame([(b,) for b in births], "birth date")
    assert [r[0] for r in days.coalesce(1).select(completed_years("birth", dt.date(2025, 1, 1))).collect()] == [-1, 0, -1, 20, 24]


def test_unique_key_checks_take_as_many_tasks_as_rows_need(spark, monkeypatch):
    monkeypatch.setattr(row_operators, "ROWS_OF_A_TASK", 100)
    found = duplicates(spark.range(1000).selectExpr("nullif(id % 999, 5) AS id"), "visits", ["id"])
    assert [tuple(r) for r in found.collect()] == [("visits", "id", "0", 2)]
    assert found.rdd.getNumPartitions() >= 10


def test_counts_of_small_tables_group_in_tasks_of_their_own(spark):
    counts = [dealt(spark.range(10), ["id"]).groupBy("id").count().agg(F.count("id").alias("n")) for _ in range(3)]
    plan = counts[0].union(counts[1]).union(counts[2])
    assert [r["n"] for r in plan.collect()] == [10, 10, 10]
    assert plan._jdf.queryExecution().executedPlan().toString().count("Exchange SinglePartition, ENSURE_REQUIREMENTS") >= 3
