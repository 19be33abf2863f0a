"""Streams end where the batch jobs are, whatever the batching, restarts and replays."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from wardhouse.plans import dimensions as D
from wardhouse.plans import facts as FX
from wardhouse.plans import refresh as RF
from wardhouse.plans import reports as R
from wardhouse.plans.quality import star_references
from wardhouse.plans.star import DEFAULT_AS_OF, build_star, read_star
from wardhouse.sources.io import Warehouse, read_all
from wardhouse.sources.schemas import ALL_SCHEMAS, SOURCE_SCHEMAS
from wardhouse.streaming import jobs as S


@pytest.fixture(scope="module")
def tables(spark, tiny):
    return read_all(spark, tiny)


def _arrive(tables, streamed):
    """A folder holding the static tables whole and an empty folder per streamed table."""
    folder = tempfile.mkdtemp(prefix="wardhouse-arrivals-")
    for name, df in tables.items():
        if name not in streamed:
            df.write.parquet(f"{folder}/{name}")
        else:
            # The landing folder exists before any file arrives.
            df.limit(0).write.parquet(f"{folder}/{name}")
    return folder


def _add_files(tables, folder, streamed, parts, which):
    for name in streamed:
        salted = tables[name].withColumn("_part", F.pmod(F.xxhash64(*tables[name].columns), F.lit(parts)))
        for p in which:
            salted.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def test_monthly_counts_survive_restart(spark, tables):
    folder = _arrive(tables, ["encounters"])
    state = tempfile.mkdtemp(prefix="wardhouse-state-")
    _add_files(tables, folder, ["encounters"], 4, [0, 1])
    S.stream_monthly_encounters(spark, folder, state, max_files_per_trigger=1)
    _add_files(tables, folder, ["encounters"], 4, [2, 3])
    got = S.stream_monthly_encounters(spark, folder, state, max_files_per_trigger=1)
    expect = R.oltp_monthly_encounters(tables["encounters"], tables["providers"], tables["specialties"])
    assert rows(got) == rows(expect)
    again = S.stream_monthly_encounters(spark, folder, state)
    assert rows(again) == rows(expect)


def test_billing_totals_honour_resends_in_any_order(spark, tables):
    folder = _arrive(tables, ["billing", "late_claims"])
    state = tempfile.mkdtemp(prefix="wardhouse-state-")
    # Late messages arrive first here, before some of the claims they correct.
    _add_files(tables, folder, ["late_claims"], 3, [0, 1, 2])
    S.stream_billing_totals(spark, folder, state, max_files_per_trigger=1)
    _add_files(tables, folder, ["billing"], 3, [0, 1, 2])
    got = S.stream_billing_totals(spark, folder, state, max_files_per_trigger=2)
    eff = RF.effective_claims(tables["billing"], tables["late_claims"])
    expect = FX.encounter_billing_totals(eff).join(
        eff.where(F.col("encounter_id").isNotNull()).groupBy("encounter_id").agg(F.count(F.lit(1)).alias("claim_rows")),
        "encounter_id",
    ).select("encounter_id", "total_claim_amount", "total_allowed_amount", "claim_rows")
    assert rows(got) == rows(expect)


def test_patient_stream_equals_batch_upsert(spark, tables):
    folder = _arrive(tables, ["patient_updates"])
    state = tempfile.mkdtemp(prefix="wardhouse-state-")
    _add_files(tables, folder, ["patient_updates"], 3, [2])
    S.stream_patient_dimension(spark, folder, state)
    _add_files(tables, folder, ["patient_updates"], 3, [0, 1])
    got = S.stream_patient_dimension(spark, folder, state, max_files_per_trigger=1)
    dim = D.dim_patient(tables["patients"], DEFAULT_AS_OF).rows
    expect = RF.upsert_patient_dimension(dim, tables["patient_updates"], DEFAULT_AS_OF).rows
    cols = [c for c in expect.columns if c != "patient_key"]
    assert rows(got.select(*cols)) == rows(expect.select(*cols))
    known = dim.select("patient_id", "patient_key")
    assert rows(got.join(known, "patient_id").where(got["patient_key"] != known["patient_key"])) == []


def _assert_full_load(tables, state, got):
    """The streamed star holds what a computation over all rows gives."""
    sources = {t: tables[t] for t in SOURCE_SCHEMAS} | {"billing": RF.effective_claims(tables["billing"], tables["late_claims"])}
    base = build_star(sources, DEFAULT_AS_OF)
    patients = RF.upsert_patient_dimension(base.dim_patient, tables["patient_updates"], DEFAULT_AS_OF).rows
    annotated = FX.annotate_encounters(
        tables["encounters"], tables["providers"], patients, base.dim_provider, base.dim_specialty,
        base.dim_department, base.dim_encounter_type,
    )
    fact = FX.key_fact(FX.fact_rows(annotated, tables["encounter_diagnoses"], tables["encounter_procedures"], sources["billing"]))
    dx = FX.bridge_encounter_diagnoses(tables["encounter_diagnoses"], fact, base.dim_diagnosis).rows
    px = FX.bridge_encounter_procedures(tables["encounter_procedures"], fact, base.dim_procedure)
    cols = ["encounter_id", *FX.MEASURE_COLUMNS]
    assert rows(got.select(*cols)) == rows(fact.select(*cols))
    assert got.select("fact_encounter_key").distinct().count() == got.count()

    star = read_star(Warehouse(got.sparkSession, f"{state}/warehouse"))
    for streamed, whole, names in (
        (star.bridge_encounter_diagnoses, dx, ["encounter_id", "diagnosis_id", "diagnosis_sequence"]),
        (star.bridge_encounter_procedures, px, ["encounter_id", "procedure_id", "procedure_date_key"]),
        (star.fact_diag_proc_pairs, FX.fact_diag_proc_pairs(dx, px), ["diagnosis_id", "procedure_id", "encounter_count"]),
        (star.dim_patient, patients, [c for c in patients.columns if c != "patient_key"]),
    ):
        assert rows(streamed.select(*names)) == rows(whole.select(*names))
    assert all(r["dangling_rows"] == 0 for r in star_references(star).collect())


def test_star_stream_equals_full_computation(spark, tables):
    streamed = S.STREAMED
    folder = _arrive(tables, streamed)
    state = tempfile.mkdtemp(prefix="wardhouse-state-")
    _add_files(tables, folder, streamed, 2, [0])
    S.incremental_refresh_stream(spark, folder, state)
    _add_files(tables, folder, streamed, 2, [1])
    _assert_full_load(tables, state, S.incremental_refresh_stream(spark, folder, state, max_files_per_trigger=1))


def test_streams_read_single_files_by_url(spark, tables, tiny):
    got = S.stream_billing_totals(spark, f"file://{tiny}", tempfile.mkdtemp(prefix="wardhouse-state-"))
    totals = FX.encounter_billing_totals(RF.effective_claims(tables["billing"], tables["late_claims"])).drop("has_billing")
    assert rows(got.drop("claim_rows")) == rows(totals)


def test_times_keep_their_microseconds(spark, tables):
    """Of two made-up messages less than a millisecond apart, the later one counts."""
    folder = _arrive(tables, S.STREAMED)
    claim = tables["billing"].where("encounter_id is not null").limit(1)
    first = claim.withColumn("received_at", F.expr("timestamp_ntz '2025-01-01 00:00:00.000900'")).withColumn("claim_status", F.lit("later"))
    second = claim.withColumn("received_at", F.expr("timestamp_ntz '2025-01-01 00:00:00.000100'")).withColumn("claim_status", F.lit("sooner"))
    first.unionByName(second).coalesce(1).write.mode("append").parquet(f"{folder}/late_claims")
    batches = []
    query = S._envelope(spark, folder, None).writeStream.foreachBatch(
        lambda batch, _: batches.extend(batch.where("table_name = 'late_claims'").select("late_claims.*").collect())
    ).option("checkpointLocation", tempfile.mkdtemp(prefix="wardhouse-state-")).trigger(availableNow=True).start()
    query.awaitTermination()
    assert max(batches, key=lambda r: r["received_at"])["claim_status"] == "later" and len(batches) == 2
