"""Ingestion rules, publication guarantees and plan shapes."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import loaded, rows
from tests.fixtures import clinic
from wardhouse.plans import reports as R
from wardhouse.plans.star import CheckFailed, build_star, check_and_publish, write_star
from wardhouse.sources import ingest
from wardhouse.sources.io import SchemaMismatch, Warehouse, read_sources
from wardhouse.sources.schemas import SOURCE_SCHEMAS


def test_ingest_rejects_by_rule(spark):
    folder = tempfile.mkdtemp(prefix="wardhouse-raw-")
    src = clinic(spark)
    # Made-up bad rows: a null key, a key on two different rows, an identical copy,
    # a shared MRN and an over-long gender.
    bad_patients = src["patients"].unionByName(
        spark.createDataFrame(
            [
                (None, "No", "Key", None, "F", "MRN9"),
                (6, "Ann", "Six", None, "F", "MRN6"),
                (6, "Ann", "Six-b", None, "F", "MRN6"),
                (7, "Gus", "Seven", None, "M", "MRN7"),
                (7, "Gus", "Seven", None, "M", "MRN7"),
                (8, "Hal", "Eight", None, "M", "MRN1"),
                (9, "Ivy", "Nine", None, "FF", "MRN99"),
            ],
            SOURCE_SCHEMAS["patients"],
        )
    )
    for name, df in src.items():
        (bad_patients if name == "patients" else df).write.parquet(f"{folder}/{name}")
    out = tempfile.mkdtemp(prefix="wardhouse-ingested-")
    stats = {r["table_name"]: r for r in ingest.ingest_sources(spark, folder, f"{out}/run").collect()}
    p = stats["patients"]
    assert (p["rows_read"], p["rows_accepted"], p["rows_rejected"]) == (12, 5, 6)
    reasons = {r["reason"] for r in spark.read.parquet(f"{out}/run/quarantine/patients").collect()}
    assert reasons == {"null primary key", "duplicate primary key", "duplicate mrn", "gender longer than 1"}
    assert stats["encounters"]["rows_rejected"] == 0


def test_schema_mismatch_fails(spark):
    folder = tempfile.mkdtemp(prefix="wardhouse-raw-")
    for name, df in clinic(spark).items():
        if name == "billing":
            df = df.withColumn("claim_amount", F.col("claim_amount").cast("double"))
        df.write.parquet(f"{folder}/{name}")
    with pytest.raises(SchemaMismatch):
        read_sources(spark, folder)
    with pytest.raises(FileNotFoundError):
        read_sources(spark, tempfile.mkdtemp(prefix="wardhouse-empty-"))


def test_reload_is_stable_and_keeps_keys(spark, tiny):
    src = read_sources(spark, tiny)
    root = tempfile.mkdtemp(prefix="wardhouse-star-")
    from wardhouse.plans.star import load_star_full

    wh = Warehouse(spark, root)
    first = load_star_full(src, wh)
    second = load_star_full(src, wh)
    for name in first.tables():
        a, b = getattr(first, name), getattr(second, name)
        assert rows(a) == rows(b), name


def test_failed_check_publishes_nothing(spark):
    star = build_star(clinic(spark))
    broken = star.replace(fact_encounters=star.fact_encounters.unionByName(star.fact_encounters))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wardhouse-star-"))
    files = write_star(broken, wh)
    with pytest.raises(CheckFailed):
        check_and_publish(wh, files)
    assert wh.current_version() is None


def test_report_plans_have_no_cartesian_product_or_python(spark, tiny):
    star = loaded(spark, read_sources(spark, tiny))
    src = read_sources(spark, tiny)
    plans = [
        R.oltp_readmission_rate(src["encounters"], src["providers"], src["specialties"]),
        R.star_readmission_rate(star),
        R.oltp_top_pairs(src["encounter_diagnoses"], src["diagnoses"], src["encounter_procedures"], src["procedures"]),
        R.star_monthly_encounters(star),
    ]
    for df in plans:
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in text
        assert "BroadcastNestedLoopJoin" not in text
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_fact_months_read_alone(spark, tiny):
    from wardhouse.plans.star import load_star_full

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wardhouse-star-"))
    star = load_star_full(read_sources(spark, tiny), wh)
    files = wh.manifest()["fact_encounters"]
    month = sorted(files.parts)[3]
    only = wh.read_files(files, parts=[month])
    expect = star.fact_encounters.where((F.col("encounter_date_key") / 100).cast("int") == int(month))
    assert only.count() == expect.count() > 0
    assert only.select(((F.col("encounter_date_key") / 100).cast("int")).alias("m")).distinct().count() == 1
