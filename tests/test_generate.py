"""Generated sample tables: ranges, the 25/50/25 splits, references and determinism."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import rows
from wardhouse.plans.quality import check_foreign_keys, check_unique_keys
from wardhouse.sources.generate import gen_sources
from wardhouse.sources.schemas import SOURCE_SCHEMAS


def test_generated_tables(spark):
    src = gen_sources(spark, 4000, seed=3, sizes={"specialties": 25})
    for t, df in src.items():
        assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in SOURCE_SCHEMAS[t]], t
    assert src["specialties"].count() == 25 and src["encounters"].count() == 4000
    assert check_foreign_keys(src).agg(F.sum("orphan_rows")).first()[0] == 0
    dup = {r["table_name"] for r in check_unique_keys(src).collect()}
    assert dup <= {"encounter_diagnoses", "encounter_procedures"}
    share = {r["encounter_type"]: r["count"] / 4000 for r in src["encounters"].groupBy("encounter_type").count().collect()}
    assert abs(share["Inpatient"] - 0.5) < 0.04 and abs(share["ER"] - 0.25) < 0.04
    e = src["encounters"]
    assert e.where(F.col("discharge_date") < F.col("encounter_date")).count() == 0
    assert e.where((F.col("encounter_type") == "Outpatient") & (F.col("discharge_date") > F.col("encounter_date") + F.expr("interval 6 hours"))).count() == 0
    b = src["billing"].agg(F.min("claim_amount"), F.max("claim_amount"), F.min("allowed_amount"), F.max("allowed_amount")).first()
    assert 50 <= b[0] and b[1] <= 10050 and 20 <= b[2] and b[3] <= 8020
    seq = {r[0] for r in src["encounter_diagnoses"].select("diagnosis_sequence").distinct().collect()}
    assert seq == {1, 2, 3, 4}


def test_generation_ignores_partitioning(spark):
    a = gen_sources(spark, 500, seed=9)["billing"]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    b = gen_sources(spark, 500, seed=9)["billing"].repartition(5)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert rows(a) == rows(b)
