"""Every job against its plain-SQL statement, on the small tables and on the odd copy."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from glob import glob

import pytest
from pyspark.sql import functions as F

from tests.conftest import  loaded
from wardhouse import jobs
from wardhouse.plans import reports as R
from wardhouse.plans.dimensions import refresh_patient_ages
from wardhouse.plans.facts import BRIDGE_DIAGNOSIS_COLUMNS, BRIDGE_PROCEDURE_COLUMNS
from wardhouse.sources.io import Warehouse, read_sources, workspace_root
from wardhouse.plans.star import DEFAULT_AS_OF


# Reports over the star are checked on one loaded star per table set.
ON_STAR = {
    "star_monthly_encounters": lambda star, src: R.star_monthly_encounters(star),
    "star_top_pairs": lambda star, src: R.star_top_pairs(star),
    "star_readmission_rate": lambda star, src: R.star_readmission_rate(star),
    "star_revenue": lambda star, src: R.star_revenue(star),
    "readmission_by_age_group": lambda star, src: R.readmission_by_age_group(star),
    "revenue_reconciliation": lambda star, src: R.revenue_reconciliation(
        R.oltp_revenue(src["billing"], src["encounters"], src["providers"], src["specialties"]), R.star_revenue(star)
    ),
    "monthly_encounters_parity": lambda star, src: R.monthly_encounters_parity(
        R.oltp_monthly_encounters(src["encounters"], src["providers"], src["specialties"]),
        R.star_monthly_encounters(star),
    ),
    "encounters_by_age_group": lambda star, src: R.encounters_by_age_group(star),
    "provider_workload": lambda star, src: R.provider_workload(star),
    "department_utilization": lambda star, src: R.department_utilization(star),
    "fact_encounters": lambda star, src: star.fact_encounters,
    "bridge_encounter_diagnoses": lambda star, src: star.bridge_encounter_diagnoses.select(
        *BRIDGE_DIAGNOSIS_COLUMNS
    ),
    "bridge_encounter_procedures": lambda star, src: star.bridge_encounter_procedures.select(
        *BRIDGE_PROCEDURE_COLUMNS
    ),
    "fact_diag_proc_pairs": lambda star, src: star.fact_diag_proc_pairs,
    # Ages of an earlier day, brought up to date again.
    "refresh_patient_ages": lambda star, src: refresh_patient_ages(
        refresh_patient_ages(star.dim_patient, dt.date(2015, 6, 30)), DEFAULT_AS_OF
    ).select("patient_id", "age_years", "age_group"),
}

_STARS: dict[str, tuple] = {}


def _star_for(spark, folder):
    if folder not in _STARS:
        src = read_sources(spark, folder)
        _STARS[folder] = (loaded(spark, src), src)
    return _STARS[folder]


def _run(spark, folder, name):
    if name in ON_STAR:
        star, src = _star_for(spark, folder)
        return ON_STAR[name](star, src)
    return getattr(jobs, name)(spark, folder)


ODD = [
    "daily_bed_census",
    "oltp_monthly_encounters",
    "oltp_readmission_rate",
    "oltp_revenue",
    "star_readmission_rate",
    "fact_encounters",
    "bridge_encounter_diagnoses",
    "fact_diag_proc_pairs",
    "insert_new_claims",
    "upsert_patient_dimension",
    "check_unique_keys",
    "ingest_sources",
    "profile_tables",
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_approximate_patients_within_bounds(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    exact = {r[:3]: r[3:] for r in map(tuple, jobs.oltp_monthly_encounters(spark, folder).collect())}
    approx = {r[:3]: r[3:] for r in map(tuple, jobs.approx_monthly_unique_patients(spark, folder).collect())}
    assert approx.keys() == exact.keys()
    for key, (encounters, patients) in exact.items():
        assert approx[key][0] == encounters and abs(approx[key][1] - patients) <= 0.05 * patients


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_top_pairs_equal_a_plain_count(spark, data_root, folder):
    """Both forms of the report against sets of encounters per pair, built row by row."""
    s = {t: df.collect() for t, df in read_sources(spark, f"{data_root}/{folder}", ["encounter_diagnoses", "diagnoses", "encounter_procedures", "procedures"]).items()}
    icd = {r["diagnosis_id"]: r["icd10_code"] for r in s["diagnoses"]}
    cpt = {r["procedure_id"]: r["cpt_code"] for r in s["procedures"]}
    coded = defaultdict(set)
    for r in s["encounter_diagnoses"]:
        if r["encounter_id"] is not None and r["diagnosis_id"] in icd:
            coded[r["encounter_id"]].add(icd[r["diagnosis_id"]])
    counts = Counter()
    for encounter, code in {(r["encounter_id"], cpt[r["procedure_id"]]) for r in s["encounter_procedures"] if r["procedure_id"] in cpt}:
        counts.update((diagnosis, code) for diagnosis in coded.get(encounter, ()))
    best = sorted(((*pair, n) for pair, n in counts.items()), key=lambda r: (-r[2], r[0] is None, r[0] or "", r[1] is None, r[1] or ""))[:20]
    assert [tuple(r) for r in jobs.oltp_top_pairs(spark, f"{data_root}/{folder}").collect()] == best
    assert [tuple(r) for r in jobs.approx_top_pairs(spark, f"{data_root}/{folder}").collect()] == best


def test_star_reports_read_written_tables(spark, tiny):
    plan = jobs.star_readmission_rate(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.count("FileScan") < 15


def test_rejected_rows_are_quarantined(spark, tiny):
    folders = f"{workspace_root(spark).removeprefix('file:')}/wardhouse/quarantine/*/diagnoses"
    before = set(glob(folders))
    jobs.dim_diagnosis(spark, tiny)
    (folder,) = set(glob(folders)) - before
    rejected = spark.read.parquet(folder)
    source = read_sources(spark, tiny, ["diagnoses"])["diagnoses"]
    assert rejected.count() == source.where("icd10_code is null or icd10_description is null").count() > 0
    assert rejected.where("reason is null").count() == 0


def test_damaged_log_is_an_error_not_an_empty_warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.current_version() is None and warehouse.manifest() == {}
    log = tmp_path / warehouse.log_path.removeprefix(f"{tmp_path}/")
    log.mkdir(parents=True)
    (log / "part-0.parquet").write_text("damaged for the test")
    with pytest.raises(Exception):
        warehouse.manifest()
    with pytest.raises(Exception):
        warehouse.current_version()


def test_star_slice_totals_agree_with_fact(spark, tiny):
    sliced = jobs.star_slice(spark, tiny)
    total = sliced.agg(F.sum("encounters")).first()[0]
    star, _ = _star_for(spark, tiny)
    fact = star.fact_encounters
    inpatient = fact.join(star.dim_encounter_type, "encounter_type_key").where(
        F.col("encounter_type_name") == "Inpatient"
    ).count()
    assert total == inpatient
