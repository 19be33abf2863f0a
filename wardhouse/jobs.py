"""Job entry points: each takes a Spark session and the folder of source tables.

These are the functions a scheduler or a notebook calls.  Each reads the
source tables with their declared schemas, runs one warehouse job and
returns its result as a DataFrame.  Jobs that publish (ingestion, full load,
refresh) write under the session's shared workspace (``spark.checkpoint.dir``)
in a fresh folder per run, and return what they published, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.plans import dimensions as D
from wardhouse.plans import facts as FX
from wardhouse.plans import quality as Q
from wardhouse.plans import refresh as RF
from wardhouse.plans import reports as R
from wardhouse.plans import maintain
from wardhouse.plans.star import DEFAULT_AS_OF, STAR_TABLES, Star, build_star, load_star_full as _load_star_full, write_table_files
from wardhouse.plans.versions import compare_versions
from wardhouse.sources import ingest
from wardhouse.streaming import jobs as streams
from wardhouse.sources.io import Warehouse, new_run_dir, read_all, read_sources, read_table
from wardhouse.sources.schemas import SOURCE_SCHEMAS


#: What most reports read; the bridges and the pairs are written only for those that need them.
FACT_AND_DIMENSIONS = frozenset(t for t in STAR_TABLES if t.startswith("dim_")) | {"fact_encounters"}


def _star(
    spark: SparkSession, source_dir: str, tables: frozenset[str] = FACT_AND_DIMENSIONS, as_of: dt.date = DEFAULT_AS_OF
) -> tuple[dict[str, DataFrame], Star]:
    """The sources, and a star whose ``tables`` are each written once, as a full load lays them out, and read back."""
    src = read_sources(spark, source_dir)
    warehouse = Warehouse(spark, new_run_dir(spark, "warehouse"))

    def written(name: str, df: DataFrame) -> DataFrame:
        return warehouse.read_files(write_table_files(warehouse, name, df)) if name in tables else df

    return src, build_star(src, as_of, persist=written, stage=warehouse.stage)


def _accepted(spark: SparkSession, table: str, loaded: D.Split) -> DataFrame:
    """The accepted rows of a dimension; the others go to a quarantine folder with their reason."""
    loaded.rejected.write.mode("error").parquet(f"{new_run_dir(spark, 'quarantine')}/{table}")
    return loaded.rows


# ------------------------------------------------------------ source reports


def oltp_monthly_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir, ["encounters", "providers", "specialties"])
    return R.oltp_monthly_encounters(s["encounters"], s["providers"], s["specialties"])


def approx_monthly_unique_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir, ["encounters", "providers", "specialties"])
    return R.approx_monthly_unique_patients(s["encounters"], s["providers"], s["specialties"])


def oltp_top_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir, ["encounter_diagnoses", "diagnoses", "encounter_procedures", "procedures"])
    return R.oltp_top_pairs(s["encounter_diagnoses"], s["diagnoses"], s["encounter_procedures"], s["procedures"])


def approx_top_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir, ["encounter_diagnoses", "diagnoses", "encounter_procedures", "procedures"])
    return R.approx_top_pairs(s["encounter_diagnoses"], s["diagnoses"], s["encounter_procedures"], s["procedures"])


def oltp_readmission_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir, ["encounters", "providers", "specialties"])
    return R.oltp_readmission_rate(s["encounters"], s["providers"], s["specialties"])


def inpatient_readmission_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir, ["encounters"])
    return R.inpatient_readmission_flags(s["encounters"])


def oltp_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir, ["billing", "encounters", "providers", "specialties"])
    return R.oltp_revenue(s["billing"], s["encounters"], s["providers"], s["specialties"])


def daily_bed_census(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir, ["encounters", "departments"])
    return R.daily_bed_census(s["encounters"], s["departments"], DEFAULT_AS_OF - dt.timedelta(days=1))


def claim_lag_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    s = {t: read_table(spark, source_dir, t) for t in ("encounters", "billing", "late_claims")}
    return R.claim_lag_curve(s["encounters"], RF.effective_claims(s["billing"], s["late_claims"]))


# -------------------------------------------------------------- star reports


def star_monthly_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.star_monthly_encounters(_star(spark, source_dir)[1])


def star_top_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.star_top_pairs(_star(spark, source_dir, frozenset(STAR_TABLES))[1])


def star_readmission_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.star_readmission_rate(_star(spark, source_dir)[1])


def readmission_by_age_group(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.readmission_by_age_group(_star(spark, source_dir)[1])


def principal_diagnosis_casemix(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.principal_diagnosis_casemix(_star(spark, source_dir, FACT_AND_DIMENSIONS | {"bridge_encounter_diagnoses"})[1])


def star_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.star_revenue(_star(spark, source_dir)[1])


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    src, star = _star(spark, source_dir)
    oltp = R.oltp_revenue(src["billing"], src["encounters"], src["providers"], src["specialties"])
    return R.revenue_reconciliation(oltp, R.star_revenue(star))


def monthly_encounters_parity(spark: SparkSession, source_dir: str) -> DataFrame:
    src, star = _star(spark, source_dir)
    oltp = R.oltp_monthly_encounters(src["encounters"], src["providers"], src["specialties"])
    return R.monthly_encounters_parity(oltp, R.star_monthly_encounters(star))


def encounters_by_age_group(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.encounters_by_age_group(_star(spark, source_dir)[1])


def provider_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.provider_workload(_star(spark, source_dir)[1])


def department_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.department_utilization(_star(spark, source_dir)[1])


def star_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Example slice: billed encounters and money per department and age band, inpatient stays only."""
    return R.star_slice(
        _star(spark, source_dir)[1],
        by=["department_name", "age_group"],
        measures=["encounters", "unique_patients", "bed_days", "total_claim_amount", "total_allowed_amount"],
        where=F.col("encounter_type_name") == "Inpatient",
        filter_on=("encounter_type_name",),
    )


# -------------------------------------------------------------- dimensions


def dim_encounter_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.dim_encounter_type(read_sources(spark, source_dir, ["encounters"])["encounters"])


def dim_specialty(spark: SparkSession, source_dir: str) -> DataFrame:
    return _accepted(spark, "specialties", D.dim_specialty(read_sources(spark, source_dir, ["specialties"])["specialties"]))


def dim_department(spark: SparkSession, source_dir: str) -> DataFrame:
    return _accepted(spark, "departments", D.dim_department(read_sources(spark, source_dir, ["departments"])["departments"]))


def dim_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    return _accepted(spark, "providers", D.dim_provider(read_sources(spark, source_dir, ["providers"])["providers"]))


def dim_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    return _accepted(spark, "patients", D.dim_patient(read_sources(spark, source_dir, ["patients"])["patients"], DEFAULT_AS_OF))


def dim_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    return _accepted(spark, "diagnoses", D.dim_diagnosis(read_sources(spark, source_dir, ["diagnoses"])["diagnoses"]))


def dim_procedure(spark: SparkSession, source_dir: str) -> DataFrame:
    return _accepted(spark, "procedures", D.dim_procedure(read_sources(spark, source_dir, ["procedures"])["procedures"]))


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir, ["encounters", "billing", "encounter_procedures"])
    return D.dim_date(s["encounters"], s["billing"], s["encounter_procedures"])


# ------------------------------------------------------------ fact, bridges


def encounter_diagnosis_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return FX.encounter_diagnosis_counts(read_sources(spark, source_dir, ["encounter_diagnoses"])["encounter_diagnoses"])


def encounter_procedure_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return FX.encounter_procedure_counts(read_sources(spark, source_dir, ["encounter_procedures"])["encounter_procedures"])


def encounter_billing_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return FX.encounter_billing_totals(read_sources(spark, source_dir, ["billing"])["billing"])


def _annotated(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir, ["encounters", "patients", "providers", "specialties", "departments"])
    return FX.annotate_encounters(
        s["encounters"],
        s["providers"],
        D.dim_patient(s["patients"], DEFAULT_AS_OF).rows,
        D.dim_provider(s["providers"]).rows,
        D.dim_specialty(s["specialties"]).rows,
        D.dim_department(s["departments"]).rows,
        D.dim_encounter_type(s["encounters"]),
    )


def resolve_encounter_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return FX.resolve_encounter_keys(_annotated(spark, source_dir))


def fact_rejected_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected encounters with their first failing reason, also written to a quarantine folder."""
    rejected = FX.fact_rejected_encounters(_annotated(spark, source_dir))
    path = f"{new_run_dir(spark, 'quarantine')}/encounters"
    rejected.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def fact_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)[1]
    star.quarantine["encounters"].write.mode("error").parquet(f"{new_run_dir(spark, 'quarantine')}/encounters")
    return star.fact_encounters


def bridge_encounter_diagnoses(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)[1]
    star.quarantine["encounter_diagnoses"].write.mode("error").parquet(f"{new_run_dir(spark, 'quarantine')}/encounter_diagnoses")
    return star.bridge_encounter_diagnoses.select(*FX.BRIDGE_DIAGNOSIS_COLUMNS)


def bridge_encounter_procedures(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir)[1].bridge_encounter_procedures.select(*FX.BRIDGE_PROCEDURE_COLUMNS)


def fact_diag_proc_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir, frozenset(STAR_TABLES))[1].fact_diag_proc_pairs


# ------------------------------------------------------------ checks, audit


def check_source_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_source_columns(read_sources(spark, source_dir))


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_unique_keys(read_sources(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_foreign_keys(read_sources(spark, source_dir))


def profile_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star and write a profile of the sources and feeds as a table of the version loaded from them."""
    s = read_all(spark, source_dir)
    warehouse = Warehouse(spark, new_run_dir(spark, "warehouse"))
    _load_star_full({k: s[k] for k in SOURCE_SCHEMAS}, warehouse, DEFAULT_AS_OF)
    return warehouse.attach(warehouse.current_version(), "_profile", Q.profile_tables(s))


def publish_specialty_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star, then publish the scorecard from what was loaded."""
    warehouse = Warehouse(spark, new_run_dir(spark, "warehouse"))
    _load_star_full(read_sources(spark, source_dir), warehouse, DEFAULT_AS_OF)
    return maintain.publish_scorecard(warehouse)


def encounter_summary_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star, store the monthly summary with it and answer every coarser level from that."""
    warehouse = Warehouse(spark, new_run_dir(spark, "warehouse"))
    _load_star_full(read_sources(spark, source_dir), warehouse, DEFAULT_AS_OF)
    return maintain.publish_summary(warehouse)


# ------------------------------------------------------- loading, refresh


def ingest_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.ingest_sources(spark, source_dir, new_run_dir(spark, "ingest"))


def load_star_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full reload into a fresh warehouse; returns the published fact."""
    warehouse = Warehouse(spark, new_run_dir(spark, "warehouse"))
    return _load_star_full(read_sources(spark, source_dir), warehouse, DEFAULT_AS_OF).fact_encounters


def insert_new_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing with the unseen late claims inserted, written as a new billing copy."""
    s = read_all(spark, source_dir)
    path = f"{new_run_dir(spark, 'billing')}/billing"
    RF.insert_new_claims(s["billing"], s["late_claims"]).write.mode("error").parquet(path)
    return spark.read.parquet(path)


def apply_late_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star, then apply the late claims feed to it; returns the refreshed fact rows."""
    s = read_all(spark, source_dir)
    warehouse = Warehouse(spark, new_run_dir(spark, "warehouse"))
    _load_star_full({k: s[k] for k in SOURCE_SCHEMAS}, warehouse, DEFAULT_AS_OF)
    return maintain.publish_late_billing(warehouse, s["billing"], s["late_claims"])


def apply_reference_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star, then apply the changes of specialties, departments and providers to it."""
    src = read_sources(spark, source_dir)
    warehouse = Warehouse(spark, new_run_dir(spark, "warehouse"))
    _load_star_full(src, warehouse, DEFAULT_AS_OF)
    feeds = {feed: read_table(spark, source_dir, feed) for feed, _ in RF.REFERENCES.values()}
    return maintain.publish_reference_updates(warehouse, src, feeds)


def compare_star_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the star before and after all feeds, then compare the two versions."""
    src = read_sources(spark, source_dir)
    warehouse = Warehouse(spark, new_run_dir(spark, "warehouse"))
    _load_star_full(src, warehouse, DEFAULT_AS_OF)
    before = warehouse.current_version()
    feeds = {feed: read_table(spark, source_dir, feed) for feed, _ in RF.REFERENCES.values()}
    current = RF.changed_references(src, feeds, warehouse.stage)[0]
    current["billing"] = RF.effective_claims(src["billing"], read_table(spark, source_dir, "late_claims"))
    _load_star_full(current, warehouse, DEFAULT_AS_OF)
    return compare_versions(warehouse, before, warehouse.current_version())


def upsert_patient_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient dimension at the default date with every change message applied."""
    s = read_all(spark, source_dir)
    dim = D.dim_patient(s["patients"], DEFAULT_AS_OF).rows
    result = RF.upsert_patient_dimension(dim, s["patient_updates"], DEFAULT_AS_OF)
    run = new_run_dir(spark, "patients")
    result.rejected.write.mode("error").parquet(f"{run}/quarantine")
    result.rows.write.mode("error").parquet(f"{run}/dim_patient")
    return spark.read.parquet(f"{run}/dim_patient")


# ----------------------------------------------------------------- streams


def stream_monthly_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.stream_monthly_encounters(spark, source_dir, new_run_dir(spark, "stream-monthly"))


def stream_billing_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.stream_billing_totals(spark, source_dir, new_run_dir(spark, "stream-billing"))


def stream_patient_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.stream_patient_dimension(spark, source_dir, new_run_dir(spark, "stream-patients"), DEFAULT_AS_OF)


def incremental_refresh_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return streams.incremental_refresh_stream(spark, source_dir, new_run_dir(spark, "stream-star"), DEFAULT_AS_OF)
