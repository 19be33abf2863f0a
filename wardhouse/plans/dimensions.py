"""Dimension loads: the seven keyed dimensions and the calendar.

Each keyed dimension copies its source rows exactly, drops (quarantines) the
rows that break the star's NOT NULL rules, and gets surrogate keys from
:func:`wardhouse.operators.keys.assign_surrogate_keys`.  Passing the previous
version's dimension as ``prior`` keeps every known member's key.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.columns import age_group, calendar_columns, completed_years, day_of
from wardhouse.operators.keys import assign_surrogate_keys


class Split(NamedTuple):
    """Rows accepted into a table and the rows quarantined with a reason."""

    rows: DataFrame
    rejected: DataFrame


def _reason_for_nulls(columns: list[str]) -> Column:
    expr = None
    for c in columns:
        cond = F.col(c).isNull()
        label = F.lit(f"null {c}")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def unloadable(table: str) -> Column:
    """Why the dimension of specialties, departments or providers can't load a row; null if it can."""
    if table == "departments":
        return _reason_for_nulls(["department_name", "floor", "capacity"]).when(
            (F.col("floor") < -32768) | (F.col("floor") > 32767), F.lit("floor out of range"))
    return _reason_for_nulls({"specialties": ["specialty_name", "specialty_code"], "providers": ["first_name", "last_name", "credential"]}[table])


def split(source: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    tagged = source.withColumn("_reason", reason)
    rows = tagged.where(F.col("_reason").isNull()).drop("_reason")
    rejected = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return rows, rejected


def _prior_map(prior: DataFrame | None, natural: list[str], key: str) -> DataFrame | None:
    return None if prior is None else prior.select(*natural, key)


def dim_encounter_type(encounters: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """One member per distinct non-null encounter type, compared exactly as stored."""
    names = (
        encounters.where(F.col("encounter_type").isNotNull())
        .select(F.col("encounter_type").alias("encounter_type_name"))
        .distinct()
    )
    keyed = assign_surrogate_keys(
        names,
        ["encounter_type_name"],
        "encounter_type_key",
        _prior_map(prior, ["encounter_type_name"], "encounter_type_key"),
    )
    return keyed.select("encounter_type_key", "encounter_type_name")


def dim_specialty(specialties: DataFrame, prior: DataFrame | None = None) -> Split:
    """Specialties with a name and a code, copied exactly; same-named ones stay apart."""
    rows, rejected = split(specialties, unloadable("specialties"))
    keyed = assign_surrogate_keys(
        rows, ["specialty_id"], "specialty_key", _prior_map(prior, ["specialty_id"], "specialty_key")
    )
    return Split(
        keyed.select("specialty_key", "specialty_id", "specialty_name", "specialty_code"), rejected
    )


def dim_department(departments: DataFrame, prior: DataFrame | None = None) -> Split:
    """Departments with name, floor and capacity; floor narrowed to smallint."""
    rows, rejected = split(departments, unloadable("departments"))
    keyed = assign_surrogate_keys(
        rows,
        ["department_id"],
        "department_key",
        _prior_map(prior, ["department_id"], "department_key"),
    )
    return Split(
        keyed.select(
            "department_key",
            "department_id",
            "department_name",
            F.col("floor").cast("smallint").alias("floor"),
            "capacity",
        ),
        rejected,
    )


def dim_provider(providers: DataFrame, prior: DataFrame | None = None) -> Split:
    """Providers with names and credential; ``provider_name`` is first, a space, last."""
    rows, rejected = split(providers, unloadable("providers"))
    keyed = assign_surrogate_keys(
        rows, ["provider_id"], "provider_key", _prior_map(prior, ["provider_id"], "provider_key")
    )
    return Split(
        keyed.select(
            "provider_key",
            "provider_id",
            "first_name",
            "last_name",
            F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("provider_name"),
            "credential",
        ),
        rejected,
    )


PATIENT_REQUIRED = ["mrn", "first_name", "last_name", "date_of_birth", "gender"]
PATIENT_COLUMNS = [
    "patient_key",
    "patient_id",
    "mrn",
    "first_name",
    "last_name",
    "date_of_birth",
    "gender",
    "age_years",
    "age_group",
]


def with_age(df: DataFrame, as_of: dt.date | Column) -> DataFrame:
    """Add ``age_years`` and ``age_group`` at ``as_of``."""
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return df.withColumn("age_years", completed_years("date_of_birth", as_of_col)).withColumn(
        "age_group", age_group("age_years")
    )


def dim_patient(patients: DataFrame, as_of: dt.date, prior: DataFrame | None = None) -> Split:
    """Patients with every required value, copied exactly, with age and band at ``as_of``."""
    rows, rejected = split(patients, _reason_for_nulls(PATIENT_REQUIRED))
    keyed = assign_surrogate_keys(
        rows, ["patient_id"], "patient_key", _prior_map(prior, ["patient_id"], "patient_key")
    )
    return Split(with_age(keyed, as_of).select(*PATIENT_COLUMNS), rejected)


def refresh_patient_ages(dim: DataFrame, as_of: dt.date) -> DataFrame:
    """The patient dimension with ages and bands recomputed at ``as_of``; members and keys unchanged."""
    return with_age(dim.drop("age_years", "age_group"), as_of).select(*PATIENT_COLUMNS)


def dim_diagnosis(diagnoses: DataFrame, prior: DataFrame | None = None) -> Split:
    """Diagnoses with a code and a description; ids sharing a code stay apart."""
    rows, rejected = split(diagnoses, _reason_for_nulls(["icd10_code", "icd10_description"]))
    keyed = assign_surrogate_keys(
        rows, ["diagnosis_id"], "diagnosis_key", _prior_map(prior, ["diagnosis_id"], "diagnosis_key")
    )
    return Split(
        keyed.select("diagnosis_key", "diagnosis_id", "icd10_code", "icd10_description"), rejected
    )


def dim_procedure(procedures: DataFrame, prior: DataFrame | None = None) -> Split:
    """Procedures with a code and a description; ids sharing a code stay apart."""
    rows, rejected = split(procedures, _reason_for_nulls(["cpt_code", "cpt_description"]))
    keyed = assign_surrogate_keys(
        rows, ["procedure_id"], "procedure_key", _prior_map(prior, ["procedure_id"], "procedure_key")
    )
    return Split(keyed.select("procedure_key", "procedure_id", "cpt_code", "cpt_description"), rejected)


def date_bounds(encounters: DataFrame, billing: DataFrame, encounter_procedures: DataFrame) -> DataFrame:
    """One row (lo, hi): earliest and latest day over every source date column."""
    start, end = day_of("encounter_date"), day_of("discharge_date")
    bounds = [
        encounters.agg(
            F.least(F.min(start), F.min(end)).alias("lo"),
            F.greatest(F.max(start), F.max(end)).alias("hi"),
        ),
        billing.agg(F.min("claim_date").alias("lo"), F.max("claim_date").alias("hi")),
        encounter_procedures.agg(
            F.min("procedure_date").alias("lo"), F.max("procedure_date").alias("hi")
        ),
    ]
    merged = bounds[0]
    for b in bounds[1:]:
        merged = merged.unionByName(b)
    return merged.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))


def calendar(bounds: DataFrame) -> DataFrame:
    """Every day from ``lo`` to ``hi`` inclusive with its calendar attributes."""
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("d")
    )
    return days.select(*calendar_columns(F.col("d")))


def dim_date(encounters: DataFrame, billing: DataFrame, encounter_procedures: DataFrame) -> DataFrame:
    """Gap-free calendar from the earliest to the latest date in the sources."""
    return calendar(date_bounds(encounters, billing, encounter_procedures))


def extend_dim_date(
    prior: DataFrame, encounters: DataFrame, billing: DataFrame, encounter_procedures: DataFrame
) -> DataFrame:
    """Days to append so the calendar covers the current sources without gaps.

    The new bounds are those of :func:`dim_date` over the current rows,
    widened to include the prior calendar; only days the prior lacks are
    returned, so prior plus added is one range and a second run adds nothing.
    """
    now = date_bounds(encounters, billing, encounter_procedures)
    old = prior.agg(F.min("calendar_date").alias("lo"), F.max("calendar_date").alias("hi"))
    merged = now.unionByName(old).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    return calendar(merged).join(prior.select("date_key"), "date_key", "left_anti")
