"""Declared schemas of the source tables, the two feeds and their rules.

Ids are ``long``, money ``decimal(12,2)``, timestamps ``timestamp_ntz`` and
calendar days ``date``.  The first column of every source table is its
primary key; every other column is nullable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

ID = T.LongType()
MONEY = T.DecimalType(12, 2)
TS = T.TimestampNTZType()
DAY = T.DateType()
TEXT = T.StringType()
INT = T.IntegerType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SPECIALTIES = _struct(("specialty_id", ID), ("specialty_name", TEXT), ("specialty_code", TEXT))
DEPARTMENTS = _struct(
    ("department_id", ID), ("department_name", TEXT), ("floor", INT), ("capacity", INT)
)
DIAGNOSES = _struct(("diagnosis_id", ID), ("icd10_code", TEXT), ("icd10_description", TEXT))
PROCEDURES = _struct(("procedure_id", ID), ("cpt_code", TEXT), ("cpt_description", TEXT))
PATIENTS = _struct(
    ("patient_id", ID),
    ("first_name", TEXT),
    ("last_name", TEXT),
    ("date_of_birth", DAY),
    ("gender", TEXT),
    ("mrn", TEXT),
)
PROVIDERS = _struct(
    ("provider_id", ID),
    ("first_name", TEXT),
    ("last_name", TEXT),
    ("credential", TEXT),
    ("specialty_id", ID),
    ("department_id", ID),
)
ENCOUNTERS = _struct(
    ("encounter_id", ID),
    ("patient_id", ID),
    ("provider_id", ID),
    ("encounter_type", TEXT),
    ("encounter_date", TS),
    ("discharge_date", TS),
    ("department_id", ID),
)
ENCOUNTER_DIAGNOSES = _struct(
    ("encounter_diagnosis_id", ID),
    ("encounter_id", ID),
    ("diagnosis_id", ID),
    ("diagnosis_sequence", INT),
)
ENCOUNTER_PROCEDURES = _struct(
    ("encounter_procedure_id", ID),
    ("encounter_id", ID),
    ("procedure_id", ID),
    ("procedure_date", DAY),
)
BILLING = _struct(
    ("billing_id", ID),
    ("encounter_id", ID),
    ("claim_amount", MONEY),
    ("allowed_amount", MONEY),
    ("claim_date", DAY),
    ("claim_status", TEXT),
)
LATE_CLAIMS = T.StructType(BILLING.fields + [T.StructField("received_at", TS, True)])
PATIENT_UPDATES = T.StructType(PATIENTS.fields + [T.StructField("updated_at", TS, True)])

# The ten source tables in dependency order (parents before children).
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "specialties": SPECIALTIES,
    "departments": DEPARTMENTS,
    "diagnoses": DIAGNOSES,
    "procedures": PROCEDURES,
    "patients": PATIENTS,
    "providers": PROVIDERS,
    "encounters": ENCOUNTERS,
    "encounter_diagnoses": ENCOUNTER_DIAGNOSES,
    "encounter_procedures": ENCOUNTER_PROCEDURES,
    "billing": BILLING,
}

# Feeds that arrive after the nightly extract.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "late_claims": LATE_CLAIMS,
    "patient_updates": PATIENT_UPDATES,
}

ALL_SCHEMAS: dict[str, T.StructType] = {**SOURCE_SCHEMAS, **FEED_SCHEMAS}

# When encounters reached the extract, and change messages of the reference
# tables: whole source rows with the time of the change.
CHANGE_SCHEMAS: dict[str, T.StructType] = {
    "encounter_arrivals": T.StructType([T.StructField("encounter_id", T.LongType(), True), T.StructField("arrived_at", TS, True)]),
    **{
        feed: T.StructType(SOURCE_SCHEMAS[table].fields + [T.StructField("updated_at", TS, True)])
        for table, feed in [("specialties", "specialty_updates"), ("departments", "department_updates"), ("providers", "provider_updates")]
    },
}


def primary_key(table: str) -> str:
    """The primary key of a source table is its first column."""
    return SOURCE_SCHEMAS[table].fieldNames()[0]


# Declared maximum string lengths in characters: names 100, descriptions 200,
# mrn and credential 20, codes 10, gender 1, encounter type and claim status 50.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "specialties": {"specialty_name": 100, "specialty_code": 10},
    "departments": {"department_name": 100},
    "diagnoses": {"icd10_code": 10, "icd10_description": 200},
    "procedures": {"cpt_code": 10, "cpt_description": 200},
    "patients": {"first_name": 100, "last_name": 100, "gender": 1, "mrn": 20},
    "providers": {"first_name": 100, "last_name": 100, "credential": 20},
    "encounters": {"encounter_type": 50},
    "encounter_diagnoses": {},
    "encounter_procedures": {},
    "billing": {"claim_status": 50},
}

# Columns the star declares NOT NULL, per source table.  A source row with a
# null here cannot be loaded into its dimension or the fact.
STAR_NOT_NULL: dict[str, list[str]] = {
    "specialties": ["specialty_name", "specialty_code"],
    "departments": ["department_name", "floor", "capacity"],
    "diagnoses": ["icd10_code", "icd10_description"],
    "procedures": ["cpt_code", "cpt_description"],
    "patients": ["first_name", "last_name", "date_of_birth", "gender", "mrn"],
    "providers": ["first_name", "last_name", "credential"],
    "encounters": ["encounter_date"],
    "encounter_diagnoses": ["diagnosis_sequence"],
}


@dataclass(frozen=True)
class ForeignKey:
    """A declared reference from a child column to a parent key."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


# Declared references of the source schema.
FOREIGN_KEYS: list[ForeignKey] = [
    ForeignKey("providers", "specialty_id", "specialties", "specialty_id"),
    ForeignKey("providers", "department_id", "departments", "department_id"),
    ForeignKey("encounters", "patient_id", "patients", "patient_id"),
    ForeignKey("encounters", "provider_id", "providers", "provider_id"),
    ForeignKey("encounters", "department_id", "departments", "department_id"),
    ForeignKey("encounter_diagnoses", "encounter_id", "encounters", "encounter_id"),
    ForeignKey("encounter_diagnoses", "diagnosis_id", "diagnoses", "diagnosis_id"),
    ForeignKey("encounter_procedures", "encounter_id", "encounters", "encounter_id"),
    ForeignKey("encounter_procedures", "procedure_id", "procedures", "procedure_id"),
    ForeignKey("billing", "encounter_id", "encounters", "encounter_id"),
]

# Unique keys the schemas declare beyond the primary keys.
UNIQUE_KEYS: list[tuple[str, tuple[str, ...]]] = [
    ("patients", ("mrn",)),
    ("encounter_diagnoses", ("encounter_id", "diagnosis_id")),
    ("encounter_procedures", ("encounter_id", "procedure_id")),
]

# Columns of the published fact, in order.
FACT_COLUMNS = [
    "fact_encounter_key",
    "encounter_id",
    "encounter_date_key",
    "discharge_date_key",
    "patient_key",
    "provider_key",
    "specialty_key",
    "department_key",
    "encounter_type_key",
    "diagnosis_count",
    "procedure_count",
    "total_claim_amount",
    "total_allowed_amount",
    "length_of_stay_days",
    "has_billing",
]
