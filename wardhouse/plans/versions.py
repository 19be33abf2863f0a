"""What changed between two published versions of a star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.plans.star import MONTHLY_TABLES, changed_months, star_from_files
from wardhouse.sources.io import Warehouse

#: Compared values of a fact row; members are compared by their natural id or name, never by key.
COMPARED = [
    "encounter_date_key", "discharge_date_key", "patient_id", "provider_id", "specialty_id", "department_id", "encounter_type_name",
    "diagnosis_count", "procedure_count", "total_claim_amount", "total_allowed_amount", "length_of_stay_days", "has_billing",
]
MEMBERS = {"dim_patient": "patient_id", "dim_provider": "provider_id", "dim_specialty": "specialty_id", "dim_department": "department_id", "dim_encounter_type": "encounter_type_name"}


def _values(star) -> DataFrame:
    """One row per fact row: the encounter and its compared values as text."""
    rows = star.fact_encounters
    for table, name in MEMBERS.items():
        key = f"{table.removeprefix('dim_')}_key"
        rows = rows.join(getattr(star, table).select(key, name), key, "left")
    return rows.select("encounter_id", F.array(*[F.col(c).cast("string") for c in COMPARED]).alias("v"))


def compare_versions(warehouse: Warehouse, old: str, new: str) -> DataFrame:
    """Encounters on which two published versions disagree, one row per differing value.

    Encounters in one version only are ``added`` or ``removed``, with their id
    as value.  Only months whose files differ are read.
    """
    files = warehouse.manifest(old), warehouse.manifest(new)
    months = sorted({*changed_months(*files), *changed_months(*reversed(files))})
    before, after = (
        _values(star_from_files(warehouse, f).replace(**{t: warehouse.read_files(f[t], parts=months) for t in MONTHLY_TABLES[:1]})) for f in files)
    both = before.withColumnRenamed("v", "old").join(after.withColumnRenamed("v", "new"), "encounter_id", "full")
    names = F.array(*map(F.lit, COMPARED))
    whole = F.array(F.struct(
        F.lit("encounter_id").alias("column_name"), F.when(F.col("old").isNull(), "added").otherwise("removed").alias("change"),
        F.when(F.col("new").isNull(), F.col("encounter_id").cast("string")).alias("old_value"),
        F.when(F.col("old").isNull(), F.col("encounter_id").cast("string")).alias("new_value")))
    each = F.transform(F.arrays_zip(names.alias("name"), F.col("old"), F.col("new")), lambda x: F.struct(
        x["name"].alias("column_name"), F.lit("changed").alias("change"), x["old"].alias("old_value"), x["new"].alias("new_value")))
    differing = F.filter(each, lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    return both.select("encounter_id", F.explode(F.when(F.col("old").isNull() | F.col("new").isNull(), whole).otherwise(differing)).alias("d")).select("encounter_id", "d.*")
