"""Sample source tables of any size, generated as distributed Spark jobs.

Each table is ``spark.range`` plus column expressions, so generation runs on
the executors and scales with the row count.  Random draws are a hash of
(seed, column, row id) rather than ``rand()``, so the same seed gives the
same rows however the range is partitioned.  ``r(k)`` is a draw times ``k``
rounded to the nearest integer (so 0 and ``k`` get half weight) and a
reference to a table of ``m`` rows is ``r(m - 1) + 1``.

Value rules (the sample fill of this schema):
names ``First<id>`` / ``Last<id>``, birth dates 1950-01-01 plus up to 20,000
days, MRN ``MRN`` plus the id padded to six digits, codes ``D``/``P`` plus the
id padded to five digits, encounter starts over the 730 days from
2023-01-01, claims of 50 to 10,050 with allowed amounts of 20 to 8,020.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.sources.schemas import SOURCE_SCHEMAS

# Encounter types and claim statuses drawn with r(2) + 1, i.e. 25/50/25%.
ENCOUNTER_TYPES = ["Outpatient", "Inpatient", "ER"]
CLAIM_STATUSES = ["Paid", "Denied", "Pending"]

START = "2023-01-01"
BIRTH_START = "1950-01-01"


def uniform(seed: int, column: str, row_id: Column) -> Column:
    """A draw in [0, 1): the first 32 bits of md5(seed:column:id) over 2^32."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(column), row_id.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def draw(seed: int, column: str, k: int, row_id: Column) -> Column:
    """r(k): a draw times k rounded to the nearest integer."""
    return F.rint(uniform(seed, column, row_id) * k).cast("long")


def reference(seed: int, column: str, size: int, row_id: Column) -> Column:
    """A key of a parent table with ``size`` rows numbered from 1."""
    return draw(seed, column, size - 1, row_id) + 1


def _padded(prefix: str, row_id: Column, width: int) -> Column:
    text = row_id.cast("string")
    # lpad truncates longer input; wider ids keep all their digits.
    return F.concat(F.lit(prefix), F.when(F.length(text) > width, text).otherwise(F.lpad(text, width, "0")))


def _ids(spark: SparkSession, n: int) -> tuple[DataFrame, Column]:
    return spark.range(1, n + 1).withColumnRenamed("id", "_id"), F.col("_id")


def _typed(df: DataFrame, table: str) -> DataFrame:
    schema = SOURCE_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def gen_patients(spark: SparkSession, n: int, seed: int = 1) -> DataFrame:
    df, i = _ids(spark, n)
    return _typed(
        df.select(
            i.alias("patient_id"),
            F.concat(F.lit("First"), i.cast("string")).alias("first_name"),
            F.concat(F.lit("Last"), i.cast("string")).alias("last_name"),
            F.date_add(F.lit(BIRTH_START).cast("date"), draw(seed, "date_of_birth", 20000, i).cast("int")).alias("date_of_birth"),
            F.when(uniform(seed, "gender", i) < 0.5, "M").otherwise("F").alias("gender"),
            _padded("MRN", i, 6).alias("mrn"),
        ),
        "patients",
    )


def gen_code_lists(spark: SparkSession, sizes: dict[str, int]) -> dict[str, DataFrame]:
    """Specialties, departments, diagnoses and procedures of the given sizes."""
    i = F.col("_id")
    text = i.cast("string")

    def rows(table: str) -> DataFrame:
        return _ids(spark, sizes[table])[0]

    return {
        "specialties": _typed(
            rows("specialties").select(i.alias("specialty_id"), F.concat(F.lit("Specialty "), text).alias("specialty_name"),
                      F.concat(F.lit("SP"), text).alias("specialty_code")),
            "specialties",
        ),
        "departments": _typed(
            rows("departments").select(i.alias("department_id"), F.concat(F.lit("Department "), text).alias("department_name"),
                      (i % 10 + 1).alias("floor"), (i % 100 + 10).alias("capacity")),
            "departments",
        ),
        "diagnoses": _typed(
            rows("diagnoses").select(i.alias("diagnosis_id"), _padded("D", i, 5).alias("icd10_code"),
                      F.concat(F.lit("Diagnosis "), text).alias("icd10_description")),
            "diagnoses",
        ),
        "procedures": _typed(
            rows("procedures").select(i.alias("procedure_id"), _padded("P", i, 5).alias("cpt_code"),
                      F.concat(F.lit("Procedure "), text).alias("cpt_description")),
            "procedures",
        ),
    }


def gen_providers(spark: SparkSession, n: int, sizes: dict[str, int], seed: int = 1) -> DataFrame:
    df, i = _ids(spark, n)
    return _typed(
        df.select(
            i.alias("provider_id"),
            F.concat(F.lit("ProvFirst"), i.cast("string")).alias("first_name"),
            F.concat(F.lit("ProvLast"), i.cast("string")).alias("last_name"),
            F.lit("MD").alias("credential"),
            reference(seed, "provider_specialty", sizes["specialties"], i).alias("specialty_id"),
            reference(seed, "provider_department", sizes["departments"], i).alias("department_id"),
        ),
        "providers",
    )


def gen_encounters(spark: SparkSession, n: int, sizes: dict[str, int], seed: int = 1) -> DataFrame:
    """Encounters with a placeholder discharge equal to the start (see :func:`reset_discharge`)."""
    df, i = _ids(spark, n)
    start = F.lit(START).cast("timestamp_ntz") + F.make_dt_interval(
        secs=(uniform(seed, "encounter_date", i) * F.lit(730 * 86400)).cast("decimal(18,6)")
    )
    kinds = F.array(*[F.lit(t) for t in ENCOUNTER_TYPES])
    return _typed(
        df.select(
            i.alias("encounter_id"),
            reference(seed, "patient", sizes["patients"], i).alias("patient_id"),
            reference(seed, "provider", sizes["providers"], i).alias("provider_id"),
            F.element_at(kinds, (draw(seed, "encounter_type", 2, i) + 1).cast("int")).alias("encounter_type"),
            start.alias("encounter_date"),
            start.alias("discharge_date"),
            reference(seed, "encounter_department", sizes["departments"], i).alias("department_id"),
        ),
        "encounters",
    )


def reset_discharge(encounters: DataFrame, seed: int = 1) -> DataFrame:
    """Discharge after the start: up to 6 hours (Outpatient), 12 hours (ER), else 10 days."""
    span = (
        F.when(F.col("encounter_type") == "Outpatient", 6 * 3600)
        .when(F.col("encounter_type") == "ER", 12 * 3600)
        .otherwise(10 * 86400)
    )
    offset = F.make_dt_interval(secs=(uniform(seed, "discharge_date", F.col("encounter_id")) * span).cast("decimal(18,6)"))
    return encounters.withColumn("discharge_date", F.col("encounter_date") + offset)


def gen_encounter_links(spark: SparkSession, sizes: dict[str, int], seed: int = 1) -> dict[str, DataFrame]:
    """Diagnosis and procedure links of the given sizes; (encounter, code) pairs may repeat."""
    i = F.col("_id")
    return {
        "encounter_diagnoses": _typed(
            _ids(spark, sizes["encounter_diagnoses"])[0].select(
                i.alias("encounter_diagnosis_id"),
                reference(seed, "dx_encounter", sizes["encounters"], i).alias("encounter_id"),
                reference(seed, "dx_diagnosis", sizes["diagnoses"], i).alias("diagnosis_id"),
                (draw(seed, "diagnosis_sequence", 3, i) + 1).alias("diagnosis_sequence"),
            ),
            "encounter_diagnoses",
        ),
        "encounter_procedures": _typed(
            _ids(spark, sizes["encounter_procedures"])[0].select(
                i.alias("encounter_procedure_id"),
                reference(seed, "px_encounter", sizes["encounters"], i).alias("encounter_id"),
                reference(seed, "px_procedure", sizes["procedures"], i).alias("procedure_id"),
                F.date_add(F.lit(START).cast("date"), draw(seed, "procedure_date", 730, i).cast("int")).alias("procedure_date"),
            ),
            "encounter_procedures",
        ),
    }


def gen_billing(spark: SparkSession, n: int, sizes: dict[str, int], seed: int = 1) -> DataFrame:
    df, i = _ids(spark, n)
    statuses = F.array(*[F.lit(s) for s in CLAIM_STATUSES])
    return _typed(
        df.select(
            i.alias("billing_id"),
            reference(seed, "billing_encounter", sizes["encounters"], i).alias("encounter_id"),
            F.round((F.lit(50) + uniform(seed, "claim_amount", i) * 10000).cast("decimal(20,8)"), 2).alias("claim_amount"),
            F.round((F.lit(20) + uniform(seed, "allowed_amount", i) * 8000).cast("decimal(20,8)"), 2).alias("allowed_amount"),
            F.date_add(F.lit(START).cast("date"), draw(seed, "claim_date", 730, i).cast("int")).alias("claim_date"),
            F.element_at(statuses, (draw(seed, "claim_status", 2, i) + 1).cast("int")).alias("claim_status"),
        ),
        "billing",
    )


def gen_sources(spark: SparkSession, n: int, seed: int = 1, sizes: dict[str, int] | None = None) -> dict[str, DataFrame]:
    """All ten source tables; ``n`` rows each unless ``sizes`` says otherwise."""
    sz = {t: n for t in SOURCE_SCHEMAS}
    sz.update(sizes or {})
    out = gen_code_lists(spark, sz)
    out["patients"] = gen_patients(spark, sz["patients"], seed)
    out["providers"] = gen_providers(spark, sz["providers"], sz, seed)
    out["encounters"] = reset_discharge(gen_encounters(spark, sz["encounters"], sz, seed), seed)
    out.update(gen_encounter_links(spark, sz, seed))
    out["billing"] = gen_billing(spark, sz["billing"], sz, seed)
    return {t: out[t] for t in SOURCE_SCHEMAS}
