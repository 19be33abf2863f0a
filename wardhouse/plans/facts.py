"""The encounter fact, its child roll-ups, the two bridges and the pair aggregate.

Children (diagnosis links, procedure links, claims) are aggregated to one row
per encounter before they meet the fact, so no join fans out.  Every join to
the fact is on ``encounter_id``; Spark shuffles each side on that key once and
chains the sort-merge joins without re-shuffling.  Code lists and the
calendar are bounded in size and broadcast; patients and providers grow with
the data and are left to adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.columns import date_key, day_of, zero_money
from wardhouse.operators.keys import assign_surrogate_keys
from wardhouse.plans.dimensions import Split
from wardhouse.sources.schemas import FACT_COLUMNS


def encounter_diagnosis_counts(encounter_diagnoses: DataFrame) -> DataFrame:
    """Diagnosis link rows per non-null encounter id, repeats and bad ids included."""
    return (
        encounter_diagnoses.where(F.col("encounter_id").isNotNull())
        .groupBy("encounter_id")
        .agg(F.count(F.lit(1)).cast("int").alias("diagnosis_count"))
    )


def encounter_procedure_counts(encounter_procedures: DataFrame) -> DataFrame:
    """Procedure link rows per non-null encounter id, repeats and bad ids included."""
    return (
        encounter_procedures.where(F.col("encounter_id").isNotNull())
        .groupBy("encounter_id")
        .agg(F.count(F.lit(1)).cast("int").alias("procedure_count"))
    )


def _cents(amount: str) -> Column:
    return (F.col(amount) * 100).cast("long")


def _money(cents: Column) -> Column:
    """Summed cents as an amount; null without any.  Raises under ANSI mode when it doesn't fit."""
    return (cents / F.lit(100).cast("decimal(3,0)")).cast("decimal(12,2)")


def encounter_billing_totals(billing: DataFrame) -> DataFrame:
    """Claimed and allowed totals per encounter over claims of every status.

    A sum over only null amounts is 0.00.  Cents are summed as whole numbers,
    which take half the room of wide decimals.  Casting the sum back to
    decimal(12,2) raises under ANSI mode when a total does not fit.
    """

    def total(amount: str) -> Column:
        return F.coalesce(_money(F.sum(_cents(amount))), zero_money())

    return (
        billing.where(F.col("encounter_id").isNotNull())
        .groupBy("encounter_id")
        .agg(
            total("claim_amount").alias("total_claim_amount"),
            total("allowed_amount").alias("total_allowed_amount"),
            F.lit(True).alias("has_billing"),
        )
    )


def encounter_children(encounter_diagnoses: DataFrame, encounter_procedures: DataFrame, billing: DataFrame) -> DataFrame:
    """Link counts, claim totals and billing flag per encounter with any child row; null where it has none of a kind.

    The three tables are counted in one pass, so the fact meets them in one
    join: a task then sorts and groups once, not once a table.
    """
    values = {
        "diagnosis_count": (encounter_diagnoses, F.lit(1).cast("long")),
        "procedure_count": (encounter_procedures, F.lit(1).cast("long")),
        "total_claim_amount": (billing, _cents("claim_amount")),
        "total_allowed_amount": (billing, _cents("allowed_amount")),
        "has_billing": (billing, F.lit(True)),
    }
    nothing = {name: F.lit(None).cast("boolean" if name == "has_billing" else "long") for name in values}
    parts = [
        table.where(F.col("encounter_id").isNotNull()).select(
            "encounter_id", *[(value if of is table else nothing[name]).alias(name) for name, (of, value) in values.items()])
        for table in (encounter_diagnoses, encounter_procedures, billing)
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("encounter_id").agg(
        *[F.sum(c).cast("int").alias(c) for c in ("diagnosis_count", "procedure_count")],
        *[_money(F.sum(c)).alias(c) for c in ("total_claim_amount", "total_allowed_amount")],
        F.max("has_billing").alias("has_billing"),
    )


def provider_lookup(providers: DataFrame, dim_provider: DataFrame, dim_specialty: DataFrame) -> DataFrame:
    """One row per loaded provider: its key, its source specialty id and that specialty's key."""
    return (
        dim_provider.select("provider_id", "provider_key")
        .join(providers.select("provider_id", "specialty_id"), "provider_id", "left")
        .join(
            dim_specialty.select("specialty_id", "specialty_key"),
            "specialty_id",
            "left",
        )
    )


# Order in which an encounter's load failures are reported.
REJECT_ORDER = ["encounter_date", "patient", "provider", "specialty", "department", "encounter_type"]


def annotate_encounters(
    encounters: DataFrame,
    providers: DataFrame,
    dim_patient: DataFrame,
    dim_provider: DataFrame,
    dim_specialty: DataFrame,
    dim_department: DataFrame,
    dim_encounter_type: DataFrame,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Encounters with every dimension key they resolve to (null when unmatched).

    ``lookup`` is the :func:`provider_lookup` where it is written already; Spark then
    knows its size before it plans, and needn't shuffle the encounters to be safe.
    """
    if lookup is None:
        lookup = provider_lookup(providers, dim_provider, dim_specialty)
    return (
        encounters.join(dim_patient.select("patient_id", "patient_key"), "patient_id", "left")
        .join(lookup, "provider_id", "left")
        .join(
            dim_department.select("department_id", "department_key"),
            "department_id",
            "left",
        )
        .join(
            dim_encounter_type.select("encounter_type_key", "encounter_type_name"),
            F.col("encounter_type") == F.col("encounter_type_name"),
            "left",
        )
    )


_KEY_COLUMNS = ["patient_key", "provider_key", "specialty_key", "department_key", "encounter_type_key"]


def _resolved(annotated: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in _KEY_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return annotated.where(cond)


def resolve_encounter_keys(annotated: DataFrame) -> DataFrame:
    """Encounters whose five dimension references all resolve, with their keys."""
    return _resolved(annotated).select("encounter_id", "specialty_id", *_KEY_COLUMNS)


def rejection_reason(annotated: DataFrame) -> DataFrame:
    """Annotated encounters with ``reason``: the first of :data:`REJECT_ORDER` that fails."""
    reason = (
        F.when(F.col("encounter_date").isNull(), "encounter_date")
        .when(F.col("patient_key").isNull(), "patient")
        .when(F.col("provider_key").isNull(), "provider")
        .when(F.col("specialty_key").isNull(), "specialty")
        .when(F.col("department_key").isNull(), "department")
        .when(F.col("encounter_type_key").isNull(), "encounter_type")
    )
    return annotated.withColumn("reason", reason)


def fact_rejected_encounters(annotated: DataFrame) -> DataFrame:
    """Encounters left out of the fact, each with the first reason it fails."""
    return rejection_reason(annotated).where(F.col("reason").isNotNull()).select(
        "encounter_id", "reason"
    )


MEASURE_COLUMNS = [
    "encounter_date_key",
    "discharge_date_key",
    "diagnosis_count",
    "procedure_count",
    "total_claim_amount",
    "total_allowed_amount",
    "length_of_stay_days",
    "has_billing",
]


def with_measures(
    base: DataFrame,
    encounter_diagnoses: DataFrame,
    encounter_procedures: DataFrame,
    billing: DataFrame,
    carry: list[str],
) -> DataFrame:
    """Fact measures of ``base`` encounters (``encounter_date`` / ``discharge_date``) plus ``carry`` columns.

    Child tables are aggregated per encounter before the left join, which so
    meets at most one row per encounter.
    """
    start, end = day_of("encounter_date"), day_of("discharge_date")
    return (
        base.join(encounter_children(encounter_diagnoses, encounter_procedures, billing), "encounter_id", "left")
        .select(
            "encounter_id",
            date_key(start).alias("encounter_date_key"),
            date_key(end).alias("discharge_date_key"),
            *carry,
            F.coalesce(F.col("diagnosis_count"), F.lit(0)).cast("int").alias("diagnosis_count"),
            F.coalesce(F.col("procedure_count"), F.lit(0)).cast("int").alias("procedure_count"),
            F.coalesce(F.col("total_claim_amount"), zero_money()).alias("total_claim_amount"),
            F.coalesce(F.col("total_allowed_amount"), zero_money()).alias("total_allowed_amount"),
            F.when(end.isNull(), 0)
            .otherwise(F.greatest(F.datediff(end, start), F.lit(0)))
            .cast("int")
            .alias("length_of_stay_days"),
            F.coalesce(F.col("has_billing"), F.lit(False)).alias("has_billing"),
        )
    )


def loadable_encounters(annotated: DataFrame) -> DataFrame:
    """Annotated encounters that become fact rows."""
    return _resolved(annotated).where(F.col("encounter_date").isNotNull())


def without_details(annotated: DataFrame) -> DataFrame:
    """Annotated encounters to be staged: rows that become facts keep their keys and days only, rejected ones everything.

    Days repeat and so take far less room in files than times do.
    """
    loadable = F.col("encounter_date").isNotNull()
    for c in _KEY_COLUMNS:
        loadable = loadable & F.col(c).isNotNull()
    days = {c: F.when(loadable, day_of(c).cast("timestamp_ntz")).otherwise(F.col(c)) for c in ("encounter_date", "discharge_date")}
    details = [c for c in annotated.columns if c not in {"encounter_id", *_KEY_COLUMNS, *days}]
    return annotated.withColumns(days | {c: F.when(~loadable, F.col(c)) for c in details})


def fact_rows(
    annotated: DataFrame,
    encounter_diagnoses: DataFrame,
    encounter_procedures: DataFrame,
    billing: DataFrame,
) -> DataFrame:
    """Fact measures for every loadable encounter, without the fact key.

    Measures need only days, so times of day stay out of the joins.
    """
    base = loadable_encounters(annotated).select(
        "encounter_id", *_KEY_COLUMNS, *[day_of(c).alias(c) for c in ("encounter_date", "discharge_date")])
    return with_measures(base, encounter_diagnoses, encounter_procedures, billing, _KEY_COLUMNS)


def key_fact(
    rows: DataFrame, prior_fact: DataFrame | None = None, all_new: bool = False, encounters: DataFrame | None = None
) -> DataFrame:
    """Attach ``fact_encounter_key``; encounters of ``prior_fact`` keep theirs (``all_new``: there are none among ``rows``).

    Only encounter ids are numbered; whole rows meet their key in a join by
    encounter, by which they are partitioned already.  ``encounters`` holds the
    same ids as ``rows`` where those are cheaper to read without the measures.
    Rows that share an id get keys in a row.
    """
    prior = None if prior_fact is None else prior_fact.select("encounter_id", "fact_encounter_key")
    ids = (rows if encounters is None else encounters).select("encounter_id")
    keys = assign_surrogate_keys(ids, ["encounter_id"], "fact_encounter_key", prior, all_new=all_new)
    first = keys.groupBy("encounter_id").agg(F.min("fact_encounter_key").alias("_first_key"))
    # Counted without an order, since the join has brought equal ids together already.
    place = F.count(F.lit(1)).over(Window.partitionBy("encounter_id").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.join(first, "encounter_id").withColumn("fact_encounter_key", F.col("_first_key") + place - 1).select(*FACT_COLUMNS)


# Published bridge columns; the encounter's date key rides along only to
# place bridge rows in the same month partitions as their fact rows.
BRIDGE_DIAGNOSIS_COLUMNS = ["encounter_id", "diagnosis_id", "diagnosis_sequence", "fact_encounter_key", "diagnosis_key"]
BRIDGE_PROCEDURE_COLUMNS = ["encounter_id", "procedure_id", "procedure_date_key", "fact_encounter_key", "procedure_key"]


def bridge_encounter_diagnoses(
    encounter_diagnoses: DataFrame, fact: DataFrame, dim_diagnosis: DataFrame
) -> Split:
    """One row per (fact encounter, loaded diagnosis); sequence of the lowest link id.

    Links with a null sequence are quarantined.  The join to the fact
    partitions the links by encounter, which already clusters every
    (encounter, diagnosis) group, so the de-duplication adds no shuffle.
    """
    links = encounter_diagnoses
    rejected = links.where(F.col("diagnosis_sequence").isNull()).withColumn(
        "reason", F.lit("null diagnosis_sequence")
    )
    rows = (
        links.where(F.col("diagnosis_sequence").isNotNull())
        .join(fact.select("encounter_id", "fact_encounter_key", "encounter_date_key"), "encounter_id")
        .join(dim_diagnosis.select("diagnosis_id", "diagnosis_key"), "diagnosis_id")
        .groupBy("encounter_id", "diagnosis_id", "fact_encounter_key", "diagnosis_key", "encounter_date_key")
        .agg(F.min(F.struct("encounter_diagnosis_id", "diagnosis_sequence")).alias("_first"))
        .select(
            "encounter_id",
            "diagnosis_id",
            F.col("_first.diagnosis_sequence").alias("diagnosis_sequence"),
            "fact_encounter_key",
            "diagnosis_key",
            "encounter_date_key",
        )
    )
    return Split(rows, rejected)


def bridge_encounter_procedures(
    encounter_procedures: DataFrame, fact: DataFrame, dim_procedure: DataFrame
) -> DataFrame:
    """One row per (fact encounter, loaded procedure); date key of the lowest link id."""
    return (
        encounter_procedures.join(
            fact.select("encounter_id", "fact_encounter_key", "encounter_date_key"), "encounter_id"
        )
        .join(dim_procedure.select("procedure_id", "procedure_key"), "procedure_id")
        .groupBy("encounter_id", "procedure_id", "fact_encounter_key", "procedure_key", "encounter_date_key")
        .agg(F.min(F.struct("encounter_procedure_id", "procedure_date")).alias("_first"))
        .select(
            "encounter_id",
            "procedure_id",
            date_key(F.col("_first.procedure_date")).alias("procedure_date_key"),
            "fact_encounter_key",
            "procedure_key",
            "encounter_date_key",
        )
    )


def fact_diag_proc_pairs(bridge_dx: DataFrame, bridge_px: DataFrame) -> DataFrame:
    """Fact encounters per co-occurring (diagnosis, procedure).

    Bridges hold each (encounter, item) once, so a plain count is the number
    of distinct encounters; partial aggregation keeps hot pairs map-side.
    """
    return (
        bridge_dx.select("encounter_id", "diagnosis_id", "diagnosis_key")
        .join(bridge_px.select("encounter_id", "procedure_id", "procedure_key"), "encounter_id")
        .groupBy("diagnosis_id", "procedure_id", "diagnosis_key", "procedure_key")
        .agg(F.count(F.lit(1)).alias("encounter_count"))
        .select("diagnosis_id", "procedure_id", "encounter_count", "diagnosis_key", "procedure_key")
    )
