"""The business reports, once over the source tables and once over the star.

Source-table reports (``oltp_*``) join the normalized tables directly; star
reports read the fact and join only bounded dimensions (calendar, specialty,
encounter type, codes), which Spark broadcasts.  The two forms of the
readmission and revenue reports deliberately answer slightly different
questions; :func:`revenue_reconciliation` and
:func:`monthly_encounters_parity` put them side by side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.columns import key_to_date, month_start, rate_4dp
from wardhouse.operators.asof import next_event_after
from wardhouse.plans.dimensions import with_age

TOP_K = 20
READMISSION_DAYS = 30


def _provider_specialty(providers: DataFrame, specialties: DataFrame) -> DataFrame:
    """provider_id → specialty_name for providers whose specialty exists."""
    return providers.select("provider_id", "specialty_id").join(
        specialties.select("specialty_id", "specialty_name"), "specialty_id"
    ).select("provider_id", "specialty_name")


# ---------------------------------------------------------------- source form


def oltp_monthly_encounters(encounters: DataFrame, providers: DataFrame, specialties: DataFrame) -> DataFrame:
    """Encounters and distinct patients per month, specialty name and encounter type."""
    return (
        encounters.join(_provider_specialty(providers, specialties), "provider_id")
        .groupBy(month_start("encounter_date").alias("month_start"), "specialty_name", "encounter_type")
        .agg(
            F.count(F.lit(1)).alias("total_encounters"),
            F.count_distinct("patient_id").alias("unique_patients"),
        )
        .orderBy(
            F.col("month_start").asc_nulls_last(),
            F.col("specialty_name").asc_nulls_last(),
            F.col("encounter_type").asc_nulls_last(),
        )
    )


def approx_monthly_unique_patients(
    encounters: DataFrame, providers: DataFrame, specialties: DataFrame, lg_k: int = 14
) -> DataFrame:
    """As :func:`oltp_monthly_encounters` with a HyperLogLog estimate of distinct patients.

    Sketches merge map-side, so the distinct count never shuffles patient ids.
    A sketch has 2 ** ``lg_k`` cells and is near exact for small groups.
    """
    return (
        encounters.join(_provider_specialty(providers, specialties), "provider_id")
        .groupBy(month_start("encounter_date").alias("month_start"), "specialty_name", "encounter_type")
        .agg(
            F.count(F.lit(1)).alias("total_encounters"),
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", F.lit(lg_k))), F.lit(0)).alias("unique_patients"),
        )
        .orderBy(
            F.col("month_start").asc_nulls_last(),
            F.col("specialty_name").asc_nulls_last(),
            F.col("encounter_type").asc_nulls_last(),
        )
    )


def _coded_links(
    encounter_diagnoses: DataFrame, diagnoses: DataFrame, encounter_procedures: DataFrame, procedures: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Distinct (encounter, icd10_code) and (encounter, cpt_code) of the link tables.

    Each side is distinct before they meet, so repeated links never multiply
    the pairs.
    """
    dx = (
        encounter_diagnoses.where(F.col("encounter_id").isNotNull())
        .join(diagnoses.select("diagnosis_id", "icd10_code"), "diagnosis_id")
        .select("encounter_id", "icd10_code")
        .distinct()
    )
    px = (
        encounter_procedures.where(F.col("encounter_id").isNotNull())
        .join(procedures.select("procedure_id", "cpt_code"), "procedure_id")
        .select("encounter_id", "cpt_code")
        .distinct()
    )
    return dx, px


def _top_pairs(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` pairs in the most encounters, for one row per encounter and pair."""
    return (
        pairs.groupBy("icd10_code", "cpt_code")
        .agg(F.count(F.lit(1)).alias("encounter_count"))
        .orderBy(F.col("encounter_count").desc(), F.col("icd10_code").asc_nulls_last(), F.col("cpt_code").asc_nulls_last())
        .limit(k)
    )


def oltp_top_pairs(
    encounter_diagnoses: DataFrame,
    diagnoses: DataFrame,
    encounter_procedures: DataFrame,
    procedures: DataFrame,
    k: int = TOP_K,
) -> DataFrame:
    """The ``k`` code pairs co-occurring in the most distinct encounters."""
    dx, px = _coded_links(encounter_diagnoses, diagnoses, encounter_procedures, procedures)
    return _top_pairs(dx.join(px, "encounter_id"), k)


#: Most frequent codes of each kind whose pairs give the bound for the top ``k``.
HEAD_CODES = 12


def approx_top_pairs(
    encounter_diagnoses: DataFrame,
    diagnoses: DataFrame,
    encounter_procedures: DataFrame,
    procedures: DataFrame,
    k: int = TOP_K,
) -> DataFrame:
    """Top ``k`` code pairs by distinct encounters without joining all links.

    A pair can't occur in more encounters than either of its codes.  The pairs
    of the most frequent codes are counted first; the ``k``-th of them bounds
    what a code must reach, and links of rarer codes are left out of the join.
    No pair of the true top ``k`` is lost that way, and the counts are exact.
    """
    dx, px = _coded_links(encounter_diagnoses, diagnoses, encounter_procedures, procedures)
    dx_counts, px_counts = (links.groupBy(code).agg(F.count(F.lit(1)).alias("n")) for links, code in ((dx, "icd10_code"), (px, "cpt_code")))

    def head(links: DataFrame, counts: DataFrame, code: str) -> DataFrame:
        return links.join(F.broadcast(counts.orderBy(F.col("n").desc(), code).limit(HEAD_CODES).select(code)), code, "left_semi")

    def frequent(links: DataFrame, counts: DataFrame, code: str) -> DataFrame:
        enough = counts.where(F.col("n") >= bound).select(F.col(code).alias("_code"))
        return links.join(enough, links[code].eqNullSafe(enough["_code"]), "left_semi")

    first = _top_pairs(head(dx, dx_counts, "icd10_code").join(head(px, px_counts, "cpt_code"), "encounter_id"), k).collect()
    bound = first[-1]["encounter_count"] if len(first) == k else 0
    return _top_pairs(frequent(dx, dx_counts, "icd10_code").join(frequent(px, px_counts, "cpt_code"), "encounter_id"), k)


def inpatient_readmission_flags(
    encounters: DataFrame, days: int = READMISSION_DAYS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Per inpatient stay: the first encounter of the same patient in (discharge, discharge + days].

    Any encounter counts, the stay itself included, compared as timestamps;
    ties on the start go to the lowest encounter id.  ``keep`` names extra
    stay columns to carry through.
    """
    stays = encounters.where(F.col("encounter_type") == "Inpatient").select(
        "encounter_id", "patient_id", "discharge_date", *keep
    )
    events = encounters.select(
        "patient_id", F.col("encounter_date").alias("_start"), F.col("encounter_id").alias("_eid")
    )
    nxt = next_event_after(
        stays, events, ["patient_id"], "discharge_date", "_start", "_eid",
        next_time="_next_start", next_id="_next_id",
    )
    within = F.col("_next_start") <= F.col("discharge_date") + F.expr(f"interval {int(days)} days")
    return nxt.select(
        "encounter_id",
        "patient_id",
        "discharge_date",
        F.coalesce(within, F.lit(False)).alias("readmitted"),
        F.when(within, F.col("_next_id")).alias("next_encounter_id"),
        F.when(within, F.col("_next_start")).alias("next_encounter_date"),
        *keep,
    )


def oltp_readmission_rate(
    encounters: DataFrame, providers: DataFrame, specialties: DataFrame, days: int = READMISSION_DAYS
) -> DataFrame:
    """Share of inpatient stays followed within ``days`` by any encounter of the patient."""
    flags = inpatient_readmission_flags(encounters, days, keep=("provider_id",))
    return (
        flags.join(_provider_specialty(providers, specialties), "provider_id")
        .groupBy("specialty_name")
        .agg(
            F.count(F.lit(1)).alias("inpatient_discharges"),
            F.count_if("readmitted").alias("readmitted_in_30d"),
        )
        .select(
            "specialty_name",
            "inpatient_discharges",
            "readmitted_in_30d",
            rate_4dp("readmitted_in_30d", "inpatient_discharges").alias("readmission_rate"),
        )
        .orderBy(F.col("readmission_rate").desc_nulls_first(), F.col("specialty_name").asc_nulls_last())
    )


def oltp_revenue(billing: DataFrame, encounters: DataFrame, providers: DataFrame, specialties: DataFrame) -> DataFrame:
    """Allowed amount per claim month (``YYYY-MM``) and specialty, claims of every status."""
    return (
        billing.join(encounters.select("encounter_id", "provider_id"), "encounter_id")
        .join(_provider_specialty(providers, specialties), "provider_id")
        .groupBy(
            F.date_format("claim_date", "yyyy-MM").alias("Month"),
            F.col("specialty_name").alias("Speciality"),
        )
        .agg(F.sum("allowed_amount").alias("total_allowed_amount"))
        .orderBy(F.col("Month").asc_nulls_last(), F.col("total_allowed_amount").desc_nulls_first())
    )


# ------------------------------------------------------------------ star form


def _fact_with(star, *dims: str) -> DataFrame:
    """The fact joined to the named dimensions."""
    f = star.fact_encounters
    for d in dims:
        if d == "date":
            f = f.join(
                F.broadcast(star.dim_date.select("date_key", "year", "month_number", "month_name")),
                F.col("encounter_date_key") == F.col("date_key"),
            ).drop("date_key")
        elif d == "specialty":
            f = f.join(star.dim_specialty.select("specialty_key", "specialty_name"), "specialty_key")
        elif d == "encounter_type":
            f = f.join(
                star.dim_encounter_type.select("encounter_type_key", "encounter_type_name"),
                "encounter_type_key",
            )
        elif d == "department":
            f = f.join(
                star.dim_department.select("department_key", "department_id", "department_name", "capacity"),
                "department_key",
            )
        else:
            raise ValueError(d)
    return f


def star_monthly_encounters(star) -> DataFrame:
    """Fact rows and distinct patients per calendar month, specialty and type."""
    return (
        _fact_with(star, "date", "specialty", "encounter_type")
        .groupBy("year", "month_number", "month_name", "specialty_name", "encounter_type_name")
        .agg(
            F.count(F.lit(1)).alias("total_encounters"),
            F.count_distinct("patient_key").alias("unique_patients"),
        )
        .orderBy(
            F.col("year").asc_nulls_last(),
            F.col("month_number").asc_nulls_last(),
            F.col("specialty_name").asc_nulls_last(),
            F.col("encounter_type_name").asc_nulls_last(),
        )
    )


def star_top_pairs(star, k: int = TOP_K) -> DataFrame:
    """The ``k`` (diagnosis, procedure) pairs with the most fact encounters, by id."""
    return (
        star.fact_diag_proc_pairs.join(
            star.dim_diagnosis.select("diagnosis_id", "icd10_code"), "diagnosis_id"
        )
        .join(star.dim_procedure.select("procedure_id", "cpt_code"), "procedure_id")
        .select("diagnosis_id", "procedure_id", "icd10_code", "cpt_code", "encounter_count")
        .orderBy(
            F.col("encounter_count").desc(),
            F.col("icd10_code").asc_nulls_last(),
            F.col("cpt_code").asc_nulls_last(),
            F.col("diagnosis_id").asc_nulls_last(),
            F.col("procedure_id").asc_nulls_last(),
        )
        .limit(k)
    )


def star_readmission_flags(star, days: int = READMISSION_DAYS) -> DataFrame:
    """Per counted inpatient fact row: readmitted 1 to ``days`` calendar days after discharge.

    Counted stays have a discharge day whose ``days``-th following day is in
    the calendar.  Any fact row of the same patient counts, itself included.
    """
    typed = _fact_with(star, "encounter_type")
    stays = (
        typed.where((F.col("encounter_type_name") == "Inpatient") & F.col("discharge_date_key").isNotNull())
        .select("fact_encounter_key", "patient_key", "specialty_key", key_to_date("discharge_date_key").alias("_out"))
        .join(
            F.broadcast(star.dim_date.select(F.col("calendar_date").alias("_cutoff"))),
            F.date_add(F.col("_out"), days) == F.col("_cutoff"),
        )
        .drop("_cutoff")
    )
    events = star.fact_encounters.select(
        "patient_key", key_to_date("encounter_date_key").alias("_day"), F.col("fact_encounter_key").alias("_eid")
    )
    nxt = next_event_after(
        stays, events, ["patient_key"], "_out", "_day", "_eid", next_time="_next_day", search_own_chunk=False
    )
    return nxt.withColumn(
        "readmitted", F.coalesce(F.col("_next_day") <= F.date_add(F.col("_out"), days), F.lit(False))
    )


def star_readmission_rate(star, days: int = READMISSION_DAYS) -> DataFrame:
    """Share of discharged inpatient stays readmitted within ``days`` calendar days, per specialty."""
    return (
        star_readmission_flags(star, days)
        .join(star.dim_specialty.select("specialty_key", "specialty_name"), "specialty_key")
        .groupBy("specialty_name")
        .agg(
            F.count_if("readmitted").alias("readmissions"),
            F.count(F.lit(1)).alias("inpatient_discharges"),
        )
        .select(
            "specialty_name",
            "readmissions",
            "inpatient_discharges",
            rate_4dp("readmissions", "inpatient_discharges").alias("readmission_rate"),
        )
        .orderBy(F.col("readmission_rate").desc_nulls_first(), F.col("specialty_name").asc_nulls_last())
    )


def specialty_scorecard(star, days: int = READMISSION_DAYS) -> DataFrame:
    """Volume, patients, readmissions and revenue per specialty and month of the encounter's start.

    Stays and the readmission rule are those of :func:`star_readmission_rate`.
    """
    stays = star_readmission_flags(star, days).select("fact_encounter_key", "readmitted")
    return (
        _fact_with(star, "date", "specialty").join(stays, "fact_encounter_key", "left")
        .groupBy("year", "month_number", "specialty_name")
        .agg(
            F.count(F.lit(1)).alias("encounters"),
            F.count_distinct("patient_key").alias("unique_patients"),
            F.count("readmitted").alias("inpatient_discharges"),
            F.count_if("readmitted").alias("readmissions"),
            F.sum("total_allowed_amount").cast("decimal(22,2)").alias("total_allowed_amount"),
        )
        .select("year", "month_number", "specialty_name", "encounters", "unique_patients", "inpatient_discharges", "readmissions",
                rate_4dp("readmissions", "inpatient_discharges").alias("readmission_rate"), "total_allowed_amount")
    )


def principal_diagnosis_casemix(star, days: int = READMISSION_DAYS) -> DataFrame:
    """Volume, bed days, readmissions and revenue per principal diagnosis, each fact row counted once.

    The principal diagnosis is the one with the lowest sequence, then id; fact
    rows without a diagnosis share one row with nulls.  Stays and the
    readmission rule are those of :func:`star_readmission_rate`.
    """
    principal = star.bridge_encounter_diagnoses.groupBy("fact_encounter_key").agg(
        F.min(F.struct("diagnosis_sequence", "diagnosis_id"))["diagnosis_id"].alias("diagnosis_id"))
    stays = star_readmission_flags(star, days).select("fact_encounter_key", "readmitted")
    grouped = (
        star.fact_encounters.join(principal, "fact_encounter_key", "left").join(stays, "fact_encounter_key", "left")
        .groupBy("diagnosis_id")
        .agg(
            F.count(F.lit(1)).alias("encounters"),
            F.count_distinct("patient_key").alias("unique_patients"),
            F.sum("length_of_stay_days").cast("long").alias("bed_days"),
            F.count("readmitted").alias("inpatient_discharges"),
            F.count_if("readmitted").alias("readmissions"),
            F.sum("total_allowed_amount").cast("decimal(22,2)").alias("total_allowed_amount"),
        )
    )
    return grouped.join(star.dim_diagnosis.select("diagnosis_id", "icd10_code", "icd10_description"), "diagnosis_id", "left").select(
        "diagnosis_id", "icd10_code", "icd10_description", "encounters", "unique_patients", "bed_days", "inpatient_discharges", "readmissions", "total_allowed_amount")


def coded_pairs(star) -> DataFrame:
    """The pair counts with the codes that their keys name."""
    return (
        star.fact_diag_proc_pairs.join(star.dim_diagnosis.select("diagnosis_key", "icd10_code"), "diagnosis_key")
        .join(star.dim_procedure.select("procedure_key", "cpt_code"), "procedure_key")
        .select("diagnosis_id", "procedure_id", "icd10_code", "cpt_code", "encounter_count")
    )


def encounter_references(star) -> DataFrame:
    """Provider, specialty and department of every fact row, as its keys name them."""
    return (
        star.fact_encounters.select("encounter_id", "provider_key", "specialty_key", "department_key")
        .join(star.dim_provider.select("provider_key", "provider_id", "provider_name"), "provider_key")
        .join(star.dim_specialty.select("specialty_key", "specialty_id", "specialty_name"), "specialty_key")
        .join(star.dim_department.select("department_key", "department_id", "department_name"), "department_key")
        .drop("provider_key", "specialty_key", "department_key")
    ).select("encounter_id", "provider_id", "provider_name", "specialty_id", "specialty_name", "department_id", "department_name")


def claim_lag_curve(encounters: DataFrame, claims: DataFrame) -> DataFrame:
    """Claims and revenue by days since the encounter's start, per month of that start, with running totals.

    Counts are summed per lag before the running totals, so a window holds at
    most one row per day.
    """
    start = F.to_date("encounter_date")
    lags = (
        claims.where("claim_date is not null").select("encounter_id", "claim_date", "allowed_amount")
        .join(encounters.where("encounter_date is not null").select("encounter_id", start.alias("_start")), "encounter_id")
        .groupBy(month_start("_start").alias("month_start"), F.date_diff("claim_date", "_start").alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("claims"), F.coalesce(F.sum("allowed_amount"), F.lit(0)).cast("decimal(22,2)").alias("allowed_amount"))
    )
    so_far = Window.partitionBy("month_start").orderBy("lag_days")
    return lags.select("*", F.sum("claims").over(so_far).alias("cumulative_claims"),
                       F.sum("allowed_amount").over(so_far).cast("decimal(22,2)").alias("cumulative_allowed_amount"))


def readmission_by_age_group(star, days: int = READMISSION_DAYS) -> DataFrame:
    """Star readmission rate per patient age band: the cohort view of the readmission report.

    Stays and the readmission rule are those of :func:`star_readmission_rate`;
    the band is the one stored in the patient dimension.
    """
    return (
        star_readmission_flags(star, days)
        .join(star.dim_patient.select("patient_key", "age_group"), "patient_key")
        .groupBy("age_group")
        .agg(
            F.count_if("readmitted").alias("readmissions"),
            F.count(F.lit(1)).alias("inpatient_discharges"),
        )
        .select(
            "age_group",
            "readmissions",
            "inpatient_discharges",
            rate_4dp("readmissions", "inpatient_discharges").alias("readmission_rate"),
        )
        .orderBy("age_group")
    )


def star_revenue(star) -> DataFrame:
    """Allowed amount of billed fact rows per encounter month and specialty."""
    return (
        _fact_with(star, "date", "specialty")
        .where(F.col("has_billing"))
        .groupBy("year", "month_number", "month_name", "specialty_name")
        .agg(F.sum("total_allowed_amount").alias("total_allowed_amount"))
        .orderBy(
            F.col("year").asc_nulls_last(),
            F.col("month_number").asc_nulls_last(),
            F.col("total_allowed_amount").desc_nulls_first(),
        )
    )


def revenue_reconciliation(oltp: DataFrame, star: DataFrame) -> DataFrame:
    """Allowed totals per specialty name from both revenue reports, with their difference.

    A union and one grouping replace a full outer join, so a null specialty
    name groups with itself without null-safe join conditions.
    """
    zero = F.lit(0).cast("decimal(22,2)")
    both = oltp.select(
        F.col("Speciality").alias("specialty_name"),
        F.coalesce(F.col("total_allowed_amount"), zero).alias("_o"),
        zero.alias("_s"),
    ).unionByName(
        star.select(
            "specialty_name",
            zero.alias("_o"),
            F.coalesce(F.col("total_allowed_amount"), zero).alias("_s"),
        )
    )
    return both.groupBy("specialty_name").agg(
        F.sum("_o").cast("decimal(22,2)").alias("oltp_total"),
        F.sum("_s").cast("decimal(22,2)").alias("star_total"),
    ).withColumn("difference", (F.col("oltp_total") - F.col("star_total")).cast("decimal(23,2)"))


def monthly_encounters_parity(oltp: DataFrame, star: DataFrame) -> DataFrame:
    """Source against star monthly counts per (month, specialty, type)."""
    zero = F.lit(0).cast("long")
    both = oltp.select(
        "month_start", "specialty_name", "encounter_type",
        F.col("total_encounters").alias("_o"), zero.alias("_s"),
    ).unionByName(
        star.select(
            F.make_date("year", "month_number", F.lit(1)).alias("month_start"),
            "specialty_name",
            F.col("encounter_type_name").alias("encounter_type"),
            zero.alias("_o"),
            F.col("total_encounters").alias("_s"),
        )
    )
    return (
        both.groupBy("month_start", "specialty_name", "encounter_type")
        .agg(F.sum("_o").cast("long").alias("oltp_encounters"), F.sum("_s").cast("long").alias("star_encounters"))
        .withColumn("difference", F.col("oltp_encounters") - F.col("star_encounters"))
    )


def encounters_by_age_group(star, as_of: dt.date | None = None) -> DataFrame:
    """Cohort view: fact rows, patients, allowed amount and bed days per age band and type.

    With ``as_of`` the bands are recomputed at that date; otherwise the
    bands stored in the patient dimension are used.
    """
    patients = star.dim_patient.select("patient_key", "date_of_birth", "age_group")
    if as_of is not None:
        patients = with_age(patients.drop("age_group"), as_of)
    return (
        _fact_with(star, "encounter_type")
        .join(patients.select("patient_key", "age_group"), "patient_key")
        .groupBy("age_group", "encounter_type_name")
        .agg(
            F.count(F.lit(1)).alias("encounters"),
            F.count_distinct("patient_key").alias("unique_patients"),
            F.sum("total_allowed_amount").cast("decimal(22,2)").alias("total_allowed_amount"),
            F.sum("length_of_stay_days").cast("long").alias("total_bed_days"),
        )
    )


def provider_workload(star) -> DataFrame:
    """Attribution view: fact rows, patients, inpatient stays and allowed amount per provider."""
    return (
        _fact_with(star, "specialty", "encounter_type")
        .join(star.dim_provider.select("provider_key", "provider_id", "provider_name"), "provider_key")
        .groupBy("provider_id", "provider_name", "specialty_name")
        .agg(
            F.count(F.lit(1)).alias("encounters"),
            F.count_distinct("patient_key").alias("unique_patients"),
            F.count_if(F.col("encounter_type_name") == "Inpatient").alias("inpatient_stays"),
            F.sum("total_allowed_amount").cast("decimal(22,2)").alias("total_allowed_amount"),
        )
    )


def department_utilization(star) -> DataFrame:
    """Department use per encounter month: encounters, inpatient stays, bed days, capacity."""
    inpatient = F.col("encounter_type_name") == "Inpatient"
    return (
        _fact_with(star, "department", "date", "encounter_type")
        .groupBy("department_id", "year", "month_number", "department_name", "capacity")
        .agg(
            F.count(F.lit(1)).alias("encounters"),
            F.count_if(inpatient).alias("inpatient_stays"),
            F.coalesce(F.sum(F.when(inpatient, F.col("length_of_stay_days"))), F.lit(0))
            .cast("long")
            .alias("bed_days"),
        )
        .select(
            "department_id", "year", "month_number", "department_name", "capacity",
            "encounters", "inpatient_stays", "bed_days",
        )
    )


# Dimension attributes a slice may group or filter by, and the table holding them.
SLICE_ATTRIBUTES = {
    "dim_date": ["year", "quarter", "month_number", "month_name", "day_of_week", "week_of_year", "is_weekend"],
    "dim_patient": ["gender", "age_group", "age_years"],
    "dim_provider": ["provider_id", "provider_name", "credential"],
    "dim_specialty": ["specialty_id", "specialty_name", "specialty_code"],
    "dim_department": ["department_id", "department_name", "floor", "capacity"],
    "dim_encounter_type": ["encounter_type_name"],
}

_SLICE_JOIN = {
    "dim_date": ("date_key", "encounter_date_key"),
    "dim_patient": ("patient_key", "patient_key"),
    "dim_provider": ("provider_key", "provider_key"),
    "dim_specialty": ("specialty_key", "specialty_key"),
    "dim_department": ("department_key", "department_key"),
    "dim_encounter_type": ("encounter_type_key", "encounter_type_key"),
}

# Measures a slice may compute over the fact.
SLICE_MEASURES = {
    "encounters": lambda: F.count(F.lit(1)),
    "unique_patients": lambda: F.count_distinct("patient_key"),
    "total_claim_amount": lambda: F.sum("total_claim_amount"),
    "total_allowed_amount": lambda: F.sum("total_allowed_amount"),
    "bed_days": lambda: F.sum("length_of_stay_days").cast("long"),
    "diagnosis_links": lambda: F.sum("diagnosis_count").cast("long"),
    "procedure_links": lambda: F.sum("procedure_count").cast("long"),
    "billed_encounters": lambda: F.count_if("has_billing"),
}


def star_slice(
    star,
    by: list[str],
    measures: list[str] | None = None,
    where: Column | None = None,
    filter_on: tuple[str, ...] = (),
) -> DataFrame:
    """Fact measures grouped by any dimension attributes under a caller's filter.

    ``by`` names attributes of :data:`SLICE_ATTRIBUTES` (or fact columns);
    only the dimensions they need are joined.  ``where`` may refer to fact
    columns, to attributes in ``by`` and to the attributes named in
    ``filter_on``, which are joined for the filter only.
    """
    measures = measures or ["encounters", "unique_patients", "total_allowed_amount"]
    wanted = set(by) | set(filter_on)
    f = star.fact_encounters
    for table, attrs in SLICE_ATTRIBUTES.items():
        need = [a for a in attrs if a in wanted]
        if not need:
            continue
        dim_key, fact_key = _SLICE_JOIN[table]
        dim = getattr(star, table).select(F.col(dim_key).alias("_k"), *need)
        f = f.join(dim, F.col(fact_key) == F.col("_k")).drop("_k")
        wanted -= set(need)
    if where is not None:
        f = f.where(where)
    return f.groupBy(*by).agg(*[SLICE_MEASURES[m]().alias(m) for m in measures])


def daily_bed_census(encounters: DataFrame, departments: DataFrame, extract_day: dt.date) -> DataFrame:
    """Beds occupied per department and day, next to its capacity.

    An inpatient stay takes a bed from its first day up to the day before its
    discharge; one without a discharge through ``extract_day``.  Stays of the
    same department and days are counted before they are spread over days.
    """
    first = F.to_date("encounter_date")
    last = F.coalesce(F.date_sub(F.to_date("discharge_date"), 1), F.lit(extract_day))
    stays = (
        encounters.where((F.col("encounter_type") == "Inpatient") & F.col("encounter_date").isNotNull())
        .groupBy("department_id", first.alias("first"), last.alias("last")).agg(F.count(F.lit(1)).alias("stays"))
        .where("first <= last")
    )
    beds = (
        stays.select("department_id", F.explode(F.sequence("first", "last")).alias("census_date"), "stays")
        .groupBy("department_id", "census_date").agg(F.sum("stays").alias("occupied_beds"))
    )
    return beds.join(departments.select("department_id", "department_name", "capacity"), "department_id", "left").select(
        "department_id", "census_date", "department_name", "capacity", "occupied_beds",
        (F.col("capacity").cast("long") - F.col("occupied_beds")).alias("free_beds"))
