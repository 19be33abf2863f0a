"""Tables derived from a star and stored with its version: next visits and encounter summaries.

Next visits follow the star: a job that changes the fact brings them up to date
for the patients it touched and publishes both together.  A summary belongs to
the version it was made from; later versions don't inherit it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.columns import date_key, key_to_date
from wardhouse.operators.asof import next_event_after

NEXT_VISITS = "next_visits"
SUMMARY = "encounter_summary"


def next_visits(star) -> DataFrame:
    """The next visit of every discharged inpatient stay: the patient's first encounter on a later day than the discharge.

    Encounters of one day count by their id.  There is no upper limit of days;
    a stay without a later visit has nulls.
    """
    inpatient = star.dim_encounter_type.where("encounter_type_name = 'Inpatient'").select("encounter_type_key")
    stays = star.fact_encounters.join(inpatient, "encounter_type_key", "left_semi").where(F.col("discharge_date_key").isNotNull()).select(
        "encounter_id", "patient_key", "discharge_date_key", key_to_date("discharge_date_key").alias("_out"))
    events = star.fact_encounters.select("patient_key", key_to_date("encounter_date_key").alias("_day"), F.col("encounter_id").alias("_id"))
    found = next_event_after(stays, events, ["patient_key"], "_out", "_day", "_id", next_time="_next", next_id="next_encounter_id", search_own_chunk=False)
    return found.select(
        "encounter_id", "patient_key", "discharge_date_key", "next_encounter_id",
        date_key(F.col("_next")).alias("next_encounter_date_key"), F.date_diff("_next", "_out").alias("days_to_next_visit"))


def refreshed_next_visits(stored: DataFrame, star, changed_before: DataFrame, changed_now: DataFrame) -> DataFrame:
    """Next visits after a change of the fact, computed anew only for the patients it touched.

    ``changed_before`` and ``changed_now`` are the fact rows of the rewritten
    months; a patient is touched if their encounters there differ.
    """
    visit = ["patient_key", "encounter_id", "encounter_date_key", "discharge_date_key", "encounter_type_key"]
    sides = changed_before.select(*visit, F.lit(1).alias("side")).unionByName(changed_now.select(*visit, F.lit(-1).alias("side")))
    touched = sides.groupBy(*visit).agg(F.sum("side").alias("side")).where("side <> 0").select("patient_key").distinct()
    anew = next_visits(star.replace(fact_encounters=star.fact_encounters.join(touched, "patient_key", "left_semi")))
    return stored.join(touched, "patient_key", "left_anti").unionByName(anew).select(*anew.columns)


def encounter_summary(star) -> DataFrame:
    """Encounters per month, specialty and type, with the set of patients as bitmaps over their keys.

    A bitmap covers one range of keys, so a row's size is bounded however many
    patients there are.  Sets join without counting a patient twice, which
    distinct counts can't.
    """
    rows = star.fact_encounters.select("encounter_date_key", "patient_key", "specialty_key", "encounter_type_key")
    return (
        rows.join(star.dim_specialty.select("specialty_key", "specialty_name"), "specialty_key")
        .join(star.dim_encounter_type.select("encounter_type_key", "encounter_type_name"), "encounter_type_key")
        .groupBy(F.trunc(key_to_date("encounter_date_key"), "month").alias("month_start"), "specialty_name", "encounter_type_name",
                 F.bitmap_bucket_number("patient_key").alias("key_range"))
        .agg(F.count(F.lit(1)).alias("encounters"), F.bitmap_construct_agg(F.bitmap_bit_position("patient_key")).alias("patients"))
    )


def summary_levels(summary: DataFrame) -> DataFrame:
    """Encounters and exact distinct patients at every level above the stored summary.

    Levels are month, quarter, year and all time, each by specialty and type,
    by one of them and by neither; a null name stands for all.
    """
    starts = {"month": F.col("month_start"), "quarter": F.trunc("month_start", "quarter"), "year": F.trunc("month_start", "year"), "all": F.lit(None).cast("date")}
    nothing = F.lit(None).cast("string")
    levels = [
        F.struct(F.lit(period).alias("period"), start.alias("period_start"), specialty.alias("specialty"), kind.alias("kind"))
        for period, start in starts.items() for specialty in (F.col("specialty_name"), nothing) for kind in (F.col("encounter_type_name"), nothing)
    ]
    key = ["period", "period_start", "specialty", "kind"]
    sets = summary.select(F.explode(F.array(*levels)).alias("level"), "key_range", "encounters", "patients").select("level.*", "key_range", "encounters", "patients")
    merged = sets.groupBy(*key, "key_range").agg(F.sum("encounters").alias("encounters"), F.bitmap_count(F.bitmap_or_agg("patients")).alias("patients"))
    return merged.groupBy(*key).agg(F.sum("encounters").alias("encounters"), F.sum("patients").alias("unique_patients")).select(
        "period", "period_start", F.col("specialty").alias("specialty_name"), F.col("kind").alias("encounter_type_name"), "encounters", "unique_patients")
