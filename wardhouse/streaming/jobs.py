"""Structured Streaming jobs: source files arrive, the results stay current.

All jobs read their inputs as file streams with declared schemas, run with a
checkpoint and the run-once trigger (``availableNow``: process everything
there is, then stop) and do their work in ``foreachBatch``:

1. the batch is landed through a :class:`LandingLog` (a replayed batch is
   not landed twice);
2. only what the batch touches is recomputed (months, encounters, patients),
   always from everything landed so far, so late or backdated rows update
   their own, older results and no row is dropped for being late;
3. the result is published for readers.

Because each step recomputes from landed data instead of adding deltas,
replaying a batch, restarting after a stop or splitting the input into other
batches gives the same final result.  No watermark is used: it would let
late rows be discarded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardhouse.functions.columns import month_start
from wardhouse.operators.rows import latest_per_key
from wardhouse.plans import dimensions as D
from wardhouse.plans import facts as FX
from wardhouse.plans import refresh as RF
from wardhouse.plans.publish import publish_changes
from wardhouse.plans.star import DEFAULT_AS_OF, load_star_full, read_star
from wardhouse.sources.io import Warehouse, read_sources
from wardhouse.sources.schemas import ALL_SCHEMAS, BILLING, LATE_CLAIMS, SOURCE_SCHEMAS
from wardhouse.streaming.landing import LandingLog, file_stream

GROUP = ["month_start", "specialty_name", "encounter_type"]


def _run_once(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _null_safe_semi(df: DataFrame, keys: DataFrame, cols: list[str]) -> DataFrame:
    cond = None
    for c in cols:
        e = df[c].eqNullSafe(keys[c])
        cond = e if cond is None else cond & e
    return df.join(keys, cond, "left_semi")


# ------------------------------------------------------------ monthly counts


MONTHLY_ROW = T.StructType(
    [
        T.StructField("month_start", T.DateType()),
        T.StructField("specialty_name", T.StringType()),
        T.StructField("encounter_type", T.StringType()),
        T.StructField("patient_id", T.LongType()),
        T.StructField("encounter_id", T.LongType()),
    ]
)


def stream_monthly_encounters(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Monthly encounters and exact distinct patients per specialty and type, kept current.

    Encounters stream in; providers and specialties are read as they stand.
    Each batch recomputes only the months it touches, from the landed rows
    of those months.  Returns the current result.
    """
    static = read_sources(spark, source_dir, ["providers", "specialties"])
    lookup = static["providers"].select("provider_id", "specialty_id").join(
        static["specialties"].select("specialty_id", "specialty_name"), "specialty_id"
    ).select("provider_id", "specialty_name")
    landing = LandingLog(spark, f"{state_dir}/rows", MONTHLY_ROW)
    results = Warehouse(spark, f"{state_dir}/result")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.join(lookup, "provider_id").select(
            month_start("encounter_date").alias("month_start"), "specialty_name", "encounter_type",
            "patient_id", "encounter_id",
        )
        landed = landing.land(rows, batch_id)
        months = landed.select("month_start").distinct()
        touched = _null_safe_semi(landing.read(), months, ["month_start"])
        fresh = touched.groupBy(*GROUP).agg(
            F.count(F.lit(1)).alias("total_encounters"),
            F.count_distinct("patient_id").alias("unique_patients"),
        )
        current = results.manifest()
        if "monthly" in current:
            old = results.read_files(current["monthly"])
            kept = old.join(months, old["month_start"].eqNullSafe(months["month_start"]), "left_anti")
            fresh = kept.unionByName(fresh)
        results.publish({"monthly": results.write("monthly", fresh)})

    _run_once(file_stream(spark, source_dir, "encounters", ALL_SCHEMAS["encounters"], max_files_per_trigger),
              handle, f"{state_dir}/checkpoint")
    current = results.manifest()
    if "monthly" not in current:
        return spark.createDataFrame([], "month_start date, specialty_name string, encounter_type string, "
                                         "total_encounters bigint, unique_patients bigint")
    return results.read_files(current["monthly"]).select(*GROUP, "total_encounters", "unique_patients")


# ---------------------------------------------------------- billing totals

CLAIM_MESSAGE = T.StructType(LATE_CLAIMS.fields + [T.StructField("is_late", T.BooleanType())])
TOTALS = T.StructType(
    [
        T.StructField("encounter_id", T.LongType()),
        T.StructField("total_claim_amount", T.DecimalType(12, 2)),
        T.StructField("total_allowed_amount", T.DecimalType(12, 2)),
        T.StructField("claim_rows", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def _claim_messages(spark: SparkSession, source_dir: str, max_files: int | None) -> DataFrame:
    billing = file_stream(spark, source_dir, "billing", BILLING, max_files).select(
        *BILLING.fieldNames(), F.lit(None).cast("timestamp_ntz").alias("received_at"), F.lit(False).alias("is_late")
    )
    late = file_stream(spark, source_dir, "late_claims", LATE_CLAIMS, max_files).withColumn("is_late", F.lit(True))
    return billing.unionByName(late)


def effective_from_messages(messages: DataFrame) -> DataFrame:
    """Per billing_id: the newest late message, else the billing row."""
    ranked = messages.withColumn("_late", F.col("is_late").cast("int"))
    best = latest_per_key(
        ranked.select("billing_id", "_late", "received_at", *[c for c in BILLING.fieldNames() if c != "billing_id"]),
        ["billing_id"],
        ["_late", "received_at"],
    )
    return best.select(*BILLING.fieldNames())


def stream_billing_totals(
    spark: SparkSession, source_dir: str, state_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-encounter claim totals over the effective claims, kept current as billing and late files arrive.

    Each batch recomputes the encounters whose claims it adds, replaces or
    moves away, and appends their new totals (a zero ``claim_rows`` row marks
    an encounter left without claims).  Returns the current totals.
    """
    landing = LandingLog(spark, f"{state_dir}/claims", CLAIM_MESSAGE)
    deltas = LandingLog(spark, f"{state_dir}/totals", TOTALS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        landed = landing.land(batch, batch_id)
        everything = landing.read()
        ids = landed.select("billing_id").distinct()
        encounters = everything.join(ids, "billing_id", "left_semi").select("encounter_id").where(
            F.col("encounter_id").isNotNull()
        ).distinct()
        claim_ids = everything.join(encounters, "encounter_id", "left_semi").select("billing_id").distinct()
        effective = effective_from_messages(everything.join(claim_ids, "billing_id", "left_semi"))
        totals = encounters.join(
            effective.where(F.col("encounter_id").isNotNull()).groupBy("encounter_id").agg(
                F.coalesce(F.sum("claim_amount"), F.lit(0)).cast("decimal(12,2)").alias("total_claim_amount"),
                F.coalesce(F.sum("allowed_amount"), F.lit(0)).cast("decimal(12,2)").alias("total_allowed_amount"),
                F.count(F.lit(1)).alias("claim_rows"),
            ),
            "encounter_id",
            "left",
        ).select(
            "encounter_id",
            F.coalesce("total_claim_amount", F.lit(0).cast("decimal(12,2)")).alias("total_claim_amount"),
            F.coalesce("total_allowed_amount", F.lit(0).cast("decimal(12,2)")).alias("total_allowed_amount"),
            F.coalesce("claim_rows", F.lit(0)).cast("long").alias("claim_rows"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        deltas.land(totals, batch_id)

    _run_once(_claim_messages(spark, source_dir, max_files_per_trigger), handle, f"{state_dir}/checkpoint")
    return current_totals(deltas.read())


def current_totals(deltas: DataFrame) -> DataFrame:
    """The latest totals row per encounter, without encounters left with no claims."""
    return (
        latest_per_key(deltas, ["encounter_id"], ["batch_id"])
        .where(F.col("claim_rows") > 0)
        .select("encounter_id", "total_claim_amount", "total_allowed_amount", "claim_rows")
    )


# ---------------------------------------------------------- patient dimension


def stream_patient_dimension(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The patient dimension kept current as change messages arrive; returns it.

    Starts from the dimension over ``patients`` at ``as_of``.  Each batch
    takes, for the patients it mentions, the newest valid message among
    everything landed (so an older message never overwrites a newer one),
    upserts them with keys kept, quarantines rejected messages and publishes
    the dimension.
    """
    dims = Warehouse(spark, f"{state_dir}/dimension")
    if not dims.manifest():
        patients = read_sources(spark, source_dir, ["patients"])["patients"]
        dims.publish({"dim_patient": dims.write("dim_patient", D.dim_patient(patients, as_of).rows)})
    updates_schema = ALL_SCHEMAS["patient_updates"]
    landing = LandingLog(spark, f"{state_dir}/messages", updates_schema)
    rejected_log = LandingLog(spark, f"{state_dir}/quarantine", T.StructType(updates_schema.fields + [T.StructField("reason", T.StringType())]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        landed = landing.land(batch, batch_id)
        touched = landing.read().join(landed.select("patient_id").distinct(), "patient_id", "left_semi")
        dim = dims.read("dim_patient")
        result = RF.upsert_patient_dimension(dim, touched, as_of)
        rejected_log.land(RF.upsert_patient_dimension(dim, landed, as_of).rejected, batch_id)
        dims.publish({"dim_patient": dims.write("dim_patient", result.rows)})

    _run_once(file_stream(spark, source_dir, "patient_updates", updates_schema, max_files_per_trigger),
              handle, f"{state_dir}/checkpoint")
    return dims.read("dim_patient")


# ---------------------------------------------------------- the whole star

STREAMED = ["encounters", "encounter_diagnoses", "encounter_procedures", "billing", "late_claims", "patient_updates"]
STATIC = ["specialties", "departments", "diagnoses", "procedures", "patients", "providers"]


def _envelope(spark: SparkSession, source_dir: str, max_files: int | None) -> DataFrame:
    """All streamed tables as one stream, so one batch sequence covers them.

    A row has a column for each table, and only that of its own is filled.
    """
    parts = [
        file_stream(spark, source_dir, t, ALL_SCHEMAS[t], max_files).select(
            F.lit(t).alias("table_name"),
            *[(F.struct("*") if other == t else F.lit(None).cast(ALL_SCHEMAS[other])).alias(other) for other in STREAMED],
        )
        for t in STREAMED
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def incremental_refresh_stream(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep a published star current from streamed source files; returns the published fact.

    Code lists, providers and patients are read as they stand; encounters,
    links, claims, late claims and patient updates stream in.  Each batch
    lands its rows, upserts the patient updates, extends the calendar and the
    encounter types, and recomputes the fact rows, bridge rows and pair
    counts of exactly the encounters it touches: new ones, those with new
    links or claims, those whose claims a late message replaces, and those of
    patients it updates.  Fact keys once given never change.
    """
    static = read_sources(spark, source_dir, STATIC)
    warehouse = Warehouse(spark, f"{state_dir}/warehouse")
    if not warehouse.manifest():
        empty = {t: spark.createDataFrame([], SOURCE_SCHEMAS[t]) for t in SOURCE_SCHEMAS if t not in static}
        load_star_full({**static, **empty}, warehouse, as_of)
    logs = {t: LandingLog(spark, f"{state_dir}/landing/{t}", ALL_SCHEMAS[t]) for t in STREAMED}

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new = {
            t: logs[t].land(
                batch.where(F.col("table_name") == t).select(f"{t}.*"),
                batch_id,
            )
            for t in STREAMED
        }
        batch.unpersist()
        landed = {t: logs[t].read() for t in STREAMED}
        sources = {**static, **{t: landed[t] for t in SOURCE_SCHEMAS if t in landed}}
        sources["billing"] = RF.effective_claims(landed["billing"], landed["late_claims"])
        prior = read_star(warehouse)

        patients = RF.upsert_patient_dimension(
            prior.dim_patient,
            landed["patient_updates"].join(new["patient_updates"].select("patient_id").distinct(), "patient_id", "left_semi"),
            as_of,
        ).rows
        patients = warehouse.stage(patients, "dim_patient")
        types = prior.dim_encounter_type.unionByName(
            D.dim_encounter_type(landed["encounters"], prior.dim_encounter_type).join(
                prior.dim_encounter_type.select("encounter_type_name"), "encounter_type_name", "left_anti"
            )
        )
        calendar = prior.dim_date.unionByName(
            D.extend_dim_date(prior.dim_date, landed["encounters"], landed["billing"], landed["encounter_procedures"])
        )
        star = prior.replace(dim_patient=patients, dim_encounter_type=types, dim_date=calendar)

        ids = [new[t].select("encounter_id") for t in ["encounters", "encounter_diagnoses", "encounter_procedures", "billing", "late_claims"]]
        ids.append(landed["billing"].join(new["late_claims"].select("billing_id"), "billing_id", "left_semi").select("encounter_id"))
        ids.append(landed["encounters"].join(new["patient_updates"].select("patient_id"), "patient_id", "left_semi").select("encounter_id"))
        touched = ids[0]
        for i in ids[1:]:
            touched = touched.unionByName(i)
        touched = warehouse.stage(touched.where(F.col("encounter_id").isNotNull()).distinct(), "touched")

        encounters = landed["encounters"].join(touched, "encounter_id", "left_semi")
        annotated = FX.annotate_encounters(
            encounters, static["providers"], star.dim_patient, star.dim_provider, star.dim_specialty,
            star.dim_department, star.dim_encounter_type,
        )
        dx, px, bill = (sources[t].join(touched, "encounter_id", "left_semi")
                        for t in ("encounter_diagnoses", "encounter_procedures", "billing"))
        rows = warehouse.stage(FX.key_fact(FX.fact_rows(annotated, dx, px, bill), prior.fact_encounters), "fact_rows")
        fact = prior.fact_encounters.join(rows.select("encounter_id"), "encounter_id", "left_anti").unionByName(rows)
        links, pairs = RF.rebuild_encounter_bridges(star.replace(fact_encounters=fact), sources, touched, warehouse.stage)
        publish_changes(
            warehouse,
            replaced={
                "dim_patient": star.dim_patient,
                "dim_encounter_type": star.dim_encounter_type,
                "dim_date": star.dim_date,
                "fact_diag_proc_pairs": pairs,
            },
            fact_upserts=rows,
            month_rewrites={
                "bridge_encounter_diagnoses": (links.diagnoses, touched),
                "bridge_encounter_procedures": (links.procedures, touched),
            },
        )

    _run_once(_envelope(spark, source_dir, max_files_per_trigger), handle, f"{state_dir}/checkpoint")
    return read_star(warehouse).fact_encounters
