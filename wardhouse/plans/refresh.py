"""Incremental maintenance of the star: new encounters, late rows, changes, deletes.

Every function here computes the *new* rows from the prior star and the
current sources as DataFrames; :mod:`wardhouse.plans.publish` writes them.
All of them recompute values from the full current state of the touched
encounters (never add deltas to stored totals), so replaying a run or a
micro-batch changes nothing.  Work is confined to the touched encounters:
child tables are semi-joined to the touched ids before they are aggregated,
and the pair aggregate is adjusted by the contribution of touched
encounters instead of being rebuilt from both bridges.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.columns import key_to_date, month_start, zero_money
from wardhouse.operators.keys import assign_surrogate_keys
from wardhouse.operators.rows import first_per_key, latest_per_key
from wardhouse.plans import dimensions as D
from wardhouse.plans import facts as FX
from wardhouse.plans.dimensions import PATIENT_COLUMNS, PATIENT_REQUIRED, Split, with_age
from wardhouse.plans.star import Stage, Star, no_stage
from wardhouse.sources.schemas import BILLING, FACT_COLUMNS

BILLING_COLUMNS = BILLING.fieldNames()


# ------------------------------------------------------------------ claims


def latest_late_claims(late_claims: DataFrame) -> DataFrame:
    """The late feed reduced to its newest message per claim (copies collapse)."""
    return latest_per_key(late_claims, ["billing_id"], ["received_at"])


def effective_claims(billing: DataFrame, late_claims: DataFrame) -> DataFrame:
    """Claims in force: per billing_id the newest late message, else the billing row."""
    latest = latest_late_claims(late_claims).select(*BILLING_COLUMNS)
    kept = billing.join(latest.select("billing_id"), "billing_id", "left_anti")
    return kept.select(*BILLING_COLUMNS).unionByName(latest)


def insert_new_claims(billing: DataFrame, late_claims: DataFrame) -> DataFrame:
    """Billing plus, for each unseen billing_id of the feed, its earliest message.

    Claims already stored are never changed, even by a differing resend, so
    inserting the same feed again adds nothing.
    """
    firsts = first_per_key(late_claims, ["billing_id"], ["received_at"]).select(*BILLING_COLUMNS)
    new = firsts.join(billing.select("billing_id"), "billing_id", "left_anti")
    return billing.select(*BILLING_COLUMNS).unionByName(new)


def touched_by_late_claims(billing: DataFrame, late_claims: DataFrame) -> DataFrame:
    """Encounters whose claims a late message adds, replaces or moves away."""
    late = late_claims.select("billing_id", "encounter_id")
    superseded = billing.join(late.select("billing_id").distinct(), "billing_id", "left_semi").select(
        "encounter_id"
    )
    return late.select("encounter_id").unionByName(superseded).where(
        F.col("encounter_id").isNotNull()
    ).distinct()


def claim_totals(claims: DataFrame, encounter_ids: DataFrame) -> DataFrame:
    """Totals and billing flag of the given encounters over ``claims`` (0.00 / false when none)."""
    scoped = claims.join(encounter_ids, "encounter_id", "left_semi")
    return encounter_ids.join(FX.encounter_billing_totals(scoped), "encounter_id", "left").select(
        "encounter_id",
        F.coalesce("total_claim_amount", zero_money()).alias("total_claim_amount"),
        F.coalesce("total_allowed_amount", zero_money()).alias("total_allowed_amount"),
        F.coalesce("has_billing", F.lit(False)).alias("has_billing"),
    )


def apply_late_billing(fact: DataFrame, billing: DataFrame, late_claims: DataFrame) -> DataFrame:
    """New totals and billing flag of fact rows touched by late or resent claims."""
    touched = touched_by_late_claims(billing, late_claims).join(
        fact.select("encounter_id"), "encounter_id", "left_semi"
    )
    return claim_totals(effective_claims(billing, late_claims), touched)


def replace_columns(fact: DataFrame, updates: DataFrame) -> DataFrame:
    """Fact rows with the columns of ``updates`` (one row per encounter) replaced."""
    changed = [c for c in updates.columns if c != "encounter_id"]
    renamed = updates.select(
        "encounter_id", F.lit(True).alias("_hit"), *[F.col(c).alias(f"_new_{c}") for c in changed]
    )
    merged = fact.join(renamed, "encounter_id", "left")
    return merged.select(
        *[
            F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in changed else F.col(c)
            for c in fact.columns
        ]
    )


# ---------------------------------------------------------------- patients


def upsert_patient_dimension(dim: DataFrame, updates: DataFrame, as_of: dt.date | Column) -> Split:
    """Apply patient change messages: newest valid message per patient wins.

    Messages with a null required value are rejected (the patient's previous
    valid message then wins).  Known patients keep their keys; new ones get
    new keys above the largest existing key.  Ages are recomputed at ``as_of``.
    """
    missing = None
    for c in PATIENT_REQUIRED:
        cond = F.col(c).isNull()
        missing = F.when(cond, F.lit(f"null {c}")) if missing is None else missing.when(cond, F.lit(f"null {c}"))
    tagged = updates.withColumn("reason", missing)
    rejected = tagged.where(F.col("reason").isNotNull())
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    attrs = ["patient_id", "mrn", "first_name", "last_name", "date_of_birth", "gender"]
    winners = latest_per_key(valid, ["patient_id"], ["updated_at"]).select(*attrs)

    base = dim.select("patient_key", *attrs)
    keys = base.select("patient_id", "patient_key")
    kept = base.join(winners.select("patient_id"), "patient_id", "left_anti")
    known = winners.join(keys, "patient_id")
    new = winners.join(keys.select("patient_id"), "patient_id", "left_anti")
    new_keyed = assign_surrogate_keys(new, ["patient_id"], "patient_key", prior=keys)
    merged = kept.unionByName(known.select("patient_key", *attrs)).unionByName(
        new_keyed.select("patient_key", *attrs)
    )
    return Split(with_age(merged, as_of).select(*PATIENT_COLUMNS), rejected)


# -------------------------------------------------------------- dimensions


def extend_dimensions(prior: Star, sources: dict[str, DataFrame], as_of: dt.date) -> Star:
    """Dimensions grown by members the sources now hold; known members keep keys and values.

    Existing members are left exactly as published (a full reload or
    :func:`upsert_patient_dimension` refreshes them); the calendar gains the
    days the new rows need.
    """
    s = sources

    def grow(prior_dim: DataFrame, fresh: DataFrame, natural: str) -> DataFrame:
        added = fresh.join(prior_dim.select(natural), natural, "left_anti")
        return prior_dim.unionByName(added.select(*prior_dim.columns))

    calendar = prior.dim_date.unionByName(
        D.extend_dim_date(prior.dim_date, s["encounters"], s["billing"], s["encounter_procedures"])
    )
    return prior.replace(
        dim_date=calendar,
        dim_patient=grow(prior.dim_patient, D.dim_patient(s["patients"], as_of, prior.dim_patient).rows, "patient_id"),
        dim_provider=grow(prior.dim_provider, D.dim_provider(s["providers"], prior.dim_provider).rows, "provider_id"),
        dim_specialty=grow(prior.dim_specialty, D.dim_specialty(s["specialties"], prior.dim_specialty).rows, "specialty_id"),
        dim_department=grow(prior.dim_department, D.dim_department(s["departments"], prior.dim_department).rows, "department_id"),
        dim_encounter_type=grow(
            prior.dim_encounter_type, D.dim_encounter_type(s["encounters"], prior.dim_encounter_type), "encounter_type_name"
        ),
        dim_diagnosis=grow(prior.dim_diagnosis, D.dim_diagnosis(s["diagnoses"], prior.dim_diagnosis).rows, "diagnosis_id"),
        dim_procedure=grow(prior.dim_procedure, D.dim_procedure(s["procedures"], prior.dim_procedure).rows, "procedure_id"),
    )


# ------------------------------------------------------------------- fact


def _scoped_children(sources: dict[str, DataFrame], ids: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(
        sources[t].join(ids, "encounter_id", "left_semi")
        for t in ("encounter_diagnoses", "encounter_procedures", "billing")
    )


def new_fact_rows(star: Star, sources: dict[str, DataFrame], candidates: DataFrame, stage: Stage = no_stage) -> DataFrame:
    """Fact rows for ``candidates`` encounters absent from ``star``'s fact, keyed after its largest key.

    ``star`` must already hold every dimension member the candidates need
    (see :func:`extend_dimensions`).  Which encounters are new is needed for
    each child table, and numbering reads the rows several times, so both are
    staged.
    """
    fresh = stage(candidates.join(star.fact_encounters.select("encounter_id"), "encounter_id", "left_anti"), "new_encounters")
    annotated = FX.annotate_encounters(
        fresh,
        sources["providers"],
        star.dim_patient,
        star.dim_provider,
        star.dim_specialty,
        star.dim_department,
        star.dim_encounter_type,
    )
    dx, px, bill = _scoped_children(sources, fresh.select("encounter_id"))
    rows = stage(FX.fact_rows(annotated, dx, px, bill), "unnumbered_fact_rows")
    return FX.key_fact(rows, star.fact_encounters, all_new=True)


GROWING_DIMENSIONS = [
    "dim_date",
    "dim_patient",
    "dim_provider",
    "dim_specialty",
    "dim_department",
    "dim_encounter_type",
    "dim_diagnosis",
    "dim_procedure",
]


def load_new_encounters(
    prior: Star,
    sources: dict[str, DataFrame],
    last_run: dt.datetime | dt.date,
    as_of: dt.date,
    stage: Stage = no_stage,
) -> tuple[Star, DataFrame]:
    """Fact rows for encounters starting at or after ``last_run`` that the fact lacks.

    Dimensions and the calendar are extended first; returns the extended
    star (fact still the prior one) and the rows to append.
    """
    since = F.lit(last_run).cast("timestamp_ntz")
    return add_encounters(prior, sources, sources["encounters"].where(F.col("encounter_date") >= since), as_of, stage)


def add_encounters(
    prior: Star, sources: dict[str, DataFrame], candidates: DataFrame, as_of: dt.date, stage: Stage = no_stage
) -> tuple[Star, DataFrame]:
    """The star with extended dimensions, and fact rows for the ``candidates`` that its fact lacks."""
    grown = extend_dimensions(prior, sources, as_of)
    star = grown.replace(**{d: stage(getattr(grown, d), d) for d in GROWING_DIMENSIONS})
    return star, stage(new_fact_rows(star, sources, candidates, stage), "new_fact_rows")


def arrived_by(sources: dict[str, DataFrame], arrivals: DataFrame, day: dt.date) -> dict[str, DataFrame]:
    """Sources as they had arrived before ``day``.

    Encounters without an arrival time were always there, and so were claims
    without a date; links come with their encounter.
    """
    later = arrivals.where(~F.coalesce(F.col("arrived_at") < F.lit(day).cast("timestamp_ntz"), F.lit(False))).select("encounter_id")
    out = {t: df.join(later, "encounter_id", "left_anti") if t.startswith("encounter") else df for t, df in sources.items()}
    out["billing"] = sources["billing"].where(F.col("claim_date").isNull() | (F.col("claim_date") < F.lit(day)))
    return out


def fact_month_plan(
    prior: Star, sources: dict[str, DataFrame], last_run: dt.datetime | dt.date, run_date: dt.date, days: int, as_of: dt.date, stage: Stage = no_stage
) -> DataFrame:
    """The fact months that :func:`nightly_refresh` would rewrite, with the rows there are, recomputed and added."""
    added = load_new_encounters(prior, sources, last_run, as_of, stage)[1]
    counted = [
        (prior.fact_encounters, "prior_rows"),
        (window_rows(prior.fact_encounters, run_date, days), "recomputed_rows"),
        (added, "added_rows"),
    ]
    names = [name for _, name in counted]
    parts = [rows.select("encounter_date_key", *[F.lit(int(n == name)).alias(n) for n in names]) for rows, name in counted]
    return (
        parts[0].unionByName(parts[1]).unionByName(parts[2])
        .groupBy(month_start(key_to_date("encounter_date_key")).alias("month_start"))
        .agg(*[F.sum(n).cast("long").alias(n) for n in names])
        .where(F.col("recomputed_rows") + F.col("added_rows") > 0)
    )


def recompute_fact_rows(fact_rows: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """The given fact rows with every measure recomputed from the current sources.

    Keys (fact and dimension) are kept.  A row whose encounter has left the
    source keeps its values.
    """
    ids = fact_rows.select("encounter_id")
    enc = sources["encounters"].join(ids, "encounter_id", "left_semi").select(
        "encounter_id", "encounter_date", "discharge_date"
    )
    dx, px, bill = _scoped_children(sources, ids)
    measures = FX.with_measures(enc, dx, px, bill, carry=[])
    keys = [c for c in FACT_COLUMNS if c not in FX.MEASURE_COLUMNS]
    fresh = fact_rows.select(*keys).join(measures, "encounter_id")
    stale = fact_rows.join(enc.select("encounter_id"), "encounter_id", "left_anti")
    return fresh.select(*FACT_COLUMNS).unionByName(stale.select(*FACT_COLUMNS))


def window_rows(fact: DataFrame, run_date: dt.date, days: int) -> DataFrame:
    """Fact rows whose encounter day lies in [run_date - days, run_date].

    Date keys sort as dates do, so files outside the window are skipped by their statistics.
    """
    first, last = (int(day.strftime("%Y%m%d")) for day in (run_date - dt.timedelta(days=days), run_date))
    return fact.where(F.col("encounter_date_key").between(first, last))


def reprocess_window(prior: Star, sources: dict[str, DataFrame], run_date: dt.date, days: int = 30) -> DataFrame:
    """Recomputed fact rows of encounters in the trailing window; keys unchanged."""
    return recompute_fact_rows(window_rows(prior.fact_encounters, run_date, days), sources)


class NightlyResult(NamedTuple):
    star: Star
    added: DataFrame
    recomputed: DataFrame
    links: "BridgeLinks"


def nightly_refresh(
    prior: Star,
    sources: dict[str, DataFrame],
    last_run: dt.datetime | dt.date,
    run_date: dt.date,
    days: int = 30,
    as_of: dt.date | None = None,
    stage: Stage = no_stage,
) -> NightlyResult:
    """Append new encounters, then recompute the trailing window of prior rows.

    Returns the star after the run: extended dimensions, the new fact,
    bridges with the links of added and recomputed encounters inserted if
    absent, and the pair aggregate adjusted accordingly.
    """
    as_of = as_of or run_date
    star, added = load_new_encounters(prior, sources, last_run, as_of, stage)
    recomputed = stage(reprocess_window(prior, sources, run_date, days), "recomputed_fact_rows")
    changed_ids = recomputed.select("encounter_id")
    fact = (
        prior.fact_encounters.join(changed_ids, "encounter_id", "left_anti")
        .unionByName(recomputed)
        .unionByName(added)
    )
    star = star.replace(fact_encounters=fact)
    touched = added.select("encounter_id").unionByName(changed_ids)
    links = stage_links(new_bridge_links(star, sources, touched), stage)
    star = apply_bridge_links(star, links)
    return NightlyResult(star.replace(fact_diag_proc_pairs=stage(star.fact_diag_proc_pairs, "pairs")), added, recomputed, links)


# --------------------------------------------------------- reference tables


#: Reference tables, with the feed of their changes and their id.
REFERENCES = {
    "specialties": ("specialty_updates", "specialty_id"),
    "departments": ("department_updates", "department_id"),
    "providers": ("provider_updates", "provider_id"),
}


class ReferenceUpdates(NamedTuple):
    star: Star
    touched: DataFrame
    rows: DataFrame
    links: "BridgeLinks"
    rejected: dict[str, DataFrame]


def changed_references(
    sources: dict[str, DataFrame], feeds: dict[str, DataFrame], stage: Stage = no_stage
) -> tuple[dict[str, DataFrame], dict[str, DataFrame], dict[str, DataFrame]]:
    """The sources after changes of specialties, departments and providers, the rows taken over, and the messages rejected."""
    current, latest, rejected = dict(sources), {}, {}
    for table, (feed, key) in REFERENCES.items():
        valid, rejected[feed] = D.split(feeds[feed], D.unloadable(table))
        latest[table] = stage(latest_per_key(valid, [key], ["updated_at"]).select(*sources[table].columns), f"latest_{table}")
        current[table] = sources[table].join(latest[table].select(key), key, "left_anti").select(*sources[table].columns).unionByName(latest[table])
    return current, latest, rejected


def apply_reference_updates(
    prior: Star, sources: dict[str, DataFrame], feeds: dict[str, DataFrame], stage: Stage = no_stage
) -> ReferenceUpdates:
    """The star after changes of specialties, departments and providers.

    Of each id the newest message that its dimension can load replaces the
    source row, or adds it; the others are rejected with a reason.  Encounters
    are resolved anew where that can change: those of changed providers, and
    those that a new specialty or department lets in.
    """
    current, latest, rejected = changed_references(sources, feeds, stage)
    star = prior.replace(
        dim_specialty=stage(D.dim_specialty(current["specialties"], prior.dim_specialty).rows, "dim_specialty"),
        dim_department=stage(D.dim_department(current["departments"], prior.dim_department).rows, "dim_department"),
        dim_provider=stage(D.dim_provider(current["providers"], prior.dim_provider).rows, "dim_provider"),
    )
    new_specialties = latest["specialties"].join(prior.dim_specialty, "specialty_id", "left_anti").select("specialty_id")
    new_departments = latest["departments"].join(prior.dim_department, "department_id", "left_anti").select("department_id")
    providers = latest["providers"].select("provider_id").unionByName(
        current["providers"].join(new_specialties, "specialty_id", "left_semi").select("provider_id"))
    encounters = sources["encounters"]
    touched = stage(
        encounters.join(providers, "provider_id", "left_semi").select("encounter_id")
        .unionByName(encounters.join(new_departments, "department_id", "left_semi").select("encounter_id")).distinct(), "touched")
    annotated = FX.annotate_encounters(
        encounters.join(touched, "encounter_id", "left_semi"), current["providers"], star.dim_patient, star.dim_provider,
        star.dim_specialty, star.dim_department, star.dim_encounter_type)
    rows = stage(FX.key_fact(FX.fact_rows(annotated, *_scoped_children(sources, touched)), prior.fact_encounters), "fact_rows")
    fact = prior.fact_encounters.join(touched, "encounter_id", "left_anti").unionByName(rows)
    links, pairs = rebuild_encounter_bridges(star.replace(fact_encounters=rows), sources, touched, stage)
    return ReferenceUpdates(star.replace(fact_encounters=fact, fact_diag_proc_pairs=pairs), touched, rows, links, rejected)


class CodeUpdates(NamedTuple):
    star: Star
    links: "BridgeLinks"
    rejected: dict[str, DataFrame]


def apply_code_updates(prior: Star, sources: dict[str, DataFrame], codes: dict[str, DataFrame], stage: Stage = no_stage) -> CodeUpdates:
    """The star after a revision of the diagnosis and procedure code lists.

    A revised row that its dimension can load replaces the member of its id,
    which keeps its key, or adds one; the others are rejected with a reason.
    Only links to added codes are looked up.
    """
    dims, current, rejected = {}, dict(sources), {}
    for table, dim, key, load, links in (
        ("diagnoses", "dim_diagnosis", "diagnosis_id", D.dim_diagnosis, "encounter_diagnoses"),
        ("procedures", "dim_procedure", "procedure_id", D.dim_procedure, "encounter_procedures"),
    ):
        old = getattr(prior, dim)
        revised = load(codes[table], old)
        rejected[table] = revised.rejected
        kept = old.join(revised.rows.select(key), key, "left_anti").select(*old.columns)
        dims[dim] = stage(kept.unionByName(revised.rows), dim)
        added = dims[dim].join(old.select(key), key, "left_anti").select(key)
        current[links] = sources[links].join(added, key, "left_semi")
    star = prior.replace(**dims)
    links = stage_links(new_bridge_links(star, current), stage)
    return CodeUpdates(apply_bridge_links(star, links), links, rejected)


# ----------------------------------------------------------------- bridges


class BridgeLinks(NamedTuple):
    diagnoses: DataFrame
    procedures: DataFrame


def new_bridge_links(star: Star, sources: dict[str, DataFrame], encounter_ids: DataFrame | None = None) -> BridgeLinks:
    """Bridge rows the current links add to ``star`` (pairs already bridged are skipped).

    With ``encounter_ids`` only links of those encounters are considered.
    """
    dx_links = sources["encounter_diagnoses"]
    px_links = sources["encounter_procedures"]
    if encounter_ids is not None:
        dx_links = dx_links.join(encounter_ids, "encounter_id", "left_semi")
        px_links = px_links.join(encounter_ids, "encounter_id", "left_semi")
    dx_links = dx_links.join(
        star.bridge_encounter_diagnoses.select("encounter_id", "diagnosis_id"),
        ["encounter_id", "diagnosis_id"],
        "left_anti",
    )
    px_links = px_links.join(
        star.bridge_encounter_procedures.select("encounter_id", "procedure_id"),
        ["encounter_id", "procedure_id"],
        "left_anti",
    )
    dx = FX.bridge_encounter_diagnoses(dx_links, star.fact_encounters, star.dim_diagnosis).rows
    px = FX.bridge_encounter_procedures(px_links, star.fact_encounters, star.dim_procedure)
    return BridgeLinks(dx, px)


def stage_links(links: BridgeLinks, stage: Stage) -> BridgeLinks:
    return BridgeLinks(stage(links.diagnoses, "bridge_diagnoses"), stage(links.procedures, "bridge_procedures"))


def _pair_counts(dx: DataFrame, px: DataFrame) -> DataFrame:
    return (
        dx.select("encounter_id", "diagnosis_id", "diagnosis_key")
        .join(px.select("encounter_id", "procedure_id", "procedure_key"), "encounter_id")
        .groupBy("diagnosis_id", "procedure_id", "diagnosis_key", "procedure_key")
        .agg(F.count(F.lit(1)).alias("encounter_count"))
    )


def _adjust_pairs(pairs: DataFrame, plus: DataFrame | None, minus: DataFrame | None) -> DataFrame:
    """Pairs with counts added and subtracted; pairs left with no encounter disappear."""
    keys = ["diagnosis_id", "procedure_id", "diagnosis_key", "procedure_key"]
    parts = [pairs.select(*keys, "encounter_count")]
    if plus is not None:
        parts.append(plus.select(*keys, "encounter_count"))
    if minus is not None:
        parts.append(minus.select(*keys, (-F.col("encounter_count")).alias("encounter_count")))
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    return (
        merged.groupBy(*keys)
        .agg(F.sum("encounter_count").cast("long").alias("encounter_count"))
        .where(F.col("encounter_count") > 0)
        .select("diagnosis_id", "procedure_id", "encounter_count", "diagnosis_key", "procedure_key")
    )


def apply_bridge_links(star: Star, links: BridgeLinks) -> Star:
    """Append new bridge rows and adjust the pair aggregate by what they add.

    New combinations are (new diagnosis × every procedure of the encounter)
    plus (old diagnosis × new procedure); only encounters with new links are
    joined.
    """
    touched = links.diagnoses.select("encounter_id").unionByName(
        links.procedures.select("encounter_id")
    ).distinct()
    old_dx = star.bridge_encounter_diagnoses.join(touched, "encounter_id", "left_semi")
    old_px = star.bridge_encounter_procedures.join(touched, "encounter_id", "left_semi")
    plus = _pair_counts(links.diagnoses, old_px.unionByName(links.procedures)).unionByName(
        _pair_counts(old_dx, links.procedures)
    )
    return star.replace(
        bridge_encounter_diagnoses=star.bridge_encounter_diagnoses.unionByName(links.diagnoses),
        bridge_encounter_procedures=star.bridge_encounter_procedures.unionByName(links.procedures),
        fact_diag_proc_pairs=_adjust_pairs(star.fact_diag_proc_pairs, plus, None),
    )


def bridge_links_report(links: BridgeLinks) -> DataFrame:
    """Added bridge rows in natural ids: kind, encounter, item, sequence or date key."""
    dx = links.diagnoses.select(
        F.lit("diagnosis").alias("kind"),
        "encounter_id",
        F.col("diagnosis_id").alias("item_id"),
        "diagnosis_sequence",
        F.lit(None).cast("int").alias("procedure_date_key"),
    )
    px = links.procedures.select(
        F.lit("procedure").alias("kind"),
        "encounter_id",
        F.col("procedure_id").alias("item_id"),
        F.lit(None).cast("int").alias("diagnosis_sequence"),
        "procedure_date_key",
    )
    return dx.unionByName(px)


def rebuild_encounter_bridges(
    star: Star, sources: dict[str, DataFrame], encounter_ids: DataFrame, stage: Stage = no_stage
) -> tuple[BridgeLinks, DataFrame]:
    """Bridge rows of the given encounters rebuilt from all current links, and the adjusted pairs.

    Used where the bridges must equal their full-load definition (values of
    the lowest link id overall), whatever order the links arrived in.  The
    returned rows replace every bridge row of those encounters; the pairs are
    counted from them as staged.
    """
    old_dx = star.bridge_encounter_diagnoses.join(encounter_ids, "encounter_id", "left_semi")
    old_px = star.bridge_encounter_procedures.join(encounter_ids, "encounter_id", "left_semi")
    fact = star.fact_encounters.join(encounter_ids, "encounter_id", "left_semi")
    links = stage_links(_links_of(star, fact, sources), stage)
    pairs = _adjust_pairs(star.fact_diag_proc_pairs, _pair_counts(*links), _pair_counts(old_dx, old_px))
    return links, pairs


def _links_of(star: Star, fact: DataFrame, sources: dict[str, DataFrame]) -> BridgeLinks:
    """Every bridge row of the given fact rows."""
    return BridgeLinks(
        FX.bridge_encounter_diagnoses(sources["encounter_diagnoses"], fact, star.dim_diagnosis).rows,
        FX.bridge_encounter_procedures(sources["encounter_procedures"], fact, star.dim_procedure),
    )


def added_bridge_links(
    star: Star, sources: dict[str, DataFrame], added: DataFrame, stage: Stage = no_stage
) -> tuple[BridgeLinks, DataFrame]:
    """Bridge rows of fact rows that ``star`` lacks, and the pairs with them counted.

    Such encounters have no bridge rows yet, so the bridges aren't read.
    """
    links = stage_links(_links_of(star, added, sources), stage)
    return links, _adjust_pairs(star.fact_diag_proc_pairs, _pair_counts(*links), None)


# ----------------------------------------------------------------- deletes


def delete_encounters(star: Star, encounter_ids: DataFrame) -> Star:
    """Remove fact rows of the given encounters with their bridge rows; adjust the pairs.

    Ids absent from the fact are ignored; deleting twice equals deleting once.
    """
    ids = encounter_ids.select("encounter_id").distinct()
    gone_dx = star.bridge_encounter_diagnoses.join(ids, "encounter_id", "left_semi")
    gone_px = star.bridge_encounter_procedures.join(ids, "encounter_id", "left_semi")
    return star.replace(
        fact_encounters=star.fact_encounters.join(ids, "encounter_id", "left_anti"),
        bridge_encounter_diagnoses=star.bridge_encounter_diagnoses.join(ids, "encounter_id", "left_anti"),
        bridge_encounter_procedures=star.bridge_encounter_procedures.join(ids, "encounter_id", "left_anti"),
        fact_diag_proc_pairs=_adjust_pairs(star.fact_diag_proc_pairs, None, _pair_counts(gone_dx, gone_px)),
    )
