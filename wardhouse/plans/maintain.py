"""Maintenance jobs over a published warehouse.

Each job reads the current version, computes the change with
:mod:`wardhouse.plans.refresh`, stages the results it reuses, writes only
what changed (touched fact months, appended bridge folders, replaced small
tables) and publishes one new version.  Running a job again with the same
inputs publishes the same content.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.rows import rows_of_keys
from wardhouse.plans import derived
from wardhouse.plans import dimensions as D
from wardhouse.plans import refresh as RF
from wardhouse.plans.publish import publish_changes
from wardhouse.plans import reports as R
from wardhouse.plans.star import DEFAULT_AS_OF, HIGH_WATER, Star, fact_window, high_water_mark, read_star
from wardhouse.sources.io import Warehouse
from wardhouse.sources.schemas import FACT_COLUMNS


def stored_high_water(warehouse: Warehouse) -> dt.datetime:
    """Up to when the last successful run loaded everything."""
    return warehouse.read(HIGH_WATER).agg(F.max("high_water")).first()[0]


def _publish_added(
    warehouse: Warehouse, star: Star, sources: dict[str, DataFrame], added: DataFrame, recomputed: DataFrame | None, mark: DataFrame
) -> str:
    """Publish ``added`` fact rows with their bridge links and pairs, the grown dimensions and recomputed rows."""
    links, pairs = RF.added_bridge_links(star, sources, added, warehouse.stage)
    return publish_changes(
        warehouse,
        replaced={**{d: getattr(star, d) for d in RF.GROWING_DIMENSIONS}, "fact_diag_proc_pairs": pairs},
        appended={"bridge_encounter_diagnoses": links.diagnoses, "bridge_encounter_procedures": links.procedures},
        fact_upserts=added if recomputed is None else added.unionByName(recomputed),
        extra={HIGH_WATER: mark},
    )


def publish_new_encounters(
    warehouse: Warehouse,
    sources: dict[str, DataFrame],
    last_run: dt.datetime,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Append encounters that started at or after ``last_run``; returns the appended fact rows.

    Missing dimension members and calendar days are added first, the new
    encounters' bridge links are inserted and the pair aggregate adjusted.
    The new high-water mark is the latest encounter start in the sources, but never in the future.
    """
    prior = read_star(warehouse)
    star, added = RF.load_new_encounters(prior, sources, last_run, as_of, warehouse.stage)
    now = F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz")
    mark = sources["encounters"].agg(F.least(F.max("encounter_date"), now).alias("high_water"))
    version = _publish_added(warehouse, star, sources, added, None, mark)
    return read_star(warehouse, version).fact_encounters.join(
        prior.fact_encounters.select("encounter_id"), "encounter_id", "left_anti"
    )


def publish_reprocess_window(
    warehouse: Warehouse, sources: dict[str, DataFrame], run_date: dt.date, days: int = 30
) -> DataFrame:
    """Recompute the fact rows of the trailing window; returns them as published.

    The calendar is extended first; only the months of the window are read and rewritten.
    """
    prior = read_star(warehouse)
    calendar = prior.dim_date.unionByName(
        D.extend_dim_date(prior.dim_date, sources["encounters"], sources["billing"], sources["encounter_procedures"])
    )
    window = fact_window(warehouse, run_date - dt.timedelta(days=days), run_date)
    recomputed = warehouse.stage(RF.recompute_fact_rows(window, sources), "recomputed_fact_rows")
    version = publish_changes(warehouse, replaced={"dim_date": calendar}, fact_upserts=recomputed)
    published = read_star(warehouse, version).fact_encounters
    return published.join(recomputed.select("encounter_id"), "encounter_id", "left_semi")


def publish_nightly(
    warehouse: Warehouse,
    sources: dict[str, DataFrame],
    last_run: dt.datetime,
    run_date: dt.date,
    days: int = 30,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """The nightly run: new encounters, then the trailing window; returns the fact after the run.

    Records the run date as the new high-water mark.  Rerunning the same day
    publishes the same fact, since the window is recomputed from the sources
    and new encounters are those the fact still lacks.
    """
    prior = read_star(warehouse)
    result = RF.nightly_refresh(prior, sources, last_run, run_date, days, as_of, warehouse.stage)
    star = result.star
    version = publish_changes(
        warehouse,
        replaced={**{d: getattr(star, d) for d in RF.GROWING_DIMENSIONS}, "fact_diag_proc_pairs": star.fact_diag_proc_pairs},
        appended={
            "bridge_encounter_diagnoses": result.links.diagnoses,
            "bridge_encounter_procedures": result.links.procedures,
        },
        fact_upserts=result.added.unionByName(result.recomputed),
        extra={HIGH_WATER: high_water_mark(warehouse, dt.datetime.combine(run_date, dt.time()))},
    )
    return read_star(warehouse, version).fact_encounters


def publish_late_billing(warehouse: Warehouse, billing: DataFrame, late_claims: DataFrame) -> DataFrame:
    """Apply the late claims feed: refreshed totals of touched fact rows, effective claims as billing.

    Returns the refreshed rows (encounter_id, totals, has_billing) as published.
    """
    prior = read_star(warehouse)
    updates = warehouse.stage(RF.apply_late_billing(prior.fact_encounters, billing, late_claims), "late_totals")
    changed = RF.replace_columns(
        rows_of_keys(prior.fact_encounters, updates, "encounter_id"), updates
    ).select(*FACT_COLUMNS)
    effective = RF.effective_claims(billing, late_claims)
    version = publish_changes(warehouse, fact_upserts=changed, extra={"billing": effective})
    published = read_star(warehouse, version).fact_encounters
    return published.join(updates.select("encounter_id"), "encounter_id", "left_semi").select(
        "encounter_id", "total_claim_amount", "total_allowed_amount", "has_billing"
    )


def publish_bridge_links(warehouse: Warehouse, sources: dict[str, DataFrame]) -> DataFrame:
    """Insert newly arrived links into the bridges if absent; returns the added rows in natural ids."""
    prior = read_star(warehouse)
    links = RF.stage_links(RF.new_bridge_links(prior, sources), warehouse.stage)
    grown = RF.apply_bridge_links(prior, links)
    publish_changes(
        warehouse,
        replaced={"fact_diag_proc_pairs": grown.fact_diag_proc_pairs},
        appended={"bridge_encounter_diagnoses": links.diagnoses, "bridge_encounter_procedures": links.procedures},
    )
    return RF.bridge_links_report(links)


def publish_delete(warehouse: Warehouse, encounter_ids: DataFrame) -> DataFrame:
    """Delete encounters from fact and bridges, adjust pairs; returns the pairs in natural ids."""
    prior = read_star(warehouse)
    ids = warehouse.stage(encounter_ids.select("encounter_id").distinct(), "deleted_ids")
    after = RF.delete_encounters(prior, ids)
    version = publish_changes(
        warehouse,
        replaced={"fact_diag_proc_pairs": after.fact_diag_proc_pairs},
        fact_deletes=ids,
        month_rewrites={
            "bridge_encounter_diagnoses": (None, ids),
            "bridge_encounter_procedures": (None, ids),
        },
    )
    return read_star(warehouse, version).fact_diag_proc_pairs.select("diagnosis_id", "procedure_id", "encounter_count")


def publish_patient_updates(warehouse: Warehouse, updates: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Upsert patient change messages into the published patient dimension; returns it."""
    prior = read_star(warehouse)
    result = RF.upsert_patient_dimension(prior.dim_patient, updates, as_of)
    version = publish_changes(
        warehouse, replaced={"dim_patient": result.rows}, extra={"_quarantine_patient_updates": result.rejected}
    )
    return read_star(warehouse, version).dim_patient


def publish_arrivals(
    warehouse: Warehouse, sources: dict[str, DataFrame], arrivals: DataFrame, run_date: dt.date, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Take in what arrived from the stored high-water mark up to ``run_date``; returns the fact as published.

    Encounters that arrived since join the fact, however old they are, and
    those with claims since get new totals.  The run date becomes the new mark
    in the version that holds the changes, so a failed run leaves the old one.
    """
    prior = read_star(warehouse)
    last = stored_high_water(warehouse)
    since = F.lit(last).cast("timestamp_ntz")
    candidates = {**sources, "encounters": sources["encounters"].join(arrivals.where(F.col("arrived_at") >= since), "encounter_id", "left_semi")}
    current = RF.arrived_by(candidates, arrivals, run_date)
    # Only what arrived since is kept apart: the star already holds the members and days of everything before.
    arrived = warehouse.stage(current["encounters"], "arrived_encounters")
    new = {**current, "encounters": arrived, **{
        t: warehouse.stage(sources[t].join(arrived, "encounter_id", "left_semi"), f"arrived_{t}") for t in ("encounter_diagnoses", "encounter_procedures")}}
    star, added = RF.add_encounters(prior, new, arrived, as_of, warehouse.stage)
    billed = current["billing"].where(F.col("claim_date") >= F.lit(last.date())).select("encounter_id")
    billed_rows = warehouse.stage(prior.fact_encounters.join(billed, "encounter_id", "left_semi"), "billed_fact_rows")
    # Encounters of the fact have arrived, and their links with them.
    recomputed = warehouse.stage(RF.recompute_fact_rows(billed_rows, {**sources, "billing": current["billing"]}), "recomputed_fact_rows")
    mark = high_water_mark(warehouse, max(last, dt.datetime.combine(run_date, dt.time())))
    version = _publish_added(warehouse, star, new, added, recomputed, mark)
    return read_star(warehouse, version).fact_encounters


def publish_reference_updates(warehouse: Warehouse, sources: dict[str, DataFrame], feeds: dict[str, DataFrame]) -> DataFrame:
    """Apply changes of specialties, departments and providers; returns each fact row's references as published."""
    changes = RF.apply_reference_updates(read_star(warehouse), sources, feeds, warehouse.stage)
    star, touched = changes.star, changes.touched
    version = publish_changes(
        warehouse,
        replaced={t: getattr(star, t) for t in ("dim_specialty", "dim_department", "dim_provider", "fact_diag_proc_pairs")},
        fact_upserts=changes.rows,
        fact_deletes=touched,
        month_rewrites={
            "bridge_encounter_diagnoses": (changes.links.diagnoses, touched),
            "bridge_encounter_procedures": (changes.links.procedures, touched),
        },
        extra={f"_quarantine_{feed}": rows for feed, rows in changes.rejected.items()},
    )
    return R.encounter_references(read_star(warehouse, version))


def publish_patient_ages(warehouse: Warehouse, as_of: dt.date) -> DataFrame:
    """Rewrite the published patient dimension with ages at ``as_of``; returns it."""
    version = publish_changes(warehouse, replaced={"dim_patient": D.refresh_patient_ages(read_star(warehouse).dim_patient, as_of)})
    return read_star(warehouse, version).dim_patient


def publish_calendar(warehouse: Warehouse, sources: dict[str, DataFrame]) -> DataFrame:
    """Append the days that current rows need to the published calendar; returns those days."""
    prior = read_star(warehouse).dim_date
    added = warehouse.stage(D.extend_dim_date(prior, sources["encounters"], sources["billing"], sources["encounter_procedures"]), "days")
    publish_changes(warehouse, appended={"dim_date": added})
    return added


def publish_scorecard(warehouse: Warehouse) -> DataFrame:
    """Write the specialty scorecard of the published star as a table of the same version; returns it."""
    version = warehouse.current_version()
    return warehouse.attach(version, "specialty_scorecard", R.specialty_scorecard(read_star(warehouse, version)))


def publish_code_updates(warehouse: Warehouse, sources: dict[str, DataFrame], codes: dict[str, DataFrame]) -> DataFrame:
    """Apply revised diagnosis and procedure lists; returns the pairs with their codes as published."""
    changes = RF.apply_code_updates(read_star(warehouse), sources, codes, warehouse.stage)
    version = publish_changes(
        warehouse,
        replaced={t: getattr(changes.star, t) for t in ("dim_diagnosis", "dim_procedure", "fact_diag_proc_pairs")},
        appended={"bridge_encounter_diagnoses": changes.links.diagnoses, "bridge_encounter_procedures": changes.links.procedures},
        extra={f"_quarantine_revised_{table}": rows for table, rows in changes.rejected.items()},
    )
    return R.coded_pairs(read_star(warehouse, version))


def store_next_visits(warehouse: Warehouse) -> DataFrame:
    """Store the next visit of each inpatient stay with the published star; later changes keep it current."""
    version = warehouse.current_version()
    return warehouse.attach(version, derived.NEXT_VISITS, derived.next_visits(read_star(warehouse, version)))


def publish_summary(warehouse: Warehouse) -> DataFrame:
    """Store the monthly encounter summary with the published star and return all levels answered from it."""
    version = warehouse.current_version()
    return derived.summary_levels(warehouse.attach(version, derived.SUMMARY, derived.encounter_summary(read_star(warehouse, version))))
