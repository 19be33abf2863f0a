"""Laws of the incremental jobs on the small tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardhouse.plans import refresh as RF
from tests.conftest import loaded
from wardhouse.sources.io import read_all, read_sources
from wardhouse.sources.schemas import FACT_COLUMNS, SOURCE_SCHEMAS

CUT = dt.datetime(2024, 7, 1)


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def feeds(spark, tiny):
    return read_all(spark, tiny)


@pytest.fixture(scope="module")
def sources(feeds):
    return {k: feeds[k] for k in SOURCE_SCHEMAS}


def _cut(src):
    enc = src["encounters"].where(F.col("encounter_date") < F.lit(CUT))
    ids = enc.select("encounter_id")
    out = dict(src)
    out["encounters"] = enc
    out["encounter_diagnoses"] = src["encounter_diagnoses"].join(ids, "encounter_id", "left_semi")
    out["encounter_procedures"] = src["encounter_procedures"].join(ids, "encounter_id", "left_semi")
    out["billing"] = src["billing"].where(F.col("claim_date") < F.lit(CUT.date()))
    return out


def test_wide_window_equals_full_load(spark, sources):
    prior = loaded(spark, _cut(sources))
    full = loaded(spark, sources).fact_encounters.join(prior.fact_encounters.select("encounter_id"), "encounter_id", "left_semi")
    redone = RF.reprocess_window(prior, sources, dt.date(2030, 1, 1), 365 * 40)
    measures = ["encounter_id", "diagnosis_count", "procedure_count", "total_claim_amount", "total_allowed_amount",
                "length_of_stay_days", "has_billing", "discharge_date_key"]
    assert _rows(redone, measures) == _rows(full, measures)
    keys = ["encounter_id", "fact_encounter_key", "patient_key"]
    assert _rows(redone, keys) == _rows(prior.fact_encounters, keys)


def test_new_encounters_complete_the_fact(spark, sources):
    prior = loaded(spark, _cut(sources))
    star, added = RF.load_new_encounters(prior, sources, CUT, dt.date(2025, 1, 1))
    full = loaded(spark, sources).fact_encounters
    new_ids = full.join(prior.fact_encounters.select("encounter_id"), "encounter_id", "left_anti")
    measures = [c for c in FACT_COLUMNS if not c.endswith("_key") or c.endswith("date_key")]
    assert _rows(added, measures) == _rows(new_ids, measures)
    prior_max = prior.fact_encounters.agg(F.max("fact_encounter_key")).first()[0]
    assert added.agg(F.min("fact_encounter_key")).first()[0] > prior_max


def test_delete_twice_equals_once(spark, sources):
    star = loaded(spark, sources)
    ids = sources["encounters"].where(F.month("encounter_date") == 6).select("encounter_id")
    once = RF.delete_encounters(star, ids)
    twice = RF.delete_encounters(once, ids)
    cols = ["diagnosis_id", "procedure_id", "encounter_count"]
    assert _rows(once.fact_diag_proc_pairs, cols) == _rows(twice.fact_diag_proc_pairs, cols)
    rebuilt = loaded(spark, sources)
    remaining = rebuilt.bridge_encounter_diagnoses.join(ids, "encounter_id", "left_anti")
    from wardhouse.plans.facts import fact_diag_proc_pairs

    expect = fact_diag_proc_pairs(remaining, rebuilt.bridge_encounter_procedures.join(ids, "encounter_id", "left_anti"))
    assert _rows(once.fact_diag_proc_pairs, cols) == _rows(expect, cols)
    assert _rows(RF.delete_encounters(star, ids.limit(0)).fact_diag_proc_pairs, cols) == _rows(star.fact_diag_proc_pairs, cols)


def test_appended_links_complete_the_bridges(spark, sources):
    old = dict(sources)
    dx_mid = sources["encounter_diagnoses"].agg(F.expr("(min(encounter_diagnosis_id) + max(encounter_diagnosis_id)) div 2")).first()[0]
    px_mid = sources["encounter_procedures"].agg(F.expr("(min(encounter_procedure_id) + max(encounter_procedure_id)) div 2")).first()[0]
    old["encounter_diagnoses"] = sources["encounter_diagnoses"].where(F.col("encounter_diagnosis_id") <= dx_mid)
    old["encounter_procedures"] = sources["encounter_procedures"].where(F.col("encounter_procedure_id") <= px_mid)
    prior = loaded(spark, old)
    links = RF.new_bridge_links(prior, sources)
    after = RF.apply_bridge_links(prior, links)
    full = loaded(spark, sources)
    pair_cols = ["diagnosis_id", "procedure_id", "encounter_count"]
    assert _rows(after.fact_diag_proc_pairs, pair_cols) == _rows(full.fact_diag_proc_pairs, pair_cols)
    assert after.bridge_encounter_diagnoses.count() == full.bridge_encounter_diagnoses.count()
    again = RF.new_bridge_links(after, sources)
    assert again.diagnoses.count() == 0 and again.procedures.count() == 0


def test_claims_feeds_are_idempotent(feeds):
    billing, late = feeds["billing"], feeds["late_claims"]
    once = RF.insert_new_claims(billing, late)
    assert once.groupBy("billing_id").count().where("count > 1").count() == 0
    assert _rows(RF.insert_new_claims(once, late), once.columns) == _rows(once, once.columns)
    eff = RF.effective_claims(billing, late)
    assert _rows(RF.effective_claims(eff, late), eff.columns) == _rows(eff, eff.columns)


def test_patient_upsert_replay_and_order(spark, feeds):
    dim = loaded(spark, {k: feeds[k] for k in SOURCE_SCHEMAS}).dim_patient
    updates = feeds["patient_updates"]
    once = RF.upsert_patient_dimension(dim, updates, dt.date(2025, 1, 1)).rows
    again = RF.upsert_patient_dimension(once, updates, dt.date(2025, 1, 1)).rows
    shuffled = RF.upsert_patient_dimension(dim, updates.orderBy(F.rand(3)).repartition(5), dt.date(2025, 1, 1)).rows
    assert _rows(again, again.columns) == _rows(once, once.columns) == _rows(shuffled, shuffled.columns)
    known = dim.select("patient_id", "patient_key")
    assert _rows(once.join(known, ["patient_id", "patient_key"], "left_semi"), ["patient_id"]) == _rows(known, ["patient_id"])


def test_nightly_rerun_and_late_claims_replay_change_nothing(spark, feeds, sources):
    import tempfile

    from wardhouse.plans import maintain
    from wardhouse.plans.star import load_star_full, read_star
    from wardhouse.sources.io import Warehouse

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wardhouse-nightly-"))
    load_star_full(_cut(sources), wh)
    run_date = dt.date(2024, 7, 15)
    first = rows_of(maintain.publish_nightly(wh, sources, CUT, run_date, 30))
    second = rows_of(maintain.publish_nightly(wh, sources, CUT, run_date, 30))
    assert first == second
    star = read_star(wh)
    for name in ("bridge_encounter_diagnoses", "bridge_encounter_procedures", "fact_diag_proc_pairs"):
        df = getattr(star, name)
        assert df.count() == df.distinct().count(), name

    once = rows_of(maintain.publish_late_billing(wh, feeds["billing"], feeds["late_claims"]))
    twice = rows_of(maintain.publish_late_billing(wh, feeds["billing"], feeds["late_claims"]))
    assert once == twice
    assert rows_of(read_star(wh).fact_encounters) == rows_of(read_star(wh).fact_encounters.distinct())


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_two_arrival_runs_equal_a_full_load(spark, tiny, sources):
    import tempfile

    from wardhouse.plans import maintain
    from wardhouse.plans.star import load_star_full, read_star
    from wardhouse.sources.io import Warehouse, read_table

    arrivals = read_table(spark, tiny, "encounter_arrivals")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wardhouse-arrivals-"))
    first, last = dt.date(2024, 10, 1), dt.date(2025, 1, 1)
    load_star_full(RF.arrived_by(sources, arrivals, first), wh, high_water=first)
    fact = [maintain.publish_arrivals(wh, sources, arrivals, day) for day in (dt.date(2024, 11, 1), last)][-1]
    assert maintain.stored_high_water(wh) == dt.datetime(2025, 1, 1)
    measures = [c for c in FACT_COLUMNS if not c.endswith("_key") or c.endswith("date_key")]
    full, now = loaded(spark, RF.arrived_by(sources, arrivals, last)), read_star(wh)
    assert _rows(fact, measures) == _rows(full.fact_encounters, measures)
    assert rows_of(now.dim_date) == rows_of(full.dim_date)
    for table, columns in (("fact_diag_proc_pairs", ["diagnosis_id", "procedure_id", "encounter_count"]), ("bridge_encounter_diagnoses", ["encounter_id", "diagnosis_id", "diagnosis_sequence"]),
                           ("bridge_encounter_procedures", ["encounter_id", "procedure_id", "procedure_date_key"])):
        assert _rows(getattr(now, table), columns) == _rows(getattr(full, table), columns)


def test_reference_updates_equal_a_full_load(spark, sources):
    import tempfile

    from wardhouse.plans import maintain
    from wardhouse.plans import reports as R
    from wardhouse.plans.star import load_star_full
    from wardhouse.sources.io import Warehouse
    from wardhouse.sources.schemas import CHANGE_SCHEMAS

    provider = sources["providers"].orderBy("provider_id").first()
    late, early = dt.datetime(2025, 2, 2), dt.datetime(2025, 2, 1)
    # Made-up changes: a provider moves to a new specialty; its newest message lacks a name and is refused.
    messages = {
        "specialty_updates": [(9001, "Sleep Medicine", "SLP", early)],
        "department_updates": [],
        "provider_updates": [(provider["provider_id"], "Ann", "New", "MD", 9001, provider["department_id"], early),
                             (provider["provider_id"], None, "Newer", "MD", 9001, provider["department_id"], late)],
    }
    feeds = {name: spark.createDataFrame(rows, CHANGE_SCHEMAS[name]) for name, rows in messages.items()}
    changed = dict(sources)
    changed["specialties"] = sources["specialties"].unionByName(feeds["specialty_updates"].drop("updated_at"))
    changed["providers"] = sources["providers"].where(F.col("provider_id") != provider["provider_id"]).unionByName(
        feeds["provider_updates"].where("first_name is not null").drop("updated_at"))
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wardhouse-references-"))
    load_star_full(sources, wh)
    got = maintain.publish_reference_updates(wh, sources, feeds)
    want = R.encounter_references(loaded(spark, changed))
    assert _rows(got, got.columns) == _rows(want, got.columns)
    assert [r["reason"] for r in wh.read("_quarantine_provider_updates").collect()] == ["null first_name"]
