"""Worked results on the hand-made clinic, covering each case where the two report forms differ."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.fixtures import AS_OF, clinic
from wardhouse.plans import reports as R
from wardhouse.plans.star import build_star


@pytest.fixture(scope="module")
def src(spark):
    return clinic(spark)


@pytest.fixture(scope="module")
def star(src):
    return build_star(src, AS_OF)


def test_ages_and_bands(star):
    got = {r["patient_id"]: (r["age_years"], r["age_group"]) for r in star.dim_patient.collect()}
    assert got == {1: (18, "18-34"), 2: (17, "0-17"), 3: (64, "50-64"), 4: (74, "65+"), 5: (35, "35-49")}


def test_calendar_spans_all_source_dates(star):
    days = star.dim_date.orderBy("date_key").collect()
    assert len(days) == 70
    assert days[0]["calendar_date"] == dt.date(2024, 1, 1)
    assert days[-1]["calendar_date"] == dt.date(2024, 3, 10)


def test_fact_measures(star):
    fact = {r["encounter_id"]: r for r in star.fact_encounters.collect()}
    assert sorted(fact) == [1, 2, 3, 4, 5, 6, 7, 8, 9]
    one = fact[1]
    assert (one["diagnosis_count"], one["procedure_count"]) == (3, 2)
    assert one["total_claim_amount"] == Decimal("1500.00")
    assert one["total_allowed_amount"] == Decimal("1050.50")
    stays = {e: fact[e]["length_of_stay_days"] for e in fact}
    assert stays == {1: 4, 2: 0, 3: 2, 4: 0, 5: 0, 6: 2, 7: 0, 8: 1, 9: 3}
    assert fact[6]["has_billing"] and fact[6]["total_allowed_amount"] == Decimal("0.00")


def test_bridges_keep_lowest_link(star):
    dx = star.bridge_encounter_diagnoses.collect()
    px = star.bridge_encounter_procedures.collect()
    assert len(dx) == 4 and len(px) == 4
    seq = {(r["encounter_id"], r["diagnosis_id"]): r["diagnosis_sequence"] for r in dx}
    assert seq[(1, 1)] == 1
    dates = {(r["encounter_id"], r["procedure_id"]): r["procedure_date_key"] for r in px}
    assert dates[(1, 2)] is None


def test_monthly_totals(src, star):
    oltp = R.oltp_monthly_encounters(src["encounters"], src["providers"], src["specialties"])
    assert sum(r["total_encounters"] for r in oltp.collect()) == 10
    assert sum(r["total_encounters"] for r in R.star_monthly_encounters(star).collect()) == 9


def test_top_pairs_by_code_and_by_id(src, star):
    oltp = R.oltp_top_pairs(src["encounter_diagnoses"], src["diagnoses"], src["encounter_procedures"], src["procedures"])
    assert [tuple(r) for r in oltp.collect()] == [
        ("I10", "93000", 3), ("E11", "93000", 1), ("E11", "99213", 1), ("I10", "99213", 1)
    ]
    by_id = [(r["icd10_code"], r["cpt_code"], r["encounter_count"]) for r in R.star_top_pairs(star).collect()]
    assert by_id == [("I10", "93000", 2), ("E11", "93000", 1), ("E11", "99213", 1), ("I10", "93000", 1), ("I10", "99213", 1)]


def test_readmission_both_forms(src, star):
    oltp = {r["specialty_name"]: (r["readmitted_in_30d"], r["inpatient_discharges"], r["readmission_rate"])
            for r in R.oltp_readmission_rate(src["encounters"], src["providers"], src["specialties"]).collect()}
    assert oltp == {"Neurology": (1, 2, Decimal("0.5000")), "Cardiology": (1, 3, Decimal("0.3333"))}
    star_form = {r["specialty_name"]: (r["readmissions"], r["inpatient_discharges"], r["readmission_rate"])
                 for r in R.star_readmission_rate(star).collect()}
    assert star_form == {"Neurology": (1, 1, Decimal("1.0000")), "Cardiology": (1, 2, Decimal("0.5000"))}


def test_readmission_flags_pick_first_return(src):
    flags = {r["encounter_id"]: r for r in R.inpatient_readmission_flags(src["encounters"]).collect()}
    assert flags[1]["readmitted"] and flags[1]["next_encounter_id"] == 2
    assert not flags[3]["readmitted"]
    assert not flags[5]["readmitted"] and flags[5]["next_encounter_id"] is None
    assert flags[6]["next_encounter_id"] == 7


def test_revenue_both_forms(src, star):
    oltp = {(r[0], r[1]): r[2] for r in R.oltp_revenue(src["billing"], src["encounters"], src["providers"], src["specialties"]).collect()}
    assert oltp == {
        ("2024-01", "Cardiology"): Decimal("890.00"),
        ("2024-02", "Cardiology"): Decimal("250.50"),
        ("2024-03", "Neurology"): None,
    }
    star_form = {(r[0], r[2], r[3]): r[4] for r in R.star_revenue(star).collect()}
    assert star_form == {(2024, "Jan", "Cardiology"): Decimal("1050.50"), (2024, "Jan", "Neurology"): Decimal("0.00")}
