"""Published versions: what is refused, what is stored with them, and how they differ."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import  rows
from tests.fixtures import AS_OF, clinic, ts
from wardhouse.plans import derived, maintain, quality
from wardhouse.plans import facts as FX
from wardhouse.plans import refresh as RF
from wardhouse.plans.publish import publish_changes
from wardhouse.operators.rows import rows_of_keys
from wardhouse.plans.star import CheckFailed, build_star, fact_window, load_star_full, read_star
from wardhouse.plans.versions import compare_versions
from wardhouse.sources.io import Warehouse, new_run_dir, read_sources


def warehouse_of(spark, sources, **more) -> Warehouse:
    warehouse = Warehouse(spark, new_run_dir(spark, "warehouse"))
    load_star_full(sources, warehouse, **more)
    return warehouse


@pytest.fixture(scope="module")
def loaded_clinic(spark):
    return warehouse_of(spark, clinic(spark), as_of=AS_OF)


@pytest.mark.parametrize("table, kept", [("dim_specialty", "specialty_id = 1"), ("dim_diagnosis", "false"), ("dim_date", "date_key < 20240301")])
def test_a_dimension_that_lost_used_members_is_not_published(loaded_clinic, table, kept):
    before = loaded_clinic.current_version()
    with pytest.raises(CheckFailed, match=table):
        publish_changes(loaded_clinic, replaced={table: loaded_clinic.read(table).where(kept)})
    assert loaded_clinic.current_version() == before
    assert all(r["dangling_rows"] == 0 for r in quality.star_references(read_star(loaded_clinic)).collect())


def test_rows_with_long_strings_are_loaded_and_copied_to_quarantine(spark):
    sources = clinic(spark)
    name = "A made-up name " * 20
    sources["specialties"] = sources["specialties"].withColumn("specialty_name", F.when(F.col("specialty_id") == 2, name).otherwise(F.col("specialty_name")))
    warehouse = warehouse_of(spark, sources, as_of=AS_OF)
    copied = warehouse.read("_quarantine_specialties").collect()
    assert [(r["specialty_id"], r["specialty_name"], r["reason"]) for r in copied] == [(2, name, "long specialty_name")]
    assert {r["specialty_name"] for r in warehouse.read("dim_specialty").collect()} == {"Cardiology", name}


def test_stored_next_visits_follow_the_fact(spark):
    sources = clinic(spark)
    warehouse = warehouse_of(spark, sources, as_of=AS_OF)
    stored = {r["encounter_id"]: (r["next_encounter_id"], r["days_to_next_visit"]) for r in maintain.store_next_visits(warehouse).collect()}
    assert stored == {1: (None, None), 3: (4, 30), 6: (7, 3), 9: (None, None)}
    late = spark.createDataFrame([(11, 4, 2, "ER", ts("2024-01-23 09:00"), None, 1), (12, 1, 1, "ER", ts("2024-03-02 09:00"), None, 1)], sources["encounters"].schema)
    sources["encounters"] = sources["encounters"].unionByName(late)
    for _ in range(2):
        maintain.publish_new_encounters(warehouse, sources, dt.datetime(2024, 1, 1), AS_OF)
        now = warehouse.read(derived.NEXT_VISITS)
        assert {r["encounter_id"]: r["next_encounter_id"] for r in now.collect()} == {1: 12, 3: 4, 6: 11, 9: None}
        assert rows(now) == rows(derived.next_visits(read_star(warehouse)))


def test_pairs_are_counted_from_links_written_once(spark, loaded_clinic):
    star, sources = read_star(loaded_clinic), clinic(spark)
    everything = star.fact_encounters.select("encounter_id")
    links, pairs = RF.rebuild_encounter_bridges(star, sources, everything, loaded_clinic.stage)
    assert any("/_staging/bridge_diagnoses/" in file for file in pairs.inputFiles())
    assert rows(pairs) == rows(star.fact_diag_proc_pairs) != []
    assert rows(links.diagnoses.select("encounter_id", "diagnosis_id")) == rows(star.bridge_encounter_diagnoses.select("encounter_id", "diagnosis_id"))


def test_links_of_added_encounters_leave_the_bridges_unread(spark, loaded_clinic):
    star = read_star(loaded_clinic)
    before = star.replace(fact_diag_proc_pairs=star.fact_diag_proc_pairs.where("false"))
    links, pairs = RF.added_bridge_links(before, clinic(spark), star.fact_encounters, loaded_clinic.stage)
    assert rows(pairs) == rows(star.fact_diag_proc_pairs) and not any("/data/bridge_" in file for file in pairs.inputFiles())
    assert rows(links.procedures.select("encounter_id", "procedure_id")) == rows(star.bridge_encounter_procedures.select("encounter_id", "procedure_id"))


def test_new_fact_rows_are_numbered_from_rows_written_once(spark, loaded_clinic):
    star, sources = read_star(loaded_clinic), clinic(spark)
    before = star.replace(fact_encounters=star.fact_encounters.where("encounter_id < 5"))
    added = RF.new_fact_rows(before, sources, sources["encounters"], loaded_clinic.stage)
    assert any("/_staging/unnumbered_fact_rows/" in file for file in added.inputFiles())
    assert rows(added) == rows(star.fact_encounters.where("encounter_id >= 5")) != []


def test_child_tables_meet_the_fact_in_one_join(spark):
    s = clinic(spark)
    measures = FX.with_measures(s["encounters"], s["encounter_diagnoses"], s["encounter_procedures"], s["billing"], [])
    assert measures._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    found = {r[0]: tuple(map(str, r[1:])) for r in measures.select(
        "encounter_id", "diagnosis_count", "procedure_count", "total_claim_amount", "total_allowed_amount", "has_billing").collect()}
    assert found[1] == ("3", "2", "1500.00", "1050.50", "True")
    assert found[3] == ("1", "1", "0.00", "0.00", "False")
    assert found[6] == ("1", "1", "300.00", "0.00", "True")


def test_encounters_are_staged_without_what_only_rejected_ones_need(spark):
    staged = {}
    star = build_star(clinic(spark), AS_OF, stage=lambda df, name: staged.setdefault(name, df))
    assert "provider_lookup" in staged
    found = {r["encounter_id"]: (r["patient_id"], r["encounter_date"]) for r in staged["annotated_encounters"].collect()}
    assert found[1] == (None, ts("2024-01-01 00:00"))
    assert found[10] == (5, ts("2024-01-03 09:00"))
    rejected = [(r["encounter_id"], r["patient_id"], r["encounter_date"], r["reason"]) for r in star.quarantine["encounters"].collect()]
    assert rejected == [(10, 5, ts("2024-01-03 09:00"), "department")]


def test_revised_codes_equal_a_full_load(spark):
    revised = clinic(spark)
    older = dict(revised)
    older["diagnoses"] = revised["diagnoses"].where("diagnosis_id <> 2").withColumn("icd10_code", F.lit("OLD"))
    older["procedures"] = revised["procedures"].where("procedure_id = 1")
    broken = revised["procedures"].withColumn("cpt_code", F.when(F.col("procedure_id") == 1, None).otherwise(F.col("cpt_code")))
    warehouse = warehouse_of(spark, older, as_of=AS_OF)
    keys = {r["diagnosis_id"]: r["diagnosis_key"] for r in warehouse.read("dim_diagnosis").collect()}
    for _ in range(2):
        pairs = maintain.publish_code_updates(warehouse, revised, {**revised, "procedures": broken})
        full = read_star(warehouse_of(spark, revised, as_of=AS_OF))
        assert rows(pairs.drop("icd10_code", "cpt_code")) == rows(full.fact_diag_proc_pairs.select("diagnosis_id", "procedure_id", "encounter_count"))
        now = read_star(warehouse)
        assert rows(now.dim_diagnosis.drop("diagnosis_key")) == rows(full.dim_diagnosis.drop("diagnosis_key"))
        bridge = ["encounter_id", "diagnosis_id", "diagnosis_sequence"]
        assert rows(now.bridge_encounter_diagnoses.select(bridge)) == rows(full.bridge_encounter_diagnoses.select(bridge))
        assert keys.items() <= {r["diagnosis_id"]: r["diagnosis_key"] for r in now.dim_diagnosis.collect()}.items()
    assert [r["procedure_id"] for r in warehouse.read("_quarantine_revised_procedures").collect()] == [1]


def test_versions_differ_where_the_sources_do(spark):
    sources = clinic(spark)
    warehouse = warehouse_of(spark, sources, as_of=AS_OF)
    old = warehouse.current_version()
    changed = dict(sources)
    changed["encounters"] = sources["encounters"].where("encounter_id <> 2").withColumn("department_id", F.coalesce("department_id", F.lit(1).cast("long")))
    changed["billing"] = sources["billing"].where("billing_id <> 2")
    load_star_full(changed, warehouse, AS_OF)
    found = compare_versions(warehouse, old, warehouse.current_version())
    assert rows(found) == rows(spark.createDataFrame([
        (1, "total_allowed_amount", "changed", "1050.50", "800.00"), (1, "total_claim_amount", "changed", "1500.00", "1000.00"),
        (2, "encounter_id", "removed", "2", None), (10, "encounter_id", "added", None, "10")], found.schema))
    assert compare_versions(warehouse, old, old).count() == 0


def test_a_window_opens_only_its_months(spark, tiny):
    sources = read_sources(spark, tiny)
    warehouse = warehouse_of(spark, sources)
    first, last = dt.date(2024, 3, 20), dt.date(2024, 4, 18)
    window = fact_window(warehouse, first, last)
    assert {part for path in window.inputFiles() for part in path.split("/") if "=" in part} == {"encounter_month=202403", "encounter_month=202404"}
    everything = read_star(warehouse).fact_encounters
    assert rows(window) == rows(everything.where(F.col("encounter_date_key").between(20240320, 20240418))) != []
    assert fact_window(warehouse, dt.date(1999, 1, 1), dt.date(1999, 2, 1)).count() == 0
    # Sources that haven't changed leave the rows of the window as they are.
    again = maintain.publish_reprocess_window(warehouse, sources, last, (last - first).days)
    assert rows(again.select(everything.columns)) == rows(window) and rows(read_star(warehouse).fact_encounters) == rows(everything)


def test_few_keys_skip_files(spark):
    warehouse = Warehouse(spark, new_run_dir(spark, "warehouse"))
    numbers = spark.range(0, 400_000, 2).select(F.col("id").alias("k"), (F.xxhash64("id") % 20).alias("part"))
    stored = warehouse.read_files(warehouse.write("numbers", numbers, partition_by="part", files_per_partition=2, cluster_by="k"))

    def found_and_read(keys: list) -> tuple[list, int]:
        found = rows_of_keys(stored, spark.createDataFrame([(k,) for k in keys], "k long"), "k")
        result = sorted(r["k"] for r in found.collect())
        leaves = found._jdf.queryExecution().executedPlan().collectLeaves()
        return result, leaves.head().metrics().apply("numOutputRows").value()

    result, read = found_and_read([4, 4, 5, 90_000, None])
    assert result == [4, 90_000] and 0 < read < 0.3 * 200_000
    assert rows_of_keys(stored, numbers.where("k < 6000"), "k").count() == 3000
    assert rows_of_keys(stored, numbers.where("false"), "k").count() == 0


def test_tasks_write_their_own_rows_of_each_partition(spark):
    warehouse = Warehouse(spark, new_run_dir(spark, "warehouse"))
    numbers = spark.range(0, 400, 1, 3).select(F.col("id").alias("k"), (F.col("id") % 4).alias("part"), F.spark_partition_id().alias("task"))
    stored = warehouse.read_files(warehouse.write("numbers", numbers, partition_by="part", sort_by=["k"], cluster_by="k"))
    files = stored.groupBy(F.input_file_name()).agg(F.count_distinct("task").alias("tasks"), F.count("k").alias("n")).collect()
    assert [f["tasks"] for f in files] == [1] * 12 and sum(f["n"] for f in files) == 400
