"""Publishing changes to a warehouse: whole tables, appends and fact partitions.

An incremental job hands over the new content of the tables it changed.
Only what changed is written: a replaced table gets new files, appended rows
become one more folder of their table, and fact changes rewrite just the
encounter months they touch.  The new manifest points every other table and
month at the folders of the previous version, is checked, and is committed
as one version, so fact, bridges and pairs switch together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.rows import rows_of_keys
from wardhouse.plans.derived import NEXT_VISITS, SUMMARY, refreshed_next_visits
from wardhouse.plans.star import (
    FACT_PARTITION,
    changed_months,
    check_and_publish,
    read_star,
    star_from_files,
    with_month,
    write_table_files,
)
from wardhouse.sources.io import TableFiles, Warehouse
from wardhouse.sources.schemas import FACT_COLUMNS


#: Tables attached to one version, which say nothing about the next.
OF_ONE_VERSION = {SUMMARY, "specialty_scorecard", "_profile"}


def affected_months(prior: DataFrame, upserts: DataFrame | None, deletes: DataFrame | None) -> list[str]:
    """Encounter months holding changed rows, before or after the change.

    The list is bounded by the number of months in the calendar.
    """
    ids = None
    parts = []
    if upserts is not None:
        parts.append(with_month(upserts).select(FACT_PARTITION))
        ids = upserts.select("encounter_id")
    if deletes is not None:
        d = deletes.select("encounter_id")
        ids = d if ids is None else ids.unionByName(d)
    if ids is not None:
        parts.append(with_month(rows_of_keys(prior, ids, "encounter_id")).select(FACT_PARTITION))
    if not parts:
        return []
    months = parts[0]
    for p in parts[1:]:
        months = months.unionByName(p)
    return sorted(str(r[0]) for r in months.distinct().collect() if r[0] is not None)


def rewrite_months(
    warehouse: Warehouse,
    table: str,
    files: TableFiles,
    upserts: DataFrame | None = None,
    deletes: DataFrame | None = None,
) -> TableFiles:
    """A month-partitioned table with the touched months rewritten.

    Every row of an encounter in ``upserts`` or ``deletes`` is removed, then
    the ``upserts`` rows are added.  Months emptied this way drop out of the
    manifest; untouched months keep their folders.
    """
    prior = warehouse.read_files(files)
    if upserts is not None:
        upserts = warehouse.stage(upserts, f"{table}-changes")
    months = affected_months(prior, upserts, deletes)
    if not months:
        return files
    old = warehouse.read_files(files, parts=months)
    drop = None
    if upserts is not None:
        drop = upserts.select("encounter_id")
    if deletes is not None:
        d = deletes.select("encounter_id")
        drop = d if drop is None else drop.unionByName(d)
    columns = old.columns
    kept = old.join(drop, "encounter_id", "left_anti").select(*columns)
    new = kept if upserts is None else kept.unionByName(upserts.select(*columns))
    written = write_table_files(warehouse, table, new)
    return files.replace_parts(written, dropped=set(months))


def rewrite_fact_months(
    warehouse: Warehouse,
    fact_files: TableFiles,
    upserts: DataFrame | None = None,
    deletes: DataFrame | None = None,
) -> TableFiles:
    """Fact files with the touched months rewritten (see :func:`rewrite_months`)."""
    cols = None if upserts is None else upserts.select(*FACT_COLUMNS)
    return rewrite_months(warehouse, "fact_encounters", fact_files, cols, deletes)


def append_files(warehouse: Warehouse, table: str, files: TableFiles, rows: DataFrame) -> TableFiles:
    """Files of ``table`` plus new folders holding ``rows`` (one per month when partitioned)."""
    written = write_table_files(warehouse, table, rows)
    return files.add_parts(written, written.write_id)


def publish_changes(
    warehouse: Warehouse,
    replaced: dict[str, DataFrame] | None = None,
    appended: dict[str, DataFrame] | None = None,
    fact_upserts: DataFrame | None = None,
    fact_deletes: DataFrame | None = None,
    extra: dict[str, DataFrame] | None = None,
    month_rewrites: dict[str, tuple[DataFrame | None, DataFrame | None]] | None = None,
) -> str:
    """Write the changed tables, check the resulting star and publish it; returns the version.

    ``month_rewrites`` maps a month-partitioned table (a bridge) to the
    (replacement rows, deleted encounters) whose months are rewritten.  The
    high-water mark and quarantined rows of the version before are carried along,
    and stored next visits are brought up to date.
    """
    files = {table: f for table, f in warehouse.manifest().items() if table not in OF_ONE_VERSION}
    if not files:
        raise FileNotFoundError(f"nothing published under {warehouse.root}")
    prior = dict(files)
    if fact_upserts is not None or fact_deletes is not None:
        files["fact_encounters"] = rewrite_fact_months(
            warehouse, files["fact_encounters"], fact_upserts, fact_deletes
        )
    for name, (ups, dels) in (month_rewrites or {}).items():
        files[name] = rewrite_months(warehouse, name, files[name], ups, dels)
    for name, df in (replaced or {}).items():
        files[name] = write_table_files(warehouse, name, df)
    for name, df in (appended or {}).items():
        files[name] = append_files(warehouse, name, files[name], df)
    if NEXT_VISITS in files and (months := {*changed_months(files, prior), *changed_months(prior, files)}):
        before, now = (warehouse.read_files(f["fact_encounters"], parts=sorted(months)) for f in (prior, files))
        stored = warehouse.read_files(files[NEXT_VISITS])
        files[NEXT_VISITS] = warehouse.write(NEXT_VISITS, refreshed_next_visits(stored, star_from_files(warehouse, files), before, now))
    side = {name: warehouse.write(name, df) for name, df in (extra or {}).items()}
    return check_and_publish(warehouse, files, side, prior)


__all__ = ["publish_changes", "rewrite_fact_months", "append_files", "read_star", "star_from_files"]
