"""Building, checking and publishing the whole star.

:func:`build_star` wires dimensions, fact, bridges and pairs together as lazy
DataFrames; nothing runs until a report or a writer asks for rows.
:func:`load_star_full` writes every table as new files, runs the integrity
checks on what was written and only then publishes the version.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.plans import dimensions as D
from wardhouse.plans import facts as FX
from wardhouse.plans.quality import lost_members, over_long, row_counts, star_violations, uses_of_lost_members
from wardhouse.sources.io import TableFiles, Warehouse, partition_value
from wardhouse.sources.schemas import MAX_LENGTHS

DEFAULT_AS_OF = dt.date(2025, 1, 1)

STAR_TABLES = [
    "dim_date",
    "dim_patient",
    "dim_provider",
    "dim_specialty",
    "dim_department",
    "dim_encounter_type",
    "dim_diagnosis",
    "dim_procedure",
    "fact_encounters",
    "bridge_encounter_diagnoses",
    "bridge_encounter_procedures",
    "fact_diag_proc_pairs",
]


@dataclass
class Star:
    """The twelve star tables as DataFrames."""

    dim_date: DataFrame
    dim_patient: DataFrame
    dim_provider: DataFrame
    dim_specialty: DataFrame
    dim_department: DataFrame
    dim_encounter_type: DataFrame
    dim_diagnosis: DataFrame
    dim_procedure: DataFrame
    fact_encounters: DataFrame
    bridge_encounter_diagnoses: DataFrame
    bridge_encounter_procedures: DataFrame
    fact_diag_proc_pairs: DataFrame
    quarantine: dict[str, DataFrame] = field(default_factory=dict)

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self) if f.name != "quarantine"}

    def replace(self, **changes: DataFrame) -> "Star":
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(changes)
        return Star(**values)


Persist = Callable[[str, DataFrame], DataFrame]
Stage = Callable[[DataFrame, str], DataFrame]


def no_stage(df: DataFrame, name: str) -> DataFrame:
    """Keep an intermediate result lazy (see :meth:`Warehouse.stage` for the staged form)."""
    return df


def _lazy(name: str, df: DataFrame) -> DataFrame:
    return df


def persist_together(persist: Persist, tables: dict[str, DataFrame], workers: int = 8) -> dict[str, DataFrame]:
    """Persist independent tables as concurrent Spark jobs; returns what later steps read.

    Small tables (dimensions, quarantines) then share the cluster instead of
    queueing one job at a time.
    """
    if persist is _lazy or len(tables) <= 1:
        return {name: persist(name, df) for name, df in tables.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tables))) as pool:
        futures = {name: pool.submit(persist, name, df) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def build_star(
    sources: dict[str, DataFrame],
    as_of: dt.date = DEFAULT_AS_OF,
    prior: Star | None = None,
    persist: Persist = _lazy,
    stage: Stage = no_stage,
) -> Star:
    """Star tables over ``sources``; keys of ``prior`` members are kept.

    ``persist(name, df)`` is called on each table in load order (dimensions,
    fact, bridges, pairs) and its result is what later tables are built
    from; a loader passes a function that writes the table and reads it
    back, so every table is computed once.  ``stage(df, name)`` does the same for
    the keys of providers and for the encounters with their keys, of which some
    become fact rows and the others are rejected.
    """
    s = sources

    def prev(name: str) -> DataFrame | None:
        return None if prior is None else getattr(prior, name)

    specialty = D.dim_specialty(s["specialties"], prev("dim_specialty"))
    department = D.dim_department(s["departments"], prev("dim_department"))
    provider = D.dim_provider(s["providers"], prev("dim_provider"))
    patient = D.dim_patient(s["patients"], as_of, prev("dim_patient"))
    diagnosis = D.dim_diagnosis(s["diagnoses"], prev("dim_diagnosis"))
    procedure = D.dim_procedure(s["procedures"], prev("dim_procedure"))
    dims = persist_together(
        persist,
        {
            "dim_date": D.dim_date(s["encounters"], s["billing"], s["encounter_procedures"]),
            "dim_patient": patient.rows,
            "dim_provider": provider.rows,
            "dim_specialty": specialty.rows,
            "dim_department": department.rows,
            "dim_encounter_type": D.dim_encounter_type(s["encounters"], prev("dim_encounter_type")),
            "dim_diagnosis": diagnosis.rows,
            "dim_procedure": procedure.rows,
        },
    )

    annotated = stage(
        FX.without_details(
            FX.annotate_encounters(
                s["encounters"],
                s["providers"],
                dims["dim_patient"],
                dims["dim_provider"],
                dims["dim_specialty"],
                dims["dim_department"],
                dims["dim_encounter_type"],
                stage(FX.provider_lookup(s["providers"], dims["dim_provider"], dims["dim_specialty"]), "provider_lookup"),
            )
        ),
        "annotated_encounters",
    )
    rows = FX.fact_rows(annotated, s["encounter_diagnoses"], s["encounter_procedures"], s["billing"])
    fact = persist("fact_encounters", FX.key_fact(rows, prev("fact_encounters"), encounters=FX.loadable_encounters(annotated)))
    bridge_dx = FX.bridge_encounter_diagnoses(s["encounter_diagnoses"], fact, dims["dim_diagnosis"])
    bridges = persist_together(
        persist,
        {
            "bridge_encounter_diagnoses": bridge_dx.rows,
            "bridge_encounter_procedures": FX.bridge_encounter_procedures(
                s["encounter_procedures"], fact, dims["dim_procedure"]
            ),
        },
    )
    dx, px = bridges["bridge_encounter_diagnoses"], bridges["bridge_encounter_procedures"]
    pairs = persist("fact_diag_proc_pairs", FX.fact_diag_proc_pairs(dx, px))
    quarantine = {
        "specialties": specialty.rejected,
        "departments": department.rejected,
        "providers": provider.rejected,
        "patients": patient.rejected,
        "diagnoses": diagnosis.rejected,
        "procedures": procedure.rejected,
        "encounters": FX.rejection_reason(annotated).where(F.col("reason").isNotNull()),
        "encounter_diagnoses": bridge_dx.rejected,
    }
    for table in (t for t, lengths in MAX_LENGTHS.items() if lengths):
        # These rows are loaded as they are; one that is rejected as well has a row for each reason.
        long = over_long(s[table], table)
        quarantine[table] = quarantine[table].unionByName(long, allowMissingColumns=True) if table in quarantine else long
    return Star(
        **dims,
        fact_encounters=fact,
        bridge_encounter_diagnoses=dx,
        bridge_encounter_procedures=px,
        fact_diag_proc_pairs=pairs,
        quarantine=quarantine,
    )


def with_month(fact: DataFrame) -> DataFrame:
    """The fact with its partition column: encounter month as yyyymm."""
    return fact.withColumn("encounter_month", (F.col("encounter_date_key") / 100).cast("int"))


FACT_PARTITION = "encounter_month"
MONTHLY_TABLES = ["fact_encounters", "bridge_encounter_diagnoses", "bridge_encounter_procedures"]


def write_table_files(warehouse: Warehouse, name: str, df: DataFrame) -> TableFiles:
    """Write one star table laid out for its access path.

    The fact is partitioned by encounter month (a month filter reads only
    that month's folder, and incremental jobs rewrite only the months they
    touch), sorted by date and patient within files.  Bridges follow their
    fact rows into the same month partitions and are sorted by encounter, so
    row-group statistics prune lookups by encounter.  Both come from joins by
    encounter, so every task writes its share of each month and no further
    shuffle is needed.
    """
    if name == "fact_encounters":
        return warehouse.write(
            name,
            with_month(df),
            partition_by=FACT_PARTITION,
            sort_by=["encounter_date_key", "patient_key"],
            cluster_by="encounter_id",
        )
    if name.startswith("bridge_"):
        return warehouse.write(
            name, with_month(df), partition_by=FACT_PARTITION, sort_by=["encounter_id"], cluster_by="encounter_id"
        )
    return warehouse.write(name, df)


def write_star(star: Star, warehouse: Warehouse) -> dict[str, TableFiles]:
    """Write every star table as new files; nothing is published yet."""
    return {name: write_table_files(warehouse, name, df) for name, df in star.tables().items()}


def star_from_files(warehouse: Warehouse, files: dict[str, TableFiles]) -> Star:
    return Star(**{name: warehouse.read_files(files[name]) for name in STAR_TABLES})


def changed_months(files: dict[str, TableFiles], prior: dict[str, TableFiles]) -> list[str]:
    """Months of the fact or a bridge that have folders the ``prior`` version lacks."""
    return sorted({partition_value(k) for t in MONTHLY_TABLES for k, path in files[t].parts.items() if path not in prior[t].parts.values()})


def read_star(warehouse: Warehouse, version: str | None = None) -> Star:
    """The published star (or one named version) as DataFrames."""
    files = warehouse.manifest(version)
    if not files:
        raise FileNotFoundError(f"no star published under {warehouse.root}")
    return star_from_files(warehouse, files)


def fact_window(warehouse: Warehouse, first: dt.date, last: dt.date, version: str | None = None) -> DataFrame:
    """Published fact rows of encounters from day ``first`` to day ``last``.

    Only the folders of the months in between are opened.
    """
    files = warehouse.manifest(version).get("fact_encounters")
    if files is None:
        raise FileNotFoundError(f"no star published under {warehouse.root}")
    keys = [int(day.strftime("%Y%m%d")) for day in (first, last)]
    months = [m for m in map(partition_value, files.parts) if m.isdigit() and keys[0] // 100 <= int(m) <= keys[1] // 100]
    return warehouse.read_files(files, parts=months).where(F.col("encounter_date_key").between(*keys))


HIGH_WATER = "_high_water"


def high_water_mark(warehouse: Warehouse, mark: dt.datetime) -> DataFrame:
    """The table that tells later runs up to when everything is loaded."""
    return warehouse.spark.createDataFrame([(mark,)], "high_water timestamp_ntz")


class CheckFailed(RuntimeError):
    """A star integrity check found violations; nothing was published."""


def check_and_publish(
    warehouse: Warehouse,
    files: dict[str, TableFiles],
    extra: dict[str, TableFiles] | None = None,
    prior: dict[str, TableFiles] | None = None,
) -> str:
    """Check the written star, write its audit and publish it as one version.

    With the files of a ``prior`` version, which was checked when it was
    published, only the months that differ from it are read and checked.  The
    others are searched only for members that a replaced dimension has lost.
    """
    written = star_from_files(warehouse, files)
    changed, whole_fact, uses = written, None, None
    if prior is not None:
        months = changed_months(files, prior)
        changed = written.replace(**{t: warehouse.read_files(files[t], parts=months) for t in MONTHLY_TABLES})
        whole_fact = written.fact_encounters
        replaced = [t for t in STAR_TABLES if t.startswith("dim_") and files[t].parts != prior[t].parts]
        uses = uses_of_lost_members(written, lost_members(star_from_files(warehouse, prior), written, replaced))
    violations = star_violations(changed, whole_fact)
    bad = (violations if uses is None else violations.unionByName(uses)).where(F.col("violations") > 0).collect()
    if bad:
        raise CheckFailed(
            "star checks failed: " + ", ".join(f"{r['check_name']}={r['violations']}" for r in bad)
        )
    audit = warehouse.write("_audit", row_counts(written.tables()))
    return warehouse.publish({**files, **(extra or {}), "_audit": audit})


def load_star_full(
    sources: dict[str, DataFrame],
    warehouse: Warehouse,
    as_of: dt.date = DEFAULT_AS_OF,
    keep_prior_keys: bool = True,
    high_water: dt.date | None = None,
) -> Star:
    """Full reload: build, write, check, audit, then publish atomically.

    With ``keep_prior_keys`` the currently published version (if any) is
    read for its keys, so every known member keeps its key; it is only read,
    never written.  Rows that break the star's NOT NULL rules are written to
    the quarantine tables of the version, and so are copies of loaded rows that
    hold a string longer than declared.  If any key, uniqueness or
    reference check fails, :class:`CheckFailed` is raised and nothing is
    published.  ``high_water`` is the day up to which the sources are
    complete; later runs start from it.  Returns the star as published.
    """
    prior = read_star(warehouse) if keep_prior_keys and warehouse.current_version() else None
    files: dict[str, TableFiles] = {}

    def persist(name: str, df: DataFrame) -> DataFrame:
        files[name] = write_table_files(warehouse, name, df)
        return warehouse.read_files(files[name])

    star = build_star(sources, as_of, prior, persist, warehouse.stage)
    quarantine: dict[str, TableFiles] = {}

    def quarantine_table(name: str, rejected: DataFrame) -> DataFrame:
        quarantine[name] = warehouse.write(name, rejected)
        return rejected

    persist_together(quarantine_table, {f"_quarantine_{t}": df for t, df in star.quarantine.items()})
    if high_water is not None:
        quarantine[HIGH_WATER] = warehouse.write(HIGH_WATER, high_water_mark(warehouse, dt.datetime.combine(high_water, dt.time())))
    version = check_and_publish(warehouse, files, quarantine)
    return read_star(warehouse, version)
