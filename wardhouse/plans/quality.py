"""Integrity checks and the load audit.

Parquet enforces no keys, NOT NULL or CHECK constraints, so every declared
constraint becomes a table-wide check that returns its violations.  Each
check over one table is a single aggregate (one scan, partial aggregation
before the shuffle); the per-rule results are unpivoted with ``explode``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.columns import render_text
from wardhouse.operators.rows import dealt
from wardhouse.sources.schemas import (
    FOREIGN_KEYS,
    MAX_LENGTHS,
    SOURCE_SCHEMAS,
    STAR_NOT_NULL,
    UNIQUE_KEYS,
    primary_key,
)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _unpivot_one_row(agg_row: DataFrame, entries: list[tuple[dict[str, str], str]], value_name: str) -> DataFrame:
    """Turn a one-row aggregate with one column per entry into one row per entry.

    ``entries`` pairs the literal label columns of each output row with the
    aggregate column holding its value.
    """
    label_names = list(entries[0][0].keys())
    structs = [
        F.struct(*[F.lit(v).alias(k) for k, v in labels.items()], F.col(col).alias(value_name))
        for labels, col in entries
    ]
    return agg_row.select(F.explode(F.array(*structs)).alias("_e")).select(
        *[F.col(f"_e.{k}").alias(k) for k in label_names], F.col(f"_e.{value_name}").alias(value_name)
    )


def check_columns(df: DataFrame, table: str, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """Count rows breaking each rule in one pass: ``rules`` is (column, rule, condition)."""
    aggs = [F.count_if(cond).alias(f"_v{i}") for i, (_, _, cond) in enumerate(rules)]
    one = df.agg(*aggs)
    entries = [
        ({"table_name": table, "column_name": c, "rule": r}, f"_v{i}")
        for i, (c, r, _) in enumerate(rules)
    ]
    return _unpivot_one_row(one, entries, "violations").withColumn(
        "violations", F.col("violations").cast("long")
    )


def source_column_rules(table: str) -> list[tuple[str, str, Column]]:
    """NOT NULL rules of the star and declared string lengths for one source table."""
    rules: list[tuple[str, str, Column]] = []
    for c in STAR_NOT_NULL.get(table, []):
        rules.append((c, "not_null", F.col(c).isNull()))
    for c, n in MAX_LENGTHS.get(table, {}).items():
        rules.append((c, "max_length", F.col(c).isNotNull() & (F.length(c) > n)))
    return rules


def over_long(df: DataFrame, table: str) -> DataFrame:
    """Rows of a source table with a string longer than declared, with the first such column as ``reason``."""
    reason = F.lit(None).cast("string")
    for column, most in reversed(MAX_LENGTHS[table].items()):
        reason = F.when(F.length(column) > most, F.lit(f"long {column}")).otherwise(reason)
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull())


def check_source_columns(sources: dict[str, DataFrame]) -> DataFrame:
    """Violations of the star's NOT NULL rules and declared lengths, one row per rule."""
    frames = [
        check_columns(sources[t], t, source_column_rules(t))
        for t in SOURCE_SCHEMAS
        if source_column_rules(t)
    ]
    return _union_all(frames).select("table_name", "column_name", "rule", "violations")


def duplicates(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Key values (without null parts) held by two or more rows."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (
        dealt(df.select(*keys), keys)
        .where(cond)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(",".join(keys)).alias("key_columns"),
            F.concat_ws(",", *[F.col(k).cast("string") for k in keys]).alias("key_value"),
            "occurrences",
        )
    )


def check_unique_keys(sources: dict[str, DataFrame]) -> DataFrame:
    """Every repeated value of a declared primary or unique key."""
    frames = [duplicates(sources[t], t, [primary_key(t)]) for t in SOURCE_SCHEMAS]
    frames += [duplicates(sources[t], t, list(keys)) for t, keys in UNIQUE_KEYS]
    return _union_all(frames)


def orphans(child: DataFrame, parent: DataFrame, child_column: str, parent_column: str) -> DataFrame:
    """Child rows whose non-null reference matches no parent key."""
    parent_keys = parent.select(F.col(parent_column).alias(child_column)).distinct()
    return child.where(F.col(child_column).isNotNull()).join(parent_keys, child_column, "left_anti")


def check_foreign_keys(sources: dict[str, DataFrame]) -> DataFrame:
    """Orphan rows and distinct orphan values per declared reference (0 when clean)."""
    frames = []
    for fk in FOREIGN_KEYS:
        o = orphans(sources[fk.child_table], sources[fk.parent_table], fk.child_column, fk.parent_column)
        frames.append(
            o.agg(
                F.count(F.lit(1)).alias("orphan_rows"),
                F.count_distinct(fk.child_column).alias("orphan_values"),
            ).select(
                F.lit(fk.child_table).alias("child_table"),
                F.lit(fk.child_column).alias("child_column"),
                F.lit(fk.parent_table).alias("parent_table"),
                F.col("orphan_rows").cast("long"),
                F.col("orphan_values").cast("long"),
            )
        )
    return _union_all(frames)


def profile_table(df: DataFrame, table: str) -> DataFrame:
    """Rows, nulls, exact distinct values, min and max (as text) of every column.

    Each column is read on its own and counted by value first, so no row is
    copied once per column.
    """
    frames = []
    for f in df.schema.fields:
        kind = f.dataType.simpleString()
        counted = df.groupBy(F.col(f.name).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        frames.append(counted.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_count"),
            F.count("v").alias("distinct_count"), F.min("v").alias("lo"), F.max("v").alias("hi"),
        ).select(
            F.lit(table).alias("table_name"), F.lit(f.name).alias("column_name"), "row_count", "null_count", "distinct_count",
            render_text(F.col("lo"), kind).alias("min_value"), render_text(F.col("hi"), kind).alias("max_value")))
    return _union_all(frames)


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Load audit over every given table."""
    return _union_all([profile_table(df, name) for name, df in tables.items()])


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table, as written."""
    return _union_all(
        [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n, df in tables.items()]
    )


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
        F.lit(name).alias("check_name"), "violations"
    )


def _dups(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    return _count(dealt(df.select(*keys), keys).groupBy(*keys).count().where(F.col("count") > 1), name)


#: Every reference of the star: child table and column, parent table and its key.
STAR_REFERENCES = [
    ("fact_encounters", "encounter_date_key", "dim_date", "date_key"),
    ("fact_encounters", "discharge_date_key", "dim_date", "date_key"),
    ("fact_encounters", "patient_key", "dim_patient", "patient_key"),
    ("fact_encounters", "provider_key", "dim_provider", "provider_key"),
    ("fact_encounters", "specialty_key", "dim_specialty", "specialty_key"),
    ("fact_encounters", "department_key", "dim_department", "department_key"),
    ("fact_encounters", "encounter_type_key", "dim_encounter_type", "encounter_type_key"),
    ("bridge_encounter_diagnoses", "fact_encounter_key", "fact_encounters", "fact_encounter_key"),
    ("bridge_encounter_diagnoses", "diagnosis_key", "dim_diagnosis", "diagnosis_key"),
    ("bridge_encounter_procedures", "fact_encounter_key", "fact_encounters", "fact_encounter_key"),
    ("bridge_encounter_procedures", "procedure_key", "dim_procedure", "procedure_key"),
    ("bridge_encounter_procedures", "procedure_date_key", "dim_date", "date_key"),
    ("fact_diag_proc_pairs", "diagnosis_key", "dim_diagnosis", "diagnosis_key"),
    ("fact_diag_proc_pairs", "procedure_key", "dim_procedure", "procedure_key"),
]


def star_references(star, whole_fact: DataFrame | None = None) -> DataFrame:
    """Rows and distinct keys that point to no parent row, for every reference of a star (0 when clean).

    Rows are counted by key first, so a hot key is one row in the join.
    ``whole_fact`` is as in :func:`star_violations`.
    """
    tables = star.tables()
    parents = tables if whole_fact is None else {**tables, "fact_encounters": whole_fact}
    frames = []
    for child, column, parent, key in STAR_REFERENCES:
        keys = tables[child].select(F.col(column).alias("k"))
        # Few links share an encounter, but any number of rows a member of a dimension.
        used = (dealt(keys, ["k"]) if parent == "fact_encounters" else keys).where("k IS NOT NULL").groupBy("k").agg(F.count(F.lit(1)).alias("n"))
        dangling = used.join(parents[parent].select(F.col(key).alias("k")), "k", "left_anti")
        frames.append(dangling.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("dangling_rows"), F.count("k").alias("dangling_keys")).select(
            F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), F.lit(parent).alias("parent_table"), "dangling_rows", "dangling_keys"))
    return _union_all(frames)


def lost_members(before, after, replaced: list[str]) -> dict[str, DataFrame]:
    """Keys that the ``replaced`` dimensions had before and lack now, for those that lost any."""
    lost = {}
    for table in replaced:
        key = next(k for _, _, parent, k in STAR_REFERENCES if parent == table)
        lost[table] = getattr(before, table).select(F.col(key).alias("k")).join(getattr(after, table).select(F.col(key).alias("k")), "k", "left_anti")
    if not lost:
        return {}
    counted = _union_all([_count(keys, table) for table, keys in lost.items()]).where(F.col("violations") > 0)
    return {r["check_name"]: lost[r["check_name"]] for r in counted.collect()}


def uses_of_lost_members(star, lost: dict[str, DataFrame]) -> DataFrame | None:
    """How often the whole star still refers to keys in ``lost``, as checks; None if there is nothing to check."""
    checks = [
        _count(getattr(star, child).select(F.col(column).alias("k")).join(lost[parent], "k", "left_semi"), f"{child}.{column} in {parent}")
        for child, column, parent, _ in STAR_REFERENCES if parent in lost
    ]
    return _union_all(checks) if checks else None


def star_violations(star, whole_fact: DataFrame | None = None) -> DataFrame:
    """Key, uniqueness, NOT NULL and reference checks of a star (one row per check).

    Where ``star`` holds only some months of the fact and the bridges,
    ``whole_fact`` is the fact that the bridges refer to.
    """
    references = star_references(star, whole_fact).select(
        F.concat("child_table", F.lit("."), "child_column", F.lit(" in "), "parent_table").alias("check_name"), F.col("dangling_rows").alias("violations"))
    f = star.fact_encounters
    checks = [
        _dups(f, ["fact_encounter_key"], "fact_encounters key unique"),
        _dups(f, ["encounter_id"], "fact_encounters encounter_id unique"),
        _dups(star.dim_patient, ["patient_key"], "dim_patient key unique"),
        _dups(star.dim_patient, ["patient_id"], "dim_patient patient_id unique"),
        _dups(star.dim_provider, ["provider_key"], "dim_provider key unique"),
        _dups(star.dim_specialty, ["specialty_key"], "dim_specialty key unique"),
        _dups(star.dim_department, ["department_key"], "dim_department key unique"),
        _dups(star.dim_encounter_type, ["encounter_type_key"], "dim_encounter_type key unique"),
        _dups(star.dim_diagnosis, ["diagnosis_key"], "dim_diagnosis key unique"),
        _dups(star.dim_procedure, ["procedure_key"], "dim_procedure key unique"),
        _dups(star.dim_date, ["date_key"], "dim_date key unique"),
        _dups(star.bridge_encounter_diagnoses, ["fact_encounter_key", "diagnosis_key"], "bridge diagnoses pair unique"),
        _dups(star.bridge_encounter_procedures, ["fact_encounter_key", "procedure_key"], "bridge procedures pair unique"),
        _count(
            f.where(
                F.col("fact_encounter_key").isNull()
                | F.col("encounter_date_key").isNull()
                | F.col("patient_key").isNull()
                | F.col("provider_key").isNull()
                | F.col("specialty_key").isNull()
                | F.col("department_key").isNull()
                | F.col("encounter_type_key").isNull()
            ),
            "fact_encounters not null",
        ),
    ]
    return _union_all([*checks, references])


def load_audit_history(warehouse) -> DataFrame:
    """Row counts of every star table in each published version, next to those of the version before.

    ``verdict`` is first, lost (fewer rows), doubled (twice as many or more) or ok.
    """
    spark, folder = warehouse.spark, f"{warehouse.root}/data/_audit"
    versions = (
        spark.read.parquet(warehouse.log_path).where("table_name = '_audit'")
        .select(F.regexp_extract("path", "([^/]+)/?$", 1).alias("write_id"), F.dense_rank().over(Window.orderBy("published_at", "version")).alias("version"))
    )
    # An audit is written to a folder of its own; those of loads that were never published match no version.
    audits = spark.read.schema("table_name string, rows long").option("recursiveFileLookup", "true").parquet(folder).select(
        F.regexp_extract(F.col("_metadata.file_path"), "/_audit/([^/]+)/", 1).alias("write_id"), "table_name", F.col("rows").alias("row_count"))
    before = F.lag("row_count").over(Window.partitionBy("table_name").orderBy("version"))
    return audits.join(versions, "write_id").withColumn("previous_row_count", before).select(
        "version", "table_name", "row_count", "previous_row_count",
        (F.col("row_count") - F.col("previous_row_count")).alias("row_change"),
        F.when(F.col("version") == 1, "first")
        .when(F.col("row_count") < F.col("previous_row_count"), "lost")
        .when((F.col("previous_row_count") > 0) & (F.col("row_count") >= 2 * F.col("previous_row_count")), "doubled")
        .otherwise("ok").alias("verdict"))
