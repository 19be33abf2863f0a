"""Reference SQL (DuckDB dialect) for the checks, the audit and ingestion.

Built from the same declared rules as :mod:`wardhouse.plans.quality`
(schemas, lengths, NOT NULL rules, references), one SELECT per rule or
column, over the source and feed tables registered as views.
"""

from __future__ import annotations

from wardhouse.sources.schemas import (
    ALL_SCHEMAS,
    FOREIGN_KEYS,
    MAX_LENGTHS,
    SOURCE_SCHEMAS,
    STAR_NOT_NULL,
    UNIQUE_KEYS,
    primary_key,
)


def _column_rules() -> str:
    parts = []
    for t in SOURCE_SCHEMAS:
        for c in STAR_NOT_NULL.get(t, []):
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {t}"
            )
        for c, n in MAX_LENGTHS.get(t, {}).items():
            parts.append(
                f"SELECT '{t}', '{c}', 'max_length', count(*) FILTER (WHERE length({c}) > {n}) FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


CHECK_SOURCE_COLUMNS_SQL = _column_rules()


def _unique_keys() -> str:
    checks = [(t, [primary_key(t)]) for t in SOURCE_SCHEMAS] + [(t, list(k)) for t, k in UNIQUE_KEYS]
    parts = []
    for t, keys in checks:
        value = " || ',' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)
        not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        parts.append(
            f"SELECT '{t}' AS table_name, '{','.join(keys)}' AS key_columns, {value} AS key_value, "
            f"count(*) AS occurrences FROM {t} WHERE {not_null} GROUP BY {', '.join(keys)} HAVING count(*) > 1"
        )
    return "\nUNION ALL\n".join(parts)


CHECK_UNIQUE_KEYS_SQL = _unique_keys()


def _foreign_keys() -> str:
    parts = []
    for fk in FOREIGN_KEYS:
        parts.append(
            f"SELECT '{fk.child_table}' AS child_table, '{fk.child_column}' AS child_column, "
            f"'{fk.parent_table}' AS parent_table, count(*) AS orphan_rows, "
            f"count(DISTINCT c.{fk.child_column}) AS orphan_values "
            f"FROM {fk.child_table} c WHERE c.{fk.child_column} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {fk.parent_table} p WHERE p.{fk.parent_column} = c.{fk.child_column})"
        )
    return "\nUNION ALL\n".join(parts)


CHECK_FOREIGN_KEYS_SQL = _foreign_keys()


def _render(expr: str, kind: str) -> str:
    if kind.startswith("timestamp"):
        base = f"strftime({expr}, '%Y-%m-%d %H:%M:%S')"
        frac = f"strftime({expr}, '%f')"
        return f"CASE WHEN {frac} = '000000' THEN {base} ELSE {base} || '.' || {frac} END"
    if kind == "date":
        return f"strftime({expr}, '%Y-%m-%d')"
    return f"CAST({expr} AS VARCHAR)"


def _profile() -> str:
    parts = []
    for t, schema in ALL_SCHEMAS.items():
        for f in schema.fields:
            kind = f.dataType.simpleString()
            parts.append(
                f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count, "
                f"count(*) - count({f.name}) AS null_count, count(DISTINCT {f.name}) AS distinct_count, "
                f"{_render(f'min({f.name})', kind)} AS min_value, {_render(f'max({f.name})', kind)} AS max_value "
                f"FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


PROFILE_TABLES_SQL = _profile()


def _ingest() -> str:
    parts = []
    for t, schema in SOURCE_SCHEMAS.items():
        pk = primary_key(t)
        cols = ", ".join(schema.fieldNames())
        too_long = " OR ".join(f"length({c}) > {n}" for c, n in MAX_LENGTHS.get(t, {}).items()) or "FALSE"
        mrn = (
            "OR (mrn IS NOT NULL AND mrn IN (SELECT mrn FROM patients WHERE mrn IS NOT NULL "
            "GROUP BY mrn HAVING count(DISTINCT patient_id) > 1))"
            if t == "patients"
            else ""
        )
        parts.append(f"""
SELECT '{t}' AS table_name,
       (SELECT count(*) FROM {t}) AS rows_read,
       count(*) FILTER (WHERE NOT bad) AS rows_accepted,
       CAST(coalesce(sum(copies) FILTER (WHERE bad), 0) AS BIGINT) AS rows_rejected
FROM (SELECT *, ({pk} IS NULL OR versions > 1 {mrn} OR coalesce({too_long}, FALSE)) AS bad
      FROM (SELECT *, count(*) OVER (PARTITION BY {pk}) AS versions
            FROM (SELECT {cols}, count(*) AS copies FROM {t} GROUP BY ALL)))""")
    return "\nUNION ALL\n".join(parts)


INGEST_SOURCES_SQL = _ingest()
