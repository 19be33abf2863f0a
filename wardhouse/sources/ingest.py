"""Ingestion of the raw extract into typed, constraint-checked copies.

Each source table is read with its declared schema (never an inferred one;
a missing table or a column stored with another type fails the run), then
the constraints the source schema declares are enforced row by row:

* a null primary key;
* a primary key held by two or more *distinct* rows (all of them are
  rejected; identical repeats collapse to one row first);
* a non-null patient MRN shared by two or more patients;
* a string longer, in characters, than its declared length.

Accepted rows are published as Parquet, one folder per table; rejected rows
go to a quarantine folder with the table name and the reason.  References
that dangle or are null are kept: they are the star load's business.

Per table the work is one shuffle on the primary key: identical rows are
collapsed and the distinct versions of each key counted inside the same
hash partitioning.  The MRN check adds a shuffle of the patients only, and
null MRNs are spread by patient id so they never form one hot group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.sources.io import read_table
from wardhouse.sources.schemas import MAX_LENGTHS, SOURCE_SCHEMAS, primary_key


def _length_reason(table: str) -> Column | None:
    expr = None
    for c, n in MAX_LENGTHS.get(table, {}).items():
        cond = F.col(c).isNotNull() & (F.length(c) > n)
        label = F.lit(f"{c} longer than {n}")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def classify(df: DataFrame, table: str) -> DataFrame:
    """Distinct rows of ``df`` with ``_copies`` (input rows they stand for) and ``reason``.

    ``reason`` is null for accepted rows.
    """
    pk = primary_key(table)
    cols = df.columns
    distinct_rows = (
        df.repartition(F.col(pk)).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    )
    versions = distinct_rows.withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy(pk)))
    reason = F.when(F.col(pk).isNull(), F.lit("null primary key")).when(
        F.col("_versions") > 1, F.lit("duplicate primary key")
    )
    if table == "patients":
        mrn_group = Window.partitionBy("mrn", F.when(F.col("mrn").isNull(), F.col("patient_id")))
        versions = versions.withColumn(
            "_mrn_shared",
            F.col("mrn").isNotNull()
            & (F.min("patient_id").over(mrn_group) != F.max("patient_id").over(mrn_group)),
        )
        reason = reason.when(F.col("_mrn_shared"), F.lit("duplicate mrn"))
    length = _length_reason(table)
    if length is not None:
        reason = reason.otherwise(length)
    return versions.withColumn("reason", reason).select(*cols, "_copies", "reason")


def ingest_table(df: DataFrame, table: str, out_dir: str) -> DataFrame:
    """Publish accepted rows of one table and quarantine the rest; returns its counts row."""
    classified = classify(df, table)
    accepted_path = f"{out_dir}/accepted/{table}"
    rejected_path = f"{out_dir}/quarantine/{table}"
    classified.where(F.col("reason").isNull()).select(*df.columns).write.mode("error").parquet(
        accepted_path
    )
    classified.where(F.col("reason").isNotNull()).withColumn("table_name", F.lit(table)).write.mode(
        "error"
    ).parquet(rejected_path)
    spark = df.sparkSession
    accepted = spark.read.schema(df.schema).parquet(accepted_path)
    rejected = spark.read.parquet(rejected_path)
    read = df.agg(F.count(F.lit(1)).alias("rows_read"))
    acc = accepted.agg(F.count(F.lit(1)).alias("rows_accepted"))
    rej = rejected.agg(F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows_rejected"))
    return (
        read.crossJoin(acc)
        .crossJoin(rej)
        .select(
            F.lit(table).alias("table_name"),
            F.col("rows_read").cast("long"),
            F.col("rows_accepted").cast("long"),
            F.col("rows_rejected").cast("long"),
        )
    )


def ingest_sources(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Ingest the ten source tables of ``source_dir`` into ``out_dir``; one counts row per table.

    ``out_dir/accepted/<table>`` holds the typed copies, ``out_dir/quarantine/<table>``
    the rejected rows with ``table_name``, ``reason`` and ``_copies``.
    """
    frames = []
    for table in SOURCE_SCHEMAS:
        df = read_table(spark, source_dir, table, verify=True)
        frames.append(ingest_table(df, table, out_dir))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
