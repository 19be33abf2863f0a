"""Reading input tables and staging intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardhouse.sources.io import new_run_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One input table, by any path that Spark's own reader can open."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Later steps then start from files that outlive any executor, and work
    that several of them need is done once.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
