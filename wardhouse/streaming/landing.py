"""File streams of source tables and an idempotent landing log for micro-batches.

Every micro-batch of a ``foreachBatch`` sink is written once to a fresh
folder and then recorded in an append-only commit log keyed by batch id.  A
batch that is delivered again after a restart finds its commit and is not
landed twice; an attempt that died before committing leaves an orphan folder
that readers never see.  Nothing already written is ever deleted or
overwritten, so a lost executor or a killed run costs at most a retry.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardhouse.sources.io import is_single_file, path_exists, table_location


def file_stream(
    spark: SparkSession,
    base_dir: str,
    table: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A table read as a file stream with its declared schema.

    A table is a folder of Parquet files (new files are new rows) or a
    single ``<table>.parquet`` file, which is streamed as a one-file source.
    """
    location = table_location(base_dir, table)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_single_file(spark, location):
        # A stream reads folders; the pattern finds this one file in its own.
        return reader.option("basePath", location.rsplit("/", 1)[0]).parquet(f"{location}*")
    return reader.parquet(location)


class LandingLog:
    """Micro-batches of one table, landed once per batch id."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    @property
    def _log(self) -> str:
        return f"{self.root}/_commits"

    def _commits(self) -> DataFrame | None:
        return self.spark.read.parquet(self._log) if path_exists(self.spark, self._log) else None

    def committed(self, batch_id: int) -> bool:
        log = self._commits()
        return log is not None and log.where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def land(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Land ``df`` as batch ``batch_id`` unless already landed; returns the batch as stored."""
        log = self._commits()
        if log is not None:
            done = log.where(F.col("batch_id") == batch_id).select("path").limit(1).collect()
            if done:
                return self.spark.read.schema(self.schema).parquet(done[0]["path"])
        path = f"{self.root}/batch={batch_id}/{uuid.uuid4().hex}"
        df.select(*self.schema.fieldNames()).write.mode("error").parquet(path)
        self.spark.createDataFrame([(int(batch_id), path)], "batch_id long, path string").coalesce(
            1
        ).write.mode("append").parquet(self._log)
        return self.spark.read.schema(self.schema).parquet(path)

    def paths(self) -> list[str]:
        log = self._commits()
        if log is None:
            return []
        rows = log.groupBy("batch_id").agg(F.min("path").alias("path")).collect()
        return [r["path"] for r in rows]

    def read(self) -> DataFrame:
        """Every committed batch (empty with the declared schema before the first)."""
        paths = self.paths()
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)
