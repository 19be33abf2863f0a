"""Typed reads of the source tables and versioned, atomically published writes.

Parquet has no transactions, so nothing is rewritten in place: every write
goes to a fresh folder and a version becomes visible only when its manifest
row is committed (see :class:`Warehouse`).
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardhouse.sources.schemas import ALL_SCHEMAS, CHANGE_SCHEMAS, SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The file system that Spark reads ``path`` with, and the path as it takes it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists.

    Anything but a clear answer, such as a store that can't be reached, is an error.
    """
    files, hadoop_path = _file_system(spark, path)
    return files.exists(hadoop_path)


def is_single_file(spark: SparkSession, path: str) -> bool:
    """Whether there is one file at ``path``, not a folder."""
    files, hadoop_path = _file_system(spark, path)
    return files.exists(hadoop_path) and files.getFileStatus(hadoop_path).isFile()


def table_location(base_dir: str, table: str) -> str:
    """Where a table lives under a folder: ``<dir>/<table>.parquet`` or ``<dir>/<table>``."""
    file_form = f"{base_dir.rstrip('/')}/{table}.parquet"
    return file_form if path_exists(SparkSession.active(), file_form) else f"{base_dir.rstrip('/')}/{table}"


def verify_schema(spark: SparkSession, location: str, schema: T.StructType, table: str) -> None:
    """Fail when the stored table misses a declared column or types it differently.

    Only the Parquet footer is consulted; data are always read with the
    declared schema, never an inferred one.
    """
    try:
        stored = spark.read.parquet(location).schema
    except Exception as exc:  # the path is missing or unreadable
        raise FileNotFoundError(f"table {table!r} not found at {location}") from exc
    stored_types = {f.name: f.dataType for f in stored.fields}
    for field in schema.fields:
        if field.name not in stored_types:
            raise SchemaMismatch(f"{table}.{field.name} is missing at {location}")
        if stored_types[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{table}.{field.name} is stored as {stored_types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, base_dir: str, table: str, verify: bool = True) -> DataFrame:
    """Read one source or feed table with its declared schema."""
    schema = (ALL_SCHEMAS | CHANGE_SCHEMAS)[table]
    location = table_location(base_dir, table)
    if verify:
        verify_schema(spark, location, schema, table)
    return spark.read.schema(schema).parquet(location)


def read_sources(
    spark: SparkSession, base_dir: str, tables: list[str] | None = None, verify: bool = True
) -> dict[str, DataFrame]:
    """Read the ten source tables (or the named subset) with declared schemas."""
    names = tables if tables is not None else list(SOURCE_SCHEMAS)
    return {name: read_table(spark, base_dir, name, verify) for name in names}


def read_all(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Read the source tables and both feeds."""
    return {name: read_table(spark, base_dir, name) for name in ALL_SCHEMAS}


def workspace_root(spark: SparkSession) -> str:
    """Shared folder for warehouse output: the session's checkpoint directory.

    A cluster names a shared folder in ``spark.checkpoint.dir``; this reads
    it from the session.  Only when nothing is set (a local session) is a
    fresh local folder created and registered as the checkpoint directory.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        import tempfile

        current = tempfile.mkdtemp(prefix="wardhouse-")
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the workspace for one run."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{workspace_root(spark)}/wardhouse/{purpose}/{stamp}-{uuid.uuid4().hex[:8]}"


#: Keys and ids take about a fifth less room than with Spark's default.
COMPRESSION = "zstd"


class Warehouse:
    """Star tables published as versions through an append-only manifest log.

    Data are never rewritten in place.  Every write goes to a fresh folder
    ``<root>/data/<table>/<write-id>``; a partitioned table (the fact, by
    encounter month) contributes one folder per partition value.  A version
    is a manifest mapping each table to the folders that currently make it
    up, committed as one row appended to ``<root>/_manifests``.  So:

    * a load is published whole or not at all (the manifest row is written
      last, after every table and check);
    * an incremental job rewrites only the partitions it touches and points
      the new manifest at the untouched partitions of the previous version;
    * readers of an older version are never disturbed, and the version being
      replaced is only ever read.

    Retention of superseded folders is left to the operator.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.root}/_manifests"

    def _stamp(self) -> str:
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{stamp}-{uuid.uuid4().hex[:8]}"

    def write(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        sort_by: list[str] | None = None,
        files_per_partition: int | None = None,
        cluster_by: str | None = None,
    ) -> "TableFiles":
        """Write ``df`` as new files of ``table`` and describe what was written.

        With ``partition_by`` every task writes its rows of each partition
        value to a file of their own, so the rows aren't moved again.  With
        ``files_per_partition`` they are first spread over so many files per
        value by a hash of ``cluster_by``; a busy value never lands in one task
        either way.  Rows are sorted by ``sort_by`` within files, which keeps
        Parquet row-group statistics selective.  Files get a Bloom filter on
        ``cluster_by``, by which lookups of few values skip most of them.
        """
        path = f"{self.root}/data/{table}/{self._stamp()}"
        out = df
        if partition_by and files_per_partition:
            salt = F.pmod(F.xxhash64(cluster_by or df.columns[0]), F.lit(files_per_partition))
            out = out.repartition(F.col(partition_by), salt)
        if sort_by:
            # Files of a partition value are written one after the other.
            out = out.sortWithinPartitions(*([partition_by] if partition_by else []), *sort_by)
        writer = out.write.mode("error").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(partition_by)
        if cluster_by:
            writer = writer.option(f"parquet.bloom.filter.enabled#{cluster_by}", "true").option("parquet.bloom.filter.adaptive.enabled", "true")
        writer.parquet(path)
        # Partition values live in the folder names, not in the files.
        schema = (df.drop(partition_by) if partition_by else df).schema.json()
        write_id = path.rsplit("/", 1)[-1]
        if not partition_by:
            return TableFiles(schema, {"": path}, write_id)
        parts: dict[str, str] = {}
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        for found in folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(folder):
            name = found.getPath().getName()
            if name.startswith(f"{partition_by}="):
                parts[name.partition("=")[2]] = f"{path}/{name}"
        return TableFiles(schema, parts, write_id)

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate result once and read it back.

        Used where a job reuses a result several times: the rows are computed
        once, the plans that read them stay small, and a lost executor
        recomputes from the staged files instead of the whole lineage.
        """
        path = f"{self.root}/_staging/{name}/{self._stamp()}"
        df.write.mode("error").option("compression", COMPRESSION).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def publish(self, tables: dict[str, "TableFiles"]) -> str:
        """Commit a manifest for ``tables``; returns the new version id."""
        version = self._stamp()
        self._commit(version, datetime.now(timezone.utc).replace(tzinfo=None), tables)
        return version

    def _commit(self, version: str, published_at: datetime, tables: dict[str, "TableFiles"]) -> None:
        rows = [
            (version, published_at, name, tf.schema, part, path)
            for name, tf in tables.items()
            for part, path in (tf.parts.items() if tf.parts else [(None, None)])
        ]
        manifest = self.spark.createDataFrame(
            rows,
            "version string, published_at timestamp_ntz, table_name string, schema string, "
            "part string, path string",
        )
        manifest.coalesce(1).write.mode("append").parquet(self.log_path)

    def attach(self, version: str, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a further table of a published version and read it back.

        The version's other tables stay as they are.  A table attached again
        replaces the earlier one.
        """
        log = self.spark.read.parquet(self.log_path).where(F.col("version") == version)
        published_at = log.agg(F.min("published_at")).first()[0]
        if published_at is None:
            raise FileNotFoundError(f"version {version} is not published under {self.root}")
        files = self.write(name, df)
        self._commit(version, published_at, {name: files})
        return self.read_files(files)

    def manifest(self, version: str | None = None) -> dict[str, "TableFiles"]:
        """Tables of ``version`` (default: the latest published one)."""
        if not path_exists(self.spark, self.log_path):
            return {}
        log = self.spark.read.parquet(self.log_path)
        if version is None:
            latest = log.agg(F.max_by("version", "published_at").alias("v")).first()
            if latest is None or latest["v"] is None:
                return {}
            version = latest["v"]
        out: dict[str, TableFiles] = {}
        # Folder names begin with the time of writing: of a table attached twice the later one counts.
        for r in log.where(F.col("version") == version).orderBy("path").collect():
            tf = out.setdefault(r["table_name"], TableFiles(r["schema"], {}))
            tf.schema = r["schema"]
            if r["path"] is not None:
                tf.parts[r["part"]] = r["path"]
        return out

    def current_version(self) -> str | None:
        if not path_exists(self.spark, self.log_path):
            return None
        log = self.spark.read.parquet(self.log_path)
        latest = log.agg(F.max_by("version", "published_at").alias("v")).first()
        return latest["v"] if latest else None

    def read_files(self, tf: "TableFiles", parts: list[str] | None = None) -> DataFrame:
        """Read the files of a table, optionally only some partitions."""
        schema = T.StructType.fromJson(json.loads(tf.schema))
        wanted = None if parts is None else set(parts)
        paths = [p for k, p in tf.parts.items() if wanted is None or partition_value(k) in wanted]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return (
            self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths)
        )

    def read(self, table: str, version: str | None = None) -> DataFrame:
        tables = self.manifest(version)
        if table not in tables:
            raise FileNotFoundError(f"{table} is not published under {self.root}")
        return self.read_files(tables[table])


@dataclass
class TableFiles:
    """The files of one table in a version: its schema and folder per partition."""

    schema: str
    parts: dict[str, str]
    write_id: str = ""

    def replace_parts(self, new: "TableFiles", dropped: set[str] | None = None) -> "TableFiles":
        """These partitions, with those of ``new`` replacing equal ones and ``dropped`` removed."""
        gone = set(dropped or set()) | {partition_value(k) for k in new.parts}
        merged = {k: v for k, v in self.parts.items() if partition_value(k) not in gone}
        merged.update(new.parts)
        return TableFiles(self.schema, merged)

    def add_parts(self, new: "TableFiles", tag: str) -> "TableFiles":
        """These folders plus those of ``new``, which hold additional rows of their partitions."""
        merged = dict(self.parts)
        for k, v in new.parts.items():
            merged[f"{k}@{tag}"] = v
        return TableFiles(self.schema, merged)


def partition_value(part_key: str) -> str:
    """The partition value of a manifest key (``value`` or ``value@write``)."""
    return part_key.split("@", 1)[0]
