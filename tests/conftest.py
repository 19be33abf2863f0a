"""Shared fixtures: one local Spark session and DuckDB views over a table folder."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from wardhouse.session import get_session
from wardhouse.sources.schemas import ALL_SCHEMAS


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = get_session("local[*]", app_name="wardhouse-tests", extra={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wardhouse-tests-"))
    yield session


def loaded(spark: SparkSession, sources, as_of=None):
    """Load ``sources`` into a fresh temporary warehouse and return the published star."""
    from wardhouse.plans.star import DEFAULT_AS_OF, load_star_full
    from wardhouse.sources.io import Warehouse

    root = tempfile.mkdtemp(prefix="wardhouse-star-")
    return load_star_full(sources, Warehouse(spark, root), as_of or DEFAULT_AS_OF)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_root: str) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root: str) -> str:
    return f"{data_root}/odd"


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every source and feed table of ``folder`` as a view."""
    con = duckdb.connect()
    for t in ALL_SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _key(row) -> tuple:
    return tuple((v is None, str(v)) for v in row)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=_key)


def assert_same(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """The DataFrame holds exactly the rows (and column names) the SQL returns."""
    cur = con.execute(sql)
    expected = sorted(cur.fetchall(), key=_key)
    names = [d[0] for d in cur.description]
    assert df.columns == names
    got = rows(df)
    assert len(got) == len(expected)
    assert got == expected
