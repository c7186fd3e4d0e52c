"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import datetime
import os
import tempfile

import duckdb
import pandas
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = [
    "results", "races", "drivers", "constructors", "pit_stops", "driver_standings",
    "constructor_standings", "constructor_results", "finish_status",
]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, from TEST_DATA_DIR (no default)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("podium-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="podium-ckpt-"))
    yield session
    session.stop()


@pytest.fixture
def out_dir():
    """A fresh output root for tables written by one test."""
    return tempfile.mkdtemp(prefix="podium-out-")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with a view per raw table under ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def rows_of_spark(df, digits: int = 6):
    return normalise(df.toPandas(), digits)


def _when(v) -> str:
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if not isinstance(v, datetime.datetime):
        v = datetime.datetime.combine(v, datetime.time())
    return v.replace(tzinfo=None).isoformat()


def normalise(pdf, digits: int = 6):
    import math

    out = []
    for rec in pdf.itertuples(index=False):
        row = []
        for v in rec:
            if v is None or v is pandas.NA or v is pandas.NaT:
                row.append(None)
            elif isinstance(v, float):
                row.append(None if math.isnan(v) else round(v, digits))
            elif hasattr(v, "item"):
                x = v.item()
                row.append(round(x, digits) if isinstance(x, float) else x)
            elif isinstance(v, (datetime.date, datetime.datetime)) or hasattr(v, "to_pydatetime"):
                row.append(_when(v))
            else:
                row.append(v)
        out.append(tuple(row))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_matches_sql(df, root: str, sql: str, digits: int = 6):
    """The Spark result equals the DuckDB reference query as a multiset of rows."""
    expected_pdf = duck(root).execute(sql).df()
    assert list(df.columns) == list(expected_pdf.columns), (df.columns, list(expected_pdf.columns))
    got = rows_of_spark(df, digits)
    exp = normalise(expected_pdf, digits)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)
