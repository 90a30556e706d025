"""Shared fixtures: one local Spark session, the test-data folders and DuckDB."""

from __future__ import annotations

import os
import tempfile
import time
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

os.environ["TZ"] = "UTC"
time.tzset()

DATA_TABLES = ["positions", "balances", "fixed_income_orders", "equity_orders",
               "asset_types", "professions", "file_ledger", "landed_files", "report_rows"]


def data_dir(name: str) -> str:
    """A folder of the test data (sf0.001, sf0.01, sf0.1 or odd) below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="advisorlake-tests-")
    session = (SparkSession.builder.master("local[*]")
               .appName("advisorlake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", scratch)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "rdd"))
    yield session
    session.stop()


def duck(folder: str, extra_views: dict[str, str] | None = None):
    """A DuckDB connection with every table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in DATA_TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    for name, sql in (extra_views or {}).items():
        con.execute(f"CREATE VIEW {name} AS {sql}")
    return con


def normalize(value):
    if isinstance(value, Decimal):
        return value.normalize() if value != 0 else Decimal(0)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, list):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def rows_of(records) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in records),
                  key=lambda t: tuple((v is None, str(v)) for v in t))


def assert_same_rows(spark_df, duck_rows, columns: list[str] | None = None):
    cols = columns or spark_df.columns
    got = rows_of(spark_df.select(*cols).collect())
    want = rows_of(duck_rows)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\nspark : {g}\nduckdb: {w}"
