"""Readers for stored tables.

A *table folder* holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files). This is the layout of a database export and
of the inputs the jobs read; the warehouse of :mod:`advisorlake.plans.warehouse`
keeps the months that loads replace beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from advisorlake.schemas import LANDED_FILES, REPORT_ROWS, TABLE_SCHEMAS

# Declared schemas of the tables a folder may hold; reading with them skips
# schema inference and fails fast when a file's columns or types drift.
DECLARED_SCHEMAS = {**TABLE_SCHEMAS, "landed_files": LANDED_FILES, "report_rows": REPORT_ROWS}


def table_location(folder: str, name: str) -> str:
    """Path of one table of a table folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a table folder; Catalyst prunes columns and pushes filters."""
    reader = spark.read
    if name in DECLARED_SCHEMAS:
        reader = reader.schema(DECLARED_SCHEMAS[name])
    return reader.parquet(table_location(folder, name))


class TableFolder:
    """Named access to the tables of a table folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    # Shorthands for the tables most jobs read.
    @property
    def positions(self) -> DataFrame:
        return self.table("positions")

    @property
    def balances(self) -> DataFrame:
        return self.table("balances")

    @property
    def fixed_income_orders(self) -> DataFrame:
        return self.table("fixed_income_orders")

    @property
    def equity_orders(self) -> DataFrame:
        return self.table("equity_orders")

    @property
    def landed_files(self) -> DataFrame:
        return self.table("landed_files")

    @property
    def report_rows(self) -> DataFrame:
        return self.table("report_rows")

    @property
    def file_ledger(self) -> DataFrame:
        return self.table("file_ledger")
