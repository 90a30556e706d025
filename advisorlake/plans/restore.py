"""Rebuild the database from its full copies and prove that nothing changed.

A backup that can be restored holds, beside the copies, a summary of what each
table contained when it was taken. A database is a folder with one folder per
table and a log that names the finished ones. A table joins the log only when
all of its rows are written, so a restore that was stopped is simply started
again, and one that is repeated writes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advisorlake.operators import exports
from advisorlake.plans.backups import backup_full
from advisorlake.schemas import DATABASE_TABLES, TABLE_SCHEMAS
from advisorlake.session import new_run_dir
from advisorlake.sources.tables import TableFolder

LOG = "table_name string, path string"


class RestoreMismatch(RuntimeError):
    """Restored tables differ from what was backed up."""


def write_backup(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> None:
    """Full copies of the tables and a summary of their contents, taken from the tables themselves."""
    backup_full(spark, tables, out)
    exports.contents(tables).coalesce(1).write.parquet(f"{out}/contents")


def restored_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """The tables of a database that are completely restored."""
    log = spark.read.schema(LOG).parquet(f"{database}/restored").collect()
    return {row.table_name: spark.read.parquet(row.path) for row in log}


def differences(expected: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Tables whose rows or columns differ from a summary: ``table_name``, ``expected_rows``, ``rows``."""
    summary = ["table_name", "columns", "rows", "one", "two"]
    found = exports.contents(tables).select(*summary)
    one_sided = [a.exceptAll(b).select("table_name").distinct() for a, b in
                 ((expected.select(*summary), found), (found, expected.select(*summary)))]
    wrong = one_sided[0].union(one_sided[1]).distinct()
    return (wrong.join(expected.select("table_name", F.col("rows").alias("expected_rows")), "table_name", "left")
            .join(found.select("table_name", "rows"), "table_name", "left"))


def restore_backup(spark: SparkSession, backup: str, database: str) -> dict[str, DataFrame]:
    """Restore every table of a backup that the database does not have yet, and compare all of them.

    Raises ``RestoreMismatch`` with the tables that differ.
    """
    spark.createDataFrame([], LOG).write.mode("ignore").parquet(f"{database}/restored")
    expected = spark.read.parquet(f"{backup}/contents")
    done = restored_tables(spark, database)
    for name, rows in expected.select("table_name", "rows").collect():
        if name in done:
            continue
        # Empty tables have no copy; their columns are declared.
        copy = spark.read.parquet(f"{backup}/full/{name}") if rows else spark.createDataFrame([], TABLE_SCHEMAS[name])
        path = f"{database}/{name}/{uuid.uuid4().hex}"
        copy.write.parquet(path)
        spark.createDataFrame([(name, path)], LOG).coalesce(1).write.mode("append").parquet(f"{database}/restored")
    tables = restored_tables(spark, database)
    wrong = differences(expected, tables).collect()
    if wrong:
        raise RestoreMismatch("; ".join(
            f"{row.table_name}: {row.rows} rows, {row.expected_rows} expected" for row in wrong))
    return tables


def run_restore_backup(spark: SparkSession, folder: str) -> DataFrame:
    """Back up the seven tables, rebuild them from the copies, and list what came back per month."""
    stored = TableFolder(spark, folder)
    backup = new_run_dir(spark, "backups")
    write_backup(spark, {name: stored.table(name) for name in DATABASE_TABLES}, backup)
    return exports.table_months(restore_backup(spark, backup, new_run_dir(spark, "restored")))
