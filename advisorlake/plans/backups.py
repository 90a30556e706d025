"""Backup jobs: full copies of every table, daily splits of the facts, a summary.

Each run writes below its own new folder (``<storage root>/backups/<run>``),
reads its exports back to count them, and keeps going when one table fails,
reporting the failure in the summary.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from advisorlake.operators import exports
from advisorlake.schemas import DATABASE_TABLES, FACT_DATE_COLUMNS
from advisorlake.session import new_run_dir
from advisorlake.sources.tables import TableFolder

log = logging.getLogger(__name__)

FULL_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                            T.StructField("rows", T.LongType())])
DAILY_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                             T.StructField("day", T.DateType()),
                             T.StructField("rows", T.LongType())])
SUMMARY_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                               T.StructField("rows", T.LongType()),
                               T.StructField("full_copy", T.LongType()),
                               T.StructField("daily_files", T.LongType()),
                               T.StructField("errors", T.LongType())])


def backup_full(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Write one full export per non-empty table; rows are counted from the export."""
    counts = []
    for name, df in tables.items():
        if df.isEmpty():
            continue
        path = f"{out}/full/{name}"
        exports.write_full_copy(df, path)
        counts.append(spark.read.parquet(path).select(F.lit(name).alias("table_name"))
                      .groupBy("table_name").agg(F.count(F.lit(1)).alias("rows")))
    if not counts:
        return spark.createDataFrame([], FULL_SCHEMA)
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


def backup_by_day(spark: SparkSession, facts: dict[str, DataFrame], out: str) -> DataFrame:
    """Split each fact table into day exports; one row per table and day, counted back."""
    parts = []
    for name, df in facts.items():
        path = f"{out}/daily/{name}"
        exports.write_daily_split(name, df, path)
        parts.append(exports.read_daily_split(name, df, path).groupBy("day").agg(F.count("*").alias("rows"))
                     .select(F.lit(name).alias("table_name"), "day", "rows"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def backup_all(spark: SparkSession, tables: dict[str, Callable[[], DataFrame]], out: str) -> DataFrame:
    """Full copy of every table and daily split of the facts, continuing past failures.

    Returns one summary row per table plus a grand total (``table_name`` NULL).
    ``tables`` opens each table by name; one that cannot be opened counts as an
    error. A nonzero ``errors`` marks the run as failed.
    """
    rows = []
    for name, open_table in tables.items():
        row_count, full_copy, daily_files, errors = 0, 0, 0, 0
        df = None
        try:
            df = open_table()
            row_count = df.count()
            if row_count > 0:
                exports.write_full_copy(df, f"{out}/full/{name}")
                full_copy = 1
        except Exception:
            log.exception("full backup of %s failed", name)
            errors += 1
        if df is not None and name in FACT_DATE_COLUMNS:
            try:
                path = f"{out}/daily/{name}"
                exports.write_daily_split(name, df, path)
                daily_files = exports.read_daily_split(name, df, path).select("day").distinct().count()
            except Exception:
                log.exception("daily backup of %s failed", name)
                errors += 1
        rows.append((name, row_count, full_copy, daily_files, errors))
    manifest = spark.createDataFrame(rows, SUMMARY_SCHEMA)
    return manifest.rollup("table_name").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("rows", "full_copy", "daily_files", "errors")])


def _tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    t = TableFolder(spark, folder)
    return {name: t.table(name) for name in names}


def run_backup_full(spark: SparkSession, folder: str) -> DataFrame:
    """Full exports of the seven database tables, counted back."""
    return backup_full(spark, _tables(spark, folder, DATABASE_TABLES),
                       new_run_dir(spark, "backups"))


def run_backup_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily exports of the four fact tables, counted back per day."""
    return backup_by_day(spark, _tables(spark, folder, FACT_DATE_COLUMNS),
                         new_run_dir(spark, "backups"))


def run_backup_all(spark: SparkSession, folder: str) -> DataFrame:
    """Full and daily backups with a per-table summary and a grand total."""
    stored = TableFolder(spark, folder)
    return backup_all(spark, {name: partial(stored.table, name) for name in DATABASE_TABLES},
                      new_run_dir(spark, "backups"))


def run_date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Days covered and rows without a date, per fact table."""
    return exports.date_coverage(_tables(spark, folder, FACT_DATE_COLUMNS))


def run_wide_number_columns(spark: SparkSession, folder: str) -> DataFrame:
    """String columns holding numbers of ten or more digits, per table."""
    return exports.wide_number_columns(_tables(spark, folder, DATABASE_TABLES))
