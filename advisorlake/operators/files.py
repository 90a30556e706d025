"""Landing-folder listing, report routing and the load ledger.

Everything here works on file-level metadata (one row per landed file or per
ledger entry), never on report contents, so these tables stay small however
large the reports are. The ledger is an append-only log: its current state is
the latest entry per file name, so recording the same files again changes
nothing and no row is ever updated in place.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advisorlake.functions.parsing import export_time, file_name, file_name_date
from advisorlake.schemas import REPORTS

# File names of the four reports: <report>_<anything>_<anything>.xlsx, case-sensitive.
REPORT_NAME_PATTERN = r"^(positivador|saldo|ordens_rf|ordens_rv)_.*_.*\.xlsx$"
SNAPSHOT_REPORTS = ("positivador", "saldo")
ORDER_REPORTS = ("ordens_rf", "ordens_rv")
# Two modification times within this many microseconds mean an unchanged file.
MTIME_TOLERANCE_MICROS = 1_000_000


def report_of(name: Column) -> Column:
    """The report kind of a bare file name, or NULL when no pattern matches."""
    kind = F.regexp_extract(name, REPORT_NAME_PATTERN, 1)
    return F.when(kind != "", kind)


def target_table_of(report: Column) -> Column:
    expr = F.lit(None).cast("string")
    for spec in REPORTS.values():
        expr = F.when(report == spec.report, F.lit(spec.target_table)).otherwise(expr)
    return expr


def data_date_of(report: Column, name: Column) -> Column:
    """Data date from the name: 2nd token for snapshots, 3rd for order reports."""
    return (F.when(report.isin(*SNAPSHOT_REPORTS), file_name_date(name, 2))
            .when(report.isin(*ORDER_REPORTS), file_name_date(name, 3)))


def discover_reports(landed: DataFrame) -> DataFrame:
    """Landed files whose bare name matches one of the four report patterns."""
    named = landed.select("file_path", file_name(F.col("file_path")).alias("file_name"),
                          "modified_at")
    return (named.withColumn("report", report_of(F.col("file_name")))
            .where(F.col("report").isNotNull())
            .select("file_path", "file_name", "report", "modified_at"))


def route_reports(landed: DataFrame) -> DataFrame:
    """Every landed file with its report, target table and data date; unknown kinds rejected."""
    name = file_name(F.col("file_path"))
    report = report_of(name)
    return landed.select(
        "file_path",
        report.alias("report"),
        target_table_of(report).alias("target_table"),
        report.isNotNull().alias("accepted"),
        data_date_of(report, name).alias("data_date"),
        F.when(report.isNotNull(), export_time(name)).alias("exported_at"),
    )


def latest_file(discovered: DataFrame, by: tuple[str, ...] = ("report",)) -> DataFrame:
    """The newest file per report by modification time, ties to the greater path.

    ``by`` may add grouping columns, e.g. the target month for a backfill.
    """
    order = F.struct("modified_at", "file_path")
    return (discovered.groupBy(*by)
            .agg(F.max_by("file_path", order).alias("file_path"),
                 F.max("modified_at").alias("modified_at")))


def ledger_entries(file_ledger: DataFrame) -> DataFrame:
    """Ledger rows as log entries ordered by ``load_seq`` (the row id)."""
    return file_ledger.select(F.col("id").alias("load_seq"), "nome_arquivo", "nome_tabela",
                              "ultima_modificacao", "ultimo_processamento")


def ledger_state(log: DataFrame) -> DataFrame:
    """Current ledger: per file name, the first table name and the latest times."""
    return log.groupBy("nome_arquivo").agg(
        F.min_by("nome_tabela", "load_seq").alias("nome_tabela"),
        F.max_by("ultima_modificacao", "load_seq").alias("ultima_modificacao"),
        F.max_by("ultimo_processamento", "load_seq").alias("ultimo_processamento"))


def changed_files(discovered: DataFrame, log: DataFrame) -> DataFrame:
    """Whether each discovered file is new or changed since the ledger recorded it.

    A file is changed when its modification time differs from the ledger's by
    more than one second in either direction, counting microseconds.
    """
    state = ledger_state(log).select(F.col("nome_arquivo").alias("file_name"),
                                     F.col("ultima_modificacao").alias("ledger_modified_at"))
    joined = discovered.join(state, "file_name", "left")
    drift = F.abs(F.unix_micros("modified_at") - F.unix_micros("ledger_modified_at"))
    return joined.select(
        "file_path", "report", "modified_at", "ledger_modified_at",
        (F.col("ledger_modified_at").isNull() | (drift > MTIME_TOLERANCE_MICROS)).alias("should_load"),
    )


def loaded_days(positions: DataFrame, balances: DataFrame) -> DataFrame:
    """Distinct (report, day) pairs already stored; one row per calendar day at most."""
    pos = positions.select(F.lit("positivador").alias("report"),
                           F.to_date("data_posicao").alias("data_date"))
    bal = balances.select(F.lit("saldo").alias("report"), F.col("data_saldo").alias("data_date"))
    return pos.unionByName(bal).where(F.col("data_date").isNotNull()).distinct()


def skip_loaded_dates(discovered: DataFrame, log: DataFrame, positions: DataFrame,
                      balances: DataFrame) -> DataFrame:
    """Unseen snapshot files whose data date is already stored (skipped unless forced)."""
    known = log.select(F.col("nome_arquivo").alias("file_name")).distinct()
    unseen = (discovered.where(F.col("report").isin(*SNAPSHOT_REPORTS))
              .join(known, "file_name", "left_anti")
              .withColumn("data_date", data_date_of(F.col("report"), F.col("file_name"))))
    days = loaded_days(positions, balances).withColumn("already_loaded", F.lit(True))
    return (unseen.join(days, ["report", "data_date"], "left")
            .select("file_path", "report", "data_date",
                    F.coalesce("already_loaded", F.lit(False)).alias("already_loaded")))


def files_with_rows(report_rows: DataFrame) -> DataFrame:
    """Distinct paths that have at least one decoded sheet row."""
    return report_rows.select("file_path").distinct()


def ledger_records(log: DataFrame, loaded: DataFrame, processed_at: datetime | Column | None = None
                   ) -> DataFrame:
    """New log entries for loaded files, numbered after the log's last entry.

    ``loaded`` holds ``file_name``, ``report`` and ``modified_at`` of the files
    loaded in one run (a batch of landed files, not of rows).
    """
    if processed_at is None:
        stamp = F.current_timestamp()
    elif isinstance(processed_at, Column):
        stamp = processed_at
    else:
        stamp = F.lit(processed_at).cast("timestamp")
    # The last sequence number is a scalar subquery, evaluated once.
    last = log.agg(F.coalesce(F.max("load_seq"), F.lit(0))).scalar()
    # The batch holds one row per loaded file, so numbering it in one window is cheap.
    order = Window.orderBy("modified_at", "file_name")
    return loaded.select(
        (last + F.row_number().over(order)).alias("load_seq"),
        F.col("file_name").alias("nome_arquivo"),
        target_table_of(F.col("report")).alias("nome_tabela"),
        F.col("modified_at").alias("ultima_modificacao"),
        stamp.alias("ultimo_processamento"))


def upsert_ledger(log: DataFrame, loaded: DataFrame, processed_at=None) -> DataFrame:
    """Ledger state after recording ``loaded``: update by file name, else insert."""
    return ledger_state(log.unionByName(ledger_records(log, loaded, processed_at)))
