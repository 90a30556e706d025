"""Ingestion jobs over a table folder: landing listing, ledger checks and report cleaning.

Each ``run_*`` function takes a session and the folder holding the stored
tables, the landing listing (``landed_files``) and the decoded report sheets
(``report_rows``), and returns its result as a DataFrame; jobs that write tables do so first.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advisorlake.operators import cleaning, files, lookups
from advisorlake.plans import loading
from advisorlake.plans.figures import AdvisorFigures
from advisorlake.plans.warehouse import Warehouse
from advisorlake.schemas import REPORTS
from advisorlake.session import new_run_dir, store_once
from advisorlake.sources.tables import TableFolder

# Processing time of a recorded batch unless the caller names one; fixed, so that reruns agree.
PROCESSED_AT = datetime(2025, 2, 1, tzinfo=timezone.utc)


def run_discover_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Report workbooks of the landing folder by kind."""
    return files.discover_reports(TableFolder(spark, folder).landed_files)


def run_route_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed file with its report, target table and data date."""
    return files.route_reports(TableFolder(spark, folder).landed_files)


def run_latest_file(spark: SparkSession, folder: str) -> DataFrame:
    """The newest landed file of each report."""
    return files.latest_file(run_discover_reports(spark, folder)).select(
        "report", "file_path", "modified_at")


def run_changed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each discovered file is new or changed since the ledger saw it."""
    t = TableFolder(spark, folder)
    return files.changed_files(files.discover_reports(t.landed_files),
                               files.ledger_entries(t.file_ledger))


def run_skip_loaded_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Unseen snapshot files whose data date is already stored."""
    t = TableFolder(spark, folder)
    return files.skip_loaded_dates(files.discover_reports(t.landed_files),
                                   files.ledger_entries(t.file_ledger), t.positions, t.balances)


def run_upsert_ledger(spark: SparkSession, folder: str, processed_at: datetime = PROCESSED_AT) -> DataFrame:
    """Append every discovered file that has sheet rows to the ledger and return its state."""
    t = TableFolder(spark, folder)
    wh = loading.seeded_warehouse(spark, folder, "upsert_ledger", ["file_ledger"])
    loaded = t.landed_files.join(files.files_with_rows(t.report_rows), "file_path", "left_semi")
    loading.record_files(wh, loaded, processed_at)
    return files.ledger_state(wh.ledger_log())


def run_order_file_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Latest valid order date and reference month of each order file."""
    t = TableFolder(spark, folder)
    return cleaning.order_file_dates(t.landed_files, t.report_rows)


def run_clean_positions_report(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return cleaning.clean_positions_report(t.landed_files, t.report_rows)


def run_clean_balances_report(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return cleaning.clean_balances_report(t.landed_files, t.report_rows)


def run_clean_fixed_income_report(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return cleaning.clean_fixed_income_report(t.landed_files, t.report_rows)


def run_clean_equity_report(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return cleaning.clean_equity_report(t.landed_files, t.report_rows)


def run_report_parse_errors(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return cleaning.report_parse_errors(t.landed_files, t.report_rows)


def run_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return cleaning.header_drift(t.landed_files, t.report_rows)


# ---------------------------------------------------------------- loads
# Loads write to a warehouse. Each run opens a new one below the session's storage
# root, over the tables of ``folder``, and returns the loaded table (or log) as the
# warehouse then has it.

def _newest_path(t: TableFolder, report: str) -> str | None:
    row = (files.latest_file(files.discover_reports(t.landed_files))
           .where(F.col("report") == report).select("file_path").first())
    return row[0] if row else None


def _load_newest(spark: SparkSession, folder: str, report: str) -> DataFrame:
    t = TableFolder(spark, folder)
    table = REPORTS[report].table
    lookup = {"positions": ["professions"], "balances": [],
              "fixed_income_orders": ["asset_types"], "equity_orders": ["asset_types"]}[table]
    wh = loading.seeded_warehouse(spark, folder, f"load_{table}",
                                  [table, "file_ledger", *lookup])
    path = _newest_path(t, report)
    if path is not None:
        loading.load_file(wh, t.landed_files, t.report_rows, report, path)
    return wh.table(REPORTS[report].table)


def run_load_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Positions after loading the newest position report."""
    return _load_newest(spark, folder, "positivador")


def run_load_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Balances after loading the newest balance report."""
    return _load_newest(spark, folder, "saldo")


def run_load_fixed_income_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed-income orders after loading the newest fixed-income order report."""
    return _load_newest(spark, folder, "ordens_rf")


def run_load_equity_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Equity orders after loading the newest equity order report."""
    return _load_newest(spark, folder, "ordens_rv")


def load_newest_with_figures(spark: SparkSession, folder: str) -> tuple[Warehouse, AdvisorFigures]:
    """Store the advisor figures, load the newest file of each report, and bring the figures up to date."""
    t = TableFolder(spark, folder)
    wh = loading.seeded_warehouse(spark, folder, "advisor_figures")
    figures = AdvisorFigures.create(wh, new_run_dir(spark, "stored_figures"))
    for report, path in run_latest_file(spark, folder).select("report", "file_path").orderBy("report").collect():
        if report in REPORTS:
            loading.load_file(wh, t.landed_files, t.report_rows, report, path)
    figures.refresh()
    return wh, figures


def run_refreshed_advisor_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Stored advisor figures after the newest reports, with only the replaced months computed again."""
    return load_newest_with_figures(spark, folder)[1].table()


def run_ingest_new_reports(spark: SparkSession, folder: str) -> DataFrame:
    """One ingestion run over the landing folder: action per discovered file."""
    t = TableFolder(spark, folder)
    wh = loading.seeded_warehouse(spark, folder, "ingest_new_reports")
    return loading.ingest_new_reports(wh, t.landed_files, t.report_rows)


def run_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Load audit written by one ingestion run."""
    t = TableFolder(spark, folder)
    wh = loading.seeded_warehouse(spark, folder, "load_audit")
    loading.ingest_new_reports(wh, t.landed_files, t.report_rows)
    return wh.load_audit()


def run_backfill_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Backlog load: newest file per report and target month, months ascending."""
    t = TableFolder(spark, folder)
    wh = loading.seeded_warehouse(spark, folder, "backfill_reports")
    return loading.backfill_reports(wh, t.landed_files, t.report_rows)


def run_month_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each month after the whole landing backlog was loaded."""
    t = TableFolder(spark, folder)
    wh = loading.seeded_warehouse(spark, folder, "month_versions")
    loading.load_backlog(wh, t.landed_files, t.report_rows)
    return loading.month_versions(wh)


def run_quarantine_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sheet rows that loads of the newest files refuse to a quarantine table and return it."""
    t = TableFolder(spark, folder)
    return store_once(cleaning.quarantine_rejected_rows(t.landed_files, t.report_rows), "quarantine")


def run_restatement_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per-client preview of what the newest position report changes."""
    t = TableFolder(spark, folder)
    return loading.restatement_changes(t.positions, t.landed_files, t.report_rows)


def run_register_professions(spark: SparkSession, folder: str) -> DataFrame:
    """Professions list with every profession seen in positions added."""
    t = TableFolder(spark, folder)
    return lookups.register_professions(t.table("professions"), t.positions)


def run_register_asset_types(spark: SparkSession, folder: str) -> DataFrame:
    """Asset type list with unseen fixed-income and equity product types added."""
    t = TableFolder(spark, folder)
    return lookups.register_asset_types(t.table("asset_types"), t.fixed_income_orders,
                                        t.equity_orders)
