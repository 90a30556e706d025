"""Reporting jobs over a table folder: KPIs, client views and chart breakdowns.

Each ``run_*`` function takes a session and the folder holding the stored
tables (``<table>.parquet``) and returns the job's result as a DataFrame. Chart
jobs store the advisor figures first; everything else is lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from advisorlake.operators import breakdowns, client_care, client_months, clients, kpis
from advisorlake.schemas import BREAKDOWNS, KPI_MEASURES
from advisorlake.session import store_once
from advisorlake.sources.tables import TableFolder


def _figures(t: TableFolder) -> DataFrame:
    return kpis.advisor_monthly(t.positions, t.fixed_income_orders, t.equity_orders, t.balances)


def _figures_once(spark: SparkSession, folder: str, measures: list[str]) -> DataFrame:
    """Stored advisor figures, so that codes and chart rows share one read of the facts."""
    return store_once(_figures(TableFolder(spark, folder)).select(*kpis.ADVISOR_KEYS, *measures), "advisor-figures")


def _breakdown(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return breakdowns.breakdown(_figures_once(spark, folder, breakdowns.measures_of(name)), name)


def run_advisor_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly figures per advisor."""
    return _figures(TableFolder(spark, folder))


def run_office_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly figures for the whole office, computed from the facts."""
    t = TableFolder(spark, folder)
    return kpis.office_monthly(t.positions, t.fixed_income_orders, t.equity_orders, t.balances)


def run_kpi_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Office figures against the sum of advisor figures, per month and measure."""
    t = TableFolder(spark, folder)
    return kpis.kpi_reconciliation(t.positions, t.fixed_income_orders, t.equity_orders, t.balances)


def run_unattributed_order_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Order volume that no advisor-month of positions can show."""
    t = TableFolder(spark, folder)
    return kpis.unattributed_order_volume(t.positions, t.fixed_income_orders, t.equity_orders)


def run_distinct_clients_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct clients per advisor and month."""
    return kpis.distinct_clients_monthly(TableFolder(spark, folder).positions)


def run_approx_distinct_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct clients per advisor and month."""
    return kpis.approx_distinct_clients(TableFolder(spark, folder).positions)


def run_position_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Client-months held by more than one positions row."""
    return kpis.position_duplicates(TableFolder(spark, folder).positions)


def run_client_inflow_history(spark: SparkSession, folder: str) -> DataFrame:
    """Running and accumulated net inflow per position row."""
    return clients.client_inflow_history(TableFolder(spark, folder).positions)


def run_activation_300k(spark: SparkSession, folder: str) -> DataFrame:
    """Each client's 300K activation month."""
    return clients.activation_300k(TableFolder(spark, folder).positions)


def run_client_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct client profile variants with milestones."""
    t = TableFolder(spark, folder)
    return clients.client_profiles(t.positions, t.balances, t.equity_orders)


def run_activation_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly active, activated, churned and 300K-activated clients."""
    return clients.activation_cohorts(TableFolder(spark, folder).positions)


def run_client_profile_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Clients with several profile variants and the fields that differ."""
    return clients.client_profile_conflicts(run_client_profiles(spark, folder))


def run_label_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of advisors and months used by the masked charts."""
    return breakdowns.label_encoding(_figures_once(spark, folder, []))


def run_masked_advisor_table(spark: SparkSession, folder: str) -> DataFrame:
    """Advisor figures with coded keys and masked measures."""
    return breakdowns.masked_advisor_table(_figures_once(spark, folder, KPI_MEASURES))


def run_masked_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Five-row preview of the masked advisor table."""
    return breakdowns.masked_preview(_figures_once(spark, folder, KPI_MEASURES))


def run_revenue_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue lines of the top 50 advisor-months by revenue."""
    return _breakdown(spark, folder, "revenue")


def run_custody_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Custody classes of the top 50 advisor-months by custody."""
    return _breakdown(spark, folder, "custody")


def run_inflow_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Inflow channels of the top 50 advisor-months by net inflow."""
    return _breakdown(spark, folder, "inflow")


def run_client_mix_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """PF and PJ client counts of the top 50 advisor-months by clients."""
    return _breakdown(spark, folder, "client_mix")


def run_volume_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed-income and equity volume of the top 50 advisor-months by volume."""
    return _breakdown(spark, folder, "volume")


def run_breakdown_advisor_order(spark: SparkSession, folder: str) -> DataFrame:
    """Chart order of advisors in each breakdown."""
    measures = sorted({m for name in BREAKDOWNS for m in breakdowns.measures_of(name)})
    return breakdowns.breakdown_advisor_order(_figures_once(spark, folder, measures))


VIEW_NAMES = ("advisor_monthly", "office_monthly", "client_profiles")


def register_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the advisor, office and client results as temporary SQL views.

    Registering again replaces the views. Returns each view's row count,
    computed lazily through SQL on the views themselves.
    """
    t = TableFolder(spark, folder)
    kpis.advisor_monthly(t.positions, t.fixed_income_orders, t.equity_orders, t.balances) \
        .createOrReplaceTempView("advisor_monthly")
    kpis.office_monthly(t.positions, t.fixed_income_orders, t.equity_orders, t.balances) \
        .createOrReplaceTempView("office_monthly")
    clients.client_profiles(t.positions, t.balances, t.equity_orders) \
        .createOrReplaceTempView("client_profiles")
    counts = " UNION ALL ".join(
        f"SELECT '{name}' AS view_name, COUNT(*) AS row_count FROM {name}" for name in VIEW_NAMES)
    return spark.sql(counts)


def run_register_views(spark: SparkSession, folder: str) -> DataFrame:
    """Named SQL views over the current tables, with their row counts."""
    return register_views(spark, folder)


def run_advisor_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    """Advisor custody, net inflow and revenue against the previous calendar month."""
    return kpis.advisor_month_over_month(_figures(TableFolder(spark, folder)))


def run_custody_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Each advisor's monthly change in custody, by cause."""
    return client_months.custody_bridge(TableFolder(spark, folder).positions)


def run_client_history(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which each client's advisor, segment, profession and sex stayed the same."""
    return client_months.client_history(TableFolder(spark, folder).positions)


def run_idle_cash(spark: SparkSession, folder: str) -> DataFrame:
    """Clients whose cash lies uninvested."""
    t = TableFolder(spark, folder)
    return client_care.idle_cash(t.balances, t.fixed_income_orders, t.equity_orders)


def run_maturing_investments(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed income that clients hold on the day of the latest order, with its maturity."""
    t = TableFolder(spark, folder)
    return client_care.maturing_investments(t.fixed_income_orders, t.positions)


def run_order_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Orders by the advisor they name and the client's advisor on that day."""
    t = TableFolder(spark, folder)
    return client_care.order_credit(t.positions, t.fixed_income_orders, t.equity_orders)
