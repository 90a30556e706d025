"""Plan checks: no cartesian products or Python evaluation, pruning, partition independence."""

from __future__ import annotations

import os
import tempfile
from datetime import date

import pytest

from advisorlake.operators import clients, kpis
from advisorlake.plans import ingestion, reporting
from tests.conftest import data_dir, rows_of

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

JOBS = [reporting.run_advisor_monthly, reporting.run_office_monthly, reporting.run_client_profiles,
        reporting.run_activation_300k, reporting.run_masked_advisor_table,
        reporting.run_revenue_breakdown, reporting.run_kpi_reconciliation,
        ingestion.run_clean_positions_report, ingestion.run_report_parse_errors,
        ingestion.run_changed_files, ingestion.run_upsert_ledger,
        ingestion.run_register_professions, ingestion.run_register_asset_types,
        ingestion.run_quarantine_rejected_rows, ingestion.run_restatement_changes,
        reporting.run_label_encoding, reporting.run_breakdown_advisor_order,
        reporting.run_client_profile_conflicts, reporting.run_position_duplicates]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plans_have_no_cartesian_product_or_python(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in text, f"{op} in plan of {job.__name__}"


def test_scans_read_only_needed_columns(spark):
    df = reporting.run_distinct_clients_monthly(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert "ReadSchema: struct<codigo_assessor:string,codigo_cliente:bigint,data_posicao:" in text


def test_chart_jobs_and_reconciliation_read_facts_once(spark):
    folder = data_dir("sf0.001")
    for job in (reporting.run_breakdown_advisor_order, reporting.run_masked_advisor_table):
        assert "positions.parquet" not in plan_text(job(spark, folder))  # the stored figures replace them
    assert plan_text(reporting.run_kpi_reconciliation(spark, folder)).count("positions.parquet") == 1


def test_parse_errors_read_data_rows_once(spark):
    text = plan_text(ingestion.run_report_parse_errors(spark, data_dir("sf0.001")))
    assert text.count("GreaterThan(row_num,1)") == 1


def test_results_do_not_depend_on_partitioning(spark):
    base = data_dir("odd")
    pos = spark.read.parquet(f"{base}/positions.parquet")
    rf = spark.read.parquet(f"{base}/fixed_income_orders.parquet")
    rv = spark.read.parquet(f"{base}/equity_orders.parquet")
    bal = spark.read.parquet(f"{base}/balances.parquet")
    one = kpis.advisor_monthly(pos.coalesce(1), rf.coalesce(1), rv.coalesce(1), bal.coalesce(1))
    many = kpis.advisor_monthly(pos.repartition(17), rf.repartition(5), rv.repartition(7),
                                bal.repartition(3))
    assert rows_of(one.collect()) == rows_of(many.collect())
    a = clients.client_inflow_history(pos.coalesce(1))
    b = clients.client_inflow_history(pos.repartition(11, "id"))
    assert rows_of(a.collect()) == rows_of(b.collect())
