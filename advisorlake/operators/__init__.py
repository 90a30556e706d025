"""DataFrame -> DataFrame operators for the advisory data.

Some operators ship a reference query in DuckDB SQL beside their code
(``<query>.sql``); the tests run it over the same tables and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The reference SQL text of a query, kept beside the operator that computes it."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL in this package."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


# Reference queries that read other queries' results as views.
REFERENCE_SQL_VIEWS = {
    "client_profiles": ["activation_300k"],
    "activation_cohorts": ["activation_300k"],
    "client_profile_conflicts": ["client_profiles"],
    "label_encoding": ["advisor_monthly"],
    "masked_advisor_table": ["advisor_monthly", "label_encoding"],
    "masked_preview": ["masked_advisor_table"],
    "revenue_breakdown": ["advisor_monthly", "label_encoding"],
    "custody_breakdown": ["advisor_monthly", "label_encoding"],
    "inflow_breakdown": ["advisor_monthly", "label_encoding"],
    "client_mix_breakdown": ["advisor_monthly", "label_encoding"],
    "volume_breakdown": ["advisor_monthly", "label_encoding"],
    "breakdown_advisor_order": ["revenue_breakdown", "custody_breakdown", "inflow_breakdown",
                                "client_mix_breakdown", "volume_breakdown"],
    "kpi_reconciliation": ["office_monthly", "advisor_monthly"],
    "advisor_month_over_month": ["advisor_monthly"],
    "register_views": ["advisor_monthly", "office_monthly", "client_profiles"],
    "load_positions": ["latest_file", "route_reports", "clean_positions_report"],
    "load_balances": ["latest_file", "route_reports", "clean_balances_report"],
    "load_fixed_income_orders": ["latest_file", "order_file_dates", "clean_fixed_income_report"],
    "load_equity_orders": ["latest_file", "order_file_dates", "clean_equity_report"],
    "restatement_changes": ["latest_file", "route_reports", "clean_positions_report"],
    "ingest_new_reports": ["discover_reports", "route_reports", "order_file_dates", "latest_file",
                           "changed_files", "skip_loaded_dates", "clean_positions_report",
                           "clean_balances_report", "clean_fixed_income_report",
                           "clean_equity_report"],
    "month_versions": ["discover_reports", "route_reports", "order_file_dates", "clean_positions_report",
                       "clean_balances_report", "clean_fixed_income_report", "clean_equity_report"],
    "backfill_reports": ["discover_reports", "route_reports", "order_file_dates",
                         "clean_positions_report", "clean_balances_report",
                         "clean_fixed_income_report", "clean_equity_report"],
}


def standalone_sql_text(sql: str, views: list[str]) -> str:
    """Any SQL text with the named reference queries inlined as common table expressions."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in REFERENCE_SQL_VIEWS.get(n, []):
            visit(dep)
            if dep not in order:
                order.append(dep)
        if n not in order:
            order.append(n)

    for v in views:
        visit(v)
    ctes = ",\n".join(f"{dep} AS (\n{_body(dep)}\n)" for dep in order)
    body = "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).lstrip()
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def _body(name: str) -> str:
    return "\n".join(line for line in reference_sql(name).splitlines()
                     if not line.lstrip().startswith("--"))


def standalone_reference_sql(name: str) -> str:
    """A reference query with the queries it reads inlined as common table expressions."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in REFERENCE_SQL_VIEWS.get(n, []):
            visit(dep)
            if dep not in order:
                order.append(dep)

    visit(name)
    if not order:
        return reference_sql(name)
    ctes = ",\n".join(f"{dep} AS (\n{_body(dep)}\n)" for dep in order)
    body = _body(name).lstrip()
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
