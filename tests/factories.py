"""Small hand-built tables for tests: rows default every column to NULL."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from advisorlake.schemas import (ASSET_TYPES, BALANCES, EQUITY_ORDERS, FILE_LEDGER,
                                 FIXED_INCOME_ORDERS, LANDED_FILES, POSITIONS, PROFESSIONS,
                                 REPORT_ROWS)

SCHEMAS = {
    "positions": POSITIONS, "balances": BALANCES, "fixed_income_orders": FIXED_INCOME_ORDERS,
    "equity_orders": EQUITY_ORDERS, "asset_types": ASSET_TYPES, "professions": PROFESSIONS,
    "file_ledger": FILE_LEDGER, "landed_files": LANDED_FILES, "report_rows": REPORT_ROWS,
}


def _convert(value, dtype):
    name = dtype.simpleString()
    if value is None:
        return None
    if name.startswith("decimal") and not isinstance(value, Decimal):
        return Decimal(str(value))
    if name == "date" and isinstance(value, str):
        return date.fromisoformat(value)
    if name in ("timestamp", "timestamp_ntz") and isinstance(value, str):
        return datetime.fromisoformat(value)
    return value


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = SCHEMAS[name]
    data = [tuple(_convert(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def cells(*values) -> list:
    """Sheet cells from (kind, text) pairs or None for blanks; a bare string is text."""
    out = []
    for v in values:
        if v is None:
            out.append(None)
        elif isinstance(v, tuple):
            out.append({"kind": v[0], "text": v[1]})
        else:
            out.append({"kind": "text", "text": v})
    return out


def write_folder(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> str:
    """Write tables as ``<folder>/<name>.parquet`` and return the folder."""
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder
