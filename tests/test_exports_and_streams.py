"""Backups read back equal to their source; stream jobs end equal to batch results."""

from __future__ import annotations

import os
import tempfile
import time
from datetime import date

from pyspark.sql import functions as F

from advisorlake.operators import kpis
from advisorlake.plans import backups
from advisorlake.streaming import kpi_stream
from tests.conftest import data_dir
from tests.factories import table


def test_full_copy_and_daily_split_read_back(spark):
    pos = table(spark, "positions", [
        {"id": 1, "codigo_assessor": "A1", "data_posicao": "2024-01-05 10:30:00"},
        {"id": 2, "codigo_assessor": "A1", "data_posicao": "2024-01-05 11:00:00"},
        {"id": 3, "codigo_assessor": "A2", "data_posicao": "2024-02-07 00:00:00"},
        {"id": 4, "codigo_assessor": "A2", "data_posicao": "2024-02-07 00:00:00"},
        {"id": 5, "codigo_assessor": "A2", "data_posicao": None},
    ])
    empty = table(spark, "professions", [])
    out = tempfile.mkdtemp(prefix="backup-", dir="/tmp") + "/run"
    full = {r["table_name"]: r["rows"]
            for r in backups.backup_full(spark, {"positions": pos, "professions": empty}, out).collect()}
    assert full == {"positions": 5}
    back = spark.read.parquet(f"{out}/full/positions")
    assert back.exceptAll(pos).count() == 0 and pos.exceptAll(back).count() == 0
    days = {(r["table_name"], r["day"]): r["rows"]
            for r in backups.backup_by_day(spark, {"positions": pos}, out).collect()}
    assert days == {("positions", date(2024, 1, 5)): 2, ("positions", date(2024, 2, 7)): 2}
    assert os.path.isdir(f"{out}/daily/positions/year=2024/month=01/day=2024-01-05")
    day_rows = spark.read.parquet(f"{out}/daily/positions/year=2024/month=01/day=2024-01-05")
    assert day_rows.schema["data_posicao"].dataType.simpleString() == "date"


def test_backup_all_summary_counts_and_totals(spark):
    pos = table(spark, "positions", [{"id": 1, "data_posicao": "2024-01-05 10:30:00"},
                                     {"id": 2, "data_posicao": None}])
    prof = table(spark, "professions", [])
    out = tempfile.mkdtemp(prefix="backup-", dir="/tmp") + "/run"
    rows = {r["table_name"]: tuple(r)[1:] for r in
            backups.backup_all(spark, {"positions": lambda: pos, "professions": lambda: prof}, out).collect()}
    assert rows == {"positions": (2, 1, 1, 0), "professions": (0, 0, 0, 0), None: (2, 1, 1, 0)}


def test_kpi_stream_matches_batch_and_survives_restart(spark):
    base = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="kpi-stream-", dir="/tmp")
    sources = {}
    tables = {}
    for name in ("positions", "fixed_income_orders", "equity_orders", "balances"):
        df = spark.read.parquet(f"{base}/{name}.parquet")
        tables[name] = df
        folder = f"{root}/in/{name}"
        df.repartitionByRange(3, "id").sortWithinPartitions("id").write.parquet(folder)
        parts = sorted(p for p in os.listdir(folder) if p.endswith(".parquet"))
        now = time.time() - 100
        for i, p in enumerate(parts):
            os.utime(f"{folder}/{p}", (now + i, now + i))
        sources[name] = folder
    # First run stops after the first files; the restart picks up the rest.
    first = kpi_stream.start_advisor_monthly_stream(
        spark, sources, f"{root}/sink", f"{root}/ckpt", files_per_trigger=1, available_now=False)
    first.awaitTermination(5)
    first.stop()
    again = kpi_stream.start_advisor_monthly_stream(
        spark, sources, f"{root}/sink", f"{root}/ckpt", files_per_trigger=1)
    again.awaitTermination()
    streamed = kpi_stream.current_figures(spark, f"{root}/sink")
    batch = kpis.advisor_monthly(tables["positions"], tables["fixed_income_orders"],
                                 tables["equity_orders"], tables["balances"])
    assert streamed.exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed).count() == 0
    assert streamed.where(F.col("codigo_assessor").isNull()).count() == batch.where(
        F.col("codigo_assessor").isNull()).count()
