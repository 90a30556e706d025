"""The distinct-client sketch stays within 5% of the exact count in every group."""

from __future__ import annotations

from pyspark.sql import functions as F

from advisorlake.operators import kpis
from tests.conftest import data_dir
from tests.factories import table


def test_estimate_within_five_percent(spark):
    pos = spark.read.parquet(f"{data_dir('sf0.01')}/positions.parquet")
    exact = kpis.distinct_clients_monthly(pos)
    approx = kpis.approx_distinct_clients(pos)
    joined = exact.join(approx, [exact.data_referencia.eqNullSafe(approx.data_referencia),
                                 exact.codigo_assessor.eqNullSafe(approx.codigo_assessor)])
    assert joined.count() == exact.count()
    off = joined.where(F.abs(F.col("clientes_estimados") - F.col("clients"))
                       > F.col("clients") * 0.05)
    assert off.count() == 0


def test_estimate_ignores_repeats_and_null_clients(spark):
    pos = table(spark, "positions", [
        {"id": i, "codigo_assessor": "A1", "codigo_cliente": 7, "data_posicao": "2024-01-05 00:00:00"}
        for i in range(1, 6)] + [
        {"id": 9, "codigo_assessor": "A2", "codigo_cliente": None, "data_posicao": "2024-01-05 00:00:00"}])
    got = {r["codigo_assessor"]: r["clientes_estimados"]
           for r in kpis.approx_distinct_clients(pos).collect()}
    assert got == {"A1": 1.0, "A2": 0.0}
