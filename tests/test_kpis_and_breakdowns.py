"""Monthly figures, reconciliation and chart breakdowns on hand-built facts."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from advisorlake.operators import breakdowns, kpis
from advisorlake.schemas import KPI_MEASURES
from tests.factories import table


def facts(spark):
    pos = table(spark, "positions", [
        {"id": 1, "codigo_assessor": "A1", "codigo_cliente": 1, "data_posicao": "2024-03-10 00:00:00",
         "net_em_m": 100, "sexo": "F", "ativou_em_m": "Sim"},
        {"id": 2, "codigo_assessor": "A2", "codigo_cliente": 2, "data_posicao": "2024-03-10 00:00:00",
         "net_em_m": None, "sexo": None, "evadiu_em_m": "sim"},
        {"id": 3, "codigo_assessor": None, "codigo_cliente": 3, "data_posicao": "2024-03-10 00:00:00",
         "net_em_m": 7},
    ])
    rf = table(spark, "fixed_income_orders", [
        {"id": 1, "data_ordem": "2024-03-02", "codigo_assessor": "A1", "volume": 100},
        {"id": 2, "data_ordem": "2024-03-03", "codigo_assessor": "A2", "volume": -60},
        {"id": 3, "data_ordem": "2024-03-03", "codigo_assessor": "A9", "volume": 5},
        {"id": 4, "data_ordem": "2024-03-03", "codigo_assessor": None, "volume": 11},
    ])
    rv = table(spark, "equity_orders", [{"id": 1, "data_ordem": "2024-04-01", "codigo_assessor": "A1",
                                         "volume": 3}])
    bal = table(spark, "balances", [
        {"id": 1, "codigo_assessor": "A1", "data_saldo": "2024-03-31", "saldo_total": 100},
        {"id": 2, "codigo_assessor": "A1", "data_saldo": "2024-03-31", "saldo_total": None},
    ])
    return pos, rf, rv, bal


def test_advisor_figures_net_volume_and_balance_mean(spark):
    pos, rf, rv, bal = facts(spark)
    rows = {r["codigo_assessor"]: r for r in kpis.advisor_monthly(pos, rf, rv, bal).collect()}
    assert set(rows) == {"A1", "A2", None}
    a1, a2, none = rows["A1"], rows["A2"], rows[None]
    assert a1["volume_operado_rf"] == Decimal(100) and a2["volume_operado_rf"] == Decimal(60)
    assert none["volume_operado_rf"] == 0
    assert a1["saldo_cliente_total"] == 100 and a1["saldo_cliente_medio"] == 50.0
    assert a2["saldo_cliente_medio"] == 0.0
    assert (a1["clientes_novos"], a1["clientes_pf"], a1["clientes_pj"]) == (1, 1, 0)
    assert (a2["clientes_perdidos"], a2["clientes_pj"], a2["net_total"]) == (0, 1, 0)
    assert a1["volume_operado_rv"] == 0


def test_office_volume_nets_across_advisors(spark):
    pos, rf, rv, bal = facts(spark)
    office = kpis.office_monthly(pos, rf, rv, bal).collect()
    assert len(office) == 1
    # 100 - 60 + 5 (advisor without positions) + 11 (NULL advisor)
    assert office[0]["volume_operado_rf"] == Decimal(56)
    recon = {r["measure"]: r for r in kpis.kpi_reconciliation(pos, rf, rv, bal).collect()}
    assert len(recon) == 32
    assert recon["volume_operado_rf"]["difference"] == Decimal(56 - 160)
    assert recon["net_total"]["difference"] == 0


def test_unattributed_orders(spark):
    pos, rf, rv, bal = facts(spark)
    got = {(r["source"], r["codigo_assessor"], r["data_referencia"]): r["net_volume"]
           for r in kpis.unattributed_order_volume(pos, rf, rv).collect()}
    assert got == {("rf", "A9", date(2024, 3, 1)): Decimal(5), ("rf", None, date(2024, 3, 1)): 11,
                   ("rv", "A1", date(2024, 4, 1)): 3}


def test_label_codes_sort_by_code_point_with_null_last(spark):
    df = spark.createDataFrame([("A2",), ("A10",), ("A1",), (None,), ("A1",)], "codigo_assessor string")
    from advisorlake.operators.ranking import sorted_codes
    got = {r[0]: r[1] for r in sorted_codes(df, "codigo_assessor").collect()}
    assert got == {"A1": 0, "A10": 1, "A2": 2, None: 3}


def test_sorted_codes_are_dense_over_many_partitions(spark):
    df = spark.range(0, 5000).selectExpr("cast(id * 7 % 5000 as bigint) as v").repartition(13)
    from advisorlake.operators.ranking import sorted_codes
    got = sorted((r[0], r[1]) for r in sorted_codes(df, "v").collect())
    assert got == [(i, i) for i in range(5000)]


def figures(spark, rows):
    base = {m: 0 for m in KPI_MEASURES}
    data = []
    for r in rows:
        d = dict(base)
        d.update(r)
        data.append(d)
    pos, rf, rv, bal = facts(spark)
    schema = kpis.advisor_monthly(pos, rf, rv, bal).schema
    def conv(value, dtype):
        name = dtype.simpleString()
        if name.startswith("decimal"):
            return Decimal(str(value))
        if name == "double":
            return float(value)
        return value
    return spark.createDataFrame([tuple(conv(d.get(f.name), f.dataType) for f in schema.fields)
                                  for d in data], schema)


def test_top_k_repeats_advisors(spark):
    df = figures(spark, [
        {"data_referencia": date(2024, 1, 1), "codigo_assessor": "A1", "receita_bruta_total": 50,
         "receita_bovespa_total": 10},
        {"data_referencia": date(2024, 2, 1), "codigo_assessor": "A1", "receita_bruta_total": 45},
        {"data_referencia": date(2024, 1, 1), "codigo_assessor": "A2", "receita_bruta_total": 40},
    ])
    rows = breakdowns.breakdown(df, "revenue", k=2).collect()
    assert len(rows) == 14
    assert {r["codigo_assessor"] for r in rows} == {"0"}
    bovespa = sorted(r["Valor_Masked"] for r in rows if r["Categoria"] == "BOVESPA")
    assert bovespa == ["0", "10.**"]


def test_top_k_ties_prefer_earlier_month(spark):
    df = figures(spark, [
        {"data_referencia": date(2024, 2, 1), "codigo_assessor": "A1", "receita_bruta_total": 40},
        {"data_referencia": date(2024, 1, 1), "codigo_assessor": "A2", "receita_bruta_total": 40},
    ])
    rows = breakdowns.breakdown(df, "revenue", k=1).collect()
    assert {r["codigo_assessor"] for r in rows} == {"1"}


def test_count_breakdown_keeps_positive_values(spark):
    df = figures(spark, [
        {"data_referencia": date(2024, 1, 1), "codigo_assessor": "A1", "clientes_pf": 3, "clientes_pj": 0},
        {"data_referencia": date(2024, 1, 1), "codigo_assessor": "A2", "clientes_pf": 0, "clientes_pj": 0},
    ])
    rows = breakdowns.breakdown(df, "client_mix").collect()
    assert [(r["Categoria"], r["Valor"], r["Valor_Masked"]) for r in rows] == [
        ("PESSOA FÍSICA", 3, "3*")]


def test_masked_table_codes_and_preview(spark):
    df = figures(spark, [
        {"data_referencia": date(2024, 2, 1), "codigo_assessor": "A10", "net_total": 12345.67,
         "clientes_pf": 1234},
        {"data_referencia": date(2024, 1, 1), "codigo_assessor": "A2", "net_total": 0},
    ])
    rows = {(r["data_referencia"], r["codigo_assessor"]): r
            for r in breakdowns.masked_advisor_table(df).collect()}
    assert rows[(1, 0)]["net_total"] == "12***.**" and rows[(1, 0)]["clientes_pf"] == "1*"
    assert rows[(0, 1)]["net_total"] == "0"
    preview = breakdowns.masked_preview(df, rows=1).collect()
    assert (preview[0]["data_referencia"], preview[0]["codigo_assessor"]) == (0, 1)
