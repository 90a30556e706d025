"""Client reports on small tables whose results were worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from advisorlake.operators import client_care, client_months
from tests.factories import table


def position(i, client, day, advisor, net=0, inflow=None, **more):
    return {"id": i, "codigo_cliente": client, "data_posicao": day and f"{day} 10:00:00", "codigo_assessor": advisor,
            "net_em_m": net, "captacao_liquida_em_m": inflow, **more}


def test_custody_moves_between_advisors(spark):
    df = table(spark, "positions", [
        position(1, 1, "2024-01-31", "A1", 100), position(2, 1, "2024-02-28", "A2", 130, 20),
        position(3, 2, "2024-01-31", "A1", 50), position(4, 2, "2024-03-31", "A1", 70, 5),
        position(5, 3, "2024-02-28", None, 10, 10),
        # An earlier day, and the same day with a lower id, do not count.
        position(6, 1, "2024-02-10", "A9", 999), position(0, 1, "2024-02-28", "A9", 999),
        position(8, None, "2024-02-28", "A1", 999), position(9, 4, None, "A1", 999)])
    got = {tuple(r)[:2]: tuple(map(int, tuple(r)[2:])) for r in client_months.custody_bridge(df).collect()}
    jan, feb, mar = (date(2024, m, 1) for m in (1, 2, 3))
    # opening, in, out, departed, net inflow, other change, closing
    assert got == {
        (jan, "A1"): (0, 0, 0, 0, 0, 150, 150),
        (feb, "A1"): (150, 0, 100, 50, 0, 0, 0),
        (feb, "A2"): (0, 100, 0, 0, 20, 10, 130),
        (feb, None): (0, 0, 0, 0, 10, 0, 10),
        (mar, "A1"): (0, 0, 0, 0, 5, 65, 70),
        (mar, "A2"): (130, 0, 0, 130, 0, 0, 0),
        (mar, None): (10, 0, 0, 10, 0, 0, 0)}
    assert client_months.custody_bridge(df.limit(0)).count() == 0


def test_history_ends_at_gaps_and_changes(spark):
    df = table(spark, "positions", [
        position(1, 1, "2024-01-31", "A1"), position(2, 1, "2024-02-28", "A1"), position(3, 1, "2024-04-30", "A1"),
        position(4, 1, "2024-05-31", "A1", sexo="F"), position(5, 2, "2024-01-31", None), position(6, 2, "2024-02-28", None),
        position(6, 2, "2024-02-28", None)])
    got = sorted((r.codigo_cliente, r.valid_from.month, r.valid_to.month, r.sexo, r.current)
                 for r in client_months.client_history(df).collect())
    assert got == [(1, 1, 2, None, False), (1, 4, 4, None, False), (1, 5, 5, "F", True), (2, 1, 2, None, False)]


def test_idle_cash_since_the_last_empty_balance(spark):
    def balance(i, client, day, total, name=None):
        return {"id": i, "codigo_cliente": client, "data_saldo": day, "saldo_total": total, "nome_cliente": name, "codigo_assessor": "A1"}

    balances = table(spark, "balances", [
        balance(1, 1, "2024-01-31", 5, "Ana"), balance(2, 1, "2024-02-28", None), balance(3, 1, "2024-04-30", 7),
        balance(4, 1, "2024-06-30", 8), balance(4, 1, "2024-06-30", 8),
        balance(5, 2, "2024-05-31", 9),                                  # not in the latest month
        balance(6, 3, "2024-06-30", 3), balance(7, 3, "2024-06-30", 0),  # the highest id is empty
        balance(8, 4, "2024-06-30", 0), balance(9, 4, "2024-06-30", 2),  # the same day was empty too
        balance(10, None, "2024-07-31", 2), balance(11, 5, None, 2)])
    rf = table(spark, "fixed_income_orders", [{"codigo_cliente": 1, "data_ordem": "2024-03-01"}])
    rv = table(spark, "equity_orders", [{"codigo_cliente": 1, "data_ordem": "2024-05-01"}, {"codigo_cliente": None, "data_ordem": "2024-06-01"}])
    got = {r.codigo_cliente: (r.nome_cliente, r.saldo_total, r.cash_since, r.last_order_date)
           for r in client_care.idle_cash(balances, rf, rv).collect()}
    assert got == {1: ("Ana", Decimal(8), date(2024, 4, 30), date(2024, 5, 1)), 4: (None, Decimal(2), None, None)}


def test_holdings_that_mature(spark):
    def order(client, ticker, kind, units, due, day="2024-01-10"):
        return {"codigo_cliente": client, "ticker": ticker, "tipo_operacao": kind, "quantidade": units, "volume": units,
                "data_vencimento": due, "data_ordem": day}

    orders = table(spark, "fixed_income_orders", [
        order(1, "X", "APLICAÇÃO", 10, "2024-06-01"), order(1, "X", "APLICAÇÃO", 10, "2025-06-01"), order(1, "X", "RESGATE", 5, None),
        order(1, "X", "resgate", 99, None), order(1, "Y", "APLICAÇÃO", 5, "2024-01-10"), order(1, "Z", "APLICAÇÃO", 5, "2024-01-09"),
        order(2, "X", "RESGATE", 5, "2025-01-01"), order(3, "X", "APLICAÇÃO", None, "2025-01-01")])
    positions = table(spark, "positions", [position(1, 1, "2024-01-31", "A1"), position(2, 1, "2024-02-28", None)])
    got = {(r.codigo_cliente, r.ticker): (r.data_vencimento, r.units, r.codigo_assessor)
           for r in client_care.maturing_investments(orders, positions).collect()}
    assert got == {(1, "X"): (date(2025, 6, 1), 15, None), (1, "Y"): (date(2024, 1, 10), 5, None)}


def test_orders_go_to_the_advisor_of_that_day(spark):
    positions = table(spark, "positions", [
        position(1, 1, "2024-01-31", "A1"), position(2, 1, "2024-02-10", "A2"), position(3, 1, "2024-02-10", "A3"),
        position(4, 1, "2024-03-10", None), position(5, 1, "2024-04-10", "A3")])
    rf = table(spark, "fixed_income_orders", [
        {"codigo_cliente": 1, "data_ordem": day, "codigo_assessor": "A1", "volume": volume, "receita_a_dividir": 1}
        for day, volume in (("2024-01-30", 5), ("2024-01-31", -7), ("2024-02-10", 1), ("2024-02-10", 1), (None, 2))])
    rv = table(spark, "equity_orders", [{"codigo_cliente": 1, "data_ordem": "2024-02-09", "codigo_assessor": "A1", "volume": -3}])
    got = {(r.data_referencia and r.data_referencia.month, r.order_advisor, r.client_advisor):
           (r.orders, int(r.volume_operado_rf), int(r.volume_operado_rv), int(r.revenue))
           for r in client_care.order_credit(positions, rf, rv).collect()}
    assert got == {(1, "A1", None): (1, 5, 0, 1), (1, "A1", "A1"): (1, 7, 0, 1), (2, "A1", "A1"): (1, 0, 3, 0),
                   (2, "A1", "A3"): (2, 2, 0, 2), (None, "A1", None): (1, 2, 0, 1)}
