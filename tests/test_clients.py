"""Activation at 300K, inflow history and client profiles on hand-built clients."""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from advisorlake.operators import clients
from tests.factories import table


def months(n, start_year=2024):
    return [datetime(start_year + (i // 12), i % 12 + 1, 5) for i in range(n)]


def positions_for(spark, series):
    """series: {client: [inflow in thousands or None, ...]} one row per month."""
    rows, rid = [], 0
    for client, values in series.items():
        for when, v in zip(months(len(values)), values):
            rid += 1
            rows.append({"id": rid, "codigo_cliente": client, "data_posicao": when,
                         "captacao_liquida_em_m": None if v is None else Decimal(v) * 1000})
    return table(spark, "positions", rows)


@pytest.mark.parametrize("values,accumulated,activation", [
    ([100, 100, 100], [100, 200, 300], 2),
    ([100, 350, 50], [100, 350, 150], 1),
    ([-200, 300], [-200, 300], 1),
    ([200, -150, 200], [200, 50, 250], None),
    ([200, None, 100], [200, 300], 2),
])
def test_worked_activation_cases(spark, values, accumulated, activation):
    df = positions_for(spark, {1: values})
    history = clients.client_inflow_history(df).orderBy("data_referencia").collect()
    assert [r["accumulated_inflow"] / 1000 for r in history] == [Decimal(a) for a in accumulated]
    got = clients.activation_300k(df).collect()
    if activation is None:
        assert got == []
    else:
        assert got[0]["data_ativacao_300k"] == months(len(values))[activation].date().replace(day=1)


def brute_force(rows):
    """Row-by-row reading of the rule, over one client's rows in order."""
    out, last_spike = [], None
    for i, (month, x) in enumerate(rows):
        spike = x >= 300000
        if spike:
            last_spike = month if last_spike is None or month > last_spike else last_spike
        plain = sum(v for _, v in rows[: i + 1])
        acc = x if spike else sum(
            v for j, (m, v) in enumerate(rows[: i + 1])
            if v < 300000 and not any(rows[k][1] >= 300000 and rows[k][0] == m for k in range(j)))
        out.append((last_spike, x if spike else plain, acc))
    return out


def test_history_matches_brute_force_with_same_month_rows(spark):
    rng = random.Random(7)
    rows, expected, rid = [], {}, 0
    for client in range(1, 40):
        seq = []
        for m in range(rng.randint(1, 8)):
            for _ in range(rng.choice([1, 1, 2, 3])):
                seq.append((date(2024, m + 1, 1), Decimal(rng.choice(
                    [-50000, 20000, 120000, 299999, 300000, 450000]))))
        for month, x in seq:
            rid += 1
            rows.append({"id": rid, "codigo_cliente": client,
                         "data_posicao": datetime(month.year, month.month, 3),
                         "captacao_liquida_em_m": x})
        expected[client] = brute_force(seq)
    df = table(spark, "positions", rows)
    got = {}
    for r in clients.client_inflow_history(df).orderBy("codigo_cliente", "id").collect():
        got.setdefault(r["codigo_cliente"], []).append(
            (r["last_spike_month"], r["running_inflow"], r["accumulated_inflow"]))
    assert got == expected


def test_profiles_pair_names_and_suitability(spark):
    pos = table(spark, "positions", [
        {"id": 1, "codigo_cliente": 10, "data_posicao": "2024-01-05 00:00:00", "ativou_em_m": "Sim",
         "tipo_pessoa": None, "sexo": None, "codigo_assessor": "A1"},
        {"id": 2, "codigo_cliente": 10, "data_posicao": "2024-02-05 00:00:00", "ativou_em_m": "Não",
         "tipo_pessoa": None, "sexo": None, "codigo_assessor": "A1"},
        {"id": 3, "codigo_cliente": 20, "data_posicao": "2024-02-05 00:00:00",
         "tipo_pessoa": "PESSOA JURÍDICA", "codigo_assessor": "A2"},
    ])
    bal = table(spark, "balances", [
        {"id": 1, "codigo_cliente": 10, "nome_cliente": "Ana"},
        {"id": 2, "codigo_cliente": 10, "nome_cliente": "Ana"},
        {"id": 3, "codigo_cliente": 30, "nome_cliente": "Zé"},
    ])
    eq = table(spark, "equity_orders", [
        {"id": 1, "codigo_cliente": 10, "suitability": "Moderado"},
        {"id": 2, "codigo_cliente": 10, "suitability": "Arrojado"},
    ])
    profiles = clients.client_profiles(pos, bal, eq).collect()
    # Two months with different activation x two suitability values, one name.
    assert len(profiles) == 4
    assert {r["tipo_pessoa"] for r in profiles} == {"PF"}
    conflicts = clients.client_profile_conflicts(clients.client_profiles(pos, bal, eq)).collect()
    assert conflicts[0]["variants"] == 4
    assert conflicts[0]["varying_columns"] == ["data_ativacao", "suitability"]


def test_cohorts_count_clients_once(spark):
    pos = table(spark, "positions", [
        {"id": 1, "codigo_cliente": 1, "data_posicao": "2024-01-02 00:00:00", "ativou_em_m": "Sim"},
        {"id": 2, "codigo_cliente": 1, "data_posicao": "2024-01-20 00:00:00", "ativou_em_m": "Sim"},
        {"id": 3, "codigo_cliente": 2, "data_posicao": "2024-01-20 00:00:00", "evadiu_em_m": "SIM"},
        {"id": 4, "codigo_cliente": None, "data_posicao": "2024-02-20 00:00:00",
         "ativou_em_m": "Sim"},
    ])
    got = {r["data_referencia"]: r for r in clients.activation_cohorts(pos).collect()}
    jan, feb = got[date(2024, 1, 1)], got[date(2024, 2, 1)]
    assert (jan["clients_active"], jan["clients_activated"], jan["clients_churned"]) == (2, 1, 0)
    assert (feb["clients_active"], feb["clients_activated"]) == (0, 0)
