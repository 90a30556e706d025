"""Landing listing, ledger decisions and report cleaning on hand-built files."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from advisorlake.operators import cleaning, files
from advisorlake.plans import ingestion
from advisorlake.schemas import FIXED_INCOME_HEADERS, POSITION_HEADERS
from tests.conftest import data_dir
from tests.factories import cells, table

T0 = datetime(2025, 1, 10, 6, 0, 0)
ROOT = "file:/landing/"


def landed(spark, names_and_times):
    return table(spark, "landed_files", [
        {"file_path": ROOT + n, "modified_at": t, "size_bytes": 10} for n, t in names_and_times])


def test_discover_matches_patterns_case_sensitively(spark):
    df = landed(spark, [("positivador_20250108_x.xlsx", T0), ("saldo_a_b_c.xlsx", T0),
                        ("ordens_rf_x_y.xlsx", T0), ("Saldo_1_2.xlsx", T0),
                        ("saldo_20250108_x.csv", T0), ("comissoes_1_2.xlsx", T0),
                        ("saldo_1.xlsx", T0)])
    got = {r["file_name"]: r["report"] for r in files.discover_reports(df).collect()}
    assert got == {"positivador_20250108_x.xlsx": "positivador", "saldo_a_b_c.xlsx": "saldo",
                   "ordens_rf_x_y.xlsx": "ordens_rf"}
    routed = {r["file_path"].split("/")[-1]: r for r in files.route_reports(df).collect()}
    assert routed["comissoes_1_2.xlsx"]["accepted"] is False
    assert routed["positivador_20250108_x.xlsx"]["data_date"] == date(2025, 1, 8)
    assert routed["ordens_rf_x_y.xlsx"]["data_date"] is None


def test_latest_file_uses_modification_time_not_name(spark):
    df = landed(spark, [("saldo_20250108_a.xlsx", T0), ("saldo_20250101_b.xlsx", T0 + timedelta(1)),
                        ("saldo_20250109_c.xlsx", T0 - timedelta(1))])
    got = files.latest_file(files.discover_reports(df)).collect()
    assert [r["file_path"] for r in got] == [ROOT + "saldo_20250101_b.xlsx"]


def test_changed_files_tolerates_one_second(spark):
    names = ["saldo_1_a.xlsx", "saldo_1_b.xlsx", "saldo_1_c.xlsx", "saldo_1_d.xlsx", "saldo_1_e.xlsx"]
    df = landed(spark, [(n, T0) for n in names])
    shifts = [0, 1, 1.5, -2]
    ledger = table(spark, "file_ledger", [
        {"id": i + 1, "nome_arquivo": n, "nome_tabela": "tb_saldo",
         "ultima_modificacao": T0 + timedelta(seconds=s)} for i, (n, s) in enumerate(zip(names, shifts))])
    got = {r["file_path"].split("/")[-1]: r["should_load"]
           for r in files.changed_files(files.discover_reports(df), files.ledger_entries(ledger)).collect()}
    assert got == {"saldo_1_a.xlsx": False, "saldo_1_b.xlsx": False, "saldo_1_c.xlsx": True,
                   "saldo_1_d.xlsx": True, "saldo_1_e.xlsx": True}


def test_upsert_ledger_keeps_first_table_and_is_idempotent(spark):
    ledger = table(spark, "file_ledger", [
        {"id": 1, "nome_arquivo": "saldo_1_a.xlsx", "nome_tabela": "tb_old", "ultima_modificacao": T0},
        {"id": 2, "nome_arquivo": "saldo_1_a.xlsx", "nome_tabela": "tb_saldo",
         "ultima_modificacao": T0, "ultimo_processamento": T0},
    ])
    loaded = spark.createDataFrame([("saldo_1_a.xlsx", "saldo", T0 + timedelta(hours=1)),
                                    ("ordens_rf_1_b.xlsx", "ordens_rf", T0)],
                                   "file_name string, report string, modified_at timestamp")
    stamp = datetime(2025, 2, 1)
    log = files.ledger_entries(ledger)
    state = {r["nome_arquivo"]: r for r in files.upsert_ledger(log, loaded, stamp).collect()}
    assert state["saldo_1_a.xlsx"]["nome_tabela"] == "tb_old"
    assert state["saldo_1_a.xlsx"]["ultima_modificacao"] == T0 + timedelta(hours=1)
    assert state["ordens_rf_1_b.xlsx"]["nome_tabela"] == "tb_ordens_rf"
    twice = log.unionByName(files.ledger_records(log, loaded, stamp))
    again = files.upsert_ledger(twice, loaded, stamp).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, state.values()))


def order_sheet(spark, path, rows):
    header = [label for label, _, _ in FIXED_INCOME_HEADERS]
    data = [{"file_path": path, "row_num": 1, "cells": cells(*header)}]
    for i, r in enumerate(rows):
        data.append({"file_path": path, "row_num": i + 2, "cells": cells(*r)})
    return table(spark, "report_rows", data)


def test_order_cleaning_keeps_latest_month_and_drops_footers(spark):
    path = ROOT + "ordens_rf_20241130_x.xlsx"
    rows = [
        ["15/10/2024", "123", ("number", "1"), "CDB", None, None, None, None, "APLICAÇÃO", ("number", "5"),
         "R$ 1.000,00", None, None, None, "10,5%", None],
        [("date", "45611"), "A7", ("number", "2"), "LCI", None, None, None, "2030-01-01", "RESGATE",
         ("number", "5.5"), "-R$ 2.000,50", None, ("number", "1000.5"), None, ("number", "0.1"), None],
        ["02/11/2024", None, ("number", "3"), None, None, None, None, None, None, None, ("number", "7"),
         None, None, None, None, None],
        ["31/02/2024"] + [None] * 15,
        ["Total"] + [None] * 9 + ["R$ 9,00"] + [None] * 5,
        ["Filtros aplicados: Conta = 1"] + [None] * 15,
    ]
    sheet = order_sheet(spark, path, rows)
    lf = landed(spark, [("ordens_rf_20241130_x.xlsx", T0)])
    kept = {r["row_num"]: r for r in cleaning.clean_fixed_income_report(lf, sheet).collect()}
    assert set(kept) == {3, 4}
    r3 = kept[3]
    assert r3["data_ordem"] == date(2024, 11, 15) and r3["codigo_assessor"] == "A7"
    assert r3["volume"] == Decimal("-2000.5000") and r3["quantidade"] is None
    assert r3["pu_cliente"] == Decimal("1000.50000000") and r3["data_vencimento"] == date(2030, 1, 1)
    assert kept[4]["volume"] == Decimal("7.0000")
    reasons = {r["row_num"]: r["reason"]
               for r in cleaning.order_rows_with_reason(lf, sheet, "ordens_rf").collect()}
    assert reasons == {2: "outside_month", 3: None, 4: None, 5: "invalid_date", 6: "footer",
                       7: "footer"}
    dates = cleaning.order_file_dates(lf, sheet).collect()[0]
    assert (dates["reference_date"], dates["valid_rows"], dates["dropped_rows"]) == (
        date(2024, 11, 15), 3, 3)


def test_header_drift_and_missing_columns(spark):
    path = ROOT + "positivador_20241130_x.xlsx"
    header = [label for label, _, _ in POSITION_HEADERS if label != "Operou Fundo?"] + ["Observação"]
    row = [None] * len(header)
    row[header.index("Cliente")] = ("number", "42")
    row[header.index("Observação")] = "note"
    row[header.index("Data Posição")] = ("date", "45626")
    sheet = table(spark, "report_rows", [
        {"file_path": path, "row_num": 1, "cells": cells(*header)},
        {"file_path": path, "row_num": 2, "cells": cells(*row)}])
    lf = landed(spark, [("positivador_20241130_x.xlsx", T0)])
    drift = {(r["header"], r["status"]) for r in cleaning.header_drift(lf, sheet).collect()}
    assert drift == {("Operou Fundo?", "missing"), ("Observação", "extra")}
    clean = cleaning.clean_positions_report(lf, sheet).collect()[0]
    assert clean["codigo_cliente"] == 42 and clean["operou_fundo"] is None
    assert clean["data_posicao"] == datetime(2024, 11, 30)


def test_recorded_files_carry_the_processing_time_and_keep_the_others(spark):
    folder = data_dir("odd")
    state = {r["nome_arquivo"]: r for r in ingestion.run_upsert_ledger(spark, folder).collect()}
    stored = {r[0] for r in spark.read.parquet(f"{folder}/file_ledger.parquet").select("nome_arquivo").collect()}
    decoded = {r[0] for r in spark.read.parquet(f"{folder}/report_rows.parquet").select("file_path").distinct().collect()}
    listed = ingestion.run_discover_reports(spark, folder).select("file_path", "file_name").collect()
    loaded = {r["file_name"] for r in listed if r["file_path"] in decoded}
    assert loaded and set(state) == stored | loaded
    stamp = spark.range(1).select(F.lit(ingestion.PROCESSED_AT)).first()[0]
    assert {n for n, r in state.items() if r["ultimo_processamento"] == stamp} == loaded
