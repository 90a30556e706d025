"""Restoring a backup: equal tables, repeated and stopped runs, and backups of empty tables."""

from __future__ import annotations

import pytest
from advisorlake.plans import backups, restore
from advisorlake.schemas import DATABASE_TABLES
from tests.factories import table


def database(spark):
    rows = {"positions": [{"id": 1, "data_posicao": "2024-01-31 10:00:00", "net_em_m": 5, "sexo": "F"},
                          {"id": 1, "data_posicao": "2024-01-31 10:00:00", "net_em_m": 5, "sexo": "F"}, {"id": 2, "net_em_m": None}],
            "professions": [{"id": 1, "profissao": None}]}
    return {name: table(spark, name, rows.get(name, [])) for name in DATABASE_TABLES}


def test_stopped_restore_goes_on_and_damage_is_reported(spark, tmp_path):
    source = database(spark)
    restore.write_backup(spark, source, f"{tmp_path}/backup")
    # What a stopped run leaves: rows of a table that is not in the log.
    source["positions"].limit(1).write.parquet(f"{tmp_path}/db/positions/half")
    tables = restore.restore_backup(spark, f"{tmp_path}/backup", f"{tmp_path}/db")
    assert tables["positions"].count() == 3
    source["positions"].limit(1).write.mode("append").parquet(f"{tmp_path}/backup/full/positions")
    with pytest.raises(restore.RestoreMismatch, match="positions: 4 rows, 3 expected"):
        restore.restore_backup(spark, f"{tmp_path}/backup", f"{tmp_path}/db2")


def test_backups_of_tables_without_dated_rows(spark, tmp_path):
    facts = {"positions": table(spark, "positions", []), "balances": table(spark, "balances", [{"id": 1, "saldo_total": 3}])}
    assert backups.backup_by_day(spark, facts, f"{tmp_path}/days").count() == 0
    got = {r.table_name: tuple(r)[1:] for r in backups.backup_all(
        spark, {name: lambda df=df: df for name, df in facts.items()}, f"{tmp_path}/all").collect()}
    assert got == {"positions": (0, 0, 0, 0), "balances": (1, 1, 0, 0), None: (1, 1, 0, 0)}
