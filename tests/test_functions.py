"""Cell parsers, file-name helpers and display masks on worked cases."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from advisorlake.functions import display, parsing
from advisorlake.schemas import CELL


def one_column(spark, values, expr, dtype=CELL):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("c", dtype)]))
    return [r[0] for r in df.select(expr(F.col("c"))).collect()]


def cell(kind, text):
    return {"kind": kind, "text": text}


def test_to_number_accepts_numbers_and_plain_text_only(spark):
    got = one_column(spark, [cell("number", "12.5"), cell("text", "abc"), cell("text", "nan"),
                             cell("text", "1.234,56"), cell("text", "-"), cell("text", " 7 "),
                             cell("number", "3.14159"), None], parsing.to_number)
    assert got == [Decimal("12.5000"), None, None, None, None, Decimal("7.0000"),
                   Decimal("3.1416"), None]


def test_to_whole_rejects_fractions(spark):
    got = one_column(spark, [cell("number", "12"), cell("number", "12.0"),
                             cell("number", "12.5"), cell("number", "1234567.5"),
                             cell("text", "x")], parsing.to_whole)
    assert got == [12, 12, None, None, None]


def test_parse_brl_reads_brazilian_money(spark):
    got = one_column(spark, [cell("text", "R$ 1.234,56"), cell("text", "-R$ 1.234,56"),
                             cell("number", "1234.56"), cell("text", "R$ 47,29"),
                             cell("text", "junk")], parsing.parse_brl)
    assert got == [Decimal("1234.5600"), Decimal("-1234.5600"), Decimal("1234.5600"),
                   Decimal("47.2900"), None]


def test_parse_percent_gives_fractions(spark):
    got = one_column(spark, [cell("text", "12,5%"), cell("text", "10,84%"),
                             cell("number", "0.1535")], parsing.parse_percent)
    assert got == [Decimal("0.12500000"), Decimal("0.10840000"), Decimal("0.15350000")]


def test_advisor_code_prefix_is_idempotent(spark):
    got = one_column(spark, ["123", "A123", None, " "], parsing.advisor_code, T.StringType())
    assert got == ["A123", "A123", None, None]


def test_serial_and_text_dates(spark):
    got = one_column(spark, [cell("date", "45292"), cell("number", "45667.25"),
                             cell("text", "03/04/2024"), cell("text", "31/02/2024"),
                             cell("text", "2024-01-05")], parsing.parse_timestamp)
    assert got == [datetime(2024, 1, 1), datetime(2025, 1, 10, 6, 0), datetime(2024, 4, 3),
                   None, datetime(2024, 1, 5)]


def test_file_name_date_tokens(spark):
    df = spark.createDataFrame([("saldo_20241102_x.xlsx",), ("saldo_x_y.xlsx",),
                                ("ordens_rf_20250110_10-01-2025-06-00-10.xlsx",)], "n string")
    got = df.select(parsing.file_name_date(F.col("n"), 2).alias("a"),
                    parsing.file_name_date(F.col("n"), 3).alias("b"),
                    parsing.export_time(F.col("n")).alias("e")).collect()
    assert got[0]["a"] == date(2024, 11, 2)
    assert got[1]["a"] is None
    assert got[2]["b"] == date(2025, 1, 10)
    assert got[2]["e"] == datetime(2025, 1, 10, 6, 0, 10)


@pytest.mark.parametrize("value,masked", [
    ("12345.67", "12***.**"), ("-12345.67", "-12***.**"), ("7.5", "7.**"),
    ("999.999", "10**.**"), ("0", "0"), (None, None), ("0.004", "0.**"), ("100", "10*.**"),
])
def test_mask_amount(spark, value, masked):
    dtype = T.DecimalType(30, 4)
    got = one_column(spark, [Decimal(value) if value is not None else None],
                     display.mask_amount, dtype)
    assert got == [masked]


def test_mask_amount_on_doubles_rounds_half_up(spark):
    got = one_column(spark, [2.675, 123456.0, -0.5], display.mask_amount, T.DoubleType())
    assert got == ["2.**", "12****.**", "-0.**"]


def test_mask_count(spark):
    got = one_column(spark, [1234, 7, -12, 0, None], display.mask_count, T.LongType())
    assert got == ["1*", "7*", "-*", "0", None]


def test_log_scale(spark):
    got = one_column(spark, [Decimal("99"), Decimal("0"), Decimal("-5"), None], display.log_scale,
                     T.DecimalType(30, 4))
    assert got == [2.0, 0.0, 0.0, 0.0]


def test_unusable_date_numbers_and_no_break_spaces(spark):
    values = [("number", "1234567890"), ("number", "-9999999"), ("date", "2958465.9"), ("number", "99999999999999"), ("text", "R$ 1.234,56")]
    df = spark.createDataFrame([((k, t),) for k, t in values], "cell struct<kind:string,text:string>")
    got = df.select(parsing.parse_date(df.cell).alias("day"), parsing.parse_brl(df.cell).alias("money")).collect()
    assert [str(r.day) for r in got] == ["None", "None", "9999-12-31", "None", "None"]
    assert str(got[4].money) == "1234.5600"
