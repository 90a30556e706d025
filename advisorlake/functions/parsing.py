"""Column expressions that turn report cells and dates into typed values.

Every function returns a native Spark ``Column`` so that cleaning runs inside
whole-stage codegen, never in Python. ANSI mode is on in Spark 4, so every
conversion goes through a ``try_`` form and bad input becomes NULL.

A report cell is a ``struct<kind string, text string>``: ``kind`` is ``text``,
``number`` or ``date`` (a number with a date style) and ``text`` holds the
value as written; a blank cell is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from advisorlake.schemas import MONEY, PRICE

# Day 0 of spreadsheet serial dates; the fraction of a serial is time of day.
SERIAL_EPOCH = "1899-12-30 00:00:00"
SECONDS_PER_DAY = 86400
# Serials of 0001-01-01 and of the last second of 9999-12-31, in seconds.
SERIAL_SECONDS = (-693_593 * SECONDS_PER_DAY, 2_958_466 * SECONDS_PER_DAY - 1)

PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def cell_text(cell: Column) -> Column:
    """The text of a cell; NULL for a blank cell or blank text."""
    text = cell.getField("text")
    return F.when(F.trim(text) != "", text)


def is_numeric_cell(cell: Column) -> Column:
    return cell.getField("kind").isin("number", "date")


def is_blank(cell: Column) -> Column:
    return cell.isNull() | cell.getField("text").isNull() | (F.trim(cell.getField("text")) == "")


def to_number(cell: Column, dtype=MONEY) -> Column:
    """A number cell's value, or text that is a plain number with '.' as point.

    Locale text such as ``1.234,56``, ``nan`` or ``-`` gives NULL.
    """
    text = F.trim(cell.getField("text"))
    plain = text.rlike(PLAIN_NUMBER)
    return F.when(is_numeric_cell(cell) | plain, text.try_cast(dtype))


def to_whole(cell: Column) -> Column:
    """A whole number as bigint (``12`` and ``12.0``), else NULL (``12.5``)."""
    value = F.trim(cell.getField("text")).try_cast("decimal(38,8)")
    return F.when(value == F.floor(value), value.try_cast("bigint"))


def advisor_code(value: Column) -> Column:
    """Advisor code as text prefixed with ``A`` unless it already starts with it.

    The text is kept as written; a blank value is NULL.
    """
    return (F.when(value.isNull() | (F.trim(value) == ""), F.lit(None).cast("string"))
            .when(value.startswith("A"), value)
            .otherwise(F.concat(F.lit("A"), value)))


def brl_text(text: Column, drop: str = "") -> Column:
    """Brazilian money text to a plain number string.

    ``R$`` and white space go first, then thousands dots; the decimal comma
    becomes a point and the sign stays (``-R$ 1.234,56`` is ``-1234.56``).
    """
    cleaned = F.regexp_replace(text, r"R\$|[\s\p{Z}]" + (f"|{drop}" if drop else ""), "")
    return F.translate(F.regexp_replace(cleaned, r"\.", ""), ",", ".")


def parse_brl(cell: Column, dtype=MONEY) -> Column:
    """Money or unit price: number cells pass through, text is read as BRL."""
    text = cell.getField("text")
    return F.when(is_numeric_cell(cell), F.trim(text).try_cast(dtype)).otherwise(
        brl_text(text).try_cast(dtype))


def parse_percent(cell: Column) -> Column:
    """Rate as a fraction: number cells pass through, ``12,5%`` is 0.125."""
    text = cell.getField("text")
    as_text = (brl_text(text, drop="%").try_cast("decimal(30,10)") / F.lit(100)).cast(PRICE)
    return F.when(is_numeric_cell(cell), F.trim(text).try_cast(PRICE)).otherwise(as_text)


def serial_to_timestamp(serial: Column) -> Column:
    """Spreadsheet serial day count to a timestamp, rounded to the second.

    NULL for a number whose date would lie outside the years 1 to 9999.
    """
    seconds = F.round(serial.try_cast("decimal(20,10)") * F.lit(SECONDS_PER_DAY)).cast("bigint")
    seconds = F.when(seconds.between(*SERIAL_SECONDS), seconds)
    return F.timestamp_add("SECOND", seconds, F.lit(SERIAL_EPOCH).cast("timestamp_ntz"))


def text_to_date(text: Column) -> Column:
    """ISO ``yyyy-MM-dd`` first, then day-first ``dd/MM/yyyy``; else NULL."""
    t = F.trim(text)
    # A failed parse is slow, so a format is only tried on text that has its separator.
    return F.coalesce(F.when(t.contains("-"), F.try_to_date(t, "yyyy-MM-dd")),
                      F.when(t.contains("/"), F.try_to_date(t, "dd/MM/yyyy")))


def parse_timestamp(cell: Column) -> Column:
    """Report date-time cell: serials for number and date cells, else text dates."""
    text = cell.getField("text")
    return F.when(is_numeric_cell(cell), serial_to_timestamp(text)).otherwise(
        text_to_date(text).cast("timestamp_ntz"))


def parse_date(cell: Column) -> Column:
    """Report date cell as a date (serials keep their day, time dropped)."""
    return F.to_date(parse_timestamp(cell))


def month_start(value: Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(value), "month")


def file_name(path: Column) -> Column:
    """The bare file name: the part of a path after its last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def name_token(name: Column, index: int) -> Column:
    """The index-th (1-based) '_'-separated token of a file name."""
    return F.split_part(name, F.lit("_"), F.lit(index))


def file_name_date(name: Column, index: int) -> Column:
    """Data date written as ``yyyyMMdd`` at the given token of a report name."""
    return F.try_to_date(name_token(name, index), "yyyyMMdd")


def export_time(name: Column) -> Column:
    """Export time ``dd-MM-yyyy-HH-mm-ss`` of the last token before the extension."""
    stem = F.regexp_replace(name, r"\.[^.]*$", "")
    token = F.regexp_extract(stem, r"([^_]*)$", 1)
    # Parsing and casting back in the same session zone keeps the wall clock.
    return F.try_to_timestamp(token, F.lit("dd-MM-yyyy-HH-mm-ss")).cast("timestamp_ntz")


def zero_if_null(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))
