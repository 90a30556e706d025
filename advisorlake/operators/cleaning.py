"""Cleaning of decoded report sheets into typed table rows.

Input is one row per non-empty sheet row: ``file_path``, ``row_num`` (1 is the
header row) and ``cells`` (element i is column i+1, a ``struct<kind, text>``).
Each file's header row is turned into a small label -> position map; data rows
then pick their cells by label, so extra headers are ignored, missing ones give
NULL and column order may differ between files. Parsing uses the column
expressions of :mod:`advisorlake.functions.parsing`, so the whole job stays
in the JVM. Per-file facts (header map, latest order date) are aggregated per
file and joined back, which keeps a very large file spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from advisorlake.functions.parsing import (advisor_code, is_blank, month_start, parse_brl,
                                           parse_date, parse_percent, parse_timestamp, to_number,
                                           to_whole)
from advisorlake.operators.files import data_date_of, discover_reports, latest_file
from advisorlake.schemas import MONEY, ORDER_FOOTER_PATTERN, PRICE, REPORTS

DATA_HEADER = "Data"
# Every header of any report; a file's ``places`` hold their cell numbers in this order.
LABELS = sorted({label for spec in REPORTS.values() for label, _, _ in spec.headers} | {DATA_HEADER})


def parse_cell(kind: str, cell: Column) -> Column:
    """Typed value of a cell for a column of the given kind."""
    if kind == "advisor":
        return advisor_code(cell.getField("text"))
    if kind == "whole":
        return to_whole(cell)
    if kind == "text":
        return cell.getField("text")
    if kind == "timestamp":
        return parse_timestamp(cell)
    if kind == "date":
        return parse_date(cell)
    if kind == "number":
        return to_number(cell, MONEY)
    if kind == "money":
        return parse_brl(cell, MONEY)
    if kind == "price":
        return parse_brl(cell, PRICE)
    if kind == "rate":
        return parse_percent(cell)
    raise ValueError(f"unknown kind of value: {kind}")


def sheet_headers(report_rows: DataFrame) -> DataFrame:
    """Per file: ``headers`` map from header label to 0-based column position, and ``places``.

    A label repeated in one header row maps to its first position. ``places``
    are looked up here, once per file, so that no row searches the map.
    """
    labels = (report_rows.where(F.col("row_num") == 1)
              .select("file_path", F.posexplode("cells").alias("pos", "cell"))
              .select("file_path", "pos", F.col("cell.text").alias("label"))
              .where(F.col("label").isNotNull() & (F.trim("label") != "")))
    first = labels.groupBy("file_path", "label").agg(F.min("pos").alias("pos"))
    headers = first.groupBy("file_path").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "pos"))).alias("headers"))
    return headers.withColumn("places", F.array(*[
        F.try_element_at("headers", F.lit(label)) + F.lit(1) for label in LABELS]))


def cell_of(label: str) -> Column:
    """The cell under a header label in the current row, NULL when absent."""
    return F.try_element_at(F.col("cells"), F.get(F.col("places"), F.lit(LABELS.index(label))))


def report_files(landed: DataFrame, report: str) -> DataFrame:
    """Discovered files of one report with their data date from the name."""
    return (discover_reports(landed).where(F.col("report") == report)
            .withColumn("data_date", data_date_of(F.col("report"), F.col("file_name"))))


def report_headers(landed: DataFrame, report_rows: DataFrame) -> DataFrame:
    """Header maps of every discovered report file.

    Built the same way for every report, so a job that cleans several reports
    plans one identical subquery that Spark runs once.
    """
    files = discover_reports(landed).select("file_path")
    return sheet_headers(report_rows.join(F.broadcast(files), "file_path"))


def data_rows(landed: DataFrame, report_rows: DataFrame, report: str) -> DataFrame:
    """Sheet rows after the header of one report's files, with the file's header map.

    The file lists and header maps hold one row per landed file, so they are
    broadcast and no sheet row is shuffled by its file.
    """
    files = report_files(landed, report).select("file_path", "report", "modified_at", "data_date")
    rows = report_rows.where(F.col("row_num") > 1).join(F.broadcast(files), "file_path")
    return rows.join(F.broadcast(report_headers(landed, report_rows)), "file_path", "left")


def _typed(report: str) -> list[Column]:
    return [parse_cell(kind, cell_of(label)).alias(column)
            for label, column, kind in REPORTS[report].headers]


def clean_positions_report(landed: DataFrame, report_rows: DataFrame) -> DataFrame:
    """Typed client snapshot rows of every position report, with provenance."""
    rows = data_rows(landed, report_rows, "positivador")
    return rows.select("file_path", "row_num", *_typed("positivador"))


def clean_balances_report(landed: DataFrame, report_rows: DataFrame) -> DataFrame:
    """Typed cash snapshot rows of every balance report, dated by the file name."""
    rows = data_rows(landed, report_rows, "saldo")
    return rows.select("file_path", "row_num", *_typed("saldo"),
                       F.col("data_date").alias("data_saldo"))


def order_rows_with_reason(landed: DataFrame, report_rows: DataFrame, report: str) -> DataFrame:
    """Typed order rows of every file of an order report, each with why it is dropped.

    ``reason`` is ``footer`` (blank Data cell or footer text), ``invalid_date``,
    ``outside_month`` (outside the month of the file's latest valid date) or
    NULL for a kept row. ``reference_date`` is the file's latest valid date.
    """
    rows = data_rows(landed, report_rows, report)
    data_cell = cell_of(DATA_HEADER)
    rows = rows.select("*", data_cell.alias("_data_cell"))
    footer = is_blank(F.col("_data_cell")) | F.col("_data_cell.text").rlike(ORDER_FOOTER_PATTERN)
    rows = rows.select("*", footer.alias("_footer"),
                       F.when(~footer, parse_date(F.col("_data_cell"))).alias("_order_date"))
    latest = rows.groupBy("file_path").agg(F.max("_order_date").alias("reference_date"))
    rows = rows.join(F.broadcast(latest), "file_path")
    reason = (F.when(F.col("_footer"), F.lit("footer"))
              .when(F.col("_order_date").isNull(), F.lit("invalid_date"))
              .when(month_start(F.col("_order_date")) != month_start(F.col("reference_date")),
                    F.lit("outside_month")))
    return rows.select("*", reason.alias("reason"))


def clean_order_report(landed: DataFrame, report_rows: DataFrame, report: str) -> DataFrame:
    """Kept order rows of one order report, typed."""
    rows = order_rows_with_reason(landed, report_rows, report).where(F.col("reason").isNull())
    return rows.select("file_path", "row_num", *_typed(report))


def clean_fixed_income_report(landed: DataFrame, report_rows: DataFrame) -> DataFrame:
    return clean_order_report(landed, report_rows, "ordens_rf")


def clean_equity_report(landed: DataFrame, report_rows: DataFrame) -> DataFrame:
    return clean_order_report(landed, report_rows, "ordens_rv")


def order_file_dates(landed: DataFrame, report_rows: DataFrame) -> DataFrame:
    """Per order file with rows: latest valid order date, its month and row counts."""
    parts = []
    for report in ("ordens_rf", "ordens_rv"):
        rows = order_rows_with_reason(landed, report_rows, report)
        per_file = rows.groupBy("file_path", "report").agg(
            F.max("reference_date").alias("reference_date"),
            F.count_if(~F.col("_footer") & F.col("_order_date").isNotNull()).alias("valid_rows"),
            F.count_if(F.col("_footer") | F.col("_order_date").isNull()).alias("dropped_rows"))
        parts.append(per_file)
    found = parts[0].unionByName(parts[1])
    # Files whose sheet holds only the header row still get a row, with no date; the first sheet row may be blank.
    files = (discover_reports(landed).where(F.col("report").isin("ordens_rf", "ordens_rv"))
             .join(report_rows.select("file_path").distinct(), "file_path")
             .select("file_path", "report"))
    result = files.join(found, ["file_path", "report"], "left")
    return result.select(
        "file_path", "report", "reference_date",
        month_start(F.col("reference_date")).alias("reference_month"),
        F.coalesce("valid_rows", F.lit(0)).cast("bigint").alias("valid_rows"),
        F.coalesce("dropped_rows", F.lit(0)).cast("bigint").alias("dropped_rows"))


# Columns whose non-blank cells may still become NULL (not a whole number).
CODE_COLUMNS = ("codigo_cliente", "quantidade")


def _values_nulled(report: str) -> Column:
    """Per row: how many code or quantity cells are filled but parse to NULL."""
    counts = [(~is_blank(cell_of(label)) & parse_cell(kind, cell_of(label)).isNull()).cast("int")
              for label, column, kind in REPORTS[report].headers if column in CODE_COLUMNS]
    total = counts[0]
    for c in counts[1:]:
        total = total + c
    return total


def typed_report_rows(landed: DataFrame, report_rows: DataFrame, report: str) -> DataFrame:
    """Every data row of a report's files, typed, with what a load would do with it.

    Columns: ``file_path``, ``row_num``, ``target_month`` (the month a load of
    the file replaces; NULL when the file cannot be loaded), ``reason`` (why a
    load refuses the row, NULL when it writes it), ``values_nulled`` and the
    table's columns without ``id``.
    """
    spec = REPORTS[report]
    columns = [c for c in spec.schema.fieldNames() if c != "id"]
    if spec.is_order:
        rows = order_rows_with_reason(landed, report_rows, report)
        rows = rows.select("*", month_start(F.col("reference_date")).alias("target_month"))
    else:
        rows = data_rows(landed, report_rows, report)
        rows = rows.select("*", month_start(F.col("data_date")).alias("target_month"))
    typed = rows.select("file_path", "row_num", "target_month", "data_date",
                        *([] if not spec.is_order else ["reason"]),
                        _values_nulled(report).alias("values_nulled"), *_typed(report))
    if report == "saldo":
        typed = typed.withColumn("data_saldo", F.col("data_date")).withColumn(
            "reason", F.lit(None).cast("string"))
    elif report == "positivador":
        reason = (F.when(F.col("data_posicao").isNull(), F.lit("invalid_date"))
                  .when(month_start(F.col("data_posicao")) != F.col("target_month"),
                        F.lit("outside_month")))
        typed = typed.withColumn("reason", reason)
    return typed.select("file_path", "row_num", "target_month", "reason", "values_nulled", *columns)


def quarantine_rejected_rows(landed: DataFrame, report_rows: DataFrame) -> DataFrame:
    """Sheet rows that the loads of each report's newest file refuse, with the reason.

    Files that fail (no rows, no data date, no valid order date) give no rows.
    """
    newest = latest_file(discover_reports(landed)).select("file_path")
    parts = []
    for report in REPORTS:
        rows = typed_report_rows(landed, report_rows, report)
        parts.append(rows.join(F.broadcast(newest), "file_path")
                     .where(F.col("target_month").isNotNull() & F.col("reason").isNotNull())
                     .select("file_path", "row_num", "reason"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def _spec_frame(spark: SparkSession) -> DataFrame:
    """The header maps of the four reports as a small table (report, header, kind)."""
    rows = [(r, label, kind) for r, spec in REPORTS.items() for label, _, kind in spec.headers]
    return spark.createDataFrame(rows, "report string, header string, kind string")


def header_drift(landed: DataFrame, report_rows: DataFrame) -> DataFrame:
    """Expected headers a file lacks (missing) and unexpected ones it carries (extra)."""
    spark = landed.sparkSession
    files = discover_reports(landed).select("file_path", "report")
    header_labels = (report_rows.where(F.col("row_num") == 1)
                     .join(F.broadcast(files), "file_path")
                     .select("file_path", "report", F.explode("cells").alias("cell"))
                     .select("file_path", "report", F.col("cell.text").alias("header"))
                     .where(F.col("header").isNotNull() & (F.trim("header") != ""))
                     .distinct())
    spec = _spec_frame(spark).select("report", "header")
    with_rows = files.join(report_rows.select("file_path").distinct(), "file_path")
    missing = (with_rows.join(F.broadcast(spec), "report")
               .join(header_labels, ["file_path", "report", "header"], "left_anti")
               .select("file_path", "header", F.lit("missing").alias("status")))
    extra = (header_labels.join(F.broadcast(spec), ["report", "header"], "left_anti")
             .select("file_path", "header", F.lit("extra").alias("status")))
    return missing.unionByName(extra)


def report_parse_errors(landed: DataFrame, report_rows: DataFrame) -> DataFrame:
    """Per file and typed header present in it: non-blank cells and cells that fail to parse.

    Only rows kept by the report's cleaning count. All reports share one read of
    the data rows: cells meet their header by file and position and are counted
    per order month, and of an order file the counts of its latest month remain.
    """
    files = discover_reports(landed).select("file_path", "report")
    headers = report_headers(landed, report_rows)
    kinds = _spec_frame(landed.sparkSession).where(F.col("kind") != "text")
    present = (headers.join(F.broadcast(files), "file_path")
               .select("file_path", "report", F.explode("headers").alias("header", "pos"))
               .join(F.broadcast(kinds), ["report", "header"])
               .select("file_path", "header", "kind", "pos"))

    data_cell = cell_of(DATA_HEADER)
    footer = is_blank(data_cell) | data_cell.getField("text").rlike(ORDER_FOOTER_PATTERN)
    is_order = F.col("report").isin([name for name, spec in REPORTS.items() if spec.is_order])
    rows = (report_rows.where(F.col("row_num") > 1)
            .join(F.broadcast(files), "file_path").join(F.broadcast(headers), "file_path")
            .select("file_path", "cells", is_order.alias("is_order"),
                    F.when(is_order & ~footer, month_start(parse_date(data_cell))).alias("order_month"))
            .where(~F.col("is_order") | F.col("order_month").isNotNull()))

    cell = F.col("cell")
    parsed = F.lit(False)
    for kind in sorted({kind for spec in REPORTS.values() for _, _, kind in spec.headers} - {"text"}):
        parsed = F.when(F.col("kind") == kind, parse_cell(kind, cell).isNotNull()).otherwise(parsed)
    counts = (rows.select("file_path", "order_month", F.posexplode("cells").alias("pos", "cell"))
              .where(~is_blank(cell))
              .join(F.broadcast(present), ["file_path", "pos"])
              .groupBy("file_path", "header", "order_month")
              .agg(F.count(F.lit(1)).alias("cells"), F.count_if(~parsed).alias("failed")))
    # Every kept order row has a filled date cell, so the counts hold each month of the file.
    latest = F.max("order_month").over(Window.partitionBy("file_path"))
    counts = counts.withColumn("latest", latest).where(F.col("order_month").eqNullSafe(F.col("latest")))
    return present.join(counts, ["file_path", "header"], "left").select(
        "file_path", "header",
        F.coalesce("cells", F.lit(0)).cast("bigint").alias("cells"),
        F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"))
