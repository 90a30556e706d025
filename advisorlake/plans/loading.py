"""Loading reports into the warehouse by month replacement.

A load takes one report file, decides its target month from file-level facts
(the date in a snapshot's name, the latest valid order date of an order file)
and writes the month's new rows, the lookup values that they add, the refused
rows and the differences between the file's headers and the expected ones. One
log entry then makes all of it visible and records the file in the ledger. A load
that stops before that has changed nothing and is due again.

A file fails, and changes nothing, if it has no sheet rows, none of its report's
headers, no data date or no valid order date. The driver only handles file-level
metadata (one row per landed file); report rows stay in Spark.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from advisorlake.functions.parsing import month_start, zero_if_null
from advisorlake.operators import cleaning, exports, files, lookups
from advisorlake.plans.warehouse import HEADER_CHECK_SCHEMA, Warehouse
from advisorlake.schemas import FACT_AMOUNT_COLUMNS, FACT_DATE_COLUMNS, REPORTS
from advisorlake.session import new_run_dir, write_parallelism

INGEST_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("report", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("rows_inserted", T.LongType()),
])
BACKFILL_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("target_month", T.DateType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("rows_written", T.LongType()),
])


@dataclass
class LoadOutcome:
    file_path: str
    report: str
    status: str
    target_month: date | None = None
    rows_read: int = 0
    rows_rejected: int = 0
    rows_removed: int = 0
    rows_inserted: int = 0
    values_nulled: int = 0


# The lookup list that each fact table's loads add to.
LOOKUPS = {"positions": "professions", "fixed_income_orders": "asset_types", "equity_orders": "asset_types"}
COUNTS = ("rows_read", "rows_rejected", "rows_removed", "rows_inserted", "values_nulled")


def load_file(wh: Warehouse, landed: DataFrame, report_rows: DataFrame, report: str,
              file_path: str, processed_at: datetime | None = None, name: str | None = None) -> LoadOutcome:
    """Load one report file into its fact table, replacing its target month.

    A load with a ``name`` happens once: asked for again, it reports what it did.
    """
    spec = REPORTS[report]
    table = spec.table
    if name is not None:
        done = wh.loads().where(F.col("load_name") == name).first()
        if done is not None:
            return LoadOutcome(file_path, report, "loaded", done["month"], **{c: done[c] for c in COUNTS})
    file_rows = report_rows.where(F.col("file_path") == file_path)
    file_landed = landed.where(F.col("file_path") == file_path)
    header = file_rows.where(F.col("row_num") == 1).select("cells.text").first()
    labels = {text for text in (header[0] or [] if header else []) if text and text.strip(" ")}
    expected = {label for label, _, _ in spec.headers}
    if not labels & expected:
        return LoadOutcome(file_path, report, "failed")

    # Typed rows are staged once; validation, counts and the new version read them back.
    # Sheets compress so well that one task would read a large one; typing its cells takes far longer than the shuffle.
    spread = file_rows.repartition(write_parallelism(wh.spark), "row_num")
    typed = wh.stage(f"typed_{table}", cleaning.typed_report_rows(file_landed, spread, report))
    counts = typed.agg(F.count(F.lit(1)).alias("read"),
                       F.count_if(F.col("reason").isNotNull()).alias("rejected"),
                       F.coalesce(F.sum(F.when(F.col("reason").isNull(), F.col("values_nulled"))),
                                  F.lit(0)).alias("nulled"),
                       F.coalesce(F.max("row_num"), F.lit(1)).alias("last_row"),
                       F.max("target_month").alias("month")).first()
    month = counts["month"]
    if not spec.is_order:
        routed = files.route_reports(file_landed).select(month_start(F.col("data_date"))).first()
        month = routed[0] if routed else None
    if month is None:
        return LoadOutcome(file_path, report, "failed")

    key = uuid.uuid4().hex
    first_id = wh.max_id(table)
    outcome = LoadOutcome(file_path, report, "loaded", month,
                          rows_read=counts["read"], rows_rejected=counts["rejected"],
                          rows_removed=wh.month_rows(table, month),
                          rows_inserted=counts["read"] - counts["rejected"],
                          values_nulled=counts["nulled"])
    columns = [c for c in spec.schema.fieldNames() if c != "id"]
    # Row numbers are unique within a file, so max id + row number is a fresh,
    # distinct id for every written row without numbering them in one task.
    rows = wh.write_version(table, key, typed.where(F.col("reason").isNull()).select(
        (F.lit(first_id) + F.col("row_num") - 1).cast("bigint").alias("id"), *columns))
    lookup = add_lookups(wh, table, key, rows)
    wh.write_quarantine(key, typed.where(F.col("reason").isNotNull()))
    drift = [(file_path, label, "missing") for label in expected - labels] + [
        (file_path, label, "extra") for label in labels - expected]
    wh.write_header_check(key, wh.spark.createDataFrame(sorted(drift), HEADER_CHECK_SCHEMA))
    written = {"load_key": key, "load_name": name, "table_name": table, "month": month, "lookup": lookup,
               # Ids up to this one are taken from here on, whether written or not.
               "last_id": first_id + counts["last_row"] - 1, "file_path": file_path,
               **{c: getattr(outcome, c) for c in COUNTS}}
    wh.record(_ledger_entries(wh, file_landed, processed_at).withColumns(
        {column: F.lit(value) for column, value in written.items() if value is not None}))
    return outcome


def add_lookups(wh: Warehouse, table: str, load_key: str, rows: DataFrame) -> str | None:
    """Write the unseen professions or product types of a load; the list's name if there are any.

    A cheap emptiness check comes first; numbering new values only runs when
    the rows bring some.
    """
    name = LOOKUPS.get(table)
    if name is None:
        return None
    known = wh.table(name)
    if name == "professions":
        unseen, number = lookups.unseen_professions, lookups.new_professions
        new = (known, rows)
    else:
        unseen, number = lookups.unseen_asset_types, lookups.new_asset_types
        new = (known, *((rows, None) if table == "fixed_income_orders" else (None, rows)))
    if unseen(*new).isEmpty():
        return None
    wh.write_lookup(name, load_key, number(*new))
    return name


def _ledger_entries(wh: Warehouse, landed: DataFrame, processed_at: datetime | None) -> DataFrame:
    loaded = files.discover_reports(landed).select("file_name", "report", "modified_at")
    return files.ledger_records(wh.ledger_log(), loaded, processed_at)


def record_files(wh: Warehouse, loaded_landed: DataFrame, processed_at: datetime | None = None) -> None:
    """Append ledger entries for landed files that were loaded elsewhere."""
    wh.record(wh.stage("ledger_entries", _ledger_entries(wh, loaded_landed, processed_at)))


def ingest_new_reports(wh: Warehouse, landed: DataFrame, report_rows: DataFrame,
                       force: bool = False, processed_at: datetime | None = None) -> DataFrame:
    """Load each report's newest landed file when it is new or changed.

    Actions: ``not_newest``, ``unchanged`` (ledger time within one second),
    ``loaded_date`` (an unseen snapshot whose data date is already stored;
    ``force`` loads it anyway), ``failed`` or ``loaded``. Running again right
    after a run loads nothing.
    """
    discovered = files.discover_reports(landed)
    log = wh.ledger_log()
    newest = files.latest_file(discovered).select("file_path", F.lit(True).alias("is_newest"))
    changed = files.changed_files(discovered, log).select("file_path", "should_load")
    # Only the months of the snapshot files' data dates can hold those dates.
    months = [r[0] for r in files.route_reports(landed)
              .where(F.col("report").isin(*files.SNAPSHOT_REPORTS) & F.col("data_date").isNotNull())
              .select(month_start(F.col("data_date"))).distinct().collect()]
    positions = wh.fact_with_month("positions", months)
    balances = wh.fact_with_month("balances", months)
    skipped = files.skip_loaded_dates(discovered, log, positions, balances).select(
        "file_path", "already_loaded")
    # One row per landed file: file-level metadata that the driver may hold.
    decisions = (discovered.join(newest, "file_path", "left")
                 .join(changed, "file_path", "left")
                 .join(skipped, "file_path", "left")
                 .orderBy("modified_at", "file_path").collect())
    results = []
    for d in decisions:
        if not d["is_newest"]:
            results.append((d["file_path"], d["report"], "not_newest", 0))
        elif not d["should_load"]:
            results.append((d["file_path"], d["report"], "unchanged", 0))
        elif d["already_loaded"] and not force:
            results.append((d["file_path"], d["report"], "loaded_date", 0))
        else:
            outcome = load_file(wh, landed, report_rows, d["report"], d["file_path"], processed_at)
            results.append((d["file_path"], d["report"], outcome.status, outcome.rows_inserted))
    return wh.spark.createDataFrame(results, INGEST_SCHEMA)


def backfill_reports(wh: Warehouse, landed: DataFrame, report_rows: DataFrame,
                     processed_at: datetime | None = None) -> DataFrame:
    """Load a backlog: the newest file of each (report, target month), months ascending."""
    discovered = files.discover_reports(landed).join(files.files_with_rows(report_rows), "file_path")
    snapshot_months = (files.route_reports(landed)
                       .select("file_path", month_start(F.col("data_date")).alias("target_month")))
    order_months = cleaning.order_file_dates(landed, report_rows).select(
        "file_path", F.col("reference_month").alias("target_month"))
    # The date in an order file's name does not count, only its orders do.
    months = snapshot_months.join(discovered.where(F.col("report").isin(*files.SNAPSHOT_REPORTS)).select("file_path"),
                                  "file_path").unionByName(order_months)
    targets = discovered.join(months, "file_path").where(F.col("target_month").isNotNull())
    chosen = (files.latest_file(targets, by=("report", "target_month"))
              .orderBy("target_month", "report").collect())
    results = []
    for c in chosen:
        outcome = load_file(wh, landed, report_rows, c["report"], c["file_path"], processed_at)
        if outcome.status == "loaded":
            results.append((c["report"], c["target_month"], c["file_path"], outcome.rows_inserted))
    return wh.spark.createDataFrame(results, BACKFILL_SCHEMA)


def load_backlog(wh: Warehouse, landed: DataFrame, report_rows: DataFrame) -> None:
    """Load every landed report in the order of modification, as if each were the newest when its turn comes.

    Files that the log holds with the same modification time are passed over, so
    a repeated or continued run loads only what is left.
    """
    done = {(r[0], r[1]) for r in wh.loads().select("file_path", "ultima_modificacao").collect()}
    for d in files.discover_reports(landed).orderBy("modified_at", "file_path").collect():
        if (d["file_path"], d["modified_at"]) not in done:
            load_file(wh, landed, report_rows, d["report"], d["file_path"])


def month_versions(wh: Warehouse) -> DataFrame:
    """Every version of every month, with its rows and amount; version 0 is the month before any load."""
    entries = wh.loads().where("load_key is not null").select(
        "table_name", "month", F.row_number().over(Window.partitionBy("table_name", "month").orderBy("load_seq")).alias("version"),
        "file_path", "load_key")
    stored = exports.table_months({name: wh.base(name) for name in FACT_DATE_COLUMNS})
    parts = []
    for name in FACT_DATE_COLUMNS:
        keys = [row["load_key"] for row in wh.versions(name)]
        amount = zero_if_null(F.col(FACT_AMOUNT_COLUMNS[name]))
        parts.append(wh.version_rows(name, keys).groupBy(F.col("load").alias("load_key")).agg(
            F.count("*").alias("rows"), F.sum(amount).alias("amount")))
    loaded = entries.join(reduce(DataFrame.unionByName, parts), "load_key", "left").select(
        "table_name", "month", "version", "file_path", F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("amount", F.lit(0)).cast("decimal(38,4)").alias("amount"))
    versions = stored.select("table_name", "month", F.lit(0).alias("version"), F.lit(None).cast("string").alias("file_path"),
                             "rows", "amount").unionByName(loaded)
    newest = F.max("version").over(Window.partitionBy("table_name", "month"))
    return versions.withColumn("current", F.col("version") == newest)


def restatement_changes(positions: DataFrame, landed: DataFrame, report_rows: DataFrame
                        ) -> DataFrame:
    """Per client: how the newest position report would change its stored month.

    Compares stored rows of the target month with the file's rows in it by
    row count and summed custody; no rows when the load would fail.
    """
    newest = (files.latest_file(files.discover_reports(landed))
              .where(F.col("report") == "positivador").select("file_path")
              .join(files.files_with_rows(report_rows), "file_path"))
    target = (files.route_reports(landed).join(newest, "file_path")
              .select("file_path", month_start(F.col("data_date")).alias("target_month"))
              .where(F.col("target_month").isNotNull()))
    file_rows = (cleaning.typed_report_rows(landed, report_rows, "positivador")
                 .join(F.broadcast(target.select("file_path")), "file_path")
                 .where(F.col("reason").isNull() & F.col("codigo_cliente").isNotNull()))
    file_side = file_rows.groupBy("codigo_cliente").agg(
        F.count(F.lit(1)).alias("file_rows"),
        F.sum(F.coalesce("net_em_m", F.lit(0))).alias("file_net"))
    stored = (positions.where(F.col("codigo_cliente").isNotNull())
              .withColumn("target_month", month_start(F.col("data_posicao")))
              .join(F.broadcast(target.select("target_month")), "target_month"))
    stored_side = stored.groupBy("codigo_cliente").agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.sum(F.coalesce("net_em_m", F.lit(0))).alias("stored_net"))
    joined = stored_side.join(file_side, "codigo_cliente", "full")
    money = "decimal(30,4)"
    sr = F.coalesce("stored_rows", F.lit(0)).cast("bigint")
    fr = F.coalesce("file_rows", F.lit(0)).cast("bigint")
    sn = F.coalesce("stored_net", F.lit(0)).cast(money)
    fn = F.coalesce("file_net", F.lit(0)).cast(money)
    status = (F.when(sr == 0, F.lit("added")).when(fr == 0, F.lit("removed"))
              .when((sr != fr) | (sn != fn), F.lit("changed")).otherwise(F.lit("unchanged")))
    return joined.select("codigo_cliente", sr.alias("stored_rows"), fr.alias("file_rows"),
                         sn.alias("stored_net"), fn.alias("file_net"), status.alias("status"))


def seeded_warehouse(spark: SparkSession, folder: str, job: str,
                     tables: list[str] | None = None) -> Warehouse:
    """A new warehouse for one run of ``job``, over the tables of ``folder``."""
    return Warehouse.from_table_folder(spark, new_run_dir(spark, job), folder, tables)
