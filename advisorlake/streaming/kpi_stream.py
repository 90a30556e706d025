"""Monthly advisor figures kept current while fact rows arrive.

The four fact streams are projected onto one common row shape and unioned,
so a single stateful aggregation by (month, advisor) maintains every measure.
Order and balance rows whose month or advisor is NULL are dropped before the
union: they can never match a positions group. Groups that have order or
balance rows but no positions row are kept in state (a position row may still
arrive) and hidden when the figures are read.

There is no watermark: a restated or late row may update any month, so the
state holds one row per (month, advisor) seen, a size set by the number of
advisors times the months of history, not by the number of fact rows.

Each micro-batch writes the groups it changed to ``updates/batch=<id>``,
replacing that folder if the batch is replayed after a failure; the current
figures are the latest update per group. Together with the checkpoint this
makes a restart resume where it stopped and reach the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from advisorlake.functions.parsing import month_start, zero_if_null
from advisorlake.schemas import (COUNT_MEASURES, MONEY_MEASURES, TABLE_SCHEMAS, YES)

KEYS = ["data_referencia", "codigo_assessor"]
MONEY = "decimal(20,4)"
TOTAL = "decimal(30,4)"


def _zero(dtype: str = MONEY) -> Column:
    return F.lit(0).cast(dtype)


def _event_columns(position_rows: Column, money: dict[str, Column], counts: dict[str, Column],
                   rf: Column, rv: Column, bal_total: Column, bal_rows: Column) -> list[Column]:
    cols = [F.col(k) for k in KEYS]
    cols += [money.get(out, _zero()).alias(out) for out, _ in MONEY_MEASURES]
    cols += [counts.get(c, F.lit(0)).cast("bigint").alias(c) for c in COUNT_MEASURES]
    cols += [position_rows.cast("bigint").alias("position_rows"),
             rf.cast(MONEY).alias("rf_volume"), rv.cast(MONEY).alias("rv_volume"),
             bal_total.cast(MONEY).alias("balance_total"), bal_rows.cast("bigint").alias("balance_rows")]
    return cols


def fact_events(positions: DataFrame, fixed_income_orders: DataFrame, equity_orders: DataFrame,
                balances: DataFrame) -> DataFrame:
    """The four fact tables (batch or streaming) as one stream of measure rows."""
    pos = positions.withColumn("data_referencia", month_start(F.col("data_posicao")))
    pos = pos.select(*_event_columns(
        F.lit(1),
        {out: zero_if_null(F.col(src)) for out, src in MONEY_MEASURES},
        {"clientes_novos": (F.col("ativou_em_m") == YES).cast("int"),
         "clientes_perdidos": (F.col("evadiu_em_m") == YES).cast("int"),
         "clientes_pj": F.col("sexo").isNull().cast("int"),
         "clientes_pf": F.col("sexo").isNotNull().cast("int")},
        _zero(), _zero(), _zero(), F.lit(0)))
    pos = pos.select(*[F.coalesce(F.col(c), F.lit(0)).alias(c) if c in COUNT_MEASURES else F.col(c)
                       for c in pos.columns])

    def matched(df: DataFrame, date_col: str) -> DataFrame:
        return (df.withColumn("data_referencia", month_start(F.col(date_col)))
                .where(F.col("data_referencia").isNotNull() & F.col("codigo_assessor").isNotNull()))

    rf = matched(fixed_income_orders, "data_ordem").select(*_event_columns(
        F.lit(0), {}, {}, zero_if_null(F.col("volume")), _zero(), _zero(), F.lit(0)))
    rv = matched(equity_orders, "data_ordem").select(*_event_columns(
        F.lit(0), {}, {}, _zero(), zero_if_null(F.col("volume")), _zero(), F.lit(0)))
    bal = matched(balances, "data_saldo").select(*_event_columns(
        F.lit(0), {}, {}, _zero(), _zero(), zero_if_null(F.col("saldo_total")), F.lit(1)))
    return pos.unionByName(rf).unionByName(rv).unionByName(bal)


def running_totals(events: DataFrame) -> DataFrame:
    """Per (month, advisor): summed measures, counts and the number of position rows."""
    sums = [F.sum(out).cast(TOTAL).alias(out) for out, _ in MONEY_MEASURES]
    sums += [F.sum(c).cast("bigint").alias(c) for c in COUNT_MEASURES]
    sums += [F.sum("position_rows").cast("bigint").alias("position_rows"),
             F.sum("rf_volume").cast(TOTAL).alias("rf_volume"),
             F.sum("rv_volume").cast(TOTAL).alias("rv_volume"),
             F.sum("balance_total").cast(TOTAL).alias("balance_total"),
             F.sum("balance_rows").cast("bigint").alias("balance_rows")]
    return events.groupBy(*KEYS).agg(*sums)


def figures_from_totals(totals: DataFrame) -> DataFrame:
    """Advisor figures from running totals: groups with position rows only."""
    return totals.where(F.col("position_rows") > 0).select(
        *KEYS,
        *[F.col(out) for out, _ in MONEY_MEASURES],
        *[F.col(c) for c in COUNT_MEASURES],
        F.abs("rf_volume").alias("volume_operado_rf"),
        F.abs("rv_volume").alias("volume_operado_rv"),
        F.col("balance_total").alias("saldo_cliente_total"),
        F.when(F.col("balance_rows") > 0,
               F.col("balance_total").cast("double") / F.col("balance_rows"))
        .otherwise(F.lit(0.0)).alias("saldo_cliente_medio"))


def read_fact_stream(spark: SparkSession, table: str, folder: str,
                     files_per_trigger: int | None = None) -> DataFrame:
    """A fact table folder as a file stream, files taken in arrival order."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def current_figures(spark: SparkSession, sink: str) -> DataFrame:
    """Latest update of every group written by :func:`start_advisor_monthly_stream`."""
    updates = spark.read.parquet(f"{sink}/updates")
    value = F.struct(*[c for c in updates.columns if c != "batch"])
    latest = (updates.groupBy(*KEYS).agg(F.max_by(value, "batch").alias("v"))
              .select("v.*"))
    return figures_from_totals(latest)


def start_advisor_monthly_stream(spark: SparkSession, sources: dict[str, str], sink: str,
                                 checkpoint: str, files_per_trigger: int | None = None,
                                 available_now: bool = True):
    """Start the stream; ``sources`` maps each fact table name to its folder.

    Returns the ``StreamingQuery``. With ``available_now`` the query processes
    what has arrived and stops, which suits scheduled runs.
    """
    streams = {name: read_fact_stream(spark, name, path, files_per_trigger)
               for name, path in sources.items()}
    totals = running_totals(fact_events(streams["positions"], streams["fixed_income_orders"],
                                        streams["equity_orders"], streams["balances"]))

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/updates/batch={batch_id}")

    writer = (totals.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write_updates))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
