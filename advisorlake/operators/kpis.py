"""Monthly advisor and office figures.

Each fact table is aggregated on its own, by (month, advisor) or by month, and
only then joined: joining facts first would multiply the sums. The four
aggregates share their grouping keys, so they come out hash-partitioned the
same way and the joins need no further shuffle. Partial (map-side)
aggregation keeps a hot advisor key, such as the office's house code, cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advisorlake.functions.parsing import month_start, zero_if_null
from advisorlake.schemas import COUNT_MEASURES, MONEY_MEASURES, YES

ADVISOR_KEYS = ("data_referencia", "codigo_assessor")
OFFICE_KEYS = ("data_referencia",)
TOTAL = "decimal(30,4)"


def _zero() -> Column:
    return F.lit(0).cast(TOTAL)


def position_aggregates(positions: DataFrame, keys=ADVISOR_KEYS) -> DataFrame:
    """Custody, inflow and revenue sums plus client counts per group of positions.

    Sums treat NULL as 0; new and lost clients count rows flagged exactly
    ``Sim``; rows with NULL ``sexo`` count as companies (PJ), the rest as PF.
    A NULL month or advisor forms its own group.
    """
    rows = positions.select(
        month_start(F.col("data_posicao")).alias("data_referencia"),
        "codigo_assessor", "ativou_em_m", "evadiu_em_m", "sexo",
        *{src for _, src in MONEY_MEASURES})
    aggs = [F.sum(zero_if_null(F.col(src))).alias(out) for out, src in MONEY_MEASURES]
    aggs += [
        F.count_if(F.col("ativou_em_m") == YES).alias("clientes_novos"),
        F.count_if(F.col("evadiu_em_m") == YES).alias("clientes_perdidos"),
        F.count_if(F.col("sexo").isNull()).alias("clientes_pj"),
        F.count_if(F.col("sexo").isNotNull()).alias("clientes_pf"),
    ]
    return rows.groupBy(*keys).agg(*aggs)


def net_order_volume(orders: DataFrame, name: str, keys=ADVISOR_KEYS) -> DataFrame:
    """Net traded volume per group of orders; opposite signs cancel."""
    rows = orders.select(month_start(F.col("data_ordem")).alias("data_referencia"),
                         "codigo_assessor", "volume")
    return rows.groupBy(*keys).agg(F.sum(zero_if_null(F.col("volume"))).alias(name))


def order_volume(orders: DataFrame, name: str, keys=ADVISOR_KEYS) -> DataFrame:
    """Absolute value of the net traded volume per group of orders.

    Opposite signs cancel inside a group before the absolute value is taken.
    """
    return net_order_volume(orders, name, keys).withColumn(name, F.abs(name))


def balance_stats(balances: DataFrame, keys=ADVISOR_KEYS) -> DataFrame:
    """Sum of client cash and its mean over the group's rows (NULL counted as 0)."""
    rows = balances.select(month_start(F.col("data_saldo")).alias("data_referencia"),
                           "codigo_assessor", "saldo_total")
    return (rows.groupBy(*keys)
            .agg(F.sum(zero_if_null(F.col("saldo_total"))).alias("saldo_cliente_total"),
                 F.count(F.lit(1)).alias("balance_rows"))
            .withColumn("saldo_cliente_medio",
                        F.col("saldo_cliente_total").cast("double") / F.col("balance_rows"))
            .drop("balance_rows"))


def _monthly_figures(positions: DataFrame, fixed_income_orders: DataFrame,
                     equity_orders: DataFrame, balances: DataFrame, keys) -> DataFrame:
    keys = list(keys)
    result = (position_aggregates(positions, keys)
              .join(order_volume(fixed_income_orders, "volume_operado_rf", keys), keys, "left")
              .join(order_volume(equity_orders, "volume_operado_rv", keys), keys, "left")
              .join(balance_stats(balances, keys), keys, "left"))
    return result.select(
        *keys,
        *[F.col(m) for m, _ in MONEY_MEASURES],
        *[F.col(m) for m in COUNT_MEASURES],
        F.coalesce("volume_operado_rf", _zero()).alias("volume_operado_rf"),
        F.coalesce("volume_operado_rv", _zero()).alias("volume_operado_rv"),
        F.coalesce("saldo_cliente_total", _zero()).alias("saldo_cliente_total"),
        F.coalesce("saldo_cliente_medio", F.lit(0.0)).alias("saldo_cliente_medio"),
    )


def advisor_monthly(positions: DataFrame, fixed_income_orders: DataFrame,
                    equity_orders: DataFrame, balances: DataFrame) -> DataFrame:
    """Monthly figures per advisor: 33 measures per (data_referencia, codigo_assessor).

    Groups come from positions only. Order volumes and balances join on equal
    month and advisor; NULL keys never match, and keys without a positions row
    do not appear (see :func:`unattributed_order_volume`).
    """
    return _monthly_figures(positions, fixed_income_orders, equity_orders, balances, ADVISOR_KEYS)


def office_monthly(positions: DataFrame, fixed_income_orders: DataFrame,
                   equity_orders: DataFrame, balances: DataFrame) -> DataFrame:
    """The same 33 measures per month for the whole office, from the facts.

    Volumes net over all orders of the month whatever their advisor, so the
    office volume is not the sum of advisor volumes. The month-level aggregates
    hold one row per calendar month, a size bounded by the history's span.
    """
    return _monthly_figures(positions, fixed_income_orders, equity_orders, balances, OFFICE_KEYS)


def kpi_reconciliation(positions: DataFrame, fixed_income_orders: DataFrame,
                       equity_orders: DataFrame, balances: DataFrame) -> DataFrame:
    """Office figure beside the sum of advisor figures, per month and measure.

    Differences expose netting of opposite volumes and orders or balances of
    advisors without a positions row. The NULL month is compared like any other.
    Each fact is read once: its signed sums per month and advisor give both sides.
    """
    additive = [*[m for m, _ in MONEY_MEASURES], *COUNT_MEASURES]
    volumes = ["volume_operado_rf", "volume_operado_rv"]
    dated = F.col("data_referencia").isNotNull()
    sums = position_aggregates(positions).withColumn("has_positions", F.lit(True))
    for part in (net_order_volume(fixed_income_orders, volumes[0]),
                 net_order_volume(equity_orders, volumes[1]),
                 balance_stats(balances).select(*ADVISOR_KEYS, "saldo_cliente_total")):
        sums = sums.unionByName(part.where(dated), allowMissingColumns=True)
    sums = sums.groupBy(*ADVISOR_KEYS).agg(
        F.max("has_positions").alias("has_positions"),
        *[F.sum(m).alias(m) for m in [*additive, *volumes, "saldo_cliente_total"]])

    # Advisor figures show orders and balances only beside positions of a named advisor.
    shown = F.col("has_positions") & F.col("codigo_assessor").isNotNull()
    pairs = {m: (F.sum(m), F.sum(m)) for m in additive}
    pairs |= {m: (F.abs(F.sum(m)), F.sum(F.when(shown, F.abs(m)))) for m in volumes}
    pairs["saldo_cliente_total"] = (F.sum("saldo_cliente_total"), F.sum(F.when(shown, F.col("saldo_cliente_total"))))

    def wide(value: Column) -> Column:
        return F.coalesce(value, F.lit(0)).cast("decimal(38,4)")

    months = sums.groupBy("data_referencia").agg(
        F.max("has_positions").alias("has_positions"),
        F.array(*[F.struct(F.lit(m).alias("measure"), wide(office).alias("office_value"),
                           wide(advisors).alias("advisor_sum"))
                  for m, (office, advisors) in pairs.items()]).alias("measures"))
    return (months.where("has_positions").select("data_referencia", F.inline("measures"))
            .withColumn("difference", (F.col("office_value") - F.col("advisor_sum")).cast("decimal(38,4)")))


def unattributed_order_volume(positions: DataFrame, fixed_income_orders: DataFrame,
                              equity_orders: DataFrame) -> DataFrame:
    """Orders whose (month, advisor) has no positions row, per source and key.

    Orders with a NULL advisor or date never match and always count.
    """
    keys = list(ADVISOR_KEYS)
    position_keys = (positions.select(month_start(F.col("data_posicao")).alias("data_referencia"),
                                      "codigo_assessor").distinct())

    def sums_of(orders: DataFrame, source: str) -> DataFrame:
        rows = orders.select(month_start(F.col("data_ordem")).alias("data_referencia"),
                             "codigo_assessor", "volume")
        return rows.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(zero_if_null(F.col("volume"))).cast(TOTAL).alias("net_volume")
        ).select(F.lit(source).alias("source"), *keys, "orders", "net_volume")

    sums = sums_of(fixed_income_orders, "rf").unionByName(sums_of(equity_orders, "rv"))
    return sums.join(position_keys, keys, "left_anti").select("source", *keys, "orders", "net_volume")


def distinct_clients_monthly(positions: DataFrame) -> DataFrame:
    """Position rows and distinct clients per (month, advisor).

    Spark plans the distinct count as a first aggregation by (month, advisor,
    client), spread over all tasks, so a hot advisor is not one large group.
    """
    rows = positions.select(month_start(F.col("data_posicao")).alias("data_referencia"),
                            "codigo_assessor", "codigo_cliente")
    return rows.groupBy(*ADVISOR_KEYS).agg(
        F.count(F.lit(1)).alias("position_rows"),
        F.count_distinct("codigo_cliente").alias("clients"))


def approx_distinct_clients(positions: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct clients per (month, advisor).

    The sketch is merged map-side, so memory per group stays fixed however
    many rows a group holds. Repeated rows of a client never raise the estimate.
    """
    rows = positions.select(month_start(F.col("data_posicao")).alias("data_referencia"),
                            "codigo_assessor", "codigo_cliente")
    return rows.groupBy(*ADVISOR_KEYS).agg(
        F.approx_count_distinct("codigo_cliente", relative_error).cast("double")
        .alias("clientes_estimados"))


def position_duplicates(positions: DataFrame) -> DataFrame:
    """Client-months held by more than one positions row.

    ``variants`` counts distinct rows ignoring ``id`` (NULLs equal) and ``dates``
    counts distinct snapshot times, NULL included as a value. A narrow count
    finds the duplicated client-months first; only their rows, a small share
    of the table, are then compared column by column.
    """
    keyed = positions.where(F.col("codigo_cliente").isNotNull()).withColumn(
        "data_referencia", month_start(F.col("data_posicao")))
    keys = ["codigo_cliente", "data_referencia"]
    counts = (keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
              .where(F.col("row_count") > 1))
    columns = [c for c in positions.columns if c != "id"]
    # NULL months must match too, so the join uses null-safe equality.
    k = keyed.alias("k")
    c = counts.alias("c")
    condition = ((F.col("k.codigo_cliente") == F.col("c.codigo_cliente"))
                 & F.col("k.data_referencia").eqNullSafe(F.col("c.data_referencia")))
    rows = (k.join(c, condition, "left_semi")
            .select(*[F.col(f"k.{x}") for x in keys],
                    F.struct(*[F.col(f"k.{x}") for x in columns]).alias("row_value"),
                    F.struct(F.col("k.data_posicao")).alias("row_date")))
    variants = rows.groupBy(*keys).agg(F.count_distinct("row_value").alias("variants"),
                                       F.count_distinct("row_date").alias("dates"))
    v = variants.alias("v")
    return (c.join(v, (F.col("c.codigo_cliente") == F.col("v.codigo_cliente"))
                   & F.col("c.data_referencia").eqNullSafe(F.col("v.data_referencia")))
            .select(F.col("c.codigo_cliente").alias("codigo_cliente"),
                    F.col("c.data_referencia").alias("data_referencia"),
                    "row_count", "variants", "dates"))


TREND_MEASURES = ["net_total", "captacao_liquida_total", "receita_bruta_total"]


def advisor_month_over_month(advisor_figures: DataFrame) -> DataFrame:
    """Custody, net inflow and revenue per advisor-month beside the previous month's.

    The previous month is the previous calendar month of the same advisor,
    found by an equi-join on (advisor, month - 1), so a gap gives NULL rather
    than an older month and no advisor's history is gathered in one task.
    NULL advisors or months never match.
    """
    current = advisor_figures.select("data_referencia", "codigo_assessor", *TREND_MEASURES)
    previous = advisor_figures.select(
        F.add_months(F.col("data_referencia"), 1).alias("data_referencia"), "codigo_assessor",
        *[F.col(m).alias(f"{m}_anterior") for m in TREND_MEASURES])
    joined = current.join(previous, list(ADVISOR_KEYS), "left")
    return joined.select(
        "data_referencia", "codigo_assessor",
        *[c for m in TREND_MEASURES for c in (
            F.col(m), F.col(f"{m}_anterior"),
            (F.col(m) - F.col(f"{m}_anterior")).cast("decimal(31,4)").alias(f"{m}_variacao"))])
