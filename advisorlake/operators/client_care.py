"""Lists that advisors work through: idle cash, maturing investments, and who should get credit for an order.

Every table is aggregated per client (and day or ticker) before it is joined, so
a client with very many orders or balances is a few rows in every join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advisorlake.functions.parsing import month_start, zero_if_null

AMOUNT = "decimal(30,4)"
PURCHASE, REDEMPTION = "APLICAÇÃO", "RESGATE"


def idle_cash(balances: DataFrame, fixed_income_orders: DataFrame, equity_orders: DataFrame) -> DataFrame:
    """Clients with uninvested cash in the latest month, since when, and when they last traded.

    ``cash_since`` starts the last unbroken series of balances above 0; months
    without a balance do not interrupt it. Repeated rows change nothing.
    """
    day, total, order = F.col("data_saldo"), F.col("saldo_total"), F.struct("data_saldo", "id")
    named = F.col("nome_cliente").isNotNull()
    filled = F.coalesce(total > 0, F.lit(False))
    clients = balances.where(F.col("codigo_cliente").isNotNull() & day.isNotNull()).groupBy("codigo_cliente").agg(
        F.max_by(F.struct("codigo_assessor", "data_saldo", "saldo_total"), order).alias("current"),
        F.max_by("nome_cliente", F.when(named, order)).alias("nome_cliente"),
        # Distinct days, so at most as many as the calendar has.
        F.collect_set(F.when(filled, day)).alias("filled_days"), F.max(F.when(~filled, day)).alias("last_empty"))
    latest = balances.where(F.col("codigo_cliente").isNotNull()).agg(month_start(F.max("data_saldo"))).scalar()
    since = F.array_min(F.filter("filled_days", lambda d: F.col("last_empty").isNull() | (d > F.col("last_empty"))))
    orders = (fixed_income_orders.select("codigo_cliente", "data_ordem")
              .unionByName(equity_orders.select("codigo_cliente", "data_ordem"))
              .where(F.col("codigo_cliente").isNotNull())
              .groupBy("codigo_cliente").agg(F.max("data_ordem").alias("last_order_date")))
    return (clients.where((month_start(F.col("current.data_saldo")) == latest) & (F.col("current.saldo_total") > 0))
            .join(orders, "codigo_cliente", "left")
            .select("codigo_cliente", "nome_cliente", "current.*", since.alias("cash_since"), "last_order_date")
            .select("codigo_cliente", "nome_cliente", "codigo_assessor", "data_saldo", "saldo_total", "cash_since",
                    "last_order_date"))


def maturing_investments(fixed_income_orders: DataFrame, positions: DataFrame, reference_day: Column | None = None) -> DataFrame:
    """Fixed income that clients still hold, by maturity, with their present advisor.

    Holdings are bought minus redeemed units. Without a reference day, the latest
    order date is today.
    """
    today = fixed_income_orders.agg(F.max("data_ordem")).scalar() if reference_day is None else reference_day
    kind, units = F.col("tipo_operacao"), F.col("quantidade")
    held = (fixed_income_orders.where(F.col("codigo_cliente").isNotNull() & F.col("ticker").isNotNull())
            .groupBy("codigo_cliente", "ticker")
            .agg(F.max("data_vencimento").alias("data_vencimento"),
                 F.sum(F.when(kind == PURCHASE, units).when(kind == REDEMPTION, -units)).alias("units"),
                 F.sum(zero_if_null(F.col("volume"))).cast(AMOUNT).alias("net_invested"))
            .where((F.col("units") > 0) & (F.col("data_vencimento") >= today)))
    advisors = (positions.where(F.col("codigo_cliente").isNotNull() & F.col("data_posicao").isNotNull())
                .groupBy("codigo_cliente").agg(F.max_by("codigo_assessor", F.struct("data_posicao", "id")).alias("codigo_assessor")))
    return held.join(advisors, "codigo_cliente", "left").select(
        "codigo_cliente", "ticker", "data_vencimento", "units", "net_invested", "codigo_assessor")


def advisor_periods(positions: DataFrame) -> DataFrame:
    """Per client, the advisor from one day up to the next change (``until``, NULL for the last)."""
    days = (positions.where(F.col("codigo_cliente").isNotNull() & F.col("data_posicao").isNotNull()
                            & F.col("codigo_assessor").isNotNull())
            .groupBy("codigo_cliente", F.to_date("data_posicao").alias("since"))
            .agg(F.max_by("codigo_assessor", F.struct("data_posicao", "id")).alias("client_advisor")))
    in_order = Window.partitionBy("codigo_cliente").orderBy("since")
    changes = days.withColumn("before", F.lag("client_advisor").over(in_order)).where(
        F.col("before").isNull() | (F.col("before") != F.col("client_advisor")))
    return changes.select("codigo_cliente", "since", F.lead("since").over(in_order).alias("until"), "client_advisor")


def order_credit(positions: DataFrame, fixed_income_orders: DataFrame, equity_orders: DataFrame) -> DataFrame:
    """Orders by month, the advisor they name and the one who had the client on that day."""
    keys = ["codigo_cliente", "data_ordem", "codigo_assessor"]
    none = F.lit(0).cast("decimal(20,4)")
    orders = (fixed_income_orders.select(*keys, F.col("volume").alias("rf"), none.alias("rv"), F.col("receita_a_dividir").alias("revenue"))
              .unionByName(equity_orders.select(*keys, none.alias("rf"), F.col("volume").alias("rv"),
                                                F.col("receita_corretagem").alias("revenue"))))
    amounts = ["rf", "rv", "revenue"]
    daily = orders.groupBy(*keys).agg(F.count("*").alias("orders"), *[F.sum(zero_if_null(F.col(c))).alias(c) for c in amounts])
    periods = advisor_periods(positions).withColumnRenamed("codigo_cliente", "client")
    day = F.col("data_ordem")
    credited = daily.join(periods, (F.col("codigo_cliente") == F.col("client")) & (day >= F.col("since"))
                          & (F.col("until").isNull() | (day < F.col("until"))), "left")
    return (credited.groupBy(month_start(day).alias("data_referencia"), F.col("codigo_assessor").alias("order_advisor"), "client_advisor")
            .agg(F.sum("orders").alias("orders"), F.abs(F.sum("rf")).cast(AMOUNT).alias("volume_operado_rf"),
                 F.abs(F.sum("rv")).cast(AMOUNT).alias("volume_operado_rv"), F.sum("revenue").cast(AMOUNT).alias("revenue")))
