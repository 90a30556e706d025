"""Client activation and client profiles.

Activation at 300K follows a running-sum rule over each client's position
rows ordered by (month, snapshot time, id):

* a *spike* is a row whose net inflow is at least the threshold;
* a spike's accumulated inflow is its own inflow;
* any other row accumulates the inflows of the client's non-spike rows up to
  and including it, leaving out non-spike rows that follow a spike of their
  own month. There is no reset: 100k, 350k, 50k accumulate to 100k, 350k, 150k.

The running sums are computed in two levels so that no task has to hold a
client's whole history: a window over each (client, month) orders the rows of
one month, a small per-month aggregate carries the prefix sums across months,
and the two are joined back on (client, month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from advisorlake.functions.parsing import month_start
from advisorlake.schemas import ACTIVATION_THRESHOLD, COMPANY_PERSON_TYPE, YES

SUM_TYPE = "decimal(30,4)"


def client_inflow_history(positions: DataFrame, threshold=ACTIVATION_THRESHOLD) -> DataFrame:
    """Per considered position row: latest spike month, running and accumulated inflow.

    Considered rows have a client, a net inflow and a snapshot date.
    """
    x = F.col("captacao_liquida_em_m")
    rows = (positions
            .where(F.col("codigo_cliente").isNotNull() & x.isNotNull()
                   & F.col("data_posicao").isNotNull())
            .select("id", "codigo_cliente", "data_posicao", "captacao_liquida_em_m",
                    month_start(F.col("data_posicao")).alias("data_referencia"))
            # Redundant with the date filter, but stated so that both uses of these
            # rows below plan the same exchange, which Spark then runs once.
            .where(F.col("data_referencia").isNotNull())
            .withColumn("spike", x >= F.lit(threshold)))

    # Level 1: order inside one client-month.
    in_month = (Window.partitionBy("codigo_cliente", "data_referencia")
                .orderBy("data_posicao", "id")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    spike_seen = F.max(F.col("spike").cast("int")).over(in_month) == 1
    rows = (rows
            .withColumn("spike_seen", spike_seen)
            .withColumn("contribution",
                        F.when(~F.col("spike") & ~F.col("spike_seen"), x)
                        .otherwise(F.lit(0).cast("decimal(20,4)")))
            .withColumn("month_prefix_inflow", F.sum(x).over(in_month))
            .withColumn("month_prefix_contribution", F.sum("contribution").over(in_month)))

    # Level 2: carry totals of earlier months, one row per client-month.
    months = rows.groupBy("codigo_cliente", "data_referencia").agg(
        F.sum(x).alias("month_inflow"),
        F.sum("contribution").alias("month_contribution"),
        F.max(F.col("spike").cast("int")).alias("month_spike"))
    before = (Window.partitionBy("codigo_cliente").orderBy("data_referencia")
              .rowsBetween(Window.unboundedPreceding, -1))
    months = months.select(
        "codigo_cliente", "data_referencia",
        F.coalesce(F.sum("month_inflow").over(before), F.lit(0)).alias("prior_inflow"),
        F.coalesce(F.sum("month_contribution").over(before), F.lit(0)).alias("prior_contribution"),
        F.max(F.when(F.col("month_spike") == 1, F.col("data_referencia"))).over(before)
        .alias("prior_spike_month"))

    joined = rows.join(months, ["codigo_cliente", "data_referencia"])
    running = (F.col("prior_inflow") + F.col("month_prefix_inflow")).cast(SUM_TYPE)
    accumulated = (F.col("prior_contribution") + F.col("month_prefix_contribution")).cast(SUM_TYPE)
    return joined.select(
        "id", "codigo_cliente", "data_referencia", "captacao_liquida_em_m",
        F.when(F.col("spike_seen"), F.col("data_referencia"))
        .otherwise(F.col("prior_spike_month")).alias("last_spike_month"),
        F.when(F.col("spike"), x.cast(SUM_TYPE)).otherwise(running).alias("running_inflow"),
        F.when(F.col("spike"), x.cast(SUM_TYPE)).otherwise(accumulated).alias("accumulated_inflow"),
    )


def activation_300k(positions: DataFrame, threshold=ACTIVATION_THRESHOLD) -> DataFrame:
    """Each client's first month whose accumulated net inflow reaches the threshold."""
    history = client_inflow_history(positions, threshold)
    return (history.where(F.col("accumulated_inflow") >= F.lit(threshold))
            .groupBy("codigo_cliente")
            .agg(F.min("data_referencia").alias("data_ativacao_300k")))


PROFILE_COLUMNS = ["codigo_cliente", "nome_cliente", "profissao", "sexo", "segmento",
                   "data_nascimento", "suitability", "data_cadastro", "data_ativacao",
                   "data_ativacao_300k", "data_evasao", "patrimonio_declarado",
                   "tipo_pessoa", "codigo_assessor"]


def client_profiles(positions: DataFrame, balances: DataFrame, equity_orders: DataFrame,
                    activation: DataFrame | None = None) -> DataFrame:
    """Distinct client profile variants with names, suitability and milestones.

    Each input is made distinct before the joins, so the result is the set of
    distinct combinations without a final distinct over the fan-out. Clients
    without a name in balances vanish; clients without equity orders get a
    NULL suitability.
    """
    if activation is None:
        activation = activation_300k(positions)
    month_of_position = month_start(F.col("data_posicao"))
    profiles = positions.where(F.col("codigo_cliente").isNotNull()).select(
        "codigo_cliente", "profissao", "sexo", "segmento",
        F.to_date("data_nascimento").alias("data_nascimento"),
        month_start(F.col("data_cadastro")).alias("data_cadastro"),
        F.when(F.col("ativou_em_m") == YES, month_of_position).alias("data_ativacao"),
        F.when(F.col("evadiu_em_m") == YES, month_of_position).alias("data_evasao"),
        F.col("aplicacao_financeira_declarada_ajustada").alias("patrimonio_declarado"),
        F.when(F.col("tipo_pessoa") == COMPANY_PERSON_TYPE, F.lit("PJ"))
        .otherwise(F.lit("PF")).alias("tipo_pessoa"),
        "codigo_assessor",
    ).distinct()
    names = (balances.where(F.col("codigo_cliente").isNotNull() & F.col("nome_cliente").isNotNull())
             .select("codigo_cliente", "nome_cliente").distinct())
    suitability = (equity_orders.where(F.col("codigo_cliente").isNotNull())
                   .select("codigo_cliente", "suitability").distinct())
    result = (profiles.join(names, "codigo_cliente")
              .join(suitability, "codigo_cliente", "left")
              .join(activation, "codigo_cliente", "left"))
    return result.select(*PROFILE_COLUMNS)


def activation_cohorts(positions: DataFrame, activation: DataFrame | None = None) -> DataFrame:
    """Per month: active, newly activated, churned and 300K-activated clients.

    Rows are first reduced to one per (month, client) with its flags, so the
    monthly counts need no distinct aggregation over the raw rows.
    """
    if activation is None:
        activation = activation_300k(positions)
    client = F.col("codigo_cliente")
    per_client = (positions.where(F.col("data_posicao").isNotNull())
                  .select(month_start(F.col("data_posicao")).alias("data_referencia"),
                          "codigo_cliente",
                          (F.col("ativou_em_m") == YES).alias("activated"),
                          (F.col("evadiu_em_m") == YES).alias("churned"))
                  .groupBy("data_referencia", "codigo_cliente")
                  .agg(F.max(F.coalesce("activated", F.lit(False))).alias("activated"),
                       F.max(F.coalesce("churned", F.lit(False))).alias("churned")))
    monthly = per_client.groupBy("data_referencia").agg(
        F.count(client).alias("clients_active"),
        F.count_if(client.isNotNull() & F.col("activated")).alias("clients_activated"),
        F.count_if(client.isNotNull() & F.col("churned")).alias("clients_churned"))
    reached = (activation.groupBy(F.col("data_ativacao_300k").alias("data_referencia"))
               .agg(F.count(F.lit(1)).alias("clients_300k")))
    return (monthly.join(reached, "data_referencia", "left")
            .select("data_referencia", "clients_active", "clients_activated", "clients_churned",
                    F.coalesce("clients_300k", F.lit(0)).cast("bigint").alias("clients_300k")))


def client_profile_conflicts(profiles: DataFrame) -> DataFrame:
    """Clients with several profile variants and the profile fields that disagree.

    A field varies when its smallest and largest value differ. Wrapping the
    value in a struct makes NULL a comparable value, and names compare
    exactly. One hash aggregation, with no distinct expansion per field.
    """
    fields = [c for c in PROFILE_COLUMNS if c != "codigo_cliente"]
    aggs = [F.count(F.lit(1)).alias("variants")]
    for c in fields:
        aggs += [F.min(F.struct(c)).alias(f"lo_{c}"), F.max(F.struct(c)).alias(f"hi_{c}")]
    grouped = profiles.groupBy("codigo_cliente").agg(*aggs).where(F.col("variants") > 1)
    varying = F.array_compact(F.array(*[
        F.when(F.col(f"lo_{c}") != F.col(f"hi_{c}"), F.lit(c)) for c in fields]))
    return grouped.select("codigo_cliente", "variants",
                          F.array_sort(varying).alias("varying_columns"))
