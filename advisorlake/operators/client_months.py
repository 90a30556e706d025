"""Views over one row per client and month: custody flows between advisors, and client history.

A client may have several position rows in a month, from reloads or late files.
The latest one counts: the highest snapshot date, then the highest id. Choosing it
is an aggregation, so repeated rows are dropped before anything is shuffled. What
follows looks at a client's months in order, which are at most as many as the
calendar has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from advisorlake.functions.parsing import month_start, zero_if_null

AMOUNT = "decimal(30,4)"
FLOWS = ["opening", "transferred_in", "transferred_out", "departed", "net_inflow", "closing"]
HISTORY_COLUMNS = ["codigo_assessor", "segmento", "profissao", "sexo"]


def _by_client() -> WindowSpec:
    """A client's months in order."""
    return Window.partitionBy("codigo_cliente").orderBy("data_referencia")


def client_months(positions: DataFrame, columns: list[str]) -> DataFrame:
    """The counted row of each client and month (``data_referencia``), with the named columns."""
    rows = positions.where(F.col("codigo_cliente").isNotNull() & F.col("data_posicao").isNotNull())
    return (rows.groupBy("codigo_cliente", month_start(F.col("data_posicao")).alias("data_referencia"))
            .agg(F.max_by(F.struct(*columns), F.struct("data_posicao", "id")).alias("row"))
            .select("codigo_cliente", "data_referencia", "row.*"))


def _flow(month: Column, advisor: Column, present: bool = False, **amounts: Column) -> Column:
    """One client's part in the figures of an advisor and month."""
    values = [F.coalesce(amounts.get(name, F.lit(0)), F.lit(0)).cast(AMOUNT).alias(name) for name in FLOWS]
    return F.struct(month.alias("data_referencia"), advisor.alias("codigo_assessor"), F.lit(present).alias("present"), *values)


def custody_bridge(positions: DataFrame) -> DataFrame:
    """Why each advisor's custody changed from one month to the next.

    ``closing = opening + transferred_in - transferred_out - departed +
    net_inflow + other_change`` holds for every row, and both transfer columns
    have equal totals per month. A NULL advisor is an advisor like any other.
    """
    rows = client_months(positions, ["codigo_assessor", "net_em_m", "captacao_liquida_em_m"])
    month, advisor = F.col("data_referencia"), F.col("codigo_assessor")
    custody, following = zero_if_null(F.col("net_em_m")), F.add_months("data_referencia", 1)
    rows = rows.select(
        month, advisor, custody.alias("custody"), zero_if_null(F.col("captacao_liquida_em_m")).alias("inflow"),
        F.lag(F.struct(month, advisor, custody.alias("custody"))).over(_by_client()).alias("before"),
        F.lead(month).over(_by_client()).eqNullSafe(following).alias("stays"))
    # A gap of a month or more is a departure and, later, a new client.
    before = F.when(F.add_months("before.data_referencia", 1) == month, F.col("before"))
    rows = rows.withColumn("before", before)
    came = F.col("before").isNotNull() & ~F.col("before.codigo_assessor").eqNullSafe(advisor)
    left = F.col("before.custody")
    parts = F.array(
        _flow(month, advisor, True, opening=F.when(~came, left), transferred_in=F.when(came, left),
              net_inflow=F.col("inflow"), closing=F.col("custody")),
        F.when(came, _flow(month, F.col("before.codigo_assessor"), opening=left, transferred_out=left)),
        F.when(~F.col("stays"), _flow(following, advisor, opening=F.col("custody"), departed=F.col("custody"))))
    flows = (rows.select(F.explode(parts).alias("flow")).where(F.col("flow").isNotNull()).select("flow.*")
             .groupBy("data_referencia", "codigo_assessor")
             .agg(F.max("present").alias("present"), *[F.sum(name).cast(AMOUNT).alias(name) for name in FLOWS]))
    # Months in which nobody has a row, such as the one after the last, are no months of the report.
    reported = flows.withColumn("present", F.max("present").over(Window.partitionBy("data_referencia"))).where("present")
    change = (F.col("closing") - F.col("opening") - F.col("transferred_in") + F.col("transferred_out")
              + F.col("departed") - F.col("net_inflow"))
    return reported.select("data_referencia", "codigo_assessor", *FLOWS[:-1], change.cast(AMOUNT).alias("other_change"), "closing")


def client_history(positions: DataFrame) -> DataFrame:
    """From when to when each client had which advisor, segment, profession and sex.

    A period is an unbroken run of months with equal values, NULL being one of
    them; ``current`` marks periods that reach the latest month of any client.
    """
    rows = client_months(positions, HISTORY_COLUMNS)
    values = F.struct(*HISTORY_COLUMNS)
    goes_on = (F.lag(values).over(_by_client()).eqNullSafe(values)
               & (F.add_months(F.lag("data_referencia").over(_by_client()), 1) == F.col("data_referencia")))
    starts = F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)
    periods = (rows.withColumn("start", starts).withColumn("period", F.sum("start").over(_by_client()))
               .groupBy("codigo_cliente", "period", *HISTORY_COLUMNS)
               .agg(F.min("data_referencia").alias("valid_from"), F.max("data_referencia").alias("valid_to")))
    latest = positions.where(F.col("codigo_cliente").isNotNull()).agg(month_start(F.max("data_posicao"))).scalar()
    return periods.select("codigo_cliente", "valid_from", "valid_to", *HISTORY_COLUMNS,
                          (F.col("valid_to") == latest).alias("current"))
