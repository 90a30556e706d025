"""Masked tables and chart breakdowns built on the monthly advisor figures.

Advisor and month are replaced by codes (their position in sorted order) so
that charts can be shared; measures are masked for display. The breakdowns
take the top advisor-months by a measure (a bounded top-k, planned as a
per-partition top-k merged once) and unpivot a few measures into chart rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advisorlake.functions.display import log_scale, mask_amount, mask_count
from advisorlake.operators.ranking import sorted_codes
from advisorlake.schemas import BREAKDOWNS, COUNT_MEASURES, KPI_MEASURES

TOP_K = 50


def label_codes(advisor_figures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Codes for advisors and months of the advisor figures: (advisor_codes, month_codes)."""
    advisors = sorted_codes(advisor_figures, "codigo_assessor")
    months = sorted_codes(advisor_figures, "data_referencia")
    return advisors, months


def label_encoding(advisor_figures: DataFrame) -> DataFrame:
    """One row per distinct advisor and month with its code; months as yyyy-MM-dd."""
    advisors, months = label_codes(advisor_figures)
    return (advisors.select(F.lit("codigo_assessor").alias("column_name"),
                            F.col("codigo_assessor").alias("value"), "code")
            .unionByName(months.select(F.lit("data_referencia").alias("column_name"),
                                       F.date_format("data_referencia", "yyyy-MM-dd").alias("value"),
                                       "code")))


def _with_codes(advisor_figures: DataFrame) -> DataFrame:
    """Advisor figures with two extra columns: advisor_code and month_code."""
    advisors, months = label_codes(advisor_figures)
    f = advisor_figures.alias("f")
    a = advisors.select(F.col("codigo_assessor").alias("a_value"), F.col("code").alias("advisor_code"))
    m = months.select(F.col("data_referencia").alias("m_value"), F.col("code").alias("month_code"))
    return (f.join(a, F.col("f.codigo_assessor").eqNullSafe(F.col("a_value")))
            .join(m, F.col("f.data_referencia").eqNullSafe(F.col("m_value")))
            .drop("a_value", "m_value"))


def mask_measure(name: str, value: Column) -> Column:
    return mask_count(value) if name in COUNT_MEASURES else mask_amount(value)


def masked_advisor_table(advisor_figures: DataFrame) -> DataFrame:
    """Advisor figures with coded keys and every measure masked as text."""
    coded = _with_codes(advisor_figures)
    return coded.select(
        F.col("month_code").alias("data_referencia"),
        F.col("advisor_code").alias("codigo_assessor"),
        *[mask_measure(m, F.col(m)).alias(m) for m in KPI_MEASURES])


def masked_preview(advisor_figures: DataFrame, rows: int = 5) -> DataFrame:
    """The first rows of the masked table by month code, then advisor code."""
    return masked_advisor_table(advisor_figures).orderBy(
        "data_referencia", "codigo_assessor").limit(rows)


def measures_of(name: str) -> list[str]:
    """The measures of the advisor figures that a breakdown reads."""
    rank_by, categories = BREAKDOWNS[name]
    ranked = rank_by if isinstance(rank_by, tuple) else (rank_by,)
    return list(dict.fromkeys([*ranked, *[measure for _, measure in categories]]))


def breakdown(advisor_figures: DataFrame, name: str, k: int = TOP_K) -> DataFrame:
    """Chart rows of one breakdown: the top-k advisor-months by its measure.

    Ties go to the earlier month, then the smaller advisor code, NULLs last.
    Count breakdowns (client mix) and volume keep only positive totals and
    positive values; the others keep zeros and negatives.
    """
    rank_by, categories = BREAKDOWNS[name]
    positive_only = isinstance(rank_by, tuple)
    figures = advisor_figures
    if positive_only:
        total = F.col(rank_by[0]) + F.col(rank_by[1])
        figures = figures.withColumn("_rank_value", total).where(F.col("_rank_value") > 0)
    else:
        figures = figures.withColumn("_rank_value", F.col(rank_by))
    top = (figures.orderBy(F.col("_rank_value").desc(),
                           F.col("data_referencia").asc_nulls_last(),
                           F.col("codigo_assessor").asc_nulls_last())
           .limit(k))
    advisors, _ = label_codes(advisor_figures)
    codes = advisors.select(F.col("codigo_assessor").alias("_a"), F.col("code").alias("_code"))
    # The top-k side has at most k rows, so it is the side to broadcast. Every
    # advisor of the figures has a code, so the inner join keeps all k rows.
    top = codes.join(F.broadcast(top), top["codigo_assessor"].eqNullSafe(codes["_a"]))
    chart = top.select(
        F.col("_code").cast("string").alias("codigo_assessor"),
        F.explode(F.array(*[F.struct(F.lit(label).alias("Categoria"), F.col(m).alias("Valor"))
                            for label, m in categories])).alias("_c"))
    chart = chart.select("codigo_assessor", "_c.Categoria", "_c.Valor")
    if positive_only:
        chart = chart.where(F.col("Valor") > 0)
    is_count = categories[0][1] in COUNT_MEASURES
    mask = mask_count(F.col("Valor")) if is_count else mask_amount(F.col("Valor"))
    return chart.select("codigo_assessor", "Categoria", "Valor",
                        log_scale(F.col("Valor")).alias("Valor_Log"),
                        mask.alias("Valor_Masked"))


def breakdown_advisor_order(advisor_figures: DataFrame, k: int = TOP_K) -> DataFrame:
    """Advisors of each breakdown ranked by their stacked log total, ascending.

    Totals that agree to nine decimals count as equal, whatever the order in
    which they were summed; ties go to the smaller code as text. Each breakdown holds at most k advisors, so the ranking window is bounded.
    """
    parts = [breakdown(advisor_figures, name, k)
             .select(F.lit(name).alias("breakdown"), "codigo_assessor", "Valor_Log")
             for name in BREAKDOWNS]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    totals = union.groupBy("breakdown", "codigo_assessor").agg(
        F.sum("Valor_Log").alias("total_log"))
    order = Window.partitionBy("breakdown").orderBy(F.round("total_log", 9), "codigo_assessor")
    return totals.select("breakdown", "codigo_assessor", "total_log",
                         F.row_number().over(order).cast("int").alias("position"))
