"""Distributed positions of values in sorted order.

``sorted_codes`` gives each distinct value its 0-based position without a
global window: values are range-partitioned and sorted, each partition numbers
its own values, and a per-partition count (one row per partition, a size set
by the partition count, not by the data) turns local numbers into global ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from advisorlake.session import store_once


def sorted_codes(values: DataFrame, column: str, code: str = "code",
                 null_last: bool = True) -> DataFrame:
    """Distinct values of ``column`` with their 0-based position in ascending order.

    Strings compare by code point (``A1 < A10 < A2``), dates chronologically.
    When ``null_last`` is set and a NULL value occurs, it gets the code after
    the last value.
    """
    distinct = values.select(column).distinct()
    ranged = (distinct.where(F.col(column).isNotNull())
              .repartitionByRange(F.col(column))
              .withColumn("_part", F.spark_partition_id()))
    # Positions and offsets must come from one and the same partitioning.
    ranged = store_once(ranged, "sorted-values")
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(column)) - 1)
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    coded = (local.join(F.broadcast(offsets), "_part")
             .select(column, (F.col("_offset") + F.col("_local")).cast("int").alias(code)))
    if not null_last:
        return coded
    # The NULL value (at most one row) takes the count of values, a scalar subquery.
    total = sizes.agg(F.coalesce(F.sum("_size"), F.lit(0)).cast("int")).scalar()
    nulls = distinct.where(F.col(column).isNull()).select(column, total.alias(code))
    return coded.unionByName(nulls)
