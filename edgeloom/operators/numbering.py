"""Global row indexes and prefix sums, computed without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from edgeloom.workspace import checkpoint


def add_row_index(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive, zero-based row index ordered by ``order_by``."""
    return add_prefix_sum(df, order_by, F.lit(1), output_col)


def add_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], value: Column, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value``, ordered by ``order_by``.

    The rows are range-partitioned. Only the per-partition totals are combined and broadcast.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = checkpoint(partitioned)
    totals = partitioned.groupBy("_range").agg(F.sum(value).alias("_total"))
    offsets = totals.withColumn(
        "_base", _sum_preceding(F.col("_total"), Window.orderBy("_range"))
    )
    local_sum = _sum_preceding(value, Window.partitionBy("_range").orderBy(*order_by))
    joined = partitioned.join(F.broadcast(offsets), "_range")
    return joined.select(*df.columns, (F.col("_base") + local_sum).alias(output_col))


def _sum_preceding(value: Column, window: WindowSpec) -> Column:
    return F.zeroifnull(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
