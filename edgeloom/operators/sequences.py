"""Build edges from ordered groups of rows, such as the line items of an order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.workspace import checkpoint

# Maximum number of rows from one group that a single task sorts.
MAX_WINDOW_ROWS = 100_000


def build_consecutive_edges(
    df: DataFrame,
    group_col: str,
    position_col: str,
    item_col: str,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Build a ``(src, dst)`` edge from each row's item to the next item in the same group.

    Rows are ordered by ``position_col``, then ``item_col``. Rows with a null in any of the three
    columns are dropped, and duplicate rows produce self-loops.
    """
    items = (
        df.select(group_col, position_col, item_col)
        .toDF("sequence", "position", "item")
        .dropna()
    )
    if (
        items.groupBy("sequence")
        .count()
        .filter(F.col("count") > max_window_rows)
        .isEmpty()
    ):
        return _link_consecutive_rows(items, ["sequence"], ["position", "item"])

    # Sort globally into evenly sized slices. The row id breaks ties so duplicates can span slices.
    row_id = F.monotonically_increasing_id()
    numbered = checkpoint(items.withColumn("serial", row_id))
    ordered = numbered.orderBy(numbered.columns).withColumn("serial", row_id)
    slice_start = F.col("serial") - F.col("serial") % max_window_rows
    sliced = checkpoint(ordered.select(*items.columns, slice_start.alias("slice")))
    intra_slice_edges = _link_consecutive_rows(
        sliced, ["sequence", "slice"], ["position", "item"]
    )
    return intra_slice_edges.union(_link_across_slices(sliced))


def _link_consecutive_rows(
    items: DataFrame, partition_cols: list[str], order_cols: list[str]
) -> DataFrame:
    next_item = F.lead("item").over(
        Window.partitionBy(*partition_cols).orderBy(*order_cols)
    )
    return items.select(F.col("item").alias("src"), next_item.alias("dst")).dropna()


def _link_across_slices(sliced: DataFrame) -> DataFrame:
    """Link each sequence's last row in one slice to its first row in the next."""
    sort_key = F.struct("position", "item")
    boundaries = sliced.groupBy("sequence", "slice").agg(
        F.min(sort_key)["item"].alias("first"), F.max(sort_key)["item"].alias("last")
    )
    next_item = F.lead("first").over(Window.partitionBy("sequence").orderBy("slice"))
    return boundaries.select(
        F.col("last").alias("src"), next_item.alias("dst")
    ).dropna()
