"""Find the column dependencies of user expressions from the optimized plan, without executing it."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def referenced_columns(df: DataFrame, expressions: Iterable[Column]) -> set[str]:
    """Return the columns of ``df`` referenced by any of ``expressions``."""
    return referenced_fields(
        {"row": df}, lambda nested: nested.select("row.*").select(*expressions)
    )["row"]


def referenced_fields(
    tables: Mapping[str, DataFrame], transform: Callable[[DataFrame], DataFrame]
) -> dict[str, set[str]]:
    """Return the columns of each table that ``transform`` references.

    ``transform`` receives a DataFrame with one struct column per table, named by its key in ``tables``.
    """
    source_fields = [
        (alias, field) for alias, table in tables.items() for field in table.schema
    ]
    schema = StructType()
    struct_cols = {alias: [] for alias in tables}
    for index, (alias, field) in enumerate(source_fields):
        schema.add(str(index), field.dataType)
        struct_cols[alias].append(F.col(str(index)).alias(field.name))
    flat = next(iter(tables.values())).sparkSession.createDataFrame([], schema)
    result = transform(
        flat.select(
            *(F.struct(*cols).alias(alias) for alias, cols in struct_cols.items())
        )
    )

    # After column pruning, the node directly above the leaf references all required source columns.
    node = result.select(F.struct("*"))._jdf.queryExecution().optimizedPlan()
    while not node.children().head().children().isEmpty():
        node = node.children().head()
    required_cols = {alias: set() for alias in tables}
    references = node.references().iterator()
    while references.hasNext():
        alias, field = source_fields[int(references.next().name())]
        required_cols[alias].add(field.name)
    return required_cols
