"""Sort keys and comparators for deterministic ordering and tie-breaking."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_DECIMALS = 6


def score_desc_keys(score_col: str, tie_breaker: str) -> list[Column]:
    """Return ascending sort keys that put the highest score first.

    Scores are rounded to six decimals so that floating-point summation order cannot break ties.
    """
    return [
        F.isnull(score_col),
        -F.round(score_col, SCORE_DECIMALS),
        F.col(tie_breaker),
    ]


def field_comparator(field: str) -> Callable[[Column, Column], Column]:
    """Return an ``array_sort`` comparator on one struct field. Other fields need not be orderable."""

    def compare(left: Column, right: Column) -> Column:
        return (
            F.when(left[field] < right[field], -1)
            .when(left[field] > right[field], 1)
            .otherwise(0)
        )

    return compare


def nulls_last_key(columns: Sequence[str]) -> Column:
    """Return a struct sort key that orders lexicographically by ``columns``, with nulls last."""
    fields = []
    for name in columns:
        fields += [F.isnull(name).alias(f"_{name}_is_null"), F.col(name)]
    return F.struct(*fields)
