"""Templates and formatting for job report lines."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report line templates, and the separator between the labels of a path.
MAXIMUM_LINE = "%s is the maximum value in the graph"
DISTANCE_LINE = "Minimum cost to get from %s to %s is %s"
PATH_LINE = "Minimum cost to get from %s to %s is [%s] with cost %s"
PATH_SEPARATOR = ", "


def format_report_line(template: str, *values: Column | str) -> Column:
    """Fill the ``%s`` placeholders in ``template`` with column values; return null if any is null."""
    all_non_null = reduce(and_, map(F.isnotnull, values))
    return F.when(all_non_null, F.format_string(template, *values))
