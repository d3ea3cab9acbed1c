"""Read and write headerless, tab-separated UTF-8 files.

Lines are split on the first tab, with no trimming, unquoting or casting, so ids remain strings and
titles keep any further tabs. Spark's CSV reader would alter them, and reads empty fields as nulls.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.graph import Graph

TAB = "\t"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

OnMalformed = Literal["fail", "drop"]

# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 1 << 33
_MAX_FILES = 1_000_000


def read_vertices_tsv(
    spark: SparkSession, path: str, on_malformed: OnMalformed = "fail"
) -> DataFrame:
    """Read ``id<TAB>title`` lines. A line without a tab fails the read, or is dropped."""
    return parse_vertices(read_lines(spark, path), on_malformed)


def read_edges_tsv(
    spark: SparkSession, path: str, on_malformed: OnMalformed = "fail"
) -> DataFrame:
    """Read ``src<TAB>dst`` lines. A line without a tab fails the read, or is dropped."""
    return parse_edges(read_lines(spark, path), on_malformed)


def read_graph_tsv(
    spark: SparkSession,
    vertex_path: str,
    edge_path: str,
    on_malformed: OnMalformed = "fail",
) -> Graph:
    """Read a raw graph from its vertex and edge TSV files."""
    return Graph(
        read_vertices_tsv(spark, vertex_path, on_malformed),
        read_edges_tsv(spark, edge_path, on_malformed),
    )


def parse_vertices(lines: DataFrame, on_malformed: OnMalformed = "fail") -> DataFrame:
    """Split the ``line`` column of a batch or streaming DataFrame into ``id`` and ``title``."""
    return _split_on_tab(lines, "id", "title", on_malformed)


def parse_edges(lines: DataFrame, on_malformed: OnMalformed = "fail") -> DataFrame:
    """Split the ``line`` column of a batch or streaming DataFrame into ``src`` and ``dst``."""
    return _split_on_tab(lines, "src", "dst", on_malformed)


def has_tab() -> Column:
    """Return a predicate that is true when ``line`` contains a tab."""
    return F.col("line").contains(TAB)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a ``line`` column."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_lines_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream text files from a directory into a ``line`` column."""
    return spark.readStream.text(path).select(F.col("value").alias("line"))


def append_lines(lines: DataFrame, path: str) -> None:
    """Append ``lines`` as text files that round-trip exactly through ``read_lines``."""
    # Readers strip one BOM at the start of a file, so a first line with a BOM needs an extra one.
    is_first_row = F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    needs_extra_bom = is_first_row & F.col("line").startswith(BYTE_ORDER_MARK)
    line = F.concat(F.when(needs_extra_bom, BYTE_ORDER_MARK).otherwise(""), "line")
    # Pin the partitioning, and therefore the file boundaries, before row ids are assigned.
    coalesced = lines.coalesce(_MAX_FILES)
    coalesced.select(line.alias("line")).write.mode("append").option(
        "maxRecordsPerFile", 0
    ).text(path)


def write_report(df: DataFrame, path: str) -> None:
    """Write each non-null ``line`` as one line of text, escaping embedded line breaks."""
    line = F.col("line")
    for line_break, escaped in (("\r", "\\r"), ("\n", "\\n")):
        line = F.replace(line, F.lit(line_break), F.lit(escaped))
    df.select(line.alias("line")).dropna().write.text(path)


def _split_on_tab(
    lines: DataFrame, left_col: str, right_col: str, on_malformed: OnMalformed
) -> DataFrame:
    line = F.col("line")
    if on_malformed == "drop":
        lines = lines.filter(has_tab())
    elif on_malformed == "fail":
        error_expr = F.raise_error(F.concat(F.lit("line without a tab: "), line))
        lines = lines.filter(has_tab() | error_expr.isNull())
    else:
        raise ValueError(f"on_malformed must be 'fail' or 'drop', not {on_malformed!r}")
    return lines.select(
        F.substring_index(line, TAB, 1).alias(left_col),
        F.substr(line, F.instr(line, TAB) + 1).alias(right_col),
        *(name for name in lines.columns if name != "line"),
    )
