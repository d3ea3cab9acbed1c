"""A small test dataset in which nearly every row is an edge case.

All names and texts, including the malformed ones, are synthetic.
"""

from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from edgeloom.sources.tables import TABLE_SCHEMAS, table_path
from tests.support import create_arrow_table

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def make_timestamp(hours, microseconds=0):
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(
        hours=hours, microseconds=microseconds
    )


ROWS_BY_TABLE = {
    "net_vertices": [
        (1, None),
        (2, 7),
        (2, 3),
        (2, None),
        (3, INT_MIN),
        (4, INT_MAX),
        (5, None),
        (6, 0),
        (6, 0),
        (20, None),
        (21, None),
        (77, -4),
        (LONG_MAX, INT_MAX),
    ],
    "net_edges": [
        (1, 2, 3),
        (1, 2, 3),
        (1, 2, 9),
        (1, 3, 3),
        (2, 3, 0),
        (3, 2, 0),
        (2, 4, 2_000_000_000),
        (3, 4, 2_000_000_000),
        (4, 5, 2_000_000_000),
        (4, 4, 1),
        (5, 6, -7),
        (6, 1, 8),
        (5, 9, None),
        (6, LONG_MIN, 1),
        (LONG_MAX, 5, INT_MAX),
        (20, 21, 1),
        (21, 20, -2),
        (21, 22, 5),
        (30, 30, -1),
    ],
    "net_labels": [
        (1, "%s, [a]"),
        (2, ""),
        (3, "null"),
        (4, " é\N{GRINNING FACE} "),
        (404, "x"),
    ],
    "net_sources": [(6,), (1,), (5,), (500,)],
    "net_parents": list(enumerate([None, 1, 2, 3, 5, 7, 6, 7, 99, 9], start=1)),
    "net_messages": [
        (1, make_timestamp(0), make_timestamp(0), 1, 2, 5),
        (1, make_timestamp(0), make_timestamp(0), 1, 2, 5),
        (2, make_timestamp(1, -1), make_timestamp(2), 3, 2, 5),
        (3, make_timestamp(1), make_timestamp(25), 1, 2, None),
        (4, make_timestamp(1), make_timestamp(25, 1), 1, 20, INT_MIN),
        (5, None, make_timestamp(30), 1, 77, INT_MAX),
        (6, make_timestamp(9000), make_timestamp(31), 1, 404, 1),
        (7, make_timestamp(40), make_timestamp(60), 2, 3, None),
        (8, make_timestamp(100), make_timestamp(100), 2, 6, -1),
    ],
    "edge_changes": [
        (1, make_timestamp(5), make_timestamp(5), "delete", 1, 2, None),
        (2, make_timestamp(1), make_timestamp(90), "upsert", 1, 2, 1),
        (3, make_timestamp(7), make_timestamp(7), "upsert", 3, 4, 1),
        (3, make_timestamp(7), make_timestamp(7), "upsert", 3, 4, 1),
        (4, make_timestamp(7), make_timestamp(80), "upsert", 3, 4, 2),
        (5, make_timestamp(8), make_timestamp(8), "upsert", 6, LONG_MIN, None),
        (6, make_timestamp(9), make_timestamp(9), "delete", 8, 8, 4),
        (7, make_timestamp(9), make_timestamp(9), "UPSERT", 1, 3, 1),
        (8, make_timestamp(9), make_timestamp(9), None, 1, 3, 1),
        (9, make_timestamp(9), make_timestamp(9), "upsert", None, 3, 1),
        (10, make_timestamp(60), make_timestamp(60), "upsert", 5, 9, -3),
    ],
    "route_requests": [
        (1, 1, 6),
        (2, 1, 6),
        (3, 1, 1),
        (4, 2, 2),
        (5, None, 1),
        (6, 1, None),
        (7, 1, 9),
        (8, 500, 500),
        (9, 404, 1),
        (10, 5, LONG_MIN),
    ],
    "article_lines": [
        ("\N{BYTE ORDER MARK}7\tMarked", 1),
        ("7\tSeven", 2),
        ("7\tAgain", 2),
        ("7\tAgain", 2),
        ("7\tLatest", 9),
        ("007\t", 1),
        ("\tNo id", 1),
        ('8\t"Quoted"\twith a tab ', 1),
        ("\N{GRINNING FACE}\tAstral", 1),
        ("\N{FULLWIDTH TILDE}\tWide", 1),
        ("late\tLate", 9),
        ("", 1),
        ("9 spaced", 5),
    ],
    "link_lines": [
        ("7\t8", 1),
        ("7\t8", 1),
        ("8\t7", 2),
        ("8\t8", 2),
        ("8\t", 1),
        ("8\t\N{GRINNING FACE}", 1),
        ("8\t\N{FULLWIDTH TILDE}", 1),
        ("\N{GRINNING FACE}\tlate", 1),
        ("\N{FULLWIDTH TILDE}\tlate", 9),
        ("007\t007", 1),
        ("7\t8 ", 1),
        ("7\t8\tthird", 1),
        ("nobody\t7", 1),
        ("nobody\tnothing", 9),
        ("# comment", 1),
    ],
    "social_vertices": [
        ("a", "Ann", 30),
        ("a", "Ann", None),
        ("a", None, 1),
        ("a", "Zed", 2),
        ("A", "", 0),
        ("b", None, None),
        ("c", " Cy ", -1),
        ("d", "Di", 999),
        ("", "Empty", INT_MAX),
        ("alone", "Al", 39),
        (None, "Nobody", 5),
    ],
    "social_edges": [
        ("a", "b", "friend"),
        ("a", "b", "friend"),
        ("b", "a", "friend"),
        ("a", "b", "follow"),
        ("b", "c", "friend"),
        ("c", "a", "friend"),
        ("c", "d", "friend"),
        ("d", "", "friend"),
        ("a", "a", "friend"),
        ("A", "a", "Friend"),
        ("A", "b", ""),
        ("b", "A", ""),
        ("A", "d", None),
        ("d", "A", None),
        ("d", "a", "follow"),
        (None, "a", "friend"),
        ("a", None, "friend"),
        ("a", "ghost", "friend"),
    ],
    "part": [(1, "bolt"), (2, None), (3, "nut"), (4, "unsold")],
    "lineitem": [
        (1, 1, 3),
        (1, 1, 1),
        (1, 1, 1),
        (1, 2, None),
        (1, None, 2),
        (1, 3, 2),
        (2, 1, 2),
        (2, 2, 404),
        (2, 3, 3),
    ],
}


def write(data_dir, rows_by_table):
    """Write all tables to ``data_dir`` as Parquet. Tables missing from ``rows_by_table`` are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(rows_by_table.get(name, []), schema),
            table_path(data_dir, name),
        )
    return str(data_dir)
