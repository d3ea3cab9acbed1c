"""Test reading and writing tab-separated text. The malformed lines are synthetic test data."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from edgeloom.functions.report import DISTANCE_LINE, format_report_line
from edgeloom.sources import text
from tests.examples import ARTICLES_TSV
from tests.support import collect_multiset, collect_by_id, table, write_text_file


def test_fields_are_read_verbatim(spark, tmp_path):
    path = write_text_file(
        tmp_path / "articles.txt", ARTICLES_TSV + "007\t padded \r\n"
    )
    assert collect_by_id(text.read_vertices_tsv(spark, path), "title") == {
        "1": "Alpha",
        "2": "Beta\twith tab",
        "3": '"Quoted" title',
        "4": "",
        "5": "Épsilon",
        "007": " padded ",
    }


@pytest.mark.parametrize("bad_line", ["1 2", ""])
def test_line_without_tab_raises_except_in_drop_mode(spark, tmp_path, bad_line):
    path = write_text_file(tmp_path / "links.txt", f"1\t2\n{bad_line}\n1\t2\n")
    with pytest.raises(SparkRuntimeException, match="line without a tab"):
        text.read_edges_tsv(spark, path).count()
    assert collect_multiset(text.read_edges_tsv(spark, path, "drop")) == {("1", "2"): 2}


def test_missing_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        text.read_vertices_tsv(spark, str(tmp_path / "absent"))


def test_unknown_on_malformed_mode_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="on_malformed"):
        text.read_edges_tsv(
            spark, write_text_file(tmp_path / "links.txt", ""), "ignore"
        )


def test_lines_round_trip_unchanged(spark, tmp_path):
    lines = [
        ("\N{BYTE ORDER MARK}first",),
        ("",),
        (' "a"\t\\n\x00 ',),
        ("x" * 100_000,),
    ] * 5
    text.append_lines(table(spark, lines, "line STRING"), str(tmp_path / "lines"))
    assert collect_multiset(text.read_lines(spark, str(tmp_path / "lines"))) == Counter(
        lines
    )


def test_report_has_one_line_per_row_without_nulls(spark, tmp_path):
    rows = [("%s", "two\nlines", 3), ("A", "unreached", None)]
    costs = table(spark, rows, "source STRING, label STRING, dist BIGINT")
    line = format_report_line(DISTANCE_LINE, "source", "label", "dist")
    text.write_report(costs.select(line.alias("line")), str(tmp_path / "report"))
    report_lines = text.read_lines(spark, str(tmp_path / "report"))
    assert collect_multiset(report_lines) == {
        ("Minimum cost to get from %s to two\\nlines is 3",): 1
    }
