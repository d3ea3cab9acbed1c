"""Test boilerplate removal against a reference that counts distinct sites exactly."""

from collections import Counter, defaultdict

from edgeloom.llm.boilerplate import WHITE_SPACE, remove_boilerplate
from edgeloom.workspace import stage
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
)


def compute_expected(rows, min_sites):
    sites_by_line = defaultdict(set)
    first_site_by_text = {text: site for _, text, _, site in reversed(rows)}
    for text, site in first_site_by_text.items():
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(WHITE_SPACE)].add(site)
    boilerplate = {
        line
        for line, sites in sites_by_line.items()
        if line and len(sites - {None}) >= min_sites
    }
    results = Counter()
    for doc_id, text, _, _ in rows:
        lines = (text or "").split("\n")
        removed_lines = tuple(
            i for i, line in enumerate(lines) if line.strip(WHITE_SPACE) in boilerplate
        )
        cleaned_text = "\n".join(
            line for line in lines if line.strip(WHITE_SPACE) not in boilerplate
        )
        results[doc_id, text and cleaned_text, removed_lines] += 1
    return results


def test_removes_only_lines_shared_by_min_sites(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (20 + i, f"Menu\nown {i}\n\n  Cookies\r\nMenu", "en", f"s{i}")
            for i in range(3)
        ),
        *((30 + i, f"House style\nown {i}", "en", "one site") for i in range(9)),
        (40, "Cookies", "en", None),
        (41, "House style", "en", None),
        (42, "Menu\nkept\n" * 30_000, "en", "s0"),
    ]
    cleaned_df = remove_boilerplate(
        with_conflicting_columns(create_documents_df(spark, rows)), min_sites=3
    )
    assert collect_row_counts(
        cleaned_df, "doc_id", "text", "removed_lines"
    ) == compute_expected(rows, 3)
    assert collect_row_counts(cleaned_df, "key", "line", "`a.b`") == {
        ("own",) * 3: len(rows)
    }


def test_lines_near_the_threshold_are_counted_exactly(spark):
    site_counts = [1, 50, *range(290, 311), 900]
    shared_lines = [
        "\n".join(f"on {n} sites" for n in site_counts if site < n)
        for site in range(900)
    ]
    rows = [
        (i, f"{lines}\n{generate_text(i, 100)}", "en", f"s{i}")
        for i, lines in enumerate(shared_lines)
    ]
    cleaned_df = remove_boilerplate(
        create_documents_df(spark, rows), min_sites=300, sketch_bits=6
    )
    assert collect_row_counts(
        cleaned_df, "doc_id", "text", "removed_lines"
    ) == compute_expected(rows, 300)


def test_preserves_body_of_widely_quoted_document(spark):
    article = "\n".join(generate_text(seed, 40) for seed in range(4))
    unique_texts = {i: generate_text(100 + i, 300) for i in range(1, 13)}
    rows = [
        (i, f"{article}\n{text}", "en", f"s{i}") for i, text in unique_texts.items()
    ]
    cleaned_df = remove_boilerplate(create_documents_df(spark, [(0, article), *rows]))
    assert dict(cleaned_df.select("doc_id", "text").collect()) == {
        0: article,
        **unique_texts,
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(create_documents_df(spark, [])).collect() == []


def test_small_removal_set_is_broadcast(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [(i, f"Menu\n{generate_text(i, 30)}", "en", f"s{i}") for i in range(4)]
    cleaned_df = remove_boilerplate(stage(create_documents_df(spark, rows)))
    cleaned_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert collect_row_counts(
        cleaned_df, "doc_id", "text", "removed_lines"
    ) == compute_expected(rows, 3)
