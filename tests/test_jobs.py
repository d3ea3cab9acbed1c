"""End-to-end job tests: outputs, resuming after a stop, and reruns."""

from collections import Counter
from pathlib import Path

import pytest

from edgeloom import NegativeCycleError, cli
from edgeloom.jobs import resumable, run_job
from edgeloom.jobs.articles import open_articles
from edgeloom.operators.adjacency import Adjacency
from edgeloom.sources import schemas
from edgeloom.sources.store import Store
from edgeloom.stored_network import read_current_distances
from tests import brute_force, examples
from tests.odd_tables import make_timestamp
from tests.support import collect_multiset, collect_by_id, parquet, write_text_file


def read_report_lines(output_dir):
    part_files = sorted((output_dir / "report").glob("part-*"))
    return [
        line for path in part_files for line in path.read_text("utf-8").splitlines()
    ]


@pytest.fixture
def roads(tmp_path):
    """Input paths for the road network, with one duplicate vertex and one isolated vertex."""
    return {
        "vertices": parquet(
            tmp_path / "v", [(1, 0), (2, 0), (2, 0), (7, 0)], schemas.VERTICES
        ),
        "edges": parquet(tmp_path / "e", examples.ROADS, schemas.EDGES),
        "sources": parquet(tmp_path / "s", [(3,), (1,)], schemas.SOURCES),
    }


@pytest.fixture
def labels(tmp_path):
    return parquet(tmp_path / "l", examples.TOWNS, schemas.LABELS)


@pytest.fixture
def files(tmp_path):
    write_text_file(tmp_path / "articles" / "1.txt", examples.ARTICLES_TSV)
    write_text_file(tmp_path / "links" / "1.txt", examples.LINKS_TSV)
    return {"articles": str(tmp_path / "articles"), "links": str(tmp_path / "links")}


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def supersteps(monkeypatch):
    """Record calls to ``Adjacency.fan_out``, one per superstep."""
    calls, fan_out = [], Adjacency.fan_out

    def fan_out_spy(*args):
        calls.append(args)
        return fan_out(*args)

    monkeypatch.setattr(Adjacency, "fan_out", fan_out_spy)
    return calls


@pytest.mark.parametrize("name", [None, "", "unknown"])
def test_rejects_missing_or_unknown_job_name(spark, name):
    with pytest.raises(ValueError, match="max-value"):
        run_job(spark, name)
    with pytest.raises(SystemExit):
        cli.main([] if name is None else [name])


def test_cli_runs_job_with_options(spark, files, tmp_path, capsys):
    paths = ["--articles", files["articles"], "--links", files["links"]]
    cli.main(
        [
            "article-rank",
            *paths,
            "--output",
            str(tmp_path),
            "--top",
            "2",
            "--damping",
            "0.5",
        ]
    )
    assert '"Quoted" title' in capsys.readouterr().out
    assert len(read_report_lines(tmp_path)) == 2


def test_max_value_reports_one_line(spark, tmp_path):
    vertices = parquet(tmp_path / "v", examples.VALUES, schemas.VERTICES)
    edges = parquet(tmp_path / "e", examples.VALUE_EDGES, schemas.EDGES)
    result = run_job(
        spark, "max-value", vertices=vertices, edges=edges, output=str(tmp_path)
    )
    assert read_report_lines(tmp_path) == ["9 is the maximum value in the graph"]
    assert result.first()[:3] == (9, 4, 3)


def test_rejects_table_with_missing_column(spark, roads, tmp_path):
    swapped = {"vertices": roads["edges"], "edges": roads["vertices"]}
    with pytest.raises(ValueError, match="lacks the column"):
        run_job(spark, "max-value", **swapped, output=str(tmp_path))


def test_shortest_distances_report_each_reachable_vertex(
    spark, roads, labels, tmp_path
):
    result = run_job(
        spark, "shortest-distances", **roads, labels=labels, output=str(tmp_path)
    )
    costs = zip("ABCDEF", [0, 4, 2, 9, 5, 20])
    expected = [
        f"Minimum cost to get from A to {town} is {cost}" for town, cost in costs
    ]
    assert sorted(read_report_lines(tmp_path)) == expected
    assert collect_by_id(result, "label", "dist", "line")[7] == ("7", None, None)


def test_shortest_paths_report_each_reachable_vertex(spark, roads, labels, tmp_path):
    run_job(spark, "shortest-paths", **roads, labels=labels, output=str(tmp_path))
    assert sorted(read_report_lines(tmp_path)) == [
        "Minimum cost to get from A to A is [A] with cost 0",
        "Minimum cost to get from A to B is [A, B] with cost 4",
        "Minimum cost to get from A to C is [A, C] with cost 2",
        "Minimum cost to get from A to D is [A, C, E, D] with cost 9",
        "Minimum cost to get from A to E is [A, C, E] with cost 5",
        "Minimum cost to get from A to F is [A, C, E, D, F] with cost 20",
    ]


@pytest.mark.parametrize("job", ["shortest-distances", "shortest-paths"])
def test_negative_cycle_fails_without_writing_output(
    spark, roads, labels, tmp_path, job
):
    roads["edges"] = parquet(tmp_path / "cycle", [(1, 2, 1), (2, 1, -2)], schemas.EDGES)
    with pytest.raises(NegativeCycleError):
        run_job(spark, job, **roads, labels=labels, output=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_social_graph_previews_twenty_rows_and_never_overwrites(spark, tmp_path):
    paths = {
        "persons": parquet(tmp_path / "p", examples.PERSONS, schemas.PERSONS),
        "ties": parquet(tmp_path / "t", examples.TIES * 5, schemas.RELATIONSHIPS),
        "output": str(tmp_path),
    }
    run_job(spark, "social-graph", **paths)
    summary, *preview = read_report_lines(tmp_path)
    assert "age:int" in summary and "relationship:string" in summary
    assert preview[:2] == ["vertices:", '{"id":"a","name":"Alice","age":34}']
    assert len(preview[preview.index("edges:") + 1 :]) == 20
    assert collect_multiset(spark.table("social_graph_edges")) == Counter(
        examples.TIES * 5
    )
    with pytest.raises(FileExistsError):
        run_job(spark, "social-graph", **paths)


def test_article_rank_reports_in_rank_order(spark, files, tmp_path):
    rows = run_job(spark, "article-rank", **files, output=str(tmp_path)).collect()
    assert [row.id for row in rows] == list(examples.ARTICLE_RANKS)
    assert {row.id: row.pagerank for row in rows} == pytest.approx(
        examples.ARTICLE_RANKS, abs=1e-6
    )
    assert [line.split("\t")[1] for line in read_report_lines(tmp_path)] == list(
        examples.ARTICLE_RANKS
    )


@pytest.mark.parametrize("folder", ["articles", "links"])
def test_article_rank_fails_on_missing_tab_delimiter(spark, files, tmp_path, folder):
    write_text_file(tmp_path / folder / "2.txt", "made up and cut off\n")
    with pytest.raises(Exception, match="line without a tab: made up and cut off"):
        run_job(spark, "article-rank", **files, output=str(tmp_path))


def test_load_articles_is_idempotent_and_quarantines_invalid_lines(
    spark, files, store, tmp_path
):
    # Synthetic invalid records.
    write_text_file(tmp_path / "articles" / "2.txt", "1\tAlpha\n2\tZ\tz\nno tab\n")
    write_text_file(tmp_path / "links" / "2.txt", "98\t99\n\n")
    first_run = collect_multiset(run_job(spark, "load-articles", **files, store=store))
    assert (
        collect_multiset(run_job(spark, "load-articles", **files, store=store))
        == first_run
    )

    graph = open_articles(spark, store)
    assert (graph.vertices.count(), graph.edges.count()) == (5, 7)
    assert sorted(
        collect_multiset(Store(spark, store).table("quarantine")).elements()
    ) == [
        ("articles", "no_tab", "no tab"),
        ("articles", "repeated_id", "1\tAlpha"),
        ("articles", "repeated_id", "2\tZ\tz"),
        ("links", "no_tab", ""),
        ("links", "unknown_dst", "1\t99"),
        ("links", "unknown_src", "98\t99"),
    ]


def test_merge_deliveries_is_idempotent_and_order_independent(spark, store, tmp_path):
    def merge_batch(name, lines):
        parquet(tmp_path / "lines" / name, lines, schemas.DELIVERED_LINES)
        return collect_multiset(
            run_job(
                spark, "merge-deliveries", lines=str(tmp_path / "lines"), store=store
            )
        )

    merge_batch("first", [("1\tNewer", 3), ("1\tNewest", 3)])
    merged = merge_batch("second", [("1\tAncient", 1), ("2\tOther", 2)])
    assert merged == Counter([("1", "Newer", 1, 3), ("2", "Other", 2, 2)])
    assert merge_batch("third", []) == merged
    assert Store(spark, store).notes["merged"] == [3, 1, 2]


def test_failed_refresh_preserves_existing_ranks(spark, files, store, tmp_path):
    first_run = run_job(spark, "refresh-ranks", **files, store=store)
    assert set(collect_by_id(first_run, "old_pagerank").values()) == {None}
    write_text_file(tmp_path / "links" / "2.txt", "made up and cut off\n")
    with pytest.raises(Exception, match="line without a tab"):
        run_job(spark, "refresh-ranks", **files, store=store)
    ranks = collect_by_id(Store(spark, store).table("ranks"), "pagerank")
    assert ranks == pytest.approx(examples.ARTICLE_RANKS, abs=1e-6)


def test_network_rank_resumes_from_last_complete_checkpoint(
    spark, roads, store, supersteps, tmp_path
):
    paths = {"vertices": roads["vertices"], "edges": roads["edges"], "store": store}
    assert resumable.network_rank(spark, **paths, stop_after=11) is None
    assert "ranks" not in Store(spark, store)
    write_text_file(
        tmp_path / "store" / "tables" / "state-cut-off" / "part-0.parquet", "PAR1"
    )
    with pytest.raises(ValueError, match="another task"):
        resumable.network_rank(spark, **paths, damping=0.5)

    ranks = collect_by_id(resumable.network_rank(spark, **paths), "pagerank")
    pairs = [road[:2] for road in examples.ROADS]
    assert ranks == pytest.approx(brute_force.pagerank(range(1, 8), pairs))
    assert collect_by_id(resumable.network_rank(spark, **paths), "pagerank") == ranks
    assert len(supersteps) == 20


def test_partial_path_tree_is_checkpointed_but_not_published(
    spark, roads, store, supersteps
):
    for stop_after in (2, 3):
        assert (
            resumable.path_tree(spark, **roads, store=store, stop_after=stop_after)
            is None
        )
        assert "tree" not in Store(spark, store) and len(supersteps) == stop_after
    tree = collect_by_id(
        resumable.path_tree(spark, **roads, store=store), "dist", "hops", "pred"
    )
    assert tree == {**examples.ROAD_TREE, 7: (None, None, None)}


def test_merge_edge_changes_handles_replayed_and_out_of_order_logs(
    spark, store, tmp_path
):
    edges = parquet(
        tmp_path / "e", [(1, 2, 1), (1, 2, 2), (2, 3, 1), (2, 3, 1)], schemas.EDGES
    )
    invalid = (9, make_timestamp(9), make_timestamp(9), "touch", 2, 3, 0)
    newer = [
        (3, make_timestamp(5), make_timestamp(5), "delete", 1, 2, None),
        (4, make_timestamp(5), make_timestamp(5), "upsert", 3, 4, 7),
        invalid,
    ]
    older = [
        (1, make_timestamp(1), make_timestamp(9), "upsert", 1, 2, 5),
        (2, make_timestamp(1), make_timestamp(9), "delete", 3, 4, None),
    ]
    for batch_id, change_log in enumerate([newer, newer, older]):
        changes = parquet(tmp_path / f"log{batch_id}", change_log, schemas.EDGE_CHANGES)
        merged = run_job(
            spark, "merge-edge-changes", edges=edges, changes=changes, store=store
        )
        assert collect_multiset(merged) == {(2, 3, 1, None): 2, (3, 4, 7, 4): 1}
    assert [
        row.change_id for row in Store(spark, store).table("quarantine").collect()
    ] == [9]


def test_update_distances_applies_successive_change_logs(spark, roads, store, tmp_path):
    def apply_changes(name, change_log):
        changes = parquet(tmp_path / name, change_log, schemas.EDGE_CHANGES)
        paths = {
            "edges": roads["edges"],
            "sources": roads["sources"],
            "changes": changes,
        }
        changed_distances = run_job(spark, "update-distances", **paths, store=store)
        return collect_by_id(changed_distances, "old_dist", "new_dist")

    deletes = [(1, make_timestamp(1), make_timestamp(1), "delete", 3, 5, None)]
    assert apply_changes("first", deletes) == {4: (9, 14), 5: (5, None), 6: (20, 25)}
    assert apply_changes(
        "second",
        deletes + [(2, make_timestamp(2), make_timestamp(2), "upsert", 1, 6, 3)],
    ) == {6: (25, 3)}
    with pytest.raises(ValueError, match="holds distances"):
        changes = str(tmp_path / "first")
        run_job(
            spark,
            "merge-edge-changes",
            edges=roads["edges"],
            changes=changes,
            store=store,
        )


@pytest.mark.parametrize("job", ["update-distances", "watch-distances"])
def test_stored_distances_are_recomputed_when_source_changes(
    spark, store, tmp_path, job
):
    edges = parquet(tmp_path / "e", [(2, 5, 100), (5, 6, 1), (6, 7, 1)], schemas.EDGES)
    parquet(
        tmp_path / "log" / "1",
        [(1, make_timestamp(1), make_timestamp(1), "delete", 8, 9, None)],
        schemas.EDGE_CHANGES,
    )
    for name, rows in {"first": [(5,)], "second": [(2,), (5,)]}.items():
        sources = parquet(tmp_path / name, rows, schemas.SOURCES)
        run_job(
            spark,
            job,
            edges=edges,
            sources=sources,
            changes=f"{tmp_path}/log",
            store=store,
        )
    assert collect_by_id(read_current_distances(Store(spark, store)), "dist") == {
        2: 0,
        5: 100,
        6: 101,
        7: 102,
    }
    unused = run_job(spark, "unused-parts", store=store).collect()
    assert {Path(row.path).name.partition("-")[0] for row in unused} == {
        "distances",
        "sources",
    }


def test_edge_history_supports_point_in_time_queries(spark, tmp_path):
    change_log = [
        (1, make_timestamp(1), make_timestamp(9), "upsert", 1, 2, 5),
        (2, make_timestamp(2), make_timestamp(2), "delete", 1, 2, None),
    ]
    edges = parquet(tmp_path / "e", [(1, 2, 1), (1, 2, 1), (2, 3, 9)], schemas.EDGES)
    changes = parquet(tmp_path / "c", change_log, schemas.EDGE_CHANGES)
    output = f"{tmp_path}/history"
    run_job(spark, "edge-history", edges=edges, changes=changes, output=output)
    for hour, weights in enumerate([[1, 1, 9], [5, 9], [9]]):
        snapshot = run_job(
            spark, "edges-at", versions=output, moment=make_timestamp(hour).isoformat()
        )
        assert sorted(row.weight for row in snapshot.collect()) == weights
