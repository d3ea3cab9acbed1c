"""Verify that stream output is independent of batching, arrival order and replay on restart."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from edgeloom.jobs import run_job
from edgeloom.operators import changes
from edgeloom.operators.adjacency import Adjacency
from edgeloom.sources import schemas
from edgeloom.sources import store as store_module
from edgeloom.sources.store import Store
from edgeloom.stored_network import (
    StoredNetwork,
    read_current_distances,
    read_current_edges,
)
from edgeloom.streaming import edges, links, messages
from edgeloom.streaming.sink import catch_up
from tests import brute_force
from tests.examples import ROADS
from tests.odd_tables import make_timestamp
from tests.support import (
    collect_multiset,
    collect_by_id,
    create_graph,
    ids,
    parquet,
    table,
    write_text_file,
    create_edges_df,
)

LINKS_SCHEMA = "src STRING, dst STRING, delivery INT"


class FileStreamSource:
    """A streaming source backed by a directory of Parquet files."""

    def __init__(self, spark, input_dir, schema):
        self._spark = spark
        self._folder = input_dir
        self._schema = schema
        self._files = 0

    def receive(self, *rows):
        self._files += 1
        parquet(self._folder / f"{self._files}.parquet", rows, self._schema)
        return self._spark.readStream.schema(self._schema).parquet(str(self._folder))


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture(params=["before", "after"])
def crash(request, monkeypatch):
    """Return a stream runner that simulates a crash just before or after the store commit."""
    original_commit = Store.commit

    def failing_commit(*args, **kwargs):
        if request.param == "after":
            original_commit(*args, **kwargs)
        raise OSError("simulated crash")

    def run_with_crash(writer):
        with monkeypatch.context() as patch:
            patch.setattr(Store, "commit", failing_commit)
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                catch_up(writer)

    return run_with_crash


def test_degrees_recover_after_crash(spark, store, tmp_path, crash):
    source = FileStreamSource(spark, tmp_path / "in", LINKS_SCHEMA)
    catch_up(links.write_degrees(source.receive(("a", "b", 1)), store))
    crash(links.write_degrees(source.receive(("a", "b", 2), ("b", "b", 2)), store))
    catch_up(links.write_degrees(source.receive(("c", "a", 3)), store))
    degrees = collect_by_id(links.read_degrees(spark, store), "out_degree", "in_degree")
    assert degrees == {"a": (2, 1), "b": (1, 3), "c": (1, 0)}
    assert not Path(store, "progress", "state").exists()


def test_job_with_trigger_interval_ingests_files_until_stopped(
    spark, store, tmp_path, alone
):
    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while Store(spark, store).notes.get("batch") != batch_id:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    write_text_file(tmp_path / "in" / "1.txt", "a\tb\n")
    job_args = {"links": str(tmp_path / "in"), "store": store, "every": "1 second"}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run_job, spark, "watch-degrees", **job_args)
        try:
            wait_for_batch(0)
            write_text_file(tmp_path / "2.txt", "a\tb\n")
            (tmp_path / "2.txt").rename(tmp_path / "in" / "2.txt")
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_by_id(future.result(), "out_links", "in_links") == {
        "a": (2, 0),
        "b": (0, 2),
    }


def test_pending_links_survive_crash_and_resolve_exactly_once(
    spark, store, tmp_path, crash
):
    article_source = FileStreamSource(
        spark, tmp_path / "articles", "id STRING, delivery INT"
    )
    link_source = FileStreamSource(spark, tmp_path / "links", LINKS_SCHEMA)

    def create_writer(new_articles, new_links):
        streams = article_source.receive(*new_articles), link_source.receive(*new_links)
        return links.write_resolved_links(*streams, store)

    def collect_resolved_links():
        return collect_multiset(Store(spark, store).table("edges"))

    catch_up(
        create_writer([("a", 1)], [("a", "b", 1), ("a", "b", 1), ("a", "never", 1)])
    )
    assert collect_resolved_links() == {}
    crash(create_writer([("b", 5)], [("b", "b", 6)]))
    catch_up(create_writer([("b", 7)], []))
    assert collect_resolved_links() == {("a", "b", 1, 5): 2, ("b", "b", 6, 6): 1}
    catch_up(create_writer([("b", 2)], []))
    assert collect_resolved_links() == {("a", "b", 1, 2): 2, ("b", "b", 6, 6): 1}
    assert collect_multiset(links.read_pending_links(Store(spark, store))) == {
        ("a", "never", 1): 1
    }


def test_late_upsert_does_not_restore_deleted_edge_after_compaction(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 2)
    source = FileStreamSource(spark, tmp_path / "in", schemas.EDGE_CHANGES)
    for change in [
        (2, make_timestamp(500), make_timestamp(500), "delete", 1, 2, 9),
        (3, make_timestamp(501), make_timestamp(501), "upsert", 2, 3, 4),
        (4, make_timestamp(501), make_timestamp(502), "upsert", 2, 3, None),
        (1, make_timestamp(0), make_timestamp(900), "upsert", 1, 2, 5),
    ]:
        catch_up(edges.write_edge_states(source.receive(change), store))
    states = collect_multiset(edges.read_edge_states(spark, store))
    assert states == Counter([(1, 2, 2, False, None), (2, 3, 4, True, None)])
    assert Store(spark, store).part_count("winners") <= 2
    assert not Path(store, "progress", "state").exists()


def test_messages_are_deduplicated_across_batches_and_crashes(
    spark, store, tmp_path, crash
):
    source = FileStreamSource(spark, tmp_path / "in", schemas.MESSAGES)
    on_time = (1, make_timestamp(0), make_timestamp(1), 9, 2, 5)
    no_event_time = (2, None, make_timestamp(1), 9, 2, 1)
    future_dated = (3, make_timestamp(9000), make_timestamp(1), 9, 3, None)
    at_cutoff = (4, make_timestamp(0), make_timestamp(24), 9, 2, 7)
    past_cutoff = (5, make_timestamp(0), make_timestamp(24, 1), 9, 2, 0)
    for run_stream, batch in [
        (catch_up, [on_time, on_time, no_event_time, future_dated]),
        (crash, [on_time, no_event_time, at_cutoff]),
        (catch_up, [at_cutoff, past_cutoff]),
    ]:
        run_stream(messages.write_hourly_inboxes(source.receive(*batch), store))
    inboxes = messages.read_hourly_inboxes(spark, store)
    actual = collect_by_id(inboxes, "messages", "min_payload", "max_payload")
    assert actual == {2: (2, 5, 7), 3: (1, None, None)}
    assert collect_multiset(
        Store(spark, store).table("set_aside").select("message_id")
    ) == {(2,): 1, (5,): 1}


def test_maxima_are_fully_propagated_after_every_batch(spark, store, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", schemas.MESSAGES)
    vertices = table(spark, [(1, 4), (2, None), (3, 0), (4, 0)], schemas.VERTICES)
    batches = [(99, 9, [4, 4, 4, 4]), (2, 6, [4, 6, 6, 6]), (1, 1, [4, 6, 6, 6])]
    with Adjacency(
        create_graph(spark, [], [(1, 2), (2, 3), (3, 4)]).edges
    ) as adjacency:
        for dst, payload, expected in batches:
            message_stream = source.receive(
                (1, None, make_timestamp(0), 0, dst, payload)
            )
            catch_up(
                messages.write_max_values(message_stream, vertices, adjacency, store)
            )
            values = collect_by_id(Store(spark, store).table("values"), "value")
            assert values == dict(enumerate(expected, start=1))


def test_batch_creating_negative_cycle_preserves_previous_distances(
    spark, store, tmp_path
):
    source = FileStreamSource(spark, tmp_path / "in", schemas.EDGE_CHANGES)
    writer_args = create_edges_df(spark, ROADS), ids(spark, 1), store
    catch_up(
        edges.write_distances(
            source.receive(
                (1, make_timestamp(1), make_timestamp(1), "delete", 3, 5, None)
            ),
            *writer_args,
        )
    )
    cycle_upsert = source.receive(
        (2, make_timestamp(2), make_timestamp(2), "upsert", 2, 1, -5)
    )
    with pytest.raises(StreamingQueryException, match="negative cost"):
        catch_up(edges.write_distances(cycle_upsert, *writer_args))
    snapshot = Store(spark, store)
    assert collect_by_id(read_current_distances(snapshot), "dist") == {
        1: 0,
        2: 4,
        3: 2,
        4: 14,
        6: 25,
    }
    assert read_current_edges(snapshot).count() == len(ROADS) - 1


def test_out_of_order_file_does_not_lose_messages(spark, store, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", schemas.MESSAGES)
    on_time = (1, make_timestamp(0), make_timestamp(1), 9, 2, 5)
    no_event_time = (2, None, make_timestamp(1), 9, 2, 1)
    delayed_batch = [
        on_time,
        no_event_time,
        (3, make_timestamp(0), make_timestamp(2), 9, 2, 7),
        (4, make_timestamp(0), make_timestamp(30), 9, 2, 0),
    ]
    for batch in (
        [on_time, no_event_time],
        [(5, make_timestamp(99), make_timestamp(99), 9, 3, 1)],
        [],
        delayed_batch,
    ):
        catch_up(messages.write_hourly_inboxes(source.receive(*batch), store))
    assert collect_by_id(messages.read_hourly_inboxes(spark, store), "messages") == {
        2: 2,
        3: 1,
    }
    assert collect_multiset(
        Store(spark, store).table("set_aside").select("message_id")
    ) == {(2,): 1, (4,): 1}


def count_rows_written(store_path, writer):
    """Run a stream and return the number of rows written to each table."""
    existing_files = set(Path(store_path).glob("tables/*/*.parquet"))
    catch_up(writer)
    row_counts = Counter()
    for file in set(Path(store_path).glob("tables/*/*.parquet")) - existing_files:
        row_counts[file.parent.name.partition("-")[0]] += pq.read_metadata(
            file
        ).num_rows
    return +row_counts


def test_single_article_batch_writes_only_article_and_links(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 2)
    article_source = FileStreamSource(
        spark, tmp_path / "articles", "id STRING, delivery INT"
    )
    link_source = FileStreamSource(spark, tmp_path / "links", LINKS_SCHEMA)

    def create_writer(new_articles, new_links=()):
        streams = article_source.receive(*new_articles), link_source.receive(*new_links)
        return links.write_resolved_links(*streams, store)

    catch_up(
        create_writer(
            [(str(n), 1) for n in range(50)], [("0", str(n), 1) for n in range(99)]
        )
    )
    assert count_rows_written(store, create_writer([("50", 2)])) == {
        "articles": 1,
        "edges": 1,
    }
    catch_up(create_writer([("51", 3)]))
    snapshot = Store(spark, store)
    assert [snapshot.table(name).count() for name in ("edges", "waiting")] == [52, 47]


def test_single_change_batch_writes_only_change_and_updated_distances(
    spark, store, tmp_path
):
    source = FileStreamSource(spark, tmp_path / "in", schemas.EDGE_CHANGES)
    with StoredNetwork(create_edges_df(spark, ROADS)) as network:
        writer_args = network, ids(spark, 1), store
        catch_up(edges.write_distances(source.receive(), *writer_args))
        weight_increase = source.receive(
            (1, make_timestamp(1), make_timestamp(1), "upsert", 4, 6, 12)
        )
        row_counts = count_rows_written(
            store, edges.write_distances(weight_increase, *writer_args)
        )
    assert row_counts == {"winners": 1, "pending": 1, "distances": 1}


def test_distances_are_correct_after_merging_pending_changes(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(changes, "MAX_PATCHED_PAIRS", 12)
    source = FileStreamSource(spark, tmp_path / "in", schemas.EDGE_CHANGES)
    weights = {
        (src, dst): weight
        for src, dst, weight in brute_force.generate_weighted_edges(18, 20, 90)
    }

    def get_edge_rows():
        return [(*pair, weight) for pair, weight in weights.items()]

    with StoredNetwork(create_edges_df(spark, get_edge_rows())) as network:
        for batch_id in range(4):
            tree = brute_force.compute_shortest_path_tree(get_edge_rows(), 1)
            updates = [(tree[vertex][2], vertex, None) for vertex in list(tree)[5:7]]
            updates += brute_force.generate_weighted_edges(batch_id, 20, 3)
            weights.update({(src, dst): weight for src, dst, weight in updates})
            change_log = [
                (
                    change_id,
                    make_timestamp(batch_id),
                    make_timestamp(batch_id),
                    "upsert",
                    *update,
                )
                for change_id, update in enumerate(updates, 9 * batch_id)
            ]
            catch_up(
                edges.write_distances(
                    source.receive(*change_log), network, ids(spark, 1), store
                )
            )
            snapshot = Store(spark, store)
            assert collect_by_id(
                read_current_distances(snapshot), "dist"
            ) == brute_force.compute_distances(get_edge_rows(), 1)
    assert collect_multiset(read_current_edges(snapshot).drop("change_id")) == Counter(
        get_edge_rows()
    )
    assert snapshot.table("pending").count() <= 5
