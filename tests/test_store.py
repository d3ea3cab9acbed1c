"""Verify that store commits are atomic across tables."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from edgeloom.sources.store import Store
from tests.support import collect_multiset, ids, write_text_file


def test_commit_overwrites_appends_and_preserves_other_tables(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit(
        {"kept": ids(spark, 1), "swapped": ids(spark, 1)}, {"grown": ids(spark, 1)}, a=1
    )
    store.commit({"swapped": ids(spark)}, {"grown": ids(spark, 1, 2)}, b=[2])

    reopened = Store(spark, str(tmp_path))
    assert reopened.notes == {"a": 1, "b": [2]}
    assert collect_multiset(reopened.table("kept")) == {(1,): 1}
    assert collect_multiset(reopened.table("swapped")) == {}
    assert collect_multiset(reopened.table("grown")) == {(1,): 2, (2,): 1}
    with pytest.raises(KeyError):
        reopened.table("absent")


def test_failed_commit_leaves_store_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.commit({"first": ids(spark, 1)}, step=1)
    failing_df = spark.range(4).filter(F.raise_error("lost").isNull())
    with pytest.raises(SparkRuntimeException):
        store.commit({"first": ids(spark, 2), "second": failing_df}, step=2)
    write_text_file(tmp_path / "commits" / "000000000002.json.cut-off.draft", '{"tab')

    reopened = Store(spark, str(tmp_path))
    assert reopened.notes == {"step": 1} and "second" not in reopened
    assert collect_multiset(reopened.table("first")) == {(1,): 1}


def test_writer_deletes_only_its_own_stale_files(spark, tmp_path):
    Store(spark, str(tmp_path)).commit({"state": ids(spark, 0)})
    previous_run_paths = set((tmp_path / "tables").iterdir())

    store = Store(spark, str(tmp_path))
    for value in range(1, 5):
        previous_state = store.table("state")
        store.commit({"state": ids(spark, value)})
        assert collect_multiset(previous_state) == {(value - 1,): 1}
    remaining_paths = set((tmp_path / "tables").iterdir())
    assert previous_run_paths < remaining_paths and len(remaining_paths) == 3


def test_concurrent_write_conflict_raises(spark, tmp_path):
    stale_writer = Store(spark, str(tmp_path))
    other_writer = Store(spark, str(tmp_path))
    other_writer.commit(step=1)
    with pytest.raises(RuntimeError, match="another writer"):
        stale_writer.commit(step=2)
