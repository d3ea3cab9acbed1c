"""Tests for intermediate result storage and isolation of the caller's Spark session."""

from unittest.mock import Mock

import pytest

from edgeloom.session import bind_to_session, clone_session
from edgeloom.workspace import (
    SHARED_DIR_CONFIG_KEY,
    new_shared_path,
    get_shared_dir,
    stage,
)
from tests.support import collect_multiset, ids


def create_session_without_checkpoint_dir(master):
    spark = Mock()
    spark.conf.get.return_value = None
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.sparkContext.master = master
    return spark


def test_staged_data_is_written_under_configured_shared_dir(spark):
    shared_dir = get_shared_dir(spark)
    assert spark.conf.get(SHARED_DIR_CONFIG_KEY, shared_dir) == shared_dir
    assert new_shared_path(spark, "run") != new_shared_path(spark, "run")
    assert all(
        shared_dir.removeprefix("file:") in file
        for file in stage(ids(spark, 1)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_shared_dir(master):
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONFIG_KEY):
        get_shared_dir(create_session_without_checkpoint_dir(master))


def test_local_session_gets_default_checkpoint_dir():
    spark = create_session_without_checkpoint_dir("local[2]")
    shared_dir = get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_cloned_session_inherits_config_without_side_effects(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kolkata"})
    original_conf = spark.conf.getAll
    cloned_session = clone_session(spark, {"spark.sql.shuffle.partitions": "3"})
    bound_df = bind_to_session(ids(spark, 1), cloned_session)
    assert spark.conf.getAll == original_conf
    assert cloned_session.conf.get("spark.sql.session.timeZone") == "Asia/Kolkata"
    assert bound_df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "3"
    assert collect_multiset(bound_df) == {(1,): 1}
    assert spark.catalog.listTables("global_temp", "edgeloom_*") == []
