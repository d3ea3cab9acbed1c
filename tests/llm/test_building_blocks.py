"""Test packet exchange, row grouping, word caches and scratch tables."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from edgeloom.llm import arrays
from edgeloom.llm.exchange import PACKET_SCHEMA, Exchange, pack, unpack
from edgeloom.llm.scratch import SHUFFLE_CLEANUP, Scratch
from edgeloom.llm.tasks import map_batches, published_file
from edgeloom.llm.words import WordCache, Words


@pytest.mark.parametrize("values", [[], [0], [3, 2, 300], [2**63 - 1, -(2**63), -1, 0]])
def test_pack_unpack_round_trip(values):
    column = np.array(values, np.int64)
    assert [array.tolist() for array in unpack(pack(column, column[::-1]))] == [
        values,
        values[::-1],
    ]


@pytest.mark.parametrize("fan_out", [1024, 3])
def test_exchange_routes_records_to_shards_in_one_or_more_hops(spark, fan_out):
    exchange = Exchange(11, fan_out)

    def send(batches):
        for batch in batches:
            yield exchange.deal(batch[0].to_numpy() % 11, batch[0].to_numpy())

    def receive(shard, tables):
        for (values,) in tables:
            yield pa.record_batch(
                {"shard": np.full(len(values), shard), "value": values}
            )

    packets_df = map_batches(spark.range(0, 500, 1, 4), send, PACKET_SCHEMA)
    received_rows = exchange.gather(
        packets_df, receive, "shard LONG, value LONG"
    ).collect()
    assert Counter(map(tuple, received_rows)) == Counter(
        (value % 11, value) for value in range(500)
    )


def test_group_rows_is_exact_despite_hash_collisions(monkeypatch):
    monkeypatch.setattr(arrays, "hash_rows", lambda first_column, *_: first_column % 2)
    left, right = np.random.default_rng(0).integers(0, 5, (2, 300))
    order, offsets = arrays.group_rows(left, right)
    groups = [
        set(zip(left[indices], right[indices]))
        for indices in np.split(order, offsets[1:-1])
    ]
    assert [len(group) for group in groups] == [1] * len(set(zip(left, right)))


def test_word_cache_eviction_preserves_token_ids():
    cache = WordCache(
        lambda words: [list(word.encode()) for word in words], max_bytes=100
    )
    for text in [
        b"alpha beta gamma alpha",
        b"delta epsilon zeta eta beta",
        b"",
        b"eta alpha",
    ]:
        ids, offsets = cache.token_ids(
            Words.split(pa.array([text, b" "], pa.large_binary()))
        )
        assert bytes(ids.tolist()) == text.replace(b" ", b"")
        assert offsets.tolist() == [0, len(ids), len(ids)]


def test_failed_task_does_not_commit_partial_file(tmp_path):
    with pytest.raises(RuntimeError), published_file(
        tmp_path.as_uri(), "shard"
    ) as stream:
        stream.write(b"half")
        raise RuntimeError
    assert not (tmp_path / "shard").exists()
    for _ in range(2):
        with published_file(tmp_path.as_uri(), "shard") as stream:
            stream.write(b"whole")
    assert (tmp_path / "shard").read_bytes() == b"whole"


def test_scratch_deletes_tables_and_restores_settings_on_exit(spark, configure):
    configure({SHUFFLE_CLEANUP: "false"})
    with Scratch(spark) as scratch:
        files = scratch.table(spark.range(9).repartition(2)).inputFiles()
        paths = [uri.removeprefix("file://") for uri in files]
        assert paths and all(map(os.path.exists, paths))
    assert not any(map(os.path.exists, paths))
    assert spark.conf.get(SHUFFLE_CLEANUP) == "false"
