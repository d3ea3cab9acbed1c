"""Tests for token files against the tokenizers library, including memory-mapped reads as in training."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from edgeloom.llm.queries import WORD_TOKENIZER
from edgeloom.llm.tasks import resolve_filesystem
from edgeloom.llm.token_files import read_token_files, write_token_files
from edgeloom.llm.token_ids import get_tokenizer_path
from edgeloom.workspace import new_shared_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
)

BYTE_TOKENIZER = "byte_bpe_50k.json"


@pytest.mark.parametrize(
    "name, by_word, end_id, width",
    [(WORD_TOKENIZER, True, 2, 2), (BYTE_TOKENIZER, False, 70_000, 4)],
)
def test_shards_contain_token_ids_of_whole_documents_in_order(
    spark, name, by_word, end_id, width
):
    rows = [*EDGE_CASE_ROWS, *((1000 - i, generate_text(i, i)) for i in range(60))]
    path = new_shared_path(spark, "with space")
    tokenizer_path = get_tokenizer_path(name)
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    manifest = write_token_files(
        docs_df, path, tokenizer_path, end_id, by_word, shards=3
    ).collect()

    rows.sort(
        key=lambda row: (row[0] is not None, row[0] or 0, (row[1] or "").encode())
    )
    encode = Tokenizer.from_file(tokenizer_path).encode
    token_sequences = [
        (*encode(row[1] or "", add_special_tokens=False).ids, end_id) for row in rows
    ]
    expected_offsets = list(accumulate(map(len, token_sequences), initial=0))
    assert collect_row_counts(read_token_files(spark, path), "*") == Counter(
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, expected_offsets, token_sequences)
    )

    all_token_ids = [token_id for ids in token_sequences for token_id in ids]
    offsets = set()
    for shard in manifest:
        stem = f"{resolve_filesystem(path)[1]}/shard-{shard.shard:05d}"
        shard_token_ids = np.memmap(f"{stem}.tokens", f"<u{width}", "r").tolist()
        assert (
            shard_token_ids == all_token_ids[shard.base : shard.base + shard.n_tokens]
        )
        offsets.update((np.memmap(f"{stem}.offsets", "<u8", "r") + shard.base).tolist())
    assert len(manifest) == 3 and sorted(offsets) == expected_offsets


def test_empty_input_creates_directory_and_rejects_overwrite(spark):
    write_args = (
        create_documents_df(spark, []),
        new_shared_path(spark, "tokens"),
        get_tokenizer_path(WORD_TOKENIZER),
        2,
    )
    assert write_token_files(*write_args).collect() == []
    assert read_token_files(spark, write_args[1]).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(*write_args)


def test_by_word_rejects_whitespace_preserving_tokenizer(spark):
    path = new_shared_path(spark, "tokens")
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    with pytest.raises(ValueError, match="white space"):
        write_token_files(
            create_documents_df(spark, []), path, tokenizer_path, 2, by_word=True
        )
