"""Test SentencePiece encoding and decoding against the sentencepiece library and reference BPE."""

import math
import random
import struct
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from edgeloom.llm import pieces
from edgeloom.llm.arrays import sizes_to_offsets
from edgeloom.llm.prefix_table import PrefixTable
from edgeloom.llm.queries import PIECE_MODEL
from edgeloom.llm.token_ids import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    collect_row_counts,
    with_conflicting_columns,
)
from tests.support import table


def load_reference_tokenizer():
    return SentencePieceProcessor(
        get_tokenizer_path(PIECE_MODEL), add_bos=True, add_eos=True
    )


def load_model_proto():
    return ModelProto.FromString(Path(get_tokenizer_path(PIECE_MODEL)).read_bytes())


def apply_bpe_merges(text, scores):
    symbols = list(text)
    while True:
        pair_scores = [
            scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
        ]
        if max(pair_scores, default=-math.inf) == -math.inf:
            return symbols
        index = pair_scores.index(max(pair_scores))
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


def test_prefix_table_matches_bpe_with_random_scores_and_ties():
    rng = random.Random(0)
    for _ in range(150):
        words = ("".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(25))
        scores = {word: rng.randrange(4) for word in words}
        prefix_table = PrefixTable(scores)
        for _ in range(20):
            text = "".join(rng.choices("aaabbcz", k=rng.randrange(25)))
            assert prefix_table.split(text) == apply_bpe_merges(text, scores)


def test_codec_matches_sentencepiece_on_random_texts_and_ids():
    rng = random.Random(0)
    codec = pieces.PieceCodec(load_model_proto())
    reference = load_reference_tokenizer()
    fragments = [piece.piece for piece in load_model_proto().pieces] + [
        " ",
        "   ",
        "\n",
        "\t",
        "Á",
        "𝔘",
    ] * 3000
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    texts += [" " * count + "a" for count in range(70)]
    ids, offsets = codec.encode(pa.array(texts, pa.large_binary()))
    assert [
        sequence.tolist() for sequence in np.split(ids, offsets[1:-1])
    ] == reference.encode(texts)

    special_ids = [0, 1, 2, 259, 261, 28705, 35, 198, 172, 229, 153, 132]
    sequences = [
        rng.choices([*special_ids, rng.randrange(32000)], k=rng.randrange(7))
        for _ in range(5000)
    ]
    flat_ids = np.array([token_id for sequence in sequences for token_id in sequence])
    decoded = codec.decode(
        flat_ids, sizes_to_offsets([len(sequence) for sequence in sequences])
    ).to_pylist()
    assert [text.decode() for text in decoded] == [
        reference.decode(sequence) or "" for sequence in sequences
    ]


def test_encode_and_decode_match_sentencepiece_on_edge_cases(spark):
    path = get_tokenizer_path(PIECE_MODEL)
    reference = load_reference_tokenizer()
    docs_df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS).coalesce(2)
    )
    expected_encodings = [
        (row[0], reference.encode(row[1] or "")) for row in EDGE_CASE_ROWS
    ]
    decoded_df = pieces.decode(pieces.encode(docs_df, path), path)
    assert collect_row_counts(
        decoded_df, "doc_id", "n_tokens", "token_ids", "decoded"
    ) == Counter(
        (doc_id, len(ids), tuple(ids), reference.decode(ids))
        for doc_id, ids in expected_encodings
    )
    single_pass_df = pieces.encode(docs_df, path, packed=True, with_decoded=True)
    assert collect_row_counts(single_pass_df, "token_ids", "decoded") == Counter(
        (struct.pack(f"<{len(ids)}I", *ids), reference.decode(ids))
        for _, ids in expected_encodings
    )


def test_decode_ignores_nulls_and_encode_handles_empty_input(spark):
    path = get_tokenizer_path(PIECE_MODEL)
    tokens_df = table(
        spark, [(None,), ([],), ([None, 272],)], "token_ids ARRAY<BIGINT>"
    ).coalesce(1)
    assert collect_row_counts(pieces.decode(tokens_df, path), "decoded") == {
        ("",): 2,
        ("the",): 1,
    }
    assert pieces.encode(create_documents_df(spark, []), path).collect() == []


def test_rejects_non_bpe_model(spark, tmp_path):
    unigram_model = load_model_proto()
    unigram_model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    (tmp_path / "other.model").write_bytes(unigram_model.SerializeToString())
    with pytest.raises(ValueError, match="BPE"):
        pieces.encode(create_documents_df(spark, []), str(tmp_path / "other.model"))
