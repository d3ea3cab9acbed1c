"""Encode and decode documents with a SentencePiece BPE model."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from edgeloom.llm.arrays import (
    texts_to_buffers,
    run_offsets,
    to_struct_array,
    texts_from_buffers,
)
from edgeloom.llm.prefix_table import PrefixTable
from edgeloom.llm.tasks import annotate, release_unused_memory, ship_package
from edgeloom.llm.token_ids import id_columns, ids_schema
from edgeloom.llm.words import WordCache, Words

# SentencePiece's whitespace marker.
SPACE = "\u2581"

_SLICE_BYTES = 2 << 20
_CACHE_BYTES = 32 << 20

_Piece = ModelProto.SentencePiece
_INVALID_BYTE = re.compile("[\udc80-\udcff]")


def encode(
    docs: DataFrame, model_path: str, packed: bool = False, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each full text, adding ``token_ids`` (including BOS and EOS) and ``n_tokens``.

    The ids match the sentencepiece library's output without sampling. With ``packed`` they are
    stored as little-endian 32-bit integers in one binary value. ``with_decoded`` also decodes the
    ids into a ``decoded`` column in the same pass. No shuffle is required.

    A null or empty text yields only the BOS and EOS ids. Rows are encoded independently, so
    duplicates are preserved and document ids are not used. Existing output columns are overwritten.
    """
    model = _broadcast_model(docs, model_path)

    def encode_batch(texts: pa.LargeBinaryArray) -> pa.StructArray:
        release_unused_memory()
        codec = model.value.codec
        ids, offsets = codec.encode(texts)
        decoded = {"decoded": codec.decode(ids, offsets)} if with_decoded else {}
        return to_struct_array(**id_columns(ids, offsets, packed), **decoded)

    schema = ids_schema(packed) + (", decoded STRING" if with_decoded else "")
    return annotate(docs, encode_batch, schema, slice_bytes=_SLICE_BYTES)


def decode(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, matching the sentencepiece library.

    A null or empty list decodes to an empty string, null ids are skipped, and an id outside the
    vocabulary raises an error.
    """
    model = _broadcast_model(df, model_path)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        offsets = id_lists.offsets.to_numpy()
        ids = id_lists.flatten().to_numpy()
        return model.value.codec.decode(ids, offsets - offsets[0]).cast(pa.string())

    ship_package(df.sparkSession)
    ids = F.array_compact(F.coalesce("token_ids", F.array()).cast("array<int>"))
    return df.withColumn("decoded", F.arrow_udf(decode_batch, "string")(ids))


class PieceCodec:
    """Encodes and decodes batches of texts, using a flat id array with per-text offsets."""

    def __init__(self, model: ModelProto) -> None:
        pieces = model.pieces
        settings = model.trainer_spec
        self._begin = settings.bos_id
        self._end = settings.eos_id
        self._prefix = b" " if model.normalizer_spec.add_dummy_prefix else b""
        self._ids = {
            p.piece: token_id
            for token_id, p in enumerate(pieces)
            if p.type == _Piece.NORMAL
        }
        self._table = PrefixTable(
            {p.piece: p.score for p in pieces if p.type == _Piece.NORMAL}
        )
        self._cache = WordCache(
            lambda words: list(map(self._word_ids, words)), _CACHE_BYTES
        )

        self._kinds = np.array([piece.type for piece in pieces], np.uint8)
        surfaces = [_decode_piece(piece, settings.unk_surface) for piece in pieces]
        byte_ids = np.flatnonzero(self._kinds == _Piece.BYTE).tolist()
        self._byte_ids = {surfaces[token_id][0]: token_id for token_id in byte_ids}
        unprefixed_surfaces = [
            (
                surface.removeprefix(self._prefix)
                if piece_type == _Piece.NORMAL
                else surface
            )
            for surface, piece_type in zip(surfaces, self._kinds)
        ]
        self._surfaces = pa.array(surfaces + unprefixed_surfaces, pa.large_binary())

    def encode(self, texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and offsets of ``texts``, with BOS and EOS added to each text."""
        content_ids, offsets = self._cache.token_ids(self._words(texts))
        special_ids = np.tile([self._begin, self._end], len(texts))
        ids = np.insert(content_ids, np.repeat(offsets, 2)[1:-1], special_ids)
        return ids, offsets + 2 * np.arange(len(offsets))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
        """Decode each sequence to UTF-8, stripping its first non-control piece's dummy prefix."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._kinds):
            raise ValueError(f"token ids must lie between 0 and {len(self._kinds) - 1}")
        piece_types = self._kinds[ids]
        surface_ids = ids.copy()
        non_control = np.append(np.flatnonzero(piece_types != _Piece.CONTROL), len(ids))
        first_indices = non_control[np.searchsorted(non_control, offsets[:-1])]
        surface_ids[first_indices[first_indices < offsets[1:]]] += len(self._kinds)
        data, byte_offsets = texts_to_buffers(self._surfaces.take(surface_ids))
        is_byte = piece_types == _Piece.BYTE
        runs = np.union1d(run_offsets(is_byte), offsets)
        data, byte_offsets = texts_to_buffers(
            _replace_invalid_utf8(texts_from_buffers(data, byte_offsets[runs]))
        )
        return texts_from_buffers(data, byte_offsets[np.searchsorted(runs, offsets)])

    def _words(self, texts: pa.LargeBinaryArray) -> Words:
        """Split before each run of spaces, since no piece has a space after a non-space."""
        prefixed = pc.binary_replace_slice(texts, 0, 0, self._prefix)
        data, offsets = texts_to_buffers(
            pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)
        )
        spaces = np.flatnonzero(data == ord(" "))
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[spaces] = (data[spaces - 1] != ord(" ")) & (
            data[spaces - 1] != SPACE.encode()[-1]
        )
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        return Words.of(
            texts_from_buffers(data, word_offsets),
            np.searchsorted(word_offsets, offsets),
        )

    def _word_ids(self, word: str) -> list[int]:
        ids = []
        for piece in self._table.split(word.replace(" ", SPACE)):
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids += (self._byte_ids[byte] for byte in piece.encode())
        return ids


@dataclass(frozen=True)
class _BroadcastModel:
    """A broadcast model. Each worker builds the codec once and frees both when it runs other work."""

    content: bytes

    @cached_property
    def codec(self) -> PieceCodec:
        return PieceCodec(ModelProto.FromString(self.content))


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    content = Path(model_path).read_bytes()
    model = ModelProto.FromString(content)
    settings = model.trainer_spec
    normalizer = model.normalizer_spec
    normal_pieces = [
        piece.piece for piece in model.pieces if piece.type == _Piece.NORMAL
    ]
    checks = {
        "is not of the BPE type": settings.model_type != TrainerSpec.BPE,
        "has no byte fallback": not settings.byte_fallback,
        "lacks a begin or end id": min(settings.bos_id, settings.eos_id) < 0,
        "normalises text": normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces,
        "has pieces across words": any(
            SPACE in piece.lstrip(SPACE) for piece in normal_pieces
        ),
        "has user-defined or unused pieces": any(
            piece.type in (_Piece.USER_DEFINED, _Piece.UNUSED) for piece in model.pieces
        ),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"{model_path} is not supported: it {' and '.join(errors)}")
    return df.sparkSession.sparkContext.broadcast(_BroadcastModel(content))


def _decode_piece(piece: _Piece, unk_surface: str) -> bytes:
    if piece.type == _Piece.BYTE:
        return bytes([int(piece.piece[1:-1], 16)])
    special = {_Piece.CONTROL: "", _Piece.UNKNOWN: unk_surface}
    return special.get(piece.type, piece.piece.replace(SPACE, " ")).encode()


def _replace_invalid_utf8(runs: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
    """Replace each invalid UTF-8 byte with the replacement character U+FFFD."""
    try:
        runs.cast(pa.large_string())
    except pa.ArrowInvalid:
        texts = (run.decode(errors="surrogateescape") for run in runs.to_pylist())
        return pa.array(
            [_INVALID_BYTE.sub("\ufffd", text).encode() for text in texts], runs.type
        )
    return runs
