"""Shared helpers for operators that produce or read token ids."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from edgeloom.llm.arrays import to_list_array, texts_from_buffers


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ids_schema(packed: bool) -> str:
    """Return the DDL schema of the columns produced by ``id_columns``."""
    return f"n_tokens LONG, token_ids {'BINARY' if packed else 'ARRAY<INT>'}"


def id_columns(
    ids: np.ndarray, offsets: np.ndarray, packed: bool
) -> dict[str, pa.Array]:
    """Build ``n_tokens`` and ``token_ids`` (lists, or little-endian int32 bytes if ``packed``)."""
    int32_ids = ids.astype("<i4", copy=False)
    token_ids = (
        texts_from_buffers(int32_ids, offsets * 4)
        if packed
        else to_list_array(int32_ids, offsets)
    )
    return {"n_tokens": pa.array(np.diff(offsets)), "token_ids": token_ids}
