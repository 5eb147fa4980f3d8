"""Batch arrays into shuffle messages, with one row per sender and receiver instead of one per value.

Each document partition (``pack``) sends lookup requests for its hash keys. The upper 32 bits of a key select its
key partition (``part``) and only the lower 32 bits identify it there, so roughly two keys in a thousand collide.
Responses preserve request order, so they do not need to include the keys.
"""

import numpy as np
import pyarrow as pa

from reelkin.llm.kernels.arrays import run_offsets
from reelkin.llm.kernels.texts import binary, flatten_bytes

RESPONSES_SCHEMA = "pack int, part int, answers binary"


def sort_partition(docs: pa.Table) -> pa.Table:
    """Sort a document partition so that every task reading it sees the same row order."""
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def partition_by_key_range(keys: np.ndarray, n_parts: int) -> np.ndarray:
    """Return each key's partition id, splitting the 64-bit key space into equal contiguous ranges."""
    return ((keys >> 32) * np.uint64(n_parts) >> 32).astype(np.int32)


def build_requests(
    pack_id: pa.Scalar, keys: np.ndarray, n_parts: int, **extra_columns: np.ndarray
) -> pa.Table:
    """Batch ascending ``keys`` into one request per key partition. Extra columns must hold one value per key."""
    partition_ids = partition_by_key_range(keys, n_parts)
    offsets = run_offsets(partition_ids)
    payload = {
        name: binary(values, offsets)
        for name, values in {"keys": keys.astype(np.uint32), **extra_columns}.items()
    }
    return pa.table(
        {
            "pack": pa.repeat(pack_id, len(offsets) - 1),
            "part": partition_ids[offsets[:-1]],
            **payload,
        }
    )


def decode_column(messages: pa.Table, name: str, dtype: type) -> np.ndarray:
    """Decode a binary column of all messages into one flat array."""
    return flatten_bytes(messages[name])[0].copy().view(dtype)


def count_column_values(messages: pa.Table, name: str, dtype: type) -> np.ndarray:
    """Return the number of values each message holds in a binary column."""
    return np.diff(flatten_bytes(messages[name])[1]) // np.dtype(dtype).itemsize


def build_responses(requests: pa.Table, values: np.ndarray) -> pa.Table:
    """Build responses addressed to the requesting partitions, with one value per requested key."""
    offsets = flatten_bytes(requests["keys"])[1] // np.dtype(np.uint32).itemsize
    return requests.select(["pack", "part"]).append_column(
        "answers", binary(values, offsets)
    )


def decode_responses(responses: pa.Table, dtype: type) -> np.ndarray:
    """Decode a document partition's responses into an array aligned with its keys."""
    return decode_column(responses.sort_by("part"), "answers", dtype)
