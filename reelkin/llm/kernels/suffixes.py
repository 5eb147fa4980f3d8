"""Depth-limited suffix array construction using bucket-pointer refinement (Schürmann and Stoye 2007)."""

import numpy as np
import pyarrow as pa

from reelkin.llm.kernels.arrays import run_start_mask, concat_ranges
from reelkin.llm.kernels.texts import sliding_uint64, flatten_bytes

# Length of the q-grams used for the initial bucketing.
QGRAM_BYTES = 8


def build_suffix_array(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of ``data``, sorted on the first ``depth`` bytes, and each suffix's bucket pointer.

    A bucket is a range of the array whose suffixes are equal on the prefix compared so far. Its pointer is the
    1-based index of its first slot. Suffixes are initially bucketed by q-gram, then each bucket is recursively
    refined by sorting on the pointers of the suffixes at a later offset. Each pass reuses the updated pointers,
    which already represent a longer prefix, and skips singleton buckets.
    """
    suffix_array = np.arange(len(data), dtype=np.int32)
    pointers = np.zeros(len(data) + depth, np.int32)

    def split_buckets(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort the slots by key, update their pointers, and return the slots that still share a bucket."""
        order = np.argsort(keys)
        suffix_array[slots] = suffixes = suffix_array[slots][order]
        is_bucket_start = run_start_mask(keys[order])
        pointers[suffixes] = np.maximum.accumulate(slots * is_bucket_start) + 1
        return slots[~(is_bucket_start & np.roll(is_bucket_start, -1))]

    def build_sort_keys(suffixes: np.ndarray, offset: int) -> np.ndarray:
        return pointers[suffixes].astype(np.int64) << 32 | pointers[suffixes + offset]

    def refine_buckets(slots: np.ndarray, sorted_depth: int) -> None:
        if len(slots) and sorted_depth < depth:
            offset = min(sorted_depth, depth - sorted_depth)
            refine_buckets(
                split_buckets(slots, build_sort_keys(suffix_array[slots], offset)),
                sorted_depth + offset,
            )

    refine_buckets(
        split_buckets(suffix_array.copy(), sliding_uint64(data).byteswap()), QGRAM_BYTES
    )
    return suffix_array, pointers[: len(data)]


def assign_window_buckets(segments: pa.Array, length: int) -> tuple[np.ndarray, int]:
    """Return the bucket id of every window of every segment, in order, and an exclusive upper bound on the ids.

    Two windows share a bucket if and only if their bytes are equal. Segments are deduplicated before sorting.
    """
    encoded = segments.dictionary_encode()
    data, offsets = flatten_bytes(encoded.dictionary)
    _, pointers = build_suffix_array(data, length)
    indices = np.asarray(encoded.indices)
    return (
        pointers[
            concat_ranges(offsets[indices], np.diff(offsets)[indices] - length + 1)
        ],
        len(data) + 1,
    )
