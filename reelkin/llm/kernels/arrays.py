"""Grouping, range and hashing utilities for flat arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the total length."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the index of each input value among them."""
    order = np.argsort(values)
    sorted_values = values[order]
    is_run_start = run_start_mask(sorted_values)
    codes = np.empty(len(values), np.int64)
    codes[order] = np.cumsum(is_run_start) - 1
    return sorted_values[is_run_start], codes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to start offsets, followed by the total length."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to a group id per element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def group_sums(values: np.ndarray, offsets: np.ndarray, dtype=None) -> np.ndarray:
    """Sum each group of consecutive values. Empty groups sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype or values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty], dtype=dtype
    )
    return sums


def group_minima(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    """Return the minimum integer per group, or the dtype's maximum for an empty group. Input need not be sorted."""
    minima = np.full(n_groups, np.iinfo(values.dtype).max, values.dtype)
    np.minimum.at(minima, group_ids, values)
    return minima


def merge_ranges(
    starts: np.ndarray, ends: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent ranges within each group. Input and output are sorted by start."""
    running_max_end = np.maximum.accumulate(ends)
    is_range_start = run_start_mask(group_ids)
    is_range_start[1:] |= starts[1:] > running_max_end[:-1]
    return (
        starts[is_range_start],
        running_max_end[np.roll(is_range_start, -1)],
        group_ids[is_range_start],
    )


def range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by sorted, non-overlapping ranges."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def steps(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split consecutive items into slices of about ``target_size``, exceeding it by at most the slice's last item."""
    boundaries = run_offsets(sizes_to_offsets(sizes)[:-1] // target_size)
    return [
        slice(start, stop)
        for start, stop in zip(boundaries[:-1].tolist(), boundaries[1:].tolist())
    ]


def to_list_array(
    values: np.ndarray | pa.Array, group_ids: np.ndarray, n_groups: int
) -> pa.ListArray:
    """Build one list per group from values sorted by group id."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(n_groups + 1)).astype(np.int32), values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into the row index and value of each element."""
    return sizes_to_group_ids(np.asarray(pc.list_value_length(lists))), np.asarray(
        pc.list_flatten(lists)
    )


def to_span_lists(
    starts: np.ndarray, ends: np.ndarray, group_ids: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Build one list of ``start, end`` structs per group, relative to the group's offset."""
    spans = pa.StructArray.from_arrays(
        [starts - offsets[group_ids], ends - offsets[group_ids]], ["start", "end"]
    )
    return to_list_array(spans, group_ids, len(offsets) - 1)
