"""Kernels for repeated-span removal. Each runs on one document partition (``pack``) or key partition (``part``).

A window is the ``length``-byte substring at a given position, a run is a range of consecutive windows, and a
segment is the bytes that a run covers. Positions are byte offsets from the start of the document partition.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelkin.llm.kernels import parcels
from reelkin.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    factorize,
    group_minima,
    range_mask,
    merge_ranges,
    mix64,
    to_span_lists,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    run_offsets,
    steps,
)
from reelkin.llm.kernels.suffixes import assign_window_buckets
from reelkin.llm.kernels.texts import binary, sliding_uint64, flatten_bytes

ANCHORS_SCHEMA = (
    "pack int, part int, keys binary, counts binary, is_shared binary, sections binary"
)
SEGMENTS_SCHEMA = (
    "pack int, part int, starts binary, ends binary, ranks binary, data binary"
)
REPEATS_SCHEMA = "pack int, is_crowded boolean, starts binary, ends binary"

# Sentinel responses for single-document and hot anchors. Any higher value is the anchor's routing key.
_ALONE, _CROWDED = 0, 1
_SEED_BYTES = 7
_BLOCK_SIZE = 2**15
_SECTION_BYTES = 2**10
# Anchors whose count is at most this fraction of the hot-anchor threshold are routed by section.
_SECTION_FRACTION = 1 / 16
_HOT_ANCHOR_CHUNK_BYTES = 2**20


class Pack(NamedTuple):
    docs: pa.Table
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, docs: pa.Table) -> "Pack":
        sorted_docs = parcels.sort_partition(docs)
        return cls(sorted_docs, *flatten_bytes(sorted_docs["text"]))

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def ranks_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the document id at each position, with null ids ranked last."""
        return np.asarray(self.docs["doc_id"].fill_null(np.iinfo(np.int64).max))[
            self.rows_at(positions)
        ]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_anchor_runs(
    pack: Pack, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and anchor hash of each run of windows that share an anchor.

    An anchor is a substring slightly longer than half a window. It depends only on the window's content, so equal
    windows have equal anchors. It is a mod-minimizer (Groot Koerkamp and Pibiri 2024), so adjacent windows
    usually select the same one.
    """
    n_candidates = (length - _SEED_BYTES + 1) // 2
    anchor_bytes = length - n_candidates + 1
    n_windows = max(len(pack.data) - length + 1, 0)
    words = sliding_uint64(pack.data)
    anchor_offsets = np.empty(n_windows, np.uint16)
    positions = np.arange(_BLOCK_SIZE + 2 * n_candidates, dtype=np.uint32)
    for start in range(0, n_windows, _BLOCK_SIZE):
        size = min(_BLOCK_SIZE, n_windows - start)
        seed_hashes = words[start : start + size + 2 * n_candidates - 1] * (
            GOLDEN_GAMMA << np.uint64(8)
        )
        sort_keys = (seed_hashes >> 48).astype(np.uint32) << 16 | positions[
            : len(seed_hashes)
        ]
        seed_offsets = (
            _sliding_minimum(sort_keys, 2 * n_candidates) - positions[:size]
        ).astype(np.uint16)
        anchor_offsets[start : start + size] = np.minimum(
            seed_offsets, seed_offsets - np.uint16(n_candidates)
        )

    is_boundary = np.zeros(len(pack.data) + 1, bool)
    is_boundary[1 : max(n_windows, 1)] = anchor_offsets[1:] + 1 != anchor_offsets[:-1]
    is_boundary[pack.offsets] = is_boundary[
        np.maximum(pack.offsets[1:] - length + 1, pack.offsets[:-1])
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    is_within_doc = (
        boundaries[:-1] + length <= pack.offsets[pack.rows_at(boundaries[:-1]) + 1]
    )
    starts = boundaries[:-1][is_within_doc]
    ends = boundaries[1:][is_within_doc]
    anchor_starts = starts + anchor_offsets[starts]
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, anchor_bytes - 8, 8), anchor_bytes - 8):
        hashes = mix64(hashes + words[anchor_starts + offset])
    return starts, ends, hashes


def list_anchors(docs: pa.Table, length: int, n_parts: int) -> pa.Table:
    """Build requests for a partition's distinct anchors.

    Each anchor is sent with its count, whether it occurs in multiple rows, and the section of its first occurrence.
    """
    pack = Pack.of(docs)
    starts, _, hashes = _find_anchor_runs(pack, length)
    keys, anchor_ids = factorize(hashes)
    first = group_minima(anchor_ids, starts, len(keys))
    last = -group_minima(anchor_ids, -starts, len(keys))
    is_shared = first != last
    is_shared[is_shared] = pack.rows_at(first[is_shared]) != pack.rows_at(
        last[is_shared]
    )
    counts = np.minimum(np.bincount(anchor_ids), np.iinfo(np.uint16).max).astype(
        np.uint16
    )
    sections = (first // _SECTION_BYTES).astype(np.uint16)
    return parcels.build_requests(
        docs["pack"][0],
        keys,
        n_parts,
        counts=counts,
        is_shared=is_shared,
        sections=sections,
    )


def route_anchors(requests: pa.Table, hot_threshold: int) -> pa.Table:
    """Assign each requested anchor a routing key that co-locates its occurrences.

    Most anchors are routed by the section of their first occurrence, so a repeated passage is shuffled as one
    segment. A frequent anchor gets its own routing key, and one with more than ``hot_threshold`` occurrences is
    marked as hot instead.
    """
    keys, anchor_ids = factorize(parcels.decode_column(requests, "keys", np.uint32))
    counts = np.bincount(
        anchor_ids, parcels.decode_column(requests, "counts", np.uint16)
    )
    min_doc_counts = np.bincount(
        anchor_ids, 1 + parcels.decode_column(requests, "is_shared", np.uint8)
    )
    pack_ids = np.repeat(
        np.asarray(requests["pack"]).astype(np.uint64),
        parcels.count_column_values(requests, "keys", np.uint32),
    )
    section_keys = group_minima(
        anchor_ids,
        pack_ids << 16 | parcels.decode_column(requests, "sections", np.uint16),
        len(keys),
    )
    routing_keys = mix64(
        np.where(
            counts > hot_threshold * _SECTION_FRACTION,
            ~keys.astype(np.uint64),
            section_keys,
        )
    ).astype(np.uint32)
    routes = np.maximum(routing_keys, _CROWDED + 1)
    routes[counts > hot_threshold] = _CROWDED
    routes[min_doc_counts == 1] = _ALONE
    return parcels.build_responses(requests, routes[anchor_ids])


def _iter_hot_anchor_windows(
    pack: Pack, starts: np.ndarray, ends: np.ndarray, length: int
):
    """Yield bounded batches of hot-anchor window positions, with each window's first occurrence in its batch."""
    n_chunks = -((starts - ends) // _HOT_ANCHOR_CHUNK_BYTES)
    starts = np.repeat(starts, n_chunks) + _HOT_ANCHOR_CHUNK_BYTES * concat_ranges(
        0, n_chunks
    )
    sizes = np.minimum(np.repeat(ends, n_chunks) - starts, _HOT_ANCHOR_CHUNK_BYTES)
    for batch in steps(sizes + length, _HOT_ANCHOR_CHUNK_BYTES):
        n_bytes = sizes[batch] + length - 1
        segments = binary(
            pack.data[concat_ranges(starts[batch], n_bytes)], sizes_to_offsets(n_bytes)
        )
        buckets, n_buckets = assign_window_buckets(segments, length)
        windows = concat_ranges(starts[batch], sizes[batch])
        yield windows, group_minima(buckets, windows, n_buckets)[buckets]


def send_stretches(
    docs: pa.Table, replies: pa.Table, length: int, n_parts: int
) -> pa.Table:
    """Build messages that send the segments around shared anchors to their assigned key partitions.

    Windows with a hot anchor are deduplicated locally first, and each representative is partitioned by a hash of
    the full window. A metadata message with null ``data`` records the hot runs for ``cut_repeats``.
    """
    pack, pack_id = Pack.of(docs), docs["pack"][0]
    starts, ends, hashes = _find_anchor_runs(pack, length)
    starts, ends, routes = merge_ranges(
        starts, ends, parcels.decode_responses(replies, np.uint32)[factorize(hashes)[1]]
    )
    is_routed = routes > _CROWDED
    is_hot = routes == _CROWDED
    runs = [
        (starts[is_routed], ends[is_routed], routes[is_routed].astype(np.uint64) << 32)
    ]
    for windows, first_occurrences in _iter_hot_anchor_windows(
        pack, starts[is_hot], ends[is_hot], length
    ):
        representatives = windows[windows == first_occurrences]
        words = sliding_uint64(pack.data)
        window_hashes = np.zeros(len(representatives), np.uint64)
        for offset in (*range(0, length - 8, 8), length - 8):
            window_hashes = mix64(window_hashes + words[representatives + offset])
        runs.append((representatives, representatives + 1, window_hashes))

    metadata = {
        "pack": pa.repeat(pack_id, 1),
        "part": pa.array([pack_id.as_py() % n_parts], pa.int32()),
    }
    for name, values in (("starts", starts[is_hot]), ("ends", ends[is_hot])):
        metadata[name] = pa.array([values.astype(np.uint32).tobytes()])
    messages = [_build_segment_messages(pack, *run, length, n_parts) for run in runs]
    return pa.concat_tables([*messages, pa.table(metadata)], promote_options="default")


def _build_segment_messages(
    pack: Pack,
    starts: np.ndarray,
    ends: np.ndarray,
    keys: np.ndarray,
    length: int,
    n_parts: int,
) -> pa.Table:
    partition_ids = parcels.partition_by_key_range(keys, n_parts)
    order = np.argsort(partition_ids, kind="stable")
    starts, ends, partition_ids = starts[order], ends[order], partition_ids[order]
    offsets = run_offsets(partition_ids)
    n_bytes = ends - starts + length - 1
    data = [
        pack.data[concat_ranges(starts[batch], n_bytes[batch])]
        for batch in steps(n_bytes, _HOT_ANCHOR_CHUNK_BYTES)
    ]
    return pa.table(
        {
            "pack": pa.repeat(pack.docs["pack"][0], len(offsets) - 1),
            "part": partition_ids[offsets[:-1]],
            "starts": binary(starts.astype(np.uint32), offsets),
            "ends": binary(ends.astype(np.uint32), offsets),
            "ranks": binary(pack.ranks_at(starts), offsets),
            "data": binary(
                np.concatenate([pack.data[:0], *data]),
                sizes_to_offsets(n_bytes)[offsets],
            ),
        }
    )


def find_repeats(messages: pa.Table, length: int) -> pa.Table:
    """Suffix-sort a key partition's segments and return, per ``pack``, the runs that occur in an earlier document."""
    is_metadata = np.asarray(messages["data"].is_null())
    metadata, messages = messages.filter(is_metadata), messages.filter(~is_metadata)
    starts, ends = (
        parcels.decode_column(messages, name, np.uint32).astype(np.int64)
        for name in ("starts", "ends")
    )
    sizes = ends - starts
    segments = binary(
        flatten_bytes(messages["data"])[0], sizes_to_offsets(sizes + length - 1)
    )
    buckets, n_buckets = assign_window_buckets(segments, length)
    ranks = np.repeat(parcels.decode_column(messages, "ranks", np.int64), sizes)
    is_repeat = group_minima(buckets, ranks, n_buckets)[buckets] < ranks

    offsets = sizes_to_offsets(sizes)
    boundaries = np.union1d(run_offsets(is_repeat), offsets)
    is_repeat_range = is_repeat[boundaries[:-1]]
    run_ids = np.searchsorted(offsets, boundaries[:-1][is_repeat_range], "right") - 1
    message_ids = sizes_to_group_ids(
        parcels.count_column_values(messages, "starts", np.uint32)
    )[run_ids]
    message_offsets = run_offsets(message_ids)
    repeats = {
        "pack": messages["pack"].take(message_ids[message_offsets[:-1]]),
        "is_crowded": np.zeros(len(message_offsets) - 1, bool),
    }
    for name, positions in (
        ("starts", boundaries[:-1][is_repeat_range]),
        ("ends", boundaries[1:][is_repeat_range]),
    ):
        repeats[name] = binary(
            (positions - offsets[run_ids] + starts[run_ids]).astype(np.uint32),
            message_offsets,
        )
    hot_runs = metadata.select(["pack", "starts", "ends"]).add_column(
        1, "is_crowded", pa.repeat(True, len(metadata))
    )
    return pa.concat_tables([pa.table(repeats), hot_runs], promote_options="default")


def cut_repeats(docs: pa.Table, verdicts: pa.Table, length: int) -> pa.Table:
    """Remove every byte covered by a repeated window from a partition's texts."""
    pack = Pack.of(docs)
    is_hot = np.asarray(verdicts["is_crowded"], bool)

    def decode_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = verdicts.filter(mask)
        return tuple(
            np.sort(parcels.decode_column(rows, name, np.uint32)).astype(np.int64)
            for name in ("starts", "ends")
        )

    is_repeat = range_mask(*decode_runs(~is_hot), len(pack.data))
    for windows, first_occurrences in _iter_hot_anchor_windows(
        pack, *decode_runs(is_hot), length
    ):
        is_repeat[windows] = is_repeat[first_occurrences] | (
            pack.ranks_at(first_occurrences) < pack.ranks_at(windows)
        )

    boundaries = np.flatnonzero(np.diff(is_repeat, prepend=False, append=False))
    starts, ends, row_ids = merge_ranges(
        boundaries[::2], boundaries[1::2] + length - 1, pack.rows_at(boundaries[::2])
    )
    n_bytes = np.diff(pack.offsets)
    n_removed = np.bincount(row_ids, ends - starts, len(n_bytes)).astype(np.int64)
    return pa.table(
        {
            "doc_id": pack.docs["doc_id"],
            "n_bytes": n_bytes,
            "spans": to_span_lists(starts, ends, row_ids, pack.offsets),
            "kept": binary(
                pack.data[~range_mask(starts, ends, len(pack.data))],
                sizes_to_offsets(n_bytes - n_removed),
            ),
        }
    )
