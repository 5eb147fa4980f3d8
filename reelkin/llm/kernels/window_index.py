"""Build a prefix index over a benchmark's word windows and join it with batches of documents."""

from collections.abc import Iterator
from fractions import Fraction
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelkin.llm.kernels import texts
from reelkin.llm.kernels.arrays import (
    distinct,
    factorize,
    group_minima,
    merge_ranges,
    to_list_array,
    to_span_lists,
    sizes_to_offsets,
    concat_ranges,
    steps,
)

_CANDIDATES_PER_CHUNK = 2**19
# A KeySet's prefilter has at least 2 ** _FILTER_EXTRA_BITS slots per key.
_FILTER_EXTRA_BITS = 5


class KeySet(NamedTuple):
    """Sorted hashes with a prefilter on their leading bits that quickly rejects most non-members."""

    keys: np.ndarray
    is_taken: np.ndarray
    shift: int

    @classmethod
    def of(cls, keys: np.ndarray) -> "KeySet":
        bits = len(keys).bit_length() + _FILTER_EXTRA_BITS
        is_taken = np.zeros(2**bits, bool)
        is_taken[keys >> (64 - bits)] = True
        return cls(keys, is_taken, 64 - bits)

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the values that are in the set, and the indices of the matching keys."""
        candidate_idx = np.flatnonzero(
            self.is_taken[(values >> self.shift).view(np.int64)]
        )
        key_idx = np.minimum(
            np.searchsorted(self.keys, values[candidate_idx]), len(self.keys) - 1
        )
        is_key = self.keys[key_idx] == values[candidate_idx]
        return candidate_idx[is_key], key_idx[is_key]


class Windows(NamedTuple):
    """Distinct windows of one length, each with a row of ``shingles`` and the ``items`` that contain it."""

    n_words: int
    shingle_words: int
    shingles: np.ndarray
    items: np.ndarray
    item_offsets: np.ndarray


def build_windows(
    items: texts.TextArray, window_words: int, shingle_words: int
) -> list[Windows]:
    """Return the items' windows, grouped by length. A non-empty item shorter than a window yields one window."""
    words, offsets = texts.hash_words(items, texts.ALNUM_SPLIT_TABLE)
    sizes, by_length = np.diff(offsets), []
    lengths = np.minimum(sizes, window_words)
    for n_words in distinct(lengths[lengths > 0]).tolist():
        item_idx = np.flatnonzero(lengths == n_words)
        counts = sizes[item_idx] - n_words + 1
        width = min(shingle_words, n_words)
        starts = concat_ranges(offsets[item_idx], counts)
        unique_windows, window_idx = factorize(
            texts.rolling_hash(words, n_words)[starts]
        )
        first_starts = group_minima(window_idx, starts, len(unique_windows))
        shingles = texts.rolling_hash(words, width)[
            np.add.outer(first_starts, np.arange(n_words - width + 1))
        ]
        pairs = distinct(window_idx << 32 | np.repeat(item_idx, counts))
        by_length.append(
            Windows(
                n_words,
                width,
                shingles,
                pairs & 0xFFFFFFFF,
                sizes_to_offsets(np.bincount(pairs >> 32)),
            )
        )
    return by_length


class Vocabulary(NamedTuple):
    """The distinct shingles of all windows, and the shingle widths in words."""

    shingles: KeySet
    widths: set[int]

    @classmethod
    def of(cls, by_length: list[Windows]) -> "Vocabulary":
        shingles = np.concatenate(
            [
                np.zeros(0, np.uint64),
                *(windows.shingles.ravel() for windows in by_length),
            ]
        )
        return cls(
            KeySet.of(distinct(shingles)),
            {windows.shingle_words for windows in by_length},
        )

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the occurrences of each vocabulary ``shingle`` in the batches' ``text`` column."""
        counts = np.zeros(len(self.shingles.keys), np.int64)
        for batch in batches:
            for text_slice in texts.iter_slices(batch["text"]):
                words, offsets = texts.hash_words(text_slice, texts.ALNUM_SPLIT_TABLE)
                for width in self.widths:
                    positions, key_idx = self.shingles.find(
                        texts.rolling_hash(words, width)
                    )
                    is_valid = (
                        positions + width
                        <= offsets[np.searchsorted(offsets, positions, "right")]
                    )
                    np.add.at(counts, key_idx[is_valid], 1)
        yield pa.record_batch(
            {"shingle": np.flatnonzero(counts), "n": counts[counts > 0]}
        )


class PrefixIndex(NamedTuple):
    """Inverted index of windows, keyed on a prefix of each window's shingles sorted by ascending frequency."""

    windows: Windows
    places: np.ndarray
    allowed_misses: int
    prefixes: KeySet
    entries: np.ndarray
    entry_offsets: np.ndarray

    @classmethod
    def of(
        cls,
        windows: Windows,
        vocabulary: Vocabulary,
        counts: np.ndarray,
        containment: Fraction,
    ) -> "PrefixIndex":
        n_shingles = windows.shingles.shape[1]
        allowed_misses = n_shingles - ceil(containment * n_shingles)
        frequencies = counts[
            np.searchsorted(vocabulary.shingles.keys, windows.shingles)
        ]
        order = np.lexsort((windows.shingles, frequencies)).astype(np.int32)
        ordered = windows._replace(
            shingles=np.take_along_axis(windows.shingles, order, 1)
        )
        keys, key_idx = factorize(ordered.shingles[:, : allowed_misses + 1].ravel())
        return cls(
            ordered,
            order,
            allowed_misses,
            KeySet.of(keys),
            np.argsort(key_idx),
            sizes_to_offsets(np.bincount(key_idx)),
        )

    def occurrences(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the document index, start word position and window index of every match, in bounded chunks."""
        positions, key_idx = self.prefixes.find(shingles)
        n_entries = self.entry_offsets[key_idx + 1] - self.entry_offsets[key_idx]
        for chunk in steps(n_entries, _CANDIDATES_PER_CHUNK):
            position = np.repeat(positions[chunk], n_entries[chunk])
            entry = self.entries[
                concat_ranges(self.entry_offsets[key_idx[chunk]], n_entries[chunk])
            ]
            window_idx, rank = np.divmod(entry, self.allowed_misses + 1)
            doc_idx = np.searchsorted(offsets, position, "right") - 1
            start = position - self.places[window_idx, rank]
            # Length filter: the window, aligned on the matched shingle, must fit entirely within the document.
            active = np.flatnonzero(
                (start >= offsets[doc_idx])
                & (start + self.windows.n_words <= offsets[doc_idx + 1])
            )
            # Positional filter: a candidate whose first match is at a given rank has missed every rarer shingle.
            misses = rank.copy()
            for probe_rank in range(self.places.shape[1]):
                probe_idx = window_idx[active], probe_rank
                is_match = (
                    shingles[start[active] + self.places[probe_idx]]
                    == self.windows.shingles[probe_idx]
                )
                is_rarer = probe_rank < rank[active]
                misses[active] += ~is_match & ~is_rarer
                active = active[
                    (misses[active] <= self.allowed_misses) & ~(is_match & is_rarer)
                ]
            yield doc_idx[active], start[active], window_idx[active]


def find_hits(
    batch: texts.TextArray, indexes: list[PrefixIndex], item_ids: pa.Array
) -> pa.Array:
    """Return each text's ``n_words``, maximal ``spans`` of matched words, and matching ``item_ids``."""
    return pa.concat_arrays(
        [
            _find_matches(text_slice, indexes, item_ids)
            for text_slice in texts.iter_slices(batch)
        ]
    )


def _find_matches(
    text_slice: texts.TextArray, indexes: list[PrefixIndex], item_ids: pa.Array
) -> pa.StructArray:
    words, offsets = texts.hash_words(text_slice, texts.ALNUM_SPLIT_TABLE)
    shingles = {
        width: texts.rolling_hash(words, width)
        for width in {index.windows.shingle_words for index in indexes}
    }
    match_lengths = np.zeros(len(words), np.int32)
    doc_item_pairs = np.zeros(0, np.int64)
    for index in indexes:
        windows = index.windows
        for doc_idx, start, window_idx in index.occurrences(
            shingles[windows.shingle_words], offsets
        ):
            match_lengths[start] = np.maximum(match_lengths[start], windows.n_words)
            doc_idx, window_idx = np.divmod(distinct(doc_idx << 32 | window_idx), 2**32)
            n_items = (
                windows.item_offsets[window_idx + 1] - windows.item_offsets[window_idx]
            )
            items = windows.items[
                concat_ranges(windows.item_offsets[window_idx], n_items)
            ]
            doc_item_pairs = distinct(
                np.append(doc_item_pairs, np.repeat(doc_idx, n_items) << 32 | items)
            )
    starts = np.flatnonzero(match_lengths)
    spans = merge_ranges(
        starts,
        starts + match_lengths[starts],
        np.searchsorted(offsets, starts, "right") - 1,
    )
    matched_ids = to_list_array(
        item_ids.take(doc_item_pairs & 0xFFFFFFFF),
        doc_item_pairs >> 32,
        len(text_slice),
    )
    hits = {
        "n_words": np.diff(offsets),
        "spans": to_span_lists(*spans, offsets),
        "item_ids": matched_ids,
    }
    return pa.StructArray.from_arrays(list(hits.values()), list(hits))


def list_windows(
    batches: Iterator[pa.RecordBatch], window_words: int, shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``n_words``, ``shingles`` and ``item_id`` of every window of each item."""
    for batch in batches:
        row_offset = 0
        for text_slice in texts.iter_slices(batch["text"]):
            for windows in build_windows(text_slice, window_words, shingle_words):
                rows = np.repeat(
                    windows.shingles, np.diff(windows.item_offsets), axis=0
                ).view(np.int64)
                shingles = to_list_array(
                    rows.ravel(), np.arange(rows.size) // rows.shape[1], len(rows)
                )
                n_words = np.full(len(rows), windows.n_words)
                item_ids = batch["item_id"].take(row_offset + windows.items)
                yield pa.record_batch(
                    {"n_words": n_words, "shingles": shingles, "item_id": item_ids}
                )
            row_offset += len(text_slice)


def count_shingles(docs: pa.Table, widths: set[int]) -> pa.Table:
    """Count the occurrences of each ``shingle`` of the given widths in the documents of one ``pack``."""
    words, offsets = texts.hash_words(docs["text"], texts.ALNUM_SPLIT_TABLE)
    valid_hashes = (
        texts.rolling_hash(words, width)[texts.valid_ngram_mask(offsets, width)[0]]
        for width in widths
    )
    shingles, counts = np.unique(
        np.concatenate([np.zeros(0, np.uint64), *valid_hashes]), return_counts=True
    )
    pack = pa.repeat(docs["pack"][0], len(shingles))
    return pa.table({"pack": pack, "shingle": shingles.view(np.int64), "n": counts})


def check_windows(
    docs: pa.Table, candidates: pa.Table, shingle_words: int, containment: Fraction
) -> pa.Table:
    """Return the ``digest`` and ``find_hits`` result for each document that matches a candidate window."""
    lengths = np.asarray(candidates["n_words"])
    by_length = []
    for n_words in distinct(lengths).tolist():
        rows = np.flatnonzero(lengths == n_words)
        unique_windows, window_idx = factorize(np.asarray(candidates["window"])[rows])
        shingle_lists = (
            candidates["shingles"]
            .take(group_minima(window_idx, rows, len(unique_windows)))
            .combine_chunks()
        )
        shingles = (
            np.asarray(shingle_lists.flatten())
            .view(np.uint64)
            .reshape(len(unique_windows), -1)
        )
        items_and_offsets = rows[np.argsort(window_idx)], sizes_to_offsets(
            np.bincount(window_idx)
        )
        by_length.append(
            Windows(n_words, min(shingle_words, n_words), shingles, *items_and_offsets)
        )
    vocabulary = Vocabulary.of(by_length)
    totals = next(vocabulary.count(docs.to_batches()))
    counts = np.bincount(
        *map(np.asarray, totals.columns), len(vocabulary.shingles.keys)
    )
    indexes = [
        PrefixIndex.of(windows, vocabulary, counts, containment)
        for windows in by_length
    ]
    hits = find_hits(docs["text"], indexes, candidates["item_id"].combine_chunks())
    is_hit = np.asarray(hits.field("spans").value_lengths()) > 0
    return (
        pa.Table.from_struct_array(hits)
        .add_column(0, "digest", docs["digest"])
        .filter(is_hit)
    )
