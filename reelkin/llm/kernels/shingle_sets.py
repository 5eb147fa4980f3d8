"""Jaccard join kernels. Each runs on one document partition, n-gram partition or tile of a large candidate group."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelkin.kernels.links import label_components
from reelkin.kernels.overlaps import count_intersections
from reelkin.llm.kernels import parcels, texts
from reelkin.llm.kernels.arrays import (
    distinct,
    factorize,
    group_sums,
    mix64,
    to_list_array,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    flatten_lists,
)

NGRAMS_SCHEMA = "pack int, part int, keys binary, counts binary"
SETS_SCHEMA = (
    "node long, doc_id long, row_hash long, n_shingles long, digest binary, prefix array<long>, "
    "segments array<array<long>>, profile array<int>"
)
EDGES_SCHEMA = "node long, other long, n_links long"

# Frequencies are quantised on a log scale so that near-duplicates agree on their rarest n-grams.
_LEVELS_PER_DOUBLING = 2
_PROFILE_SLICES = 64


def _build_shingle_sets(
    docs: pa.Table, n_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a partition's sorted distinct n-grams, and the row and n-gram indices of every set member."""
    word_hashes = (
        texts.hash_words(text_slice, texts.WHITESPACE_SPLIT_TABLE)
        for text_slice in texts.iter_slices(docs["text"])
    )
    hashes, counts = map(
        np.concatenate,
        zip(*(texts.shingles(*hashed_slice, n_words) for hashed_slice in word_hashes)),
    )
    ngrams, ngram_ids = factorize(hashes)
    packed_pairs = distinct(sizes_to_group_ids(counts) << 32 | ngram_ids)
    return ngrams, packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def list_ngrams(docs: pa.Table, n_words: int, n_parts: int) -> pa.Table:
    """Build requests for a partition's distinct n-grams, with their local document frequencies."""
    ngrams, _, ngram_ids = _build_shingle_sets(docs, n_words)
    counts = np.minimum(np.bincount(ngram_ids), np.iinfo(np.uint8).max).astype(np.uint8)
    return parcels.build_requests(docs["pack"][0], ngrams, n_parts, counts=counts)


def rate_ngrams(asked: pa.Table) -> pa.Table:
    """Return each requested n-gram's quantised document frequency, which is 0 only if it occurs in a single row."""
    _, ngram_ids = factorize(parcels.decode_column(asked, "keys", np.uint32))
    frequencies = np.bincount(
        ngram_ids, parcels.decode_column(asked, "counts", np.uint8)
    )
    return parcels.build_responses(
        asked, (_LEVELS_PER_DOUBLING * np.log2(frequencies)).astype(np.uint8)[ngram_ids]
    )


def describe_sets(
    docs: pa.Table,
    replies: pa.Table,
    n_words: int,
    threshold: Fraction,
    n_fragments: int,
) -> pa.Table:
    """Compute each row's shingle set size, plus the join columns for rows that share enough n-grams to match.

    ``digest`` is a 128-bit hash of the set, ``prefix`` holds the shared n-grams in its rarest-first prefix,
    ``segments`` holds all its shared n-grams split by fragment, and ``profile`` counts them over finer hash ranges.
    """
    docs = parcels.sort_partition(docs)
    ngrams, row_ids, ngram_ids = _build_shingle_sets(docs, n_words)
    shingles, freq_levels = (
        ngrams[ngram_ids],
        parcels.decode_responses(replies, np.uint8)[ngram_ids],
    )
    sizes = np.bincount(row_ids, minlength=len(docs))
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    n_shared = np.bincount(row_ids[freq_levels > 0], minlength=len(docs))
    is_candidate = (n_shared >= min_overlap) & (sizes > 0)

    mask = is_candidate[row_ids]
    row_ids, shingles, freq_levels = row_ids[mask], shingles[mask], freq_levels[mask]
    digest_halves = [
        group_sums(values, sizes_to_offsets(sizes * is_candidate))
        for values in (shingles, mix64(shingles))
    ]
    digests = texts.binary(
        np.column_stack(digest_halves).ravel(), 2 * np.arange(len(docs) + 1)
    )

    mask = freq_levels > 0
    row_ids, shingles, freq_levels = row_ids[mask], shingles[mask], freq_levels[mask]
    rarest_first = np.argsort(row_ids << 8 | freq_levels, kind="stable")
    prefix_indices = rarest_first[
        concat_ranges(
            sizes_to_offsets(n_shared * is_candidate)[:-1],
            (n_shared - min_overlap + 1) * is_candidate,
        )
    ]
    segment_ids = row_ids * n_fragments + parcels.partition_by_key_range(
        shingles, n_fragments
    )
    segments = to_list_array(
        shingles.view(np.int64), segment_ids, len(docs) * n_fragments
    )
    bin_ids = (np.cumsum(is_candidate) - 1)[
        row_ids
    ] * _PROFILE_SLICES + parcels.partition_by_key_range(shingles, _PROFILE_SLICES)
    profiles = np.bincount(
        bin_ids, minlength=is_candidate.sum() * _PROFILE_SLICES
    ).astype(np.int32)
    return pa.table(
        {
            "node": (docs["pack"][0].as_py() << 32) + np.arange(len(docs)),
            "doc_id": docs["doc_id"],
            "row_hash": docs["row_hash"],
            "n_shingles": sizes,
            "digest": pc.if_else(is_candidate, digests, None),
            "prefix": to_list_array(
                shingles[prefix_indices].view(np.int64),
                row_ids[prefix_indices],
                len(docs),
            ),
            "segments": pa.ListArray.from_arrays(
                n_fragments * np.arange(len(docs) + 1, dtype=np.int32), segments
            ),
            "profile": to_list_array(
                profiles, sizes_to_group_ids(is_candidate * _PROFILE_SLICES), len(docs)
            ),
        }
    )


def link_tile(tile: pa.Table, threshold: Fraction, n_fragments: int) -> pa.Table:
    """Compare two blocks of a candidate group, or a block with itself, and return one row per matched set.

    Instead of listing pairs, each row holds the smallest node in its connected component within the tile (``other``)
    and the number of documents it matches there. Pairs that share an ``earlier`` candidate group are skipped
    because that group handles them.
    """
    tile = tile.sort_by("node")
    left_rows, right_rows = (
        np.flatnonzero(pc.equal(tile["block"], tile[side]))
        for side in ("low_block", "high_block")
    )

    def count_overlaps(lists: pa.ChunkedArray) -> np.ndarray:
        return count_intersections(
            flatten_lists(lists.take(left_rows)),
            flatten_lists(lists.take(right_rows)),
            (len(left_rows), len(right_rows)),
        )

    overlaps = sum(
        count_overlaps(pc.list_element(tile["segments"], fragment))
        for fragment in range(n_fragments)
    )
    nodes, sizes, n_copies = (
        np.asarray(tile[name]) for name in ("node", "n_shingles", "n_copies")
    )
    union_sizes = np.add.outer(sizes[left_rows], sizes[right_rows]) - overlaps
    is_match = (
        overlaps * np.int64(threshold.denominator) >= union_sizes * threshold.numerator
    )
    is_match &= count_overlaps(tile["earlier"]) == 0
    row, column = np.nonzero(
        np.triu(is_match, 1) if np.array_equal(left_rows, right_rows) else is_match
    )
    src, dst = left_rows[row], right_rows[column]
    n_links = np.bincount(src, n_copies[dst], len(tile)) + np.bincount(
        dst, n_copies[src], len(tile)
    )
    roots = nodes[label_components(src, dst, len(tile))]
    return pa.table(
        {"node": nodes, "other": roots, "n_links": n_links.astype(np.int64)}
    ).filter(n_links > 0)
