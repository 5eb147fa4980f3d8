"""Batch tokenization, and best-fit bin packing with conflicts for a bounded group of document chunks."""

import base64
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import tiktoken

from reelkin.llm.kernels import texts
from reelkin.llm.kernels.arrays import distinct, group_sums

# Pre-tokenization pattern used by GPT-2-style byte-level BPE tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Larger slices re-encode fewer words but use more memory.
_CHUNK_BYTES = 8 * 2**20


def load_tokenizer(rank_file: bytes) -> tiktoken.Encoding:
    """Build a tokenizer from the contents of a rank file, which has a base64 token and its rank on each line."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def token_counts(tokenizer: tiktoken.Encoding, batch: pa.Array) -> np.ndarray:
    """Count the tokens in each text, encoding each distinct word in the batch only once.

    No token spans a visible ASCII character followed by a space, so splitting there does not affect the counts.
    """
    data, offsets = texts.flatten_bytes(batch)
    before_space = np.flatnonzero(data[1:] == ord(" "))
    word_offsets = distinct(
        np.append(
            before_space[
                (data[before_space] >= ord("!")) & (data[before_space] <= ord("~"))
            ]
            + 1,
            offsets,
        )
    )
    words = texts.binary(data, word_offsets).dictionary_encode()
    counts = [
        len(tokenizer.encode_ordinary(word))
        for word in np.asarray(words.dictionary.cast(pa.string()))
    ]
    return group_sums(
        np.array(counts, np.int64)[np.asarray(words.indices)],
        np.searchsorted(word_offsets, offsets),
    )


def count_tokens(
    batches: Iterator[pa.RecordBatch], rank_file: bytes
) -> Iterator[pa.RecordBatch]:
    """Replace each batch's ``text`` column with ``n_tokens``, which includes one end-of-text token."""
    tokenizer = load_tokenizer(rank_file)
    for batch in batches:
        counts = np.concatenate(
            [
                token_counts(tokenizer, text_slice)
                for text_slice in texts.iter_slices(batch["text"], _CHUNK_BYTES)
            ]
        )
        yield batch.drop_columns("text").append_column("n_tokens", pa.array(counts + 1))


def cut_tokens(
    batches: Iterator[pa.RecordBatch], rank_file: bytes, capacity: int
) -> Iterator[pa.RecordBatch]:
    """Split each ``text`` into chunks of at most ``capacity`` tokens. The end-of-text id is the last rank plus one."""
    tokenizer = load_tokenizer(rank_file)
    for batch in batches:
        chunks = []
        for row_hash, text in zip(batch["row_hash"].to_pylist(), batch["text"]):
            tokens = np.append(
                tokenizer.encode_ordinary(text.as_py()), tokenizer.n_vocab
            ).astype(np.int32)
            for start in range(0, len(tokens), capacity):
                chunks.append(
                    {
                        "row_hash": row_hash,
                        "token_start": start,
                        "tokens": tokens[start : start + capacity],
                    }
                )
        yield pa.RecordBatch.from_pylist(chunks)


def pack_best_fit(
    chunks: Iterable[tuple[int, int, int]], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin id and offset within the bin for each chunk, given as a (size, source bit, cluster bit) tuple.

    Open bins are sorted by remaining capacity, and each tracks its sources and clusters in bitmasks. The search starts
    at the fullest bin with enough room and continues until it finds one with no source or cluster conflict.
    """
    open_bins: list[tuple[int, int, int, int]] = []
    bin_ids = count()
    for size, source_bit, cluster_bit in chunks:
        for i in range(bisect_left(open_bins, (size,)), len(open_bins)):
            remaining, bin_id, source_mask, cluster_mask = open_bins[i]
            if not (source_mask & source_bit or cluster_mask & cluster_bit):
                del open_bins[i]
                break
        else:
            remaining = capacity
            bin_id = next(bin_ids)
            source_mask = 0
            cluster_mask = 0
        if remaining > size:
            insort(
                open_bins,
                (
                    remaining - size,
                    bin_id,
                    source_mask | source_bit,
                    cluster_mask | cluster_bit,
                ),
            )
        yield bin_id, capacity - remaining


def _encode_as_bitmasks(values: pa.ChunkedArray) -> list[int]:
    """Map each distinct value to a unique bit, and null to 0."""
    codes = values.combine_chunks().dictionary_encode().indices.to_pylist()
    return [0 if code is None else 1 << code for code in codes]


def pack_group(chunks: pa.Table, capacity: int, n_groups: int) -> pa.Table:
    """Pack a group's chunks using best-fit decreasing, adding ``sequence_id`` and ``offset`` columns."""
    tiebreakers = [
        (name, "ascending")
        for name in ("doc_id", "row_hash", "token_start", "cluster", "source")
    ]
    chunks = chunks.sort_by([("n_tokens", "descending"), *tiebreakers])
    chunk_specs = zip(
        chunks["n_tokens"].to_pylist(),
        _encode_as_bitmasks(chunks["source"]),
        _encode_as_bitmasks(chunks["cluster"]),
    )
    bin_ids, offsets = zip(*pack_best_fit(chunk_specs, capacity))
    group_id = chunks["group"][0].as_py()
    sequence_ids = pa.array(
        [bin_id * n_groups + group_id for bin_id in bin_ids], pa.int64()
    )
    return chunks.append_column("sequence_id", sequence_ids).append_column(
        "offset", pa.array(offsets, pa.int64())
    )
