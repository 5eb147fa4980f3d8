"""Convert a batch of texts to flat arrays of bytes, words and word n-grams. Null texts are treated as empty.

Words and n-grams are represented by 64-bit hashes. Throughout this module, ``offsets`` holds the start index of
each text in a flat array, followed by the end index of the last text.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelkin.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    group_sums,
    range_mask,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    steps,
)

TextArray = pa.Array | pa.ChunkedArray

_SLICE_BYTES = 2**19
# Added to the size of every row to cap the number of rows per slice.
_ROW_OVERHEAD_BYTES = 2**8
MAX_SLICE_ROWS = _SLICE_BYTES // _ROW_OVERHEAD_BYTES
_SPACE = ord(" ")


def make_translation_table(separators: Iterable[int], fold_case: bool = True) -> bytes:
    """Build a translation table that maps separator bytes to spaces and optionally lowercases A-Z."""
    table = bytearray(bytes(range(256)).lower() if fold_case else range(256))
    for separator in separators:
        table[separator] = _SPACE
    return bytes(table)


WHITESPACE = b" \t\n\x0b\x0c\r"
# Words are delimited by ASCII whitespace.
WHITESPACE_SPLIT_TABLE = make_translation_table(WHITESPACE)
# Words are runs of ASCII letters, digits and non-ASCII characters.
ALNUM_SPLIT_TABLE = make_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


def iter_slices(texts: TextArray, n_bytes: int = _SLICE_BYTES) -> Iterator[TextArray]:
    """Split a batch into slices of whole texts, by default small enough to fit in the CPU cache."""
    sizes = (
        np.asarray(pc.binary_length(texts).fill_null(0)).astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    return (texts[row_slice] for row_slice in steps(sizes, n_bytes) or [slice(0, 0)])


def flatten_bytes(texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts or binary values, and their offsets."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat values of any dtype. This is the inverse of ``flatten_bytes``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at every position as a little-endian integer, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash all the bytes of each span. Spans must be non-empty."""
    chunks = sliding_uint64(data)

    def hash_chunk(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        return mix64(
            chunks[positions] << (64 - 8 * np.minimum(n_remaining, 8)).view(np.uint64)
        )

    hashes = hash_chunk(starts, sizes) + sizes.view(np.uint64) * GOLDEN_GAMMA
    long_spans = np.flatnonzero(sizes > 8)
    n_chunks = (sizes[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_chunks)
    offset = 8 * concat_ranges(1, n_chunks)
    tail_hashes = mix64(
        hash_chunk(starts[span_idx] + offset, sizes[span_idx] - offset)
        + offset.view(np.uint64)
    )
    hashes[long_spans] += group_sums(tail_hashes, sizes_to_offsets(n_chunks))
    return mix64(hashes)


def hash_words(
    texts: TextArray, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize all texts and return the word hashes and their offsets."""
    data, offsets = flatten_bytes(texts)
    normalized = np.frombuffer(
        b" " + data.tobytes().translate(translation_table) + b" ", np.uint8
    )
    is_word_byte = normalized != _SPACE
    in_word = is_word_byte[1:]
    prev_in_word = is_word_byte[:-1]
    is_boundary = in_word != prev_in_word
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    return hash_spans(normalized[1:], starts, ends - starts), np.searchsorted(
        starts, offsets
    )


def rolling_hash(
    values: np.ndarray, n: int, multiplier: np.unsignedinteger = GOLDEN_GAMMA
) -> np.ndarray:
    """Compute a polynomial hash of every window of n values, including windows that cross text boundaries."""
    size = max(len(values) - n + 1, 0)
    hashes = values[:size].copy()
    for i in range(1, n):
        hashes *= multiplier
        hashes += values[i : i + size]
    return hashes


def valid_ngram_mask(offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``rolling_hash`` results that lie within a single text, and their count per text."""
    size = max(offsets[-1] - n + 1, 0)
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    starts = np.minimum(offsets[:-1], size)
    return range_mask(starts, starts + counts, size), counts


def shingles(
    words: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-word shingle hashes and their count per text. A text of 1 to n - 1 words yields one shingle."""
    is_valid, counts = valid_ngram_mask(offsets, n)
    sizes = np.diff(offsets)
    short_idx = np.flatnonzero((sizes > 0) & (sizes < n))
    short_hashes = np.zeros(len(short_idx), np.uint64)
    for i in range(n - 1):
        has_word = sizes[short_idx] > i
        short_hashes[has_word] = (
            short_hashes[has_word] * GOLDEN_GAMMA
            + words[offsets[short_idx[has_word]] + i]
        )
    hashes = np.insert(
        rolling_hash(words, n)[is_valid],
        sizes_to_offsets(counts)[short_idx],
        short_hashes,
    )
    counts[short_idx] = 1
    return mix64(hashes), counts


def to_code_points(texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, each text padded with a space on both sides, and their offsets."""
    padded = pc.binary_join_element_wise(
        "", texts.cast(pa.string()).fill_null(""), "", " "
    )
    data, _ = flatten_bytes(padded)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return code_points, sizes_to_offsets(np.asarray(pc.utf8_length(padded)))


def hash_char_ngrams(
    code_points: np.ndarray, offsets: np.ndarray, n: int, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the character n-grams of all texts as ``bits``-bit hashes, and their count per text."""
    multiplier = np.uint32(GOLDEN_GAMMA >> np.uint64(32))
    is_valid, counts = valid_ngram_mask(offsets, n)
    hashes = rolling_hash(code_points, n, multiplier)[is_valid]
    hashes ^= hashes >> 15
    hashes *= multiplier
    hashes >>= 32 - bits
    return hashes, counts
