"""Bottom-k sketches of word shingles (Broder 1997; Beyer et al. 2007), in built-in functions only.

A sketch is the ascending array of the k smallest distinct 63-bit hashes of a text's shingles. Sketches merge into
the sketch of the union of their sets. Every estimate is exact while the sets involved have fewer than k shingles
between them, and has a relative error of about 1 / sqrt(k) beyond that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.llm.corpus import once, select_texts, sanitize_text
from reelkin.operators.ranking import select_top_k_per_group

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
_HASH_RANGE = float(2**63)
_HEX_DIGITS = 16


def sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """The sketch of a whole text, whatever its length; letter case and the kind of white space do not count.

    A text with fewer words than a shingle is one shingle. A null or blank text has the empty sketch.
    """
    if k < 2 or shingle_words < 1:
        raise ValueError(
            "A sketch needs two hashes or more, and a shingle at least one word"
        )

    def hashes(words: Column) -> Column:
        def shingle(start: Column) -> Column:
            # Words are fetched one by one, because a slice copies the whole array each time.
            return F.shiftrightunsigned(
                F.xxhash64(*(F.get(words, start + i) for i in range(shingle_words))), 1
            )

        each = F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))),
            shingle,
        )
        return F.when(F.size(words) > 0, each).otherwise(F.array().cast("array<long>"))

    return _bottom_k(
        once(F.array_remove(F.split(F.lower(sanitize_text(text)), r"\s"), ""), hashes),
        k,
    )


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def merge(first: Column, second: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of the union of two sketched sets."""
    return _bottom_k(F.concat(first, second), k)


def estimate_distinct_count(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """The estimated number of distinct shingles."""
    return F.when(F.size(hashes) < k, F.size(hashes)).otherwise(
        (k - 1) * _HASH_RANGE / F.get(hashes, k - 1)
    )


def estimate_jaccard(first: Column, second: Column, k: int = SKETCH_SIZE) -> Column:
    """The estimated Jaccard similarity: the share of the merged sketch that both have. 1 for two empty sets."""

    def share(union: Column) -> Column:
        shared = F.array_intersect(F.array_intersect(first, second), union)
        return F.coalesce(F.try_divide(F.size(shared), F.size(union)), F.lit(1.0))

    return once(merge(first, second, k), share)


def containment(part: Column, whole: Column, k: int = SKETCH_SIZE) -> Column:
    """The estimated share of the first set that is in the second; 1 if the first is empty.

    Only hashes up to the second sketch's last can be judged. Null if there are none, as happens when the second
    set is some k times the size of the first.
    """
    judged = F.filter(
        part, lambda value: (F.size(whole) < k) | (value <= F.get(whole, k - 1))
    )
    share = F.try_divide(F.size(F.array_intersect(part, whole)), F.size(judged))
    return F.when(F.size(part) == 0, 1.0).otherwise(share)


def sketch_to_hex(hashes: Column) -> Column:
    """A sketch as one string, of 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda value: F.lpad(F.hex(value), _HEX_DIGITS, "0")),
            "",
        )
    )


def sketch_from_hex(text: Column) -> Column:
    """The reverse of ``to_text``."""
    digits = F.regexp_extract_all(text, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    return F.transform(digits, lambda value: F.conv(value, 16, 10).cast("long"))


def compute_sketches(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Every row's ``doc_id``, ``sketch`` and estimated ``n_shingles``, without a shuffle.

    Rows are treated one by one, so null ids and repeated rows pass through, and equal texts get equal sketches.
    No rows give no rows, and other columns are ignored.
    """
    sketches = select_texts(docs).select(
        "doc_id", sketch("text", k, shingle_words).alias("sketch")
    )
    return sketches.withColumn(
        "n_shingles", estimate_distinct_count(F.col("sketch"), k)
    )


def merge_sketches(
    parts: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the ``sketch`` of all parts of a group, such as the chapters of a book or the documents of a source.

    Returns the keys, ``sketch`` and ``n_shingles``. Null is a key like any other, and a null sketch is an empty
    one. A task passes on k hashes per group at most, so a group may be of any size.
    """
    group = F.struct(*keys).alias("group")
    hashes = parts.select(group, F.explode_outer("sketch").alias("hash")).distinct()
    lowest = select_top_k_per_group(
        hashes, ["group"], [F.col("hash").isNull(), "hash"], k
    )
    merged = lowest.groupBy("group").agg(
        F.sort_array(F.collect_list("hash")).alias("sketch")
    )
    return merged.select(
        "group.*",
        "sketch",
        estimate_distinct_count(F.col("sketch"), k).alias("n_shingles"),
    )
