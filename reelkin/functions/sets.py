"""Column expressions for set similarity and exact integer arithmetic."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, exact for all 64-bit values."""
    return F.call_function("div", dividend, F.lit(divisor))


def bit_length(value: Column) -> Column:
    """Return the number of bits in a non-negative integer, or 0 for zero."""
    return F.when(value == 0, 0).otherwise(F.length(F.bin(value)))


def power_of_two(exponent: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), exponent.cast("int"))


def pair_count(n: Column) -> Column:
    """Return the number of unordered pairs of n items."""
    return div(n * (n - 1), 2)


def union_size() -> Column:
    """Compute a pair's union size from the ``n_movies1``, ``n_movies2`` and ``n_shared`` columns."""
    return F.col("n_movies1") + F.col("n_movies2") - F.col("n_shared")


def jaccard() -> Column:
    """Compute a pair's Jaccard similarity, or 0 if the union is empty."""
    return F.coalesce(F.try_divide("n_shared", union_size()), F.lit(0.0))


def similarity_bin(step_pct: int) -> Column:
    """Round a pair's similarity percentage down to a multiple of ``step_pct``, using exact arithmetic."""
    return step_pct * div(
        100 * F.col("n_shared"), step_pct * F.greatest(union_size(), F.lit(1))
    )


def as_fraction(threshold: float | Fraction) -> Fraction:
    """Convert a threshold to an exact fraction via its decimal representation, e.g. 0.8 to 4/5."""
    return threshold if isinstance(threshold, Fraction) else Fraction(str(threshold))


def meets_threshold(threshold: float | Fraction) -> Column:
    """Check whether a pair's similarity is at least the threshold, using exact arithmetic."""
    fraction = as_fraction(threshold)
    return F.col("n_shared") * fraction.denominator >= union_size() * fraction.numerator


def max_symmetric_difference(size_sum: Column, threshold: Fraction) -> Column:
    """Return the largest symmetric difference at which two sets of total size ``size_sum`` meet the threshold."""
    p, q = threshold.numerator, threshold.denominator
    return div((q - p) * size_sum, q + p)


def format_id_list(ids: Column | str) -> Column:
    """Format an array of ids as a comma-separated string in ascending order."""
    return F.array_join(F.sort_array(ids).cast("array<string>"), ",")
