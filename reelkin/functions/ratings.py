"""Column expressions for validating ratings, checking relevance and selecting the latest rating."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelkin.defaults import MIN_RELEVANT_RATING
from reelkin.functions.sets import div

# Allowed star ratings.
VALID_RATINGS = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)

_RATING_BITS = 4
_NULL_TIME_SENTINEL = -(2 ** (63 - _RATING_BITS))


def has_ids() -> Column:
    return F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()


def has_valid_rating() -> Column:
    """Check that the rating is between 0.5 and 5 in steps of 0.5. Never evaluates to null."""
    return F.col("rating").isNotNull() & F.col("rating").isin(*VALID_RATINGS)


def is_relevant(threshold: float = MIN_RELEVANT_RATING) -> Column:
    return F.col("rating") >= threshold


def latest_rating() -> Column:
    """Aggregate to the ``rating`` and ``rated_at`` of the latest valid row.

    Null timestamps count as oldest, and ties go to the higher rating.

    The timestamp and rating are packed into one number so that ``max`` can use hash aggregation; a struct would
    force sort aggregation. Only timestamps over 18,000 years from the epoch need the slower decimal encoding.
    """
    micros = F.unix_micros("rated_at")
    rating_code = (F.col("rating") * 2).cast("long")
    n_codes = 2**_RATING_BITS
    fits_long = micros.isNull() | (
        (micros > _NULL_TIME_SENTINEL) & (micros < -_NULL_TIME_SENTINEL)
    )
    max_long = F.max(
        F.when(
            has_valid_rating() & fits_long,
            F.coalesce(micros, F.lit(_NULL_TIME_SENTINEL)) * n_codes + rating_code,
        )
    )
    max_decimal = F.max(
        F.when(
            ~fits_long & has_valid_rating(),
            micros.cast("decimal(19, 0)") * n_codes + rating_code,
        )
    )

    long_micros = F.nullif(
        F.shiftright(max_long, _RATING_BITS), F.lit(_NULL_TIME_SENTINEL)
    )
    decimal_code = F.pmod(max_decimal, F.lit(n_codes))
    use_decimal = max_decimal.isNotNull() & ((max_decimal > 0) | long_micros.isNull())
    return F.struct(
        (
            F.when(use_decimal, decimal_code.cast("long")).otherwise(
                max_long.bitwiseAND(n_codes - 1)
            )
            / 2
        ).alias("rating"),
        F.timestamp_micros(
            F.when(use_decimal, div(max_decimal - decimal_code, n_codes)).otherwise(
                long_micros
            )
        ).alias("rated_at"),
    )
