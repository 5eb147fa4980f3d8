"""Exact set-similarity joins that find all history pairs at or above a threshold without a cross join.

Both joins use prefix filtering (Chaudhuri et al. 2006). Each history is a set of tokens sorted by ascending global
frequency. If a match may lack at most d of those tokens, it must share one of the first d + 1. Only that prefix
is indexed, so very frequent tokens do not generate candidate pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.functions.hashing import hash_bucket
from reelkin.functions.sets import (
    max_symmetric_difference,
    as_fraction,
    bit_length,
    div,
    power_of_two,
)
from reelkin.operators.buckets import Buckets, add_parity_bitmaps
from reelkin.operators.histories import UserHistories
from reelkin.operators.ranking import SkewAwareGroups
from reelkin.operators.skew import lookup_join
from reelkin.sources.scratch import materialize


def _rank_tokens_by_rarity(tokens: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Rank tokens by ascending frequency within each user and group, then drop those unique to one user."""
    tokens = materialize(tokens)
    shared_token_counts = (
        tokens.groupBy(*group_keys, "token")
        .agg(F.count("*").alias("n_holders"))
        .filter("n_holders > 1")
    )
    with_counts = lookup_join(
        tokens, shared_token_counts, [*group_keys, "token"], "left"
    )
    ranked = SkewAwareGroups.of(with_counts, ["user_id"]).numbered(
        ["user_id", *group_keys], ["n_holders", "token"]
    )
    return ranked.filter(F.col("n_holders").isNotNull())


def find_similar_pairs(histories: UserHistories, threshold: float) -> DataFrame:
    """Return all scored pairs of representative users with similarity at or above ``threshold``, which must exceed 0."""
    return (
        build_similarity_buckets(histories, threshold)
        .compare(histories, threshold)
        .unionByName(histories.identical_pairs())
    )


def build_similarity_buckets(
    histories: UserHistories, threshold: float | Fraction
) -> Buckets:
    """Bucket representative users so that every pair with similarity at or above ``threshold`` shares a bucket.

    Single movies are not selective tokens when users far outnumber movies, since even the rarest has many
    raters. Instead, the catalog is hash-partitioned and each token is a hash of a user's movies in one partition
    (Arasu et al. 2006). A differing movie changes only one token, and there are more partitions than allowed
    differences. The partition count depends on history size, so a pair is matched in the power-of-two size class
    of its longer history.
    """
    min_similarity = as_fraction(threshold)
    if not 0 < min_similarity <= 1:
        raise ValueError("The similarity threshold must be above 0 and at most 1.")
    n_movies = F.col("n_movies")
    max_match_size = div(
        n_movies * min_similarity.denominator, min_similarity.numerator
    )
    size_classes = F.sequence(bit_length(n_movies), bit_length(max_match_size))
    max_class_size = power_of_two(F.col("size_class")) - 1

    # A null sentinel adds a token shared by all users, to cover histories that hash to very few partitions.
    movies = F.when(
        F.col("piece") == 0, F.array_append("movies", F.lit(None))
    ).otherwise(F.col("movies"))
    tokens = (
        histories.distinct.withColumn("size_class", F.explode(size_classes))
        .withColumn(
            "n_parts",
            div(3 * max_symmetric_difference(2 * max_class_size, min_similarity), 2)
            + 1,
        )
        .withColumn("movie_id", F.explode(movies))
        .withColumn(
            "part",
            F.when(
                F.col("movie_id").isNotNull(), hash_bucket(F.col("n_parts"), "movie_id")
            ),
        )
        .groupBy("user_id", "n_movies", "size_class", "part")
        .agg(F.bit_xor(F.xxhash64(F.lit("token"), "movie_id")).alias("token"))
    )
    max_missing_tokens = max_symmetric_difference(
        n_movies + F.least(max_match_size, max_class_size), min_similarity
    )
    prefixes = _rank_tokens_by_rarity(tokens.drop("part"), ["size_class"]).filter(
        F.col("row_num") <= max_missing_tokens + 1
    )
    entries = add_parity_bitmaps(
        prefixes.select("user_id", "n_movies", "size_class", "token"),
        histories.distinct,
    )
    return Buckets.of(entries, ["size_class", "token"])


def find_pairs_above_floor(
    histories: UserHistories, min_similarity: Fraction, last_user: int
) -> DataFrame:
    """Return scored pairs that include all above ``min_similarity``, and all at it with a user ID up to ``last_user``.

    This join targets near-duplicates, whose common movies are not selective. With single movies as tokens, a
    history's prefix holds the few movies that distinguish it, so near-duplicates that only tie the threshold are
    not compared. The shorter history of a pair lacks at most half of the differing movies, so it probes with a
    shorter prefix (Xiao et al. 2008).
    """
    p = min_similarity.numerator
    q = min_similarity.denominator
    n_movies = F.col("n_movies")
    token_index = F.col("row_num") - 1
    tokens = histories.distinct.select(
        "user_id", "n_movies", F.explode("movies").alias("token")
    )
    ranked = materialize(
        _rank_tokens_by_rarity(tokens, []).filter(token_index * q <= n_movies * (q - p))
    )

    def join_on_prefixes(prefixes: DataFrame, is_probe: Column) -> DataFrame:
        entries = prefixes.select(
            "user_id", "n_movies", "token", is_probe.alias("probe")
        )
        return Buckets.of(
            add_parity_bitmaps(entries, histories.distinct), ["token"]
        ).compare(histories, min_similarity)

    pairs_above = join_on_prefixes(
        ranked.filter(token_index * q < n_movies * (q - p)),
        token_index * (q + p) < n_movies * (q - p),
    )
    return pairs_above.unionByName(
        join_on_prefixes(ranked, F.col("user_id") <= last_user)
    ).distinct()
