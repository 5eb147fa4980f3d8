"""The most similar candidates, and the number of all candidates, without listing a crowd's pairs.

A bucket of m users holds m(m-1)/2 candidates, yet a top list needs only k of them. Both results here
are exact.
"""

from __future__ import annotations

from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.defaults import TOP_PAIRS
from reelkin.functions.sets import pairs_among, union_size
from reelkin.operators.buckets import Buckets
from reelkin.operators.lsh import BUCKET, BandIndex
from reelkin.operators.pairs import PAIR, SIZED_PAIR, side
from reelkin.operators.ranking import top_per_group, top_rows
from reelkin.operators.reports import total
from reelkin.operators.set_join import rival_pairs
from reelkin.operators.skew import spread_join
from reelkin.sources.scratch import materialize, measure


def top_pairs(pairs: DataFrame, k: int = TOP_PAIRS) -> DataFrame:
    """The k most similar of any pairs, with ``pos``; ties go to the lower ids."""
    return top_rows(pairs, [-F.col("similarity"), *PAIR], k)


def most_similar(index: BandIndex, k: int = TOP_PAIRS) -> DataFrame:
    """The k most similar candidates as ``pos, user1, user2, n_movies1, n_movies2, similarity``.

    The best pair of users under a pair of leaders is the leaders themselves, so the k best pairs of leaders,
    each with its k + 1 lowest copies, contain the answer. With k identical pairs in hand, nothing needs
    comparing at all.
    """
    histories = index.histories
    scored = histories.identical_pairs()
    if histories.n_identical_pairs < k:
        scored = scored.unionByName(_best_different_leaders(index, k))
    pairs = histories.expand(
        scored.orderBy(-F.col("similarity"), *PAIR).limit(k), lowest=k + 1
    )
    return top_pairs(pairs.select(*SIZED_PAIR, "similarity"), k)


def _best_different_leaders(index: BandIndex, k: int) -> DataFrame:
    """Scored candidates that include the k best.

    The k + 1 lowest ids of each crowded bucket yield a provisional top list, whose last entry is a floor. An
    exact join over the crowded users then finds whatever can beat that floor.
    """
    histories = index.histories
    buckets = index.buckets
    if not buckets.crowded.n_rows:
        return buckets.compare(histories)
    first = top_per_group(buckets.in_crowded, BUCKET, ["user_id"], k + 1)
    cutoffs = measure(first.groupBy(*BUCKET).agg(F.max("user_id").alias("cutoff")))
    kept = buckets.entries.join(cutoffs.for_join, BUCKET, "left").filter(
        "cutoff IS NULL OR user_id <= cutoff"
    )
    thinned = replace(buckets, entries=kept.drop("cutoff"))
    provisional = materialize(top_pairs(thinned.compare(histories, best=k), k))
    last = (
        provisional.filter(F.col("pos") == k)
        .select("n_shared", union_size().alias("n_union"), "user1")
        .first()
    )
    if last is None:
        # Fewer than k pairs: no bucket had more than k + 1 users, so none was left out.
        return provisional.drop("pos")
    crowd = replace(
        histories,
        pieces=materialize(
            histories.pieces.join(buckets.in_crowded, "user_id", "semi")
        ),
    )
    rivals = index.with_shared_bands(
        rival_pairs(crowd, Fraction(last["n_shared"], last["n_union"]), last["user1"])
    )
    return (
        provisional.drop("pos")
        .unionByName(rivals.filter(F.size("bands") > 0).drop("bands"))
        .distinct()
    )


def candidate_counts(index: BandIndex) -> DataFrame:
    """One row: ``n_users`` active users, ``n_pairs`` candidates, and ``n_collisions``, one per shared band."""
    histories = index.histories
    buckets = index.buckets
    per_bucket = buckets.entries.groupBy(*BUCKET).agg(
        pairs_among(F.sum("n_copies")).alias("n_collisions")
    )
    terms = (
        _crowded_pair_counts(buckets)
        if buckets.crowded.n_rows
        else _pair_counts(buckets.meetings())
    )
    return per_bucket.unionByName(terms, allowMissingColumns=True).agg(
        F.lit(histories.n_users).cast("long").alias("n_users"),
        (total("n_pairs") + histories.n_identical_pairs).alias("n_pairs"),
        total("n_collisions").alias("n_collisions"),
    )


def _pair_counts(meetings: DataFrame) -> DataFrame:
    """For each two leaders who meet, the pairs of users that they stand for."""
    weighted = meetings.select(
        *PAIR, (F.col("n_copies1") * F.col("n_copies2")).alias("n_pairs")
    )
    return weighted.distinct().select("n_pairs")


def _crowded_pair_counts(buckets: Buckets) -> DataFrame:
    """Terms that add up to the candidates under different leaders.

    Users who sit in the same crowded buckets are interchangeable there, so they are counted as one heavy
    user. Pairs from small buckets count only if they share no crowded bucket.
    """
    crowd = buckets.in_crowded.groupBy("user_id", "n_copies")
    seats = materialize(
        crowd.agg(F.sort_array(F.collect_list(F.struct(*BUCKET))).alias("seats"))
    )
    alike = materialize(
        seats.groupBy("seats").agg(
            F.min("user_id").alias("user_id"),
            F.sum("n_copies").alias("n_copies"),
            (
                pairs_among(F.sum("n_copies")) - F.sum(pairs_among(F.col("n_copies")))
            ).alias("n_pairs"),
        )
    )
    heavy = alike.select("user_id", "n_copies", F.inline("seats"))
    in_crowds = spread_join(
        side(heavy, 1, *BUCKET), side(heavy, 2, *BUCKET), BUCKET
    ).filter("user1 < user2")
    seated = replace(
        buckets, entries=buckets.entries.join(seats.drop("n_copies"), "user_id", "left")
    )
    elsewhere = seated.meetings().filter(
        ~F.arrays_overlap("seats1", "seats2").eqNullSafe(True)
    )
    return (
        alike.select("n_pairs")
        .union(_pair_counts(in_crowds))
        .union(_pair_counts(elsewhere))
    )
