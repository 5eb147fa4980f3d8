"""Reports for tuning LSH banding.

To avoid enumerating every pair, duplicate histories are counted by weight and oversized buckets are
aggregated per tile.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin.defaults import HIGH_SIMILARITY, MIN_MOVIES
from reelkin.functions.sets import as_fraction, meets_threshold
from reelkin.kernels import user_tiles
from reelkin.operators.buckets import Buckets
from reelkin.operators.histories import UserHistories, user_pair_count
from reelkin.operators.lsh import BUCKET_KEYS, BandIndex
from reelkin.operators.minhash import HashFamily
from reelkin.operators.pairs import side
from reelkin.operators.reports import group_by_grid, total
from reelkin.operators.set_join import build_similarity_buckets

BAND_WIDTHS = (8, 16, 32)
_PAIR_COUNTS_SCHEMA = "banding long, n_bands long, level long, n_pairs long"


def count_pairs_by_banding(
    index: BandIndex,
    buckets: Buckets,
    min_similarity: Fraction,
    cutoffs: Sequence[Fraction],
    spans: Sequence[int] = (1,),
) -> DataFrame:
    """Return partial counts (``n_pairs``) of the user pairs that share a bucket and reach ``min_similarity``.

    Each ``banding`` merges a span of consecutive index bands into one wider band. Counts are broken down by
    ``n_bands``, the number of matching bands in that banding, and ``level``, the number of cutoffs reached.
    """
    histories = index.histories
    band_keys = _compute_band_keys(index, spans)
    pairs = buckets.compare_small(histories, min_similarity).unionByName(
        histories.identical_pairs()
    )
    n_bands = F.zip_with(
        "bandings1",
        "bandings2",
        lambda left, right: F.size(F.array_intersect(left, right)),
    )
    partial_counts = (
        pairs.join(side(band_keys, 1), "user1")
        .join(side(band_keys, 2), "user2")
        .select(
            F.posexplode(n_bands).alias("banding", "n_bands"),
            sum(
                (meets_threshold(cutoff).cast("long") for cutoff in cutoffs), F.lit(0)
            ).alias("level"),
            user_pair_count().alias("n_pairs"),
        )
    )
    if buckets.crowded.n_rows:
        first_chunk_bandings = F.transform(
            "bandings", lambda bands: F.filter(bands, lambda _: F.col("piece") == 0)
        )
        history_chunks = histories.distinct.join(band_keys, "user_id").withColumn(
            "bandings", first_chunk_bandings
        )
        count_tile_pairs = partial(
            user_tiles.tally, cutoffs=cutoffs, n_bandings=len(spans)
        )
        partial_counts = partial_counts.union(
            buckets.reduce_tiles(
                history_chunks, min_similarity, count_tile_pairs, _PAIR_COUNTS_SCHEMA
            )
        )
    return partial_counts


def _compute_band_keys(index: BandIndex, spans: Sequence[int]) -> DataFrame:
    """Compute ``bandings`` per representative user: for each span, one key per ``span`` consecutive index bands."""

    def build_span_keys(span: int) -> Column:
        sliding_hashes = F.transform(
            "narrow", lambda _, i: F.xxhash64(F.slice("narrow", i + 1, span))
        )
        return F.filter(sliding_hashes, lambda _, i: i % span == 0)

    entries = index.buckets.entries.select(
        "user_id", F.struct(*BUCKET_KEYS).alias("entry")
    )
    representatives = entries.unionByName(
        index.histories.distinct.select("user_id"), allowMissingColumns=True
    )
    user_bands = representatives.groupBy("user_id").agg(
        F.sort_array(F.collect_list("entry")).alias("narrow")
    )
    return user_bands.select(
        "user_id", F.array(*map(build_span_keys, spans)).alias("bandings")
    )


def _build_shared_index(
    ratings: DataFrame | UserHistories,
    family: HashFamily,
    widths: Sequence[int],
    min_movies: int,
) -> tuple[BandIndex, list[int], Column]:
    """Return one index for all widths, each width's span, and an expression mapping ``banding`` to ``band_width``.

    The index's band width is the greatest common divisor of the widths. A pair matches on a wide band if and only if
    it matches on all the narrow bands within it.
    """
    widths, base_width = sorted(set(widths)), math.gcd(*widths)
    band_width = F.get(F.lit(widths), F.col("banding").cast("int")).cast("long")
    return (
        BandIndex.of(ratings, family.rebanded(base_width), min_movies),
        [width // base_width for width in widths],
        band_width,
    )


def sweep_band_widths(
    ratings: DataFrame,
    family: HashFamily,
    widths: Sequence[int] = BAND_WIDTHS,
    threshold: float = HIGH_SIMILARITY,
    min_movies: int = MIN_MOVIES,
) -> DataFrame:
    """Count the collisions, distinct candidate pairs and candidates that reach ``threshold`` for each band width."""
    index, spans, band_width = _build_shared_index(ratings, family, widths, min_movies)
    partial_counts = count_pairs_by_banding(
        index, index.buckets, Fraction(0), [as_fraction(threshold)], spans
    ).filter("n_bands > 0")
    return group_by_grid(
        partial_counts.withColumn("band_width", band_width), band_width=widths
    ).agg(
        F.lit(index.histories.n_users).cast("long").alias("n_users"),
        total(F.col("n_pairs") * F.col("n_bands")).alias("n_collisions"),
        total("n_pairs").alias("n_pairs"),
        total(F.col("n_pairs") * F.col("level")).alias("n_close"),
    )


def _recall_aggregates() -> list[Column]:
    return [
        total("n_pairs").alias("n_pairs"),
        total(F.when(F.col("n_bands") > 0, F.col("n_pairs"))).alias("n_found"),
    ]


def build_recall_report(
    index: BandIndex, min_pct: int = 80, step_pct: int = 5
) -> DataFrame:
    """Return the total number of pairs and the LSH recall at each similarity level."""
    levels = range(min_pct, 101, step_pct)
    min_similarity, *cutoffs = (Fraction(level, 100) for level in levels)
    partial_counts = count_pairs_by_banding(
        index,
        build_similarity_buckets(index.histories, min_similarity),
        min_similarity,
        cutoffs,
    )
    by_level = group_by_grid(
        partial_counts.withColumn("level_pct", min_pct + step_pct * F.col("level")),
        level_pct=levels,
    )
    return by_level.agg(*_recall_aggregates()).withColumn(
        "recall", F.try_divide("n_found", "n_pairs")
    )


def compute_recall_by_width(
    ratings: DataFrame | UserHistories,
    family: HashFamily,
    widths: Sequence[int],
    threshold: float = HIGH_SIMILARITY,
    min_movies: int = MIN_MOVIES,
) -> DataFrame:
    """Return the number of pairs that reach ``threshold`` and their LSH recall (1 if none) for each band width."""
    index, spans, band_width = _build_shared_index(ratings, family, widths, min_movies)
    partial_counts = count_pairs_by_banding(
        index,
        build_similarity_buckets(index.histories, threshold),
        as_fraction(threshold),
        [],
        spans,
    )
    counts = group_by_grid(
        partial_counts.withColumn("band_width", band_width), band_width=widths
    ).agg(*_recall_aggregates())
    return counts.withColumn(
        "recall", F.coalesce(F.try_divide("n_found", "n_pairs"), F.lit(1.0))
    )
