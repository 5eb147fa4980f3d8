"""Customer segmentation by connected components of near-duplicate histories, or by clustering latent factors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.defaults import MIN_MOVIES, NEAR_DUPLICATE_SIMILARITY
from reelkin.functions.vectors import unit_vector
from reelkin.kernels import user_tiles
from reelkin.operators import als
from reelkin.operators.components import lowest_connected
from reelkin.operators.histories import UserHistories
from reelkin.operators.lsh import BandIndex
from reelkin.operators.pairs import PAIR_KEYS, symmetrize_pairs
from reelkin.operators.skew import lookup_join
from reelkin.sources.scratch import materialize

DEFAULT_TASTE_SEGMENTS = 10
TASTE_MODEL_PARAMS = als.Params(rank=16, reg=0.1, iterations=6, nonnegative=False)
_EDGES_SCHEMA = "user1 long, user2 long, n_partners long"


def build_twin_edges(
    index: BandIndex, threshold: float = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Build edges between representative users that preserve the connectivity of the twin (near-duplicate) graph.

    Summing ``n_partners`` per ``user1`` gives that user's twin count. Each tile of a hot bucket emits a spanning
    forest instead of all its pairs.
    """
    histories = index.histories
    buckets = index.buckets
    pairs = buckets.compare_small(histories, threshold).unionByName(
        histories.identical_pairs()
    )
    n_partners = F.col("n_copies2") - (F.col("user1") == F.col("user2")).cast("long")
    edges = symmetrize_pairs(pairs).select(*PAIR_KEYS, n_partners.alias("n_partners"))
    if buckets.crowded.n_rows:
        edges = edges.union(
            buckets.reduce_tiles(
                histories.distinct, threshold, user_tiles.forest, _EDGES_SCHEMA
            )
        )
    return edges


def twin_segments(
    index: BandIndex, threshold: float = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Return the segment (connected component) and ``n_twins`` of each user with at least one near-duplicate."""
    edges = materialize(build_twin_edges(index, threshold))
    degrees = edges.groupBy(F.col("user1").alias("user_id")).agg(
        F.sum("n_partners").alias("n_twins")
    )
    representatives = degrees.join(index.histories.members, "user_id").select(
        "leader", "n_copies", "n_twins"
    )
    components = lowest_connected(edges.select(*PAIR_KEYS)).toDF("leader", "root")
    labeled = representatives.join(components, "leader", "left").withColumn(
        "label", F.coalesce("root", "leader")
    )
    return _expand_segments_to_members(index.histories, labeled).select(
        "user_id", "segment_id", "segment_size", "n_twins"
    )


def merge_accounts(cleaned_ratings: DataFrame, owners: DataFrame) -> DataFrame:
    """Reassign the cleaned ratings of each ``user_id`` in ``owners`` to its ``owner_id`` and deduplicate by movie.

    The latest rating is kept, with ties broken by highest rating, then lowest account ID. ``source_user_id`` is the
    account it came from, and ``n_accounts`` counts the owner's accounts that rated the movie.
    """
    with_owners = lookup_join(
        cleaned_ratings, owners.select("user_id", "owner_id"), ["user_id"], "left"
    )
    latest_rating = F.max(
        F.struct(
            "rated_at",
            "rating",
            F.bitwise_not("user_id"),
            F.col("user_id").alias("source_user_id"),
        )
    )
    merged = with_owners.groupBy(
        F.coalesce("owner_id", "user_id").alias("owner"), "movie_id"
    ).agg(latest_rating.alias("standing"), F.count("*").alias("n_accounts"))
    return merged.selectExpr(
        "owner AS user_id",
        "movie_id",
        "standing.rating",
        "standing.rated_at",
        "standing.source_user_id",
        "n_accounts",
    )


def cluster_users_by_taste(
    ratings: DataFrame,
    n_segments: int = DEFAULT_TASTE_SEGMENTS,
    min_movies: int = MIN_MOVIES,
    params: als.Params = TASTE_MODEL_PARAMS,
) -> DataFrame:
    """Cluster active users into at most ``n_segments`` segments of similar taste.

    ALS factors are learned from user-movie interactions and normalized before k-means, so history length has no
    effect. Histories are deduplicated first, so large groups of duplicate accounts cannot bias the model.
    """
    histories = UserHistories.of(ratings, min_movies)
    interactions = histories.distinct.select(
        "user_id", F.explode("movies").alias("movie_id"), F.lit(3.0).alias("rating")
    )
    embeddings = (
        als.fit(interactions, params)
        .users.select("user_id", unit_vector("factors"))
        .toDF("leader", "taste")
    )
    if histories.n_users:
        k_means = KMeans(
            k=n_segments, featuresCol="taste", predictionCol="label", seed=params.seed
        )
        clustered = k_means.fit(embeddings).transform(embeddings)
    else:
        clustered = embeddings.withColumn("label", F.lit(0))
    representatives = histories.members.filter("user_id = leader").select(
        "leader", "n_copies"
    )
    segmented = _expand_segments_to_members(
        histories, representatives.join(clustered.select("leader", "label"), "leader")
    )
    return segmented.select("user_id", "n_movies", "segment_id", "segment_size")


def _expand_segments_to_members(
    histories: UserHistories, labeled_representatives: DataFrame
) -> DataFrame:
    """Compute each label's segment ID (its lowest user ID) and size, and join both to all represented users."""
    representatives = materialize(labeled_representatives)
    segments = representatives.groupBy("label").agg(
        F.min("leader").alias("segment_id"), F.sum("n_copies").alias("segment_size")
    )
    return lookup_join(
        histories.members,
        lookup_join(representatives.drop("n_copies"), segments, ["label"]),
        ["leader"],
    )
