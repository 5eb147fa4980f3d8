"""Exact Jaccard similarity self-join on word n-grams, using vertical partitioning (Rong et al. 2017).

N-grams are ordered by their 64-bit hashes, and the hash range is partitioned into fragments, which splits every set
into segments. The overlap of two sets is counted per fragment, and the partial overlaps are summed per pair.

Four filters prune candidate pairs without introducing false negatives:

- An n-gram unique to one document contributes to no overlap, and a document with too many of them cannot match.
- Documents with identical sets are deduplicated to one representative.
- Prefix filter: matching sets share one of their rarest n-grams. Sets containing such an n-gram are assigned to the
  neighbourhood of the one with the lowest node id, and a pair is only counted in the first neighbourhood they share.
- Within any hash range, the overlap of two sets is bounded by the smaller of their n-gram counts in that range.

In a small neighbourhood, each fragment is joined separately and an aggregation sums the overlaps. A skewed
neighbourhood is split into tiles that sum their fragments locally and return one row per set, so its pairs are never
materialized as rows.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin import limits
from reelkin.functions.hashing import explode_buckets, hash_bucket
from reelkin.functions.sets import as_fraction, pair_count
from reelkin.llm.corpus import (
    PartitionedCorpus,
    wrap_rows,
    once,
    row_hash,
    shuffles_released,
)
from reelkin.llm.kernels import parcels, shingle_sets
from reelkin.operators.components import lowest_connected
from reelkin.operators.skew import lookup_join
from reelkin.sources.scratch import materialize, materialize_with_stats

SHINGLE_WORDS = 5
THRESHOLD = 0.8
N_FRAGMENTS = 4
# A neighbourhood with more distinct sets than this is treated as skewed.
CROWD_SETS = limits.IntConf("spark.reelkin.llm.crowdSets", 16)
# Min and max sets per block of a skewed neighbourhood. Within these bounds, blocks are sized to keep all tasks busy.
_BLOCK_SETS = 128, 1024
_FINEST_THRESHOLD = 10**6


def cluster_documents(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float | Fraction = THRESHOLD,
    n_fragments: int = N_FRAGMENTS,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    Texts are split on ASCII whitespace, with A-Z lowercased. Each text is represented by its set of distinct shingles,
    or by its whole word sequence if it is shorter than a shingle. Two rows match if the Jaccard similarity of their
    sets is at least the threshold. ``n_links`` is the number of other rows that a row matches, and ``component_id`` is
    the smallest id in its connected component, including its own.

    A null or blank text has an empty set and matches nothing. Texts are never truncated. Every row is a separate
    document, so duplicate rows match each other. Null ids are ignored when choosing ``component_id``. Empty input
    returns an empty result, and other columns are ignored.
    """
    clustered = _assign_components(docs, shingle_words, threshold, n_fragments)
    return clustered.select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float | Fraction = THRESHOLD,
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_documents`` component, preserving all columns."""
    keys = ["id", "row_hash"]
    non_null_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
    duplicates = (
        _assign_components(docs, shingle_words, threshold, N_FRAGMENTS)
        .filter("n_links > 0")
        .withColumn("id", non_null_id)
    )
    keep_flags = duplicates.groupBy(*keys).agg(
        F.bool_or(F.expr("node = first.node")).alias("stays"), F.count("*").alias("n")
    )
    # A retained row with exact duplicates is also removed by the anti join, then a single copy is added back.
    to_remove = materialize_with_stats(
        keep_flags.filter("NOT stays OR n > 1").drop("n"),
        n_repeated=F.count_if("stays"),
    )
    rows = wrap_rows(docs, id=non_null_id, row_hash=row_hash())
    deduplicated = lookup_join(rows, to_remove, keys, "anti").select("row")
    if to_remove.totals["n_repeated"]:
        deduplicated = deduplicated.union(
            lookup_join(rows, to_remove.rows.filter("stays"), keys, "semi")
            .dropDuplicates(keys)
            .select("row")
        )
    return deduplicated.select("row.*")


def _assign_components(
    docs: DataFrame, shingle_words: int, threshold: float | Fraction, n_fragments: int
) -> DataFrame:
    """Return each row as a graph ``node``, with its ``n_links`` and its component's representative (``first``)."""
    rational_threshold = as_fraction(threshold).limit_denominator(_FINEST_THRESHOLD)
    if not 0 < rational_threshold <= 1 or shingle_words < 1 or n_fragments < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and words and fragments must be positive"
        )
    sets = _build_shingle_sets(docs, shingle_words, rational_threshold, n_fragments)
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("is_nameless"), "doc_id", "row_hash", "node"
    )
    distinct_sets = materialize(
        sets.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("node").alias("node"),
            F.count("*").alias("n_copies"),
            F.min(sort_key).alias("first"),
        )
    )
    edges = _find_edges(
        sets, distinct_sets.select("node", "n_copies"), rational_threshold, n_fragments
    )

    roots = lowest_connected(edges.select("node", "other"))
    set_components = materialize(
        distinct_sets.join(
            edges.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .join(roots, "node", "left")
        .select(
            "digest",
            "first",
            F.coalesce("root", "node").alias("root"),
            (F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1).alias("n_links"),
        )
    )
    # Materialize the inputs of joins on potentially hot keys so that Spark can split skewed partitions.
    representatives = materialize(
        set_components.groupBy("root").agg(F.min("first").alias("first"))
    )
    assignments = materialize(
        set_components.drop("first").join(representatives, "root").drop("root")
    )
    rows = sets.drop("prefix", "segments", "profile")
    singletons = rows.filter("digest IS NULL").withColumns(
        {"n_links": F.lit(0).cast("long"), "first": sort_key}
    )
    return rows.join(assignments, "digest").unionByName(singletons)


def _build_shingle_sets(
    docs: DataFrame, n_words: int, threshold: Fraction, n_fragments: int
) -> DataFrame:
    corpus = PartitionedCorpus.of(docs)
    list_ngrams = partial(
        shingle_sets.list_ngrams, n_words=n_words, n_parts=corpus.n_parts(2)
    )
    ngrams = corpus.apply(list_ngrams, shingle_sets.NGRAMS_SCHEMA)
    frequency_levels = ngrams.groupBy("part").applyInArrow(
        shingle_sets.rate_ngrams, parcels.RESPONSES_SCHEMA
    )
    describe_sets = partial(
        shingle_sets.describe_sets,
        n_words=n_words,
        threshold=threshold,
        n_fragments=n_fragments,
    )
    with shuffles_released(docs.sparkSession):
        return materialize(
            corpus.apply_with(frequency_levels, describe_sets, shingle_sets.SETS_SCHEMA)
        )


def _assign_neighbourhoods(sets: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Return each distinct set's neighbourhoods as ``seats``, a sorted array of ``leader`` and ``n_blocks`` structs.

    ``n_blocks`` is 0 unless the neighbourhood is skewed.
    """
    spark = sets.sparkSession
    prefixes = sets.filter("digest IS NOT NULL").join(distinct_sets, "node")
    postings = prefixes.select(
        "node", "n_copies", "n_shingles", F.explode("prefix").alias("ngram")
    )
    ngram_stats = postings.groupBy("ngram").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    leaders = materialize(ngram_stats.filter("n > 1").drop("n"))
    members = materialize(postings.join(leaders, "ngram").drop("ngram").distinct())

    n_sets, (min_block_size, max_block_size) = F.count("*"), _BLOCK_SETS
    n_blocks = F.greatest(
        F.least(
            F.ceil(n_sets / min_block_size),
            F.lit(math.isqrt(2 * limits.get_shuffle_partitions(spark))),
        ),
        F.ceil(n_sets / max_block_size),
        F.least(
            F.ceil(4 * F.sum("n_shingles") / limits.MAX_TASK_VALUES.of(spark)), n_sets
        ),
    )
    n_blocks = F.when(n_sets > CROWD_SETS.of(spark), n_blocks).otherwise(0).cast("int")
    block_counts = materialize(
        members.groupBy("leader").agg(n_blocks.alias("n_blocks"))
    )
    memberships = F.sort_array(F.collect_list(F.struct("leader", "n_blocks")))
    by_set = members.join(block_counts, "leader").groupBy("node")
    return by_set.agg(F.max("n_copies").alias("n_copies"), memberships.alias("seats"))


def _find_edges(
    sets: DataFrame, distinct_sets: DataFrame, threshold: Fraction, n_fragments: int
) -> DataFrame:
    """Return materialized ``node, other, n_links`` edges that preserve connectivity and each set's match count."""
    with shuffles_released(sets.sparkSession):
        memberships = materialize(_assign_neighbourhoods(sets, distinct_sets))
        earlier_leaders = F.slice("seats.leader", 1, F.col("place")).alias("earlier")
        members = memberships.select("*", F.posexplode("seats").alias("place", "seat"))
        members = members.select("node", "n_copies", "seat.*", earlier_leaders)
        eligible_sets = sets.filter("digest IS NOT NULL")
        profiles, segments = (
            eligible_sets.select("node", "n_shingles", name)
            for name in ("profile", "segments")
        )
        candidates = _add_candidate_partners(
            members.filter("n_blocks = 0").join(profiles, "node"), threshold
        )
        small_edges = _join_small_neighbourhoods(
            materialize(candidates).join(segments, "node"), threshold
        )
        skewed_edges = _join_skewed_neighbourhoods(
            members.filter("n_blocks > 0").join(segments, "node"),
            threshold,
            n_fragments,
        )
        # Materialize separately so that the tile computation runs in its own stage.
        return materialize(small_edges).unionByName(materialize(skewed_edges))


def _meets_threshold(
    overlap: Column, first: str, second: str, threshold: Fraction
) -> Column:
    """Check whether two sets with the given overlap meet the Jaccard threshold, using exact integer arithmetic."""
    union_size = F.col(f"{first}.n_shingles") + F.col(f"{second}.n_shingles") - overlap
    return overlap * threshold.denominator >= union_size * threshold.numerator


def _add_candidate_partners(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the members of small neighbourhoods whose profiles allow a match, with their candidate ``partners``.

    This prunes most false positives before any segments are shuffled.
    """
    max_overlap = F.expr(
        "aggregate(zip_with(a.profile, b.profile, (m, n) -> least(m, n)), 0L, (total, n) -> total + n)"
    )
    return (
        members.alias("a")
        .join(members.alias("b"), "leader")
        .filter("a.node != b.node AND NOT arrays_overlap(a.earlier, b.earlier)")
        .filter(
            once(
                max_overlap,
                lambda overlap: _meets_threshold(overlap, "a", "b", threshold),
            )
        )
        .groupBy("leader", "a.node", "a.n_copies")
        .agg(F.collect_list("b.node").alias("partners"))
    )


def _join_small_neighbourhoods(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Self-join each fragment of each neighbourhood, and sum the partial overlaps per pair."""
    set_info = F.struct("node", "n_shingles", "n_copies").alias("set")
    segments = members.select(
        "leader",
        set_info,
        "partners",
        F.posexplode("segments").alias("fragment", "ngrams"),
    )
    overlaps = (
        segments.alias("a")
        .join(segments.alias("b"), ["leader", "fragment"])
        # Checking both sides keeps their projections identical, so Spark can reuse a single shuffle.
        .filter(
            "array_contains(a.partners, b.set.node) AND array_contains(b.partners, a.set.node)"
        )
        .filter("a.set.node < b.set.node")
        .groupBy(F.col("a.set").alias("x"), F.col("b.set").alias("y"))
        .agg(F.sum(F.size(F.array_intersect("a.ngrams", "b.ngrams"))).alias("overlap"))
    )
    symmetric_edges = (
        F.struct(
            F.col(f"{src}.node"),
            F.col(f"{dst}.node").alias("other"),
            F.col(f"{dst}.n_copies").alias("n_links"),
        )
        for src, dst in ("xy", "yx")
    )
    return overlaps.filter(
        _meets_threshold(F.col("overlap"), "x", "y", threshold)
    ).select(F.inline(F.array(*symmetric_edges)))


def _join_skewed_neighbourhoods(
    members: DataFrame, threshold: Fraction, n_fragments: int
) -> DataFrame:
    """Split each skewed neighbourhood into blocks, and join each pair of blocks as one tile."""
    n_partitions = limits.get_shuffle_partitions(members.sparkSession)
    tile_index = pair_count(F.col("high_block").cast("long") + 1) + F.col("low_block")
    partitioned = (
        members.withColumn("block", hash_bucket(F.col("n_blocks"), "node"))
        .withColumn("partner", explode_buckets(F.col("n_blocks")))
        .withColumns(
            {
                "low_block": F.least("block", "partner"),
                "high_block": F.greatest("block", "partner"),
            }
        )
        # Assign each neighbourhood's tiles to tasks round-robin, which balances load better than hashing.
        .withColumn(
            "task",
            ((hash_bucket(n_partitions, "leader") + tile_index) % n_partitions).cast(
                "int"
            ),
        )
        .repartitionById(n_partitions, "task")
    )
    join_tile = partial(
        shingle_sets.link_tile, threshold=threshold, n_fragments=n_fragments
    )
    tiles = partitioned.groupBy("task", "leader", "low_block", "high_block")
    return tiles.applyInArrow(lambda rows: join_tile(rows), shingle_sets.EDGES_SCHEMA)
