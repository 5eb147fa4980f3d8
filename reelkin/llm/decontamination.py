"""Detect benchmark contamination with a prefix-filtered set similarity join (Chaudhuri et al. 2006; Xiao et al. 2008).

Each window of a benchmark item is represented as a set of shingles with their positions in the window. The first pass
counts those shingles across the corpus and orders them by ascending frequency. A document span can only reach the
containment threshold if it has one of the window's first few shingles in that order, so the second pass joins the
documents against those prefixes only. Length and positional filters prune the candidates, and the rest are verified by
computing exact containment over a span of the window's length. Words are compared by their 64-bit hashes.

For a small benchmark, the index is shipped to every task and the corpus is not shuffled. A larger benchmark is
windowed, ranked and joined as a DataFrame, and each corpus partition (``pack``) receives only the windows whose
prefixes match one of its shingles.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkin import limits
from reelkin.functions.hashing import explode_buckets, hash_bucket
from reelkin.functions.sets import as_fraction
from reelkin.llm.corpus import (
    SPANS_TYPE,
    PartitionedCorpus,
    make_arrow_udf,
    wrap_rows,
    select_texts,
)
from reelkin.llm.kernels.window_index import (
    PrefixIndex,
    Vocabulary,
    check_windows,
    count_shingles,
    build_windows,
    find_hits,
    list_windows,
)
from reelkin.operators.skew import lookup_join, spread_join
from reelkin.sources.scratch import materialize

# Maximum size of the benchmark text, in bytes, for which a single index is shipped to every task.
MAX_BENCHMARK_BYTES = limits.IntConf("spark.reelkin.llm.benchmarkBytes", 4 * 2**20)
_ITEM_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class OverlapParams:
    """Match criteria: window and shingle sizes in words, and the fraction of shingles that must match in position."""

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0

    def __post_init__(self):
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                f"Words must be positive, and the containment above 0 and at most 1: {self}"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapParams = OverlapParams()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, the matched word ``spans`` (end exclusive) and ``item_ids`` per row.

    The benchmark must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. A non-empty item shorter than a window is treated as a single window. A word
    counts as a hit if it falls within a match of any window.

    Null and empty texts have no words, and texts are never truncated. Documents with null ids and duplicate rows are
    preserved. A window shared by several items matches all of them. Duplicate items are listed once, and an item with
    a null id produces hits but is omitted from ``item_ids``. An empty benchmark matches nothing, empty input returns
    an empty result, and other columns are ignored.
    """
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    item_ids = F.sort_array(F.array_distinct(F.array_compact("item_ids")))
    hits = _add_matches(select_texts(docs), benchmark, overlap)
    return hits.select(
        "row.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        "spans",
        item_ids.alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapParams = OverlapParams()
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, preserving all columns."""
    return (
        _add_matches(docs, benchmark, overlap)
        .filter(F.size("spans") == 0)
        .select("row.*")
    )


def _add_matches(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapParams
) -> DataFrame:
    """Return each input row as a ``row`` struct, along with ``n_words``, ``spans`` and ``item_ids``."""
    texts = select_texts(docs).select("text")
    items = benchmark.select("item_id", "text").filter(F.length("text") > 0)
    id_type = items.schema["item_id"].dataType.simpleString()
    hits_schema = f"n_words long, spans {SPANS_TYPE}, item_ids array<{id_type}>"
    n_bytes = (
        items.agg(F.sum(F.octet_length("text") + _ITEM_OVERHEAD_BYTES)).first()[0] or 0
    )

    def search_docs(indexes: list[PrefixIndex], indexed_items: pa.Table) -> DataFrame:
        search_udf = make_arrow_udf(
            partial(
                find_hits,
                indexes=indexes,
                item_ids=indexed_items["item_id"].combine_chunks(),
            ),
            hits_schema,
        )
        return wrap_rows(
            docs, digest=F.sha2("text", 256), hits=search_udf("text")
        ).select("row", "digest", "salt", "hits.*")

    if n_bytes <= MAX_BENCHMARK_BYTES.of(docs.sparkSession):
        items_table = items.distinct().toArrow()
        return search_docs(
            _build_prefix_indexes(texts, items_table, overlap), items_table
        )

    window_fn = partial(
        list_windows,
        window_words=overlap.window_words,
        shingle_words=overlap.shingle_words,
    )
    partitioned_items = items.distinct().repartition(
        limits.get_shuffle_partitions(docs.sparkSession), "item_id", "text"
    )
    windows = partitioned_items.mapInArrow(
        window_fn, f"n_words long, shingles array<long>, item_id {id_type}"
    )
    windows = materialize(
        windows.withColumn("window", F.xxhash64("n_words", "shingles"))
    )
    corpus = PartitionedCorpus.of(docs)
    matches = _verify_candidates(
        corpus, _find_candidates(corpus, windows, overlap), overlap, hits_schema
    )
    # With no indexes, the search only counts words.
    rows = lookup_join(
        search_docs([], items.limit(0).toArrow()), matches, ["digest"], "left"
    )
    return rows.select(
        "row",
        "n_words",
        *(F.coalesce(f"found.{c}", c).alias(c) for c in ("spans", "item_ids")),
    )


def _build_prefix_indexes(
    texts: DataFrame, items: pa.Table, overlap: OverlapParams
) -> list[PrefixIndex]:
    """Index the windows of a small benchmark by the shingles that are least frequent in the corpus."""
    windows_by_length = build_windows(
        items["text"], overlap.window_words, overlap.shingle_words
    )
    vocabulary = Vocabulary.of(windows_by_length)
    totals = (
        texts.mapInArrow(vocabulary.count, "shingle long, n long")
        .groupBy("shingle")
        .sum("n")
        .toArrow()
    )
    counts = np.bincount(
        *map(np.asarray, totals.columns), len(vocabulary.shingles.keys)
    )
    return [
        PrefixIndex.of(windows, vocabulary, counts, as_fraction(overlap.containment))
        for windows in windows_by_length
    ]


def _find_candidates(
    corpus: PartitionedCorpus, windows: DataFrame, overlap: OverlapParams
) -> DataFrame:
    """Pair each benchmark window with every corpus partition (``pack``) that contains one of its prefix shingles."""
    widths = {
        min(row.n_words, overlap.shingle_words)
        for row in windows.select("n_words").distinct().collect()
    }
    window_shingles = (
        windows.select("window", "shingles")
        .distinct()
        .select("window", F.explode("shingles").alias("shingle"))
    )
    partition_counts = corpus.apply(
        partial(count_shingles, widths=widths), "pack int, shingle long, n long"
    )
    matched_counts = materialize(
        partition_counts.join(
            window_shingles.select("shingle").distinct().hint("merge"),
            "shingle",
            "semi",
        )
    )
    frequencies = lookup_join(
        window_shingles,
        matched_counts.groupBy("shingle").agg(F.sum("n").alias("n")),
        ["shingle"],
        "left",
    ).fillna(0, "n")

    ranked = frequencies.groupBy("window").agg(
        F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("ranked")
    )
    threshold = as_fraction(overlap.containment)
    prefix_lengths = F.lit(
        [n - math.ceil(threshold * n) + 1 for n in range(overlap.window_words + 1)]
    )
    prefix = F.array_distinct(
        F.slice("ranked.shingle", 1, F.get(prefix_lengths, F.size("ranked")))
    )
    prefixes = materialize(ranked.select("window", F.explode(prefix).alias("shingle")))
    candidate_pairs = materialize(
        spread_join(matched_counts, prefixes, ["shingle"])
        .select("pack", "window")
        .distinct()
    )
    return materialize(spread_join(candidate_pairs, windows, ["window"]))


def _verify_candidates(
    corpus: PartitionedCorpus,
    candidates: DataFrame,
    overlap: OverlapParams,
    hits_schema: str,
) -> DataFrame:
    """Return the verified matches (``found``) per text ``digest``, splitting partitions that have many candidates."""
    n_parts = F.ceil(
        F.sum(F.size("shingles")) / limits.MAX_TASK_VALUES.of(candidates.sparkSession)
    )
    # Small enough to broadcast: one row per corpus partition.
    part_counts = F.broadcast(
        materialize(candidates.groupBy("pack").agg(n_parts.alias("n_parts")))
    )
    salted_key = F.col("pack").cast("long") * 2**32 + F.col("part")
    replicated_docs = corpus.rows.join(part_counts, "pack").withColumn(
        "part", explode_buckets(F.col("n_parts"))
    )
    salted_candidates = candidates.join(part_counts, "pack").withColumn(
        "part", hash_bucket(F.col("n_parts"), "window", "item_id")
    )
    salted_corpus = replace(
        corpus,
        rows=replicated_docs.select(
            salted_key.alias("pack"), "text", F.sha2("text", 256).alias("digest")
        ),
    )
    verify_fn = partial(
        check_windows,
        shingle_words=overlap.shingle_words,
        containment=as_fraction(overlap.containment),
    )
    matches = salted_corpus.apply_with(
        salted_candidates.withColumn("pack", salted_key),
        verify_fn,
        f"digest string, {hits_schema}",
    )
    spans, item_ids = (
        F.array_distinct(F.flatten(F.collect_set(name)))
        for name in ("spans", "item_ids")
    )
    matches_by_digest = matches.groupBy("digest").agg(
        spans.alias("spans"), item_ids.alias("item_ids")
    )
    return matches_by_digest.select(
        "digest",
        F.struct(_merge_spans(F.col("spans")).alias("spans"), "item_ids").alias(
            "found"
        ),
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans."""

    def add_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField("end", F.greatest(last["end"], span["end"]))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return F.when(last["end"] >= span["start"], merged).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(F.sort_array(spans), F.array().cast(SPANS_TYPE), add_span)
