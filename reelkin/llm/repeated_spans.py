"""Exact substring deduplication across documents using suffix arrays (Lee et al. 2022).

A suffix array of the whole corpus does not fit on one machine, so it is built in partitions that co-locate all
identical windows:

1. Each corpus partition emits its anchors: substrings that identical windows share, about one per fifteen bytes.
2. Anchors that occur in only one document are dropped, which prunes most of the text. Each remaining anchor is
   assigned a target partition.
3. The text around those anchors is shuffled to the target partitions, where its suffixes are sorted by
   bucket-pointer refinement. Each final bucket is one string; all its occurrences except those with the smallest
   document id are duplicates.
4. Each corpus partition removes its duplicate spans.

Hashes are used only for partitioning. Duplicates are identified by comparing the actual bytes.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from reelkin import limits
from reelkin.llm.corpus import SPANS_TYPE, PartitionedCorpus
from reelkin.llm.kernels import parcels, repeats, suffixes

MIN_REPEAT_BYTES = 50
_MAX_WINDOW_BYTES = 2**15
# To avoid skew, the windows of an anchor with more occurrences than this are partitioned by their full content.
HOT_ANCHOR_THRESHOLD = limits.IntConf("spark.reelkin.llm.crowdedAnchor", 4096)


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also occurs in a document with a smaller id.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal removed byte ``spans`` (end exclusive),
    and the ``kept`` bytes, which are binary because a span may end inside a character. Substrings are matched
    against the original input and never cross document boundaries.

    Texts that are null, empty or shorter than ``min_bytes`` lose no bytes, and repeats within a single text are
    kept. Rows with the same id, including duplicate rows, are not deduplicated against each other; null ids sort
    last. Text length is limited only by task memory. Empty input gives empty output, and other columns are ignored.
    """
    if not suffixes.QGRAM_BYTES <= min_bytes <= _MAX_WINDOW_BYTES:
        raise ValueError(
            f"min_bytes must be from {suffixes.QGRAM_BYTES} to {_MAX_WINDOW_BYTES}, not {min_bytes}"
        )
    corpus = PartitionedCorpus.of(docs)
    hot_threshold = HOT_ANCHOR_THRESHOLD.of(docs.sparkSession)

    anchors = corpus.apply(
        partial(repeats.list_anchors, length=min_bytes, n_parts=corpus.n_parts(2)),
        repeats.ANCHORS_SCHEMA,
    )
    routes = anchors.groupBy("part").applyInArrow(
        lambda table: repeats.route_anchors(table, hot_threshold),
        parcels.RESPONSES_SCHEMA,
    )
    emit_segments = partial(
        repeats.send_stretches, length=min_bytes, n_parts=corpus.n_parts(1 / 6)
    )
    segments = corpus.apply_with(
        routes, emit_segments, repeats.SEGMENTS_SCHEMA
    ).groupBy("part")
    duplicates = segments.applyInArrow(
        lambda table: repeats.find_repeats(table, min_bytes), repeats.REPEATS_SCHEMA
    )
    remove_spans = partial(repeats.cut_repeats, length=min_bytes)
    return corpus.apply_with(
        duplicates,
        remove_spans,
        f"doc_id long, n_bytes long, spans {SPANS_TYPE}, kept binary",
    )
