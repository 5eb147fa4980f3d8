"""Pack documents into training sequences using best-fit bin packing with conflicts (based on Ding et al. 2024).

A document is split only if it is longer than a sequence. No sequence contains two pieces from the same source or
duplicate cluster, so a model never sees a text next to its own duplicate. Pieces are hash-partitioned into groups of
bounded size, which distributes even the largest source or cluster evenly, and each group is packed independently.
"""

from __future__ import annotations

import math
import os
from functools import partial
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelkin.functions.hashing import hash_bucket
from reelkin.llm.corpus import row_hash, sanitize_text
from reelkin.llm.kernels import bins
from reelkin.sources.schemas import LONG, build_schema
from reelkin.sources.scratch import materialize_with_stats

SEQUENCE_TOKENS = 2048
PIECES_PER_GROUP = 4096
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"


def pack(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    source: Column | str | None = "source",
    cluster: Column | str | None = None,
    rank_file: str | None = None,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Return one row per piece: ``sequence_id, offset, doc_id, token_start, n_tokens, source, cluster, row_hash``.

    Every token of every text, including an appended end-of-text token, belongs to exactly one piece. Set ``source``
    to None to disable the source constraint. ``cluster`` can be a cluster id column from deduplication; by default,
    identical texts form a cluster. ``rank_file`` is a byte-level BPE vocabulary and defaults to the one in
    ``TOKENIZER_DIR``. Sequence ids are unique but not contiguous, and depend on ``group_pieces`` but not on row order.

    A null or empty text yields only the end-of-text token. A null source or cluster never conflicts, and null ids
    pass through. Duplicate rows are all packed, into separate sequences. Pieces of equal length are placed in id
    order, and best-fit ties go to the sequence opened first. Empty input gives empty output, and extra columns are
    ignored.
    """
    if capacity < 1 or group_pieces < 1:
        raise ValueError("The capacity and the size of a group must be positive")
    texts_df = docs.select(
        F.col("doc_id").cast("long"),
        row_hash(),
        F.lit(None).cast("string") if source is None else source,
        F.xxhash64(sanitize_text()) if cluster is None else cluster,
        sanitize_text(),
    ).toDF("doc_id", "row_hash", "source", "cluster", "text")
    count_tokens = partial(bins.count_tokens, rank_file=_read_rank_file(rank_file))
    token_counts_df = texts_df.mapInArrow(
        count_tokens, _extend_schema(texts_df.drop("text"), "n_tokens")
    )
    materialized = materialize_with_stats(
        token_counts_df.groupBy(*token_counts_df.columns).count(),
        n_pieces=F.sum(F.col("count") * F.ceil(F.col("n_tokens") / capacity)),
    )

    n_groups = max(math.ceil((materialized.totals["n_pieces"] or 0) / group_pieces), 1)
    pieces_df = (
        materialized.rows.withColumn("repeat", F.explode(F.sequence(F.lit(1), "count")))
        .withColumn(
            "token_start",
            F.explode(F.sequence(F.lit(0), F.col("n_tokens") - 1, F.lit(capacity))),
        )
        .withColumn(
            "group",
            hash_bucket(
                n_groups, "row_hash", "source", "cluster", "repeat", "token_start"
            ),
        )
        .withColumn(
            "n_tokens",
            F.least(F.col("n_tokens") - F.col("token_start"), F.lit(capacity)),
        )
        .drop("count", "repeat")
    )
    packed_df = pieces_df.groupBy("group").applyInArrow(
        lambda group: bins.pack_group(group, capacity, n_groups),
        _extend_schema(pieces_df, "sequence_id", "offset"),
    )
    return packed_df.select(
        "sequence_id",
        "offset",
        "doc_id",
        "token_start",
        "n_tokens",
        "source",
        "cluster",
        "row_hash",
    )


def fill_sequences(
    docs: DataFrame,
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    rank_file: str | None = None,
) -> DataFrame:
    """Return each ``sequence_id`` with its unpadded ``tokens``, given the output of ``pack`` for the same arguments.

    Evaluation fails if a piece's document is missing or its text has changed since packing.
    """
    split_tokens = partial(
        bins.cut_tokens, rank_file=_read_rank_file(rank_file), capacity=capacity
    )
    texts_df = docs.select(
        row_hash().alias("row_hash"), sanitize_text().alias("text")
    ).dropDuplicates(["row_hash"])
    joined_df = texts_df.mapInArrow(
        split_tokens, "row_hash long, token_start long, tokens array<int>"
    ).join(pieces, ["row_hash", "token_start"], "right")
    missing_error = F.raise_error(
        F.format_string(
            "The packed text of document %s is not among the documents", "doc_id"
        )
    )
    sorted_pieces = F.sort_array(
        F.collect_list(
            F.struct("offset", F.coalesce("tokens", missing_error).alias("tokens"))
        )
    )
    return joined_df.groupBy("sequence_id").agg(
        F.flatten(sorted_pieces["tokens"]).alias("tokens")
    )


def _read_rank_file(rank_file: str | None) -> bytes:
    return Path(
        rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    ).read_bytes()


def _extend_schema(df: DataFrame, *names: str) -> StructType:
    """Return the schema of ``df`` with a long column appended for each name."""
    return build_schema(
        **{field.name: field.dataType for field in df.schema},
        **dict.fromkeys(names, LONG),
    )
