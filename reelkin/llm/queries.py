"""Queries that run the text operators on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.llm import (
    decontamination,
    jaccard_join,
    language,
    packing,
    page_text,
    quality,
    repeated_spans,
    secret_scans,
    sharding,
)
from reelkin.llm.corpus import read
from reelkin.llm.sampling import in_fold
from reelkin.sources.scratch import new_scratch_path

# For each classifier: the number of id-based folds, and the fold held out from training.
LANGUAGE_HOLDOUT = 4, 2
QUALITY_HOLDOUT = 3, 1


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and the ids of the pages it was compared with."""
    return page_text.extract_text(read(spark, data_dir, "pages"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards of at most 16 MiB of text and return each document's shard assignment."""
    return sharding.write_shards(
        read(spark, data_dir, "documents"), new_scratch_path(spark, "shards")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return per-document counts and a digest of the result."""
    return repeated_spans.remove_repeated_spans(
        read(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document with a model trained without the ``held_out`` quarter."""
    docs = read(spark, data_dir, "documents")
    is_held_out = in_fold(*LANGUAGE_HOLDOUT)
    predictions_df = language.detect_language(
        docs, language.fit(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document with a model trained without the labels of the ``held_out`` third."""
    docs = read(spark, data_dir, "documents")
    is_held_out = in_fold(*QUALITY_HOLDOUT)
    scored_df = quality.score(
        docs, quality.fit(docs, read(spark, data_dir, "labels").filter(~is_held_out))
    )
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts of words matching ten-word benchmark windows, and a digest of the matched items."""
    hits_df = decontamination.find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return hits_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree, at a Jaccard threshold of 0.9 on three-word shingles."""
    return jaccard_join.cluster_documents(
        read(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, separating duplicates and pieces from the same source."""
    return packing.pack(read(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan with an empty cache; return per-document counts and a digest of base secret kinds, plus all spans."""
    scanned_df = secret_scans.scan_secrets(
        read(spark, data_dir, "documents"),
        secret_scans.ScanCache(new_scratch_path(spark, "ledger")),
    )
    base_kinds = [rule.kind for rule in secret_scans.BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column | str) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings("findings").alias("spans"),
        "blob",
    )
