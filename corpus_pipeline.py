"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``, ``labels``
and ``benchmark`` tables. Each stage processes the full output of the previous one, and all but the last preserve the
input schema, including any extra columns. Empty input produces empty output, and texts are never truncated.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelkin.llm import decontamination, jaccard_join, packing, quality, secret_scans
from reelkin.llm.corpus import read
from reelkin.llm.queries import QUALITY_HOLDOUT
from reelkin.llm.sampling import in_fold
from reelkin.session import build_session
from reelkin.sources.scratch import materialize, new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below 0.5 on a quality classifier trained on two thirds of the labels.

    Null text is scored as empty text, and duplicate rows are kept or dropped together. If there are no labels, all
    rows are kept.
    """
    labels = read(spark, sf_dir, "labels").filter(~in_fold(*QUALITY_HOLDOUT))
    return quality.filter_by_quality(docs, quality.fit(docs, labels))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates (Jaccard similarity >= 0.8 on five-word shingles).

    Duplicate rows are reduced to one, and null ids sort last. Null and blank texts are never treated as duplicates.
    """
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or the whole of a shorter item.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with ``[SECRET]`` and update ``n_chars``. Rows without secrets pass through unchanged."""
    return secret_scans.redact(
        docs, secret_scans.ScanCache(new_scratch_path(spark, "ledger"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence. Null or empty text counts as one token."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run_stages(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet on shared storage."""
    docs = read(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        docs = results[name] = materialize(stage(spark, docs, sf_dir))
    return results


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline and return the position of each chunk. Offsets are token offsets into the redacted texts."""
    return run_stages(spark, sf_dir)["packing"]


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder that holds the tables as <name>.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    parser.add_argument(
        "--sequences",
        help="new folder for the sequences' tokens (default: <output>-sequences)",
    )
    args = parser.parse_args(argv)
    results = run_stages(build_session("corpus pipeline"), args.data_dir)
    results["packing"].write.parquet(args.output)
    sequences = packing.fill_sequences(results["secrets"], results["packing"])
    sequences.write.parquet(args.sequences or f"{args.output.rstrip('/')}-sequences")


if __name__ == "__main__":
    main()
