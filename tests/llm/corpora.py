"""Small synthetic corpora for testing the text operators."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row pack part hash row_hash n_bytes shard slot bucket digest node id label lot score predicted hits spans "
    "n_words blob findings rules group cluster n_tokens count sketch order range side host path content salt row.text"
).split()


def words(
    rng: random.Random, n: int, syllables: str = "ka lo mi ne su ta ré vo zu ßi"
) -> list[str]:
    syllable_list = syllables.split()
    return ["".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n)]


def generate_text(rng: random.Random, n: int, **options) -> str:
    return " ".join(words(rng, n, **options))


def make_near_duplicate(rng: random.Random, text: str, n_edits: int) -> str:
    """Return a near-duplicate of the text with random words replaced or deleted."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + 1] = words(rng, rng.randint(0, 1))
    return " ".join(tokens)


def generate_edge_case_documents(seed: int = 1) -> list[Document]:
    """Generate exact duplicates, a near-duplicate cluster, a chain of edits, shared passages and edge-case rows."""
    rng = random.Random(seed)
    passage, original, chain_text = (
        generate_text(rng, 30),
        generate_text(rng, 120),
        generate_text(rng, 150),
    )
    texts = [generate_text(rng, rng.randint(1, 90)) for _ in range(40)]
    texts += [
        f"{generate_text(rng, rng.randint(0, 20))} {passage}\n{generate_text(rng, rng.randint(0, 20))}"
        for _ in range(25)
    ]
    texts += [original] * 12 + [
        make_near_duplicate(rng, original, rng.randint(1, 4)) for _ in range(60)
    ]
    texts += [chain_text := make_near_duplicate(rng, chain_text, 1) for _ in range(30)]
    texts += [
        None,
        None,
        "",
        "",
        " \t\n",
        "?!",
        "one",
        "ONE",
        "one\ttwo",
        "one  two",
        "two one",
        "É",
        "é",
        "a b",
    ]
    texts += [
        "a b",
        "\0" * 70,
        "\0" * 60,
        "😀" * 40,
        "x😀" * 30 + "😀" * 13,
        "of " * 300,
        "of " * 200,
        "z" * 5_000,
    ]
    long_text = generate_text(rng, 30_000)
    texts += [
        long_text,
        make_near_duplicate(rng, long_text, 40),
        original.upper(),
        passage[:49],
        passage[:50],
    ]
    ids = rng.sample(range(-50, 2_000), len(texts) - 1) + [2**62]
    documents = list(zip(ids, texts))
    return [
        *documents,
        documents[3],
        documents[3],
        (ids[5], passage),
        (None, original),
        (None, generate_text(rng, 40)),
    ]


def table(documents: Iterable[Document]) -> pa.Table:
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": _get_source_name(doc_id),
            "n_chars": None if text is None else len(text),
        }
        for doc_id, text in documents
    ]
    return pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)


def _get_source_name(doc_id: int | None) -> str | None:
    return (
        None
        if doc_id is None or doc_id % 11 == 0
        else f"source{doc_id % 7 if doc_id % 3 else 0}"
    )


def create_documents_df(
    spark: SparkSession, documents: Iterable[Document]
) -> DataFrame:
    """Create a documents DataFrame with extra columns that collide with the operators' internal column names."""
    return add_conflicting_columns(spark.createDataFrame(table(documents)))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Convert rows, or selected DataFrame columns, to a multiset for order-insensitive comparison."""

    def to_hashable(value):
        if isinstance(value, (list, tuple)):
            return tuple(map(to_hashable, value))
        return bytes(value) if isinstance(value, bytearray) else value

    return Counter(
        map(
            to_hashable,
            (
                rows.select(*columns or ["*"]).collect()
                if isinstance(rows, DataFrame)
                else rows
            ),
        )
    )


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table in a data directory as row tuples."""
    return list(
        zip(
            *pq.read_table(Path(data_dir) / f"{name}.parquet")
            .select(columns)
            .to_pydict()
            .values()
        )
    )


def runs(mask: Iterable[bool]) -> list[tuple[int, int]]:
    """Return the maximal runs of true values as half-open ``(start, end)`` intervals."""
    mask = [False, *mask, False]
    boundaries = [
        index
        for index, (previous, current) in enumerate(zip(mask, mask[1:]))
        if previous != current
    ]
    return list(zip(boundaries[::2], boundaries[1::2]))
