"""MinHash signatures and LSH banding (Broder 1997; Indyk and Motwani 1998)."""

from __future__ import annotations

import random
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.defaults import ROWS_PER_BAND, NUM_BANDS, HASH_PRIME, SIMILARITY_SEED

MAX_HASHES = 16_384


class HashFunction(NamedTuple):
    """The hash function ``(coef_a * movie_id + coef_b) mod HASH_PRIME``."""

    hash_id: int
    band: int
    coef_a: int
    coef_b: int


@dataclass(frozen=True)
class HashFamily:
    """The hash functions of a signature, ordered by ``hash_id`` and embedded in query plans as literals."""

    hashes: tuple[HashFunction, ...]

    @classmethod
    def seeded(
        cls,
        seed: int = SIMILARITY_SEED,
        n_bands: int = NUM_BANDS,
        band_width: int = ROWS_PER_BAND,
    ) -> HashFamily:
        """Generate ``n_bands * band_width`` random hash functions from a seed."""
        if min(n_bands, band_width) < 1 or n_bands * band_width > MAX_HASHES:
            raise ValueError(
                f"A signature needs at least one band, and from 1 to {MAX_HASHES} hash functions."
            )
        randrange = random.Random(seed).randrange
        return cls(
            tuple(
                HashFunction(
                    i, i // band_width, randrange(1, HASH_PRIME), randrange(HASH_PRIME)
                )
                for i in range(n_bands * band_width)
            )
        )

    @classmethod
    def from_table(cls, coefficients: DataFrame) -> HashFamily:
        """Load the hash functions from a coefficient table, rejecting tables with more than ``MAX_HASHES`` rows."""
        rows = (
            coefficients.select(*HashFunction._fields)
            .orderBy("hash_id")
            .take(MAX_HASHES + 1)
        )
        if len(rows) > MAX_HASHES:
            raise ValueError(
                f"A signature may have at most {MAX_HASHES} hash functions."
            )
        return cls(tuple(HashFunction(*row) for row in rows))

    def rebanded(self, band_width: int) -> HashFamily:
        """Regroup the hash functions into consecutive bands of ``band_width``; the last band may be shorter."""
        return HashFamily(
            tuple(h._replace(band=i // band_width) for i, h in enumerate(self.hashes))
        )

    @property
    def bands(self) -> dict[int, list[HashFunction]]:
        hashes_by_band: dict[int, list[HashFunction]] = {}
        for hash_function in self.hashes:
            hashes_by_band.setdefault(hash_function.band, []).append(hash_function)
        return hashes_by_band


def compute_band_minhashes(history_chunks: DataFrame, family: HashFamily) -> DataFrame:
    """Compute the MinHash values (``minima``) per user and ``band``, preserving other user-level columns.

    Each value is a built-in ``min`` aggregate, so the loop over movies uses code generation and the
    chunks of a long history merge through partial aggregation. Using one row per band keeps the
    aggregate narrow enough for codegen, regardless of the number of hash functions.
    """
    user_columns = [
        name for name in history_chunks.columns if name not in ("piece", "movies")
    ]
    band_width = max(map(len, family.bands.values()), default=1)

    def format_band_literal(band: int, hash_functions: list[HashFunction]) -> str:
        values = [
            f"{coef % HASH_PRIME}L"
            for h in hash_functions
            for coef in (h.coef_a, h.coef_b)
        ]
        return f"array({', '.join([f'{band}L', *values])})"

    params_expr = f"CAST(array({', '.join(format_band_literal(*band) for band in family.bands.items())}) AS array<array<long>>)"
    coef_exprs = [
        f"get(params, {2 * i + offset}) AS {prefix}{i}"
        for i in range(band_width)
        for offset, prefix in ((1, "a"), (2, "b"))
    ]
    minhash_sql = ", ".join(
        f"min((a{i} * residue + b{i}) % {HASH_PRIME})" for i in range(band_width)
    )
    return (
        history_chunks.selectExpr(
            *user_columns, "movies", f"explode({params_expr}) AS params"
        )
        .selectExpr(*user_columns, "movies", "params[0] AS band", *coef_exprs)
        .withColumn("movie_id", F.explode("movies"))
        # Reduce the id modulo the prime first to avoid 64-bit overflow; this does not change the hash.
        .withColumn("residue", F.pmod("movie_id", F.lit(HASH_PRIME)))
        .groupBy(*user_columns, "band")
        .agg(F.expr(f"array_compact(array({minhash_sql}))").alias("minima"))
    )


def compute_signatures(history_chunks: DataFrame, family: HashFamily) -> DataFrame:
    """Return one ``user_id, hash_id, min_hash`` row per user and hash function."""
    hash_ids = F.lit(None).cast("array<long>")
    for band, hash_functions in family.bands.items():
        band_hash_ids = F.expr(
            f"array({', '.join(f'{h.hash_id}L' for h in hash_functions)})"
        )
        hash_ids = F.when(F.col("band") == band, band_hash_ids).otherwise(hash_ids)
    minhashes = compute_band_minhashes(
        history_chunks.select("user_id", "movies"), family
    )
    return minhashes.select(
        "user_id",
        F.explode(F.map_from_arrays(hash_ids, "minima")).alias("hash_id", "min_hash"),
    )


def compute_band_buckets(history_chunks: DataFrame, family: HashFamily) -> DataFrame:
    """Compute the LSH ``bucket`` per user and ``band``: the hex SHA-1 of its MinHash values joined by ``_``."""
    bucket = F.sha1(F.array_join(F.col("minima").cast("array<string>"), "_"))
    return (
        compute_band_minhashes(history_chunks, family)
        .withColumn("bucket", bucket)
        .drop("minima")
    )
