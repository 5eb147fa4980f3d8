"""Helpers for user-pair DataFrames, where a column suffix of 1 or 2 identifies the side of the pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR_KEYS = ["user1", "user2"]
SIZED_PAIR_COLUMNS = [*PAIR_KEYS, "n_movies1", "n_movies2"]


def side(df: DataFrame, suffix: int, *shared_columns: str) -> DataFrame:
    """Suffix all columns except ``shared_columns`` for one side of a pair, e.g. ``user1, n_movies1``."""
    renames = {
        name: f"{name}{suffix}" for name in df.columns if name not in shared_columns
    }
    return df.withColumnsRenamed({**renames, "user_id": f"user{suffix}"})


def _build_column_swap_map(pairs: DataFrame) -> dict[str, str]:
    """Map each side-specific column to its counterpart on the other side of the pair."""
    opposite_suffix = {"1": "2", "2": "1"}
    return {
        name: name[:-1] + opposite_suffix[name[-1]]
        for name in pairs.columns
        if name[-1] in opposite_suffix
    }


def normalize_pair_order(pairs: DataFrame) -> DataFrame:
    """Swap sides where needed so that ``user1 <= user2``."""
    swaps = _build_column_swap_map(pairs).items()
    return pairs.withColumns(
        {name: F.expr(f"if(user1 <= user2, {name}, {other})") for name, other in swaps}
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions; self-pairs are emitted only once."""
    swaps = _build_column_swap_map(pairs)
    directions = F.array(
        F.struct(*swaps),
        F.struct(*(F.col(other).alias(name) for name, other in swaps.items())),
    )
    n_directions = F.when(F.col("user1") == F.col("user2"), 1).otherwise(2)
    return pairs.select(
        F.inline(F.slice(directions, 1, n_directions)),
        *(name for name in pairs.columns if name not in swaps),
    )
