"""Input schemas and schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RATINGS = build_schema(user_id=LONG, movie_id=LONG, rating=DOUBLE, rated_at=TIMESTAMP)
SPLIT_RATINGS = build_schema(user_id=LONG, movie_id=LONG, rating=DOUBLE)
EXPORT_LINE = build_schema(line_text=STRING)
RATING_LINES = build_schema(line_id=LONG, file_name=STRING, line_text=STRING)
RATING_CHANGES = build_schema(
    change_id=LONG,
    user_id=LONG,
    movie_id=LONG,
    change_type=STRING,
    rating=DOUBLE,
    changed_at=TIMESTAMP,
    received_at=TIMESTAMP,
)
USER_PAIRS = build_schema(user1=LONG, user2=LONG, cohort=STRING)
SCORED_PAIRS = build_schema(user1=LONG, user2=LONG, similarity=DOUBLE)
RANKED_LISTS = build_schema(
    list_id=LONG,
    user_id=LONG,
    ranker=STRING,
    served_at=TIMESTAMP,
    recommendations=ArrayType(build_schema(movie_id=LONG, score=FloatType())),
)
MOVIE_TAGS = build_schema(
    user_id=LONG, movie_id=LONG, tag_text=STRING, tagged_at=TIMESTAMP
)
MOVIES = build_schema(movie_id=LONG, title=STRING, genres=STRING)
MOVIE_GENOME = build_schema(movie_id=LONG, relevance=ArrayType(DOUBLE))
HASH_COEFFICIENTS = build_schema(hash_id=LONG, band=LONG, coef_a=LONG, coef_b=LONG)

TABLES = {
    "ratings": RATINGS,
    "rating_lines": RATING_LINES,
    "rating_changes": RATING_CHANGES,
    "user_pairs": USER_PAIRS,
    "ranked_lists": RANKED_LISTS,
    "movie_tags": MOVIE_TAGS,
    "movies": MOVIES,
    "movie_genome": MOVIE_GENOME,
    "hash_coefficients": HASH_COEFFICIENTS,
}

# Maps ratings export headers to internal column names.
EXPORT_HEADERS = {
    "userId": "user_id",
    "movieId": "movie_id",
    "rating": "rating",
    "timestamp": "rated_at",
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


def conform_to_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Select the declared columns by name, widening compatible types.

    Raises ``SchemaError`` listing every missing or mistyped column before any data is read.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in schema:
        if field.name not in actual_types:
            errors.append(f"column '{field.name}' is missing")
        elif not _can_widen_to(actual_types[field.name], field.dataType):
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column '{field.name}' is {actual}, expected {expected}")
    if errors:
        raise SchemaError(f"Cannot use {source}: " + "; ".join(errors))
    if df.schema == schema:
        return df
    return df.select(*(F.col(field.name).cast(field.dataType) for field in schema))


def _can_widen_to(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return _can_widen_to(actual.elementType, expected.elementType)
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        field_pairs = zip(actual, expected)
        return actual.names == expected.names and all(
            _can_widen_to(a.dataType, e.dataType) for a, e in field_pairs
        )
    if expected == LONG:
        return isinstance(actual, IntegralType)
    if expected == DOUBLE:
        return isinstance(actual, NumericType)
    if expected == TIMESTAMP:
        return isinstance(actual, (TimestampType, TimestampNTZType))
    return actual == expected
