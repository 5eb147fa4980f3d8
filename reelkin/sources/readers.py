"""Input readers. Types are never inferred, and columns are always resolved by name."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructType
from pyspark.sql.streaming import DataStreamReader

from reelkin.sources import files, schemas

# Valid timestamp range in epoch seconds, from year 1 through year 9999.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return files.join(data_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table and validate it against its declared schema."""
    return schemas.conform_to_schema(spark.read.parquet(str(path)), schema, path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``schemas.TABLES`` from a data directory."""
    return read_parquet(spark, get_table_path(data_dir, name), schemas.TABLES[name])


def project_ratings(
    df: DataFrame,
    user_col: str = "user_id",
    movie_col: str = "movie_id",
    rating_col: str = "rating",
) -> DataFrame:
    """Project an interactions table to ``user_id, movie_id, rating``."""
    renamed_df = df.select(user_col, movie_col, rating_col).toDF(
        *schemas.SPLIT_RATINGS.names
    )
    return schemas.conform_to_schema(renamed_df, schemas.SPLIT_RATINGS, "the ratings")


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read ratings from a Parquet table or CSV files with a header, detecting the format from the path."""
    if files.is_parquet(spark, path):
        return _conform_to_ratings_schema(spark.read.parquet(str(path)), path)
    return read_ratings_csv(spark, path)


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV ratings exports with the header ``userId,movieId,rating`` and an optional ``timestamp``.

    Timestamps are epoch seconds. Unparseable fields become null, so the result needs the same cleaning
    as a raw ratings table. Use ``operators.csv_lines`` for strict parsing.
    """
    return read_full_export(spark, path).select(*schemas.RATINGS.names)


def read_full_export(
    spark: SparkSession, path: str, parse_errors: Observation | None = None
) -> DataFrame:
    """Read the same columns as ``read_ratings_csv``, followed by any extra columns as strings.

    If given, ``parse_errors`` records the number of unparseable values in each of the four ratings columns.
    """
    raw_df = _read_csv_with_header(
        spark, path, dict.fromkeys(schemas.RATINGS.names, schemas.STRING)
    )
    has_epoch_seconds = "timestamp" in raw_df.columns
    raw_df = raw_df.withColumnsRenamed(schemas.EXPORT_HEADERS)
    if "rated_at" not in raw_df.columns:
        raw_df = raw_df.withColumn("rated_at", F.lit(None).cast(schemas.STRING))
    parsed_cols = {
        f.name: F.col(f.name).try_cast(f.dataType)
        for f in schemas.RATINGS
        if f.name in raw_df.columns
    }
    if has_epoch_seconds:
        parsed_cols["rated_at"] = _from_epoch_seconds(
            F.col("rated_at").try_cast(schemas.LONG)
        )
    if parse_errors is not None:
        error_counts = (
            F.count_if(F.col(name).isNotNull() & value.isNull()).alias(name)
            for name, value in parsed_cols.items()
        )
        raw_df = raw_df.observe(parse_errors, *error_counts)
    df = raw_df.withColumns(parsed_cols)
    base_schema = schemas.conform_to_schema(df, schemas.RATINGS, path).schema
    return df.to(
        StructType(
            [
                *base_schema,
                *(field for field in df.schema if field.name not in base_schema.names),
            ]
        )
    )


def read_scored_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read saved ``user1, user2, similarity`` pairs from a headed CSV or a Parquet table."""
    return _read_csv_or_parquet(spark, path, schemas.SCORED_PAIRS)


def read_user_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read ``user1, user2`` and an optional ``cohort`` from a Parquet table or a CSV with a header."""
    return _read_csv_or_parquet(spark, path, schemas.USER_PAIRS, optional=["cohort"])


def read_rating_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw export lines as ``file_name, line_text`` from CSV files or a Parquet table of lines."""
    if files.is_parquet(spark, path):
        return read_parquet(spark, path, schemas.RATING_LINES)
    return read_text_lines(spark.read, path)


def read_text_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Recursively read the lines of all files under a path, each with its full file path.

    LF is the only line separator. Lines are left unparsed so that rejected ones can be quarantined verbatim.
    """
    lines_df = reader.schema(schemas.EXPORT_LINE).text(
        str(path), lineSep="\n", recursiveFileLookup=True
    )
    return lines_df.select(F.col("_metadata.file_path").alias("file_name"), "line_text")


def _from_epoch_seconds(seconds: Column) -> Column:
    return F.timestamp_seconds(F.when(seconds.between(*_EPOCH_SECONDS_RANGE), seconds))


def _conform_to_ratings_schema(df: DataFrame, source: str) -> DataFrame:
    if "timestamp" in df.columns and isinstance(
        df.schema["timestamp"].dataType, IntegralType
    ):
        df = df.withColumn("timestamp", _from_epoch_seconds(F.col("timestamp")))
    return schemas.conform_to_schema(
        df.withColumnsRenamed(schemas.EXPORT_HEADERS), schemas.RATINGS, source
    )


def _read_csv_with_header(
    spark: SparkSession, path: str, column_types: dict[str, DataType]
) -> DataFrame:
    """Read CSV files, applying the declared types in header order. Mismatched headers fail the read."""
    header = spark.read.csv(str(path), header=True).columns or list(column_types)[:3]
    schema = schemas.build_schema(
        **{name: column_types.get(name, schemas.STRING) for name in header}
    )
    return spark.read.csv(
        str(path),
        schema=schema,
        header=True,
        enforceSchema=False,
        ignoreLeadingWhiteSpace=True,
        ignoreTrailingWhiteSpace=True,
    )


def _read_csv_or_parquet(
    spark: SparkSession, path: str, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    if files.is_parquet(spark, path):
        df = spark.read.parquet(str(path))
    else:
        df = _read_csv_with_header(
            spark, path, {field.name: field.dataType for field in schema}
        )
    missing_cols = {
        name: F.lit(None).cast(schema[name].dataType)
        for name in optional
        if name not in df.columns
    }
    return schemas.conform_to_schema(df.withColumns(missing_cols), schema, path)
