"""Strict loading of export lines of the form ``userId,movieId,rating,timestamp``.

There is no quoting, and spaces and carriage returns around a field are ignored. No line, however
broken, raises an error: each gets a status instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Valid field formats: an id, a rating from 0.5 to 5 in steps of 0.5, and optional epoch seconds.
_ID_PATTERN = "[0-9]{1,18}"
_RATING_PATTERN = r"0*(?:0\.50*|[1-4](?:\.[05]0*)?|5(?:\.0+)?)"
_TIMESTAMP_PATTERN = "[0-9]{0,10}"
_ANY_FIELD_PATTERN = "[^,]*+"
_PADDING_CHARS = " \r"

_SKIPPED_STATUSES = ("blank", "header")


def _fields_match(*patterns: str, end: str = r"\z") -> Column:
    padded_patterns = (rf"[ \r]*+{pattern}[ \r]*+" for pattern in patterns)
    return F.coalesce(F.col("line_text"), F.lit("")).rlike(
        r"\A" + ",".join(padded_patterns) + end
    )


def _is_accepted() -> Column:
    return _fields_match(_ID_PATTERN, _ID_PATTERN, _RATING_PATTERN, _TIMESTAMP_PATTERN)


def line_status() -> Column:
    """Return ``accepted``, or the first reason why the line cannot be loaded."""
    return (
        F.when(_is_accepted(), "accepted")
        .when(_fields_match(""), "blank")
        .when(_fields_match("userId", end=r"(?:,|\z)"), "header")
        .when(
            ~_fields_match(
                _ANY_FIELD_PATTERN,
                _ANY_FIELD_PATTERN,
                _ANY_FIELD_PATTERN,
                _ANY_FIELD_PATTERN,
            ),
            "field_count",
        )
        .when(
            ~_fields_match(
                _ID_PATTERN, _ID_PATTERN, _ANY_FIELD_PATTERN, _ANY_FIELD_PATTERN
            ),
            "bad_id",
        )
        .when(
            ~_fields_match(
                _ID_PATTERN, _ID_PATTERN, _RATING_PATTERN, _ANY_FIELD_PATTERN
            ),
            "bad_rating",
        )
        .otherwise("bad_time")
    )


def parse_accepted_lines(lines: DataFrame) -> DataFrame:
    """Parse each accepted line into typed rating columns, keeping all input columns except ``line_text``."""

    def get_field(index: int) -> Column:
        return F.btrim(F.get("fields", index), F.lit(_PADDING_CHARS))

    split_lines = lines.filter(_is_accepted()).withColumn(
        "fields", F.split("line_text", ",")
    )
    return split_lines.select(
        *(name for name in lines.columns if name != "line_text"),
        get_field(0).try_cast("long").alias("user_id"),
        get_field(1).try_cast("long").alias("movie_id"),
        get_field(2).try_cast("double").alias("rating"),
        F.timestamp_seconds(F.nullif(get_field(3), F.lit("")).try_cast("long")).alias(
            "rated_at"
        ),
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their ``reason``. Blank lines and headers are skipped, not rejected."""
    unaccepted = lines.filter(~_is_accepted()).withColumn("reason", line_status())
    return unaccepted.filter(~F.col("reason").isin(*_SKIPPED_STATUSES))


def audit_files(lines: DataFrame) -> DataFrame:
    """Return the line count, first line id and share of the file's lines for each file and status."""
    counts = lines.groupBy("file_name", line_status().alias("status")).agg(
        F.count("*").alias("n_lines"), F.min("line_id").alias("first_line_id")
    )
    file_line_count = F.sum("n_lines").over(Window.partitionBy("file_name"))
    return counts.withColumn("line_share", F.col("n_lines") / file_line_count)
