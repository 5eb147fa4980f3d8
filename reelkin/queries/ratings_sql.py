"""DuckDB reference SQL for the queries in ``queries.ratings``."""

IS_VALID_RATING = (
    "coalesce(rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2), false)"
)
HAS_BOTH_IDS = "user_id IS NOT NULL AND movie_id IS NOT NULL"

INTERACTIONS = f"SELECT DISTINCT user_id, movie_id FROM ratings WHERE {HAS_BOTH_IDS}"


def clean_ratings_sql(source: str) -> str:
    return f"""
    SELECT user_id, movie_id, rating, rated_at FROM {source} WHERE {HAS_BOTH_IDS} AND {IS_VALID_RATING}
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
    """


CLEAN_RATINGS = clean_ratings_sql("ratings")
PROJECT_RATINGS = "SELECT user_id, movie_id, rating FROM ratings"
FILTER_RELEVANT = f"SELECT * FROM ({CLEAN_RATINGS}) WHERE rating >= 3"
DISTINCT_USERS = "SELECT DISTINCT user_id FROM ratings WHERE user_id IS NOT NULL"
USER_COUNTS = (
    f"SELECT user_id, count(*) AS user_count FROM ({CLEAN_RATINGS}) GROUP BY ALL"
)
FILTER_ACTIVE_USERS = f"SELECT user_id, count(*) AS n_movies FROM ({INTERACTIONS}) GROUP BY ALL HAVING n_movies >= 40"

CLASSIFIED_LINES = r"""
SELECT *, CASE
    WHEN f IS NULL OR f = [''] THEN 'blank'
    WHEN f[1] = 'userId' THEN 'header'
    WHEN len(f) <> 4 THEN 'field_count'
    WHEN NOT (f[1] SIMILAR TO '[0-9]{1,18}' AND f[2] SIMILAR TO '[0-9]{1,18}') THEN 'bad_id'
    WHEN NOT (f[3] SIMILAR TO '[0-9]+(\.[0-9]+)?'
              AND try_cast(f[3] AS DOUBLE) * 2 IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)) THEN 'bad_rating'
    WHEN NOT f[4] SIMILAR TO '[0-9]{0,10}' THEN 'bad_time'
    ELSE 'accepted' END AS status
FROM (SELECT *, [trim(field, ' ' || chr(13)) FOR field IN string_split(line_text, ',')] AS f FROM rating_lines)
"""

ACCEPTED_LINES = f"""
SELECT line_id, file_name, try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS movie_id,
       try_cast(f[3] AS DOUBLE) AS rating, to_timestamp(try_cast(f[4] AS BIGINT)) AS rated_at
FROM ({CLASSIFIED_LINES}) WHERE status = 'accepted'
"""

INGEST_RATINGS_CSV = (
    f"SELECT user_id, movie_id, rating, rated_at FROM ({ACCEPTED_LINES})"
)

RATINGS_CSV_AUDIT = f"""
SELECT file_name, status, count(*) AS n_lines, min(line_id) AS first_line_id,
       count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS line_share
FROM ({CLASSIFIED_LINES}) GROUP BY file_name, status
"""

RATINGS_QUALITY_REPORT = f"""
WITH keys AS (
    SELECT count(*) AS n_rows, count(DISTINCT rating) FILTER ({IS_VALID_RATING}) AS n_values
    FROM ratings WHERE {HAS_BOTH_IDS} GROUP BY user_id, movie_id
)
SELECT 'rows' AS check_name, count(*) AS n FROM ratings
UNION ALL SELECT 'null_user', count(*) FROM ratings WHERE user_id IS NULL
UNION ALL SELECT 'null_movie', count(*) FROM ratings WHERE movie_id IS NULL
UNION ALL SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
UNION ALL SELECT 'null_time', count(*) FROM ratings WHERE rated_at IS NULL
UNION ALL SELECT 'invalid_rating', count(rating) FROM ratings WHERE NOT {IS_VALID_RATING}
UNION ALL SELECT 'unknown_movie', count(movie_id) FROM ratings ANTI JOIN movies USING (movie_id)
UNION ALL SELECT 'repeated_rows', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) FROM ratings
UNION ALL SELECT 'repeated_keys', count(*) FROM keys WHERE n_rows > 1
UNION ALL SELECT 'conflicting_keys', count(*) FROM keys WHERE n_values > 1
"""

USER_ACTIVITY = f"""
SELECT user_id, n_rows, n_movies, n_movies >= 40 AS active, coalesce(n_clean, 0) AS n_ratings, mean_rating,
       coalesce(n_clean >= 2 AND n_values = 1, false) AS constant_rater
FROM (
    SELECT user_id, count(*) AS n_rows, count(DISTINCT movie_id) AS n_movies
    FROM ratings WHERE user_id IS NOT NULL GROUP BY ALL
) LEFT JOIN (
    SELECT user_id, count(*) AS n_clean, avg(rating) AS mean_rating, count(DISTINCT rating) AS n_values
    FROM ({CLEAN_RATINGS}) GROUP BY ALL
) USING (user_id)
"""

USABLE_CHANGES = f"""
SELECT DISTINCT * FROM rating_changes
WHERE {HAS_BOTH_IDS} AND changed_at IS NOT NULL AND (change_type = 'delete' OR change_type = 'upsert' AND {IS_VALID_RATING})
"""

MERGE_RATING_CHANGES = f"""
SELECT user_id, movie_id, rating, rated_at, change_id FROM (
    SELECT user_id, movie_id, rating, changed_at AS rated_at, change_id, change_type FROM ({USABLE_CHANGES})
    UNION ALL SELECT *, NULL, 'upsert' FROM ({CLEAN_RATINGS})
)
QUALIFY change_type = 'upsert' AND row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, change_id DESC NULLS LAST
) = 1
"""

REFRESH_MOVIE_STATS = f"""
SELECT movie_id, count(before) AS old_count, coalesce(sum(before), 0) AS old_sum,
       count(after) AS rating_count, coalesce(sum(after), 0) AS rating_sum,
       rating_sum / (rating_count + 90000) AS score
FROM (
    SELECT movie_id, rating AS before, NULL AS after FROM ({CLEAN_RATINGS})
    UNION ALL SELECT movie_id, NULL, rating FROM ({MERGE_RATING_CHANGES})
) GROUP BY movie_id
"""
