"""DuckDB reference SQL for the queries in ``queries.pairs``."""

from reelkin.queries.ratings_sql import (
    CLEAN_RATINGS,
    DISTINCT_USERS,
    FILTER_ACTIVE_USERS,
    INTERACTIONS,
)
from reelkin.queries.similarity_sql import (
    SIMILAR_PAIRS_EXACT,
    SIMILAR_USERS,
    candidate_pairs_sql,
)

_COHORT_PAIRS = """
SELECT DISTINCT cohort, least(a, b) AS user1, greatest(a, b) AS user2
FROM (SELECT cohort, user1 AS a, user2 AS b FROM user_pairs) WHERE a <> b
"""
_CORRELATION_AGGREGATES = "count(user1) AS n_pairs, count(correlation) AS n_defined, round(avg(correlation), 9) AS mean_corr"


def _co_ratings_sql(pairs_sql: str) -> str:
    return f"""
    WITH clean AS ({CLEAN_RATINGS}), firsts AS MATERIALIZED (
        SELECT user1, user2, movie_id, rating AS rating1
        FROM (SELECT DISTINCT user1, user2 FROM ({pairs_sql})) JOIN clean ON user_id = user1
    )
    SELECT firsts.*, rating AS rating2 FROM firsts JOIN clean ON user_id = user2 AND clean.movie_id = firsts.movie_id
    """


def _with_correlation_sql(pairs_sql: str) -> str:
    return f"""
    WITH listed AS ({pairs_sql})
    SELECT * FROM listed LEFT JOIN (
        SELECT user1, user2, count(*) AS n_co_rated, corr(rating1, rating2) AS correlation
        FROM ({_co_ratings_sql("SELECT * FROM listed")}) GROUP BY user1, user2
        HAVING min(rating1) < max(rating1) AND min(rating2) < max(rating2)
    ) USING (user1, user2)
    """


def _with_similarity_sql(pairs_sql: str) -> str:
    return f"""
    WITH sets AS (SELECT user_id, list(movie_id) AS movies FROM ({INTERACTIONS}) GROUP BY ALL)
    SELECT pairs.*, coalesce(len(a.movies), 0) AS n_movies1, coalesce(len(b.movies), 0) AS n_movies2,
           coalesce(len(list_intersect(a.movies, b.movies)), 0) AS n_shared,
           n_shared / greatest(n_movies1 + n_movies2 - n_shared, 1) AS similarity
    FROM ({pairs_sql}) pairs LEFT JOIN sets a ON a.user_id = user1 LEFT JOIN sets b ON b.user_id = user2
    """


def _shuffle_users_sql(users_sql: str) -> str:
    return f"SELECT row_number() OVER (ORDER BY md5('2504:' || user_id)) AS pos, user_id FROM ({users_sql})"


def _pair_adjacent_users_sql(shuffled_users_sql: str) -> str:
    return f"""
    SELECT (pos + 1) // 2 AS pair_no, min(user_id) AS user1, max(user_id) AS user2
    FROM ({shuffled_users_sql}) GROUP BY pair_no HAVING count(*) = 2
    """


DISTINCT_PAIRS = f"SELECT DISTINCT user1, user2 FROM ({_COHORT_PAIRS})"

PAIR_JACCARD = _with_similarity_sql(DISTINCT_PAIRS)

TOP_PAIRS = f"""
SELECT row_number() OVER (ORDER BY similarity DESC, user1, user2) AS pos, user1, user2, similarity
FROM ({PAIR_JACCARD}) QUALIFY pos <= 100
"""
WRITE_PAIRS_CSV = f"SELECT user1, user2, similarity FROM ({TOP_PAIRS})"

CO_RATINGS = _co_ratings_sql(DISTINCT_PAIRS)

PAIR_CORRELATIONS = f"""
SELECT user1, user2, n_co_rated AS n_shared, round(correlation, 9) AS correlation
FROM ({_with_correlation_sql(DISTINCT_PAIRS)}) WHERE n_co_rated IS NOT NULL
"""
MEAN_CORRELATION = (
    f"SELECT {_CORRELATION_AGGREGATES} FROM ({_with_correlation_sql(DISTINCT_PAIRS)})"
)
COHORT_MEAN_CORRELATION = f"SELECT cohort, {_CORRELATION_AGGREGATES} FROM ({_with_correlation_sql(_COHORT_PAIRS)}) GROUP BY cohort"

CORRELATION_BY_SIMILARITY = f"""
SELECT 10 * (10 * n_shared // greatest(n_movies1 + n_movies2 - n_shared, 1)) AS level_pct, {_CORRELATION_AGGREGATES}
FROM ({_with_correlation_sql(PAIR_JACCARD)}) GROUP BY level_pct
"""

SAMPLE_USERS = f"{_shuffle_users_sql(DISTINCT_USERS)} QUALIFY pos <= 200"
RANDOM_PAIRS = _pair_adjacent_users_sql(SAMPLE_USERS)

VALIDATE_SIMILARITY = f"""
SELECT 'similar' AS cohort, {_CORRELATION_AGGREGATES} FROM ({_with_correlation_sql(SIMILAR_USERS)})
UNION ALL SELECT 'random', {_CORRELATION_AGGREGATES} FROM ({_with_correlation_sql(RANDOM_PAIRS)})
"""

_MOMENTS = "SELECT count(correlation) AS n, avg(correlation) AS mean, var_samp(correlation) AS variance"

TWIN_SIGNIFICANCE = f"""
SELECT a.n AS n_similar, round(a.mean, 9) AS mean_similar, b.n AS n_control, round(b.mean, 9) AS mean_control,
       CASE WHEN sqrt(a.variance / a.n + b.variance / b.n) >= 1e-9
            THEN round((a.mean - b.mean) / sqrt(a.variance / a.n + b.variance / b.n), 9) END AS t_stat
FROM ({_MOMENTS} FROM ({_with_correlation_sql(SIMILAR_USERS)})) a,
     ({_MOMENTS} FROM ({_with_correlation_sql(_pair_adjacent_users_sql(_shuffle_users_sql(FILTER_ACTIVE_USERS)))})) b
"""

_STUDIED_WIDTHS = [32, 16, 8, 4]
_CANDIDATES_BY_WIDTH = " UNION ALL ".join(
    f"SELECT {width} AS band_width, * FROM ({candidate_pairs_sql(width)})"
    for width in _STUDIED_WIDTHS
)

TWIN_STUDY = f"""
WITH banded AS MATERIALIZED ({_CANDIDATES_BY_WIDTH}), close AS MATERIALIZED ({SIMILAR_PAIRS_EXACT}), recalls AS (
    SELECT band_width, coalesce(count(user1) / nullif((SELECT count(*) FROM close), 0), 1) AS recall
    FROM (SELECT unnest({_STUDIED_WIDTHS})::BIGINT AS band_width)
    LEFT JOIN (FROM banded SEMI JOIN close USING (user1, user2)) USING (band_width)
    GROUP BY band_width
), chosen AS MATERIALIZED (
    FROM recalls ORDER BY if(recall >= 0.95, -band_width, band_width) LIMIT 1
), cohorts AS MATERIALIZED (
    SELECT 'similar' AS cohort, row_number() OVER (ORDER BY similarity DESC, user1, user2) AS pos, user1, user2
    FROM banded SEMI JOIN chosen USING (band_width) QUALIFY pos <= 100
    UNION ALL SELECT 'random', * FROM ({RANDOM_PAIRS})
)
SELECT cohort, pos, user1, user2, similarity, round(pairs.correlation, 9) AS correlation,
       round(avg(pairs.correlation) OVER (PARTITION BY cohort), 9) AS mean_corr, band_width, recall
FROM ({_with_correlation_sql(_with_similarity_sql("FROM cohorts"))}) pairs, chosen
"""
