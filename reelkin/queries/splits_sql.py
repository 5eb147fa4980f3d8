"""DuckDB reference SQL for the queries in ``queries.splits``."""

from reelkin.queries.ratings_sql import CLEAN_RATINGS

SPLIT_NAMES = "(VALUES ('train'), ('val'), ('test')) names(split)"


def _split_sql(ratings_sql: str, order_by: str) -> str:
    return f"""
    SELECT user_id, movie_id, rating,
           row_number() OVER (PARTITION BY user_id ORDER BY {order_by}) AS row_num,
           count(*) OVER (PARTITION BY user_id) AS user_count,
           CASE WHEN row_num <= floor(0.6 * user_count) THEN 'train'
                WHEN row_num <= floor(0.8 * user_count) THEN 'val' ELSE 'test' END AS split
    FROM ({ratings_sql})
    """


def random_split_sql(ratings_sql: str = CLEAN_RATINGS, seed: int = 5024) -> str:
    return _split_sql(ratings_sql, f"md5('{seed}:' || user_id || ':' || movie_id)")


SPLIT_RATINGS = random_split_sql()
TEMPORAL_SPLIT = f"SELECT * EXCLUDE (user_count) FROM ({_split_sql(CLEAN_RATINGS, 'rated_at NULLS FIRST, movie_id')})"
SHUFFLE_RANK = f"SELECT user_id, movie_id, rating, row_num FROM ({SPLIT_RATINGS})"
ATTACH_USER_COUNTS = (
    f"SELECT user_id, movie_id, rating, user_count FROM ({SPLIT_RATINGS})"
)
LABEL_SPLITS = f"SELECT user_id, movie_id, rating, split FROM ({SPLIT_RATINGS})"
SELECT_SPLIT = (
    f"SELECT user_id, movie_id, rating FROM ({SPLIT_RATINGS}) WHERE split = 'train'"
)
WRITE_SPLITS = LABEL_SPLITS
READ_SPLITS = f"{LABEL_SPLITS} WHERE split <> 'train'"

SPLIT_COUNTS = f"""
SELECT split, count(rating) AS n_ratings, count(*) FILTER (rating >= 3) AS n_relevant,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT user_id) FILTER (cold_user) AS n_cold_users,
       count(DISTINCT movie_id) FILTER (cold_movie) AS n_cold_movies
FROM {SPLIT_NAMES} LEFT JOIN (
    SELECT *, bool_and(split <> 'train') OVER (PARTITION BY user_id) AS cold_user,
              bool_and(split <> 'train') OVER (PARTITION BY movie_id) AS cold_movie
    FROM ({SPLIT_RATINGS})
) USING (split) GROUP BY split
"""

RELEVANT_MOVIES = f"""
SELECT split, user_id, count(*) AS n_relevant, string_agg(movie_id, ',' ORDER BY movie_id) AS movie_ids
FROM ({SPLIT_RATINGS}) WHERE rating >= 3 GROUP BY split, user_id
"""
RELEVANT_ITEMS = (
    f"SELECT * EXCLUDE (split) FROM ({RELEVANT_MOVIES}) WHERE split = 'val'"
)
