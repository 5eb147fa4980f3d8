"""DuckDB reference SQL for the final results of the queries in ``queries.streams``."""

from reelkin.queries.lists_sql import RECOMMENDATION_LISTS
from reelkin.queries.ratings_sql import (
    ACCEPTED_LINES,
    MERGE_RATING_CHANGES,
    USABLE_CHANGES,
)
from reelkin.queries.similarity_sql import LSH_BANDS, TWIN_PAIRS

STREAM_INGEST_RATINGS_CSV = ACCEPTED_LINES
STREAM_USER_BANDS = LSH_BANDS
STREAM_TWIN_PAIRS = TWIN_PAIRS

STREAM_MERGE_RATINGS = f"""
SELECT user_id, movie_id, if(change_type = 'upsert', rating, NULL) AS rating, change_type = 'delete' AS deleted,
       changed_at, change_id
FROM ({USABLE_CHANGES})
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY changed_at DESC, change_id DESC) = 1
"""

STREAM_TOP_MOVIES = f"""
SELECT row_number() OVER (ORDER BY score DESC, movie_id) AS pos, * FROM (
    SELECT movie_id, count(*) AS rating_count, sum(rating) / (count(*) + 90000) AS score
    FROM ({MERGE_RATING_CHANGES}) GROUP BY movie_id
) QUALIFY pos <= 100
"""

STREAM_DAILY_MOVIE_STATS = f"""
SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_day, movie_id,
       count(*) FILTER (change_type = 'upsert') AS n_upserts, count(*) FILTER (change_type = 'delete') AS n_deletes,
       avg(rating) FILTER (change_type = 'upsert') AS mean_rating
FROM ({USABLE_CHANGES}) WHERE received_at <= changed_at + INTERVAL 168 HOURS GROUP BY change_day, movie_id
"""

STREAM_LIST_HITS = f"""
SELECT list_id, pos, user_id, ranker, movie_id, min(changed_at) AS liked_at
FROM ({RECOMMENDATION_LISTS})
JOIN (SELECT list_id, served_at FROM ranked_lists) USING (list_id)
JOIN rating_changes USING (user_id, movie_id)
WHERE change_type = 'upsert' AND rating IN (3, 3.5, 4, 4.5, 5)
  AND changed_at BETWEEN served_at AND served_at + INTERVAL 168 HOURS
GROUP BY ALL
"""
