"""DuckDB reference SQL for the queries in ``queries.similarity``."""

from reelkin.queries.ratings_sql import (
    CLEAN_RATINGS,
    INTERACTIONS,
    MERGE_RATING_CHANGES,
)
from reelkin.queries.splits_sql import SELECT_SPLIT


def _lsh_search_ctes(interactions_sql: str = INTERACTIONS, band: str = "band") -> str:
    """Build the ``sets``, ``minima``, ``buckets`` and ``candidates`` CTEs for a MinHash LSH search."""
    return f"""
    sets AS (
        SELECT user_id, count(*) AS n_movies, list(movie_id) AS movies
        FROM ({interactions_sql}) GROUP BY user_id HAVING n_movies >= 40
    ), minima AS (
        SELECT user_id, n_movies, hash_id, band,
               min(((coef_a::HUGEINT * movie_id + coef_b) % 2147483647 + 2147483647) % 2147483647)::BIGINT AS min_hash
        FROM (SELECT user_id, n_movies, unnest(movies) AS movie_id FROM sets),
             (SELECT hash_id, coef_a, coef_b, ({band})::BIGINT AS band FROM hash_coefficients)
        GROUP BY ALL
    ), buckets AS (
        SELECT user_id, band, sha1(string_agg(min_hash, '_' ORDER BY hash_id)) AS bucket, n_movies
        FROM minima GROUP BY user_id, band, n_movies
    ), candidates AS (
        SELECT user1, user2, n_bands, a.n_movies AS n_movies1, b.n_movies AS n_movies2,
               len(list_intersect(a.movies, b.movies)) AS n_shared,
               n_movies1 + n_movies2 - n_shared AS n_union, n_shared / n_union AS similarity
        FROM (
            SELECT a.user_id AS user1, b.user_id AS user2, count(*) AS n_bands
            FROM buckets a JOIN buckets b USING (band, bucket) WHERE a.user_id < b.user_id GROUP BY ALL
        ) JOIN sets a ON a.user_id = user1 JOIN sets b ON b.user_id = user2
    )"""


def candidate_pairs_sql(band_width: int) -> str:
    """Build the candidate pairs query for bands of ``band_width`` consecutive hashes, ordered by ``hash_id``."""
    return f"WITH {_lsh_search_ctes(band=f'(row_number() OVER (ORDER BY hash_id) - 1) // {band_width}')} SELECT * FROM candidates"


USER_ITEM_SETS = f"""
SELECT user_id, count(*) AS n_movies, string_agg(movie_id, ',' ORDER BY movie_id) AS movie_ids
FROM ({INTERACTIONS}) GROUP BY user_id
"""
USER_MOVIE_SETS = f"{USER_ITEM_SETS} HAVING n_movies >= 40"
MINHASH_SIGNATURES = (
    f"WITH {_lsh_search_ctes()} SELECT user_id, hash_id, min_hash FROM minima"
)
LSH_BANDS = f"WITH {_lsh_search_ctes()} SELECT * FROM buckets"
LSH_CANDIDATE_PAIRS = f"WITH {_lsh_search_ctes()} SELECT user1, user2, n_bands, n_shared, similarity FROM candidates"
TWIN_PAIRS = f"WITH {_lsh_search_ctes()} SELECT user1, user2, similarity FROM candidates WHERE 10 * n_shared >= 9 * n_union"

LSH_BUCKETS = f"""
SELECT band, bucket, count(*) AS n_users, n_users * (n_users - 1) // 2 AS n_pairs, min(user_id) AS first_user
FROM ({LSH_BANDS}) GROUP BY band, bucket
"""

LSH_COUNTS = f"""
WITH {_lsh_search_ctes()}
SELECT (SELECT count(*) FROM sets) AS n_users, count(*) AS n_pairs, coalesce(sum(n_bands), 0)::BIGINT AS n_collisions
FROM candidates
"""

SIMILAR_USERS_BY_THRESHOLD = f"""
WITH {_lsh_search_ctes()}
SELECT min_movies::BIGINT AS min_movies,
       row_number() OVER (PARTITION BY min_movies ORDER BY similarity DESC, user1, user2) AS pos,
       user1, user2, n_movies1, n_movies2, similarity
FROM candidates JOIN (VALUES (40), (100)) thresholds(min_movies) ON least(n_movies1, n_movies2) >= min_movies
QUALIFY pos <= 100
"""
SIMILAR_USERS = f"SELECT pos, user1, user2, similarity FROM ({SIMILAR_USERS_BY_THRESHOLD}) WHERE min_movies = 40"

LSH_BANDING_SWEEP = " UNION ALL ".join(f"""(
    WITH {_lsh_search_ctes(band=f"(row_number() OVER (ORDER BY hash_id) - 1) // {width}")}
    SELECT {width}::BIGINT AS band_width, (SELECT count(*) FROM sets) AS n_users,
           coalesce(sum(n_bands), 0)::BIGINT AS n_collisions, count(*) AS n_pairs,
           count(*) FILTER (5 * n_shared >= 4 * n_union) AS n_close
    FROM candidates
    )""" for width in (8, 16, 32))

REFRESH_TWIN_PAIRS = f"""
SELECT user1, user2, before.similarity AS old_similarity, after.similarity AS new_similarity,
       CASE WHEN old_similarity IS NULL THEN 'added' WHEN new_similarity IS NULL THEN 'removed'
            WHEN old_similarity = new_similarity THEN 'same' ELSE 'changed' END AS status
FROM (WITH {_lsh_search_ctes(CLEAN_RATINGS)} SELECT * FROM candidates) AS before
FULL JOIN (WITH {_lsh_search_ctes(MERGE_RATING_CHANGES)} SELECT * FROM candidates) AS after USING (user1, user2)
"""

OVERLAPPING_ACTIVE_PAIRS = f"""
WITH active AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM ({INTERACTIONS}) QUALIFY n >= 40)
SELECT a.user_id AS user1, b.user_id AS user2, count(*) AS n_shared, a.n + b.n - n_shared AS n_union,
       n_shared / n_union AS similarity
FROM active a JOIN active b USING (movie_id) WHERE a.user_id < b.user_id GROUP BY a.user_id, b.user_id, a.n, b.n
"""
SIMILAR_PAIRS_EXACT = (
    f"SELECT * FROM ({OVERLAPPING_ACTIVE_PAIRS}) WHERE 5 * n_shared >= 4 * n_union"
)

LSH_RECALL_REPORT = f"""
SELECT level_pct, count(pairs.user1) AS n_pairs, count(n_bands) AS n_found, n_found / nullif(n_pairs, 0) AS recall
FROM range(80, 101, 5) levels(level_pct)
LEFT JOIN ({SIMILAR_PAIRS_EXACT}) pairs ON level_pct = 5 * (20 * pairs.n_shared // pairs.n_union)
LEFT JOIN ({LSH_CANDIDATE_PAIRS}) USING (user1, user2)
GROUP BY level_pct
"""

IDENTICAL_HISTORY_GROUPS = f"""
SELECT min(user_id) AS first_user, count(*) AS n_users, n_movies, n_users * (n_users - 1) // 2 AS n_pairs
FROM ({USER_ITEM_SETS}) GROUP BY movie_ids, n_movies HAVING n_users > 1
"""

TWIN_RECOMMENDATIONS = f"""
WITH twins AS (
    SELECT unnest([user1, user2]) AS user_id, unnest([user2, user1]) AS twin, similarity FROM ({LSH_CANDIDATE_PAIRS})
), backed AS (
    SELECT twins.user_id, movie_id, count(*) AS n_twins, round(sum(similarity), 9) AS score
    FROM twins JOIN ({CLEAN_RATINGS}) clean ON clean.user_id = twin AND rating >= 3 GROUP BY ALL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS pos, movie_id, n_twins, score
FROM backed ANTI JOIN ratings USING (user_id, movie_id) QUALIFY pos <= 100
"""

TWIN_SEGMENTS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([user1, user2]) AS user_id, unnest([user2, user1]) AS twin FROM ({TWIN_PAIRS})
), reached(user_id, other) AS (
    SELECT user_id, user_id FROM links
    UNION SELECT reached.user_id, twin FROM reached JOIN links ON links.user_id = other
)
SELECT * FROM (SELECT user_id, min(other) AS segment_id, count(*) AS segment_size FROM reached GROUP BY ALL)
JOIN (SELECT user_id, count(*) AS n_twins FROM links GROUP BY ALL) USING (user_id)
"""

MERGE_TWIN_ACCOUNTS = f"""
SELECT owner AS user_id, movie_id, rating, rated_at, account AS source_user_id,
       count(*) OVER (PARTITION BY owner, movie_id) AS n_accounts
FROM (
    SELECT coalesce(segment_id, user_id) AS owner, user_id AS account, movie_id, rating, rated_at
    FROM ({CLEAN_RATINGS}) LEFT JOIN ({TWIN_SEGMENTS}) USING (user_id)
)
QUALIFY row_number() OVER (PARTITION BY owner, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC, account) = 1
"""


def _movie_neighbors_sql(interactions_sql: str, min_raters: int, k: int) -> str:
    return f"""
    WITH often_rated AS (
        SELECT *, count(*) OVER (PARTITION BY movie_id) AS n FROM ({interactions_sql}) QUALIFY n >= {min_raters}
    ), pairs AS (
        SELECT a.movie_id, b.movie_id AS neighbor_id, count(*) AS n_shared,
               n_shared / (a.n + b.n - n_shared) AS similarity
        FROM often_rated a JOIN often_rated b USING (user_id) WHERE a.movie_id <> b.movie_id
        GROUP BY a.movie_id, b.movie_id, a.n, b.n
    )
    SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, neighbor_id) AS pos,
           neighbor_id, n_shared, similarity
    FROM pairs QUALIFY pos <= {k}
    """


SIMILAR_MOVIES = _movie_neighbors_sql(INTERACTIONS, 40, 10)

MOVIE_NEIGHBOR_RECOMMENDER = f"""
WITH train AS ({SELECT_SPLIT}), backed AS (
    SELECT user_id, neighbor_id AS movie_id, count(*) AS n_backers, sum(similarity) AS score
    FROM train JOIN ({_movie_neighbors_sql("FROM train", 1, 100)}) USING (movie_id)
    WHERE rating >= 3 GROUP BY user_id, neighbor_id
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS pos,
       movie_id, n_backers, score
FROM backed ANTI JOIN train USING (user_id, movie_id) QUALIFY pos <= 100
"""
