"""DuckDB reference SQL for ``queries.baseline``."""

from reelkin.queries.ratings_sql import (
    CLEAN_RATINGS,
    INGEST_RATINGS_CSV,
    clean_ratings_sql,
)
from reelkin.queries.splits_sql import (
    RELEVANT_ITEMS,
    SELECT_SPLIT,
    SPLIT_NAMES,
    SPLIT_RATINGS,
    random_split_sql,
)

_BETA_GRID = "0, 10, 100, 1000, 10000, 90000"

# Precision sum and DCG over a list of hit positions, followed by the ideal DCG.
PRECISION_SUM_EXPR = "coalesce(list_sum([hit / place FOR place, hit IN hits]), 0)"
DCG_EXPR = "coalesce(list_sum([1 / log2(place + 1) FOR place IN hits]), 0)"


def ideal_dcg_sql(k: str) -> str:
    return f"list_sum([1 / log2(place + 1) FOR place IN generate_series(1, least(n_relevant, {k}))])"


def _baseline_ctes(splits: str = SPLIT_RATINGS, betas: str = "90000") -> str:
    """Build the CTEs for ``splits``, ``outcomes`` per user, and ``scores`` per beta and split."""
    return f"""
    splits AS ({splits}), betas AS (SELECT unnest([{betas}])::BIGINT AS beta),
    ranking AS (
        SELECT beta, movie_id,
               row_number() OVER (PARTITION BY beta ORDER BY sum(rating) / (count(*) + beta) DESC, movie_id) AS pos
        FROM splits, betas WHERE split = 'train' GROUP BY beta, movie_id QUALIFY pos <= 100
    ), outcomes AS (
        SELECT *, {PRECISION_SUM_EXPR} / n_relevant AS ap FROM (
            SELECT beta, split, user_id, count(*) AS n_relevant,
                   coalesce(list(pos ORDER BY pos) FILTER (pos IS NOT NULL), []) AS hits
            FROM splits CROSS JOIN betas LEFT JOIN ranking USING (beta, movie_id)
            WHERE rating >= 3 GROUP BY beta, split, user_id
        )
    ), scores AS (
        SELECT split, beta, count(ap) AS n_users, avg(ap) AS mean_ap
        FROM {SPLIT_NAMES} CROSS JOIN betas LEFT JOIN outcomes USING (split, beta) GROUP BY split, beta
    )"""


_BEST_BETA = "SELECT beta FROM scores WHERE split = 'val' ORDER BY round(mean_ap, 9) DESC NULLS LAST, beta LIMIT 1"

ITEM_STATS = f"SELECT movie_id, sum(rating) AS rating_sum, count(*) AS rating_count FROM ({SELECT_SPLIT}) GROUP BY ALL"
DAMPED_SCORES = (
    f"SELECT *, rating_sum / (rating_count + 90000) AS score FROM ({ITEM_STATS})"
)
MOVIE_DAMPED_SCORES = f"SELECT *, row_number() OVER (ORDER BY score DESC, movie_id) AS pos FROM ({DAMPED_SCORES})"
TOP_ITEMS = f"SELECT pos, movie_id, score FROM ({MOVIE_DAMPED_SCORES}) WHERE pos <= 100"
ATTACH_GLOBAL_RANKING = (
    f"SELECT user_id, pos, movie_id FROM ({RELEVANT_ITEMS}), ({TOP_ITEMS})"
)

JOIN_PREDICTIONS_LABELS = f"""
WITH {_baseline_ctes()}
SELECT split, user_id, n_relevant, coalesce(array_to_string(hits, ','), '') AS hit_places, ap
FROM outcomes WHERE split <> 'train'
"""

EVALUATE_POPULARITY = f"WITH {_baseline_ctes()} SELECT * FROM scores"
MEAN_AVERAGE_PRECISION = f"WITH {_baseline_ctes()} SELECT split, n_users, mean_ap FROM scores WHERE split <> 'train'"

TUNE_POPULARITY = f"""
WITH {_baseline_ctes(betas=_BETA_GRID)}
SELECT beta, n_users, mean_ap, beta = ({_BEST_BETA}) AS best FROM scores WHERE split = 'val'
"""
BEST_PARAMS = f"SELECT beta, n_users, mean_ap FROM ({TUNE_POPULARITY}) WHERE best"

BASELINE_STUDY_FROM_CSV = f"""
WITH {_baseline_ctes(random_split_sql(clean_ratings_sql(f"({INGEST_RATINGS_CSV})")), _BETA_GRID)}
SELECT * FROM scores WHERE beta = ({_BEST_BETA})
"""

_SCORES_BY_SEED = " UNION ALL ".join(
    f"(WITH {_baseline_ctes(random_split_sql(seed=seed))} SELECT {seed}::BIGINT AS seed, * EXCLUDE (beta) FROM scores)"
    for seed in range(5024, 5029)
)
SPLIT_STABILITY = f"""
SELECT *, round(stddev_samp(mean_ap) OVER (PARTITION BY split), 12) AS spread
FROM ({_SCORES_BY_SEED}) WHERE split <> 'train'
"""

POPULARITY_RANKING_METRICS = f"""
WITH {_baseline_ctes()}, users AS (
    SELECT user_id, unnest(['all', CASE WHEN n = 0 THEN 'cold' WHEN n < 40 THEN 'light' ELSE 'heavy' END]) AS activity
    FROM (SELECT user_id, count(*) FILTER (split = 'train') AS n FROM splits GROUP BY ALL)
)
SELECT split, activity, count(*) AS n_users, avg(len(hits) / 100) AS precision_at_100,
       avg(len(hits) / n_relevant) AS recall_at_100, avg({PRECISION_SUM_EXPR} / least(n_relevant, 100)) AS map_at_100,
       avg({DCG_EXPR} / {ideal_dcg_sql("100")}) AS ndcg_at_100
FROM outcomes JOIN users USING (user_id) WHERE split <> 'train' GROUP BY split, activity
"""

BASELINE_ON_TRAINED_USERS = f"""
WITH {_baseline_ctes()}
SELECT split, count(*) AS n_users, avg(ap) AS mean_ap, avg(len(hits) / 100) AS precision_at_100,
       avg(len(hits) / n_relevant) AS recall_at_100, avg({DCG_EXPR} / {ideal_dcg_sql("100")}) AS ndcg_at_100
FROM outcomes WHERE split <> 'train' AND user_id IN (SELECT user_id FROM splits WHERE split = 'train') GROUP BY split
"""

_OVERALL_SCORES = f"""
SELECT movie_id, count(*) AS rating_count, sum(rating) / (count(*) + 90000) AS score
FROM ({CLEAN_RATINGS}) GROUP BY ALL
"""

POPULARITY_RECOMMEND_UNSEEN = f"""
WITH clean AS ({CLEAN_RATINGS}), offered AS (
    SELECT user_id, movie_id, score, place
    FROM (SELECT user_id, count(*) AS n_seen FROM clean GROUP BY ALL)
    JOIN (SELECT *, row_number() OVER (ORDER BY score DESC, movie_id) AS place FROM ({_OVERALL_SCORES}))
    ON place <= n_seen + 100
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY place) AS pos, movie_id, score
FROM offered ANTI JOIN clean USING (user_id, movie_id) QUALIFY pos <= 100
"""

TOP_MOVIES_BY_GENRE = f"""
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY score DESC, movie_id) AS pos,
       movie_id, title, rating_count, score
FROM (SELECT DISTINCT movie_id, title, trim(unnest(string_split(genres, '|')), ' ') AS genre FROM movies)
JOIN ({_OVERALL_SCORES}) USING (movie_id) WHERE genre <> '' QUALIFY pos <= 100
"""

_BIAS_ITERATION_CTES = ", ".join(f"""
    movies{n} AS (
        SELECT movie_id, count(*) AS n_ratings, sum(centred - users{n - 1}.bias) / (count(*) + 10) AS bias
        FROM train JOIN users{n - 1} USING (user_id) GROUP BY movie_id
    ), users{n} AS (
        SELECT user_id, count(*) AS n_ratings, sum(centred - movies{n}.bias) / (count(*) + 10) AS bias
        FROM train JOIN movies{n} USING (movie_id) GROUP BY user_id
    )""" for n in range(1, 11))
BIAS_BASELINE = f"""
WITH train AS MATERIALIZED (SELECT user_id, movie_id, rating - avg(rating) OVER () AS centred FROM ({SELECT_SPLIT})),
users0 AS (SELECT DISTINCT user_id, 0 AS bias FROM train), {_BIAS_ITERATION_CTES}
SELECT 'user' AS side, user_id AS entity_id, n_ratings, round(bias, 12) AS bias FROM users10
UNION ALL SELECT 'movie', movie_id, n_ratings, round(bias, 12) FROM movies10
"""
