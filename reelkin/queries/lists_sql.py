"""DuckDB reference SQL for ``queries.lists``."""

from reelkin.queries.baseline_sql import DCG_EXPR, PRECISION_SUM_EXPR, ideal_dcg_sql
from reelkin.queries.ratings_sql import FILTER_RELEVANT, INTERACTIONS

RECOMMENDATION_LISTS = """
SELECT list_id, row_number() OVER (PARTITION BY list_id ORDER BY place) AS pos, user_id, ranker, movie_id, score
FROM (
    SELECT list_id, user_id, ranker, place, entry.movie_id, entry.score
    FROM (
        SELECT *, unnest(recommendations) AS entry, generate_subscripts(recommendations, 1) AS place FROM ranked_lists
    )
    WHERE entry.movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY list_id, entry.movie_id ORDER BY place) = 1
) QUALIFY pos <= 100
"""

_OUTCOMES = f"""
SELECT list_id, user_id, ranker, k::BIGINT AS k, count(*) AS n_relevant,
       coalesce(list(pos ORDER BY pos) FILTER (pos <= k), []) AS hits
FROM ranked_lists JOIN ({FILTER_RELEVANT}) USING (user_id)
LEFT JOIN (SELECT list_id, movie_id, pos FROM ({RECOMMENDATION_LISTS})) USING (list_id, movie_id)
CROSS JOIN (VALUES (10), (100)) cutoffs(k)
GROUP BY list_id, user_id, ranker, cutoffs.k
"""

LIST_AVERAGE_PRECISION = f"""
SELECT list_id, user_id, ranker, n_relevant, len(hits) AS n_hits, {PRECISION_SUM_EXPR} / n_relevant AS ap
FROM ({_OUTCOMES}) WHERE k = 100
"""

RANKING_METRICS = f"""
SELECT ranker, k, count(*) AS n_lists, avg({PRECISION_SUM_EXPR} / n_relevant) AS mean_ap,
       avg({PRECISION_SUM_EXPR} / least(n_relevant, k)) AS map_at_k, avg(len(hits) / k) AS precision_at_k,
       avg(len(hits) / n_relevant) AS recall_at_k, avg({DCG_EXPR} / {ideal_dcg_sql("k")}) AS ndcg_at_k
FROM ({_OUTCOMES}) GROUP BY ranker, k
"""

RANKER_COMPARISON = f"""
WITH scores AS (SELECT user_id, ranker, avg(ap) AS score FROM ({LIST_AVERAGE_PRECISION}) GROUP BY ALL)
SELECT ranker1, ranker2, count(*) AS n_users, count(*) FILTER (diff > 0) AS n_wins,
       count(*) FILTER (diff < 0) AS n_losses, count(*) FILTER (diff = 0) AS n_ties,
       avg(diff) AS mean_diff, stddev_samp(diff) / sqrt(count(*)) AS std_error
FROM (
    SELECT a.ranker AS ranker1, b.ranker AS ranker2, round(a.score - b.score, 12) AS diff
    FROM scores a JOIN scores b USING (user_id) WHERE a.ranker < b.ranker
) GROUP BY ranker1, ranker2
"""

CATALOG_COVERAGE = f"""
SELECT ranker, count(*) AS n_entries, count(*) - count(movies.movie_id) AS n_unknown,
       count(DISTINCT movies.movie_id) AS n_covered,
       n_covered / nullif((SELECT count(*) FROM movies), 0) AS coverage, avg(coalesce(audience, 0)) AS mean_audience
FROM ({RECOMMENDATION_LISTS}) entries
LEFT JOIN (SELECT movie_id, count(*) AS audience FROM ({INTERACTIONS}) GROUP BY ALL) USING (movie_id)
LEFT JOIN movies ON movies.movie_id = entries.movie_id
GROUP BY ranker
"""
