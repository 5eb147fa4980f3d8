"""DuckDB reference SQL for ``queries.content``."""

from reelkin.queries.ratings_sql import HAS_BOTH_IDS, CLEAN_RATINGS

MOVIE_TAG_FEATURES = f"""
WITH counts AS (
    SELECT movie_id, lower(trim(tag_text, ' ')) AS tag, count(DISTINCT user_id) AS n_users
    FROM movie_tags WHERE {HAS_BOTH_IDS} AND tag <> '' GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY tag) AS n_movies,
       n_users * ln((SELECT count(DISTINCT movie_id) FROM counts) / n_movies) AS weight
FROM counts
"""

USABLE_GENOMES = """
SELECT * FROM movie_genome
WHERE len(relevance) = 64 AND len([x FOR x IN relevance IF x BETWEEN 0 AND 1]) = 64 AND list_max(relevance) > 0
"""

COLD_MOVIE_RECOMMENDATIONS = f"""
WITH clean AS ({CLEAN_RATINGS}), usable AS ({USABLE_GENOMES}), profiles AS (
    SELECT user_id, list(mean ORDER BY dim) AS profile FROM (
        SELECT user_id, dim, avg(relevance[dim]) AS mean
        FROM clean JOIN usable USING (movie_id), range(1, 65) dims(dim) WHERE rating >= 3 GROUP BY ALL
    ) GROUP BY user_id
), scored AS (
    SELECT user_id, movie_id, round(list_cosine_similarity(profile, relevance), 9) AS score
    FROM profiles, (SELECT * FROM usable ANTI JOIN clean USING (movie_id))
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS pos, movie_id, score
FROM scored QUALIFY pos <= 10
"""
