"""Brute-force DuckDB SQL for the exact text queries. It compares strings where the operators use hashes."""

# Treat every row as a separate document, even if its id is null or duplicated.
_DOCUMENTS_CTE = "docs AS MATERIALIZED (SELECT row_number() OVER () doc, doc_id, coalesce(text, '') body FROM documents)"
_LOWERCASE_EXPR = (
    "translate(body, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_ALNUM_WORDS_EXPR = (
    rf"regexp_extract_all({_LOWERCASE_EXPR}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_WORDS_EXPR = rf"regexp_extract_all({_LOWERCASE_EXPR}, '[^\x20\x09-\x0D]+')"

REPEATED_PASSAGES = f"""
WITH {_DOCUMENTS_CTE},
encoded AS (SELECT doc, doc_id, encode(body) octets, strlen(body) n_bytes FROM docs),
places AS (SELECT doc, doc_id, octets, unnest(range(n_bytes - 49)) place FROM encoded),
windows AS (SELECT doc, doc_id, place, octets[place + 1 : place + 50] passage FROM places),
cuts AS (
    SELECT doc, place, true is_repeat FROM windows
    QUALIFY min(doc_id) OVER (PARTITION BY passage) < coalesce(doc_id, 9223372036854775807)
    UNION ALL SELECT doc, n_bytes, false FROM encoded
),
gaps AS (SELECT *, lag(place + 50, 1, 0) OVER (PARTITION BY doc ORDER BY place) resumed FROM cuts),
outcomes AS (
    SELECT doc_id, n_bytes, count(*) FILTER (is_repeat) n_spans,
        unhex(coalesce(string_agg(hex(octets[resumed + 1 : place]), '' ORDER BY place) FILTER (place > 0), '')) kept
    FROM gaps JOIN encoded USING (doc) WHERE resumed = 0 OR resumed < place GROUP BY doc, doc_id, n_bytes
)
SELECT doc_id, n_bytes, n_bytes - octet_length(kept) n_removed, n_spans, sha256(kept) kept_sha256 FROM outcomes
"""

BENCHMARK_OVERLAP = f"""
WITH {_DOCUMENTS_CTE},
items AS (SELECT item_id, {_ALNUM_WORDS_EXPR} words FROM (SELECT item_id::VARCHAR item_id, text body FROM benchmark)),
windows AS (
    SELECT item_id, words[place + 1 : place + 10] passage
    FROM (SELECT *, unnest(range(greatest(len(words) - 9, 1))) place FROM items WHERE len(words) > 0)
),
texts AS (SELECT doc, doc_id, {_ALNUM_WORDS_EXPR} words FROM docs),
stretches AS (
    SELECT doc, place, list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) ahead
    FROM (SELECT doc, unnest(words) word, unnest(range(len(words))) place FROM texts)
),
passages AS (
    SELECT doc, place, ahead[1 : n + 1] passage FROM (SELECT *, unnest(range(len(ahead))) n FROM stretches)
),
covered AS (
    SELECT doc, item_id, unnest(range(place, place + len(passage))) hit FROM passages JOIN windows USING (passage)
),
hits AS (
    SELECT doc, count(DISTINCT hit) n_hit, count(DISTINCT item_id) n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) item_ids
    FROM covered GROUP BY doc
)
SELECT doc_id, len(words) n_words, coalesce(n_hit, 0) n_hit, coalesce(n_items, 0) n_items,
    sha256(coalesce(item_ids, '')) items_sha256, hits.doc IS NOT NULL contaminated
FROM texts LEFT JOIN hits USING (doc)
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE {_DOCUMENTS_CTE},
texts AS (SELECT doc, {_WHITESPACE_WORDS_EXPR} words FROM docs),
shingles AS (
    SELECT DISTINCT doc, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) shingle
    FROM (SELECT doc, len(words) n_words, unnest(words) word, unnest(range(len(words))) place FROM texts)
    WINDOW onward AS (PARTITION BY doc ORDER BY place) QUALIFY place <= greatest(n_words - 3, 0)
),
members AS (SELECT *, count(*) OVER (PARTITION BY doc) n FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc, b.doc partner FROM members a JOIN members b USING (shingle) WHERE a.doc != b.doc
    GROUP BY a.doc, b.doc, a.n, b.n HAVING 100 * count(*) >= 90 * (a.n + b.n - count(*))
),
reached AS (SELECT doc, doc_id other_id FROM docs UNION SELECT partner, other_id FROM reached JOIN links USING (doc))
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE doc = docs.doc) n_shingles,
    (SELECT min(other_id) FROM reached WHERE doc = docs.doc) component_id,
    (SELECT count(*) FROM links WHERE doc = docs.doc) n_links
FROM docs
"""
