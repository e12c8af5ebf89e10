"""Brute-force DuckDB SQL reference implementations of the corpus queries that have an exact result."""

REMOVE_SHARED_PASSAGES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS MATERIALIZED (
    SELECT row_id, doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER (
        PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) AS passage
    FROM words
), judged AS (
    SELECT *, coalesce(place + 49 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY passage), false) AS later
    FROM windows
), covered AS (
    SELECT *, bool_or(later) OVER (PARTITION BY row_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
), rest AS (
    SELECT row_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
    FROM covered WHERE NOT removed GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256
FROM texts LEFT JOIN rest USING (row_id)
"""

GROUP_NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT row_id, doc_id, list_distinct([
        array_to_string(words[place:place + 3], ' ')
        FOR place IN range(1, least(len(words), greatest(len(words) - 3, 1)) + 1)]) AS shingles
    FROM texts
), members AS MATERIALIZED (
    SELECT row_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.row_id AS source, b.row_id AS target
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.row_id, b.row_id, a.n, b.n
    HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
), reached AS (
    SELECT row_id, doc_id FROM sets
    UNION
    SELECT target, doc_id FROM reached JOIN links ON row_id = source
), components AS (
    SELECT row_id, min(doc_id) AS component_id FROM reached GROUP BY row_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets JOIN components USING (row_id)
"""
