"""DuckDB SQL for the results of ``text``."""

from platewise.plans import sql_parts as sql

TOKENIZE_REVIEWS_SQL = sql.build_query(
    sql.DISTINCT_REVIEWS,
    f"""SELECT *, nullif(lower(regexp_replace(token, '[^A-Za-z]', '', 'g')), '') AS word FROM (
        SELECT review_id, generate_subscripts(list, 1) - 1 AS pos, unnest(list) AS token
        FROM (SELECT review_id, {sql.tokens("text")} AS list FROM once))""",
)

STRIP_TRAINING_TEXT_SQL = r"""
SELECT line_id, regexp_replace(line, '[^A-Za-z0-9_ \t\n\v\f\r]', '', 'g') AS stripped,
       length(line) - length(stripped) AS n_removed
FROM corpus_lines"""

SPELLING_CORRECTIONS_SQL = sql.build_query(
    sql.REVIEW_VOCABULARY,
    sql.CORRECTIONS,
    "SELECT * FROM corrections ANTI JOIN known USING (word)",
)

STEM_VOCABULARY_SQL = sql.build_query(
    sql.REVIEW_VOCABULARY,
    sql.stems("vocabulary", "word"),
    "SELECT word, stem, n, count(*) OVER (PARTITION BY stem) AS n_forms FROM vocabulary JOIN stems ON form = word",
)

CLEAN_REVIEWS_SQL = sql.build_query(
    sql.DISTINCT_REVIEWS,
    sql.LEXICON,
    sql.cleaned("cleaned", "once", "review_id", "text"),
    "SELECT * EXCLUDE (n_words) FROM cleaned",
)

REMOVE_STOP_WORDS_SQL = sql.build_query(
    sql.DISTINCT_REVIEWS,
    f"""thinned AS (
        SELECT review_id, list, [word FOR word IN list IF NOT list_contains(stops, word)] AS kept
        FROM (SELECT review_id, {sql.words("text")} AS list, ARRAY{sql.STOP_WORDS} AS stops FROM once))""",
    """SELECT review_id, coalesce(array_to_string(thinned.kept, ' '), '') AS kept,
           len(thinned.kept) AS n_kept, len(list) - len(thinned.kept) AS n_dropped FROM thinned""",
)

CLEANING_STAGE_SIZES_SQL = sql.build_query(
    sql.LEXICON,
    f"kept AS (SELECT * FROM lexicon WHERE corrected NOT IN {sql.STOP_WORDS})",
    f"""SELECT 'tokens' AS stage, count(*) AS n_total, count(DISTINCT token) AS n_distinct
    FROM (SELECT unnest({sql.tokens("text")}) AS token FROM reviews)
    UNION ALL SELECT 'normalized', coalesce(sum(n), 0)::BIGINT, count(DISTINCT word) FROM lexicon
    UNION ALL SELECT 'corrected', coalesce(sum(n), 0)::BIGINT, count(DISTINCT corrected) FROM lexicon
    UNION ALL SELECT 'stopped', coalesce(sum(n), 0)::BIGINT, count(DISTINCT corrected) FROM kept
    UNION ALL SELECT 'stemmed', coalesce(sum(n), 0)::BIGINT, count(DISTINCT stem) FROM kept""",
)

WORDS_BY_SENTIMENT_SQL = sql.build_query(
    f"""counts AS (
        SELECT word, count(*) FILTER (positive) AS n_positive, count(*) FILTER (NOT positive) AS n_other
        FROM (SELECT {sql.IS_POSITIVE} AS positive, unnest({sql.words("text")}) AS word FROM reviews) GROUP BY word)""",
    """SELECT *, ((n_positive + 1) / sum(n_positive + 1) OVER ()) / ((n_other + 1) / sum(n_other + 1) OVER ()) AS lift
    FROM counts""",
)

WORD_COUNT_WITH_EMPTY_WORD_SQL = r"""
SELECT word, count(*) AS n FROM (
    SELECT unnest(regexp_extract_all(line, '\w+')) AS word FROM corpus_lines
    UNION ALL SELECT '' FROM corpus_lines WHERE line = '' OR regexp_matches(line, '^\W+\w'))
GROUP BY word"""
