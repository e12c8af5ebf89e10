"""DuckDB reference queries for ``intake``."""

from platewise.plans import sql_parts as sql


def _merged(base_table: str, key: str, columns: str) -> str:
    return f"""merged AS (
        SELECT {key}, {columns}, 'kept' AS origin FROM {base_table} ANTI JOIN latest USING ({key})
        UNION ALL
        SELECT {key}, {columns}, if({key} IN (SELECT {key} FROM {base_table}), 'updated', 'inserted') FROM latest)"""


_MERGED_REVIEWS = f"""{sql.DISTINCT_REVIEWS}, {sql.REVIEW_RECORDS},
    {_merged("once", "review_id", "user_id, business_id, stars, text")}"""

LOAD_REVIEW_FILES_SQL = sql.build_query(
    sql.REVIEW_RECORDS, "SELECT * EXCLUDE (received_at, pos) FROM delivered"
)

LOAD_BUSINESS_FILES_SQL = sql.build_query(
    sql.BUSINESS_LINES, "SELECT * EXCLUDE (received_at) FROM business_lines"
)

AUDIT_REVIEW_FILES_SQL = sql.build_query(
    sql.REVIEW_RECORDS,
    """SELECT file_id, count(record) AS n_records, count(*) FILTER (NOT good) AS n_bad,
           count(*) FILTER (good AND contains(record, chr(10))) AS n_multiline
    FROM review_files LEFT JOIN review_records USING (file_id) GROUP BY file_id""",
)

VALIDATE_REVIEWS_SQL = f"""
SELECT * FROM (
    SELECT review_id, unnest([
        CASE WHEN n_rows > 1 THEN 'repeated' END,
        CASE WHEN user_id IS NULL THEN 'no_user'
             WHEN user_id NOT IN (SELECT user_id FROM reviewers) THEN 'unknown_user' END,
        CASE WHEN business_id IS NULL THEN 'no_business'
             WHEN business_id NOT IN (SELECT business_id FROM businesses) THEN 'unknown_business' END,
        CASE WHEN NOT coalesce({sql.STARS} BETWEEN 1 AND 5, false) THEN 'bad_stars' END,
        CASE WHEN NOT coalesce(regexp_matches(text, '[A-Za-z]'), false) THEN 'no_text' END]) AS problem, n_rows
    FROM (SELECT *, count(*) AS n_rows FROM reviews GROUP BY ALL))
WHERE problem IS NOT NULL"""

RECONCILE_REVIEW_COUNTS_SQL = sql.build_query(
    f"""declared AS (
        SELECT user_id, true AS listed, max({sql.whole_number("trim(review_count, ' ')")}) AS n_declared
        FROM reviewers GROUP BY user_id)""",
    f"""SELECT user_id, coalesce(any_value(listed), false) AS listed, any_value(n_declared) AS n_declared,
           count(review_id) AS n_rows, count(DISTINCT review_id) AS n_reviews,
           count(DISTINCT review_id) FILTER ({sql.IS_POSITIVE}) AS n_positive,
           any_value(n_declared) - count(DISTINCT review_id) AS n_missing
    FROM declared FULL JOIN reviews USING (user_id) WHERE user_id IS NOT NULL GROUP BY user_id""",
)

MERGE_REVIEW_FILES_SQL = sql.build_query(_MERGED_REVIEWS, "SELECT * FROM merged")

MERGE_BUSINESS_FILES_SQL = sql.build_query(
    sql.BUSINESS_LINES,
    f"""latest AS (
        SELECT * FROM business_lines WHERE good
        {sql.first(1, "business_id", "received_at DESC, file_id DESC, line_no DESC")})""",
    f"starting AS (SELECT * FROM businesses {sql.first(1, 'business_id', 'name, city, is_open, categories')})",
    _merged("starting", "business_id", "name, city, is_open, categories"),
    "SELECT * FROM merged",
)

REFRESH_USER_TERM_COUNTS_SQL = sql.build_query(
    _MERGED_REVIEWS,
    f"""SELECT user_id, word, count(*) FILTER (earlier) AS n_before, count(*) FILTER (NOT earlier) AS n_after FROM (
        SELECT user_id, true AS earlier, unnest({sql.words("text")}) AS word FROM once WHERE {sql.IS_LIKED}
        UNION ALL SELECT user_id, false, unnest({sql.words("text")}) FROM merged WHERE {sql.IS_LIKED})
    GROUP BY user_id, word HAVING n_before <> n_after""",
)
