"""DuckDB SQL for the results of the ``streams`` jobs after all available input has been processed."""

from platewise.plans import sql_parts as sql

STREAM_WORD_COUNT_SQL = """
SELECT word, count(*) AS n, min(received_at) AS first_seen
FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-z0-9_]+')) AS word, received_at FROM reviews) GROUP BY word"""

STREAM_REVIEW_FILE_UPSERT_SQL = sql.build_query(
    sql.REVIEW_RECORDS,
    "SELECT review_id, file_id, user_id, business_id, stars, text FROM latest",
)

STREAM_CLEAN_REVIEWS_SQL = sql.build_query(
    sql.DISTINCT_REVIEWS,
    sql.LEXICON,
    sql.cleaned("texts", "once", "review_id", "text"),
    f"SELECT review_id, user_id, stemmed AS cleaned FROM once JOIN texts USING (review_id) WHERE {sql.IS_POSITIVE}",
)

STREAM_USER_TERM_COUNTS_SQL = sql.build_query(
    sql.DISTINCT_REVIEWS,
    f"""SELECT user_id, word, count(*) AS tf, count(DISTINCT review_id) AS n_reviews
    FROM (SELECT user_id, review_id, unnest({sql.words("text")}) AS word FROM once WHERE {sql.IS_LIKED})
    GROUP BY ALL""",
)

STREAM_DOCUMENT_FREQUENCY_SQL = sql.build_query(
    sql.VECTORS, "SELECT word, df, idf FROM idf WHERE scope = 'business'"
)

STREAM_THRESHOLD_ALERTS_SQL = sql.build_query(
    sql.DISTINCT_REVIEWS,
    f"""SELECT 'user' AS side, user_id AS id, review_id, received_at FROM once WHERE {sql.IS_LIKED}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY received_at, review_id) = 100
    UNION ALL
    SELECT 'business', business_id, review_id, received_at FROM once WHERE {sql.IS_RESTAURANT}
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY received_at, review_id) = 1000""",
)

STREAM_MONTHLY_REVIEW_COUNTS_SQL = sql.build_query(
    sql.DISTINCT_REVIEWS,
    f"""SELECT business_id, date_trunc('month', posted_at)::DATE AS month_start, count(*) AS n_reviews,
           count(*) FILTER ({sql.IS_POSITIVE}) AS n_positive,
           count(*) FILTER (received_at > posted_at + INTERVAL 24 HOURS) AS n_late
    FROM once WHERE business_id IS NOT NULL AND posted_at IS NOT NULL GROUP BY ALL""",
)

STREAM_TOP_REVIEWERS_SQL = """
SELECT row_number() OVER (ORDER BY n_reviews DESC, user_id) AS place, user_id, name, n_reviews
FROM (SELECT user_id, count(DISTINCT review_id) AS n_reviews FROM reviews WHERE user_id IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT user_id, min(name) AS name FROM reviewers GROUP BY ALL) USING (user_id)
ORDER BY place LIMIT 10"""

STREAM_RECOMMENDATIONS_SQL = sql.build_query(
    "history AS (SELECT * FROM reviews WHERE received_at < '2024-01-01')",
    sql.documents("history"),
    sql.TERM_OCCURRENCES,
    sql.weights(),
    sql.DISTINCT_REVIEWS,
    f"""streamed AS (
        SELECT user_id, word, sum(idf) AS amount, sqrt(sum(sum(idf) ** 2) OVER (PARTITION BY user_id)) AS norm FROM (
            SELECT user_id, unnest({sql.words("text")}) AS word FROM once
            WHERE received_at >= '2024-01-01' AND {sql.IS_LIKED})
        JOIN idf USING (word) WHERE scope = 'business' AND idf > 0 GROUP BY user_id, word)""",
    """scores AS (
        SELECT user_id, id AS business_id, sum(amount / norm * unit_weight) AS score
        FROM streamed JOIN units USING (word) WHERE side = 'business' GROUP BY ALL)""",
    sql.BEST_MATCHES,
    "SELECT * FROM best",
)
