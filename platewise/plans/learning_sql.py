"""DuckDB SQL for the exact results of ``learning``."""

from platewise.plans import sql_parts as sql
from platewise.plans.recommendations_sql import holdout_summary

# DuckDB lowercases one character at a time, so handle the two special cases explicitly: dotted I and final sigma.
_UNICODE_WORDS_EXPR = rf"""[word FOR word IN [
    lower(regexp_replace(replace(regexp_replace(token, '\PL', '', 'g'), 'İ', 'i' || chr(775)), '(.)Σ$', '\1ς'))
    FOR token IN {sql.tokens("text")}] IF word <> '']"""


def _stemmed_terms(word_expr: str) -> str:
    return f"""uses AS (
        SELECT side, id, stem AS word FROM (SELECT side, id, unnest({sql.words("text")}) AS word FROM docs)
        JOIN corrections USING (word) JOIN stems ON form = {word_expr})"""


_TERMS_BY_CLEANER = {
    "normalized": sql.TERM_OCCURRENCES,
    "unicode": f"uses AS (SELECT side, id, unnest({_UNICODE_WORDS_EXPR}) AS word FROM docs)",
    "stemmed": _stemmed_terms("corrections.word"),
    "one_edit": _stemmed_terms("if(distance = 1, corrected, corrections.word)"),
    "two_edits": _stemmed_terms("corrected"),
}
_CLEANER_EVALUATIONS = (
    f"SELECT '{name}' AS cleaner, * FROM ({holdout_summary(terms_cte)})"
    for name, terms_cte in _TERMS_BY_CLEANER.items()
)

TUNE_TEXT_CLEANING_SQL = sql.build_query(
    sql.REVIEW_VOCABULARY,
    sql.CORRECTIONS,
    sql.stems(
        "(SELECT unnest([word, corrected]) AS spelled FROM corrections)", "spelled"
    ),
    f"""SELECT *, row_number() OVER (ORDER BY n_hits DESC, n_terms, cleaner) = 1 AS best
    FROM ({" UNION ALL ".join(_CLEANER_EVALUATIONS)})""",
)
