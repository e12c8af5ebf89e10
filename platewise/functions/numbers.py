"""Numeric parsing of CSV strings and score comparison. Invalid input parses to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LOWEST_RATING, HIGHEST_RATING = 1, 5
NEUTRAL_RATING = 3

# Scores equal to nine decimal places tie, so floating-point summation order cannot affect the ranking.
SCORE_SCALE = 1e9


def whole_number(text: Column) -> Column:
    """Parse a string of 1 to 18 ASCII digits, which always fits in a bigint."""
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def parse_decimal(text: Column | str) -> Column:
    """Parse digits with an optional fractional part as a double, ignoring surrounding spaces."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"\A[0-9]++(\.[0-9]++)?\z"), trimmed.try_cast("double"))


def _parse_integer_part(text: Column | str) -> Column:
    return F.regexp_extract(text, r"\A *+([0-9]++)(\.[0-9]++)? *+\z", 1).try_cast(
        "double"
    )


def is_above(text: Column | str, threshold: int = NEUTRAL_RATING) -> Column:
    """Check whether text is a plain decimal greater than ``threshold``, at any precision. Never returns null."""
    rounded_up = _parse_integer_part(text) + F.regexp_like(
        text, F.lit(r"\.0*+[1-9]")
    ).cast("int")
    return F.coalesce(rounded_up > threshold, F.lit(False))


def rating(stars: Column | str) -> Column:
    """Parse a star rating, returning null unless it is between 1 and 5."""
    return F.when(
        (_parse_integer_part(stars) >= LOWEST_RATING)
        & ~is_above(stars, HIGHEST_RATING),
        parse_decimal(stars),
    )


def truncate_stars(stars: Column | str) -> Column:
    """Return the integer part of a valid rating."""
    return F.when(
        rating(stars).isNotNull(), _parse_integer_part(stars).try_cast("bigint")
    )


def quantize_score(score_col: str) -> Column:
    """Scale and round a score column for ranking and threshold comparisons."""
    return F.rint(F.col(score_col) * SCORE_SCALE)


def meets_threshold(score_col: str, threshold: float) -> Column:
    return quantize_score(score_col) >= round(threshold * SCORE_SCALE)
