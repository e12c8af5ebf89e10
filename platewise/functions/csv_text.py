"""Strict parsing and validation of CSV text in a string column.

Spark's reader silently repairs stray and unclosed quotes. Such records must be quarantined when
they appear in a delivery, so they are validated with regexes instead. Every quantifier is
possessive, which keeps matching linear and avoids stack overflows for fields of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Escape characters for a quote inside a quoted field: a second quote, or a backslash (Spark's default).
DOUBLED_QUOTES, BACKSLASH = '"', "\\"

_QUOTED_PREFIX = r'"(?:[^"]++|"")*+'
_VALID_FIELD = rf'(?:{_QUOTED_PREFIX}"|(?!")[^,]*+)'
_ANY_FIELD = rf'(?:{_QUOTED_PREFIX}"?+)?+[^,\n]*+'
_RECORD = rf"(?:\r?\n)*+({_ANY_FIELD}(?:,{_ANY_FIELD})*+\n?+)"


def split_records(content: Column | str) -> Column:
    """Split file content into non-empty records, keeping line endings. An unclosed quote extends to end of file."""
    return F.array_remove(F.regexp_extract_all(content, F.lit(_RECORD), 1), "")


def split_lines(content: Column | str) -> Column:
    """Split file content on every line ending, including those inside quotes."""
    return F.split(content, r"\r?\n")


def strip_line_ending(record: Column | str) -> Column:
    return F.regexp_replace(record, r"\r?\n\z", "")


def fields(record: Column | str) -> Column:
    """Split a record into fields, keeping quotes. Return null if a quoted field does not end at its closing quote."""
    return F.when(
        F.regexp_like(record, F.lit(rf"\A{_VALID_FIELD}(?:,{_VALID_FIELD})*+\z")),
        F.regexp_extract_all(
            F.concat(record, F.lit(",")), F.lit(f"({_VALID_FIELD}),"), 1
        ),
    )


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field. Empty fields become null, whether quoted or not."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _escaped_char_pattern(escape: str) -> str:
    """Build a regex that matches an escaped quote or escape character and captures that character."""
    escape_literal = rf"\x{{{ord(escape):x}}}"
    return f'{escape_literal}(["{escape_literal}])'


def has_unbalanced_quotes(line: Column | str, escape: str) -> Column:
    """Check for an odd number of unescaped quotes, meaning the line opens or closes a multiline value."""
    stripped = (
        line
        if escape == DOUBLED_QUOTES
        else F.regexp_replace(line, _escaped_char_pattern(escape), "")
    )
    return (
        F.octet_length(stripped) - F.octet_length(F.replace(stripped, F.lit('"')))
    ) % 2 == 1


def parse_quoted_fields(line: Column | str, escape: str) -> Column:
    """Parse a line whose fields are all quoted or empty, otherwise return null. Empty fields become null."""
    escaped_pattern = _escaped_char_pattern(escape)
    field_pattern = rf'(?:"((?:[^"\x{{{ord(escape):x}}}]++|{escaped_pattern})*+)")?+'
    raw_values = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"{field_pattern},"), 1
    )
    values = F.transform(
        raw_values,
        lambda value: F.when(
            value != "", F.regexp_replace(value, escaped_pattern, "$1")
        ),
    )
    return F.when(
        F.regexp_like(line, F.lit(rf"\A{field_pattern}(?:,{field_pattern})*+\z")),
        values,
    )
