"""Text tokenization and normalization. Null text yields no tokens."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character classes list every character: Java compiles that to a table lookup, five times faster than ranges.
LETTERS = string.ascii_letters
UNICODE_LETTERS = r"\p{L}"
WORD_CHARACTERS = string.ascii_letters + string.digits + "_"
LINE_WHITESPACE = r"\t\n\r\f"


def _split(text: Column | str, separator: str) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")


def _split_keeping_empty(text: Column | str, separator: str) -> Column:
    """Split like Java's ``String.split``, which drops only trailing empty strings."""
    trimmed = F.regexp_replace(text, rf"(?:{separator})++\z", "")
    return F.when(
        (F.length(trimmed) > 0) | (F.length(text) == 0), F.split(trimmed, separator)
    ).otherwise(F.array())


def tokenize(text: Column | str) -> Column:
    """Split text into non-empty tokens on spaces, tabs, line breaks and form feeds."""
    return _split(F.regexp_replace(text, f"[{LINE_WHITESPACE}]", " "), " ")


def normalized(token: Column | str, letters: str = LETTERS) -> Column:
    """Strip non-letters and lowercase a token, possibly leaving it empty. ``letters`` is a character class body."""
    return F.lower(F.regexp_replace(token, f"[^{letters}]", ""))


def words(text: Column | str) -> Column:
    """Return the non-empty normalized tokens, normalizing the whole text to avoid a per-token pass."""
    return tokenize(
        F.lower(F.regexp_replace(text, f"[^{LETTERS} {LINE_WHITESPACE}]", ""))
    )


def normalize_text(text: Column | str) -> Column:
    """Join the normalized words of a text with single spaces."""
    return F.array_join(words(text), " ")


def count_normalized_words(text: Column | str) -> Column:
    """Count words separated by single spaces, without splitting the text."""
    num_spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
    return F.when(F.octet_length(text) > 0, num_spaces + 1).otherwise(0).cast("bigint")


def split_into_chunks(text: Column | str, chunk_size: int) -> Column:
    """Split text at token boundaries into chunks of about ``chunk_size`` characters. Short text is one chunk."""
    chunks = F.regexp_extract_all(
        text, F.lit(f"(?s).{{1,{chunk_size}}}+[^ {LINE_WHITESPACE}]*+"), 0
    )
    return F.when(F.octet_length(text) > chunk_size, chunks).otherwise(F.array(text))


def extract_words(text: Column | str, keep_empty: bool = False) -> Column:
    """Extract maximal runs of ASCII letters, digits and underscores, preserving case."""
    if keep_empty:
        return _split_keeping_empty(text, f"[^{WORD_CHARACTERS}]+")
    return _split(F.regexp_replace(text, f"[^{WORD_CHARACTERS} ]", " "), " ")


def space_separated(text: Column | str, keep_empty: bool = False) -> Column:
    """Split already cleaned text into terms on spaces."""
    return _split_keeping_empty(text, " ") if keep_empty else _split(text, " ")


def remove_punctuation(text: Column | str) -> Column:
    """Remove everything except ASCII letters, digits, underscores and whitespace."""
    return F.regexp_replace(text, rf"[^{WORD_CHARACTERS} \x0B{LINE_WHITESPACE}]", "")


def has_letter(text: Column | str) -> Column:
    return F.coalesce(F.regexp_like(text, F.lit(f"[{LETTERS}]")), F.lit(False))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A to Z and leave all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
