"""Text column functions: tokenizers, ASCII labels, regex extraction.

All of them are built-in Spark expressions (Java regular expressions), so they
run inside whole-stage code generation without a Python worker.  The character
classes are written out explicitly because Java's ``\\w`` and ``\\s`` are
ASCII-only while the word and whitespace rules here are Unicode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of whitespace and separators: tab, line feed, vertical tab, form feed,
# carriage return, the file/group/record/unit separators, next line, and every
# Unicode space, line and paragraph separator (no-break space included).
SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]+"

# Runs of characters that are not Unicode letters, digits or underscore.
NON_WORD = r"[^\p{L}\p{N}_]+"

# Runs of characters other than the ASCII word characters.
ASCII_NON_WORD = r"[^A-Za-z0-9_]+"

# One non-ASCII character.
NON_ASCII = r"[^\x00-\x7F]"

# A hashtag: '#' followed by Unicode letters, digits or underscores.
HASHTAG = r"#[\p{L}\p{N}_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_empty(tokens: Column) -> Column:
    """Remove empty strings from an array of tokens."""
    return F.array_remove(tokens, F.lit(""))


def tokens_whitespace(c: Column | str) -> Column:
    """Split on runs of Unicode whitespace; case and punctuation kept."""
    return drop_empty(F.split(_col(c), SPACE))


def tokens_unicode(c: Column | str) -> Column:
    """Lower-case, then split on runs of non-word characters (Unicode classes)."""
    return drop_empty(F.split(F.lower(_col(c)), NON_WORD))


def tokens_ascii(c: Column | str) -> Column:
    """Split on runs of characters outside ``[A-Za-z0-9_]``, then lower-case."""
    return F.transform(drop_empty(F.split(_col(c), ASCII_NON_WORD)), lambda t: F.lower(t))


def strip_non_ascii(c: Column | str) -> Column:
    """Delete every non-ASCII character."""
    return F.regexp_replace(_col(c), NON_ASCII, "")


def regex_matches(c: Column | str, pattern: str) -> Column:
    """All non-overlapping matches, left to right; empty array for null text."""
    return F.coalesce(F.regexp_extract_all(_col(c), F.lit(pattern), 0), F.array().cast("array<string>"))


def regex_match_count(c: Column | str, pattern: str) -> Column:
    """Number of non-overlapping matches; 0 for null or empty text."""
    return F.coalesce(F.regexp_count(_col(c), F.lit(pattern)), F.lit(0)).cast("int")


def hashtags(c: Column | str) -> Column:
    """Every hashtag occurrence in the text, with its '#', case and repeats kept."""
    return regex_matches(c, HASHTAG)


def hashtag_count(c: Column | str) -> Column:
    """Number of hashtag occurrences, 0 for null or empty text."""
    return regex_match_count(c, HASHTAG)
