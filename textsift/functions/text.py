"""Expressions for corpus lines and message text.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens: space, tab, line feed, carriage return,
# form feed and vertical tab (the ASCII whitespace of Java's \s).
TOKEN_SEPARATORS = " \t\n\r\f\x0b"
TOKEN_SEPARATOR_PATTERN = "[ \\t\\n\\r\\f\\x0B]"

# Marker searched for in a whole corpus line to label it spam.
SPAM_MARKER = "spam"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_cr(value) -> Column:
    """Remove one trailing carriage return (CRLF files), nothing else."""
    return F.regexp_replace(_col(value), "\\r\\z", "")


def last_nonempty_field(value) -> Column:
    """The last non-empty tab-separated field of a line, or "" when there is none.

    Trailing tabs are trimmed first, so the field after the last remaining tab
    is non-empty; a line without a tab is returned whole.
    """
    return F.substring_index(F.rtrim(_col(value), F.lit("\t")), "\t", -1)


def first_field(value) -> Column:
    """The line up to its first tab, or the whole line without a tab."""
    return F.substring_index(_col(value), "\t", 1)


def marker_label(value, marker: str = SPAM_MARKER) -> Column:
    """1.0 when the line contains ``marker`` anywhere (case-sensitive), else 0.0."""
    return F.when(_col(value).contains(marker), F.lit(1.0)).otherwise(F.lit(0.0))


def field_label(class_field, marker: str = SPAM_MARKER) -> Column:
    """1.0 when the class field, trimmed of spaces, equals ``marker`` ignoring case."""
    cleaned = F.lower(F.trim(_col(class_field), F.lit(" ")))
    return F.when(cleaned == F.lit(marker.lower()), F.lit(1.0)).otherwise(F.lit(0.0))


def utf16_length(text) -> Column:
    """Length in UTF-16 code units: characters outside the BMP count two."""
    return (F.octet_length(F.encode(_col(text), "UTF-16BE")) / 2).cast("bigint")


def length_split(text, modulus: int = 10, train_below: int = 8) -> Column:
    """"train" when the UTF-16 length modulo ``modulus`` is below ``train_below``."""
    return F.when(F.pmod(utf16_length(text), F.lit(modulus)) < train_below, F.lit("train")).otherwise(
        F.lit("test")
    )


def tokens(text) -> Column:
    """Lower-cased tokens split at single ASCII whitespace characters.

    Null text reads as "". Lower-casing is Unicode's full default mapping.
    Leading and interior empty tokens are kept and trailing ones dropped;
    "" gives one empty token and text made only of separators gives none.
    """
    lowered = F.lower(F.coalesce(_col(text), F.lit("")))
    trimmed = F.rtrim(lowered, F.lit(TOKEN_SEPARATORS))
    return F.when(
        (F.length(lowered) > 0) & (F.length(trimmed) == 0), F.array().cast("array<string>")
    ).otherwise(F.split(trimmed, TOKEN_SEPARATOR_PATTERN, -1))
