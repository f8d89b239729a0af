"""Splitting and decoding rules, as Spark column expressions.

Tokens follow the one-argument ``String.split`` convention of the classic
word-count job: runs of separators split, separators at the end give nothing,
a separator at the start gives a leading empty token, an empty input gives the
single token ``''`` and an input made only of separators gives no token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The separators of a token: space, tab, line feed, vertical tab (U+000B),
# form feed and carriage return.  U+00A0 and other Unicode spaces do not split.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"

# A '%' that is not followed by two hexadecimal digits makes a piece malformed.
MALFORMED_ESCAPE = r"%(?![0-9A-Fa-f]{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _split_dropping_trailing(c: Column, sep_run: str, sep_class: str) -> Column:
    """Split ``c`` on ``sep_run``; trailing empty pieces are dropped, '' gives [''],
    separators only give [] and null gives []."""
    trimmed = F.regexp_replace(c, f"{sep_class}+\\z", "")
    return (F.when(c.isNull(), F.array().cast("array<string>"))
             .when((c != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
             .otherwise(F.split(trimmed, sep_run)))


def split_words(c: Column | str) -> Column:
    """Array of the whitespace-separated tokens of one line."""
    return _split_dropping_trailing(_col(c), WHITESPACE_CLASS + "+", WHITESPACE_CLASS)


def split_tags(c: Column | str) -> Column:
    """Array of the comma-separated pieces of a tag list, still encoded.

    Interior empty pieces and repeats are kept; trailing empty pieces are
    dropped; '' gives the one piece ''; null or commas only give none."""
    return _split_dropping_trailing(_col(c), ",", ",")


def has_malformed_escape(c: Column | str) -> Column:
    """True when the text holds a '%' not followed by two hex digits."""
    return _col(c).rlike(MALFORMED_ESCAPE)


def decode_form(c: Column | str, strict: bool = False) -> Column:
    """Form-URL-decode a column: '+' is a space, %XX a byte, bytes read as
    UTF-8 with invalid sequences replaced by U+FFFD.

    A value with a malformed escape decodes to NULL, or raises when
    ``strict`` is set."""
    c = _col(c)
    bad = has_malformed_escape(c)
    if strict:
        return F.when(bad, F.raise_error(F.concat(F.lit("malformed escape in: "), c))) \
                .otherwise(F.url_decode(c))
    return F.when(~bad, F.try_url_decode(c))


def split_lines_keep_last(c: Column | str) -> Column:
    """Lines of a text value: split at CR LF, CR or LF.  Unlike a file, a
    terminator at the end leaves a final empty line; null gives null."""
    return F.split(_col(c), r"\r\n|\r|\n", -1)
