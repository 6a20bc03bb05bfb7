"""Tokenizers and label cleaning as built-in column expressions.

All three tokenizers run inside the JVM (``split`` with a Java regex), so a
word count stays inside whole-stage code generation and never ships text to
Python.

* ``whitespace_tokens`` splits on runs of Unicode whitespace and keeps case,
  punctuation and non-ASCII letters. It never yields an empty token.
* ``unicode_tokens`` lowercases first, then splits on runs of anything that is
  not a letter, a digit or ``_``. Leading and trailing separators leave empty
  tokens at the ends, which callers drop or keep.
* ``ascii_tokens`` splits on runs of anything outside ``[A-Za-z0-9_]`` first and
  lowercases each token afterwards, so accented letters act as separators.
  Empty tokens at the ends are kept; an empty line is one empty token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that count as whitespace between words: tab, LF, VT, FF, CR,
# the four information separators U+001C-U+001F, space, NEL U+0085, no-break
# space U+00A0, ogham space U+1680, the spaces U+2000-U+200A, line and
# paragraph separators U+2028 and U+2029, narrow no-break space U+202F,
# medium mathematical space U+205F and ideographic space U+3000.
WHITESPACE_RUN = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]+"
)

# One whitespace-separated token: a maximal run of characters outside that set.
NON_WHITESPACE_RUN = (
    "[^\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]+"
)

# Runs of characters that are neither letters nor digits (Unicode categories
# L and N) nor the underscore.
NON_WORD_RUN = "[^\\p{L}\\p{N}_]+"

# Runs of characters outside ASCII letters, ASCII digits and the underscore.
NON_ASCII_WORD_RUN = "[^A-Za-z0-9_]+"

# Any character outside 7-bit ASCII.
NON_ASCII_CHAR = "[^\\x00-\\x7F]"


def whitespace_tokens(text: Column) -> Column:
    """Tokens between runs of Unicode whitespace, unchanged; no empty tokens."""
    return F.array_remove(F.split(text, WHITESPACE_RUN), "")


def whitespace_token_count(text: Column) -> Column:
    """Number of whitespace tokens in ``text``, counted without building the token array."""
    return F.regexp_count(text, F.lit(NON_WHITESPACE_RUN))


def has_whitespace_token(text: Column) -> Column:
    """Whether ``text`` holds at least one whitespace token."""
    return text.rlike(NON_WHITESPACE_RUN)


def unicode_tokens(text: Column) -> Column:
    """Lowercase, then split on non-word runs; may hold empty tokens at the ends."""
    return F.split(F.lower(text), NON_WORD_RUN)


def ascii_tokens(text: Column, keep_empty: bool = True) -> Column:
    """Split on runs outside ``[A-Za-z0-9_]``, then lowercase every token."""
    tokens = F.transform(F.split(text, NON_ASCII_WORD_RUN), F.lower)
    return tokens if keep_empty else F.array_remove(tokens, "")


def ascii_only(text: Column) -> Column:
    """Delete every non-ASCII character, without transliteration."""
    return F.regexp_replace(text, NON_ASCII_CHAR, "")
