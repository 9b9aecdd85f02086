"""Tokenising and cleaning rules as Spark column expressions.

Two tokenisers exist side by side, on purpose:

* the word-count tokeniser splits a line on space, tab, line feed, carriage
  return and form feed only, then deletes every character that is not an ASCII
  letter or digit and lowercases what is left (``don't`` -> ``dont``,
  ``--`` -> the empty word, which is still counted);
* the scoring tokeniser takes maximal runs of ASCII letters, digits and ``_``
  and lowercases them (``don't`` -> ``don``, ``t``), then keeps a term only if
  it is shaped like a word and is not a stop word.

Both are ASCII-only and lowercase last, so non-ASCII letters (including the
Kelvin sign or ligatures that would lowercase to ASCII) are dropped rather than
folded.  Everything here is a built-in expression, so it runs inside whole-stage
code generation with no Python in the hot path.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word-count tokens: maximal runs of characters other than space, tab, LF, CR, FF.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"
# Characters deleted from a token to form its word (all but ASCII letters and digits).
NON_WORD_CHARS = r"[^A-Za-z0-9]"
# Scoring terms: maximal runs of ASCII letters, ASCII digits and underscore.
TERM_PATTERN = r"[A-Za-z0-9_]+"
# A kept term starts with a letter and holds only letters and digits.
TERM_SHAPE = r"^[a-z][a-z0-9]*$"
# Minimum length of a kept term.
DEFAULT_MIN_TERM_LENGTH = 3

# The scoring job's default stop list (35 entries).
# 'I' can never match a lowercased term; the short entries already fail the
# minimum length but are kept because the length is a parameter.
DEFAULT_STOP_WORDS = (
    "I", "a", "about", "an", "and", "are", "as", "at", "be", "by", "com", "de", "en",
    "for", "from", "how", "in", "is", "it", "la", "of", "on", "or", "that", "the",
    "this", "to", "was", "what", "when", "where", "who", "will", "with", "www",
)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: str | Column) -> Column:
    """Array of word-count tokens of a line (empty for a blank line, null for null)."""
    return F.regexp_extract_all(col_of(text), F.lit(TOKEN_PATTERN), 0)


def clean_word(token: str | Column) -> Column:
    """The word a token counts as: non-alphanumerics deleted, then lowercased."""
    return F.lower(F.regexp_replace(col_of(token), NON_WORD_CHARS, ""))


def raw_terms(text: str | Column) -> Column:
    """Array of lowercased scoring terms of a line, before any filter."""
    return F.transform(F.regexp_extract_all(col_of(text), F.lit(TERM_PATTERN), 0), lambda t: F.lower(t))


def has_term_shape(term: str | Column, min_length: int = DEFAULT_MIN_TERM_LENGTH) -> Column:
    """True for a term that starts with a letter, holds only a-z/0-9 and is long enough."""
    t = col_of(term)
    return t.rlike(TERM_SHAPE) & (F.length(t) >= F.lit(min_length))


def normalized_stop_words(words: Iterable[str]) -> list[str]:
    """Distinct stop words as they can match a lowercased term."""
    return sorted({w for w in words if w})


def not_stop_word(term: str | Column, stop_words: Iterable[str] = DEFAULT_STOP_WORDS) -> Column:
    """True unless the term equals one of the stop words exactly."""
    return ~col_of(term).isin(normalized_stop_words(stop_words))


def shaped_runs(text: str | Column, min_length: int = DEFAULT_MIN_TERM_LENGTH) -> Column:
    """Array of the scoring terms of a line that have the shape of a kept term, not yet lowercased.

    One pattern without array lambdas, so that it stays inside generated code.
    """
    rest = max(min_length, 1) - 1
    pattern = rf"(?<![A-Za-z0-9_])[A-Za-z][A-Za-z0-9]{{{rest},}}+(?![A-Za-z0-9_])"
    return F.regexp_extract_all(col_of(text), F.lit(pattern), 0)


def normalize_stop_entry(word: str | Column) -> Column:
    """A stop-list entry as typed, trimmed of white space and lowercased; '' if unusable."""
    trimmed = F.regexp_replace(col_of(word), r"^\s+|\s+$", "")
    return F.lower(trimmed)


def non_ascii_count(text: str | Column) -> Column:
    """Number of characters above code point 127 in a string."""
    t = col_of(text)
    return F.length(t) - F.length(F.regexp_replace(t, r"[^\x00-\x7F]", ""))
