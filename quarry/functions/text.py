"""Text column expressions: words, terminators and character classes.

A *word* is a maximal run of ASCII letters; a *word character* is a Unicode
letter, a Unicode number or ``_``. Patterns are Java regular expressions
evaluated inside the JVM, so whole documents are processed without leaving
whole-stage code generation for Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = "[a-zA-Z]+"
NON_WORD_CHAR = "[^\\p{L}\\p{N}_]"
# Sentence terminators: '.', '?', '!' and the vertical bar.
TERMINATORS = ".?!|"
_T = "[.?!|]"


def words(text: Column) -> Column:
    """Array of the text's words in order (NULL for NULL text)."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Number of words, counted without materializing them."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("int")


def non_ascii_letter_count(text: Column) -> Column:
    """Number of code points other than a-z and A-Z (letter runs removed in one pass)."""
    return F.length(F.regexp_replace(text, WORD_PATTERN, ""))


def non_word_chars(text: Column) -> Column:
    """The characters that are not word characters, in order, as one-character strings."""
    return F.regexp_extract_all(text, F.lit(NON_WORD_CHAR), 0)


# A terminator with at least one character of its own line before it.
HAS_ENDED_SENTENCE = f"[^\\n]{_T}"
# Within one line: a character, a terminator, one or more characters, a word
# character and a terminator. The prefix up to the first terminator that has a
# character before it is matched atomically, so each line is scanned once
# instead of once per terminator.
HAS_SECOND_SENTENCE = f"(?m)^(?>[^\\n][^\\n.?!|]*){_T}[^\\n]+[\\p{{L}}\\p{{N}}_]{_T}"


def sentence_status(text: Column) -> Column:
    """'not_text', 'unfinished', 'multiple' or 'ok' by the text's sentence terminators."""
    return (
        F.when(text.isNull(), F.lit("not_text"))
        .when(~text.rlike(HAS_ENDED_SENTENCE), F.lit("unfinished"))
        .when(text.rlike(HAS_SECOND_SENTENCE), F.lit("multiple"))
        .otherwise(F.lit("ok"))
    )


def _position(i: int) -> int:
    """Zero-based index (negative from the end) to the one-based form of ``element_at``."""
    return i + 1 if i >= 0 else i


def word_at(ws: Column, i: int) -> Column:
    """``ws[i]`` with Python indexing; NULL when out of range."""
    return F.try_element_at(ws, F.lit(_position(i)))


def word_range(ws: Column, start: int, stop: int) -> Column:
    """``ws[start:stop]`` with Python slicing: bounds shifted if negative, then clamped to ``[0, n]``."""
    n = F.size(ws)

    def bound(i: int) -> Column:
        shifted = n + F.lit(i) if i < 0 else F.lit(i)
        return F.least(F.greatest(shifted, F.lit(0)), n)

    s, e = bound(start), bound(stop)
    return F.coalesce(F.slice(ws, s + 1, F.greatest(e - s, F.lit(0))), F.array().cast("array<string>"))
