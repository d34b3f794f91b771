"""Column expressions on text that several operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_words(text: str) -> Column:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters as an array; null gives none."""
    parts = F.split(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), r"[\x00-/:-`{-\x7F]+")
    return F.array_remove(parts, "")


def literal_words(words: list[str]) -> Column:
    """An array of constant strings."""
    return F.array(*[F.lit(w) for w in words]).cast("array<string>")
