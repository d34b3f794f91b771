"""Text search operators: prefix match, and reusable trigram indexes for substrings and for similar texts.

The trigram index holds one row per distinct (three-character piece, key).
A search for a needle of three or more characters looks up the needle's
distinct pieces, keeps keys that have all of them, and rechecks the candidates
with a plain substring test, so the result always equals a substring scan.
Shorter needles have no pieces and fall back to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ranking import top_k
from quarry.sources.sinks import store_once


def prefix_search(df: DataFrame, prefixes: dict[str, str]) -> DataFrame:
    """Rows where every named column starts with its prefix (case-sensitive; NULL never matches)."""
    cond = None
    for col, prefix in prefixes.items():
        c = F.col(col).startswith(prefix)
        cond = c if cond is None else cond & c
    return df.where(cond)


PIECE = 3


def needle_pieces(needle: str) -> list[str]:
    """Distinct three-character pieces of ``needle``."""
    return sorted({needle[i:i + PIECE] for i in range(len(needle) - PIECE + 1)})


def build_trigram_index(df: DataFrame, key: str, col: str) -> DataFrame:
    """Distinct ``(trigram, key)`` pairs of the non-null values of ``col``.

    Range-partitioned and sorted by trigram before it is stored, so Parquet
    row-group statistics let a lookup of a few pieces skip the rest.
    """
    text = F.col(col)
    starts = F.sequence(F.lit(1), F.length(text) - PIECE + 1)
    pieces = F.transform(starts, lambda i: F.substring(text, i, PIECE))
    exploded = df.where(text.isNotNull() & (F.length(text) >= PIECE)).select(
        F.explode(F.array_distinct(pieces)).alias("trigram"), F.col(key)
    )
    return exploded.distinct()


def store_trigram_index(index: DataFrame, path: str, refresh: bool = False) -> DataFrame:
    """Write the index once (sorted by trigram) and read it back; later calls reuse it.

    The range partitioning uses the key as a second column, so a piece that
    most values share (such as a common prefix) spreads over several
    partitions instead of one.
    """
    spark = index.sparkSession
    key = [c for c in index.columns if c != "trigram"]
    ordered = index.repartitionByRange("trigram", *key).sortWithinPartitions("trigram", *key)
    store_once(ordered, path, refresh)
    return spark.read.parquet(path)


def substring_search(df: DataFrame, index: DataFrame, key: str, col: str, needle: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` contains ``needle`` literally, found through ``index``."""
    contains = F.col(col).contains(F.lit(needle))
    pieces = needle_pieces(needle)
    if not pieces:
        return df.where(contains)
    candidates = (
        index.where(F.col("trigram").isin(pieces))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("hits"))
        .where(F.col("hits") == len(pieces))
        .select(key)
    )
    return df.join(candidates, key, "left_semi").where(contains)


def word_pieces(text: Column) -> Column:
    """Distinct three-character pieces of a text's words, in lower case.

    Words are the longest runs of letters and digits; each has two blanks before it and one after it, so that its
    beginning weighs more than its end.
    """
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))

    def pieces(word: Column) -> Column:
        padded = F.concat(F.lit("  "), word, F.lit(" "))
        return F.transform(F.sequence(F.lit(1), F.length(word) + 1), lambda i: F.substring(padded, i, PIECE))

    return F.array_distinct(F.flatten(F.transform(words, pieces)))


def build_similarity_index(df: DataFrame, key: str, col: str) -> DataFrame:
    """``trigram``, ``key``, ``col`` and the text's number of ``pieces``: one row per distinct piece of each text.

    ``key`` is unique. The text lies in the index, so a search needs no other table. Store it with
    :func:`store_trigram_index`.
    """
    cut = df.select(key, col, word_pieces(F.col(col)).alias("found"))
    return cut.select(F.explode("found").alias("trigram"), key, col, F.size("found").alias("pieces"))


def most_similar(index: DataFrame, key: str, col: str, text: str, k: int) -> DataFrame:
    """The ``k`` texts of a similarity index nearest to ``text``: ``rank``, ``key``, ``col`` and ``similarity``.

    Similarity is the number of shared pieces over the number of pieces that either text has. Ties go by ``key``;
    texts that share no piece are left out.
    """
    wanted = index.sparkSession.range(1).select(word_pieces(F.lit(text))).first()[0]
    shared = index.where(F.col("trigram").isin(wanted)).groupBy(key, col, "pieces").agg(F.count("*").alias("shared"))
    either = F.col("pieces") + len(wanted) - F.col("shared")
    order = [F.desc("similarity"), F.asc(key)]
    best = top_k(shared.select(key, col, (F.col("shared") / either).alias("similarity")), order, k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), key, col, "similarity")
