"""Corpus jobs: tokens, sentence checks, character profiles and excerpts.

Each job is one projection or generator over the document table, so it runs
as a single map-only stage: no shuffle, and each document is processed whole
inside one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import (
    non_ascii_letter_count,
    non_word_chars,
    sentence_status,
    word_at,
    word_count,
    word_range,
    words,
)
from quarry.operators.partitioning import spread_for_cpu
from quarry.sources.tables import read_table


def tokenize(docs: DataFrame, key: str = "doc_id", col: str = "text") -> DataFrame:
    """One row per word occurrence: ``key, pos, word`` with ``pos`` from 0."""
    return docs.select(key, F.posexplode(words(F.col(col))).alias("pos", "word"))


TOKENIZE_SQL = """
WITH t AS (SELECT doc_id, regexp_extract_all(text, '[a-zA-Z]+') AS w FROM documents)
SELECT doc_id, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS word FROM t
"""


def sentence_check(docs: DataFrame, key: str = "doc_id", col: str = "text") -> DataFrame:
    """Sort every document into not_text, unfinished, multiple or ok."""
    return docs.select(key, sentence_status(F.col(col)).alias("status"))


def profile(docs: DataFrame, key: str = "doc_id", col: str = "text") -> DataFrame:
    """Per document: word count, count of non-ASCII-letter characters, list of non-word characters."""
    text = F.col(col)
    return docs.select(
        key,
        word_count(text).alias("words"),
        non_ascii_letter_count(text).alias("other_count"),
        F.when(text.isNotNull(), non_word_chars(text)).alias("other_chars"),
    )


PROFILE_SQL = """
SELECT doc_id,
       CAST(len(regexp_extract_all(text, '[a-zA-Z]+')) AS INTEGER) AS words,
       CAST(length(regexp_replace(text, '[a-zA-Z]', '', 'g')) AS INTEGER) AS other_count,
       regexp_extract_all(text, '[^\\p{L}\\p{N}_]') AS other_chars
FROM documents
"""


def excerpts(docs: DataFrame, start: int = -3, stop: int = -1, key: str = "doc_id", col: str = "text") -> DataFrame:
    """The word at ``start`` and the words ``[start:stop]`` of every document (Python indexing)."""
    ws = words(F.col(col))
    return docs.select(key, word_at(ws, start).alias("word"), word_range(ws, start, stop).alias("excerpt"))


EXCERPTS_SQL = """
WITH t AS (SELECT doc_id, regexp_extract_all(text, '[a-zA-Z]+') AS w FROM documents),
b AS (SELECT doc_id, w, len(w) AS n FROM t)
SELECT doc_id,
       CASE WHEN n >= 3 THEN w[n - 2] END AS word,
       COALESCE(list_slice(w, greatest(n - 3, 0) + 1, greatest(n - 1, 0)), []::VARCHAR[]) AS excerpt
FROM b
"""


def _documents(spark: SparkSession, root: str):
    return spread_for_cpu(read_table(spark, root, "documents").select("doc_id", "text"))


def run_tokenize(spark: SparkSession, root: str): return tokenize(_documents(spark, root))
def run_sentence_check(spark: SparkSession, root: str): return sentence_check(_documents(spark, root))
def run_profile(spark: SparkSession, root: str): return profile(_documents(spark, root))
def run_excerpts(spark: SparkSession, root: str): return excerpts(_documents(spark, root))
