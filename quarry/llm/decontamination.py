"""Benchmark passages in training texts, found with spaced seeds.

A seed hashes the words at the set places of a mask and ignores the others, so a
passage with single replaced words still shares seeds with its source. Seeds of all
benchmark items are joined with those of all text positions; around each hit the
whole item is then laid over the text, equal words are counted and the longest equal stretch is sought.
Items shorter than a mask are found by one seed over all their words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import plain_words
from quarry.llm.exact_duplicates import text_digest

# Places of a window that count (1) and that may differ (0).
MASKS = ("1101100101", "1010011011")
SPAN = len(MASKS[0])
# An item counts with this share of its words at their places, or with a stretch of so many
# equal words, where each differing word in between takes the given number off.
LEAST_SHARE = 0.5
LEAST_STRETCH = 13
DIFFERING_COSTS = 2
# Seeds in one broadcast, about 40 bytes each; larger benchmarks are searched in several blocks.
BLOCK_SEEDS = 1_000_000


def _seed(words: Column, at: Column, mask: str) -> Column:
    """Hash of the window at ``at`` under ``mask``; null where the window reaches beyond the last word."""
    places = [F.get(words, at + i) for i, set_ in enumerate(mask) if set_ == "1"]
    return F.when(at + len(mask) <= F.size(words), F.xxhash64(F.lit(mask), *places))


def _windows(rows: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """A row per seed of ``rows``, which have an array ``words``; texts shorter than all ``masks`` give none."""
    last = F.size("words") - min(map(len, masks))
    return (
        rows.where(last >= 0).select("*", F.explode(F.sequence(F.lit(0), last)).alias("at"))
        .select("*", F.explode(F.array(*[_seed(F.col("words"), F.col("at"), m) for m in masks])).alias("seed"))
        .where(F.col("seed").isNotNull())
    )


def _longest_stretch(same: Column) -> Column:
    """Most equal words in a row of ``same``, less ``DIFFERING_COSTS`` for each differing one among them."""

    def longer(so_far: Column, equal: Column) -> Column:
        here = so_far["here"] + F.when(equal, 1).otherwise(-DIFFERING_COSTS)
        return F.struct(F.greatest(here, F.lit(0)).alias("here"), F.greatest(here, so_far["most"]).alias("most"))

    return F.aggregate(same, F.struct(F.lit(0).alias("here"), F.lit(0).alias("most")), longer, lambda end: end["most"])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, item_id, item_words, shared_words, share, first_word`` for each item that a text holds in whole or in part.

    An item counts when at least half of its words stand in the text at the same
    distances from each other, or a stretch of 13 words or more with few others among them, however
    long the item is; ``first_word`` is where it would begin. Words are
    compared in lower case without punctuation. Items of fewer words than a mask count only
    word for word; items without words and null texts hold nothing. Repeated keys or item ids share one row.
    """
    items = benchmark.select("item_id", plain_words("text").alias("words")).where(F.size("words") > 0).distinct()
    # At most one row per length below that of a mask.
    short = sorted(r["n"] for r in items.select(F.size("words").alias("n")).where(F.col("n") < SPAN).distinct().collect())
    whole = tuple("1" * n for n in short)
    seeds = _windows(items.where(F.size("words") >= SPAN), MASKS)
    for mask in whole:
        seeds = seeds.unionAll(_windows(items.where(F.size("words") == len(mask)), (mask,)))
    seeds = seeds.select("seed", "item_id", F.col("at").alias("item_at"), F.size("words").alias("item_words"))
    blocks = max(1, math.ceil(seeds.count() / BLOCK_SEEDS))
    spread = _windows(docs.select(F.col(key).alias("__key"), plain_words(text).alias("words")), MASKS + whole)
    start = F.col("at") - F.col("item_at")
    found = None
    for block in range(blocks):
        part = seeds if blocks == 1 else seeds.where(F.pmod("seed", F.lit(blocks)) == block)
        hits = spread.join(F.broadcast(part), "seed").select(
            "__key", "item_id", start.alias("first_word"),
            F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("item_words") + F.least(start, F.lit(0))).alias("passage"),
        )
        found = hits if found is None else found.unionAll(hits)
    # Items are fewer than their seeds; Spark broadcasts them when they are small.
    laid = found.join(items, "item_id")
    cut = F.greatest(-F.col("first_word"), F.lit(0))
    same = F.zip_with("passage", F.slice("words", cut + 1, F.size("words")), lambda a, b: a == b)
    laid = laid.select("__key", "item_id", F.size("words").alias("item_words"), "first_word", same.alias("same"))
    laid = laid.withColumn("shared_words", F.size(F.filter("same", lambda equal: equal)))
    held = laid.where((F.col("shared_words") >= LEAST_SHARE * F.col("item_words")) | (_longest_stretch(F.col("same")) >= LEAST_STRETCH))
    best = held.groupBy("__key", "item_id").agg(F.max(F.struct("shared_words", "item_words", -F.col("first_word"))).alias("best"))
    return best.select(
        F.col("__key").alias(key), "item_id", "best.item_words", "best.shared_words",
        (F.col("best.shared_words") / F.col("best.item_words")).alias("share"), (-F.col("best.col3")).alias("first_word"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, with all their columns."""
    digest = "__digest"
    marked = docs.withColumn(digest, text_digest(text))
    held = benchmark_overlaps(marked, benchmark, digest, text).select(digest).distinct()
    return marked.join(held, digest, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def run_benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Items of the ``benchmark`` table that texts of the ``documents`` table hold, both in folder ``root``."""
    return benchmark_overlaps(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
