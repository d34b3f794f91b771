"""Toxic passages, found as maximal scoring segments of word log-odds.

Words get the log-odds of standing in toxic rather than clean labelled texts, with a
Dirichlet prior from their frequency in the whole corpus; only clearly significant
words count. In a text, every other word costs a little, and one linear scan finds all
segments that gain more than any part or extension of them. The chance that a clean
text of the same length holds such a segment follows an extreme-value law; its
parameter comes from the word frequencies, and a text's summed evidence is mapped to a
probability on labelled texts that had no part in the word scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.sharing import shared
from quarry.llm.words import terms, text_blocks

# Labelled texts that train the word scores and the calibration, at most.
LABELLED_TEXTS = 40_000
# Weight of the corpus frequencies, in words.
PRIOR_WORDS = 1_000.0
# Half a use more in clean texts keeps words that those never hold from looking endlessly toxic.
UNSEEN_USES = 0.5
LEAST_Z = 2.5
LEAST_TOXIC_USES = 3
# A word scores what its odds exceed this ratio by, so words of a toxic text's language or topic do not count.
LEAST_RATIO = 8.0
# What a word without a score costs a segment.
DRIFT = 0.25
REJECT_AT = 0.3

PASSAGES = "array<struct<first_word:int,last_word:int,evidence:double>>"


@dataclass
class ToxicityModel:
    """Hashes of scored words in order, their scores, the decay of chance scores, and the calibration."""

    words: np.ndarray
    gains: np.ndarray
    decay: float = 1.0
    slope: float = 1.0
    offset: float = 0.0


def maximal_segments(places: list[int], gains: list[float], drift: float) -> list[tuple[float, int, int]]:
    """``(score, first, last)`` of all maximal scoring segments; words between ``places`` cost ``drift`` each."""
    found: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, first, last, nearest with a smaller sum before
    total, last = 0.0, -1
    for place, gain in zip(places, gains, strict=True):
        total -= drift * (place - last - 1)
        before, total, first, last = total, total + gain, place, place
        while True:
            at = len(found) - 1
            while at >= 0 and found[at][0] >= before:
                at = found[at][4]
            if at < 0 or found[at][1] >= total:
                found.append((before, total, first, place, at))
                break
            before, first = found[at][0], found[at][2]
            del found[at:]
    return [(after - before, first, end) for before, after, first, end, _ in found]


def _evidence(model: ToxicityModel, places: np.ndarray, words: np.ndarray, length: int) -> list[dict]:
    """Passages whose score a clean text of ``length`` words is expected to reach less than once."""
    segments = maximal_segments(places.tolist(), model.gains[words].tolist(), DRIFT)
    measured = [(model.decay * score - math.log(length), first, last) for score, first, last in segments]
    return [{"first_word": first, "last_word": last, "evidence": e} for e, first, last in measured if e > 0]


def _known(found: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``found`` holds one of the sorted ``words``, and which."""
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(words, found), len(words) - 1)
    places = np.flatnonzero(words[at] == found)
    return places, at[places]


def find_toxic_passages(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxic_passages`` and ``toxicity``, the probability of being toxic.

    Word numbers count terms from 0. Null and empty texts have no passages and the lowest probability.
    """
    trained = shared(docs.sparkSession, model)
    docs = docs.drop("toxic_passages", "toxicity")
    place = docs.columns.index(text)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("evidence", pa.float64())]))
        model = trained()
        for batch in batches:
            passages: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for block in text_blocks(batch.column(place)):
                found, bounds = terms(block)
                places, words = _known(found.view(np.int64), model.words)
                edges = np.searchsorted(places, bounds)
                for i in np.flatnonzero(np.diff(edges)):
                    part = slice(edges[i], edges[i + 1])
                    passages[block.first + i] = _evidence(
                        model, places[part] - bounds[i], words[part], int(bounds[i + 1] - bounds[i])
                    )
            total = np.array([sum(p["evidence"] for p in row) for row in passages])
            chance = 1 / (1 + np.exp(-(model.slope * np.log1p(total) + model.offset)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(passages, kind), pa.array(chance, pa.float64())],
                names=[*batch.schema.names, "toxic_passages", "toxicity"],
            )

    schema = docs.withColumn("toxic_passages", F.array().cast(PASSAGES)).withColumn("toxicity", F.lit(0.0)).schema
    return docs.mapInArrow(scan, schema)


def _count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for block in text_blocks(batch.column(0)):
            found, bounds = terms(block)
            bad = np.repeat(toxic[block.first:block.last], np.diff(bounds))
            words, at = np.unique(found.view(np.int64), return_inverse=True)
            uses = np.bincount(at, bad, minlength=len(words)).astype(np.int64)
            yield pa.record_batch({"word": words, "toxic": uses, "clean": np.bincount(at, minlength=len(words)) - uses})


def _count_words(docs: DataFrame, words: np.ndarray, text: str) -> tuple[np.ndarray, int]:
    """Uses of each of the sorted ``words`` in all of ``docs``, and the number of all words there."""
    wanted = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(len(wanted.value) + 1, dtype=np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                found, _ = terms(block)
                uses[:-1] += np.bincount(_known(found.view(np.int64), wanted.value)[1], minlength=len(wanted.value))
                uses[-1] += len(found)
        held = np.flatnonzero(uses)
        yield pa.record_batch({"word": held, "uses": uses[held]})

    summed = docs.select(F.col(text).cast("string")).mapInArrow(count, "word long, uses long").groupBy("word").agg(F.sum("uses").alias("uses"))
    total = np.zeros(len(words) + 1, dtype=np.int64)
    for row in summed.collect():  # one row per scored word at most
        total[row["word"]] = row["uses"]
    return total[:-1], int(total[-1])


def _decay(gains: np.ndarray, chances: np.ndarray) -> float:
    """The positive root of ``E[exp(decay * score)] = 1`` for the scores of random words."""
    rest = 1 - chances.sum()
    excess = lambda x: float(chances @ np.exp(x * gains) + rest * math.exp(-x * DRIFT) - 1)
    low, high = 0.0, 1.0
    while excess(high) < 0 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return high


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the labels ``y``, slightly held towards 0."""
    weights, inputs = np.zeros(2), np.column_stack([x, np.ones(len(x))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-inputs @ weights))
        slope = inputs.T @ (p - y) + 0.1 * weights
        bend = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(2)
        weights = weights - np.linalg.solve(bend, slope)
    return float(max(weights[0], 0.0)), float(weights[1])


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", most: int = LABELLED_TEXTS) -> ToxicityModel:
    """Learn from ``labels(id, toxic)`` and from the word frequencies of all of ``docs``.

    At most ``most`` labelled texts are used, chosen by a hash of their id; equal texts count
    once. A quarter of them sets the calibration, the others the word scores.
    """
    order = F.xxhash64(id_col)
    sample = labels.where(F.col("toxic").isNotNull() & F.col(id_col).isNotNull()).select(id_col, "toxic").orderBy(order, id_col).limit(most)
    picked = docs.select(id_col, F.col(text).cast("string").alias("text")).join(F.broadcast(sample), id_col)
    picked = picked.where("text is not null").withColumn("part", F.pmod(F.xxhash64("text", F.lit(1)), F.lit(4)))
    learning = picked.where("part > 0").groupBy("text").agg(F.max("toxic").alias("toxic"))
    counts = learning.select("text", F.col("toxic") == 1).mapInArrow(_count_by_label, "word long, toxic long, clean long")
    counts = counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).persist()
    try:
        sums = counts.agg(F.sum("toxic"), F.sum("clean")).first()
        # Bounded by the words of the labelled sample.
        frequent = counts.where(F.col("toxic") >= LEAST_TOXIC_USES).orderBy("word").toPandas()
    finally:
        counts.unpersist()
    words = frequent["word"].to_numpy(dtype=np.int64)
    model = ToxicityModel(words[:0], np.zeros(0))
    if len(words):
        uses, all_uses = _count_words(docs, words, text)
        prior = PRIOR_WORDS * np.maximum(uses, 1) / max(all_uses, 1)
        bad, good = frequent["toxic"].to_numpy() + prior, frequent["clean"].to_numpy() + prior + UNSEEN_USES
        gains = np.log(bad / (sums[0] + PRIOR_WORDS - bad)) - np.log(good / (sums[1] + PRIOR_WORDS - good))
        sure = (gains / np.sqrt(1 / bad + 1 / good) >= LEAST_Z) & (gains > math.log(LEAST_RATIO))
        gains -= math.log(LEAST_RATIO)
        if sure.any():
            model = ToxicityModel(words[sure], gains[sure], _decay(gains[sure], (good / (sums[1] + PRIOR_WORDS))[sure]))
    raw = find_toxic_passages(picked.where("part = 0").select("text", "toxic"), model)
    evidence = F.aggregate("toxic_passages", F.lit(0.0), lambda total, p: total + p["evidence"])
    held = raw.select(evidence.alias("evidence"), "toxic").toPandas()  # a part of the labelled sample
    if len(held):
        model.slope, model.offset = _logistic(np.log1p(held["evidence"].to_numpy()), held["toxic"].to_numpy(dtype=float))
    return model


def fold(id_col: str, folds: int) -> Column:
    """Fold of a document by the CRC-32 of its id as text; 0 for a null id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def _learned(spark: SparkSession, docs: DataFrame, root: str) -> ToxicityModel:
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    return train_toxicity(docs, labels.where(fold("doc_id", 4) != 2))


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from ``labels`` outside fold 2 of 4, both in folder ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_toxic_passages(docs, _learned(spark, docs, root))
    return found.select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= REJECT_AT).cast("int").alias("predicted"), "toxic_passages",
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The rows of ``docs`` whose toxicity is below the limit, with all their columns; ``labels`` lie in folder ``root``."""
    scored = find_toxic_passages(docs, _learned(spark, docs, root))
    return scored.where(F.col("toxicity") < REJECT_AT).select(*[F.col(f"`{c}`") for c in docs.columns])
