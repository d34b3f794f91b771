"""Probability of whole texts under a self-attention model and under plain word frequencies.

The attention model is trained on every training text, whole. Tasks train side by side on
their own share of the texts; after each round
their parameters are averaged. Word frequencies are counted over the whole corpus.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.attention import Parameters, Symbols, blocks, choose_symbols, first_parameters, log_chances, train
from quarry.llm.sentencepiece_codec import BLOCK_BYTES, MODEL_FILE, Encoder
from quarry.llm.staging import stage
from quarry.llm.toxicity import fold
from quarry.llm.words import LOWER, Block, text_blocks, words

# Long texts reach the attention model in runs of so many ids.
RUN_IDS = 2_048
ROUNDS = 3
# Ids for one training task; a small corpus is repeated up to so many ids or times.
TASK_IDS, LEAST_IDS, MOST_REPEATS = 2_000_000, 1_000_000, 20
BATCH_BLOCKS = 128
RATE = 0.01
# Words with at least this share of all uses are looked up in a broadcast table, which they bound.
HOT_WORDS = 2_000_000
# Words that are counted together before they leave a task.
COUNTED_WORDS = 2_000_000


def lowered(block: Block) -> Block:
    """The block with A-Z in lower case."""
    return Block(block.first, block.last, LOWER[block.data], block.offsets)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def summed() -> pa.RecordBatch:
        met = pa.table({
            "word": np.concatenate([w for w, _ in waiting]).view(np.int64), "learned": np.concatenate([t for _, t in waiting]).astype(np.int64),
        })
        found = met.group_by("word", use_threads=False).aggregate([("learned", "sum"), ("learned", "count")]).combine_chunks()
        columns = [found[name].combine_chunks() for name in ("word", "learned_sum", "learned_count")]
        return pa.RecordBatch.from_arrays(columns, names=["word", "uses", "anywhere"])

    for batch in batches:
        learning = ~batch.column(1).to_numpy(zero_copy_only=False)
        for block in text_blocks(batch.column(0), BLOCK_BYTES):
            found, bounds = words(block)
            waiting.append((found, np.repeat(learning[block.first:block.last], np.diff(bounds))))
            if sum(len(w) for w, _ in waiting) > COUNTED_WORDS:
                yield summed()
                waiting.clear()
    if waiting:
        yield summed()


def word_counts(docs: DataFrame) -> DataFrame:
    """Stored ``(word, uses, anywhere)``: uses of each word's hash in the training texts and in all texts of ``docs(text, held_out)``."""
    found = docs.select("text", "held_out").mapInArrow(_count, "word long, uses long, anywhere long")
    return stage(found.groupBy("word").agg(F.sum("uses").alias("uses"), F.sum("anywhere").alias("anywhere")), "word-counts")


def id_runs(ids: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Texts of at least two ids cut into runs of up to ``RUN_IDS`` ids and the one before them, so that each id but a text's first is predicted once."""
    predicted = np.diff(bounds) - 1
    runs = -(-predicted // RUN_IDS)
    place = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    starts = np.repeat(bounds[:-1], runs) + place * RUN_IDS
    size = np.minimum(np.repeat(bounds[1:], runs) - starts, RUN_IDS + 1)
    edges = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(edges[-1]) + np.repeat(starts - edges[:-1], size)
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids[at], pa.int32()))


def _with_ends(encoder: Encoder, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each text of a block between two end symbols, and the texts' bounds."""
    ids, bounds = encoder(block)
    ids = np.insert(ids, np.concatenate([bounds[:-1], bounds[1:]]), encoder.processor.eos_id())
    return ids, bounds + 2 * np.arange(len(bounds))


def training_runs(docs: DataFrame, model: bytes) -> DataFrame:
    """Stored ``ids`` of all training texts, whole, in runs; the end symbol marks where a text begins and ends."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        for batch in batches:
            for block in map(lowered, text_blocks(batch.column(0), BLOCK_BYTES)):
                yield pa.RecordBatch.from_arrays([id_runs(*_with_ends(encoder, block))], names=["ids"])

    return stage(docs.where("not held_out").select("text").mapInArrow(encode, "ids array<int>"), "training-runs")


def _sequences(ids: np.ndarray, bounds: np.ndarray, symbols: Symbols) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Blocks in which each id of a run, but the first, is predicted from those before it."""
    size = np.diff(bounds)
    inner = np.ones(len(ids), dtype=bool)
    inner[bounds[:-1][size > 0]] = False
    before = np.ones(len(ids), dtype=bool)
    before[bounds[1:][size > 0] - 1] = False
    edges = np.concatenate([[0], np.cumsum(np.maximum(size - 1, 0))])
    return blocks(symbols.of[ids[before]], symbols.of[ids[inner]], edges)


def train_attention(runs: DataFrame, vocabulary: int) -> tuple[Parameters, Symbols]:
    """Symbols and averaged parameters after ``ROUNDS`` rounds, which together take in every run."""
    counts = np.zeros(vocabulary)
    for row in runs.select(F.explode(F.slice("ids", 2, RUN_IDS)).alias("id")).groupBy("id").count().collect():  # one row per id of the vocabulary
        counts[row["id"]] = row["count"]
    symbols = choose_symbols(counts)
    w = first_parameters(symbols, counts)
    total = int(counts.sum())
    repeats = min(max(LEAST_IDS // max(total, 1), 1), MOST_REPEATS)
    names, sizes = list(w), [w[name].size for name in w]

    def learn(w: Parameters, number: int):
        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = [column for batch in batches if batch.num_rows for column in [batch.column(0)]]
            if not parts:
                return
            held = pa.chunked_array(parts).combine_chunks()
            bounds = np.concatenate([[0], np.cumsum(held.value_lengths().to_numpy(zero_copy_only=False))])
            x, y, begins, at = _sequences(held.flatten().to_numpy(), bounds, symbols)
            if not len(x):
                return
            cuts = [slice(i, i + BATCH_BLOCKS) for _ in range(repeats) for i in range(0, len(x), BATCH_BLOCKS)]
            rate = RATE * (1 - number / (ROUNDS + 1))
            learned = train(w, ((x[c], y[c], np.append(True, begins[c][1:])) for c in cuts), rate)
            values = np.concatenate([learned[name].ravel() for name in names]).astype(np.float64)
            yield pa.record_batch({"place": np.arange(len(values)), "value": values * len(at), "weight": np.full(len(values), float(len(at)))})
        return fit

    for number in range(ROUNDS):
        share = runs.where(F.pmod(F.xxhash64("ids"), F.lit(ROUNDS)) == number).repartition(max(1, total // ROUNDS // TASK_IDS + 1))
        found = share.mapInArrow(learn(w, number), "place long, value double, weight double").groupBy("place")
        mean = found.agg((F.sum("value") / F.sum("weight")).alias("value")).orderBy("place").toPandas()  # one row per parameter
        if len(mean):
            parts = np.split(mean["value"].to_numpy(dtype=np.float32), np.cumsum(sizes)[:-1])
            w = {name: part.reshape(w[name].shape) for name, part in zip(names, parts, strict=True)}
    return w, symbols


def attention_scores(encoder: Encoder, block: Block, w: Parameters, symbols: Symbols) -> np.ndarray:
    """Base-10 logarithm of the probability of each text of a block, its end included."""
    ids, bounds = _with_ends(encoder, block)
    x, y, begins, at = _sequences(ids, bounds, symbols)
    predicted = np.ones(len(ids), dtype=bool)
    predicted[bounds[:-1]] = False
    chances = log_chances(w, x, y, begins)[at] / math.log(10) + symbols.share[ids[predicted]]
    return np.add.reduceat(chances, bounds[:-1] - np.arange(len(bounds) - 1))


def score_texts(docs: DataFrame, held_out: Column, model_file: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` per row of ``docs``.

    Models learn from the rows where ``held_out`` is false. Texts are taken with A-Z in lower case;
    null counts as empty. Tokens are the words between ASCII white space and one end. ``base_score``
    is the base-10 logarithm of the text's probability by smoothed word frequencies, ``score`` that by
    the attention model on subword ids. Other columns are ignored; an empty table gives no rows, and
    without training texts both scores come from smoothing alone.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    docs = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col(text).cast("string").alias("text"),
    )
    counts = word_counts(docs)
    sums = counts.agg(F.sum("uses"), F.sum("anywhere"), F.count_if(F.col("uses") > 0)).first()
    ends = docs.where("not held_out").count()
    train_tokens, distinct = (sums[0] or 0) + ends, sums[2] + (ends > 0)
    hot = F.col("anywhere") >= (sums[1] or 0) / HOT_WORDS
    known = counts.where(hot).select("word", "uses").orderBy("word").toPandas()  # at most HOT_WORDS rows
    spark = docs.sparkSession
    # One entry that no word has keeps the table from being empty.
    table = np.append(known["word"].to_numpy(dtype=np.int64), np.iinfo(np.int64).max), np.append(known["uses"].to_numpy(dtype=np.int64), 0)
    shared = spark.sparkContext.broadcast(table)
    learned = spark.sparkContext.broadcast(_plain(*train_attention(training_runs(docs, model), Encoder(model).processor.get_piece_size())))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        hashes, uses = shared.value
        gains = np.log10(uses + 0.5)
        w, symbols = learned.value[0], Symbols(*learned.value[1])
        for batch in batches:
            for block in map(lowered, text_blocks(batch.column(3), BLOCK_BYTES)):
                found, bounds = words(block)
                found = found.view(np.int64)
                at = np.searchsorted(hashes, found)
                met = hashes[at] == found
                gain, seen, rare = (
                    np.concatenate([[0], np.cumsum(x)])[bounds] for x in (np.where(met, gains[at], 0), met & (uses[at] > 0), ~met)
                )
                part = batch.slice(block.first, block.last - block.first)
                yield pa.RecordBatch.from_arrays([
                    *part.columns[:3], pa.array(np.diff(bounds) + 1), pa.array(np.diff(seen)), pa.array(np.diff(gain)),
                    pa.array(attention_scores(encoder, block, w, symbols)),
                    pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(found[~met])),
                ], names=["row", "doc_id", "held_out", "n_tokens", "n_known", "gain", "score", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = stage(docs.mapInArrow(
        score, f"row long, doc_id {kind}, held_out boolean, n_tokens long, n_known long, gain double, score double, rare array<long>"
    ), "scored-texts")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.where(~hot), "word", "left")
    uses = F.coalesce("uses", F.lit(0))
    rest = rare.groupBy("row").agg(F.sum(F.log10(uses + 0.5)).alias("more_gain"), F.count_if(uses > 0).alias("more_known"))
    level = math.log10(train_tokens + 0.5 * (distinct + 1))
    return scored.join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("gain") + F.coalesce("more_gain", F.lit(0.0)) + math.log10(ends + 0.5) - F.col("n_tokens") * level).alias("base_score"),
        "score",
    )


def _plain(w: Parameters, symbols: Symbols) -> tuple[Parameters, tuple[np.ndarray, np.ndarray]]:
    """The model as arrays alone, which workers can read without this package."""
    return w, (symbols.of, symbols.share)


def run_text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the whole ``documents`` table in folder ``root``, learned outside fold 1 of 5; TOKENIZER_DIR names the model's folder."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return score_texts(docs, fold("doc_id", 5) == 1, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
