"""Quality scores from word vectors and a small neural network.

Word vectors come from random indexing: every word owns a few random positions, and a
word's vector sums the positions of its neighbours over the whole corpus. A text is the
mean of its words' vectors. A network with one hidden layer, trained on a bounded
number of labelled texts, turns it into a probability; a temperature fitted on texts kept
out of training calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.sharing import shared
from quarry.llm.staging import stage
from quarry.llm.toxicity import fold
from quarry.llm.words import Block, terms_and_marks, text_blocks

# Words share this many vectors by hash; the last one is for words in capitals.
VECTORS = 8192
DIMENSIONS = 64
OWN_POSITIONS = 4
LABELLED_TEXTS = 20_000
HIDDEN = 32
ACCEPT_AT = 0.3

_rng = np.random.default_rng(11)
_POSITION = _rng.integers(0, DIMENSIONS, (VECTORS, OWN_POSITIONS))
_SIGN = _rng.choice([-1.0, 1.0], (VECTORS, OWN_POSITIONS))


def _slots(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Vector number of each term and mark, and the bounds of each text's part."""
    found, starts, bounds = terms_and_marks(block)
    slots = (found % np.uint64(VECTORS - 1)).astype(np.int64)
    capital = (block.data >= ord("A")) & (block.data <= ord("Z"))
    second = np.minimum(starts + 1, max(len(capital) - 1, 0))
    slots[capital[starts] & capital[second]] = VECTORS - 1
    return slots, bounds


def _sum_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(VECTORS * DIMENSIONS)
    for batch in batches:
        for block in text_blocks(batch.column(0), 1 << 22):
            slots, bounds = _slots(block)
            inside = np.ones(max(len(slots) - 1, 0), dtype=bool)
            cuts = bounds[1:-1]
            inside[cuts[(cuts > 0) & (cuts < len(slots))] - 1] = False
            left, right = slots[:-1][inside], slots[1:][inside]
            for word, near in ((left, right), (right, left)):
                for k in range(OWN_POSITIONS):
                    sums += np.bincount(word * DIMENSIONS + _POSITION[near, k], _SIGN[near, k], minlength=len(sums))
    rows = sums.reshape(VECTORS, DIMENSIONS)
    used = np.flatnonzero(np.abs(rows).sum(axis=1))
    values = pa.ListArray.from_arrays(np.arange(len(used) + 1, dtype=np.int32) * DIMENSIONS, rows[used].reshape(-1))
    yield pa.record_batch({"slot": used, "sums": values})


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Unit vectors of all words from the neighbours in every text of ``docs``; their number is fixed."""
    sums = docs.select(F.col(text).cast("string")).mapInArrow(_sum_neighbours, "slot long, sums array<double>")
    totals = sums.groupBy("slot").agg(*[F.sum(F.col("sums")[i]).alias(f"d{i}") for i in range(DIMENSIONS)]).toPandas()
    vectors = np.zeros((VECTORS, DIMENSIONS), dtype=np.float32)
    vectors[totals["slot"]] = totals.drop(columns="slot").to_numpy()
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def text_vectors(docs: DataFrame, vectors: np.ndarray, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, vector``: the mean of the words' vectors; zeros for a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                slots, bounds = _slots(block)
                size, means = np.diff(bounds), np.zeros((block.last - block.first, DIMENSIONS), dtype=np.float32)
                held = np.flatnonzero(size)
                if len(held):
                    means[held] = np.add.reduceat(shared.value[slots], bounds[:-1][held], axis=0) / size[held, None]
                ends = np.arange(len(means) + 1, dtype=np.int32) * DIMENSIONS
                yield pa.record_batch({
                    "doc_id": batch.column(0)[block.first:block.last], "vector": pa.ListArray.from_arrays(ends, means.reshape(-1)),
                })

    columns = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return columns.mapInArrow(pool, "doc_id long, vector array<float>")


@dataclass
class Network:
    """A hidden layer and an output, with the inputs' scale and the temperature of the probabilities."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        hidden = np.tanh((x - self.mean) / self.scale @ self.weights[0] + self.weights[1])
        return (hidden @ self.weights[2] + self.weights[3])[:, 0]

    def chances(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def train_network(x: np.ndarray, y: np.ndarray, epochs: int = 60, batch: int = 128, rate: float = 3e-3) -> Network:
    """Fit by Adam on four fifths of the rows and set the temperature on the others; without rows, all chances are a half."""
    rng = np.random.default_rng(3)
    shapes = [(DIMENSIONS, HIDDEN), (HIDDEN,), (HIDDEN, 1), (1,)]
    weights = [rng.normal(0, s[0] ** -0.5, s) if len(s) == 2 else np.zeros(s) for s in shapes]
    if not len(x):
        return Network(np.zeros(DIMENSIONS), np.ones(DIMENSIONS), [w * 0 for w in weights])
    order = rng.permutation(len(x))
    held, used = order[:len(x) // 5], order[len(x) // 5:]
    net = Network(x[used].mean(axis=0), x[used].std(axis=0) + 1e-6, weights)
    inputs, first, second, step = (x - net.mean) / net.scale, [w * 0 for w in weights], [w * 0 for w in weights], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(used), max(1, len(used) // batch)):
            hidden = np.tanh(inputs[rows] @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -30, 30))) - y[rows, None]) / len(rows)
            back = error @ weights[2].T * (1 - hidden**2)
            slopes = [inputs[rows].T @ back + 1e-4 * weights[0], back.sum(axis=0), hidden.T @ error + 1e-4 * weights[2], error.sum(axis=0)]
            step += 1
            for k, slope in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                weights[k] -= rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    if len(held):
        logits = np.clip(net.logits(x[held]), -30, 30)
        loss = lambda t: np.mean(np.logaddexp(0, logits / t) - y[held] * logits / t)
        net.temperature = float(min(np.geomspace(0.5, 20, 60), key=loss))
    return net


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", most: int = LABELLED_TEXTS) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: the probability of good quality.

    ``labels(id, quality)`` teaches at most ``most`` texts, chosen by a hash of
    their id. Null and empty texts are scored like a text without words.
    """
    pooled = stage(text_vectors(docs, word_vectors(docs, text), id_col, text), "text-vectors")
    known = labels.where(F.col("quality").isNotNull()).select(F.col(id_col).alias("doc_id"), "quality")
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    # Bounded by the number of labelled texts asked for.
    rows = pooled.join(F.broadcast(known), "doc_id").orderBy("doc_id").limit(most).toPandas()
    x = np.stack(rows["vector"]).astype(np.float64) if len(rows) else np.zeros((0, DIMENSIONS))
    trained = shared(docs.sparkSession, train_network(x, rows["quality"].to_numpy(dtype=float)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = trained()
        for batch in batches:
            vectors = batch.column(1).flatten().to_numpy().reshape(-1, DIMENSIONS)
            yield pa.record_batch({"doc_id": batch.column(0), "score": net.chances(vectors)})

    return pooled.mapInArrow(score, "doc_id long, score double")


def run_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every row of ``documents``, learned from ``labels`` outside fold 0 of 5, both in folder ``root``."""
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    scored = score_quality(spark.read.parquet(f"{root}/documents.parquet"), labels.where(fold("doc_id", 5) != 0))
    return scored.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= ACCEPT_AT).cast("int").alias("predicted")
    )
