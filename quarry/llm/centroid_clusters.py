"""Exact centroid clustering of vectors through a vector-approximation file.

Vectors hold whole numbers. Each component is also kept as one of 64 cells, which takes a
byte where the component takes four. For a centroid, a small table
per dimension tells how near and how far any value of a cell can lie; summed over the
dimensions, that gives an interval for the distance. A centroid whose interval begins
beyond the end of another one cannot be the nearest. Only vectors with several centroids
left have their components read and compared, in whole numbers, so results are exact and
the same on every cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.staging import stage

CELLS = 64
# Width of an inner cell in standard deviations; the outermost cells reach to the smallest and largest value.
CELL_WIDTH = 0.1
# Largest size of a component: squared distances of up to 500 such components fit 64 bits.
LARGEST = 2**26


def whole_vectors(vectors: DataFrame, id_col: str, vector: str, dims: int, scale: int) -> DataFrame:
    """``(vec_id, vector)`` with components ``floor(scale * x)``.

    Rows whose vector is null, has another length than ``dims``, or holds nulls or numbers that are not finite are left out.
    """
    found = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    scaled = F.transform("vector", lambda x: F.least(F.greatest(F.floor(x * scale), F.lit(-LARGEST)), F.lit(LARGEST)).cast("int"))
    return found.where((F.size("vector") == dims) & finite).select("vec_id", scaled.alias("vector"))


def matrix(column: pa.ListArray, dims: int) -> np.ndarray:
    """The vectors of a column as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _spread(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            found = matrix(batch.column(0), dims).astype(np.float64)
            yield pa.record_batch({
                "place": np.arange(dims), "n": np.full(dims, len(found)), "total": found.sum(0), "squares": (found**2).sum(0),
                "low": found.min(0).astype(np.int64), "high": found.max(0).astype(np.int64),
            })


def cell_bounds(kept: DataFrame, dims: int) -> np.ndarray:
    """The smallest value of each cell per dimension, and one more than the largest value: ``dims`` rows of ``CELLS + 1``."""
    sums = (
        kept.select("vector").mapInArrow(
            lambda batches: _spread(batches, dims), "place long, n long, total double, squares double, low long, high long"
        )
        .groupBy("place").agg(F.sum("n"), F.sum("total"), F.sum("squares"), F.min("low"), F.max("high"))
        .orderBy("place").collect()  # one row per dimension
    )
    if not sums:
        return np.zeros((dims, CELLS + 1), dtype=np.int64)
    _, n, total, squares, low, high = map(np.array, zip(*sums, strict=True))
    if max(-low.min(), high.max()) >= LARGEST:
        raise ValueError(f"vector components must stay below {LARGEST} after scaling")
    mean = total / n
    width = CELL_WIDTH * np.sqrt(np.maximum(squares / n - mean**2, 0))
    inner = np.ceil(mean[:, None] + width[:, None] * (np.arange(1, CELLS) - CELLS / 2)).astype(np.int64)
    inner = np.clip(inner, low[:, None], high[:, None] + 1)
    return np.column_stack([low, inner, high + 1])


def pack_cells(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The cell of each component, one byte each."""
    cells = np.zeros(found.shape, dtype=np.uint8)
    for place, edges in enumerate(bounds):
        cells[:, place] = np.searchsorted(edges[1:-1], found[:, place], "right")
    return cells


def distance_tables(centroids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared distance to each centroid, per dimension and cell."""
    first, last = bounds[:, :-1, None], bounds[:, 1:, None] - 1
    at = centroids.T[:, None, :]
    least = np.maximum(np.maximum(first - at, at - last), 0) ** 2
    most = np.maximum(np.abs(at - first), np.abs(at - last)) ** 2
    return least, most


def nearest(cells: np.ndarray, vectors: np.ndarray, centroids: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, int]:
    """The nearest centroid of each vector (the smaller number among equals) and how many vectors had to be compared."""
    least = np.zeros((len(cells), len(centroids)), dtype=np.int64)
    most = np.zeros_like(least)
    for place in range(cells.shape[1]):
        least += tables[0][place][cells[:, place]]
        most += tables[1][place][cells[:, place]]
    possible = least <= most.min(1)[:, None]
    chosen = possible.argmax(1)
    unclear = np.flatnonzero(possible.sum(1) > 1)
    rows, options = np.nonzero(possible[unclear])
    distance = np.full((len(unclear), len(centroids)), np.iinfo(np.int64).max)
    distance[rows, options] = ((vectors[unclear[rows]] - centroids[options]) ** 2).sum(1)
    chosen[unclear] = distance.argmin(1)
    return chosen, len(unclear)


def _approximated(kept: DataFrame, bounds: np.ndarray) -> DataFrame:
    """The stored vectors with their cells."""
    dims = len(bounds)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pack_cells(matrix(batch.column(1), dims), bounds)
            cells = pa.array([row.tobytes() for row in packed], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, cells], names=["vec_id", "vector", "cells"])

    return stage(kept.mapInArrow(pack, "vec_id long, vector array<int>, cells binary"), "vector-cells")


def cluster_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", dims: int = 64, scale: int = 64, k: int = 16, rounds: int = 3,
) -> tuple[DataFrame, list[list[int]]]:
    """``(vec_id, cluster, distance)`` per vector and the final centroids.

    Vectors become whole numbers as in :func:`whole_vectors`; others than those are left out. The
    first centroids are the ``k`` vectors with the smallest SHA-256 of ``1:<id>`` (null ids last;
    rows that share an id by their components), all of them if there are fewer. Each round moves
    every centroid to the floor of its vectors' mean; one without vectors stays. Equal distances go
    to the smaller number. An empty table gives no rows and no centroids. Components of
    ``LARGEST`` or more after scaling raise an error.
    """
    kept = whole_vectors(vectors, id_col, vector, dims, scale)
    bounds = cell_bounds(kept, dims)
    table = _approximated(kept, bounds)
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    start = table.select("vector").orderBy(order.asc_nulls_last(), "vector").limit(k).collect()
    centroids = np.array([row["vector"] for row in start], dtype=np.int64).reshape(-1, dims)

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        tables = distance_tables(centroids, bounds)
        for batch in batches:
            if batch.num_rows:
                found = matrix(batch.column(1), dims).astype(np.int64)
                cells = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(len(found), -1)
                yield batch, found, nearest(cells, found, centroids, tables)[0]

    def summed(centroids: np.ndarray):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((len(centroids), dims), dtype=np.int64)
            sizes = np.zeros(len(centroids), dtype=np.int64)
            for _, found, chosen in assigned(batches, centroids):
                for cluster in np.unique(chosen):
                    totals[cluster] += found[chosen == cluster].sum(0)
                sizes += np.bincount(chosen, minlength=len(centroids))
            yield pa.record_batch({
                "cluster": np.repeat(np.arange(len(centroids)), dims), "place": np.tile(np.arange(dims), len(centroids)),
                "total": totals.ravel(), "n": np.repeat(sizes, dims),
            })
        return add

    def measured(centroids: np.ndarray):
        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, found, chosen in assigned(batches, centroids):
                distance = ((found - centroids[chosen]) ** 2).sum(1)
                yield pa.record_batch({"vec_id": batch.column(0), "cluster": chosen.astype(np.int32), "distance": distance})
        return measure

    for _ in range(rounds if len(centroids) else 0):
        sums = table.mapInArrow(summed(centroids), "cluster long, place long, total long, n long").groupBy("cluster", "place")
        moved = centroids.copy()
        for row in sums.agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect():  # k * dims rows
            if row["n"]:
                moved[row["cluster"], row["place"]] = int(row["total"]) // row["n"]
        centroids = moved
    return table.mapInArrow(measured(centroids), "vec_id long, cluster int, distance long"), centroids.tolist()


def cluster_report(spark: SparkSession, vectors: DataFrame) -> DataFrame:
    """Every vector's cluster and squared distance, with the distances summed per cluster and over all, and its centroid's SHA-256."""
    found, centroids = cluster_vectors(vectors)
    found = stage(found, "clustered-vectors")
    names = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids)]
    named = spark.createDataFrame(names, "cluster int, centroid_sha256 string")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))  # one row per centroid
    total = sums.agg(F.sum("cluster_inertia").alias("inertia"))
    report = found.join(F.broadcast(sums.join(named, "cluster").crossJoin(total)), "cluster")
    return report.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def run_cluster_report(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of the whole ``embeddings`` table in folder ``root``."""
    return cluster_report(spark, spark.read.parquet(f"{root}/embeddings.parquet"))
