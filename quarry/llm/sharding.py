"""Shards of near equal size from a k-d tree over document metadata.

The tree starts with all documents. Each node that stands for several shards is cut
at the weighted median of its widest dimension, so documents that are alike in
language, source and length share a shard. Medians come from histograms that Spark
aggregates for all nodes of a level at once: one over the dimension finds the cell
that holds the median, a second one over a hash cuts that cell, so very many equal
values are no obstacle. Only one row per node leaves a level.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.staging import stage

CELLS = 4096
TIES = 65536


def _position(column: str) -> Column:
    """A category's place on an axis from 0 to 1; null stands at 0."""
    return F.coalesce(F.pmod(F.xxhash64(column), F.lit(1 << 20)) / (1 << 20), F.lit(0.0))


def document_dimensions() -> dict[str, Column]:
    """Language, source and logarithm of the text's length."""
    return {
        "lang": _position("lang"),
        "source": _position("source"),
        "length": F.log2(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(2.0)),
    }


def _cuts(rows: DataFrame, dims: list[str], spread: dict[str, float]) -> DataFrame:
    """Per node with several shards: its axis and the cell and tie up to which rows go to the lower half."""
    nodes = rows.groupBy("shard", "parts").agg(
        F.sum("size").alias("total"),
        F.array_max(F.array(*[
            F.struct(((F.max(d) - F.min(d)) / F.lit(spread[d] or 1.0)).alias("width"), F.lit(i).alias("axis"),
                     F.min(d).alias("low"), F.max(d).alias("high"))
            for i, d in enumerate(dims)
        ])).alias("widest"),
    )
    nodes = stage(nodes.select(
        "shard", "widest.*", (F.col("total") * F.floor(F.col("parts") / 2) / F.col("parts")).alias("goal")
    ), "shard-nodes")
    placed = rows.join(F.broadcast(nodes), "shard").withColumn("cell", _cell(dims))
    ordered = Window.partitionBy("shard").orderBy("cell")
    cells = placed.groupBy("shard", "cell").agg(F.sum("size").alias("size")).withColumn("upto", F.sum("size").over(ordered))
    median = cells.join(F.broadcast(nodes), "shard").where("upto >= goal").groupBy("shard").agg(
        F.min(F.struct("cell", (F.col("upto") - F.col("size")).alias("below"))).alias("cut")
    )
    median = stage(median.select("shard", F.col("cut.cell").alias("cut_cell"), "cut.below"), "shard-medians")
    inside = placed.join(F.broadcast(median), "shard").where("cell = cut_cell")
    ties = inside.groupBy("shard", "cut_cell", "below", "goal", "tie").agg(F.sum("size").alias("size"))
    upto = F.col("below") + F.sum("size").over(Window.partitionBy("shard").orderBy("tie"))
    nearest = ties.withColumn("miss", F.abs(upto - F.col("goal"))).groupBy("shard", "cut_cell").agg(
        F.min(F.struct("miss", "tie"))["tie"].alias("cut_tie")
    )
    return stage(nodes.join(nearest, "shard"), "shard-cuts")


def _cell(dims: list[str]) -> Column:
    value = F.element_at(F.array(*dims), F.col("axis") + 1)
    width = F.col("high") - F.col("low")
    return F.when(width > 0, F.floor((value - F.col("low")) / width * (CELLS - 1))).otherwise(0)


def balanced_shards(docs: DataFrame, shards: int, dimensions: Mapping[str, Column], id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the text's bytes plus one, null counting as empty. Shards are
    numbered from 0 and hold near equal sums of sizes; one text is never divided,
    so sizes differ by about the largest text. ``slot`` numbers a shard's rows from 0.
    Rows alike in every dimension are dealt by a hash. ``shards`` bounds every
    broadcast table: they have one row per tree node.
    """
    dims = [f"dim_{i}" for i in range(len(dimensions))]
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = stage(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        *[c.cast("double").alias(d) for d, c in zip(dims, dimensions.values(), strict=True)],
    ), "shard-metadata")
    rows = rows.withColumn("tie", F.pmod(F.xxhash64("doc_id", "text_crc32", "_metadata.row_index"), F.lit(TIES)))
    rows = rows.withColumn("shard", F.lit(0)).withColumn("parts", F.lit(int(shards)))
    ends = rows.agg(*[(F.max(d) - F.min(d)).alias(d) for d in dims]).first().asDict()
    most = int(shards)
    while most > 1:
        cuts = _cuts(rows.where("parts > 1"), dims, ends)
        cell = _cell(dims)
        lower = (cell < F.col("cut_cell")) | ((cell == F.col("cut_cell")) & (F.col("tie") <= F.col("cut_tie")))
        half = F.floor(F.col("parts") / 2).cast("int")
        rows = stage(rows.join(F.broadcast(cuts), "shard", "left").select(
            "doc_id", "size", "text_crc32", *dims, "tie",
            F.when(F.col("cut_cell").isNull() | lower, F.col("shard")).otherwise(F.col("shard") + half).alias("shard"),
            F.when(F.col("cut_cell").isNull(), F.col("parts")).when(lower, half).otherwise(F.col("parts") - half).alias("parts"),
        ), "shard-level")
        most -= most // 2
    return _with_slots(rows.select("doc_id", "size", "text_crc32", "shard", "tie"))


def _with_slots(rows: DataFrame) -> DataFrame:
    """Number each shard's rows from 0 by their place in files that are sorted by shard."""
    filed = stage(rows.repartitionByRange("shard", "tie").sortWithinPartitions("shard", "tie"), "shard-order")
    filed = filed.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    starts = filed.groupBy("shard", "file").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("held"))
    earlier = F.sum("held").over(Window.partitionBy("shard").orderBy("file")) - F.col("held")
    starts = starts.select("shard", "file", (earlier - F.col("first")).alias("shift"))
    # One row per file and one more per shard.
    return filed.join(F.broadcast(starts), ["shard", "file"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") + F.col("shift")).alias("slot")
    )


def run_balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deal the whole ``documents`` table in folder ``root`` to sixteen shards of near equal bytes."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return balanced_shards(docs, 16, document_dimensions()).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
