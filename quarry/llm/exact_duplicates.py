"""Exact deduplication against a stored digest index.

The index is a Parquet table bucketed and sorted by the SHA-256 digest of each known
text. New documents are reduced to one row per digest first, so a text with very many
copies is a single row when it meets the index in a sort-merge anti-join; digests that
the index lacks are appended. Earlier batches win: a text that the index knows keeps
its first survivor.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.staging import stage
from quarry.session import new_run_dir

BUCKETS = 64


def text_digest(text: str | Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the UTF-8 text; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary"), 256)


def open_index(spark: SparkSession, path: str, buckets: int = BUCKETS) -> str:
    """Name of the table over the digest index in folder ``path``, which is created when it is missing.

    ``buckets`` is fixed when an index is created; later calls have to repeat it.
    """
    name = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest STRING, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'"
    )
    return name


def new_index(spark: SparkSession) -> str:
    """An empty index in a fresh folder of the shared store."""
    return open_index(spark, new_run_dir(spark, "digest-index"))


def add_texts(digests: DataFrame, index: str) -> DataFrame:
    """Append the unknown texts of ``digests(doc_id, digest)`` and return ``digest, keep_id, group_size`` of all its texts.

    Of equal new texts the largest id is kept. Running a batch again changes nothing.
    """
    groups = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = stage(groups, "digest-groups")
    spark = digests.sparkSession
    unknown = groups.select("digest", "keep_id").join(spark.table(index), "digest", "left_anti")
    unknown.select("digest", "keep_id").write.insertInto(index)
    known = groups.select("digest", "group_size").join(spark.table(index), "digest")
    return stage(known.select("digest", "keep_id", "group_size"), "digest-decisions")


def exact_duplicates(docs: DataFrame, index: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the document that stays for this text and ``group_size`` the
    number of rows of ``docs`` that share it. Of several rows with the id that stays
    and the same text, one is kept. Null texts count as empty, null ids as smaller than any other.
    """
    digests = stage(docs.select(F.col(id_col).cast("long").alias("doc_id"), text_digest(text).alias("digest")), "digests")
    decisions = add_texts(digests, index)
    placed = digests.select("doc_id", "digest", F.struct("_metadata.file_name", "_metadata.row_index").alias("place"))
    winners = stage(
        placed.groupBy("digest").agg(F.max(F.struct("doc_id", "place"))["place"].alias("first_place"))
        .join(decisions, "digest"),
        "digest-winners",
    )
    return placed.join(winners, "digest").select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("place") == F.col("first_place"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, index: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text the index keeps under their id, one per text, with all their columns."""
    digest, keep = "__digest", "__keep_id"
    marked = docs.withColumn(digest, text_digest(text))
    decisions = add_texts(marked.select(F.col(id_col).cast("long").alias("doc_id"), F.col(digest).alias("digest")), index)
    best = Window.partitionBy(digest).orderBy(F.col(id_col).desc_nulls_last())
    one_each = marked.withColumn("__rank", F.row_number().over(best)).where("__rank = 1")
    kept = decisions.select(F.col("digest").alias(digest), F.col("keep_id").alias(keep))
    return one_each.join(kept, digest).where(F.col(id_col).eqNullSafe(F.col(keep))).select(*[F.col(f"`{c}`") for c in docs.columns])


def run_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Decide every row of the ``documents`` table in folder ``root`` against a new index."""
    return exact_duplicates(spark.read.parquet(f"{root}/documents.parquet"), new_index(spark))
