"""Bulk table changes: each operator returns the next state of a table.

Plain Parquet tables cannot be updated in place, so an insert, update or
delete is a transformation from one snapshot to the next. Checks that must
hold before a change is accepted (``guard``) run before anything is written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import store_root


class ChangeRejected(RuntimeError):
    """A change failed its check; the tables keep their previous state."""


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the cluster's ``spark.checkpoint.dir``; when none is configured, a folder in the shared store."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or f"{store_root(spark)}/checkpoints")


def assign_ids(df: DataFrame, id_col: str, order: Sequence[str | Column] = (), after: int = 0) -> DataFrame:
    """Add consecutive ids ``after + 1, after + 2, ...`` in ``order``.

    Rows are range-partitioned and sorted by ``order`` (when given) and
    checkpointed, so each row's partition and position are fixed. Partition
    sizes are then counted (one row per partition, a table whose size is
    bounded by the partition count and so safe to broadcast), turned into
    running offsets, and added to each row's position inside its partition.
    No window ever spans the whole table.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    staged = df
    if order:
        staged = staged.repartitionByRange(*order).sortWithinPartitions(*order)
    pid = F.spark_partition_id()
    staged = staged.withColumn("_pid", pid).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    ).checkpoint(eager=True)
    sizes = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias("_offset"),
    )
    return (
        staged.join(F.broadcast(offsets), "_pid")
        .withColumn(id_col, F.lit(after) + F.col("_offset") + F.col("_pos") + 1)
        .drop("_pid", "_pos", "_offset")
    )


def max_id(df: DataFrame, id_col: str) -> int:
    """Current maximum of ``id_col`` (0 for an empty table)."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def append(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Insert rows; columns they lack become NULL."""
    return table.unionByName(rows, allowMissingColumns=True).select(*table.columns)


def insert_if_absent(table: DataFrame, rows: DataFrame, key: str, order: str | Column) -> DataFrame:
    """Insert rows whose key is not yet present; existing rows win, then the first new row per key by ``order``."""
    nth = F.row_number().over(Window.partitionBy(key).orderBy(order))
    first = rows.withColumn("_nth", nth).where("_nth = 1").drop("_nth")
    return table.unionByName(first.join(table.select(key), key, "left_anti").select(*table.columns))


def update_where(table: DataFrame, cond: Column, sets: Mapping[str, Column]) -> DataFrame:
    """Assign ``sets`` where ``cond`` is true; every assignment reads the old row; NULL changes nothing."""
    hit = F.coalesce(cond, F.lit(False))
    return table.select(*[
        F.when(hit, sets[c]).otherwise(F.col(c)).cast(table.schema[c].dataType).alias(c) if c in sets else F.col(c)
        for c in table.columns
    ])


def delete_where(table: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; a NULL condition keeps the row."""
    return table.where(~F.coalesce(cond, F.lit(False)))


def update_from(table: DataFrame, src: DataFrame, key: str, sets: Mapping[str, Column], src_order: str | None = None) -> DataFrame:
    """Joined update: each target row changes at most once, by the last source row per key.

    ``sets`` may refer to source columns by the names they have in ``src``
    prefixed with ``src_``.
    """
    if src_order:
        w = Window.partitionBy(key).orderBy(F.col(src_order).desc())
        src = src.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    else:
        src = src.dropDuplicates([key])
    renamed = src.select(F.col(key), *[F.col(c).alias(f"src_{c}") for c in src.columns if c != key]).withColumn("_hit", F.lit(True))
    joined = table.join(renamed, key, "left")
    out = update_where(joined, F.col("_hit"), sets)
    return out.select(*table.columns)


def evolve(table: DataFrame, add: Mapping[str, str] | None = None, retype: Mapping[str, str] | None = None) -> DataFrame:
    """Schema change: cast ``retype`` columns to new types; add ``add`` columns (NULL) when absent."""
    out = table
    for col, dtype in (retype or {}).items():
        out = out.withColumn(col, F.col(col).cast(dtype))
    for col, dtype in (add or {}).items():
        if col not in out.columns:
            out = out.withColumn(col, F.lit(None).cast(dtype))
    return out


def guard(violations: DataFrame, message: str) -> None:
    """Raise :class:`ChangeRejected` when ``violations`` has any row."""
    if not violations.isEmpty():
        raise ChangeRejected(message)


def pair_images(old: DataFrame, new: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """``key, old_<c>, new_<c>`` for rows present in both snapshots whose columns differ (NULL-safe)."""
    o = old.select(key, *[F.col(c).alias(f"old_{c}") for c in cols])
    n = new.select(key, *[F.col(c).alias(f"new_{c}") for c in cols])
    changed = None
    for c in cols:
        diff = ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        changed = diff if changed is None else changed | diff
    return o.join(n, key).where(changed)
