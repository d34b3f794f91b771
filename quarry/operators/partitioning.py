"""Partitioning helpers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame

# Rows that one task sorts or groups in memory.
TASK_ROWS = 1_000_000


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-heavy per-row work, when the scan yields fewer splits.

    A large table arrives in many splits and is returned unchanged (no
    shuffle); a table stored as a few big row groups would otherwise keep
    its regex or JSON work on as many tasks as it has splits.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def spread_evenly(df: DataFrame, *by: str | Column) -> DataFrame:
    """Deal rows (by the values of ``by``, if given) to as many tasks as shuffles have, and at least one per core.

    Adaptive execution merges small shuffle partitions into few tasks. That suits rows that cost
    little, but not rows that each become a file or many more rows; a fixed number is left as it is.
    """
    spark = df.sparkSession
    return df.repartition(max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism), *by)


def spread_by_rows(df: DataFrame, rows: int, *by: str | Column) -> DataFrame:
    """Deal ``df``, which has about ``rows`` rows, by the values of ``by`` to tasks of about ``TASK_ROWS`` rows.

    Sorting or grouping by these values then needs the same memory per task however large the table
    is. Shuffles that Spark adds itself have a fixed number of partitions, which grow with the table.
    """
    return df.repartition(max(math.ceil(rows / TASK_ROWS), df.sparkSession.sparkContext.defaultParallelism), *by)
