"""Parquet table access: one folder (or file) per table under a root path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    Column pruning and filters reach the Parquet scan because the plan is left
    to Catalyst; nothing is cached here.
    """
    return spark.read.parquet(table_path(root, name))
