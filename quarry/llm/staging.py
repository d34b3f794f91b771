"""Intermediate tables in the shared folder, so that lost executors cost no recomputation of finished steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.session import new_run_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under a fresh folder of the shared store and return the stored table.

    The store lies beside the folder in ``spark.checkpoint.dir``. Later steps
    read the files, not the plan that made them.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
