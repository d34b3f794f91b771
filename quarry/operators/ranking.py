"""Top-k and top-n-per-group rankings.

Rankings always end with a unique tie-break supplied by the caller, so the
result does not depend on partitioning. ``orderBy().limit()`` plans as
``TakeOrderedAndProject`` (a per-partition heap, then one merge of k rows per
partition), and a ``row_number() <= n`` filter plans as ``WindowGroupLimit``
before the window's shuffle, so only n rows per group and partition move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows of ``df`` under ``order``."""
    return df.orderBy(*order).limit(k)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[Column],
    n: int,
    row_col: str = "row",
) -> DataFrame:
    """Rows numbered 1, 2, ... within each group of ``keys``; keep the first ``n``.

    A hot group is still one window partition, but the group limit runs
    map-side first, so at most ``n`` rows per group and input partition reach
    the shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(row_col, F.row_number().over(window)).where(F.col(row_col) <= n)
