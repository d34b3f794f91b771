"""Lists stored as delimited text, turned into rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_list(df: DataFrame, col: str, out: str, sep: str = ",") -> DataFrame:
    """One row per item of the ``sep``-separated text in ``col``, as column ``out``.

    Items are kept exactly as written (no trimming, empty items stay); a NULL
    list gives no rows. The separator is taken literally.
    """
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return df.withColumn(out, F.explode(F.split(F.col(col), pattern, -1)))
