"""Join helpers whose plan choice is stated, not left to chance."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of a narrow table that may be copied to every executor.
BROADCAST_ROWS = 100_000


def keyless_left_join(left: DataFrame, right: DataFrame, condition: Column, block_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Left outer join whose condition names only left columns.

    Every left row for which ``condition`` holds pairs with every right row; the
    others keep one row with NULL right columns. A right side of up to ``block_rows``
    rows is broadcast, so the left side stays in place. A larger one is cut into blocks
    by a hash of its rows, and each left row visits every block through a join on the block's number.
    """
    if right.limit(block_rows + 1).count() <= block_rows:
        return left.join(F.broadcast(right), condition, "left")
    blocks = math.ceil(right.count() / block_rows)
    numbered = right.withColumn("_block", F.pmod(F.xxhash64(*right.columns), F.lit(blocks)))
    visits = left.where(condition).withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    alone = left.where(~F.coalesce(condition, F.lit(False)))
    return visits.join(numbered, "_block").drop("_block").unionByName(alone, allowMissingColumns=True)


def fan_out(df: DataFrame, condition: Column, values: DataFrame, column: str, most: int = 1_000, order: tuple[str, ...] = ()) -> DataFrame:
    """Repeat each row meeting ``condition`` once per row of ``values``; others keep one row with NULL.

    Up to ``most`` values become a literal array that a generator expands, so
    rows are neither shuffled nor reordered and an ordering of ``df`` carries over to the
    result. More values than that go through :func:`keyless_left_join`, after which the rows are sorted by ``order``.
    """
    listed = values.select(column).limit(most + 1).collect()
    if len(listed) > most:
        joined = keyless_left_join(df, values.select(column), condition)
        return joined.orderBy(*order) if order else joined
    dtype = values.schema[column].dataType
    items = F.array(*[F.lit(r[0]).cast(dtype) for r in listed]).cast(f"array<{dtype.simpleString()}>")
    return df.select("*", F.explode_outer(F.when(condition, items)).alias(column))


def left_join_from_small(small: DataFrame, large: DataFrame, key: str) -> DataFrame:
    """``small`` left outer joined with ``large`` on ``key``, for a small left side.

    Spark can neither broadcast the left side of a left join nor split a hot key
    of its right side. So the large table meets the small one in an inner join,
    which allows both, and rows of ``small`` without a partner are added.
    """
    alone = small.join(large.select(key).distinct(), key, "left_anti")
    return large.join(small, key).unionByName(alone, allowMissingColumns=True)
