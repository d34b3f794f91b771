"""Order lines billed at the price that held when the order was created."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.partitioning import spread_by_rows


def price_orders(orders: DataFrame, lines: DataFrame, price_log: DataFrame) -> DataFrame:
    """``(order_id, product_id, quantity, unit_price, amount)`` per order and product.

    ``orders(order_id, created_at)`` and ``lines(order_id, product_id, quantity)`` are billed by
    ``price_log(product_id, set_at, price)``: the latest price set at or before the order's creation, the
    highest of those set at one time, NULL if there is none. Prices are looked up once per product and time
    asked for, so a product with very many lines brings no more rows than there are such times. The number
    of tasks that bill orders follows the number of lines.
    """
    lines = lines.where("product_id is not null and order_id is not null")
    rows = lines.count()
    billed = spread_by_rows(lines, rows, "order_id").join(spread_by_rows(orders.select("order_id", "created_at"), rows, "order_id"), "order_id")
    billed = billed.groupBy("order_id", "product_id", "created_at").agg(F.sum(F.coalesce("quantity", F.lit(0.0))).alias("quantity"))
    prices = price_log.where("product_id is not null and set_at is not null and price is not null")
    prices = prices.groupBy("product_id", F.col("set_at").alias("created_at")).agg(F.max("price").alias("price"))
    asked = billed.where("created_at is not null").select("product_id", "created_at").distinct()
    until = Window.partitionBy("product_id").orderBy("created_at").rowsBetween(Window.unboundedPreceding, 0)
    held = prices.join(asked, ["product_id", "created_at"], "full").select(
        "product_id", "created_at", F.last("price", ignorenulls=True).over(until).alias("unit_price")
    )
    return billed.join(held, ["product_id", "created_at"], "left").select(
        "order_id", "product_id", "quantity", "unit_price", (F.col("quantity") * F.col("unit_price")).alias("amount")
    )
