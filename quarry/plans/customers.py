"""What the shop's customers do: products bought together, merged accounts, and returning customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import partitioning
from quarry.operators.partitioning import spread_by_rows
from quarry.operators.ranking import top_n_per_group
from quarry.plans.shop_tables import Shop

# Tasks that may share the companions of one product.
COMPANION_PARTS = 16


def _pairs_of_shared_carts(lines: DataFrame, carts: DataFrame, found: int) -> DataFrame:
    """The ``found`` pairs of ``lines``, where a large cart's products are dealt to several tasks, each with all its companions."""
    tasks = F.ceil(F.col("pairs") / partitioning.TASK_ROWS).cast("int")
    large = F.broadcast(carts.where(F.col("pairs") > partitioning.TASK_ROWS).select("cart_id", tasks.alias("tasks")))
    lines = lines.join(large, "cart_id", "left").withColumn("tasks", F.coalesce("tasks", F.lit(1)))
    dealt = lines.select("cart_id", "product_id", F.pmod(F.hash("product_id"), "tasks").alias("task"))
    copied = lines.select("cart_id", F.col("product_id").alias("with_product_id"), F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"))
    by = ["cart_id", "task"]
    return spread_by_rows(dealt, found, *by).join(spread_by_rows(copied, found, *by), by)


def bought_together(shop: Shop, k: int = 5) -> DataFrame:
    """For every product, the ``k`` others that share most carts with it; equal counts by id.

    The number of tasks follows the number of pairs, so that each makes and counts a bounded part of them.
    A cart with more pairs than one task should make is shared by several, and a product's companions are
    dealt to ``COMPANION_PARTS`` parts, which are ranked before they meet.
    """
    lines = shop.cart_lines.where("carts_cart_id is not null and products_product_id is not null")
    lines = lines.select(F.col("carts_cart_id").alias("cart_id"), F.col("products_product_id").alias("product_id"))
    lines = spread_by_rows(lines, lines.count(), "cart_id", "product_id").distinct()
    size = F.col("count").cast("double")
    carts = lines.groupBy("cart_id").count().select("cart_id", (size * (size - 1)).alias("pairs"))
    found, largest = carts.agg(F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint"), F.coalesce(F.max("pairs"), F.lit(0))).first()
    if largest > partitioning.TASK_ROWS:
        pairs = _pairs_of_shared_carts(lines, carts, found)
    else:
        lines = spread_by_rows(lines, found, "cart_id")
        pairs = lines.join(lines.select("cart_id", F.col("product_id").alias("with_product_id")), "cart_id")
    pairs = pairs.where("product_id <> with_product_id").select(
        "product_id", F.pmod(F.hash("with_product_id"), F.lit(COMPANION_PARTS)).alias("part"), "with_product_id"
    )
    counts = spread_by_rows(pairs, found, "product_id", "part").groupBy("product_id", "part", "with_product_id").agg(F.count("*").alias("carts"))
    return top_n_per_group(counts.drop("part"), ["product_id"], [F.desc("carts"), F.asc("with_product_id")], k, row_col="rank")


BOUGHT_TOGETHER_SQL = """
WITH listed AS (
  SELECT DISTINCT carts_cart_id AS cart_id, products_product_id AS product_id FROM shop_cart_lines
  WHERE carts_cart_id IS NOT NULL AND products_product_id IS NOT NULL
), shared AS (
  SELECT a.product_id, b.product_id AS with_product_id, COUNT(*) AS carts
  FROM listed a JOIN listed b ON a.cart_id = b.cart_id AND a.product_id <> b.product_id GROUP BY ALL
)
SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY carts DESC, with_product_id) AS INTEGER) AS rank
FROM shared QUALIFY rank <= 5
"""


def customer_totals(shop: Shop) -> DataFrame:
    """One row per customer: the accounts that share an e-mail but for case and outer blanks, with all their orders.

    Orders are summed per account first. Accounts without an e-mail stay apart, so they form no large group.
    """
    spent = (
        shop.orders.select(F.col("carts_cart_id").alias("cart_id"), "total").join(shop.carts.select("cart_id", "users_user_id"), "cart_id")
        .groupBy(F.col("users_user_id").alias("user_id")).agg(F.count("*").alias("orders"), F.sum("total").alias("total"))
    )
    address = F.nullif(F.lower(F.trim("email")), F.lit(""))
    users = shop.users.select("user_id", address.alias("email")).join(spent, "user_id", "left")
    alone = F.when(F.col("email").isNull(), F.col("user_id"))
    return users.groupBy("email", alone.alias("alone")).agg(
        F.min("user_id").alias("customer_id"), F.count("*").alias("accounts"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(28,2)").alias("order_total"),
    ).select("customer_id", "email", "accounts", "orders", "order_total")


CUSTOMER_TOTALS_SQL = """
WITH accounts AS (
  SELECT user_id, NULLIF(LOWER(TRIM(email, ' ')), '') AS email FROM shop_users
), spent AS (
  SELECT c.users_user_id AS user_id, COUNT(*) AS orders, SUM(o.total) AS total
  FROM shop_orders o JOIN shop_carts c ON o.carts_cart_id = c.cart_id GROUP BY 1
)
SELECT MIN(user_id) AS customer_id, email, COUNT(*) AS accounts, COALESCE(SUM(orders), 0) AS orders,
  CAST(COALESCE(SUM(total), 0) AS DECIMAL(28, 2)) AS order_total
FROM accounts LEFT JOIN spent USING (user_id) GROUP BY email, CASE WHEN email IS NULL THEN user_id END
"""


def cohort_retention(shop: Shop) -> DataFrame:
    """How many of the users who first ordered in one month ordered again in each later month."""
    ordered = shop.orders.where("created_at is not null").select(
        F.col("carts_cart_id").alias("cart_id"), F.trunc("created_at", "month").alias("month")
    ).join(shop.carts.select("cart_id", F.col("users_user_id").alias("user_id")), "cart_id")
    months = ordered.select("user_id", "month").distinct().join(shop.users.select("user_id"), "user_id", "left_semi")
    users = months.groupBy("user_id").agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
    counts = users.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month").agg(F.count("*").alias("customers"))
    sizes = counts.where("cohort = month").select("cohort", F.col("customers").alias("cohort_size"))
    return counts.join(sizes, "cohort").select(
        "cohort", "month", F.months_between("month", "cohort").cast("int").alias("month_no"), "cohort_size", "customers",
        (F.col("customers") / F.col("cohort_size")).alias("share"),
    )


COHORT_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT u.user_id, CAST(date_trunc('month', o.created_at) AS DATE) AS month
  FROM shop_orders o JOIN shop_carts c ON o.carts_cart_id = c.cart_id JOIN shop_users u ON u.user_id = c.users_user_id
  WHERE o.created_at IS NOT NULL
), firsts AS (
  SELECT user_id, MIN(month) AS cohort FROM active GROUP BY 1
), sizes AS (
  SELECT cohort, COUNT(*) AS cohort_size FROM firsts GROUP BY 1
)
SELECT cohort, month, CAST(date_diff('month', cohort, month) AS INTEGER) AS month_no, cohort_size, COUNT(*) AS customers,
  COUNT(*) / cohort_size AS share
FROM active JOIN firsts USING (user_id) JOIN sizes USING (cohort) GROUP BY cohort, month, cohort_size
"""


def run_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return bought_together(Shop.read(spark, root))


def run_customer_totals(spark: SparkSession, root: str) -> DataFrame:
    return customer_totals(Shop.read(spark, root))


def run_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return cohort_retention(Shop.read(spark, root))
