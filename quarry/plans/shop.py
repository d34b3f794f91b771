"""Shop reports: filters, joins, groupings and rankings over the shop tables.

Every report takes a :class:`Shop` snapshot and returns a lazy ``DataFrame``.
The plans aggregate before they join wherever the result allows it: cart lines
are the largest table and one product sits on a large share of them, so lines
are first reduced per cart or per product (partial aggregation runs map-side)
and only the reduced rows meet the other tables. ``*_SQL`` constants state the
same reports in plain SQL over tables named like the ``shop_*`` tables and are
used to check the Spark plans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import local_timestamp, month_first_midnight, strict_sum_where
from quarry.operators.joins import fan_out, left_join_from_small
from quarry.operators.ranking import top_k
from quarry.plans.shop_tables import Shop
from quarry.sources.sinks import materialize, snapshot_path

ORDER_COLUMNS = [
    "order_id", "carts_cart_id", "order_status_order_status_id", "shipping_total", "total", "created_at", "updated_at",
]
PRODUCT_COLUMNS = [
    "product_id", "product_little", "product_description", "in_stock", "price", "slug", "category_id",
]


def _status_named(shop: Shop, names: Sequence[str]) -> DataFrame:
    return shop.order_status.where(F.col("status_name").isin(list(names))).select("order_status_id", "status_name")


def _orders_with_status(shop: Shop, names: Sequence[str], *cols: str) -> DataFrame:
    """Orders joined to the statuses named ``names`` (exact text)."""
    statuses = _status_named(shop, names)
    return shop.orders.select(*cols, "order_status_order_status_id").join(
        statuses, F.col("order_status_order_status_id") == F.col("order_status_id")
    )


def _orders_per_cart(shop: Shop) -> DataFrame:
    """``(cart_id, n_orders)`` for carts that exist and have at least one order."""
    per_cart = (
        shop.orders.where(F.col("carts_cart_id").isNotNull())
        .groupBy(F.col("carts_cart_id").alias("cart_id"))
        .agg(F.count(F.lit(1)).alias("n_orders"))
    )
    return per_cart.join(shop.carts.select("cart_id"), "cart_id", "left_semi")


def _known_products(shop: Shop) -> DataFrame:
    """Product ids (unique in the product table), for an existence check after aggregation.

    An inner join keeps the check above the aggregate; a semi join would be
    pushed below it and shuffle every cart line by product when the product
    table is too large to broadcast.
    """
    return shop.products.select("product_id")


# --- Filters ---------------------------------------------------------------

def orders_by_status(shop: Shop, names: Sequence[str] = ("Finished", "Paid")) -> DataFrame:
    """Orders whose status name is one of ``names``."""
    return _orders_with_status(shop, names, "order_id").select("order_id", "status_name")


ORDERS_BY_STATUS_SQL = """
SELECT o.order_id, s.status_name
FROM shop_orders o JOIN shop_order_status s ON o.order_status_order_status_id = s.order_status_id
WHERE s.status_name IN ('Finished', 'Paid')
"""


def price_band(shop: Shop, lo: float = 80, hi: float = 150) -> DataFrame:
    """Products with ``lo < price <= hi``."""
    p = F.col("price")
    return shop.products.where((p > lo) & (p <= hi)).select(*PRODUCT_COLUMNS)


PRICE_BAND_SQL = "SELECT * FROM shop_products WHERE price > 80 AND price <= 150"


def orders_after(shop: Shop, ts: str = "2020-10-01 00:00:00") -> DataFrame:
    """Orders created strictly after ``ts`` (local time)."""
    return shop.orders.where(F.col("created_at") > local_timestamp(ts)).select(*ORDER_COLUMNS)


ORDERS_AFTER_SQL = "SELECT * FROM shop_orders WHERE created_at > TIMESTAMP '2020-10-01 00:00:00'"


def orders_open_range(shop: Shop, a: str = "2020-01-01 00:00:00", b: str = "2020-07-01 00:00:00") -> DataFrame:
    """Orders created in the open interval ``(a, b)``."""
    c = F.col("created_at")
    return shop.orders.where((c > local_timestamp(a)) & (c < local_timestamp(b))).select(*ORDER_COLUMNS)


ORDERS_OPEN_RANGE_SQL = """
SELECT * FROM shop_orders
WHERE created_at > TIMESTAMP '2020-01-01 00:00:00' AND created_at < TIMESTAMP '2020-07-01 00:00:00'
"""


def orders_between(shop: Shop, a: str = "01-01-2020", b: str = "06-30-2020") -> DataFrame:
    """Orders created in ``[a, b]``, both month-first dates read as midnight."""
    return shop.orders.where(
        F.col("created_at").between(month_first_midnight(a), month_first_midnight(b))
    ).select(*ORDER_COLUMNS)


ORDERS_BETWEEN_SQL = """
SELECT * FROM shop_orders
WHERE created_at BETWEEN TIMESTAMP '2020-01-01 00:00:00' AND TIMESTAMP '2020-06-30 00:00:00'
"""


def products_in_categories(shop: Shop, ids: Sequence[int] = (7, 11, 18)) -> DataFrame:
    """Products whose category is one of ``ids``."""
    return shop.products.where(F.col("category_id").isin(list(ids))).select(*PRODUCT_COLUMNS)


PRODUCTS_IN_CATEGORIES_SQL = "SELECT * FROM shop_products WHERE category_id IN (7, 11, 18)"


def unfinished_orders(shop: Shop, status: int = 2, before: str = "2020-12-31 00:00:00") -> DataFrame:
    """Orders in ``status`` whose last update is before ``before``."""
    return shop.orders.where(
        (F.col("order_status_order_status_id") == status) & (F.col("updated_at") < local_timestamp(before))
    ).select(*ORDER_COLUMNS)


UNFINISHED_ORDERS_SQL = """
SELECT * FROM shop_orders
WHERE order_status_order_status_id = 2 AND updated_at < TIMESTAMP '2020-12-31 00:00:00'
"""


def canceled_carts(shop: Shop) -> DataFrame:
    """One row per (cart, canceled order) pair."""
    canceled = _orders_with_status(shop, ["Canceled"], "carts_cart_id")
    return canceled.join(shop.carts.select("cart_id"), F.col("carts_cart_id") == F.col("cart_id")).select(
        "cart_id", "status_name"
    )


CANCELED_CARTS_SQL = """
SELECT c.cart_id, s.status_name
FROM shop_carts c JOIN shop_orders o ON c.cart_id = o.carts_cart_id
JOIN shop_order_status s ON o.order_status_order_status_id = s.order_status_id
WHERE s.status_name = 'Canceled'
"""


# --- Global aggregates -----------------------------------------------------

def avg_finished(shop: Shop) -> DataFrame:
    """Mean total of Finished orders, as a double (exact sum divided by count)."""
    finished = _orders_with_status(shop, ["Finished"], "total")
    return finished.agg(
        (F.sum("total").cast("double") / F.nullif(F.count("total"), F.lit(0)).cast("double")).alias("avg")
    )


AVG_FINISHED_SQL = """
SELECT CAST(SUM(o.total) AS DOUBLE) / CAST(NULLIF(COUNT(o.total), 0) AS DOUBLE) AS avg
FROM shop_orders o JOIN shop_order_status s ON o.order_status_order_status_id = s.order_status_id
WHERE s.status_name = 'Finished'
"""


def max_finished(shop: Shop, a: str = "2020-09-01 00:00:00", b: str = "2020-12-31 00:00:00") -> DataFrame:
    """Largest total among Finished orders updated in ``[a, b]``."""
    finished = _orders_with_status(shop, ["Finished"], "total", "updated_at")
    return finished.where(F.col("updated_at").between(local_timestamp(a), local_timestamp(b))).agg(
        F.max("total").alias("max")
    )


MAX_FINISHED_SQL = """
SELECT MAX(o.total) AS max
FROM shop_orders o JOIN shop_order_status s ON o.order_status_order_status_id = s.order_status_id
WHERE s.status_name = 'Finished'
  AND o.updated_at BETWEEN TIMESTAMP '2020-09-01 00:00:00' AND TIMESTAMP '2020-12-31 00:00:00'
"""


def accepted_label(shop: Shop) -> DataFrame:
    """The text 'Number of accepted orders: N'."""
    accepted = _orders_with_status(shop, ["Accepted"])
    return accepted.agg(
        F.concat(F.lit("Number of accepted orders: "), F.count(F.lit(1)).cast("string")).alias("accepted")
    )


ACCEPTED_LABEL_SQL = """
SELECT 'Number of accepted orders: ' || CAST(COUNT(*) AS VARCHAR) AS accepted
FROM shop_orders o JOIN shop_order_status s ON o.order_status_order_status_id = s.order_status_id
WHERE s.status_name = 'Accepted'
"""


def paid_label(shop: Shop) -> DataFrame:
    """The text 'Total paid: X' with the exact decimal sum; NULL when nothing is paid."""
    paid = _orders_with_status(shop, ["Paid"], "total")
    return paid.agg(F.concat(F.lit("Total paid: "), F.sum("total").cast("string")).alias("paid"))


PAID_LABEL_SQL = """
SELECT 'Total paid: ' || CAST(SUM(o.total) AS VARCHAR) AS paid
FROM shop_orders o JOIN shop_order_status s ON o.order_status_order_status_id = s.order_status_id
WHERE s.status_name = 'Paid'
"""


def total_by_status(shop: Shop) -> DataFrame:
    """Summed order totals per status name; orders without a known status form the NULL group.

    Orders are first summed per status id (a handful of groups, combined
    map-side), so the lookup join and the regrouping by name touch few rows.
    """
    per_id = shop.orders.groupBy("order_status_order_status_id").agg(F.sum("total").alias("part"))
    named = per_id.join(
        shop.order_status, F.col("order_status_order_status_id") == F.col("order_status_id"), "left"
    )
    return named.groupBy("status_name").agg(F.sum("part").cast("decimal(28,2)").alias("sum"))


TOTAL_BY_STATUS_SQL = """
SELECT s.status_name, CAST(SUM(o.total) AS DECIMAL(28,2)) AS sum
FROM shop_orders o LEFT JOIN shop_order_status s ON o.order_status_order_status_id = s.order_status_id
GROUP BY s.status_name
"""


def cancel_ratio(shop: Shop) -> DataFrame:
    """Canceled total over paid total, with loop-style strict sums starting at 0.

    Both sums come from one pass over the orders. A zero paid total with a
    known canceled total raises a division-by-zero error.
    """
    statuses = _status_named(shop, ["Canceled", "Paid"])
    rows = shop.orders.select("total", "order_status_order_status_id").join(
        statuses, F.col("order_status_order_status_id") == F.col("order_status_id")
    )
    name = F.col("status_name")
    sums = rows.agg(
        strict_sum_where(name == "Canceled", "total").alias("canceled"),
        strict_sum_where(name == "Paid", "total").alias("paid"),
    )
    canceled, paid = F.col("canceled"), F.col("paid")
    ratio = F.when(
        (paid == 0) & canceled.isNotNull(),
        F.raise_error(F.lit("division by zero: no paid total to compare canceled orders with")).cast("double"),
    ).otherwise(canceled.cast("double") / F.nullif(paid, F.lit(0)).cast("double"))
    return sums.select(ratio.alias("ratio"))


CANCEL_RATIO_SQL = """
WITH j AS (
  SELECT o.total, s.status_name
  FROM shop_orders o JOIN shop_order_status s ON o.order_status_order_status_id = s.order_status_id
), sums AS (
  SELECT
    CASE WHEN COUNT(CASE WHEN status_name = 'Canceled' THEN 1 END) = COUNT(CASE WHEN status_name = 'Canceled' THEN total END)
         THEN COALESCE(SUM(CASE WHEN status_name = 'Canceled' THEN total END), 0) END AS canceled,
    CASE WHEN COUNT(CASE WHEN status_name = 'Paid' THEN 1 END) = COUNT(CASE WHEN status_name = 'Paid' THEN total END)
         THEN COALESCE(SUM(CASE WHEN status_name = 'Paid' THEN total END), 0) END AS paid
  FROM j
)
SELECT CAST(canceled AS DOUBLE) / CAST(paid AS DOUBLE) AS ratio FROM sums
"""


# --- Orderings and groupings ----------------------------------------------

def user_directory(shop: Shop) -> DataFrame:
    """First names and e-mails of all users, ordered by city, then first name (NULLs last)."""
    return shop.users.orderBy(
        F.col("city").asc_nulls_last(), F.col("first_name").asc_nulls_last(), "user_id"
    ).select("first_name", "email")


USER_DIRECTORY_SQL = "SELECT first_name, email FROM shop_users ORDER BY city NULLS LAST, first_name NULLS LAST"


def stock_by_category(shop: Shop) -> DataFrame:
    """Units in stock per category title, largest first (NULL sums first).

    Stock is summed per category id before the lookup, so the join sees one
    row per category.
    """
    per_id = (
        shop.products.where(F.col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(F.sum("in_stock").alias("part"))
    )
    titled = per_id.join(shop.categories.select("category_id", "category_title"), "category_id")
    return (
        titled.groupBy("category_title")
        .agg(F.sum("part").cast("bigint").alias("sum"))
        .orderBy(F.col("sum").desc_nulls_first(), F.col("category_title").asc_nulls_last())
    )


STOCK_BY_CATEGORY_SQL = """
SELECT c.category_title, CAST(SUM(p.in_stock) AS BIGINT) AS sum
FROM shop_products p JOIN shop_categories c ON p.category_id = c.category_id
GROUP BY c.category_title
ORDER BY sum DESC NULLS FIRST
"""


def _distinct_carted_products(shop: Shop) -> DataFrame:
    """Distinct product ids that appear on cart lines (collapses the hot product map-side)."""
    return (
        shop.cart_lines.where(F.col("products_product_id").isNotNull())
        .select(F.col("products_product_id").alias("product_id"))
        .distinct()
    )


def never_carted(shop: Shop) -> DataFrame:
    """Products with no cart line, plus one row per line of theirs that has no cart id.

    Equivalent to a left join of products to lines filtered on a NULL cart id,
    but the lines are reduced to distinct product ids before the anti join.
    """
    products = shop.products.select("product_id")
    without_lines = products.join(_distinct_carted_products(shop), "product_id", "left_anti")
    null_cart_lines = (
        shop.cart_lines.where(F.col("carts_cart_id").isNull() & F.col("products_product_id").isNotNull())
        .select(F.col("products_product_id").alias("product_id"))
        .join(products, "product_id")
    )
    return (
        without_lines.unionByName(null_cart_lines)
        .select("product_id", F.lit(None).cast("bigint").alias("carts_cart_id"))
        .orderBy("product_id")
    )


def unordered_lines(shop: Shop) -> DataFrame:
    """Cart lines whose cart never reached an order, plus products never carted.

    Lines of existing products are paired with their cart (NULL when the cart
    is unknown) and kept when the cart has no order.
    """
    products = shop.products.select("product_id")
    lines = shop.cart_lines.select(
        F.col("products_product_id").alias("product_id"), F.col("carts_cart_id")
    ).join(products, "product_id")
    carts = shop.carts.select(F.col("cart_id"))
    with_cart = lines.join(carts, F.col("carts_cart_id") == F.col("cart_id"), "left").select("product_id", "cart_id")
    ordered_carts = shop.orders.where(F.col("carts_cart_id").isNotNull()).select(F.col("carts_cart_id").alias("cart_id"))
    unordered = with_cart.join(ordered_carts, "cart_id", "left_anti").select("product_id", "cart_id")
    never = products.join(_distinct_carted_products(shop), "product_id", "left_anti").select(
        "product_id", F.lit(None).cast("bigint").alias("cart_id")
    )
    return (
        unordered.unionByName(never)
        .select("product_id", "cart_id", F.lit(None).cast("bigint").alias("order_id"))
        .orderBy("product_id", "cart_id")
    )


def top_carted(shop: Shop, k: int = 10) -> DataFrame:
    """Products on the most cart lines (lines with a cart id; repeats count)."""
    counts = (
        shop.cart_lines.where(F.col("carts_cart_id").isNotNull() & F.col("products_product_id").isNotNull())
        .groupBy("products_product_id")
        .agg(F.count(F.lit(1)).alias("order_number"))
    )
    known = counts.join(_known_products(shop).withColumnRenamed("product_id", "products_product_id"), "products_product_id")
    return top_k(known, [F.col("order_number").desc(), F.col("products_product_id").asc()], k)


def top_ordered(shop: Shop, k: int = 10) -> DataFrame:
    """Products whose cart lines reached an order most often (any status).

    Each line weighs as many orders as its cart has. Orders are first counted
    per cart, lines are joined to those counts on the cart id (the only shuffle
    of the lines), weights are summed per product with map-side partial
    aggregation, and only the per-product sums meet the product ids. A task
    looks its lines up in a table of its carts, so that it need not hold and
    sort the lines.
    """
    per_cart = _orders_per_cart(shop).hint("shuffle_hash")
    lines = shop.cart_lines.where(F.col("products_product_id").isNotNull()).select(
        F.col("carts_cart_id").alias("cart_id"), F.col("products_product_id").alias("product_id")
    )
    weighted = lines.join(per_cart, "cart_id")
    counts = weighted.groupBy("product_id").agg(F.sum("n_orders").alias("order_number"))
    known = counts.join(_known_products(shop), "product_id")
    return top_k(known, [F.col("order_number").desc(), F.col("product_id").asc()], k)


def _user_totals(shop: Shop) -> DataFrame:
    """Per user: cart rows after the join to orders (a cart with two orders counts twice) and orders."""
    per_cart = _orders_per_cart(shop)
    carts = shop.carts.where(F.col("users_user_id").isNotNull()).select("cart_id", "users_user_id")
    joined = carts.join(per_cart, "cart_id", "left")
    n = F.coalesce(F.col("n_orders"), F.lit(0))
    return joined.groupBy(F.col("users_user_id").alias("user_id")).agg(
        F.sum(F.greatest(n, F.lit(1))).cast("bigint").alias("card_num"),
        F.sum(n).cast("bigint").alias("order_num"),
    )


def top_orderers(shop: Shop, k: int = 5) -> DataFrame:
    """Users with carts ranked by number of orders, then user id."""
    users = shop.users.select("user_id", "first_name")
    ranked = top_k(
        _user_totals(shop).join(users, "user_id"),
        [F.col("order_num").desc(), F.col("user_id").asc()],
        k,
    )
    return ranked.select("first_name", "card_num", "order_num")


def store_top_orderers(shop: Shop, path: str, refresh: bool = False, k: int = 5) -> DataFrame:
    """Keep :func:`top_orderers` as the stored snapshot ``top_5_users`` at ``path``.

    The snapshot is written only when absent (or on ``refresh``) and is served
    as stored afterwards, even when the shop has changed since.
    """
    return materialize(top_orderers(shop, k), path, refresh=refresh)


def top_spenders(shop: Shop, k: int = 5) -> DataFrame:
    """First names whose carts hold the largest summed (non-null) cart total."""
    per_user = (
        shop.carts.where(F.col("total").isNotNull() & F.col("users_user_id").isNotNull())
        .groupBy(F.col("users_user_id").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("carts"), F.sum("total").alias("spent"))
    )
    per_name = (
        per_user.join(shop.users.select("user_id", "first_name"), "user_id")
        .groupBy("first_name")
        .agg(
            F.sum("carts").cast("bigint").alias("cart_num"),
            F.sum("spent").cast("decimal(28,2)").alias("total_sum"),
        )
    )
    return top_k(per_name, [F.col("total_sum").desc(), F.col("first_name").asc_nulls_last()], k)


def top_abandoners(shop: Shop, k: int = 5) -> DataFrame:
    """First names with the most carts that never became an order."""
    ordered = shop.orders.where(F.col("carts_cart_id").isNotNull()).select(F.col("carts_cart_id").alias("cart_id"))
    abandoned = shop.carts.where(F.col("users_user_id").isNotNull()).select("cart_id", "users_user_id").join(
        ordered, "cart_id", "left_anti"
    )
    per_user = abandoned.groupBy(F.col("users_user_id").alias("user_id")).agg(F.count(F.lit(1)).alias("n"))
    per_name = (
        per_user.join(shop.users.select("user_id", "first_name"), "user_id")
        .groupBy("first_name")
        .agg(F.sum("n").cast("bigint").alias("cart_num"))
    )
    return top_k(per_name, [F.col("cart_num").desc(), F.col("first_name").asc_nulls_last()], k)


def status_fanout(shop: Shop, min_price: float = 100) -> DataFrame:
    """Each line of a product dearer than ``min_price``, repeated for every status.

    Lines whose cart exists pair with every status row; a product without
    lines, or a line without a known cart, gives one row with a NULL status.
    Matched lines come from an inner join (either side may be split when one
    product is hot); products without lines are added by an anti join against
    distinct carted ids. Rows are sorted by product before the fan-out, which
    is a generator over the size-checked status names, so the sort moves one
    row per line rather than one per line and status, and the fanned rows
    keep the order.
    """
    dear = shop.products.where(F.col("price") > min_price).select("product_id")
    lines = shop.cart_lines.select(F.col("products_product_id").alias("product_id"), "carts_cart_id")
    matched = lines.join(dear, "product_id")
    unmatched = dear.join(_distinct_carted_products(shop), "product_id", "left_anti").select(
        "product_id", F.lit(None).cast("bigint").alias("carts_cart_id")
    )
    with_cart = matched.unionByName(unmatched).join(
        shop.carts.select("cart_id"), F.col("carts_cart_id") == F.col("cart_id"), "left"
    )
    ordered = with_cart.select("product_id", "carts_cart_id", "cart_id").orderBy("product_id", "carts_cart_id")
    fanned = fan_out(ordered, F.col("cart_id").isNotNull(), shop.order_status, "status_name", order=("product_id", "carts_cart_id"))
    return fanned.select("product_id", "carts_cart_id", "status_name")


def phone_search(shop: Shop, pattern: str = "%adb%", k: int = 5) -> DataFrame:
    """Users whose phone matches the LIKE ``pattern``, ranked by orders.

    The user filter is applied first and only the matching users' carts meet
    the orders: one join and one aggregation give both counts (a cart with
    two orders is two joined rows).
    """
    users = shop.users.where(F.col("phone_number").like(pattern)).select("user_id", "first_name", "phone_number")
    carts = shop.carts.select("cart_id", F.col("users_user_id").alias("user_id")).join(
        users.select("user_id"), "user_id", "left_semi"
    )
    orders = shop.orders.select(F.col("carts_cart_id").alias("cart_id"), "order_id")
    per_user = (
        carts.join(orders, "cart_id", "left")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("card_num"), F.count("order_id").alias("order_num"))
    )
    ranked = users.join(per_user, "user_id", "left").select(
        "user_id",
        "first_name",
        F.coalesce(F.col("card_num"), F.lit(0)).cast("bigint").alias("card_num"),
        F.coalesce(F.col("order_num"), F.lit(0)).cast("bigint").alias("order_num"),
        "phone_number",
    )
    return top_k(ranked, [F.col("order_num").desc(), F.col("user_id").asc()], k).select(
        "first_name", "card_num", "order_num", "phone_number"
    )


# --- Named reports ---------------------------------------------------------

def out_of_stock(shop: Shop, view_name: str | None = "not_in_stock") -> DataFrame:
    """Products whose stock is exactly zero; registered as ``not_in_stock``."""
    df = shop.products.where(F.col("in_stock") == 0).select("product_id", "product_little")
    if view_name:
        df.createOrReplaceTempView(view_name)
    return df


OUT_OF_STOCK_SQL = "SELECT product_id, product_little FROM shop_products WHERE in_stock = 0"


def top_price(shop: Shop, k: int = 5) -> DataFrame:
    """The dearest products, unknown prices first."""
    return top_k(
        shop.products.select("product_id", "product_little", "price"),
        [F.col("price").desc_nulls_first(), F.col("product_id").asc()],
        k,
    )


TOP_PRICE_SQL = """
SELECT product_id, product_little, price FROM shop_products
ORDER BY price DESC NULLS FIRST, product_id LIMIT 5
"""


def category_products(shop: Shop, category_id: int = 1) -> DataFrame:
    """Products of one category, by id."""
    return (
        shop.products.where(F.col("category_id") == category_id)
        .select("product_id", "product_little", "category_id")
        .orderBy("product_id")
    )


CATEGORY_PRODUCTS_SQL = """
SELECT product_id, product_little, category_id FROM shop_products WHERE category_id = 1 ORDER BY product_id
"""


def products_by_title(shop: Shop, title: str = "Category 1", view_name: str | None = "product_category_1") -> DataFrame:
    """Products of every category titled exactly ``title``; registered as ``product_category_1``."""
    categories = shop.categories.where(F.col("category_title") == title).select("category_id", "category_description")
    df = (
        shop.products.select("product_id", "category_id")
        .join(categories, "category_id")
        .select("product_id", "category_id", "category_description")
        .orderBy("product_id")
    )
    if view_name:
        df.createOrReplaceTempView(view_name)
    return df


def count_over_view(shop: Shop, spark: SparkSession, view_name: str = "product_category_1") -> DataFrame:
    """Rows of the registered report ``product_category_1``, read by its name."""
    products_by_title(shop, view_name=view_name)
    return spark.table(view_name).agg(F.count("category_id").alias("product_count"))


COUNT_OVER_VIEW_SQL = """
SELECT COUNT(p.category_id) AS product_count
FROM shop_products p JOIN shop_categories c ON p.category_id = c.category_id
WHERE c.category_title = 'Category 1'
"""


def stock_value(shop: Shop) -> DataFrame:
    """Stock value ``sum(price * in_stock)`` per category, NULL for empty ones."""
    per_id = (
        shop.products.where(F.col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(F.sum(F.col("price") * F.col("in_stock")).alias("total"))
    )
    return (
        shop.categories.select("category_id")
        .join(per_id, "category_id", "left")
        .select("category_id", F.col("total").cast("double").alias("total"))
        .orderBy("category_id")
    )


def category_sizes(shop: Shop) -> DataFrame:
    """Products per category, 0 for empty ones."""
    per_id = shop.products.where(F.col("category_id").isNotNull()).groupBy("category_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        shop.categories.select("category_id")
        .join(per_id, "category_id", "left")
        .select("category_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count"))
        .orderBy("category_id")
    )


def price_vs_category(shop: Shop) -> DataFrame:
    """Each product's price beside the mean price of its category title.

    The mean per title is a grouped aggregate joined back on the title
    (NULL-safe), not a window: a title holding a large share of the products
    would otherwise be one window partition.
    """
    priced = shop.products.select("category_id", F.col("category_id").alias("filed_under"), "product_id", F.col("product_little").alias("product_title"), "price")
    joined = left_join_from_small(shop.categories.select("category_id", "category_title"), priced, "category_id")
    means = joined.groupBy(F.col("category_title").alias("mean_title")).agg(F.avg("price").alias("avarege"))
    # Categories without products come last; the product id lets the sort split a hot category.
    return (
        joined.join(means, joined.category_title.eqNullSafe(means.mean_title), "left")
        .orderBy(F.col("filed_under").asc_nulls_last(), "product_id")
        .select("category_title", "product_title", "price", "avarege")
    )


def order_lines(shop: Shop, order_id: int = 3) -> DataFrame:
    """Cart lines of one order with their product's price and stock."""
    order = shop.orders.where(F.col("order_id") == order_id).select("carts_cart_id")
    lines = shop.cart_lines.join(order, "carts_cart_id", "left_semi")
    return lines.join(
        shop.products.select("product_id", "price", "in_stock"),
        F.col("products_product_id") == F.col("product_id"),
    ).select("price", "product_id", "carts_cart_id", "in_stock")


ORDER_LINES_SQL = """
SELECT p.price, p.product_id, cp.carts_cart_id, p.in_stock
FROM shop_orders o
JOIN shop_cart_lines cp ON o.carts_cart_id = cp.carts_cart_id
JOIN shop_products p ON cp.products_product_id = p.product_id
WHERE o.order_id = 3
"""


# --- Runners over a table folder ------------------------------------------

def _shop(spark: SparkSession, root: str) -> Shop:
    return Shop.read(spark, root)


def run_orders_by_status(spark, root): return orders_by_status(_shop(spark, root))
def run_price_band(spark, root): return price_band(_shop(spark, root))
def run_orders_after(spark, root): return orders_after(_shop(spark, root))
def run_orders_open_range(spark, root): return orders_open_range(_shop(spark, root))
def run_orders_between(spark, root): return orders_between(_shop(spark, root))
def run_products_in_categories(spark, root): return products_in_categories(_shop(spark, root))
def run_unfinished_orders(spark, root): return unfinished_orders(_shop(spark, root))
def run_canceled_carts(spark, root): return canceled_carts(_shop(spark, root))
def run_avg_finished(spark, root): return avg_finished(_shop(spark, root))
def run_max_finished(spark, root): return max_finished(_shop(spark, root))
def run_accepted_label(spark, root): return accepted_label(_shop(spark, root))
def run_paid_label(spark, root): return paid_label(_shop(spark, root))
def run_total_by_status(spark, root): return total_by_status(_shop(spark, root))
def run_cancel_ratio(spark, root): return cancel_ratio(_shop(spark, root))
def run_user_directory(spark, root): return user_directory(_shop(spark, root))
def run_stock_by_category(spark, root): return stock_by_category(_shop(spark, root))
def run_never_carted(spark, root): return never_carted(_shop(spark, root))
def run_unordered_lines(spark, root): return unordered_lines(_shop(spark, root))
def run_top_carted(spark, root): return top_carted(_shop(spark, root))
def run_top_ordered(spark, root): return top_ordered(_shop(spark, root))
def run_top_spenders(spark, root): return top_spenders(_shop(spark, root))
def run_top_abandoners(spark, root): return top_abandoners(_shop(spark, root))
def run_status_fanout(spark, root): return status_fanout(_shop(spark, root))
def run_phone_search(spark, root): return phone_search(_shop(spark, root))
def run_out_of_stock(spark, root): return out_of_stock(_shop(spark, root))
def run_top_price(spark, root): return top_price(_shop(spark, root))
def run_category_products(spark, root): return category_products(_shop(spark, root))
def run_products_by_title(spark, root): return products_by_title(_shop(spark, root))
def run_count_over_view(spark, root): return count_over_view(_shop(spark, root), spark)
def run_stock_value(spark, root): return stock_value(_shop(spark, root))
def run_category_sizes(spark, root): return category_sizes(_shop(spark, root))
def run_price_vs_category(spark, root): return price_vs_category(_shop(spark, root))
def run_order_lines(spark, root): return order_lines(_shop(spark, root))


def run_top_orderers(spark, root):
    """Compute the ranking and keep it as the ``top_5_users`` snapshot for this source."""
    path = snapshot_path(spark, root, "top_5_users")
    return store_top_orderers(_shop(spark, root), path)
