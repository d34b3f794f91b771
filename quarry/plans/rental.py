"""Car-rental snowflake: dimension builds, revenue reports, pricing rules.

The snowflake is ``order`` (fact) with ``car → model → manufacturer``,
``customer → address → city`` and ``branch → address → city``. Revenue is
``price * period``. Fact rows are aggregated before they meet a dimension
wherever the report allows it, so the joins touch one row per dimension key.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import random_between, seeded_hash
from quarry.operators.changes import ChangeRejected, assign_ids, guard, max_id
from quarry.operators.ranking import top_k
from quarry.session import new_run_dir
from quarry.operators.joins import left_join_from_small
from quarry.sources.delimited import load_csv
from quarry.sources.sinks import materialize
from quarry.sources.tables import read_table

RENTAL_TABLES = ("manufacturer", "model", "car", "city", "address", "customer", "branch", "order")


@dataclass(frozen=True)
class Rental:
    manufacturer: DataFrame  # manufacturer_id, manufacturer
    model: DataFrame  # model_id, car_model, manufacturer_id
    car: DataFrame  # car_id, car_number, model_id
    city: DataFrame  # city_id, city, state_name
    address: DataFrame  # address_id, address, city_id
    customer: DataFrame  # customer_id, customer_name, customer_phone, address_id
    branch: DataFrame  # branch_id, branch_name, branch_phone, address_id
    order: DataFrame  # order_id, date_of_ranting, period, customer_id, branch_id, car_id, price

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Rental":
        return cls(*(spark.read.parquet(f"{root}/{t}") for t in RENTAL_TABLES))

    def write(self, root: str) -> None:
        for name in RENTAL_TABLES:
            getattr(self, name).write.mode("overwrite").parquet(f"{root}/{name}")

    def with_tables(self, **changes: DataFrame) -> "Rental":
        return replace(self, **changes)


def revenue() -> Column:
    return F.col("price") * F.col("period")


# --- Loads and dimensions --------------------------------------------------

CITY_IMPORT_SCHEMA = "city string, city_ascii string, state_id string, state_name string"
CAR_IMPORT_SCHEMA = "year int, manufacturer string, model string, body_style string"


def read_city_import(spark: SparkSession, path: str) -> DataFrame:
    """City staging CSV with a header row, bound by position to the fixed schema."""
    return load_csv(spark, path, CITY_IMPORT_SCHEMA, header=True)


def read_car_import(spark: SparkSession, path: str) -> DataFrame:
    return load_csv(spark, path, CAR_IMPORT_SCHEMA, header=True)


def city_dimension(staging: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Distinct (city_ascii, state_name) pairs with ids continuing after the current maximum."""
    after = max_id(existing, "city_id") if existing is not None else 0
    pairs = staging.select(F.col("city_ascii").alias("city"), "state_name").distinct()
    return assign_ids(pairs, "city_id", ["city", "state_name"], after).select("city_id", "city", "state_name")


def maker_and_model_dimensions(staging: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Makers (distinct names, ids from 1) and models (one per import row, ids from 1, maker resolved by name)."""
    makers = assign_ids(
        staging.select("manufacturer").distinct(), "manufacturer_id", ["manufacturer"]
    ).select("manufacturer_id", "manufacturer")
    rows = assign_ids(staging.select(F.col("manufacturer").alias("maker_name"), F.col("model").alias("car_model")), "model_id")
    models = rows.join(makers, F.col("maker_name").eqNullSafe(F.col("manufacturer"))).select(
        "model_id", "car_model", "manufacturer_id", "manufacturer"
    )
    return makers, models


def prefix_addresses(rental: Rental, city_import: DataFrame) -> DataFrame:
    """Each address with its state code and a space in front, once per address.

    The import is reduced to one code per (city, state) pair before the
    lookup, so an address never multiplies however many import rows match.
    """
    codes = city_import.groupBy(F.col("city_ascii").alias("city"), "state_name").agg(F.min("state_id").alias("state_id"))
    city_codes = rental.city.join(codes, ["city", "state_name"]).select("city_id", "state_id")
    return rental.address.join(city_codes, "city_id", "left").select(
        "address_id",
        F.when(F.col("state_id").isNotNull(), F.concat_ws(" ", "state_id", "address")).otherwise(F.col("address")).alias("address"),
        "city_id",
    )


def row_counts(rental: Rental) -> DataFrame:
    """Load reconciliation: rows per table."""
    parts = [getattr(rental, t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows") for t in RENTAL_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- Data generation -------------------------------------------------------

GEN_SIZES = {"address": 50_000, "car": 50_000, "customer": 10_000, "branch": 1_000, "order": 100_000}
FIRST_DATE = dt.date(2006, 1, 21)
LAST_DATE = dt.date(2014, 1, 10)


def _pick(spark: SparkSession, ids: DataFrame, id_col: str, seed, table: str, column: str, n: int) -> DataFrame:
    """``n`` rows (``row_id`` 1..n) each with a uniformly drawn existing value of ``id_col``."""
    numbered = assign_ids(ids.select(id_col).distinct(), "_ord", [id_col], after=-1)
    count = max_id(numbered, "_ord") + 1
    draws = spark.range(1, n + 1).withColumnRenamed("id", "row_id").select(
        "row_id", F.pmod(seeded_hash(seed, F.lit(table), F.lit(column), F.col("row_id")), F.lit(count)).alias("_ord")
    )
    return draws.join(numbered, "_ord").select("row_id", F.col(id_col).alias(column))


def generate(spark: SparkSession, cities: DataFrame, models: DataFrame, seed=1, scale: int = 1) -> dict[str, DataFrame]:
    """Seeded rental data with valid keys; every value depends only on seed, table and row id."""
    n = {t: size * scale for t, size in GEN_SIZES.items()}

    def rows(t: str) -> DataFrame:
        return spark.range(1, n[t] + 1).withColumnRenamed("id", "row_id")

    def h(t: str, c: str) -> Column:
        return seeded_hash(seed, F.lit(t), F.lit(c), F.col("row_id"))

    def digest(t: str, c: str) -> Column:
        return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(t), F.lit(c), F.col("row_id").cast("string")))

    def phone(t: str) -> Column:
        return F.concat(F.lit("+1-"), random_between(100_000_000, 999_999_999, seed, F.lit(t), F.lit("phone"), F.col("row_id")).cast("string"))

    address = rows("address").join(_pick(spark, cities, "city_id", seed, "address", "city_id", n["address"]), "row_id").select(
        F.col("row_id").alias("address_id"), F.concat_ws(", ", digest("address", "a"), digest("address", "b")).alias("address"), "city_id"
    )
    car = rows("car").join(_pick(spark, models, "model_id", seed, "car", "model_id", n["car"]), "row_id").select(
        F.col("row_id").alias("car_id"), F.substring(digest("car", "number"), 1, 8).alias("car_number"), "model_id"
    )
    customer = rows("customer").select(
        F.col("row_id").alias("customer_id"),
        F.concat(F.lit("Customer name "), F.col("row_id").cast("string")).alias("customer_name"),
        phone("customer").alias("customer_phone"),
        (F.pmod(h("customer", "address"), F.lit(n["address"])) + 1).alias("address_id"),
    )
    branch = rows("branch").select(
        F.col("row_id").alias("branch_id"),
        F.concat(F.lit("Branch "), F.col("row_id").cast("string")).alias("branch_name"),
        phone("branch").alias("branch_phone"),
        (F.pmod(h("branch", "address"), F.lit(n["address"])) + 1).alias("address_id"),
    )
    span = (LAST_DATE - FIRST_DATE).days
    order = rows("order").select(
        F.col("row_id").alias("order_id"),
        F.date_sub(F.lit(LAST_DATE), F.pmod(h("order", "date"), F.lit(span + 1)).cast("int")).alias("date_of_ranting"),
        random_between(2, 50, seed, F.lit("order"), F.lit("period"), F.col("row_id")).cast("int").alias("period"),
        (F.pmod(h("order", "customer"), F.lit(n["customer"])) + 1).alias("customer_id"),
        (F.pmod(h("order", "branch"), F.lit(n["branch"])) + 1).alias("branch_id"),
        (F.pmod(h("order", "car"), F.lit(n["car"])) + 1).alias("car_id"),
        random_between(2, 8, seed, F.lit("order"), F.lit("price"), F.col("row_id")).cast("int").alias("price"),
    )
    return {"address": address, "car": car, "customer": customer, "branch": branch, "order": order}


def write_generated(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Store the generated tables under ``root`` and report their row counts as stored."""
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        parts.append(spark.read.parquet(f"{root}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- Reports ---------------------------------------------------------------

def big_spenders(rental: Rental, min_total: int = 3000) -> DataFrame:
    """Customer names whose revenue exceeds ``min_total``, largest first; namesakes merge."""
    per_customer = rental.order.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum(revenue()).alias("total"), F.count("order_id").alias("trips")
    )
    per_name = (
        rental.customer.select("customer_id", "customer_name")
        .join(per_customer, "customer_id", "left")
        .groupBy("customer_name")
        .agg(F.sum("total").cast("bigint").alias("total"), F.coalesce(F.sum("trips"), F.lit(0)).cast("bigint").alias("trip_number"))
    )
    return per_name.where(F.col("total") > min_total).orderBy(F.col("total").desc(), F.col("customer_name").asc_nulls_last())


def city_make_demand(rental: Rental) -> DataFrame:
    """Orders per branch city name and car maker, most first.

    Orders are first counted per (branch, car); the counts then meet the car
    and branch chains, each a lookup by a unique key.
    """
    per_pair = rental.order.groupBy("branch_id", "car_id").agg(F.count(F.lit(1)).alias("n"))
    maker_of_car = (
        rental.car.select("car_id", "model_id")
        .join(rental.model.select("model_id", "manufacturer_id"), "model_id")
        .join(rental.manufacturer, "manufacturer_id")
        .select("car_id", "manufacturer")
    )
    city_of_branch = (
        rental.branch.select("branch_id", "address_id")
        .join(rental.address.select("address_id", "city_id"), "address_id")
        .join(rental.city.select("city_id", "city"), "city_id")
        .select("branch_id", "city")
    )
    return (
        per_pair.join(maker_of_car, "car_id")
        .join(city_of_branch, "branch_id")
        .groupBy("city", "manufacturer")
        .agg(F.sum("n").cast("bigint").alias("count"))
        .orderBy(F.col("count").desc(), "city", "manufacturer")
    )


def plate_search(rental: Rental, pattern: str = "%adbe%") -> DataFrame:
    """Orders of cars whose plate matches the LIKE ``pattern``, with customer and date, by plate."""
    cars = rental.car.where(F.col("car_number").like(pattern)).select("car_id", "car_number")
    return (
        rental.order.select("order_id", "car_id", "customer_id", "date_of_ranting")
        .join(cars, "car_id")
        .join(rental.customer.select("customer_id", "customer_name"), "customer_id")
        .select("car_id", "car_number", "order_id", "customer_name", "date_of_ranting")
        .orderBy("car_number", "order_id")
    )


def top_models(rental: Rental, k: int = 5) -> DataFrame:
    """Model names with the most orders, merged across makers; unused models count 0."""
    per_car = rental.order.where(F.col("car_id").isNotNull()).groupBy("car_id").agg(F.count("order_id").alias("n"))
    per_model = rental.car.select("car_id", "model_id").join(per_car, "car_id").groupBy("model_id").agg(F.sum("n").alias("n"))
    per_name = (
        rental.model.select("model_id", "car_model")
        .join(per_model, "model_id", "left")
        .groupBy("car_model")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("order_number"))
    )
    return top_k(per_name, [F.col("order_number").desc(), F.col("car_model").asc_nulls_last()], k)


def most_used_cars(rental: Rental, k: int = 10) -> DataFrame:
    """Plates with the longest summed rental period; cars sharing a plate merge."""
    per_car = rental.order.where(F.col("period").isNotNull()).groupBy("car_id").agg(F.sum("period").alias("t"))
    per_plate = rental.car.select("car_id", "car_number").join(per_car, "car_id").groupBy("car_number").agg(
        F.sum("t").cast("bigint").alias("total_time")
    )
    return top_k(per_plate, [F.col("total_time").desc(), F.col("car_number").asc_nulls_last()], k)


def state_revenue(rental: Rental, k: int = 5) -> DataFrame:
    """States whose branches earn most."""
    per_branch = rental.order.groupBy("branch_id").agg(F.sum(revenue()).alias("r"))
    per_state = (
        per_branch.join(rental.branch.select("branch_id", "address_id"), "branch_id")
        .join(rental.address.select("address_id", "city_id"), "address_id")
        .join(rental.city.select("city_id", "state_name"), "city_id")
        .groupBy("state_name")
        .agg(F.sum("r").cast("bigint").alias("profit"))
    )
    return top_k(per_state, [F.col("profit").desc(), F.col("state_name").asc_nulls_last()], k)


def store_state_revenue(rental: Rental, path: str, refresh: bool = False, k: int = 5) -> DataFrame:
    """Keep :func:`state_revenue` as the stored snapshot ``state_profit`` until refreshed."""
    return materialize(state_revenue(rental, k), path, refresh=refresh)


def cars_by_model(rental: Rental, pattern: str = "model 1%") -> DataFrame:
    """Plates of models whose name matches ``pattern`` ignoring case; a model without cars gives NULL."""
    return plates_of_models(rental).where(F.col("search_model").ilike(pattern))


def plates_of_models(rental: Rental) -> DataFrame:
    """Every model name with its plates; a model without cars gives NULL."""
    plates = left_join_from_small(rental.model.select("model_id", "car_model"), rental.car.select("model_id", "car_number"), "model_id")
    return plates.select(
        F.col("car_model").alias("search_model"), F.col("car_number").alias("car_numbers")
    )


def branch_customers(rental: Rental, branch: str = "Branch 1") -> DataFrame:
    """Customers living in any city with the same name as ``branch``'s city."""
    return customers_near_branches(rental).where(F.col("branch_name") == branch).drop("branch_name")


def customers_near_branches(rental: Rental) -> DataFrame:
    """``branch_name, search_city, search_customer`` for every branch and customer in cities of one name."""
    placed = rental.address.select("address_id", "city_id").join(rental.city.select("city_id", "city"), "city_id")
    branches = rental.branch.select("branch_name", "address_id").join(placed, "address_id").select("branch_name", "city")
    customers = rental.customer.join(placed, "address_id").select("customer_name", "customer_phone", "city")
    return customers.join(branches, "city").select(
        "branch_name", F.concat("branch_name", F.lit(" "), F.upper("city")).alias("search_city"),
        F.concat(F.upper("customer_name"), F.lit(" Phone: "), F.col("customer_phone")).alias("search_customer"),
    )


def colocated_customers(rental: Rental) -> DataFrame:
    """Customers sharing an address with a branch, counted per branch name and city name."""
    customers = rental.customer.where(F.col("address_id").isNotNull()).groupBy("address_id").agg(F.count(F.lit(1)).alias("n"))
    branches = rental.branch.select("address_id", "branch_name")
    return (
        customers.join(branches, "address_id")
        .join(rental.address.select("address_id", "city_id"), "address_id")
        .join(rental.city.select("city_id", "city"), "city_id")
        .groupBy("branch_name", "city")
        .agg(F.sum("n").cast("bigint").alias("count"))
        .select("city", "count", "branch_name")
        .orderBy(F.col("count").desc(), "branch_name", "city")
    )


def cars_by_make(rental: Rental, make: str = "ASIA") -> DataFrame:
    """All cars of one maker, labelled ``maker model``."""
    return plates_of_makes(rental).where(F.col("manufacturer") == make).drop("manufacturer")


def plates_of_makes(rental: Rental) -> DataFrame:
    """``manufacturer, s_manufact, s_cars`` for every car of a known model and maker."""
    models = rental.manufacturer.join(rental.model, "manufacturer_id").select("model_id", "manufacturer", "car_model")
    return rental.car.select("model_id", "car_number").join(models, "model_id").select(
        "manufacturer", F.concat_ws(" ", "manufacturer", "car_model").alias("s_manufact"), F.col("car_number").alias("s_cars")
    )


def city_customers(rental: Rental) -> DataFrame:
    """Every city with its customers; empty addresses and cities keep one NULL row."""
    addresses = left_join_from_small(rental.city.select("city_id", "city"), rental.address.select("address_id", "city_id"), "city_id")
    return addresses.join(rental.customer.select("address_id", "customer_name"), "address_id", "left").select("city", "customer_name")


# --- Changes ---------------------------------------------------------------

def loyalty_discount(rental: Rental, names: list[str] | None = None, cap: float = 0.3) -> DataFrame:
    """Next order table with every price of each named customer cut by ``min(revenue div 1000, cap)``.

    Revenue is summed per customer name from the prices before the change;
    the new price is the double product rounded half to even. Orders of other
    customers, of unknown ones and of those without revenue keep their price.
    """
    customers = rental.customer.where(F.col("customer_name").isNotNull()).select("customer_id", "customer_name")
    if names is not None:
        customers = customers.where(F.col("customer_name").isin(names))
    spent = rental.order.groupBy("customer_id").agg(F.sum(revenue()).alias("r"))
    per_name = spent.join(customers, "customer_id").groupBy("customer_name").agg(F.sum("r").alias("r"))
    rate = F.least(F.expr("r div 1000").cast("double"), F.lit(cap))
    rated = per_name.where("r IS NOT NULL").join(customers, "customer_name").select("customer_id", rate.alias("_rate"))
    price = F.bround(F.col("price") * (F.lit(1.0) - F.coalesce("_rate", F.lit(0.0))), 0).cast("int")
    return rental.order.join(rated, "customer_id", "left").withColumn("price", price).select(*rental.order.columns)


def remove_city(rental: Rental, name: str = "City 3") -> DataFrame:
    """Next city table without the cities named ``name``; fails when there is none."""
    doomed = rental.city.where(F.col("city") == name)
    if doomed.isEmpty():
        raise ChangeRejected(f"city {name!r} does not exist")
    return rental.city.where(~F.coalesce(F.col("city") == name, F.lit(False)))


def period_violations(rental: Rental, updates: DataFrame, minimum: int = 2) -> DataFrame:
    """Updates that would change an existing order's period to below ``minimum``."""
    old = rental.order.select("order_id", F.col("period").alias("old_period"))
    new = updates.select("order_id", F.col("period").alias("new_period"))
    return old.join(new, "order_id").where(
        (F.col("new_period") != F.col("old_period")) & (F.col("new_period") < minimum)
    ).select("order_id", "old_period", "new_period")


def apply_period_updates(rental: Rental, updates: DataFrame, minimum: int = 2, order: str = "period") -> DataFrame:
    """Next order table with the new periods, or :class:`ChangeRejected` if any update violates the minimum.

    Of several updates of an order, the one with the largest ``order`` value counts.
    """
    guard(period_violations(rental, updates, minimum), f"a period would fall below {minimum}")
    new = updates.groupBy("order_id").agg(F.max_by("period", order).alias("_new"))
    return rental.order.join(new, "order_id", "left").withColumn(
        "period", F.coalesce(F.col("_new"), F.col("period"))
    ).select(*rental.order.columns)


def with_changed_orders(rental: Rental, changed: DataFrame) -> DataFrame:
    """Next order table in full: ``changed(order_id, period, price)`` replaces those values."""
    new = changed.select("order_id", F.struct("period", "price").alias("_new"))
    pick = lambda c: F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c))
    return rental.order.join(new, "order_id", "left").withColumns({c: pick(c) for c in ("period", "price")}).select(*rental.order.columns)


def extension_discount(rental: Rental, updates: DataFrame, over: int = 20, factor: str = "0.8") -> DataFrame:
    """Apply period updates in ``seq`` order; each growth to above ``over`` scales the price by ``factor``.

    The price is rounded (halves away from zero) after every step, so the
    steps are folded one by one with ``aggregate``.
    """
    orders = rental.order.select("order_id", "period", "price")
    ups = updates.select("seq", "order_id", F.col("period").alias("new")).join(orders.select("order_id", F.col("period").alias("start")), "order_id")
    w = Window.partitionBy("order_id").orderBy("seq")
    steps = ups.withColumn("old", F.when(F.row_number().over(w) == 1, F.col("start")).otherwise(F.lag("new").over(w)))
    per_order = steps.groupBy("order_id").agg(
        F.max_by("new", "seq").alias("period"),
        F.count(F.when((F.col("new") > F.col("old")) & (F.col("new") > over), 1)).alias("n"),
    )
    f = F.lit(Decimal(factor))
    scaled = F.aggregate(
        F.sequence(F.lit(1), F.col("n")),
        F.col("price").cast("decimal(12,0)"),
        lambda acc, _i: F.round(acc * f, 0).cast("decimal(12,0)"),
    )
    price = F.when(F.col("n") > 0, scaled).otherwise(F.col("price")).cast("int")
    return per_order.join(orders.select("order_id", "price"), "order_id").select("order_id", F.col("period").cast("int").alias("period"), price.alias("price"))


def customer_discount(customers: DataFrame, orders: DataFrame, name: str = "Customer name 1", cap: float = 0.3) -> DataFrame:
    """Next order table with all prices of the customers called ``name`` cut by ``min(revenue div 1000, cap)``.

    Revenue is what all customers of that exact name have spent before the change.
    Prices are rounded half to even. Nothing changes when nobody has the name or no revenue is known.
    """
    named = customers.where(F.col("customer_name") == name).select("customer_id").distinct()
    theirs = orders.join(named, "customer_id", "left_semi")
    rate = theirs.agg(F.sum(revenue()).alias("_known")).select(F.least(F.expr("_known div 1000").cast("double"), F.lit(cap)).alias("_rate"), "_known")
    rated = named.crossJoin(F.broadcast(rate.where("_known IS NOT NULL").select("_rate")))  # one row
    price = F.bround(F.col("price") * (F.lit(1.0) - F.col("_rate")), 0).cast("int")
    return orders.join(rated, "customer_id", "left").withColumn(
        "price", F.when(F.col("_rate").isNotNull(), price).otherwise(F.col("price"))
    ).select(*orders.columns)


def run_customer_discount(spark: SparkSession, root: str) -> DataFrame:
    """Write the next order table of the rental tables in folder ``root`` and return it."""
    out = new_run_dir(spark, "rental_customer_discount")
    customer_discount(read_table(spark, root, "rental_customers"), read_table(spark, root, "rental_orders")).write.parquet(out)
    return spark.read.parquet(out)
