"""Rental orders as spans of days: double bookings and monthly accounts.

An order takes its car for ``period`` days from ``date_of_ranting`` on. Cars are compared by
how many orders begin and end per day, so a car with very many orders adds no more rows
than the calendar has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table


def rented_spans(orders: DataFrame) -> DataFrame:
    """Orders with a first day and at least one day, and their ``last_day``."""
    last = F.date_add("date_of_ranting", F.col("period") - 1)
    return orders.where("date_of_ranting is not null and period >= 1").withColumn("last_day", last)


def double_bookings(orders: DataFrame) -> DataFrame:
    """Orders that share a day of their car with other orders, and with how many.

    These are all orders of the car that begin by the order's last day, less those that end before its first.
    """
    spans = rented_spans(orders).where("car_id is not null").select("order_id", "car_id", "date_of_ranting", "last_day")
    begins = spans.groupBy("car_id", F.col("date_of_ranting").alias("day")).agg(F.count("*").alias("begun"))
    ends = spans.groupBy("car_id", F.col("last_day").alias("day")).agg(F.count("*").alias("ended"))
    days = begins.join(ends, ["car_id", "day"], "full")
    until = Window.partitionBy("car_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = days.select(
        "car_id", "day", F.sum("begun").over(until).alias("begun"),
        (F.coalesce(F.sum("ended").over(until), F.lit(0)) - F.coalesce("ended", F.lit(0))).alias("ended_before"),
    )
    counted = spans.join(days.select("car_id", F.col("day").alias("last_day"), "begun"), ["car_id", "last_day"]).join(
        days.select("car_id", F.col("day").alias("date_of_ranting"), "ended_before"), ["car_id", "date_of_ranting"]
    )
    return counted.withColumn("clashes", F.col("begun") - F.col("ended_before") - 1).where("clashes > 0").select(
        "order_id", "car_id", "date_of_ranting", "last_day", "clashes"
    )


DOUBLE_BOOKINGS_SQL = """
WITH held AS (
  SELECT order_id, car_id, date_of_ranting, date_of_ranting + period - 1 AS last_day FROM rental_orders
  WHERE car_id IS NOT NULL AND date_of_ranting IS NOT NULL AND period >= 1
)
SELECT a.order_id, a.car_id, a.date_of_ranting, a.last_day, COUNT(*) AS clashes
FROM held a JOIN held b ON a.car_id = b.car_id AND a.order_id <> b.order_id
  AND a.date_of_ranting <= b.last_day AND b.date_of_ranting <= a.last_day
GROUP BY ALL
"""


def _per_month(spans: DataFrame, first: str, last: str) -> tuple[DataFrame, Column]:
    """A row per span and calendar month that it touches, and the number of its days in that month."""
    months = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("interval 1 month"))
    days = F.date_diff(F.least(last, F.last_day("month")), F.greatest(first, "month")) + 1
    return spans.withColumn("month", F.explode(months)), days.cast("long")


def month_accounts(orders: DataFrame) -> DataFrame:
    """Orders, days, revenue and distinct days of cars per calendar month."""
    spans = rented_spans(orders).select("date_of_ranting", "last_day", "car_id", F.coalesce("price", F.lit(0)).cast("long").alias("price"))
    rented, days = _per_month(spans, "date_of_ranting", "last_day")
    accounts = rented.groupBy("month").agg(
        F.count("*").alias("orders"), F.sum(days).alias("rented_days"), F.sum(days * F.col("price")).alias("revenue")
    )
    changes = spans.where("car_id is not null").select("car_id", F.explode(F.array(
        F.struct(F.col("date_of_ranting").alias("day"), F.lit(1).alias("more")),
        F.struct(F.date_add("last_day", 1).alias("day"), F.lit(-1).alias("more")),
    )).alias("change")).groupBy("car_id", "change.day").agg(F.sum("change.more").alias("more"))
    by_day = Window.partitionBy("car_id").orderBy("day")
    taken = changes.select(
        "day", F.sum("more").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("orders_out"),
        F.date_sub(F.lead("day").over(by_day), 1).alias("until"),
    ).where("orders_out > 0")
    out, days_out = _per_month(taken, "day", "until")
    car_days = out.groupBy("month").agg(F.sum(days_out).alias("car_days"))
    return accounts.join(car_days, "month", "left").fillna(0, ["car_days"])


MONTH_ACCOUNTS_SQL = """
WITH days AS (
  SELECT order_id, car_id, COALESCE(price, 0) AS price, CAST(UNNEST(RANGE(
    CAST(date_of_ranting AS TIMESTAMP), CAST(date_of_ranting + period AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM rental_orders WHERE date_of_ranting IS NOT NULL AND period >= 1
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS rented_days,
  SUM(price) AS revenue, COUNT(DISTINCT (car_id, day)) FILTER (car_id IS NOT NULL) AS car_days
FROM days GROUP BY 1
"""


def run_double_bookings(spark: SparkSession, root: str) -> DataFrame:
    return double_bookings(read_table(spark, root, "rental_orders"))


def run_month_accounts(spark: SparkSession, root: str) -> DataFrame:
    return month_accounts(read_table(spark, root, "rental_orders"))
