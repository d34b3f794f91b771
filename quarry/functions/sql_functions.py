"""Functions callable from Spark SQL: seeded random integers and the rental search functions.

The scalar function is the SQL form of :func:`quarry.functions.columns.random_between`
(same hash, same result). The table functions are parameterized queries over
views of the rental tables, usable in ``FROM`` like tables.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RANDOM_BETWEEN_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(lo BIGINT, hi BIGINT, seed STRING, key STRING)
RETURNS BIGINT
RETURN lo + pmod(CAST(conv(substring(md5(concat_ws(':', seed, key)), 1, 8), 16, 10) AS BIGINT), hi - lo + 1)
"""


def register_random_between(spark: SparkSession, name: str = "random_between") -> None:
    """``random_between(lo, hi, seed, key)``: uniform integer in ``[lo, hi]`` from a seeded hash of ``key``."""
    spark.sql(RANDOM_BETWEEN_SQL.format(name=name))


# Each function filters the view of one DataFrame job: name, parameter, view, condition, returned columns.
RENTAL_TABLE_FUNCTIONS = [
    ("get_car_model", "pattern", "plates_of_models", "search_model ILIKE pattern", ("search_model", "car_numbers")),
    ("get_branch_city_customer", "branch", "customers_near_branches", "branch_name = branch", ("search_city", "search_customer")),
    ("get_cars_from_model", "make", "plates_of_makes", "manufacturer = make", ("s_manufact", "s_cars")),
]


def register_rental_functions(spark: SparkSession, rental) -> None:
    """Register the rental tables as ``rental_<table>`` views and the three search table functions."""
    from quarry.plans import rental as jobs

    for name in jobs.RENTAL_TABLES:
        getattr(rental, name).createOrReplaceTempView(f"rental_{name}")
    for name, parameter, view, condition, columns in RENTAL_TABLE_FUNCTIONS:
        getattr(jobs, view)(rental).createOrReplaceTempView(f"rental_{view}")
        returned = ", ".join(f"{c} STRING" for c in columns)
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameter} STRING) RETURNS TABLE ({returned}) "
            f"RETURN SELECT {', '.join(columns)} FROM rental_{view} WHERE {condition}"
        )
