"""Declared schemas (as DDL strings) of the tables the jobs read and write.

Text columns are strings; money is ``decimal(18,2)``; shop and film columns
keep the names (and misspellings) of the systems that produce them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SHOP_SCHEMAS = {
    "shop_order_status": "order_status_id bigint, status_name string",
    "shop_categories": "category_id bigint, category_title string, category_description string",
    "shop_users": (
        "user_id bigint, email string, user_password string, first_name string, last_name string, "
        "middle_name string, is_staff smallint, country string, city string, address string, phone_number string"
    ),
    "shop_products": (
        "product_id bigint, product_little string, product_description string, in_stock int, price double, "
        "slug string, category_id bigint"
    ),
    "shop_carts": (
        "cart_id bigint, users_user_id bigint, subtotal decimal(18,2), total decimal(18,2), timestam timestamp_ntz"
    ),
    "shop_orders": (
        "order_id bigint, carts_cart_id bigint, order_status_order_status_id bigint, shipping_total decimal(18,2), "
        "total decimal(18,2), created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "shop_cart_lines": "carts_cart_id bigint, products_product_id bigint",
}

FILM_SCHEMAS = {
    "film_titles": (
        "tconst string, titleType string, primaryTitle string, originalTitle string, isAdult int, startYear int, "
        "endYear int, runtimeMinutes int, genres string"
    ),
    "film_ratings": "tconst string, averageRating float, numVotes int",
    "film_principals": (
        "tconst string, ordering string, nconst string, category string, job string, characters string"
    ),
    "film_people": (
        "nconst string, primaryName string, birthYear int, deathYear int, primaryProfession string, "
        "knownForTitles string"
    ),
}

# Common schema of normalized trades; ID is text because venues use both
# numeric and hexadecimal trade ids.
TRADE_SCHEMA = "time timestamp, ID string, price double, amount double, type string"

# Fourteen fixed names of the regional case-count files, bound by position.
CASES_SCHEMA = (
    "date timestamp_ntz, state string, region_code int, region_denomination string, province_code int, "
    "province_denomination string, province_abbreviation string, lat double, long double, total_cases bigint, "
    "Note string, nuts_code_1 string, nuts_code_2 string, nuts_code_3 string"
)


def struct(schema: str | StructType) -> StructType:
    """The ``StructType`` of a DDL string (parsed by the active session)."""
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def conform_to_schema(df: DataFrame, schema: str | StructType) -> DataFrame:
    """Select the schema's columns by name, cast to the declared types, in declared order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in struct(schema).fields])
