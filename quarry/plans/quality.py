"""Declared-schema checks: NULL and duplicate keys, orphans, overlong strings.

The shop declares keys, foreign keys and string lengths that plain Parquet
does not enforce; this report finds the rows that break them. Each table's
NULL keys, duplicate keys and overlong strings come from one grouped pass;
orphans compare the distinct foreign-key values (a hot value collapses
map-side) with the parent keys by an anti join.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.shop_tables import Shop


@dataclass(frozen=True)
class TableSpec:
    key: str | None = None
    foreign: dict[str, tuple[str, str]] = field(default_factory=dict)
    max_lengths: dict[str, int] = field(default_factory=dict)


V255 = 255
# Primary keys, foreign keys and VARCHAR limits of the shop schema.
SHOP_CONSTRAINTS = {
    "shop_order_status": TableSpec("order_status_id", max_lengths={"status_name": V255}),
    "shop_categories": TableSpec("category_id", max_lengths={"category_title": V255}),
    "shop_users": TableSpec(
        "user_id",
        max_lengths={c: V255 for c in ("email", "user_password", "first_name", "last_name", "middle_name", "country", "city")},
    ),
    "shop_products": TableSpec(
        "product_id",
        foreign={"category_id": ("shop_categories", "category_id")},
        max_lengths={"product_little": V255, "slug": 45},
    ),
    "shop_carts": TableSpec("cart_id", foreign={"users_user_id": ("shop_users", "user_id")}),
    "shop_orders": TableSpec(
        "order_id",
        foreign={
            "carts_cart_id": ("shop_carts", "cart_id"),
            "order_status_order_status_id": ("shop_order_status", "order_status_id"),
        },
    ),
    "shop_cart_lines": TableSpec(
        None,
        foreign={
            "carts_cart_id": ("shop_carts", "cart_id"),
            "products_product_id": ("shop_products", "product_id"),
        },
    ),
}

RESULT_COLUMNS = ["table_name", "column_name", "kind", "violations"]


def _unpivot(name: str, counts: DataFrame, checks: list[tuple[str, str, str]]) -> DataFrame:
    """One-row ``counts`` (columns named in ``checks``) to rows of ``table, column, kind, violations``."""
    rows = F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.lit(kind).alias("kind"), F.col(alias).cast("bigint").alias("violations"))
        for col, kind, alias in checks
    ])
    return counts.select(F.inline(rows)).select(F.lit(name).alias("table_name"), "column_name", "kind", "violations")


def _key_and_length_checks(name: str, df: DataFrame, spec: TableSpec) -> DataFrame | None:
    """NULL keys, duplicate keys and overlong strings of one table in one pass.

    With a key, rows are grouped by it (partial counts run map-side, so a hot
    key collapses before the shuffle); the NULL key is its own group. Without
    a key the length checks are a plain aggregate.
    """
    longs = [(col, limit, f"_long{i}") for i, (col, limit) in enumerate(spec.max_lengths.items())]
    long_counts = [F.count(F.when(F.char_length(col) > limit, 1)).alias(alias) for col, limit, alias in longs]
    checks = [(col, "too_long", alias) for col, _, alias in longs]
    if spec.key:
        key = F.col(spec.key)
        per_key = df.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("_rows"), *long_counts)
        summary = per_key.agg(
            F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("_rows"))), F.lit(0)).alias("_null"),
            F.count(F.when(F.col("_key").isNotNull() & (F.col("_rows") > 1), 1)).alias("_dup"),
            *[F.coalesce(F.sum(alias), F.lit(0)).alias(alias) for _, _, alias in longs],
        )
        checks = [(spec.key, "null_key", "_null"), (spec.key, "duplicate_key", "_dup")] + checks
        return _unpivot(name, summary, checks)
    if not longs:
        return None
    return _unpivot(name, df.agg(*long_counts), checks)


def _orphans(name: str, df: DataFrame, col: str, parent: DataFrame, parent_key: str) -> DataFrame:
    per_value = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("fk")).count()
    missing = per_value.join(parent.select(F.col(parent_key).alias("fk")), "fk", "left_anti")
    return missing.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(name).alias("table_name"), F.lit(col).alias("column_name"), F.lit("orphan").alias("kind"), "violations"
    )


def constraint_violations(tables: dict[str, DataFrame], constraints: dict[str, TableSpec] = SHOP_CONSTRAINTS) -> DataFrame:
    """One row per (table, column, kind) with at least one violation."""
    parts: list[DataFrame] = []
    for name, spec in constraints.items():
        df = tables[name]
        checks = _key_and_length_checks(name, df, spec)
        if checks is not None:
            parts.append(checks)
        for col, (parent_name, parent_key) in spec.foreign.items():
            parts.append(_orphans(name, df, col, tables[parent_name], parent_key))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.where(F.col("violations") > 0).select(
        "table_name", "column_name", "kind", F.col("violations").cast("bigint").alias("violations")
    )


def run_constraint_violations(spark: SparkSession, root: str):
    return constraint_violations(Shop.read(spark, root).as_dict())


def constraint_violations_sql(constraints: dict[str, TableSpec] = SHOP_CONSTRAINTS) -> str:
    """The same checks as plain SQL over tables named like the keys of ``constraints``."""
    parts = []
    for name, spec in constraints.items():
        if spec.key:
            parts.append(f"SELECT '{name}', '{spec.key}', 'null_key', COUNT(*) FROM {name} WHERE {spec.key} IS NULL")
            parts.append(
                f"SELECT '{name}', '{spec.key}', 'duplicate_key', COUNT(*) FROM "
                f"(SELECT {spec.key} FROM {name} WHERE {spec.key} IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)"
            )
        for col, limit in spec.max_lengths.items():
            parts.append(f"SELECT '{name}', '{col}', 'too_long', COUNT(*) FROM {name} WHERE length({col}) > {limit}")
        for col, (parent, pkey) in spec.foreign.items():
            parts.append(
                f"SELECT '{name}', '{col}', 'orphan', COUNT(*) FROM {name} c "
                f"WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pkey} = c.{col})"
            )
    body = "\nUNION ALL\n".join(parts)
    return (
        "SELECT table_name, column_name, kind, CAST(violations AS BIGINT) AS violations FROM (\n"
        f"{body}\n) AS t(table_name, column_name, kind, violations) WHERE violations > 0"
    )


CONSTRAINT_VIOLATIONS_SQL = constraint_violations_sql()
