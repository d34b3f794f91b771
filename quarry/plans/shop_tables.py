"""The online shop's seven tables, read together."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.tables import read_table

SHOP_TABLE_NAMES = (
    "shop_order_status",
    "shop_categories",
    "shop_users",
    "shop_products",
    "shop_carts",
    "shop_orders",
    "shop_cart_lines",
)
FIELDS = ("order_status", "categories", "users", "products", "carts", "orders", "cart_lines")


class Shop:
    """Snapshot of the shop: statuses, categories, users, products, carts, orders, cart lines.

    Tables given to the constructor are used as they are; the others are read
    on first use, so a report opens (lists and reads the footers of) only the
    tables it touches.
    """

    def __init__(self, order_status: DataFrame | None = None, categories: DataFrame | None = None,
                 users: DataFrame | None = None, products: DataFrame | None = None, carts: DataFrame | None = None,
                 orders: DataFrame | None = None, cart_lines: DataFrame | None = None,
                 loader: Callable[[str], DataFrame] | None = None):
        given = dict(zip(FIELDS, (order_status, categories, users, products, carts, orders, cart_lines)))
        self._frames = {k: v for k, v in given.items() if v is not None}
        self._loader = loader

    def __getattr__(self, name: str) -> DataFrame:
        if name not in FIELDS:
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            loader = self.__dict__["_loader"]
            if loader is None:
                raise AttributeError(f"table {name} was not given")
            frames[name] = loader(SHOP_TABLE_NAMES[FIELDS.index(name)])
        return frames[name]

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Shop":
        return cls(loader=lambda table: read_table(spark, root, table))

    def with_tables(self, **changes: DataFrame) -> "Shop":
        """The next snapshot with some tables replaced."""
        unknown = set(changes) - set(FIELDS)
        if unknown:
            raise TypeError(f"unknown tables: {sorted(unknown)}")
        nxt = Shop(loader=self._loader)
        nxt._frames = {**self._frames, **changes}
        return nxt

    def as_dict(self) -> dict[str, DataFrame]:
        return {table: getattr(self, field) for table, field in zip(SHOP_TABLE_NAMES, FIELDS)}
