"""Stock ledger: replay restocks, write-offs, repricing and sales per product.

Rules, applied in movement order per product title:

- ``add`` / ``subtract`` change the quantity by ``qty`` (a write-off may go
  below zero); ``reprice`` sets the price;
- ``sell`` of ``qty`` is rejected, changing nothing, when fewer units are in
  stock; otherwise it earns ``price * qty``, and selling the last units
  delists the product;
- any movement on a delisted or unknown title is rejected with no receipt.

Whether a sale is accepted depends on every earlier movement of its title,
so no running sum or window can decide it. The batch job hash-partitions the
movements by title, sorts each partition by (title, movement order) and
replays them in one streaming pass per partition: state is carried from one
Arrow batch to the next, so a title with a very large share of the movements
is replayed with bounded memory instead of being gathered as one group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEDGER_SCHEMA = "seq bigint, title string, kind string, accepted boolean, receipt double, quantity_after int"
_INIT = "__listing__"


class _Book:
    """State of one title while its movements are replayed."""

    __slots__ = ("title", "listed", "quantity", "price")

    def __init__(self, title):
        self.title = title
        self.listed = False
        self.quantity = None
        self.price = None

    def list(self, price, quantity):
        self.listed, self.price, self.quantity = True, price, quantity

    def apply(self, kind, qty, price):
        """Apply one movement; return ``(accepted, receipt, quantity_after)``."""
        if not self.listed:
            return False, None, None
        if kind == "add":
            self.quantity += qty
        elif kind == "subtract":
            self.quantity -= qty
        elif kind == "reprice":
            self.price = price
        elif kind == "sell":
            if self.quantity < qty:
                return False, None, self.quantity
            receipt = self.price * qty
            if self.quantity == qty:
                self.listed, self.quantity = False, None
                return True, receipt, None
            self.quantity -= qty
            return True, receipt, self.quantity
        else:
            return False, None, self.quantity
        return True, None, self.quantity


def _replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    book = None
    for b in batches:
        out = {"seq": [], "title": [], "kind": [], "accepted": [], "receipt": [], "quantity_after": []}
        for seq, title, kind, qty, price in zip(b["seq"], b["title"], b["kind"], b["qty"], b["price"]):
            if book is None or book.title != title:
                book = _Book(title)
            if kind == _INIT:
                book.list(float(price), int(qty))
                continue
            q = None if pd.isna(qty) else int(qty)
            p = None if pd.isna(price) else float(price)
            if q is None and kind != "reprice":
                accepted, receipt, after = False, None, (book.quantity if book.listed else None)
            else:
                accepted, receipt, after = book.apply(kind, q, p)
            out["seq"].append(seq)
            out["title"].append(title)
            out["kind"].append(kind)
            out["accepted"].append(accepted)
            out["receipt"].append(receipt)
            out["quantity_after"].append(after)
        yield pd.DataFrame(out).astype({"seq": "int64", "accepted": "bool", "receipt": "float64", "quantity_after": "Int32"})


def inventory_ledger(products: DataFrame, movements: DataFrame, tie_break: Sequence[str] = ()) -> DataFrame:
    """One row per movement: ``seq, title, kind, accepted, receipt, quantity_after``.

    ``products`` has ``title, price, quantity``; ``movements`` has ``seq, title,
    kind, qty, price`` plus any ``tie_break`` columns that order movements with
    equal ``seq``. A title listed twice in ``products`` takes its last listing.
    """
    listings = products.select(
        F.lit(None).cast("bigint").alias("seq"), "title", F.lit(_INIT).alias("kind"),
        F.col("quantity").cast("bigint").alias("qty"), F.col("price").cast("double").alias("price"),
        F.lit(0).alias("_phase"),
        *[F.lit(None).alias(c) for c in tie_break],
    )
    moves = movements.select(
        "seq", "title", "kind", F.col("qty").cast("bigint").alias("qty"), F.col("price").cast("double").alias("price"),
        F.lit(1).alias("_phase"), *tie_break,
    )
    rows = listings.unionByName(moves, allowMissingColumns=True)
    ordered = rows.repartition("title").sortWithinPartitions("title", "_phase", "seq", *tie_break)
    return ordered.select("seq", "title", "kind", "qty", "price").mapInPandas(_replay, LEDGER_SCHEMA)
