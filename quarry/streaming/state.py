"""Stateful streams: per-key state kept in the checkpoint across micro-batches.

Both streams use ``applyInPandasWithState`` grouped by the key. Within a
micro-batch a key's rows are replayed in order; across batches the state
carries what the replay needs (last price, or stock and listing). State
versions and the Parquet sink commit together with each batch id in the
checkpoint, so a batch re-run after a failure starts from the state before
it and no movement is applied twice. A micro-batch bounds the rows one group
holds at a time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from quarry.plans.ledger import LEDGER_SCHEMA, _Book

# --- Price log -----------------------------------------------------------

PRICE_LOG_OUTPUT = "seq bigint, product_id bigint, old_price double, new_price double"
PRICE_STATE = "seen boolean, price double"


def _order_key(seq, ts, value):
    """Sort key over (seq, ts, value) with NULLs first, as Spark's ascending order puts them."""
    return (int(seq), _typed(ts), _typed(value))


def _price_changes(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    (product_id,) = key
    rows = pd.concat(list(batches), ignore_index=True)
    seen, price = state.get if state.exists else (False, None)
    records = sorted(zip(rows["seq"], rows["ts"], rows["value"]), key=lambda r: _order_key(*r))
    out = []
    for seq, _ts, value in records:
        new = None if pd.isna(value) else float(value)
        if seen and price is not None and new is not None and new != price:
            out.append((int(seq), None if pd.isna(product_id) else int(product_id), price, new))
        seen, price = True, new
    state.update((seen, price))
    yield pd.DataFrame(out, columns=["seq", "product_id", "old_price", "new_price"]).astype({"product_id": "Int64"})


def price_log_stream(updates: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append one row per real price change to Parquet at ``sink``.

    ``updates`` has ``seq, product_id, ts, value`` (the new price); equal
    ``seq`` values are ordered by ``ts`` then ``value``. The first update of a
    product and changes to or from NULL are not logged.
    """
    logged = updates.groupBy("product_id").applyInPandasWithState(
        _price_changes, PRICE_LOG_OUTPUT, PRICE_STATE, "append", GroupStateTimeout.NoTimeout
    )
    writer = logged.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def price_changes_batch(updates: DataFrame) -> DataFrame:
    """The same rule applied to a whole table at once (a window per product)."""
    from pyspark.sql import Window

    w = Window.partitionBy("product_id").orderBy("seq", "ts", "value")
    prev = updates.select(
        "seq", "product_id", "value",
        F.lag("value").over(w).alias("old_price"),
        F.row_number().over(w).alias("_n"),
    )
    return prev.where(
        (F.col("_n") > 1) & F.col("old_price").isNotNull() & F.col("value").isNotNull() & (F.col("old_price") != F.col("value"))
    ).select("seq", "product_id", "old_price", F.col("value").alias("new_price"))


# --- Inventory ledger ----------------------------------------------------

LEDGER_STATE = "known boolean, listed boolean, quantity bigint, price double"


def _typed(v):
    """A value as a comparable pair, NULL first (Spark's ascending order)."""
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return (0, 0)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return (1, pd.Timestamp(v).value)
    if isinstance(v, str):
        return (1, v)
    return (1, float(v))


def _position(seq, *ties) -> tuple:
    return (int(seq), *map(_typed, ties))


def _ledger_step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Replay one title's movements of a micro-batch.

    Most titles have few movements in a micro-batch, so columns are read and built as plain lists: looking up
    single cells of a frame and converting its column types would cost more than the replay.
    """
    (title,) = key
    frames = list(batches)
    rows = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
    ties = [rows[c] for c in rows.columns if c.startswith("_tie_")]
    order = sorted(range(len(rows)), key=list(map(_position, rows["seq"], *ties)).__getitem__)
    book = _Book(title)
    if state.exists:
        known, listed, quantity, price = state.get
        book.listed, book.quantity, book.price = listed, (None if quantity is None else int(quantity)), price
    else:
        known = False
    if not known:
        init_price, init_qty = rows["init_price"].iat[order[0]], rows["init_quantity"].iat[order[0]]
        if not pd.isna(init_price):
            book.list(float(init_price), int(init_qty))
    seqs, kinds, quantities, prices = (rows[c].tolist() for c in ("seq", "kind", "qty", "price"))
    decided = []
    for i in order:
        q = None if pd.isna(quantities[i]) else int(quantities[i])
        p = None if pd.isna(prices[i]) else float(prices[i])
        if q is None and kinds[i] != "reprice":
            decided.append((False, None, book.quantity if book.listed else None))
        else:
            decided.append(book.apply(kinds[i], q, p))
    state.update((True, book.listed, book.quantity, book.price))
    accepted, receipts, left = zip(*decided)
    yield pd.DataFrame({
        "seq": [int(seqs[i]) for i in order], "title": title, "kind": [kinds[i] for i in order], "accepted": accepted,
        "receipt": np.array(receipts, dtype="float64"), "quantity_after": pd.array(left, dtype="Int32"),
    })


def ledger_stream(movements: DataFrame, products: DataFrame, sink: str, checkpoint: str, tie_break=(),
                  available_now: bool = True) -> StreamingQuery:
    """Decide each movement as it arrives; per-title state persists in the checkpoint.

    ``movements`` (stream: ``seq, title, kind, qty, price`` and ``tie_break``
    columns) is joined to the static ``products`` (``title, price, quantity``)
    for each title's opening listing; rows with equal ``seq`` apply in
    ``tie_break`` order, as in the batch ledger.
    """
    listing = products.select("title", F.col("price").cast("double").alias("init_price"), F.col("quantity").cast("bigint").alias("init_quantity"))
    enriched = movements.join(listing, "title", "left").select(
        "seq", "title", "kind", F.col("qty").cast("bigint").alias("qty"), F.col("price").cast("double").alias("price"),
        "init_price", "init_quantity", *[F.col(c).alias(f"_tie_{i}") for i, c in enumerate(tie_break)],
    )
    decided = enriched.groupBy("title").applyInPandasWithState(
        _ledger_step, LEDGER_SCHEMA, LEDGER_STATE, "append", GroupStateTimeout.NoTimeout
    )
    writer = decided.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
