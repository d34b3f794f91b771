"""Price candles published from a stream of polls, each once and for good.

A trade arrives with the first response that carries it. It counts for its minute's candle if it arrives within the
grace period after that minute; later ones go to a store of their own. The clock of the feed is the latest landing time seen.
Once it has passed a minute's grace period, the candle is published and never changes again.

Under one root folder, every micro-batch writes to folders that carry its number, and reads only those of earlier
batches besides. So a batch replayed after a failure replaces its own output and neither loses nor repeats a trade:

- ``arrivals``: the trades of each batch by day of the trade, on time or late
- ``late``: late trades, each once
- ``candles``: published candles
- ``clock``: the feed's clock after each batch
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.plans.candles import candles
from quarry.plans.trades import TRADE_COLUMNS, in_utc, minute_of, normalized_records, venue_records_sql
from quarry.sources.feeds import VENUE_FIELDS
from quarry.sources.sinks import is_complete, store_once, write_partitions

SECOND = 1_000_000
TRADE_SCHEMA = "venue string, time timestamp, ID string, price double, amount double, type string"
CANDLE_SCHEMA = "venue string, minute timestamp, open double, high double, low double, close double, volume double, trades bigint"
DAY = "yyyyMMdd"
BEFORE_FIRST = -1
AFTER_LAST = 2**62


def _deadline(grace_minutes: int) -> Column:
    """Microsecond at which the grace period of a trade's minute ends; arriving then is still in time."""
    return F.unix_micros(minute_of(F.col("time"))) + (1 + grace_minutes) * 60 * SECOND


def _arrivals(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(f"{TRADE_SCHEMA}, late boolean, day string, epoch bigint").parquet(f"{root}/arrivals")


def _set_clock(spark: SparkSession, root: str, epoch: int, micros: int) -> None:
    spark.range(1).select(F.lit(micros).cast("bigint").alias("micros")).write.mode("overwrite").parquet(f"{root}/clock/epoch={epoch}")


def _closing(spark: SparkSession, root: str, since: int, until: int, grace_minutes: int) -> DataFrame:
    """Candles of the minutes whose grace period ends from ``since`` on and before ``until`` (feed clock)."""
    end = _deadline(grace_minutes)
    first = dt.datetime.fromtimestamp(since / SECOND, dt.timezone.utc) - dt.timedelta(minutes=1 + grace_minutes) if since else None
    trades = _arrivals(spark, root).where(~F.col("late") & (end >= since) & (end < until))
    if first:
        trades = trades.where(F.col("day") >= first.strftime("%Y%m%d"))
    return candles(trades.select("venue", *TRADE_COLUMNS).distinct())


def candles_stream(stream: DataFrame, root: str, checkpoint: str, grace_minutes: int = 60,
                   available_now: bool = True) -> StreamingQuery:
    """Publish candles under ``root`` from a stream of responses in the order of ``landed_at``.

    A response out of that order still loses nothing: its trades of minutes already published count as late.
    """
    if not is_complete(stream.sparkSession, f"{root}/clock/epoch={BEFORE_FIRST}"):
        _set_clock(stream.sparkSession, root, BEFORE_FIRST, 0)

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        if is_complete(spark, f"{root}/candles/epoch={AFTER_LAST}"):
            raise ValueError(f"the feed under {root} has been closed; its last candles are published")
        since = spark.read.parquet(f"{root}/clock/epoch={epoch - 1}").first()["micros"]
        until = max(since, batch.select(F.unix_micros(F.max("landed_at"))).first()[0] or 0)

        arrived = F.greatest(F.min(F.unix_micros("landed_at")), F.lit(since))
        sent = (
            normalized_records(batch).where("time is not null and price is not null")
            .groupBy("venue", *TRADE_COLUMNS).agg(arrived.alias("arrived"))
            .select("venue", *TRADE_COLUMNS, (F.col("arrived") > _deadline(grace_minutes)).alias("late"),
                    F.date_format("time", DAY).alias("day"), F.lit(epoch).cast("bigint").alias("epoch"))
        )
        write_partitions(sent, f"{root}/arrivals", ["late", "day", "epoch"])

        stored = _arrivals(spark, root)
        late = stored.where(F.col("late") & (F.col("epoch") == epoch))
        days = [r["day"] for r in late.select("day").distinct().collect()]
        known = stored.where((F.col("epoch") < epoch) & F.col("day").isin(days)).select("venue", *TRADE_COLUMNS).alias("known")
        same = [F.col(f"late.{c}").eqNullSafe(F.col(f"known.{c}")) for c in ("venue", *TRADE_COLUMNS)]
        late = late.select("venue", *TRADE_COLUMNS).alias("late").join(known, same, "left_anti")
        late.write.mode("overwrite").parquet(f"{root}/late/epoch={epoch}")

        _closing(spark, root, since, until, grace_minutes).write.mode("overwrite").parquet(f"{root}/candles/epoch={epoch}")
        _set_clock(spark, root, epoch, until)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def close_feed(spark: SparkSession, root: str, grace_minutes: int = 60) -> None:
    """Publish the candles that still wait, once the feed has ended for good; the stream takes no more batches then."""
    in_utc(spark)
    since = spark.read.parquet(f"{root}/clock").agg(F.max("micros")).first()[0]
    store_once(_closing(spark, root, since, AFTER_LAST, grace_minutes), f"{root}/candles/epoch={AFTER_LAST}")


def published_candles(spark: SparkSession, root: str) -> DataFrame:
    """All candles published so far."""
    return spark.read.schema(f"{CANDLE_SCHEMA}, epoch bigint").parquet(f"{root}/candles").drop("epoch")


def late_trades(spark: SparkSession, root: str) -> DataFrame:
    """All trades that came too late for their candle."""
    return spark.read.schema(f"{TRADE_SCHEMA}, epoch bigint").parquet(f"{root}/late").drop("epoch")


_ARRIVED_TRADES_SQL = (
    "SELECT venue, time, ID, price, amount, type, date_trunc('minute', time) AS minute, "
    "MIN(landed_at) > date_trunc('minute', time) + INTERVAL 61 MINUTE AS late FROM ("
    + " UNION ALL ".join(venue_records_sql(v, f"'{v}' AS venue, landed_at,") for v in VENUE_FIELDS)
    + ") WHERE time IS NOT NULL AND price IS NOT NULL GROUP BY venue, time, ID, price, amount, type"
)

CANDLES_IN_TIME_SQL = f"""
SELECT venue, minute, first(price ORDER BY time, ID NULLS FIRST, price) AS open, MAX(price) AS high, MIN(price) AS low,
       last(price ORDER BY time, ID NULLS FIRST, price) AS close, SUM(COALESCE(amount, 0)) AS volume, COUNT(*) AS trades
FROM ({_ARRIVED_TRADES_SQL}) WHERE NOT late GROUP BY venue, minute
"""

LATE_TRADES_SQL = f"SELECT venue, time, ID, price, amount, type FROM ({_ARRIVED_TRADES_SQL}) WHERE late"
