"""Reports over the whole trade feed: price candles, venues compared, and gaps in the polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.trades import NORMALIZERS, TRADE_COLUMNS, in_utc, minute_of
from quarry.sources.feeds import VENUE_FIELDS, parse_responses
from quarry.sources.tables import read_table

POLL_SECONDS = 60


def distinct_trades(responses: DataFrame) -> DataFrame:
    """``venue`` and the trade columns of every trade with a time and a price, once however often it was sent."""
    in_utc(responses.sparkSession)
    trades = None
    for venue in VENUE_FIELDS:
        found = NORMALIZERS[venue](parse_responses(responses, venue)).select(F.lit(venue).alias("venue"), *TRADE_COLUMNS)
        trades = found if trades is None else trades.unionByName(found)
    return trades.where("time is not null and price is not null").distinct()


def candles(trades: DataFrame) -> DataFrame:
    """Open, high, low, close, volume and number of trades per venue and minute (UTC) of the trades' own time.

    Trades are ordered by time, then id as text (null first), then price.
    """
    order = F.struct("time", "ID", "price")
    return trades.groupBy("venue", minute_of(F.col("time")).alias("minute")).agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.sum(F.coalesce("amount", F.lit(0.0))).alias("volume"),
        F.count("*").alias("trades"),
    )


def venue_spread(candles: DataFrame, venues=tuple(VENUE_FIELDS)) -> DataFrame:
    """Per minute with a candle: the dearest and the cheapest venue by their latest close so far, and the difference.

    Closes are carried forward within each day; what a day begins with comes from the last closes of the days before.
    """
    day = F.to_date("minute")
    closes = candles.select("venue", "minute", day.alias("day"), "close")
    per_venue = F.explode(F.array(*map(F.lit, venues))).alias("venue")
    before = Window.partitionBy("venue").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    ends = closes.groupBy("venue", "day").agg(F.max_by("close", "minute").alias("last_close"))
    days = closes.select("day").distinct().select("day", per_venue).join(ends, ["venue", "day"], "left")
    days = days.select("venue", "day", F.last("last_close", ignorenulls=True).over(before).alias("carried"))
    so_far = Window.partitionBy("venue", "day").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    prices = (
        closes.select("minute", "day").distinct().select("minute", "day", per_venue)
        .join(closes, ["venue", "minute", "day"], "left").join(days, ["venue", "day"])
        .select("venue", "minute", F.coalesce(F.last("close", ignorenulls=True).over(so_far), "carried").alias("price"))
        .where("price is not null")
    )
    return prices.groupBy("minute").agg(
        F.count("*").cast("int").alias("venues"),
        F.min_by("venue", F.struct(-F.col("price"), F.col("venue"))).alias("high_venue"), F.max("price").alias("high_price"),
        F.min_by("venue", F.struct("price", "venue")).alias("low_venue"), F.min("price").alias("low_price"),
        (F.max("price") - F.min("price")).alias("spread"),
    )


def backfill_plan(responses: DataFrame) -> DataFrame:
    """Spans that no successful poll of a venue covers, with the number of failed polls in them.

    A successful poll covers the minute before it. Each poll is grouped under the last successful one before it; a
    group then holds the failures of one gap and the poll that ends it. Polls are ordered within days only.
    """
    polls = responses.select("venue", F.col("fetched_at").alias("at"), (F.col("status") == 200).alias("ok")).distinct()
    polls = polls.withColumn("day", F.to_date("at"))
    ok_at = F.when(F.col("ok"), F.col("at"))
    days = polls.groupBy("venue", "day").agg(F.max(ok_at).alias("last_ok"))
    earlier = Window.partitionBy("venue").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("venue", "day", F.last("last_ok", ignorenulls=True).over(earlier).alias("carried"))
    before = Window.partitionBy("venue", "day").orderBy("at", F.desc("ok")).rowsBetween(Window.unboundedPreceding, -1)
    linked = polls.withColumn("last_ok", F.last(ok_at, ignorenulls=True).over(before)).join(days, ["venue", "day"])
    spans = linked.groupBy("venue", F.coalesce("last_ok", "carried").alias("gap_start")).agg(
        (F.min(ok_at) - F.expr(f"interval {POLL_SECONDS} seconds")).alias("gap_end"),
        F.count_if(~F.col("ok") & (F.col("at") > F.coalesce("last_ok", "carried"))).alias("failed"),
    )
    return spans.where("gap_start < gap_end").select("venue", "gap_start", "gap_end", "failed")


def run_candles(spark: SparkSession, root: str) -> DataFrame:
    return candles(distinct_trades(read_table(spark, root, "feed_responses")))


def run_venue_spread(spark: SparkSession, root: str) -> DataFrame:
    return venue_spread(run_candles(spark, root))


def run_backfill_plan(spark: SparkSession, root: str) -> DataFrame:
    in_utc(spark)
    return backfill_plan(read_table(spark, root, "feed_responses"))
