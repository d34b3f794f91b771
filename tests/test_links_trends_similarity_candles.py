"""Degrees of separation, regional trends, similar phone numbers and streamed candles: brute force, plain SQL, made-up rows."""

import datetime as dt
import json
import os
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from oracle import assert_matches_sql, normalized
from quarry.operators.search import build_similarity_index, most_similar
from quarry.plans import search
from quarry.plans.candles import candles, distinct_trades
from quarry.plans.cases import region_trend
from quarry.streaming.candles import CANDLES_IN_TIME_SQL, LATE_TRADES_SQL, candles_stream, close_feed, late_trades, published_candles
from quarry.streaming.feeds import RESPONSE_SCHEMA, response_stream


def breadth_first(credits, start):
    titles, people = defaultdict(set), defaultdict(set)
    for title, person in credits:
        if person is not None:
            titles[person].add(title)
            people[title].add(person)
    distance, latest = ({start: 0} if start in titles else {}), [start]
    while latest:
        latest = {p for person in latest for t in titles[person] for p in people[t] if p not in distance and distance}
        distance |= dict.fromkeys(latest, max(distance.values(), default=0) + 1)
    return {person: distance.get(person) for person in list(titles) if titles[person]}


def test_regional_trend_carries_totals_over_days_without_a_report(spark):
    day = dt.date(2020, 3, 1)
    rows = [(1, 10, day, 4), (1, 10, day, 6), (1, 10, day, 6), (1, 11, day + dt.timedelta(2), 5), (1, 10, day + dt.timedelta(3), 2),
            (2, 20, day + dt.timedelta(3), 7), (None, 30, day, 9), (3, 30, day, None), (3, 30, None, 1)]
    reports = spark.createDataFrame(rows, "region_code long, province_code long, date date, total_cases long")
    got = {(r[0], (r[1] - day).days): tuple(r)[2:] for r in region_trend(reports, days=2).collect()}
    assert got == {(1, 0): (6, 6, 6.0), (1, 1): (6, 0, 3.0), (1, 2): (11, 5, 2.5), (1, 3): (7, -4, 0.5), (2, 3): (7, 7, 7.0)}
    assert region_trend(reports.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_similar_phones_match_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert assert_matches_sql(search.run_similar_phones(spark, root), search.USERS_BY_SIMILAR_PHONE_SQL, root, ordered=True) == 5


def test_similarity_ignores_case_and_separators(spark):
    texts = [(4, "Äb-12"), (3, "äB 12"), (2, "zz"), (1, None), (5, "--"), (6, "äb"), (7, "")]
    index = build_similarity_index(spark.createDataFrame(texts, "id long, text string"), "id", "text")
    got = [tuple(r) for r in most_similar(index, "id", "text", "12/ÄB", 9).collect()]
    assert got == [(1, 3, "äB 12", 1.0), (2, 4, "Äb-12", 1.0), (3, 6, "äb", 0.5)]
    assert most_similar(index, "id", "text", "+-", 9).count() == 0


NOON = dt.datetime(2022, 6, 10, 12, tzinfo=dt.timezone.utc)


def poll(landed_after, *trades, status=200):
    """A made-up response that lands so many seconds after noon, with trades of (seconds after noon, id, price)."""
    landed = NOON + dt.timedelta(seconds=landed_after)
    records = [{"timestamp": int(NOON.timestamp()) + at, "tid": i, "price": str(p), "amount": None, "type": "buy"} for at, i, p in trades]
    return ("kestrel", landed, landed, status, json.dumps(records))


# The minute from noon may still change until 13:01:00; a trade first seen a second later is late.
POLLS = [
    poll(5, (1, 1, 5.0), (2, 2, 7.0)), poll(70, (2, 2, 7.0), (61, 3, 4.0)), poll(80, (3, 9, 99.0), status=500),
    poll(3660, (59, 4, 6.0)), poll(3661, (58, 5, 1.0), (1, 1, 5.0), (62, 6, 3.0)), poll(3700, (58, 5, 1.0)), poll(9000, (58, 5, 1.0), (8000, 7, 2.0)),
]


@pytest.mark.parametrize("sizes", [[7], [1] * 7, [3, 1, 3]])
def test_streamed_candles_do_not_depend_on_batches(spark, tmp_path, sizes):
    source, root, checkpoint = (str(tmp_path / name) for name in ("source", "feed", "checkpoint"))
    start, seen = 0, set()
    for size in sizes:
        spark.createDataFrame(POLLS[start:start + size], RESPONSE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        candles_stream(response_stream(spark, source), root, checkpoint).awaitTermination()
        published = set(normalized(published_candles(spark, root).collect()))
        assert seen <= published
        start, seen = start + size, published
    close_feed(spark, root)
    close_feed(spark, root)
    got = sorted(tuple(r)[2:] for r in published_candles(spark, root).collect())
    assert got == [(2.0, 2.0, 2.0, 2.0, 0.0, 1), (4.0, 4.0, 3.0, 3.0, 0.0, 2), (5.0, 7.0, 5.0, 6.0, 0.0, 3)]
    assert [r["ID"] for r in late_trades(spark, root).collect()] == ["5"]
    spark.createDataFrame(POLLS[:1], RESPONSE_SCHEMA).write.mode("append").parquet(source)
    with pytest.raises(StreamingQueryException, match="has been closed"):
        candles_stream(response_stream(spark, source), root, checkpoint).awaitTermination()


def test_streamed_candles_and_late_trades_match_sql(spark, sf0001, tmp_path):
    source, root, checkpoint = (str(tmp_path / name) for name in ("source", "feed", "checkpoint"))
    responses = spark.read.parquet(f"{sf0001}/feed_responses.parquet")
    responses.write.parquet(source)
    candles_stream(response_stream(spark, source), root, checkpoint).awaitTermination()
    close_feed(spark, root)
    published, late = published_candles(spark, root), late_trades(spark, root)
    assert assert_matches_sql(published, CANDLES_IN_TIME_SQL, sf0001) > 0
    assert_matches_sql(late, LATE_TRADES_SQL, sf0001)
    touched = late.select("venue", F.date_trunc("minute", "time").alias("minute"))
    streamed, batch = (
        df.join(touched, ["venue", "minute"], "left_anti").orderBy("venue", "minute").collect()
        for df in (published, candles(distinct_trades(responses)))
    )
    assert [r[:6] + r[7:] for r in streamed] == [r[:6] + r[7:] for r in batch]
    # Volumes are sums of doubles, whose last digits depend on the order of the rows.
    assert [r["volume"] for r in streamed] == pytest.approx([r["volume"] for r in batch], rel=1e-9)
