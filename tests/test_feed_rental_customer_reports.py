"""Reports over the trade feed, rentals, customers and crews: plain SQL on whole tables, and small made-up rows."""

import csv
import datetime as dt
import glob
import os
from decimal import Decimal

import pytest
from quarry.plans import bookings, candles, customers, invoices, nested_feeds
from quarry.sources.tables import read_table
RESPONSES = "venue string, fetched_at timestamp, landed_at timestamp, status int, body string"


def at(text):
    return dt.datetime.fromisoformat(f"2022-06-10 {text}").replace(tzinfo=dt.timezone.utc)


def here(moment):
    """A moment as Spark hands it to Python: local time without a zone."""
    return moment.astimezone().replace(tzinfo=None)


def test_bookings_by_hand(spark):
    day = dt.date(2010, 1, 30)
    rows = [(1, day, 5, 3, 7), (2, day + dt.timedelta(4), 1, None, 7), (3, day + dt.timedelta(5), 2, 9, 7), (4, day, 0, 1, 7),
            (5, day, 2, 4, None), (6, None, 2, 4, 7), (7, day, 1, 1, 8)]
    orders = spark.createDataFrame(rows, "order_id long, date_of_ranting date, period int, price int, car_id long")
    clashes = {r["order_id"]: r["clashes"] for r in bookings.double_bookings(orders).collect()}
    assert clashes == {1: 1, 2: 1}
    months = {r["month"]: tuple(r)[1:] for r in bookings.month_accounts(orders).collect()}
    assert months == {dt.date(2010, 1, 1): (3, 5, 6 + 8 + 1, 3), dt.date(2010, 2, 1): (3, 6, 9 + 18, 5)}


def _kestrel(*trades):
    return "[" + ",".join('{"timestamp":%d,"tid":%s,"price":"%s","amount":%s,"type":"buy"}' % t for t in trades) + "]"


def test_candles_count_each_trade_once_and_venues_are_compared_by_their_latest_close(spark):
    noon = int(at("12:00:00").timestamp())
    body = _kestrel((noon, 9, "5.0", '"1"'), (noon, 10, "7.0", "null"), (noon + 59, 3, "6.0", '"2"'))
    later = '[{"globalTradeID":1,"date":"2022-06-10 12:01:05","rate":"6.0","amount":"1","type":"sell"},{"globalTradeID":2,"date":"?","rate":"99"}]'
    next_day = _kestrel((noon + 86_400, 4, "8.0", '"1"'))
    rows = [("kestrel", at("12:01:00"), at("12:01:01"), 200, body), ("kestrel", at("12:02:00"), at("12:02:01"), 200, body),
            ("kestrel", at("12:03:00"), at("12:03:01"), 500, next_day), ("merlin", at("12:02:00"), at("12:02:01"), 200, later),
            ("kestrel", at("12:04:00"), at("12:04:01"), 200, next_day)]
    found = candles.candles(candles.distinct_trades(spark.createDataFrame(rows, RESPONSES)))
    by_minute = {(r["venue"], r["minute"]): tuple(r)[2:] for r in found.collect()}
    first = here(at("12:00:00"))
    minute, day = dt.timedelta(minutes=1), dt.timedelta(days=1)
    # Ids are compared as text, so "10" comes before "9".
    assert by_minute == {
        ("kestrel", first): (7.0, 7.0, 5.0, 6.0, 3.0, 3), ("merlin", first + minute): (6.0, 6.0, 6.0, 6.0, 1.0, 1),
        ("kestrel", first + day): (8.0, 8.0, 8.0, 8.0, 1.0, 1),
    }
    spread = {r["minute"]: tuple(r)[1:] for r in candles.venue_spread(found).collect()}
    assert spread == {
        first: (1, "kestrel", 6.0, "kestrel", 6.0, 0.0), first + minute: (2, "kestrel", 6.0, "kestrel", 6.0, 0.0),
        first + day: (2, "kestrel", 8.0, "merlin", 6.0, 2.0),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gaps_equal_a_walk_over_the_polls(spark, folder):
    responses = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder), "feed_responses")
    polls = {tuple(r) for r in responses.select("venue", "fetched_at", "status").collect()}
    expected = set()
    for venue in {v for v, *_ in polls}:
        good = sorted({t for v, t, status in polls if v == venue and status == 200})
        bad = {t for v, t, status in polls if v == venue and status != 200}
        for start, following in zip(good, good[1:]):
            end = following - dt.timedelta(seconds=60)
            if start < end:
                expected.add((venue, start, end, sum(start < t < following for t in bad)))
    found = [tuple(r) for r in candles.backfill_plan(responses).collect()]
    assert len(found) == len(expected) > 0 and set(found) == expected


# Made-up records that hold what a plain JSON parser would change.
NESTED = r'''[ {"id": 12345678901234567890, "price": 1.10, "size":1.2e-05, "fee": {"paid": {"amount": "0", "in": null}, "none": {}},
 "flags": [1.0, {"a": "]"} ], "note": " \"éé,\n", "open" : true }, 5, {"late": ""}]'''


def test_nested_fields_stay_as_sent():
    assert nested_feeds.body_records(NESTED) == [
        (0, [("id", "12345678901234567890"), ("price", "1.10"), ("size", "1.2e-05"), ("fee.paid.amount", "0"), ("fee.paid.in", None),
             ("flags", '[1.0, {"a": "]"} ]'), ("note", ' "éé,\n'), ("open", "true")]),
        (2, [("late", "")]),
    ]
    for broken in ("", "{}", "[", '[{"a" 1}]', '[{"a":1}', "null"):
        assert nested_feeds.body_records(broken) == []


def test_each_minute_has_a_csv_headed_by_its_own_fields(spark, tmp_path):
    rows = [("heron", at("12:00:10"), None, 200, NESTED), ("heron", at("12:01:10"), None, 200, '[{"b":1,"a":"x\\"y"}]'),
            ("heron", at("12:01:20"), None, 503, '[{"c":1}]'), ("plover", at("12:01:20"), None, 200, "[]"), (None, at("12:01:20"), None, 200, None)]
    root = str(tmp_path / "landed")
    records = nested_feeds.nested_records(spark.createDataFrame(rows, RESPONSES))
    for _ in range(2):  # a rerun replaces its files
        nested_feeds.land_nested(records, root)
    files = {}
    for path in glob.glob(f"{root}/*/*/*/*.txt"):
        with open(path, encoding="utf-8", newline="") as file:
            files[path.split("minute=")[1][:12]] = list(csv.DictReader(file))
    assert sorted(files) == ["202206101200", "202206101201"]
    assert files["202206101201"] == [{"a": 'x"y', "b": "1"}]
    first, second = files["202206101200"]
    assert (first["price"], first["note"], first["late"], second["late"], second["id"]) == ("1.10", ' "éé,\n', "", "", "")


def test_invoices_use_the_price_of_their_time(spark):
    day = lambda n: dt.datetime(2020, 1, n)
    orders = spark.createDataFrame([(1, day(5)), (2, day(1)), (3, None)], "order_id long, created_at timestamp_ntz")
    lines = spark.createDataFrame(
        [(1, 7, 2.0), (1, 7, None), (1, 7, 2.0), (2, 7, 1.0), (3, 7, 1.0), (1, None, 9.0), (9, 7, 1.0), (1, 8, 1.0)],
        "order_id long, product_id long, quantity double",
    )
    log = spark.createDataFrame(
        [(7, day(2), 3.0), (7, day(5), 4.0), (7, day(5), 5.0), (7, day(6), 9.0), (7, None, 1.0), (8, day(1), None)],
        "product_id long, set_at timestamp_ntz, price double",
    )
    found = {tuple(r) for r in invoices.price_orders(orders, lines, log).collect()}
    assert found == {(1, 7, 4.0, 5.0, 20.0), (2, 7, 1.0, None, None), (3, 7, 1.0, None, None), (1, 8, 1.0, None, None)}


def test_customers_merge_by_address_only(spark):
    from quarry.plans.shop_tables import Shop
    users = [(1, " Ä@x "), (2, "ä@X"), (3, None), (4, "  "), (5, None)]
    shop = Shop(
        users=spark.createDataFrame(users, "user_id long, email string"),
        carts=spark.createDataFrame([(1, 1), (2, 2), (3, None), (4, 5)], "cart_id long, users_user_id long"),
        orders=spark.createDataFrame([(1, Decimal("1.50")), (2, None), (2, Decimal("2.00")), (3, Decimal("9")), (8, Decimal("9"))], "carts_cart_id long, total decimal(18,2)"),
    )
    found = {tuple(r) for r in customers.customer_totals(shop).collect()}
    assert found == {(1, "ä@x", 2, 3, Decimal("3.50"))} | {(i, None, 1, 0, Decimal("0.00")) for i in (3, 4, 5)}
