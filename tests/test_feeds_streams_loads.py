import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from quarry.plans.ledger import inventory_ledger
from quarry.plans.loads import consolidate_cases, load_shop, shop_listings
from quarry.plans.shop_tables import SHOP_TABLE_NAMES
from quarry.schemas import SHOP_SCHEMAS
from quarry.sources.delimited import MalformedInput, load_csv
from quarry.sources.sinks import CSV_OPTIONS, swap_into_place
from quarry.sources.tables import read_table
from quarry.streaming import feeds as S
from quarry.streaming import state as ST


def _responses(spark, rows):
    return spark.createDataFrame(rows, "venue string, fetched_at timestamp, landed_at timestamp, status int, body string")


# --- Streams equal batch across a restart ----------------------------------------

def _feed_twice(chunks, source, start):
    for group in (chunks[:1], chunks[1:]):
        for chunk in group:
            chunk.coalesce(1).write.mode("append").parquet(source)
        start().awaitTermination()


def test_price_stream_equals_batch_across_restart(spark, tmp_path):
    # made-up price updates: product 1 repeats a price, goes to NULL and back
    ts = dt.datetime(2022, 1, 1)
    rows = [(1, 1, ts, 5.0), (2, 1, ts, 5.0), (3, 2, ts, 1.0), (4, 1, ts, None), (5, 1, ts, 7.0), (6, 1, ts, 8.0),
            (7, 2, ts, 2.0), (7, 2, ts + dt.timedelta(seconds=1), 3.0), (8, 3, None, 1.0)]
    schema = "seq bigint, product_id bigint, ts timestamp_ntz, value double"
    data = spark.createDataFrame(rows, schema)
    source, base = str(tmp_path / "src"), str(tmp_path)
    chunks = [data.where("seq <= 4"), data.where("seq > 4")]
    _feed_twice(chunks, source, lambda: ST.price_log_stream(
        spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source), f"{base}/log", f"{base}/ck"))
    got = sorted(tuple(r) for r in spark.read.parquet(f"{base}/log").collect())
    expected = sorted(tuple(r) for r in ST.price_changes_batch(data).collect())
    assert got == expected == [(6, 1, 7.0, 8.0), (7, 2, 1.0, 2.0), (7, 2, 2.0, 3.0)]


def test_ledger_stream_equals_batch_ledger_across_restart(spark, tmp_path):
    products = spark.createDataFrame([("a", 10.0, 2), ("b", 5.0, 1)], "title string, price double, quantity int")
    moves = spark.createDataFrame(
        [(1, "a", "sell", 1, None, 1), (2, "b", "add", 1, None, 1), (3, "a", "sell", 5, None, 1), (3, "a", "add", 4, None, 0),
         (4, "a", "sell", 5, None, 1), (5, "b", "sell", 2, None, 1), (6, "a", "add", 1, None, 1), (6, "a", "add", 1, None, 1),
         (7, "z", "sell", 1, None, 1)],
        "seq bigint, title string, kind string, qty int, price double, tie int",
    )
    schema = moves.schema.simpleString()[len("struct<"):-1].replace(":", " ")
    source, base = str(tmp_path / "src"), str(tmp_path)
    _feed_twice([moves.where("seq <= 3"), moves.where("seq > 3")], source, lambda: ST.ledger_stream(
        spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source), products, f"{base}/out", f"{base}/ck", ["tie"]))
    got = sorted(tuple(r) for r in spark.read.parquet(f"{base}/out").collect())
    expected = sorted(tuple(r) for r in inventory_ledger(products, moves, ["tie"]).collect())
    assert got == expected
    assert len(got) == 9


def test_ledger_stream_keeps_odd_movements(spark, tmp_path):
    # made-up movements: unknown quantities, kinds and titles, a changed price, rows that come twice
    products = spark.createDataFrame([("a", 10.0, 3), ("b", 5.0, 1)], "title string, price double, quantity int")
    schema = "seq bigint, title string, kind string, qty int, price double, tie string"
    moves = spark.createDataFrame([
        (1, "a", "sell", None, None, None), (1, "a", "sell", 1, None, "x"), (2, "a", "reprice", None, 4.0, None), (2, "a", None, 1, None, "y"),
        (3, "a", "subtract", 1, None, None), (3, None, "sell", 1, None, None), (4, "a", "sell", 1, None, "x"), (4, "a", "sell", 1, None, "x"),
        (5, "a", "add", 5, None, None), (6, "b", "add", None, None, None), (7, "b", "sell", 1, None, None), (8, "b", "sell", None, None, None),
    ], schema)
    source, base = str(tmp_path / "src"), str(tmp_path)
    _feed_twice([moves.where("seq <= 3"), moves.where("seq > 3")], source, lambda: ST.ledger_stream(
        spark.readStream.schema(schema).parquet(source), products, f"{base}/out", f"{base}/ck", ["tie"]))
    order = lambda rows: sorted(map(tuple, rows), key=str)
    got = order(spark.read.parquet(f"{base}/out").collect())
    assert got == order(inventory_ledger(products, moves, ["tie"]).collect())
    assert (4, "a", "sell", True, 4.0, None) in got and (4, "a", "sell", False, None, None) in got


# --- Loads -------------------------------------------------------------------------

def _write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


# made-up case counts for two regions; the headers differ in spelling only
GOOD_A = ("data,stato,codice_regione,denominazione_regione,codice_provincia,denominazione_provincia,sigla_provincia,"
          "lat,long,totale_casi,note,codice_nuts_1,codice_nuts_2,codice_nuts_3\n"
          "2020-02-24T18:00:00,ITA,13,Abruzzo,66,L'Aquila,AQ,42.35,13.39,0,,ITF,ITF1,ITF11\n"
          "2020-02-24T18:00:00,ITA,13,Abruzzo,66,L'Aquila,AQ,42.35,13.39,0,,ITF,ITF1,ITF11\n")
GOOD_B = ("date,state,region_code,region_denomination,province_code,province_denomination,province_abbreviation,"
          "lat,long,total_cases,Note,nuts_code_1,nuts_code_2,nuts_code_3\n"
          "2020-02-25T18:00:00,ITA,1,Piemonte,1,Torino,NA,45.07,7.68,3,x,ITC,ITC1,ITC11\n")
SHORT = ("date,state,region_code,region_denomination,province_code,province_denomination,province_abbreviation,"
         "lat,long,total_cases,Note,nuts_code_1,nuts_code_2\n"
         "2020-02-25T18:00:00,ITA,1,Piemonte,1,Torino,TO,45.07,7.68,3,x,ITC,ITC1\n")


def test_case_files_stack_by_position_and_a_short_file_fails(spark, tmp_path):
    files, target = str(tmp_path / "files"), str(tmp_path / "db")
    _write_text(f"{files}/a.csv", GOOD_A)
    _write_text(f"{files}/b.csv", GOOD_B)
    table = consolidate_cases(spark, files, target)
    rows = table.orderBy("date").collect()
    assert len(rows) == 3 and rows[2].province_abbreviation == "NA" and rows[2].total_cases == 3
    _write_text(f"{files}/c.csv", SHORT)
    with pytest.raises(MalformedInput):
        consolidate_cases(spark, files, target)
    assert spark.read.parquet(f"{target}/cases").count() == 3
    assert sorted(os.listdir(target)) == ["cases"]


def test_shop_load_round_trips_every_value(spark, sf0001, tmp_path):
    delivery, target = str(tmp_path / "delivery"), str(tmp_path / "tables")
    for name in SHOP_TABLE_NAMES:
        read_table(spark, sf0001, name).write.options(**CSV_OPTIONS).csv(f"{delivery}/{name}")
    counts = {r.table_name: r.rows for r in load_shop(spark, delivery, target).collect()}
    for name in SHOP_TABLE_NAMES:
        src, got = read_table(spark, sf0001, name), spark.read.parquet(f"{target}/{name}")
        assert counts[name] == src.count()
        assert src.exceptAll(got).isEmpty() and got.exceptAll(src).isEmpty(), name
    assert {n: df.count() for n, df in shop_listings(spark, target).items()} == {
        n: counts[n] for n in ("shop_users", "shop_products", "shop_order_status")
    }


def test_shop_load_fails_whole_on_a_malformed_row(spark, sf0001, tmp_path):
    delivery, target = str(tmp_path / "delivery"), str(tmp_path / "tables")
    for name in SHOP_TABLE_NAMES:
        read_table(spark, sf0001, name).write.options(**CSV_OPTIONS).csv(f"{delivery}/{name}")
    load_shop(spark, delivery, target)
    _write_text(f"{delivery}/shop_order_status/extra.csv", "seven,Broken\n")
    with pytest.raises(MalformedInput):
        load_shop(spark, delivery, target)
    assert spark.read.parquet(f"{target}/shop_order_status").count() == 5


def _two_runs_of_responses(spark, sf0001, tmp_path, start):
    resp = read_table(spark, sf0001, "feed_responses").select("venue", "fetched_at", "landed_at", "status", "body")
    source = str(tmp_path / "src")
    late = F.col("landed_at") > F.lit("2022-06-11 00:00:00").cast("timestamp")
    _feed_twice([resp.where(~late), resp.where(late)], source, lambda: start(S.response_stream(spark, source, 1)))
    return resp


def test_views_are_registered_and_dropped(spark):
    from quarry.sources.sinks import drop_views, register_views

    register_views({"made_up_view": spark.range(3)})
    assert spark.table("made_up_view").count() == 3
    drop_views(spark, ["made_up_view"])
    assert "made_up_view" not in [t.name for t in spark.catalog.listTables()]


def test_number_tables_load_in_several_tasks(spark, tmp_path):
    _write_text(str(tmp_path / "lines.csv"), "1,2\n" * 50_000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = load_csv(spark, str(tmp_path), SHOP_SCHEMAS["shop_cart_lines"])
        assert lines.rdd.getNumPartitions() > 4 and lines.distinct().count() == 1 and lines.count() == 50_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_failed_swap_leaves_the_target_as_it_was(spark, tmp_path):
    target, incoming = str(tmp_path / "tables"), str(tmp_path / "incoming")
    for folder, names, rows in ((target, "ab", 1), (incoming, "a", 2)):
        for name in names:
            spark.range(rows).write.parquet(f"{folder}/{name}")
    with pytest.raises(Exception, match="incoming/b"):
        swap_into_place(spark, incoming, target, ["a", "b"])
    assert [spark.read.parquet(f"{target}/{n}").count() for n in "ab"] == [1, 1]
    swap_into_place(spark, incoming, target, ["a"])
    assert [spark.read.parquet(f"{target}/{n}").count() for n in "ab"] == [2, 1]
