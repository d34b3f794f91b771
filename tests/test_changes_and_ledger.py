import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.operators.changes import ChangeRejected, assign_ids
from quarry.plans import rental as R
from quarry.plans.ledger import inventory_ledger


# --- Consecutive ids ----------------------------------------------------------

@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_assign_ids_are_consecutive_and_follow_the_order(spark, partitions):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k")).repartition(partitions)
    rows = assign_ids(df, "id", ["k"], after=41).collect()
    assert sorted(r.id for r in rows) == list(range(42, 1042))
    assert all(r.id == r.k + 42 for r in rows)


# --- Rental rules (hand-written cases) -------------------------------------------

def _rental(spark, orders, customers=None, models=None, cars=None):
    frame = spark.createDataFrame
    return R.Rental(
        manufacturer=frame([(1, "A"), (2, "B")], "manufacturer_id bigint, manufacturer string"),
        model=frame(models or [(1, "Same", 1), (2, "Same", 2)], "model_id bigint, car_model string, manufacturer_id bigint"),
        car=frame(cars or [(1, "aa", 1), (2, "bb", 2)], "car_id bigint, car_number string, model_id bigint"),
        city=frame([(1, "City 1", "State 1")], "city_id bigint, city string, state_name string"),
        address=frame([(1, "addr", 1)], "address_id bigint, address string, city_id bigint"),
        customer=frame(customers or [(1, "Low", "+1-1", 1), (2, "High", "+1-2", 1)],
                       "customer_id bigint, customer_name string, customer_phone string, address_id bigint"),
        branch=frame([(1, "Branch 1", "+1-9", 1)], "branch_id bigint, branch_name string, branch_phone string, address_id bigint"),
        order=frame(orders, "order_id bigint, date_of_ranting date, period int, customer_id bigint, branch_id bigint, car_id bigint, price int"),
    )


def test_model_name_under_two_makers_is_one_row(spark):
    r = _rental(spark, [(1, None, 3, 1, 1, 1, 5), (2, None, 3, 1, 1, 2, 5)])
    assert [(x.car_model, x.order_number) for x in R.top_models(r).collect()] == [("Same", 2)]


def test_city_dimension_numbers_distinct_pairs_on(spark):
    rows = [("Ulm", "Ulm", "BW", "South"), ("Ulm", "Ulm", "BW", "South"), ("Ulm", "Ulm", "NO", "North"), ("X", None, None, "North")]
    staging = spark.createDataFrame(rows, R.CITY_IMPORT_SCHEMA)
    first = R.city_dimension(staging)
    assert sorted(r.city_id for r in first.collect()) == [1, 2, 3]
    assert {(r.city, r.state_name) for r in first.collect()} == {("Ulm", "South"), ("Ulm", "North"), (None, "North")}
    assert sorted(r.city_id for r in R.city_dimension(staging, first).collect()) == [4, 5, 6]


def test_models_keep_every_import_row_and_their_maker(spark):
    rows = [(2000, "A", "one", None), (2001, "A", "one", None), (2002, "B", "two", None), (2003, None, "three", None)]
    makers, models = R.maker_and_model_dimensions(spark.createDataFrame(rows, R.CAR_IMPORT_SCHEMA))
    ids = {r.manufacturer: r.manufacturer_id for r in makers.collect()}
    assert set(ids) == {"A", "B", None} and sorted(ids.values()) == [1, 2, 3]
    found = models.collect()
    assert sorted(r.model_id for r in found) == [1, 2, 3, 4]
    assert sorted((r.car_model, str(r.manufacturer)) for r in found) == [("one", "A"), ("one", "A"), ("three", "None"), ("two", "B")]
    assert all(r.manufacturer_id == ids[r.manufacturer] for r in found)


def test_addresses_get_their_state_code_once(spark):
    tables = dict.fromkeys(R.RENTAL_TABLES)
    tables["city"] = spark.createDataFrame([(1, "Ulm", "South"), (2, "Kiel", "North")], "city_id long, city string, state_name string")
    tables["address"] = spark.createDataFrame([(7, "Main 1", 1), (8, "Dock 2", 2), (9, "Lost 3", None)], "address_id long, address string, city_id long")
    codes = spark.createDataFrame([("Ulm", "Ulm", "BW", "South")] * 3, R.CITY_IMPORT_SCHEMA)
    found = sorted(tuple(r) for r in R.prefix_addresses(R.Rental(**tables), codes).select("address_id", "address").collect())
    assert found == [(7, "BW Main 1"), (8, "Dock 2"), (9, "Lost 3")]


def test_loyalty_rate_is_zero_below_1000_and_capped_from_1000(spark):
    # revenue 999 = 27 * 37 (price 27, period 37) and 1000 = 8 * 125
    orders = [(1, None, 37, 1, 1, 1, 27), (2, None, 0, 1, 1, 1, 8), (3, None, 125, 2, 1, 1, 8), (4, None, 0, 2, 1, 1, 8)]
    got = {x.order_id: x.price for x in R.loyalty_discount(_rental(spark, orders)).collect()}
    assert got == {1: 27, 2: 8, 3: 6, 4: 6}


def test_loyalty_keeps_orders_of_unknown_and_unnamed_customers(spark):
    customers = [(1, "Low", "+1-1", 1), (2, None, "+1-2", 1)]
    orders = [(1, None, 500, 1, 1, 1, 10), (2, None, 500, 2, 1, 1, 10), (3, None, 500, 9, 1, 1, 10), (4, None, 500, None, 1, 1, 10)]
    got = R.loyalty_discount(_rental(spark, orders, customers))
    assert got.columns == _rental(spark, orders).order.columns
    assert {x.order_id: x.price for x in got.collect()} == {1: 7, 2: 10, 3: 10, 4: 10}


def test_discount_of_one_customer_leaves_other_orders(spark):
    customers = spark.createDataFrame([(1, "Ann"), (2, "Ann"), (3, "ann")], "customer_id bigint, customer_name string")
    orders = spark.createDataFrame(
        [(1, 20, 15, 1), (2, 20, 45, 2), (3, 200, 45, 3), (4, 20, None, 1), (5, 9, 9, None)],
        "order_id bigint, period int, price int, customer_id bigint",
    )
    after = {r.order_id: r.price for r in R.customer_discount(customers, orders, "Ann").collect()}
    assert after == {1: 10, 2: 31, 3: 45, 4: None, 5: 9}
    assert R.customer_discount(customers, orders, "Nobody").exceptAll(orders).isEmpty()


def test_extension_after_an_unknown_period_does_not_count_as_growth(spark):
    r = _rental(spark, [(1, None, 10, 1, 1, 1, 5), (2, None, 10, 1, 1, 1, 5)])
    ups = spark.createDataFrame([(1, 1, None), (2, 1, 30)], "seq bigint, order_id bigint, period int")
    changed = R.extension_discount(r, ups)
    assert [(x.period, x.price) for x in changed.collect()] == [(30, 5)]
    assert {x.order_id: (x.period, x.price) for x in R.with_changed_orders(r, changed).collect()} == {1: (30, 5), 2: (10, 5)}


def test_big_spenders_and_demand_per_city(spark):
    r = _rental(spark, [(1, None, 100, 1, 1, 1, 20), (2, None, 100, 1, 1, 2, 11), (3, None, 100, 2, 1, 2, 30)])
    assert [tuple(x) for x in R.big_spenders(r).collect()] == [("Low", 3100, 2)]
    assert sorted(tuple(x) for x in R.city_make_demand(r).collect()) == [("City 1", "A", 1), ("City 1", "B", 2)]


def test_period_guard_cases(spark):
    r = _rental(spark, [(1, None, 5, 1, 1, 1, 5), (2, None, 5, 1, 1, 1, 5), (3, None, 1, 1, 1, 1, 5)])
    ups = spark.createDataFrame([(1, 1)], "order_id bigint, period int")
    assert [tuple(x) for x in R.period_violations(r, ups).collect()] == [(1, 5, 1)]
    with pytest.raises(ChangeRejected):
        R.apply_period_updates(r, ups)
    ok = spark.createDataFrame([(2, 2), (3, 1)], "order_id bigint, period int")
    assert {x.order_id: x.period for x in R.apply_period_updates(r, ok).collect()} == {1: 5, 2: 2, 3: 1}


def test_extension_discount_only_when_period_grows_above_twenty(spark):
    r = _rental(spark, [(1, None, 10, 1, 1, 1, 5), (2, None, 40, 1, 1, 1, 5), (3, None, 10, 1, 1, 1, 100)])
    ups = spark.createDataFrame([(1, 1, 30), (2, 2, 30), (3, 3, 25), (4, 3, 21), (5, 3, 30)], "seq bigint, order_id bigint, period int")
    got = {x.order_id: (x.period, x.price) for x in R.extension_discount(r, ups).collect()}
    assert got == {1: (30, 4), 2: (30, 5), 3: (30, 64)}


def test_remove_unknown_city_fails(spark):
    with pytest.raises(ChangeRejected):
        R.remove_city(_rental(spark, [(1, None, 5, 1, 1, 1, 5)]), "Nowhere")


def test_generated_data_does_not_depend_on_partitioning(spark):
    cities = spark.createDataFrame([(5,), (9,)], "city_id bigint")
    models = spark.createDataFrame([(3,)], "model_id bigint")
    a = R.generate(spark, cities, models, seed=7, scale=1)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = R.generate(spark, cities.repartition(2), models, seed=7, scale=1)
        for name in ("address", "order"):
            assert a[name].exceptAll(b[name]).isEmpty() and b[name].exceptAll(a[name]).isEmpty()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    order = a["order"]
    stats = order.agg(F.min("price"), F.max("price"), F.min("period"), F.max("period"), F.min("date_of_ranting"), F.max("date_of_ranting")).first()
    assert stats[0] >= 2 and stats[1] <= 8 and stats[2] >= 2 and stats[3] <= 50
    assert stats[4] >= dt.date(2006, 1, 21) and stats[5] <= dt.date(2014, 1, 10)
    assert a["address"].where(~F.col("city_id").isin(5, 9)).isEmpty()


# --- Shop changes (hand-written cases) -------------------------------------------


LOG_SCHEMA = "seq bigint, op string, rolled_back boolean, category_id bigint, category_title string, category_description string"


# --- Stock ledger ------------------------------------------------------------------

def _ledger(spark, products, moves):
    p = spark.createDataFrame(products, "title string, price double, quantity int")
    m = spark.createDataFrame(moves, "seq bigint, title string, kind string, qty int, price double")
    return inventory_ledger(p, m).orderBy("seq").collect()


def test_ledger_follows_interleaved_titles_and_prices(spark):
    rows = _ledger(
        spark,
        [("lamp", 12.5, 6), ("rug", 80.0, 2)],
        [(1, "rug", "reprice", None, 90.0), (2, "lamp", "sell", 4, None), (3, "rug", "sell", 1, None),
         (4, "lamp", "add", 5, None), (5, "lamp", "reprice", None, 10.0), (6, "lamp", "sell", 7, None)],
    )
    assert [r.receipt for r in rows if r.receipt is not None] == [50.0, 90.0, 70.0]
    assert [r.quantity_after for r in rows if r.title == "lamp"][-2:] == [7, None]


def test_ledger_refuses_what_stock_cannot_cover(spark):
    rows = _ledger(
        spark,
        [("vase", 30.0, 5)],
        [(1, "vase", "sell", 6, None), (2, "vase", "sell", 5, None), (3, "vase", "sell", 1, None), (4, "unlisted", "sell", 1, None)],
    )
    assert [(r.accepted, r.receipt) for r in rows] == [(False, None), (True, 150.0), (False, None), (False, None)]


# --- Schema changes and SQL functions ---------------------------------------------

def test_evolve_adds_and_retypes(spark):
    from quarry.operators.changes import evolve

    df = spark.createDataFrame([(1, 5)], "id bigint, n int")
    out = evolve(df, add={"note": "string", "n": "string"}, retype={"n": "bigint"})
    assert out.dtypes == [("id", "bigint"), ("n", "bigint"), ("note", "string")]
    assert out.first().note is None


def test_rental_table_functions_equal_dataframe_forms(spark):
    from quarry.functions.sql_functions import register_rental_functions

    r = _rental(
        spark,
        [(1, None, 3, 1, 1, 1, 5)],
        customers=[(1, "Ann", "+1-1", 1), (2, "Bob", "+1-2", 1)],
        models=[(1, "Model 1", 1), (2, "model 12", 2), (3, "Other", 1), (4, "Model 10", 1)],
        cars=[(1, "aa", 1), (2, "bb", 2), (3, "cc", 3)],
    )
    register_rental_functions(spark, r)
    pairs = [
        ("SELECT * FROM get_car_model('model 1%')", R.cars_by_model(r, "model 1%")),
        ("SELECT * FROM get_branch_city_customer('Branch 1')", R.branch_customers(r, "Branch 1")),
        ("SELECT * FROM get_cars_from_model('A')", R.cars_by_make(r, "A")),
    ]
    for sql, df in pairs:
        assert sorted(spark.sql(sql).collect()) == sorted(df.collect())
    assert (None in [x.car_numbers for x in spark.sql("SELECT * FROM get_car_model('model 10')").collect()])
