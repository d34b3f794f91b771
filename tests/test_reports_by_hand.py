"""Shop and rental reports on a few rows whose results were worked out by hand."""

from quarry.operators.joins import fan_out
from quarry.plans import rental as R
from quarry.plans import shop as S
from quarry.plans.shop_tables import Shop


def _shop(spark):
    frame = spark.createDataFrame
    products = [(1, "pen", 2.0, 3, 10), (2, "ink", 150.0, None, 10), (3, "cap", 101.0, 1, 11), (4, "box", None, 2, None), (5, "bag", 100.0, 5, 13)]
    return Shop(
        order_status=frame([(1, "Accepted"), (2, "Paid")], "order_status_id bigint, status_name string"),
        categories=frame([(10, "Tools", "small"), (11, "Tools", None), (12, "Empty", None), (13, "Tools ", None)],
                         "category_id bigint, category_title string, category_description string"),
        products=frame(products, "product_id bigint, product_little string, price double, in_stock int, category_id bigint"),
        users=frame([(1, "Ann", "1adb"), (2, "Bob", "adb2"), (3, "Cy", "ADB"), (4, "Di", None), (5, "Ed", "xadbx")],
                    "user_id bigint, first_name string, phone_number string"),
        carts=frame([(20, 1), (21, 1), (22, 2), (23, 3)], "cart_id bigint, users_user_id bigint"),
        orders=frame([(30, 22), (31, 22), (32, 20), (33, 23)], "order_id bigint, carts_cart_id bigint"),
        cart_lines=frame([(20, 2), (20, 2), (99, 2), (21, 1)], "carts_cart_id bigint, products_product_id bigint"),
    )


def _rows(df):
    return [tuple(row) for row in df.collect()]


def test_status_fanout_repeats_lines_of_known_carts(spark):
    found = _rows(S.status_fanout(_shop(spark)))
    assert [row[0] for row in found] == [2] * 5 + [3]
    assert sorted(found, key=str) == sorted(
        [(2, 20, "Accepted"), (2, 20, "Paid")] * 2 + [(2, 99, None), (3, None, None)], key=str
    )


def test_fan_out_keeps_its_order_with_many_values(spark):
    values = spark.range(6).selectExpr("concat('v', id) AS name")
    rows = spark.range(40, numPartitions=5).orderBy("id")
    found = _rows(fan_out(rows, rows.id % 2 == 0, values, "name", most=5, order=("id",)))
    assert [i for i, _ in found] == [i for i in range(40) for _ in range(1 if i % 2 else 6)]


def test_phone_search_counts_joined_carts_and_orders(spark):
    assert _rows(S.phone_search(_shop(spark))) == [("Bob", 2, 2, "adb2"), ("Ann", 2, 1, "1adb"), ("Ed", 0, 0, "xadbx")]
    assert _rows(S.phone_search(_shop(spark), pattern="adb%", k=1)) == [("Bob", 2, 2, "adb2")]


def test_category_reports(spark):
    shop = _shop(spark)
    assert _rows(S.products_by_title(shop, "Tools", view_name=None)) == [(1, 10, "small"), (2, 10, "small"), (3, 11, None)]
    assert _rows(S.stock_value(shop)) == [(10, 6.0), (11, 101.0), (12, None), (13, 500.0)]
    assert _rows(S.category_sizes(shop)) == [(10, 2), (11, 1), (12, 0), (13, 1)]
    mean = (2.0 + 150.0 + 101.0) / 3
    found = _rows(S.price_vs_category(shop))
    assert [row[:3] for row in found] == [("Tools", "pen", 2.0), ("Tools", "ink", 150.0), ("Tools", "cap", 101.0), ("Tools ", "bag", 100.0), ("Empty", None, None)]
    assert [row[3] and round(row[3], 9) for row in found] == [round(mean, 9)] * 3 + [100.0, None]


def _rental(spark):
    frame = spark.createDataFrame
    orders = [(1, 3, 1, 1, 1, 10), (2, 4, 2, 1, 2, 5), (3, None, 2, 2, 2, 5), (4, 9, None, 2, 3, 1), (5, 1, 1, None, None, 50)]
    return R.Rental(
        manufacturer=frame([(1, "A"), (2, "B")], "manufacturer_id bigint, manufacturer string"),
        model=frame([(1, "Uno", 1), (2, "Uno", 2), (3, "Duo", 2), (4, "Tri", 2)], "model_id bigint, car_model string, manufacturer_id bigint"),
        car=frame([(1, "adbe1", 1), (2, "xx", 2), (3, "xx", 3)], "car_id bigint, car_number string, model_id bigint"),
        city=frame([(1, "Ulm", "S1"), (2, "Bonn", "S2"), (3, "Köln", "S2")], "city_id bigint, city string, state_name string"),
        address=frame([(1, "a", 1), (2, "b", 2), (3, "c", 2)], "address_id bigint, address string, city_id bigint"),
        customer=frame([(1, "Ann", "1", 1), (2, "Bob", None, 1), (3, "Cy", "3", 3), (4, "Di", "4", None)],
                       "customer_id bigint, customer_name string, customer_phone string, address_id bigint"),
        branch=frame([(1, "North", "1", 1), (2, "South", "2", 2)], "branch_id bigint, branch_name string, branch_phone string, address_id bigint"),
        order=frame(orders, "order_id bigint, period int, customer_id bigint, branch_id bigint, car_id bigint, price int")
        .selectExpr("order_id", "CAST(NULL AS date) AS date_of_ranting", "period", "customer_id", "branch_id", "car_id", "price"),
    )


def test_rental_rankings(spark):
    rental = _rental(spark)
    assert _rows(R.top_models(rental)) == [("Uno", 3), ("Duo", 1), ("Tri", 0)]
    assert _rows(R.top_models(rental, k=1)) == [("Uno", 3)]
    assert _rows(R.most_used_cars(rental)) == [("xx", 13), ("adbe1", 3)]
    assert _rows(R.state_revenue(rental)) == [("S1", 50), ("S2", 9)]


def test_rental_searches(spark):
    rental = _rental(spark)
    assert _rows(R.plate_search(rental)) == [(1, "adbe1", 1, "Ann", None)]
    assert _rows(R.plate_search(rental, "x%")) == [(2, "xx", 2, "Bob", None), (2, "xx", 3, "Bob", None)]
    assert _rows(R.colocated_customers(rental)) == [("Ulm", 2, "North")]
    assert sorted(_rows(R.city_customers(rental)), key=str) == sorted(
        [("Ulm", "Ann"), ("Ulm", "Bob"), ("Bonn", None), ("Bonn", "Cy"), ("Köln", None)], key=str
    )
