import os
from decimal import Decimal

import pytest
from quarry.plans import shop as S
from quarry.plans.shop_tables import Shop
from tests.oracle import assert_matches_sql

REPORTS = [
    (S.orders_by_status, S.ORDERS_BY_STATUS_SQL),
    (S.price_band, S.PRICE_BAND_SQL),
    (S.orders_after, S.ORDERS_AFTER_SQL),
    (S.orders_open_range, S.ORDERS_OPEN_RANGE_SQL),
    (S.orders_between, S.ORDERS_BETWEEN_SQL),
    (S.products_in_categories, S.PRODUCTS_IN_CATEGORIES_SQL),
    (S.unfinished_orders, S.UNFINISHED_ORDERS_SQL),
    (S.canceled_carts, S.CANCELED_CARTS_SQL),
    (S.avg_finished, S.AVG_FINISHED_SQL),
    (S.max_finished, S.MAX_FINISHED_SQL),
    (S.accepted_label, S.ACCEPTED_LABEL_SQL),
    (S.paid_label, S.PAID_LABEL_SQL),
    (S.total_by_status, S.TOTAL_BY_STATUS_SQL),
    (S.cancel_ratio, S.CANCEL_RATIO_SQL),
    (S.user_directory, S.USER_DIRECTORY_SQL),
    (S.stock_by_category, S.STOCK_BY_CATEGORY_SQL),
    (S.out_of_stock, S.OUT_OF_STOCK_SQL),
    (S.top_price, S.TOP_PRICE_SQL),
    (S.category_products, S.CATEGORY_PRODUCTS_SQL),
    (S.order_lines, S.ORDER_LINES_SQL),
]


@pytest.mark.parametrize("report,sql", REPORTS, ids=[r.__name__ for r, _ in REPORTS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, report, sql, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(report(Shop.read(spark, root)), sql, root)


def test_count_over_view_reads_registered_report(spark, sf001):
    shop = Shop.read(spark, sf001)
    assert_matches_sql(S.count_over_view(shop, spark), S.COUNT_OVER_VIEW_SQL, sf001)
    assert "product_category_1" in [t.name for t in spark.catalog.listTables()]


def _tiny_shop(spark, statuses=None, categories=None, users=None, products=None, carts=None, orders=None, lines=None):
    def frame(rows, schema):
        return spark.createDataFrame(rows or [], schema)

    return Shop(
        order_status=frame(statuses or [(1, "Accepted"), (2, "In progress"), (3, "Paid"), (4, "Finished"), (5, "Canceled")],
                           "order_status_id bigint, status_name string"),
        categories=frame(categories, "category_id bigint, category_title string, category_description string"),
        users=frame(users, "user_id bigint, email string, user_password string, first_name string, last_name string, "
                           "middle_name string, is_staff smallint, country string, city string, address string, "
                           "phone_number string"),
        products=frame(products, "product_id bigint, product_little string, product_description string, in_stock int, "
                                  "price double, slug string, category_id bigint"),
        carts=frame(carts, "cart_id bigint, users_user_id bigint, subtotal decimal(18,2), total decimal(18,2), "
                           "timestam timestamp_ntz"),
        orders=frame(orders, "order_id bigint, carts_cart_id bigint, order_status_order_status_id bigint, "
                             "shipping_total decimal(18,2), total decimal(18,2), created_at timestamp_ntz, "
                             "updated_at timestamp_ntz"),
        cart_lines=frame(lines, "carts_cart_id bigint, products_product_id bigint"),
    )


def _product(pid, price=10.0, stock=1, category=1):
    return (pid, f"p{pid}", None, stock, price, "slug", category)


def test_status_fanout_one_line_one_uncarted_product(spark):
    shop = _tiny_shop(
        spark,
        products=[_product(1, 150.0), _product(2, 200.0), _product(3, 50.0)],
        carts=[(10, None, None, None, None)],
        lines=[(10, 1)],
    )
    rows = S.status_fanout(shop).collect()
    assert len(rows) == 6
    assert sorted((r.product_id, r.status_name) for r in rows if r.product_id == 2) == [(2, None)]


def test_top_price_ranks_unknown_price_first(spark):
    shop = _tiny_shop(spark, products=[_product(1, 5.0), _product(2, None), _product(3, 7.0)])
    assert [r.product_id for r in S.top_price(shop, k=2).collect()] == [2, 3]


def test_empty_category_has_null_total_and_zero_count(spark):
    shop = _tiny_shop(spark, categories=[(1, "Category 1", None), (2, "Category 2", None)], products=[_product(1, 2.0, 3, 1)])
    assert {r.category_id: r.total for r in S.stock_value(shop).collect()} == {1: 6.0, 2: None}
    assert {r.category_id: r["count"] for r in S.category_sizes(shop).collect()} == {1: 1, 2: 0}


def test_unordered_lines_keeps_product_ordered_through_another_cart(spark):
    shop = _tiny_shop(
        spark,
        products=[_product(1)],
        carts=[(10, None, None, None, None), (11, None, None, None, None)],
        orders=[(100, 10, 1, None, None, None, None)],
        lines=[(10, 1), (11, 1)],
    )
    assert [(r.product_id, r.cart_id, r.order_id) for r in S.unordered_lines(shop).collect()] == [(1, 11, None)]


def test_open_and_closed_ranges_differ_at_the_edges(spark):
    import datetime as dt

    shop = _tiny_shop(
        spark,
        orders=[
            (1, None, None, None, None, dt.datetime(2020, 1, 1), None),
            (2, None, None, None, None, dt.datetime(2020, 6, 30, 12), None),
        ],
    )
    assert [r.order_id for r in S.orders_open_range(shop).collect()] == [2]
    assert [r.order_id for r in S.orders_between(shop).collect()] == [1]


def test_cancel_ratio_fails_without_paid_total(spark):
    from decimal import Decimal

    shop = _tiny_shop(spark, orders=[(1, None, 5, None, Decimal("10.00"), None, None)])
    with pytest.raises(Exception, match="(?i)division by zero|divide"):
        S.cancel_ratio(shop).collect()


def test_cancel_ratio_is_null_when_a_total_is_missing(spark):
    from decimal import Decimal

    shop = _tiny_shop(spark, orders=[(1, None, 5, None, None, None, None), (2, None, 3, None, Decimal("4.00"), None, None)])
    assert S.cancel_ratio(shop).first().ratio is None


def test_stored_snapshot_stays_until_refresh(spark, sf001, tmp_path):
    shop = Shop.read(spark, sf001)
    path = str(tmp_path / "top_5_users")
    first = S.store_top_orderers(shop, path).collect()
    emptier = shop.with_tables(orders=shop.orders.limit(0))
    assert S.store_top_orderers(emptier, path).collect() == first
    refreshed = S.store_top_orderers(emptier, path, refresh=True).collect()
    assert all(r.order_num == 0 for r in refreshed)


def test_flagship_plan_pushes_filters_and_prunes_columns(spark, sf001):
    plan = S.top_ordered(Shop.read(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "product_little" not in plan


def test_top_ordered_looks_lines_up_without_sorting_them(spark):
    shop = _tiny_shop(
        spark, products=[_product(1), _product(2)], carts=[(10, 1, None, None, None), (11, 1, None, None, None)],
        orders=[(100, 10, 4, None, None, None, None), (101, 10, 4, None, None, None, None)], lines=[(10, 1), (10, 2), (10, 2), (11, 1)],
    )
    found = S.top_ordered(shop)
    assert "ShuffledHashJoin" in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [(2, 4), (1, 2)]


def test_interrupted_snapshot_is_rebuilt(spark, sf001, tmp_path):
    import os

    shop = Shop.read(spark, sf001)
    path = str(tmp_path / "top_5_users")
    os.makedirs(path)
    # an interrupted write: a data file but no completion marker
    spark.range(1).write.parquet(str(tmp_path / "junk"))
    part = [f for f in os.listdir(tmp_path / "junk") if f.endswith(".parquet")][0]
    os.link(tmp_path / "junk" / part, os.path.join(path, part))
    rows = S.store_top_orderers(shop, path).collect()
    assert len(rows) == 5 and rows == S.top_orderers(shop).collect()


def test_cart_and_order_rankings(spark):
    users = [(1, None, None, "Ann", None, None, None, None, None, None, None), (2, None, None, "Bo", None, None, None, None, None, None, None)]
    shop = _tiny_shop(
        spark,
        users=users,
        products=[_product(1), _product(2), _product(3)],
        carts=[(10, 1, None, Decimal(5), None), (11, 1, None, None, None), (12, 2, None, Decimal(9), None)],
        orders=[(100, 10, 4, None, Decimal(50), None, None), (101, 12, 4, None, Decimal(70), None, None)],
        lines=[(10, 1), (10, 1), (11, 2), (11, 2), (11, 2), (12, 1)],
    )
    assert [(r.product_id, r.carts_cart_id) for r in S.never_carted(shop).collect()] == [(3, None)]
    assert [(r[0], r[1]) for r in S.top_carted(shop).select("products_product_id", "order_number").collect()] == [(1, 3), (2, 3)]
    assert [tuple(r) for r in S.top_ordered(shop).select("product_id", "order_number").collect()] == [(1, 3)]
    assert "Bo" in tuple(S.top_spenders(shop).collect()[0])
    assert {r[0] for r in S.top_abandoners(shop).select("first_name").collect()} == {"Ann"}
    assert len(S.top_orderers(shop).collect()) == 2
