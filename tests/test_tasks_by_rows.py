"""Reports that deal their rows to a number of tasks which follows the table's size."""

import collections
import itertools
import random
import re

from quarry.operators import partitioning
from quarry.plans import customers, invoices
from quarry.plans.shop_tables import Shop


def test_tasks_follow_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "TASK_ROWS", 10)
    cores = spark.sparkContext.defaultParallelism
    assert partitioning.spread_by_rows(spark.range(5), 1_000, "id").rdd.getNumPartitions() == max(100, cores)
    assert partitioning.spread_by_rows(spark.range(5), 0, "id").rdd.getNumPartitions() == cores


def test_products_bought_together_are_the_same_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "TASK_ROWS", 100)
    rng = random.Random(3)
    lines = [(rng.randrange(60), min(rng.randrange(40), rng.randrange(40))) for _ in range(500)] + [(None, 1), (1, None), (None, None)]
    carts = collections.defaultdict(set)
    for cart, product in lines:
        if cart is not None and product is not None:
            carts[cart].add(product)
    shared = collections.Counter(pair for products in carts.values() for pair in itertools.permutations(products, 2))
    wanted = set()
    for product in {p for p, _ in shared}:
        best = sorted((-n, other) for (p, other), n in shared.items() if p == product)[:5]
        wanted |= {(product, other, -n, rank) for rank, (n, other) in enumerate(best, 1)}
    shop = Shop(cart_lines=spark.createDataFrame(lines, "carts_cart_id long, products_product_id long"))
    found = customers.bought_together(shop)
    assert found.columns == ["product_id", "with_product_id", "carts", "rank"]
    assert sorted(map(tuple, found.collect())) == sorted(wanted)
    none = Shop(cart_lines=spark.createDataFrame([(1, None)], "carts_cart_id long, products_product_id long"))
    assert customers.bought_together(none).collect() == []


def test_pairs_of_a_large_cart_are_made_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "TASK_ROWS", 100)
    lines = [(1, p) for p in range(60)] * 2 + [(2, 3), (2, 4), (3, 3), (3, 4), (4, 70), (None, 3), (2, None)]
    found = customers.bought_together(Shop(cart_lines=spark.createDataFrame(lines, "carts_cart_id long, products_product_id long")))
    wanted = {(p, other, 1, rank) for p in range(60) for rank, other in enumerate([x for x in range(6) if x != p][:5], 1) if p not in (3, 4)}
    wanted |= {(3, other, 3 if other == 4 else 1, rank) for rank, other in enumerate([4, 0, 1, 2, 5], 1)}
    wanted |= {(4, other, 3 if other == 3 else 1, rank) for rank, other in enumerate([3, 0, 1, 2, 5], 1)}
    assert sorted(map(tuple, found.collect())) == sorted(wanted)
    tasks = -(-(60 * 59 + 2 + 2) // 100)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(rf"hashpartitioning\(cart_id#\d+L?, task#\d+, {tasks}\), REPARTITION_BY_NUM", plan)) >= 2


def test_pairs_are_made_by_as_many_tasks_as_count_them(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "TASK_ROWS", 100)
    lines = [(cart, product) for cart in range(200) for product in range(5)]
    found = customers.bought_together(Shop(cart_lines=spark.createDataFrame(lines, "carts_cart_id long, products_product_id long")))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(cart_id#\d+L?, 40\), REPARTITION_BY_NUM", plan)
    assert found.count() == 5 * 4


def test_orders_are_billed_alike_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "TASK_ROWS", 10)
    rng = random.Random(4)
    orders = [(i, rng.randrange(50)) for i in range(80)] + [(None, 3), (80, None)]
    lines = [(rng.randrange(90), rng.randrange(12), float(rng.randrange(1, 5))) for _ in range(300)] + [(None, 1, 1.0), (1, None, 1.0)]
    log = [(rng.randrange(12), rng.randrange(50), float(rng.randrange(1, 100))) for _ in range(60)]
    created, quantity = dict(orders), collections.Counter()
    for order, product, number in lines:
        if order is not None and product is not None and order in created:
            quantity[order, product] += number
    wanted = set()
    for (order, product), number in quantity.items():
        held = [(at, price) for p, at, price in log if p == product and created[order] is not None and at <= created[order]]
        price = max(held)[1] if held else None
        wanted.add((order, product, number, price, None if price is None else number * price))
    found = invoices.price_orders(
        spark.createDataFrame(orders, "order_id long, created_at long"), spark.createDataFrame(lines, "order_id long, product_id long, quantity double"),
        spark.createDataFrame(log, "product_id long, set_at long, price double"),
    ).collect()
    assert len(found) == len(wanted) and set(map(tuple, found)) == wanted
