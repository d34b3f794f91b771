import os
import re

import pytest
from pyspark.sql import functions as F

from quarry.plans import events as E
from quarry.plans import quality as Q
from quarry.plans import search as SR
from quarry.plans import text as TX
from quarry.plans.shop_tables import Shop
from quarry.operators.search import build_trigram_index, substring_search
from quarry.sources.tables import read_table
from tests.oracle import assert_matches_sql


def _title(t, genres="Drama", year=2000, kind="movie"):
    return (t, kind, f"title {t}", None, 0, year, None, 100, genres)


# --- Text -------------------------------------------------------------------

TEXT_JOBS = [(TX.tokenize, TX.TOKENIZE_SQL), (TX.profile, TX.PROFILE_SQL), (TX.excerpts, TX.EXCERPTS_SQL)]


@pytest.mark.parametrize("job,sql", TEXT_JOBS, ids=[j.__name__ for j, _ in TEXT_JOBS])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_text_job_matches_sql(spark, job, sql, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(job(read_table(spark, root, "documents")), sql, root)


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def test_sentence_example_with_double_blank(spark):
    docs = _docs(spark, ["hello, Varno  and World..."])
    p = TX.profile(docs).first()
    assert (p.words, p.other_count, len(p.other_chars)) == (4, 8, 8)
    assert TX.sentence_check(docs).first().status == "ok"
    assert [r.word for r in TX.tokenize(docs).orderBy("pos").collect()] == ["hello", "Varno", "and", "World"]


def _status_by_python(text):
    """Line-by-line statement of the rules with Python's re (the slow, obvious way)."""
    if text is None:
        return "not_text"
    lines = text.split("\n")
    if not any(re.search(r".[.?!|]", line) for line in lines):
        return "unfinished"
    if any(re.search(r".+[.?!|].+[^\W][.?!|]", line) or re.search(r".+[.?!|].+_[.?!|]", line) for line in lines):
        return "multiple"
    return "ok"


def test_sentence_check_agrees_with_line_by_line_python(spark, sf001):
    docs = read_table(spark, sf001, "documents").select("doc_id", "text")
    got = {r.doc_id: r.status for r in TX.sentence_check(docs).collect()}
    expected = {r.doc_id: _status_by_python(r.text) for r in docs.collect()}
    assert got == expected


def test_sentence_check_odd_cases(spark):
    texts = [None, "no end", ".starts with a dot", "One. Two.", "a.\nb.", "x|y!", "Done.", "two.. dots", "Über. Straße!"]
    got = [r.status for r in TX.sentence_check(_docs(spark, texts)).orderBy("doc_id").collect()]
    assert got == [_status_by_python(t) for t in texts]


def test_excerpt_bounds_are_clamped(spark):
    docs = _docs(spark, ["one", "one two", "one two three four", None])
    rows = TX.excerpts(docs, -3, -1).orderBy("doc_id").collect()
    assert [(r.word, r.excerpt) for r in rows] == [
        (None, []), (None, ["one"]), ("two", ["two", "three"]), (None, []),
    ]


def test_daypart_of_four_hours(spark):
    import datetime as dt

    ev = spark.createDataFrame(
        [(1, dt.datetime(2020, 1, 1, h)) for h in (13, 9, 23, 3)] + [(2, None)], "event_id bigint, ts timestamp_ntz"
    )
    assert {r.daypart: r.events for r in E.events_by_daypart(ev).collect()} == {"afternoon": 1, "morning": 1, "night": 2}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daypart_matches_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(E.events_by_daypart(read_table(spark, root, "events")), E.EVENTS_BY_DAYPART_SQL, root)


# --- Search and quality ---------------------------------------------------------

@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_prefix_search_matches_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(SR.users_by_name_prefix(read_table(spark, root, "shop_users")), SR.USERS_BY_NAME_PREFIX_SQL, root)


@pytest.mark.parametrize("needle", ["adb", "ad", "a", "", "+1-", "0123", "%", "_", "a%b", "(0"])
def test_trigram_search_equals_contains(spark, sf001, needle, tmp_path_factory):
    users = read_table(spark, sf001, "shop_users")
    index = SR.phone_index(spark, users, str(tmp_path_factory.getbasetemp() / "phone_index"))
    got = {r.user_id for r in SR.users_by_phone_piece(users, index, needle).collect()}
    expected = {r.user_id for r in users.collect() if r.phone_number is not None and needle in r.phone_number}
    assert got == expected


def test_trigram_index_is_distinct_pieces_per_key(spark):
    df = spark.createDataFrame([(1, "aaaa"), (2, None), (3, "ab"), (1, "aaaa")], "k bigint, s string")
    rows = sorted(tuple(r) for r in build_trigram_index(df, "k", "s").collect())
    assert rows == [("aaa", 1)]
    assert [r.k for r in substring_search(df, build_trigram_index(df, "k", "s"), "k", "s", "aaa").collect()] == [1, 1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_constraint_violations_match_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(Q.constraint_violations(Shop.read(spark, root).as_dict()), Q.CONSTRAINT_VIOLATIONS_SQL, root)


def test_constraint_violations_find_broken_rows(spark, sf0001):
    from pyspark.sql import functions as F

    shop = Shop.read(spark, sf0001)
    broken = shop.with_tables(
        products=shop.products.unionByName(shop.products.limit(1)).withColumn(
            "slug", F.when(F.col("product_id") == 1, F.lit("s" * 46)).otherwise(F.col("slug"))
        ),
        cart_lines=shop.cart_lines.unionByName(spark.createDataFrame([(10**12, 10**12)], "carts_cart_id bigint, products_product_id bigint")),
    )
    got = {(r.table_name, r.column_name, r.kind): r.violations for r in Q.constraint_violations(broken.as_dict()).collect()}
    assert got[("shop_products", "product_id", "duplicate_key")] >= 1
    assert got[("shop_products", "slug", "too_long")] >= 1
    assert got[("shop_cart_lines", "carts_cart_id", "orphan")] >= 1
    assert got[("shop_cart_lines", "products_product_id", "orphan")] >= 1
