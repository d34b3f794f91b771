import re

import pytest
from pyspark.sql import functions as F

from quarry.operators.changes import append, insert_if_absent, update_from
from quarry.operators.joins import fan_out, keyless_left_join, left_join_from_small
from quarry.operators.lists import explode_list
from quarry.operators.ranking import top_k, top_n_per_group
from quarry.plans.nested_feeds import land_nested, nested_records
from quarry.sources.sinks import write_partitions


def test_append_fills_missing_columns(spark):
    t = spark.createDataFrame([(1, "a", "x")], "id bigint, name string, note string")
    rows = spark.createDataFrame([(2, "b")], "id bigint, name string")
    assert [tuple(r) for r in append(t, rows).orderBy("id").collect()] == [(1, "a", "x"), (2, "b", None)]


def test_insert_if_absent_keeps_existing_and_first_new(spark):
    t = spark.createDataFrame([(1, "old")], "id bigint, v string")
    rows = spark.createDataFrame([(1, "new"), (2, "b"), (2, "a")], "id bigint, v string")
    assert [tuple(r) for r in insert_if_absent(t, rows, "id", "v").orderBy("id").collect()] == [(1, "old"), (2, "a")]


def test_update_from_changes_each_row_once_by_last_source_row(spark):
    t = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "id bigint, v int")
    src = spark.createDataFrame([(1, 1, 100), (2, 1, 200), (3, 2, 5)], "seq bigint, id bigint, nv int")
    out = update_from(t, src, "id", {"v": F.col("src_nv")}, src_order="seq")
    assert {r.id: r.v for r in out.collect()} == {1: 200, 2: 5, 3: 30}


@pytest.mark.parametrize("limit", [1, 100])
def test_keyless_joins_pair_only_matching_rows_at_any_size(spark, limit):
    left = spark.createDataFrame([(1, True), (2, False), (3, None)], "id bigint, ok boolean")
    right = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "s string")
    expected = sorted([(1, "a"), (1, "b"), (1, "b"), (1, None), (2, None), (3, None)], key=str)
    for joined in (keyless_left_join(left, right, F.col("ok"), limit), fan_out(left, F.col("ok"), right, "s", limit)):
        assert sorted([(r.id, r.s) for r in joined.collect()], key=str) == expected


def test_rankings_break_ties_by_key(spark):
    df = spark.createDataFrame([("g", 1, 5.0), ("g", 2, 5.0), ("g", 3, 4.0), ("h", 4, 1.0)], "grp string, id bigint, v double")
    order = [F.col("v").desc(), F.col("id").asc()]
    assert [r.id for r in top_k(df, order, 2).collect()] == [1, 2]
    got = sorted((r.grp, r.id, r.row) for r in top_n_per_group(df, ["grp"], order, 2).collect())
    assert got == [("g", 1, 1), ("g", 2, 2), ("h", 4, 1)]


def test_explode_list_keeps_items_verbatim(spark):
    df = spark.createDataFrame([(1, "A, B,,C"), (2, None)], "id bigint, l string")
    assert [r.item for r in explode_list(df, "l", "item").collect()] == ["A", " B", "", "C"]


def test_left_join_from_small_equals_a_left_join(spark):
    small = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k int, name string")
    large = spark.createDataFrame([(1, 10), (1, 11), (3, 12), (None, 13)], "k int, v int")
    found = left_join_from_small(small, large, "k").select("k", "name", "v")
    assert sorted(map(str, found.collect())) == sorted(map(str, small.join(large, "k", "left").collect()))


def test_small_files_are_written_by_several_tasks_one_for_each_partition(spark, tmp_path):
    write_partitions(spark.range(40).selectExpr("id % 20 as k", "id"), str(tmp_path / "landed"), ["k"], fmt="csv", one_file_per_partition=True)
    files = list((tmp_path / "landed").rglob("part-*"))
    assert len(files) == len({f.parent for f in files}) == 20
    assert len({re.match(r"part-(\d+)", f.name)[1] for f in files}) > 1


def test_nested_minutes_are_written_by_several_tasks(spark, tmp_path):
    # Made-up responses, one a minute.
    polls = spark.range(20).selectExpr("'v' as venue", "timestamp_seconds(id * 60) as fetched_at", "200 as status", """'[{"a":{"b":1.10}}]' as body""")
    land_nested(nested_records(polls), str(tmp_path / "nested"))
    files = list((tmp_path / "nested").rglob("part-*"))
    assert len(files) == len({f.parent for f in files}) == 20
    assert len({re.match(r"part-(\d+)", f.name)[1] for f in files}) > 1
