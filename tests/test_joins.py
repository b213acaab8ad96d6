"""Joins on uneven keys: the rows of a plain join, spread over all tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from quire.operators.lookup import resolve
from quire.operators.paging import page


@pytest.fixture
def plain_shuffles(spark):
    """Without adaptive execution or broadcasts, a join shows how its rows are dealt."""
    names = ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")
    before = [spark.conf.get(n) for n in names]
    for name, value in zip(names, ("false", "-1"), strict=True):
        spark.conf.set(name, value)
    yield
    for name, value in zip(names, before, strict=True):
        spark.conf.set(name, value)


def _largest_share(df):
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    return max(sizes) / sum(sizes)


def test_a_lookup_meets_one_row_per_key(spark):
    staged = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, None)], "r int, k string")
    parent = spark.createDataFrame([(10, "a"), (20, "b"), (21, "b"), (30, None)], "pid int, code string")
    found = resolve(staged, parent, "pid", [(F.col("k"), F.col("code"))], "p").orderBy("r").collect()
    assert [(r.r, r.p_matches, r.p_id) for r in found] == [(1, 1, 10), (2, 2, None), (3, 0, None), (4, 0, None)]


def test_a_distant_page_equals_the_plain_one(spark, monkeypatch):
    df = spark.range(3000).selectExpr("id * 7919 % 3000 AS id", "cast(id % 5 as string) AS g").repartition(6)
    near = [page(df, ["g", "id"], at, 40).collect() for at in (0, 777, 2990)]
    monkeypatch.setattr("quire.operators.paging.NEAR", 0)
    assert [page(df, ["g", "id"], at, 40).collect() for at in (0, 777, 2990)] == near


def test_reference_check_shuffles_no_line(spark, make_root):
    from quire.operators.integrity import foreign_keys
    from quire.sources.tables import ORDER_ITEM, Tables

    lines = [(i, i % 3, 1 if i % 9 else 77, 1, None) for i in range(60)]
    t = Tables(spark, make_root(order_item=lines, books=[(1, "T", None, "i", 2020)], book_orders=[(0, None, "C", None), (1, None, "C", None)]))
    found = foreign_keys(t.order_item, ORDER_ITEM, {"books": t.books, "book_orders": t.book_orders})
    got = {(r.row_key, r.column_name) for r in found.collect()}
    assert got == {(str(i), "BookID") for i in range(0, 60, 9)} | {(str(i), "OrderID") for i in range(2, 60, 3)}
    # The one shuffle left removes repeated findings.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "hashpartitioning(BookID" not in plan
