"""Approximate figures stay within their error budgets against exact computations."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quire.functions.dates import year_month
from quire.plans import approx
from quire.sources.tables import Tables


@pytest.fixture(scope="module")
def sf_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_distinct_clients_per_month_within_five_percent(spark, sf_dir):
    got = {r.YearMonth: r.clients for r in approx.approx_distinct_clients_by_month(spark, sf_dir).collect()}
    orders = Tables(spark, sf_dir).book_orders.where(F.col("OrderDate").isNotNull())
    exact = {
        r.YearMonth: r.n
        for r in orders.groupBy(year_month("OrderDate").alias("YearMonth")).agg(F.count_distinct("ClientName").alias("n")).collect()
    }
    assert got.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, month


def test_order_value_quantiles_within_one_percent_of_rank(spark, sf_dir):
    got = {r.q: r.value for r in approx.approx_order_value_quantiles(spark, sf_dir).collect()}
    values = sorted(float(r.value) for r in approx.order_values(Tables(spark, sf_dir)).collect())
    n = len(values)
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        lo = sum(1 for x in values if x < v)
        hi = sum(1 for x in values if x <= v)
        # Some rank of the returned value lies within 0.01 * n of q * n.
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, q


def test_book_reach_is_exact(spark, sf_dir):
    t = Tables(spark, sf_dir)
    got = {r.BookID: r.clients for r in approx.approx_book_reach(spark, sf_dir).collect()}
    pairs = t.order_item.join(t.book_orders, "OrderID").select("BookID", "ClientName").distinct()
    exact = {r.BookID: r.n for r in pairs.groupBy("BookID").agg(F.count("ClientName").alias("n")).collect()}
    assert got == exact
