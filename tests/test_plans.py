"""Physical plans: no Python in the hot path, filters at the scan, one shuffle of the order lines."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from quire.plans import quality, reports, sales


@pytest.fixture(scope="module")
def sf_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def _count(text: str, needle: str) -> int:
    return text.count(needle)


JOBS = [
    sales.revenue_by_title, sales.sales_kpis, sales.genre_year_matrix, sales.order_summary,
    reports.genre_dense_rank, reports.client_order_summary, reports.top_books_per_genre,
    reports.order_lines, quality.check_unique, quality.data_quality_summary,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation_in_plans(spark, sf_dir, job):
    text = _plan(job(spark, sf_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text


def test_date_bounds_reach_the_orders_scan(spark, sf_dir):
    df = sales.revenue_by_month(spark, sf_dir, date_from=dt.date(2024, 1, 1), date_to=dt.date(2024, 6, 30))
    text = _plan(df)
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters") and "OrderDate" in line]
    assert pushed and "GreaterThanOrEqual(OrderDate,2024-01-01)" in pushed[0]
    assert "LessThanOrEqual(OrderDate,2024-06-30)" in pushed[0]


def test_scans_read_only_the_columns_they_need(spark, sf_dir):
    text = _plan(reports.title_lengths(spark, sf_dir))
    assert "ReadSchema: struct<BookID:bigint,Title:string>" in text


def test_order_lines_are_shuffled_once_for_per_order_work(spark, sf_dir):
    df = sales.sales_kpis(spark, sf_dir)
    df.collect()
    # The plan adaptive execution finally ran.
    final = df._jdf.queryExecution().executedPlan().executedPlan().toString()
    # One hash exchange of the lines by OrderID; the only other exchange gathers one row of totals.
    assert _count(final, "Exchange hashpartitioning(") == 1
    assert _count(final, "Exchange hashpartitioning(OrderID") == 1


def test_date_partitioned_fact_prunes_days(spark, data_dir, tmp_path):
    from quire.sources.store import TableStore

    fact = sales.build_sales_fact(
        spark, os.path.join(data_dir, "sf0.001"), store=TableStore(spark, str(tmp_path / "s")), partition_by_date=True
    )
    text = _plan(fact.where("OrderDate = DATE'2024-03-01'"))
    scan = [line for line in text.splitlines() if line.startswith("PartitionFilters")]
    assert scan and "OrderDate" in scan[0] and "2024-03-01" in scan[0]
