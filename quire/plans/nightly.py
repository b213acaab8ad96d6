"""The nightly run: order changes, staged order lines and monthly figures in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.dates import year_month
from quire.functions.money import line_value, money_sum_or_zero
from quire.operators.changes import delete_children
from quire.plans.changes import (
    LINE_COLUMNS,
    change_outcomes,
    classify_changes,
    merge_changes,
    next_key,
    number_requests,
    resolve_line_requests,
)
from quire.plans.lines import distinct_lines
from quire.sources.store import TableStore, default_store
from quire.sources.tables import Tables


def monthly_figures(t: Tables) -> DataFrame:
    """Orders, lines, units and revenue per month of order date."""
    per_order = distinct_lines(t).withColumn("Revenue", line_value()).groupBy("OrderID").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("Quantity").alias("units"), F.sum("Revenue").alias("Revenue")
    )
    dated = per_order.join(t.book_orders.where(F.col("OrderDate").isNotNull()).select("OrderID", "OrderDate"), "OrderID")
    return dated.groupBy(year_month("OrderDate").alias("YearMonth")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"),
        F.coalesce(F.sum("units"), F.lit(0)).alias("units"), money_sum_or_zero("Revenue").alias("Revenue"),
    )


def nightly_refresh(spark: SparkSession, root: str | Tables, store: TableStore | None = None) -> DataFrame:
    """Merge the change feed, insert the staged lines, and write and return the monthly figures.

    Every run starts from the tables given and writes new snapshots of its
    results, so a rerun replaces them and applies nothing twice.
    """
    store = store or default_store(spark, "nightly_refresh", root)
    t = Tables.of(spark, root)
    changes = store.write_and_read("order_changes_classified", classify_changes(t.order_changes, t.book_orders))
    store.write("order_changes_ignored", changes.where(F.col("ignored")).drop("ignored"))
    outcomes = change_outcomes(changes.where(~F.col("ignored")))
    orders = store.write_and_read("book_orders", merge_changes(t.book_orders, outcomes))

    requests = store.write_and_read("line_requests_outcome", resolve_line_requests(t.line_requests, orders, t.books))
    store.write("line_requests_quarantine", requests.where(F.col("outcome") != "matched"))
    added = number_requests(requests.where(F.col("outcome") == "matched"), "OrderItemID", next_key(t.order_item, "OrderItemID"))
    deleted = outcomes.where(F.col("_deleted") == 1).select("OrderID")
    kept = delete_children(t.order_item, "OrderID", deleted).select(*LINE_COLUMNS)
    lines = store.write_and_read("order_item", kept.unionByName(added.select(*LINE_COLUMNS)))

    updated = Tables.from_frames(spark, {"order_item": lines, "book_orders": orders})
    return store.write_and_read("monthly_figures", monthly_figures(updated))
