"""Approximate trend figures that stay cheap at any scale.

Distinct clients per month use a HyperLogLog++ sketch per month (months are
few, so the sketch buffers stay small). Order-value quantiles use Spark's
percentile sketch with a rank error of at most 1/accuracy. Distinct clients
per book are counted exactly in two shuffled stages (distinct pairs, then a
count per book): with one group per book, a dense sketch per group and task
would move more bytes than the distinct pairs themselves, and small counts
come out exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.dates import year_month
from quire.functions.money import line_value
from quire.plans.lines import distinct_lines
from quire.sources.tables import Tables

# Relative standard deviation of the distinct-count sketch: well inside a
# 5% error budget.
DISTINCT_RSD = 0.01
# Percentile sketch accuracy: rank error at most 1/10000 of the values.
QUANTILE_ACCURACY = 10_000
ORDER_VALUE_QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_clients_by_month(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Estimated distinct client names (compared exactly) ordering in each month."""
    o = Tables.of(spark, root).book_orders.where(F.col("OrderDate").isNotNull())
    return o.groupBy(year_month("OrderDate").alias("YearMonth")).agg(
        F.approx_count_distinct("ClientName", DISTINCT_RSD).cast("bigint").alias("clients")
    )


def order_values(t: Tables) -> DataFrame:
    """Per OrderID in the lines: the exact value of its distinct lines; NULL values left out."""
    lines = distinct_lines(t).withColumn("_v", line_value())
    return lines.groupBy("OrderID").agg(F.sum("_v").alias("value")).where(F.col("value").isNotNull())


def approx_order_value_quantiles(
    spark: SparkSession, root: str | Tables, quantiles: tuple[float, ...] = ORDER_VALUE_QUANTILES
) -> DataFrame:
    """Approximate median and upper quantiles of order value."""
    values = order_values(Tables.of(spark, root))
    sketch = values.agg(
        F.percentile_approx(F.col("value").cast("double"), list(quantiles), QUANTILE_ACCURACY).alias("qs")
    )
    return sketch.select(
        F.posexplode(F.col("qs")).alias("i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("i") + 1).alias("q"),
        F.col("value").cast("double"),
    )


def approx_book_reach(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Distinct client names (compared exactly) who bought each book."""
    t = Tables.of(spark, root)
    pairs = t.order_item.select("OrderID", "BookID").join(
        t.book_orders.select("OrderID", "ClientName"), "OrderID", "inner"
    )
    return (
        pairs.select("BookID", "ClientName")
        .distinct()
        .groupBy("BookID")
        .agg(F.count("ClientName").alias("clients"))
    )


# SQL for DuckDB stating the exact per-book reach.
BOOK_REACH_SQL = """
SELECT oi.BookID, COUNT(DISTINCT o.ClientName) AS clients
FROM order_item oi JOIN book_orders o ON o.OrderID = oi.OrderID
GROUP BY oi.BookID
"""
