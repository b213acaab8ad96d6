"""The order lines every sales figure starts from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from quire.sources.tables import Tables

# The most order lines dealt to one task on average: some 250 MB once they are compared with each other.
LINES_PER_TASK = 500_000


def dealt(df: DataFrame, lines: int, *keys: str) -> DataFrame:
    """Rows made from that many order lines, shuffled by ``keys`` into more tasks for more lines.

    Adaptive execution merges shuffle partitions by their compressed size,
    which for these narrow rows is a small part of the memory they take. So
    large inputs name their number of tasks.
    """
    if lines < LINES_PER_TASK:
        return df.repartition(*keys)
    fewest = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(lines // LINES_PER_TASK + 1, fewest), *keys)


def sums_per_book(lines: DataFrame, count: int, period: str, **sums: Column) -> DataFrame:
    """Order lines, ``count`` at most, summed per book and period, and left clustered by BookID.

    The period takes part in the first shuffle, so a bestseller's lines are
    dealt over many tasks; only its sums meet in one.
    """
    summed = dealt(lines, count, "BookID", period).groupBy("BookID", period)
    return dealt(summed.agg(*[total.alias(name) for name, total in sums.items()]), count, "BookID")


def distinct_lines(t: Tables) -> DataFrame:
    """Order lines with exact repeated rows kept once.

    Lines loaded twice under another OrderItemID stay. The one shuffle of the
    largest table is keyed by OrderID: it de-duplicates, and it also leaves
    the lines clustered the way per-order sums and the join to the orders
    need, so those run without another exchange. OrderID spreads evenly
    (an order has a handful of lines), unlike BookID, where the bestseller
    holds a tenth of all lines; per-book sums therefore aggregate map-side
    first and shuffle only partial sums.

    Tables known to be de-duplicated (the validated load's clean output) are
    used as they are; stored bucketed by OrderID, they need no shuffle at all
    for per-order work.
    """
    if t.deduplicated:
        return t.order_item
    return dealt(t.order_item, t.order_item.count(), "OrderID").distinct()
