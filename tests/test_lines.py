"""How order lines are dealt over tasks: more tasks for more lines, and the same results."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

from seed import seed_tables

from quire.plans import lines, patterns, reports, sales
from quire.sources.tables import Tables


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_more_lines_take_more_tasks(spark, monkeypatch):
    items = spark.range(4_000).selectExpr(
        "id as OrderItemID", "id as OrderID", "id % 7 as BookID", "1 as Quantity", "cast(2 as decimal(10,2)) as UnitPrice"
    )
    monkeypatch.setattr(lines, "LINES_PER_TASK", 100)
    distinct = lines.distinct_lines(Tables.from_frames(spark, {"order_item": items}))
    sizes = distinct.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert sum(sizes) == 4_000
    assert max(sizes) < 200


def test_results_do_not_depend_on_the_tasks(spark, make_root, monkeypatch):
    tables = seed_tables()
    # Made up: repeated lines, and two books that share two orders.
    tables["order_item"] += tables["order_item"][:3] + [(20 + i, i, 3 - i, 1, Decimal("5.00")) for i in (1, 2)]
    root = make_root(**tables)
    jobs = [
        reports.author_royalty_base, reports.book_sales, sales.genre_monthly_share,
        patterns.books_bought_together, patterns.forecast_genre_units,
    ]
    few = [_rows(job(spark, root)) for job in jobs]
    monkeypatch.setattr(lines, "LINES_PER_TASK", 1)
    assert [_rows(job(spark, root)) for job in jobs] == few
    assert all(few)
