"""Sales analytics on the ten-row seed, plus edge cases of the sales fact."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from seed import seed_tables

from quire.plans import sales


@pytest.fixture(scope="module")
def seed_root(spark, tmp_path_factory):
    from quire.sources.tables import SPECS

    root = str(tmp_path_factory.mktemp("seed"))
    tables = seed_tables()
    for name, spec in SPECS.items():
        spark.createDataFrame(tables.get(name, []), spec.schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def test_revenue_by_month_matches_the_seed(spark, seed_root):
    rows = {r.YearMonth: r.Revenue for r in sales.revenue_by_month(spark, seed_root).collect()}
    assert rows == {
        "2025-01": D("267.70"), "2025-02": D("189.00"), "2025-03": D("354.00"),
        "2025-04": D("379.00"), "2025-05": D("365.80"),
    }


def test_revenue_by_genre_matches_the_seed(spark, seed_root):
    rows = {r.Genre: r.Revenue for r in sales.revenue_by_genre(spark, seed_root).collect()}
    assert rows == {
        "Technology": D("446.00"), "Sci-Fi": D("315.00"), "Навчальна": D("307.20"), "Travel": D("216.00"),
        "Fiction": D("149.50"), "Non-Fiction": D("64.00"), "Business": D("57.80"),
    }


def test_kpis_match_the_seed(spark, seed_root):
    kpis = {r.metric: r.value for r in sales.sales_kpis(spark, seed_root).collect()}
    assert kpis["total_orders"] == 10
    assert kpis["total_units"] == 35
    assert kpis["total_revenue"] == pytest.approx(1555.5, rel=1e-12)
    assert kpis["avg_order_value"] == pytest.approx(155.55, rel=1e-12)


def test_kpis_of_an_empty_range_are_zero(spark, seed_root):
    kpis = {r.metric: r.value for r in sales.sales_kpis(spark, seed_root, dt.date(2030, 1, 1), dt.date(2030, 2, 1)).collect()}
    assert kpis == {"total_orders": 0.0, "total_units": 0.0, "total_revenue": 0.0, "avg_order_value": 0.0}


def test_pareto_curve_matches_the_seed(spark, seed_root):
    curve = sales.title_pareto(spark, seed_root).collect()
    order = sorted(curve, key=lambda r: r.CumulativeRevenue)
    assert [r.Title for r in order] == [f"Book {i}" if i != 2 else "Кобзар" for i in (8, 10, 5, 1, 4, 6, 2, 7, 9, 3)]
    assert [float(r.CumulativeRevenue) for r in order] == [
        315.0, 623.0, 839.0, 988.7, 1138.2, 1276.2, 1394.2, 1458.2, 1516.0, 1555.5
    ]
    assert order[0].CumulativePercent == pytest.approx(20.25072324011572, rel=1e-12)
    assert order[-1].CumulativePercent == pytest.approx(100.0)


def test_pareto_leaders_stop_at_the_first_title_reaching_the_cutoff(spark, seed_root):
    leaders = sales.pareto_leaders(spark, seed_root, cutoff=80).collect()
    assert sorted(r.Title for r in leaders) == sorted(f"Book {i}" for i in (8, 10, 5, 1, 4, 6))


def test_genre_year_matrix_fills_empty_cells_with_zero(spark, seed_root):
    cells = sales.genre_year_matrix(spark, seed_root).collect()
    assert len(cells) == 7 * 7
    nonzero = {(r.Genre, r.PublishYear): r.Revenue for r in cells if r.Revenue != 0}
    assert len(nonzero) == 10
    assert nonzero[("Sci-Fi", 2019)] == D("315.00")


def test_fact_keeps_unknown_books_and_orders_and_drops_exact_repeats(spark, make_root):
    root = make_root(
        books=[(1, "A", "G", "isbn-1", 2020)],
        book_orders=[(1, dt.date(2024, 1, 1), "Shop", "Canceled")],
        order_item=[
            (1, 1, 1, 2, D("10.00")),
            (1, 1, 1, 2, D("10.00")),  # exact repeat: counts once
            (2, 1, 1, 2, D("10.00")),  # loaded twice under a new key: stays
            (3, 9, 7, 1, D("5.00")),  # unknown order and book
            (4, 1, 1, None, D("1.00")),
        ],
    )
    fact = {r.OrderItemID: r for r in sales.build_sales_fact(spark, root).collect()}
    assert sorted(fact) == [1, 2, 3, 4]
    assert fact[3].Title is None and fact[3].OrderDate is None and fact[3].Revenue == D("5.00")
    assert fact[4].Revenue is None
    assert fact[1].Status == "Canceled"
    titles = {r.Title: r.Revenue for r in sales.revenue_by_title(spark, root).collect()}
    assert titles == {"A": D("40.00")}


def test_date_bounds_drop_lines_without_a_date(spark, make_root):
    root = make_root(
        books=[(1, "A", None, "i", None)],
        book_orders=[(1, dt.date(2024, 1, 1), "x", "New"), (2, None, "y", "New")],
        order_item=[(1, 1, 1, 1, D("1.00")), (2, 2, 1, 1, D("2.00")), (3, 3, 1, 1, D("4.00"))],
    )
    unbounded = sales.sales_extent(spark, root).first()
    assert unbounded.line_count == 3
    bounded = sales.sales_extent(spark, root, date_from=dt.date(2023, 1, 1)).first()
    assert bounded.line_count == 1 and bounded.first_date == dt.date(2024, 1, 1)
    assert sales.revenue_by_genre(spark, root).count() == 0


def test_export_with_bounds_counts_the_same_rows_as_each_report(spark, data_dir, tmp_path):
    import os

    root = os.path.join(data_dir, "sf0.001")
    lo, hi = dt.date(2023, 1, 1), dt.date(2024, 6, 30)
    counts = {r.report: r.row_count for r in sales.export_sales_reports(spark, root, str(tmp_path / "x"), lo, hi).collect()}
    assert counts["revenue_by_title"] == sales.revenue_by_title(spark, root, lo, hi).count()
    assert counts["revenue_by_date"] == sales.revenue_by_date(spark, root, lo, hi).count()
    assert counts["genre_year_matrix"] == sales.genre_year_matrix(spark, root, lo, hi).count()
    assert counts["title_pareto"] == counts["revenue_by_title"]


def test_fact_partitioned_by_date_holds_the_same_rows(spark, seed_root, tmp_path):
    from quire.sources.store import TableStore

    flat = sales.build_sales_fact(spark, seed_root, store=TableStore(spark, str(tmp_path / "a")))
    by_day = sales.build_sales_fact(spark, seed_root, store=TableStore(spark, str(tmp_path / "b")), partition_by_date=True)
    assert by_day.columns == flat.columns
    assert sorted(tuple(r) for r in by_day.collect()) == sorted(tuple(r) for r in flat.collect())
    pruned = by_day.where("OrderDate = DATE'2025-04-22'")
    assert pruned.count() == 1
