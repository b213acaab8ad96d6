"""Returning clients, forecasts, display figures, table pages, the wide cross-tab and the nightly run."""

from __future__ import annotations

import csv
import datetime as dt
import glob
from decimal import Decimal

from quire.plans import nightly, patterns, reports, sales
from quire.session import work_dir
from quire.sources.store import TableStore
from quire.sources.tables import SPECS, Tables


def _tables(spark, **rows) -> Tables:
    """A table set with the given rows; tables not named are empty."""
    return Tables.from_frames(spark, {name: spark.createDataFrame(rows.get(name, []), spec.schema) for name, spec in SPECS.items()})


def _book(key, genre="Poetry", year=2020):
    return (key, f"Title {key}", genre, f"isbn-{key}", year)


def test_forecast_follows_the_season(spark):
    # Made-up sales: ten copies a month, but a hundred each December, for four years.
    months = [dt.date(2020 + m // 12, m % 12 + 1, 5) for m in range(48)]
    orders = [(i, day, "Client", "New") for i, day in enumerate(months)]
    lines = [(i, i, 1, 100 if day.month == 12 else 10, Decimal("1.00")) for i, day in enumerate(months)]
    t = _tables(spark, books=[_book(1)], book_orders=orders, order_item=lines)
    rows = {r["YearMonth"]: r for r in patterns.forecast_genre_units(spark, t).collect()}
    assert sorted(rows) == [f"{year}-{month:02d}" for year in (2023, 2024) for month in range(1, 13)]
    for label, row in rows.items():
        assert abs(row["forecast"] - (100 if label.endswith("12") else 10)) < 1e-6
        assert (row["actual"] is None) == label.startswith("2024")


def test_empty_tables_give_empty_patterns(spark):
    t = _tables(spark)
    for job in (
        patterns.client_retention, patterns.order_status_history, patterns.books_bought_together,
        patterns.find_rerun_duplicates, patterns.forecast_genre_units, nightly.nightly_refresh, sales.export_genre_year_table,
    ):
        assert job(spark, t).collect() == []
    assert [r["display"] for r in sales.sales_kpi_cards(spark, t).collect()] == ["0", "0", "0.00", "0.00"]


def test_cards_show_large_money_exactly(spark):
    lines = [(i, i % 3, 1, 2_000_000_000, Decimal("99999999.99")) for i in range(9)]
    cards = {r["label"]: r["display"] for r in sales.sales_kpi_cards(spark, _tables(spark, order_item=lines)).collect()}
    revenue = 9 * 2_000_000_000 * Decimal("99999999.99")
    assert cards["Продано одиниць"] == "18000000000"
    assert cards["Загальна виручка, CHF"] == f"{revenue:,.2f}"
    assert cards["Середній чек, CHF"] == f"{revenue / 3:,.2f}"


def test_pages_give_every_row_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    whole = reports.table_page(spark, root, "author_book", limit=10**6).collect()
    pages = [reports.table_page(spark, root, "author_book", offset, 37).collect() for offset in range(0, len(whole) + 37, 37)]
    assert [row for page in pages for row in page] == whole
    assert len(whole) == Tables.of(spark, root).author_book.count()


def test_cross_tab_file_has_a_column_per_year(spark, tmp_path):
    books = [_book(1, 'Say "hi", all', 2001), _book(2, "Poetry", 1999)]
    lines = [(1, 1, 1, 3, Decimal("5000000.50")), (2, 1, 2, 1, Decimal("2.00"))]
    out = str(tmp_path / "wide")
    rows = sales.export_genre_year_table(spark, _tables(spark, books=books, order_item=lines), out).collect()
    (part,) = glob.glob(f"{out}/part-*.csv")
    with open(part, encoding="utf-8", newline="") as file:
        header, *written = csv.reader(file)
    assert header == ["Genre", "1999", "2001"]
    assert sorted(written) == [["Poetry", "2.00", "0.00"], ['Say "hi", all', "0.00", "15000001.50"]]
    assert {r["Genre"]: [str(v) for v in r["Revenues"]] for r in rows} == {g: values for g, *values in written}


def test_nightly_run_twice_gives_the_same(spark):
    day, moment = dt.date(2024, 3, 1), dt.datetime(2024, 3, 2)
    t = _tables(
        spark,
        books=[_book(1)],
        book_orders=[(1, day, "Kept", "New"), (2, day, "Gone", "New")],
        order_item=[(1, 1, 1, 2, Decimal("3.00")), (2, 2, 1, 9, Decimal("3.00"))],
        order_changes=[(1, 2, "delete", None, moment, moment), (2, 7, "delete", None, moment, moment)],
        line_requests=[(1, "kept", day, "isbn-1", 5, Decimal("1.00"), moment), (2, "gone", day, "isbn-1", 5, Decimal("1.00"), moment)],
    )
    store = TableStore(spark, work_dir(spark, "nightly"))
    for _ in range(2):
        assert [tuple(r) for r in nightly.nightly_refresh(spark, t, store).collect()] == [("2024-03", 1, 2, 7, Decimal("11.00"))]
        assert sorted(r["OrderItemID"] for r in store.read("order_item").collect()) == [1, 3]
        assert [r["RequestID"] for r in store.read("line_requests_quarantine").collect()] == [2]
        assert [r["ChangeID"] for r in store.read("order_changes_ignored").collect()] == [2]
