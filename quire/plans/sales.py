"""Sales analytics over order lines: the fact table, trends, KPIs, Pareto, cross-tab.

Every report starts from the distinct order lines (an exact repeated
``order_item`` row counts once). Measures are summed per order or per book
before the lines meet the order and book dimensions, so the large table is
shuffled once for de-duplication and then only pre-aggregated rows move.
Revenue is Quantity * UnitPrice in exact decimals; canceled orders count.

Each public job takes ``(spark, root)`` where ``root`` is a folder of the
publisher's Parquet exports (or a ``Tables`` set), plus optional
parameters, and returns a DataFrame. The ``*_frame`` functions take
already-loaded tables.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.dates import DateLike, within_dates, year_month
from quire.functions.money import MONEY_SUM, RUNNING_SUM, format_money, line_value, money_sum_or_zero, share
from quire.operators.joins import hot_keys, spread_join
from quire.operators.ordering import running_sum
from quire.operators.reshape import metric_rows, pivot_long
from quire.plans.lines import distinct_lines, sums_per_book
from quire.session import ensure_checkpoint_dir, work_dir
from quire.sources.csv import write_csv, write_labelled_csv
from quire.sources.store import TableStore, default_store
from quire.sources.tables import Tables

ORDER_COLUMNS = ["OrderDate", "ClientName", "Status"]
BOOK_COLUMNS = ["Title", "Genre", "ISBN", "PublishYear"]
FACT_COLUMNS = [
    "OrderItemID", "OrderID", "BookID", "Quantity", "UnitPrice",
    *ORDER_COLUMNS, *BOOK_COLUMNS, "Revenue",
]


def _bounded(date_from: DateLike, date_to: DateLike) -> bool:
    return date_from is not None or date_to is not None


def dated_lines(t: Tables, date_from: DateLike = None, date_to: DateLike = None, with_order: bool = False) -> DataFrame:
    """Distinct lines with their value, narrowed to an optional order-date range.

    Without bounds and without ``with_order`` no order is looked up, since
    lines of missing orders count in unfiltered reports. With bounds the
    order date is needed, and lines of missing orders (NULL date) drop out.
    """
    lines = distinct_lines(t).withColumn("Revenue", line_value())
    if not (with_order or _bounded(date_from, date_to)):
        return lines
    orders = t.book_orders.select("OrderID", *ORDER_COLUMNS)
    how = "inner" if _bounded(date_from, date_to) else "left"
    return within_dates(lines.join(orders, "OrderID", how), "OrderDate", date_from, date_to)


def sales_fact_frame(t: Tables) -> DataFrame:
    """Every distinct order line with its order, its book and its revenue.

    Left joins keep lines whose order or book is missing, with NULL
    attributes. Orders are unique per OrderID and books per BookID, so each
    line appears once.
    """
    lines = distinct_lines(t)
    orders = t.book_orders.select("OrderID", *ORDER_COLUMNS)
    books = t.books.select("BookID", *BOOK_COLUMNS)
    # Lines of a bestseller are dealt over all tasks.
    fact = spread_join(lines.join(orders, "OrderID", "left"), books, "BookID", hot_keys(t.order_item, "BookID"), "left")
    return fact.withColumn("Revenue", line_value()).select(*FACT_COLUMNS)


def build_sales_fact(
    spark: SparkSession, root: str | Tables, store: TableStore | None = None, partition_by_date: bool = False
) -> DataFrame:
    """Write the sales fact as a table snapshot and return the written rows.

    With ``partition_by_date`` the snapshot is laid out in one folder per
    OrderDate, so date-bounded readers prune to the days they need; use it
    when a day holds at least tens of megabytes of lines.
    """
    store = store or default_store(spark, "build_sales_fact", root)
    fact = sales_fact_frame(Tables.of(spark, root))
    if not partition_by_date:
        return store.write_and_read("sales_fact", fact)
    path = store.write("sales_fact", fact.repartition("OrderDate"), partition_by=["OrderDate"])
    return spark.read.parquet(path).select(*FACT_COLUMNS)


# --- revenue by one dimension -------------------------------------------------

def _revenue_per_book(lines: DataFrame) -> DataFrame:
    return lines.groupBy("BookID").agg(F.sum("Revenue").alias("Revenue"))


def revenue_by_title_frame(t: Tables, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    """Revenue per exact Title; books sharing a title merge; unknown books drop."""
    per_book = _revenue_per_book(dated_lines(t, date_from, date_to))
    titled = per_book.join(t.books.select("BookID", "Title"), "BookID", "inner")
    return titled.groupBy("Title").agg(money_sum_or_zero("Revenue").alias("Revenue"))


def revenue_by_title(spark: SparkSession, root: str | Tables, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    """Sales revenue per title, for an optional order-date range."""
    return revenue_by_title_frame(Tables.of(spark, root), date_from, date_to)


def revenue_by_date_frame(t: Tables, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    lines = distinct_lines(t).withColumn("Revenue", line_value())
    per_order = lines.groupBy("OrderID").agg(F.sum("Revenue").alias("Revenue"))
    dated = per_order.join(t.book_orders.select("OrderID", "OrderDate"), "OrderID", "inner")
    dated = within_dates(dated, "OrderDate", date_from, date_to).where(F.col("OrderDate").isNotNull())
    return dated.groupBy("OrderDate").agg(money_sum_or_zero("Revenue").alias("Revenue"))


def revenue_by_date(spark: SparkSession, root: str | Tables, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    """Daily sales revenue; days without lines are absent."""
    return revenue_by_date_frame(Tables.of(spark, root), date_from, date_to)


def revenue_by_month_frame(t: Tables, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    daily = revenue_by_date_frame(t, date_from, date_to)
    return daily.groupBy(year_month("OrderDate").alias("YearMonth")).agg(
        money_sum_or_zero("Revenue").alias("Revenue")
    )


def revenue_by_month(spark: SparkSession, root: str | Tables, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    """Monthly sales revenue as 'yyyy-MM' labels; months without lines are absent."""
    return revenue_by_month_frame(Tables.of(spark, root), date_from, date_to)


def revenue_by_genre_frame(t: Tables, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    per_book = _revenue_per_book(dated_lines(t, date_from, date_to))
    genred = per_book.join(t.books.select("BookID", "Genre"), "BookID", "inner").where(F.col("Genre").isNotNull())
    return genred.groupBy("Genre").agg(money_sum_or_zero("Revenue").alias("Revenue"))


def revenue_by_genre(spark: SparkSession, root: str | Tables, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    """Sales revenue per exact genre spelling; NULL genres are left out."""
    return revenue_by_genre_frame(Tables.of(spark, root), date_from, date_to)


# --- KPIs, order rollup, extent ----------------------------------------------

def _per_order(t: Tables, date_from: DateLike, date_to: DateLike) -> DataFrame:
    lines = dated_lines(t, date_from, date_to)
    return lines.groupBy("OrderID").agg(
        F.count(F.lit(1)).alias("Lines"),
        F.sum("Quantity").alias("Units"),
        F.sum("Revenue").alias("Revenue"),
    )


def _sales_totals(t: Tables, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    """One row with the exact number of orders, units sold and revenue."""
    return _per_order(t, date_from, date_to).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("Units"), F.lit(0)).alias("units"),
        money_sum_or_zero("Revenue").alias("revenue"),
    )


def sales_kpis_frame(t: Tables, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    avg = F.coalesce(F.try_divide(F.col("revenue").cast("double"), F.col("orders").cast("double")), F.lit(0.0))
    return metric_rows(
        _sales_totals(t, date_from, date_to),
        {
            "total_orders": F.col("orders"),
            "total_units": F.col("units"),
            "total_revenue": F.col("revenue"),
            "avg_order_value": avg,
        },
    )


def sales_kpis(spark: SparkSession, root: str | Tables, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    """Orders, units, revenue and mean order value as (metric, value) rows."""
    return sales_kpis_frame(Tables.of(spark, root), date_from, date_to)


def sales_kpi_cards(spark: SparkSession, root: str | Tables, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    """The headline figures as labelled text for the dashboard's cards, money exact to the cent."""
    average = F.coalesce(F.round(F.try_divide("revenue", F.col("orders").cast("decimal(20,0)")), 2), F.lit(0))
    cards = {
        "Кількість замовлень": F.col("orders").cast("string"),
        "Продано одиниць": F.col("units").cast("string"),
        "Загальна виручка, CHF": format_money("revenue"),
        "Середній чек, CHF": format_money(average),
    }
    totals = _sales_totals(Tables.of(spark, root), date_from, date_to)
    return totals.select(*[text.alias(label) for label, text in cards.items()]).unpivot([], list(cards), "label", "display")


def order_summary_frame(t: Tables, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    per_order = _per_order(t, date_from, date_to)
    orders = t.book_orders.select("OrderID", "OrderDate", F.col("ClientName").alias("Client"))
    joined = per_order.join(orders, "OrderID", "left")
    if _bounded(date_from, date_to):
        # The lines were already narrowed through an inner join with orders.
        joined = joined.where(F.col("OrderDate").isNotNull())
    return joined.select(
        "OrderID", "OrderDate", "Client",
        F.col("Lines").cast("bigint").alias("Lines"),
        F.coalesce(F.col("Units"), F.lit(0)).cast("bigint").alias("Units"),
        F.coalesce(F.col("Revenue"), F.lit(0)).cast(MONEY_SUM).alias("Revenue"),
    )


def order_summary(spark: SparkSession, root: str | Tables, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    """Per-order lines, units and revenue with the order's date and client."""
    return order_summary_frame(Tables.of(spark, root), date_from, date_to)


def sales_extent_frame(t: Tables, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    per_order = _per_order(t, date_from, date_to)
    dated = per_order.join(t.book_orders.select("OrderID", "OrderDate"), "OrderID", "left")
    return dated.agg(
        F.coalesce(F.sum("Lines"), F.lit(0)).cast("bigint").alias("line_count"),
        F.min("OrderDate").alias("first_date"),
        F.max("OrderDate").alias("last_date"),
    )


def sales_extent(spark: SparkSession, root: str | Tables, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    """Number of lines and first and last order date after the date filter."""
    return sales_extent_frame(Tables.of(spark, root), date_from, date_to)


def table_shapes(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Rows (repeats included) and columns of the three tables the analysis loads."""
    t = Tables.of(spark, root)
    parts = [
        t[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(t[name].columns)).alias("column_count")
        )
        for name in ("books", "book_orders", "order_item")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --- Pareto --------------------------------------------------------------------

def _materialize(df: DataFrame) -> DataFrame:
    """Write a small intermediate to the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def pareto_frame(titles: DataFrame) -> tuple[DataFrame, Decimal]:
    """Cumulative revenue and share of the total along titles by revenue.

    ``titles`` holds one row per Title with Revenue. Returns the curve and
    the total. Titles are ordered by Revenue descending, then Title in binary
    order, and accumulated in that row order.
    """
    titles = _materialize(titles)
    total = titles.agg(F.sum("Revenue")).first()[0] or Decimal("0.00")
    curve = running_sum(titles, "Revenue", [("Revenue", False), ("Title", True)], "CumulativeRevenue")
    return (
        curve.select(
            "Title",
            F.col("Revenue").cast(MONEY_SUM).alias("Revenue"),
            F.col("CumulativeRevenue").cast(RUNNING_SUM).alias("CumulativeRevenue"),
            share("CumulativeRevenue", F.lit(total), 100.0).alias("CumulativePercent"),
        ),
        total,
    )


def title_pareto(spark: SparkSession, root: str | Tables, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    """Pareto curve of titles: revenue, cumulative revenue and cumulative percent."""
    curve, _ = pareto_frame(revenue_by_title_frame(Tables.of(spark, root), date_from, date_to))
    return curve


def pareto_leaders(
    spark: SparkSession, root: str | Tables, cutoff: float | Decimal = 80, date_from: DateLike = None, date_to: DateLike = None
) -> DataFrame:
    """Titles of the Pareto curve up to and including the first that reaches ``cutoff`` percent."""
    curve, total = pareto_frame(revenue_by_title_frame(Tables.of(spark, root), date_from, date_to))
    limit = Decimal(str(cutoff)) * total
    before = (F.col("CumulativeRevenue") - F.col("Revenue")) * F.lit(Decimal(100))
    return curve.where(F.lit(total > 0) & (before < F.lit(limit)))


# --- cross-tab and shares ------------------------------------------------------

def genre_year_matrix_frame(t: Tables, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    per_book = _revenue_per_book(dated_lines(t, date_from, date_to))
    books = t.books.select("BookID", "Genre", "PublishYear")
    cells = (
        per_book.join(books, "BookID", "inner")
        .where(F.col("Genre").isNotNull() & F.col("PublishYear").isNotNull())
        .groupBy("Genre", "PublishYear")
        .agg(F.sum("Revenue").alias("Revenue"))
    )
    # The cells (one row per genre and year) are read three times: for the
    # genres, for the years, and for the sums.
    cells = _materialize(cells)
    return pivot_long(cells, "Genre", "PublishYear", "Revenue").select(
        "Genre", F.col("PublishYear").cast("int"), F.col("Revenue").cast(MONEY_SUM)
    )


def genre_year_matrix(spark: SparkSession, root: str | Tables, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    """Revenue by genre and publication year for every pair of occurring values, empty cells 0."""
    return genre_year_matrix_frame(Tables.of(spark, root), date_from, date_to)


def monthly_running_revenue(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Monthly revenue with its running total since the first month."""
    months = revenue_by_month_frame(Tables.of(spark, root))
    # Months are bounded by the calendar (twelve a year), so one ordered
    # window over them stays small whatever the size of the data.
    w = Window.orderBy("YearMonth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select(
        "YearMonth", "Revenue", F.sum("Revenue").over(w).cast(RUNNING_SUM).alias("CumulativeRevenue")
    )


def genre_monthly_share(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Each genre's revenue per month and its share of the month's revenue."""
    t = Tables.of(spark, root)
    lines = dated_lines(t, with_order=True).where(F.col("OrderDate").isNotNull())
    monthly = lines.select("BookID", year_month("OrderDate").alias("YearMonth"), "Revenue")
    per_book_month = sums_per_book(monthly, t.order_item.count(), "YearMonth", Revenue=F.sum("Revenue"))
    with_genre = per_book_month.join(t.books.select("BookID", "Genre"), "BookID", "left")
    cells = with_genre.groupBy("YearMonth", "Genre").agg(money_sum_or_zero("Revenue").alias("Revenue"))
    months = cells.groupBy("YearMonth").agg(F.sum("Revenue").alias("_month_total"))
    return cells.join(months, "YearMonth").select(
        "YearMonth", "Genre", "Revenue", share("Revenue", "_month_total").alias("share")
    )


# --- status and monthly KPIs -----------------------------------------------------

def revenue_by_status(spark: SparkSession, root: str | Tables, date_from: DateLike = None, date_to: DateLike = None) -> DataFrame:
    """Orders, lines, units and revenue per stored order status.

    Revenue counts canceled orders too, so this split shows how much of it
    is canceled or still open. Statuses compare exactly; lines of missing
    orders and orders without a status fall in the NULL group.
    """
    per_order = _per_order(Tables.of(spark, root), date_from, date_to)
    with_status = per_order.join(Tables.of(spark, root).book_orders.select("OrderID", "Status"), "OrderID", "left")
    return with_status.groupBy("Status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("Lines").cast("bigint").alias("lines"),
        F.coalesce(F.sum("Units"), F.lit(0)).cast("bigint").alias("units"),
        money_sum_or_zero("Revenue").alias("revenue"),
    )


def monthly_order_kpis(spark: SparkSession, root: str | Tables) -> DataFrame:
    """The headline KPIs per calendar month of order date: orders, units, revenue, mean order value."""
    t = Tables.of(spark, root)
    per_order = _per_order(t, None, None).join(t.book_orders.select("OrderID", "OrderDate"), "OrderID", "inner")
    monthly = per_order.where(F.col("OrderDate").isNotNull()).groupBy(year_month("OrderDate").alias("YearMonth")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("Units"), F.lit(0)).cast("bigint").alias("units"),
        money_sum_or_zero("Revenue").alias("revenue"),
    )
    return monthly.withColumn("avg_order_value", share("revenue", "orders"))


# --- dashboard export ------------------------------------------------------------

DASHBOARD_REPORTS = (
    "revenue_by_title",
    "revenue_by_date",
    "revenue_by_month",
    "revenue_by_genre",
    "sales_kpis",
    "title_pareto",
    "genre_year_matrix",
)


def dashboard_frames(t: Tables, date_from: DateLike = None, date_to: DateLike = None) -> dict[str, DataFrame]:
    """The dashboard's reports over one date-filtered input.

    The distinct order lines are filtered once and materialized, so every
    report reads the same filtered lines (each percentage refers to the
    filtered total) and the de-duplication shuffle runs once, not once per
    report.
    """
    lines = distinct_lines(t)
    if _bounded(date_from, date_to):
        dated = within_dates(t.book_orders.select("OrderID", "OrderDate"), "OrderDate", date_from, date_to)
        lines = lines.join(dated.select("OrderID"), "OrderID", "left_semi")
    t = Tables.from_frames(
        t.spark, {"order_item": _materialize(lines), "book_orders": t.book_orders, "books": t.books}, deduplicated=True
    )
    titles = _materialize(revenue_by_title_frame(t))
    curve, _ = pareto_frame(titles)
    return {
        "revenue_by_title": titles,
        "revenue_by_date": revenue_by_date_frame(t),
        "revenue_by_month": revenue_by_month_frame(t),
        "revenue_by_genre": revenue_by_genre_frame(t),
        "sales_kpis": sales_kpis_frame(t),
        "title_pareto": curve,
        "genre_year_matrix": genre_year_matrix_frame(t),
    }


def export_sales_reports(
    spark: SparkSession,
    root: str | Tables,
    out: str | None = None,
    date_from: DateLike = None,
    date_to: DateLike = None,
) -> DataFrame:
    """Export each dashboard report as a CSV folder; return rows written per report."""
    out = (out or work_dir(spark, "sales-reports")).rstrip("/")
    counts = []
    for name, frame in dashboard_frames(Tables.of(spark, root), date_from, date_to).items():
        written = write_csv(frame, f"{out}/{name}")
        counts.append((name, written))
    return spark.createDataFrame(counts, "report string, row_count bigint")


def export_genre_year_table(
    spark: SparkSession, root: str | Tables, out: str | None = None, date_from: DateLike = None, date_to: DateLike = None
) -> DataFrame:
    """Export revenue as a CSV table with one line per genre and one column per publication year.

    Returns each line as its genre and the list of its values, in the order of the columns.
    """
    cells = genre_year_matrix_frame(Tables.of(spark, root), date_from, date_to)
    by_year = F.array_sort(F.collect_list(F.struct("PublishYear", "Revenue")))
    lines = _materialize(cells.groupBy("Genre").agg(by_year.alias("cells")))
    # Every line has the same years; they name the columns of the file.
    first = lines.select("cells.PublishYear").first()
    years = first[0] if first else []
    wide = lines.select("Genre", *[F.col("cells")[i]["Revenue"].alias(str(year)) for i, year in enumerate(years)])
    write_labelled_csv(wide.coalesce(1), "Genre", out or work_dir(spark, "genre-year-table"))
    return lines.select("Genre", F.col("cells.Revenue").alias("Revenues"))


# SQL for DuckDB stating what the unfiltered title Pareto curve returns.
TITLE_PARETO_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_item),
titles AS (
  SELECT b.Title, COALESCE(SUM(l.Quantity * l.UnitPrice), 0) AS Revenue
  FROM lines l JOIN books b ON l.BookID = b.BookID
  GROUP BY b.Title
)
SELECT Title, Revenue,
       SUM(Revenue) OVER (ORDER BY Revenue DESC, Title ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS CumulativeRevenue,
       100 * CAST(SUM(Revenue) OVER (ORDER BY Revenue DESC, Title ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         / NULLIF(CAST(SUM(Revenue) OVER () AS DOUBLE), 0) AS CumulativePercent
FROM titles
"""


# SQL for DuckDB stating what each unfiltered report returns, over the
# exported tables registered as views under their names.

SALES_FACT_SQL = """
SELECT l.OrderItemID, l.OrderID, l.BookID, l.Quantity, l.UnitPrice,
       o.OrderDate, o.ClientName, o.Status, b.Title, b.Genre, b.ISBN, b.PublishYear,
       l.Quantity * l.UnitPrice AS Revenue
FROM (SELECT DISTINCT * FROM order_item) l
LEFT JOIN book_orders o ON l.OrderID = o.OrderID
LEFT JOIN books b ON l.BookID = b.BookID
"""

REVENUE_BY_TITLE_SQL = """
SELECT b.Title, COALESCE(SUM(l.Quantity * l.UnitPrice), 0) AS Revenue
FROM (SELECT DISTINCT * FROM order_item) l JOIN books b ON l.BookID = b.BookID
GROUP BY b.Title
"""

REVENUE_BY_DATE_SQL = """
SELECT o.OrderDate, COALESCE(SUM(l.Quantity * l.UnitPrice), 0) AS Revenue
FROM (SELECT DISTINCT * FROM order_item) l JOIN book_orders o ON l.OrderID = o.OrderID
WHERE o.OrderDate IS NOT NULL
GROUP BY o.OrderDate
"""

REVENUE_BY_MONTH_SQL = """
SELECT strftime(o.OrderDate, '%Y-%m') AS YearMonth, COALESCE(SUM(l.Quantity * l.UnitPrice), 0) AS Revenue
FROM (SELECT DISTINCT * FROM order_item) l JOIN book_orders o ON l.OrderID = o.OrderID
WHERE o.OrderDate IS NOT NULL
GROUP BY 1
"""

REVENUE_BY_GENRE_SQL = """
SELECT b.Genre, COALESCE(SUM(l.Quantity * l.UnitPrice), 0) AS Revenue
FROM (SELECT DISTINCT * FROM order_item) l JOIN books b ON l.BookID = b.BookID
WHERE b.Genre IS NOT NULL
GROUP BY b.Genre
"""

SALES_KPIS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_item),
t AS (
  SELECT COUNT(DISTINCT OrderID) AS n, COALESCE(SUM(Quantity), 0) AS units,
         COALESCE(SUM(Quantity * UnitPrice), 0) AS revenue
  FROM l
)
SELECT 'total_orders' AS metric, CAST(n AS DOUBLE) AS value FROM t
UNION ALL SELECT 'total_units', CAST(units AS DOUBLE) FROM t
UNION ALL SELECT 'total_revenue', CAST(revenue AS DOUBLE) FROM t
UNION ALL SELECT 'avg_order_value', CASE WHEN n = 0 THEN 0 ELSE CAST(revenue AS DOUBLE) / n END FROM t
"""

PARETO_LEADERS_SQL = """
WITH curve AS (""" + TITLE_PARETO_SQL + """),
tot AS (SELECT SUM(Revenue) AS total FROM curve)
SELECT c.* FROM curve c, tot
WHERE tot.total > 0 AND (c.CumulativeRevenue - c.Revenue) * 100 < 80 * tot.total
"""

GENRE_YEAR_MATRIX_SQL = """
WITH cells AS (
  SELECT b.Genre, b.PublishYear, SUM(l.Quantity * l.UnitPrice) AS Revenue
  FROM (SELECT DISTINCT * FROM order_item) l JOIN books b ON l.BookID = b.BookID
  WHERE b.Genre IS NOT NULL AND b.PublishYear IS NOT NULL
  GROUP BY b.Genre, b.PublishYear
),
g AS (SELECT DISTINCT Genre FROM cells),
y AS (SELECT DISTINCT PublishYear FROM cells)
SELECT g.Genre, y.PublishYear, COALESCE(c.Revenue, 0) AS Revenue
FROM g CROSS JOIN y LEFT JOIN cells c ON c.Genre = g.Genre AND c.PublishYear = y.PublishYear
"""

ORDER_SUMMARY_SQL = """
SELECT l.OrderID, o.OrderDate, o.ClientName AS Client, COUNT(*) AS Lines,
       COALESCE(SUM(l.Quantity), 0) AS Units, COALESCE(SUM(l.Quantity * l.UnitPrice), 0) AS Revenue
FROM (SELECT DISTINCT * FROM order_item) l LEFT JOIN book_orders o ON l.OrderID = o.OrderID
GROUP BY l.OrderID, o.OrderDate, o.ClientName
"""

SALES_EXTENT_SQL = """
SELECT COUNT(*) AS line_count, MIN(o.OrderDate) AS first_date, MAX(o.OrderDate) AS last_date
FROM (SELECT DISTINCT * FROM order_item) l LEFT JOIN book_orders o ON l.OrderID = o.OrderID
"""

TABLE_SHAPES_SQL = """
SELECT 'books' AS table_name, COUNT(*) AS row_count, 5 AS column_count FROM books
UNION ALL SELECT 'book_orders', COUNT(*), 4 FROM book_orders
UNION ALL SELECT 'order_item', COUNT(*), 5 FROM order_item
"""

MONTHLY_RUNNING_REVENUE_SQL = """
WITH m AS (""" + REVENUE_BY_MONTH_SQL + """)
SELECT YearMonth, Revenue,
       SUM(Revenue) OVER (ORDER BY YearMonth ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS CumulativeRevenue
FROM m
"""

GENRE_MONTHLY_SHARE_SQL = """
WITH cells AS (
  SELECT strftime(o.OrderDate, '%Y-%m') AS YearMonth, b.Genre,
         COALESCE(SUM(l.Quantity * l.UnitPrice), 0) AS Revenue
  FROM (SELECT DISTINCT * FROM order_item) l
  JOIN book_orders o ON l.OrderID = o.OrderID
  LEFT JOIN books b ON l.BookID = b.BookID
  WHERE o.OrderDate IS NOT NULL
  GROUP BY 1, 2
)
SELECT YearMonth, Genre, Revenue,
       CAST(Revenue AS DOUBLE) / NULLIF(CAST(SUM(Revenue) OVER (PARTITION BY YearMonth) AS DOUBLE), 0) AS share
FROM cells
"""

REVENUE_BY_STATUS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_item),
per_order AS (SELECT OrderID, COUNT(*) AS n, SUM(Quantity) AS units, SUM(Quantity * UnitPrice) AS revenue FROM l GROUP BY OrderID)
SELECT o.Status, COUNT(*) AS orders, SUM(p.n) AS lines, COALESCE(SUM(p.units), 0) AS units,
       COALESCE(SUM(p.revenue), 0) AS revenue
FROM per_order p LEFT JOIN book_orders o ON o.OrderID = p.OrderID
GROUP BY o.Status
"""

MONTHLY_ORDER_KPIS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_item),
per_order AS (SELECT OrderID, SUM(Quantity) AS units, SUM(Quantity * UnitPrice) AS revenue FROM l GROUP BY OrderID)
SELECT strftime(o.OrderDate, '%Y-%m') AS YearMonth, COUNT(*) AS orders, COALESCE(SUM(p.units), 0) AS units,
       COALESCE(SUM(p.revenue), 0) AS revenue,
       CAST(COALESCE(SUM(p.revenue), 0) AS DOUBLE) / COUNT(*) AS avg_order_value
FROM per_order p JOIN book_orders o ON o.OrderID = p.OrderID
WHERE o.OrderDate IS NOT NULL
GROUP BY 1
"""
