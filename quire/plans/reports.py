"""Reports over the publisher's catalog, orders and contracts.

Each job takes ``(spark, root)`` (a folder of the publisher's Parquet
exports) and optional parameters, and returns a DataFrame; nothing is
collected except bounded scalars (a mean, a total). Text keys the database
compares loosely (titles, genres, clients, countries, statuses) are grouped
and joined under the relaxed collation; a group is shown by its smallest
stored spelling in binary order, so output is repeatable.

Order lines are always de-duplicated first (exact repeated ``order_item``
rows count once) and measures are summed per book or per order before they
meet other tables, which keeps the hot bestseller and the wholesale client
inside partial aggregates instead of one join partition.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.dates import DateLike, as_date
from quire.functions.money import MONEY_SUM, line_value, money_sum, money_sum_or_zero
from quire.functions.text import (
    CASE_ACCENT_INSENSITIVE,
    byte_length,
    contains_ci,
    relaxed,
    relaxed_eq,
    relaxed_in,
)
from quire.operators.integrity import distinct_keys
from quire.operators.joins import hot_keys, join_optional, spread_join
from quire.operators.ordering import rank_by, top_k_per_group
from quire.operators.paging import page
from quire.plans.lines import dealt, distinct_lines, sums_per_book
from quire.sources.catalog import register_views
from quire.sources.tables import PUBLISHER_TABLES, Tables

# Labels of the book-era classification, as the publisher's reports print them.
ERA_NEW = "Нові видання"
ERA_MODERN = "Сучасні"
ERA_ARCHIVE = "Архів"
# Shown in place of a missing phone number.
PHONE_PLACEHOLDER = "— не вказано —"
EMAIL_VALID = "Valid email"
EMAIL_INVALID = "Invalid email"


def _lines(t: Tables) -> DataFrame:
    """Distinct order lines with their value (exact repeats count once)."""
    return distinct_lines(t).withColumn("LineValue", line_value())


def _book_totals(t: Tables) -> DataFrame:
    """Units and revenue per BookID over all lines, books existing or not.

    Sums skip NULLs and are NULL when every input is NULL.
    """
    return _lines(t).groupBy("BookID").agg(
        F.sum("Quantity").alias("Units"),
        F.sum("LineValue").alias("Revenue"),
    )


def _sold_books(t: Tables) -> DataFrame:
    """Per-book totals joined to the books that exist."""
    return _book_totals(t).join(t.books, "BookID", "inner")


def _pick_spelling(c: str) -> Column:
    """The smallest stored spelling of a group, in binary order."""
    return F.min(c).alias(c)


# --- counts and directories ---------------------------------------------------

def table_counts(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Row count of each of the eight publisher tables, repeats included."""
    t = Tables.of(spark, root)
    frames = [
        t[spec.name].agg(F.count(F.lit(1)).alias("Cnt")).select(F.lit(spec.name).alias("Tbl"), "Cnt")
        for spec in PUBLISHER_TABLES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_page(spark: SparkSession, root: str | Tables, table: str = "authors", offset: int = 0, limit: int = 1000) -> DataFrame:
    """One page of a table's rows in key order; pages that follow each other give every row once."""
    rows = Tables.of(spark, root)[table]
    return page(rows, rows.columns, offset, limit)


def authors_in_country(spark: SparkSession, root: str | Tables, country: str = "Ukraine") -> DataFrame:
    """Authors whose country matches ignoring case, accents and trailing spaces."""
    a = Tables.of(spark, root).authors
    return a.where(relaxed_eq("Country", country)).select("AuthorID", "Name", "Country")


def books_by_year(spark: SparkSession, root: str | Tables) -> DataFrame:
    """All books, newest publication year first, unknown years last."""
    b = Tables.of(spark, root).books
    return b.select("BookID", "Title", "Genre", "PublishYear").orderBy(F.col("PublishYear").desc_nulls_last())


def author_books(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Every authorship whose author and book exist, by name and title."""
    t = Tables.of(spark, root)
    pairs = t.author_book.select("AuthorID", "BookID").distinct()
    return (
        pairs.join(t.authors.select("AuthorID", F.col("Name").alias("Author")), "AuthorID")
        .join(t.books.select("BookID", F.col("Title").alias("Book")), "BookID")
        .select("AuthorID", "Author", "BookID", "Book")
    )


def books_in_genre(spark: SparkSession, root: str | Tables, genre: str = "Mystery") -> DataFrame:
    """Books of one genre (relaxed match), newest first."""
    b = Tables.of(spark, root).books
    return (
        b.where(relaxed_eq("Genre", genre))
        .select("BookID", "Title", "Genre", "PublishYear")
        .orderBy(F.col("PublishYear").desc_nulls_last())
    )


def genre_book_counts(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Books per genre, genres grouped loosely; NULL genres form one group."""
    b = Tables.of(spark, root).books
    spellings = b.groupBy("Genre").agg(F.count(F.lit(1)).alias("_books"))
    return spellings.groupBy(relaxed("Genre").alias("_g")).agg(
        _pick_spelling("Genre"), F.sum("_books").cast("bigint").alias("BooksCount")
    ).drop("_g")


def employee_directory(spark: SparkSession, root: str | Tables) -> DataFrame:
    """All employees with role and e-mail, as stored."""
    return Tables.of(spark, root).employees.select("EmployeeID", "Name", "Role", "Email")


def author_directory(spark: SparkSession, root: str | Tables) -> DataFrame:
    """All authors with e-mail and country, as stored."""
    return Tables.of(spark, root).authors.select("AuthorID", "Name", "Email", "Country")


def book_catalog(spark: SparkSession, root: str | Tables) -> DataFrame:
    """All books with genre, ISBN and year, as stored."""
    return Tables.of(spark, root).books.select("BookID", "Title", "Genre", "ISBN", "PublishYear")


def author_contacts(spark: SparkSession, root: str | Tables, country: str = "Ukraine") -> DataFrame:
    """Names and e-mails of one country's authors, sorted by name ignoring case and accents."""
    a = Tables.of(spark, root).authors
    return (
        a.where(relaxed_eq("Country", country))
        .select("AuthorID", "Name", "Email")
        .orderBy(F.collate("Name", CASE_ACCENT_INSENSITIVE))
    )


def lead_authors(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Each book's lead author (AuthorOrder 1) where book and author exist."""
    t = Tables.of(spark, root)
    leads = t.author_book.where(F.col("AuthorOrder") == 1).select("AuthorID", "BookID").distinct()
    return (
        leads.join(t.books.select("BookID", "Title"), "BookID")
        .join(t.authors.select("AuthorID", F.col("Name").alias("Author")), "AuthorID")
        .select("BookID", "Title", "AuthorID", "Author")
    )


def employee_assignments(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Which employee works on which book with what task."""
    t = Tables.of(spark, root)
    rows = t.employee_book.distinct()
    return (
        rows.join(t.employees.select("EmployeeID", F.col("Name").alias("Employee")), "EmployeeID")
        .join(t.books.select("BookID", F.col("Title").alias("Book")), "BookID")
        .select("EmployeeID", "Employee", "BookID", "Book", "Task")
    )


# --- orders ----------------------------------------------------------------------

def order_lines(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Every distinct line of an existing order and book, with its line total."""
    t = Tables.of(spark, root)
    return (
        distinct_lines(t)
        .join(t.book_orders.select("OrderID", "OrderDate", "ClientName"), "OrderID")
        .transform(spread_join, t.books.select("BookID", "Title"), "BookID", hot_keys(t.order_item, "BookID"))
        .select(
            "OrderItemID", "OrderID", "OrderDate", "ClientName", "Title", "Quantity", "UnitPrice",
            line_value().alias("LineTotal"),
        )
    )


def _order_totals(t: Tables) -> DataFrame:
    return _lines(t).groupBy("OrderID").agg(money_sum("LineValue").alias("OrderTotal"))


def order_totals(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Total value of each existing order that has lines."""
    t = Tables.of(spark, root)
    return _order_totals(t).join(t.book_orders, "OrderID").select("OrderID", "OrderDate", "ClientName", "OrderTotal")


def order_revenue_rounded(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Revenue of each OrderID found in the lines, rounded half away from zero to cents."""
    t = Tables.of(spark, root)
    return _order_totals(t).select("OrderID", F.round("OrderTotal", 2).cast(MONEY_SUM).alias("TotalRevenue"))


def orders_in_period(
    spark: SparkSession,
    root: str | Tables,
    start: DateLike = dt.date(2025, 5, 1),
    end: DateLike = dt.date(2025, 5, 31),
    statuses: tuple[str, ...] = ("New", "Completed"),
) -> DataFrame:
    """Orders dated within [start, end] whose status is one of ``statuses`` (relaxed)."""
    o = Tables.of(spark, root).book_orders
    return (
        o.where(F.col("OrderDate").between(as_date(start), as_date(end)) & relaxed_in("Status", statuses))
        .select("OrderID", "OrderDate", "ClientName", "Status")
    )


def _per_spelling(orders: DataFrame, **measures: Column) -> DataFrame:
    """Orders summed per exact client spelling, before any loose comparison.

    The collation key is costly to compute; summing per stored spelling first
    (a cheap binary grouping, combined map-side) leaves one row per spelling,
    so the key is computed once per spelling instead of once per order.
    """
    return orders.groupBy("ClientName").agg(*[expr.alias(name) for name, expr in measures.items()])


def client_order_counts(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Orders per client, client names grouped loosely."""
    o = Tables.of(spark, root).book_orders
    spellings = _per_spelling(o, _orders=F.count(F.lit(1)))
    return spellings.groupBy(relaxed("ClientName").alias("_c")).agg(
        _pick_spelling("ClientName"), F.sum("_orders").cast("bigint").alias("OrderCount")
    ).drop("_c")


def aged_orders(spark: SparkSession, root: str | Tables, as_of: DateLike = None, days: int = 100) -> DataFrame:
    """Orders placed more than ``days`` days before ``as_of`` (today by default)."""
    o = Tables.of(spark, root).book_orders
    ref = as_date(as_of)
    # Stated on the raw date so that the filter can reach the scan.
    return o.where(F.col("OrderDate") < F.date_sub(ref, days)).select(
        "OrderID", "OrderDate", F.datediff(ref, F.col("OrderDate")).cast("int").alias("DaysAgo")
    )


def odd_quantities(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Each distinct line's quantity modulo 2, with the quantity's sign."""
    oi = distinct_lines(Tables.of(spark, root))
    return oi.select("OrderItemID", "Quantity", F.try_mod(F.col("Quantity"), F.lit(2)).cast("int").alias("IsOdd"))


def average_unit_price(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Mean unit price over distinct lines, exact, rounded half away from zero to cents."""
    oi = distinct_lines(Tables.of(spark, root))
    sums = oi.agg(
        F.sum("UnitPrice").cast("decimal(38,2)").alias("s"),
        F.count("UnitPrice").alias("n"),
    )
    # Rounded in whole cents with integer arithmetic, so the mean is never
    # rounded twice: round(|s| / n) = floor((2 * |s| + n) / (2 * n)).
    cents = (F.abs(F.col("s")) * 100).cast("decimal(38,0)")
    rounded = F.expr("(2 * _cents + n) div (2 * n)")
    return (
        sums.withColumn("_cents", cents)
        .select(
            F.when(F.col("n") == 0, F.lit(None))
            .otherwise(F.signum("s") * rounded / F.lit(100))
            .cast("decimal(14,2)")
            .alias("AvgBookPrice")
        )
    )


# --- books and revenue -----------------------------------------------------------

def _title_revenue(sold: DataFrame) -> DataFrame:
    """Revenue per title, titles grouped loosely; summed per exact spelling first (see ``_per_spelling``)."""
    spellings = sold.groupBy("Title").agg(F.sum("Revenue").alias("Revenue"))
    return spellings.groupBy(relaxed("Title").alias("_t")).agg(_pick_spelling("Title"), money_sum("Revenue").alias("Revenue"))


def titles_over_revenue(spark: SparkSession, root: str | Tables, threshold: Decimal | float = Decimal(1000)) -> DataFrame:
    """Titles (grouped loosely) whose revenue is strictly above ``threshold``."""
    titles = _title_revenue(_sold_books(Tables.of(spark, root)))
    return titles.where(F.col("Revenue") > F.lit(Decimal(str(threshold)))).select("Title", "Revenue")


def ordered_books(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Books with at least one order line."""
    t = Tables.of(spark, root)
    return t.books.join(distinct_keys(t.order_item, "BookID"), "BookID", "left_semi").select("BookID", "Title")


def _authors_of_sold_books(t: Tables) -> DataFrame:
    sold = distinct_keys(t.order_item, "BookID")
    return distinct_keys(t.author_book.join(sold, "BookID", "left_semi"), "AuthorID")


def authors_with_sales(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Authors credited with at least one ordered book."""
    t = Tables.of(spark, root)
    return t.authors.join(_authors_of_sold_books(t), "AuthorID", "left_semi").select("AuthorID", "Name")


def authors_without_sales(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Authors none of whose books was ordered, authors without books included."""
    t = Tables.of(spark, root)
    return t.authors.join(_authors_of_sold_books(t), "AuthorID", "left_anti").select("AuthorID", "Name")


def genre_rank(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Titles ranked by revenue within their genre (RANK: ties share, gaps follow)."""
    sold = _sold_books(Tables.of(spark, root))
    spellings = sold.groupBy("Title", "Genre").agg(F.sum("Revenue").alias("Revenue"))
    groups = spellings.groupBy(relaxed("Title").alias("_t"), relaxed("Genre").alias("_g")).agg(
        _pick_spelling("Title"), _pick_spelling("Genre"), money_sum("Revenue").alias("Revenue")
    )
    ranked = rank_by(groups, ["_g"], "Revenue", descending=True, out="GenreRank")
    return ranked.select("Title", "Genre", "Revenue", "GenreRank")


def genre_dense_rank(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Books ranked by revenue within their genre (DENSE_RANK: no gaps)."""
    sold = _sold_books(Tables.of(spark, root)).select(
        "BookID", "Title", "Genre", F.col("Revenue").cast(MONEY_SUM).alias("Revenue"), relaxed("Genre").alias("_g")
    )
    ranked = rank_by(sold, ["_g"], "Revenue", descending=True, out="GenreRank", dense=True)
    return ranked.select("BookID", "Title", "Genre", "Revenue", "GenreRank")


def author_book_counts(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Distinct authorship rows per existing author."""
    t = Tables.of(spark, root)
    counts = t.author_book.distinct().groupBy("AuthorID").agg(F.count(F.lit(1)).alias("BooksCount"))
    return counts.join(t.authors, "AuthorID").select("AuthorID", "Name", "BooksCount")


def book_sales(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Units and revenue of each existing book that has lines."""
    sold = _sold_books(Tables.of(spark, root))
    return sold.select(
        "BookID", "Title", F.col("Units").cast("bigint").alias("QtySold"), F.col("Revenue").cast(MONEY_SUM).alias("Revenue")
    )


def _mean_threshold(df: DataFrame, value: str) -> tuple[Decimal, int]:
    row = df.agg(F.sum(value).cast("decimal(38,2)").alias("s"), F.count(value).alias("n")).first()
    return (row["s"] or Decimal(0), row["n"])


def books_above_avg_book(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Books whose revenue is above the mean revenue of sold books (exact comparison)."""
    sold = _sold_books(Tables.of(spark, root)).select(
        "BookID", "Title", F.col("Revenue").cast(MONEY_SUM).alias("Revenue")
    )
    total, n = _mean_threshold(sold, "Revenue")
    if n == 0:
        return sold.where(F.lit(False))
    # Revenue > total / n, compared as Revenue * n > total to stay exact.
    return sold.where(F.col("Revenue") * F.lit(n) > F.lit(total))


def titles_above_avg_line(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Titles (grouped loosely) whose revenue exceeds the mean value of one order line."""
    t = Tables.of(spark, root)
    total, n = _mean_threshold(_lines(t), "LineValue")
    titles = _title_revenue(_sold_books(t))
    if n == 0:
        return titles.where(F.lit(False)).select("Title", "Revenue")
    return titles.where(F.col("Revenue") * F.lit(n) > F.lit(total)).select("Title", "Revenue")


def _author_credits(t: Tables) -> DataFrame:
    """Distinct (AuthorID, BookID) authorships with the book's whole totals."""
    pairs = t.author_book.select("AuthorID", "BookID").distinct()
    return pairs.join(_book_totals(t), "BookID", "left")


def top_authors(spark: SparkSession, root: str | Tables, k: int = 1) -> DataFrame:
    """The k authors with the highest revenue; co-authors each get a book's whole revenue."""
    t = Tables.of(spark, root)
    credited = _author_credits(t).where(F.col("Units").isNotNull() | F.col("Revenue").isNotNull())
    per_author = credited.groupBy("AuthorID").agg(money_sum("Revenue").alias("TotalRevenue"))
    named = per_author.join(t.authors.select("AuthorID", "Name"), "AuthorID")
    return named.orderBy(F.col("TotalRevenue").desc_nulls_last(), F.col("AuthorID").asc()).limit(k).select(
        "AuthorID", "Name", "TotalRevenue"
    )


def top_genres_by_units(spark: SparkSession, root: str | Tables, k: int = 5) -> DataFrame:
    """The k genres (grouped loosely) that sold the most copies."""
    sold = _sold_books(Tables.of(spark, root))
    spellings = sold.groupBy("Genre").agg(F.sum("Units").alias("_units"))
    genres = spellings.groupBy(relaxed("Genre").alias("_g")).agg(
        _pick_spelling("Genre"), F.sum("_units").cast("bigint").alias("TotalSold")
    )
    return genres.orderBy(F.col("TotalSold").desc_nulls_last(), F.col("Genre").asc_nulls_first()).limit(k).select(
        "Genre", "TotalSold"
    )


def book_sales_view(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Revenue of every book, NULL for unsold ones, highest first and NULLs last.

    The result is also registered as the temporary view ``book_sales_view``
    for SQL users of the session.
    """
    t = Tables.of(spark, root)
    revenue = _book_totals(t).select("BookID", "Revenue")
    view = (
        t.books.select("BookID", "Title")
        .join(revenue, "BookID", "left")
        .select("BookID", "Title", F.col("Revenue").cast(MONEY_SUM).alias("Revenue"))
        .orderBy(F.col("Revenue").desc_nulls_last())
    )
    register_views({"book_sales_view": view})
    return view


def book_eras(spark: SparkSession, root: str | Tables, new_from: int = 2025, modern_from: int = 2020) -> DataFrame:
    """Classify books as new, modern or archive by publication year."""
    b = Tables.of(spark, root).books
    year = F.col("PublishYear")
    category = (
        F.when(year >= new_from, F.lit(ERA_NEW))
        .when(year.between(modern_from, new_from - 1), F.lit(ERA_MODERN))
        .otherwise(F.lit(ERA_ARCHIVE))
    )
    return b.select("BookID", "Title", "PublishYear", category.alias("Category"))


def title_lengths(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Length of each title in UTF-8 bytes."""
    b = Tables.of(spark, root).books
    return b.select("BookID", "Title", byte_length("Title").cast("int").alias("TitleLength"))


def top_books_per_genre(spark: SparkSession, root: str | Tables, k: int = 3) -> DataFrame:
    """The k best-selling books of each genre (grouped loosely) by revenue."""
    sold = _sold_books(Tables.of(spark, root)).select(
        "BookID", "Title", "Genre", F.col("Revenue").cast(MONEY_SUM).alias("Revenue"), relaxed("Genre").alias("_g")
    )
    top = top_k_per_group(sold, ["_g"], [("Revenue", False), ("BookID", True)], k, "position", spread_by="BookID")
    return top.select("BookID", "Title", "Genre", "Revenue", F.col("position").cast("int"))


# --- authors and employees ------------------------------------------------------

def author_names_upper(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Author names in Unicode upper case."""
    a = Tables.of(spark, root).authors
    return a.select("AuthorID", F.upper("Name").alias("AuthorNameUpper"))


def employee_signatures(spark: SparkSession, root: str | Tables) -> DataFrame:
    """'Name <Email>' per employee; NULL when either part is NULL."""
    e = Tables.of(spark, root).employees
    return e.select("EmployeeID", F.concat("Name", F.lit(" <"), "Email", F.lit(">")).alias("Signature"))


def employees_in_domain(spark: SparkSession, root: str | Tables, text: str = "inkwell.example") -> DataFrame:
    """Employees whose e-mail contains ``text``, ignoring case and accents."""
    e = Tables.of(spark, root).employees
    return e.where(contains_ci("Email", text)).select("EmployeeID", "Name", "Email")


def author_phones(spark: SparkSession, root: str | Tables, placeholder: str = PHONE_PLACEHOLDER) -> DataFrame:
    """Phone numbers with a placeholder where none is known."""
    a = Tables.of(spark, root).authors
    return a.select("AuthorID", "Name", F.coalesce("Phone", F.lit(placeholder)).alias("PhoneDisplay"))


def employee_email_check(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Flag e-mails as valid when they contain an at sign."""
    e = Tables.of(spark, root).employees
    check = F.when(F.coalesce(F.contains("Email", F.lit("@")), F.lit(False)), F.lit(EMAIL_VALID)).otherwise(
        F.lit(EMAIL_INVALID)
    )
    return e.select("EmployeeID", "Name", "Email", check.alias("CheckEmail"))


def author_sales_summary(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Per author: books credited, units and revenue, each co-author credited in full."""
    t = Tables.of(spark, root)
    per_author = _author_credits(t).groupBy("AuthorID").agg(
        F.count(F.lit(1)).alias("books"),
        F.sum("Units").alias("units"),
        F.sum("Revenue").alias("revenue"),
    )
    return t.authors.select("AuthorID", "Name").join(per_author, "AuthorID", "left").select(
        "AuthorID",
        "Name",
        F.coalesce("books", F.lit(0)).cast("bigint").alias("books"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )


def _active_on(as_of: Column) -> Column:
    return F.col("EndDate").isNull() | (F.col("EndDate") >= as_of)


def employee_workload(spark: SparkSession, root: str | Tables, as_of: DateLike = None) -> DataFrame:
    """Per employee: books and (book, task) pairs assigned, and contracts active on ``as_of``."""
    t = Tables.of(spark, root)
    ref = as_date(as_of)
    assigned = t.employee_book.groupBy("EmployeeID").agg(
        F.count_distinct("BookID").alias("books"),
        F.count_distinct("BookID", "Task").alias("tasks"),
    )
    active = (
        t.contracts.where(
            (F.col("ContractType") == "Employee") & (F.col("StartDate") <= ref) & _active_on(ref)
        )
        .groupBy("EmployeeID")
        .agg(F.count(F.lit(1)).alias("active_contracts"))
    )
    return (
        t.employees.select("EmployeeID", "Name", "Role")
        .join(assigned, "EmployeeID", "left")
        .join(active, "EmployeeID", "left")
        .select(
            "EmployeeID", "Name", "Role",
            F.coalesce("books", F.lit(0)).cast("bigint").alias("books"),
            F.coalesce("tasks", F.lit(0)).cast("bigint").alias("tasks"),
            F.coalesce("active_contracts", F.lit(0)).cast("bigint").alias("active_contracts"),
        )
    )


# --- clients ------------------------------------------------------------------------

def client_order_summary(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Per client (grouped loosely): orders, lines, units, revenue, first and last order."""
    t = Tables.of(spark, root)
    per_order = _lines(t).groupBy("OrderID").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("Quantity").alias("_units"),
        F.sum("LineValue").alias("_revenue"),
    )
    orders = t.book_orders.select("OrderID", "OrderDate", "ClientName").join(per_order, "OrderID", "left")
    spellings = _per_spelling(
        orders,
        _orders=F.count(F.lit(1)),
        _lines=F.sum("_lines"),
        _units=F.sum("_units"),
        _revenue=F.sum("_revenue"),
        _first=F.min("OrderDate"),
        _last=F.max("OrderDate"),
    )
    return spellings.groupBy(relaxed("ClientName").alias("_c")).agg(
        _pick_spelling("ClientName"),
        F.sum("_orders").cast("bigint").alias("orders"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("units"),
        money_sum_or_zero("_revenue").alias("revenue"),
        F.min("_first").alias("first_order"),
        F.max("_last").alias("last_order"),
    ).drop("_c")


def top_clients_by_revenue(spark: SparkSession, root: str | Tables, k: int = 10) -> DataFrame:
    """The k clients (names grouped loosely) with the highest revenue, ties by name."""
    summary = client_order_summary(spark, root)
    return summary.orderBy(F.col("revenue").desc(), F.col("ClientName").asc()).limit(k).select(
        "ClientName", "orders", "revenue"
    )


def client_name_variants(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Clients stored under several spellings that compare equal loosely."""
    o = Tables.of(spark, root).book_orders
    spellings = _per_spelling(o.where(F.col("ClientName").isNotNull()), _orders=F.count(F.lit(1)))
    groups = spellings.groupBy(relaxed("ClientName").alias("_c")).agg(
        _pick_spelling("ClientName"),
        F.count(F.lit(1)).alias("spellings"),
        F.sum("_orders").cast("bigint").alias("orders"),
    )
    return groups.where(F.col("spellings") >= 2).select("ClientName", "spellings", "orders")


# --- contracts -----------------------------------------------------------------------

def _with_owner_names(t: Tables) -> DataFrame:
    authors = t.authors.select("AuthorID", F.col("Name").alias("Author"))
    employees = t.employees.select("EmployeeID", F.col("Name").alias("Employee"))
    # Nearly half of the contracts have no author, and the others no employee.
    return join_optional(join_optional(t.contracts, authors, "AuthorID"), employees, "EmployeeID")


def authors_selling_without_contract(spark: SparkSession, root: str | Tables, as_of: DateLike = None) -> DataFrame:
    """Authors with an ordered book but no author contract running on ``as_of`` (today by default).

    An audit joining sales to contracts: royalties are owed under a
    contract, so selling authors without one need attention. A contract
    runs when it started on or before ``as_of`` and has no end or ends on or
    after it.
    """
    t = Tables.of(spark, root)
    ref = as_date(as_of)
    running = t.contracts.where(
        (F.col("ContractType") == "Author") & (F.col("StartDate") <= ref) & _active_on(ref)
    )
    selling = t.authors.join(_authors_of_sold_books(t), "AuthorID", "left_semi")
    return selling.join(distinct_keys(running, "AuthorID"), "AuthorID", "left_anti").select("AuthorID", "Name")


def author_royalty_base(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Revenue of each author contract's period: lines of the author's books ordered while it ran.

    A range join (order date within the contract's start and end) done the
    Spark way: lines are first summed per book and order date, then per
    author and date, so the equi-join on AuthorID meets one row per author
    and day, and the date range is a filter on that small join. Contracts
    without sales in their period show zeros. Co-authors are each credited
    with a book's whole revenue.
    """
    t = Tables.of(spark, root)
    lines = distinct_lines(t).withColumn("LineValue", line_value())
    dated = lines.join(t.book_orders.select("OrderID", "OrderDate"), "OrderID", "inner").where(
        F.col("OrderDate").isNotNull()
    )
    count = t.order_item.count()
    per_book_day = sums_per_book(
        dated.select("BookID", "OrderDate", "LineValue"), count, "OrderDate",
        _lines=F.count(F.lit(1)), _revenue=F.sum("LineValue"),
    )
    pairs = t.author_book.select("AuthorID", "BookID").distinct()
    credited = dealt(per_book_day.join(pairs, "BookID"), count, "AuthorID")
    per_author_day = credited.groupBy("AuthorID", "OrderDate").agg(
        F.sum("_lines").alias("_lines"), F.sum("_revenue").alias("_revenue")
    )
    author_contracts = t.contracts.where((F.col("ContractType") == "Author") & F.col("AuthorID").isNotNull()).select(
        "ContractID", "AuthorID", "StartDate", "EndDate"
    )
    during = (F.col("OrderDate") >= F.col("StartDate")) & (
        F.col("EndDate").isNull() | (F.col("OrderDate") <= F.col("EndDate"))
    )
    sales_in_period = author_contracts.join(per_author_day, "AuthorID").where(during).groupBy("ContractID").agg(
        F.sum("_lines").alias("lines"), F.sum("_revenue").alias("revenue")
    )
    return author_contracts.join(sales_in_period, "ContractID", "left").select(
        "ContractID", "AuthorID", "StartDate", "EndDate",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )


def contract_register(spark: SparkSession, root: str | Tables) -> DataFrame:
    """All contracts with the names of their author and employee owners."""
    c = _with_owner_names(Tables.of(spark, root))
    return c.select("ContractID", "Author", "Employee", "ContractType", "StartDate", "EndDate")


def active_contracts(spark: SparkSession, root: str | Tables, as_of: DateLike = None) -> DataFrame:
    """Contracts with no end date or one on or after ``as_of`` (today by default).

    The start date is not tested, so contracts starting later count too.
    """
    c = _with_owner_names(Tables.of(spark, root))
    return c.where(_active_on(as_date(as_of))).select(
        "ContractID", "ContractType", "Author", "Employee", "StartDate", "EndDate"
    )


def contract_renewals_due(spark: SparkSession, root: str | Tables, as_of: DateLike = None, days: int = 90) -> DataFrame:
    """Contracts ending within ``days`` days from ``as_of`` (today by default), with owners, for renewal planning."""
    c = _with_owner_names(Tables.of(spark, root))
    ref = as_date(as_of)
    due = c.where(F.col("EndDate").between(ref, F.date_add(ref, days)))
    return due.select(
        "ContractID", "ContractType", "Author", "Employee", "EndDate",
        F.datediff(F.col("EndDate"), ref).cast("int").alias("DaysLeft"),
    )


def contracts_by_start(spark: SparkSession, root: str | Tables) -> DataFrame:
    """All contracts, latest start first."""
    c = Tables.of(spark, root).contracts
    return c.select("ContractID", "ContractType", "StartDate", "EndDate").orderBy(F.col("StartDate").desc())


def contract_status(spark: SparkSession, root: str | Tables) -> DataFrame:
    """'Active' when a contract has no end date, 'Closed' otherwise."""
    c = Tables.of(spark, root).contracts
    status = F.when(F.col("EndDate").isNull(), F.lit("Active")).otherwise(F.lit("Closed"))
    return c.select("ContractID", status.alias("ContractStatus"))


def contract_start_parts(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Calendar year and month of each contract's start."""
    c = Tables.of(spark, root).contracts
    return c.select(
        "ContractID", F.year("StartDate").cast("int").alias("YearStart"), F.month("StartDate").cast("int").alias("MonthStart")
    )


# SQL for DuckDB stating what each report returns, over the exported tables
# registered as views under their names. The loose comparison is stated as
# lower(strip_accents(rtrim(x))); binary MIN picks a group's spelling.

TABLE_COUNTS_SQL = """
SELECT 'authors' AS Tbl, COUNT(*) AS Cnt FROM authors
UNION ALL SELECT 'employees', COUNT(*) FROM employees
UNION ALL SELECT 'books', COUNT(*) FROM books
UNION ALL SELECT 'book_orders', COUNT(*) FROM book_orders
UNION ALL SELECT 'contracts', COUNT(*) FROM contracts
UNION ALL SELECT 'author_book', COUNT(*) FROM author_book
UNION ALL SELECT 'employee_book', COUNT(*) FROM employee_book
UNION ALL SELECT 'order_item', COUNT(*) FROM order_item
"""

AUTHORS_IN_COUNTRY_SQL = """
SELECT AuthorID, Name, Country FROM authors
WHERE lower(strip_accents(rtrim(Country))) = lower(strip_accents(rtrim('Ukraine')))
"""

BOOKS_BY_YEAR_SQL = "SELECT BookID, Title, Genre, PublishYear FROM books"

AUTHOR_BOOKS_SQL = """
SELECT p.AuthorID, a.Name AS Author, p.BookID, b.Title AS Book
FROM (SELECT DISTINCT AuthorID, BookID FROM author_book) p
JOIN authors a ON a.AuthorID = p.AuthorID JOIN books b ON b.BookID = p.BookID
"""

BOOKS_IN_GENRE_SQL = """
SELECT BookID, Title, Genre, PublishYear FROM books
WHERE lower(strip_accents(rtrim(Genre))) = lower(strip_accents(rtrim('Mystery')))
"""

GENRE_BOOK_COUNTS_SQL = """
SELECT MIN(Genre) AS Genre, COUNT(*) AS BooksCount FROM books
GROUP BY lower(strip_accents(rtrim(Genre)))
"""

EMPLOYEE_DIRECTORY_SQL = "SELECT EmployeeID, Name, Role, Email FROM employees"
AUTHOR_DIRECTORY_SQL = "SELECT AuthorID, Name, Email, Country FROM authors"
BOOK_CATALOG_SQL = "SELECT BookID, Title, Genre, ISBN, PublishYear FROM books"

AUTHOR_CONTACTS_SQL = """
SELECT AuthorID, Name, Email FROM authors
WHERE lower(strip_accents(rtrim(Country))) = lower(strip_accents(rtrim('Ukraine')))
"""

LEAD_AUTHORS_SQL = """
SELECT p.BookID, b.Title, p.AuthorID, a.Name AS Author
FROM (SELECT DISTINCT AuthorID, BookID FROM author_book WHERE AuthorOrder = 1) p
JOIN books b ON b.BookID = p.BookID JOIN authors a ON a.AuthorID = p.AuthorID
"""

EMPLOYEE_ASSIGNMENTS_SQL = """
SELECT r.EmployeeID, e.Name AS Employee, r.BookID, b.Title AS Book, r.Task
FROM (SELECT DISTINCT * FROM employee_book) r
JOIN employees e ON e.EmployeeID = r.EmployeeID JOIN books b ON b.BookID = r.BookID
"""

ORDER_LINES_SQL = """
SELECT l.OrderItemID, l.OrderID, o.OrderDate, o.ClientName, b.Title, l.Quantity, l.UnitPrice,
       l.Quantity * l.UnitPrice AS LineTotal
FROM (SELECT DISTINCT * FROM order_item) l
JOIN book_orders o ON o.OrderID = l.OrderID JOIN books b ON b.BookID = l.BookID
"""

ORDER_TOTALS_SQL = """
SELECT o.OrderID, o.OrderDate, o.ClientName, t.OrderTotal
FROM (SELECT OrderID, SUM(Quantity * UnitPrice) AS OrderTotal FROM (SELECT DISTINCT * FROM order_item) GROUP BY OrderID) t
JOIN book_orders o ON o.OrderID = t.OrderID
"""

ORDER_REVENUE_ROUNDED_SQL = """
SELECT OrderID, ROUND(SUM(Quantity * UnitPrice), 2) AS TotalRevenue
FROM (SELECT DISTINCT * FROM order_item) GROUP BY OrderID
"""

ORDERS_IN_PERIOD_SQL = """
SELECT OrderID, OrderDate, ClientName, Status FROM book_orders
WHERE OrderDate BETWEEN DATE '2025-05-01' AND DATE '2025-05-31'
  AND lower(strip_accents(rtrim(Status))) IN ('new', 'completed')
"""

CLIENT_ORDER_COUNTS_SQL = """
SELECT MIN(ClientName) AS ClientName, COUNT(*) AS OrderCount FROM book_orders
GROUP BY lower(strip_accents(rtrim(ClientName)))
"""

AGED_ORDERS_SQL = """
SELECT OrderID, OrderDate, CAST(current_date - OrderDate AS INTEGER) AS DaysAgo FROM book_orders
WHERE current_date - OrderDate > 100
"""

ODD_QUANTITIES_SQL = """
SELECT OrderItemID, Quantity, CAST(Quantity % 2 AS INTEGER) AS IsOdd FROM (SELECT DISTINCT * FROM order_item)
"""

AVERAGE_UNIT_PRICE_SQL = """
SELECT CAST(ROUND(SUM(UnitPrice) / COUNT(UnitPrice), 2) AS DECIMAL(14,2)) AS AvgBookPrice
FROM (SELECT DISTINCT * FROM order_item)
"""

_BOOK_TOTALS_SQL = """
  SELECT BookID, SUM(Quantity) AS Units, SUM(Quantity * UnitPrice) AS Revenue
  FROM (SELECT DISTINCT * FROM order_item) GROUP BY BookID
"""

TITLES_OVER_REVENUE_SQL = """
WITH t AS (""" + _BOOK_TOTALS_SQL + """)
SELECT MIN(b.Title) AS Title, SUM(t.Revenue) AS Revenue
FROM t JOIN books b ON b.BookID = t.BookID
GROUP BY lower(strip_accents(rtrim(b.Title)))
HAVING SUM(t.Revenue) > 1000
"""

ORDERED_BOOKS_SQL = """
SELECT BookID, Title FROM books WHERE BookID IN (SELECT BookID FROM order_item)
"""

AUTHORS_WITH_SALES_SQL = """
SELECT AuthorID, Name FROM authors a
WHERE EXISTS (SELECT 1 FROM author_book ab JOIN order_item oi ON oi.BookID = ab.BookID WHERE ab.AuthorID = a.AuthorID)
"""

AUTHORS_WITHOUT_SALES_SQL = """
SELECT AuthorID, Name FROM authors a
WHERE NOT EXISTS (SELECT 1 FROM author_book ab JOIN order_item oi ON oi.BookID = ab.BookID WHERE ab.AuthorID = a.AuthorID)
"""

GENRE_RANK_SQL = """
WITH t AS (""" + _BOOK_TOTALS_SQL + """),
g AS (
  SELECT MIN(b.Title) AS Title, MIN(b.Genre) AS Genre, lower(strip_accents(rtrim(b.Genre))) AS gk,
         SUM(t.Revenue) AS Revenue
  FROM t JOIN books b ON b.BookID = t.BookID
  GROUP BY lower(strip_accents(rtrim(b.Title))), lower(strip_accents(rtrim(b.Genre)))
)
SELECT Title, Genre, Revenue,
       CAST(RANK() OVER (PARTITION BY gk ORDER BY Revenue DESC NULLS LAST) AS INTEGER) AS GenreRank
FROM g
"""

GENRE_DENSE_RANK_SQL = """
WITH t AS (""" + _BOOK_TOTALS_SQL + """)
SELECT b.BookID, b.Title, b.Genre, t.Revenue,
       CAST(DENSE_RANK() OVER (PARTITION BY lower(strip_accents(rtrim(b.Genre))) ORDER BY t.Revenue DESC NULLS LAST) AS INTEGER) AS GenreRank
FROM t JOIN books b ON b.BookID = t.BookID
"""

AUTHOR_BOOK_COUNTS_SQL = """
SELECT a.AuthorID, a.Name, c.BooksCount
FROM (SELECT AuthorID, COUNT(*) AS BooksCount FROM (SELECT DISTINCT * FROM author_book) GROUP BY AuthorID) c
JOIN authors a ON a.AuthorID = c.AuthorID
"""

BOOK_SALES_SQL = """
WITH t AS (""" + _BOOK_TOTALS_SQL + """)
SELECT b.BookID, b.Title, t.Units AS QtySold, t.Revenue FROM t JOIN books b ON b.BookID = t.BookID
"""

BOOKS_ABOVE_AVG_BOOK_SQL = """
WITH t AS (""" + _BOOK_TOTALS_SQL + """),
s AS (SELECT b.BookID, b.Title, t.Revenue FROM t JOIN books b ON b.BookID = t.BookID),
m AS (SELECT SUM(Revenue) AS total, COUNT(Revenue) AS n FROM s)
SELECT s.BookID, s.Title, s.Revenue FROM s, m WHERE s.Revenue * m.n > m.total
"""

TITLES_ABOVE_AVG_LINE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_item),
m AS (SELECT SUM(Quantity * UnitPrice) AS total, COUNT(Quantity * UnitPrice) AS n FROM l),
g AS (
  SELECT MIN(b.Title) AS Title, SUM(l.Quantity * l.UnitPrice) AS Revenue
  FROM l JOIN books b ON b.BookID = l.BookID
  GROUP BY lower(strip_accents(rtrim(b.Title)))
)
SELECT g.Title, g.Revenue FROM g, m WHERE g.Revenue * m.n > m.total
"""

TOP_AUTHORS_SQL = """
WITH t AS (""" + _BOOK_TOTALS_SQL + """),
c AS (
  SELECT p.AuthorID, SUM(t.Revenue) AS TotalRevenue
  FROM (SELECT DISTINCT AuthorID, BookID FROM author_book) p JOIN t ON t.BookID = p.BookID
  GROUP BY p.AuthorID
)
SELECT a.AuthorID, a.Name, c.TotalRevenue FROM c JOIN authors a ON a.AuthorID = c.AuthorID
ORDER BY c.TotalRevenue DESC NULLS LAST, a.AuthorID LIMIT 1
"""

TOP_GENRES_BY_UNITS_SQL = """
WITH t AS (""" + _BOOK_TOTALS_SQL + """),
g AS (
  SELECT MIN(b.Genre) AS Genre, SUM(t.Units) AS TotalSold
  FROM t JOIN books b ON b.BookID = t.BookID
  GROUP BY lower(strip_accents(rtrim(b.Genre)))
)
SELECT Genre, TotalSold FROM g ORDER BY TotalSold DESC NULLS LAST, Genre ASC NULLS FIRST LIMIT 5
"""

BOOK_SALES_VIEW_SQL = """
WITH t AS (""" + _BOOK_TOTALS_SQL + """)
SELECT b.BookID, b.Title, t.Revenue FROM books b LEFT JOIN t ON t.BookID = b.BookID
"""

BOOK_ERAS_SQL = """
SELECT BookID, Title, PublishYear,
       CASE WHEN PublishYear >= 2025 THEN 'Нові видання'
            WHEN PublishYear BETWEEN 2020 AND 2024 THEN 'Сучасні'
            ELSE 'Архів' END AS Category
FROM books
"""

TITLE_LENGTHS_SQL = "SELECT BookID, Title, CAST(strlen(Title) AS INTEGER) AS TitleLength FROM books"

TOP_BOOKS_PER_GENRE_SQL = """
WITH t AS (""" + _BOOK_TOTALS_SQL + """),
r AS (
  SELECT b.BookID, b.Title, b.Genre, t.Revenue,
         ROW_NUMBER() OVER (PARTITION BY lower(strip_accents(rtrim(b.Genre))) ORDER BY t.Revenue DESC NULLS LAST, b.BookID) AS position
  FROM t JOIN books b ON b.BookID = t.BookID
)
SELECT BookID, Title, Genre, Revenue, CAST(position AS INTEGER) AS position FROM r WHERE position <= 3
"""

AUTHOR_NAMES_UPPER_SQL = "SELECT AuthorID, upper(Name) AS AuthorNameUpper FROM authors"

EMPLOYEE_SIGNATURES_SQL = "SELECT EmployeeID, Name || ' <' || Email || '>' AS Signature FROM employees"

EMPLOYEES_IN_DOMAIN_SQL = """
SELECT EmployeeID, Name, Email FROM employees
WHERE contains(lower(strip_accents(Email)), lower(strip_accents('inkwell.example')))
"""

AUTHOR_PHONES_SQL = "SELECT AuthorID, Name, COALESCE(Phone, '— не вказано —') AS PhoneDisplay FROM authors"

EMPLOYEE_EMAIL_CHECK_SQL = """
SELECT EmployeeID, Name, Email,
       CASE WHEN COALESCE(contains(Email, '@'), false) THEN 'Valid email' ELSE 'Invalid email' END AS CheckEmail
FROM employees
"""

AUTHOR_SALES_SUMMARY_SQL = """
WITH t AS (""" + _BOOK_TOTALS_SQL + """),
c AS (
  SELECT p.AuthorID, COUNT(*) AS books, SUM(t.Units) AS units, SUM(t.Revenue) AS revenue
  FROM (SELECT DISTINCT AuthorID, BookID FROM author_book) p LEFT JOIN t ON t.BookID = p.BookID
  GROUP BY p.AuthorID
)
SELECT a.AuthorID, a.Name, COALESCE(c.books, 0) AS books, COALESCE(c.units, 0) AS units,
       COALESCE(c.revenue, 0) AS revenue
FROM authors a LEFT JOIN c ON c.AuthorID = a.AuthorID
"""

EMPLOYEE_WORKLOAD_SQL = """
WITH b AS (
  SELECT EmployeeID, COUNT(DISTINCT BookID) AS books, COUNT(DISTINCT (BookID, Task)) AS tasks
  FROM employee_book GROUP BY EmployeeID
),
c AS (
  SELECT EmployeeID, COUNT(*) AS active_contracts FROM contracts
  WHERE ContractType = 'Employee' AND StartDate <= current_date AND (EndDate IS NULL OR EndDate >= current_date)
  GROUP BY EmployeeID
)
SELECT e.EmployeeID, e.Name, e.Role, COALESCE(b.books, 0) AS books, COALESCE(b.tasks, 0) AS tasks,
       COALESCE(c.active_contracts, 0) AS active_contracts
FROM employees e LEFT JOIN b ON b.EmployeeID = e.EmployeeID LEFT JOIN c ON c.EmployeeID = e.EmployeeID
"""

CLIENT_ORDER_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_item),
per_order AS (
  SELECT OrderID, COUNT(*) AS n, SUM(Quantity) AS units, SUM(Quantity * UnitPrice) AS revenue FROM l GROUP BY OrderID
)
SELECT MIN(o.ClientName) AS ClientName, COUNT(*) AS orders, COALESCE(SUM(p.n), 0) AS lines,
       COALESCE(SUM(p.units), 0) AS units, COALESCE(SUM(p.revenue), 0) AS revenue,
       MIN(o.OrderDate) AS first_order, MAX(o.OrderDate) AS last_order
FROM book_orders o LEFT JOIN per_order p ON p.OrderID = o.OrderID
GROUP BY lower(strip_accents(rtrim(o.ClientName)))
"""

CLIENT_NAME_VARIANTS_SQL = """
SELECT MIN(ClientName) AS ClientName, COUNT(DISTINCT ClientName) AS spellings, COUNT(*) AS orders
FROM book_orders GROUP BY lower(strip_accents(rtrim(ClientName)))
HAVING COUNT(DISTINCT ClientName) >= 2
"""

CONTRACT_REGISTER_SQL = """
SELECT c.ContractID, a.Name AS Author, e.Name AS Employee, c.ContractType, c.StartDate, c.EndDate
FROM contracts c LEFT JOIN authors a ON a.AuthorID = c.AuthorID LEFT JOIN employees e ON e.EmployeeID = c.EmployeeID
"""

ACTIVE_CONTRACTS_SQL = """
SELECT c.ContractID, c.ContractType, a.Name AS Author, e.Name AS Employee, c.StartDate, c.EndDate
FROM contracts c LEFT JOIN authors a ON a.AuthorID = c.AuthorID LEFT JOIN employees e ON e.EmployeeID = c.EmployeeID
WHERE c.EndDate IS NULL OR c.EndDate >= current_date
"""

CONTRACTS_BY_START_SQL = "SELECT ContractID, ContractType, StartDate, EndDate FROM contracts"

CONTRACT_STATUS_SQL = """
SELECT ContractID, CASE WHEN EndDate IS NULL THEN 'Active' ELSE 'Closed' END AS ContractStatus FROM contracts
"""

CONTRACT_START_PARTS_SQL = """
SELECT ContractID, CAST(year(StartDate) AS INTEGER) AS YearStart, CAST(month(StartDate) AS INTEGER) AS MonthStart
FROM contracts
"""

AUTHORS_SELLING_WITHOUT_CONTRACT_SQL = """
SELECT a.AuthorID, a.Name FROM authors a
WHERE EXISTS (SELECT 1 FROM author_book ab JOIN order_item oi ON oi.BookID = ab.BookID WHERE ab.AuthorID = a.AuthorID)
  AND NOT EXISTS (
    SELECT 1 FROM contracts c
    WHERE c.AuthorID = a.AuthorID AND c.ContractType = 'Author' AND c.StartDate <= current_date
      AND (c.EndDate IS NULL OR c.EndDate >= current_date)
  )
"""

TOP_CLIENTS_BY_REVENUE_SQL = """
WITH s AS (""" + CLIENT_ORDER_SUMMARY_SQL + """)
SELECT ClientName, orders, revenue FROM s ORDER BY revenue DESC, ClientName LIMIT 10
"""

CONTRACT_RENEWALS_DUE_SQL = """
SELECT c.ContractID, c.ContractType, a.Name AS Author, e.Name AS Employee, c.EndDate,
       CAST(c.EndDate - current_date AS INTEGER) AS DaysLeft
FROM contracts c LEFT JOIN authors a ON a.AuthorID = c.AuthorID LEFT JOIN employees e ON e.EmployeeID = c.EmployeeID
WHERE c.EndDate BETWEEN current_date AND current_date + 90
"""

AUTHOR_ROYALTY_BASE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_item),
dated AS (
  SELECT l.BookID, o.OrderDate, l.Quantity * l.UnitPrice AS v
  FROM l JOIN book_orders o ON o.OrderID = l.OrderID WHERE o.OrderDate IS NOT NULL
),
pairs AS (SELECT DISTINCT AuthorID, BookID FROM author_book),
c AS (SELECT ContractID, AuthorID, StartDate, EndDate FROM contracts WHERE ContractType = 'Author' AND AuthorID IS NOT NULL),
s AS (
  SELECT c.ContractID, COUNT(*) AS lines, SUM(d.v) AS revenue
  FROM c JOIN pairs p ON p.AuthorID = c.AuthorID JOIN dated d ON d.BookID = p.BookID
  WHERE d.OrderDate >= c.StartDate AND (c.EndDate IS NULL OR d.OrderDate <= c.EndDate)
  GROUP BY c.ContractID
)
SELECT c.ContractID, c.AuthorID, c.StartDate, c.EndDate, COALESCE(s.lines, 0) AS lines, COALESCE(s.revenue, 0) AS revenue
FROM c LEFT JOIN s ON s.ContractID = c.ContractID
"""
