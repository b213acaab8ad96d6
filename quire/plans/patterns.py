"""Patterns in orders over time: returning clients, status periods, bundles, repeated loads, forecasts.

Each job takes ``(spark, root)``, where ``root`` is a folder of the publisher's
Parquet exports (or a ``Tables`` set), and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.money import LINE_VALUE, line_value
from quire.functions.text import relaxed
from quire.operators.integrity import distinct_keys
from quire.operators.joins import hot_keys, spread_join
from quire.plans.changes import classify_changes
from quire.plans.lines import dealt, distinct_lines, sums_per_book
from quire.session import work_dir
from quire.sources.store import TableStore, default_store
from quire.sources.tables import Tables


def month_number(date: str) -> Column:
    """Calendar months since year 0, so months can be subtracted."""
    return F.year(date) * 12 + F.month(date) - 1


def month_label(number: str | Column) -> Column:
    """The inverse of ``month_number``, as 'yyyy-MM'."""
    n = F.col(number) if isinstance(number, str) else number
    return F.format_string("%04d-%02d", F.floor(n / 12), n % 12 + 1)


def client_retention(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Clients by month of first order, and how many of them order again in each later month.

    Spellings that the database treats as one name are one client. Orders
    without a date are left out.
    """
    orders = Tables.of(spark, root).book_orders.where(F.col("OrderDate").isNotNull())
    # One row per spelling and month first: the loose comparison is costly per row.
    spelled = orders.select("ClientName", month_number("OrderDate").alias("month")).distinct()
    clients = spelled.groupBy(relaxed("ClientName").alias("client")).agg(F.collect_set("month").alias("months"))
    seen = clients.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    active = seen.groupBy("first", (F.col("month") - F.col("first")).alias("months_later")).agg(F.count(F.lit(1)).alias("active"))
    # Every client of a cohort is active in its first month.
    cohort_size = F.max(F.when(F.col("months_later") == 0, F.col("active"))).over(Window.partitionBy("first"))
    return active.withColumn("clients", cohort_size).select(
        month_label("first").alias("cohort"), "months_later", "clients", "active",
        (F.col("active") / F.col("clients")).alias("retention"),
    )


def order_status_history(spark: SparkSession, root: str | Tables, store: TableStore | None = None) -> DataFrame:
    """Write and return the periods in which each order had each status, from the change feed.

    The earliest delete ends an order's history. Of several status changes at
    one moment the one with the highest ChangeID counts.
    """
    store = store or default_store(spark, "order_status_history", root)
    t = Tables.of(spark, root)
    valid = classify_changes(t.order_changes, t.book_orders).where(~F.col("ignored"))
    is_status = F.col("ChangeType") == "status"
    moments = valid.groupBy("OrderID", "ChangedAt").agg(
        F.max_by(F.when(is_status, F.col("NewStatus")), F.when(is_status, F.struct("ChangeID", "NewStatus"))).alias("Status"),
        F.max(F.when(F.col("ChangeType") == "delete", F.col("ChangedAt"))).alias("_deleted"),
    )
    order = Window.partitionBy("OrderID")
    in_time = order.orderBy("ChangedAt")
    ended = moments.withColumn("_deleted", F.min("_deleted").over(order)).where(
        F.col("Status").isNotNull() & (F.col("_deleted").isNull() | (F.col("ChangedAt") < F.col("_deleted")))
    )
    starts = ended.withColumn("_before", F.lag("Status").over(in_time)).where(~F.col("Status").eqNullSafe(F.col("_before")))
    periods = starts.select(
        "OrderID", "Status", F.col("ChangedAt").alias("valid_from"),
        F.coalesce(F.lead("ChangedAt").over(in_time), F.col("_deleted")).alias("valid_to"),
    )
    return store.write_and_read("order_status_history", periods)


def books_bought_together(spark: SparkSession, root: str | Tables, min_orders: int = 2) -> DataFrame:
    """Pairs of books that share at least ``min_orders`` orders, and how much more often than by chance.

    Books in fewer orders than that cannot form such a pair, so they leave
    before the pairs are made.
    """
    t = Tables.of(spark, root)
    path = work_dir(spark, "baskets")
    lines = t.order_item.count()
    # A bestseller's lines are dealt over all tasks.
    hot = hot_keys(t.order_item, "BookID")
    known = spread_join(t.order_item.select("OrderID", "BookID"), distinct_keys(t.books, "BookID"), "BookID", hot)
    dealt(known, lines, "OrderID").distinct().write.parquet(path)
    baskets = spark.read.parquet(path)
    total = baskets.select("OrderID").distinct().count()
    counts = baskets.groupBy("BookID").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)
    often = dealt(spread_join(baskets, counts.select("BookID"), "BookID", hot), lines, "OrderID")
    left, right = often.withColumnRenamed("BookID", "BookA"), often.withColumnRenamed("BookID", "BookB")
    pairs = left.join(right, "OrderID").where(F.col("BookA") < F.col("BookB")).groupBy("BookA", "BookB")
    pairs = pairs.agg(F.count(F.lit(1)).alias("orders_together")).where(F.col("orders_together") >= min_orders)
    titled = counts.join(t.books.select("BookID", "Title"), "BookID")
    for side in ("A", "B"):
        pairs = pairs.join(
            titled.select(F.col("BookID").alias(f"Book{side}"), F.col("Title").alias(f"Title{side}"), F.col("orders").alias(f"orders_{side.lower()}")),
            f"Book{side}",
        )
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select(
        "BookA", "TitleA", "BookB", "TitleB", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together") * F.lit(float(total)) / by_chance).alias("lift"),
    )


def _loaded_again(rows: DataFrame, key: str, content: list[str]) -> DataFrame:
    """Rows whose content also stands under a smaller key, with that smallest key."""
    alike = rows.groupBy(*[F.col(c).alias(f"_{c}") for c in content]).agg(F.min(key).alias("original_key"), F.max(key).alias("_last"))
    repeated = alike.where(F.col("original_key") < F.col("_last"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in content]
    return rows.join(repeated, [*same, F.col(key) > F.col("original_key")]).dropDuplicates([key])


def find_rerun_duplicates(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Order lines and contracts that a repeated load may have inserted again under a new key.

    An order may truly hold two alike lines, so this is a list for review.
    """
    t = Tables.of(spark, root)
    lines = _loaded_again(t.order_item, "OrderItemID", ["OrderID", "BookID", "Quantity", "UnitPrice"])
    contracts = _loaded_again(t.contracts, "ContractID", ["AuthorID", "EmployeeID", "ContractType", "StartDate", "EndDate"])
    return lines.select(
        F.lit("order_item").alias("table_name"), F.col("OrderItemID").alias("row_key"), "original_key", line_value().alias("Revenue")
    ).unionByName(contracts.select(
        F.lit("contracts").alias("table_name"), F.col("ContractID").alias("row_key"), "original_key",
        F.lit(None).cast(LINE_VALUE).alias("Revenue"),
    ))


def genre_month_units(t: Tables) -> DataFrame:
    """(Genre, month, units): copies sold per genre and month number, spellings of a genre merged."""
    dated = t.book_orders.where(F.col("OrderDate").isNotNull()).select("OrderID", month_number("OrderDate").alias("month"))
    per_book = sums_per_book(
        distinct_lines(t).join(dated, "OrderID").select("BookID", "month", "Quantity"), t.order_item.count(), "month",
        units=F.coalesce(F.sum("Quantity"), F.lit(0)),
    )
    spelled = per_book.join(t.books.where(F.col("Genre").isNotNull()).select("BookID", "Genre"), "BookID")
    spelled = spelled.groupBy("Genre", "month").agg(F.sum("units").alias("units"))
    names = spelled.groupBy(relaxed("Genre").alias("_genre")).agg(
        F.min("Genre").alias("Genre"), F.collect_list(F.struct("month", "units")).alias("sales")
    )
    sales = names.select("Genre", F.inline("sales"))
    return sales.groupBy("Genre", "month").agg(F.sum("units").alias("units"))


def forecast_genre_units(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Copies each genre will sell in the next twelve months, and a test on the last twelve.

    A genre's sales of the year before are spread over the months as all
    genres together sold in the two years before. The test months are
    forecast in the same way, from the months before them only.
    """
    path = work_dir(spark, "genre-units")
    genre_month_units(Tables.of(spark, root)).write.parquet(path)
    sales = spark.read.parquet(path)
    last = sales.agg(F.max("month")).first()[0] or 0
    genres = sales.select("Genre").distinct()

    def year_after(end: int) -> DataFrame:
        # At most 24 rows, one for each month of the two years.
        past = sales.where(F.col("month").between(end - 23, end)).groupBy("month").agg(F.sum("units")).collect()
        totals = dict(past)
        years = [[max(totals.get(end - back + m, 0), 0) for m in range(1, 13)] for back in (24, 12)]
        shares = [[units / sum(year) for units in year] for year in years if sum(year)] or [[1 / 12] * 12]
        season = F.array(*[F.lit(sum(month) / len(shares)) for month in zip(*shares, strict=True)])
        level = sales.where(F.col("month").between(end - 11, end)).groupBy("Genre").agg(F.sum("units").alias("level"))
        spread = genres.join(level, "Genre", "left").select("Genre", "level", F.posexplode(season).alias("place", "share"))
        return spread.select(
            "Genre", (F.col("place") + end + 1).alias("month"),
            (F.greatest(F.coalesce("level", F.lit(0)), F.lit(0)) * F.col("share")).alias("forecast"),
        )

    both = year_after(last - 12).unionByName(year_after(last)).join(sales, ["Genre", "month"], "left")
    actual = F.when(F.col("month") <= last, F.coalesce("units", F.lit(0)))
    return both.select("Genre", month_label("month").alias("YearMonth"), actual.cast("bigint").alias("actual"), "forecast")


# SQL for DuckDB stating what the jobs return with their default parameters.

CLIENT_RETENTION_SQL = """
WITH seen AS (
  SELECT DISTINCT lower(strip_accents(rtrim(ClientName, ' '))) AS client, date_trunc('month', OrderDate) AS m
  FROM book_orders WHERE OrderDate IS NOT NULL
), first AS (SELECT client, MIN(m) AS c FROM seen GROUP BY 1),
sizes AS (SELECT c, COUNT(*) AS clients FROM first GROUP BY 1)
SELECT strftime(c, '%Y-%m') AS cohort, CAST(date_diff('month', c, m) AS INT) AS months_later, clients,
       COUNT(*) AS active, COUNT(*) / clients AS retention
FROM seen JOIN first USING (client) JOIN sizes USING (c) GROUP BY c, m, clients
"""

ORDER_STATUS_HISTORY_SQL = """
WITH valid AS (
  SELECT DISTINCT ChangeID, OrderID, ChangeType, NewStatus, ChangedAt FROM order_changes
  WHERE OrderID IN (SELECT OrderID FROM book_orders)
    AND (ChangeType <> 'status' OR NewStatus IN ('New', 'InProgress', 'Completed', 'Canceled'))
), gone AS (SELECT OrderID, MIN(ChangedAt) AS deleted FROM valid WHERE ChangeType = 'delete' GROUP BY 1),
moments AS (
  SELECT OrderID, ChangedAt, deleted, NewStatus AS Status
  FROM valid LEFT JOIN gone USING (OrderID) WHERE ChangeType = 'status' AND (deleted IS NULL OR ChangedAt < deleted)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY OrderID, ChangedAt ORDER BY ChangeID DESC, NewStatus DESC) = 1
), starts AS (
  SELECT * FROM moments
  QUALIFY Status IS DISTINCT FROM LAG(Status) OVER (PARTITION BY OrderID ORDER BY ChangedAt)
)
SELECT OrderID, Status, ChangedAt AS valid_from,
       COALESCE(LEAD(ChangedAt) OVER (PARTITION BY OrderID ORDER BY ChangedAt), deleted) AS valid_to
FROM starts
"""

BOOKS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT OrderID, BookID FROM order_item WHERE BookID IN (SELECT BookID FROM books)),
counts AS (SELECT BookID, COUNT(*) AS n FROM baskets GROUP BY 1),
pairs AS (
  SELECT a.BookID AS BookA, b.BookID AS BookB, COUNT(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.OrderID = b.OrderID AND a.BookID < b.BookID
  GROUP BY 1, 2 HAVING COUNT(*) >= 2
)
SELECT BookA, x.Title AS TitleA, BookB, y.Title AS TitleB, orders_together, ca.n AS orders_a, cb.n AS orders_b,
       orders_together * (SELECT COUNT(DISTINCT OrderID) FROM baskets) / (ca.n * cb.n) AS lift
FROM pairs JOIN counts ca ON ca.BookID = BookA JOIN counts cb ON cb.BookID = BookB
JOIN books x ON x.BookID = BookA JOIN books y ON y.BookID = BookB
"""

FIND_RERUN_DUPLICATES_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_item), kept AS (SELECT DISTINCT * FROM contracts), both_tables AS (
  SELECT 'order_item' AS table_name, OrderItemID AS row_key, Quantity * UnitPrice AS Revenue,
         MIN(OrderItemID) OVER (PARTITION BY OrderID, BookID, Quantity, UnitPrice) AS original_key FROM lines
  UNION ALL
  SELECT 'contracts', ContractID, NULL,
         MIN(ContractID) OVER (PARTITION BY AuthorID, EmployeeID, ContractType, StartDate, EndDate) FROM kept
)
SELECT table_name, row_key, original_key, Revenue FROM both_tables WHERE row_key > original_key
"""
