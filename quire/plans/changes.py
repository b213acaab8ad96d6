"""Bulk loads and changes of orders, order lines and books.

The jobs re-express the database's UPDATE, DELETE, cascade and staged
INSERT statements as whole-table transformations. Each writes its changed
tables as new snapshots through a ``TableStore`` and returns the result the
caller asked for; a failed job writes nothing that readers see. Lookups by
natural key report unmatched and ambiguous inputs instead of inserting
nothing or several rows, and new surrogate keys continue the existing
sequence without gaps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.dates import DateLike, as_date
from quire.functions.text import relaxed, relaxed_eq
from quire.operators.changes import (
    apply_defaults,
    blocking_children,
    delete_children,
    delete_where,
    remap_key,
    update_where,
)
from quire.operators.joins import hot_keys
from quire.operators.lookup import resolve
from quire.operators.ordering import consecutive_numbers
from quire.sources.store import TableStore, default_store
from quire.sources.tables import BOOK_ORDERS, ORDER_STATUSES, Tables

ORDER_COLUMNS = ["OrderID", "OrderDate", "ClientName", "Status"]
LINE_COLUMNS = ["OrderItemID", "OrderID", "BookID", "Quantity", "UnitPrice"]


def next_key(df: DataFrame, column: str) -> int:
    """One more than the largest key, or 1 for an empty table (a single scalar)."""
    top = df.agg(F.max(column)).first()[0]
    return 1 if top is None else int(top) + 1


def number_requests(requests: DataFrame, out: str, start: int) -> DataFrame:
    """Consecutive keys from ``start`` in arrival order (ReceivedAt, then RequestID)."""
    return consecutive_numbers(requests, [("ReceivedAt", True), ("RequestID", True)], out, start)


def assign_keys(spark: SparkSession, root: str | Tables, start: int | None = None) -> DataFrame:
    """Give every staged order line a new OrderItemID continuing the key sequence."""
    t = Tables.of(spark, root)
    first = start if start is not None else next_key(t.order_item, "OrderItemID")
    return number_requests(t.line_requests, "OrderItemID", first).select("RequestID", "OrderItemID")


def complete_order_batches(batches: list[DataFrame]) -> DataFrame:
    """Insert batches of orders that may omit columns, completed with declared defaults."""
    done = [apply_defaults(b, BOOK_ORDERS) for b in batches]
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out


def update_order_status(
    spark: SparkSession,
    root: str | Tables,
    client: str = "Veloria Book Distribution",
    on_date: DateLike = dt.date(2023, 12, 10),
    new_status: str = "Completed",
    store: TableStore | None = None,
) -> DataFrame:
    """Set the status of one client's orders on one date; write and return the orders table."""
    store = store or default_store(spark, "update_order_status", root)
    orders = Tables.of(spark, root).book_orders
    # Comparing text loosely is costly, so only orders of that date are compared.
    cond = F.when(F.col("OrderDate") == as_date(on_date), relaxed_eq("ClientName", client))
    updated = update_where(orders, cond, {"Status": F.lit(new_status)})
    return store.write_and_read("book_orders", updated.select(*ORDER_COLUMNS))


def delete_orders_where(
    spark: SparkSession, root: str | Tables, client: str = "Veloria Book Distribution", store: TableStore | None = None
) -> DataFrame:
    """Delete one client's canceled orders; write and return the remaining orders."""
    store = store or default_store(spark, "delete_orders_where", root)
    orders = Tables.of(spark, root).book_orders
    cond = F.when(relaxed_eq("Status", "Canceled"), relaxed_eq("ClientName", client))
    return store.write_and_read("book_orders", delete_where(orders, cond).select(*ORDER_COLUMNS))


def delete_cascade(
    spark: SparkSession, root: str | Tables, before: DateLike = dt.date(2021, 1, 1), store: TableStore | None = None
) -> DataFrame:
    """Delete canceled orders dated before ``before`` and their lines; return the remaining lines."""
    store = store or default_store(spark, "delete_cascade", root)
    t = Tables.of(spark, root)
    orders = t.book_orders
    doomed = F.when(F.col("OrderDate") < as_date(before), relaxed_eq("Status", "Canceled"))
    deleted = orders.where(F.coalesce(doomed, F.lit(False))).select("OrderID")
    store.write("book_orders", delete_where(orders, doomed).select(*ORDER_COLUMNS))
    lines = delete_children(t.order_item, "OrderID", deleted)
    return store.write_and_read("order_item", lines.select(*LINE_COLUMNS))


def delete_restrict(spark: SparkSession, root: str | Tables, store: TableStore | None = None) -> DataFrame:
    """Delete books without a publication year unless order lines still refer to them.

    Bridge rows of deleted books cascade; order lines restrict. Returns each
    book to delete with its blocking line count and whether it is blocked.
    """
    store = store or default_store(spark, "delete_restrict", root)
    t = Tables.of(spark, root)
    targets = t.books.where(F.col("PublishYear").isNull())
    verdict = store.write_and_read("book_delete_verdicts", blocking_children(targets, "BookID", t.order_item, "BookID"))
    gone = verdict.where(~F.col("blocked")).select("BookID")
    store.write("books", t.books.join(gone, "BookID", "left_anti"))
    store.write("author_book", delete_children(t.author_book, "BookID", gone))
    store.write("employee_book", delete_children(t.employee_book, "BookID", gone))
    return verdict


def cascade_key_change(t: Tables, mapping: DataFrame) -> dict[str, DataFrame]:
    """Books and every table referring to them, with BookIDs changed through ``mapping``.

    ``mapping`` has columns old and new; only keys of existing books are
    mapped, so references to no book keep their value.
    """
    valid = mapping.join(t.books.select(F.col("BookID").alias("old")), "old", "left_semi")
    changed = {name: remap_key(t[name], "BookID", valid) for name in ("books", "author_book", "employee_book")}
    return changed | {"order_item": remap_key(t.order_item, "BookID", valid, hot_keys(t.order_item, "BookID"))}


def write_tables(store: TableStore, frames: dict[str, DataFrame]) -> dict[str, str]:
    return {name: store.write(name, df) for name, df in frames.items()}


# --- order change feed ------------------------------------------------------------------

def classify_changes(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Each distinct change with ``ignored``: unknown order or unknown status.

    A change delivered several times (same ChangeID and content, another
    ReceivedAt) counts once; arrival time plays no part in the outcome.
    """
    once = changes.dropDuplicates(["ChangeID", "OrderID", "ChangeType", "NewStatus", "ChangedAt"])
    known = orders.select("OrderID").distinct().withColumn("_known", F.lit(True))
    bad_status = (F.col("ChangeType") == "status") & ~F.coalesce(F.col("NewStatus").isin(list(ORDER_STATUSES)), F.lit(False))
    return once.join(known, "OrderID", "left").withColumn(
        "ignored", F.col("_known").isNull() | bad_status
    ).drop("_known")


def change_outcomes(valid: DataFrame) -> DataFrame:
    """Per order: whether a delete arrived, and the status of the latest status change.

    The latest change is the one with the greatest ChangedAt, ties going to
    the higher ChangeID; arrival order does not matter.
    """
    is_status = F.col("ChangeType") == "status"
    return valid.groupBy("OrderID").agg(
        F.max((F.col("ChangeType") == "delete").cast("int")).alias("_deleted"),
        F.max_by(F.when(is_status, F.col("NewStatus")), F.when(is_status, F.struct("ChangedAt", "ChangeID"))).alias("_status"),
    )


def merge_changes(orders: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Orders after the changes: deleted orders removed, statuses replaced."""
    merged = orders.join(outcomes, "OrderID", "left")
    kept = merged.where(F.coalesce(F.col("_deleted"), F.lit(0)) == 0)
    return kept.select("OrderID", "OrderDate", "ClientName", F.coalesce("_status", "Status").alias("Status"))


def apply_order_changes(spark: SparkSession, root: str | Tables, store: TableStore | None = None) -> DataFrame:
    """Merge the order change feed into the orders; deletes cascade to order lines."""
    store = store or default_store(spark, "apply_order_changes", root)
    t = Tables.of(spark, root)
    # Stored once, since three results are made of it.
    classified = store.write_and_read("order_changes_classified", classify_changes(t.order_changes, t.book_orders))
    outcomes = change_outcomes(classified.where(~F.col("ignored")))
    store.write("order_changes_ignored", classified.where(F.col("ignored")).drop("ignored"))
    deleted = outcomes.where(F.col("_deleted") == 1).select("OrderID")
    store.write("order_item", delete_children(t.order_item, "OrderID", deleted))
    return store.write_and_read("book_orders", merge_changes(t.book_orders, outcomes))


# --- staged order lines ----------------------------------------------------------------

def resolve_line_requests(requests: DataFrame, orders: DataFrame, books: DataFrame) -> DataFrame:
    """Outcome of each staged line: matched, ambiguous, unmatched or invalid.

    Candidate orders share the OrderDate and the client name (relaxed);
    candidate books share the ISBN (relaxed). Ids are kept only for
    matched and invalid requests.
    """
    # Candidates share the order date, so only orders on requested dates are
    # compared by client name; the loose comparison is costly per row.
    requested_days = requests.select("OrderDate").where(F.col("OrderDate").isNotNull()).distinct()
    orders = orders.join(requested_days, "OrderDate", "left_semi")
    with_orders = resolve(
        requests, orders, "OrderID",
        [(F.col("OrderDate"), F.col("OrderDate")), (relaxed("ClientName"), relaxed("ClientName"))],
        "order",
    )
    both = resolve(with_orders, books, "BookID", [(relaxed("ISBN"), relaxed("ISBN"))], "book")
    outcome = (
        F.when((F.col("order_matches") == 0) | (F.col("book_matches") == 0), F.lit("unmatched"))
        .when((F.col("order_matches") > 1) | (F.col("book_matches") > 1), F.lit("ambiguous"))
        .when(F.coalesce((F.col("Quantity") < 1) | (F.col("UnitPrice") < 0), F.lit(False)), F.lit("invalid"))
        .otherwise(F.lit("matched"))
    )
    single = F.col("outcome").isin("matched", "invalid")
    return both.withColumn("outcome", outcome).withColumn(
        "OrderID", F.when(single, F.col("order_id"))
    ).withColumn("BookID", F.when(single, F.col("book_id"))).drop("order_id", "book_id", "order_matches", "book_matches")


def append_requests(
    store: TableStore, name: str, base: DataFrame, columns: list[str], key: str, accepted: DataFrame
) -> DataFrame:
    """Append accepted requests that were not appended before, under new keys; return the table.

    Rows added from requests go to an append-only table ``{name}_additions``
    that carries the RequestID of each row, so the large base table is never
    rewritten and a rerun or a replayed batch appends nothing twice. New keys
    continue above the current maximum in arrival order (ReceivedAt, then
    RequestID). The current table is the base rows plus all additions.
    """
    added = store.appended(f"{name}_additions")
    fresh = accepted
    current = base.select(*columns)
    if added is not None:
        fresh = accepted.join(added.select("RequestID"), "RequestID", "left_anti")
        current = current.unionByName(added.select(*columns))
    numbered = number_requests(fresh, key, next_key(current, key))
    store.append(f"{name}_additions", numbered.select(*columns, "RequestID"))
    return base.select(*columns).unionByName(store.appended(f"{name}_additions").select(*columns))


def append_resolved_lines(store: TableStore, resolved: DataFrame, base_lines: DataFrame) -> DataFrame:
    """Append the matched line requests to order_item; quarantine the others."""
    matched = resolved.where(F.col("outcome") == "matched")
    written = append_requests(store, "order_item", base_lines, LINE_COLUMNS, "OrderItemID", matched)
    store.append_new("line_requests_quarantine", resolved.where(F.col("outcome") != "matched"), "RequestID")
    return written


def insert_lines_by_lookup(spark: SparkSession, root: str | Tables, store: TableStore | None = None) -> DataFrame:
    """Resolve staged order lines by client, date and ISBN, and append the matched ones."""
    store = store or default_store(spark, "insert_lines_by_lookup", root)
    t = Tables.of(spark, root)
    resolved = store.write_and_read(
        "line_requests_outcome", resolve_line_requests(t.line_requests, t.book_orders, t.books)
    )
    append_resolved_lines(store, resolved, t.order_item)
    return resolved.select("RequestID", "outcome", "OrderID", "BookID")


# SQL for DuckDB stating what each job returns with its default parameters.

ASSIGN_KEYS_SQL = """
SELECT RequestID,
       (SELECT COALESCE(MAX(OrderItemID), 0) FROM order_item) + ROW_NUMBER() OVER (ORDER BY ReceivedAt, RequestID) AS OrderItemID
FROM line_requests
"""

UPDATE_ORDER_STATUS_SQL = """
SELECT OrderID, OrderDate, ClientName,
       CASE WHEN lower(strip_accents(rtrim(ClientName))) = lower(strip_accents(rtrim('Veloria Book Distribution')))
             AND OrderDate = DATE '2023-12-10' THEN 'Completed' ELSE Status END AS Status
FROM book_orders
"""

DELETE_ORDERS_WHERE_SQL = """
SELECT OrderID, OrderDate, ClientName, Status FROM book_orders
WHERE NOT COALESCE(lower(strip_accents(rtrim(ClientName))) = lower(strip_accents(rtrim('Veloria Book Distribution')))
                   AND lower(strip_accents(rtrim(Status))) = 'canceled', false)
"""

DELETE_CASCADE_SQL = """
SELECT * FROM order_item
WHERE OrderID NOT IN (
  SELECT OrderID FROM book_orders
  WHERE lower(strip_accents(rtrim(Status))) = 'canceled' AND OrderDate < DATE '2021-01-01' AND OrderID IS NOT NULL
) OR OrderID IS NULL
"""

DELETE_RESTRICT_SQL = """
SELECT b.BookID, COALESCE(c.n, 0) AS blocking_lines, COALESCE(c.n, 0) > 0 AS blocked
FROM books b LEFT JOIN (SELECT BookID, COUNT(*) AS n FROM order_item GROUP BY BookID) c ON c.BookID = b.BookID
WHERE b.PublishYear IS NULL
"""

APPLY_ORDER_CHANGES_SQL = """
WITH once AS (SELECT DISTINCT ChangeID, OrderID, ChangeType, NewStatus, ChangedAt FROM order_changes),
valid AS (
  SELECT * FROM once
  WHERE OrderID IN (SELECT OrderID FROM book_orders)
    AND NOT (ChangeType = 'status' AND NOT COALESCE(NewStatus IN ('New', 'InProgress', 'Completed', 'Canceled'), false))
),
deleted AS (SELECT DISTINCT OrderID FROM valid WHERE ChangeType = 'delete'),
latest AS (
  SELECT OrderID, NewStatus FROM valid WHERE ChangeType = 'status'
  QUALIFY ROW_NUMBER() OVER (PARTITION BY OrderID ORDER BY ChangedAt DESC, ChangeID DESC) = 1
)
SELECT o.OrderID, o.OrderDate, o.ClientName, COALESCE(l.NewStatus, o.Status) AS Status
FROM book_orders o LEFT JOIN latest l ON l.OrderID = o.OrderID
WHERE o.OrderID NOT IN (SELECT OrderID FROM deleted)
"""

INSERT_LINES_BY_LOOKUP_SQL = """
WITH oc AS (
  SELECT r.RequestID, COUNT(o.OrderID) AS n, MIN(o.OrderID) AS id
  FROM line_requests r LEFT JOIN book_orders o
    ON o.OrderDate = r.OrderDate AND lower(strip_accents(rtrim(o.ClientName))) = lower(strip_accents(rtrim(r.ClientName)))
  GROUP BY r.RequestID
),
bc AS (
  SELECT r.RequestID, COUNT(b.BookID) AS n, MIN(b.BookID) AS id
  FROM line_requests r LEFT JOIN books b ON lower(strip_accents(rtrim(b.ISBN))) = lower(strip_accents(rtrim(r.ISBN)))
  GROUP BY r.RequestID
),
j AS (
  SELECT r.RequestID, oc.n AS on_, oc.id AS oid, bc.n AS bn, bc.id AS bid,
    CASE WHEN oc.n = 0 OR bc.n = 0 THEN 'unmatched'
         WHEN oc.n > 1 OR bc.n > 1 THEN 'ambiguous'
         WHEN r.Quantity < 1 OR r.UnitPrice < 0 THEN 'invalid'
         ELSE 'matched' END AS outcome
  FROM line_requests r JOIN oc ON oc.RequestID = r.RequestID JOIN bc ON bc.RequestID = r.RequestID
)
SELECT RequestID, outcome,
       CASE WHEN outcome IN ('matched', 'invalid') THEN oid END AS OrderID,
       CASE WHEN outcome IN ('matched', 'invalid') THEN bid END AS BookID
FROM j
"""
