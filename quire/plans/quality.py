"""Integrity checks of the eight publisher tables, the quality summary, and the validated load.

The database enforced keys, uniqueness, references, CHECK and ENUM
constraints, column types and contract triggers row by row. Here each rule
is a set-based query over the whole table that returns its violations, so
all rules of all tables can run in one job and feed a summary, a quarantine
or a load that accepts only valid rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.contract_rules import (
    DATE_ORDER_MESSAGE,
    OWNER_TYPE_MESSAGE,
    SINGLE_OWNER_MESSAGE,
    breaks_date_order,
    breaks_owner_type,
    breaks_single_owner,
)
from quire.operators import integrity
from quire.session import ensure_checkpoint_dir
from quire.sources.store import TableStore, default_store
from quire.sources.tables import ORDER_ITEM, PUBLISHER_TABLES, SPECS, Tables

PARENT_TABLES = ("authors", "employees", "books", "book_orders")


def order_item_checks() -> dict:
    """Row checks of the order lines: at least one copy, and a price that is not negative."""
    return {"Quantity": F.col("Quantity") >= 1, "UnitPrice": F.col("UnitPrice") >= 0}


def extra_row_rules(name: str) -> list[integrity.RowRule]:
    """Row rules beyond the spec's: the line checks and the contract rules."""
    if name == "order_item":
        return [
            ("check", c, ~F.coalesce(cond, F.lit(True)), f"{c} fails its check")
            for c, cond in order_item_checks().items()
        ]
    if name == "contracts":
        return [
            ("single_owner", "AuthorID|EmployeeID", breaks_single_owner(), SINGLE_OWNER_MESSAGE),
            ("owner_type", "ContractType", breaks_owner_type(), OWNER_TYPE_MESSAGE),
            ("date_order", "EndDate", breaks_date_order(), DATE_ORDER_MESSAGE),
        ]
    return []


def table_violations(df: DataFrame, name: str, parents: dict[str, DataFrame]) -> DataFrame:
    """Every violation of one table: all row rules in one scan, then keys, uniqueness and references."""
    spec = SPECS[name]
    frames = [
        integrity.row_rule_violations(df, spec, integrity.spec_row_rules(spec) + extra_row_rules(name)),
        integrity.primary_key(df, spec),
    ]
    if spec.unique:
        frames.append(integrity.unique(df, spec))
    if spec.foreign_keys:
        frames.append(integrity.foreign_keys(df, spec, parents))
    return integrity.union_all(frames)


def not_null_violations(t: Tables) -> DataFrame:
    return integrity.union_all(integrity.not_null(t[s.name], s) for s in PUBLISHER_TABLES)


def primary_key_violations(t: Tables) -> DataFrame:
    return integrity.union_all(integrity.primary_key(t[s.name], s) for s in PUBLISHER_TABLES)


def unique_violations(t: Tables) -> DataFrame:
    return integrity.union_all(integrity.unique(t[s.name], s) for s in PUBLISHER_TABLES if s.unique)


def foreign_key_violations(t: Tables) -> DataFrame:
    parents = {name: t[name] for name in PARENT_TABLES}
    return integrity.union_all(
        integrity.foreign_keys(t[s.name], s, parents) for s in PUBLISHER_TABLES if s.foreign_keys
    )


def predicate_violations(t: Tables) -> DataFrame:
    return integrity.predicate(t.order_item, ORDER_ITEM, order_item_checks())


def enum_violations(t: Tables) -> DataFrame:
    return integrity.union_all(integrity.enums(t[s.name], s) for s in PUBLISHER_TABLES if s.enums)


def type_domain_violations(t: Tables) -> DataFrame:
    specs = [s for s in PUBLISHER_TABLES if s.max_lengths or "PublishYear" in s.columns]
    return integrity.union_all(integrity.type_domain(t[s.name], s) for s in specs)


def _contract_rule(t: Tables, rule: str, cond, column: str, message: str) -> DataFrame:
    c = t.contracts.where(cond)
    return c.select(
        F.lit("contracts").alias("table_name"),
        F.lit(rule).alias("rule"),
        F.col("ContractID").cast("string").alias("row_key"),
        F.lit(column).alias("column_name"),
        F.lit(message).alias("message"),
    ).distinct()


def single_owner_violations(t: Tables) -> DataFrame:
    return _contract_rule(t, "single_owner", breaks_single_owner(), "AuthorID|EmployeeID", SINGLE_OWNER_MESSAGE)


def owner_type_violations(t: Tables) -> DataFrame:
    return _contract_rule(t, "owner_type", breaks_owner_type(), "ContractType", OWNER_TYPE_MESSAGE)


def date_order_violations(t: Tables) -> DataFrame:
    return _contract_rule(t, "date_order", breaks_date_order(), "EndDate", DATE_ORDER_MESSAGE)


def check_not_null(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Rows leaving a required column empty, over all eight tables."""
    return not_null_violations(Tables.of(spark, root))


def check_primary_key(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Primary key values held by more than one row."""
    return primary_key_violations(Tables.of(spark, root))


def check_unique(spark: SparkSession, root: str | Tables) -> DataFrame:
    """E-mails and ISBNs that clash under the database's loose comparison."""
    return unique_violations(Tables.of(spark, root))


def check_foreign_key(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Child rows referring to a parent row that does not exist."""
    return foreign_key_violations(Tables.of(spark, root))


def check_predicate(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Order lines with a quantity below one or a negative price."""
    return predicate_violations(Tables.of(spark, root))


def check_enum(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Roles, statuses, contract types and tasks outside their domains."""
    return enum_violations(Tables.of(spark, root))


def check_type_domain(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Overlong text and publication years the column type cannot hold."""
    return type_domain_violations(Tables.of(spark, root))


def check_single_owner(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Contracts without exactly one owner."""
    return single_owner_violations(Tables.of(spark, root))


def check_owner_type(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Contracts whose type does not name the owner that is set."""
    return owner_type_violations(Tables.of(spark, root))


def check_date_order(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Contracts that end before they start."""
    return date_order_violations(Tables.of(spark, root))


def check_book_has_author(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Audit: books that no authorship row refers to."""
    t = Tables.of(spark, root)
    return t.books.join(integrity.distinct_keys(t.author_book, "BookID"), "BookID", "left_anti").select("BookID", "Title")


def check_order_has_items(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Audit: orders with status exactly 'Completed' that have no order line."""
    t = Tables.of(spark, root)
    completed = t.book_orders.where(F.col("Status") == "Completed")
    with_lines = integrity.distinct_keys(t.order_item, "OrderID")
    return completed.join(with_lines, "OrderID", "left_anti").select("OrderID", "OrderDate", "ClientName")


def all_violations(t: Tables) -> DataFrame:
    """Every violation of every rule over the eight tables."""
    parents = {name: t[name] for name in PARENT_TABLES}
    return integrity.union_all(table_violations(t[s.name], s.name, parents) for s in PUBLISHER_TABLES)


def data_quality_summary(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Violations per table and rule across every row check."""
    v = all_violations(Tables.of(spark, root))
    return v.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))


# --- validated load ----------------------------------------------------------------

def split_valid(t: Tables, name: str, accepted_parents: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Accepted rows and rejected rows (with the rules they break) of one table.

    A row is rejected when any violation names its key; a repeated key or
    unique value therefore rejects every row holding it. The keys of rejected
    rows are stored and sent to the scans of the rows, so these stay where
    they are, unless there are more than ``SENT_KEYS`` such keys.
    """
    spec = SPECS[name]
    rows = t[name].withColumn("_row_key", integrity.row_key(spec))
    bad = table_violations(t[name], name, accepted_parents).groupBy("row_key").agg(
        F.array_sort(F.collect_set("rule")).alias("rules")
    )
    ensure_checkpoint_dir(bad.sparkSession)
    bad = bad.checkpoint(eager=True)
    if bad.count() <= integrity.SENT_KEYS:
        bad = F.broadcast(bad)
    flagged = rows.join(bad, rows["_row_key"].eqNullSafe(bad["row_key"]), "left")
    accepted = flagged.where(F.col("rules").isNull()).select(*spec.columns)
    rejected = flagged.where(F.col("rules").isNotNull()).select(
        F.lit(name).alias("table_name"), F.col("_row_key").alias("row_key"), "rules", *spec.columns
    )
    return accepted, rejected


def load_publisher_tables(spark: SparkSession, root: str | Tables, store: TableStore | None = None) -> DataFrame:
    """Load the eight raw tables under declared schemas, validate, write clean and quarantine.

    Exact repeated rows are kept once. Parent tables are validated first;
    children are checked against the accepted parents, so children of
    rejected parents are rejected too. Accepted rows are written as clean
    table snapshots, rejected rows to a quarantine table with their rules.
    Returns rows read, accepted and rejected per table.
    """
    store = store or default_store(spark, "load_publisher_tables", root)
    raw = Tables.of(spark, root)
    # Each table is de-duplicated once and staged; every rule then reads the staged rows.
    t = Tables.from_frames(
        spark, {s.name: store.write_and_read(f"staged/{s.name}", raw[s.name].distinct()) for s in PUBLISHER_TABLES}
    )
    accepted: dict[str, DataFrame] = {}
    counts = []
    quarantine = []
    for spec in PUBLISHER_TABLES:
        good, bad = split_valid(t, spec.name, accepted)
        accepted[spec.name] = store.write_and_read(f"clean/{spec.name}", good)
        rejected = store.write_and_read(f"quarantine/{spec.name}", bad)
        quarantine.append(rejected)
        counts.append(
            raw[spec.name].agg(F.count(F.lit(1)).alias("rows_read")).select(
                F.lit(spec.name).alias("table_name"),
                "rows_read",
                F.lit(accepted[spec.name].count()).cast("bigint").alias("rows_accepted"),
                F.lit(rejected.count()).cast("bigint").alias("rows_rejected"),
            )
        )
    return integrity.union_all(counts)


# SQL for DuckDB stating what each check returns.

CHECK_NOT_NULL_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'authors' AS table_name, 'not_null' AS rule, CAST(AuthorID AS VARCHAR) AS row_key, 'Name' AS column_name, 'Name must not be NULL' AS message FROM authors WHERE Name IS NULL
  UNION ALL SELECT 'employees', 'not_null', CAST(EmployeeID AS VARCHAR), 'Name', 'Name must not be NULL' FROM employees WHERE Name IS NULL
  UNION ALL SELECT 'employees', 'not_null', CAST(EmployeeID AS VARCHAR), 'Role', 'Role must not be NULL' FROM employees WHERE Role IS NULL
  UNION ALL SELECT 'books', 'not_null', CAST(BookID AS VARCHAR), 'Title', 'Title must not be NULL' FROM books WHERE Title IS NULL
  UNION ALL SELECT 'books', 'not_null', CAST(BookID AS VARCHAR), 'ISBN', 'ISBN must not be NULL' FROM books WHERE ISBN IS NULL
  UNION ALL SELECT 'book_orders', 'not_null', CAST(OrderID AS VARCHAR), 'OrderDate', 'OrderDate must not be NULL' FROM book_orders WHERE OrderDate IS NULL
  UNION ALL SELECT 'book_orders', 'not_null', CAST(OrderID AS VARCHAR), 'ClientName', 'ClientName must not be NULL' FROM book_orders WHERE ClientName IS NULL
  UNION ALL SELECT 'book_orders', 'not_null', CAST(OrderID AS VARCHAR), 'Status', 'Status must not be NULL' FROM book_orders WHERE Status IS NULL
  UNION ALL SELECT 'contracts', 'not_null', CAST(ContractID AS VARCHAR), 'ContractType', 'ContractType must not be NULL' FROM contracts WHERE ContractType IS NULL
  UNION ALL SELECT 'contracts', 'not_null', CAST(ContractID AS VARCHAR), 'StartDate', 'StartDate must not be NULL' FROM contracts WHERE StartDate IS NULL
  UNION ALL SELECT 'author_book', 'not_null', COALESCE(CAST(AuthorID AS VARCHAR), '') || '|' || COALESCE(CAST(BookID AS VARCHAR), ''), 'AuthorID', 'AuthorID must not be NULL' FROM author_book WHERE AuthorID IS NULL
  UNION ALL SELECT 'author_book', 'not_null', COALESCE(CAST(AuthorID AS VARCHAR), '') || '|' || COALESCE(CAST(BookID AS VARCHAR), ''), 'BookID', 'BookID must not be NULL' FROM author_book WHERE BookID IS NULL
  UNION ALL SELECT 'employee_book', 'not_null', COALESCE(CAST(EmployeeID AS VARCHAR), '') || '|' || COALESCE(CAST(BookID AS VARCHAR), ''), 'EmployeeID', 'EmployeeID must not be NULL' FROM employee_book WHERE EmployeeID IS NULL
  UNION ALL SELECT 'employee_book', 'not_null', COALESCE(CAST(EmployeeID AS VARCHAR), '') || '|' || COALESCE(CAST(BookID AS VARCHAR), ''), 'BookID', 'BookID must not be NULL' FROM employee_book WHERE BookID IS NULL
  UNION ALL SELECT 'employee_book', 'not_null', COALESCE(CAST(EmployeeID AS VARCHAR), '') || '|' || COALESCE(CAST(BookID AS VARCHAR), ''), 'Task', 'Task must not be NULL' FROM employee_book WHERE Task IS NULL
  UNION ALL SELECT 'order_item', 'not_null', CAST(OrderItemID AS VARCHAR), 'OrderID', 'OrderID must not be NULL' FROM order_item WHERE OrderID IS NULL
  UNION ALL SELECT 'order_item', 'not_null', CAST(OrderItemID AS VARCHAR), 'BookID', 'BookID must not be NULL' FROM order_item WHERE BookID IS NULL
  UNION ALL SELECT 'order_item', 'not_null', CAST(OrderItemID AS VARCHAR), 'Quantity', 'Quantity must not be NULL' FROM order_item WHERE Quantity IS NULL
  UNION ALL SELECT 'order_item', 'not_null', CAST(OrderItemID AS VARCHAR), 'UnitPrice', 'UnitPrice must not be NULL' FROM order_item WHERE UnitPrice IS NULL
)
"""

CHECK_PRIMARY_KEY_SQL = """
SELECT 'authors' AS table_name, 'primary_key' AS rule, CAST(AuthorID AS VARCHAR) AS row_key, 'AuthorID' AS column_name, 'primary key held by ' || COUNT(*) || ' rows' AS message FROM authors WHERE AuthorID IS NOT NULL GROUP BY AuthorID HAVING COUNT(*) > 1
UNION ALL SELECT 'employees', 'primary_key', CAST(EmployeeID AS VARCHAR), 'EmployeeID', 'primary key held by ' || COUNT(*) || ' rows' FROM employees WHERE EmployeeID IS NOT NULL GROUP BY EmployeeID HAVING COUNT(*) > 1
UNION ALL SELECT 'books', 'primary_key', CAST(BookID AS VARCHAR), 'BookID', 'primary key held by ' || COUNT(*) || ' rows' FROM books WHERE BookID IS NOT NULL GROUP BY BookID HAVING COUNT(*) > 1
UNION ALL SELECT 'book_orders', 'primary_key', CAST(OrderID AS VARCHAR), 'OrderID', 'primary key held by ' || COUNT(*) || ' rows' FROM book_orders WHERE OrderID IS NOT NULL GROUP BY OrderID HAVING COUNT(*) > 1
UNION ALL SELECT 'contracts', 'primary_key', CAST(ContractID AS VARCHAR), 'ContractID', 'primary key held by ' || COUNT(*) || ' rows' FROM contracts WHERE ContractID IS NOT NULL GROUP BY ContractID HAVING COUNT(*) > 1
UNION ALL SELECT 'author_book', 'primary_key', AuthorID || '|' || BookID, 'AuthorID|BookID', 'primary key held by ' || COUNT(*) || ' rows' FROM author_book WHERE AuthorID IS NOT NULL AND BookID IS NOT NULL GROUP BY AuthorID, BookID HAVING COUNT(*) > 1
UNION ALL SELECT 'employee_book', 'primary_key', EmployeeID || '|' || BookID, 'EmployeeID|BookID', 'primary key held by ' || COUNT(*) || ' rows' FROM employee_book WHERE EmployeeID IS NOT NULL AND BookID IS NOT NULL GROUP BY EmployeeID, BookID HAVING COUNT(*) > 1
UNION ALL SELECT 'order_item', 'primary_key', CAST(OrderItemID AS VARCHAR), 'OrderItemID', 'primary key held by ' || COUNT(*) || ' rows' FROM order_item WHERE OrderItemID IS NOT NULL GROUP BY OrderItemID HAVING COUNT(*) > 1
"""

CHECK_UNIQUE_SQL = """
WITH a AS (SELECT AuthorID AS k, lower(strip_accents(rtrim(Email))) AS v FROM authors WHERE Email IS NOT NULL),
e AS (SELECT EmployeeID AS k, lower(strip_accents(rtrim(Email))) AS v FROM employees WHERE Email IS NOT NULL),
b AS (SELECT BookID AS k, lower(strip_accents(rtrim(ISBN))) AS v FROM books WHERE ISBN IS NOT NULL)
SELECT DISTINCT * FROM (
  SELECT 'authors' AS table_name, 'unique' AS rule, CAST(k AS VARCHAR) AS row_key, 'Email' AS column_name, 'Email clashes with another row''s value' AS message
  FROM a WHERE v IN (SELECT v FROM a GROUP BY v HAVING COUNT(DISTINCT k) > 1)
  UNION ALL SELECT 'employees', 'unique', CAST(k AS VARCHAR), 'Email', 'Email clashes with another row''s value'
  FROM e WHERE v IN (SELECT v FROM e GROUP BY v HAVING COUNT(DISTINCT k) > 1)
  UNION ALL SELECT 'books', 'unique', CAST(k AS VARCHAR), 'ISBN', 'ISBN clashes with another row''s value'
  FROM b WHERE v IN (SELECT v FROM b GROUP BY v HAVING COUNT(DISTINCT k) > 1)
)
"""

CHECK_FOREIGN_KEY_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'contracts' AS table_name, 'foreign_key' AS rule, CAST(ContractID AS VARCHAR) AS row_key, 'AuthorID' AS column_name, 'AuthorID refers to no authors row' AS message
  FROM contracts WHERE AuthorID IS NOT NULL AND AuthorID NOT IN (SELECT AuthorID FROM authors WHERE AuthorID IS NOT NULL)
  UNION ALL SELECT 'contracts', 'foreign_key', CAST(ContractID AS VARCHAR), 'EmployeeID', 'EmployeeID refers to no employees row'
  FROM contracts WHERE EmployeeID IS NOT NULL AND EmployeeID NOT IN (SELECT EmployeeID FROM employees WHERE EmployeeID IS NOT NULL)
  UNION ALL SELECT 'author_book', 'foreign_key', AuthorID || '|' || BookID, 'AuthorID', 'AuthorID refers to no authors row'
  FROM author_book WHERE AuthorID IS NOT NULL AND AuthorID NOT IN (SELECT AuthorID FROM authors WHERE AuthorID IS NOT NULL)
  UNION ALL SELECT 'author_book', 'foreign_key', AuthorID || '|' || BookID, 'BookID', 'BookID refers to no books row'
  FROM author_book WHERE BookID IS NOT NULL AND BookID NOT IN (SELECT BookID FROM books WHERE BookID IS NOT NULL)
  UNION ALL SELECT 'employee_book', 'foreign_key', EmployeeID || '|' || BookID, 'EmployeeID', 'EmployeeID refers to no employees row'
  FROM employee_book WHERE EmployeeID IS NOT NULL AND EmployeeID NOT IN (SELECT EmployeeID FROM employees WHERE EmployeeID IS NOT NULL)
  UNION ALL SELECT 'employee_book', 'foreign_key', EmployeeID || '|' || BookID, 'BookID', 'BookID refers to no books row'
  FROM employee_book WHERE BookID IS NOT NULL AND BookID NOT IN (SELECT BookID FROM books WHERE BookID IS NOT NULL)
  UNION ALL SELECT 'order_item', 'foreign_key', CAST(OrderItemID AS VARCHAR), 'OrderID', 'OrderID refers to no book_orders row'
  FROM order_item WHERE OrderID IS NOT NULL AND OrderID NOT IN (SELECT OrderID FROM book_orders WHERE OrderID IS NOT NULL)
  UNION ALL SELECT 'order_item', 'foreign_key', CAST(OrderItemID AS VARCHAR), 'BookID', 'BookID refers to no books row'
  FROM order_item WHERE BookID IS NOT NULL AND BookID NOT IN (SELECT BookID FROM books WHERE BookID IS NOT NULL)
)
"""

CHECK_PREDICATE_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'order_item' AS table_name, 'check' AS rule, CAST(OrderItemID AS VARCHAR) AS row_key, 'Quantity' AS column_name, 'Quantity fails its check' AS message FROM order_item WHERE Quantity < 1
  UNION ALL SELECT 'order_item', 'check', CAST(OrderItemID AS VARCHAR), 'UnitPrice', 'UnitPrice fails its check' FROM order_item WHERE UnitPrice < 0
)
"""

CHECK_ENUM_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'employees' AS table_name, 'enum' AS rule, CAST(EmployeeID AS VARCHAR) AS row_key, 'Role' AS column_name, 'Role outside its domain' AS message
  FROM employees WHERE Role NOT IN ('Editor', 'Proofreader', 'Translator', 'Designer')
  UNION ALL SELECT 'book_orders', 'enum', CAST(OrderID AS VARCHAR), 'Status', 'Status outside its domain'
  FROM book_orders WHERE Status NOT IN ('New', 'InProgress', 'Completed', 'Canceled')
  UNION ALL SELECT 'contracts', 'enum', CAST(ContractID AS VARCHAR), 'ContractType', 'ContractType outside its domain'
  FROM contracts WHERE ContractType NOT IN ('Author', 'Employee')
  UNION ALL SELECT 'employee_book', 'enum', EmployeeID || '|' || BookID, 'Task', 'Task outside its domain'
  FROM employee_book WHERE Task NOT IN ('Edit', 'Proofread', 'Translate', 'Design')
)
"""

CHECK_TYPE_DOMAIN_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'authors' AS table_name, 'domain' AS rule, CAST(AuthorID AS VARCHAR) AS row_key, 'Name' AS column_name, 'Name longer than 200 characters' AS message FROM authors WHERE length(Name) > 200
  UNION ALL SELECT 'authors', 'domain', CAST(AuthorID AS VARCHAR), 'Email', 'Email longer than 255 characters' FROM authors WHERE length(Email) > 255
  UNION ALL SELECT 'authors', 'domain', CAST(AuthorID AS VARCHAR), 'Phone', 'Phone longer than 50 characters' FROM authors WHERE length(Phone) > 50
  UNION ALL SELECT 'authors', 'domain', CAST(AuthorID AS VARCHAR), 'Country', 'Country longer than 100 characters' FROM authors WHERE length(Country) > 100
  UNION ALL SELECT 'employees', 'domain', CAST(EmployeeID AS VARCHAR), 'Name', 'Name longer than 200 characters' FROM employees WHERE length(Name) > 200
  UNION ALL SELECT 'employees', 'domain', CAST(EmployeeID AS VARCHAR), 'Email', 'Email longer than 255 characters' FROM employees WHERE length(Email) > 255
  UNION ALL SELECT 'books', 'domain', CAST(BookID AS VARCHAR), 'Title', 'Title longer than 300 characters' FROM books WHERE length(Title) > 300
  UNION ALL SELECT 'books', 'domain', CAST(BookID AS VARCHAR), 'Genre', 'Genre longer than 100 characters' FROM books WHERE length(Genre) > 100
  UNION ALL SELECT 'books', 'domain', CAST(BookID AS VARCHAR), 'ISBN', 'ISBN longer than 32 characters' FROM books WHERE length(ISBN) > 32
  UNION ALL SELECT 'book_orders', 'domain', CAST(OrderID AS VARCHAR), 'ClientName', 'ClientName longer than 200 characters' FROM book_orders WHERE length(ClientName) > 200
  UNION ALL SELECT 'books', 'domain', CAST(BookID AS VARCHAR), 'PublishYear', 'PublishYear outside 0 or 1901..2155' FROM books
  WHERE PublishYear IS NOT NULL AND PublishYear <> 0 AND PublishYear NOT BETWEEN 1901 AND 2155
)
"""

CHECK_SINGLE_OWNER_SQL = """
SELECT DISTINCT 'contracts' AS table_name, 'single_owner' AS rule, CAST(ContractID AS VARCHAR) AS row_key,
       'AuthorID|EmployeeID' AS column_name, 'Exactly one of AuthorID or EmployeeID must be set' AS message
FROM contracts WHERE (AuthorID IS NULL) = (EmployeeID IS NULL)
"""

CHECK_OWNER_TYPE_SQL = """
SELECT DISTINCT 'contracts' AS table_name, 'owner_type' AS rule, CAST(ContractID AS VARCHAR) AS row_key,
       'ContractType' AS column_name, 'ContractType must match owner (Author/Employee)' AS message
FROM contracts
WHERE (AuthorID IS NOT NULL AND COALESCE(ContractType <> 'Author', true))
   OR (EmployeeID IS NOT NULL AND COALESCE(ContractType <> 'Employee', true))
"""

CHECK_DATE_ORDER_SQL = """
SELECT DISTINCT 'contracts' AS table_name, 'date_order' AS rule, CAST(ContractID AS VARCHAR) AS row_key,
       'EndDate' AS column_name, 'EndDate must be >= StartDate' AS message
FROM contracts WHERE EndDate IS NOT NULL AND EndDate < StartDate
"""

CHECK_BOOK_HAS_AUTHOR_SQL = """
SELECT BookID, Title FROM books b WHERE NOT EXISTS (SELECT 1 FROM author_book ab WHERE ab.BookID = b.BookID)
"""

CHECK_ORDER_HAS_ITEMS_SQL = """
SELECT OrderID, OrderDate, ClientName FROM book_orders o
WHERE Status = 'Completed' AND NOT EXISTS (SELECT 1 FROM order_item oi WHERE oi.OrderID = o.OrderID)
"""

DATA_QUALITY_SUMMARY_SQL = (
    "SELECT table_name, rule, COUNT(*) AS violations FROM ("
    + " UNION ALL ".join(
        f"SELECT table_name, rule FROM ({q})"
        for q in (
            CHECK_NOT_NULL_SQL, CHECK_PRIMARY_KEY_SQL, CHECK_UNIQUE_SQL, CHECK_FOREIGN_KEY_SQL,
            CHECK_PREDICATE_SQL, CHECK_ENUM_SQL, CHECK_TYPE_DOMAIN_SQL, CHECK_SINGLE_OWNER_SQL,
            CHECK_OWNER_TYPE_SQL, CHECK_DATE_ORDER_SQL,
        )
    )
    + ") GROUP BY table_name, rule"
)
