"""Contract loads and changes under the contract rules.

The database guarded contracts with triggers that rejected a row with the
first broken rule. Here the rules are one ordered ``when`` chain (see
``quire.functions.contract_rules``) applied to whole batches: requests named
by owner e-mail are resolved in bulk, every request gets its verdict, and
accepted rows are appended under new keys. A batch load accepts all of a
batch or none of it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.contract_rules import first_broken_rule
from quire.functions.dates import DateLike, as_date
from quire.functions.text import relaxed
from quire.operators.changes import update_where
from quire.operators.lookup import resolve
from quire.plans.changes import append_requests
from quire.sources.store import TableStore, default_store
from quire.sources.tables import CONTRACTS, Tables

CONTRACT_COLUMNS = CONTRACTS.columns
UNKNOWN_OWNER = "Unknown owner"
AMBIGUOUS_OWNER = "Ambiguous owner"


def judge_requests(requests: DataFrame, authors: DataFrame, employees: DataFrame) -> DataFrame:
    """Resolve owner e-mails (relaxed) and give each request its first failing rule.

    Adds AuthorID and EmployeeID (set only when an e-mail names exactly one
    row), ``accepted`` and ``message``.
    """
    with_authors = resolve(
        requests,
        authors.where(F.col("Email").isNotNull()), "AuthorID",
        [(relaxed("AuthorEmail"), relaxed("Email"))], "author",
    )
    both = resolve(
        with_authors,
        employees.where(F.col("Email").isNotNull()), "EmployeeID",
        [(relaxed("EmployeeEmail"), relaxed("Email"))], "employee",
    )
    a_given = F.col("AuthorEmail").isNotNull()
    e_given = F.col("EmployeeEmail").isNotNull()
    unknown = (a_given & (F.col("author_matches") == 0)) | (e_given & (F.col("employee_matches") == 0))
    ambiguous = (a_given & (F.col("author_matches") > 1)) | (e_given & (F.col("employee_matches") > 1))
    # The contract rules see the resolved ids; an e-mail given counts as an owner.
    author_ref = F.when(a_given, F.coalesce(F.col("author_id"), F.lit(-1)))
    employee_ref = F.when(e_given, F.coalesce(F.col("employee_id"), F.lit(-1)))
    message = (
        F.when(unknown, F.lit(UNKNOWN_OWNER))
        .when(ambiguous, F.lit(AMBIGUOUS_OWNER))
        .otherwise(first_broken_rule(author_ref, employee_ref, "ContractType", "StartDate", "EndDate"))
    )
    return (
        both.withColumn("message", message)
        .withColumn("accepted", F.col("message").isNull())
        .withColumn("AuthorID", F.col("author_id"))
        .withColumn("EmployeeID", F.col("employee_id"))
        .drop("author_id", "employee_id", "author_matches", "employee_matches")
    )


def append_contracts(store: TableStore, t: Tables, accepted: DataFrame) -> DataFrame:
    """Append accepted requests not appended before, under new ContractIDs above the maximum."""
    return append_requests(store, "contracts", t.contracts, CONTRACT_COLUMNS, "ContractID", accepted)


def guarded_contract_insert(spark: SparkSession, root: str | Tables, store: TableStore | None = None) -> DataFrame:
    """Insert requested contracts named by owner e-mail, enforcing the contract rules.

    Returns one verdict per request; accepted requests are appended to the
    contracts and rejected ones quarantined with their message.
    """
    store = store or default_store(spark, "guarded_contract_insert", root)
    t = Tables.of(spark, root)
    verdicts = store.write_and_read("contract_requests_verdicts", judge_requests(t.contract_requests, t.authors, t.employees))
    append_contracts(store, t, verdicts.where(F.col("accepted")))
    store.append_new("contract_requests_quarantine", verdicts.where(~F.col("accepted")), "RequestID")
    return verdicts.select("RequestID", "AuthorID", "EmployeeID", "accepted", "message")


def load_batch(spark: SparkSession, root: str | Tables, store: TableStore | None = None) -> DataFrame:
    """Accept the whole batch of contract requests only if every request is valid."""
    store = store or default_store(spark, "load_batch", root)
    t = Tables.of(spark, root)
    verdicts = store.write_and_read("contract_batch_verdicts", judge_requests(t.contract_requests, t.authors, t.employees))
    summary = verdicts.agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum((~F.col("accepted")).cast("long")), F.lit(0)).alias("rejected"),
    ).withColumn("batch_accepted", F.col("rejected") == 0)
    row = summary.first()
    if row["batch_accepted"] and row["requests"] > 0:
        append_contracts(store, t, verdicts)
    return summary.select(
        F.col("requests").cast("bigint"), F.col("rejected").cast("bigint"), "batch_accepted"
    )


def close_employee_contracts(
    spark: SparkSession,
    root: str | Tables,
    email: str = "olfen.1@mailbox.test",
    end_date: DateLike = dt.date(2025, 12, 31),
    store: TableStore | None = None,
) -> DataFrame:
    """Close the open employee contracts of the employee with this e-mail (relaxed match).

    No match changes nothing; several matches fail the job before anything
    is written.
    """
    store = store or default_store(spark, "close_employee_contracts", root)
    t = Tables.of(spark, root)
    found = t.employees.where(relaxed("Email") == relaxed(F.lit(email))).select("EmployeeID").limit(2).collect()
    if len(found) > 1:
        raise ValueError(f"e-mail {email!r} names several employees; nothing was changed")
    contracts = t.contracts
    if found:
        cond = (
            (F.col("ContractType") == "Employee")
            & (F.col("EmployeeID") == F.lit(found[0][0]))
            & F.col("EndDate").isNull()
        )
        contracts = update_where(contracts, cond, {"EndDate": as_date(end_date)})
    return store.write_and_read("contracts", contracts.select(*CONTRACT_COLUMNS))


def guarded_contract_update(
    spark: SparkSession,
    root: str | Tables,
    new_end: DateLike = dt.date(2025, 12, 31),
    as_of: DateLike = None,
    store: TableStore | None = None,
) -> DataFrame:
    """Set EndDate on open employee contracts started by ``as_of``, keeping old values where a rule fails.

    ``new_end`` may be None to clear the end date. Returns every distinct
    contract after the change with ``changed`` and the rejected rows' message.
    """
    store = store or default_store(spark, "guarded_contract_update", root)
    c = Tables.of(spark, root).contracts.distinct()
    ref = as_date(as_of)
    matched = F.coalesce(
        (F.col("ContractType") == "Employee") & F.col("EndDate").isNull() & (F.col("StartDate") <= ref),
        F.lit(False),
    )
    new_value = F.lit(None).cast("date") if new_end is None else as_date(new_end)
    broken = first_broken_rule("AuthorID", "EmployeeID", "ContractType", "StartDate", new_value)
    staged = c.withColumn("_matched", matched).withColumn("_broken", F.when(F.col("_matched"), broken))
    changed = F.col("_matched") & F.col("_broken").isNull()
    out = update_where(staged, changed, {"EndDate": new_value}).select(
        *CONTRACT_COLUMNS, changed.alias("changed"), F.col("_broken").alias("message")
    )
    written = store.write_and_read("contracts_update_verdicts", out)
    store.write("contracts", written.select(*CONTRACT_COLUMNS))
    return written


# SQL for DuckDB stating what each job returns with its default parameters.

GUARDED_CONTRACT_INSERT_SQL = """
WITH ac AS (
  SELECT r.RequestID, COUNT(a.AuthorID) AS n, MIN(a.AuthorID) AS id
  FROM contract_requests r LEFT JOIN authors a
    ON a.Email IS NOT NULL AND lower(strip_accents(rtrim(a.Email))) = lower(strip_accents(rtrim(r.AuthorEmail)))
  GROUP BY r.RequestID
),
ec AS (
  SELECT r.RequestID, COUNT(e.EmployeeID) AS n, MIN(e.EmployeeID) AS id
  FROM contract_requests r LEFT JOIN employees e
    ON e.Email IS NOT NULL AND lower(strip_accents(rtrim(e.Email))) = lower(strip_accents(rtrim(r.EmployeeEmail)))
  GROUP BY r.RequestID
),
j AS (
  SELECT r.*, ac.n AS an, ac.id AS aid, ec.n AS en, ec.id AS eid,
    CASE
      WHEN (r.AuthorEmail IS NOT NULL AND ac.n = 0) OR (r.EmployeeEmail IS NOT NULL AND ec.n = 0) THEN 'Unknown owner'
      WHEN (r.AuthorEmail IS NOT NULL AND ac.n > 1) OR (r.EmployeeEmail IS NOT NULL AND ec.n > 1) THEN 'Ambiguous owner'
      WHEN (r.AuthorEmail IS NULL) = (r.EmployeeEmail IS NULL) THEN 'Exactly one of AuthorID or EmployeeID must be set'
      WHEN (r.AuthorEmail IS NOT NULL AND COALESCE(r.ContractType <> 'Author', true))
        OR (r.EmployeeEmail IS NOT NULL AND COALESCE(r.ContractType <> 'Employee', true))
        THEN 'ContractType must match owner (Author/Employee)'
      WHEN r.EndDate < r.StartDate THEN 'EndDate must be >= StartDate'
    END AS message
  FROM contract_requests r JOIN ac ON ac.RequestID = r.RequestID JOIN ec ON ec.RequestID = r.RequestID
)
SELECT RequestID, CASE WHEN an = 1 THEN aid END AS AuthorID, CASE WHEN en = 1 THEN eid END AS EmployeeID,
       message IS NULL AS accepted, message
FROM j
"""

LOAD_BATCH_SQL = """
SELECT COUNT(*) AS requests, COUNT(*) FILTER (WHERE NOT accepted) AS rejected,
       COUNT(*) FILTER (WHERE NOT accepted) = 0 AS batch_accepted
FROM (""" + GUARDED_CONTRACT_INSERT_SQL + """)
"""

CLOSE_EMPLOYEE_CONTRACTS_SQL = """
WITH e AS (
  SELECT EmployeeID FROM employees
  WHERE lower(strip_accents(rtrim(Email))) = lower(strip_accents(rtrim('olfen.1@mailbox.test')))
)
SELECT ContractID, AuthorID, EmployeeID, ContractType, StartDate,
       CASE WHEN ContractType = 'Employee' AND EndDate IS NULL AND EmployeeID IN (SELECT EmployeeID FROM e)
            THEN DATE '2025-12-31' ELSE EndDate END AS EndDate
FROM contracts
"""

GUARDED_CONTRACT_UPDATE_SQL = """
WITH c AS (SELECT DISTINCT * FROM contracts),
m AS (
  SELECT c.*,
    COALESCE(ContractType = 'Employee' AND EndDate IS NULL AND StartDate <= current_date, false) AS matched,
    CASE
      WHEN (AuthorID IS NULL) = (EmployeeID IS NULL) THEN 'Exactly one of AuthorID or EmployeeID must be set'
      WHEN (AuthorID IS NOT NULL AND COALESCE(ContractType <> 'Author', true))
        OR (EmployeeID IS NOT NULL AND COALESCE(ContractType <> 'Employee', true))
        THEN 'ContractType must match owner (Author/Employee)'
      WHEN DATE '2025-12-31' < StartDate THEN 'EndDate must be >= StartDate'
    END AS broken
  FROM c
)
SELECT ContractID, AuthorID, EmployeeID, ContractType, StartDate,
       CASE WHEN matched AND broken IS NULL THEN DATE '2025-12-31' ELSE EndDate END AS EndDate,
       matched AND broken IS NULL AS changed,
       CASE WHEN matched THEN broken END AS message
FROM m
"""
