"""The contract rules, as column expressions.

A contract has exactly one owner, an author or an employee; its type names
that owner; and it does not end before it starts. Only the first broken rule
is reported, in that order. The messages are the ones the database raised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SINGLE_OWNER_MESSAGE = "Exactly one of AuthorID or EmployeeID must be set"
OWNER_TYPE_MESSAGE = "ContractType must match owner (Author/Employee)"
DATE_ORDER_MESSAGE = "EndDate must be >= StartDate"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def breaks_single_owner(author: str | Column = "AuthorID", employee: str | Column = "EmployeeID") -> Column:
    """Both owners set, or neither."""
    return _c(author).isNull() == _c(employee).isNull()


def breaks_owner_type(
    author: str | Column = "AuthorID", employee: str | Column = "EmployeeID", kind: str | Column = "ContractType"
) -> Column:
    """An owner is set and the type does not name it exactly (a NULL type never does)."""
    k = _c(kind)
    not_author = ~F.coalesce(k == F.lit("Author"), F.lit(False))
    not_employee = ~F.coalesce(k == F.lit("Employee"), F.lit(False))
    return (_c(author).isNotNull() & not_author) | (_c(employee).isNotNull() & not_employee)


def breaks_date_order(start: str | Column = "StartDate", end: str | Column = "EndDate") -> Column:
    """The end date is set and earlier than the start date."""
    return F.coalesce(_c(end) < _c(start), F.lit(False))


def first_broken_rule(
    author: str | Column = "AuthorID",
    employee: str | Column = "EmployeeID",
    kind: str | Column = "ContractType",
    start: str | Column = "StartDate",
    end: str | Column = "EndDate",
) -> Column:
    """Message of the first broken contract rule, or NULL when all hold."""
    return (
        F.when(breaks_single_owner(author, employee), F.lit(SINGLE_OWNER_MESSAGE))
        .when(breaks_owner_type(author, employee, kind), F.lit(OWNER_TYPE_MESSAGE))
        .when(breaks_date_order(start, end), F.lit(DATE_ORDER_MESSAGE))
    )
