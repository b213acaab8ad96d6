"""Exact money arithmetic.

Prices are DECIMAL(10,2). A line's value is Quantity * UnitPrice, which Spark
types as DECIMAL(21,2); sums of it are DECIMAL(31,2). Sums stay exact and do
not depend on how rows are partitioned. Ratios are taken in double only at
the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_VALUE = "DECIMAL(21,2)"
MONEY_SUM = "DECIMAL(31,2)"
RUNNING_SUM = "DECIMAL(38,2)"


def line_value(quantity: str = "Quantity", price: str = "UnitPrice") -> Column:
    """Quantity times unit price, exact; NULL when either is NULL."""
    return (F.col(quantity) * F.col(price)).cast(LINE_VALUE)


def money_sum(c: str | Column) -> Column:
    """Exact sum of money values; NULL when every input is NULL."""
    return F.sum(c).cast(MONEY_SUM)


def money_sum_or_zero(c: str | Column) -> Column:
    """Exact sum of money values with NULL counted as 0."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)


def share(part: str | Column, total: str | Column, scale: float = 1.0) -> Column:
    """scale * part / total as double; NULL when the total is 0 or NULL."""
    p = F.col(part) if isinstance(part, str) else part
    t = F.col(total) if isinstance(total, str) else total
    return F.try_divide(F.lit(scale) * p.cast("double"), t.cast("double"))


def format_money(c: str | Column) -> Column:
    """Money for display: thousands separators and two decimal places, such as '1,555.50'."""
    return F.format_number(F.col(c) if isinstance(c, str) else c, 2)
