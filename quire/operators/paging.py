"""Pages and previews of a table in a fixed order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quire.operators.ordering import consecutive_numbers

# The most rows a page may take from the front of each task.
NEAR = 100_000


def page(df: DataFrame, order: Sequence[str], offset: int, n: int) -> DataFrame:
    """Rows offset+1 .. offset+n by the columns in ``order`` (end the order with a key for a repeatable page).

    Spark finds a page near the front by the top rows of each task. For one
    further on, that would bring all earlier rows into one task; the rows are
    numbered across all tasks instead, and only those of the page are gathered.
    """
    if offset + n <= NEAR:
        return df.orderBy(*order).offset(offset).limit(n)
    numbered = consecutive_numbers(df, [(c, True) for c in order], "_number")
    return numbered.where(numbered["_number"].between(offset + 1, offset + n)).orderBy("_number").drop("_number")


def preview(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows, for a quick look at a table."""
    return page(df, order, 0, n)
