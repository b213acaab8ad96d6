"""Reshaping: one row of measures into metric rows, and a cross-tab in long form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def metric_rows(one_row: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    """Turn one row of measures into (metric, value) rows, values as double."""
    wide = one_row.select(*[expr.cast("double").alias(name) for name, expr in metrics.items()])
    return wide.unpivot([], list(metrics), "metric", "value")


def pivot_sum(cells: DataFrame, row: str, column: str, value: str, columns: list | None = None) -> DataFrame:
    """Cross-tab: one row per ``row`` value, one column per ``column`` value in sorted order.

    Each cell is the sum of ``value``; empty cells are 0. Rows with a NULL
    row or column value are left out, so no NULL column appears. The column
    values are passed in or collected, since they name the result's columns;
    use ``pivot_long`` where there may be very many.
    """
    present = cells.where(F.col(row).isNotNull() & F.col(column).isNotNull())
    names = columns or sorted(r[0] for r in present.select(column).distinct().collect())
    wide = present.groupBy(row).pivot(column, names).agg(F.sum(value))
    return wide.select(row, *[F.coalesce(F.col(f"`{n}`"), F.lit(0)).alias(str(n)) for n in names])


def pivot_long(cells: DataFrame, row: str, column: str, value: str) -> DataFrame:
    """Every (row, column) pair of occurring values with the sum of its cells, 0 where empty.

    Each row value is expanded over the list of column values, and the sums
    are joined to it, so any number of column values will do.
    """
    present = cells.where(F.col(row).isNotNull() & F.col(column).isNotNull())
    sums = present.groupBy(row, column).agg(F.sum(value).alias(value))
    every = F.lit(0).alias("_every")
    values = present.select(column).distinct().groupBy(every).agg(F.collect_list(column).alias("_values"))
    grid = present.select(row, every).distinct().join(values, "_every").select(row, F.explode("_values").alias(column))
    return grid.join(sums, [row, column], "left").select(row, column, F.coalesce(value, F.lit(0)).alias(value))
