"""Bulk changes to tables held as DataFrames.

Row-at-a-time INSERT, UPDATE and DELETE become transformations that return
the changed table: an update is one projection of ``when`` expressions, a
delete is a filter, a cascade is an anti-join of each child against the
deleted keys, and a key change is a join to an (old, new) mapping. Written
results go to new snapshots; nothing is changed in place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.joins import spread_join
from quire.sources.tables import TableSpec


def _true(cond: Column) -> Column:
    """A condition where NULL counts as false, as in a WHERE clause."""
    return F.coalesce(cond, F.lit(False))


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns where ``cond`` is true; other rows keep every value."""
    hit = _true(cond)
    return df.withColumns(
        {c: F.when(hit, v).otherwise(F.col(c)).cast(df.schema[c].dataType) for c, v in assignments.items()}
    )


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; a NULL condition keeps the row."""
    return df.where(~_true(cond))


def delete_children(child: DataFrame, column: str, deleted_keys: DataFrame) -> DataFrame:
    """Remove child rows whose reference is one of the deleted parent keys.

    ``deleted_keys`` has one column of keys. Rows referring to no parent at
    all are kept; only the deleted parents' children go.
    """
    keys = deleted_keys.select(F.col(deleted_keys.columns[0]).alias(column))
    return child.join(keys, column, "left_anti")


def blocking_children(parents: DataFrame, key: str, child: DataFrame, column: str) -> DataFrame:
    """Per parent row to delete: how many child rows refer to it, and whether that blocks the delete."""
    counts = child.groupBy(F.col(column).alias(key)).agg(F.count(F.lit(1)).alias("blocking_lines"))
    return (
        parents.select(key)
        .join(counts, key, "left")
        .select(
            key,
            F.coalesce("blocking_lines", F.lit(0)).cast("bigint").alias("blocking_lines"),
            (F.coalesce("blocking_lines", F.lit(0)) > 0).alias("blocked"),
        )
    )


def remap_key(df: DataFrame, column: str, mapping: DataFrame, hot: Sequence = ()) -> DataFrame:
    """Replace key values through an (old, new) mapping; unmapped values stay.

    Rows of the ``hot`` keys are dealt over all tasks.
    """
    m = mapping.select(F.col("old").alias(column), F.col("new").alias("_new_key"))
    cols = [F.coalesce("_new_key", F.col(column)).cast(df.schema[column].dataType).alias(column) if c == column else F.col(c) for c in df.columns]
    return spread_join(df, m, column, hot, "left").select(*cols)


def apply_defaults(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Complete an insert batch that omits columns.

    Omitted columns take their declared default, or NULL without one;
    columns the batch gives keep their values, explicit NULLs included.
    The result has the table's columns in order and types.
    """
    given = set(rows.columns)
    out = []
    for field in spec.schema.fields:
        if field.name in given:
            out.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            default = spec.defaults.get(field.name)
            out.append(F.lit(default).cast(field.dataType).alias(field.name))
    return rows.select(*out)


def insert_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows by column name."""
    return target.unionByName(rows.select(*target.columns))
