"""Resolve natural keys (e-mails, ISBNs, client and date) to surrogate ids in bulk.

A lookup join can find no row, one row or several. Each staged row gets the
number of candidates and, when there is exactly one, its id. Candidates are
counted per key before the join, so a request meets one row at most, however
many rows share its key, and unmatched and ambiguous inputs are reported
instead of silently dropped or multiplied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def resolve(
    staged: DataFrame,
    parent: DataFrame,
    parent_id: str,
    conditions: list[tuple[Column, Column]],
    prefix: str,
) -> DataFrame:
    """Candidates per staged row: ``{prefix}_matches`` and ``{prefix}_id``.

    ``conditions`` pairs an expression over ``staged`` with one over
    ``parent``; a candidate satisfies all of them as equalities. The id is
    set only when there is exactly one candidate. Staged rows are returned
    once each, with every original column.
    """
    keys = [f"_k{i}" for i in range(len(conditions))]
    found = parent.select(F.col(parent_id).alias("_pid"), *[p.alias(k) for k, (_, p) in zip(keys, conditions, strict=True)])
    counted = found.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"{prefix}_matches"), F.min("_pid").alias("_first"))
    cond = None
    for k, (s, _) in zip(keys, conditions, strict=True):
        part = s == counted[k]
        cond = part if cond is None else cond & part
    n = F.coalesce(F.col(f"{prefix}_matches"), F.lit(0)).cast("bigint")
    return staged.join(counted, cond, "left").withColumns(
        {f"{prefix}_matches": n, f"{prefix}_id": F.when(n == 1, F.col("_first"))}
    ).drop("_first", *keys)
