"""Order-dependent operators that stay distributed.

A window without PARTITION BY runs in one task, and a window partitioned by a
hot key (one genre holding a third of all books) puts that key in one task.
The operators here put the rows in order across all tasks first:

* ``in_order`` shuffles the rows into ranges of the whole sort order, sorts
  each range and gives every row its range and its place there. All sort keys
  take part, so equal leading values are split like any others, and keys may
  have any type that Spark sorts, text included.
* ``running_sum`` sums inside each range and adds one offset per range, the
  total of the ranges before it. ``consecutive_numbers`` needs only the places
  and the sizes of the ranges.
* ``rank_by`` counts rows per distinct sort value, then ranks the distinct
  values with ``running_sum``, so no task holds a whole partition.
* ``top_k_per_group`` takes the top k of hashed sub-groups first and then
  the top k of those survivors, which is exact because every member of a
  group's top k is in the top k of its sub-group.

Inputs of every size take the same plan, with as many ranges as the session
has shuffle partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import ensure_checkpoint_dir

# A sort key: column name and ascending flag. Ascending puts NULLs first and
# descending puts them last, as Spark's defaults do.
SortKey = tuple[str, bool]

_RANGE, _PLACE = "_range", "_place"
# Spark's increasing ids hold the partition above this many bits of row number.
_ROW_BITS = 33


def _sort_exprs(order: Sequence[SortKey]) -> list[Column]:
    return [F.col(c).asc() if asc else F.col(c).desc() for c, asc in order]


def in_order(df: DataFrame, order: Sequence[SortKey], ranges: int | None = None) -> DataFrame:
    """The rows with ``_range`` and ``_place``: which range of the order they fall in, and where in it, from 0.

    The result is stored in the session's checkpoint folder, since Spark
    samples the rows to choose the ranges and could choose others on a rerun.
    """
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = _sort_exprs(order)
    at = F.monotonically_increasing_id()
    ordered = df.repartitionByRange(ranges, *keys).sortWithinPartitions(*keys).withColumn(_PLACE, at)
    ensure_checkpoint_dir(df.sparkSession)
    ordered = ordered.checkpoint(eager=True).withColumn(_RANGE, F.shiftright(_PLACE, _ROW_BITS))
    return ordered.withColumn(_PLACE, F.col(_PLACE) - F.shiftleft(_RANGE, _ROW_BITS))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], broadcast: bool) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    if broadcast:
        renamed = F.broadcast(renamed)
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = part if cond is None else cond & part
    joined = left.join(renamed, cond, "inner")
    return joined.drop(*[f"_r_{k}" for k in keys])


def _offsets(totals: DataFrame, parts: Sequence[str], total: str) -> DataFrame:
    """Per range, and group if any, the sum of ``total`` over the ranges before it."""
    earlier = Window.partitionBy(*parts).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(*parts, _RANGE, F.sum(total).over(earlier).alias("_offset"))


def running_sum(
    df: DataFrame,
    value: str | Column,
    order: Sequence[SortKey],
    out: str,
    partition_by: Sequence[str] = (),
    ranges: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over this row and every row before it.

    Rows are taken one by one in ``order`` (a ROWS frame, so ties in the sort
    order accumulate row by row), within each combination of
    ``partition_by``. The order should be total (end it with a unique column)
    for the result to be repeatable. The input is read twice (once for a
    sample), so an expensive input should be materialized first.
    """
    parts = list(partition_by)
    valued = df.withColumn("_value", F.col(value) if isinstance(value, str) else value)
    staged = in_order(valued, [*[(p, True) for p in parts], *order], ranges)
    within = Window.partitionBy(*parts, _RANGE).orderBy(_PLACE).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = staged.groupBy(*parts, _RANGE).agg(F.sum("_value").alias("_total"))
    staged = staged.withColumn(out, F.sum("_value").over(within))
    # Without partition keys there is one offset per range, a number fixed by
    # ``ranges``, so the offsets are broadcast.
    joined = _null_safe_join(staged, _offsets(totals, parts, "_total"), [*parts, _RANGE], broadcast=not parts)
    out_type = joined.schema[out].dataType
    local, offset = F.col(out), F.col("_offset")
    # A sum skips NULLs and is NULL only while every value so far is NULL.
    total = F.when(local.isNull() & offset.isNull(), F.lit(None)).otherwise(
        F.coalesce(local, F.lit(0)) + F.coalesce(offset, F.lit(0))
    )
    return joined.withColumn(out, total.cast(out_type)).drop("_offset", "_value", _RANGE, _PLACE)


def consecutive_numbers(
    df: DataFrame,
    order: Sequence[SortKey],
    out: str,
    start: int | Column = 1,
    ranges: int | None = None,
) -> DataFrame:
    """Number rows start, start+1, ... in ``order`` with no gap and no repeat."""
    staged = in_order(df, order, ranges)
    sizes = staged.groupBy(_RANGE).agg(F.count(F.lit(1)).alias("_rows"))
    joined = staged.join(F.broadcast(_offsets(sizes, [], "_rows")), _RANGE)
    first = start if isinstance(start, Column) else F.lit(start)
    number = first.cast("bigint") + F.coalesce("_offset", F.lit(0)) + F.col(_PLACE)
    return joined.withColumn(out, number.cast("bigint")).drop("_offset", _RANGE, _PLACE)


def rank_by(
    df: DataFrame,
    partition_by: Sequence[str],
    value: str,
    descending: bool,
    out: str,
    dense: bool = False,
    ranges: int | None = None,
) -> DataFrame:
    """Rank rows by one value within groups, as RANK or DENSE_RANK would.

    RANK is 1 plus the number of rows of the group ordered strictly before;
    DENSE_RANK is 1 plus the number of distinct values before. NULLs order
    last when descending and first when ascending.
    """
    parts = list(partition_by)
    # The input is read three times (value ranges, counts, the final join),
    # so it is computed once and kept in the shared checkpoint folder.
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint(eager=True)
    counts = df.groupBy(*parts, value).agg(F.count(F.lit(1)).alias("_ties"))
    step = F.lit(1).cast("bigint") if dense else F.col("_ties")
    ranked = running_sum(counts, step, [(value, not descending)], "_through", parts, ranges)
    rank = F.col("_through") if dense else F.col("_through") - F.col("_ties") + 1
    ranked = ranked.select(*parts, value, rank.cast("int").alias(out))
    return _null_safe_join(df, ranked, [*parts, value], broadcast=False)


def top_k_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order: Sequence[SortKey],
    k: int,
    out: str,
    spread_by: str,
    spread: int = 16,
) -> DataFrame:
    """The first k rows of each group in ``order``, numbered 1..k in ``out``.

    ``spread_by`` is a column unique per row (such as the book id); rows are
    first cut to the top k of ``spread`` hashed sub-groups, then the small
    union is ranked per group. ``order`` should end with a unique column so
    that ties are cut repeatably.
    """
    parts = list(partition_by)
    sort = _sort_exprs(order)
    shard = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(spread))
    first = (
        df.withColumn("_shard", shard)
        .withColumn("_pos", F.row_number().over(Window.partitionBy(*parts, "_shard").orderBy(*sort)))
        .where(F.col("_pos") <= k)
        .drop("_shard", "_pos")
    )
    return first.withColumn(out, F.row_number().over(Window.partitionBy(*parts).orderBy(*sort))).where(
        F.col(out) <= k
    )
