"""Delivery lateness of the order change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.sources.tables import Tables

MICROS_PER_SECOND = 1_000_000


def late_changes_by_day(spark: SparkSession, root: str | Tables, lateness_seconds: int = 3600) -> DataFrame:
    """Changes per calendar day of change time, how many arrived late, and the largest delay.

    A change delivered several times counts once, at its earliest arrival.
    A change is late when it arrived more than ``lateness_seconds`` after it
    was made.
    """
    changes = Tables.of(spark, root).order_changes
    once = changes.groupBy("ChangeID").agg(
        F.min_by("ChangedAt", F.struct("ReceivedAt", "ChangedAt")).alias("ChangedAt"),
        F.min("ReceivedAt").alias("ReceivedAt"),
    )
    delay = F.timestamp_diff("MICROSECOND", F.col("ChangedAt"), F.col("ReceivedAt"))
    staged = once.select(F.to_date("ChangedAt").alias("change_date"), delay.alias("_delay"))
    return staged.groupBy("change_date").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("_delay") > F.lit(lateness_seconds * MICROS_PER_SECOND)).alias("late_changes"),
        F.floor(F.max("_delay") / F.lit(MICROS_PER_SECOND)).cast("bigint").alias("max_delay_seconds"),
    )


# SQL for DuckDB stating what the report returns with the default lateness.
LATE_CHANGES_BY_DAY_SQL = """
WITH once AS (
  SELECT ChangeID, arg_min(ChangedAt, (ReceivedAt, ChangedAt)) AS ChangedAt, MIN(ReceivedAt) AS ReceivedAt
  FROM order_changes GROUP BY ChangeID
)
SELECT CAST(ChangedAt AS DATE) AS change_date, COUNT(*) AS changes,
       COUNT(*) FILTER (WHERE ReceivedAt - ChangedAt > INTERVAL 1 HOUR) AS late_changes,
       CAST(floor(MAX(epoch_us(ReceivedAt) - epoch_us(ChangedAt)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM once GROUP BY 1
"""
