"""Continuous versions of the loads and reports, on Structured Streaming.

Each job reads a feed table as a file stream, records its progress in a
checkpoint folder on shared storage, and can be stopped and restarted any
number of times without losing or repeating input: Spark replays an
unfinished micro-batch, and every sink here is idempotent (results are
upserted into table snapshots keyed by the report's key, and appends carry
the request that produced them). When the whole feed has been read, the
result equals the batch job over the same tables.

By default a feed is the exported table itself (``root`` is then the folder
of exports); pass ``source`` to follow a landing folder that receives new
Parquet files instead. ``max_files`` limits
the files per micro-batch. The jobs run until the available input is
processed (``availableNow``) and return the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.dates import instant_wall_clock, wall_clock_instant, year_month
from quire.functions.money import MONEY_SUM, line_value
from quire.plans.changes import (
    append_resolved_lines,
    change_outcomes,
    merge_changes,
    resolve_line_requests,
)
from quire.operators.changes import delete_children
from quire.sources.store import TableStore, default_store
from quire.sources.tables import ORDER_STATUSES, SPECS, Tables, read_table

SEVEN_DAYS = "INTERVAL 7 DAYS"


def feed(spark: SparkSession, root: str, name: str, source: str | None = None, max_files: int | None = None) -> DataFrame:
    """A table as a stream of Parquet files under its declared schema."""
    reader = spark.readStream.schema(SPECS[name].schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if source is not None:
        return reader.parquet(source)
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{name}.parquet")
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return reader.parquet(f"{root}/{name}.parquet")
    # A stream follows folders, so a table in a single file is picked from its folder.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _checkpoint(store: TableStore, job: str, checkpoint: str | None) -> str:
    return checkpoint or f"{store.base}/_streams/{job}"


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def upsert(store: TableStore, name: str, updates: DataFrame, keys: list[str]) -> None:
    """Replace the rows of ``updates``' keys in a snapshot table and add new ones."""
    if store.exists(name):
        current = store.read(name)
        kept = current.join(updates.select(*keys), keys, "left_anti")
        merged = kept.unionByName(updates)
    else:
        merged = updates
    store.write(name, merged)


def _read_or_empty(spark: SparkSession, store: TableStore, name: str, schema: str) -> DataFrame:
    return store.read(name) if store.exists(name) else spark.createDataFrame([], schema)


# --- monthly revenue ------------------------------------------------------------------

def revenue_by_month_stream(
    spark: SparkSession,
    root: str,
    source: str | None = None,
    store: TableStore | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Keep monthly revenue current as order lines arrive.

    Repeated lines count once across batches; the state store keeps only the
    OrderItemIDs seen so far, since lines that share one are copies. Lines
    are dated through the orders table; lines of missing orders or NULL
    dates are left out. Months are few, so each micro-batch rewrites the
    whole monthly table in complete mode.
    """
    store = store or default_store(spark, "revenue_by_month_stream", source or root)
    orders = read_table(spark, root, "book_orders").select("OrderID", "OrderDate").where(F.col("OrderDate").isNotNull())
    lines = feed(spark, root, "order_item", source, max_files).dropDuplicates(["OrderItemID"])
    monthly = (
        lines.join(orders, "OrderID", "inner")
        .groupBy(year_month("OrderDate").alias("YearMonth"))
        .agg(F.sum(line_value()).alias("Revenue"))
        .select("YearMonth", F.coalesce("Revenue", F.lit(0)).cast(MONEY_SUM).alias("Revenue"))
    )

    def publish(batch: DataFrame, _epoch: int) -> None:
        store.write("monthly_revenue", batch)

    _run(monthly.writeStream.outputMode("complete").foreachBatch(publish), _checkpoint(store, "monthly_revenue", checkpoint))
    return _read_or_empty(spark, store, "monthly_revenue", "YearMonth string, Revenue decimal(31,2)")


# --- order change feed --------------------------------------------------------------------

def order_changes_stream(
    spark: SparkSession,
    root: str,
    source: str | None = None,
    store: TableStore | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Apply the order change feed continuously, upserting the orders table per micro-batch.

    The per-order outcome (any delete; the status of the latest change by
    ChangedAt, then ChangeID) is a maximum kept in the streaming state, so it
    is the same whatever the batch boundaries and arrival order, and a change
    delivered twice changes nothing. Each batch replaces the rows of the
    orders it touched (deleted orders drop out) and appends the ids of
    deleted orders; a replayed batch writes the same rows again. After the
    run, the order lines of deleted orders are removed in one pass.
    """
    store = store or default_store(spark, "order_changes_stream", source or root)
    t = Tables.of(spark, root)
    base_orders = t.book_orders
    changes = feed(spark, root, "order_changes", source, max_files)
    valid = changes.join(base_orders.select("OrderID"), "OrderID", "left_semi").where(
        (F.col("ChangeType") != "status") | F.coalesce(F.col("NewStatus").isin(list(ORDER_STATUSES)), F.lit(False))
    )
    outcomes = change_outcomes(valid)

    def publish(batch: DataFrame, _epoch: int) -> None:
        # The batch is written once and read back, so the upsert and the
        # deleted ids below read the same rows without recomputing the batch.
        updates = store.write_and_read("order_change_batch", batch)
        touched = updates.select("OrderID")
        base = read_table(spark, root, "book_orders") if isinstance(root, str) else Tables.of(spark, root).book_orders
        current = store.read("book_orders") if store.exists("book_orders") else base
        merged = merge_changes(base.join(touched, "OrderID", "left_semi"), updates)
        store.write("book_orders", current.join(touched, "OrderID", "left_anti").unionByName(merged))
        store.append("deleted_orders", updates.where(F.col("_deleted") == 1).select("OrderID"))

    _run(outcomes.writeStream.outputMode("update").foreachBatch(publish), _checkpoint(store, "order_changes", checkpoint))
    deleted = store.appended("deleted_orders")
    if deleted is not None:
        store.write("order_item", delete_children(t.order_item, "OrderID", deleted.select("OrderID").distinct()))
    return store.read("book_orders") if store.exists("book_orders") else base_orders.select(
        "OrderID", "OrderDate", "ClientName", "Status"
    )


# --- change counts per hour -------------------------------------------------------------------

def hourly_change_counts_stream(
    spark: SparkSession,
    root: str,
    source: str | None = None,
    store: TableStore | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Count status changes and deletes per hour of change time.

    A change counts only when it arrives at most seven days after it was
    made; that test is on the row itself, so the result does not depend on
    batch boundaries. The watermark on ChangedAt trails by eight days: a feed
    read in arrival order never brings a counted change that old, not even
    one exactly seven days late, so older state is dropped safely. A change
    delivered twice, with equal id and content, counts once.
    """
    store = store or default_store(spark, "hourly_change_counts_stream", source or root)
    changes = feed(spark, root, "order_changes", source, max_files)
    counted = (
        changes.where(F.col("ReceivedAt") <= F.col("ChangedAt") + F.expr(SEVEN_DAYS))
        .withColumn("_changed", wall_clock_instant("ChangedAt"))
        .withWatermark("_changed", "8 days")
        .dropDuplicates(["ChangeID", "OrderID", "ChangeType", "NewStatus", "_changed"])
    )
    hourly = counted.groupBy(F.window("_changed", "1 hour").alias("w")).agg(
        F.count_if(F.col("ChangeType") == "status").alias("status_changes"),
        F.count_if(F.col("ChangeType") == "delete").alias("deletes"),
    ).select(instant_wall_clock(F.col("w.start")).alias("window_start"), "status_changes", "deletes")

    def publish(batch: DataFrame, _epoch: int) -> None:
        upsert(store, "hourly_change_counts", batch, ["window_start"])

    _run(hourly.writeStream.outputMode("update").foreachBatch(publish), _checkpoint(store, "hourly_change_counts", checkpoint))
    return _read_or_empty(
        spark, store, "hourly_change_counts", "window_start timestamp_ntz, status_changes bigint, deletes bigint"
    )


# --- staged order lines -------------------------------------------------------------------------

def line_requests_stream(
    spark: SparkSession,
    root: str,
    source: str | None = None,
    store: TableStore | None = None,
    checkpoint: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Resolve staged order lines as they arrive and append the matched ones.

    Each micro-batch is resolved against the orders and books, its verdicts
    are upserted by RequestID, and matched lines are appended to order_item
    together with their RequestIDs in one snapshot, so a replayed batch
    appends nothing twice.
    """
    store = store or default_store(spark, "line_requests_stream", source or root)
    t = Tables.of(spark, root)
    requests = feed(spark, root, "line_requests", source, max_files)

    def publish(batch: DataFrame, _epoch: int) -> None:
        resolved = store.write_and_read("line_requests_batch", resolve_line_requests(batch, t.book_orders, t.books))
        append_resolved_lines(store, resolved, t.order_item)
        # A request's outcome never changes once resolved (orders and books
        # stay fixed meanwhile), so outcomes are appended, once per request.
        store.append_new("line_requests_outcome", resolved.select("RequestID", "outcome", "OrderID", "BookID"), "RequestID")

    _run(requests.writeStream.foreachBatch(publish), _checkpoint(store, "line_requests", checkpoint))
    outcomes = store.appended("line_requests_outcome")
    if outcomes is None:
        return spark.createDataFrame([], "RequestID bigint, outcome string, OrderID bigint, BookID bigint")
    return outcomes.select("RequestID", "outcome", "OrderID", "BookID")


# SQL for DuckDB stating what the hourly counts hold once the feed is read.
HOURLY_CHANGE_COUNTS_SQL = """
WITH counted AS (
  SELECT DISTINCT ChangeID, OrderID, ChangeType, NewStatus, ChangedAt FROM order_changes
  WHERE ReceivedAt <= ChangedAt + INTERVAL 7 DAY
)
SELECT date_trunc('hour', ChangedAt) AS window_start,
       COUNT(*) FILTER (WHERE ChangeType = 'status') AS status_changes,
       COUNT(*) FILTER (WHERE ChangeType = 'delete') AS deletes
FROM counted GROUP BY 1
"""
