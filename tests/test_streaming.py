"""Streaming jobs survive stops and restarts and end equal to the batch jobs.

The feed is split into files in arrival order; the job runs on the first
files, stops, and runs again from its checkpoint after more files land.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quire.plans import changes, sales
from quire.sources.store import TableStore
from quire.sources.tables import read_table
from quire.streaming import feeds

SF = "sf0.001"


def _land(spark, df, folder: str, order: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` files in ``order``, one folder each, and return them."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    paths = []
    for p in range(1, parts + 1):
        path = f"{folder}/part-{p:03d}"
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture
def root(data_dir):
    return os.path.join(data_dir, SF)


def _feed_files(spark, staging: str, landing: str, paths: list[str]) -> None:
    """Move staged part folders' files into the landing folder, as a feed would deliver them."""
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(landing, f"{os.path.basename(p)}-{name}"))


def test_monthly_revenue_stream_restarts_and_counts_repeats_once(spark, root, tmp_path):
    lines = read_table(spark, root, "order_item")
    # Deliver every line twice, in separate halves of the feed.
    doubled = lines.withColumn("_o", F.col("OrderItemID")).unionByName(lines.withColumn("_o", F.col("OrderItemID") + 10**12))
    parts = _land(spark, doubled, str(tmp_path / "staged"), "_o", 4)
    landing = str(tmp_path / "landing")
    store = TableStore(spark, str(tmp_path / "store"))
    _feed_files(spark, str(tmp_path / "staged"), landing, parts[:2])
    feeds.revenue_by_month_stream(spark, root, source=landing, store=store, max_files=1)
    _feed_files(spark, str(tmp_path / "staged"), landing, parts[2:])
    got = feeds.revenue_by_month_stream(spark, root, source=landing, store=store, max_files=1)
    assert _rows(got) == _rows(sales.revenue_by_month(spark, root))


def test_order_changes_stream_equals_the_batch_merge(spark, root, tmp_path):
    changes_df = read_table(spark, root, "order_changes")
    parts = _land(spark, changes_df, str(tmp_path / "staged"), "ReceivedAt", 5)
    landing = str(tmp_path / "landing")
    store = TableStore(spark, str(tmp_path / "store"))
    _feed_files(spark, str(tmp_path / "staged"), landing, parts[:3])
    feeds.order_changes_stream(spark, root, source=landing, store=store, max_files=2)
    _feed_files(spark, str(tmp_path / "staged"), landing, parts[3:])
    got = feeds.order_changes_stream(spark, root, source=landing, store=store, max_files=2)
    want = changes.apply_order_changes(spark, root, store=TableStore(spark, str(tmp_path / "batch")))
    assert _rows(got) == _rows(want)


def test_hourly_counts_stream_equals_the_row_rule(spark, root, tmp_path):
    changes_df = read_table(spark, root, "order_changes")
    parts = _land(spark, changes_df, str(tmp_path / "staged"), "ReceivedAt", 4)
    landing = str(tmp_path / "landing")
    store = TableStore(spark, str(tmp_path / "store"))
    _feed_files(spark, str(tmp_path / "staged"), landing, parts[:1])
    feeds.hourly_change_counts_stream(spark, root, source=landing, store=store, max_files=1)
    _feed_files(spark, str(tmp_path / "staged"), landing, parts[1:])
    got = feeds.hourly_change_counts_stream(spark, root, source=landing, store=store, max_files=1)
    counted = (
        changes_df.where(F.col("ReceivedAt") <= F.col("ChangedAt") + F.expr("INTERVAL 7 DAYS"))
        .select("ChangeID", "ChangedAt", "ChangeType").distinct()
    )
    want = counted.groupBy(F.date_trunc("hour", "ChangedAt").cast("timestamp_ntz").alias("window_start")).agg(
        F.count_if(F.col("ChangeType") == "status").alias("status_changes"),
        F.count_if(F.col("ChangeType") == "delete").alias("deletes"),
    )
    assert _rows(got) == _rows(want)


def test_line_request_stream_equals_the_batch_lookup(spark, root, tmp_path):
    requests = read_table(spark, root, "line_requests")
    parts = _land(spark, requests, str(tmp_path / "staged"), "ReceivedAt", 3)
    landing = str(tmp_path / "landing")
    store = TableStore(spark, str(tmp_path / "store"))
    _feed_files(spark, str(tmp_path / "staged"), landing, parts[:1])
    feeds.line_requests_stream(spark, root, source=landing, store=store, max_files=1)
    _feed_files(spark, str(tmp_path / "staged"), landing, parts[1:])
    got = feeds.line_requests_stream(spark, root, source=landing, store=store, max_files=1)
    want = changes.insert_lines_by_lookup(spark, root, store=TableStore(spark, str(tmp_path / "batch")))
    assert _rows(got) == _rows(want)
    appended = store.appended("order_item_additions")
    assert appended.count() == appended.select("OrderItemID").distinct().count() == got.where("outcome = 'matched'").count()


def test_streams_run_on_the_rocksdb_state_store(spark, root, tmp_path):
    key = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        got = feeds.revenue_by_month_stream(spark, root, store=TableStore(spark, str(tmp_path / "store")))
        assert _rows(got) == _rows(sales.revenue_by_month(spark, root))
    finally:
        spark.conf.unset(key)
