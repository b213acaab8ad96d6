"""Behaviour that must not depend on how large an input is or how it is stored."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

from quire.operators.reshape import pivot_long
from quire.sources.store import TableStore
from quire.streaming import feeds


def test_cross_tab_of_very_many_columns(spark):
    cells = spark.range(12_000).selectExpr("if(id % 2 = 0, 'even', 'odd') as g", "cast(id as int) as y", "cast(1 as decimal(9,2)) as v")
    grid = pivot_long(cells, "g", "y", "v")
    assert grid.count() == 24_000
    assert grid.agg({"v": "sum"}).first()[0] == Decimal(12_000)


def test_rerun_after_a_failed_first_append(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    Path(f"{tmp_path}/appended/t/_temporary").mkdir(parents=True)
    rows = spark.createDataFrame([(1,), (2,)], "id long")
    store.append_new("t", rows, "id")
    store.append_new("t", rows, "id")
    assert store.appended("t").count() == 2


def test_streams_read_tables_stored_as_folders(spark, make_root):
    at = dt.datetime(2024, 5, 1, 10)
    # The last change arrives exactly seven days after it was made.
    rows = [(i, 1, "status", "New", at, at + dt.timedelta(days=d)) for i, d in enumerate((0, 6, 7))]
    root = make_root(order_changes=rows)
    found = feeds.hourly_change_counts_stream(spark, root, store=TableStore(spark, f"{root}/store"), max_files=1).collect()
    assert [(r["status_changes"], r["deletes"]) for r in found] == [(3, 0)]
