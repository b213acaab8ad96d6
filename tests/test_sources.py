"""Sources and sinks: declared schemas, CSV round trips, catalog tables, snapshot store."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from quire.sources.store import TableStore
from quire.sources.tables import SPECS, Tables, read_table


def test_exports_are_read_under_declared_schemas(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for name, spec in SPECS.items():
        assert read_table(spark, root, name).schema == spec.schema
    assert Tables(spark, root).order_item.schema["UnitPrice"].dataType.simpleString() == "decimal(10,2)"


def test_store_reads_the_newest_committed_snapshot(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    assert not store.exists("t")
    store.write("t", spark.createDataFrame([(1,)], "x int"))
    store.write("t", spark.createDataFrame([(2,), (3,)], "x int"))
    assert sorted(r.x for r in store.read("t").collect()) == [2, 3]
    # A snapshot folder without a commit marker, as a failed write leaves it, is ignored.
    (tmp_path / "store" / "t" / "v99999999999999999999-unfinished").mkdir()
    assert sorted(r.x for r in store.read("t").collect()) == [2, 3]


def test_date_filters_accept_text_and_dates(spark):
    from quire.functions.dates import within_dates

    df = spark.createDataFrame([(dt.date(2025, 1, 1),), (dt.date(2025, 2, 1),), (None,)], "d date")
    assert within_dates(df, "d").count() == 3
    assert within_dates(df, "d", "2025-01-15").count() == 1
    assert within_dates(df, "d", date_to=dt.date(2025, 1, 1)).count() == 1


def test_pages_follow_the_order(spark):
    from quire.operators.paging import page, preview

    df = spark.range(100).selectExpr("id", "id % 7 AS g")
    assert [r.id for r in page(df, ["g", "id"], 10, 3).collect()] == [70, 77, 84]
    assert [r.id for r in preview(df, ["id"], 4).collect()] == [0, 1, 2, 3]


def test_scale_settings_apply_to_a_running_session(spark):
    from quire.session import configure_for_scale

    before = spark.conf.get("spark.sql.shuffle.partitions")
    configure_for_scale(spark, shuffle_partitions=12)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "12"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    spark.conf.set("spark.sql.shuffle.partitions", before)
    spark.conf.unset("spark.sql.streaming.stateStore.providerClass")


def test_command_line_lists_and_runs_jobs(spark, data_dir, capsys):
    from quire.__main__ import jobs, main

    registry = jobs()
    assert {"title_pareto", "check_unique", "order_changes_stream", "genre_rank"} <= set(registry)
    assert main(["run", "table_counts", f"{data_dir}/sf0.001", "--show", "8"]) == 0
    assert "order_item" in capsys.readouterr().out


def test_money_is_formatted_with_separators(spark):
    from quire.functions.money import format_money

    df = spark.createDataFrame([(D("1555.5"),), (D("-0.01"),)], "v decimal(31,2)")
    assert [r.f for r in df.select(format_money("v").alias("f")).collect()] == ["1,555.50", "-0.01"]


def test_command_line_passes_parameters(spark, data_dir, capsys):
    from quire.__main__ import main, parse_params

    assert parse_params(["k=3", "cutoff=50.5", "country=Poland"]) == {"k": 3, "cutoff": 50.5, "country": "Poland"}
    assert main(["run", "top_genres_by_units", f"{data_dir}/sf0.001", "--param", "k=2"]) == 0
    shown = [line for line in capsys.readouterr().out.splitlines() if line.startswith("|") and "TotalSold" not in line]
    assert len(shown) == 2
