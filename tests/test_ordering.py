"""The range-split ordered operators give exactly what a plain window gives."""

from __future__ import annotations

import random
from decimal import Decimal as D

from pyspark.sql import Window
from pyspark.sql import functions as F

from quire.operators.ordering import consecutive_numbers, in_order, rank_by, running_sum, top_k_per_group


def _rows(n: int, seed: int):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # Few distinct values, so ties cross range bounds; a few NULLs.
        v = None if rng.random() < 0.05 else D(rng.choice([0, 1, 5, 5, 5, 7, 20, 300])) + D("0.25")
        rows.append((i, rng.choice(["a", "b", "c", None]), v))
    return rows


def test_running_sum_equals_the_plain_window(spark):
    df = spark.createDataFrame(_rows(500, 1), "id bigint, g string, v decimal(10,2)").repartition(7)
    order = [("v", False), ("id", True)]
    got = {r.id: r.cum for r in running_sum(df, "v", order, "cum", ranges=6).collect()}
    w = Window.orderBy(F.col("v").desc(), F.col("id")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = {r.id: r.cum for r in df.select("id", F.sum("v").over(w).alias("cum")).collect()}
    assert got == want


def test_running_sum_within_groups_equals_the_plain_window(spark):
    df = spark.createDataFrame(_rows(400, 2), "id bigint, g string, v decimal(10,2)")
    order = [("v", True), ("id", True)]
    got = {r.id: r.cum for r in running_sum(df, "v", order, "cum", partition_by=["g"], ranges=5).collect()}
    w = Window.partitionBy("g").orderBy(F.col("v").asc(), "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = {r.id: r.cum for r in df.select("id", F.sum("v").over(w).alias("cum")).collect()}
    assert got == want


def test_rank_and_dense_rank_equal_the_window_functions(spark):
    df = spark.createDataFrame(_rows(300, 3), "id bigint, g string, v decimal(10,2)")
    w = Window.partitionBy("g").orderBy(F.col("v").desc())
    want = {r.id: (r.r, r.d) for r in df.select("id", F.rank().over(w).alias("r"), F.dense_rank().over(w).alias("d")).collect()}
    ranks = {r.id: r.rk for r in rank_by(df, ["g"], "v", True, "rk", ranges=4).collect()}
    dense = {r.id: r.rk for r in rank_by(df, ["g"], "v", True, "rk", dense=True, ranges=4).collect()}
    assert ranks == {k: v[0] for k, v in want.items()}
    assert dense == {k: v[1] for k, v in want.items()}


def test_top_k_per_group_equals_row_number(spark):
    df = spark.createDataFrame(_rows(300, 4), "id bigint, g string, v decimal(10,2)")
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("id"))
    want = {(r.id, r.p) for r in df.select("id", F.row_number().over(w).alias("p")).where("p <= 3").collect()}
    got = {(r.id, r.pos) for r in top_k_per_group(df, ["g"], [("v", False), ("id", True)], 3, "pos", "id", spread=5).collect()}
    assert got == want


def test_consecutive_numbers_have_no_gap_and_follow_the_order(spark):
    import datetime as dt

    base = dt.datetime(2025, 1, 1)
    rows = [(i, base + dt.timedelta(minutes=(i * 7919) % 97)) for i in range(200)]
    df = spark.createDataFrame(rows, "RequestID bigint, ReceivedAt timestamp_ntz")
    got = consecutive_numbers(df, [("ReceivedAt", True), ("RequestID", True)], "k", start=1000, ranges=8).collect()
    expected = sorted(rows, key=lambda r: (r[1], r[0]))
    assert [r.k for r in sorted(got, key=lambda r: r.k)] == list(range(1000, 1200))
    assert [r.RequestID for r in sorted(got, key=lambda r: r.k)] == [r[0] for r in expected]


def test_running_sum_matches_for_generated_inputs(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    values = st.lists(st.one_of(st.none(), st.integers(min_value=-5, max_value=5)), min_size=1, max_size=60)

    @settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(values, st.integers(min_value=2, max_value=9))
    def check(vals, ranges):
        rows = [(i, None if v is None else D(v)) for i, v in enumerate(vals)]
        df = spark.createDataFrame(rows, "id bigint, v decimal(10,2)")
        order = [("v", False), ("id", True)]
        got = {r.id: r.cum for r in running_sum(df, "v", order, "cum", ranges=ranges).collect()}
        w = Window.orderBy(F.col("v").desc(), F.col("id")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        want = {r.id: r.cum for r in df.select("id", F.sum("v").over(w).alias("cum")).collect()}
        assert got == want

    check()


def test_text_order_with_one_hot_leading_value_is_split(spark):
    rows = [("same" if i % 10 else f"t{i:04}", i) for i in range(2000)]
    df = spark.createDataFrame(rows, "t string, id bigint").repartition(5)
    placed = in_order(df, [("t", True), ("id", True)], ranges=8)
    sizes = [r["count"] for r in placed.groupBy("_range").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * len(rows) / 8
    numbered = consecutive_numbers(df, [("t", True), ("id", True)], "n", ranges=8).orderBy("n").collect()
    assert [(r.t, r.id) for r in numbered] == sorted(rows)
    assert [r.n for r in numbered] == list(range(1, 2001))


def test_ordered_operators_on_an_empty_table(spark):
    df = spark.createDataFrame([], "t string, v bigint")
    assert running_sum(df, "v", [("t", True)], "cum").collect() == []
    assert consecutive_numbers(df, [("t", True)], "n").collect() == []
