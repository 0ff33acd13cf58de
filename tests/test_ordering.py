"""Order helpers against brute force, with one key holding most rows across many partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lotledger.functions.ordering import running_sum, with_position, with_runs


@pytest.fixture
def many_partitions(spark):
    """Keep every range partition, so the stitching across partitions is exercised."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, old)


def _rows():
    rnd = random.Random(7)
    rows = []
    for i in range(6000):
        key = "HOT" if i % 10 < 8 else f"K{i % 37}"
        rows.append((i, key, rnd.randint(-3, 9), rnd.choice(["a", "a", "b", None])))
    return rows


def test_running_sum_with_a_hot_key(spark, many_partitions):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, k string, v int, g string").repartition(8)
    out = running_sum(df, ["k"], ["id"], {"total": "v", "n": F.lit(1)}, max_group_rows=1000)
    assert out.where(F.col("k") == "HOT").select("_part").distinct().count() > 1
    got = {r.id: (r.total, r.n) for r in out.collect()}
    small = running_sum(df, ["k"], ["id"], {"total": "v", "n": F.lit(1)})
    assert "_part" not in small.columns
    assert {r.id: (r.total, r.n) for r in small.collect()} == got
    want, acc, cnt = {}, {}, {}
    for i, k, v, _ in sorted(rows):
        acc[k] = acc.get(k, 0) + v
        cnt[k] = cnt.get(k, 0) + 1
        want[i] = (acc[k], cnt[k])
    assert got == want


def test_positions_and_runs_span_partitions(spark, many_partitions):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, k string, v int, g string").repartition(8)
    pos = with_position(df, [F.col("v").desc(), F.col("id").asc()])
    ran = with_runs(pos, "g").select("id", "pos", "run", "run_start").collect()
    order = sorted(rows, key=lambda r: (-r[2], r[0]))
    want_pos = {r[0]: i + 1 for i, r in enumerate(order)}
    run, prev, want_run = 0, object(), {}
    for r in order:
        start = r[3] is None or prev is None or r[3] != prev
        run += start
        want_run[r[0]] = (run, start)
        prev = r[3]
    assert {r.id: r.pos for r in ran} == want_pos
    assert {r.id: (r.run, r.run_start) for r in ran} == want_run
    assert pos.select("_part").distinct().count() > 1


def test_running_sum_keeps_nine_decimals_on_both_paths(spark):
    df = spark.range(9).selectExpr("id", "'k' as k", "cast(0.000000001 as decimal(38,9)) as v").repartition(3)
    for limit in (1, 1000):
        out = running_sum(df, ["k"], ["id"], {"total": "v"}, max_group_rows=limit)
        assert [int(r.total * 10**9) for r in out.orderBy("id").collect()] == list(range(1, 10))
