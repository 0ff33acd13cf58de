"""Joins with ledgers that may be too large to broadcast."""

import pytest

from lotledger.functions import partitioning
from lotledger.operators import dispatch, sheet_checks


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_busy_keys_are_joined_in_slices_with_the_same_rows(spark, how):
    rows = spark.createDataFrame([(i, "busy" if i % 2 else f"k{i % 7}") for i in range(200)] + [(200, None), (201, "none")], "id long, key string")
    ledger = spark.createDataFrame([("busy", 1), *[(f"k{i}", i) for i in range(6)]], "key string, value int")
    busy = partitioning.busy_keys(rows, "key", slice_rows=30)
    assert [tuple(r) for r in busy.collect()] == [("busy", 4)]
    got, want = partitioning.join_ledger(rows, ledger, "key", how, busy), rows.join(ledger, "key", how)
    assert got.columns == want.columns
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_lots_are_not_broadcast_to_find_suggestions(spark):
    lots = spark.createDataFrame([("AB12",), ("AB13",)], "lot_no string")
    lines = spark.createDataFrame([(1, "ab1 2"), (1, "AB12"), (2, "XB13")], "paste_id long, lot_no string")
    found = sheet_checks.suggest_lots(lines, lots)
    assert sorted(map(tuple, found.collect())) == [("XB13", "AB13", 1, 1), ("ab1 2", "AB12", 0, 1)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "ShuffledHashJoin [lot_no" in plan and "SortMergeJoin [_key" in plan


def test_a_task_groups_a_bounded_number_of_lines(spark, monkeypatch):
    """Nearly every line is a group of its own, so more lines must mean more tasks instead of larger ones."""
    monkeypatch.setattr(partitioning, "GROUPED_ROWS", 100)
    lines = spark.range(1000).selectExpr("id", "string(id % 990) out_no", "'L' lot_no", "string(null) car_no", "1 out_qty", "timestamp_ntz'2025-01-01' out_date")
    found = dispatch.duplicate_imported_lines(lines)
    assert sorted((int(r.out_no), r.copies, r.first_id, r.last_id) for r in found.collect()) == [(i, 2, i, i + 990) for i in range(10)]
    assert found._jdf.queryExecution().sparkPlan().toString().count("10), REPARTITION_BY_NUM") == 1
    assert partitioning.spread_groups(lines, "out_no").rdd.getNumPartitions() == 10


def test_only_named_keys_and_few_others_are_marked(spark):
    """The others need not be moved to be joined, so the mark must hold for every key, null and repeated ones included."""
    rows = spark.range(5000).selectExpr("id", "if(id % 1000 = 7, null, concat('k', id % 2500)) key")
    for key, keys in (("key", spark.createDataFrame([("k3",), ("k3",), (None,), ("none",)], "key string")),
                      ("id", spark.createDataFrame([(3,), (2503,), (7,), (-1,)], "id int"))):
        marked = partitioning.mark_keys(rows, keys, key)
        assert marked.columns == ["id", "key", "_named"] and marked.count() == 5000
        named = {r.id for r in marked.where("_named").collect()}
        assert named >= {3, 2503, 7} and len(named) < 20
    assert not partitioning.mark_keys(rows, rows.where("false"), "id").where("_named").count()
