"""The replayed shipment log against applying one event after the other."""

from __future__ import annotations

import json
import os
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lotledger.operators import shipment_log, warehouse_log
from lotledger.plans import shipment_log as plans
from lotledger.sources.tables import LOT_COLUMNS, SHIPMENT_COLUMNS, conform, read_lots, read_shipments, read_table
from tests import ledger_by_hand

LOG = ["dispatch_pastes", "dispatch_requests", "shipment_edits", "slip_deletes"]
START = datetime(2025, 1, 1)
LINES = ", ".join(f"{n} {t}" for n, t in SHIPMENT_COLUMNS)


def rows(df):
    return [r.asDict() for r in df.collect()]


def assert_equal(result, tables):
    ledger, outcomes = result
    lines, verdicts, _ = ledger_by_hand.replay(*map(rows, tables))
    assert {(o.kind, o.id): (o.applied, o.reason, o.lines) for o in outcomes.collect()} == verdicts
    found = {r["id"]: r for r in rows(ledger)}
    assert ledger.count() == len(found) and found == lines


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_one_event_after_the_other(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    tables = [read_table(spark, base, t) for t in LOG] + [read_lots(spark, base), read_shipments(spark, base)]
    assert_equal(plans.replay_shipment_log_with_outcomes(spark, base), tables)


def made_up(spark, seed):
    """A made-up log of scarce lots, where most verdicts depend on earlier ones."""
    r = random.Random(seed)
    lots, slips, plates = ["A", "B", "C", "D", "E"], ["S1", "S2", "S3", "S4"], ["12가 3456", "34나 5678"]
    at = lambda: START + timedelta(minutes=r.randint(0, 90))
    line = lambda: f"2025-01-01\t{r.randint(1, 3)}\t{r.choice(lots)}\tX\t{r.choice([1, 2, 3.5])}\t1\t{r.choice(plates)}"
    pastes = [(i, at(), "일자\t번호\tLOT\t화주\t출고수량\t수불중량\t차량\n" + "\n".join(line() for _ in range(r.randint(1, 3)))) for i in range(6)]
    requests, edits = [], []
    for b in range(25):
        now = at()
        requests += [(100 * b + k, b, k, r.choice(lots), r.choice([*slips, "2025010100" + "01"]), r.choice(plates), str(r.choice([1, 2, 4, 6.25])),
                      None, None, now) for k in range(r.randint(1, 3))]
    for b in range(12):
        edits += [(10 * b + k, b, k, r.randint(0, 14), r.choice([*plates, "34나 5678 ", "x"]), r.choice(["1", "2.5t", "7"]), at()) for k in range(2)]
    deletes = [(i, at(), r.choice([*slips, " S1 ", "202501010001", " ", None])) for i in range(10)]
    kinds = ["paste_id long, pasted_at timestamp_ntz, body string",
             "line_id long, batch_id long, seq int, lot_no string, out_no string, car_no string, out_qty string, batch_out_no string, "
             "batch_car_no string, requested_at timestamp_ntz",
             "edit_id long, batch_id long, seq int, id long, car_no string, out_qty string, edited_at timestamp_ntz",
             "delete_id long, requested_at timestamp_ntz, out_no string"]
    log = [spark.createDataFrame(t, k) for t, k in zip((pastes, requests, edits, deletes), kinds)]
    stock = spark.createDataFrame([(x, Decimal(q) if q else None) for x, q in zip(lots, [9, 14, 12, 500, None])], "lot_no string, bundle_qty decimal(10,1)")
    opening = spark.createDataFrame([(i, r.choice(slips), r.choice(lots), "p", Decimal(r.randint(1, 3)), START) for i in range(1, 13)], LINES)
    return [*log, stock, opening]


@pytest.mark.parametrize("seed", range(4))
def test_scarce_stock(spark, seed):
    tables = made_up(spark, seed)
    assert_equal(shipment_log.replay_shipment_log(*tables), tables)


def assert_both_equal(result, tables, uploads, changes):
    lots, lines, outcomes = result
    want_lines, verdicts, want_lots = ledger_by_hand.replay(*map(rows, [*tables, uploads, changes]))
    assert {(o.kind, o.id): (o.applied, o.reason) for o in outcomes.collect()} == {k: v[:2] for k, v in verdicts.items()}
    assert {r["lot_no"]: r for r in rows(lots)} == want_lots and lots.count() == len(want_lots)
    assert {r["id"]: r for r in rows(lines)} == want_lines and lines.count() == len(want_lines)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_both_ledgers_equal_one_event_after_the_other(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    tables = [read_table(spark, base, t) for t in LOG] + [read_lots(spark, base), read_shipments(spark, base)]
    assert_both_equal(plans.replay_warehouse_log_with_outcomes(spark, base), tables, read_table(spark, base, "receipt_uploads"),
                      read_table(spark, base, "lot_changes"))


@pytest.mark.parametrize("seed", range(5))
def test_lots_come_go_and_change_their_keys(spark, seed):
    *log, lots, opening = made_up(spark, seed)
    r = random.Random(seed + 50)
    at, keys = (lambda: START + timedelta(minutes=r.randint(0, 90))), ["A", "B", "C", "D", "E", "F", "G"]
    kinds = [("change_id", "bigint"), ("changed_at", "timestamp_ntz"), ("action", "string"), ("new_lot_no", "string"), *LOT_COLUMNS]
    named = "change_id long, changed_at timestamp_ntz, action string, lot_no string, new_lot_no string, vessel_name string, owner_name string, bl_no string, maker string, bundle_qty int"
    changes = [(i, at(), r.choice(["insert", "update", "delete", "rename", "rename", "other"]), r.choice([*keys, None]), r.choice([*keys, " "]), "v",
                r.choice(["o", "o", None]), "b", "m", r.choice([5, 20, 40, None])) for i in range(30)]
    changes = conform(spark.createDataFrame(changes, named), kinds)
    rows_of = lambda: [[r.choice(keys), "v", "o", str(r.choice([3, 30])), "1"] for _ in range(r.randint(1, 3))]
    bodies = [(i, at(), {"headers": ["LOT", "선명", "화주", "수량", "중량"] + ["단위중량"] * (i % 2), "rows": [x + ["0.5"] * (i % 2) for x in rows_of()]}) for i in range(8)]
    bodies = [(i, t, json.dumps({**b, "totalQty": sum(int(x[3]) for x in b["rows"]), "totalWeight": len(b["rows"]) + (i == 3)})) for i, t, b in bodies]
    uploads = spark.createDataFrame(bodies, "upload_id long, uploaded_at timestamp_ntz, body string")
    lots = conform(lots, LOT_COLUMNS)
    assert_both_equal(warehouse_log.replay_warehouse_log(uploads, changes, *log, lots, opening), [*log, lots, opening], uploads, changes)


def test_json_bodies_and_an_empty_log(spark):
    pastes, requests, edits, deletes, lots, opening = made_up(spark, 9)
    body = lambda fields: F.to_json(F.struct(F.array_sort(F.collect_list(F.struct("seq", *fields))).alias("rows"))).alias("body")
    sent = requests.groupBy("batch_id").agg(F.min("requested_at").alias("requested_at"), body(["lot_no", "out_no", "car_no", "out_qty"]))
    changed = edits.groupBy("batch_id").agg(F.min("edited_at").alias("edited_at"), body(["id", "car_no", "out_qty"]))
    bad = [(900 + i, START, b) for i, b in enumerate(['{"rows": []}', "[]", "nonsense", json.dumps({"row": [{}]}), None])]
    ledger, outcomes = shipment_log.replay_posted_bodies(
        pastes, sent.union(spark.createDataFrame(bad, sent.schema)), changed, deletes, lots, opening)
    refused = {o.id for o in outcomes.where("reason = 'no_rows'").collect()}
    assert refused == {b[0] for b in bad}
    edits = edits.drop("edited_at").join(changed.select("batch_id", "edited_at"), "batch_id")
    assert_equal((ledger, outcomes.where("reason is null or reason <> 'no_rows'")), [pastes, requests, edits, deletes, lots, opening])
    nothing = [t.where("false") for t in (pastes, requests, edits, deletes)]
    ledger, outcomes = shipment_log.replay_shipment_log(*nothing, lots, opening)
    assert outcomes.count() == 0 and sorted(map(tuple, ledger.collect())) == sorted(map(tuple, opening.collect()))


def test_only_changed_groups_take_the_rows_of_a_later_run(spark):
    runs = [spark.createDataFrame(x, "label string, outcome string") for x in ([("a", "0"), ("b", "0"), ("c", "0")], [("b", "1"), ("c", "1")], [("c", "2")])]
    reruns = [spark.createDataFrame(x, "label string") for x in ([("b",), ("c",)], [("c",)])]
    assert sorted(map(tuple, warehouse_log._latest(runs, reruns).collect())) == [("a", "0"), ("b", "1"), ("c", "2")]


def test_lines_kept_after_deletions_and_edits(spark):
    lines = spark.createDataFrame([(i, s, "A", "p", Decimal(1), START) for i, s in [(1, "S1"), (2, "S2"), (3, None), (None, "S1"), (4, "S1"), (4, "S2")]], LINES)
    removed = shipment_log.removed_lines(lines, spark.createDataFrame([("S1", 7), ("S1", 5)], "out_no string, event long"))
    assert {r.gone for r in removed.collect()} == {5} and removed.count() == 3
    edits = spark.createDataFrame([(2, 3, None, ("q", Decimal(2))), (2, 4, None, (None, Decimal(3))), (1, 4, 5, ("q", Decimal(9)))],
                                  "id long, event long, gone long, new struct<car_no string, out_qty decimal(10,1)>")
    kept = shipment_log.kept_lines(lines, removed, edits).select("id", "out_no", "car_no", "out_qty")
    assert sorted(map(tuple, kept.collect())) == [(2, "S2", None, 3), (3, None, "p", 1), (4, "S2", "p", 1)]


def test_lines_that_no_change_names_stay_in_their_partitions(spark):
    lines = spark.range(0, 2000, 1, 5).selectExpr(
        "id", "concat('S', id) out_no", "'A' lot_no", "'p' car_no", "cast(1 as decimal(10,1)) out_qty", "timestamp_ntz'2025-01-01' out_date")
    removed = spark.createDataFrame([(3, "S3")], "id long, out_no string")
    edits = spark.createDataFrame([(1900, 3, None, ("q", Decimal(2)))], "id long, event long, gone long, new struct<car_no string, out_qty decimal(10,1)>")
    found = {}
    for row in shipment_log.kept_lines(lines, removed, edits).select("id", F.spark_partition_id().alias("part")).collect():
        found.setdefault(row.part, set()).add(row.id)
    assert sum(map(len, found.values())) == 1999
    whole = [set(range(at, at + 400)) - {3, 1900} for at in range(0, 2000, 400)]
    assert sum(any(len(part - ids) < 5 and ids <= part for ids in found.values()) for part in whole) == 5
