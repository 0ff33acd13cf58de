"""Lot change-log jobs against a plain-Python, one-change-at-a-time statement of the rules."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pandas as pd
import pytest

from lotledger.operators import lot_changes as ops
from lotledger.plans import lot_changes as plans
from lotledger.sources.tables import LOT_COLUMNS, conform

FOLDERS = ["sf0.001", "odd"]
ATTRS = ["vessel_name", "owner_name", "cargo_no", "bl_no", "maker", "cargo_type", "steel_type", "size",
         "bundle_qty", "mt_weight"]


def _t(base, name):
    df = pd.read_parquet(os.path.join(base, f"{name}.parquet"))
    return df.astype(object).where(df.notna(), None)


def _blank(v):
    return v is None or v.strip() == ""


def _ordered(base):
    return _t(base, "lot_changes").sort_values(["changed_at", "change_id"]).to_dict("records")


def _py(v):
    return v.to_pydatetime() if isinstance(v, pd.Timestamp) else v


@pytest.mark.parametrize("folder", FOLDERS)
def test_single_actions(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    lots = {r["lot_no"]: r for r in _t(base, "lots").to_dict("records")}
    ship = _t(base, "shipments")
    lines: dict = {}
    for k in ship["lot_no"]:
        lines[k] = lines.get(k, 0) + 1
    changes = _ordered(base)
    # inserts
    added, rejects = set(), set()
    for c in (c for c in changes if c["action"] == "insert"):
        k = c["lot_no"]
        if k is not None and (k in lots or k in added):
            rejects.add((c["change_id"], "duplicate"))
        elif _blank(k) or any(c[x] is None for x in ["vessel_name", "owner_name", "bl_no", "maker"]):
            rejects.add((c["change_id"], "null_required"))
        else:
            added.add(k)
    got_added, got_rejects = plans.insert_lots_with_rejects(spark, base)
    assert {r.lot_no for r in got_added.collect()} == added
    assert {tuple(r) for r in got_rejects.collect()} == rejects
    # updates
    last = {}
    for c in (c for c in changes if c["action"] == "update"):
        last[c["lot_no"]] = c
    got = {r.lot_no: r for r in plans.update_lots(spark, base).collect()}
    assert set(got) == set(lots)
    for k, lot in lots.items():
        assert got[k].updated == (k in last)
        for a in ATTRS:
            assert getattr(got[k], a) == (last[k][a] if k in last else lot[a])
    # deletes
    want = set()
    for c in (c for c in changes if c["action"] == "delete"):
        k = c["lot_no"]
        out = "blank" if _blank(k) else "unknown" if k not in lots else "referenced" if k in lines else "deleted"
        want.add((c["change_id"], k, out))
    assert {tuple(r) for r in plans.delete_lots(spark, base).collect()} == want
    # renames
    named, targets, want = set(), set(), set()
    for c in (c for c in changes if c["action"] == "rename"):
        k, n = c["lot_no"], c["new_lot_no"]
        if k not in lots:
            out = "unknown"
        elif k in named:
            out = "repeat"
        elif _blank(n) or n in lots or n in targets:
            out = "collision"
        else:
            out = "renamed"
            targets.add(n)
        if k is not None:
            named.add(k)
        want.add((c["change_id"], k, n, out, lines.get(k, 0) if out == "renamed" else 0))
    assert {tuple(r) for r in plans.rename_lots(spark, base).collect()} == want
    # duplicate inserts and undeletable lots
    dup = {(c["change_id"], c["lot_no"], _py(lots[c["lot_no"]]["date_at"])) for c in changes
           if c["action"] == "insert" and c["lot_no"] in lots}
    assert {tuple(r) for r in plans.duplicate_lot_inserts(spark, base).collect()} == dup
    reqs: dict = {}
    for c in changes:
        if c["action"] == "delete" and c["lot_no"] in lots and c["lot_no"] in lines:
            reqs[c["lot_no"]] = reqs.get(c["lot_no"], 0) + 1
    assert {tuple(r) for r in plans.undeletable_lots(spark, base).collect()} == {
        (k, lines[k], n) for k, n in reqs.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_replay(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    lots = {r["lot_no"]: dict(r) for r in _t(base, "lots").to_dict("records")}
    lines: dict = {}
    for k in _t(base, "shipments")["lot_no"]:
        lines[k] = lines.get(k, 0) + 1
    now = pd.Timestamp(plans.CHANGE_NOW)
    outcomes = {}
    for c in _ordered(base):
        a, k = c["action"], c["lot_no"]
        if a == "insert":
            if k is not None and k in lots:
                out = "duplicate"
            elif _blank(k) or any(c[x] is None for x in ["vessel_name", "owner_name", "bl_no", "maker"]):
                out = "null_required"
            else:
                lots[k] = dict({x: c[x] for x in ATTRS}, lot_no=k, unit_wt=c["unit_wt"] or 0, date_at=now)
                out = "inserted"
        elif a == "update":
            out = "unknown"
            if k in lots:
                lots[k].update({x: c[x] for x in ATTRS})
                out = "updated"
        elif a == "delete":
            out = "blank" if _blank(k) else "unknown" if k not in lots else \
                "referenced" if lines.get(k, 0) else "deleted"
            if out == "deleted":
                del lots[k]
        elif a == "rename":
            n = c["new_lot_no"]
            if k not in lots:
                out = "unknown"
            elif _blank(n) or n in lots:
                out = "collision"
            else:
                lots[n] = dict(lots.pop(k), lot_no=n)
                lines[n] = lines.get(n, 0) + lines.pop(k, 0)
                out = "renamed"
        else:
            out = "ignored"
        outcomes[c["change_id"]] = out
    final, final_ship, got_out = plans.replay_lot_change_log_all(spark, base)
    assert {r.change_id: r.outcome for r in got_out.collect()} == outcomes
    got = {r.lot_no: r.asDict() for r in final.collect()}
    assert set(got) == set(lots)
    for k, lot in lots.items():
        for c, v in lot.items():
            assert got[k][c] == _py(v) or (v is None and got[k][c] is None), (k, c, got[k][c], v)
    counts: dict = {}
    for r in final_ship.select("lot_no").collect():
        counts[r.lot_no] = counts.get(r.lot_no, 0) + 1
    assert counts == {k: v for k, v in lines.items() if v}


def test_a_long_rename_chain_is_one_component(spark):
    from lotledger.operators.lot_changes import key_components

    rows = [("rename", f"K{i:03}", f"K{i + 1:03}") for i in range(200)] + [("update", "Z", None)]
    changes = spark.createDataFrame(rows, "action string, lot_no string, new_lot_no string").repartition(4)
    got = {r.k: r.label for r in key_components(changes).collect()}
    assert got == {**{f"K{i:03}": "K000" for i in range(201)}, "Z": "Z"}


def test_a_long_history_is_replayed_batch_by_batch():
    from lotledger.operators import lot_changes as ops

    read = []

    def batches():
        for n in range(4):
            read.append(n)
            yield pd.DataFrame([{
                **dict.fromkeys(ops.LOT_NAMES), "label": "a", "lot_no": "a", "new_lot_no": None, "_is_change": n + i > 0,
                "_is_lot": n + i == 0, "_lines": 0, "change_id": n * 6000 + i, "action": "update", "_now": None,
            } for i in range(6000)])

    out = ops._replay(batches())
    assert set(next(out)["outcome"]) == {"updated"} and read == [0, 1]
    rest = pd.concat(list(out))
    assert list(rest["kind"]).count("lot") == 1 and len(rest) == 4 * 6000 - 10_000


def test_a_refused_insert_does_not_block_its_key(spark):
    at = datetime(2025, 1, 1)
    rows = [(i, at + timedelta(days=i), "insert", key, "V", owner, "B", "M") for i, (key, owner) in enumerate(
        [("K", None), ("K", "O"), ("K", "P"), ("old", "O"), (" ", "O")])]
    changes = spark.createDataFrame(rows, "change_id long, changed_at timestamp_ntz, action string, lot_no string, vessel_name string, "
                                          "owner_name string, bl_no string, maker string")
    changes = conform(changes, [("change_id", "bigint"), ("changed_at", "timestamp_ntz"), ("action", "string"), *LOT_COLUMNS])
    lots = spark.createDataFrame([("old",)], "lot_no string")
    added, rejects = ops.insert_lots(changes, lots, "2026-01-01 00:00:00")
    assert [(r.lot_no, r.owner_name) for r in added.collect()] == [("K", "O")]
    assert {tuple(r) for r in rejects.collect()} == {(0, "null_required"), (2, "duplicate"), (3, "duplicate"), (4, "null_required")}
