"""Pasted dispatch-sheet jobs against a plain-Python statement of the rules."""

from __future__ import annotations

import os
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lotledger.plans import pastes as plans
from tests import brute

FOLDERS = ["sf0.001", "odd"]


def _pastes(base):
    return pd.read_parquet(os.path.join(base, "dispatch_pastes.parquet"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_split(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    want = set()
    for r in _pastes(base).itertuples():
        headers, rows = brute.split_paste(r.body)
        for seq, cells in enumerate(rows, start=1):
            want.add((r.paste_id, seq, tuple(headers), tuple(cells)))
    got = {(r.paste_id, r.seq, tuple(r.headers), tuple(r.cells))
           for r in plans.split_dispatch_pastes(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_resolve_and_missing(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    want_cols, want_missing = set(), set()
    for r in _pastes(base).itertuples():
        cols, missing, _ = brute.normalize_paste(r.body)
        if cols is not None:
            want_cols |= {(r.paste_id, f, i) for f, i in cols.items()}
        want_missing |= {(r.paste_id, f) for f in missing}
    got_cols = {tuple(r) for r in plans.resolve_dispatch_columns(spark, base).collect()}
    got_missing = {tuple(r) for r in plans.missing_dispatch_columns(spark, base).collect()}
    assert got_cols == want_cols
    assert got_missing == want_missing


def _want_lines(base):
    out = []
    for r in _pastes(base).itertuples():
        _, _, lines = brute.normalize_paste(r.body)
        out += [dict(line, paste_id=r.paste_id) for line in lines]
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_normalize(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    cols = ["paste_id", "seq", "out_no", "lot_no", "owner_name", "item_name", "size", "maker", "car_no",
            "out_qty", "inout_wt"]
    want = {tuple(d[c] for c in cols) for d in _want_lines(base)}
    df = plans.normalize_dispatch_rows(spark, base)
    assert df.columns == cols
    got = {tuple(r) for r in df.collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_groups_totals_and_preview(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    lines = _want_lines(base)
    groups: dict = {}
    for d in lines:
        groups.setdefault((d["paste_id"], d["out_no"]), []).append(d)
    want = {
        (p, o, len(ls), tuple(x["lot_no"] for x in sorted(ls, key=lambda x: (x["lot_no"], x["seq"]))),
         sum((x["out_qty"] for x in ls), Decimal(0)), sum((x["inout_wt"] for x in ls), Decimal(0)))
        for (p, o), ls in groups.items()
    }
    got = {(r.paste_id, r.out_no, r.lines, tuple(r.lot_nos), r.sum_qty, r.sum_wt)
           for r in plans.slip_groups(spark, base).collect()}
    assert got == want
    # preview: per paste, slips ascending, lines by (lot, seq), subtotal, then a total
    want_rows = []
    by_paste: dict = {}
    for (p, o), ls in groups.items():
        by_paste.setdefault(p, []).append((o, ls))
    for p, slips in by_paste.items():
        pos = 0
        tq, tw = Decimal(0), Decimal(0)
        for o, ls in sorted(slips, key=lambda x: x[0]):
            for x in sorted(ls, key=lambda x: (x["lot_no"], x["seq"])):
                pos += 1
                want_rows.append((p, pos, "line", o, x["lot_no"], x["seq"], x["out_qty"], x["inout_wt"]))
            sq = sum((x["out_qty"] for x in ls), Decimal(0))
            sw = sum((x["inout_wt"] for x in ls), Decimal(0))
            pos += 1
            want_rows.append((p, pos, "subtotal", o, None, None, sq, sw))
            tq, tw = tq + sq, tw + sw
        pos += 1
        want_rows.append((p, pos, "total", None, None, None, tq, tw))
    got_rows = {tuple(r) for r in plans.preview_dispatch_pastes(spark, base).collect()}
    assert got_rows == set(want_rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_and_unknown_lots(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    known = set(pd.read_parquet(os.path.join(base, "lots.parquet"))["lot_no"])
    firsts: dict = {}
    for d in _want_lines(base):
        k = (d["paste_id"], d["lot_no"])
        firsts[k] = min(firsts.get(k, d["seq"]), d["seq"])

    def numbered(items):
        out = set()
        per: dict = {}
        for (p, lot), s in items:
            per.setdefault(p, []).append((s, lot))
        for p, ls in per.items():
            for i, (s, lot) in enumerate(sorted(ls), start=1):
                out.add((p, lot, s, i))
        return out

    assert {tuple(r) for r in plans.distinct_sheet_lots(spark, base).collect()} == numbered(firsts.items())
    unknown = numbered([(k, s) for k, s in firsts.items() if k[1] not in known])
    assert {tuple(r) for r in plans.unknown_sheet_lots(spark, base).collect()} == unknown
    summary = {r.paste_id: (r.unknown_count, list(r.sample)) for r in plans.unknown_lot_summary(spark, base).collect()}
    per: dict = {}
    for p, lot, s, i in unknown:
        per.setdefault(p, []).append((i, lot))
    assert set(summary) == set(per)
    for p, ls in per.items():
        assert summary[p][0] == len(ls)
        assert summary[p][1] == [lot for i, lot in sorted(ls)][:50]


@pytest.mark.parametrize("folder", FOLDERS)
def test_import(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    known = set(pd.read_parquet(os.path.join(base, "lots.parquet"))["lot_no"])
    last_id = int(pd.read_parquet(os.path.join(base, "shipments.parquet"))["id"].max())
    want, reasons = [], {}
    for r in _pastes(base).sort_values("paste_id").itertuples():
        _, missing, lines = brute.normalize_paste(r.body)
        if missing:
            reasons[r.paste_id] = "missing_columns"
        elif not lines:
            reasons[r.paste_id] = "no_lines"
        elif any(x["lot_no"] not in known for x in lines):
            reasons[r.paste_id] = "unknown_lots"
        else:
            want += [(r.paste_id, x["seq"], x["out_no"], x["lot_no"], x["car_no"] or None,
                      x["out_qty"].quantize(Decimal("0.1"), rounding="ROUND_HALF_UP")) for x in lines]
    appended, rejects = plans.import_dispatch_pastes_with_rejects(spark, base)
    rows = appended.collect()
    assert {(r.paste_id, r.seq, r.out_no, r.lot_no, r.car_no, r.out_qty) for r in rows} == set(want)
    ids = [r.id for r in sorted(rows, key=lambda r: (r.paste_id, r.seq))]
    assert ids == list(range(last_id + 1, last_id + 1 + len(ids)))
    assert {r.paste_id: r.reason for r in rejects.collect()} == reasons


@pytest.mark.parametrize("folder", FOLDERS)
def test_totals_and_weight_discrepancy(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    lines = _want_lines(base)
    unit = {r.lot_no: r.unit_wt for r in pd.read_parquet(os.path.join(base, "lots.parquet")).itertuples()}
    per_paste: dict = {}
    for d in lines:
        per_paste.setdefault(d["paste_id"], []).append(d)
    want = {(p, len({x["out_no"] for x in ls}), len(ls), sum((x["out_qty"] for x in ls), Decimal(0)),
             sum((x["inout_wt"] for x in ls), Decimal(0))) for p, ls in per_paste.items()}
    assert {tuple(r) for r in plans.dispatch_totals(spark, base).collect()} == want
    per_slip: dict = {}
    for d in lines:
        per_slip.setdefault((d["paste_id"], d["out_no"]), []).append(d)
    want = set()
    for (p, o), ls in per_slip.items():
        sheet = sum((x["inout_wt"] for x in ls), Decimal(0))
        ledger = sum((x["out_qty"] * unit[x["lot_no"]] if x["lot_no"] in unit else Decimal(0) for x in ls),
                     Decimal(0)).quantize(Decimal("0.001"), rounding="ROUND_HALF_UP")
        gaps = sum(1 for x in ls if x["lot_no"] not in unit or unit[x["lot_no"]] == 0)
        want.add((p, o, sheet, ledger, sheet - ledger, gaps))
    assert {tuple(r) for r in plans.weight_discrepancy_by_slip(spark, base).collect()} == want


def test_hand_made_paste(spark):
    from lotledger.operators import pastes as ops

    # made-up paste for the test: a blank line, a row without a lot, unit suffixes and a bad weight
    body = ("일자\t번호\tLOT / NO\t화주명\t수량\t운송수량\t수불중량(t)\t차량번호\r\n"
            "2026-01-12\t7\tLB\t가나상사\t99\t2\t3.000\t12가 3456\r\n"
            "2026/01/12\t7\t LA \t가나상사\t99\t1.5묶음\t3.001\t12가 3456\r\n"
            "\r\n"
            "20260112\t12345\tLC\t다라철강\t99\t1,000\tx\r\n"
            "2026-01-12\t8\t\t다라철강\t99\t4\t4\t.\r\n")
    pastes = spark.createDataFrame([(1, body)], "paste_id long, body string").withColumn(
        "pasted_at", F.current_timestamp())
    lines = ops.normalize_dispatch_rows(ops.paste_sheets(pastes))
    got = {(r.out_no, r.lot_no, r.out_qty, r.inout_wt, r.car_no) for r in lines.collect()}
    assert got == {
        ("202601120007", "LB", Decimal("2"), Decimal("3"), "12가 3456"),
        ("202601120007", "LA", Decimal("1.5"), Decimal("3.001"), "12가 3456"),
        ("2026011212345", "LC", Decimal("1000"), Decimal("0"), ""),
    }
    groups = {r.out_no: (list(r.lot_nos), r.sum_qty, r.sum_wt) for r in ops.slip_groups(lines).collect()}
    assert groups["202601120007"] == (["LA", "LB"], Decimal("3.5"), Decimal("6.001"))
    assert groups["2026011212345"] == (["LC"], Decimal("1000"), Decimal("0"))
    t = ops.dispatch_totals(lines).first()
    assert (t.slips, t.lines, t.total_qty, t.total_wt) == (2, 3, Decimal("1003.5"), Decimal("6.001"))


def test_slip_weight_is_rounded_once(spark):
    from lotledger.operators.pastes import weight_discrepancy_by_slip

    lines = spark.sql("select 1 as paste_id, 'S' as out_no, 'L' as lot_no, cast(1.5 as decimal(28,9)) as out_qty, "
                      "cast(0 as decimal(28,9)) as inout_wt")
    lots = spark.sql("select 'L' as lot_no, cast(0.032333 as decimal(20,6)) as unit_wt")
    assert str(weight_discrepancy_by_slip(lines, lots).first().ledger_wt) == "0.048"


def test_a_quantity_too_large_for_the_ledger_refuses_the_paste(spark):
    from lotledger.operators import pastes as ops

    # made-up pastes for the test
    head = "일자\t번호\tLOT / NO\t화주명\t수량\t운송수량\t수불중량(t)\t차량번호\r\n"
    line = "2026-01-12\t7\tLB\t가나상사\t99\t{}\t3.000\t12가 3456\r\n"
    pastes = spark.createDataFrame(
        [(1, head + line.format(2) + line.format("12345678901")), (2, head + line.format("999999999.9"))],
        "paste_id long, body string").withColumn("pasted_at", F.current_timestamp())
    lots = spark.createDataFrame([("LB",)], "lot_no string")
    appended, rejects = ops.import_dispatch_pastes(ops.paste_sheets(pastes), lots, "2026-01-13 00:00:00", 10)
    assert [(r.paste_id, r.reason) for r in rejects.collect()] == [(1, "quantity_too_large")]
    assert [(r.id, r.paste_id, r.out_qty) for r in appended.collect()] == [(11, 2, Decimal("999999999.9"))]
