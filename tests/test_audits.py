"""Sheet checks, import audits, storage days and picking plans against plain Python over whole tables, and small ledgers."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP
from decimal import Decimal as D

import pytest
from lotledger.operators import movement, picking, sheet_checks
from lotledger.plans import pastes
from lotledger.plans import movement as movement_plans
from lotledger.sources.tables import SHIPMENT_COLUMNS, read_lots, read_shipments, read_table
from tests.brute import normalize_paste, strict, trim

FOLDERS = ["sf0.001", "odd"]
LINES = ", ".join(f"{n} {t}" for n, t in SHIPMENT_COLUMNS)
AT = datetime(2025, 1, 10, 9)


def rows(df):
    return [r.asDict() for r in df.collect()]


def halves_up(x, places):
    return x.quantize(D(1).scaleb(-places), rounding=ROUND_HALF_UP)


def bare(text):
    return "".join((text or "").split()).upper()


def edits_between(a, b):
    """The least number of characters to insert, delete or replace."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, spark, data_root):
    base = os.path.join(data_root, request.param)
    sheets = rows(read_table(spark, base, "dispatch_pastes"))
    lines = [dict(line, paste_id=p["paste_id"]) for p in sheets for line in normalize_paste(p["body"])[2]]
    return {"base": base, "sheets": sheets, "lines": lines, "lots": {x["lot_no"]: x for x in rows(read_lots(spark, base))},
            "shipments": rows(read_shipments(spark, base)), "imports": rows(read_table(spark, base, "shipment_imports")),
            "requests": rows(read_table(spark, base, "dispatch_requests"))}


def test_suggested_lots(spark, tables):
    named = defaultdict(set)
    for line in tables["lines"]:
        if line["lot_no"] not in tables["lots"]:
            named[line["lot_no"]].add(line["paste_id"])
    want = set()
    for key, sheets in named.items():
        far = {lot: edits_between(bare(key), bare(lot)) for lot in tables["lots"] if abs(len(bare(lot)) - len(bare(key))) < 2}
        want |= {(key, lot, n, len(sheets)) for lot, n in far.items() if n == min(far.values()) <= 1}
    assert {tuple(r) for r in pastes.suggest_lots_for_unknown(spark, tables["base"]).collect()} == want


def test_suggestions_on_close_keys(spark):
    lots = spark.createDataFrame([("AB12",), (" ab12",), ("AB13",), ("A",), ("漢字1",)], "lot_no string")
    typed = ["ab 12", "AB1", "BA12", "AB112", "", "漢1", "ZZZZ", "AB12"]
    lines = spark.createDataFrame([(i, t) for i, t in enumerate(typed)] + [(99, "AB1")], "paste_id long, lot_no string")
    found = defaultdict(set)
    for r in sheet_checks.suggest_lots(lines, lots).collect():
        found[r.unknown_lot, r.distance, r.pastes].add(r.lot_no)
    assert found == {("ab 12", 0, 1): {"AB12", " ab12"}, ("AB1", 1, 2): {"AB12", " ab12", "AB13"}, ("AB112", 1, 1): {"AB12", " ab12"},
                     ("", 1, 1): {"A"}, ("漢1", 1, 1): {"漢字1"}}


def test_sheets_against_the_ledger(spark, tables):
    first = {}
    for p in tables["sheets"]:
        first[p["body"]] = min(p["paste_id"], first.get(p["body"], p["paste_id"]))
    sums = defaultdict(lambda: [0, D(0), 0, D(0)])
    for x in tables["lines"]:
        if x["paste_id"] in first.values():
            own = sums[trim(x["out_no"]), trim(x["lot_no"])]
            own[0], own[1] = own[0] + 1, own[1] + halves_up(x["out_qty"], 1)
    slips = {slip for slip, _ in sums}
    for s in tables["shipments"]:
        if trim(s["out_no"]) in slips:
            own = sums[trim(s["out_no"]), trim(s["lot_no"])]
            own[2], own[3] = own[2] + 1, own[3] + s["out_qty"]
    want = {(*k, a, c, b, d, "missing" if not c else "extra" if not a else "saved" if b == d else "differs") for k, (a, b, c, d) in sums.items()}
    assert {tuple(r) for r in pastes.reconcile_sheets_with_ledger(spark, tables["base"]).collect()} == want


def test_all_four_statuses(spark):
    lines = spark.createDataFrame([("S1", "A", D("1.05")), ("S1", " B ", D(2)), ("S1", "C", D(1)), ("S1", "C", D(1))], "out_no string, lot_no string, out_qty decimal(28,9)")
    ledger = spark.createDataFrame([(i, s, lot, None, D(q), AT) for i, (s, lot, q) in enumerate(
        [("S1", "A", "1.1"), (" S1", "B", "1"), ("S1", "D", "1"), ("S2", "A", "1")])], LINES)
    found = {r.lot_no: (r.status, r.sheet_qty, r.ledger_qty) for r in sheet_checks.reconcile_with_ledger(lines, ledger).collect()}
    assert found == {"A": ("saved", D("1.1"), D("1.1")), "B": ("differs", D(2), D(1)), "C": ("missing", D(2), D(0)), "D": ("extra", D(0), D(1))}


def test_contradicted_lines(spark, tables):
    want = set()
    for x in tables["lines"]:
        lot = tables["lots"].get(x["lot_no"])
        for f in ("owner_name", "size", "maker") if lot else ():
            if bare(x[f]) != bare(lot[f]) and not {bare(x[f]), bare(lot[f])} & {"", "미상"}:
                want.add((x["paste_id"], x["seq"], f, x["out_no"], x["lot_no"], x[f], lot[f]))
    assert {tuple(r) for r in pastes.mismatched_sheet_lines(spark, tables["base"]).collect()} == want


def storage(lots, shipments, until):
    """Bundle-days, tonne-days and unweighed days per owner and month, counted day by day."""
    left, out = defaultdict(lambda: defaultdict(D)), defaultdict(lambda: [D(0)] * 3)
    for s in shipments:
        left[s["lot_no"]][s["out_date"].date()] += s["out_qty"]
    for x in lots:
        if x["bundle_qty"] is None:
            continue
        day, shipped = x["date_at"].date(), left[x["lot_no"]]
        stock = x["bundle_qty"] - sum(q for d, q in shipped.items() if d < day)
        while day <= until:
            stock -= shipped.get(day, 0)
            here = max(stock, D(0))
            own = out[trim(x["owner_name"]), f"{day:%Y-%m}"]
            out[trim(x["owner_name"]), f"{day:%Y-%m}"] = [own[0] + here, own[1] + here * x["unit_wt"], own[2] + here * (x["unit_wt"] == 0)]
            day += timedelta(days=1)
    return {(*k, a, halves_up(b, 3), c) for k, (a, b, c) in out.items() if a > 0}


def test_storage_days(spark, tables):
    found = movement_plans.owner_storage_days(spark, tables["base"])
    assert {tuple(r) for r in found.collect()} == storage(tables["lots"].values(), tables["shipments"], date(2025, 12, 31))


def test_storage_of_single_lots(spark):
    kinds = "lot_no string, owner_name string, bundle_qty decimal(10,1), unit_wt decimal(20,6), date_at timestamp_ntz"
    lots = spark.createDataFrame([("A", " O ", D(10), D("0.5"), AT), ("B", "O", D(2), D(0), AT), ("C", "P", None, D(1), AT), ("D", "Q", D(1), D(1), datetime(2025, 4, 1))], kinds)
    lines = spark.createDataFrame([(1, "S", "A", None, D(4), datetime(2025, 1, 5)), (2, "S", "A", None, D(6), datetime(2025, 2, 2, 23)),
                                   (3, "S", "B", None, D(3), datetime(2025, 1, 12)), (4, "S", "B", None, D(-2), datetime(2025, 1, 14))], LINES)
    found = {tuple(r) for r in movement.owner_storage_days(lots, lines, date(2025, 3, 31)).collect()}
    # A: 6 bundles from 10 January to 1 February; B: 2 for two days, none for two, then 1 to the end.
    assert found == {("O", "2025-01", D(6 * 22 + 4 + 18), D(66), D(22)), ("O", "2025-02", D(6 + 28), D(3), D(28)), ("O", "2025-03", D(31), D(0), D(31))}


def picks(wanted, lots, shipments):
    shipped = defaultdict(D)
    for s in shipments:
        shipped[s["lot_no"]] += s["out_qty"]
    kind = {x["lot_no"]: tuple(trim(x[f] or "").upper() for f in ("owner_name", "steel_type", "size")) for x in lots}
    offers = defaultdict(list)
    for x in sorted(lots, key=lambda x: (x["date_at"], x["lot_no"])):
        if x["bundle_qty"] is not None and x["bundle_qty"] > shipped[x["lot_no"]]:
            offers[kind[x["lot_no"]]].append([x["lot_no"], x["bundle_qty"] - shipped[x["lot_no"]]])
    out = set()
    for r in sorted(wanted, key=lambda r: (r["requested_at"], r["batch_id"], r["seq"], r["line_id"])):
        want = halves_up(strict(r["out_qty"] or "", comma=False) or D(0), 1)
        if want <= 0 or r["lot_no"] not in kind:
            continue
        for offer in offers[kind[r["lot_no"]]]:
            if take := min(want, offer[1]):
                out.add((r["line_id"], offer[0], take))
                want, offer[1] = want - take, offer[1] - take
        if want:
            out.add((r["line_id"], None, want))
    return out


def test_picks_from_scarce_lots(spark):
    lots = [("A", " o ", "G", "D10", D(5), AT), ("B", "O", "g", "D10", D("2.5"), AT - timedelta(1)), ("C", "O", None, "D10", D(9), AT), ("D", "O", "G", "D10", None, AT)]
    lots = spark.createDataFrame(lots, "lot_no string, owner_name string, steel_type string, size string, bundle_qty decimal(10,1), date_at timestamp_ntz")
    lots = lots.selectExpr("*", "'m' maker")
    asked = [(i, 1, i, lot, q, AT) for i, (lot, q) in enumerate([("A", "2"), ("D", "3"), ("A", "0"), ("A", "x"), ("Z", "1"), ("B", "4"), ("A", "1"), ("C", "9")])]
    asked = spark.createDataFrame(asked, "line_id long, batch_id long, seq int, lot_no string, out_qty string, requested_at timestamp_ntz")
    found = {tuple(r) for r in picking.plan_oldest_first_picks(asked, lots, spark.createDataFrame([], LINES)).collect()}
    assert found == {(0, "B", D(2)), (1, "B", D("0.5")), (1, "A", D("2.5")), (5, "A", D("2.5")), (5, None, D("1.5")), (6, None, D(1)), (7, "C", D(9))}
