"""Hand-made ledgers with known answers, including odd rows (NULL quantities, short plates)."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal as D

import pytest

from lotledger.operators import dispatch, stock
from lotledger.sources.tables import scan_ledger

LOTS = "lot_no string, steel_type string, bundle_qty decimal(10,1), unit_wt decimal(20,6), date_at timestamp_ntz"
LINES = "id bigint, out_no string, lot_no string, car_no string, out_qty decimal(10,1), out_date timestamp_ntz"


def ts(s):
    return datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def ledger(spark):
    lots = spark.createDataFrame([
        ("LA", "SD400", D("10.0"), D("2.0005"), ts("2026-01-05 09:00:00")),
        ("LB", "SD500", D("5.0"), D("1.5"), ts("2026-01-06 09:00:00")),
        ("LC", None, D("8.0"), D("0"), ts("2026-01-07 09:00:00")),
        ("LD", "SD400", D("2.0"), D("1.0"), ts("2026-01-08 09:00:00")),
        ("LE", "SD400", None, D("0"), ts("2026-01-08 10:00:00")),
    ], LOTS)
    lines = spark.createDataFrame([
        (1, "202601080001", "LA", "12가 3456", D("3.0"), ts("2026-01-08 10:00:00")),
        (2, "202601080002", "LB", None, D("2.0"), ts("2026-01-08 11:00:00")),
        (3, "202601090001", "LA", ".", D("1.0"), ts("2026-01-09 09:00:00")),
        (4, "202601090001", "LB", ".", D("3.0"), ts("2026-01-09 09:00:00")),
        (5, "202601090002", "LD", "미정", D("2.5"), ts("2026-01-09 18:00:00")),
        (6, "202601090003", "LA", "", D("1.0"), ts("2026-01-10 00:00:00")),
    ], LINES)
    return scan_ledger(lots.withColumn("owner_name", lots.lot_no), "lots"), scan_ledger(lines, "shipments")


def test_stock_report(ledger):
    lots, lines = ledger
    rows = stock.stock_report(lots, lines).orderBy("pos").collect()
    assert [(r.pos, r.lot_no, r.in_qty, r.out_sum, r.stock_qty, r.depleted) for r in rows] == [
        (1, "LC", D("8.0"), D("0.0"), D("8.0"), False),
        (2, "LA", D("10.0"), D("5.0"), D("5.0"), False),
        (3, "LB", D("5.0"), D("5.0"), D("0.0"), True),
        (4, "LD", D("2.0"), D("2.5"), D("-0.5"), True),
        (5, "LE", D("0.0"), D("0.0"), D("0.0"), True),
    ]
    t = stock.stock_totals(stock.stock_balance(lots, lines)).first()
    assert (t.total_in, t.total_out, t.total_stock) == (D("25.0"), D("12.5"), D("12.5"))
    assert (t.total_in_whole, t.total_out_whole, t.total_stock_whole) == (25, 12, 12)


def test_daily_report(ledger):
    lots, lines = ledger
    rows = dispatch.daily_report_rows(lines, lots, "2026-01-09").orderBy("pos").collect()
    assert [(r.pos, r.grp, r.id, r.out_wt, r.run) for r in rows] == [
        (1, "PENDING", 4, D("4.500"), 1),
        (2, "PENDING", 3, D("2.001"), 1),
        (3, "PENDING", 2, D("3.000"), 2),
        (4, "DAY", 6, D("2.001"), 3),
        (5, "DAY", 5, D("2.500"), 4),
        (6, "DAY", 4, D("4.500"), 5),
        (7, "DAY", 3, D("2.001"), 5),
    ]
