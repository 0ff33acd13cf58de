"""Forecasts against a plain-Python statement of the same models, plus a held-out check."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

from lotledger.operators import forecast as ops
from lotledger.sources.tables import read_lots, read_shipments


def _t(base, name):
    df = pd.read_parquet(os.path.join(base, f"{name}.parquet"))
    return df.astype(object).where(df.notna(), None)


def _slip_day(out_no):
    head = (out_no or "")[:8]
    if not re.fullmatch(r"[0-9]{8}", head):
        return None
    try:
        return dt.datetime.strptime(head, "%Y%m%d").date()
    except ValueError:
        return None


def test_depletion_matches_rule(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    lots, ship = _t(base, "lots"), _t(base, "shipments")
    as_of = max(ship["out_date"]).date()
    end = pd.Timestamp(as_of + dt.timedelta(days=1))
    start = pd.Timestamp(as_of - dt.timedelta(days=89))
    shipped, recent = {}, {}
    for r in ship.itertuples():
        if r.out_date < end:
            shipped[r.lot_no] = shipped.get(r.lot_no, Decimal(0)) + r.out_qty
            if r.out_date >= start:
                recent[r.lot_no] = recent.get(r.lot_no, Decimal(0)) + r.out_qty
    want = {}
    for r in lots.itertuples():
        if r.date_at >= end or r.bundle_qty is None:
            continue
        stock = r.bundle_qty - shipped.get(r.lot_no, Decimal(0))
        if stock <= 0:
            continue
        rate = (recent.get(r.lot_no, Decimal(0)) / 90).quantize(Decimal("1e-6"), rounding=ROUND_HALF_UP)
        days = math.ceil(stock / rate) if rate > 0 else None
        want[r.lot_no] = (rate, days, as_of + dt.timedelta(days=days) if days is not None else None)
    got = {r.lot_no: (r.daily_rate, r.days_left, r.depletion_day)
           for r in ops.forecast_lot_depletion(read_lots(spark, base), read_shipments(spark, base)).collect()}
    assert got == want


def test_daily_dispatch_matches_rule_and_beats_zero_on_held_out_weeks(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    lots, ship = _t(base, "lots"), _t(base, "shipments")
    owner = {r.lot_no: (r.owner_name.strip() if r.owner_name is not None else None) for r in lots.itertuples()}
    series: dict = {}
    for r in ship.itertuples():
        d = _slip_day(r.out_no)
        if d is None:
            continue
        k = (owner.get(r.lot_no), d)
        series[k] = series.get(k, Decimal(0)) + r.out_qty
    last = max(d for _, d in series)
    as_of = last - dt.timedelta(days=14)
    first = as_of - dt.timedelta(days=55)
    sums: dict = {}
    owners = set()
    for (o, d), q in series.items():
        if first <= d <= as_of:
            owners.add(o)
            sums[(o, d.isoweekday() % 7)] = sums.get((o, d.isoweekday() % 7), Decimal(0)) + q
    want = {}
    for o in owners:
        for i in range(1, 15):
            d = as_of + dt.timedelta(days=i)
            want[(o, d)] = (sums.get((o, d.isoweekday() % 7), Decimal(0)) / 8).quantize(Decimal("0.01"),
                                                                                        rounding=ROUND_HALF_UP)
    got = {(r.owner_name, r.day): r.forecast_qty for r in ops.forecast_daily_dispatch(
        read_shipments(spark, base), read_lots(spark, base), as_of=as_of).collect()}
    assert got == want
    err = sum(abs(float(got[k]) - float(series.get(k, 0))) for k in got)
    zero = sum(float(series.get(k, 0)) for k in got)
    assert err < zero
