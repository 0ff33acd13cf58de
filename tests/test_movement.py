"""Stock-movement jobs against their SQL statements."""

from __future__ import annotations

import os

import pytest

from lotledger.plans import movement as plans
from tests.conftest import assert_same, duck

CASES = [
    (plans.lot_aging, plans.LOT_AGING_SQL, ["lot_no", "owner_name", "stock_qty", "age_days", "age_band"]),
    (plans.owner_monthly_movement, plans.OWNER_MONTHLY_MOVEMENT_SQL,
     ["owner_name", "month", "received", "shipped", "closing_stock"]),
    (plans.vehicle_turnaround, plans.VEHICLE_TURNAROUND_SQL,
     ["plate", "visit_days", "slips", "mean_gap_days", "max_gap_days", "first_day", "last_day"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql, columns):
    base = os.path.join(data_root, folder)
    assert_same(job(spark, base), duck(base), sql, columns)
