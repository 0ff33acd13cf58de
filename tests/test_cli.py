"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import os

from lotledger.__main__ import jobs, main


def test_lists_every_job():
    names = set(jobs())
    assert {"stock_balance", "daily_dispatch_report", "import_dispatch_pastes", "replay_lot_change_log"} <= names
    assert not any(n.endswith("_with_rejects") for n in names)


def test_runs_a_job(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "stock")
    assert main(["run", "stock_balance", os.path.join(data_root, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(
        os.path.join(data_root, "sf0.001", "lots.parquet")).count()
