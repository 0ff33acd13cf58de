"""Ledger-writing jobs: counts, exports, and reruns that neither duplicate nor lose work."""

from __future__ import annotations

import json
import os

from lotledger.operators import stock as stock_ops
from lotledger.plans import lot_changes, pastes
from lotledger.plans import ledger_jobs as jobs
from lotledger.sources import sinks
from lotledger.sources.tables import read_lots, read_shipments
from tests.conftest import rows_of_spark


def test_import_rerun_appends_nothing_twice(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "sf0.001")
    store = os.path.join(scratch_dir, "import")
    first = jobs.import_dispatch_pastes_once(spark, base, store)
    again = jobs.import_dispatch_pastes_once(spark, base, store)
    assert first["appended_lines"] == pastes.import_dispatch_pastes(spark, base).count()
    assert again == {"appended_lines": 0, "rejected_pastes": 0}
    ledger = jobs.shipment_ledger_after_imports(spark, base, store)
    assert ledger.count() == read_shipments(spark, base).count() + first["appended_lines"]
    assert ledger.select("id").distinct().count() == ledger.count()


def test_replay_resumes_after_last_applied_change(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "sf0.001")
    store = os.path.join(scratch_dir, "replay")
    first = jobs.replay_lot_change_log_resumable(spark, base, store)
    again = jobs.replay_lot_change_log_resumable(spark, base, store)
    assert again["changes_applied"] == 0 and again["run"] == first["run"] + 1
    want = lot_changes.replay_lot_change_log(spark, base)
    got = spark.read.parquet(os.path.join(store, "run=2", "lots"))
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


def test_exports_write_every_row(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "sf0.001")
    lots = read_lots(spark, base)
    n = sinks.write_json_lines(stock_ops.export_lots_json(lots), os.path.join(scratch_dir, "json"))
    assert n == lots.count()
    lines = spark.read.text(os.path.join(scratch_dir, "json")).collect()
    assert {json.loads(r.value)["lot_no"] for r in lines} == {r.lot_no for r in lots.collect()}
    report = stock_ops.stock_report_text(stock_ops.stock_report(lots, read_shipments(spark, base)))
    m = sinks.write_text_export(report, os.path.join(scratch_dir, "text"))
    back = spark.read.option("sep", "\t").option("header", "true").csv(os.path.join(scratch_dir, "text"))
    assert m == back.count() == lots.count()
    path, rows = sinks.write_new_version(lots, os.path.join(scratch_dir, "ledger"))
    path2, _ = sinks.write_new_version(lots, os.path.join(scratch_dir, "ledger"))
    assert path.endswith("v=1") and path2.endswith("v=2") and rows == lots.count()
    assert sinks.read_current(spark, os.path.join(scratch_dir, "ledger")).count() == rows


def test_log_double_imports_and_unit_weights(spark, data_root, scratch_dir):
    base, store = os.path.join(data_root, "sf0.001"), os.path.join(scratch_dir, "store")
    done = jobs.remove_double_imports_job(spark, base, store)
    assert done["removed"] > 0 and done["shipments"] == read_shipments(spark, base).count() - done["removed"]
    assert jobs.remove_double_imports_job(spark, base, store)["removed"] == 0
    gaps = jobs.fill_unit_weights_job(spark, base, store)
    assert jobs.current_lots(spark, base, store).where("unit_wt = 0").count() < gaps["without_unit_weight"]
    replayed = jobs.replay_shipment_log_job(spark, base, os.path.join(scratch_dir, "log"))
    assert jobs.replay_shipment_log_job(spark, base, os.path.join(scratch_dir, "log")) == replayed
