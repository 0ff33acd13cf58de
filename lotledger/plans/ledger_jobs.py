"""Change jobs that write the ledgers, safe to rerun after a stop.

``store`` is a folder owned by the job. Each run writes its outputs into a new
numbered sub-folder; a run counts as applied only once its last output is
committed, so a run that stops half-way is simply redone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import imports as import_ops
from ..operators import lot_changes as change_ops
from ..operators import pastes as paste_ops
from ..sources import sinks
from ..sources.tables import LOT_NAMES, SHIPMENT_NAMES, read_lots, read_shipments, read_table
from .pastes import last_shipment_id
from .shipment_log import replay_shipment_log_with_outcomes, replay_warehouse_log_with_outcomes

NOW = "2026-01-01 00:00:00"


def imported_runs(spark: SparkSession, store: str) -> DataFrame | None:
    runs = sinks.committed_children(spark, f"{store}/appended", "run=")
    return spark.read.parquet(*[p for _, p in runs]) if runs else None


def import_dispatch_pastes_once(spark: SparkSession, base: str, store: str, now: str = NOW) -> dict:
    """Import every paste not yet imported by an earlier committed run; returns row counts.

    Pastes already appended or rejected by a committed run are skipped, so a
    rerun after a stop appends no paste twice. New ids continue above both
    the ledger and earlier runs.
    """
    pastes = read_table(spark, base, "dispatch_pastes")
    for folder in ("appended", "rejects"):
        done = sinks.committed_keys(spark, f"{store}/{folder}", "paste_id")
        if done is not None:
            pastes = pastes.join(done, "paste_id", "left_anti")
    last_id = read_shipments(spark, base).agg(F.max("id")).first()[0] or 0
    earlier = imported_runs(spark, store)
    if earlier is not None:
        last_id = max(last_id, earlier.agg(F.max("id")).first()[0] or 0)
    appended, rejects = paste_ops.import_dispatch_pastes(paste_ops.paste_sheets(pastes), read_lots(spark, base), now,
                                                         last_id)
    _, n_rejected = sinks.append_run(rejects, f"{store}/rejects")
    _, n_appended = sinks.append_run(appended, f"{store}/appended")
    return {"appended_lines": n_appended, "rejected_pastes": n_rejected}


def shipment_ledger_after_imports(spark: SparkSession, base: str, store: str) -> DataFrame:
    """The shipment ledger: the stored lines plus every committed imported line."""
    old = read_shipments(spark, base)
    runs = imported_runs(spark, store)
    return old if runs is None else old.unionByName(runs.select(*SHIPMENT_NAMES))


def replay_lot_change_log_resumable(spark: SparkSession, base: str, store: str, now: str = NOW) -> dict:
    """Replay the change log onto the ledgers, resuming after the last change a committed run applied.

    Each run writes ``run=<n>/lots``, ``run=<n>/shipments`` and, last,
    ``run=<n>/outcomes``; only runs whose outcomes are committed count.
    """
    runs = sinks.committed_children(spark, store, "run=", marker="outcomes/_SUCCESS")
    path = sinks.next_child(spark, store, "run=")
    changes = read_table(spark, base, "lot_changes")
    if runs:
        last = runs[-1][1]
        lots, shipments = spark.read.parquet(f"{last}/lots"), spark.read.parquet(f"{last}/shipments")
        applied = spark.read.parquet(*[f"{p}/outcomes" for _, p in runs]).select("change_id")
        changes = changes.join(applied, "change_id", "left_anti")
    else:
        lots, shipments = read_lots(spark, base), read_shipments(spark, base)
    final, final_ship, outcomes = change_ops.replay_lot_change_log(changes, lots, shipments, now)
    n_lots = sinks.write_counted(final.select(*LOT_NAMES), f"{path}/lots")
    sinks.write_counted(final_ship.select(*SHIPMENT_NAMES), f"{path}/shipments")
    n_out = sinks.write_counted(outcomes, f"{path}/outcomes")
    return {"run": int(path.rsplit("=", 1)[1]), "lots": n_lots, "changes_applied": n_out}



# ---- one change job per request table, each writing new ledger versions -------------------

def _lots_root(store: str) -> str:
    return f"{store.rstrip('/')}/lots"


def _shipments_root(store: str) -> str:
    return f"{store.rstrip('/')}/shipments"


def current_lots(spark: SparkSession, base: str, store: str) -> DataFrame:
    """The newest lot-ledger version in ``store``, else the table under ``base``."""
    return sinks.read_current(spark, _lots_root(store)) or read_lots(spark, base)


def current_shipments(spark: SparkSession, base: str, store: str) -> DataFrame:
    """The newest shipment-ledger version in ``store``, else the table under ``base``."""
    return sinks.read_current(spark, _shipments_root(store)) or read_shipments(spark, base)


def _write_lots(df: DataFrame, store: str) -> int:
    return sinks.write_new_version(df.select(*LOT_NAMES), _lots_root(store))[1]


def _write_shipments(df: DataFrame, store: str) -> int:
    return sinks.write_new_version(df.select(*SHIPMENT_NAMES), _shipments_root(store))[1]


def _applied(spark: SparkSession, store: str, name: str, key: str, requests: DataFrame) -> DataFrame:
    """``requests`` without those that a committed ledger version already answers."""
    written = {n for n, _ in sinks.committed_children(spark, _shipments_root(store), "v=")}
    runs = [p for n, p in sinks.committed_children(spark, f"{store}/answered/{name}", "v=") if n in written]
    return requests.join(spark.read.parquet(*runs).select(key).distinct(), key, "left_anti") if runs else requests


def _write_answered(ledger: DataFrame, answered: DataFrame, store: str, name: str) -> int:
    """Write the next shipment-ledger version and which requests it answers; returns the number of lines.

    The keys come first and only count once the ledger version of the same number is committed, so a stop in between
    neither loses a request nor applies it twice.
    """
    spark, root, keys = ledger.sparkSession, _shipments_root(store), f"{store}/answered/{name}"
    number = max(int(sinks.next_child(spark, folder, "v=").rsplit("=", 1)[1]) for folder in (root, keys))
    sinks.write_counted(answered, f"{keys}/v={number}")
    return sinks.write_counted(ledger.select(*SHIPMENT_NAMES), f"{root}/v={number}")


def insert_lots_job(spark: SparkSession, base: str, store: str, now: str = NOW) -> dict:
    """Apply insert requests: the lot ledger as old plus added lots, and a reject table."""
    lots = current_lots(spark, base, store)
    added, rejects = change_ops.insert_lots(read_table(spark, base, "lot_changes"), lots, now)
    n_rej = sinks.append_run(rejects, f"{store}/insert_rejects")[1]
    return {"lots": _write_lots(lots.unionByName(added.select(*LOT_NAMES)), store), "rejected": n_rej}


def update_lots_job(spark: SparkSession, base: str, store: str) -> dict:
    """Apply update requests and write the lot ledger as a new version."""
    updated = change_ops.update_lots(read_table(spark, base, "lot_changes"), current_lots(spark, base, store))
    return {"lots": _write_lots(updated, store)}


def delete_lots_job(spark: SparkSession, base: str, store: str) -> dict:
    """Apply delete requests and write the lot ledger without deleted lots."""
    outcomes, remaining = change_ops.delete_lots(read_table(spark, base, "lot_changes"),
                                                 current_lots(spark, base, store), current_shipments(spark, base, store))
    n_out = sinks.append_run(outcomes, f"{store}/delete_outcomes")[1]
    return {"lots": _write_lots(remaining, store), "requests": n_out}


def rename_lots_job(spark: SparkSession, base: str, store: str) -> dict:
    """Apply rename requests and write both ledgers with the new keys."""
    outcomes, lots, ships = change_ops.rename_lots(read_table(spark, base, "lot_changes"),
                                                   current_lots(spark, base, store),
                                                   current_shipments(spark, base, store))
    n_out = sinks.append_run(outcomes, f"{store}/rename_outcomes")[1]
    return {"lots": _write_lots(lots, store), "shipments": _write_shipments(ships, store), "requests": n_out}


def upsert_receipts_job(spark: SparkSession, base: str, store: str, now: str = NOW) -> dict:
    """Apply receipt uploads; write the lot ledger, the reject table and processed counts."""
    from ..operators import receipts as receipt_ops
    from ..sources.uploads import parse_uploads

    parsed = parse_uploads(read_table(spark, base, "receipt_uploads"))
    resolved = receipt_ops.with_receipt_columns(parsed)
    reconciled = receipt_ops.reconcile_control_totals(resolved)
    rows = receipt_ops.accepted_receipt_rows(resolved, reconciled)
    ledger = receipt_ops.upsert_lots(current_lots(spark, base, store), receipt_ops.latest_receipts(rows), now)
    n_rej = sinks.append_run(receipt_ops.receipt_rejects(parsed, resolved, reconciled), f"{store}/receipt_rejects")[1]
    n_proc = sinks.append_run(receipt_ops.processed_counts(rows), f"{store}/receipt_processed")[1]
    return {"lots": _write_lots(ledger, store), "rejected": n_rej, "uploads_applied": n_proc}


def post_request_batches_job(spark: SparkSession, base: str, store: str, now: str = NOW,
                             cumulative: bool = False) -> dict:
    """Post the request batches not yet answered; write the shipment ledger as old plus appended lines, and the rejects."""
    from ..operators import requests as request_ops

    ships = current_shipments(spark, base, store)
    requests = _applied(spark, store, "batches", "batch_id", read_table(spark, base, "dispatch_requests"))
    appended, rejects = request_ops.post_request_batches(requests, current_lots(spark, base, store), ships, now, last_shipment_id(ships),
                                                         cumulative)
    appended = sinks.freeze_for_write(appended)
    n_rej = sinks.append_run(rejects, f"{store}/request_rejects")[1]
    lines = _write_answered(ships.unionByName(appended.select(*SHIPMENT_NAMES)), requests.select("batch_id").distinct(), store, "batches")
    return {"shipments": lines, "appended": appended.count(), "rejected_lines": n_rej}


def post_requests_sequential_job(spark: SparkSession, base: str, store: str, now: str = NOW) -> dict:
    """Admit the single requests not yet answered, one at a time, and append the accepted ones to the shipment ledger."""
    from ..operators import requests as request_ops

    ships = current_shipments(spark, base, store)
    requests = _applied(spark, store, "requests", "line_id", read_table(spark, base, "dispatch_requests"))
    outcomes = sinks.freeze_for_write(request_ops.post_requests_sequential(requests, current_lots(spark, base, store), ships))
    new = request_ops.admitted_lines(requests, outcomes, now, last_shipment_id(ships))
    lines = _write_answered(ships.unionByName(new.select(*SHIPMENT_NAMES)), outcomes, store, "requests")
    return {"shipments": lines, "appended": outcomes.where("accepted").count()}


def replay_shipment_log_job(spark: SparkSession, base: str, store: str) -> dict:
    """Replay sheets, requests, edits and deletions in order of arrival; write the final shipment ledger and every event's outcome.

    The log is replayed from the opening ledger under ``base``, so a rerun gives the same ledger again.
    """
    ledger, outcomes = replay_shipment_log_with_outcomes(spark, base)
    events = sinks.append_run(outcomes, f"{store}/log_outcomes")[1]
    return {"shipments": _write_shipments(ledger, store), "events": events}


def replay_warehouse_log_job(spark: SparkSession, base: str, store: str) -> dict:
    """Replay all that the warehouse was ever sent on both ledgers; write both and every event's outcome."""
    lots, shipments, outcomes = replay_warehouse_log_with_outcomes(spark, base)
    events = sinks.append_run(outcomes, f"{store}/warehouse_outcomes")[1]
    return {"lots": _write_lots(lots, store), "shipments": _write_shipments(shipments, store), "events": events}


def remove_double_imports_job(spark: SparkSession, base: str, store: str) -> dict:
    """Write the shipment ledger without the lines of imports that were saved twice; a second run removes nothing."""
    ships = current_shipments(spark, base, store)
    doubles = sinks.freeze_for_write(import_ops.double_imports(ships, read_table(spark, base, "shipment_imports")))
    removed = sinks.append_run(doubles, f"{store}/double_imports")[1]
    return {"shipments": _write_shipments(ships.join(doubles.select("id"), "id", "left_anti"), store), "removed": removed}


def fill_unit_weights_job(spark: SparkSession, base: str, store: str) -> dict:
    """Write the lot ledger with the unit weights that sheets give for lots without one."""
    lots = current_lots(spark, base, store)
    weights = import_ops.missing_unit_weights(lots, current_shipments(spark, base, store), read_table(spark, base, "shipment_imports"))
    found = sinks.append_run(weights, f"{store}/found_unit_weights")[1]
    return {"lots": _write_lots(import_ops.with_unit_weights(lots, weights), store), "without_unit_weight": found}


def apply_shipment_edits_job(spark: SparkSession, base: str, store: str) -> dict:
    """Apply line edits; write the shipment ledger as a new version and count changed lines."""
    from ..operators import requests as request_ops

    edited = request_ops.apply_shipment_edits(read_table(spark, base, "shipment_edits"),
                                              current_shipments(spark, base, store))
    obs = Observation("edits")
    observed = edited.observe(obs, F.count_if(F.col("changed")).alias("changed"))
    n = _write_shipments(observed, store)
    return {"shipments": n, "changed": int(obs.get["changed"])}


def delete_requested_slips_job(spark: SparkSession, base: str, store: str) -> dict:
    """Delete requested slips; write the shipment ledger without their lines and the outcomes."""
    from ..operators import requests as request_ops

    outcomes, remaining = request_ops.delete_requested_slips(read_table(spark, base, "slip_deletes"),
                                                             current_shipments(spark, base, store))
    n_out = sinks.append_run(outcomes, f"{store}/slip_delete_outcomes")[1]
    return {"shipments": _write_shipments(remaining, store), "requests": n_out}


def export_lots_json_job(spark: SparkSession, base: str, folder: str) -> int:
    """Write one JSON text line per lot into ``folder``."""
    from ..operators import stock as stock_ops

    return sinks.write_json_lines(stock_ops.export_lots_json(read_lots(spark, base)), folder)


def export_stock_report_job(spark: SparkSession, base: str, folder: str) -> int:
    """Write the stock report as tab-separated text files into ``folder``."""
    from ..operators import stock as stock_ops

    report = stock_ops.stock_report(read_lots(spark, base), read_shipments(spark, base))
    return sinks.write_text_export(stock_ops.stock_report_text(report), folder)
