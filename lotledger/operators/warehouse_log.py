"""Replaying everything the warehouse was ever sent, with each event acting on both ledgers.

Receipts and lot changes decide which lots sheets and requests may name and what stock there is; shipment
lines decide which lots may be deleted; renames carry lines along. The log is therefore replayed as a
sorted stream per group of lot keys that renames tie together, which holds only the group's state.

Sheets and request batches name lots of many groups and count whole or not at all. So the replay asks
each group about its part, with the lines of all batches taken as posted that no group refused
before, and runs again until the refusals stay the same. Every run settles at least the earliest event that
was still wrong. Only groups with lines of a batch whose verdict has changed run again.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from decimal import Decimal
from functools import reduce
from itertools import groupby, islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import freeze, with_position
from ..functions.text import is_blank, utrim
from ..sources.tables import LOT_COLUMNS, LOT_NAMES, SHIPMENT_NAMES
from ..sources.uploads import parse_uploads
from . import receipts
from .lot_changes import ATTRIBUTES, apply_change, as_text, key_components, outcomes_without_lot
from .pastes import ledger_quantity
from .requests import apply_batch_overrides, request_flags
from .shipment_log import (KINDS, LOT_KINDS, QTY, batch_events, effective_edits, event, judge_edits, kept_lines, paste_lines, removed_lines,
                           until_deleted)

REASONS = ["unknown_lots", "unknown_lot", "unknown_stock", "short"]
_TEXT = {c: t for c, t in LOT_COLUMNS if t.startswith("decimal")}
_OUT = ["label", "kind", "at", "until", "outcome", "new_lot_no", *LOT_NAMES]
_SCHEMA = "label string, kind string, at long, until long, outcome string, new_lot_no string, " + ", ".join(
    f"{c} {'string' if c in _TEXT else t}" for c, t in LOT_COLUMNS)
_APPLIED = ["inserted", "updated", "deleted", "renamed"]


class _Lines:
    """What the shipment lines under one key add up to. After a rename onto a key with lines of its own, those go on for both."""

    def __init__(self) -> None:
        self.qty, self.count, self.joined = Decimal(0), 0, None

    def now(self) -> _Lines:
        own = self
        while own.joined:
            own = own.joined
        return own


class _Group:
    """The state of one group of keys: its lots, and for each key which lines it stood for from which event on."""

    def __init__(self) -> None:
        self.lots: dict[str, dict] = {}
        self.current: dict[str, _Lines] = {}
        self.stints: dict[str, list[tuple[int, _Lines]]] = {}
        self.left: dict[tuple[str, int], int] = {}  # when a rename ended a stint

    def carry(self, old: str, new: str, at: int) -> None:
        if lines := self.current.pop(old, None):
            self.left[old, self.stints[old][-1][0]] = at
            if new in self.current:
                lines.joined = self.current[new]
                lines.joined.qty += lines.qty
                lines.joined.count += lines.count
            else:
                self.current[new] = lines
                self.stints.setdefault(new, []).append((at, lines))

    def move(self, key: str, at: int, origin: int, qty: Decimal, count: int) -> None:
        """Add to the lines that were appended under ``key`` at ``origin``, wherever they are now."""
        if at == origin and key not in self.current:
            self.current[key] = _Lines()
            self.stints.setdefault(key, []).append((at, self.current[key]))
        stints = self.stints[key]
        lines = stints[bisect_right(stints, origin, key=lambda s: s[0]) - 1][1].now()
        lines.qty += qty
        lines.count += count

    def refusal(self, row: dict) -> str | None:
        lot = self.lots.get(row["lot_no"])
        if row["q"] is None:
            return None if lot else "unknown_lots"
        if not lot:
            return "unknown_lot"
        if lot["bundle_qty"] is None:
            return "unknown_stock"
        lines = self.current.get(row["lot_no"])
        return "short" if row["q"] > lot["bundle_qty"] - (lines.qty if lines else 0) else None

    def receive(self, row: dict) -> None:
        new = {x: row[x] for x in ATTRIBUTES}
        if row["has_unit_wt"]:
            new["unit_wt"] = row["unit_wt"]
        self.lots[row["lot_no"]] = {"unit_wt": Decimal(0), "date_at": row["_now"], **self.lots.get(row["lot_no"], {}), **new, "lot_no": row["lot_no"]}

    def replay(self, rows: Iterator[dict]) -> Iterator[dict]:
        for r in rows:
            what, at = r["what"], r["at"]
            if what == "lot":
                self.lots[r["lot_no"]] = {x: r[x] for x in LOT_NAMES}
            elif what == "lines":
                self.move(r["lot_no"], at, int(r["origin"]), r["qty"], int(r["n"]))
            elif what == "receipt":
                self.receive(r)
            elif what == "ask":
                if reason := self.refusal(r):
                    yield {"kind": "refused", "at": at, "outcome": reason}
            else:
                held = lambda k: k in self.current and self.current[k].count > 0
                yield {"kind": "change", "at": at, "outcome": apply_change(r, self.lots, held, lambda old, new: self.carry(old, new, at))}
        yield from ({"kind": "lot", **lot} for lot in self.lots.values())
        names = {id(lines): key for key, lines in self.current.items()}
        for (key, start), until in self.left.items():
            stints = self.stints[key]
            lines = stints[bisect_right(stints, start, key=lambda s: s[0]) - 1][1]
            yield {"kind": "moved", "at": start, "until": until, "lot_no": key, "new_lot_no": names[id(lines.now())]}


def _replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    records = (r for pdf in batches for r in pdf.to_dict("records"))
    rows = ({"label": label, **row} for label, part in groupby(records, lambda r: r["label"]) for row in _Group().replay(part))
    while some := list(islice(rows, 10_000)):
        yield as_text(pd.DataFrame(some, columns=_OUT), ["at", "until"])


def _lines(rows: DataFrame, at: str, origin: str, sign: int = 1, qty: str = "out_qty", count: int = 1) -> DataFrame:
    """What ``rows`` add to the lines of each key at one event, summed up."""
    return rows.where(F.col(at).isNotNull()).groupBy("lot_no", F.col(at).alias("at"), F.col(origin).alias("origin")).agg(
        F.sum(sign * F.col(qty)).cast(QTY).alias("qty"), F.sum(F.lit(sign * count)).cast("bigint").alias("n")).withColumn("what", F.lit("lines"))


def _first_reasons(refusals: DataFrame) -> DataFrame:
    """``at`` and ``outcome`` of every refused batch: of what its groups say, the reason that is checked first."""
    place = F.array_position(F.array(*map(F.lit, REASONS)), F.col("outcome"))
    return freeze(refusals.groupBy("at").agg(F.min_by("outcome", place).alias("outcome")))


def _latest(results: list[DataFrame], reruns: list[DataFrame]) -> DataFrame:
    """Each group's rows from its last run. ``results`` has those of every run, ``reruns`` the labels that each run after the first had."""
    if not reruns:
        return results[0]
    numbered = [rows.withColumn("_run", F.lit(i)) for i, rows in enumerate(results)]
    last = reduce(DataFrame.unionByName, [labels.withColumn("_last", F.lit(i)) for i, labels in enumerate(reruns, 1)])
    return reduce(DataFrame.unionByName, numbered).join(last.groupBy("label").agg(F.max("_last").alias("_last")), "label", "left").where(
        F.col("_run") == F.coalesce("_last", F.lit(0))).drop("_run", "_last")


def replay_warehouse_log(uploads: DataFrame, changes: DataFrame, pastes: DataFrame, requests: DataFrame, edits: DataFrame, deletes: DataFrame,
                         lots: DataFrame, shipments: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply all events in order of time to both ledgers; returns ``(lots, shipments, outcomes)``.

    Uploads and lot changes at the same time come before sheets, requests, edits and slip deletions, each kind by id. A refused
    event changes nothing. ``outcomes`` has ``time``, ``kind``, ``id``, ``applied`` and ``reason`` of every event.
    """
    parsed = parse_uploads(uploads)
    resolved = receipts.with_receipt_columns(parsed)
    reconciled = receipts.reconcile_control_totals(resolved)
    received = receipts.accepted_receipt_rows(resolved, reconciled).groupBy("upload_id", "lot_no").agg(
        F.max_by(F.struct(*ATTRIBUTES, "unit_wt", "has_unit_wt"), "seq").alias("r")).select("upload_id", "lot_no", "r.*")
    upload_events = uploads.select("upload_id", event("upload", "uploaded_at", "upload_id")).join(
        receipts.receipt_rejects(parsed, resolved, reconciled), "upload_id", "left")
    change_events = changes.select("change_id", event("lot_change", "changed_at", "change_id"))

    removals = deletes.select(event("delete", "requested_at", "delete_id"), utrim("out_no").alias("out_no"))
    edit_verdicts = freeze(judge_edits(edits))
    pasted, paste_verdicts = paste_lines(pastes, None)
    flagged = request_flags(apply_batch_overrides(requests)).join(batch_events(requests, "request", "requested_at"), "batch_id")
    invalid = F.col("no_lot") | F.col("no_slip") | F.col("no_plate") | F.col("bad_qty")
    request_verdicts = flagged.groupBy("event").agg(F.when(F.bool_or(invalid), F.lit("invalid")).alias("reason"))
    asked = flagged.join(request_verdicts.where("reason is null").select("event"), "event", "left_semi").select(
        "event", "seq", "line_id", "out_no", "lot_no", "car_no", ledger_quantity(F.col("q")).alias("out_qty"), F.col("q").cast(QTY).alias("q"))

    verdicts = freeze(reduce(DataFrame.unionByName, [
        upload_events.select("event", "reason"), change_events.select("event", F.lit(None).cast("string").alias("reason")), paste_verdicts,
        request_verdicts, edit_verdicts.select("event", "reason"), removals.select("event", F.when(is_blank("out_no"), F.lit("blank")).alias("reason"))]))
    numbers = freeze(with_position(verdicts.groupBy("event").agg(F.min("reason").alias("reason")), ["event"], "at").select("event", "at", "reason"))

    def numbered(rows: DataFrame, name: str = "at") -> DataFrame:
        return rows.join(numbers.select("event", F.col("at").alias("_at")), "event", "left").drop("event").withColumnRenamed("_at", name)

    # Events are numbered before lines meet the deletion that ends them: most lines have none, and would all be joined in one task.
    deletions = freeze(numbered(removals.where(~is_blank("out_no")), "event"))
    removed = freeze(removed_lines(shipments, deletions))
    edited = freeze(effective_edits(edits, numbered(edit_verdicts, "event"), shipments, deletions))
    sent = pasted.withColumn("q", F.lit(None).cast(QTY)).unionByName(asked)
    appended = freeze(until_deleted(numbered(sent, "event"), deletions).withColumnsRenamed({"event": "at", "gone": "gone_at"}))
    opened = F.lit(0).cast("bigint")
    changed_lines = edited.withColumnsRenamed({"event": "at", "gone": "gone_at"}).withColumn("origin", opened)
    now = numbers.select("at", F.col("event.time").alias("_now"))
    named_changes = numbered(changes.where("lot_no is not null").join(change_events, "change_id")).join(now, "at").withColumn("what", F.lit("change"))
    fixed = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        lots.withColumns({"what": F.lit("lot"), "at": opened}),
        _lines(shipments.withColumn("at", opened), "at", "at"), _lines(removed.withColumn("origin", opened), "gone", "origin", -1),
        _lines(changed_lines, "at", "origin", 1, "change", 0), _lines(changed_lines, "gone_at", "origin", -1, "change", 0),
        named_changes.select("what", "at", "_now", "action", "lot_no", "new_lot_no", *ATTRIBUTES, "unit_wt"),
        numbered(received.join(upload_events.select("upload_id", "event"), "upload_id")).join(now, "at").drop("upload_id").withColumn("what", F.lit("receipt")),
        appended.groupBy("lot_no", "at").agg(F.max("q").alias("q")).withColumn("what", F.lit("ask"))])
    # Lots that the log never names stay as they are.
    named = freeze(fixed.where("at > 0").select("lot_no").unionByName(changes.where("action = 'rename'").select(F.col("new_lot_no").alias("lot_no")))
                   .where("lot_no is not null").distinct())
    tied = key_components(changes.where("action = 'rename'")).withColumnRenamed("k", "lot_no")
    labels = freeze(named.join(tied, "lot_no", "left").select("lot_no", F.coalesce("label", "lot_no").alias("label")))
    fixed = freeze(fixed.join(labels, "lot_no"))

    # Lots come first, then what is asked before the event's own lines are added.
    phase = F.when(F.col("what") == "lot", 0).when(F.col("what") == "lines", 2).otherwise(1)

    def run(rows: DataFrame, batches: DataFrame, keys: DataFrame) -> DataFrame:
        """What comes of the groups that ``rows`` and ``keys`` belong to when the lines of ``batches`` are posted."""
        posted = batches.withColumn("origin", F.col("at"))
        lines = _lines(posted, "at", "at").unionByName(_lines(posted, "gone_at", "origin", -1)).join(keys, "lot_no")
        return freeze(rows.unionByName(lines, allowMissingColumns=True).withColumn("phase", phase).repartition("label")
                      .sortWithinPartitions("label", "at", "phase", "origin").mapInPandas(_replay, _SCHEMA))

    result = run(fixed, appended, labels)
    results, reruns = [result], []
    refusals = result.where("kind = 'refused'").select("label", "at", "outcome")
    refused = _first_reasons(refusals)
    changed = refused.select("at")
    while not changed.isEmpty():
        again = freeze(appended.join(changed, "at", "left_semi").join(labels, "lot_no").select("label").distinct())
        keys = freeze(labels.join(again, "label", "left_semi"))
        batches = appended.join(keys, "lot_no", "left_semi").join(refused, "at", "left_anti")
        result = run(fixed.join(again, "label", "left_semi"), batches, keys)
        results.append(result)
        reruns.append(again)
        refusals = freeze(refusals.join(again, "label", "left_anti").unionByName(result.where("kind = 'refused'").select("label", "at", "outcome")))
        before, refused = refused, _first_reasons(refusals)
        changed = freeze(refused.join(before, "at", "left_anti").unionByName(before.join(refused, "at", "left_anti")).select("at"))
    result = _latest(results, reruns)

    final_lots = result.where("kind = 'lot'").select(*[F.col(c).cast(t).alias(c) for c, t in LOT_COLUMNS]).unionByName(
        lots.join(labels, "lot_no", "left_anti").select(*LOT_NAMES))
    highest = shipments.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).first()[0]
    new = with_position(appended.join(refused, "at", "left_anti"), ["at", "seq", "line_id"], "_rank").join(now, "at").where("gone_at is null").select(
        (F.lit(highest) + F.col("_rank")).alias("id"), "out_no", "lot_no", "car_no", "out_qty", F.col("_now").alias("out_date"), "at")
    moved = result.where("kind = 'moved'").select("lot_no", F.col("at").alias("_from"), F.col("until").alias("_until"), F.col("new_lot_no").alias("_key"))
    lines = kept_lines(shipments, removed, edited).withColumn("at", opened).unionByName(new).alias("x")
    there = (F.col("x.lot_no") == F.col("m.lot_no")) & (F.col("x.at") >= F.col("_from")) & (F.col("x.at") < F.col("_until"))
    final_lines = lines.join(moved.alias("m"), there, "left").select(
        *[F.coalesce("_key", "x.lot_no").alias(c) if c == "lot_no" else F.col(f"x.{c}") for c in SHIPMENT_NAMES])

    changed = result.where("kind = 'change'").select("at", "outcome").unionByName(
        numbered(outcomes_without_lot(changes).join(change_events, "change_id")).select("at", "outcome"))
    late = refused.unionByName(changed.where(~F.col("outcome").isin(_APPLIED))).withColumnRenamed("outcome", "_late")
    reason = F.coalesce("reason", "_late")
    kind = F.get(F.array(*map(F.lit, [*LOT_KINDS, *KINDS])), F.col("event.kind") + len(LOT_KINDS))
    outcomes = numbers.join(late, "at", "left").select("event.time", kind.alias("kind"), "event.id", reason.isNull().alias("applied"), reason.alias("reason"))
    return final_lots, final_lines, outcomes
