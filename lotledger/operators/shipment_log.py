"""Replaying everything that was sent to the shipment ledger, in order of arrival.

Four kinds of events change the ledger: pasted sheets and request batches append lines, edit
batches change lines, slip deletions remove them. Most verdicts follow from the event alone. Only a
request batch depends on the past: each of its lines must fit the stock of its lot at that moment.

A line counts from the event that appends it until the first later deletion of its slip, whatever
the verdicts in between. So every line is one quantity with two events, an edit is one more such
quantity (the difference it makes), and the stock before an event is a running sum per lot.

Request batches are then settled together. Counting all batches in doubt as posted leaves too little
stock, so it refuses at least the right ones; counting without those refuses at most the right ones,
and so on from both sides, until the verdicts stay the same. Each round settles at least the earliest
batch still in doubt, mostly all of them within a few. Lots whose stock covers all that the log could
ever take from them are never in doubt, which leaves out the bulk lots that most lines name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ordering import freeze, running_sum, with_position
from ..functions.partitioning import mark_keys
from ..functions.text import is_blank, utrim
from ..sources.tables import SHIPMENT_NAMES
from ..sources.uploads import read_record_batches
from .pastes import judge_pastes, ledger_quantity, normalize_dispatch_rows, paste_sheets
from .requests import apply_batch_overrides, edited_values, opening_stock, request_flags, validate_edits

KINDS = ["paste", "request", "edit", "delete"]  # in the order of events at the same time
LOT_KINDS = ["upload", "lot_change"]
QTY = "decimal(38,9)"
_LINE = ["event", "seq", "line_id", "out_no", "lot_no", "car_no", "out_qty"]


def event(kind: str, time: str, key: str) -> Column:
    """Where an event stands in the log: structs compare field by field. Changes of lots come before those of shipments."""
    place = KINDS.index(kind) if kind in KINDS else LOT_KINDS.index(kind) - len(LOT_KINDS)
    return F.struct(F.col(time).alias("time"), F.lit(place).alias("kind"), F.col(key).cast("bigint").alias("id")).alias("event")


def batch_events(rows: DataFrame, kind: str, time: str) -> DataFrame:
    """``batch_id`` and ``event`` of every batch, at its earliest time."""
    return rows.groupBy("batch_id").agg(F.min(time).alias("_time")).select("batch_id", event(kind, "_time", "batch_id"))


def paste_lines(pastes: DataFrame, lots: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """The lines of accepted sheets, and ``event`` and ``reason`` of every sheet. Without ``lots`` every lot counts as known."""
    sheets = paste_sheets(pastes)
    lines = freeze(normalize_dispatch_rows(sheets))
    lots = lines.select("lot_no").distinct() if lots is None else lots
    times = pastes.groupBy("paste_id").agg(F.min("pasted_at").alias("_time"))
    verdicts = freeze(judge_pastes(sheets, lines, lots).join(times, "paste_id").select(
        "paste_id", event("paste", "_time", "paste_id"), "reason"))
    good = lines.join(verdicts.where("reason is null").select("paste_id", "event"), "paste_id").select(
        "event", "seq", F.lit(0).cast("bigint").alias("line_id"), "out_no", "lot_no",
        F.when(F.col("car_no") != F.lit(""), F.col("car_no")).alias("car_no"), ledger_quantity(F.col("out_qty")).alias("out_qty"))
    return good, verdicts.select("event", "reason")


def _request_lines(requests: DataFrame, lots: DataFrame, shipments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines of batches that only stock can still refuse, with the number asked for (``q``) and their lot's opening
    ``stock``, and ``event`` and ``reason`` of every batch."""
    lines = request_flags(apply_batch_overrides(requests)).join(batch_events(requests, "request", "requested_at"), "batch_id")
    lines = lines.join(opening_stock(lines, lots, shipments), "lot_no", "left")
    invalid = F.col("no_lot") | F.col("no_slip") | F.col("no_plate") | F.col("bad_qty")
    reasons = ["invalid", "unknown_lot", "unknown_stock"]
    first = F.when(invalid, 0).when(F.col("known").isNull(), 1).when(F.col("stock").isNull(), 2)
    lines = freeze(lines.withColumn("_bad", first))
    verdicts = lines.groupBy("event").agg(F.min("_bad").alias("_bad")).select(
        "event", F.get(F.array(*map(F.lit, reasons)), F.col("_bad")).alias("reason"))
    good = lines.join(verdicts.where("reason is null").select("event"), "event", "left_semi")
    return good.select("event", "seq", "line_id", "out_no", "lot_no", "car_no", ledger_quantity(F.col("q")).alias("out_qty"),
                       F.col("q").cast(QTY).alias("q"), "stock"), verdicts


def until_deleted(lines: DataFrame, deletions: DataFrame) -> DataFrame:
    """Appended ``lines`` with ``gone``: the first deletion of their slip after them, if any.

    A line with n deletions before it goes with number n + 1, so a running count and an equi-join find it.
    """
    slips = deletions.select("out_no").distinct()
    marked = lines.join(slips.withColumn("_named", F.lit(True)), "out_no", "left")
    counted = running_sum(
        marked.where("_named").drop("_named").withColumn("_deletes", F.lit(0)).unionByName(
            deletions.select("out_no", "event", F.lit(1).alias("_deletes")), allowMissingColumns=True),
        ["out_no"], ["event"], {"_number": "_deletes"})
    counted = freeze(counted)
    removal = counted.where("_deletes = 1").select("out_no", F.col("_number").alias("_next"), F.col("event").alias("gone"))
    found = counted.where("_deletes = 0").withColumn("_next", F.col("_number") + 1).join(removal, ["out_no", "_next"], "left")
    never = marked.where("_named is null").withColumn("gone", F.lit(None).cast(found.schema["gone"].dataType))
    return found.select(*lines.columns, "gone").unionByName(never.select(*lines.columns, "gone"))


def removed_lines(shipments: DataFrame, deletions: DataFrame) -> DataFrame:
    """The opening lines whose slip is deleted, with ``gone``: the first deletion. They are few, so only they are joined further."""
    first = deletions.groupBy("out_no").agg(F.min("event").alias("gone"))
    lines = mark_keys(shipments.select("id", "out_no", "lot_no", "out_qty"), first, "out_no")
    return lines.where("_named").drop("_named").join(first, "out_no")


def judge_edits(edits: DataFrame) -> DataFrame:
    """``batch_id``, ``event`` and ``reason`` of every edit batch."""
    return batch_events(edits, "edit", "edited_at").join(validate_edits(edits).select("batch_id", "reason"), "batch_id", "left")


def effective_edits(edits: DataFrame, verdicts: DataFrame, shipments: DataFrame, deletions: DataFrame) -> DataFrame:
    """What each accepted edit batch makes of the opening lines still there.

    The result has the line's ``id``, ``lot_no`` and ``gone``, its new plate and quantity, the ``change`` in quantity
    and whether anything ``changed``.
    """
    good = edits.join(verdicts.where("reason is null").select("batch_id", "event"), "batch_id").where("id <> 0")
    last = freeze(good.groupBy("id", "event").agg(F.max_by(F.struct(*edited_values()), F.struct("edited_at", "seq")).alias("new")))
    first = deletions.groupBy("out_no").agg(F.min("event").alias("gone"))
    lines = mark_keys(shipments, last, "id").where("_named").select(
        "id", "out_no", "lot_no", F.struct("car_no", "out_qty").alias("_opening"))
    reached = last.join(lines, "id").join(first, "out_no", "left").where(F.col("gone").isNull() | (F.col("event") < F.col("gone")))
    before = F.coalesce(F.lag("new").over(Window.partitionBy("id").orderBy("event")), F.col("_opening"))
    return reached.withColumn("_before", before).select(
        "id", "lot_no", "event", "gone", "new", (F.col("new.out_qty") - F.col("_before.out_qty")).alias("change"),
        (~F.col("new").eqNullSafe(F.col("_before"))).alias("changed"))


def kept_lines(shipments: DataFrame, removed: DataFrame, changes: DataFrame) -> DataFrame:
    """The opening lines that no deletion removed, with the values of their last edit.

    Deletions and edits meet first. Lines that neither touches stay where they are.
    """
    gone = removed.groupBy("id").agg(F.collect_set("out_no").alias("_deleted"))
    latest = changes.where("gone is null").groupBy("id").agg(F.max_by("new", "event").alias("_new"))
    touched = gone.join(latest, "id", "full").withColumnRenamed("id", "_id")
    marked = mark_keys(shipments, touched.select(F.col("_id").alias("id")), "id")
    lines = marked.where("_named").join(touched, F.col("id").eqNullSafe(F.col("_id")), "left").where(
        ~F.coalesce(F.array_contains("_deleted", F.col("out_no")), F.lit(False)))
    lines = lines.select(*[F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in ("car_no", "out_qty") else c
                           for c in SHIPMENT_NAMES])
    return lines.unionByName(marked.where(~F.col("_named")).select(*SHIPMENT_NAMES))


def _movements(lines: DataFrame, quantity: str, *more: str) -> DataFrame:
    """``lot_no``, ``event`` and ``qty``: each quantity at its event and, taken back, at the event that ends it."""
    both = F.array(F.struct("event", F.col(quantity).cast(QTY).alias("qty")),
                   F.struct(F.col("gone").alias("event"), (-F.col(quantity)).cast(QTY).alias("qty")))
    return lines.select("lot_no", *more, F.explode(both).alias("m")).select("lot_no", *more, "m.*").where("event is not null")


def _taken_before(points: DataFrame, movements: DataFrame) -> DataFrame:
    """``points`` (``lot_no``, ``event`` and more) with ``taken``: what all earlier movements of the lot add up to."""
    moved = movements.join(points.select("lot_no").distinct(), "lot_no", "left_semi").groupBy("lot_no", "event").agg(
        F.sum("qty").cast(QTY).alias("_qty"))
    rows = points.withColumns({"_qty": F.lit(0).cast(QTY), "_moves": F.lit(0)}).unionByName(
        moved.withColumn("_moves", F.lit(1)), allowMissingColumns=True)
    return running_sum(rows, ["lot_no"], ["event", "_moves"], {"taken": "_qty"}).where("_moves = 0").drop("_qty", "_moves")


def _short_batches(asked: DataFrame, certain: DataFrame) -> DataFrame:
    """``event`` of the request batches that ask for more than the stock left by all that was posted before them.

    ``asked`` has the lines of batches that only stock can refuse, ``certain`` the movements that no such batch makes.
    """
    points = asked.groupBy("lot_no", "event").agg(F.max("q").alias("q"), F.max("stock").alias("stock"))
    points = freeze(_taken_before(points, certain).select(
        "lot_no", "event", (F.col("stock") - F.col("taken") - F.col("q")).cast(QTY).alias("spare")))
    never = points.where("spare < 0").select("event").distinct()
    open_lines = asked.join(never, "event", "left_anti")
    open_points = points.join(never, "event", "left_anti")
    demand = open_lines.groupBy("lot_no").agg(F.sum("out_qty").alias("demand"))
    doubtful = open_points.groupBy("lot_no").agg(F.min("spare").alias("spare")).join(demand, "lot_no").where("demand > spare").select("lot_no")
    open_points = freeze(open_points.join(doubtful, "lot_no", "left_semi"))
    takes = freeze(_movements(open_lines.join(doubtful, "lot_no", "left_semi").withColumn("batch", F.col("event")), "out_qty", "batch"))
    refused, settled = freeze(open_points.select("event").where("false")), False
    while not settled:
        posted = takes.join(refused.withColumnRenamed("event", "batch"), "batch", "left_anti")
        now = freeze(_taken_before(open_points, posted).where("taken > spare").select("event").distinct())
        settled = now.join(refused, "event", "left_anti").isEmpty() and refused.join(now, "event", "left_anti").isEmpty()
        refused = now
    return never.unionByName(refused)


def replay_shipment_log(pastes: DataFrame, requests: DataFrame, edits: DataFrame, deletes: DataFrame, lots: DataFrame,
                        shipments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply all events in order of time, each to the ledger that earlier ones left; returns ``(ledger, outcomes)``.

    Events at the same time run in the order pastes, requests, edits, deletions, then by id. A refused event changes
    nothing. Edits reach only lines of the opening ledger. Appended lines take the time of their event as ``out_date`` and
    ids above the highest opening id in order of event, ``seq`` and ``line_id``; lines deleted later keep theirs.

    ``outcomes`` has one row per event: ``time``, ``kind``, ``id``, ``applied``, ``reason`` (null if applied) and ``lines``,
    the number of lines it appended, changed or deleted.
    """
    removals = deletes.select(event("delete", "requested_at", "delete_id"), utrim("out_no").alias("out_no"))
    deletions = freeze(removals.where(~is_blank("out_no")))
    removed = freeze(removed_lines(shipments, deletions))

    pasted, paste_verdicts = paste_lines(pastes, lots)
    asked, request_verdicts = _request_lines(requests, lots, shipments)
    edit_verdicts = freeze(judge_edits(edits))
    changes = effective_edits(edits, edit_verdicts, shipments, deletions)
    pasted, asked, changes = freeze(until_deleted(pasted, deletions)), freeze(until_deleted(asked, deletions)), freeze(changes)

    certain = reduce(DataFrame.unionByName, [
        _movements(pasted, "out_qty"), _movements(changes, "change"),
        removed.select("lot_no", F.col("gone").alias("event"), (-F.col("out_qty")).cast(QTY).alias("qty"))])
    short = freeze(_short_batches(asked, certain))

    appended = pasted.select(*_LINE, "gone").unionByName(asked.join(short, "event", "left_anti").select(*_LINE, "gone"))
    appended = with_position(appended, ["event", "seq", "line_id"], "_rank")
    highest = shipments.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).first()[0]
    new = appended.where("gone is null").select(
        (F.lit(highest) + F.col("_rank")).alias("id"), "out_no", "lot_no", "car_no", "out_qty", F.col("event.time").alias("out_date"))
    ledger = kept_lines(shipments, removed, changes).unionByName(new.select(*SHIPMENT_NAMES))

    verdicts = reduce(DataFrame.unionByName, [
        paste_verdicts, edit_verdicts.select("event", "reason"),
        request_verdicts.join(short.withColumn("_short", F.lit("short")), "event", "left").select(
            "event", F.coalesce("reason", "_short").alias("reason")),
        removals.select("event", F.when(is_blank("out_no"), F.lit("blank")).alias("reason"))])
    touched = reduce(DataFrame.unionByName, [
        appended.select("event"), changes.where("changed").select("event"),
        removed.select(F.col("gone").alias("event")), appended.where("gone is not null").select(F.col("gone").alias("event"))])
    outcomes = verdicts.join(touched.groupBy("event").agg(F.count(F.lit(1)).alias("lines")), "event", "left").select(
        "event.time", F.get(F.array(*map(F.lit, KINDS)), F.col("event.kind")).alias("kind"), "event.id",
        F.col("reason").isNull().alias("applied"), "reason", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))
    return ledger, outcomes


def _posted(bodies: DataFrame, kind: str, time: str, fields: str) -> tuple[DataFrame, DataFrame]:
    """The records of JSON bodies with their batch and ``time``, and the outcomes of bodies without rows."""
    rows = read_record_batches(bodies, "body", "batch_id", fields).join(bodies.select("batch_id", time), "batch_id")
    refused = rows.where("reason is not null").select(
        F.col(time).alias("time"), F.lit(kind).alias("kind"), F.col("batch_id").alias("id"), F.lit(False).alias("applied"),
        F.lit("no_rows").alias("reason"), F.lit(0).cast("bigint").alias("lines"))
    return rows.where("reason is null").drop("reason"), refused


def replay_posted_bodies(pastes: DataFrame, requests: DataFrame, edits: DataFrame, deletes: DataFrame, lots: DataFrame,
                         shipments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """:func:`replay_shipment_log` for request and edit batches as they are posted: one JSON body ``{"rows": [...]}`` each.

    ``requests`` has ``batch_id``, ``requested_at`` and ``body``, whose rows hold ``lot_no``, ``out_no``, ``car_no`` and ``out_qty``;
    ``edits`` has ``batch_id``, ``edited_at`` and ``body`` with ``id``, ``car_no`` and ``out_qty``. Bodies that are no such object or
    have no rows are refused as ``no_rows``.
    """
    lines, no_requests = _posted(requests, "request", "requested_at", "lot_no string, out_no string, car_no string, out_qty string")
    lines = lines.withColumns({"line_id": F.col("seq"), "batch_out_no": F.lit(None).cast("string"), "batch_car_no": F.lit(None).cast("string")})
    changes, no_edits = _posted(edits, "edit", "edited_at", "id bigint, car_no string, out_qty string")
    ledger, outcomes = replay_shipment_log(pastes, lines, changes.withColumn("edit_id", F.col("seq")), deletes, lots, shipments)
    return ledger, outcomes.unionByName(no_requests).unionByName(no_edits)
