"""Lot edit requests: insert, update, delete, rename, and replaying the whole change log.

Single-action jobs judge every request against the original ledgers with
joins and partial aggregates. Replaying the log in order is sequential only
among keys that renames tie together. Those are grouped into connected
components of the rename graph (label propagation), and each component is
replayed as a sorted stream of which only its state is held in memory. All
other keys are settled by aggregates over their changes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from itertools import groupby, islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import freeze, running_sum
from ..functions.text import is_blank
from ..sources.tables import LOT_COLUMNS, LOT_NAMES

ATTRIBUTES = ["vessel_name", "owner_name", "cargo_no", "bl_no", "maker", "cargo_type", "steel_type", "size",
              "bundle_qty", "mt_weight"]
REQUIRED_ON_INSERT = ["vessel_name", "owner_name", "bl_no", "maker"]
ORDER = ["changed_at", "change_id"]


def _action(changes: DataFrame, name: str) -> DataFrame:
    return changes.where(F.col("action") == F.lit(name))


def insert_lots(changes: DataFrame, lots: DataFrame, now: str) -> tuple[DataFrame, DataFrame]:
    """Add lots from insert requests; returns ``(added, rejects)``.

    A request is a ``duplicate`` when its key already exists or an earlier
    request added it, and ``null_required`` when the key is blank or a required
    attribute is NULL; such a request does not block its key for later complete
    ones. Keys compare exactly, as typed.
    """
    missing = is_blank(F.col("lot_no"))
    for c in REQUIRED_ON_INSERT:
        missing = missing | F.col(c).isNull()
    ins = _action(changes, "insert").withColumn("_missing", missing)
    firsts = ins.where(~F.col("_missing")).groupBy("lot_no").agg(F.min(F.struct(*ORDER)).alias("_first"))
    existing = lots.select("lot_no").distinct().withColumn("_exists", F.lit(True))
    j = ins.join(firsts, "lot_no", "left").join(existing, "lot_no", "left")
    dup = F.col("_exists").isNotNull() | (F.struct(*ORDER) > F.col("_first"))
    reason = F.when(F.coalesce(dup, F.lit(False)), F.lit("duplicate")).when(F.col("_missing"), F.lit("null_required"))
    judged = j.withColumn("reason", reason)
    rejects = judged.where(F.col("reason").isNotNull()).select("change_id", "reason")
    added = judged.where(F.col("reason").isNull()).select(
        *[F.col(c).cast(t) for c, t in LOT_COLUMNS if c not in ("unit_wt", "date_at")],
        F.coalesce(F.col("unit_wt"), F.lit(0)).cast("decimal(20,6)").alias("unit_wt"),
        F.lit(now).cast("timestamp_ntz").alias("date_at"),
    ).select(*LOT_NAMES)
    return added, rejects


def duplicate_lot_inserts(changes: DataFrame, lots: DataFrame) -> DataFrame:
    """Insert requests whose key already is in the lot ledger, with that lot's receipt time."""
    return _action(changes, "insert").join(lots.select("lot_no", F.col("date_at").alias("existing_date_at")),
                                           "lot_no").select("change_id", "lot_no", "existing_date_at")


def update_lots(changes: DataFrame, lots: DataFrame) -> DataFrame:
    """The lot ledger after updates: the last request per existing key replaces ten attributes, NULLs included."""
    last = _action(changes, "update").groupBy("lot_no").agg(
        F.max_by(F.struct(*ATTRIBUTES), F.struct(*ORDER)).alias("_u")
    )
    j = lots.join(last, "lot_no", "left")
    hit = F.col("_u").isNotNull()
    cols = [F.when(hit, F.col(f"_u.{c}")).otherwise(F.col(c)).alias(c) if c in ATTRIBUTES else F.col(c)
            for c in LOT_NAMES]
    return j.select(*cols, hit.alias("updated"))


def delete_lots(changes: DataFrame, lots: DataFrame, shipments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Judge delete requests against the original ledgers; returns ``(outcomes, remaining_lots)``."""
    dels = _action(changes, "delete").select("change_id", "lot_no")
    keys = dels.where(F.col("lot_no").isNotNull()).select("lot_no").distinct()
    existing = lots.select("lot_no").join(keys, "lot_no", "left_semi").distinct().withColumn("_lot", F.lit(True))
    referenced = shipments.select("lot_no").distinct().withColumn("_ref", F.lit(True))
    j = dels.join(existing, "lot_no", "left").join(referenced, "lot_no", "left")
    outcome = (
        F.when(is_blank(F.col("lot_no")), F.lit("blank"))
        .when(F.col("_lot").isNull(), F.lit("unknown"))
        .when(F.col("_ref").isNotNull(), F.lit("referenced"))
        .otherwise(F.lit("deleted"))
    )
    outcomes = j.select("change_id", "lot_no", outcome.alias("outcome"))
    gone = outcomes.where(F.col("outcome") == F.lit("deleted")).select("lot_no").distinct()
    return outcomes, lots.join(gone, "lot_no", "left_anti")


def undeletable_lots(changes: DataFrame, lots: DataFrame, shipments: DataFrame) -> DataFrame:
    """Lots named by delete requests that shipment lines still refer to."""
    reqs = _action(changes, "delete").where(F.col("lot_no").isNotNull()).groupBy("lot_no").agg(
        F.count(F.lit(1)).alias("requests"))
    named = reqs.join(lots.select("lot_no").distinct(), "lot_no", "left_semi")
    lines = shipments.groupBy("lot_no").agg(F.count(F.lit(1)).alias("line_count"))
    return named.join(lines, "lot_no").select("lot_no", "line_count", "requests")


def rename_lots(
    changes: DataFrame, lots: DataFrame, shipments: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Re-key lots and their shipment lines; returns ``(outcomes, new_lots, new_shipments)``.

    Requests are judged in order against the original ledger: ``unknown``,
    ``repeat`` (an earlier request named the same lot), ``collision`` (blank
    target, existing target, or the target of an earlier renamed request),
    else ``renamed``. Among requests passing the first checks, the earliest
    per target wins it.
    """
    ren = _action(changes, "rename").select("change_id", "changed_at", "lot_no", "new_lot_no")
    existing = lots.select("lot_no").distinct()
    firsts = ren.where(F.col("lot_no").isNotNull()).groupBy("lot_no").agg(F.min(F.struct(*ORDER)).alias("_first"))
    j = (
        ren.join(existing.withColumn("_known", F.lit(True)), "lot_no", "left")
        .join(firsts, "lot_no", "left")
        .join(existing.select(F.col("lot_no").alias("new_lot_no"), F.lit(True).alias("_taken")), "new_lot_no", "left")
    )
    pre = (
        F.when(F.col("_known").isNull(), F.lit("unknown"))
        .when(F.struct(*ORDER) > F.col("_first"), F.lit("repeat"))
        .when(is_blank(F.col("new_lot_no")) | F.col("_taken").isNotNull(), F.lit("collision"))
    )
    staged = j.withColumn("_pre", pre)
    winners = staged.where(F.col("_pre").isNull()).groupBy("new_lot_no").agg(
        F.min(F.struct(*ORDER)).alias("_win"))
    judged = staged.join(winners, "new_lot_no", "left").withColumn(
        "outcome",
        F.coalesce(F.col("_pre"), F.when(F.struct(*ORDER) == F.col("_win"), F.lit("renamed"))
                   .otherwise(F.lit("collision"))),
    )
    moves = judged.where(F.col("outcome") == F.lit("renamed")).select("lot_no", "new_lot_no")
    counts = shipments.groupBy("lot_no").agg(F.count(F.lit(1)).alias("_n"))
    outcomes = judged.join(counts, "lot_no", "left").select(
        "change_id", "lot_no", "new_lot_no", "outcome",
        F.when(F.col("outcome") == F.lit("renamed"), F.coalesce(F.col("_n"), F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias("moved_lines"),
    )
    new_lots = lots.join(moves, "lot_no", "left").withColumn(
        "lot_no", F.coalesce(F.col("new_lot_no"), F.col("lot_no"))).select(*LOT_NAMES)
    new_ship = shipments.join(moves, "lot_no", "left").withColumn(
        "lot_no", F.coalesce(F.col("new_lot_no"), F.col("lot_no"))).select(*shipments.columns)
    return outcomes, new_lots, new_ship


# ---- replaying the whole log --------------------------------------------------------------

def key_components(changes: DataFrame) -> DataFrame:
    """Map every key named in the log to a component label: keys tied by renames share one.

    Every round passes the smallest label over the rename edges, then takes the
    label of the label, so that a long chain settles in few rounds. Rounds are
    checkpointed to keep the plan short; the loop ends when no label changes.
    """
    keys = changes.select(F.col("lot_no").alias("k")).unionByName(
        changes.where(F.col("action") == F.lit("rename")).select(F.col("new_lot_no").alias("k"))
    ).where(F.col("k").isNotNull()).distinct()
    edges = changes.where((F.col("action") == F.lit("rename")) & F.col("lot_no").isNotNull()
                          & F.col("new_lot_no").isNotNull()).select(F.col("lot_no").alias("a"),
                                                                    F.col("new_lot_no").alias("b"))
    edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    labels = freeze(keys.select("k", F.col("k").alias("label")))
    settled = False
    while not settled:
        offers = edges.join(labels.withColumnRenamed("k", "a"), "a").select(F.col("b").alias("k"), "label")
        near = freeze(labels.unionByName(offers).groupBy("k").agg(F.min("label").alias("label")))
        far = near.select(F.col("k").alias("label"), F.col("label").alias("_far"))
        labels_next = freeze(near.join(far, "label").select("k", F.col("_far").alias("label")))
        settled = labels_next.join(labels.withColumnRenamed("label", "_old"), "k").where(
            F.col("label") != F.col("_old")).isEmpty()
        labels = labels_next
    return labels


# Decimals leave the pandas side as exact text and are cast back in Spark.
_TEXT_OUT = {c: t for c, t in LOT_COLUMNS if t.startswith("decimal")}
STATE_SCHEMA = ", ".join(f"{c} {'string' if c in _TEXT_OUT else t}" for c, t in LOT_COLUMNS)
REPLAY_SCHEMA = "kind string, change_id long, outcome string, new_lot_no string, " + STATE_SCHEMA


_ROWS_OUT = 10_000


def _replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replay rows sorted by component, state before changes; only the current component's state stays in memory."""
    records = (r for pdf in batches for r in pdf.to_dict("records"))
    rows = (row for _, part in groupby(records, lambda r: r["label"]) for row in _replay_component(part))
    cols = ["kind", "change_id", "outcome", "new_lot_no", *LOT_NAMES]
    while some := list(islice(rows, _ROWS_OUT)):
        yield as_text(pd.DataFrame(some, columns=cols), ["change_id"])


def as_text(out: pd.DataFrame, numbers: list[str]) -> pd.DataFrame:
    """``out`` with exact text in all columns but ``numbers`` (long) and ``date_at``."""
    for c in out.columns.difference([*numbers, "date_at"]):
        out[c] = pd.Series([None if v is None or (isinstance(v, float) and pd.isna(v)) else str(v) for v in out[c]], dtype=object, index=out.index)
    return out.astype({c: "Int64" for c in numbers}).assign(date_at=pd.to_datetime(out["date_at"]))


def _blank(v) -> bool:
    return v is None or (isinstance(v, float) and pd.isna(v)) or str(v).strip() == ""


def apply_change(c: dict, lots: dict[str, dict], held: Callable[[str], bool], carry: Callable[[str, str], None]) -> str:
    """Apply one change to ``lots`` in place and return its outcome.

    ``held`` tells whether shipment lines refer to a key, ``carry`` moves them to a lot's new key.
    """
    a, k = c["action"], c["lot_no"]
    if a == "insert":
        if k is not None and k in lots:
            return "duplicate"
        if _blank(k) or any(c[x] is None for x in REQUIRED_ON_INSERT):
            return "null_required"
        lots[k] = {**{x: c[x] for x in ATTRIBUTES}, "lot_no": k, "unit_wt": c["unit_wt"] if c["unit_wt"] is not None else Decimal(0),
                   "date_at": c["_now"]}
        return "inserted"
    if a == "update":
        if k not in lots:
            return "unknown"
        lots[k].update({x: c[x] for x in ATTRIBUTES})
        return "updated"
    if a == "delete":
        if _blank(k):
            return "blank"
        if k not in lots:
            return "unknown"
        if held(k):
            return "referenced"
        del lots[k]
        return "deleted"
    if a == "rename":
        n = c["new_lot_no"]
        if k not in lots:
            return "unknown"
        if _blank(n) or n in lots:
            return "collision"
        lots[n] = {**lots.pop(k), "lot_no": n}
        carry(k, n)
        return "renamed"
    return "ignored"


def _replay_component(rows: Iterator[dict]) -> Iterator[dict]:
    """Apply one component's changes in order to its lots and shipment key counts, which come first; yield output rows."""
    lots: dict = {}
    lines: dict = {}
    where: dict = {}  # original key of shipment lines -> key they carry now

    def carry(old: str, new: str) -> None:
        lines[new] = lines.get(new, 0) + lines.pop(old, 0)
        where.update({orig: new for orig, cur in where.items() if cur == old})

    for c in rows:
        if c["_is_change"]:
            yield {"kind": "outcome", "change_id": c["change_id"], "outcome": apply_change(c, lots, lambda k: lines.get(k, 0) > 0, carry)}
            continue
        if c["_is_lot"]:
            lots[c["lot_no"]] = {x: c[x] for x in LOT_NAMES}
        if c["_lines"]:
            lines[c["lot_no"]] = lines.get(c["lot_no"], 0) + int(c["_lines"])
            where[c["lot_no"]] = c["lot_no"]
    for r in lots.values():
        yield dict({"kind": "lot", "change_id": None, "outcome": None, "new_lot_no": None}, **r)
    for orig, cur in where.items():
        if orig != cur:
            yield {"kind": "move", "lot_no": orig, "new_lot_no": cur}


def _replay_alone(changes: DataFrame, lots: DataFrame, line_counts: DataFrame, now: str) -> tuple[DataFrame, DataFrame]:
    """Apply the changes of keys that no rename names; returns their final lots and all outcomes.

    Whether such a key exists depends only on the last change that settles it: a complete insert leaves a lot, and a
    delete leaves none unless shipment lines refer to it. Counting these changes finds the last one before each change and the
    attributes in force at the end, so one key's history spreads over tasks like any other rows.
    """
    at = F.struct(*ORDER)
    state = lots.select("lot_no", F.struct(*LOT_NAMES).alias("_lot")).join(
        line_counts.select("lot_no", F.lit(True).alias("_held")), "lot_no", "full_outer")
    rows = changes.join(state, "lot_no", "left").withColumn("_at", at)
    missing = is_blank(F.col("lot_no"))
    for c in REQUIRED_ON_INSERT:
        missing = missing | F.col(c).isNull()
    action, held = F.col("action"), F.col("_held").isNotNull()
    leaves = F.when((action == F.lit("insert")) & ~missing, F.lit(1)).when((action == F.lit("delete")) & ~is_blank(F.col("lot_no")) & ~held, F.lit(0))
    rows = rows.withColumns({"_missing": missing, "_leaves": leaves, "_settles": F.when(leaves.isNotNull(), 1).otherwise(0)})
    rows = freeze(running_sum(rows, ["lot_no"], ["_at"], {"_number": "_settles"}))
    settled = rows.where("_settles = 1").select("lot_no", F.col("_number").alias("_before"), F.col("_leaves").alias("_left"))
    rows = rows.withColumn("_before", F.col("_number") - F.col("_settles")).join(settled, ["lot_no", "_before"], "left")
    exists = F.coalesce(F.col("_left") == 1, F.col("_lot").isNotNull())
    outcome = (
        F.when(action == F.lit("insert"), F.when(exists, F.lit("duplicate")).when(F.col("_missing"), F.lit("null_required")).otherwise(F.lit("inserted")))
        .when(action == F.lit("update"), F.when(exists, F.lit("updated")).otherwise(F.lit("unknown")))
        .when(action == F.lit("delete"), F.when(is_blank(F.col("lot_no")), F.lit("blank")).when(~exists, F.lit("unknown"))
              .when(held, F.lit("referenced")).otherwise(F.lit("deleted")))
        .otherwise(F.lit("ignored")))
    rows = freeze(rows.withColumn("outcome", outcome))
    new = F.struct(*[F.coalesce("unit_wt", F.lit(0)).cast(t).alias(c) if c == "unit_wt" else F.lit(now).cast(t).alias(c) if c == "date_at"
                     else F.col(c).cast(t).alias(c) for c, t in LOT_COLUMNS])
    last = rows.groupBy("lot_no").agg(
        F.max(F.when(F.col("outcome") == "deleted", F.col("_at"))).alias("_gone"),
        F.max_by(F.when(F.col("outcome") == "inserted", new), F.when(F.col("outcome") == "inserted", F.col("_at"))).alias("_new"),
        F.max(F.when(F.col("outcome") == "inserted", F.col("_at"))).alias("_added"),
        F.max_by(F.struct(*ATTRIBUTES), F.when(F.col("outcome") == "updated", F.col("_at"))).alias("_update"),
        F.max(F.when(F.col("outcome") == "updated", F.col("_at"))).alias("_updated"))
    final = lots.select("lot_no", F.struct(*LOT_NAMES).alias("_lot")).join(last, "lot_no", "right")
    alive = F.col("_gone").isNull() | (F.col("_added") > F.col("_gone"))
    base = F.coalesce("_new", "_lot")
    fresh = F.col("_updated").isNotNull() & (F.col("_added").isNull() | (F.col("_updated") > F.col("_added")))
    final = final.where(alive & base.isNotNull()).select(base.alias("_b"), fresh.alias("_fresh"), "_update")
    final = final.select(*[F.when(F.col("_fresh"), F.col(f"_update.{c}")).otherwise(F.col(f"_b.{c}")).alias(c) if c in ATTRIBUTES
                           else F.col(f"_b.{c}").alias(c) for c in LOT_NAMES])
    return final, rows.select("change_id", "outcome")


def outcomes_without_lot(changes: DataFrame) -> DataFrame:
    """``change_id`` and ``outcome`` of the changes that name no lot."""
    action = F.col("action")
    return changes.where(F.col("lot_no").isNull()).select(
        "change_id", F.when(action == F.lit("insert"), F.lit("null_required")).when(action == F.lit("delete"), F.lit("blank"))
        .when(action.isin("update", "rename"), F.lit("unknown")).otherwise(F.lit("ignored")).alias("outcome"))


def replay_lot_change_log(
    changes: DataFrame, lots: DataFrame, shipments: DataFrame, now: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply every change in (changed_at, change_id) order to the state earlier ones left.

    Returns ``(final_lots, final_shipments, outcomes)``. Lots whose keys the
    log never names pass through untouched. Keys that no rename names are
    settled by aggregates; the others are replayed per rename component, as a
    sorted stream. Changes without a lot meet no state, so their outcome follows
    from the action. Shipment lines follow their lot through renames.
    """
    renames = changes.where(F.col("action") == F.lit("rename"))
    tied = renames.select("lot_no").unionByName(renames.select(F.col("new_lot_no").alias("lot_no"))).where("lot_no is not null").distinct()
    line_counts = freeze(shipments.groupBy("lot_no").agg(F.count(F.lit(1)).alias("_lines")))
    own = changes.where("lot_no is not null").join(tied, "lot_no", "left_anti")
    alone, own_outcomes = _replay_alone(own, lots, line_counts, now)
    labels = key_components(changes.where("lot_no is not null or action = 'rename'").join(tied, "lot_no", "left_semi"))
    named = labels.select(F.col("k").alias("lot_no"), "label")
    ch = changes.join(named, "lot_no").select(
        "label", "change_id", "changed_at", "action", "lot_no", "new_lot_no", *ATTRIBUTES, "unit_wt",
        F.lit(True).alias("_is_change"), F.lit(False).alias("_is_lot"), F.lit(0).cast("bigint").alias("_lines"),
    )
    touched_lots = lots.join(named, "lot_no").select("label", *LOT_NAMES, F.lit(True).alias("_is_lot"),
                                                     F.lit(0).cast("bigint").alias("_lines"))
    line_state = line_counts.join(named, "lot_no").select(
        "label", "lot_no", *[F.lit(None).cast(t).alias(c) for c, t in LOT_COLUMNS if c != "lot_no"],
        F.lit(False).alias("_is_lot"), "_lines",
    )
    state = touched_lots.unionByName(line_state).withColumns(
        {"_is_change": F.lit(False), "change_id": F.lit(0).cast("bigint")})
    replayed = (
        ch.unionByName(state, allowMissingColumns=True).withColumn("_now", F.lit(now).cast("timestamp_ntz"))
        .repartition("label").sortWithinPartitions("label", "_is_change", "changed_at", "change_id")
        .mapInPandas(_replay, REPLAY_SCHEMA)
    )
    replayed = freeze(replayed.select(
        *[F.col(c).cast(_TEXT_OUT[c]).alias(c) if c in _TEXT_OUT else F.col(c) for c in replayed.columns]))
    untouched = lots.join(named, "lot_no", "left_anti").join(own.select("lot_no").distinct(), "lot_no", "left_anti")
    final = replayed.where(F.col("kind") == F.lit("lot")).select(*LOT_NAMES).unionByName(untouched.select(*LOT_NAMES)).unionByName(alone)
    outcomes = replayed.where(F.col("kind") == F.lit("outcome")).select("change_id", "outcome").unionByName(outcomes_without_lot(changes)).unionByName(own_outcomes)
    moves = replayed.where(F.col("kind") == F.lit("move")).select("lot_no", F.col("new_lot_no").alias("_to"))
    final_ship = shipments.join(moves, "lot_no", "left").withColumn(
        "lot_no", F.coalesce(F.col("_to"), F.col("lot_no"))).select(*shipments.columns)
    return final, final_ship, outcomes
