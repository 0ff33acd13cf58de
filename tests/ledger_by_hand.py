"""Both ledgers changed one event at a time in plain Python, as the clerks' forms do it; slow on purpose."""

from __future__ import annotations

import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from tests.brute import (NUMBER, RECEIPT_REQUIRED, dec9, normalize_paste, parse_upload, receipt_columns, receipt_rows, strict, strict0, trim,
                         trim_bom)

ATTRIBUTES = ["vessel_name", "owner_name", "cargo_no", "bl_no", "maker", "cargo_type", "steel_type", "size", "bundle_qty", "mt_weight"]


def tenths(q: Decimal) -> Decimal:
    return q.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)


def leading_plain(text: str | None) -> Decimal | None:
    m = re.match(NUMBER, trim(text or ""))
    return dec9(m.group(0)) if m else None


def by_batch(rows: list[dict], time: str) -> dict:
    """Rows of each batch in order, by (earliest time, batch)."""
    batches = defaultdict(list)
    for r in rows:
        batches[r["batch_id"]].append(r)
    return {(min(r[time] for r in rs), b): sorted(rs, key=lambda r: r["seq"]) for b, rs in batches.items()}


def request_line(r: dict) -> dict:
    """The line with what was typed once for its batch."""
    def over(own, batch):
        return trim_bom(r.get(batch) or "") or r[own]
    return {"lot_no": r["lot_no"], "out_no": over("out_no", "batch_out_no"), "car_no": over("car_no", "batch_car_no"),
            "q": strict(trim_bom(r["out_qty"] or ""), comma=False), "order": (r["seq"], r["line_id"])}


def receive(body: str, now, lots: dict) -> str | None:
    """Apply one receipt upload, row by row, or return why it is refused."""
    parsed = parse_upload(body)
    if not parsed["ok"]:
        return parsed["reason"]
    cols = receipt_columns(parsed["headers"])
    if any(cols[f] is None for f in RECEIPT_REQUIRED):
        return "missing_columns"
    for field, declared in (("bundle_qty", "qty"), ("mt_weight", "wt")):
        cells = [r[cols[field]] if r and cols[field] < len(r) else None for r in parsed["rows"]]
        if abs(sum(map(strict0, cells)) - parsed[declared]) > Decimal("0.0001"):
            return "control_totals"
    before = {k: x["unit_wt"] for k, x in lots.items()}
    for r in receipt_rows(parsed, cols):
        lot = lots.setdefault(r["lot_no"], {"lot_no": r["lot_no"], "date_at": now})
        lot.update({a: r[a] for a in ATTRIBUTES})
        lot["unit_wt"] = r["unit_wt"] if cols["unit_wt"] is not None else before.get(r["lot_no"], Decimal(0))
    return None


def change_lot(c: dict, now, lots: dict, ledger: dict) -> str:
    k, new = c["lot_no"], c["new_lot_no"]
    if c["action"] == "insert":
        if k in lots:
            return "duplicate"
        if not trim(k or "") or any(c[x] is None for x in ("vessel_name", "owner_name", "bl_no", "maker")):
            return "null_required"
        lots[k] = {"lot_no": k, **{a: c[a] for a in ATTRIBUTES}, "unit_wt": c["unit_wt"] or Decimal(0), "date_at": now}
    elif c["action"] == "update" and k in lots:
        lots[k].update({a: c[a] for a in ATTRIBUTES})
    elif c["action"] == "delete":
        if not trim(k or "") or k not in lots:
            return "unknown" if trim(k or "") else "blank"
        if any(s["lot_no"] == k for s in ledger.values()):
            return "referenced"
        del lots[k]
    elif c["action"] == "rename" and k in lots:
        if not trim(new or "") or new in lots:
            return "collision"
        lots[new] = {**lots.pop(k), "lot_no": new}
        for s in ledger.values():
            s["lot_no"] = new if s["lot_no"] == k else s["lot_no"]
    else:
        return "unknown" if c["action"] in ("update", "rename") else "ignored"
    return "applied"


def replay(pastes, requests, edits, deletes, lots, shipments, uploads=(), changes=()):
    """``(ledger, outcomes, lots)``: lines by id, (kind, id) -> (applied, reason, lines), and lots by key."""
    events = [((u["uploaded_at"], -2, u["upload_id"]), u) for u in uploads] + [((c["changed_at"], -1, c["change_id"]), c) for c in changes]
    events += [((p["pasted_at"], 0, p["paste_id"]), p) for p in pastes]
    events += [((t, 1, b), rs) for (t, b), rs in by_batch(requests, "requested_at").items()]
    events += [((t, 2, b), rs) for (t, b), rs in by_batch(edits, "edited_at").items()]
    events += [((d["requested_at"], 3, d["delete_id"]), d) for d in deletes]
    lots = {x["lot_no"]: dict(x) for x in lots}
    ledger = {s["id"]: dict(s) for s in shipments}
    opening, next_id, outcomes = set(ledger), max(ledger, default=0) + 1, {}

    def append(lines, now):
        nonlocal next_id
        for x in lines:
            ledger[next_id] = {"id": next_id, "out_no": x["out_no"], "lot_no": x["lot_no"], "car_no": x["car_no"],
                               "out_qty": tenths(x["q"]), "out_date": now}
            next_id += 1

    for (now, kind, key), e in sorted(events, key=lambda x: x[0]):
        reason, lines = None, 0
        bundles = {k: x["bundle_qty"] for k, x in lots.items()}
        if kind == -2:
            reason = receive(e["body"], now, lots)
        elif kind == -1:
            reason = change_lot(e, now, lots, ledger)
            reason = None if reason == "applied" else reason
        elif kind == 0:
            _, missing, rows = normalize_paste(e["body"])
            if missing or not rows or any(r["lot_no"] not in bundles for r in rows):
                reason = "missing_columns" if missing else "no_lines" if not rows else "unknown_lots"
            else:
                append([dict(r, q=r["out_qty"], car_no=r["car_no"] or None) for r in rows], now)
                lines = len(rows)
        elif kind == 1:
            rows = sorted((request_line(r) for r in e), key=lambda x: x["order"])
            shipped = defaultdict(Decimal)
            for s in ledger.values():
                shipped[s["lot_no"]] += s["out_qty"]
            found = set()
            for x in rows:
                if not x["lot_no"] or not trim_bom(x["out_no"] or "") or not trim_bom(x["car_no"] or "") or not x["q"] or x["q"] <= 0:
                    found.add((0, "invalid"))
                elif x["lot_no"] not in bundles:
                    found.add((1, "unknown_lot"))
                elif bundles[x["lot_no"]] is None:
                    found.add((2, "unknown_stock"))
                elif x["q"] > bundles[x["lot_no"]] - shipped[x["lot_no"]]:
                    found.add((3, "short"))
            if found:
                reason = min(found)[1]
            else:
                append(rows, now)
                lines = len(rows)
        elif kind == 2:
            for x in e:
                if len(trim(x["car_no"] or "")) < 4:
                    reason = "short_plate"
                elif (leading_plain(x["out_qty"]) or 0) <= 0:
                    reason = "bad_qty"
                if reason:
                    break
            else:
                last = {x["id"]: x for x in sorted(e, key=lambda x: (x["edited_at"], x["seq"])) if x["id"] in opening & set(ledger)}
                for i, x in last.items():
                    new = dict(ledger[i], car_no=trim(x["car_no"]), out_qty=tenths(leading_plain(x["out_qty"])))
                    lines += new != ledger[i]
                    ledger[i] = new
        else:
            slip = trim(e["out_no"] or "")
            gone = [i for i, s in ledger.items() if slip and s["out_no"] == slip]
            reason = None if slip else "blank"
            lines = len(gone)
            for i in gone:
                del ledger[i]
        outcomes[["upload", "lot_change", "paste", "request", "edit", "delete"][kind + 2], key] = (reason is None, reason, lines)
    return ledger, outcomes, lots
