"""Plain-Python statements of the parsing rules, used to check the Spark jobs row by row.

They read the same Parquet tables with pandas and follow the rules literally,
one value at a time; they are slow on purpose and only serve the tests.
"""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

WS = "[\\s\ufeff]"
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def trim(s: str) -> str:
    return s.strip() if s is not None else s


def trim_bom(s: str) -> str:
    return re.sub(rf"^{WS}+|{WS}+$", "", s) if s is not None else s


def dec9(text: str) -> Decimal | None:
    try:
        return Decimal(text).quantize(Decimal("1e-9"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None


def leading(cell: str) -> Decimal:
    s = trim_bom(cell.replace(",", ""))
    m = re.match(NUMBER, s)
    return dec9(m.group(0)) if m else Decimal(0)


def strict(cell, comma=True) -> Decimal | None:
    if cell is None:
        return None
    s = cell.replace(",", "") if comma else cell
    s = s.strip()
    return dec9(s) if re.fullmatch(NUMBER, s) else None


# ---- pasted sheets -------------------------------------------------------------------------

PATTERNS = {
    "date": ["^일자$", "작업일자", "출고일자", "DATE"],
    "number": ["^번호$", "전표번호", "출고번호", "NO$"],
    "lot_no": ["LOTNO", "^LOT/?NO$", "LOT_NO", "^LOT$"],
    "owner_name": ["화주명", "^화주$", "OWNER"],
    "item_name": ["품명", "강종", "ITEM"],
    "size": ["규격", "사이즈", "SIZE"],
    "maker": ["제강사", "MAKER"],
    "car_no": ["차량번호", "^차량$", "차량NO", "CAR"],
    "inout_wt": ["수불중량", "INOUTWT", "중량t"],
}
TIERS = [["출고수량", "OUTQTY"], ["운송수량", "TRANSQTY"], ["수불수량"], ["^수량$"]]
REQUIRED = ["date", "number", "lot_no", "owner_name", "out_qty", "inout_wt"]


def split_paste(body: str):
    lines = [ln[:-1] if ln.endswith("\r") else ln for ln in body.split("\n")]
    lines = [ln for ln in lines if ln.strip() != ""]
    if not lines:
        return None, []
    headers = [trim_bom(h) for h in lines[0].split("\t")]
    return headers, [ln.split("\t") for ln in lines[1:]]


def _matches(h: str, pats) -> bool:
    h1 = re.sub(r"\s+", "", h)
    h2 = re.sub(r"[()_\-/]", "", h1).upper()
    return any(re.search(p, h1, re.I) or re.search(p, h2, re.I) for p in pats)


def resolve(headers):
    out = {}
    for f, pats in PATTERNS.items():
        out[f] = next((i for i, h in enumerate(headers) if _matches(h, pats)), None)
    out["out_qty"] = None
    for tier in TIERS:
        hit = next((i for i, h in enumerate(headers) if _matches(h, tier)), None)
        if hit is not None:
            out["out_qty"] = hit
            break
    return out


def normalize_paste(body: str):
    headers, rows = split_paste(body)
    if headers is None:
        return None, REQUIRED, []
    cols = resolve(headers)
    missing = [f for f in REQUIRED if cols[f] is None]
    if missing:
        return cols, missing, []
    out = []
    for seq, cells in enumerate(rows, start=1):
        def cell(f):
            i = cols[f]
            return cells[i] if i is not None and i < len(cells) else ""
        date = re.sub("[-/]", "", trim_bom(cell("date")))
        num = trim_bom(cell("number"))
        if 1 <= len(num) <= 3:
            num = num.rjust(4, "0")
        line = {"seq": seq, "out_no": date + num}
        for f in ["lot_no", "owner_name", "item_name", "size", "maker", "car_no"]:
            line[f] = trim_bom(cell(f))
        line["out_qty"] = leading(cell("out_qty"))
        line["inout_wt"] = leading(cell("inout_wt"))
        if line["out_no"] and line["lot_no"]:
            out.append(line)
    return cols, missing, out


# ---- receipt uploads -----------------------------------------------------------------------

def parse_upload(body: str):
    try:
        obj = json.loads(body)
    except Exception:
        return {"ok": False, "reason": "not_object"}
    if not isinstance(obj, dict):
        return {"ok": False, "reason": "not_object"}
    h, r = obj.get("headers"), obj.get("rows")
    if not isinstance(h, list) or not isinstance(r, list) or not h or not r:
        return {"ok": False, "reason": "empty"}
    totals = []
    for k in ("totalQty", "totalWeight"):
        v = obj.get(k)
        if v is None:
            totals.append(Decimal(0))
        elif isinstance(v, bool):
            totals.append(None)
        elif isinstance(v, (int, float)):
            totals.append(dec9(repr(v)))
        elif isinstance(v, str):
            totals.append(strict(v, comma=False))
        else:
            totals.append(None)
    if any(t is None for t in totals):
        return {"ok": False, "reason": "bad_total", "headers": h, "rows": r}
    return {"ok": True, "reason": None, "headers": h, "rows": r, "qty": totals[0], "wt": totals[1]}


def cell_text(v) -> str:
    if v is None:
        return ""
    return v if isinstance(v, str) else json.dumps(v)


ALIASES = {
    "lot_no": ["LOTNO", "LOT"], "vessel_name": ["선명"], "owner_name": ["원화주", "화주"],
    "bundle_qty": ["재고수량", "수량"], "mt_weight": ["재고중량", "중량"], "size": ["규격"], "bl_no": ["CN"],
    "maker": ["원산지"], "cargo_no": ["통관"], "cargo_type": ["수탁품"], "steel_type": ["강종", "재질", "STEEL"],
    "unit_wt": ["단위중량"],
}
RECEIPT_REQUIRED = ["lot_no", "vessel_name", "owner_name", "bundle_qty", "mt_weight"]


def receipt_columns(headers):
    norm = [re.sub(r"\s|/", "", cell_text(h)).upper() for h in headers]
    out = {}
    for f, aliases in ALIASES.items():
        out[f] = None
        for a in aliases:
            if a in norm:
                out[f] = norm.index(a)
                break
    return out


def strict0(v) -> Decimal:
    d = strict(cell_text(v)) if v is not None else None
    return d if d is not None else Decimal(0)


def receipt_rows(parsed, cols):
    out = []
    for seq, row in enumerate(parsed["rows"], start=1):
        row = row or []

        def cell(f):
            i = cols[f]
            return trim(cell_text(row[i])) if i is not None and i < len(row) else ""

        lot = cell("lot_no")
        if lot == "" or lot.lower() == "nan":
            continue

        def num(f, places):
            i = cols[f]
            v = row[i] if i is not None and i < len(row) else None
            return strict0(v).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)

        out.append({
            "seq": seq, "lot_no": lot, "vessel_name": cell("vessel_name"), "owner_name": cell("owner_name"),
            "cargo_no": cell("cargo_no"), "bl_no": cell("bl_no") or "미상", "maker": cell("maker") or "미상",
            "cargo_type": cell("cargo_type"), "steel_type": cell("steel_type"), "size": cell("size"),
            "bundle_qty": num("bundle_qty", 1), "mt_weight": num("mt_weight", 3),
            "unit_wt": num("unit_wt", 6) if cols["unit_wt"] is not None else None,
        })
    return out
