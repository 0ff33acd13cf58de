"""Receipt workbooks (.xlsx): the first sheet of each file as header and cell rows.

Files are listed with the ``binaryFile`` source and parsed inside executor
tasks with ``mapInPandas``; each file is one zip archive, so parallelism is
per file. Only the standard library reads the archive: shared strings,
inline strings, numbers and sparse cells are handled; other sheets are
ignored. Empty or unreadable files become reject rows instead of errors.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORKBOOK_SCHEMA = "path string, seq long, headers array<string>, cells array<string>, reason string"
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref or "")
    if not letters:
        return -1
    n = 0
    for ch in letters.group(0):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    names = set(zf.namelist())
    try:
        wb = ElementTree.fromstring(zf.read("xl/workbook.xml"))
        sheet = wb.find("m:sheets/m:sheet", _NS)
        rid = sheet.get(_REL) if sheet is not None else None
        rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        for rel in rels:
            if rel.get("Id") == rid:
                target = rel.get("Target").lstrip("/")
                return target if target.startswith("xl/") else f"xl/{target}"
    except KeyError:
        pass
    return "xl/worksheets/sheet1.xml" if "xl/worksheets/sheet1.xml" in names else ""


def parse_workbook(content: bytes) -> tuple[list[list[str]] | None, str | None]:
    """The first sheet's rows as text (gaps filled with ''), or ``(None, reason)``.

    A sheet without a data row below its header is ``empty``; any damage makes the file ``unreadable``.
    """
    if not content:
        return None, "empty"
    try:
        rows = _first_sheet(content)
    except (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, EOFError, LookupError, NotImplementedError,
            RuntimeError, TypeError, ValueError):
        return None, "unreadable"
    if len(rows) < 2 or not any(rows[0]) or not any(any(cells) for cells in rows[1:]):
        return None, "empty"
    return rows, None


def _first_sheet(content: bytes) -> list[list[str]]:
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", _NS)]
        sheet = ElementTree.fromstring(zf.read(_first_sheet_path(zf)))
    rows: list[list[str]] = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str] = {}
        for i, c in enumerate(row.findall("m:c", _NS)):
            col = _column_index(c.get("r")) if c.get("r") else i
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "s" and v is not None:
                value = shared[int(v.text)]
            elif kind == "inlineStr":
                isn = c.find("m:is", _NS)
                value = _text(isn) if isn is not None else ""
            else:
                value = v.text if v is not None and v.text is not None else ""
            cells[col] = value
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i, "") for i in range(width)])
    return rows


def _parse_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            rows, reason = parse_workbook(bytes(content) if content is not None else b"")
            if rows is None:
                out.append({"path": path, "seq": None, "headers": None, "cells": None, "reason": reason})
                continue
            headers = rows[0]
            for seq, cells in enumerate(rows[1:], start=1):
                width = max(len(headers), len(cells))
                out.append({"path": path, "seq": seq, "headers": headers,
                            "cells": cells + [""] * (width - len(cells)), "reason": None})
        yield pd.DataFrame(out, columns=["path", "seq", "headers", "cells", "reason"]).astype({"seq": "Int64"})


def parse_workbooks(files: DataFrame) -> DataFrame:
    """Grid rows and reject rows of workbooks given as ``path`` (any name) and ``content`` (binary)."""
    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return files.select("path", "content").repartition(n, "path").mapInPandas(_parse_files, WORKBOOK_SCHEMA)


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``.xlsx`` file under ``folder`` (extension in any case): grid rows, and reject rows with a reason."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return parse_workbooks(files.where(F.lower("path").endswith(".xlsx")))


def workbook_grid(read: DataFrame) -> DataFrame:
    """The data rows of readable workbooks."""
    return read.where(F.col("reason").isNull()).select("path", "seq", "headers", "cells")


def workbook_rejects(read: DataFrame) -> DataFrame:
    """Empty or unreadable workbooks with the reason."""
    return read.where(F.col("reason").isNotNull()).select("path", "reason")
