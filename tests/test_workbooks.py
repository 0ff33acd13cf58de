"""Damaged and empty workbooks, made up for the test, become one reject row each."""

import io
import zipfile

from lotledger.sources.workbooks import parse_workbooks, read_workbooks

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def _workbook(*rows: str, shared: str = "<si><t>lot</t></si><si><t>A-1</t></si>") -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/sharedStrings.xml", f"<sst {_NS}>{shared}</sst>")
        body = "".join(f"<row>{r}</row>" for r in rows)
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {_NS}><sheetData>{body}</sheetData></worksheet>")
    return out.getvalue()


HEADER, ROW = '<c r="A1" t="s"><v>0</v></c>', '<c r="A2" t="s"><v>1</v></c>'


def _damaged() -> bytes:
    """The sheet's compressed data overwritten with bytes that no compressor makes."""
    data = bytearray(_workbook(HEADER, ROW))
    name = b"xl/worksheets/sheet1.xml"
    at = data.index(name) + len(name)
    data[at:at + 20] = b"\xff" * 20
    return bytes(data)


FILES = {
    "good.xlsx": (_workbook(HEADER, ROW), None),
    "header.xlsx": (_workbook(HEADER), "empty"),
    "nothing.xlsx": (b"", "empty"),
    "index.xlsx": (_workbook(HEADER, '<c r="A2" t="s"><v>9</v></c>'), "unreadable"),
    "damaged.xlsx": (_damaged(), "unreadable"),
    "cut.xlsx": (_workbook(HEADER, ROW)[:200], "unreadable"),
}


def test_each_bad_file_gives_one_reject(spark):
    files = spark.createDataFrame([(k, bytearray(v[0])) for k, v in FILES.items()], "path string, content binary")
    rows = parse_workbooks(files).collect()
    assert {r.path: r.reason for r in rows} == {k: v[1] for k, v in FILES.items()}
    assert len(rows) == len(FILES)
    good = next(r for r in rows if r.path == "good.xlsx")
    assert (good.seq, good.headers, good.cells) == (1, ["lot"], ["A-1"])


def test_files_of_a_folder(spark, tmp_path):
    (tmp_path / "Good.XLSX").write_bytes(FILES["good.xlsx"][0])
    (tmp_path / "other.txt").write_bytes(b"x")
    assert [r.cells for r in read_workbooks(spark, str(tmp_path)).collect()] == [["A-1"]]
