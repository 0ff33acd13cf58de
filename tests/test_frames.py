"""Cell-level rules on small hand-made rows, odd ones included (NULLs, padding, units, bad dates)."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal as D

from lotledger.functions import frames
from lotledger.operators import quality
from lotledger.sources.tables import LOT_COLUMNS, conform
from lotledger.sources.uploads import read_record_batches


def test_numbers(spark):
    df = spark.createDataFrame([(1, "1,234.5"), (2, "1e3"), (3, "12.5t"), (4, "nan"), (5, ""), (6, None),
                                (7, "-.5kg"), (8, "t12"), (9, " 7 "), (10, "inf")], "k int, v string")
    strict = dict(frames.parse_number_columns(df, ["v"]).collect())
    prefix = dict(frames.parse_number_columns(df, ["v"], mode="prefix").collect())
    assert strict == {1: D("1234.5"), 2: D("1000"), 3: 0, 4: 0, 5: 0, 6: 0, 7: 0, 8: 0, 9: D("7"), 10: 0}
    assert prefix[3] == D("12.5") and prefix[7] == D("-0.5") and prefix[8] == 0 and prefix[1] == D("1234.5")


def test_dates_and_slip_numbers(spark):
    df = spark.createDataFrame([("2026/01/12", "7"), ("2026-1-9", "12345"), ("2026.01.12", ""),
                                (None, " 8 ")], "d string, n string")
    rows = frames.derive_slip_numbers(frames.normalize_date_columns(df, ["d"]), "d", "n").collect()
    assert [(r.d, r.out_no) for r in rows] == [
        ("20260112", "202601120007"), ("202619", "20261912345"), ("2026.01.12", "2026.01.12"), (None, "0008")]


def test_text_and_shift(spark):
    # made-up rows for the test: padded, ideographic-space and blank names
    df = spark.createDataFrame([(" a ", datetime(2026, 1, 1, 4, 59)), ("　b ", datetime(2026, 1, 1, 5, 0)),
                                ("  ", datetime(2026, 1, 1, 17, 59)), (None, datetime(2026, 1, 1, 18, 0))],
                               "s string, t timestamp_ntz")
    out = frames.tag_work_shift(frames.clean_text_columns(df, ["s"], blank="미상"), "t").collect()
    assert [(r.s, r.shift) for r in out] == [("a", "야간"), ("b", "주간"), ("미상", "주간"), ("미상", "야간")]


def test_report_formats(spark):
    df = spark.createDataFrame([(D("1234.5"), D("-0.5"), D("2.0005"), datetime(2026, 1, 9, 7, 5, 3)),
                                (D("0"), D("1234567.25"), D("0"), None)],
                               "q decimal(10,1), tot decimal(12,2), w decimal(20,6), t timestamp_ntz")
    out = frames.format_report_columns(df, {"q": "qty", "tot": "total", "w": "weight", "t": "korean_day"}).collect()
    assert [(r.q, r.tot, r.w, r.t) for r in out] == [("1234.5", "-0.5", "2.001", "2026년 1월 9일"),
                                                     ("0.0", "1,234,567.3", "0.000", "")]


def test_record_batches(spark):
    # made-up request bodies for the test, including an empty batch and a non-object body
    df = spark.createDataFrame([
        (1, '{"rows": [{"id": 5, "car_no": "12가 3456", "out_qty": "2"}, {"id": 6, "extra": 1}]}'),
        (2, '{"rows": []}'), (3, "[1, 2]"), (4, "not json"),
    ], "batch_id long, body string")
    rows = read_record_batches(df, "body", "batch_id", "id long, car_no string, out_qty string").collect()
    got = sorted((r.batch_id, r.seq, r.id, r.car_no, r.out_qty, r.reason) for r in rows)
    assert got == [(1, 1, 5, "12가 3456", "2", None), (1, 2, 6, None, None, None),
                   (2, None, None, None, None, "empty"), (3, None, None, None, None, "empty"),
                   (4, None, None, None, None, "empty")]


def test_untidy_text_and_ambiguous_quantities(spark):
    lots = conform(spark.createDataFrame([("K", " O", "", "m"), ("L", "O", None, "m\u3000")], "lot_no string, owner_name string, size string, maker string"), LOT_COLUMNS)
    assert sorted(map(tuple, quality.untidy_lot_text(lots).collect())) == [("K", "owner_name", " O", "O"), ("K", "size", "", None), ("L", "maker", "m\u3000", "m")]
    typed = spark.createDataFrame([(1, 1, "5t"), (2, 1, " 1,200 "), (3, 1, None), (4, 1, "x"), (5, 1, "0t")], "line_id long, batch_id long, out_qty string")
    assert [tuple(r) for r in quality.ambiguous_quantities(typed).collect()] == [(1, 1, "5t", D(0), D(5))]
