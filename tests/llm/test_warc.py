"""Pages survive the way through archives, whatever their payloads contain."""

import base64
import hashlib

from lotledger.llm import warc


def test_round_trip_with_magic_inside_payloads(spark, scratch_dir):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    html = {1: "<p>one</p>", 2: None, 3: "", 4: "<p>one</p>", 5: inner, 6: "x" + inner + "y" + inner, 7: "WARC/1.1\r\n",
            8: "é" * 3000, 9: "tail\r\n\r\n", 10: inner, 11: "WARC/1.1\r\nWARC-Type: x\r\nContent-Length: 999999\r\n\r\n"}
    html |= {i: f"<html>{i}</html>" for i in range(20, 60)}
    pages = spark.createDataFrame([(i, f"http://a.example/{i}\n", t, "x") for i, t in html.items()],
                                  "page_id long, url string, html string, payload_digest string").repartition(3)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")  # records lie across the borders of splits
    try:
        got = {r.page_id: r for r in warc.read_archives(spark, warc.write_archives(pages, scratch_dir)).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert set(got) == set(html)
    first = {}
    for i in sorted(html):
        data = (html[i] or "").encode()
        r, original = got[i], first.setdefault(data, i)
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if original == i else ("revisit", original))
        assert r.url == f"http://a.example/{i}"


def test_empty_table(spark, scratch_dir):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(spark, warc.write_archives(pages, scratch_dir)).count() == 0


def test_repeated_page_ids_and_older_archives(spark, scratch_dir):
    rows = [(1, "a"), (2, "a"), (2, "only here"), (2, "a"), (3, "only here"), (1, "a")]
    path = warc.write_archives(spark.createDataFrame([(i, "u", t) for i, t in rows], "page_id long, url string, html string"), scratch_dir)
    want = sorted([(1, "response", None), (1, "response", None), (2, "revisit", 1), (2, "revisit", 1), (2, "response", None), (3, "revisit", 2)], key=str)
    found = lambda at: sorted(((r.page_id, r.record_type, r.refers_to) for r in warc.read_archives(spark, at).collect()), key=str)
    assert found(path) == want
    old = f"{scratch_dir}/old"
    text = "".join(r.value for r in spark.read.text(path, wholetext=True).collect())
    spark.createDataFrame([(text.replace("WARC/1.1", "WARC/1.0"),)], "value string").write.option("lineSep", "\n").text(old)
    assert found(old) == want
