"""Web pages as WARC archives: writing them, and finding their records again in parallel.

A reader that starts in the middle of an archive cannot trust the magic that opens a
record, because a payload may contain the same bytes. So tasks take every place with the
magic as a candidate and note where the record that its header declares would end. Pointer
jumping from the start of each file then keeps the candidates that the chain of
records reaches; the others are payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.functions.ordering import checkpoint_dir, freeze

MAGIC = "WARC/1."  # and the minor version: 0 or 1
_SMALL = 1_000_000  # rows to broadcast at most
_PLACE = "file string, block long, near long, size long"
_CONTENT = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, url string"


def _digest(text: Column) -> Column:
    """The bare base32 SHA-1 of a string's UTF-8 bytes."""
    code = F.sha1(text.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(code, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str | None = None, date: str = "2026-01-01T00:00:00Z",
                   records_per_file: int = 4096) -> str:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) and return the new folder.

    The payload is the html in UTF-8, empty for null. Of equal payloads, the one with the
    smallest ``page_id`` becomes a response record and each other one a revisit without the payload. Rows that share
    a ``page_id`` have a record each. A payload is one string, so it can have 2 GB at most.
    The folder is made below ``folder``, or below the session's checkpoint folder.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"))
    marked = pages.withColumn("digest", _digest(F.col("html")))
    copies = marked.select("page_id", "digest")
    first = copies.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = copies.join(first, "digest").where("page_id <> first").select("page_id", "digest", "first").distinct()
    revisits = freeze(revisits)
    if revisits.count() <= _SMALL:  # two numbers and a digest a row; more are joined by shuffling the pages
        revisits = F.broadcast(revisits)
    marked = marked.join(revisits, ["page_id", "digest"], "left")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
                    F.octet_length("html"), F.lit("\r\n\r\n"))
    again = F.col("first").isNotNull()
    block = F.when(again, http).otherwise(F.concat(http, F.col("html")))
    url = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7f]", "")
    line = [F.lit(MAGIC + "1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
            F.lit("\r\nWARC-Record-ID: <urn:page:"), F.col("page_id"), F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), url,
            F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"), F.lit("\r\nContent-Type: application/http; msgtype=response"),
            F.when(again, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                                         "\r\nWARC-Refers-To: <urn:page:"), F.col("first"), F.lit(">"))).otherwise(""),
            F.lit("\r\nContent-Length: "), F.octet_length(block), F.lit("\r\n\r\n"), block]
    path = f"{folder or checkpoint_dir(pages.sparkSession)}/warc-{uuid.uuid4()}"
    marked.select(F.concat(*line)).write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", records_per_file).text(path)
    return path


def _record(head: bytes, block: bytes) -> dict:
    """What a whole record says; the digest is that of its payload as read, a revisit's that of its header."""
    fields = dict(re.findall(rb"(?m)^([\w-]+): ?(.*?)\r?$", head))
    http, _, payload = block.partition(b"\r\n\r\n")
    number = re.compile(rb"<urn:page:(-?\d+)>")
    own, other = (number.match(fields.get(k, b"")) for k in (b"WARC-Record-ID", b"WARC-Refers-To"))
    kind = fields.get(b"WARC-Type", b"").decode("latin-1")
    size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if kind == "revisit":
        declared = re.search(rb"(?m)^Content-Length: (\d+)", http)
        size = int(declared[1]) if declared else None
        digest = fields.get(b"WARC-Payload-Digest", b"").decode("latin-1").removeprefix("sha1:")
    return {"page_id": own and int(own[1]), "record_type": kind, "refers_to": other and int(other[1]), "payload_bytes": size,
            "payload_digest": digest, "url": fields.get(b"WARC-Target-URI", b"").decode("utf-8", "replace")}


def _parse(piece: bytes) -> dict:
    """``reach``: the size of the record that ``piece`` (which follows a magic) declares; its content if all of it is there."""
    head, found, rest = piece.partition(b"\r\n\r\n")
    size = re.search(rb"(?m)^Content-Length: *(\d+)\r?$", head)
    if not found or not size or not re.match(rb"[01]\r\nWARC-", head):
        return {}
    length = int(size[1])
    whole = _record(head, rest[:length]) if len(rest) >= length else {}
    return {"reach": len(MAGIC) + len(head) + 4 + length + 4, **whole}


def _schema(columns: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))])


def _pieces(spark: SparkSession, path: str, more: str, read) -> DataFrame:
    """A row for every magic in the archives, with what ``read`` makes of the bytes up to the next one.

    ``near`` is the magic's distance from the first one of its split, ``size`` that to the next.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, split = 0, None
        for batch in batches:
            rows = []
            for text, file, block in zip(*batch.columns):
                if split != (file.as_py(), block.as_py()):
                    at, split = 0, (file.as_py(), block.as_py())
                piece = text.as_py()
                size = len(piece) + len(MAGIC)
                rows.append({"file": split[0], "block": split[1], "near": at, "size": size, **read(piece)})
                at += size
            yield pa.RecordBatch.from_pylist(rows, _schema(f"{_PLACE}, {more}"))

    text = spark.read.option("lineSep", MAGIC).text(path)
    return text.select(F.col("value").cast("binary"), "_metadata.file_path", "_metadata.file_block_start").mapInArrow(
        run, f"{_PLACE}, {more}")


def _reachable(links: DataFrame) -> DataFrame:
    """``file`` and ``at`` of all places that the links ``at`` to ``next`` reach from the first place of each file.

    Every round doubles the length of the jumps and the part of the chain that is known.
    """
    first = links.groupBy("file").agg(F.min("at").alias("first"))
    nodes = freeze(links.join(first, "file").select("file", "at", "next", (F.col("at") == F.col("first")).alias("on")))
    while nodes.where("next is not null").limit(1).count():
        ahead = nodes.select("file", F.col("at").alias("next"), F.col("next").alias("after"))
        hit = nodes.where("on and next is not null").select("file", F.col("next").alias("at"), F.lit(True).alias("hit"))
        nodes = freeze(nodes.join(ahead, ["file", "next"], "left").join(hit, ["file", "at"], "left").select(
            "file", "at", F.col("after").alias("next"), (F.col("on") | F.coalesce("hit", F.lit(False))).alias("on")))
    return nodes.where("on").select("file", "at")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in ``path``.

    Returns ``page_id``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest`` and ``url``. A record
    that runs past the end of its file is left out, and so is all after a damaged one.
    """
    found = freeze(_pieces(spark, path, f"reach long, {_CONTENT}", _parse))
    splits = found.groupBy("file", "block").agg(F.sum("size").alias("sum"))
    start = F.sum("sum").over(Window.partitionBy("file").orderBy("block")) - F.col("sum") - len(MAGIC)
    # A file starts with a magic, before which stands an empty piece; so each piece's magic lies one magic earlier.
    splits = freeze(splits.select("file", "block", start.alias("start")))
    found = found.join(splits, ["file", "block"]).withColumn("at", F.col("start") + F.col("near")).where("at >= 0")
    links = found.where("reach is not null").select("file", "at", (F.col("at") + F.col("reach")).alias("next"))
    found = freeze(found.join(_reachable(links).withColumn("on", F.lit(True)), ["file", "at"], "left"))
    content = [c.split()[0] for c in _CONTENT.split(", ")]
    whole = found.where("on and record_type is not null").select(content)
    if not found.where("on and record_type is null").limit(1).count():
        return whole
    # A payload with a magic in it lies in several pieces. Each belongs to the last record that starts before it.
    before = Window.partitionBy("file").orderBy("at")
    cut = F.col("on") & F.col("record_type").isNull()
    owner = F.last(F.when(F.col("on"), F.struct("at", cut.alias("cut"))), ignorenulls=True).over(before)
    parts = found.select("file", "block", "near", "at", owner.alias("record")).where("record.cut")
    texts = _pieces(spark, path, "piece binary", lambda piece: {"piece": piece})
    texts = texts.join(parts, ["file", "block", "near"]).groupBy("file", "record.at").agg(
        F.array_sort(F.collect_list(F.struct(parts["at"].alias("place"), "piece"))).alias("parts"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_parse(MAGIC.encode().join(p["piece"] for p in parts.as_py())) for parts in batch.column(0)]
            rows = [{k: v for k, v in r.items() if k != "reach"} for r in rows if "record_type" in r]
            yield pa.RecordBatch.from_pylist(rows, _schema(_CONTENT))

    return whole.union(texts.select("parts").mapInArrow(join, _CONTENT))
