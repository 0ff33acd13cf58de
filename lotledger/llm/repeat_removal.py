"""Removing every byte that lies in a long string seen before, exactly and over all documents.

A string counts as seen if the same ``LENGTH`` bytes start earlier: in a document with a
smaller ``doc_id``, or before it in the same one. Comparing all strings would take one
row for each byte. Instead, each string is represented by the lowest-ranking 32-byte
part in it. Neighbouring strings with the same such part form a stretch, and equal
strings always lie at the same place of stretches with the same part. So:

* a stretch that occurs again as a whole is seen before in all its later copies;
* only stretches that share their part but differ, as at the edges of a copied
  passage, are compared string by string, and there only the first copy of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.llm.pieces import CHUNK, _powers

LENGTH = 100
_PART = 32
_SIZE_BITS = 7  # a stretch has at most LENGTH - _PART + 1 strings
_PLACE = np.uint64((1 << 24) - 1)


class _Spans:
    """Hashes of any span of some bytes (at most two million)."""

    def __init__(self, data: np.ndarray) -> None:
        up, self.down = _powers()
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=self.sums[1:])

    def hash(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        code = (self.sums[start + size] - self.sums[start]) * self.down[start]
        code ^= code >> np.uint64(32)
        code *= np.uint64(0xD6E8FEB86659FD93)
        return code ^ (code >> np.uint64(29))


def _stretches(spans: _Spans, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """For texts from ``first`` to ``end``: each stretch's part, own hash, first string and number of strings."""
    count = len(spans.sums) - LENGTH
    none = np.zeros(0, np.int64)
    if count <= 0:
        return none, none, none, none
    place = np.arange(len(spans.sums) - _PART)
    part = spans.hash(place, _PART)
    low, width, want = (part & ~_PLACE) | place.astype(np.uint64), 1, LENGTH - _PART + 1
    while 2 * width <= want:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    low = np.minimum(low[:count], low[want - width:][:count])
    anchor = (low & _PLACE).astype(np.int64)
    text = np.zeros(count + 1, np.int64)  # 0 where no string of one text starts
    for_each = np.flatnonzero(end - first >= LENGTH)
    np.add.at(text, first[for_each], for_each + 1)
    np.add.at(text, end[for_each] - LENGTH + 1, -(for_each + 1))
    text = np.cumsum(text)[:count]
    cuts = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])
    sizes = np.diff(np.r_[cuts, count])
    inside = text[cuts] > 0
    cuts, sizes = cuts[inside], sizes[inside]
    return part[anchor[cuts]].view(np.int64), spans.hash(cuts, sizes + LENGTH - 1).view(np.int64), cuts, sizes


def _joined(batch: pa.RecordBatch) -> Iterator[tuple[_Spans, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts of a batch (its second column, binary) joined to at most two million bytes; a longer one comes in overlapping parts.

    Yields spans, the row, the start and end of each text in them, and how far into its text each starts.
    """
    texts = batch.column(1)
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + 2 * CHUNK, "right")) - 1)
        if offsets[last] - offsets[row] <= 2 * CHUNK:
            at = offsets[row:last + 1] - offsets[row]
            yield _Spans(data[offsets[row]:offsets[last]]), np.arange(row, last), at[:-1], at[1:], np.zeros(last - row, np.int64)
        else:
            for skip in range(0, int(offsets[last] - offsets[row]) - LENGTH + 1, 2 * CHUNK - LENGTH + 1):
                part = data[offsets[row] + skip:min(offsets[last], offsets[row] + skip + 2 * CHUNK)]
                yield _Spans(part), np.array([row]), np.array([0]), np.array([len(part)]), np.array([skip])
        row = last


def _all_stretches(docs: DataFrame) -> DataFrame:
    """A row for each stretch. ``run`` packs where it starts and how many strings it has, which shuffles in fewer bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for spans, rows, first, end, skip in _joined(batch):
                part, own, start, size = _stretches(spans, first, end)
                text = np.searchsorted(first, start, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part), pa.array(own), pa.array(start - first[text] + skip[text] << _SIZE_BITS | size), pa.array(ids[rows[text]])],
                    ["part", "own", "run", "doc_id"])

    return docs.mapInArrow(run, "part long, own long, run long, doc_id long")


def _bytes_of(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` as bytes, a null text as none."""
    return docs.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary"))


def seen_before(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``size``: runs of starts of strings that also start earlier.

    Stretches are shuffled once, by their part, and ranked there by place. Where stretches with one part differ, their
    bytes are brought together, and the strings in them are ranked likewise. Nothing is stored between.
    """
    texts = _bytes_of(docs)
    whole = texts.where(f"doc_id is not null and octet_length(text) >= {LENGTH}").select(F.col("doc_id").cast("long"), "text")
    part = Window.partitionBy("part")
    # The first place of a stretch or string has rank 1.
    judged = _all_stretches(whole).repartition("part").withColumns({
        "again": F.rank().over(Window.partitionBy("part", "own").orderBy("doc_id", "run")) > 1,
        "mixed": F.min("own").over(part) != F.max("own").over(part)}).where("again or mixed")
    found = judged.groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("again"), F.col("run"))).alias("copies"),
        F.collect_list(F.when(~F.col("again"), F.struct("part", "run"))).alias("edges"))
    start, size = F.shiftright("run", _SIZE_BITS), F.col("run").bitwiseAND(F.lit((1 << _SIZE_BITS) - 1))
    copies = found.select("doc_id", F.explode("copies").alias("run")).select("doc_id", start.alias("start"), size.alias("size"))
    edges = texts.join(found.select(F.col("doc_id").alias("_id"), "edges"), F.col("doc_id") == F.col("_id"), "left")
    edges = edges.select(F.col("_id").alias("doc_id"), F.explode(F.expr(
        f"transform(edges, e -> struct(e.part, shiftright(e.run, {_SIZE_BITS}) as start, "
        f"substring(text, cast(shiftright(e.run, {_SIZE_BITS}) + 1 as int), cast(e.run & {(1 << _SIZE_BITS) - 1} as int) + {LENGTH - 1}) as bytes))"
    )).alias("e")).select("doc_id", "e.*")
    strings = edges.repartition("part").where(f"octet_length(bytes) >= {LENGTH}").select(
        "part", "doc_id", "start", "bytes", F.explode(F.expr(f"sequence(0, octet_length(bytes) - {LENGTH})")).alias("at"))
    string = F.expr(f"substring(bytes, at + 1, {LENGTH})")
    strings = strings.select("part", "doc_id", (F.col("start") + F.col("at")).alias("start"),
                             F.xxhash64(string).alias("h1"), F.xxhash64(F.lit(1), string).alias("h2"))
    later = strings.withColumn("rank", F.rank().over(Window.partitionBy("part", "h1", "h2").orderBy("doc_id", "start"))).where("rank > 1")
    return copies.union(later.select("doc_id", "start", F.lit(1)))


def remove_seen(docs: DataFrame) -> DataFrame:
    """``docs`` without the bytes that lie in strings seen before.

    ``kept`` (binary) takes the place of ``text``; ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed runs)
    are added. A null text counts as empty, and long ones are handled in parts. ``doc_id`` should be unique: rows that
    share one count as one document.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans", "_runs")
    runs = seen_before(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("_runs")).withColumnRenamed("doc_id", "_id")
    rest = [c for c in docs.columns if c != "text"]
    found = _bytes_of(docs).join(runs, F.col("doc_id") == F.col("_id"), "left").select(*rest, "text", "_runs")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *other, texts, runs = batch.columns
            rows = [_cut(t.as_py(), r.values if r.is_valid else None) for t, r in zip(texts, runs)]
            kept, removed, spans = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*other, pa.array(kept, pa.binary()), pa.array([len(k) + n for k, n in zip(kept, removed)], pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], [*rest, "kept", "n_bytes", "n_removed", "n_spans"])

    zero = F.lit(0).cast("long")
    schema = docs.select(*rest).withColumns({"kept": F.lit(b""), "n_bytes": zero, "n_removed": zero, "n_spans": zero}).schema
    return found.mapInArrow(run, schema)


def _cut(text: bytes, runs: pa.StructArray | None) -> tuple[bytes, int, int]:
    if runs is None:
        return text, 0, 0
    change = np.zeros(len(text) + 1, np.int64)
    start = np.asarray(runs.field("start"))
    np.add.at(change, np.minimum(start, len(text)), 1)
    np.add.at(change, np.minimum(start + np.asarray(runs.field("size")) + LENGTH - 1, len(text)), -1)
    gone = np.cumsum(change)[:-1] > 0
    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
    return kept, int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum())
