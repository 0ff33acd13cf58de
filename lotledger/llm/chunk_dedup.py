"""Removing passages that repeat across documents, by content-defined chunks.

A gear rolling hash over the last 16 bytes decides where a text is cut, so equal
passages are cut alike wherever they stand: text inserted before a passage moves
its chunks but does not change them. Chunks are compared by a 128-bit digest. The
first occurrence of a chunk, by (doc_id, place), always stays; a later one goes if
it belongs to a run of repeated chunks long enough not to be a chance phrase.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_BYTES = 72  # every stretch as long as this is cut, on average twice
MAX_CHUNK_BYTES = 2 * WINDOW_BYTES
_UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3000-\u30ff\u3400-\u9fff\uf900-\ufaff\uff01-\uff9f\U00020000-\U0003ffff]")
_BYTES = np.arange(256)
_GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, np.uint32)
_NO_SPACE = np.where((_BYTES == 32) | (_BYTES == 10), 0, 1 << 30).astype(np.uint32)
_INSIDE = np.where(_BYTES & 0xC0 == 0x80, 1 << 31, 0).astype(np.uint32)


def _over_windows(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``WINDOW_BYTES`` neighbouring values."""
    width = 1
    while 2 * width <= WINDOW_BYTES:
        values, width = pick(values[:-width], values[width:]), 2 * width
    rest = WINDOW_BYTES - width
    return pick(values[:len(values) - rest], values[rest:])


def cut_points(data: bytes) -> np.ndarray:
    """Ends of the chunks of ``data`` (UTF-8), the last one being its length; none for no data.

    Every window of ``WINDOW_BYTES`` is cut where the hash is lowest: after a
    space or line feed if it has one, else after any character. So a passage is
    cut alike from its first full window to its last.
    """
    raw = np.frombuffer(data, np.uint8)
    if len(raw) < WINDOW_BYTES:
        return np.array([len(raw)] if len(raw) else [], np.int64)
    rank, width = _GEAR[raw], 1
    while width < 16:
        rank[width:] += rank[:-width] << np.uint32(2 * width)
        width *= 2
    rank >>= np.uint32(2)
    rank |= _NO_SPACE[raw]
    rank[:-1] |= _INSIDE[raw[1:]]
    lowest = np.zeros(len(raw) + WINDOW_BYTES - 1, np.uint32)
    lowest[WINDOW_BYTES - 1:len(raw)] = _over_windows(rank, np.minimum)
    cuts = np.flatnonzero(_over_windows(lowest, np.maximum) == rank)
    alone = np.ones(len(cuts), bool)
    alone[1:] = (np.diff(cuts) >= WINDOW_BYTES) | (rank[cuts[1:]] != rank[cuts[:-1]])
    if not alone.all():
        # Text that repeats a few bytes over and over ties at each turn: it is cut every so many turns.
        heads, run = np.flatnonzero(alone), np.cumsum(alone) - 1
        turn = cuts[np.minimum(heads + 1, len(cuts) - 1)] - cuts[heads]
        every = -(-WINDOW_BYTES // (2 * np.maximum(turn, 1)))
        cuts = cuts[(np.arange(len(cuts)) - heads[run]) % every[run] == 0]
    ends = cuts + 1
    return ends if ends[-1] == len(raw) else np.append(ends, len(raw))


def _chunk_rows(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                data = text.as_py().encode("utf-8", "surrogatepass")
                ends = cut_points(data).tolist()
                digests = b"".join(xxhash.xxh3_128_digest(data[a:b]) for a, b in zip([0, *ends], ends))
                pair = np.frombuffer(digests, np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pair[:, 0]), pa.array(pair[:, 1]), pa.array(np.full(len(ends), doc_id.as_py())),
                     pa.array(np.arange(len(ends), dtype=np.int32))],
                    ["high", "low", "doc_id", "place"],
                )

    return docs.where("doc_id is not null and text <> ''").select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).mapInArrow(run, "high long, low long, doc_id long, place int")


def remove_repeats(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, ``removed_bytes`` and ``removed_spans`` (long) added.

    A run of chunks that all occur earlier goes if it holds ``min_words`` words
    or more, as :func:`count_words` has them. Other columns stay as they are. A null text stays null and an
    empty one empty. Rows of one ``doc_id`` count as one document; rows without
    a ``doc_id`` neither lose text nor cause others to.
    """
    chunks = _chunk_rows(docs)
    first = chunks.groupBy("high", "low").agg(
        F.min(F.struct("doc_id", "place")).alias("first"), F.max(F.struct("doc_id", "place")).alias("last")
    ).where("first <> last").select("high", "low", "first")
    later = chunks.join(first, ["high", "low"]).where(F.struct("doc_id", "place") > F.col("first"))
    places = later.groupBy("doc_id").agg(F.collect_set("place").alias("_places")).withColumnRenamed("doc_id", "_id")
    found = docs.join(places, F.col("doc_id") == F.col("_id"), "left").drop("_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            texts, sizes, spans = [], [], []
            for text, places in zip(batch.column("text"), batch.column("_places")):
                text, size, count = text.as_py(), 0, 0
                if places.is_valid and text:
                    text, size, count = _cut_out(text, np.sort(np.asarray(places.values)), min_words)
                texts.append(text)
                sizes.append(size)
                spans.append(count)
            columns = [pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in names if n != "_places"]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sizes, pa.int64()), pa.array(spans, pa.int64())],
                [*(n for n in names if n != "_places"), "removed_bytes", "removed_spans"],
            )

    docs = docs.drop("removed_bytes", "removed_spans")
    found = found.select(*docs.columns, "_places")
    schema = docs.withColumns({"removed_bytes": F.lit(0).cast("long"), "removed_spans": F.lit(0).cast("long")}).schema
    return found.mapInArrow(run, schema)


def count_words(text: str) -> int:
    """Words of ``text``, also where no spaces part them.

    Two characters of a script written without spaces (such as Chinese, Japanese
    or Thai) count as a word, and so do twelve of any other unbroken text.
    """
    rest, unspaced = _UNSPACED.subn(" ", text)
    return max(len(rest.split()), (len(rest) - unspaced) // 12) + unspaced // 2


def _cut_out(text: str, places: np.ndarray, min_words: int) -> tuple[str, int, int]:
    data = text.encode("utf-8", "surrogatepass")
    ends = np.r_[0, cut_points(data)]
    places = places[places < len(ends) - 1]
    heads = np.flatnonzero(np.diff(places, prepend=-2) > 1)
    tails = np.r_[heads[1:], len(places)] - 1
    kept, at, size, count = [], 0, 0, 0
    for start, end in zip(ends[places[heads]].tolist(), ends[places[tails] + 1].tolist()):
        if count_words(data[start:end].decode("utf-8", "surrogatepass")) >= min_words:
            kept.append(data[at:start])
            at, size, count = end, size + end - start, count + 1
    kept.append(data[at:])
    return b"".join(kept).decode("utf-8", "surrogatepass"), size, count
