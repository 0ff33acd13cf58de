"""Drawing the documents that look most like a target collection, by importance resampling.

Texts are bags of hashed word n-grams. A bucket's gain is the log ratio of its share in the
target and in the documents, and a document's weight is the sum of the gains of its n-grams,
looked up in one array. Gumbel noise from a hash of the id turns "the highest scores" into a
draw in proportion to the weights.

The draw sorts no more than it keeps: exact counts over the saved scores bisect the score at
the cutoff, then the id among the documents tied there, and only the rows above it are ranked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.ordering import freeze, with_position

LONGEST = 3  # words of an n-gram
BUCKETS = 10_000
_CHUNK = 1 << 18  # words handled at a time
_PROBES = 15  # thresholds that one job counts at
# Upper-case letters become lower-case ones; bytes outside letters, digits and non-ASCII characters become spaces.
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _codes(text: bytes | None) -> Iterator[tuple[int, list[int]]]:
    """The number of words of each chunk of a text, and the CRC-32 of every n-gram that ends in it."""
    left, before = (text or b"").translate(_FOLD), []
    while left:
        words = left.split(None, _CHUNK)
        left = words.pop() if len(words) > _CHUNK else b""
        known, words = len(before), before + words
        after_space = [b" " + w for w in words]
        grams = list(map(crc32, words))
        codes = grams[known:]
        for n in range(1, LONGEST):  # the checksum of an n-gram goes on from that of its first n - 1 words
            grams = list(map(crc32, after_space[n:], grams))
            codes += grams[max(0, known - n):]
        yield len(words) - known, codes
        before = words[1 - LONGEST:]


def feature_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket. Every task adds up its own texts first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                for _, codes in _codes(text.as_py()):
                    total += np.bincount(np.array(codes, np.int64) % buckets, minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(run, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # a row for each bucket at most
        total[row.bucket] = row.n
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A bucket's smoothed log share in the target less that in the documents, in whole thousandths."""
    size = len(documents)
    all_documents, all_target = float(documents.sum() + size), float(target.sum() + size)
    return np.array([math.floor(1000 * math.log((t + 1) * all_documents / ((s + 1) * all_target)))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def with_scores(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, seed: int = 42) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features``, ``weight`` and ``score`` (all long) against the texts of ``target``.

    A null or empty text has no words and weight 0. Texts are read whole, in chunks. A null ``doc_id`` gives a null
    score. Repeated rows count each time. Columns of these names are replaced.
    """
    gains = bucket_gains(feature_counts(docs, buckets), feature_counts(target, buckets))
    names = ["n_words", "n_features", "weight"]
    docs = docs.drop(*names, "score")
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((len(names), len(batch)), np.int64)
            for i, text in enumerate(batch.column(place).cast(pa.binary())):
                for words, codes in _codes(text.as_py()):
                    rows[:, i] += words, len(codes), gains[np.array(codes, np.int64) % buckets].sum()
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, rows)], [*batch.schema.names, *names])

    weighed = docs.mapInArrow(run, docs.withColumns({n: F.lit(0).cast("long") for n in names}).schema)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))


def _least_enough(rows: DataFrame, value: Column, wanted: int) -> int:
    """The least number that at least ``wanted`` values do not exceed, found by counting at ever closer thresholds."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        probes = sorted({low + (high - low) * k // (_PROBES + 1) for k in range(1, _PROBES + 1)})
        counts = rows.agg(*[F.count_if(value <= p) for p in probes]).first()
        enough = [p for p, n in zip(probes, counts) if n >= wanted]
        low = max([p + 1 for p, n in zip(probes, counts) if n < wanted], default=low)
        high = min(enough, default=high)
    return low


def draw(scored: DataFrame, percent: int = 5, min_words: int = 20) -> DataFrame:
    """``scored`` with ``rank`` (long): 1, 2, 3 ... for the drawn documents from the highest score, null for the others.

    Of the documents with an id and at least ``min_words`` words, ``percent`` in a hundred are drawn, rounded down. Of
    equal scores the smaller ``doc_id`` (an integer) comes first.
    """
    rows = freeze(scored.drop("rank"))
    entitled = F.coalesce((F.col("n_words") >= min_words) & F.col("score").isNotNull(), F.lit(False))
    candidates = rows.where(entitled)
    wanted = candidates.count() * percent // 100
    if not wanted:
        return rows.withColumn("rank", F.lit(None).cast("long"))
    cutoff = -_least_enough(candidates, -F.col("score"), wanted)
    above = candidates.where(F.col("score") > cutoff).count()
    last = _least_enough(candidates.where(F.col("score") == cutoff), F.col("doc_id"), wanted - above)
    chosen = entitled & ((F.col("score") > cutoff) | ((F.col("score") == cutoff) & (F.col("doc_id") <= last)))
    ranked = with_position(rows.where(chosen), [F.desc("score"), F.asc("doc_id")], "rank")
    # Only rows that repeat the last id can go beyond the number wanted.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    others = rows.where(~F.coalesce(chosen, F.lit(False))).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(others.columns).unionByName(others)
