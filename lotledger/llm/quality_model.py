"""Document quality from a generalised additive model with pairwise interactions.

A document is described by a few plain measures of its whole text. Each measure is cut into bins
and has a lookup table of log-odds, learnt by boosting: shallow trees on one measure at a time, in
turn, each adding a small step to that measure's table. Then the pairs of measures whose joint
bins explain most of what is left get tables of their own in the same way. A score is the sum of
the table entries of a document's bins, so every part of it can be read off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BINS = 32
PAIR_BINS = 8
_SMOOTH = 1.0  # added to the curvature of every leaf
_CHUNK = 1 << 20  # bytes or words handled at a time
# Kinds of bytes whose shares of the text are measures.
_KINDS = {
    "capital": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".,;:", "call": b"!?", "symbol": b"#$%&*@^~+=_\\",
    "bracket": b"|<>[]{}()/", "quote": b"\"'`", "new_line": b"\n", "not_ascii": bytes(range(128, 256)),
}
MEASURES = [*_KINDS, "words", "word_length", "longest_word", "short_words", "different_words", "repeated_lines"]
_OF_KIND = np.array([[b in chars for b in range(256)] for chars in _KINDS.values()], float)


def measures(text: bytes | None) -> np.ndarray:
    """The measures of one whole text in UTF-8, in the order of ``MEASURES``; a null or empty one has only zeros."""
    left = text = text or b""
    counts, different = np.zeros(256, np.int64), set()
    words = letters = short = longest = 0
    for at in range(0, len(text), _CHUNK):
        counts += np.bincount(np.frombuffer(text, np.uint8, min(_CHUNK, len(text) - at), at), minlength=256)
    while left:
        found = left.split(None, _CHUNK)
        left = found.pop() if len(found) > _CHUNK else b""
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        words, letters, short = words + len(found), letters + int(sizes.sum()), short + int((sizes <= 3).sum())
        longest = max(longest, int(sizes.max(initial=0)))
        different.update(map(hash, found))
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    shares = _OF_KIND @ counts / max(1, len(text))
    return np.r_[shares, np.log1p(words), letters / max(1, words), np.log1p(longest), short / max(1, words),
                 len(different) / max(1, words), (len(lines) - len(set(lines))) / max(1, len(lines))]


@dataclass
class Model:
    """``edges`` between each measure's bins, a table of log-odds for each measure and for each chosen pair."""

    bias: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x, "right") for e, x in zip(self.edges, rows.T)]) if self.edges else np.zeros((0, len(rows)), int)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of good quality for each row of measures."""
        bins, total = self.bins(rows), np.full(len(rows), self.bias)
        for table, own in zip(self.tables, bins):
            total += table[own]
        for (i, j), table in self.pairs.items():
            total += table[bins[i] * PAIR_BINS // BINS, bins[j] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-np.clip(total, -60, 60)))


def _gain(slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    return slope * slope / (curve + _SMOOTH)


def _best_cut(slope: np.ndarray, curve: np.ndarray) -> tuple[float, int]:
    """The gain of the best cut of these bins in two, and how many bins lie before it."""
    left, weight = np.cumsum(slope)[:-1], np.cumsum(curve)[:-1]
    if not len(left):
        return 0.0, 0
    gains = _gain(left, weight) + _gain(slope.sum() - left, curve.sum() - weight) - _gain(slope.sum(), curve.sum())
    return float(gains.max()), int(gains.argmax()) + 1


def _tree(slope: np.ndarray, curve: np.ndarray, depth: int) -> np.ndarray:
    """The step of every bin after a tree of ``depth`` levels over them."""
    gain, cut = _best_cut(slope, curve) if depth else (0.0, 0)
    if gain <= 0:
        return np.full(len(slope), slope.sum() / (curve.sum() + _SMOOTH))
    return np.r_[_tree(slope[:cut], curve[:cut], depth - 1), _tree(slope[cut:], curve[cut:], depth - 1)]


def _pair_tree(slope: np.ndarray, curve: np.ndarray) -> tuple[float, np.ndarray]:
    """One cut of the first measure and one of the second on either side of it: the gain and the step of every joint bin."""
    best = (0.0, np.full(slope.shape, slope.sum() / (curve.sum() + _SMOOTH)))
    whole = _gain(slope.sum(), curve.sum())
    for cut in range(1, len(slope)):
        gain, steps = -whole, np.empty(slope.shape)
        for side in (slice(None, cut), slice(cut, None)):
            s, c = slope[side].sum(0), curve[side].sum(0)
            gain += _best_cut(s, c)[0] + _gain(s.sum(), c.sum())
            steps[side] = _tree(s, c, 1)
        if gain > best[0]:
            best = (gain, steps)
    return best


def train(rows: np.ndarray, labels: np.ndarray, cycles: int = 150, pairs: int = 6, pair_cycles: int = 30, rate: float = 0.1) -> Model:
    """Learn from ``rows`` of measures and their 0/1 ``labels``. Without rows of both classes all texts get the smoothed share."""
    y = np.asarray(labels, float)
    share = (y.sum() + 1) / (len(y) + 2)
    model = Model(float(np.log(share / (1 - share))))
    if y.sum() in (0, len(y)):
        return model
    model.edges = [np.quantile(x, np.arange(1, BINS) / BINS) for x in rows.T]
    model.tables = [np.zeros(BINS) for _ in model.edges]
    bins, total = model.bins(rows), np.full(len(y), model.bias)

    def slopes(own: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(own, y - p, size), np.bincount(own, p * (1 - p), size)

    for _ in range(cycles):
        for table, own in zip(model.tables, bins):
            step = rate * _tree(*slopes(own, BINS), depth=2)
            table += step
            total += step[own]
    wide = bins * PAIR_BINS // BINS
    joint = {(i, j): wide[i] * PAIR_BINS + wide[j] for i, j in combinations(range(len(bins)), 2)}

    def pair_step(own: np.ndarray) -> tuple[float, np.ndarray]:
        slope, curve = slopes(own, PAIR_BINS ** 2)
        return _pair_tree(slope.reshape(PAIR_BINS, -1), curve.reshape(PAIR_BINS, -1))

    chosen = sorted(joint, key=lambda pair: -pair_step(joint[pair])[0])[:pairs]
    model.pairs = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in chosen}
    for _ in range(pair_cycles):
        for pair, table in model.pairs.items():
            step = rate * pair_step(joint[pair])[1]
            table += step
            total += step.ravel()[joint[pair]]
    return model


def _measured(docs: DataFrame, use, schema: StructType) -> DataFrame:
    """``docs`` with what ``use`` makes of the measures of a batch's texts as its last column."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([measures(t.as_py()) for t in batch.column(place).cast(pa.binary())]).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([*batch.columns, use(rows)], schema.names)

    return docs.mapInArrow(run, schema)


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> Model:
    """Train on at most ``max_labelled`` labelled documents, taken in the order of a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows with a null in either do not count. Only the measures of
    these documents reach the driver, never texts.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    sample = docs.select("doc_id", "text").join(F.broadcast(known.orderBy(*order, "quality").limit(max_labelled)), "doc_id")
    schema = sample.withColumn("measures", F.array(F.lit(0.0))).schema
    found = _measured(sample, lambda rows: pa.array(list(rows), pa.list_(pa.float64())), schema).drop("text")
    # Repeated ids must not raise the number of rows.
    rows = found.orderBy(*order, "quality", "measures").limit(max_labelled).collect()
    return train(np.array([r.measures for r in rows]).reshape(-1, len(MEASURES)), np.array([r.quality for r in rows]))


def with_scores(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score`` (double): the probability that the text is of good quality.

    Null texts count as empty, and long ones are measured whole. Equal texts have equal scores. A column ``score`` is replaced.
    """
    docs = docs.drop("score")
    return _measured(docs, lambda rows: pa.array(model.scores(rows)), docs.withColumn("score", F.lit(0.0)).schema)
