"""Toxicity scores from subword-bag embeddings and a linear softmax.

A text is the bag of its character n-grams, taken inside words with their borders.
Every n-gram bucket has an embedding; their average goes through a linear softmax,
and both are trained jointly. A misspelt or new word still shares most n-grams
with the words seen in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.pieces import slices

SIZES = (4, 5)  # characters of an n-gram, word borders included
BUCKETS = 1 << 18
DIMENSIONS = 8
_SCALE = 50.0  # of the average, which is small where few words tell
_LEAST_STEPS = 300  # of training, however few texts there are
_CHUNK = 1 << 18  # characters handled at a time


def _chunks(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Code points of lower-cased texts, a space before and after each, and where each text starts.

    A text longer than a chunk is cut at any place; the caller adds up parts by the returned text numbers.
    """
    held: list[str] = []
    owner: list[int] = []
    size = 0
    for i, text in enumerate(texts):
        text = f" {(text or '').lower()} "
        for at in range(0, len(text), _CHUNK):
            part = text[max(0, at - max(SIZES) + 1):at + _CHUNK]
            if size + len(part) > _CHUNK and held:
                yield _points(held), np.array(owner)
                held, owner, size = [], [], 0
            held.append(part)
            owner.append(i)
            size += len(part)
    if held:
        yield _points(held), np.array(owner)


def _points(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    starts = np.cumsum([0] + [len(p) for p in parts[:-1]])
    return np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32), starts


def _buckets(points: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every n-gram size: the bucket at each place, and whether an n-gram inside one word starts there."""
    space = (points == 32) | ((points >= 9) & (points <= 13))
    points = np.where(space, np.uint32(32), points)
    ends = np.zeros(len(points) + 1, bool)
    ends[starts] = True  # an n-gram must not run into the next text
    for n in SIZES:
        count = len(points) - n + 1
        if count <= 0:
            continue
        code = points[:count] * np.uint32(0x9E3779B1)
        good = ~ends[1:count + 1]
        for k in range(1, n):
            code = (code ^ points[k:k + count]) * np.uint32(0x85EBCA6B)
            if k < n - 1:
                good &= ~(space[k:k + count] | ends[k + 1:k + 1 + count])
        yield (code ^ (code >> np.uint32(15))) & np.uint32(BUCKETS - 1), good


@dataclass
class Model:
    """What a trained model adds to the log-odds: ``weights`` per bucket, times the n-gram's share, and ``bias``."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The probability of the toxic class for each text; a text without n-grams gets the bias alone."""
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for (points, starts), owner in _chunks(texts):
            for bucket, good in _buckets(points, starts):
                first = np.minimum(starts, len(bucket) - 1)
                inside = np.diff(np.r_[starts, len(points)]) > 0
                value = np.where(good, self.weights[bucket], np.float32(0))
                sums = np.add.reduceat(value, first, dtype=np.float64)
                counts = np.add.reduceat(good, first, dtype=np.int64)
                np.add.at(total, owner, sums * inside)
                np.add.at(count, owner, counts * inside)
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -60, 60)))


def train(texts: list[str | None], labels: list[int], prior: float | None = None, epochs: int = 8,
          batch: int = 64, rate: float = 0.1, min_docs: int = 5, seed: int = 3) -> Model:
    """Fit embeddings and softmax to labelled texts; ``prior`` is the toxic share among all texts if it differs.

    N-grams in fewer than ``min_docs`` texts are left out: they would only mark single texts.

    Without texts of both classes, the model gives every text the smoothed toxic share.
    """
    y = np.asarray(labels, int)
    toxic = float(y.sum())
    prior = (toxic + 1) / (len(y) + 2) if prior is None else prior
    if toxic in (0, len(y)):
        return Model(np.zeros(BUCKETS, np.float32), float(np.log(prior / (1 - prior))))
    bags = []
    for text in texts:
        found = [b[g] for (points, starts), _ in _chunks([text]) for b, g in _buckets(points, starts)]
        bucket, count = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, int), np.zeros(0))
        bags.append((bucket.astype(np.int32), (_SCALE * count / max(1, count.sum())).astype(np.float32)))
    docs_with = np.bincount(np.concatenate([b for b, _ in bags]), minlength=BUCKETS)
    seen = np.flatnonzero(docs_with >= min(min_docs, len(y) // 4))
    number = np.full(BUCKETS, -1, np.int32)
    number[seen] = np.arange(len(seen))
    bags = [(number[b][number[b] >= 0], v[number[b] >= 0]) for b, v in bags]
    random = np.random.default_rng(seed)
    embed = random.normal(0, 0.1, (DIMENSIONS, len(seen))).astype(np.float32)
    soft = random.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    squares = [np.full_like(p, 1e-8) for p in (embed, soft, bias)]
    for _ in range(max(epochs, _LEAST_STEPS * batch // len(y))):
        order = random.permutation(len(y))
        for at in range(0, len(y), batch):
            rows = order[at:at + batch]
            bucket = np.concatenate([bags[r][0] for r in rows])
            value = np.concatenate([bags[r][1] for r in rows])
            doc = np.repeat(np.arange(len(rows)), [len(bags[r][0]) for r in rows])
            mean = np.stack([np.bincount(doc, e[bucket] * value, len(rows)) for e in embed], 1)
            logit = mean @ soft + bias
            error = np.exp(logit - logit.max(1, keepdims=True))
            error /= error.sum(1, keepdims=True)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = error @ soft.T
            steps = (np.stack([np.bincount(bucket, b[doc] * value, len(seen)) for b in back.T]), mean.T @ error, error.sum(0))
            for part, square, step in zip((embed, soft, bias), squares, steps):
                square += step * step
                part -= rate * step / np.sqrt(square)
    weights = np.zeros(BUCKETS, np.float32)
    weights[seen] = _SCALE * ((soft[:, 1] - soft[:, 0]) @ embed)
    shift = np.log(prior / (1 - prior)) - np.log(toxic / (len(y) - toxic))
    return Model(weights, float(bias[1] - bias[0] + shift))


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 5000) -> Model:
    """Train on at most ``max_labelled`` labelled documents, half of them toxic where there are enough.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null in either do not count.
    This bound holds for training alone. It takes the documents in the order of a hash of their id.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    order = [F.xxhash64("doc_id"), "doc_id"]
    picked = [known.where(F.col("toxic") == c).orderBy(*order).limit(max_labelled // 2) for c in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    # Repeated ids must not raise the number of texts.
    sample = sample.groupBy("doc_id").agg(F.min(F.struct(F.coalesce("text", F.lit("")).alias("text"), "toxic")).alias("row")).select("doc_id", "row.*")
    rows = sorted(sample.collect(), key=lambda r: r.doc_id)
    prior = (counts.get(1, 0) + 1) / (counts.get(0, 0) + counts.get(1, 0) + 2)
    return train([r.text for r in rows], [r.toxic for r in rows], prior)


def with_scores(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``score`` (double): the probability that the text is toxic. Null texts count as empty, long ones are read in parts."""
    docs = docs.drop("score")
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = pa.array(model.scores(batch.column(place).to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])

    return docs.mapInArrow(run, docs.withColumn("score", F.lit(0.0)).schema)
