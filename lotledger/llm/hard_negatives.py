"""Hard negatives: for an anchor and one of its positives, the rows of other labels that come close, yet not too close.

This is a threshold join after L2AP. Rows are dealt into tiles; every tile keeps an inverted index of
its vectors, turned to the tile's main axes: for each of the leading axes the values of all rows. The
trailing axes are left out, since the norm of what a vector has there bounds what they can add to a
score. An anchor adds up partial scores over the index, skips the rows that even with this bound stay
below its threshold, and computes the others exactly. It starts with a high threshold and lowers it
until its windows are full. The tiles' finds are then merged.

Anchors stream past a tile's index in batches, so a task holds one tile and never all anchors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.ordering import freeze

TILE_ROWS = 1 << 17
_LEFT_OUT = 0.5  # of a vector's norm may lie in the axes that the index leaves out
_LEVELS = 8  # thresholds between the top of a window and its bottom


class _Index:
    """The rows of a tile: ``ids``, ``labels`` and whole ``vectors``; partial scores come from the leading axes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        _, self.axes = np.linalg.eigh(vectors.T @ vectors)
        self.axes = self.axes[:, ::-1]
        turned = vectors @ self.axes
        rest = np.sqrt(np.cumsum((turned * turned)[:, ::-1], axis=1)[:, ::-1])  # norm from each axis on
        norm = np.maximum(rest[:, :1], 1e-12)
        covered = np.flatnonzero((rest <= _LEFT_OUT * norm).mean(0) > 0.5)
        self.kept = int(covered[0]) if len(covered) else vectors.shape[1]
        self.rest = rest[:, self.kept] if len(covered) else np.zeros(len(ids))
        self.lists = np.ascontiguousarray(turned[:, :self.kept].T)  # for each axis the values of all rows
        self.slack = 1e-9 * float(norm.max())

    def bounds(self, vector: np.ndarray) -> np.ndarray:
        """The most that each row's score can be: its partial score and the norms that remain."""
        turned = vector @ self.axes
        remaining = math.sqrt(float((turned[self.kept:] ** 2).sum()))
        return turned[:self.kept] @ self.lists + remaining * self.rest + self.slack * (1 + float(np.linalg.norm(vector)))

    def search(self, anchor: dict, same_label: bool, most: int) -> Iterator[tuple[int, int, int]]:
        """The first ``most`` rows of each window by score, then id: the window's number, the row's id and its score."""
        meant = (self.labels == anchor["label"]) == same_label
        rows = np.flatnonzero(meant & (self.ids != anchor["id"]))
        vector = np.asarray(anchor["vector"], float)
        bound = self.bounds(vector)[rows]
        open_windows = dict(enumerate(zip(anchor["lows"], anchor["highs"])))
        if not len(rows):
            return
        top = min(float(bound.max()), max(anchor["highs"]))
        bottom = max(min(anchor["lows"]), -float(np.linalg.norm(vector) * np.linalg.norm(self.vectors, axis=1).max()) - 1)
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        for level in range(1, _LEVELS + 1):
            threshold = bottom if level == _LEVELS else top - (top - bottom) * level / _LEVELS
            alive = bound >= threshold
            new = rows[alive]
            ids, scores = np.r_[ids, self.ids[new]], np.r_[scores, self.vectors[new] @ vector]
            rows, bound = rows[~alive], bound[~alive]
            for number, (low, high) in list(open_windows.items()):
                inside = np.flatnonzero((scores >= max(low, threshold)) & (scores <= high))
                if len(inside) >= most or threshold <= low or level == _LEVELS:  # rows not looked at yet score less than the threshold
                    best = inside[np.lexsort((ids[inside], -scores[inside]))[:most]]
                    yield from ((number, int(ids[i]), int(scores[i])) for i in best)
                    del open_windows[number]
            if not open_windows:
                return


def whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """``vectors`` with every component of ``embedding`` times ``scale``, rounded down; null where it is not finite."""
    def whole(x: Column) -> Column:
        x = x.cast("double")
        return F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(scale * x).cast("double"))

    return vectors.withColumn("embedding", F.transform("embedding", whole))


def _search(rows: DataFrame, anchors: DataFrame, same_label: bool, most: int) -> DataFrame:
    """For every anchor and window (``lows`` and ``highs``) the first ``most`` rows: ``anchor``, ``number``, ``id``, ``score``, ``rank``."""
    count = rows.count()
    # Every tile meets all anchors: more tiles share the work, fewer keep the copies of the anchors low.
    tiles = max(1, math.isqrt(count) // 32, -(-count // TILE_ROWS))
    empty = F.array().cast("array<double>")
    dealt = rows.select(F.pmod(F.xxhash64("id"), F.lit(tiles)).alias("tile"), F.lit(False).alias("is_anchor"), "id", "label", "vector",
                        empty.alias("lows"), empty.alias("highs"))
    copies = anchors.select(F.explode(F.expr(f"sequence(0L, {tiles - 1}L)")).alias("tile"), F.lit(True).alias("is_anchor"),
                            "id", "label", "vector", "lows", "highs")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, index, held = None, {}, []
        for batch in batches:
            marks = np.asarray(batch.column("tile")) * 2 + batch.column("is_anchor").to_numpy(zero_copy_only=False)
            cuts = np.r_[0, np.flatnonzero(np.diff(marks)) + 1, len(marks)]
            for start, stop in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                part = batch.slice(start, stop - start)
                if marks[start] // 2 != tile:
                    tile, index, held = marks[start] // 2, {}, []
                if marks[start] % 2 == 0:
                    held.append(part.select(["id", "label", "vector"]))
                    continue
                if held:
                    index, held = _indexes(pa.Table.from_batches(held)), []
                found = [(anchor["id"], *hit) for anchor in part.to_pylist() if (own := index.get(len(anchor["vector"])))
                         for hit in own.search(anchor, same_label, most)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["anchor", "number", "id", "score"])

    found = dealt.unionByName(copies).repartitionById(tiles, F.col("tile").cast("int")).sortWithinPartitions("tile", "is_anchor", "id", "label", "vector").mapInArrow(
        run, "anchor long, number long, id long, score long")
    # A window has no more rows here than ``most`` for each tile.
    order = Window.partitionBy("anchor", "number").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _indexes(rows: pa.Table) -> dict[int, _Index]:
    """An index for each length of vectors. Of rows with the same id the first counts."""
    ids, labels = np.asarray(rows.column("id")), np.asarray(rows.column("label"))
    vectors = rows.column("vector").combine_chunks()
    sizes, first = np.diff(np.asarray(vectors.offsets)), np.r_[True, ids[1:] != ids[:-1]]
    return {int(n): _Index(ids[at], labels[at], np.asarray(vectors.take(pa.array(at)).flatten()).reshape(-1, n))
            for n in np.unique(sizes) if n and len(at := np.flatnonzero((sizes == n) & first))}


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """Hard negatives for every anchor and each of its first ``positives`` rows of the same label.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding`` with whole numbers as components; ``anchors`` has the ``vec_id`` of
    those to mine for. The score of two rows is their inner product. Negatives are the first ``negatives`` rows of another label
    whose score is from ``low`` to ``high`` per cent of the positive's. Higher scores come first, ties by smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``. Rows with a null
    in any of the columns or a null or non-finite component take no part, and vectors of different lengths do not meet. Of rows that
    share an id only the one with the least label and vector counts.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                          F.col("embedding").cast("array<double>").alias("vector"))
    rows = freeze(rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite))
    wanted = anchors.select(F.col("vec_id").cast("long").alias("id")).distinct()
    own = rows.join(wanted, "id", "left_semi").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    own = freeze(own)
    everything = [F.array(F.lit(x)).alias(n) for x, n in ((float("-inf"), "lows"), (float("inf"), "highs"))]
    found = freeze(_search(rows, own.select("*", *everything), True, positives))
    # 100 * negative from low to high times positive, in whole numbers; a negative positive score leaves no room between them.
    window = F.struct("rank", F.expr(f"cast(({low} * score + 99) div 100 as double)").alias("low"),
                      F.expr(f"cast({high} * score div 100 as double)").alias("high"))
    windows = found.where("score >= 0").groupBy(F.col("anchor").alias("id")).agg(F.array_sort(F.collect_list(window)).alias("w"))
    asked = own.join(windows, "id").select("id", "label", "vector", F.col("w.low").alias("lows"), F.col("w.high").alias("highs"))
    hits = _search(rows, asked, False, negatives)
    return hits.join(found.select("anchor", (F.col("rank") - 1).cast("long").alias("number"), F.col("id").alias("positive_id"),
                                  F.col("score").alias("positive_score")), ["anchor", "number"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
