"""Near-duplicate embeddings by a pigeonhole join over subspaces.

Unit vectors with a cosine of c lie at a squared distance of 2 - 2c. Rotated and split
into blocks of coordinates, two such vectors must be close in at least one block: within
that block's share of the squared distance, in proportion to its coordinates. Only pairs
that are close in a block are verified, in double precision.

Vectors are packed into tiles, and every pair of tiles is compared. Tasks read the tiles
they need from one stored copy, so the disk used grows with the number of vectors and not
with the number of pairs.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.ordering import freeze
from lotledger.llm.components import connected_components, merge_labels

BLOCKS = 4
TILE_ROWS = 8192
_STRIP = 128
_SIDE = 48  # tasks on each side of the cross join, at most


@functools.cache
def _rotation(size: int) -> np.ndarray:
    """A fixed random rotation, which spreads the distance evenly over the blocks."""
    q, r = np.linalg.qr(np.random.default_rng(5).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def _shares(size: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Where each block of coordinates starts, and its share of the squared distance."""
    sizes = np.array([len(p) for p in np.array_split(np.arange(size), min(BLOCKS, size))])
    return np.cumsum(sizes) - sizes, (2 - 2 * cosine + 1e-9) * sizes / size


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _tiles(distinct: DataFrame) -> DataFrame:
    """``id``, ``weight`` and ``vector`` of up to ``TILE_ROWS`` vectors of one length as bytes, a row for each tile."""
    width = np.dtype(np.float32 if distinct.schema["vector"].dataType.elementType.typeName() == "float" else np.float64)

    def pack(size: int, parts: list[tuple]) -> pa.RecordBatch:
        ids, weights, data = (np.concatenate(p) for p in zip(*parts))
        return pa.RecordBatch.from_pydict({
            "size": pa.array([size], pa.int64()), "ids": [ids.tobytes()], "weights": [weights.tobytes()], "data": [data.tobytes()]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple]] = {}
        for batch in batches:
            sizes = np.asarray(pc.list_value_length(batch.column("vector")))
            for size in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == size))
                data = np.asarray(rows.column("vector").flatten(), width).reshape(-1, size)
                ids, weights = np.asarray(rows.column("id")), np.asarray(rows.column("weight"))
                at = 0
                while at < len(ids):
                    parts = held.setdefault(size, [])
                    stop = at + TILE_ROWS - sum(len(p[0]) for p in parts)
                    parts.append((ids[at:stop], weights[at:stop], data[at:stop]))
                    at = stop
                    if at <= len(ids):
                        yield pack(size, held.pop(size))
        for size, parts in held.items():
            yield pack(size, parts)

    return distinct.mapInArrow(run, "size long, ids binary, weights binary, data binary")


def _links_of_tiles(size: int, ids: np.ndarray, weight: np.ndarray, vectors: np.ndarray, split: int, cosine: float) -> pa.RecordBatch:
    """Links from the rows before ``split`` to those after it, or between all rows if it is 0.

    Returns, for each linked vector, the weight of its partners and a link towards its group.
    """
    unit = _units(vectors.astype(float))
    starts, shares = _shares(size, cosine)
    blocks = [(b.astype(np.float32), share) for b, share in zip(np.split(unit @ _rotation(size), starts[1:], axis=1), shares)]
    squares = [(b * b).sum(1, keepdims=True) for b, _ in blocks]
    one = np.ones((len(ids), 1), np.float32)
    # The product of these rows is the squared distance inside the block.
    left = [np.hstack([b, q, one]) for (b, _), q in zip(blocks, squares)]
    right = [np.hstack([-2 * b, one, q])[split:].T for (b, _), q in zip(blocks, squares)]
    count, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for at in range(0, split or len(ids), _STRIP):
        stop = min(at + _STRIP, split or len(ids))
        skip = 0 if split else at  # inside one tile, each pair once
        close = np.zeros((stop - at, len(ids) - split - skip), bool)
        for a, b, (_, share) in zip(left, right, blocks):
            close |= a[at:stop] @ b[:, skip:] <= share + 1e-5
        found = np.flatnonzero(close)
        for k in range(0, len(found), 1 << 16):
            p, q = np.divmod(found[k:k + (1 << 16)], close.shape[1])
            p, q = p + at, q + split + skip
            good = (p < q) & (np.einsum("ij,ij->i", unit[p], unit[q]) >= cosine)
            p, q = p[good], q[good]
            count += np.bincount(p, weight[q], len(ids)).astype(np.int64) + np.bincount(q, weight[p], len(ids)).astype(np.int64)
            merge_labels(label, p, q)
    found = np.flatnonzero(count)
    return pa.RecordBatch.from_pydict({"id": ids[found], "links": count[found], "other": ids[label[found]]})


def _links(tiles: DataFrame, cosine: float) -> DataFrame:
    """The links of all pairs of tiles. A cross join reads stored tiles again for each task instead of shuffling copies."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                tile, size, ids, weights, data, tile2, size2, ids2, weights2, data2 = (
                    c[row].as_py() if pa.types.is_integer(c.type) else c[row].as_buffer() for c in batch.columns)
                if size != size2:
                    continue
                sides = [(ids, weights, data)] if tile == tile2 else [(ids, weights, data), (ids2, weights2, data2)]
                numbers = [(np.frombuffer(i, np.int64), np.frombuffer(w, np.int64)) for i, w, _ in sides]
                vectors = [np.frombuffer(d, np.float32 if d.size == 4 * size * len(i) else np.float64).reshape(-1, size)
                           for (_, _, d), (i, _) in zip(sides, numbers)]
                yield _links_of_tiles(size, *(np.concatenate(x) for x in zip(*numbers)), np.concatenate(vectors),
                                      len(vectors[0]) if len(sides) > 1 else 0, cosine)

    tiles = tiles.coalesce(_SIDE)
    other = tiles.select(*[F.col(c).alias(f"{c}2") for c in tiles.columns])
    return tiles.join(other.hint("shuffle_replicate_nl"), F.col("tile") <= F.col("tile2")).mapInArrow(
        run, "id long, links long, other long")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors`` (``vec_id``, ``embedding``).

    Vectors link at a cosine of ``cosine`` or more. ``component_id`` is the smallest id that links reach; ``kept`` marks
    its row. A vector that is null, empty, zero or holds a null or non-finite component links with nothing, and so do
    vectors of different lengths. Equal vectors are compared once and counted as often as they occur.
    """
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(kind).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("vector", F.when(sound, F.col("vector")))
    # Tiles should be full, whatever the number of shuffle partitions.
    distinct = rows.where("vector is not null").groupBy("vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("weight")).coalesce(1 + rows.count() // TILE_ROWS)
    tiles = freeze(_tiles(distinct).select(F.monotonically_increasing_id().alias("tile"), "*"))
    found = freeze(_links(tiles, cosine))
    labels = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    # From here on, 128 bits of hash stand for a vector.
    keys = ["_h1", "_h2"]
    hashed = rows.select("vec_id", *[F.when(F.col("vector").isNotNull(), F.xxhash64(F.lit(n), "vector")).alias(k) for n, k in enumerate(keys)])
    groups = hashed.where("_h1 is not null").groupBy(*keys).agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"))
    groups = groups.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(
        labels.withColumnRenamed("node", "id"), "id", "left")
    groups = groups.select(*keys, (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"),
                           F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "vec_id")
    return hashed.join(groups, keys, "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))
