"""Links, groups and kept rows against comparing every pair."""

import numpy as np
import pytest

from lotledger.llm import embedding_dedup


@pytest.mark.parametrize("tile_rows", [7, 8192])
def test_equals_comparing_every_pair(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", tile_rows)
    r = np.random.default_rng(1)
    rows = []
    for centre in r.normal(size=(12, 10)):
        rows += [(centre + r.normal(scale=0.28, size=10)).tolist() for _ in range(9)]
    rows += [rows[0], rows[0], (3 * np.array(rows[5])).tolist(), [0.0] * 10, None, [], [1.0, None] * 5, [float("nan")] * 10,
             [float("inf")] + [1.0] * 9, [1.0, 2.0], [1.0, 2.1], [1.0], [2.0], [-1.0]]
    vectors = spark.createDataFrame([(3 * i, v, 0) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, weight int")
    want = {3 * i: [0, 3 * i] for i in range(len(rows))}
    good = [(3 * i, np.array(v)) for i, v in enumerate(rows)
            if v and None not in v and np.isfinite(v).all() and np.any(v)]
    links = [(i, j) for i, a in good for j, b in good
             if i < j and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.9]
    for i, j in links:
        want[i][0] += 1
        want[j][0] += 1
    for _ in rows:
        for i, j in links:
            want[i][1] = want[j][1] = min(want[i][1], want[j][1])
    got = {x.vec_id: [x.n_links, x.component_id] for x in embedding_dedup.near_duplicate_vectors(vectors).collect()}
    assert len(links) > 50 and got == want


def test_empty_table(spark):
    assert embedding_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_each_vector_is_stored_once_however_many_tiles_meet(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_ROWS", 7)
    rows = [(i, 1, np.random.default_rng(i).normal(size=4).tolist()) for i in range(50)]
    tiles = embedding_dedup._tiles(spark.createDataFrame(rows, "id long, weight long, vector array<double>").coalesce(1))
    assert sorted(len(t.ids) // 8 for t in tiles.collect()) == [1] + [7] * 7
    links = embedding_dedup._links(tiles.selectExpr("monotonically_increasing_id() as tile", "*"), 0.9)
    assert "Exchange" not in links._jdf.queryExecution().executedPlan().toString()
