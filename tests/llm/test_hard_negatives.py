"""Mined negatives against comparing every pair, with ties, copies and damaged rows."""

import numpy as np
import pytest

from lotledger.llm import hard_negatives


def by_comparing_all(rows, anchors, low, high):
    out = []
    for a, own_label, own in rows:
        if a not in anchors:
            continue
        scores = sorted((-int(np.dot(v, own)), i, label) for i, label, v in rows if i != a)
        for s, p, _ in [x for x in scores if x[2] == own_label][:5]:
            near = [(n, i) for n, i, label in scores if label != own_label and low * -s <= 100 * -n <= high * -s][:10]
            out += [(a, p, k + 1, i, -s, -n) for k, (n, i) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("tile_rows", [1 << 17, 40])
def test_equal_to_comparing_all_rows(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", tile_rows)
    r = np.random.default_rng(7)
    vectors = np.round(10 * r.normal(size=(300, 8)) * np.array([5, 4, 1, 1, 1, 1, 0.1, 0.1]))
    vectors[100:180] = vectors[100]  # a large group of copies
    rows = [(i, int(r.integers(3)), v.tolist()) for i, v in enumerate(vectors)]
    odd = [(None, 1, [1.0] * 8), (900, None, [1.0] * 8), (901, 1, None), (902, 1, [None] * 8), (903, 1, [float("nan")] * 8), (904, 1, []),
           (905, 2, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd + rows[:20], "vec_id long, label int, embedding array<double>")
    anchors = set(range(0, 300, 9)) | {905}
    ids = spark.createDataFrame([(i,) for i in [*anchors, 0, 900]], "vec_id long")
    found = hard_negatives.mine(table.withColumn("score", table.label), ids).collect()
    assert sorted(map(tuple, found)) == by_comparing_all(rows, anchors, 30, 90)


def test_whole_numbers_and_empty_tables(spark):
    table = spark.createDataFrame([(1, 1, [0.5, -0.001, None, float("inf")])], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.whole_numbers(table, 256).first().embedding == [128.0, -1.0, None, None]
    assert hard_negatives.mine(table.where("false"), table.select("vec_id")).count() == 0
    assert hard_negatives.mine(table, table.select("vec_id")).count() == 0
