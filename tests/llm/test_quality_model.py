"""The additive model on made-up texts, its measures on odd ones, and interactions that no single measure shows."""

import random

import numpy as np

from lotledger.llm import quality_model


def test_junk_is_told_from_prose(spark):
    r = random.Random(5)
    word = lambda: "".join(r.choice("aeioulnrst") for _ in range(r.randint(2, 9)))
    prose = lambda: " ".join(word() for _ in range(r.randint(5, 80))) + "."
    junk = lambda: " ".join(word() + r.choice(["$$", " |", "!!"]) for _ in range(r.randint(5, 80)))
    rows = [(i, junk() if i % 4 == 0 else prose(), i % 4 > 0, 0.5) for i in range(400)] + [(400, None, None, 1.0), (401, "", None, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality boolean, score double")
    labels = docs.where("doc_id % 5 > 0").select("doc_id", "quality").union(docs.where("doc_id is null").select("doc_id", "quality"))
    model = quality_model.fit(docs.union(docs.limit(50)), labels, max_labelled=300)
    found = {x.doc_id: x.score for x in quality_model.with_scores(docs, model).collect()}
    assert len(found) == 402 and found[400] == found[401]
    assert np.mean([(found[i] > 0.5) == (i % 4 > 0) for i in range(0, 400, 5)]) > 0.95


def test_pairs_learn_what_single_measures_cannot():
    rows = np.random.default_rng(6).random((4000, 3))
    labels = (rows[:, 0] > 0.5) ^ (rows[:, 2] > 0.5)
    found = quality_model.train(rows[:3000], labels[:3000]).scores(rows[3000:])
    assert ((found > 0.5) == labels[3000:]).mean() > 0.9


def test_measures_do_not_depend_on_chunks(monkeypatch):
    text = "Ein Wort | und ÉIN 12 longwordlongword!\n\nline\nline \n".encode()
    whole = quality_model.measures(text)
    monkeypatch.setattr(quality_model, "_CHUNK", 3)
    assert np.allclose(quality_model.measures(text), whole)
    named = dict(zip(quality_model.MEASURES, whole))
    assert named["repeated_lines"] == 1 / 3 and named["new_line"] == 4 / len(text)
    assert not quality_model.measures(None).any() and not quality_model.measures(b"").any()


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    model = quality_model.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality_model.with_scores(docs, model).count() == 0
    assert quality_model.train(np.zeros((0, 15)), np.zeros(0)).scores(np.zeros((2, 15))).tolist() == [0.5, 0.5]
