"""Weights, scores and draws against plain Python, over odd and plain texts."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from lotledger.llm import resampling

LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def grams(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_weights_and_ranks_equal_plain_python(spark, monkeypatch):
    monkeypatch.setattr(resampling, "_PROBES", 2)
    r = random.Random(4)
    words = ["Steel", "bar", "É", "éa", "x1", "ß", "the", "of", "漢字"]
    texts = [None, "", " - ", "one", "A b", "A,b;c"] + [" ".join(r.choices(words, k=r.randint(1, 60))) for _ in range(200)]
    texts[40:60] = texts[40:41] * 20
    target = ["steel bar of the x1", None, "the the the bar"]
    docs = spark.createDataFrame([(i, t, "kept", 5) for i, t in enumerate(texts)], "doc_id long, text string, rank string, score int")
    scored = resampling.with_scores(docs, spark.createDataFrame([(t,) for t in target], "text string"))
    rows = {x.doc_id: x for x in resampling.draw(scored, percent=30).collect()}
    own, theirs = [grams(t) for t in texts], [grams(t) for t in target]
    s, t = (Counter(c for _, found in part for c in found) for part in (own, theirs))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))) for b in range(10000)]
    scores = {}
    for i, (n, found) in enumerate(own):
        weight = sum(gain[b] for b in found)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        scores[i] = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        assert (rows[i].n_words, rows[i].n_features, rows[i].weight, rows[i].score) == (n, len(found), weight, scores[i])
    order = sorted((i for i, (n, _) in enumerate(own) if n >= 20), key=lambda i: (-scores[i], i))
    drawn = order[:30 * len(order) // 100]
    assert len(rows) == len(texts) and {i: x.rank for i, x in rows.items() if x.rank} == {d: k + 1 for k, d in enumerate(drawn)}


def test_long_texts_are_read_in_chunks(monkeypatch):
    text = ("A b c-d " * 9).encode()
    whole = [x for _, codes in resampling._codes(text) for x in codes]
    for size in (1, 2, 5):
        monkeypatch.setattr(resampling, "_CHUNK", size)
        assert sorted(x for _, codes in resampling._codes(text) for x in codes) == sorted(whole)


def test_ties_repeated_rows_and_missing_ids(spark):
    rows = [(5, 30, 7)] * 4 + [(i, 30, 7) for i in (9, 3, 4)] + [(None, 30, None), (1, 3, 99)]
    scored = spark.createDataFrame(rows, "doc_id long, n_words long, score long")
    found = resampling.draw(scored, percent=60).collect()
    assert len(found) == len(rows)
    assert sorted((x.rank, x.doc_id) for x in found if x.rank) == [(1, 3), (2, 4), (3, 5), (4, 5)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.draw(resampling.with_scores(docs, docs)).count() == 0
