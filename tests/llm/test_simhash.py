"""SimHash fingerprints against a plain restatement; groups against comparing every pair."""

import itertools

import numpy as np
import xxhash

from lotledger.llm import simhash
from lotledger.llm.components import connected_components


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(codes, bits):
    label = {i: i for i in codes}
    for _ in codes:
        for a, b in itertools.combinations(codes, 2):
            if bin(codes[a] ^ codes[b]).count("1") <= bits:
                label[a] = label[b] = min(label[a], label[b])
    return label


def test_fingerprint_rules():
    for text in (None, "", " \n\t", "One", "One two", "ÀB c d  E\x0bf g", "a b c " * 40, "x " * 70000):
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_groups_equal_comparing_every_pair(spark):
    base = "the quick brown fox jumps over the lazy dog near the old river bank while children watch from afar ".split()
    texts = [None, "", "  ", "one", "one", "ONE"]
    for i in range(60):
        words = base * 4
        words[i % len(words)] = f"w{i % 7}"
        texts.append(" ".join(words[: 40 + i % 5]))
    docs = spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, code string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    codes = {i * 3: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == codes
    assert {i: r.component_id for i, r in got.items()} == plain_groups(codes, 3)
    kept = simhash.keep_first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.component_id == i}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_large_nodes_are_cut_again(spark, monkeypatch):
    monkeypatch.setattr(simhash, "NODE_ROWS", 12)
    rng = np.random.default_rng(1)
    codes = set()
    for centre in rng.integers(0, 1 << 62, 8):
        for _ in range(25):
            codes.add(int(centre) ^ sum(1 << int(b) for b in rng.integers(0, 64, 3)))
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    links = simhash.close_codes(spark.createDataFrame([(c,) for c in signed], "code long"), 3)
    label = {r.node: r.component for r in connected_components(links).collect()}
    want = plain_groups({s: s % (1 << 64) for s in sorted(signed)}, 3)
    assert {c: label.get(c, c) for c in signed} == want


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 500), (None, 3), (900, 800), (800, 900)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 201)}, 900: 800}
