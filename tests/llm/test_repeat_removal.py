"""Removed bytes against looking up every string in a dictionary."""

import random

from lotledger.llm import repeat_removal


def plain(texts):
    seen, out = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 99):
            string = data[at:at + 100]
            if string in seen:
                gone[at:at + 100] = [True] * 100
            seen.add(string)
        out[i] = (bytes(b for b, g in zip(data, gone) if not g), sum(gone),
                  sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone)))
    return out


def test_equals_looking_up_every_string(spark):
    r = random.Random(4)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(1, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(40) for _ in range(4)]
    texts = {0: None, 1: "", 2: "x" * 99, 3: "x" * 100, 4: "y" + "x" * 130, 5: "ab" * 300, 6: passages[0] * 3}
    for i in range(7, 60):
        texts[i] = text(r.randint(0, 30)) + r.choice(passages)[r.randint(0, 60):r.randint(90, 300)] + text(r.randint(0, 30))
    texts[60], texts[61] = texts[20], texts[20][5:] + "z"
    long = text(130_000)  # comes in overlapping parts
    texts[62] = long[:-500] + passages[1] + long[-500:]
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, start int").repartition(5)
    want = plain(texts)
    got = {x.doc_id: (bytes(x.kept), x.n_removed, x.n_spans) for x in repeat_removal.remove_seen(docs).collect()}
    assert got == want
    assert repeat_removal.remove_seen(docs.limit(0)).count() == 0


def test_nothing_is_stored_between_the_steps(spark):
    docs = spark.range(3).selectExpr("id as doc_id", "repeat('ab', 100) as text")
    seen = repeat_removal.seen_before(docs)
    assert "ExistingRDD" not in seen._jdf.queryExecution().executedPlan().toString()
    assert {r.doc_id for r in seen.collect()} == {0, 1, 2}
