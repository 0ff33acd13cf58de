"""Line rules and counts against plain Python; toxicity on made-up words."""

import random
import re
from collections import Counter

from lotledger.llm import quality, toxicity


def test_counts_and_verdicts(spark):
    r = random.Random(2)
    words = [f"word{i}" for i in range(40)]
    prose = " ".join(r.sample(words, 30)) + "."
    texts = [None, "", " \n ", prose, prose + "\n" + prose, "a b c d e " * 6, "Home | News | Sport | Money | More |\n" * 5 + "One line of text stays here.",
             "Home\nNews\nAbout us\nContact\nSport today\nMoney\nWeather\nTravel\nOne line of text stays here.", "A#B $c %d &e |f <g> *h\x0bi\x85j k l m n o", prose + "\nClick here for all rights reserved."]
    texts += [" ".join(r.choice(words[:6]) for _ in range(r.randint(1, 60))) for _ in range(30)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    got = {x.doc_id: x for x in quality.clean_lines(docs).collect()}
    for i, text in enumerate(texts):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = [tuple(own[k:k + 5]) for k in range(len(own) - 4)]
        count = Counter(grams)
        again = {k + j for k, g in enumerate(grams) if count[g] > 1 for j in range(5)}
        lines = [s for s in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", s)]
        x = got[i]
        assert (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words) == (
            len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))
        assert x.base_failed == (len(own) < 10 or 100 * len(again) > 20 * len(own))
    assert got[3].kept and got[9].kept and got[9].cleaned == prose
    assert not got[0].kept and not got[6].kept and not got[7].kept


def test_misspelt_words_are_recognised():
    r = random.Random(3)  # "grubblefink" stands for an insult and is made up for this test
    clean = lambda: [f"{r.choice('bdkmt')}{r.choice('aeiou')}{r.choice('lnrs')}{r.choice('aeiou')}" for _ in range(40)]
    toxic = lambda word: " ".join(r.sample(words := clean() + [word] * 2, len(words)))
    texts = [toxic("grubblefink") for _ in range(600)] + [" ".join(clean()) for _ in range(600)]
    model = toxicity.train(texts, [1] * 600 + [0] * 600)
    scores = model.scores([toxic("grubblefinc") for _ in range(20)] + [" ".join(clean()) for _ in range(20)] + [None, ""])
    assert (scores[:20] > 0.5).mean() > 0.9 and (scores[20:40] < 0.5).mean() > 0.9 and scores[40] == scores[41]
    assert 0 < toxicity.train([], []).scores(["x"])[0] < 1
