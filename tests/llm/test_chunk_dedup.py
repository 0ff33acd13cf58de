"""Repeated passages go once they occur again; everything else stays byte for byte."""

import random

from lotledger.llm import chunk_dedup


def words(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghijklmnoprstuäé") for _ in range(r.randint(2, 9))) for _ in range(n))


def test_cuts_resist_shifts_and_keep_characters_whole():
    passage = words(1, 400)
    a, b = passage.encode(), ("Inserted text. " + passage).encode()
    ends_a, ends_b = set(chunk_dedup.cut_points(a)), {e - 15 for e in chunk_dedup.cut_points(b)}
    assert len(ends_a) > 40 and len(ends_a - ends_b) <= 2
    for text in ("é" * 5000, "x" * 5000, "漢字" * 3000, "a b " * 4000, "z"):
        data, at = text.encode(), 0
        for end in chunk_dedup.cut_points(data):
            assert 0 < end - at <= chunk_dedup.MAX_CHUNK_BYTES + 3
            data[at:end].decode()
            at = end
        assert at == len(data)
    assert len(chunk_dedup.cut_points(b"")) == 0


def test_repeated_passages_go_and_clean_text_stays(spark):
    passage = words(2, 60)
    texts = {
        1: words(10, 80) + " " + passage + " " + words(11, 80),
        2: words(12, 50) + "\n" + passage + "\n" + words(13, 30),
        3: passage,
        4: words(14, 300),
        5: "A short line that repeats.\n" + words(15, 60),
        6: "A short line that repeats.\n" + words(16, 60),
        7: "", 8: None, 9: words(14, 300), 10: words(17, 40) + " " + passage + " " + words(18, 5) + " " + passage,
    }
    rows = [(i, t, i, 0) for i, t in texts.items()] + [(None, passage, 0, 0), (4, texts[4], 4, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place int, removed_bytes long")
    out = chunk_dedup.remove_repeats(docs)
    got = out.collect()
    assert len(got) == len(rows) and out.columns == ["doc_id", "text", "place", "removed_bytes", "removed_spans"]
    text = {r.doc_id: r.text for r in got}
    for same in (1, 4, 5, 6, 7, 8):
        assert text[same] == texts[same]
    assert text[None] == passage and text[9] == ""
    middle = " ".join(passage.split()[20:40])
    for later in (2, 3, 10):
        assert middle not in text[later] and len(text[later]) < len(texts[later]) - 150
    assert text[2].startswith(words(12, 50)) and text[2].endswith(words(13, 30))
    for r in got:
        assert len((r.text or "").encode()) + r.removed_bytes == len((texts.get(r.doc_id, passage) or "").encode())
    assert chunk_dedup.remove_repeats(docs.limit(0)).count() == 0


def test_every_passage_of_51_words_or_more_goes(spark):
    texts = []
    for i in range(400):
        passage = words(1000 + i, 51 + i % 10)
        texts += [f"{words(5000 + i, 30)} {passage} {words(6000 + i, 30)}", f"{words(7000 + i, 30)} {passage} {words(8000 + i, 30)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in chunk_dedup.remove_repeats(docs).collect()}
    assert [i for i in range(0, 800, 2) if got[i].text != texts[i]] == []
    assert [i for i in range(1, 800, 2) if got[i].removed_spans != 1] == []
    for i in range(1, 800, 2):
        assert got[i].text.startswith(words(7000 + i // 2, 30)) and got[i].text.endswith(words(8000 + i // 2, 30))


def test_a_word_said_over_and_over_is_a_repeat_wherever_it_starts(spark):
    docs = spark.createDataFrame([(1, "so " * 200), (2, words(1, 30) + " so" * 90 + " " + words(2, 30))], "doc_id long, text string")
    got = {r.doc_id: r.text for r in chunk_dedup.remove_repeats(docs).collect()}
    assert 0 < got[1].count("so ") < 40 and got[2].count(" so") < 40
    assert got[2].startswith(words(1, 30)) and got[2].endswith(words(2, 30))


def test_passages_without_spaces_go_too(spark):
    # Random characters of each script, made up for the test.
    scripts = {"Chinese": (0x4E00, 0x9FA5), "Japanese": (0x3041, 0x3096), "Thai": (0x0E01, 0x0E2E)}
    r, texts, passages = random.Random(5), [], []
    for low, high in scripts.values():
        def some(n):
            return "".join(chr(r.randint(low, high)) for _ in range(n))
        for _ in range(60):
            passage, phrase = some(100), some(15)
            texts += [some(80) + passage + some(80) + phrase, some(80) + passage + some(80), some(80) + phrase + some(80)]
            passages += [passage]
        texts += [some(70)] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [row.text for row in chunk_dedup.remove_repeats(docs).orderBy("doc_id").collect()]
    for k in range(3):
        at = k * 182
        for i in range(60):
            first, later, other = range(at + 3 * i, at + 3 * i + 3)
            assert got[first] == texts[first] and got[other] == texts[other]
            assert passages[60 * k + i][30:70] not in got[later]
            assert got[later].startswith(texts[later][:80]) and got[later].endswith(texts[later][-80:])
        assert got[at + 180] == texts[at + 180] and got[at + 181] == ""


def test_words_are_counted_with_and_without_spaces():
    for text, n in (("", 0), ("two words", 2), ("漢字漢字", 2), ("漢字 and words", 3), ("x" * 240, 20), ("Straßenbahnhaltestelle", 1)):
        assert chunk_dedup.count_words(text) == n
