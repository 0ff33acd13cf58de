"""Token ids and decoded bytes against the reference encoder, over odd and plain texts."""

import base64
import os
import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F

from lotledger.llm import bpe, pieces

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [
    None, "", " ", "a", "it's we'll  they've 'd", "word word wordlikeoronast wordlikeoronast", "\n\n \t x  ", "漢字かな交じり文 🙂🙂 éñ",
    "!!!!????!!!! 12345678901234567890", "ab" * 200, "\x00\x01", "<|endoftext|>",
]


def test_ids_and_decoded_bytes_equal_the_reference_encoder(spark):
    ranks = bpe.read_ranks(spark, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")
    encoder = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    rows = bpe.with_ids(docs, ranks).select("doc_id", "ids", bpe.decoded(F.col("ids"), ranks).alias("bytes"),
                                             bpe.packed(F.col("ids"), ranks).alias("packed")).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert row.ids == encoder.encode_ordinary(text)
        assert bytes(row.bytes) == text.encode() and bytes(row.packed) == np.array(row.ids, "<u4").tobytes()


def test_long_words_and_many_different_pieces(monkeypatch):
    ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken", "rb"))}
    encoder = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    r = random.Random(8)
    word = "".join(r.choices("etaoinshré漢", k=300_000))
    assert bpe.merged_with_heap(word.encode(), ranks) == encoder.encode_ordinary(word)
    assert [bpe.merged_with_heap(w, ranks) for w in (b"a", b"zq", b"aaaaaaa")] == [encoder.encode_ordinary(w) for w in ("a", "zq", "aaaaaaa")]
    monkeypatch.setattr(pieces, "_powers", pieces._powers.__wrapped__)
    monkeypatch.setattr(pieces, "CHUNK", 1000)
    text = " ".join(f"{r.getrandbits(40):x}" for _ in range(3000)) + "  \n x" + "ab" * 600 + " end"
    table, texts = pieces.PieceTable(4), ["", text, "", "one two", text[:5000], ""]
    table.add(*(np.array(x) for x in ([k for _, _, _, keys, _ in pieces.split([" end"]) for k in keys], [1], encoder.encode_ordinary(" end"))))
    runs, rare = (x.to_pylist() for x in bpe._look_up(texts, table, ranks))
    for own, names, whole in zip(runs, rare, texts):
        ids = own[0] + [i for name, run in zip(names, own[1:], strict=True) for i in encoder.encode_ordinary(name) + run]
        assert ids == encoder.encode_ordinary(whole)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.with_ids(docs, {bytes([i]): i for i in range(256)}).count() == 0


def test_a_task_counts_the_pieces_of_a_few_texts_at_a_time(spark, monkeypatch):
    """The texts of a whole batch as strings would take much of a worker's memory."""
    taken = []
    monkeypatch.setattr(bpe, "split", lambda texts: taken.append(len(texts)) or pieces.split(texts))
    docs = SimpleNamespace(select=lambda *_: SimpleNamespace(mapInArrow=lambda run, _: run))
    found = list(bpe._count_pieces(docs)(iter([pa.RecordBatch.from_pydict({"text": ["a b", None] * 1000})])))
    assert max(taken) <= pieces.ROWS_AT_A_TIME and sum(taken) == 2000
    assert [tuple(r.values()) for b in found for r in b.to_pylist()] == [("a", 1000), (" b", 1000)]
