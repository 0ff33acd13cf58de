"""Token files against the tokenizer itself: order, starts and checksums, with odd texts and an empty table."""

import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lotledger.llm import token_files


def test_files_hold_every_document_in_order(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 3000)
    r = random.Random(11)
    word = lambda: "".join(r.choice("aeioulnrst") for _ in range(r.randint(1, 9)))
    odd = [None, "", " ", "\n\n a\n", "it's 12,5 \t\r\n x", "<|endoftext|>", "a\x85b\xa0c\u3000d \u2028 e", "\x1c\x1d x", "🙂 漢字!? ßé", "x" * 3000]
    texts = odd + [r.choice([" ", "\n", "  "]).join(word() for _ in range(r.randint(1, 300))) for _ in range(60)]
    rows = [(7 * i % 101, t, "kept") for i, t in enumerate(texts)]
    file = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    path = token_files.write_token_files(spark.createDataFrame(rows + [(200, "twice", ""), (200, "twice", "")], "doc_id long, text string, ids string"), file, folder=scratch_dir)
    found = token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("crc")).orderBy("start").collect()
    tokenizer, want, start = Tokenizer.from_file(file), [], 0
    tokenizer.encode_special_tokens = True
    for i, text, _ in [*sorted(rows), (200, "twice", ""), (200, "twice", "")]:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert list(map(tuple, found)) == want


def test_empty_table(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = token_files.write_token_files(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", folder=scratch_dir)
    assert token_files.read_token_files(spark, path).count() == 0
