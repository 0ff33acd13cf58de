"""Pieces against the split pattern itself."""

import random

import numpy as np
import pyarrow as pa
import regex

from lotledger.llm.pieces import ROWS_AT_A_TIME, PieceTable, slices, split

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def test_equals_the_pattern():
    r = random.Random(1)
    texts = ["".join(r.choice(" \n\t's'treveml'd''12aé!-  ") for _ in range(r.randint(0, 40))) for _ in range(5000)]
    got = [[] for _ in texts]
    for text, starts, ends, _, owner in split(texts):
        for a, b, i in zip(starts, ends, owner):
            got[i].append(text[a:b])
    assert got == [regex.findall(PATTERN, t) for t in texts]


def test_a_growing_table_seldom_copies_what_it_holds():
    table, rooms = PieceTable(1 << 12), set()
    for at in range(0, 4000, 10):
        table.add(np.arange(at, at + 10, dtype=np.uint64), np.full(10, 2), np.arange(2 * at, 2 * at + 20))
        rooms.add(table.keys.ctypes.data)
    ids, sizes = table.ids_of(table.find(np.array([3999, 0, 1234], np.uint64)))
    assert ids.tolist() == [7998, 7999, 0, 1, 2468, 2469] and sizes.tolist() == [2, 2, 2]
    assert len(rooms) < 15


def test_slices_hold_few_rows_and_all_of_them():
    batches = [pa.RecordBatch.from_pydict({"n": list(range(n))}) for n in (0, 3, 2 * ROWS_AT_A_TIME + 1)]
    found = list(slices(batches))
    assert max(map(len, found)) == ROWS_AT_A_TIME
    assert [n for b in found for n in b.column(0).to_pylist()] == [n for b in batches for n in b.column(0).to_pylist()]
