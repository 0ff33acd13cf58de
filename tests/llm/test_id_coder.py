"""Blocks of token ids come back exactly, and damage is noticed."""

import numpy as np
import pytest

from lotledger.llm.id_coder import decode_block, encode_block


def test_round_trip():
    r = np.random.default_rng(1)
    for ids in ([], [0], [5] * 3000, r.integers(0, 50000, 5000), np.minimum(r.zipf(1.2, 60000), 50000), [262143, 0, 1] * 500):
        assert (decode_block(encode_block(np.asarray(ids, np.int64))) == np.asarray(ids)).all()
    assert len(encode_block(np.tile(r.integers(0, 50000, 3000), 40))) < 20000


def test_damage_is_noticed():
    data = bytearray(encode_block(np.arange(2000)))
    data[-2000] ^= 1
    with pytest.raises(ValueError):
        decode_block(bytes(data))
