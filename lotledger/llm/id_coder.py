"""An adaptive context-mixing range coder for token ids.

Three models predict the next id: the last id seen after the two before it (order 2),
after the one before it (order 1), and how often each id came so far (order 0). Their
predictions are mixed by how often they were right lately, and the mix drives an arithmetic
coder. A block starts from fresh models, so it can be read alone, and carries a checksum.

A block's ids are dealt to lanes that are coded side by side with shared models, so
that every step is an array operation.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

_HEAD = struct.Struct("<4sIIII")  # magic, ids, lanes, bits of an id, crc32 of the ids
_MAGIC = b"IDS1"
_U32, _LOW = np.uint64(32), np.uint64(0xFFFFFFFF)
_SHARES = 32  # the mix gives order 0 one to this many shares
_NEXT_LEVEL = np.array([0, 0, 1, 1, 2, 2, 3, 3, 1, 2, 3, 4, 5, 6, 7, 7], np.int8)  # how sure a guess is after it was wrong or, from 8 on, right


class _Models:
    """What both sides of the coder know before each step."""

    def __init__(self, bits: int, lanes: int) -> None:
        self.size = 1 << bits
        self.count = np.zeros(self.size, np.int64)
        self.one, self.two = np.zeros(self.size, np.int32), np.zeros(1 << 18, np.int32)
        self.sure_one, self.sure_two = np.zeros(self.size, np.int8), np.zeros(1 << 18, np.int8)
        self.hits, self.tries = np.ones((2, 8), np.int64), np.full((2, 8), 8, np.int64)
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.steps, self.new = 0, [np.zeros(0, np.int64)]
        self._count_again()

    def _count_again(self) -> None:
        """Order-0 shares of all ids: one each, the rest by count; together twice the number of ids."""
        self.count += np.bincount(np.concatenate(self.new), minlength=self.size)
        self.new = []
        share = 1 + self.count * self.size // max(1, int(self.count.sum()))
        share[int(self.count.argmax())] += 2 * self.size - int(share.sum())
        self.share = share
        self.below = np.cumsum(share) - share
        self.owner = np.repeat(np.arange(self.size), share)

    def predict(self) -> None:
        """The two predicted ids of each lane and the weights of the three models, which depend only on how sure these are."""
        self.key = (self.before * 40503 ^ self.last) & ((1 << 18) - 1)
        self.guess_one, self.guess_two = self.one[self.last], self.two[self.key]
        self.level_one, self.level_two = self.sure_one[self.last], self.sure_two[self.key]
        right = self.hits * 256 // self.tries
        two = right[1]
        one = (256 - two) * right[0][:, None] >> 8
        zero = np.clip((256 - one - two) * _SHARES >> 8, 1, _SHARES)
        rest = (_SHARES - zero) * (2 * self.size)
        mass_two = rest * two // (one + two + 1)
        self.levels = self.level_one * np.int64(8) + self.level_two
        self.zero, self.mass_two, self.mass_one = (x.ravel()[self.levels] for x in (zero, mass_two, rest - mass_two))

    def span(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the share of each lane's id starts in the mix, and how wide it is."""
        start = self.below[ids] * self.zero + self.mass_one * (ids > self.guess_one) + self.mass_two * (ids > self.guess_two)
        width = self.share[ids] * self.zero + self.mass_one * (ids == self.guess_one) + self.mass_two * (ids == self.guess_two)
        return start, width

    def id_at(self, place: np.ndarray) -> np.ndarray:
        """The id whose share covers each place; the inverse of :meth:`span`."""
        inside, rest = [], place
        for guess, mass in ((self.guess_one, self.mass_one), (self.guess_two, self.mass_two)):
            start, width = self.span(guess)
            past = place >= start + width
            inside.append((place >= start) & ~past)
            rest = rest - mass * past
        found = self.owner[np.minimum(rest // self.zero, len(self.owner) - 1)]
        return np.where(inside[1], self.guess_two, np.where(inside[0], self.guess_one, found))

    def learn(self, ids: np.ndarray) -> None:
        good_one, good_two = ids == self.guess_one, ids == self.guess_two
        seen = np.bincount(self.levels * 4 + 2 * good_one + good_two, minlength=256).reshape(8, 8, 2, 2)
        self.hits[1] += seen[..., 1].sum((0, 2))
        self.tries[1] += seen.sum((0, 2, 3))
        self.hits[0] += seen[:, :, 1, 0].sum(1)
        self.tries[0] += seen[..., 0].sum((1, 2))
        for table, sure, key, guess, level, good in (
            (self.one, self.sure_one, self.last, self.guess_one, self.level_one, good_one),
            (self.two, self.sure_two, self.key, self.guess_two, self.level_two, good_two),
        ):
            table[key] = np.where(level > 0, guess, ids)
            sure[key] = _NEXT_LEVEL[level + np.int8(8) * good]
        self.before, self.last = self.last, ids
        self.new.append(ids)
        self.steps += 1
        if self.steps % 16 == 0 or self.steps & (self.steps - 1) == 0:
            self._count_again()


def _narrow(low: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lanes whose interval got small enough to settle 32 bits, and all intervals cut so that those bits are the same."""
    small = np.flatnonzero(width <= _LOW)
    at, size = low[small], width[small]
    crosses = (at ^ (at + size - np.uint64(1))) >> _U32 != 0
    width[small] = np.where(crosses, (_LOW - (at & _LOW)) + np.uint64(1), size)
    return small, width


def encode_block(ids: np.ndarray) -> bytes:
    """One block of ids (each below 2 ** 18) as bytes."""
    ids = np.asarray(ids, np.int64)
    lanes = max(1, min(4096, len(ids) // 256))
    bits = max(8, int(ids.max(initial=0)).bit_length())
    if bits > 18:
        raise ValueError("ids must be below 262144")
    steps = -(-len(ids) // lanes)
    table = np.zeros((lanes, steps), np.int64)
    table.ravel()[:len(ids)] = ids
    models, shift = _Models(bits, lanes), np.uint64(bits + 6)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, np.uint64(0xFFFFFFFFFFFFFFFF))
    owners, words = [], []
    for step in table.T.copy():
        models.predict()
        start, share = models.span(step)
        unit = width >> shift
        low += unit * start.astype(np.uint64)
        small, width = _narrow(low, unit * share.astype(np.uint64))
        owners.append(small)
        words.append(low[small] >> _U32)
        low[small] <<= _U32
        width[small] <<= _U32
        models.learn(step)
    owners.append(np.arange(lanes))
    words.append((low + _LOW) >> _U32)
    owner = np.concatenate(owners)
    coded = np.concatenate(words)[np.argsort(owner, kind="stable")].astype("<u4")
    head = _HEAD.pack(_MAGIC, len(ids), lanes, bits, zlib.crc32(ids.astype("<u4").tobytes()))
    return head + np.bincount(owner, minlength=lanes).astype("<u4").tobytes() + coded.tobytes()


def decode_block(data: bytes) -> np.ndarray:
    """The ids of a block as unsigned 32-bit integers; raises ``ValueError`` if it is damaged."""
    magic, count, lanes, bits, check = _HEAD.unpack_from(data)
    if magic != _MAGIC:
        raise ValueError("not a block of token ids")
    sizes = np.frombuffer(data, "<u4", lanes, _HEAD.size).astype(np.int64)
    words = np.r_[np.frombuffer(data, "<u4", -1, _HEAD.size + 4 * lanes), 0].astype(np.uint64)
    place, end = np.cumsum(sizes) - sizes, np.cumsum(sizes)

    def next_word(lane: np.ndarray) -> np.ndarray:
        at = place[lane]
        place[lane] += 1
        return np.where(at < end[lane], words[np.minimum(at, len(words) - 1)], np.uint64(0))

    every, steps = np.arange(lanes), -(-count // lanes)
    table = np.zeros((steps, lanes), np.int64)
    models, shift = _Models(bits, lanes), np.uint64(bits + 6)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, np.uint64(0xFFFFFFFFFFFFFFFF))
    code = next_word(every) << _U32
    code |= next_word(every)
    for step in range(steps):
        models.predict()
        unit = width >> shift
        ids = models.id_at(((code - low) // unit).astype(np.int64))
        start, share = models.span(ids)
        low += unit * start.astype(np.uint64)
        small, width = _narrow(low, unit * share.astype(np.uint64))
        code[small] = code[small] << _U32 | next_word(small)
        low[small] <<= _U32
        width[small] <<= _U32
        models.learn(ids)
        table[step] = ids
    ids = table.T.ravel()[:count].astype("<u4")
    if zlib.crc32(ids.tobytes()) != check:
        raise ValueError("a block of token ids does not match its checksum")
    return ids
