"""Splitting text into the pieces that byte-level BPE merges within, many texts at a time.

The pieces are those of the split pattern that these vocabularies share: English
contractions, runs of letters, of digits or of other marks with at most one space
before them, and white space. Pieces repeat a lot, so callers encode each different
piece once and look up the rest in a :class:`PieceTable`.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

ROWS_AT_A_TIME = 500
CHUNK = 1 << 18  # characters handled at a time
_BASE = np.uint64(0x9E3779B97F4A7C15)
_OTHER, _LETTER, _DIGIT, _SPACE = range(4)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows a few at a time, so that a task never holds the texts of a whole batch as strings."""
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_A_TIME):
            yield batch.slice(at, ROWS_AT_A_TIME)


@functools.cache
def _kinds() -> np.ndarray:
    """The kind of every code point."""
    groups = np.frombuffer("".join(map(unicodedata.category, map(chr, range(0x110000)))).encode(), np.uint8)[::2]
    kinds = np.where(groups == ord("L"), _LETTER, np.where(groups == ord("N"), _DIGIT, _OTHER)).astype(np.uint8)
    kinds[[*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = _SPACE
    return kinds


@functools.cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2 ** 64."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    ones = np.ones(2 * CHUNK + 2, np.uint64)
    up, down = ones.copy(), ones
    up[1:], down[1:] = _BASE, inverse
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def piece_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """True where a piece starts; ``points`` are code points, ``first`` is true where a text starts."""
    kind = _kinds()[points]
    space = kind == _SPACE
    start = first.copy()
    start[1:] |= kind[1:] != kind[:-1]
    last = space[:-1] & ~space[1:] & ~first[1:]  # white space right before a word stands apart from earlier white space
    start[:-1] |= last
    start[1:] &= ~(last & (points[:-1] == 32))  # and a plain space belongs to the word
    at = np.flatnonzero((points == 39) & start)
    if len(at):
        more = np.r_[points, 0, 0, 0]
        new = np.r_[first, True, True, True]
        one, two = more[at + 1], more[at + 2]
        near = ~new[at + 1]
        short = near & np.isin(one, [ord(c) for c in "stmd"])
        long = near & ~new[at + 2] & (((two == ord("e")) & np.isin(one, [ord("r"), ord("v")]))
                                      | ((one == ord("l")) & (two == ord("l"))))
        start[at[short | long] + 1] = False
        for end in (at[short] + 2, at[long] + 3):
            start[end[end < len(start)]] = True
    return start


def _spans(text: str) -> Iterator[str]:
    """A text in parts of about a chunk; a space after a word always starts a piece, so it is cut there."""
    at = 0
    while len(text) - at > CHUNK:
        cut = text.find(" ", at + CHUNK)
        while cut > 0 and text[cut - 1].isspace():
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[at:cut]
        at = cut
    yield text[at:]


def split(texts: list[str]) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Chunks of the texts: their joined string, where pieces start and end, a hash of each piece, and its text's number."""
    held, owner, size = [], [], 0
    for i, text in enumerate(texts):
        for span in _spans(text):
            if size and size + len(span) > CHUNK:
                yield _split_chunk(held, owner)
                held, owner, size = [], [], 0
            if span:
                held.append(span)
                owner.append(i)
                size += len(span)
    if size:
        yield _split_chunk(held, owner)


def _split_chunk(spans: list[str], owner: list[int]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    joined, sizes = "".join(spans), np.array([len(s) for s in spans])
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    first = np.zeros(len(points), bool)
    first[np.cumsum(sizes) - sizes] = True
    starts = np.flatnonzero(piece_starts(points, first))
    return joined, starts, np.r_[starts[1:], len(points)], _hashes(points, starts), np.repeat(owner, sizes)[starts]


def _hashes(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each piece and its length; a long text is hashed span by span."""
    up, down = _powers()
    span = np.arange(len(points)) % (2 * CHUNK) if len(points) > 2 * CHUNK else np.arange(len(points))
    terms = (points.astype(np.uint64) + np.uint64(1)) * up[span]
    if len(points) > 2 * CHUNK:
        lengths = np.diff(np.r_[starts, len(points)])
        terms *= down[np.repeat(span[starts], lengths)]
        return np.add.reduceat(terms, starts) ^ lengths.astype(np.uint64)
    return np.add.reduceat(terms, starts) * down[starts] ^ np.diff(np.r_[starts, len(points)]).astype(np.uint64)


class PieceTable:
    """Token ids of known pieces by their hash. ``limit`` bounds how many it holds; beyond it, it starts anew.

    It only grows for more new pieces at a time than that.
    """

    def __init__(self, limit: int = 1 << 20) -> None:
        self.limit = limit
        self.clear()

    def clear(self) -> None:
        self.slots = np.zeros(4 * self.limit, np.int32)  # entry number plus one
        self.keys = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Entry of each key, -1 for unknown ones."""
        mask = np.uint64(len(self.slots) - 1)
        out = np.full(len(keys), -1, np.int64)
        left, place = np.arange(len(keys)), _spread(keys) & mask
        while len(left) and len(self.keys):
            entry = self.slots[place] - 1
            same = (entry >= 0) & (self.keys[entry] == keys[left])
            out[left[same]] = entry[same]
            on = (entry >= 0) & ~same
            left, place = left[on], (place[on] + np.uint64(1)) & mask
        return out

    def add(self, keys: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        """Store new, different keys with ``sizes`` ids each, laid end to end in ``ids``."""
        if len(self.keys) + len(keys) > self.limit:
            while len(keys) > self.limit:
                self.limit *= 2
            self.clear()
        number = len(self.keys) + np.arange(len(keys))
        self.first = _extended(self.first, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes, self.ids, self.keys = _extended(self.sizes, sizes), _extended(self.ids, ids), _extended(self.keys, keys)
        mask = np.uint64(len(self.slots) - 1)
        place = _spread(keys) & mask
        while len(number):
            free = self.slots[place] == 0
            self.slots[place[free]] = number[free] + 1
            on = self.slots[place] != number + 1  # taken before, or by another new key
            number, place = number[on], (place[on] + np.uint64(1)) & mask

    def ids_of(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these entries end to end, and how many each has."""
        sizes = self.sizes[entries]
        shift = np.repeat(self.first[entries] - (np.cumsum(sizes) - sizes), sizes)
        return self.ids[shift + np.arange(len(shift))], sizes


def _spread(keys: np.ndarray) -> np.ndarray:
    return (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(20)


def _extended(held: np.ndarray, more: np.ndarray) -> np.ndarray:
    """``held`` with ``more`` at its end. There is room behind it, so that growing step by step seldom copies it."""
    size, room = len(held) + len(more), held if held.base is None else held.base
    if len(room) < size:
        room = np.empty(2 * size, held.dtype)
        room[:len(held)] = held
    room[len(held):size] = more
    return room[:size]
