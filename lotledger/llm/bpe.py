"""Byte-level BPE encoding and decoding with a literal rank map.

Pieces of text are merged by Spark's higher-order functions: a fold over a piece's
bytes joins, again and again, the neighbours whose concatenation has the lowest rank.
Each different piece that occurs often is merged once for the whole corpus; the rare ones
are merged where they stand. The fold passes over a piece for every merge, so pieces of more than
``LONGEST_FOLDED`` bytes, mostly encoded data, are merged with a heap. Decoding concatenates the bytes
of the ids.

When decoding, a byte is the character with the same number (ISO-8859-1), since Spark joins
strings but not lists of binary values.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.ordering import freeze
from lotledger.llm.pieces import PieceTable, slices, split

_SLOTS = 1 << 18  # of the rank map; four times the ranks or more
_RANK_BITS = 17
_NONE = (1 << 31) - 1  # the rank of a pair that is no token
COMMON_PIECES = 3 << 19  # pieces merged once for all; they take about 120 MB of each worker
LONGEST_COMMON = 64  # bytes
LONGEST_FOLDED = 400  # bytes


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """A rank file: a line with base64 bytes and their rank for each token."""
    return {base64.b64decode(a): int(b) for a, b in (r.value.split() for r in spark.read.text(path).collect() if r.value)}


def _rank_map(ranks: dict[bytes, int]) -> Column:
    """A literal hash map from tokens to ranks: each slot holds the upper bits of a token's XXH64, then its rank.

    Spark searches its own maps from end to end. Here a token stands in one of two slots that its hash names; where the
    first is empty, there is no such token.
    """
    if max(ranks.values()) >> _RANK_BITS:
        raise ValueError("a rank is too large for the map")
    hashes, values = [0] * _SLOTS, [-1] * _SLOTS
    for token, value in ranks.items():
        code = xxhash.xxh64_intdigest(token, 42)
        slot = code % _SLOTS
        for _ in range(1000):  # a token that finds its slot taken sends the other to that one's second slot
            code, hashes[slot] = hashes[slot], code
            value, values[slot] = values[slot], value
            if value < 0:
                break
            slot = (code >> 32) % _SLOTS if slot == code % _SLOTS else code % _SLOTS
        else:
            raise ValueError("more ranks than the map can hold")
    slots = [0 if v < 0 else h >> _RANK_BITS << _RANK_BITS | v for h, v in zip(hashes, values)]
    return F.from_json(F.lit(json.dumps([s - (1 << 64) if s >> 63 else s for s in slots])), "array<bigint>")


def merged(piece: Column, ranks: dict[bytes, int]) -> Column:
    """The ids of one piece (binary): the fold of ranked merges."""
    return _let(_rank_map(ranks), lambda table: _let(piece, lambda own: _merged(own, table)))


def _merged(piece: Column, table: Column) -> Column:
    """The fold's state is a long for each token: the rank of its pair with the next token, then where it starts.

    So the least number names the leftmost pair of lowest rank. The last number stands for the end of the piece.
    """
    def number(value: int) -> Column:
        return F.lit(value).cast("long")

    def look(code: Column, slot: Column, second: Column | None = None) -> Column:
        """The rank in the slot that the lowest bits of ``slot`` name, if it is that of ``code``; else ``second``."""
        def read(held: Column) -> Column:
            own = F.when(F.shiftrightunsigned(held.bitwiseXOR(code), _RANK_BITS) == number(0),
                         held.bitwiseAND(number((1 << _RANK_BITS) - 1)))
            return own if second is None else own.when(held != number(0), second)
        return _let(F.get(table, slot.bitwiseAND(number(_SLOTS - 1)).cast("int")), read)

    def rank(first: Column, end: Column) -> Column:
        """The rank of the bytes from ``first`` up to ``end``; null if they are no token."""
        return _let(F.xxhash64(F.substring(piece, first, end - first)),
                    lambda code: look(code, code, look(code, F.shiftright(code, 32))))

    def start(token: Column) -> Column:
        return token.bitwiseAND(number((1 << 32) - 1)).cast("int")

    def token(first: Column, end: Column) -> Column:
        """The state of the token at ``first`` whose pair ends before ``end`` (null: it has no pair)."""
        pair = F.when(end.isNotNull(), rank(first, end))
        return F.shiftleft(F.coalesce(pair, number(_NONE)), 32) + first

    def step(tokens: Column, _: Column) -> Column:
        def join(i: Column, before: Column) -> Column:
            """Token ``i`` takes in the next one, so its own pair and the one before it change."""
            changed = F.transform(tokens, lambda t, j: F.when(j == i, token(start(t), start(F.get(tokens, i + 3)))).when(
                j == before, token(start(t), start(F.get(tokens, i + 2)))).otherwise(t))
            return F.when(F.get(tokens, i) < (_NONE << 32), F.array_remove(changed, F.get(tokens, i + 1))).otherwise(tokens)

        return _let(F.array_position(tokens, F.array_min(tokens)).cast("int") - 1, lambda i: _let(i - 1, lambda before: join(i, before)))

    size = F.length(piece)
    tokens = F.transform(F.sequence(F.lit(1), size + 1), lambda i: token(i, F.when(i < size, i + 2)))
    folded = F.aggregate(F.sequence(F.lit(2), F.greatest(size, F.lit(2))), tokens, step, lambda done: F.transform(
        F.slice(done, 1, F.size(done) - 1), lambda t, i: rank(start(t), start(F.get(done, i + 1))).cast("int")))
    return _let(rank(F.lit(1), size + 1), lambda whole: F.when(whole.isNotNull(), F.array(whole.cast("int"))).otherwise(folded))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once: the end of a fold over nothing."""
    return F.aggregate(F.array().cast("array<int>"), value, lambda kept, _: kept, use)


def _as_bytes(text: Column) -> Column:
    return F.encode(text, "UTF-8")


def _count_pieces(docs: DataFrame) -> DataFrame:
    """``piece`` and ``n``: how often each occurs, in one or more rows for a piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, names, counts = PieceTable(1 << 18), [], np.zeros(1 << 19, np.int64)

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(counts[:len(names)])], ["piece", "n"])

        for part in slices(batches):
            for text, starts, ends, keys, _ in split([t or "" for t in part.column(0).to_pylist()]):
                new = table.find(keys) < 0
                fresh, at = np.unique(keys[new], return_index=True)
                if len(names) + len(fresh) > table.limit:
                    yield rows()
                    table.clear()
                    names, counts = [], np.zeros(2 * max(table.limit, len(keys)), np.int64)
                    fresh, at = np.unique(keys, return_index=True)
                    new = np.ones(len(keys), bool)
                at = np.flatnonzero(new)[at]
                table.add(fresh, np.zeros(len(fresh), np.int64), np.zeros(0, np.int32))
                names += [text[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())]
                np.add.at(counts, table.find(keys), 1)
        yield rows()

    return docs.select(F.col("text").cast("string")).mapInArrow(run, "piece string, n long")


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each piece in its place, so that the strings need not leave the tasks."""
    for batch in batches:
        keys = [keys for *_, keys, _ in split(batch.column(0).to_pylist())]
        keys = np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys), batch.column(1)], ["key", "ids"])


def _common_pieces(docs: DataFrame, ranks: dict[bytes, int], most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent pieces, at most ``most`` of up to ``LONGEST_COMMON`` bytes each.

    Returns their hashes, how many ids each has (a byte suffices) and all ids end to end.
    """
    counts = freeze(_count_pieces(docs).groupBy("piece").agg(F.sum("n").alias("n")).where(
        (F.col("n") > 1) & (F.octet_length("piece") <= LONGEST_COMMON)))
    level, total = 0, 0  # a piece belongs to the level of its count's power of two
    for row in counts.groupBy(F.length(F.bin("n")).alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > most:
            level = row.level
            break
    common = counts.where(F.length(F.bin("n")) > level).select("piece").repartition(F.xxhash64("piece"))
    found = common.select("piece", merged(_as_bytes(F.col("piece")), ranks).alias("ids")).mapInArrow(
        _with_keys, "key long, ids array<int>").toArrow()
    ids = found.column("ids")
    sizes = [np.diff(np.asarray(c.offsets)).astype(np.uint8) for c in ids.chunks]
    return (found.column("key").to_numpy().view(np.uint64), np.concatenate([np.zeros(0, np.uint8), *sizes]),
            np.concatenate([np.zeros(0, np.int32), *(np.asarray(c.flatten()) for c in ids.chunks)]))


def merged_with_heap(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of a long piece: the same merges in the same order, in time that hardly outgrows its length."""
    ends = list(range(1, len(piece) + 1))  # of the token that starts at each place; 0 once it has gone into another
    before = list(range(-1, len(piece)))  # where the previous token starts
    pairs = [(ranks[piece[i:i + 2]], i, i + 2) for i in range(len(piece) - 1) if piece[i:i + 2] in ranks]
    heapify(pairs)

    def offer(i: int) -> None:
        if i >= 0 and ends[i] < len(piece):
            end = ends[ends[i]]
            rank = ranks.get(piece[i:end])
            if rank is not None:
                heappush(pairs, (rank, i, end))

    while pairs:
        _, i, end = heappop(pairs)
        if not ends[i] or ends[i] >= end or ends[ends[i]] != end:
            continue  # one of the two has changed since
        ends[ends[i]], ends[i] = 0, end
        before[end] = i
        offer(i)
        offer(before[i])
    ids, i = [], 0
    while i < len(piece):
        ids.append(ranks[piece[i:ends[i]]])
        i = ends[i]
    return ids


def _look_up(texts: list[str], table: PieceTable, ranks: dict[bytes, int]) -> tuple[pa.Array, pa.Array]:
    """For each text the ids of its known pieces, in runs between the rare ones, and the rare pieces."""
    ids, sizes, cuts, owners, rare = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64), [], [], []
    total = 0
    for text, starts, ends, keys, owner in split(texts):
        entry = table.find(keys)
        known, unknown = entry >= 0, np.flatnonzero(entry < 0)
        n_ids = np.zeros(len(keys), np.int64)
        found, n_ids[known] = table.ids_of(entry[known])
        names = [text[a:b] for a, b in zip(starts[unknown].tolist(), ends[unknown].tolist())]
        long = {k: merged_with_heap(name.encode(), ranks) for k, name in zip(unknown.tolist(), names)
                if 4 * len(name) > LONGEST_FOLDED and len(name.encode()) > LONGEST_FOLDED}
        if long:
            n_ids[list(long)] = [len(own) for own in long.values()]
            first, own_ids = np.cumsum(n_ids) - n_ids, np.empty(int(n_ids.sum()), np.int32)
            own_ids[np.repeat(known, n_ids)] = found
            for k, own in long.items():
                own_ids[first[k]:first[k] + len(own)] = own
            found, names = own_ids, [name for k, name in zip(unknown.tolist(), names) if k not in long]
            unknown = unknown[~np.isin(unknown, list(long))]
        ids.append(found)
        cuts.append(total + np.cumsum(n_ids)[unknown])
        owners.append(owner[unknown])
        rare += names
        sizes += np.bincount(owner, n_ids, len(texts)).astype(np.int64)
        total += len(found)
    cuts, owners = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (cuts, owners))
    # A run starts with each text and after each rare piece.
    order = np.argsort(np.r_[2 * np.arange(len(texts)), 2 * owners + 1], kind="stable")
    runs = np.r_[np.r_[np.cumsum(sizes) - sizes, cuts][order], total].astype(np.int32)
    pieces = np.r_[0, np.cumsum(np.bincount(owners, minlength=len(texts)))].astype(np.int32)
    inner = pa.ListArray.from_arrays(pa.array(runs), pa.array(np.concatenate(ids)))
    return (pa.ListArray.from_arrays(pa.array(pieces + np.arange(len(texts) + 1, dtype=np.int32)), inner),
            pa.ListArray.from_arrays(pa.array(pieces), pa.array(rare, pa.string())))


def with_ids(docs: DataFrame, ranks: dict[bytes, int], common_pieces: int = COMMON_PIECES) -> DataFrame:
    """``docs`` with ``ids`` (array of int). A null text counts as empty and has no ids. A column of this name is replaced.

    Long texts are handled in parts, and repeated rows each on their own. Fewer ``common_pieces`` take less memory of the
    driver and the workers and more time.
    """
    known, sizes, ids = _common_pieces(docs, ranks, common_pieces)
    docs = docs.drop("ids")
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PieceTable(1 << max(10, len(known).bit_length()))
        table.add(known, sizes.astype(np.int64), ids)
        for part in slices(batches):
            found = _look_up([t or "" for t in part.column(place).to_pylist()], table, ranks)
            yield pa.RecordBatch.from_arrays([*part.columns, *found], [*part.schema.names, "_runs", "_rare"])

    kinds = docs.withColumns({"_runs": F.array(F.array(F.lit(0))), "_rare": F.array(F.lit(""))}).schema
    rare = F.concat(F.transform("_rare", lambda p: merged(_as_bytes(p), ranks)), F.array(F.array().cast("array<int>")))
    found = docs.mapInArrow(run, kinds).withColumn("ids", F.flatten(F.zip_with("_runs", rare, lambda a, b: F.concat(a, b))))
    return found.drop("_runs", "_rare")


def packed(ids: Column, ranks: dict[bytes, int]) -> Column:
    """An array of ids as little-endian unsigned 32-bit integers end to end."""
    return F.unhex(_joined(ids, [i.to_bytes(4, "little").hex() for i in range(max(ranks.values()) + 1)]))


def _joined(ids: Column, names: list[str]) -> Column:
    """The names that the ids stand for as one string."""
    return _let(F.from_json(F.lit(json.dumps(names)), "array<string>"), lambda table: F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""))


def decoded(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that an array of ids stands for, as binary."""
    pieces = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token.decode("latin-1")
    return F.encode(_joined(ids, pieces), "ISO-8859-1")
