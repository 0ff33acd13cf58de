"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint has one bit per position of a 64-bit hash, set when more than half
of the text's word shingles have that bit set. Texts whose fingerprints differ in
few bits are near duplicates.

The index finds all such pairs without comparing every pair. Its upper nodes are
masked bit patterns: the bits are cut into ``max_bits + 1`` blocks, and two close
fingerprints agree on at least one whole block, so they meet in a node that holds
that block's pattern. A node with more than ``NODE_ROWS`` fingerprints is cut
again on its free bits. With f free bits it holds at most 2**f of them, so the
cuts end. Inside a node, fingerprints are sorted by Gray rank, which puts codes
that differ in few bits side by side; runs of neighbours form inner nodes that
keep the bits on which all agree. A search skips a whole run as soon as the
differences on those bits exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.ordering import freeze
from lotledger.llm.components import connected_components, merge_labels

NODE_ROWS = 4096
_FAN = 8  # children of an inner node
_PAIRS = 1 << 20  # candidate pairs held at a time


def fingerprint(text: str | None, words_per_shingle: int = 3, seed: int = 42) -> int:
    """The unsigned 64-bit SimHash of a text; 0 for a null text or one without words.

    A-Z are lower-cased and words end at ASCII white space. Repeated shingles
    count each time; a text shorter than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - words_per_shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, 1 << 16):
        part = range(start, min(total, start + (1 << 16)))
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i:i + words_per_shingle]), seed) for i in part), ">u8", len(part)
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def with_fingerprints(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``code``: the fingerprint's 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [fingerprint(t.as_py(), words_per_shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(codes, np.uint64).view(np.int64))], ["doc_id", "code"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, code long"
    )


def _blocks(free: int, parts: int) -> list[int]:
    """Split the set bits of ``free`` into ``parts`` masks of about equal size."""
    bits = [i for i in range(64) if free >> i & 1]
    return [sum(1 << int(i) for i in part) for part in np.array_split(bits, parts)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def close_codes(codes: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``code`` values differing in at most ``max_bits`` bits.

    Returns enough links to connect each node's close codes, not every pair.
    """
    found = None
    level = [((1 << 64) - 1, freeze(codes.select("code", F.lit("").alias("path")).where("code is not null").distinct()))]
    while level:
        free, rows = level.pop()
        blocks = _blocks(free, max_bits + 1)
        patterns = [
            F.struct(
                F.lit(i).alias("cut"),
                F.concat("path", F.lit(f"/{i}:"), F.hex(F.col("code").bitwiseAND(F.lit(_signed(mask))))).alias("path"),
            )
            for i, mask in enumerate(blocks)
        ]
        nodes = rows.select("code", F.explode(F.array(*patterns)).alias("node")).select("code", "node.*")
        sizes = freeze(nodes.groupBy("path", "cut").count().where("count > 1"))
        small = sizes.where(F.col("count") <= NODE_ROWS).select("path")
        links = _links_in_nodes(nodes.join(small, "path"), max_bits)
        found = links if found is None else found.union(links)
        large = sizes.where(F.col("count") > NODE_ROWS)
        for row in large.select("cut").distinct().collect():  # at most max_bits + 1 rows
            heavy = nodes.join(large.where(F.col("cut") == row.cut).select("path"), "path", "left_semi")
            level.append((free & ~blocks[row.cut], freeze(heavy.select("code", "path"))))
    return found


def _links_in_nodes(nodes: DataFrame, max_bits: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < 4 * NODE_ROWS:
                continue
            table = pa.Table.from_batches(held)
            cut = pc.index(table.column("path"), table.column("path")[-1]).as_py()
            if cut:
                yield _link_batch(table.slice(0, cut), max_bits)
            held = table.slice(cut).to_batches()
        if held:
            yield _link_batch(pa.Table.from_batches(held), max_bits)

    gray = F.expr("aggregate(array(1, 2, 4, 8, 16, 32), code, (g, s) -> g ^ shiftrightunsigned(g, s))")
    return (
        nodes.select("path", "code").repartition("path").withColumn("gray", gray)
        .sortWithinPartitions("path", "gray").select("path", "code").mapInArrow(run, "a long, b long")
    )


def _link_batch(rows: pa.Table, max_bits: int) -> pa.RecordBatch:
    codes = np.asarray(rows.column("code")).view(np.uint64)
    node = np.asarray(rows.column("path").combine_chunks().dictionary_encode().indices)
    label = gray_index_links(codes, node, max_bits)
    moved = np.flatnonzero(label != np.arange(len(label)))
    signed = codes.view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(signed[moved]), pa.array(signed[label[moved]])], ["a", "b"])


def gray_index_links(codes: np.ndarray, node: np.ndarray, max_bits: int) -> np.ndarray:
    """For rows sorted by (node, Gray rank): each row's smallest linked row of the same node."""
    n = len(codes)
    levels = [(np.arange(n + 1), np.zeros(n, np.uint64) - np.uint64(1), codes, node)]
    while True:  # runs of up to _FAN neighbours of one node become one entry of the level above
        _, mask, value, owner = levels[-1]
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        place = np.arange(len(owner)) - np.repeat(first, np.diff(np.r_[first, len(owner)]))
        heads = np.flatnonzero(place % _FAN == 0)
        same = np.bitwise_and.reduceat(mask, heads) & ~(
            np.bitwise_or.reduceat(value, heads) ^ np.bitwise_and.reduceat(value, heads)
        )
        levels.append((np.r_[heads, len(owner)], same, value[heads], owner[heads]))
        if len(heads) == len(first):
            break
    label = np.arange(n)
    root = np.searchsorted(levels[-1][3], node)
    work = np.cumsum(np.bincount(node)[node]) // _PAIRS
    cuts = np.r_[0, np.flatnonzero(np.diff(work)) + 1, n]
    for start, end in zip(cuts[:-1], cuts[1:]):
        row, entry = np.arange(start, end), root[start:end]
        for (children, _, _, _), (_, mask, value, _) in zip(levels[:0:-1], levels[-2::-1]):
            count = children[entry + 1] - children[entry]
            offset = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
            row, entry = np.repeat(row, count), np.repeat(children[entry], count) + offset
            near = np.bitwise_count((codes[row] ^ value[entry]) & mask[entry]) <= max_bits
            row, entry = row[near], entry[near]
        merge_labels(label, row, entry)
    return label


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that a chain of fingerprints
    with at most ``max_bits`` different bits reaches. Documents without words
    share fingerprint zero. An empty table gives an empty result; further
    columns are ignored, repeated ids give repeated rows.
    """
    codes = freeze(with_fingerprints(docs, words_per_shingle))
    groups = codes.groupBy("code").agg(F.min("doc_id").alias("first_id"))
    labels = connected_components(close_codes(codes, max_bits)).withColumnRenamed("node", "code")
    groups = groups.join(labels, "code", "left").withColumn("component", F.coalesce("component", "code"))
    ids = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_code = groups.join(ids, "component").select("code", "component_id")
    return codes.join(by_code, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first_of_each_group(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents without those that nearly repeat one with a smaller ``doc_id``."""
    extra = near_duplicates(docs, words_per_shingle, max_bits).where("component_id <> doc_id").select("doc_id")
    return docs.join(extra.distinct(), "doc_id", "left_anti").select(docs.columns)
