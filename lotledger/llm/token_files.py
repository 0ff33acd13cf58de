"""Writing documents as files of token ids, and reading them back.

A token file is a Parquet file whose rows are blocks of whole documents: their ids and
sizes, and all their token ids in the form of :mod:`lotledger.llm.id_coder`. Blocks are
coded on their own, so they are read in parallel and a damaged one harms no other.
Documents are in ascending order of ``doc_id`` over all files.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.functions.ordering import checkpoint_dir
from lotledger.llm.id_coder import decode_block, encode_block
from lotledger.llm.pieces import PieceTable, slices, split

BLOCK_IDS = 1 << 20
_PIECES = 100  # encoded at a time


@functools.cache
def _encoder(definition: str) -> tuple:
    """The tokenizer and the pieces it has encoded, kept for all tasks of a worker."""
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)  # it gets pieces, so it need not look for them
    tokenizer.encode_special_tokens = True
    return tokenizer, PieceTable(1 << 20)


def _encode_pieces(names: list[str], tokenizer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of the pieces, how many ids each then has, and all ids end to end.

    Many pieces are encoded at a time. A line break after each shows where its ids end, so white space is encoded on its own.
    """
    white = np.array([name.isspace() for name in names], bool)
    mark = tokenizer.encode("\n", add_special_tokens=False).ids[0]
    ids, sizes, words = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], np.flatnonzero(~white)
    for at in range(0, len(words), _PIECES):
        pieces = [part for i in words[at:at + _PIECES].tolist() for part in (names[i], "\n")]
        found = np.array(tokenizer.encode_batch_fast([pieces], is_pretokenized=True, add_special_tokens=False)[0].ids, np.int32)
        sizes.append(np.diff(np.flatnonzero(found == mark), prepend=-1) - 1)
        ids.append(found[found != mark])
    for i in np.flatnonzero(white):
        ids.append(np.array(tokenizer.encode(names[i], add_special_tokens=False).ids, np.int32))
        sizes.append(np.array([len(ids[-1])]))
    return np.r_[words, np.flatnonzero(white)], np.concatenate(sizes), np.concatenate(ids)


def _encode(texts: list[str], definition: str) -> Iterator[np.ndarray]:
    """The ids of each text. A byte-level tokenizer encodes pieces on their own, so each different one is encoded once."""
    tokenizer, table = _encoder(definition)
    found: list[list[np.ndarray]] = [[] for _ in texts]
    for text, starts, ends, keys, owner in split(texts):
        new = np.flatnonzero(table.find(keys) < 0)
        fresh, at = np.unique(keys[new], return_index=True)
        if len(table.keys) + len(fresh) > table.limit:
            table.clear()
            fresh, at = np.unique(keys, return_index=True)
            new = np.arange(len(keys))
        names = [text[a:b] for a, b in zip(starts[new[at]].tolist(), ends[new[at]].tolist())]
        order, sizes, ids = _encode_pieces(names, tokenizer)
        table.add(fresh[order], sizes, ids)
        ids, sizes = table.ids_of(table.find(keys))
        cuts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        ends_of = np.r_[0, np.cumsum(sizes)][np.r_[cuts, len(owner)]]
        for i, a, b in zip(owner[cuts], ends_of[:-1], ends_of[1:]):
            found[i].append(ids[a:b])
    return (np.concatenate([*parts, np.zeros(0, np.int32)]) for parts in found)


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int = 0, folder: str | None = None) -> str:
    """Encode every ``text`` of ``docs`` and return the new folder of token files.

    ``tokenizer`` is the file of a byte-level tokenizer. ``end_id`` follows every document; a null
    text has no other id. Repeated rows are written each time, and a long text goes whole into one block. The folder is made below ``folder``, or below the session's checkpoint folder.
    """
    spark = docs.sparkSession
    definition = spark.read.text(tokenizer, wholetext=True).first()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, held, size, number = [], [], 0, 0

        def block() -> pa.RecordBatch:
            data = encode_block(np.concatenate(held))
            return pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), pa.array([doc_ids], pa.list_(pa.int64())),
                 pa.array([[len(h) for h in held]], pa.list_(pa.int64())), pa.array([data], pa.binary())],
                ["block", "doc_ids", "sizes", "data"])

        for batch in slices(batches):
            for doc_id, ids in zip(batch.column(0).to_pylist(), _encode([t or "" for t in batch.column(1).to_pylist()], definition)):
                if held and size + len(ids) >= BLOCK_IDS:
                    yield block()
                    doc_ids, held, size, number = [], [], 0, number + 1
                doc_ids.append(doc_id)
                held.append(np.r_[ids, end_id])
                size += len(ids) + 1
        if held:
            yield block()

    path = f"{folder or checkpoint_dir(spark)}/token-ids-{uuid.uuid4()}"
    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id")
    blocks = ordered.sortWithinPartitions("doc_id").mapInArrow(run, "block long, doc_ids array<long>, sizes array<long>, data binary")
    blocks.select(F.spark_partition_id().alias("part"), "*").write.option("compression", "none").parquet(path)
    return path


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """A row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, the end id included.
    """
    blocks = spark.read.parquet(path)
    own = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    sums = blocks.select("part", "block", own.alias("size"))
    parts = sums.groupBy("part").agg(F.sum("size").alias("sum"))
    parts = parts.select("part", (F.sum("sum").over(Window.partitionBy(F.lit(0)).orderBy("part")) - F.col("sum")).alias("base"))
    inner = F.sum("size").over(Window.partitionBy("part").orderBy("block")) - F.col("size")
    starts = sums.withColumn("inner", inner).join(parts, "part").select("part", "block", (F.col("base") + F.col("inner")).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, sizes, data in zip(*batch.columns):
                sizes, ids = np.asarray(sizes.values), decode_block(data.as_py())
                ends = np.cumsum(sizes)
                packed = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(sizes), [None, pa.py_buffer(np.r_[0, 4 * ends]), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(start.as_py() + ends - sizes), pa.array(sizes), packed.cast(pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return blocks.join(starts, ["part", "block"]).select("start", "doc_ids", "sizes", "data").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary")
