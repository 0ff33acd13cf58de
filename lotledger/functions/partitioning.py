"""Spreading CPU-heavy rows over tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Hash-partition ``df`` by ``cols`` into the session's shuffle-partition count.

    Used before text parsing, whose cost is CPU per row rather than bytes: a
    few megabytes of pasted sheets can take seconds of regular-expression work.
    AQE merges small partitions of a column-only repartition back into one;
    an explicit count keeps the parallelism.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartition(n, *cols)


GROUPED_ROWS = 500_000  # rows that a task groups, about


def spread_groups(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into as many parts as keep each at about ``rows`` rows.

    Used before grouping by nearly unique keys. There, summing up before the shuffle saves nothing, and its hash table
    grows with the file split that a task reads. Only a key with more rows of its own makes a larger part, but one group.
    """
    return df.repartition(max(1, -(-df.count() // (rows or GROUPED_ROWS))), *keys)


def keep_rows(df: DataFrame, cond: Column) -> DataFrame:
    """Rows of ``df`` where ``cond`` holds, evaluated where it stands.

    A plain filter is pushed below the projections that define its columns,
    and the optimizer substitutes their definitions into the filter; for the
    document-parsing jobs that copies whole parsing pipelines into one
    predicate. Selecting through an outer explode keeps the condition on the
    computed columns: the filter that follows tests the explode's output,
    which no rule can move below it (a plain explode would make Spark infer
    and push down a filter on its input).
    """
    kept = F.explode_outer(F.when(cond, F.array(F.struct(*[F.col(c) for c in df.columns]))))
    return df.select(kept.alias("_kept")).where(F.col("_kept").isNotNull()).select("_kept.*")


SLICE_ROWS = 500_000  # rows of one key that a task joins, about


def busy_keys(rows: DataFrame, key: str, slice_rows: int | None = None) -> DataFrame:
    """Keys with more than ``slice_rows`` rows, and into how many slices to cut them. There are few, so they can be broadcast."""
    limit = slice_rows or SLICE_ROWS
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > limit).select(
        key, F.ceil(F.col("_n") / limit).cast("int").alias("_slices"))


def join_ledger(rows: DataFrame, ledger: DataFrame, key: str, how: str = "left", busy: DataFrame | None = None) -> DataFrame:
    """Join ``rows`` with a ledger that has one row per ``key`` and may be too large to broadcast.

    Both sides are shuffled, and a task holds only its share of the ledger. The rows of ``busy`` keys
    (see :func:`busy_keys`) are spread over several tasks, each with a copy of the key's ledger row.
    """
    if busy is None:
        return rows.join(ledger.hint("shuffle_hash"), key, how)
    busy = F.broadcast(busy)
    slices = F.coalesce("_slices", F.lit(1))
    cut = rows.join(busy, key, "left").withColumn("_slice", F.pmod(F.xxhash64(*rows.columns), slices).cast("int")).drop("_slices")
    copies = ledger.join(busy, key, "left").withColumn("_slice", F.explode(F.sequence(F.lit(0), slices - 1))).drop("_slices")
    return cut.join(copies.hint("shuffle_hash"), [key, "_slice"], how).drop("_slice")


_MARKS = 1 << 26  # bits that keys mark: 8 MB in all, however many keys there are


def mark_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``_named``: false where ``key`` is surely not among those of ``keys``.

    Each key marks a bit of a bitmap that is small enough to broadcast. So the rows of a large ledger that a few changes
    do not touch need not move to meet them. A few more rows share a bit with a key; an exact join sorts them out.
    """
    bit = F.pmod(F.xxhash64(F.col(key).cast(rows.schema[key].dataType)), F.lit(_MARKS))
    bits = keys.select(F.bitmap_bucket_number(bit).alias("_bucket"), F.bitmap_bit_position(bit).alias("_place"))
    marks = bits.repartition("_bucket").groupBy("_bucket").agg(F.bitmap_construct_agg("_place").alias("_marks"))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_marks", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    named = F.coalesce(F.getbit(byte, place.bitwiseAND(F.lit(7)).cast("int")) == F.lit(1), F.lit(False))
    found = rows.withColumn("_bucket", F.bitmap_bucket_number(bit)).join(F.broadcast(marks), "_bucket", "left")
    return found.select(*rows.columns, named.alias("_named"))
