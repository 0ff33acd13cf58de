"""Order-dependent numbering without single-task windows.

A window with ``orderBy`` but no ``partitionBy`` pulls every row into one task.
These helpers instead sort with range partitioning, freeze the sorted rows with
a reliable checkpoint, and stitch partitions together with tiny per-partition
tables (one row per partition, so broadcasting them has a proven bound).

Freezing matters: range-partition bounds come from sampling, so two
evaluations of the same sort could cut partitions differently and disagree on
offsets. The checkpoint goes to the folder the session names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_LOCAL_BITS = 33  # monotonically_increasing_id = partition << 33 | row in partition


def checkpoint_dir(spark) -> str:
    """The shared checkpoint folder configured for this session.

    On a cluster the folder must be named in ``spark.checkpoint.dir``. Only a
    single-machine ``local`` session without one gets a fresh scratch folder.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; order-dependent jobs need a shared checkpoint folder"
            )
        import tempfile

        d = tempfile.mkdtemp(prefix="lotledger-checkpoints-")
    sc.setCheckpointDir(d)
    return d


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def sorted_frozen(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Globally sort, tag each row with ``_part`` and ``_local`` (its place inside the partition)."""
    tagged = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
    frozen = freeze(tagged)
    return (
        frozen.withColumn("_part", F.shiftright("_rid", _LOCAL_BITS))
        .withColumn("_local", F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .drop("_rid")
    )


def _offsets(per_part: DataFrame, value: str, out: str) -> DataFrame:
    """Exclusive prefix sum of ``value`` over partitions (a table of one row per partition)."""
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return per_part.withColumn(out, F.coalesce(F.sum(value).over(w), F.lit(0)))


def with_position(df: DataFrame, order: Sequence[Column | str], name: str = "pos") -> DataFrame:
    """Add a 1-based global position in ``order`` (ties must already be broken)."""
    frozen = sorted_frozen(df, order)
    counts = frozen.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offs = _offsets(counts, "_n", "_off").select("_part", "_off")
    return (
        frozen.join(F.broadcast(offs), "_part")
        .withColumn(name, F.col("_off") + F.col("_local") + F.lit(1))
        .drop("_off")
    )


def with_runs(frozen: DataFrame, key: str, name: str = "run", start_name: str = "run_start") -> DataFrame:
    """Number maximal runs of equal ``key`` in the frozen order (NULL never equals).

    ``frozen`` must come from :func:`with_position` or :func:`sorted_frozen`.
    """
    w = Window.partitionBy("_part").orderBy("_local")
    lasts = frozen.groupBy("_part").agg(F.max_by(F.col(key), F.col("_local")).alias("_last"))
    prev = lasts.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_prev_last"))
    step = frozen.join(F.broadcast(prev), "_part").withColumn(
        "_before", F.when(F.col("_local") == F.lit(0), F.col("_prev_last")).otherwise(F.lag(key).over(w))
    )
    step = step.withColumn(
        start_name,
        F.col(key).isNull() | F.col("_before").isNull() | (F.col(key) != F.col("_before")),
    )
    step = step.withColumn(
        "_runs_local",
        F.sum(F.col(start_name).cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0)),
    )
    starts = step.groupBy("_part").agg(F.sum(F.col(start_name).cast("long")).alias("_s"))
    soffs = _offsets(starts, "_s", "_soff").select("_part", "_soff")
    return (
        step.join(F.broadcast(soffs), "_part")
        .withColumn(name, (F.col("_soff") + F.col("_runs_local")).cast("int"))
        .drop("_soff", "_runs_local", "_before", "_prev_last")
    )


def _exact_sum(df: DataFrame, carried: str, own: str) -> Column:
    """The sum of two columns in the type of ``own``.

    Adding two decimals of the greatest precision would cost a decimal place, so these are narrowed by one digit first.
    """
    kind = df.schema[own].dataType
    if isinstance(kind, DecimalType) and kind.precision == 38:
        narrow = DecimalType(37, kind.scale)
        return (F.col(carried).cast(narrow) + F.col(own).cast(narrow)).cast(kind)
    return (F.col(carried) + F.col(own)).cast(kind)


# Largest key group a single task may sort and scan for a running total.
MAX_GROUP_ROWS = 250_000


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    sums: dict[str, Column | str],
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Per-key running sums in ``order``, inclusive of the current row.

    ``sums`` maps each output column to the value it accumulates. Rows with
    a NULL key are dropped. The largest key group is measured first (a
    partial aggregate): when it holds at most ``max_group_rows`` rows, a
    window partitioned by the keys is used, since every group fits one task.
    Otherwise the skew-safe path runs: a global sort on (keys, order) splits
    a hot key over many partitions; each partition sums its share of a key
    locally and adds the totals of the same key in the partitions before it.
    """
    keep = F.lit(True)
    for k in keys:
        keep = keep & F.col(k).isNotNull()
    staged = df.where(keep)
    vals = {f"_v{i}": (F.col(v) if isinstance(v, str) else v) for i, v in enumerate(sums.values())}
    staged = staged.select("*", *[c.alias(n) for n, c in vals.items()])
    largest = staged.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    if largest <= max_group_rows:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        out = staged
        for name, n in zip(sums, vals):
            out = out.withColumn(name, F.sum(n).over(w))
        return out.drop(*vals)
    frozen = sorted_frozen(staged, [*keys, *order])
    partial = frozen.groupBy("_part", *keys).agg(*[F.sum(n).alias(f"_p{n}") for n in vals])
    wk = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = partial.select(
        "_part", *keys, *[F.coalesce(F.sum(f"_p{n}").over(wk), F.lit(0).cast(partial.schema[f"_p{n}"].dataType)).alias(f"_c{n}") for n in vals]
    )
    joined = frozen.join(carry, ["_part", *keys])
    wl = Window.partitionBy("_part", *keys).orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
    for out_name, n in zip(sums, vals):
        joined = joined.withColumn(f"_s{n}", F.sum(n).over(wl))
        joined = joined.withColumn(out_name, _exact_sum(joined, f"_c{n}", f"_s{n}")).drop(f"_s{n}")
    return joined.drop(*vals, *[f"_c{n}" for n in vals])
