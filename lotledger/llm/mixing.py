"""Mixing sources to target weights by packed blocks, as native DataFrame operations.

The documents of a source are packed end to end into blocks of a fixed number of
words. Each slot of the mix is dealt to an output shard at random, so the slots per
shard and source are multinomial draws whose sum over the shards meets the target. Slot k
of a source takes the block at place k of a pseudorandom permutation of the source's
block numbers: no block comes a second time before all came once. Slots and blocks
meet by source and block number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.ordering import freeze

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 256
_SLOTS_PER_ROW = 4096  # slots made from one row, so that a large source's slots spread over tasks


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most_repeats: int) -> DataFrame:
    """``source``, ``place`` (by code point, null last), ``source_size`` and ``target`` in words.

    ``weights`` repeat over the sources and split ``share`` times all words. No
    target exceeds ``most_repeats`` times its source's words; the excess goes to
    the others by weight. Works on one row per source.
    """
    everything = Window.partitionBy(F.lit(0))
    by = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by = by.withColumn("place", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
    by = by.select(
        "*", (F.col("source_size") * float(most_repeats)).alias("cap"),
        F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("place") % len(weights)).alias("weight"),
    ).withColumn("reached", F.col("cap") / F.col("weight"))
    # Sources reach their cap in this order as the words per weight rise.
    before = everything.orderBy("reached", "place").rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    heft = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    by = by.withColumn("level", rest / heft)
    free = F.when(F.col("reached") > F.col("level"), F.struct("reached", "place", "level"))
    by = by.withColumn("level", F.min(free).over(everything)["level"])
    return by.select("source", "place", "source_size",
                     F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target"))


def _slots(targets: DataFrame, block_words: int, shards: int, seed: int) -> DataFrame:
    """``place``, ``block``, ``words``, ``shard``, ``slot``: every block that the mix takes, once per use.

    ``words`` is below the block's size only for a source's last slot, which meets the target to the word.
    """
    turns = targets.selectExpr(
        "place", "source_size as size", f"source_size div {block_words} as n", "cast(round(target) as long) as want"
    ).where("want > 0").selectExpr("*", "explode(sequence(0L, (want - 1) div size)) as turn")
    turns = turns.selectExpr("place", "n", "turn", "least(size, want - turn * size) as words")
    rows = turns.selectExpr("*", f"explode(sequence(0L, (words - 1) div {block_words * _SLOTS_PER_ROW})) as part")
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = rows.repartition(tasks, "place", "turn", "part").selectExpr(
        "*", f"explode(sequence(part * {_SLOTS_PER_ROW}, "
             f"least(part * {_SLOTS_PER_ROW} + {_SLOTS_PER_ROW - 1}, (words - 1) div {block_words}))) as k"
    )
    slots = slots.selectExpr(
        "place", "turn", "k", "n", f"least({block_words}, words - k * {block_words}) as words",
        "length(bin(greatest(n - 1, 1L))) as bits", f"xxhash64({seed}, place, turn) & 1073741823 as salt",
    ).withColumn("mask", F.expr("shiftleft(1L, bits) - 1"))
    # A bijection of the numbers of `bits` bits (odd factors, a shift folded in), repeated until the image is below n.
    mixed = "((x * f + salt) & mask)"
    step = (f"aggregate(array(2654435L, 1597335L, 3266489L), s.x, "
            f"(x, f) -> {mixed} ^ shiftrightunsigned({mixed}, bits div 2 + 1))")
    block = (f"aggregate(sequence(1, 100), named_struct('x', k, 'again', true), "
             f"(s, i) -> if(s.again, transform(array({step}), y -> named_struct('x', y, 'again', y >= n))[0], s), s -> s.x)")
    return slots.selectExpr(
        "place", f"if(k >= n, k, {block}) as block", "words",
        f"pmod(xxhash64({seed}, 'shard', place, turn, k), {shards}) as shard", "turn", "k",
    )


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most_repeats: int = 2,
             block_words: int = BLOCK_WORDS, shards: int = 64, seed: int = 1) -> DataFrame:
    """What the mix takes of every document.

    ``docs`` has ``doc_id``, ``nth`` (numbers rows that share a ``doc_id``), ``source``
    and ``size`` in words. Returns these with ``source_size``, ``target``, ``taken``
    (words, repeats counted) and ``passages``: an array of ``shard``, ``turn``, ``k``
    (the slot), ``start`` (first word, from 0) and ``words``. Documents without
    words have no passages. Equal input gives an equal mix.
    """
    sizes = freeze(docs.select("doc_id", "nth", "source", "size"))
    targets = freeze(source_targets(sizes, weights, share, most_repeats))
    # About the square root of all rows in a group, and as many groups in a source: no window gets a whole source.
    groups = int(sizes.count() ** 0.5) + 1
    placed = sizes.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source")).select(
        "d.*", "place", "source_size", "target", F.expr(f"pmod(xxhash64(doc_id, {seed}), {groups})").alias("bucket")
    )
    bases = placed.groupBy("place", "bucket").agg(F.sum("size").alias("sum")).select(
        "place", "bucket",
        (F.sum("sum").over(Window.partitionBy("place").orderBy("bucket")) - F.col("sum")).alias("base"),
    )
    run = F.sum("size").over(
        Window.partitionBy("place", "bucket").orderBy("doc_id", "nth").rowsBetween(Window.unboundedPreceding, 0))
    placed = freeze(placed.withColumn("run", run).join(bases, ["place", "bucket"]).withColumn(
        "first", F.col("base") + F.col("run") - F.col("size")).drop("bucket", "run", "base"))
    pieces = placed.where("size > 0").selectExpr(
        "place", "first", "size", f"explode(sequence(first div {block_words}, (first + size - 1) div {block_words})) as block"
    )
    # Spark judges the slots by the few rows they are made from and would broadcast them.
    slots = _slots(targets, block_words, shards, seed).hint("merge")
    taken = pieces.join(slots, ["place", "block"]).selectExpr(
        "place", "first", "shard", "turn", "k", f"greatest(block * {block_words} - first, 0L) as start",
        f"least(first + size, block * {block_words} + words) - greatest(first, block * {block_words}) as words",
    ).where("words > 0")
    taken = taken.groupBy("place", "first").agg(
        F.sum("words").alias("taken"), F.collect_list(F.struct("shard", "turn", "k", "start", "words")).alias("passages")
    )
    by_row = (F.col("p.place") == F.col("q.place")) & (F.col("p.first") == F.col("q.first")) & (F.col("size") > 0)
    return placed.alias("p").join(taken.alias("q"), by_row, "left").select(
        "doc_id", "nth", "source", "size", "source_size", "target",
        F.coalesce("taken", F.lit(0).cast("long")).alias("taken"), "passages",
    )


def with_sizes(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size`` (words; none in a null text) and ``nth`` (1, 2, ... for rows that share a ``doc_id``)."""
    docs = docs.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"), "nth": F.xxhash64("text", "source")
    })
    return docs.withColumn("nth", F.row_number().over(Window.partitionBy("doc_id").orderBy("nth")))


def mix_documents(docs: DataFrame, shard_column: str | None = None, **options) -> DataFrame:
    """The mix itself: a row of the columns of ``docs`` for every passage taken, with its part of ``text``.

    Passages keep the white space before their words. ``options`` are those of :func:`plan_mix`.
    ``n_chars``, if there, is the passage's length. An empty table gives an empty mix. ``shard_column`` names
    a further column for the output shard that each passage was drawn into.
    """
    own = docs.select("doc_id", "source", "text", F.struct("*").alias("_row"))
    plan = plan_mix(with_sizes(docs.select("doc_id", "source", "text")), **options)
    plan = plan.where("taken > 0").select(F.col("doc_id").alias("_id"), F.col("nth").alias("_nth"), "passages")
    rows = with_sizes(own).join(plan, F.expr("doc_id <=> _id and nth = _nth")).withColumn(
        "_words", F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    )
    passages = F.transform("passages", lambda p: F.struct(p["shard"].alias("shard"), F.array_join(
        F.slice("_words", (p["start"] + 1).cast("int"), p["words"].cast("int")), "").alias("text")))
    rows = rows.select("_row", F.explode(passages).alias("_passage"))
    changed = {"text": F.col("_passage.text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("_passage.text").cast(docs.schema["n_chars"].dataType)
    columns = [changed.get(c, F.col("_row").getField(c)).alias(c) for c in docs.columns]
    return rows.select(*columns, *([F.col("_passage.shard").alias(shard_column)] if shard_column else []))


def write_shards(docs: DataFrame, folder: str, **options) -> None:
    """Write the mix of ``docs`` into the new ``folder``, with a sub-folder for each output shard as drawn."""
    mix_documents(docs, shard_column="shard", **options).write.partitionBy("shard").parquet(folder)
