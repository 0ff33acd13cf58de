"""Planning which lots to pick for shipment requests, so that the oldest cargo of a kind leaves first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import freeze, running_sum
from ..functions.text import utrim
from .requests import typed_quantity
from .stock import stock_balance

QTY = "decimal(38,1)"


def _kind(lots: DataFrame) -> Column:
    """What makes lots interchangeable: owner, grade and size, whatever their case and padding."""
    return F.struct(*[F.upper(utrim(F.coalesce(c, F.lit("")))).alias(c) for c in ("owner_name", "steel_type", "size")])


def _stretches(rows: DataFrame, order: list[str], quantity: str, name: str) -> DataFrame:
    """Each row's stretch (``from``, ``to``) of all quantities of its kind laid end to end, and its ``number`` in that order."""
    summed = running_sum(rows, ["kind"], order, {"to": quantity, "number": F.lit(1)})
    return freeze(summed.select("kind", name, "number", (F.col("to") - F.col(quantity)).cast(QTY).alias("from"), F.col("to").cast(QTY).alias("to")))


def plan_oldest_first_picks(requests: DataFrame, lots: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per request line, the lots to take its bundles from: ``line_id``, ``lot_no`` (NULL for what no stock covers) and ``qty``.

    A line may take from any lot of the kind of the one it names. Lines are served in order of arrival, lots by age. Laid end
    to end, what lines want and what lots offer are two rows of stretches; every end of a stretch starts a new pick. A pick
    belongs to the line and the lot whose numbers follow the ends before it, so running counts and equi-joins find both.
    """
    stock = stock_balance(lots, shipments).where("stock_qty > 0").select("lot_no", "stock_qty")
    offers = lots.select("lot_no", "date_at", _kind(lots).alias("kind")).join(stock, "lot_no")
    wanted = requests.select("line_id", "lot_no", "requested_at", "batch_id", "seq", F.round(typed_quantity(), 1).alias("wanted")).where("wanted > 0")
    wants = wanted.join(lots.select("lot_no", _kind(lots).alias("kind")), "lot_no")
    wants = _stretches(wants, ["requested_at", "batch_id", "seq", "line_id"], "wanted", "line_id")
    offers = _stretches(offers, ["date_at", "lot_no"], "stock_qty", "lot_no")
    ends = wants.select("kind", "to", F.lit(1).alias("w"), F.lit(0).alias("o")).unionByName(
        offers.select("kind", "to", F.lit(0).alias("w"), F.lit(1).alias("o"))).groupBy("kind", "to").agg(F.sum("w").alias("w"), F.sum("o").alias("o"))
    picks = running_sum(ends, ["kind"], ["to"], {"_w": "w", "_o": "o"}).select(
        "kind", (F.col("_w") - F.col("w") + 1).alias("w"), (F.col("_o") - F.col("o") + 1).alias("o"))
    pairs = picks.join(wants.select("kind", F.col("number").alias("w"), "line_id", F.col("from").alias("wf"), F.col("to").alias("wt")), ["kind", "w"]).join(
        offers.select("kind", F.col("number").alias("o"), "lot_no", F.col("from").alias("of"), F.col("to").alias("ot")), ["kind", "o"], "left")
    # Beyond the last lot, what is left of a line starts where the offers end.
    last = offers.groupBy("kind").agg(F.max("to").alias("all"))
    covered = F.least("wt", "ot") - F.greatest("wf", "of")
    uncovered = F.col("wt") - F.greatest("wf", F.coalesce("all", F.lit(0)))
    return pairs.join(last, "kind", "left").select(
        "line_id", "lot_no", F.when(F.col("lot_no").isNotNull(), covered).otherwise(uncovered).cast(QTY).alias("qty"))
