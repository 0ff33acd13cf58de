"""Dispatch: shipment lines with lot details, daily lists, slips and summaries.

Lines meet the lot ledger through one left join on the exact key. The lot side
has one row per key; a bulk lot that draws many lines is a skewed key on the
line side, which is spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import frames
from ..functions.ordering import running_sum, with_position, with_runs
from ..functions.partitioning import busy_keys, join_ledger, spread_groups
from ..functions.text import day_prefix, slip_date, space_trim, strip_ws, utrim

LINE_COLUMNS = ["id", "out_no", "lot_no", "car_no", "out_qty", "out_date"]


def shipped_weight(qty: F.Column, unit_wt: F.Column) -> F.Column:
    """Bundles times unit weight, half-up to 3 places; 0 without a lot."""
    return F.coalesce(F.round(qty * unit_wt, 3), F.lit(0)).cast("decimal(31,3)")


def shipment_details(shipments: DataFrame, lots: DataFrame) -> DataFrame:
    """Every line with its lot's owner, maker, grade and size and its shipped weight."""
    lot_side = lots.select("lot_no", "owner_name", "maker", "steel_type", "size", "unit_wt")
    return join_ledger(shipments, lot_side, "lot_no", busy=busy_keys(shipments, "lot_no")).select(
        *LINE_COLUMNS, "owner_name", "maker", "steel_type", "size",
        shipped_weight(F.col("out_qty"), F.col("unit_wt")).alias("out_wt"),
    )


def _day_end(day: str) -> F.Column:
    return F.date_add(F.to_date(F.lit(day)), 1).cast("timestamp_ntz")


def pending_shipments(shipments: DataFrame, day: str) -> DataFrame:
    """Lines saved before the end of ``day`` without a usable plate.

    A plate is unusable when NULL or under 4 UTF-8 bytes after trimming spaces
    (U+0020 only): '', '.', ' 123 ' and '12' are pending, '미정' is not.
    """
    plate_short = F.col("car_no").isNull() | (F.octet_length(space_trim("car_no")) < F.lit(4))
    return shipments.where((F.col("out_date") < _day_end(day)) & plate_short)


def day_shipments(shipments: DataFrame, day: str) -> DataFrame:
    """Lines of the slips dated ``day``, by slip-number prefix, whatever their plate or save time."""
    return shipments.where(F.col("out_no").startswith(day_prefix(day)))


def daily_report_rows(shipments: DataFrame, lots: DataFrame, day: str) -> DataFrame:
    """Pending lines, then the day's slips; lot details, weights, save time, positions and slip runs.

    The two groups are unioned first and joined to the lots once. A line in
    both groups appears twice.
    """
    lines = shipments.select(*LINE_COLUMNS)
    both = pending_shipments(lines, day).withColumn("grp", F.lit("PENDING")).unionByName(
        day_shipments(lines, day).withColumn("grp", F.lit("DAY"))
    )
    detailed = _details_keep(both, lots)
    ordered = with_position(
        detailed,
        [
            F.when(F.col("grp") == F.lit("PENDING"), F.lit(0)).otherwise(F.lit(1)).asc(),
            F.col("out_date").desc_nulls_last(),
            F.col("out_no").desc_nulls_last(),
            F.col("id").desc_nulls_last(),
        ],
    )
    runs = with_runs(ordered, "out_no")
    return runs.select(
        F.col("pos").cast("int").alias("pos"), "grp", "id", "out_no", "owner_name", "maker", "steel_type",
        "size", "car_no", "out_qty", "out_wt", "out_date",
        F.date_format("out_date", "HH:mm:ss").alias("save_time"),
        "run", "run_start",
    )


def daily_dispatch_report(shipments: DataFrame, lots: DataFrame, day: str) -> DataFrame:
    """The daily dispatch list for ``day`` (see :func:`daily_report_rows`)."""
    return daily_report_rows(shipments, lots, day).drop("run_start")


def _details_keep(lines: DataFrame, lots: DataFrame) -> DataFrame:
    lot_side = lots.select("lot_no", "owner_name", "maker", "steel_type", "size", "unit_wt")
    return join_ledger(lines, lot_side, "lot_no").withColumn(
        "out_wt", shipped_weight(F.col("out_qty"), F.col("unit_wt"))
    ).drop("unit_wt")


def slip_runs(shipments: DataFrame, lots: DataFrame, day: str) -> DataFrame:
    """Run numbers of adjacent equal slips in the daily report, with run-start and parity flags."""
    return daily_report_rows(shipments, lots, day).select(
        "pos", "grp", "id", "out_no", "run", "run_start", (F.col("run") % F.lit(2) == F.lit(1)).alias("odd_run")
    )


def missing_vehicle(car_no: F.Column) -> F.Column:
    """NULL or fewer than 4 characters after trimming Unicode white space."""
    return car_no.isNull() | (F.char_length(utrim(car_no)) < F.lit(4))


def slip_lines(shipments: DataFrame) -> DataFrame:
    """Every slip's lines by id with the slip's work date (of its lowest-id line).

    Line numbers come from a skew-safe running count, so a slip with very many
    lines still spreads over several tasks.
    """
    lines = shipments.select(*LINE_COLUMNS)
    numbered = running_sum(lines, ["out_no"], ["id"], {"line_pos": F.lit(1)})
    work = lines.groupBy("out_no").agg(F.to_date(F.min_by("out_date", "id")).alias("work_date"))
    return numbered.join(work, "out_no").select(
        "out_no", F.col("line_pos").cast("int").alias("line_pos"), "id", "lot_no", "car_no", "out_qty",
        "out_date", "work_date", missing_vehicle(F.col("car_no")).alias("missing_vehicle"),
    )


def missing_vehicle_lines(shipments: DataFrame) -> DataFrame:
    """Lines whose plate is missing or under 4 characters, as the edit page flags them."""
    return shipments.where(missing_vehicle(F.col("car_no"))).select("id", "out_no", "car_no", "out_date")


def tag_work_shift(shipments: DataFrame, ts_col: str = "out_date") -> DataFrame:
    """Every line's save time with the work shift it falls into."""
    return frames.tag_work_shift(shipments, ts_col).select("id", ts_col, "shift")


def _lot_weights(lots: DataFrame, *cols: F.Column) -> DataFrame:
    return lots.select("lot_no", "unit_wt", *cols)


def _weighted_lines(shipments: DataFrame, lots: DataFrame, *lot_cols: F.Column, busy: DataFrame | None = None) -> DataFrame:
    """Lines with their shipped weight and the given lot-side columns (computed once per lot)."""
    j = join_ledger(shipments, _lot_weights(lots, *lot_cols), "lot_no", busy=busy)
    return j.withColumn("out_wt", shipped_weight(F.col("out_qty"), F.col("unit_wt"))).drop("unit_wt")


def _totals() -> list[F.Column]:
    return [
        F.count(F.lit(1)).alias("lines"),
        F.sum("out_qty").alias("out_qty"),
        F.sum("out_wt").alias("out_wt"),
    ]


def _rollup_totals() -> list[F.Column]:
    return [
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("out_qty").cast("decimal(20,1)").alias("out_qty"),
        F.sum("out_wt").cast("decimal(38,3)").alias("out_wt"),
    ]


def daily_dispatch_by_owner(shipments: DataFrame, lots: DataFrame) -> DataFrame:
    """Per slip date and trimmed cargo owner: slips, lines, bundles and tonnes.

    Two-level aggregation: lines are first summed per (slip, owner), so the
    slip date is parsed once per slip and distinct slips are a plain count.
    The owner name is trimmed once per lot, before the join.
    """
    lines = _weighted_lines(shipments.select("lot_no", "out_no", "out_qty"), lots,
                            utrim("owner_name").alias("owner_name"), busy=busy_keys(shipments, "lot_no"))
    per_slip = lines.groupBy("out_no", "owner_name").agg(*_totals())
    return (
        per_slip.withColumn("slip_date", slip_date(F.col("out_no")))
        .groupBy("slip_date", "owner_name")
        .agg(F.count(F.lit(1)).alias("slips"), *_rollup_totals())
        .select("slip_date", "owner_name", "slips", "lines", "out_qty", "out_wt")
    )


def real_plate(car_no: F.Column) -> F.Column:
    """The plate without any white space, NULL when under 4 characters."""
    p = strip_ws(car_no)
    return F.when(F.char_length(p) >= F.lit(4), p)


def vehicle_daily_loads(shipments: DataFrame, lots: DataFrame) -> DataFrame:
    """Per vehicle and save day: slips, lines, bundles and tonnes, for real plates.

    Lines are first summed per (plate as typed, day, slip), so the plate is
    cleaned once per group rather than once per line.
    """
    lines = _weighted_lines(
        shipments.select("lot_no", "car_no", F.to_date("out_date").alias("save_day"), "out_no", "out_qty"), lots,
        busy=busy_keys(shipments, "lot_no"))
    per_slip = lines.where(F.col("car_no").isNotNull()).groupBy("car_no", "save_day", "out_no").agg(*_totals())
    per_plate = (per_slip.withColumn("plate", real_plate(F.col("car_no"))).where(F.col("plate").isNotNull())
                 .groupBy("plate", "save_day", "out_no").agg(*_rollup_totals()))
    return per_plate.groupBy("plate", "save_day").agg(F.count(F.lit(1)).alias("slips"), *_rollup_totals()).select(
        "plate", "save_day", "slips", "lines", "out_qty", "out_wt")


def grade_of(steel_type: F.Column) -> F.Column:
    """Trimmed steel grade; NULL, blank or no lot all become NULL."""
    return F.nullif(utrim(steel_type), F.lit(""))


def monthly_dispatch_summary(shipments: DataFrame, lots: DataFrame) -> DataFrame:
    """Per save month and steel grade: lines, lots touched, bundles and tonnes.

    Equal quantities of a lot and month are counted before the join, so a bulk
    lot's lines stay spread over tasks while weights are still rounded per line.
    Lots touched is then a plain count. The grade is trimmed once per lot.
    """
    counted = shipments.groupBy("lot_no", F.date_format("out_date", "yyyy-MM").alias("month"), "out_qty").agg(
        F.count(F.lit(1)).alias("n"))
    lines = _weighted_lines(counted, lots, grade_of(F.col("steel_type")).alias("grade"))
    per_lot = lines.groupBy("month", "grade", "lot_no").agg(
        F.sum("n").alias("lines"), F.sum(F.col("out_qty") * F.col("n")).alias("out_qty"),
        F.sum(F.col("out_wt") * F.col("n")).alias("out_wt"))
    return per_lot.groupBy("month", "grade").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("lots"),
        F.sum("out_qty").cast("decimal(20,1)").alias("out_qty"),
        F.sum("out_wt").cast("decimal(38,3)").alias("out_wt"),
    )


def late_saved_shipments(shipments: DataFrame) -> DataFrame:
    """Lines saved on another day than their slip date, with the signed lag in days."""
    d = slip_date(F.col("out_no"))
    lag = F.datediff(F.to_date("out_date"), d)
    return shipments.select("id", "out_no", d.alias("slip_date"), "out_date", lag.alias("lag_days")).where(
        F.col("slip_date").isNotNull() & (F.col("lag_days") != F.lit(0))
    )


def duplicate_imported_lines(shipments: DataFrame) -> DataFrame:
    """Groups of lines repeating slip, lot, plate and quantity (NULL plates equal), with their spread."""
    line = ["out_no", "lot_no", "car_no", "out_qty"]
    return (
        spread_groups(shipments, *line)
        .groupBy(*line)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.min("out_date").alias("first_saved"),
            F.max("out_date").alias("last_saved"),
        )
        .where(F.col("copies") >= F.lit(2))
    )


def approx_distinct_vehicles_by_day(shipments: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct real plates per save day.

    Plates as typed are deduplicated per day first (partial aggregation), so
    cleaning runs once per typed plate and day. Mergeable HyperLogLog sketches
    (``hll_sketch_agg``) are then built per day; small sets stay in the
    sketch's exact coupon mode.
    """
    typed = shipments.select("car_no", F.to_date("out_date").alias("save_day")).where(
        F.col("car_no").isNotNull()).distinct()
    return (
        typed.select(real_plate(F.col("car_no")).alias("plate"), "save_day")
        .where(F.col("plate").isNotNull())
        .groupBy("save_day")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("plate", lg_config_k)).cast("double").alias("vehicles_est"))
    )


def approx_out_qty_quantiles_by_grade(shipments: DataFrame, lots: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact line counts and approximate median and 90th percentile of bundles per line, per grade."""
    q = F.percentile_approx("out_qty", [0.5, 0.9], accuracy)
    grades = lots.select("lot_no", grade_of(F.col("steel_type")).alias("grade"))
    lines = join_ledger(shipments.select("id", "lot_no", "out_qty"), grades, "lot_no", busy=busy_keys(shipments, "lot_no"))
    return (
        lines.groupBy("grade")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select("grade", "lines", F.col("_q")[0].cast("decimal(10,1)").alias("p50"),
                F.col("_q")[1].cast("decimal(10,1)").alias("p90"))
    )


def overdrawn_lot_lines(shipments: DataFrame, lots: DataFrame) -> DataFrame:
    """Lines (in id order per lot) whose running total passes the lot's received bundles."""
    known = lots.where(F.col("bundle_qty").isNotNull()).select("lot_no", "bundle_qty")
    run = running_sum(shipments.select("lot_no", "id", "out_qty"), ["lot_no"], ["id"], {"running_out": "out_qty"})
    return join_ledger(run, known, "lot_no", "inner", busy_keys(shipments, "lot_no")).where(F.col("running_out") > F.col("bundle_qty")).select(
        "lot_no", "id",
        F.col("running_out").cast("decimal(20,1)").alias("running_out"),
        (F.col("running_out") - F.col("bundle_qty")).cast("decimal(21,1)").alias("excess"),
    )


def lot_movement_history(lots: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per lot: the receipt and every shipment line in time order with a running balance."""
    known = lots.where(F.col("bundle_qty").isNotNull())
    ins = known.select(
        "lot_no", F.lit("in").alias("kind"), F.col("date_at").alias("at"),
        F.lit(None).cast("bigint").alias("ref_id"), F.col("bundle_qty").cast("decimal(11,1)").alias("qty"),
    )
    outs = join_ledger(shipments, known.select("lot_no"), "lot_no", "left_semi", busy_keys(shipments, "lot_no")).select(
        "lot_no", F.lit("out").alias("kind"), F.col("out_date").alias("at"),
        F.col("id").alias("ref_id"), (-F.col("out_qty")).cast("decimal(11,1)").alias("qty"),
    )
    moves = ins.unionByName(outs)
    run = running_sum(
        moves, ["lot_no"], [F.col("at").asc(), F.col("kind").asc(), F.col("ref_id").asc_nulls_first()],
        {"seq": F.lit(1), "balance": "qty"},
    )
    return run.select(
        "lot_no", F.col("seq").cast("bigint").alias("seq"), "kind", "at", "ref_id", "qty",
        F.col("balance").cast("decimal(21,1)").alias("balance"),
    )
