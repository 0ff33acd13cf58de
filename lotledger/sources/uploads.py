"""Receipt upload bodies: JSON objects of headers, positional rows and control totals.

A body is unpacked inside its own row (``from_json`` plus array functions);
cells are exploded only when a job needs one row per data row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.partitioning import spread
from ..functions.text import STRICT_NUMBER, utrim

NUM = "decimal(38,9)"
_ENVELOPE = "headers string, rows string, totalQty string, totalWeight string"


def _total(raw: F.Column) -> F.Column:
    """A declared total: absent or null is 0; a number or numeric string parses; else NULL (bad)."""
    t = utrim(raw)
    parsed = F.when(F.regexp_like(t, F.lit(STRICT_NUMBER)), t.try_cast(NUM))
    return F.when(raw.isNull(), F.lit(0).cast(NUM)).otherwise(parsed)


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """One row per upload with its verdict, parsed arrays and declared totals.

    Columns: ``upload_id, uploaded_at, ok, reason, headers, rows, header_count,
    row_count, declared_qty, declared_wt``. ``reason`` is ``not_object`` (not
    JSON or not an object), ``empty`` (headers or rows missing, not arrays or
    empty) or ``bad_total``; it is NULL when ``ok``. The other columns are
    only meaningful where ``ok``; jobs filter on it.
    """
    env = F.from_json(F.col("body"), _ENVELOPE)
    staged = spread(uploads, "upload_id").select(
        "upload_id", "uploaded_at",
        F.json_object_keys("body").isNotNull().alias("_is_obj"),
        F.from_json(env["headers"], "array<string>").alias("_h"),
        F.from_json(env["rows"], "array<array<string>>").alias("_r"),
        _total(env["totalQty"]).alias("_q"),
        _total(env["totalWeight"]).alias("_w"),
    )
    empty = F.coalesce(F.size("_h") == F.lit(0), F.lit(True)) | F.coalesce(F.size("_r") == F.lit(0), F.lit(True))
    reason = (
        F.when(~F.col("_is_obj"), F.lit("not_object"))
        .when(empty, F.lit("empty"))
        .when(F.col("_q").isNull() | F.col("_w").isNull(), F.lit("bad_total"))
    )
    out = staged.withColumn("reason", reason)
    return out.select(
        "upload_id", "uploaded_at", F.col("reason").isNull().alias("ok"), "reason",
        F.col("_h").alias("headers"), F.col("_r").alias("rows"),
        F.size("_h").cast("int").alias("header_count"), F.size("_r").cast("int").alias("row_count"),
        F.col("_q").alias("declared_qty"), F.col("_w").alias("declared_wt"),
    )


def upload_verdicts(parsed: DataFrame) -> DataFrame:
    """Per upload: the verdict, with sizes and declared totals only where the body is accepted."""
    def if_ok(c: str) -> F.Column:
        return F.when(F.col("ok"), F.col(c)).alias(c)

    return parsed.select("upload_id", "ok", "reason", if_ok("header_count"), if_ok("row_count"),
                         if_ok("declared_qty"), if_ok("declared_wt"))


def upload_grid(parsed: DataFrame) -> DataFrame:
    """Accepted uploads as positional rows: ``upload_id, seq, headers, cells``.

    JSON null cells and cells missing from a short row read as ``''``; every
    row is padded to at least the header width.
    """
    rows = parsed.select("upload_id", "headers",
                         F.posexplode_outer(F.when(F.col("ok"), F.col("rows"))).alias("_pos", "_row")).where(
        F.col("_pos").isNotNull())
    width = F.greatest(F.size("headers"), F.coalesce(F.size("_row"), F.lit(0)))
    cells = F.transform(F.sequence(F.lit(0), width - F.lit(1)), lambda i: F.coalesce(F.get(F.col("_row"), i), F.lit("")))
    return rows.select("upload_id", (F.col("_pos") + F.lit(1)).cast("bigint").alias("seq"), "headers",
                       cells.alias("cells"))


def read_record_batches(requests: DataFrame, body_col: str, id_col: str, fields: str) -> DataFrame:
    """Change batches sent as ``{"rows": [{...}, ...]}``: one row per record, in order.

    ``fields`` is the record schema as a DDL string; fields a record lacks are
    NULL and extra fields are ignored. Bodies that are not an object with a
    non-empty ``rows`` array yield a single row with ``reason`` ``empty``.
    Output: ``id_col``, 1-based ``seq`` (NULL on refusals), the fields, and ``reason``.
    """
    parsed = requests.select(id_col, F.from_json(F.col(body_col), f"rows array<struct<{fields}>>").alias("_b"))
    ok = F.coalesce(F.size("_b.rows") > F.lit(0), F.lit(False))
    exploded = parsed.select(
        id_col, ok.alias("_ok"),
        F.posexplode_outer(F.when(ok, F.col("_b.rows"))).alias("_pos", "_rec"),
    )
    names = [f.strip().split(" ", 1)[0] for f in fields.split(",")]
    return exploded.select(
        id_col, (F.col("_pos") + F.lit(1)).cast("bigint").alias("seq"),
        *[F.col(f"_rec.{n}").alias(n) for n in names],
        F.when(~F.col("_ok"), F.lit("empty")).alias("reason"),
    )
