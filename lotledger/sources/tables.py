"""Reading the ledgers and request tables from a folder of Parquet files.

Each table lives at ``{base}/{name}.parquet``. The ledger readers project to
the canonical schema so that both historical table layouts load the same way:
integer quantities widen to decimals and an absent ``unit_wt`` reads as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOT_COLUMNS = [
    ("lot_no", "string"),
    ("vessel_name", "string"),
    ("owner_name", "string"),
    ("cargo_no", "string"),
    ("bl_no", "string"),
    ("maker", "string"),
    ("cargo_type", "string"),
    ("steel_type", "string"),
    ("size", "string"),
    ("bundle_qty", "decimal(10,1)"),
    ("mt_weight", "decimal(10,3)"),
    ("unit_wt", "decimal(20,6)"),
    ("date_at", "timestamp_ntz"),
]
SHIPMENT_COLUMNS = [
    ("id", "bigint"),
    ("out_no", "string"),
    ("lot_no", "string"),
    ("car_no", "string"),
    ("out_qty", "decimal(10,1)"),
    ("out_date", "timestamp_ntz"),
]
LOT_NAMES = [c for c, _ in LOT_COLUMNS]
SHIPMENT_NAMES = [c for c, _ in SHIPMENT_COLUMNS]
DEFAULTS = {"unit_wt": 0, "out_qty": 0}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One Parquet table of the folder, as stored."""
    return spark.read.parquet(table_path(base, name))


def conform(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Project ``df`` onto ``columns`` with casts; absent columns take their default or NULL."""
    have = set(df.columns)
    out = []
    for name, typ in columns:
        if name in have:
            out.append(F.col(name).cast(typ).alias(name))
        else:
            out.append(F.lit(DEFAULTS.get(name)).cast(typ).alias(name))
    return df.select(*out)


def scan_ledger(df: DataFrame, table: str) -> DataFrame:
    """A ledger in the canonical schema (``table`` is ``lots`` or ``shipments``)."""
    return conform(df, LOT_COLUMNS if table == "lots" else SHIPMENT_COLUMNS)


def read_lots(spark: SparkSession, base: str) -> DataFrame:
    return scan_ledger(read_table(spark, base, "lots"), "lots")


def read_shipments(spark: SparkSession, base: str) -> DataFrame:
    return scan_ledger(read_table(spark, base, "shipments"), "shipments")
