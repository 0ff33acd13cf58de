"""Writing ledgers and exports.

Ledgers are never changed in place: every change job writes a new version
folder (``<root>/v=<n>``) and readers take the newest committed one. Writers
never overwrite: a folder that exists is an error, and numbered folders are
always new. Spark's
file committer only makes a folder visible when its job commits, so a job
that stops half-way leaves the previous version current, and rerunning it is
safe. The append-once helpers skip keys a committed earlier run already
wrote, so a rerun after a stop appends nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def _children(spark: SparkSession, folder: str, prefix: str) -> list[tuple[int, object]]:
    jpath, fs = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    out = []
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            out.append((int(name[len(prefix):]), st.getPath()))
    return sorted(out, key=lambda x: x[0])


def committed_children(spark: SparkSession, folder: str, prefix: str,
                       marker: str = "_SUCCESS") -> list[tuple[int, str]]:
    """``(n, path)`` of sub-folders named ``<prefix><n>`` holding ``marker`` (a committed write), in order."""
    _, fs = _fs(spark, folder)
    out = []
    for n, path in _children(spark, folder, prefix):
        if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(path, marker)):
            out.append((n, path.toString()))
    return out


def next_child(spark: SparkSession, folder: str, prefix: str) -> str:
    """A new sub-folder name ``<prefix><n>`` above every existing one, committed or not.

    Writers never reuse a folder, so nothing a caller or an earlier run left
    behind is overwritten or removed.
    """
    existing = _children(spark, folder, prefix)
    n = existing[-1][0] + 1 if existing else 1
    return f"{folder.rstrip('/')}/{prefix}{n}"


def write_counted(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> int:
    """Write ``df`` and return how many rows were written (observed during the write itself)."""
    obs = Observation("written")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(fmt).mode(mode).save(path)
    return int(obs.get["rows"])


def write_new_version(df: DataFrame, root: str) -> tuple[str, int]:
    """Write ``df`` as the next version under ``root``; returns ``(path, rows)``."""
    path = next_child(df.sparkSession, root, "v=")
    return path, write_counted(df, path)


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed version under ``root``, or ``None``."""
    done = committed_children(spark, root, "v=")
    return spark.read.parquet(done[-1][1]) if done else None


def committed_keys(spark: SparkSession, folder: str, key: str) -> DataFrame | None:
    """Distinct ``key`` values of every committed run under ``folder``."""
    runs = committed_children(spark, folder, "run=")
    if not runs:
        return None
    return spark.read.parquet(*[p for _, p in runs]).select(key).distinct()


def append_run(df: DataFrame, folder: str) -> tuple[str, int]:
    """Write ``df`` as the next run under ``folder``; returns ``(path, rows)``."""
    path = next_child(df.sparkSession, folder, "run=")
    return path, write_counted(df, path)


def write_json_lines(df: DataFrame, folder: str, column: str = "json") -> int:
    """One JSON text line per row."""
    return write_counted(df.select(column), folder, fmt="text")


def write_text_export(df: DataFrame, folder: str) -> int:
    """Tab-separated text files with a header line; values are written as they are."""
    obs = Observation("export")
    (df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
     .option("sep", "\t").option("header", "true").option("quote", "").csv(folder))
    return int(obs.get["rows"])


def freeze_for_write(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder so that it is computed once before several writes."""
    from ..functions.ordering import freeze

    return freeze(df)
