"""Building a Spark session for running the jobs from the command line."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  app_name: str = "lotledger") -> SparkSession:
    """A session with the settings the jobs assume.

    Times are wall-clock values without zone, so the session zone is pinned to
    UTC. AQE re-plans joins at run time and splits skewed join partitions.
    Constraint propagation is off: the parsing jobs build wide expressions
    (header resolution, Unicode trimming) on which it spends seconds of
    planning time and infers nothing useful.
    ``checkpoint_dir`` is only applied when the cluster does not already name
    one in ``spark.checkpoint.dir``.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.constraintPropagation.enabled", "false")
    )
    spark = b.getOrCreate()
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None) -> str | None:
    """Use the configured checkpoint folder; set ``fallback`` only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if fallback:
        sc.setCheckpointDir(fallback)
        return fallback
    return None
