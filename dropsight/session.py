"""Spark session settings that every job relies on.

All calendar logic (UTC dates, hours and minutes) assumes the session time
zone is UTC, so every public job calls :func:`ensure_utc` on the session it
is given.  :func:`get_or_create_session` is a convenience for scripts and
tests; on a cluster the session comes from the launcher.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (days and hours are UTC everywhere)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def get_or_create_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "dropsight",
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """Build (or reuse) a session configured for the library.

    Adaptive execution re-plans joins and coalesces partitions from runtime
    statistics; skew-join splitting handles hot wallets or transactions.  A
    checkpoint folder is set only when the cluster did not name one, and a
    local temporary folder only for a local master.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.optimizer.runtime.bloomFilter.enabled", "true")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    spark = builder.getOrCreate()
    ensure_utc(spark)
    if not checkpoint_root(spark) and (checkpoint_dir or master.startswith("local")):
        folder = checkpoint_dir or tempfile.mkdtemp(prefix="dropsight-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, folder)
        spark.sparkContext.setCheckpointDir(folder)
    return spark
