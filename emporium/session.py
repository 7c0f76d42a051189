"""Session settings the jobs rely on.

All calendar logic is UTC, ANSI mode stays on so bad casts fail loudly
instead of producing NULLs, and adaptive execution is on so joins and
aggregations are re-planned with runtime sizes (broadcast conversion,
partition coalescing and skew splitting).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every job needs for correct results.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}

#: Settings that only change the physical plan; applied when unset.
PERFORMANCE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "emporium", driver_memory: str = "8g",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs in this package."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in {**REQUIRED_CONF, **PERFORMANCE_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session.

    Performance settings are only filled in when the session leaves them
    unset, so a cluster's own tuning wins.
    """
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in PERFORMANCE_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and stream checkpoints.

    On a cluster ``spark.checkpoint.dir`` names shared storage that every
    executor can reach, and it is used as is.  Where it is unset, a new folder
    in the session's warehouse is registered, which executors share as well.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rstrip("/")
        configured = f"{spark.conf.get('spark.sql.warehouse.dir')}/_emporium-{uuid.uuid4().hex}"
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")
