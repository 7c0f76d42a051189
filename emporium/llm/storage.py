"""Intermediate tables in shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from emporium.session import checkpoint_root


def small_batches(spark: SparkSession) -> None:
    """Send rows to Python a few MB at a time, however long their texts are, where the session has no limit of its own."""
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, "4m")


def work_path(spark: SparkSession, name: str) -> str:
    """A new folder for one run, below the checkpoint folder that all executors share."""
    small_batches(spark)
    return f"{checkpoint_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query when it ends, not when the driver happens to collect its garbage.

    For queries whose results are stored, so that nothing reads their shuffle files again.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back, so that later steps neither recompute it nor depend on one executor."""
    path = work_path(df.sparkSession, name)
    with brief_shuffles(df.sparkSession):
        df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table._work_path = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that :func:`stored` made in this run and that no later step reads."""
    path = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(table._work_path)
    path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
