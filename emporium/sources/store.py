"""A versioned Parquet table store for job outputs.

Without a transactional table format a job must never overwrite the files it
is reading, and a failed job must leave the previous table readable.  Every
``publish`` therefore writes a complete new version folder; the write job's
commit marks it complete.  Readers resolve a table name to the newest
committed version; versions whose write never committed are ignored.

A run that writes several tables can switch them together: a store opened with
:meth:`TableStore.lasting` sees the tables as the last run that called
:meth:`TableStore.switch` left them, however far a later run got.

The store lives under a root on shared storage (by default the session's
checkpoint folder), so every executor can read and write it.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emporium.session import checkpoint_root

#: The table that lists the current version of every other table.
CURRENT = "current_tables"


class TableStore:
    """Named, versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._latest: dict[str, str] = {}
        self.row_counts: dict[str, int] = {}
        self._only_listed = False

    @classmethod
    def for_session(cls, spark: SparkSession, name: str | None = None) -> "TableStore":
        """A store in a new folder under the session's checkpoint root."""
        run = name or f"run-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
        return cls(spark, f"{checkpoint_root(spark)}/warehouse/{run}")

    @classmethod
    def lasting(cls, spark: SparkSession, root: str) -> "TableStore":
        """The tables under ``root`` as the last finished run left them, and what this run publishes itself."""
        store = cls(spark, root)
        if store.exists(CURRENT):
            store._latest = {r["name"]: f"{store.root}/{r['version']}" for r in store.read(CURRENT).collect()}
        store._only_listed = True
        return store

    def switch(self) -> None:
        """Make all tables that this store sees current for later runs, in one step."""
        versions = [(n, p.removeprefix(f"{self.root}/")) for n, p in self._latest.items() if n != CURRENT]
        self.publish(CURRENT, self.spark.createDataFrame(versions, "name string, version string").coalesce(1))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def publish(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as a new version of ``name`` and return it read back.

        The version becomes visible only when the write job has committed
        (Spark's committer then leaves a ``_SUCCESS`` marker), so readers
        never see a half-written table.  The row count is observed during the
        write, without a second pass.  Reading the written files back cuts
        the lineage: later steps start from Parquet instead of recomputing
        the plan that produced it.  Partitioned tables are rebalanced on
        their partition columns first, so each folder gets few files while
        adaptive execution still splits an oversized partition value.
        """
        version = f"{self.path(name)}/v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        observation = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
        if partition_by:
            observed = observed.hint("rebalance", *partition_by)
            # Every version is a new folder: overwrite it whole, so the job commit marks it complete.
            (observed.write.mode("overwrite").option("partitionOverwriteMode", "static")
             .partitionBy(*partition_by).parquet(version))
        else:
            observed.write.mode("overwrite").parquet(version)
        self.row_counts[name] = int(observation.get["rows"])
        self._latest[name] = version
        return self.spark.read.schema(df.schema).parquet(version)

    def publish_days(self, name: str, rows: DataFrame, day: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the days of ``name`` that ``rows`` holds and return the whole table; other days keep their files.

        ``rows`` must hold these days whole.  Each call writes its days to a folder of its own, and the table
        ``<name>_days`` says where each day lies.  It is published last, so a run that breaks off changes nothing.
        """
        version = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        folder = f"{self.path(name)}/version={version}"
        rows.hint("rebalance", day, *partition_by).write.partitionBy(day, *partition_by).parquet(folder)
        new = (self.spark.read.schema(rows.schema).parquet(folder).groupBy(day).agg(F.count(F.lit(1)).alias("rows"))
               .withColumn("version", F.lit(version)))
        if self.exists(f"{name}_days"):
            new = new.unionByName(self.read(f"{name}_days").join(new.select(day), day, "left_anti"))
        self.publish(f"{name}_days", new.coalesce(1))
        return self.read_days(name, rows.schema, day)

    def read_days(self, name: str, schema: StructType, day: str) -> DataFrame:
        """The table that :meth:`publish_days` keeps; filters on the day and the other partition columns prune folders."""
        days = self.read(f"{name}_days").select(day, "version").collect()  # a row for each day of the calendar
        if not days:
            return self.spark.createDataFrame([], schema)
        folders = [f"{self.path(name)}/version={d['version']}/{day}={d[day]}" for d in days]
        table = self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(*folders)
        return table.select(*schema.names)

    def publish_all(self, tables: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None,
                    threads: int = 4) -> dict[str, DataFrame]:
        """Publish independent tables concurrently (one Spark job per table, run side by side)."""
        partition_by = partition_by or {}
        with ThreadPoolExecutor(max_workers=max(1, min(threads, len(tables)))) as pool:
            futures = {name: pool.submit(self.publish, name, df, partition_by.get(name))
                       for name, df in tables.items()}
            return {name: future.result() for name, future in futures.items()}

    def _versions(self, name: str) -> list[str]:
        """Committed version folders of ``name``, oldest first (Hadoop file system listing)."""
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path
        base = hadoop_path(self.path(name))
        fs = base.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(base):
            return []
        versions = []
        for status in fs.listStatus(base):
            folder = status.getPath()
            if status.isDirectory() and folder.getName().startswith("v") and \
                    fs.exists(hadoop_path(folder, "_SUCCESS")):
                versions.append(folder.toString())
        return sorted(versions)

    def latest_path(self, name: str) -> str | None:
        if name not in self._latest and self._only_listed:
            return None
        if name not in self._latest:
            versions = self._versions(name)
            if not versions:
                return None
            self._latest[name] = versions[-1]
        return self._latest[name]

    def exists(self, name: str) -> bool:
        return self.latest_path(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.latest_path(name)
        if path is None:
            raise KeyError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(path)
