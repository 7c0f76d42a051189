"""Running micro-batch jobs with replay-safe, per-batch outputs.

Every streaming job here uses ``foreachBatch``.  Each batch writes its
outputs to folders named by the batch id (``<sink>/<output>/batch_id=<n>``),
overwriting them, so a batch that is retried after a failure replaces what
its first attempt wrote instead of adding to it.  Progress lives in the
query's checkpoint; stopping and restarting resumes at the first batch that
was not committed, and no message is lost or counted twice.

Outputs are partial results that combine associatively (keyed minimum and
maximum, sums); readers combine all batch folders, which gives the same
table for any batch size and after any number of restarts.  A compaction
combines the partial rows so far, still with the order of their deliveries,
and records the last batch it covers; readers then start from there and read
only later batches, so reads stay proportional to the table, not to the
history of batches.  An older delivery that arrives after a compaction thus
finds its place as if all had been combined at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from emporium.sources.store import TableStore


def write_batch(df: DataFrame, sink: str, output: str, batch_id: int) -> None:
    """Write one batch's output, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{sink}/{output}/batch_id={batch_id}")


def read_batches(spark: SparkSession, sink: str, output: str, schema: StructType,
                 after_batch: int | None = None) -> DataFrame:
    """Batch outputs of ``output``, only those after ``after_batch`` when given.

    Empty (with ``schema``) before the first batch.  ``batch_id`` is a
    partition column, so skipping compacted batches prunes their folders.
    """
    full = StructType(schema.fields + [f for f in StructType.fromDDL("batch_id int").fields
                                       if f.name not in schema.fieldNames()])
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{sink}/{output}")
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(f"{sink}/{output}")
    return df.where(F.col("batch_id") > after_batch) if after_batch is not None else df


def compacted_through(store: TableStore, name: str) -> int | None:
    """Highest batch id folded into the compacted table ``name`` (None before any compaction)."""
    if not store.exists(f"{name}_compacted_through"):
        return None
    return store.read(f"{name}_compacted_through").first()["batch_id"]


def record_compaction(store: TableStore, name: str, batch_id: int) -> None:
    """Record that batches up to ``batch_id`` are folded into the compacted table ``name``."""
    marker = store.spark.createDataFrame([(batch_id,)], "batch_id int")
    store.publish(f"{name}_compacted_through", marker)


def read_partials(spark: SparkSession, sink: str, output: str, schema: StructType, store: TableStore | None = None
                  ) -> DataFrame:
    """The partial rows of all batches; those up to the last compaction in ``store`` come combined."""
    after = compacted_through(store, output) if store is not None else None
    parts = read_batches(spark, sink, output, schema, after).drop("batch_id")
    return parts if after is None else parts.unionByName(store.read(output))


def compact_partials(spark: SparkSession, sink: str, output: str, schema: StructType,
                     combine: Callable[[DataFrame], DataFrame], store: TableStore) -> None:
    """Combine the partial rows of all batches so far.

    Combining a batch twice changes nothing, so a stop between the two writes is harmless.
    """
    last = read_batches(spark, sink, output, schema).agg(F.max("batch_id")).first()[0]
    if last is not None and last != compacted_through(store, output):
        store.publish(output, combine(read_partials(spark, sink, output, schema, store)))
        record_compaction(store, output, last)


def run_stream(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True, processing_time: str | None = None,
               query_name: str | None = None) -> StreamingQuery:
    """Start ``process`` on every micro-batch of ``stream``.

    With ``available_now`` the query processes everything available (in as
    many batches as the source's rate limits give) and stops; otherwise it
    triggers every ``processing_time``.  The caller waits on the query.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_completion(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process all available input, then return (raises if a batch failed)."""
    query = run_stream(stream, process, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
