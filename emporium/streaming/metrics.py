"""Per-minute message counts as a stream.

What has been seen is kept as ranges of offsets: each micro-batch writes, for each topic,
partition and minute of arrival, the runs of consecutive offsets that it brings.  Counts are
taken on read from the union of all ranges, so a topic that lags by days, a replayed message or
a restart never changes a count, and the open minute grows as messages arrive.  Each run ends
by uniting the ranges so far; what is stored then depends on the minutes and the gaps in the
offsets, not on the number of messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emporium.operators import metrics as X
from emporium.sources.store import TableStore
from emporium.streaming.runner import compact_partials, read_partials, run_to_completion, write_batch

RANGES = "offset_ranges"
RANGE_SCHEMA = (StructType().add("topic", "string").add("partition", "integer").add("minute_start", "timestamp")
                .add("first", "long").add("last", "long"))


def offset_ranges(messages: DataFrame) -> DataFrame:
    """The runs of consecutive offsets of each topic, partition and minute of arrival."""
    return united(messages.select("topic", "partition", F.date_trunc("minute", "arrival_ts").alias("minute_start"),
                                  F.col("offset").alias("first"), F.col("offset").alias("last")))


def united(ranges: DataFrame) -> DataFrame:
    """The same offsets in the fewest ranges: those that overlap or follow each other become one."""
    minute = ["topic", "partition", "minute_start"]
    in_order = Window.partitionBy(*minute).orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") > F.col("reached") + 1, F.lit(True)).cast("int")
    return (ranges.withColumn("reached", reached).withColumn("run", F.sum(begins).over(in_order.rowsBetween(
        Window.unboundedPreceding, Window.currentRow)))
            .groupBy(*minute, "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run"))


def minute_stream(messages: DataFrame, sink: str, checkpoint: str) -> None:
    """Record the offsets and arrival minutes of all available messages."""
    run_to_completion(messages, lambda batch, batch_id: write_batch(offset_ranges(batch), sink, RANGES, batch_id), checkpoint)


def counted_minutes(spark: SparkSession, sink: str, store: TableStore | None = None) -> DataFrame:
    """The count of every minute recorded by the stream, empty minutes filled with 0."""
    ranges = united(read_partials(spark, sink, RANGES, RANGE_SCHEMA, store))
    return X.fill_minutes(ranges.groupBy("minute_start").agg(F.sum(F.col("last") - F.col("first") + 1).alias("events")))


def events_per_minute_stream(spark: SparkSession, messages: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Process available messages, unite the ranges so far and return the per-minute series."""
    store = TableStore(spark, f"{sink}/tables")
    minute_stream(messages, sink, checkpoint)
    compact_partials(spark, sink, RANGES, RANGE_SCHEMA, united, store)
    return counted_minutes(spark, sink, store)
