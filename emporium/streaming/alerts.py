"""Fraud and low-stock alert jobs as streams.

Each micro-batch reduces its qualifying deliveries to one partial row per
event id and writes it to the batch's folder.  The alert table is the stored
alerts merged with all partials (see :mod:`emporium.operators.alerts`), so a
restart from the checkpoint, a retried batch or a different batch size all
give the same table.  Bad messages are skipped inside the batch; they never
stop the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from emporium.operators import alerts as A
from emporium.sources.store import TableStore
from emporium.streaming.runner import compact_partials, read_partials, run_to_completion, write_batch

PARTIALS = "alert_partials"

_ORDER = "struct<arrival_ts:timestamp,partition:int,offset:bigint>"
FRAUD_PARTIAL_SCHEMA = (
    f"event_id string, first struct<order:{_ORDER},order_id:string,user_id:string,amount:decimal(12,2),"
    f"risk_score:decimal(5,2),reason:string,event_timestamp:timestamp>, "
    f"last struct<order:{_ORDER},risk_score:decimal(5,2)>"
)
STOCK_PARTIAL_SCHEMA = (
    f"event_id string, first struct<order:{_ORDER},product_id:string,sku:string,stock_level:int,"
    f"threshold:int,warehouse_id:string,alert_message:string,event_timestamp:timestamp>, "
    f"last struct<order:{_ORDER},stock_level:int>"
)


def fraud_alert_stream(messages: DataFrame, sink: str, checkpoint: str,
                       threshold: float = A.FRAUD_THRESHOLD) -> None:
    """Process all available payment messages into per-batch alert partials."""
    def process(batch: DataFrame, batch_id: int) -> None:
        parts = A.partials(A.fraud_candidates(batch, threshold), A.FRAUD_FIRST, A.FRAUD_LAST)
        write_batch(parts, sink, PARTIALS, batch_id)

    run_to_completion(messages, process, checkpoint)


def low_stock_alert_stream(messages: DataFrame, sink: str, checkpoint: str,
                           threshold: int = A.LOW_STOCK_THRESHOLD) -> None:
    """Process all available inventory messages into per-batch alert partials."""
    def process(batch: DataFrame, batch_id: int) -> None:
        parts = A.partials(A.low_stock_candidates(batch, threshold), A.STOCK_FIRST, A.STOCK_LAST)
        write_batch(parts, sink, PARTIALS, batch_id)

    run_to_completion(messages, process, checkpoint)


def fraud_alert_table(spark: SparkSession, existing: DataFrame, sink: str, store: TableStore | None = None
                      ) -> DataFrame:
    """Fraud alerts from before the stream merged with all its batches (combined ones from ``store``)."""
    parts = read_partials(spark, sink, PARTIALS, StructType.fromDDL(FRAUD_PARTIAL_SCHEMA), store)
    return A.merge_alerts(existing, parts, A.FRAUD_COLUMNS, A.FRAUD_LAST)


def low_stock_alert_table(spark: SparkSession, existing: DataFrame, sink: str, store: TableStore | None = None
                          ) -> DataFrame:
    """Low-stock alerts from before the stream merged with all its batches (combined ones from ``store``)."""
    parts = read_partials(spark, sink, PARTIALS, StructType.fromDDL(STOCK_PARTIAL_SCHEMA), store)
    return A.merge_alerts(existing, parts, A.STOCK_COLUMNS, A.STOCK_LAST)


def compact_alerts(spark: SparkSession, sink: str, schema: str, store: TableStore) -> None:
    """Combine the batches so far; ``schema`` is that of the alert's partial rows."""
    compact_partials(spark, sink, PARTIALS, StructType.fromDDL(schema), A.combine, store)
