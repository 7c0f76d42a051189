"""Copy of gold tables and marts into a relational database for reporting tools.

Each table is written with Spark's JDBC writer: rows are sent by every task
in batches over its own connection, so the copy is as parallel as the
DataFrame (``num_partitions`` caps the concurrent connections the database
sees).  The JDBC driver of the target database must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_tables(tables: dict[str, DataFrame], url: str, properties: dict[str, str],
                  schema: str = "gold", mode: str = "overwrite", num_partitions: int = 8,
                  batch_size: int = 10_000) -> None:
    """Write each DataFrame to ``<schema>.<name>`` at the JDBC ``url``.

    With ``overwrite`` the tables are truncated and refilled (``truncate``
    keeps their definitions, grants and indexes).
    """
    for name, df in tables.items():
        (
            df.coalesce(num_partitions)
            .write.mode(mode)
            .option("truncate", "true")
            .option("batchsize", str(batch_size))
            .jdbc(url, f"{schema}.{name}", properties=properties)
        )
