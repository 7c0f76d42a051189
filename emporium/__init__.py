"""emporium: an e-commerce event warehouse on Apache Spark.

Raw JSON messages from six event topics (orders, payments, users, product
catalog, inventory, shipping) are decoded, checked against per-topic
contracts and landed in a bronze table; rejected messages become dead
letters.  Bronze is reduced to the current state of each business entity
(silver), a star schema (dimensions and facts) and four reporting marts
(gold).  Fraud and low-stock alerts, pipeline metrics and declarative data
quality checks run beside the main flow.

Everything is expressed with the DataFrame API so that Catalyst and adaptive
query execution plan the work; there are no row-at-a-time Python UDFs.

Layout:

* ``functions``  Column-level helpers (JSON field typing, ISO-8601 parsing,
  money rounding, risk scores).
* ``sources``    Table and message readers, the versioned table store and
  the outbound sinks (dead-letter topic, database export).
* ``operators``  DataFrame-to-DataFrame building blocks: ingest, staging,
  silver, gold, marts, merges, alerts, metrics and quality checks.
* ``plans``      Whole jobs that read stored tables, run operators in order
  and publish their outputs.
* ``streaming``  Structured Streaming drivers of the same operators.
"""

__version__ = "0.1.0"
