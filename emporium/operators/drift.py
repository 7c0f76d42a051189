"""Schema drift: which fields producers really send, against what their topic's contract declares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions import json as J
from emporium.operators.contracts import CONTRACTS
from emporium.operators.ingest import DEFAULT_SCHEMA_VERSION, MESSAGE_KEY, decode, distinct_messages, event_messages


def _declared_fields(messages: DataFrame) -> DataFrame:
    """A row for each field of each contract, with the JSON types that it allows."""
    rows = [(topic, f.name, (["integer", "number"] if f.type == "number" else [f.type]) + ["null"] * f.nullable)
            for topic, fields in CONTRACTS.items() for f in fields]
    return messages.sparkSession.createDataFrame(rows, "topic string, field_name string, allowed array<string>")


def event_field_report(messages: DataFrame) -> DataFrame:
    """Per topic, schema version, top-level field and JSON type: messages, when they arrived, and a verdict.

    Counts distinct messages whose value is a JSON object.  A required field that a message lacks
    counts with the type ``missing``, so the types of a required field add up to all messages.
    ``status`` is ``undeclared`` for fields that the contract doesn't name, ``ok`` for allowed
    types and otherwise ``violation``; allowed values and minimums play no part.
    """
    required = F.create_map(*[x for topic, fields in CONTRACTS.items()
                              for x in (F.lit(topic), F.array(*[F.lit(f.name) for f in fields if f.required]))])
    version = J.member(F.col("json"), "schema_version")
    objects = (decode(distinct_messages(event_messages(messages))).where("is_object")
               .select(*MESSAGE_KEY, "arrival_ts", F.try_variant_get("json", "$", "map<string,variant>").alias("sent"),
                       F.when(J.kind(version) == "string", F.try_variant_get(version, "$", "string")).alias("version")))
    lacking = F.transform(F.array_except(F.element_at(required, F.col("topic")), F.map_keys("sent")),
                          lambda name: F.struct(name.alias("key"), F.lit(None).cast("variant").alias("value")))
    fields = objects.select("topic", "arrival_ts", F.coalesce("version", F.lit(DEFAULT_SCHEMA_VERSION)).alias("schema_version"),
                            F.explode(F.concat(F.map_entries("sent"), lacking)).alias("field"))
    report = (fields.select("topic", "schema_version", F.col("field.key").alias("field_name"),
                            J.kind(F.col("field.value")).alias("json_type"), "arrival_ts")
              .groupBy("topic", "schema_version", "field_name", "json_type")
              .agg(F.count(F.lit(1)).alias("messages"), F.min("arrival_ts").alias("first_seen"),
                   F.max("arrival_ts").alias("last_seen")))
    status = (F.when(F.col("allowed").isNull(), "undeclared")
              .when(F.array_contains("allowed", F.col("json_type")), "ok").otherwise("violation"))
    return (report.join(F.broadcast(_declared_fields(messages)), ["topic", "field_name"], "left")
            .select("topic", "schema_version", "field_name", "json_type", status.alias("status"), "messages",
                    "first_seen", "last_seen"))
