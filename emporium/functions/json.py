"""Column helpers for JSON payloads held as Spark VARIANT values.

A payload is parsed once with ``try_parse_json`` and every field is read from
the resulting variant.  Variant keeps what ``from_json`` loses: a missing
field (SQL NULL) differs from a JSON ``null`` (variant type ``VOID``), and a
number stays a number instead of being coerced to text.  The JSON type of a
field is read with ``schema_of_variant``; casting helpers such as
``try_variant_get(..., 'int')`` are lenient (they accept ``"7"``, ``true`` and
``1.5``), so type checks never rely on them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """Parse JSON text into a variant; NULL when it is not one JSON value."""
    return F.try_parse_json(text)


def member(v: Column, name: str) -> Column:
    """The field ``name`` of a JSON object as a variant (NULL when absent)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def get(v: Column, name: str, spark_type: str) -> Column:
    """Field ``name`` cast to ``spark_type``; NULL when absent, null or not castable."""
    return F.try_variant_get(v, f"$.{name}", spark_type)


def text(v: Column, name: str) -> Column:
    """Field ``name`` as text; JSON null and absent fields give NULL."""
    return get(v, name, "string")


def kind(value: Column) -> Column:
    """JSON Schema type name of a variant value.

    Returns one of ``missing`` (SQL NULL input), ``null``, ``string``,
    ``boolean``, ``integer``, ``number``, ``object``, ``array``.  A number with a
    zero fraction (``2.0``, ``1e10``) is an ``integer``, as JSON Schema defines.
    """
    return kind_of_schema(F.schema_of_variant(value), F.try_variant_get(value, "$", "double"))


def kind_of_schema(schema: Column, as_double: Column) -> Column:
    """:func:`kind` from a precomputed ``schema_of_variant`` text and double value."""
    return (
        F.when(schema.isNull(), F.lit("missing"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
        .when(schema.startswith("DECIMAL") & schema.endswith(",0)"), F.lit("integer"))
        .when(schema.startswith("DECIMAL"), F.lit("number"))
        .when(schema.isin("DOUBLE", "FLOAT") & (as_double == F.floor(as_double)), F.lit("integer"))
        .when(schema.isin("DOUBLE", "FLOAT"), F.lit("number"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("other"))
    )


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def raw_wrapper(text_value: Column) -> Column:
    """``{"raw": <text>}`` as JSON text, the payload of undecodable dead letters."""
    return F.to_json(F.struct(text_value.alias("raw")), {"ignoreNullFields": "false"})
