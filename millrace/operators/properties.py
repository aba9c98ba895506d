"""What the properties of events hold, learned from their JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of values by the beginning of their type's name; all others are numbers.
KINDS = {"VOID": "null", "STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array"}


def parsed_object(text: Column) -> Column:
    """``text`` as a ``VARIANT`` if it is one JSON object in which no object names a property twice, else null.

    The parser stops behind the first value.  Text that is valid both as the
    only element of an array and as a property has nothing behind its value.
    """
    element = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$[0]", "variant")
    alone = F.try_parse_json(F.concat(F.lit('{"":'), text, F.lit("}"))).isNotNull()
    second = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$[1]", "variant")
    return F.when(alone & second.isNull() & F.schema_of_variant(element).startswith("OBJECT"), element)


def broken_properties(events: DataFrame) -> DataFrame:
    """The rows of ``events`` whose ``props`` are not a proper JSON object."""
    return events.filter(parsed_object(F.col("props")).isNull())


def property_report(events: DataFrame) -> DataFrame:
    """``event_type, property, value_type, n, smallest, largest`` over all rows with proper ``props``."""
    parsed = events.select("event_type", parsed_object(F.col("props")).alias("props")).filter("props is not null")
    values = parsed.lateralJoin(events.sparkSession.tvf.variant_explode(F.col("props").outer()))
    name = F.schema_of_variant("value")
    kind = F.coalesce(*[F.when(name.startswith(k), v) for k, v in KINDS.items()], F.lit("number"))
    number = F.when(kind == "number", F.try_variant_get("value", "$", "double"))
    values = values.select("event_type", F.col("key").alias("property"), kind.alias("value_type"), number.alias("number"))
    return values.groupBy("event_type", "property", "value_type").agg(
        F.count(F.lit(1)).alias("n"), F.min("number").alias("smallest"), F.max("number").alias("largest")
    )
