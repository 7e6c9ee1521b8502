"""Reading fields out of raw JSON payloads.

A payload is parsed once into a VARIANT column; every field is then read by
path, so a post is never re-parsed per field. All helpers are built-in
expressions that stay inside whole-stage code generation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# JSON white space: space, tab, line feed, carriage return.
JSON_WHITESPACE = " \t\n\r"

# Stands after a value to show that the parser got past it. Random, so that no payload can hold it.
END_MARK = uuid.uuid4().hex

INTEGER_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let objects repeat a key, as JSON does; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_payload(value: Column) -> Column:
    """Parse a JSON string into a VARIANT; null when it is not exactly one valid JSON value."""
    marked = F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{END_MARK}"]')))
    return F.when(F.try_variant_get(marked, "$[1]", "string") == END_MARK, F.try_variant_get(marked, "$[0]", "variant"))


def is_json_object(value: Column, doc: Column) -> Column:
    """True when the whole value, apart from surrounding white space, is one JSON object."""
    trimmed = F.btrim(value, F.lit(JSON_WHITESPACE))
    return F.coalesce(doc.isNotNull() & trimmed.startswith("{") & trimmed.endswith("}"), F.lit(False))


def has_key(doc: Column, path: str) -> Column:
    """True when the path exists in the document, even with a JSON null value."""
    return F.coalesce(F.try_variant_get(doc, path, "variant").isNotNull(), F.lit(False))


def get_string(doc: Column, path: str) -> Column:
    """The value at ``path`` as text: strings as stored, other values as their JSON text."""
    return F.try_variant_get(doc, path, "string")


def get_integer(doc: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON integer that fits in 64 bits, else null."""
    kind = F.schema_of_variant(F.try_variant_get(doc, path, "variant"))
    return F.when(kind.isin(*INTEGER_VARIANT_TYPES), F.try_variant_get(doc, path, "bigint"))


def get_id(doc: Column, path: str) -> Column:
    """The 64-bit id at ``path``, stored as a JSON integer or as a string of digits, else null."""
    text = F.when(F.schema_of_variant(F.try_variant_get(doc, path, "variant")) == "STRING", F.try_variant_get(doc, path, "string"))
    return F.coalesce(get_integer(doc, path), F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint")))


def is_object_at(doc: Column, path: str) -> Column:
    """True when the value at ``path`` is a JSON object."""
    return F.coalesce(F.try_variant_get(doc, path, "map<string,variant>").isNotNull(), F.lit(False))


def get_array(doc: Column, path: str) -> Column:
    """The value at ``path`` as an array of VARIANT, or null when it is not an array."""
    return F.try_variant_get(doc, path, "array<variant>")


def link_list(doc: Column, path: str) -> Column:
    """``expanded_url`` of every element of the link array at ``path``, in order, nulls kept."""
    return F.transform(get_array(doc, path), lambda e: F.try_variant_get(e, "$.expanded_url", "string"))
