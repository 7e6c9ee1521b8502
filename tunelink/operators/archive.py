"""The raw archive written by earlier runs: schema, broken lines, compaction, backfill input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelink.functions import payload as J
from tunelink.operators.feed import computed_once, with_payload_fields
from tunelink.operators.shares import ENRICH_INPUT_COLUMNS, post_share_fields

ARCHIVE_KEY = ["batch_time", "file_name", "_line_hash"]


def archive_schema(archive: DataFrame) -> DataFrame:
    """One row: the number of lines, how many are JSON objects, and the union schema of all lines.

    The schema is the merge of every line's schema with types widened
    (``schema_of_variant_agg``), computed with partial aggregation.
    """
    J.allow_repeated_keys(archive.sparkSession)
    doc = J.parse_payload(F.col("value"))
    return archive.select(doc.alias("_doc")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_doc").isNotNull()).alias("json_lines"),
        F.schema_of_variant_agg("_doc").alias("schema"))


def archive_quarantine(archive: DataFrame) -> DataFrame:
    """Stored lines that are broken, each with the first reason that holds."""
    J.allow_repeated_keys(archive.sparkSession)
    parsed = computed_once(archive, "_doc", J.parse_payload(F.col("value")))
    is_obj = J.is_json_object(F.col("value"), F.col("_doc"))
    reason = (F.when(~is_obj, F.lit("not_json"))
              .when(J.has_key(F.col("_doc"), "$._corrupt_record"), F.lit("corrupt_record"))
              .when(J.get_array(F.col("_doc"), "$.entities.urls").isNull(), F.lit("no_urls")))
    corrupt = F.when(F.col("reason") == "corrupt_record", J.get_string(F.col("_doc"), "$._corrupt_record"))
    flagged = parsed.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return flagged.select("batch_time", "file_name", "reason", corrupt.alias("corrupt_text"), "value")


def archive_dedup(archive: DataFrame) -> DataFrame:
    """Each distinct stored line once: where it first appeared and how many copies exist."""
    first = F.min(F.struct("batch_time", "file_name"))
    return (archive.groupBy("value").agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
            .select("value", F.col("_first.batch_time").alias("first_batch"),
                    F.col("_first.file_name").alias("first_file"), "copies"))


def backfill_inputs(archive: DataFrame) -> DataFrame:
    """Every stored line (repeats included) with the fields enrichment needs.

    Lines are identified by (batch_time, file_name, hash of the line), which
    spreads lines without a usable link evenly in the page lookup.
    """
    parsed = post_share_fields(with_payload_fields(archive.withColumn("_line_hash", F.xxhash64("value"))))
    return parsed.select("batch_time", "file_name", "_line_hash", "value", *ENRICH_INPUT_COLUMNS)


def json_table(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines of JSON loaded as a typed table whose schema is the union of all lines' fields.

    The union schema is inferred in one distributed aggregation
    (``schema_of_variant_agg``); only the schema text reaches the driver. Each
    line is then read with that schema; lines that are not JSON objects give a
    row of nulls, and the text of the line is kept in ``_line``.
    """
    J.allow_repeated_keys(lines.sparkSession)
    doc = J.parse_payload(F.col(value_col))
    objects = lines.where(J.is_json_object(F.col(value_col), doc))
    schema = objects.select(doc.alias("_doc")).agg(
        F.schema_of_variant_agg("_doc").alias("s")).first()["s"]
    if not schema or not schema.startswith("OBJECT<"):
        return lines.select(F.col(value_col).alias("_line"))
    typed = F.try_variant_get(doc, "$", _spark_type(schema))
    return lines.select(F.col(value_col).alias("_line"), typed.alias("_row")).select("_line", "_row.*")


def _spark_type(variant_schema: str) -> str:
    """Turn a VARIANT schema text (``OBJECT<a: BIGINT, ...>``) into a Spark type string."""
    import re

    text = variant_schema.replace("OBJECT<", "STRUCT<")
    text = re.sub(r"\b(VARIANT|VOID)\b", "STRING", text)
    return re.sub(r"(?<=[<,]) ?([^:<>,`]+): ", lambda m: f"`{m.group(1).strip()}`: ", text)
