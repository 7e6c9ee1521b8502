"""Splitting rows into shards of nearly equal size by sampled splitters.

Keys are sampled in proportion to row size, quantiles of the sample cut the key
space into ranges, and the measured size of each range places its rows on one
line of bytes, which the shards divide evenly. A range that turns out overfull,
because one key holds much of the data, is subdivided by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelink.llm.ranges import range_number
from tunelink.session import materialize

RANGES_PER_SHARD = 4
SAMPLES_PER_RANGE = 64
WHOLE_GROUP = 0.05  # groups of equal keys up to this part of a shard are never split


def _splitters(rows: DataFrame, total: int, ranges: int, seed: int) -> list[int]:
    """Keys that cut a size-weighted sample into equal parts; a key worth several parts gets a range of its own."""
    wanted = ranges * SAMPLES_PER_RANGE
    chance = F.pmod(F.xxhash64("key", "id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    sample = (rows.select("key", F.floor(F.col("size") * (wanted / total) + chance).alias("draws")).where("draws > 0")
              .groupBy("key").agg(F.sum("draws").alias("draws")))
    upto = F.sum("draws").over(Window.orderBy("key").rowsBetween(Window.unboundedPreceding, 0))
    part = F.floor(F.col("upto") * ranges / F.lit(wanted))
    cuts = (sample.withColumn("upto", upto)
            .select("key", (part - F.floor((F.col("upto") - F.col("draws")) * ranges / F.lit(wanted))).alias("parts"))
            .where("parts > 0").collect())
    return sorted({key for key, _ in cuts} | {key + 1 for key, parts in cuts if parts > 1 and key < (1 << 63) - 1})


def shard_rows(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    ``rows`` has ``key`` (a long that spreads the rows, such as a hash of what
    should stay together), ``id`` and ``size`` (a positive long), and may carry
    more columns. Shards differ in size by about a row, or by ``WHOLE_GROUP`` of
    a shard where rows with equal keys are kept together; larger groups are
    split. The same rows get the same sizes again, whatever their order.
    An empty table stays empty.
    """
    rows = materialize(rows)
    total = rows.agg(F.sum("size")).first()[0] or 1
    ranges = shards * RANGES_PER_SHARD
    ranged = rows.withColumn("range", range_number(F.col("key"), _splitters(rows, total, ranges, seed)))

    fair = F.lit(total / ranges)
    by_range = (ranged.groupBy("range").agg(F.sum("size").alias("size"), (F.min("key") == F.max("key")).alias("one_key"))
                .select("range", "one_key", F.when(F.col("size") > 2 * fair, F.ceil(F.col("size") / fair)).otherwise(1)
                        .cast("bigint").alias("pieces")))
    placed = (ranged.join(F.broadcast(by_range), "range")  # a row for each range
              .withColumn("piece", F.pmod(F.when(F.col("one_key"), F.xxhash64("id")).otherwise(F.xxhash64("key")),
                                          F.col("pieces"))).drop("one_key", "pieces"))
    before = Window.orderBy("range", "piece").rowsBetween(Window.unboundedPreceding, -1)
    bases = (placed.groupBy("range", "piece").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
             .select("range", "piece", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("bytes_before"),
                     F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before")))

    inside = Window.partitionBy("range", "piece").orderBy("key", "id", "size")
    group = Window.partitionBy("range", "piece", "key")
    line = (placed.join(F.broadcast(bases), ["range", "piece"])  # at most three pieces for each range
            .withColumn("end", F.col("bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("number", F.col("rows_before") + F.row_number().over(inside))
            .withColumn("group_end", F.max("end").over(group)).withColumn("group_size", F.sum("size").over(group)))
    middle = (F.when(F.col("group_size") <= WHOLE_GROUP * total / shards, F.col("group_end") - F.col("group_size") / 2)
              .otherwise(F.col("end") - F.col("size") / 2))
    sharded = line.withColumn("shard", F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int"))
    firsts = sharded.groupBy("shard").agg(F.min("number").alias("first"))
    return (sharded.join(F.broadcast(firsts), "shard")  # a row for each shard
            .select(*rows.columns, "shard", (F.col("number") - F.col("first")).alias("slot")))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    Needs ``doc_id`` and ``text``. A document's size is its text's UTF-8 bytes
    plus 16 for its record; a null text has none. Equal texts stay in one shard
    unless together they would outweigh ``WHOLE_GROUP`` of it. Returns
    ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.xxhash64(text).alias("key"), F.col("doc_id").alias("id"),
                       (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_rows(rows, shards).select(F.col("id").alias("doc_id"), "size", "text_crc32", "shard", "slot")
