"""Numbering all rows of a table in order without sending them through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelink.session import materialize

ROW_BITS = 33  # monotonically_increasing_id keeps a row's place in its partition in so many low bits


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``, the row's number from 1 in the given order, as a long.

    Rows are dealt into ranges of the order and sorted there; each range adds
    the number of rows in all ranges before it. Give an order without ties if
    every run must number alike. The table is stored once, so keep it narrow.
    """
    placed = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", ROW_BITS)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_base"))  # a row for each partition
    in_part = F.col("_place").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return (placed.join(F.broadcast(bases), part == F.col("_part"))
            .select(*df.columns, (F.col("_base") + in_part + 1).alias(name)))
