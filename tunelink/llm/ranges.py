"""Finding the range of a number among sorted boundaries inside an expression."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column
from pyspark.sql import functions as F


def range_number(value: Column, starts: list[int]) -> Column:
    """How many of the sorted ``starts`` are at most ``value``; a null value counts none.

    The boundaries are searched in two steps, through the first of each group
    and then through one group, so the work grows with their number's root.
    """
    if not starts:
        return F.lit(0)
    width = isqrt(len(starts)) + 1
    groups = [starts[i: i + width] for i in range(0, len(starts), width)]

    def upto(numbers: Column) -> Column:
        return F.size(F.filter(numbers, lambda start: start <= value))

    def longs(numbers: list[int]) -> Column:
        return F.lit(numbers).cast("array<bigint>")

    group = upto(longs([g[0] for g in groups]))
    inside = F.element_at(F.array(*(longs(g) for g in groups)), F.greatest(group, F.lit(1)))
    return F.when(value.isNull() | (group == 0), 0).otherwise((group - 1) * width + upto(inside))
