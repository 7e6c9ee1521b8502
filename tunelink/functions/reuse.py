"""Build large column expressions once per application and reuse them.

Expressions such as the meta-tag extraction hold hundreds of nodes; building
them through the Python API costs a noticeable fraction of a second per query.
A built ``Column`` is immutable and can be used in any DataFrame of the same
application, so builders are memoised per SparkContext and input column name.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F


def by_column_name(builder: Callable[..., Column]) -> Callable[..., Column]:
    """Memoise ``builder`` when it is called with column names (strings) only."""
    cache: dict[tuple, Column] = {}

    @functools.wraps(builder)
    def wrapper(*args, **kwargs):
        if not all(isinstance(a, str) for a in args) or kwargs:
            return builder(*[F.col(a) if isinstance(a, str) else a for a in args], **kwargs)
        sc = SparkContext._active_spark_context
        key = (id(sc), sc.applicationId if sc is not None else None, *args)
        if key not in cache:
            cache[key] = builder(*[F.col(a) for a in args])
        return cache[key]

    return wrapper
