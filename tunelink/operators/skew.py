"""Joins that stay balanced when one key holds a large share of the rows.

A shared-link feed is heavy-tailed: a single link can be the first link of a
tenth or more of all posts. ``lookup_join`` looks rows up in a table with at
most one row per key and keeps every task's work bounded:

* rows that need no lookup (null key) get a spread-out key that matches
  nothing, instead of all landing in the one partition of the null key;
* a caller that knows its hot keys (for example from ``heavy_hitters``, or
  ``hot_keys`` over a sample) passes them in: their lookup rows are broadcast
  and joined map-side, so the hot rows are never shuffled. The list is capped
  at ``MAX_HOT_KEYS``, which bounds the broadcast; keys beyond the cap simply
  take the shuffled path, so the result never depends on the list;
* everything else goes through an ordinary shuffled join, whose skewed
  partitions adaptive execution splits at run time
  (``spark.sql.adaptive.skewJoin.enabled``) without an extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelink.session import materialize

MAX_HOT_KEYS = 1000
_NO_MATCH_PREFIX = "\u0000nomatch:"


def hot_keys(df: DataFrame, key: str, sample_fraction: float = 0.01, hot_share: float = 0.005,
             min_sampled: int = 50, seed: int = 17) -> DataFrame:
    """Keys that take at least ``hot_share`` of a sample of ``df`` (and ``min_sampled`` rows).

    At most ``1 / hot_share`` keys can qualify, which bounds the result. This
    costs one sampled pass over ``df``'s plan; jobs that run often should keep
    the result of a previous run instead.
    """
    sampled = df.select(key).where(F.col(key).isNotNull()).sample(fraction=sample_fraction, seed=seed)
    counts = sampled.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    # The sample size is a single row, joined to every key on a constant.
    total = sampled.agg(F.count(F.lit(1)).alias("_total")).withColumn("_one", F.lit(1))
    return (counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
            .where((F.col("_n") >= F.lit(min_sampled)) & (F.col("_n") >= F.col("_total") * F.lit(hot_share)))
            .select(key))


def lookup_join(left: DataFrame, right: DataFrame, key: str, spread_cols: list[str],
                hot: DataFrame | None = None) -> DataFrame:
    """Left join ``left`` to ``right`` (unique on ``key``) on equal ``key``.

    ``spread_cols`` identify a left row; they spread the rows with a null key.
    ``hot`` optionally lists hot key values (one column named ``key``). Every
    left row appears exactly once; right columns are null without a match.
    """
    right_cols = [c for c in right.columns if c != key]
    spread = F.concat(F.lit(_NO_MATCH_PREFIX), F.xxhash64(*[F.col(c) for c in spread_cols]).cast("string"))
    probe = left.select("*", F.coalesce(F.col(key), spread).alias("_join_key"))
    lookup = right.withColumnRenamed(key, "_join_key")
    if hot is None:
        joined = probe.join(lookup, "_join_key", "left")
    else:
        # Stored once: its three uses must see the same keys, and which ones the limit takes may vary.
        hot_list = F.broadcast(materialize(hot.select(F.col(key).alias("_join_key")).distinct().limit(MAX_HOT_KEYS)))
        hot_lookup = lookup.join(hot_list, "_join_key", "left_semi")
        joined_hot = probe.join(hot_list, "_join_key", "left_semi").join(F.broadcast(hot_lookup), "_join_key", "left")
        joined_cold = probe.join(hot_list, "_join_key", "left_anti").join(lookup, "_join_key", "left")
        joined = joined_hot.unionByName(joined_cold)
    return joined.drop("_join_key").select(*left.columns, *right_cols)
