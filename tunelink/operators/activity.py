"""Per-user activity over time: share bursts and listening sessions.

A single automated account can post a large share of the feed, so nothing
here partitions by user alone. Work is keyed by (user, time bucket); what
crosses bucket borders is handled with small per-bucket summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelink.functions import times as T


def user_share_bursts(rows: DataFrame, span_seconds: int = 60) -> DataFrame:
    """Per user: all shares, the most shares in any [t, t + span) window, and its earliest start.

    ``rows`` has ``screen_name`` and ``created_ts``. Windows start at one of the
    user's share times. A window starting in minute bucket b ends in b or b+1,
    so each share is also copied, as a "shadow", into the previous bucket;
    counting within (user, bucket) then sees every share a window can hold.
    """
    span = span_seconds * T.MICROS_PER_SECOND
    base = rows.select("screen_name", F.unix_micros("created_ts").alias("_t"))
    bucket = F.floor(F.col("_t") / F.lit(span))
    copies = F.array(F.struct(bucket.alias("_b"), F.lit(True).alias("_own")),
                     F.struct((bucket - 1).alias("_b"), F.lit(False).alias("_own")))
    both = base.select("screen_name", "_t", F.inline(copies))
    window = (Window.partitionBy("screen_name", "_b").orderBy("_t").rangeBetween(0, span - 1))
    counted = both.withColumn("_in_window", F.count(F.lit(1)).over(window)).where(F.col("_own"))
    best = F.max(F.struct(F.col("_in_window"), (-F.col("_t")).alias("_neg_t")))
    per_user = counted.groupBy("screen_name").agg(F.count(F.lit(1)).alias("shares"), best.alias("_best"))
    return per_user.select("screen_name", "shares", F.col("_best._in_window").alias("max_per_minute"),
                           F.timestamp_micros(-F.col("_best._neg_t")).alias("burst_start"))


def user_sessions(rows: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 600) -> DataFrame:
    """Per user, shares grouped into sessions split by more than ``gap_seconds`` of silence.

    ``rows`` has ``screen_name``, ``created_ts`` and ``category``. Rows are
    ranked within (user, bucket); a small per-bucket table (first and last time
    of each bucket) tells each bucket's first share how long the user was
    silent before it, and carries the start of the open session across
    buckets. Sessions are then aggregated by (user, session start).
    """
    gap = gap_seconds * T.MICROS_PER_SECOND
    bucket = bucket_seconds * T.MICROS_PER_SECOND
    base = rows.select("screen_name", "category", F.unix_micros("created_ts").alias("_t"))
    base = base.withColumn("_b", F.floor(F.col("_t") / F.lit(bucket)))
    in_bucket = Window.partitionBy("screen_name", "_b").orderBy("_t")
    base = base.withColumn("_prev", F.lag("_t").over(in_bucket))
    buckets = base.groupBy("screen_name", "_b").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    user_buckets = Window.partitionBy("screen_name").orderBy("_b")
    buckets = buckets.withColumn("_prev_last", F.lag("_last").over(user_buckets))
    # A share starts a session when the silence before it exceeds the gap.
    base = base.join(buckets.select("screen_name", "_b", "_prev_last"), ["screen_name", "_b"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_last"))
    base = base.withColumn("_start", F.when(prev.isNull() | (F.col("_t") - prev > F.lit(gap)), F.col("_t")))
    # Latest session start within the bucket up to each share; the range frame
    # includes shares at the same instant, whichever of them lag() saw first.
    upto = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    base = base.withColumn("_open", F.max("_start").over(upto))
    # Latest session start in earlier buckets, for shares before the bucket's first start.
    starts = base.groupBy("screen_name", "_b").agg(F.max("_start").alias("_bucket_start"))
    carried = starts.withColumn("_carry", F.max("_bucket_start").over(
        user_buckets.rowsBetween(Window.unboundedPreceding, -1)))
    base = base.join(carried.select("screen_name", "_b", "_carry"), ["screen_name", "_b"])
    base = base.withColumn("_session", F.coalesce(F.col("_open"), F.col("_carry")))
    sessions = base.groupBy("screen_name", "_session").agg(
        F.max("_t").alias("_end"), F.count(F.lit(1)).alias("shares"),
        F.count_if(F.col("category") == "song").alias("songs"),
        F.count_if(F.col("category") == "playlist").alias("playlists"),
        F.count_if(F.col("category") == "album").alias("albums"))
    return sessions.select("screen_name", F.timestamp_micros("_session").alias("session_start"),
                           F.timestamp_micros("_end").alias("session_end"), "shares", "songs", "playlists", "albums")
