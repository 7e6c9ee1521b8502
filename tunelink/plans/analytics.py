"""Queries that need sketches, per-user time logic, graph iterations or models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelink.operators import activity as AC
from tunelink.operators import feed as FD
from tunelink.operators import graph as GR
from tunelink.operators import related as RL
from tunelink.operators import sketches as SK
from tunelink.operators.shares import with_created_ts, with_item
from tunelink.plans.batch import archive_rows
from tunelink.sources.tables import read_feed_spread


def delivery_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    delays = FD.delivery_delays(read_feed_spread(spark, data_dir))
    out = SK.exact_percentiles(delays, "day", "delay")
    return out.select("day", "records", "p50", "p90", "p99", F.col("max_value").alias("max_delay"))


def approx_delivery_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    delays = FD.delivery_delays(read_feed_spread(spark, data_dir))
    out = SK.approx_percentiles(delays, "day", "delay")
    return out.select("day", "records", "p50", "p90", "p99", F.col("max_value").alias("max_delay"))


def approx_distinct_sharers_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    # There are three music types, so small types can be counted exactly.
    return SK.approx_distinct(archive_rows(spark, data_dir), "type", "screen_name",
                              exact_below=200, bounded_groups=True)


def approx_users_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = with_item(archive_rows(spark, data_dir)).where(F.col("canonical_url").isNotNull())
    return SK.approx_distinct(rows, "canonical_url", "screen_name")


def heavy_hitter_items(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = with_item(archive_rows(spark, data_dir)).where(F.col("canonical_url").isNotNull())
    return SK.heavy_hitters(rows, "canonical_url", threshold=0.01)


def _dated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return (with_created_ts(archive_rows(spark, data_dir))
            .where(F.col("screen_name").isNotNull() & F.col("created_ts").isNotNull()))


def user_share_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return AC.user_share_bursts(_dated_rows(spark, data_dir))


def user_sessions_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return AC.user_sessions(_dated_rows(spark, data_dir))


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return GR.share_edges(with_item(archive_rows(spark, data_dir)))


def co_share_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return GR.connected_components(_edges(spark, data_dir))


def item_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = GR.item_rank(_edges(spark, data_dir))
    return GR.with_positions(scores).select(F.col("item").alias("canonical_url"), "score", "position")


def user_taste_clusters(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    from tunelink.operators.taste import taste_clusters
    return taste_clusters(archive_rows(spark, data_dir), k=k)


def item_recommendations(spark: SparkSession, data_dir: str, per_user: int = 10) -> DataFrame:
    from tunelink.operators.taste import recommend_items
    return recommend_items(with_item(archive_rows(spark, data_dir)), per_user=per_user)


def related_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten items most related to each item through the people who shared both."""
    return RL.related_items(with_item(archive_rows(spark, data_dir)))


def fetch_pages(spark: SparkSession, data_dir: str, transport=None) -> DataFrame:
    """Fetch the worklist's pages with ``transport``; without one, every attempt is logged as failed for want of a network."""
    from tunelink.sources.fetch import fetch_worklist_pages, offline_transport
    return fetch_worklist_pages(spark, data_dir, transport=transport or offline_transport)
