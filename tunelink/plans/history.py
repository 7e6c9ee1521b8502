"""Queries over feed and archive together. Tables that later jobs read are stored first and returned from there."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelink.operators import corrections as CO
from tunelink.operators import feed as FD
from tunelink.operators import history as HI
from tunelink.operators import pages as PG
from tunelink.operators import shares as SH
from tunelink.operators import songs as SG
from tunelink.session import materialize, run_folder
from tunelink.sources.tables import read_archive_spread, read_feed_spread, read_pages_spread


def _stored(table: DataFrame, name: str, *by: str) -> DataFrame:
    """Write ``table`` to a new folder of this run and read it back."""
    folder = f"{run_folder(table.sparkSession, name)}/{name}"
    table.write.partitionBy(*by).parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder).select(*table.columns)


def item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.item_catalog(read_pages_spread(spark, data_dir))


def song_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each song with the listing that stands for all its versions, so that their shares can be counted together."""
    return SG.song_versions(item_catalog(spark, data_dir))


def share_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post that shares music, once, from the live feed and the old archive."""
    history = HI.share_history(read_feed_spread(spark, data_dir), read_archive_spread(spark, data_dir), item_catalog(spark, data_dir))
    return _stored(history, "share_history")


def weekly_item_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return HI.weekly_item_chart(share_history(spark, data_dir))


def sharer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return HI.sharer_retention(share_history(spark, data_dir))


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(HI.account_history(read_feed_spread(spark, data_dir), read_archive_spread(spark, data_dir)), "account_history")


def purge_deleted_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new archive without posts that were deleted at their source; the old one is left as it is."""
    return _stored(HI.without_deleted(read_archive_spread(spark, data_dir), read_feed_spread(spark, data_dir)), "archive_without_deleted")


def hot_links(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Each day's hot links, stored by day for ``links_to_treat_apart``."""
    return _stored(HI.hot_links(HI.kept_links(read_feed_spread(spark, data_dir)), min_share), "hot_links", "day")


def links_to_treat_apart(stored: DataFrame, day: datetime.date) -> DataFrame:
    """What ``shares.enrich`` takes as ``hot_links`` on ``day``: the list of the day before."""
    return stored.where(F.col("day") == F.lit(day - datetime.timedelta(days=1))).select("spotify_url")


def correct_stored_shares(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The corrections of all days' stored shares, and the song, playlist and album rows with them applied.

    Both are stored. The days' own tables are made first, as their runs would have left them.
    """
    records = materialize(SH.kept_share_inputs(FD.parse_feed(read_feed_spread(spark, data_dir))))
    pages = materialize(PG.page_metadata_from_log(read_pages_spread(spark, data_dir), extra=("fetched_at", "fetch_id"), daily=True))
    before = _stored(CO.shares_when_stored(records, pages), "shares_when_stored", "category")
    corrections = _stored(CO.share_corrections(records, pages), "share_corrections")
    return corrections, _stored(CO.corrected_shares(before, corrections), "corrected_shares", "category")


def share_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares whose page was fetched or changed after the day that stored them, as they should be now."""
    return correct_stored_shares(spark, data_dir)[0]
