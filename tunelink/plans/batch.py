"""Batch queries over a folder of stored tables.

Each function takes a session and the folder holding ``tweet_feed``,
``link_pages`` and ``archived_tweets`` and returns a lazy DataFrame; nothing
is collected. The share queries all start from the same plan: parse the feed,
keep the posts that enter the share topic, look up each post's page metadata
and route full shares into categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelink.operators import feed as FD
from tunelink.operators import metrics as M
from tunelink.operators import pages as PG
from tunelink.operators import shares as SH
from tunelink.sources.tables import read_feed_spread, read_pages_spread

# ---------------------------------------------------------------- shared plans


def enriched_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record kept for the share topic, enriched with its page (internal columns kept)."""
    inputs = SH.kept_share_inputs(FD.parse_feed(read_feed_spread(spark, data_dir)))
    metadata = PG.page_metadata_from_log(read_pages_spread(spark, data_dir))
    return SH.enrich(inputs, metadata, FD.RECORD_KEY)


def archive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song, playlist and album rows (with category) of the whole feed, plus record keys."""
    return SH.category_rows(enriched_feed(spark, data_dir), extra=("feed_partition", "feed_offset"))


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.parse_tweets(read_feed_spread(spark, data_dir))


def _tweet_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.tweet_fields(_parsed(spark, data_dir))


# ---------------------------------------------------------------- feed


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.feed_records(read_feed_spread(spark, data_dir)).select("feed_partition", "feed_offset", "value")


def parse_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parsed(spark, data_dir)


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.feed_quarantine(read_feed_spread(spark, data_dir))


def clean_source_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw client label, its cleaned text and how many records carry it."""
    from tunelink.functions.html import clean_label
    per_label = (_parsed(spark, data_dir).where(F.col("source").isNotNull())
                 .groupBy("source").agg(F.count(F.lit(1)).alias("records")))
    return per_label.select("source", clean_label("source").alias("sources"), "records")


def tweet_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tweet_fields(spark, data_dir)


def track_terms_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.track_terms_filter(_parsed(spark, data_dir))


def has_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.has_url_filter(_parsed(spark, data_dir))


def spotify_link_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.spotify_link_filter(_tweet_fields(spark, data_dir))


def feed_ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.feed_ingest_batch(read_feed_spread(spark, data_dir))


def missed_music_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.missed_music_links(read_feed_spread(spark, data_dir))


def term_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.term_match_counts(read_feed_spread(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.late_arrivals(read_feed_spread(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.duplicate_deliveries(read_feed_spread(spark, data_dir))


def user_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.user_renames(read_feed_spread(spark, data_dir))


def canonical_links(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = SH.kept_share_inputs(FD.parse_feed(read_feed_spread(spark, data_dir)))
    return M.canonical_links(kept)


# ---------------------------------------------------------------- pages


def latest_page_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.latest_page_per_url(read_pages_spread(spark, data_dir))


def meta_tag_lookup(spark: SparkSession, data_dir: str, prop: str = "og:title") -> DataFrame:
    return PG.meta_tag_lookup(PG.latest_page_per_url(read_pages_spread(spark, data_dir)), prop)


def meta_tags_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.meta_tags_all(PG.latest_page_per_url(read_pages_spread(spark, data_dir)))


def page_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.page_metadata_from_log(read_pages_spread(spark, data_dir))


def page_tag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.page_tag_coverage(page_metadata(spark, data_dir))


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.fetch_health(read_pages_spread(spark, data_dir))


def page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.page_changes(read_pages_spread(spark, data_dir))


def fetch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = SH.kept_share_inputs(FD.parse_feed(read_feed_spread(spark, data_dir)))
    return PG.fetch_worklist(kept, read_pages_spread(spark, data_dir))


# ---------------------------------------------------------------- shares


def enrich_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return SH.share_records(enriched_feed(spark, data_dir))


def enrichment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.enrichment_outcomes(enriched_feed(spark, data_dir))


def song_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return SH.route(archive_rows(spark, data_dir), "song")


def playlist_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return SH.route(archive_rows(spark, data_dir), "playlist")


def album_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return SH.route(archive_rows(spark, data_dir), "album")


def share_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return SH.share_docs(enriched_feed(spark, data_dir))


def share_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.share_counts_by_type(archive_rows(spark, data_dir))


def shares_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.shares_by_user(archive_rows(spark, data_dir))


def daily_shares_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.daily_shares_by_type(archive_rows(spark, data_dir))


def rolling_7day_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.rolling_7day_shares(daily_shares_by_type(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.hour_of_day_profile(archive_rows(spark, data_dir))


def top_shared_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.top_shared_items(archive_rows(spark, data_dir))


def artist_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.artist_shares(archive_rows(spark, data_dir))


def playlist_creator_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.playlist_creator_shares(archive_rows(spark, data_dir))


def release_year_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.release_year_shares(archive_rows(spark, data_dir))


def client_share_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.client_share_mix(archive_rows(spark, data_dir))


def retweet_share_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.retweet_share_split(enriched_feed(spark, data_dir))


def sink_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.sink_row_counts(enriched_feed(spark, data_dir))


def item_first_sharers(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.item_first_sharers(enriched_feed(spark, data_dir))


def item_share_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.item_share_velocity(archive_rows(spark, data_dir))


def new_sharers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.new_sharers_by_day(archive_rows(spark, data_dir))


def link_variants_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    fetched = read_pages_spread(spark, data_dir).where(PG.fetch_succeeded()).select("url").distinct()
    return M.link_variants_per_item(enriched_feed(spark, data_dir), fetched)
