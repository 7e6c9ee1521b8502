"""Reading the stored inputs.

``tweet_feed`` holds the landed stream (one row per delivered record),
``link_pages`` the log of page fetches and ``archived_tweets`` raw lines
written by earlier archive runs. Paths are always passed in by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_SCHEMA = "feed_partition INT, feed_offset BIGINT, received_at TIMESTAMP, value STRING"
PAGES_SCHEMA = ("fetch_id BIGINT, url STRING, fetched_at TIMESTAMP, http_status INT, "
                "error STRING, html STRING")
ARCHIVE_SCHEMA = "batch_time TIMESTAMP, file_name STRING, value STRING"

TABLE_SCHEMAS = {
    "tweet_feed": FEED_SCHEMA,
    "link_pages": PAGES_SCHEMA,
    "archived_tweets": ARCHIVE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table of ``data_dir`` by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweet_feed")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "link_pages")


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archived_tweets")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition a scan that has fewer partitions than the cluster has cores.

    Stored inputs with few row groups scan as few tasks, and everything after
    the scan (JSON and HTML parsing) would run on them. Partitioning on the
    record key also satisfies the later record de-duplication, so it adds no
    shuffle there. A scan that already has enough splits is left as it is.
    """
    try:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        return df
    if partitions >= parallelism:
        return df
    return df.repartition(parallelism, *keys) if keys else df.repartition(parallelism)


def read_feed_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed, partitioned by record key when its scan would be too few tasks."""
    return spread(read_feed(spark, data_dir), "feed_partition", "feed_offset")


def read_pages_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fetch log, partitioned by link when its scan would be too few tasks."""
    return spread(read_pages(spark, data_dir), "url")


def read_archive_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_archive(spark, data_dir))
