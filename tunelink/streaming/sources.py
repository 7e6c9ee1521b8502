"""Streaming inputs: the landed feed and the share topic, from Kafka or from files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelink.sources.tables import FEED_SCHEMA

TOPIC_SCHEMA = "feed_partition INT, feed_offset BIGINT, received_at TIMESTAMP, value STRING"


def file_stream_path(path: str) -> str:
    """A path a file stream can watch: folders as they are, a single local file as a glob."""
    if "://" not in path and os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_kafka(spark: SparkSession, kafka_options: dict[str, str]) -> DataFrame:
    """A Kafka subscription as (feed_partition, feed_offset, received_at, value).

    ``kafka_options`` are passed to the Kafka source unchanged (for example
    ``kafka.bootstrap.servers``, ``subscribe``, ``startingOffsets`` and
    ``maxOffsetsPerTrigger``). Progress is kept by the query's checkpoint.
    """
    raw = spark.readStream.format("kafka").options(**kafka_options).load()
    return raw.select(F.col("partition").alias("feed_partition"), F.col("offset").alias("feed_offset"),
                      F.col("timestamp").alias("received_at"), F.col("value").cast("string").alias("value"))


def read_feed_stream(spark: SparkSession, path: str | None = None, kafka_options: dict[str, str] | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed feed as a stream, from Parquet files under ``path`` or from Kafka."""
    if kafka_options:
        return read_kafka(spark, kafka_options)
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(file_stream_path(path))


def dedup_records(stream: DataFrame, repeats: bool = True) -> DataFrame:
    """Drop repeated landings of a record, however late they come.

    The keys of all records are kept as state, so no record is ever dropped for
    its age. A Kafka topic never delivers an offset twice; pass
    ``repeats=False`` for one, which needs no state.
    """
    return stream.dropDuplicates(["feed_partition", "feed_offset"]) if repeats else stream
