"""Streaming queries run to completion over a folder of stored tables.

Each function starts the streaming job over the landed feed with an
``availableNow`` trigger (the same job runs with a processing-time trigger in
production), waits for it, and returns what the job wrote. Every run gets a
new folder under the session's checkpoint root, so runs never share progress
or outputs.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelink.operators import pages as PG
from tunelink.schemas import CATEGORIES, SHARE_COLUMNS, category_columns
from tunelink.session import run_folder
from tunelink.sinks import outputs as O
from tunelink.sources.tables import read_pages_spread, table_path
from tunelink.streaming import jobs as JB
from tunelink.streaming.sources import TOPIC_SCHEMA, read_feed_stream

log = logging.getLogger(__name__)

DRAIN = {"availableNow": True}
BATCHES_OF_RESTART = 4
ARCHIVE_COLUMNS = ["category", *SHARE_COLUMNS]


def _feed(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return read_feed_stream(spark, table_path(data_dir, "tweet_feed"), max_files_per_trigger=max_files)


def _run(query) -> None:
    for q in query if isinstance(query, tuple) else (query,):
        q.awaitTermination()


def materialize_page_metadata(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Write the page metadata once and return it as a table read by every stream batch."""
    PG.page_metadata_from_log(read_pages_spread(spark, data_dir)).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def publish_topic(spark: SparkSession, data_dir: str, run: str) -> O.TopicTarget:
    """Run the ingest job into an offline share topic under ``run``."""
    topic = O.TopicTarget(topic="shares", folder=f"{run}/topic")
    _run(JB.start_feed_ingest(_feed(spark, data_dir), topic, f"{run}/checkpoints/ingest", DRAIN))
    return topic


def topic_stream(spark: SparkSession, topic: O.TopicTarget, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(topic.folder)


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "feed_records")
    _run(JB.start_feed_records(_feed(spark, data_dir), f"{run}/records", f"{run}/checkpoints/records", DRAIN))
    return spark.read.parquet(f"{run}/records")


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "feed_ingest")
    topic = publish_topic(spark, data_dir, run)
    return spark.read.parquet(topic.folder).select("feed_partition", "feed_offset", "value")


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "feed_quarantine")
    _run(JB.start_feed_quarantine(_feed(spark, data_dir), f"{run}/quarantine", f"{run}/checkpoints/quarantine", DRAIN))
    return spark.read.parquet(f"{run}/quarantine")


def _archive_outputs(run: str, jdbc: dict | None = None, fail_on: tuple[str, ...] = ()) -> JB.ArchiveOutputs:
    return JB.ArchiveOutputs(raw=f"{run}/raw", csv=f"{run}/csv", curated=f"{run}/curated", report=f"{run}/report",
                             jdbc=jdbc or {}, fail_on=fail_on)


def _curated(spark: SparkSession, outputs: JB.ArchiveOutputs) -> DataFrame:
    import os
    path = outputs.curated
    local = path.removeprefix("file:")
    if "://" not in local and not os.path.isdir(local):
        return spark.createDataFrame([], ", ".join(f"{c} STRING" for c in ARCHIVE_COLUMNS))
    return spark.read.parquet(f"{path}/batch_id=*").select(*ARCHIVE_COLUMNS)


def archive_batch(spark: SparkSession, data_dir: str, jdbc: dict | None = None) -> DataFrame:
    """Archive the share topic batch by batch; returns the song, playlist and album rows written."""
    run = run_folder(spark, "archive_batch")
    topic = publish_topic(spark, data_dir, run)
    metadata = materialize_page_metadata(spark, data_dir, f"{run}/page_metadata")
    outputs = _archive_outputs(run, jdbc)
    _run(JB.start_archive(topic_stream(spark, topic), metadata, outputs, f"{run}/checkpoints/archive", DRAIN))
    return _curated(spark, outputs)


def _in_batches(spark: SparkSession, topic: O.TopicTarget, run: str) -> tuple[O.TopicTarget, int]:
    """The topic as files for several batches, and how many files make a batch: one for each core, so that all share its work."""
    folder = f"{run}/topic_in_batches"
    files = spark.sparkContext.defaultParallelism
    spark.read.parquet(topic.folder).repartition(BATCHES_OF_RESTART * files).write.parquet(folder)
    return O.TopicTarget(topic.topic, folder=folder), files


def archive_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the archive job inside its second batch and start it again; every row is there exactly once."""
    run = run_folder(spark, "archive_stream_restart")
    topic = publish_topic(spark, data_dir, run)
    topic, files = _in_batches(spark, topic, run)
    metadata = materialize_page_metadata(spark, data_dir, f"{run}/page_metadata")
    checkpoint = f"{run}/checkpoints/archive"
    outputs = _archive_outputs(run)
    # The second batch fails after its raw and curated outputs were written, which ends the query.
    crashing = replace(outputs, fail_on=("song_csv",), fail_from=1)
    query = JB.start_archive(topic_stream(spark, topic, max_files=files), metadata, crashing, checkpoint, DRAIN, on_error="raise")
    try:
        query.awaitTermination()
    except StreamingQueryException:
        log.info("the archive job stopped inside a batch, as planned")
    _run(JB.start_archive(topic_stream(spark, topic, max_files=files), metadata, outputs, checkpoint, DRAIN, on_error="raise"))
    return _curated(spark, outputs)


def archive_output_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Let every output of the archive job fail once, half-written, and return what the outputs hold in the end."""
    run = run_folder(spark, "archive_output_recovery")
    topic, files = _in_batches(spark, publish_topic(spark, data_dir, run), run)
    metadata = materialize_page_metadata(spark, data_dir, f"{run}/page_metadata")
    failed: set[str] = set()

    def fail_once(name, rows, writer):
        if name not in failed:
            failed.add(name)
            writer(rows.sample(0.5, seed=1))
            raise OSError(f"output {name} broke off midway")
        writer(rows)

    outputs = replace(_archive_outputs(run), missed=f"{run}/missed", write=fail_once)
    _run(JB.start_archive(topic_stream(spark, topic, max_files=files), metadata, outputs, f"{run}/checkpoints/archive", DRAIN))
    while JB.deliver_missed(spark, outputs):
        log.info("some outputs still fail")
    empty = [F.lit(None).cast("string").alias(c) for c in SHARE_COLUMNS]
    found = []
    if "raw_json" in failed:
        found.append(spark.read.text(f"{outputs.raw}/batch_id=*").select(F.lit("raw").alias("output"), "value", *empty))
    for category, _, _ in CATEGORIES:
        if f"{category}_csv" in failed:
            columns = category_columns(category)
            rows = O.read_category_csv(spark, f"{outputs.csv}/{category}", ", ".join(f"{c} STRING" for c in columns))
            found.append(rows.select(F.lit(category).alias("output"), F.lit(None).cast("string").alias("value"),
                                     *(F.col(c) if c in columns else F.lit(None).cast("string").alias(c) for c in SHARE_COLUMNS)))
    return reduce(DataFrame.unionByName, found) if found else spark.range(0).select(
        F.lit("").alias("output"), F.lit(None).cast("string").alias("value"), *empty)


def stream_sink_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the archive job with one output failing; report rows written and errors per batch and output."""
    run = run_folder(spark, "stream_sink_isolation")
    topic = publish_topic(spark, data_dir, run)
    metadata = materialize_page_metadata(spark, data_dir, f"{run}/page_metadata")
    outputs = _archive_outputs(run, fail_on=("playlist_csv",))
    _run(JB.start_archive(topic_stream(spark, topic), metadata, outputs,
                          f"{run}/checkpoints/archive", DRAIN, on_error="continue"))
    return spark.read.parquet(f"{outputs.report}/batch_id=*")


def index_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index every topic record raw and as its share document; returns both indexes."""
    run = run_folder(spark, "index_stream")
    topic = publish_topic(spark, data_dir, run)
    metadata = materialize_page_metadata(spark, data_dir, f"{run}/page_metadata")
    raw = O.SearchIndexTarget(index="data_twitter", folder=f"{run}/index")
    share = O.SearchIndexTarget(index="data_spotify", folder=f"{run}/index")
    _run(JB.start_index(topic_stream(spark, topic), metadata, raw, share,
                        f"{run}/checkpoints/index", DRAIN))
    parts = [spark.read.parquet(f"{run}/index/{t.index}/batch_id=*")
             .select(F.lit(t.index).alias("index_name"), "feed_partition", "feed_offset", "doc") for t in (raw, share)]
    return parts[0].unionByName(parts[1])


def _share_rows(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    topic = publish_topic(spark, data_dir, run)
    metadata = materialize_page_metadata(spark, data_dir, f"{run}/page_metadata")
    return JB.share_rows_stream(topic_stream(spark, topic), metadata)


def stream_share_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "stream_share_totals")
    _run(JB.start_share_totals(_share_rows(spark, data_dir, run), f"{run}/totals", f"{run}/checkpoints/totals", DRAIN))
    shares = JB.read_latest(spark, f"{run}/totals/shares", ["category"])
    users = JB.read_latest(spark, f"{run}/totals/users", ["category"])
    return (shares.join(users, "category", "left")
            .select("category", "shares", F.coalesce("users", F.lit(0)).cast("bigint").alias("users")))


def stream_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "stream_hourly_windows")
    _run(JB.start_hourly_windows(_share_rows(spark, data_dir, run), f"{run}/hourly", f"{run}/checkpoints/hourly", DRAIN))
    return JB.read_latest(spark, f"{run}/hourly", ["window_start", "category"]).select(
        "window_start", "window_end", "category", "shares")


def dedup_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "dedup_tweets")
    _run(JB.start_dedup_tweets(_feed(spark, data_dir), f"{run}/tweets", f"{run}/checkpoints/tweets", DRAIN))
    return JB.read_latest(spark, f"{run}/tweets", ["tweet_id"]).select(
        "tweet_id", "feed_partition", "feed_offset", "received_at", "deliveries", "value")


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "user_sessions")
    _run(JB.start_user_sessions(_share_rows(spark, data_dir, run), f"{run}/sessions", f"{run}/checkpoints/sessions", DRAIN))
    return spark.read.parquet(f"{run}/sessions").select(
        "screen_name", "session_start", "session_end", "shares", "songs", "playlists", "albums")
