"""Rows that several steps read are computed once, and batches are cut so that every core has work."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tunelink.functions.html import meta_properties
from tunelink.operators import taste as TS
from tunelink.plans import archive as R
from tunelink.plans import streams as S
from tunelink.schemas import SHARE_COLUMNS
from tunelink.sinks.outputs import TopicTarget
from tunelink.streaming import jobs as JB


@pytest.fixture
def counted(spark):
    """Marks a column so that each computation of one of its values is counted."""
    computed = spark.sparkContext.accumulator(0)

    def mark(df, name):
        def same(value):
            computed.add(1)
            return value
        return df.withColumn(name, F.udf(same, "string").asNondeterministic()(F.col(name)))

    return mark, computed


def test_taste_clusters_compute_the_shares_once(spark, counted):
    mark, computed = counted
    shares = spark.range(200).select(F.concat(F.lit("user"), F.col("id") % 40).alias("screen_name"), F.lit("song").alias("category"),
                                     F.concat(F.lit("artist"), F.col("id") % 7).alias("artist"), F.lit("Web").alias("sources"))
    assert TS.taste_clusters(mark(shares.repartition(2), "artist"), k=2).count() == 40
    assert computed.value <= 400  # storing may compute a row a second time


def test_backfill_computes_its_rows_once(spark, counted, monkeypatch):
    mark, computed = counted
    rows = spark.range(90).select(F.element_at(F.array(*map(F.lit, ("song", "album", "playlist"))), (F.col("id") % 3 + 1).cast("int")).alias("category"),
                                  *(F.col("id").cast("string").alias(c) for c in SHARE_COLUMNS))
    monkeypatch.setattr(R, "backfill_rows", lambda spark, data_dir: mark(rows, "title"))
    assert R.archive_backfill(spark, "unused").count() == 90
    assert computed.value == 90


@pytest.mark.parametrize("query", [S.archive_stream_restart, S.archive_output_recovery])
def test_batches_take_a_file_for_every_core(spark, tmp_path, monkeypatch, query):
    class Started(Exception):
        pass

    def started(spark, topic, max_files=None):
        assert max_files == spark.sparkContext.defaultParallelism
        assert sum(name.endswith(".parquet") for name in os.listdir(topic.folder)) == S.BATCHES_OF_RESTART * max_files
        assert spark.read.parquet(topic.folder).distinct().count() == 1000
        raise Started

    spark.range(1000).select(F.col("id").cast("string").alias("value")).coalesce(1).write.parquet(f"{tmp_path}/topic")
    monkeypatch.setattr(S, "publish_topic", lambda *args: TopicTarget("shares", folder=f"{tmp_path}/topic"))
    monkeypatch.setattr(S, "materialize_page_metadata", lambda *args: None)
    monkeypatch.setattr(S, "topic_stream", started)
    with pytest.raises(Started):
        query(spark, "unused")


def test_pages_are_parsed_by_every_core(spark, tmp_path, monkeypatch):
    spark.range(50).select(F.concat(F.lit("https://open.spotify.com/track/"), "id").alias("url")).coalesce(1).write.parquet(f"{tmp_path}/link_pages.parquet")

    def parsed(pages):
        assert pages.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        return pages

    monkeypatch.setattr(S.PG, "page_metadata_from_log", parsed)
    assert S.materialize_page_metadata(spark, str(tmp_path), f"{tmp_path}/metadata").count() == 50


def test_attributes_of_a_tag_are_searched_once(spark):
    pages = spark.createDataFrame([("<meta property='og:a&amp;B' content='x &lt; y'><meta name=n content=c><meta property=p>",)], "html string")
    found = pages.select(meta_properties("html").alias("meta"))
    assert [tuple(m) for m in found.first().meta] == [("og:a&b", "x < y"), ("p", "")]
    plan = found._jdf.queryExecution().analyzed().toString()
    assert plan.count("regexp_extract_all(") == 5  # the tags, and in each the names and three kinds of values


@pytest.mark.parametrize("failing", [(), ("playlist_csv",)])
def test_archive_keeps_no_payloads_in_memory(spark, tmp_path, failing):
    # Posts made up for the test, each with 50,000 letters that no output but the raw one needs.
    url = "https://open.spotify.com/track/1"
    posts = [json.dumps({"id": i, "text": "spotify", "created_at": "Mon Jan 04 10:00:00 +0000 2021", "source": "Web", "filler": f"{i:05d}" * 10_000,
                         "user": {"name": "n", "screen_name": "s"}, "entities": {"urls": [{"expanded_url": url}]}}) for i in range(40)]
    batch = spark.createDataFrame([(0, i, None, p) for i, p in enumerate(posts)] * 2, "feed_partition int, feed_offset long, received_at timestamp, value string")
    page = {"url": url, "type": "music.song", "full_title": "t"}
    columns = ["url", "full_title", "title", "description", "artist", "type", "song_release_date", "playlist_created_by"]
    metadata = spark.createDataFrame([tuple(page.get(c) for c in columns)], ", ".join(f"{c} string" for c in columns))
    before, kept = spark.sparkContext._jsc.sc().getRDDStorageInfo(), []

    def write(name, rows, writer):
        kept.append(sum(info.memSize() + info.diskSize() for info in spark.sparkContext._jsc.sc().getRDDStorageInfo()))
        writer(rows)

    outputs = JB.ArchiveOutputs(*(f"{tmp_path}/{name}" for name in ("raw", "csv", "curated", "report")), write=write, fail_on=failing)
    JB.archive_batch_writer(metadata, outputs)(batch, 0)
    assert sorted(r.value for r in spark.read.text(f"{tmp_path}/raw/batch_id=0").collect()) == sorted(posts)
    assert spark.read.parquet(f"{tmp_path}/curated/batch_id=0").count() == 40
    assert max(kept) - sum(info.memSize() + info.diskSize() for info in before) < 1_000_000
