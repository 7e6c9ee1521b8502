"""Streaming jobs: final results equal the batch results, restarts add nothing, outputs are isolated."""

import json
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tunelink.plans import analytics as A
from tunelink.plans import batch as B
from tunelink.plans import streams as S
from tunelink.schemas import SHARE_COLUMNS
from tunelink.sinks import outputs as O


@pytest.fixture(scope="module")
def data(sf001):
    return sf001


def multiset(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def batch_rows(spark, data):
    return multiset(B.archive_rows(spark, data), ["category", *SHARE_COLUMNS])


def test_feed_records_stream_equals_batch(spark, data):
    cols = ["feed_partition", "feed_offset", "value"]
    assert multiset(S.feed_records(spark, data), cols) == multiset(B.feed_records(spark, data), cols)


def test_feed_ingest_stream_equals_batch(spark, data):
    cols = ["feed_partition", "feed_offset", "value"]
    assert multiset(S.feed_ingest(spark, data), cols) == multiset(B.feed_ingest_batch(spark, data), cols)


def test_feed_quarantine_stream_equals_batch(spark, data):
    cols = ["feed_partition", "feed_offset", "received_at", "reason", "value"]
    assert multiset(S.feed_quarantine(spark, data), cols) == multiset(B.feed_quarantine(spark, data), cols)


def test_archive_batch_equals_batch(spark, data, batch_rows):
    assert multiset(S.archive_batch(spark, data), ["category", *SHARE_COLUMNS]) == batch_rows


def test_archive_restart_delivers_exactly_once(spark, data, batch_rows):
    assert multiset(S.archive_stream_restart(spark, data), ["category", *SHARE_COLUMNS]) == batch_rows


def test_failing_output_is_reported_and_others_written(spark, data):
    report = S.stream_sink_isolation(spark, data).collect()
    failed = {r.output for r in report if r.error is not None}
    assert failed == {"playlist_csv"}
    ok = {r.output: r.rows for r in report if r.error is None}
    assert ok["raw_json"] > 0 and ok["song_csv"] > 0 and ok["album_csv"] > 0


def test_index_stream_two_documents_per_record(spark, data):
    docs = S.index_stream(spark, data)
    kept = {(r.feed_partition, r.feed_offset): r.value for r in B.feed_ingest_batch(spark, data).collect()}
    raw = {(r.feed_partition, r.feed_offset): r.doc for r in docs.where("index_name = 'data_twitter'").collect()}
    assert {k: json.loads(v) for k, v in raw.items()} == {k: json.loads(v) for k, v in kept.items()}
    shares = {(r.feed_partition, r.feed_offset): json.loads(r.doc) for r in docs.where("index_name = 'data_spotify'").collect()}
    batch = {(r.feed_partition, r.feed_offset): json.loads(r.doc) for r in B.share_docs(spark, data).collect()}
    assert shares == batch
    sizes = Counter(len(d) for d in shares.values())
    assert set(sizes) <= {0, 5, 12}


def test_share_totals_stream_equals_batch(spark, data):
    got = {r.category: (r.shares, r.users) for r in S.stream_share_totals(spark, data).collect()}
    names = {"music.song": "song", "music.playlist": "playlist", "music.album": "album"}
    want = {names[r.type]: (r.shares, r.users) for r in B.share_counts_by_type(spark, data).collect()}
    assert got == want


def test_hourly_windows_stream_equals_batch(spark, data):
    got = {(r.window_start, r.category): r.shares for r in S.stream_hourly_windows(spark, data).collect()}
    rows = B.archive_rows(spark, data).withColumn("ts", F.expr("try_to_timestamp(substr(created_at, 5), 'MMM dd HH:mm:ss xx yyyy')"))
    want = {(r.h, r.category): r.n for r in rows.where("ts is not null").groupBy(
        F.window("ts", "1 hour").start.alias("h"), "category").agg(F.count("*").alias("n")).collect()}
    assert got == want


def test_dedup_tweets_keeps_first_delivery(spark, data):
    got = {r.tweet_id: (r.feed_partition, r.feed_offset, r.deliveries) for r in S.dedup_tweets(spark, data).collect()}
    parsed = B.parse_tweets(spark, data).where("tweet_id is not null")
    feed = spark.read.parquet(f"{data}/tweet_feed.parquet").dropDuplicates(["feed_partition", "feed_offset"])
    rows = parsed.join(feed.select("feed_partition", "feed_offset", "received_at"), ["feed_partition", "feed_offset"])
    want = {}
    for r in rows.collect():
        key = (r.received_at, r.feed_partition, r.feed_offset)
        first, n = want.get(r.tweet_id, (key, 0))
        want[r.tweet_id] = (min(first, key), n + 1)
    assert got == {t: (k[1], k[2], n) for t, (k, n) in want.items()}


def test_user_sessions_stream_equals_batch(spark, data):
    cols = ["screen_name", "session_start", "session_end", "shares", "songs", "playlists", "albums"]
    assert multiset(S.user_sessions(spark, data), cols) == multiset(A.user_sessions_batch(spark, data), cols)


def test_category_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Titles made up for the test, holding the CSV separator, quotes and a line break.
    rows = spark.createDataFrame([("a;b", 'say "hi"', "two\nlines"), ("plain", None, "x")], "t1 string, t2 string, t3 string")
    O.write_category_csv(rows, folder, 0)
    back = O.read_category_csv(spark, folder, "t1 string, t2 string, t3 string")
    assert sorted(back.collect()) == sorted(rows.collect())
    header = open([os.path.join(folder, "batch_id=0", f) for f in os.listdir(os.path.join(folder, "batch_id=0"))
                   if f.endswith(".csv")][0]).readline()
    assert header.strip() == "t1;t2;t3"


def test_archive_writes_database_tables(spark, data):
    db = os.path.join(tempfile.mkdtemp(prefix="derby-"), "shares")
    url = f"jdbc:derby:{db};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    jdbc = {c: O.JdbcTarget(url, f"spotify_{c}", props) for c in ("song", "playlist", "album")}
    rows = S.archive_batch(spark, data, jdbc=jdbc)
    for cat in ("song", "playlist", "album"):
        back = spark.read.jdbc(url, f"spotify_{cat}", properties={**props, "pushDownPredicate": "false"})
        assert back.count() == rows.where(F.col("category") == cat).count()


def test_outputs_end_complete_after_failing_midway(spark, data):
    found = S.archive_output_recovery(spark, data)
    raw = Counter(json.dumps(json.loads(r.value), sort_keys=True) for r in found.where("output = 'raw'").collect())
    assert raw == Counter(json.dumps(json.loads(r.value), sort_keys=True) for r in B.feed_ingest_batch(spark, data).collect())
    shares = found.where("output <> 'raw'").withColumnRenamed("output", "category").drop("value")
    columns = shares.columns
    assert multiset(shares, columns) == multiset(B.archive_rows(spark, data), columns)
