"""Nothing is lost: feeds in several batches, long chains, large pages and unusual markup."""

import datetime as dt

from pyspark.sql import functions as F

from tunelink.functions.html import clean_label, meta_properties
from tunelink.functions.payload import allow_repeated_keys, is_json_object, parse_payload
from tunelink.operators.components import connected_components
from tunelink.operators import graph
from tunelink.sources.fetch import fetch_pages
from tunelink.streaming import jobs
from tunelink.streaming.sources import read_feed_stream


def test_a_feed_in_many_batches_loses_no_record(spark, tmp_path):
    rows = [(i % 2, i, dt.datetime(2026, 10, 30 - i // 10), f'{{"id": {i}}}') for i in range(30)]
    for start in (0, 10, 20):  # older records come last, and some land twice
        batch = rows[start:start + 10] + rows[:2]
        (spark.createDataFrame(batch, "feed_partition int, feed_offset long, received_at timestamp, value string")
         .coalesce(1).write.mode("append").parquet(str(tmp_path / "feed")))
    feed = read_feed_stream(spark, str(tmp_path / "feed"), max_files_per_trigger=1)
    query = jobs.start_feed_records(feed, str(tmp_path / "out"), str(tmp_path / "progress"), {"availableNow": True})
    query.awaitTermination()
    assert len({p["batchId"] for p in query.recentProgress if p["numInputRows"]}) == 3
    found = spark.read.parquet(str(tmp_path / "out")).select("feed_partition", "feed_offset").collect()
    assert sorted(map(tuple, found)) == sorted((r[0], r[1]) for r in rows)


def test_a_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(300)], "a long, b long")
    assert connected_components(chain).select("component").distinct().collect() == [(0,)]
    shares = spark.createDataFrame([(f"u{i:03}", f"i{i + j:03}") for i in range(300) for j in (0, 1)], "user string, item string")
    found = graph.connected_components(shares).collect()
    assert {(r.component, r.component_users, r.component_items) for r in found} == {("i000", 300, 301)} and len(found) == 601


def test_each_link_is_fetched_once_by_many_tasks_and_whole(spark):
    urls = spark.createDataFrame([(f"https://open.spotify.com/track/{i}",) for i in range(100)] * 2, "url string")
    found = fetch_pages(urls, lambda url: (200, "x" * 5_000_000 if url.endswith("/7") else "page", None), tasks=8)
    rows = found.select("url", F.length("html").alias("n"), F.spark_partition_id().alias("task")).collect()
    assert len(rows) == 100 and len({r.task for r in rows}) > 4 and max(r.n for r in rows) == 5_000_000


def test_markup_is_read_from_left_to_right(spark):
    # Invented pages with awkward but valid markup.
    pages = {
        '<meta property="a" content="x <!-- y"><meta property=b content=it\'s>': [("a", "x <!-- y"), ("b", "it's")],
        '<p title="<meta property=no>"><!-- <meta property=no> --><meta content="&#x27;&eacute;&#233;&amp;lt; &no; &" property=c>':
            [("c", "'éé&lt; &no; &")],
        "<script>var a = '<meta property=no>';</script><META PROPERTY='D' CONTENT='>'>": [("d", ">")],
    }
    rows = spark.createDataFrame([(p,) for p in pages], "html string").select("html", meta_properties("html").alias("m")).collect()
    assert {r.html: [tuple(m) for m in r.m] for r in rows} == pages
    label = spark.createDataFrame([("a &#38; b",)], "s string").select(clean_label("s")).first()[0]
    assert label == "a &amp; b"


def test_a_payload_is_exactly_one_object(spark):
    # Invented payloads.
    cases = {'{"id":1}': True, '{"id":1,"id":2}': True, ' {"id":1}\n': True, '{"id":1}{"id":2}': False, '{"id":1} x }': False, '{"id":1},{"id":2}': False,
             "[]": False, "": False, "null": False}
    allow_repeated_keys(spark)
    rows = spark.createDataFrame([(c,) for c in cases], "v string").withColumn("doc", parse_payload(F.col("v")))
    assert {r[0]: r[1] for r in rows.select("v", is_json_object(F.col("v"), F.col("doc"))).collect()} == cases
