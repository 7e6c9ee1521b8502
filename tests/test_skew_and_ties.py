"""Hot keys in the lookup join, and shares at the same instant in per-user time logic."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from tunelink.operators import activity as AC
from tunelink.operators.skew import hot_keys, lookup_join


def test_lookup_join_with_and_without_hot_list(spark):
    # Keys made up for the test: one key holds half of the probe rows, some rows have no key.
    left = [(i, "hot" if i % 2 == 0 else (None if i % 7 == 1 else f"k{i % 13}")) for i in range(2000)]
    right = [("hot", "H")] + [(f"k{j}", f"V{j}") for j in range(0, 13, 2)]
    ldf = spark.createDataFrame(left, "id long, key string")
    rdf = spark.createDataFrame(right, "key string, val string")
    want = Counter((i, k, dict(right).get(k)) for i, k in left)
    plain = lookup_join(ldf, rdf, "key", ["id"])
    hot = lookup_join(ldf, rdf, "key", ["id"], hot=spark.createDataFrame([("hot",), ("k3",)], "key string"))
    for df in (plain, hot):
        assert df.columns == ["id", "key", "val"]
        assert Counter(tuple(r) for r in df.collect()) == want


def test_lookup_join_with_a_hot_list_that_varies(spark):
    # Each evaluation of this list gives other keys, as a limit over unordered rows may.
    vary = F.udf(lambda i: f"k{random.SystemRandom().randrange(3000)}", "string").asNondeterministic()
    rows = spark.range(3000).select("id", F.concat(F.lit("k"), "id").alias("key"))
    joined = lookup_join(rows, rows.select("key", F.col("id").alias("val")), "key", ["id"], hot=spark.range(3000).select(vary("id").alias("key")))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert sorted((r.id, r.val) for r in joined.collect()) == [(i, i) for i in range(3000)]
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_hot_keys_finds_the_dominant_key(spark):
    df = spark.createDataFrame([("hot" if i % 3 else f"c{i}",) for i in range(30000)], "key string")
    assert [r.key for r in hot_keys(df, "key", sample_fraction=0.1).collect()] == ["hot"]


def test_sessions_and_bursts_with_tied_instants(spark):
    t0 = dt.datetime(2026, 10, 5, 12, 0, 0)
    # Share times made up for the test: ties, a gap of exactly 30 minutes, a longer gap, bucket edges.
    offsets = [0, 0, 0, 1800, 1800, 3601, 3601, 3659, 3660, 7300]
    rows = [("u", t0 + dt.timedelta(seconds=s), "song" if i % 2 else "album") for i, s in enumerate(offsets)]
    rows += [("v", t0, "playlist"), ("v", t0, "playlist")]
    df = spark.createDataFrame(rows, "screen_name string, created_ts timestamp, category string")
    for _ in range(3):
        sessions = sorted((r.screen_name, r.session_start, r.session_end, r.shares)
                          for r in AC.user_sessions(df.repartition(5)).collect())
        assert sessions == [
            ("u", t0, t0 + dt.timedelta(seconds=1800), 5),
            ("u", t0 + dt.timedelta(seconds=3601), t0 + dt.timedelta(seconds=3660), 4),
            ("u", t0 + dt.timedelta(seconds=7300), t0 + dt.timedelta(seconds=7300), 1),
            ("v", t0, t0, 2),
        ]
    bursts = {r.screen_name: (r.shares, r.max_per_minute, r.burst_start)
              for r in AC.user_share_bursts(df.repartition(3)).collect()}
    assert bursts["u"] == (10, 4, t0 + dt.timedelta(seconds=3601))
    assert bursts["v"] == (2, 2, t0)
