"""Spark queries against the reference SQL run by DuckDB over the same stored tables."""

import datetime as dt
import importlib

import duckdb
import pytest

from tunelink.plans.oracles import ORACLE_SQL

QUERY_MODULES = {
    "feed_records": "tunelink.plans.streams", "feed_quarantine": "tunelink.plans.streams",
    "feed_ingest": "tunelink.plans.streams", "delivery_lag_by_day": "tunelink.plans.analytics",
    "user_share_bursts": "tunelink.plans.analytics", "archive_backfill": "tunelink.plans.archive",
    "archive_batch": "tunelink.plans.streams", "archive_stream_restart": "tunelink.plans.streams",
    "stream_share_totals": "tunelink.plans.streams", "stream_hourly_windows": "tunelink.plans.streams",
    "dedup_tweets": "tunelink.plans.streams", "user_sessions": "tunelink.plans.streams",
    "user_sessions_batch": "tunelink.plans.analytics",
    "archive_dedup": "tunelink.plans.archive", "archive_quarantine": "tunelink.plans.archive",
}


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def rows(records):
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_root):
    con = duckdb.connect()
    for name in ("tweet_feed", "link_pages", "archived_tweets"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_root}/{request.param}/{name}.parquet')")
    return con, f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, duck, name):
    con, data_dir = duck
    module = importlib.import_module(QUERY_MODULES.get(name, "tunelink.plans.batch"))
    df = getattr(module, name)(spark, data_dir)
    result = con.execute(ORACLE_SQL[name])
    cols = [d[0] for d in result.description]
    expected = rows(result.fetchall())
    got = rows(df.select(*cols).collect())
    assert cols == df.columns
    assert got == expected
