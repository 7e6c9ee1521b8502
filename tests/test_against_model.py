"""Spark queries against the plain-Python model on stored tables, including the odd-rows copy."""

from collections import Counter, defaultdict
from datetime import timezone

import pytest

from tests import python_model as RM
from tunelink.plans import analytics as A
from tunelink.plans import batch as B

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request, data_root):
    data_dir = f"{data_root}/{request.param}"
    feed = RM.read(data_dir, "tweet_feed")
    pages = RM.read(data_dir, "link_pages")
    return {"dir": data_dir, "feed": feed, "pages": pages, "records": RM.records(feed),
            "latest": RM.latest_pages(pages), "enriched": RM.enriched_feed(data_dir)}


def test_parse_tweets(spark, scale):
    got = {(r.feed_partition, r.feed_offset): r.asDict() for r in B.parse_tweets(spark, scale["dir"]).collect()}
    want = {}
    for key, row in scale["records"].items():
        doc = RM.as_object(row["value"])
        if doc is not None:
            want[key] = RM.parse(doc)
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        assert {k: g[k] for k in w} == w, key


def test_feed_quarantine_reasons(spark, scale):
    got = Counter(r.reason for r in B.feed_quarantine(spark, scale["dir"]).collect())
    want = Counter()
    for row in scale["records"].values():
        doc = RM.as_object(row["value"])
        if doc is None:
            want["not_json"] += 1
        elif "delete" in doc:
            want["delete_notice"] += 1
        elif "limit" in doc:
            want["limit_notice"] += 1
        elif not isinstance(RM.get_path(doc, "entities", "urls"), list):
            want["no_urls"] += 1
    assert got == want


def test_tweet_fields_and_terms(spark, scale):
    fields = {(r.feed_partition, r.feed_offset): r for r in B.tweet_fields(spark, scale["dir"]).collect()}
    terms = {(r.feed_partition, r.feed_offset): r.matched_terms for r in B.track_terms_filter(spark, scale["dir"]).collect()}
    want_fields, want_terms = {}, {}
    for key, row in scale["records"].items():
        doc = RM.as_object(row["value"])
        if doc is None:
            continue
        p = RM.parse(doc)
        t = RM.matched_terms(p["text"], p["urls"])
        if t:
            want_terms[key] = t
        if p["urls"]:
            want_fields[key] = (p["urls"][0], RM.clean_label(p["source"]))
    assert terms == want_terms
    assert {k: (r.spotify_url, r.sources) for k, r in fields.items()} == want_fields


def test_latest_page_per_url(spark, scale):
    got = {r.url: (r.fetch_id, r.attempts, r.failures) for r in B.latest_page_per_url(spark, scale["dir"]).collect()}
    want = {u: (p["fetch_id"], p["attempts"], p["failures"]) for u, p in scale["latest"].items()}
    assert got == want


def test_page_metadata_matches_html_parser(spark, scale):
    got = {r.url: r.asDict() for r in B.page_metadata(spark, scale["dir"]).collect()}
    want = {u: RM.page_metadata(p["html"]) for u, p in scale["latest"].items()}
    assert set(got) == set(want)
    for url, w in want.items():
        assert {k: got[url][k] for k in w} == w, url


def test_meta_tags_all_matches_html_parser(spark, scale):
    got = defaultdict(list)
    for r in B.meta_tags_all(spark, scale["dir"]).collect():
        got[r.url].append((r.position, r.property, r.content))
    want = {u: [(i + 1, k, v) for i, (k, v) in enumerate(RM.meta_tags(p["html"]))] for u, p in scale["latest"].items()}
    want = {u: v for u, v in want.items() if v}
    assert {u: sorted(v) for u, v in got.items()} == want


def test_enrich_shares(spark, scale):
    got = {(r.feed_partition, r.feed_offset): r.asDict() for r in B.enrich_shares(spark, scale["dir"]).collect()}
    want = scale["enriched"]
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        assert {c: g[c] for c in (*RM.SHARE_COLUMNS, "status", "reason")} == \
            {c: w[c] for c in (*RM.SHARE_COLUMNS, "status", "reason")}, key


def test_share_counts_and_categories(spark, scale):
    rows = RM.category_rows(scale["enriched"])
    got = {r.type: (r.shares, r.users) for r in B.share_counts_by_type(spark, scale["dir"]).collect()}
    assert got == RM.share_counts_by_type(rows)
    songs = B.song_shares(spark, scale["dir"])
    assert "playlist_created_by" not in songs.columns
    assert Counter(tuple(r) for r in songs.collect()) == Counter(
        tuple(r[c] for c in songs.columns) for r in rows if r["category"] == "song")
    by_user = {r.screen_name: (r.songs, r.albums, r.playlists, r.total) for r in B.shares_by_user(spark, scale["dir"]).collect()}
    want = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        if r["screen_name"] is not None:
            want[r["screen_name"]][("song", "album", "playlist").index(r["category"])] += 1
    assert by_user == {u: (a, b, c, a + b + c) for u, (a, b, c) in want.items()}


def test_delivery_lag_exact_percentiles(spark, scale):
    per_day = defaultdict(list)
    for row in scale["records"].values():
        doc = RM.as_object(row["value"])
        ts = RM.created_ts(RM.text_of(doc.get("created_at"))) if doc is not None else None
        if ts is not None:
            per_day[ts.date()].append((row["received_at"] - ts).total_seconds())
    got = {r.day: r for r in A.delivery_lag_by_day(spark, scale["dir"]).collect()}
    assert set(got) == set(per_day)
    for day, values in per_day.items():
        g = got[day]
        assert g.records == len(values)
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert g[col] == pytest.approx(RM.nearest_rank(values, p), abs=1e-6)
        assert g.max_delay == pytest.approx(max(values), abs=1e-6)


def _dated_category_rows(scale):
    out = []
    for r in RM.category_rows(scale["enriched"]):
        ts = RM.created_ts(r["created_at"])
        if ts is not None and r["screen_name"] is not None:
            out.append((r["screen_name"], ts, r["category"]))
    return out


def test_user_share_bursts_brute_force(spark, scale):
    per_user = defaultdict(list)
    for user, ts, _ in _dated_category_rows(scale):
        per_user[user].append(ts.replace(tzinfo=timezone.utc).timestamp())
    got = {r.screen_name: (r.shares, r.max_per_minute, r.burst_start.replace(tzinfo=timezone.utc).timestamp())
           for r in A.user_share_bursts(spark, scale["dir"]).collect()}
    want = {}
    for user, times in per_user.items():
        best = max((sum(1 for u in times if t <= u < t + 60), -t) for t in times)
        want[user] = (len(times), best[0], -best[1])
    assert got.keys() == want.keys()
    for user in want:
        assert got[user][:2] == want[user][:2]
        assert got[user][2] == pytest.approx(want[user][2])


def test_user_sessions_batch_brute_force(spark, scale):
    per_user = defaultdict(list)
    for user, ts, cat in _dated_category_rows(scale):
        per_user[user].append((ts.replace(tzinfo=timezone.utc).timestamp(), cat))
    want = Counter()
    for user, items in per_user.items():
        items.sort()
        start, prev, bag = None, None, []
        for t, cat in items + [(None, None)]:
            if t is None or prev is None or t - prev > 1800:
                if bag:
                    c = Counter(bag)
                    want[(user, start, prev, len(bag), c["song"], c["playlist"], c["album"])] += 1
                start, bag = t, []
            if t is not None:
                bag.append(cat)
                prev = t
    utc = lambda t: t.replace(tzinfo=timezone.utc).timestamp()
    got = Counter((r.screen_name, utc(r.session_start), utc(r.session_end), r.shares, r.songs,
                   r.playlists, r.albums) for r in A.user_sessions_batch(spark, scale["dir"]).collect())
    assert got == want
