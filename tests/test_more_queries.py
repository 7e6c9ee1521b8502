"""The remaining queries against direct Python computations over the stored tables."""

import json
import re
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests import python_model as RM
from tunelink.plans import archive as R
from tunelink.plans import batch as B


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request, data_root):
    data_dir = f"{data_root}/{request.param}"
    feed = RM.read(data_dir, "tweet_feed")
    pages = RM.read(data_dir, "link_pages")
    recs = RM.records(feed)
    parsed = {}
    for key, row in recs.items():
        doc = RM.as_object(row["value"])
        if doc is not None:
            parsed[key] = (doc, RM.parse(doc), row)
    enriched = RM.enriched_feed(data_dir)
    return {"dir": data_dir, "pages": pages, "records": recs, "parsed": parsed, "enriched": enriched,
            "latest": RM.latest_pages(pages), "archive": RM.read(data_dir, "archived_tweets")}


def item_of(url):
    m = re.match(r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)", url or "")
    if not m or m.group(1).lower() not in ("http", "https"):
        return None
    host = re.sub(r":[0-9]*$", "", re.sub(r"^.*@", "", m.group(2))).lower()
    if host != "open.spotify.com":
        return None
    segs = re.sub(r"^/", "", m.group(3)).split("/")
    skip = 1 if segs and segs[0].startswith("intl-") else 0
    if len(segs) < skip + 2 or not segs[skip] or not segs[skip + 1]:
        return None
    return f"https://open.spotify.com/{segs[skip].lower()}/{segs[skip + 1]}"


def full_rows(scale):
    return [{**r, "key": k} for k, r in scale["enriched"].items()
            if r["status"] == "full" and r["type"] in RM.CATEGORY]


def test_filters(spark, scale):
    has_url = {(r.feed_partition, r.feed_offset): r.url_count for r in B.has_url_filter(spark, scale["dir"]).collect()}
    assert has_url == {k: len(p["urls"]) for k, (_, p, _) in scale["parsed"].items() if p["urls"]}
    link = {(r.feed_partition, r.feed_offset): r.spotify_url for r in B.spotify_link_filter(spark, scale["dir"]).collect()}
    assert link == {k: p["urls"][0] for k, (_, p, _) in scale["parsed"].items()
                    if p["urls"] and RM.passes_share_filter(p["urls"][0])}
    labels = {r.source: (r.sources, r.records) for r in B.clean_source_labels(spark, scale["dir"]).collect()}
    counts = Counter(p["source"] for _, p, _ in scale["parsed"].values() if p["source"] is not None)
    assert labels == {s: (RM.clean_label(s), n) for s, n in counts.items()}


def test_missed_music_links(spark, scale):
    def music(u):
        if u is None:
            return False
        m = re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", u)
        host = re.sub(r":[0-9]*$", "", re.sub(r"^.*@", "", m.group(1))).lower() if m else ""
        return "open.spotify.com" in u.lower() or host == "spoti.fi"

    want = {}
    for key, (doc, p, _) in scale["parsed"].items():
        urls = p["urls"] or []
        if urls and RM.passes_share_filter(urls[0]):
            continue
        ext = RM.urls_of(doc, "extended_tweet", "entities", "urls") or []
        top = [u for u in urls if music(u)]
        extm = [u for u in ext if music(u)]
        first = urls[0] if urls else None
        if not top and extm:
            want[key] = ("extended_only", extm[0])
        elif top and not music(first):
            want[key] = ("not_first", top[0])
        elif music(first) and "open.spotify.com" in first.lower() and "open.spotify.com" not in first:
            want[key] = ("host_case", top[0])
        elif music(first) and re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?spoti\.fi(?::[0-9]*)?(?:[/?#]|$)", first, re.I):
            want[key] = ("short_link", top[0])
        elif top:
            want[key] = ("other", top[0])
    got = {(r.feed_partition, r.feed_offset): (r.reason, r.music_url) for r in B.missed_music_links(spark, scale["dir"]).collect()}
    assert got == want


def test_late_duplicates_renames_terms(spark, scale):
    late = {(r.feed_partition, r.feed_offset): r.delay_seconds for r in B.late_arrivals(spark, scale["dir"]).collect()}
    want_late = {}
    for key, (_, p, row) in scale["parsed"].items():
        ts = RM.created_ts(p["created_at"])
        if ts is not None and row["received_at"] - ts > timedelta(seconds=600):
            want_late[key] = (row["received_at"] - ts).total_seconds()
    assert late.keys() == want_late.keys()
    assert all(abs(late[k] - want_late[k]) < 1e-6 for k in late)

    per_tweet = defaultdict(list)
    for key, (_, p, row) in scale["parsed"].items():
        if p["tweet_id"] is not None:
            per_tweet[p["tweet_id"]].append(row)
    dup = {r.tweet_id: (r.records, r.first_received, r.last_received, r.distinct_payloads)
           for r in B.duplicate_deliveries(spark, scale["dir"]).collect()}
    assert dup == {t: (len(rs), min(r["received_at"] for r in rs), max(r["received_at"] for r in rs),
                       len({r["value"] for r in rs})) for t, rs in per_tweet.items() if len(rs) >= 2}

    names = defaultdict(list)
    for key, (doc, p, _) in scale["parsed"].items():
        uid = RM.get_path(doc, "user", "id")
        if isinstance(uid, int) and not isinstance(uid, bool) and p["screen_name"] is not None:
            names[uid].append(p["screen_name"])
    renames = {r.user_id: (r.screen_names, r.records) for r in B.user_renames(spark, scale["dir"]).collect()}
    assert renames == {u: (sorted(set(n)), len(n)) for u, n in names.items() if len(set(n)) >= 2}

    terms = Counter()
    with_link = Counter()
    for key, (_, p, row) in scale["parsed"].items():
        for t in RM.matched_terms(p["text"], p["urls"]):
            terms[(t, row["received_at"].date())] += 1
            with_link[(t, row["received_at"].date())] += RM.kept(p)
    got = {(r.term, r.day): (r.records, r.with_music_link) for r in B.term_match_counts(spark, scale["dir"]).collect()}
    assert got == {k: (terms[k], with_link[k]) for k in terms}


def test_fetch_log_queries(spark, scale):
    attempts = {}
    for row in scale["pages"]:
        attempts.setdefault(row["fetch_id"], row)

    def outcome(r):
        if r["http_status"] == 200 and r["html"] is not None:
            return "success"
        return "no_response" if r["http_status"] is None else "http_error"

    health = defaultdict(lambda: [0, set()])
    for r in attempts.values():
        cell = health[(r["fetched_at"].date(), outcome(r))]
        cell[0] += 1
        cell[1].add(r["url"])
    got = {(r.day, r.outcome): (r.attempts, r.urls) for r in B.fetch_health(spark, scale["dir"]).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in health.items()}

    ok = defaultdict(list)
    for r in attempts.values():
        if outcome(r) == "success":
            ok[r["url"]].append(r)
    want = {}
    for url, rs in ok.items():
        if len(rs) < 2:
            continue
        first = min(rs, key=lambda r: (r["fetched_at"], r["fetch_id"]))
        last = max(rs, key=lambda r: (r["fetched_at"], r["fetch_id"]))
        m1, m2 = RM.meta_tags(first["html"]), RM.meta_tags(last["html"])
        flags = tuple(RM.meta_content(m1, p) != RM.meta_content(m2, p) for p in ("og:title", "og:type", "og:description"))
        if any(flags):
            want[url] = (len(rs), first["fetched_at"], last["fetched_at"], *flags)
    got = {r.url: (r.successes, r.first_fetched_at, r.last_fetched_at, r.title_changed, r.type_changed,
                   r.description_changed) for r in B.page_changes(spark, scale["dir"]).collect()}
    assert got == want

    failed = Counter(r["url"] for r in attempts.values() if outcome(r) != "success")
    kept = [(row["received_at"], p["urls"][0]) for _, p, row in scale["parsed"].values() if RM.kept(p)]
    links = defaultdict(list)
    for received, url in kept:
        if url.lower().startswith(("http://", "https://")) and url not in scale["latest"]:
            links[url].append(received)
    got = {r.url: (r.shares, r.first_received, r.failed_attempts) for r in B.fetch_worklist(spark, scale["dir"]).collect()}
    assert got == {u: (len(v), min(v), failed[u]) for u, v in links.items()}

    metas = [RM.page_metadata(p["html"]) for p in scale["latest"].values()]
    cov = defaultdict(lambda: [0] * 6)
    for m in metas:
        c = cov[m["type"]]
        c[0] += 1
        for i, f in enumerate(("full_title", "title", "description", "artist", "song_release_date")):
            c[i + 1] += m[f] is not None
    got = {r.type: (r.pages, r.with_full_title, r.with_title, r.with_description, r.with_artist, r.with_release_date)
           for r in B.page_tag_coverage(spark, scale["dir"]).collect()}
    assert got == {k: tuple(v) for k, v in cov.items()}


def test_item_queries(spark, scale):
    links = {p["urls"][0] for _, p, _ in scale["parsed"].values() if RM.kept(p)}
    got = {r.spotify_url: r.canonical_url for r in B.canonical_links(spark, scale["dir"]).collect()}
    assert got == {u: item_of(u) for u in links}

    variants = defaultdict(lambda: [set(), 0, 0])
    for key, r in scale["enriched"].items():
        _, p, _ = scale["parsed"][key]
        item = item_of(p["urls"][0])
        if item:
            v = variants[item]
            v[0].add(p["urls"][0])
            v[1] += 1
            v[2] += r["status"] == "full"
    got = {r.canonical_url: (r.variants, r.shares, r.fetched_variants, r.full_shares)
           for r in B.link_variants_per_item(spark, scale["dir"]).collect()}
    assert got == {i: (len(v[0]), v[1], sum(1 for u in v[0] if u in scale["latest"]), v[2]) for i, v in variants.items()}

    rows = full_rows(scale)
    per_item = defaultdict(list)
    for r in rows:
        if item_of(r["spotify_url"]):
            per_item[item_of(r["spotify_url"])].append(r)
    ranked = sorted(per_item, key=lambda i: (-len(per_item[i]), i))[:100]
    want = []
    for n, item in enumerate(ranked, 1):
        cats = Counter(RM.CATEGORY[r["type"]] for r in per_item[item])
        cat = sorted(cats.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
        users = len({r["screen_name"] for r in per_item[item] if r["screen_name"] is not None})
        want.append((n, item, item.split("/")[3], cat, len(per_item[item]), users))
    got = [tuple(r) for r in B.top_shared_items(spark, scale["dir"]).orderBy("rank").collect()]
    assert got == want

    first = {}
    for r in rows:
        ts = RM.created_ts(r["created_at"])
        item = item_of(r["spotify_url"])
        if ts is None or item is None:
            continue
        key = (ts, r["key"])
        cur = first.get(item)
        users = (cur[3] if cur else set()) | ({r["screen_name"]} - {None})
        if cur is None or key < cur[0]:
            first[item] = (key, r["screen_name"], (cur[2] if cur else 0) + 1, users)
        else:
            first[item] = (cur[0], cur[1], cur[2] + 1, users)
    got = {r.canonical_url: (r.first_screen_name, r.first_created, r.shares, r.users)
           for r in B.item_first_sharers(spark, scale["dir"]).collect()}
    assert got == {i: (v[1], v[0][0].replace(tzinfo=None), v[2], len(v[3])) for i, v in first.items()}

    times = defaultdict(list)
    for r in rows:
        ts = RM.created_ts(r["created_at"])
        if ts is not None and item_of(r["spotify_url"]):
            times[item_of(r["spotify_url"])].append(ts)
    got = {r.canonical_url: (r.first_share, r.first_day_shares, r.shares) for r in B.item_share_velocity(spark, scale["dir"]).collect()}
    want = {}
    for item, ts in times.items():
        t0 = min(ts)
        want[item] = (t0.replace(tzinfo=None), sum(1 for t in ts if t < t0 + timedelta(hours=24)), len(ts))
    assert got == want


def test_share_breakdowns(spark, scale):
    rows = full_rows(scale)
    cat = lambda r: RM.CATEGORY[r["type"]]

    def grouped(key_fn, rows_in, extra=None):
        out = defaultdict(lambda: [0, set()])
        for r in rows_in:
            k = key_fn(r)
            if k is None:
                continue
            out[k][0] += 1
            if r["screen_name"] is not None:
                out[k][1].add(r["screen_name"])
        return {k: (v[0], len(v[1])) for k, v in out.items()}

    got = {(r.sources, r.category): (r.shares, r.users) for r in B.client_share_mix(spark, scale["dir"]).collect()}
    assert got == grouped(lambda r: (r["sources"], cat(r)), rows)

    def year(r):
        d = r["song_release_date"]
        return (int(d[:4]), r["type"]) if d and re.fullmatch(r"[0-9]{4}", d[:4]) else None

    sa = [r for r in rows if cat(r) in ("song", "album")]
    got = {(r.release_year, r.type): (r.shares, r.users) for r in B.release_year_shares(spark, scale["dir"]).collect()}
    assert got == grouped(year, sa)

    got = {r.day: None for r in B.daily_shares_by_type(spark, scale["dir"]).collect()}
    daily = grouped(lambda r: (RM.created_ts(r["created_at"]).date(), cat(r)) if RM.created_ts(r["created_at"]) else None, rows)
    got = {(r.day, r.category): (r.shares, r.users) for r in B.daily_shares_by_type(spark, scale["dir"]).collect()}
    assert got == daily

    days = sorted({d for d, _ in daily})
    rolling = {(r.day, r.category): (r.shares, r.shares_7d) for r in B.rolling_7day_shares(spark, scale["dir"]).collect()}
    d, want = days[0], {}
    while d <= days[-1]:
        for c in ("song", "playlist", "album"):
            today = daily.get((d, c), (0, 0))[0]
            week = sum(daily.get((d - timedelta(days=i), c), (0, 0))[0] for i in range(7))
            want[(d, c)] = (today, week)
        d += timedelta(days=1)
    assert rolling == want

    hours = Counter((RM.created_ts(r["created_at"]).hour, cat(r)) for r in rows if RM.created_ts(r["created_at"]))
    totals = Counter(c for _, c in hours.elements())
    got = {(r.hour, r.category): (r.shares, r.share_pct) for r in B.hour_of_day_profile(spark, scale["dir"]).collect()}
    assert len(got) == 72
    for (h, c), (n, pct) in got.items():
        assert n == hours[(h, c)]
        assert pct == pytest.approx(100.0 * n / totals[c] if totals[c] else 0.0)

    artists = defaultdict(lambda: [0, 0, 0, set(), set()])
    for r in sa:
        if r["artist"] is None:
            continue
        a = artists[r["artist"]]
        a[0] += 1
        a[1 if cat(r) == "song" else 2] += 1
        if r["screen_name"] is not None:
            a[3].add(r["screen_name"])
        if item_of(r["spotify_url"]):
            a[4].add(item_of(r["spotify_url"]))
    got = {r.artist: (r.shares, r.song_shares, r.album_shares, r.users, r.items) for r in B.artist_shares(spark, scale["dir"]).collect()}
    assert got == {k: (v[0], v[1], v[2], len(v[3]), len(v[4])) for k, v in artists.items()}

    creators = defaultdict(lambda: [0, set(), set()])
    for r in rows:
        if cat(r) == "playlist" and r["playlist_created_by"] is not None:
            c = creators[r["playlist_created_by"]]
            c[0] += 1
            if r["screen_name"] is not None:
                c[1].add(r["screen_name"])
            if item_of(r["spotify_url"]):
                c[2].add(item_of(r["spotify_url"]))
    got = {r.playlist_created_by: (r.shares, r.users, r.playlists) for r in B.playlist_creator_shares(spark, scale["dir"]).collect()}
    assert got == {k: (v[0], len(v[1]), len(v[2])) for k, v in creators.items()}

    first_day, active = {}, defaultdict(set)
    for r in rows:
        ts = RM.created_ts(r["created_at"])
        if ts is None or r["screen_name"] is None:
            continue
        active[ts.date()].add(r["screen_name"])
        first_day[r["screen_name"]] = min(first_day.get(r["screen_name"], ts.date()), ts.date())
    new = Counter(first_day.values())
    got = {r.day: (r.active_users, r.new_users, r.cumulative_users) for r in B.new_sharers_by_day(spark, scale["dir"]).collect()}
    assert got == {d: (len(active[d]), new[d], sum(n for dd, n in new.items() if dd <= d)) for d in active}


def test_outcomes_docs_and_counts(spark, scale):
    enriched = scale["enriched"]
    out = defaultdict(lambda: [0, set()])
    for r in enriched.values():
        o = out[(r["status"], r["reason"], r["type"])]
        o[0] += 1
        if r["screen_name"] is not None:
            o[1].add(r["screen_name"])
    got = {(r.status, r.reason, r.type): (r.records, r.users) for r in B.enrichment_outcomes(spark, scale["dir"]).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in out.items()}

    docs = {(r.feed_partition, r.feed_offset): json.loads(r.doc) for r in B.share_docs(spark, scale["dir"]).collect()}
    for key, r in enriched.items():
        if r["status"] == "full":
            assert docs[key] == {c: r[c] for c in RM.SHARE_COLUMNS}
        elif r["status"] == "tweet_only":
            assert docs[key] == {c: r[c] for c in ("spotify_url", "created_at", "screen_name", "name", "sources")}
        else:
            assert docs[key] == {}

    counts = {r.target: r.rows for r in B.sink_row_counts(spark, scale["dir"]).collect()}
    per = Counter(RM.CATEGORY[r["type"]] for r in enriched.values() if r["status"] == "full" and r["type"] in RM.CATEGORY)
    assert counts == {"raw_json": len(enriched), **{f"{c}_{s}": per[c] for c in ("song", "playlist", "album")
                                                    for s in ("csv", "db")}}

    split = defaultdict(lambda: [0, 0, set()])
    for key, r in enriched.items():
        if r["status"] == "full" and r["type"] in RM.CATEGORY:
            doc = json.loads(r["value"])
            s = split[r["type"]]
            if isinstance(doc.get("retweeted_status"), dict):
                s[1] += 1
            else:
                s[0] += 1
                if r["screen_name"] is not None:
                    s[2].add(r["screen_name"])
    got = {r.type: (r.originals, r.retweets, r.original_users) for r in B.retweet_share_split(spark, scale["dir"]).collect()}
    assert got == {k: (v[0], v[1], len(v[2])) for k, v in split.items()}


def test_archive_queries(spark, scale):
    lines = scale["archive"]

    def reason(v):
        doc = RM.as_object(v)
        if doc is None:
            return "not_json", None
        if "_corrupt_record" in doc:
            return "corrupt_record", RM.text_of(doc["_corrupt_record"])
        if not isinstance(RM.get_path(doc, "entities", "urls"), list):
            return "no_urls", None
        return None, None

    want = Counter((r["batch_time"], r["file_name"], *reason(r["value"]), r["value"]) for r in lines if reason(r["value"])[0])
    got = Counter(tuple(r) for r in R.archive_quarantine(spark, scale["dir"]).collect())
    assert got == want

    firsts = {}
    for r in lines:
        cur = firsts.get(r["value"])
        key = (r["batch_time"], r["file_name"])
        firsts[r["value"]] = (min(cur[0], key) if cur else key, (cur[1] if cur else 0) + 1)
    got = {r.value: (r.first_batch, r.first_file, r.copies) for r in R.archive_dedup(spark, scale["dir"]).collect()}
    assert got == {v: (k[0].replace(tzinfo=None), k[1], n) for v, (k, n) in firsts.items()}

    metadata = {u: RM.page_metadata(p["html"]) for u, p in scale["latest"].items()}
    want = Counter()
    for r in lines:
        e = RM.enrich(RM.as_object(r["value"]), metadata)
        if e["status"] == "full" and e["type"] in RM.CATEGORY:
            want[(RM.CATEGORY[e["type"]], *[e[c] for c in RM.SHARE_COLUMNS])] += 1
    got = Counter(tuple(r) for r in R.backfill_rows(spark, scale["dir"]).collect())
    assert got == want
