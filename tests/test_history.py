"""Tables over feed and archive against the plain-Python model, and on small invented histories."""

import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from urllib.parse import urlsplit

import pytest

from tests import python_model as RM
from tunelink.operators import feed as FD
from tunelink.operators import history as HI
from tunelink.operators import pages as PG
from tunelink.operators import shares as SH
from tunelink.plans import batch as B
from tunelink.plans import history as H

PAGE_FIELDS = ("full_title", "title", "description", "artist", "song_release_date", "playlist_created_by")


def item_of(url):
    """(type, canonical link) of the item that a link names, or None."""
    parts = urlsplit(url) if url and "://" in url else None
    if not parts or parts.scheme.lower() not in ("http", "https") or (parts.hostname or "") != "open.spotify.com":
        return None
    names = parts.path.removeprefix("/").split("/")
    names = names[1:] if names[0].startswith("intl-") else names
    if len(names) < 2 or not names[0] or not names[1]:
        return None
    return names[0].lower(), f"https://open.spotify.com/{names[0].lower()}/{names[1]}"


def read_id(doc, *path):
    value = RM.get_path(doc, *path)
    value = int(value) if isinstance(value, str) and re.fullmatch("[0-9]+", value) else value
    return value if type(value) is int and -2**63 <= value < 2**63 else None


def catalog_of(pages):
    items = defaultdict(list)
    for url, page in RM.latest_pages(pages).items():
        if item_of(url):
            items[item_of(url)].append({**page, **RM.page_metadata(page["html"])})
    out = {}
    for (kind, link), own in items.items():
        own.sort(key=lambda p: (p["fetched_at"], p["fetch_id"]), reverse=True)
        type_ = next((p["type"] for p in own if p["type"] is not None), None)
        same = [p for p in own if p["type"] == type_]
        out[link] = (kind, type_, *(next((p[f] for p in same if p[f] is not None), None) for f in PAGE_FIELDS), len(own), own[0]["fetched_at"])
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    data_dir = f"{data_root}/{request.param}"
    feed, archive, pages = (RM.read(data_dir, name) for name in ("tweet_feed", "archived_tweets", "link_pages"))
    rows = [((0, r["received_at"], r["feed_partition"], r["feed_offset"]), RM.as_object(r["value"])) for r in feed]
    rows += [((1, r["batch_time"], r["file_name"], r["value"]), RM.as_object(r["value"])) for r in archive]
    rows = sorted(((k, d) for k, d in rows if d is not None), key=lambda x: x[0])
    catalog, history = catalog_of(pages), {}
    for (source, *_), doc in rows:
        p = RM.parse(doc)
        number = read_id(doc, "id")
        if number is None or number in history or not RM.kept(p):
            continue
        url = p["urls"][0]
        link = (item_of(url) or (None, None))[1]
        item = catalog.get(link, (None,) * 10)
        history[number] = (("feed", "archive")[source], RM.created_ts(p["created_at"]), read_id(doc, "user", "id"), p["screen_name"],
                           RM.clean_label(p["source"]), url, link, RM.CATEGORY.get(item[1]), item[3], item[5])
    return {"dir": data_dir, "docs": rows, "catalog": catalog, "history": history, "archive": archive}


def test_item_catalog(spark, tables):
    found = {r.canonical_url: tuple(r)[1:] for r in H.item_catalog(spark, tables["dir"]).select(
        "canonical_url", "item_type", "type", *PAGE_FIELDS, "pages", "last_fetched").collect()}
    assert found == tables["catalog"]


def test_share_history_and_what_is_built_on_it(spark, tables):
    stored = H.share_history(spark, tables["dir"])
    rows = stored.collect()
    assert len(rows) == len(tables["history"])
    assert {r.tweet_id: tuple(r)[1:] for r in rows} == tables["history"]

    dated = [(h[1].date() - timedelta(days=h[1].weekday()), h) for h in tables["history"].values() if h[1] and h[7]]
    shares, users, weeks = Counter((w, h[6]) for w, h in dated), defaultdict(set), defaultdict(set)
    for week, h in dated:
        users[week, h[6]] |= {h[3]} - {None}
        weeks[h[2]].add(week)
    charts = {week: sorted((i for w, i in shares if w == week), key=lambda i: (-shares[week, i], i.encode()))[:100] for week, _ in dated}
    found = HI.weekly_item_chart(stored).collect()
    assert len(found) == sum(map(len, charts.values()))
    for r in found:
        places = {w: chart.index(r.canonical_url) + 1 for w, chart in charts.items() if w <= r.week and r.canonical_url in chart}
        assert (r.position, r.shares, r.users, r.previous_position, r.peak_position, r.weeks_on_chart) == (
            places[r.week], shares[r.week, r.canonical_url], len(users[r.week, r.canonical_url]),
            places.get(r.week - timedelta(days=7)), min(places.values()), len(places))

    weeks.pop(None, None)
    cohorts = Counter(min(own) for own in weeks.values())
    active = Counter((min(own), (w - min(own)).days // 7) for own in weeks.values() for w in own)
    assert {tuple(r) for r in HI.sharer_retention(stored).collect()} == {(c, n, a, cohorts[c], a / cohorts[c]) for (c, n), a in active.items()}


def test_account_history(spark, tables):
    posts = defaultdict(set)
    for _, doc in tables["docs"]:
        p = RM.parse(doc)
        row = (RM.created_ts(p["created_at"]), read_id(doc, "id"), p["screen_name"], p["user_name"])
        if None not in row and read_id(doc, "user", "id") is not None:
            posts[read_id(doc, "user", "id")].add(row)
    want = set()
    for user, own in posts.items():
        own = sorted(own, key=lambda r: (r[0], r[1], r[2].encode(), r[3].encode()))
        starts = [r for before, r in zip([None, *own], own) if before is None or before[2:] != r[2:]]
        want |= {(user, n, r[2], r[3], r[0], after[0] if after else None) for n, (r, after) in enumerate(zip(starts, [*starts[1:], None]), 1)}
    rows = [tuple(r) for r in H.account_history(spark, tables["dir"]).collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_purge_deleted_tweets(spark, tables):
    gone = {read_id(doc, "delete", "status", "id") for _, doc in tables["docs"]} - {None}
    docs = [(r, RM.as_object(r["value"])) for r in tables["archive"]]
    want = Counter((r["file_name"], r["value"]) for r, doc in docs
                   if doc is None or not {read_id(doc, "id"), read_id(doc, "retweeted_status", "id")} & gone)
    assert Counter((r.file_name, r.value) for r in H.purge_deleted_tweets(spark, tables["dir"]).collect()) == want


def test_hot_links_and_enrichment_with_them(spark, tables):
    kept = RM.enriched_feed(tables["dir"])
    posts = Counter((r["received_at"].date(), RM.parse(RM.as_object(r["value"]))["urls"][0]) for r in kept.values())
    days = Counter(r["received_at"].date() for r in kept.values())
    stored = H.hot_links(spark, tables["dir"])
    assert {tuple(r) for r in stored.collect()} == {(d, u, n, days[d], n / days[d]) for (d, u), n in posts.items() if n >= 0.01 * days[d]}

    hot = H.links_to_treat_apart(stored, max(days))
    inputs = SH.kept_share_inputs(FD.parse_feed(B.read_feed_spread(spark, tables["dir"])))
    metadata = PG.page_metadata_from_log(B.read_pages_spread(spark, tables["dir"]))
    plain, apart = (SH.share_records(SH.enrich(inputs, metadata, FD.RECORD_KEY, hot_links=links)) for links in (None, hot))
    assert hot.count() and Counter(map(tuple, apart.collect())) == Counter(map(tuple, plain.collect()))


def test_item_from_three_pages(spark):
    def page(number, query, **tags):
        html = "".join(f'<meta property="{name.replace("_", ":")}" content="{text}">' for name, text in tags.items())
        return number, f"https://open.spotify.com/track/1{query}", datetime(2026, 10, number), 200, None, html

    log = spark.createDataFrame([
        page(1, "", og_type="music.song", og_title="Old", twitter_title="Short", og_description="Text"),
        page(2, "?si=a", og_type="music.song", og_title="", twitter_title="Newer"),
        page(3, "?si=b", og_type="music.album", og_title="Other type"), page(4, "/", og_title="No type"),
        page(5, "?si=c", og_type="music.song")], "fetch_id long, url string, fetched_at timestamp, http_status int, error string, html string")
    row = PG.item_catalog(log).collect()[0]
    assert (row.type, row.full_title, row.title, row.description, row.artist, row.pages) == ("music.song", "", "Newer", "Text", None, 5)


def test_item_that_returns_to_the_chart(spark):
    shares = [(week, item) for week, items in enumerate(["aab", "bbc", "ccaaa"]) for item in items]
    rows = [(n, datetime(2026, 10, 5) + timedelta(days=7 * week), "u", item, "song", None, None) for n, (week, item) in enumerate(shares)]
    history = spark.createDataFrame(rows, "tweet_id long, created_ts timestamp, screen_name string, canonical_url string, category string, "
                                          "title string, artist string")
    found = {(r.week, r.position): (r.canonical_url, r.previous_position, r.peak_position, r.weeks_on_chart)
             for r in HI.weekly_item_chart(history, length=2).collect()}
    first, second, third = (date(2026, 10, 5) + timedelta(days=7 * n) for n in range(3))
    assert found == {(first, 1): ("a", None, 1, 1), (first, 2): ("b", None, 2, 1), (second, 1): ("b", 2, 1, 2), (second, 2): ("c", None, 2, 1),
                     (third, 1): ("a", None, 1, 2), (third, 2): ("c", 2, 2, 2)}
