"""Page fetching, the bulk index writer, the typed archive table, and the learned queries."""

import json
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tunelink.operators import taste as TS
from tunelink.plans import archive as R
from tunelink.sinks.outputs import SearchIndexTarget, _bulk_send
from tunelink.sources import fetch as FT


def stub_transport(url):
    if url.endswith("/dead"):
        return 404, None, "HTTP error fetching URL. Status=404"
    if url.endswith("/slow"):
        return None, None, "timeout"
    # A page made up for the test.
    return 200, f'<meta property="og:title" content="{url[-3:]}">', None


def test_fetch_pages_once_per_link_with_failures(spark):
    urls = ["https://open.spotify.com/track/abc", "https://open.spotify.com/track/abc",
            "https://open.spotify.com/album/dead", "https://open.spotify.com/track/slow",
            "https://evil.example/open.spotify.com", None]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    rows = {r.url: r for r in FT.fetch_pages(df, stub_transport, tasks=3).collect()}
    assert set(rows) == {u for u in urls if u}
    ok = rows["https://open.spotify.com/track/abc"]
    assert ok.http_status == 200 and ok.error is None and "abc" in ok.html
    assert rows["https://open.spotify.com/album/dead"].http_status == 404
    assert rows["https://open.spotify.com/track/slow"].http_status is None
    refused = rows["https://evil.example/open.spotify.com"]
    assert refused.http_status is None and "not allowed" in refused.error
    assert len({r.fetch_id for r in rows.values()}) == len(rows)


def test_bulk_send_chunks_and_ids():
    sent = []
    docs = [{"doc_id": f"0-{i}", "doc": json.dumps({"n": i})} for i in range(7)]
    _bulk_send(iter(docs), "http://index.invalid", "data_twitter", 3, 1.0,
               post=lambda url, body, timeout: sent.append((url, body.decode())))
    assert [url for url, _ in sent] == ["http://index.invalid/_bulk"] * 3
    lines = [json.loads(line) for _, body in sent for line in body.strip().split("\n")]
    actions, sources = lines[0::2], lines[1::2]
    assert [a["index"]["_id"] for a in actions] == [d["doc_id"] for d in docs]
    assert {a["index"]["_index"] for a in actions} == {"data_twitter"}
    assert [s["n"] for s in sources] == list(range(7))


def test_archive_table_reads_every_line(spark, sf001):
    table = R.archive_table(spark, sf001)
    stored = pq.read_table(f"{sf001}/archived_tweets.parquet").to_pylist()
    assert table.count() == len(stored)
    got = Counter((r._line, r.created_at, r.user.screen_name if r.user else None)
                  for r in table.select("_line", "created_at", "user").collect())
    want = Counter()
    for row in stored:
        doc = json.loads(row["value"])
        user = doc.get("user") if isinstance(doc.get("user"), dict) else {}
        want[(row["value"], doc.get("created_at"), user.get("screen_name"))] += 1
    assert got == want


def planted_shares(spark):
    # Shares made up for the test: two communities that each share from their own ten items.
    rnd = random.Random(1)
    rows, held_out = [], []
    for u in range(60):
        group = u % 2
        items = [f"https://open.spotify.com/track/{group}x{i}" for i in range(10)]
        chosen = rnd.sample(items, 6)
        for it in chosen[:5]:
            rows.append((f"user{u}", it, "song", "Artist", "Chirp"))
        held_out.append((f"user{u}", chosen[5]))
    df = spark.createDataFrame(rows, "screen_name string, canonical_url string, category string, artist string, sources string")
    return df, held_out


def test_recommendations_are_unseen_and_beat_chance(spark):
    df, held_out = planted_shares(spark)
    recs = TS.recommend_items(df, per_user=3, max_iter=15).collect()
    seen = {(r.screen_name, r.canonical_url) for r in df.collect()}
    per_user = defaultdict(list)
    for r in recs:
        assert (r.screen_name, r.canonical_url) not in seen
        per_user[r.screen_name].append(r.canonical_url)
    assert all(len(v) <= 3 for v in per_user.values())
    in_community = sum(all(u.split("/")[-1][0] == str(int(user[4:]) % 2) for u in v) for user, v in per_user.items())
    assert in_community >= 0.9 * len(per_user)
    hits = sum(item in per_user[user] for user, item in held_out)
    assert hits >= 0.4 * len(held_out)


def test_taste_clusters_cover_every_user(spark):
    df, _ = planted_shares(spark)
    extra = spark.createDataFrame([("albumfan", "https://open.spotify.com/album/z", "album", "Other", "Web")],
                                  df.schema)
    out = TS.taste_clusters(df.unionByName(extra), k=2).collect()
    assert {r.screen_name for r in out} == {f"user{u}" for u in range(60)} | {"albumfan"}
    for r in out:
        assert abs(r.song_share + r.album_share + r.playlist_share - 1.0) < 1e-9


def test_bulk_requests_hold_one_line_per_document():
    sent = []
    docs = [{"doc_id": "1", "doc": '{\r\n  "id": 1\n}'}, {"doc_id": "2", "doc": '{"id":2}'}]
    _bulk_send(docs, "http://index.invalid", "posts", 500, 1.0, post=lambda url, body, timeout: sent.append(body.decode()))
    lines = [json.loads(line) for line in sent[0].splitlines()]
    assert lines == [{"index": {"_index": "posts", "_id": "1"}}, {"id": 1}, {"index": {"_index": "posts", "_id": "2"}}, {"id": 2}]


def test_refused_documents_are_kept_and_the_others_indexed(spark, tmp_path):
    asked = tmp_path / "asked"
    asked.mkdir()

    def service(url, body, timeout):  # made up for the test: refuses one document and is too busy for another at first
        ids = [json.loads(line)["index"]["_id"] for line in body.decode().splitlines()[::2]]
        status = {i: 400 if i == "0-7" else 429 if i == "0-9" and len(ids) > 1 else 201 for i in ids}
        (asked / f"{ids[0]}-{len(ids)}").write_text(" ".join(i for i in ids if status[i] == 201))
        return {"errors": max(status.values()) > 201,
                "items": [{"index": {"_id": i, "status": s, **({"error": {"type": "bad"}} if s > 201 else {})}} for i, s in status.items()]}

    docs = spark.createDataFrame([(f"0-{i}", json.dumps({"n": i})) for i in range(1000)], "doc_id string, doc string")
    target = SearchIndexTarget("posts", endpoint="http://index.invalid", folder=str(tmp_path), batch_size=100, post=service)
    target.write(docs, 0)
    indexed = [i for file in asked.iterdir() for i in file.read_text().split()]
    assert sorted(indexed) == sorted(f"0-{i}" for i in range(1000) if i != 7)
    assert [tuple(r) for r in target.read_refused(spark).collect()] == [("0-7", 400, '{"type": "bad"}', '{"n": 7}')]
