"""A plain-Python model of the share rules, used as a brute-force check of the Spark jobs.

It reads the stored tables with pyarrow and applies the rules record by
record: payloads with ``json``, pages with the standard library's HTML
parser. It is deliberately simple and slow; it only serves small tables.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timezone
from html import escape
from html.parser import HTMLParser

import pyarrow.parquet as pq

SHARE_COLUMNS = ("artist", "created_at", "description", "full_title", "name", "playlist_created_by",
                 "screen_name", "song_release_date", "sources", "spotify_url", "title", "type")
CATEGORY = {"music.song": "song", "music.playlist": "playlist", "music.album": "album"}
TERMS = ("spotify", "twitterapi")


def _naive_utc(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def read(data_dir: str, name: str) -> list[dict]:
    """Rows of a stored table; timestamps as naive UTC, as Spark returns them in a UTC session."""
    return [{k: _naive_utc(v) for k, v in row.items()} for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()]


# ------------------------------------------------------------ records and payloads


def records(feed: list[dict]) -> dict[tuple, dict]:
    out = {}
    for row in feed:
        out.setdefault((row["feed_partition"], row["feed_offset"]), row)
    return out


def as_object(value):
    if value is None:
        return None
    try:
        doc = json.loads(value)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def text_of(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def get_path(doc, *path):
    cur = doc
    for p in path:
        if not isinstance(cur, dict) or p not in cur:
            return None
        cur = cur[p]
    return cur


def urls_of(doc, *path):
    arr = get_path(doc, *path)
    if not isinstance(arr, list):
        return None
    return [text_of(e.get("expanded_url")) if isinstance(e, dict) else None for e in arr]


def parse(doc) -> dict:
    tid = doc.get("id")
    return {
        "tweet_id": tid if isinstance(tid, int) and not isinstance(tid, bool) and -2**63 <= tid < 2**63 else None,
        "created_at": text_of(doc.get("created_at")),
        "text": text_of(doc.get("text")),
        "source": text_of(doc.get("source")),
        "screen_name": text_of(get_path(doc, "user", "screen_name")),
        "user_name": text_of(get_path(doc, "user", "name")),
        "urls": urls_of(doc, "entities", "urls"),
    }


SHARE_RE = re.compile(r"(?<![A-Za-z0-9_])open.spotify.com(?![A-Za-z0-9_])")


def passes_share_filter(url) -> bool:
    return url is not None and SHARE_RE.search(url) is not None


def matched_terms(text, urls) -> list[str]:
    found = []
    for term in TERMS:
        pat = re.compile(rf"(?<![A-Za-z0-9]){term}(?![A-Za-z0-9])", re.IGNORECASE | re.ASCII)
        hay = [text] + [u for u in (urls or []) if u is not None]
        if any(h is not None and pat.search(h) for h in hay):
            found.append(term)
    return sorted(found)


def kept(p: dict) -> bool:
    return bool(matched_terms(p["text"], p["urls"])) and bool(p["urls"]) and passes_share_filter(p["urls"][0])


# ------------------------------------------------------------ HTML


class _MetaParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.meta = []

    def handle_starttag(self, tag, attrs):
        if tag != "meta":
            return
        first = {}
        for k, v in attrs:
            first.setdefault(k, v)
        if "property" in first and first["property"] is not None:
            self.meta.append((first["property"].lower(), first.get("content") or ""))

    handle_startendtag = handle_starttag


def meta_tags(html: str) -> list[tuple[str, str]]:
    p = _MetaParser()
    p.feed(html)
    p.close()
    return p.meta


def meta_content(meta, prop):
    for k, v in meta:
        if k == prop.lower():
            return v
    return None


class _LabelCleaner(HTMLParser):
    KEEP = ("b", "em", "i", "strong", "u")

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.out = []
        self.skip = 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip += 1
        elif tag in self.KEEP and not self.skip:
            self.out.append(f"<{tag}>")

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.skip = max(0, self.skip - 1)
        elif tag in self.KEEP and not self.skip:
            self.out.append(f"</{tag}>")

    def handle_data(self, data):
        if not self.skip:
            self.out.append(escape(data, quote=False))


def clean_label(source):
    if source is None:
        return None
    c = _LabelCleaner()
    c.feed(source)
    c.close()
    return re.sub(r"\s+", " ", "".join(c.out)).strip(" ")


def playlist_creator(title):
    if title is None:
        return None
    m = re.search(r"([A-Za-z0-9_]+)(?=\s+on)", title)
    return m.group(1) if m else None


# ------------------------------------------------------------ pages


def latest_pages(pages: list[dict]) -> dict[str, dict]:
    attempts = {}
    for row in pages:
        attempts.setdefault(row["fetch_id"], row)
    by_url = defaultdict(list)
    for row in attempts.values():
        by_url[row["url"]].append(row)
    out = {}
    for url, rows in by_url.items():
        ok = [r for r in rows if r["http_status"] == 200 and r["html"] is not None]
        if not ok:
            continue
        best = max(ok, key=lambda r: (r["fetched_at"], r["fetch_id"]))
        out[url] = {"fetch_id": best["fetch_id"], "fetched_at": best["fetched_at"], "html": best["html"],
                    "attempts": len(rows), "failures": len(rows) - len(ok)}
    return out


def page_metadata(html: str) -> dict:
    meta = meta_tags(html)
    t = meta_content(meta, "og:type")
    full = meta_content(meta, "og:title")
    return {
        "full_title": full, "title": meta_content(meta, "twitter:title"),
        "description": meta_content(meta, "og:description"), "artist": meta_content(meta, "twitter:audio:artist_name"),
        "type": t,
        "song_release_date": meta_content(meta, "music:release_date") if t in ("music.song", "music.album") else None,
        "playlist_created_by": playlist_creator(full) if t == "music.playlist" else None,
    }


# ------------------------------------------------------------ enrichment


def enrich(doc, metadata: dict[str, dict]) -> dict:
    """Share columns plus status and reason for one payload (``doc`` is None when not an object)."""
    empty = {c: None for c in SHARE_COLUMNS}
    if doc is None:
        return {**empty, "status": "empty", "reason": "bad_json"}
    arr = get_path(doc, "entities", "urls")
    first = arr[0] if isinstance(arr, list) and arr else None
    url = first.get("expanded_url") if isinstance(first, dict) else None
    if not isinstance(url, str):
        return {**empty, "status": "empty", "reason": "no_url"}
    if not url.lower().startswith(("http://", "https://")):
        return {**empty, "status": "empty", "reason": "bad_url"}
    page = metadata.get(url)
    if page is not None and page["type"] is None:
        return {**empty, "status": "empty", "reason": "no_type"}
    if page is not None and page["type"] == "music.playlist" and page["full_title"] is None:
        return {**empty, "status": "empty", "reason": "no_title"}
    p = parse(doc)
    if None in (p["created_at"], p["source"], p["user_name"], p["screen_name"]):
        return {**empty, "status": "empty", "reason": "bad_tweet"}
    tweet = {"spotify_url": url, "created_at": p["created_at"], "screen_name": p["screen_name"],
             "name": p["user_name"], "sources": clean_label(p["source"])}
    if page is None:
        return {**empty, **tweet, "status": "tweet_only", "reason": "fetch_failed"}
    return {**empty, **tweet, **{k: page[k] for k in page}, "status": "full", "reason": None}


def enriched_feed(data_dir: str) -> dict[tuple, dict]:
    metadata = {u: page_metadata(p["html"]) for u, p in latest_pages(read(data_dir, "link_pages")).items()}
    out = {}
    for key, row in records(read(data_dir, "tweet_feed")).items():
        doc = as_object(row["value"])
        if doc is None or not kept(parse(doc)):
            continue
        out[key] = {**enrich(doc, metadata), "received_at": row["received_at"], "value": row["value"]}
    return out


def category_rows(enriched: dict[tuple, dict]) -> list[dict]:
    return [{"category": CATEGORY[r["type"]], **{c: r[c] for c in SHARE_COLUMNS}}
            for r in enriched.values() if r["status"] == "full" and r["type"] in CATEGORY]


def created_ts(text):
    if text is None or not re.fullmatch(r"(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
                                        r" \d{2} \d{2}:\d{2}:\d{2} \+0000 \d{4}", text):
        return None
    try:
        return datetime.strptime(text[4:], "%b %d %H:%M:%S +0000 %Y")
    except ValueError:
        return None


def share_counts_by_type(rows: list[dict]) -> dict[str, tuple[int, int]]:
    shares = Counter(r["type"] for r in rows)
    users = defaultdict(set)
    for r in rows:
        if r["screen_name"] is not None:
            users[r["type"]].add(r["screen_name"])
    return {t: (shares[t], len(users[t])) for t in shares}


def nearest_rank(values: list[float], p: float) -> float:
    """Smallest value with at least a fraction p of the values at or below it (exact arithmetic)."""
    from fractions import Fraction
    s = sorted(values)
    f = Fraction(str(p))
    k = -(-f.numerator * len(s) // f.denominator)
    return s[max(1, k) - 1]
