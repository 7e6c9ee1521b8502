"""Rules about shared links: the share-topic filter, tracked terms and catalogue items."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunelink.functions.reuse import by_column_name

# The loose, case-sensitive test that decides whether a post enters the share
# topic: "open.spotify.com" with each '.' matching any character, between ASCII
# word boundaries, anywhere in the first link.
SHARE_LINK_PATTERN = r"(?<![A-Za-z0-9_])open.spotify.com(?![A-Za-z0-9_])"

# Terms the feed is tracked by.
TRACK_TERMS = ("twitterapi", "spotify")

MUSIC_HOST = "open.spotify.com"
SHORT_LINK_HOST = "spoti.fi"
CATALOGUE_PREFIX = "https://open.spotify.com/"

# scheme://authority/path?query#fragment
_URL_PARTS = r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)"


def passes_share_filter(url: Column) -> Column:
    """True when the link matches the share-topic pattern (null links never pass)."""
    return F.coalesce(url.rlike(SHARE_LINK_PATTERN), F.lit(False))


def term_pattern(term: str) -> str:
    """Case-insensitive match of ``term`` with no ASCII letter or digit on either side."""
    return rf"(?i)(?<![A-Za-z0-9]){term}(?![A-Za-z0-9])"


@by_column_name
def matched_terms(text: Column, urls: Column) -> Column:
    """Sorted distinct lower-case tracked terms found in the text or in any non-null link."""
    return terms_in(text, urls, TRACK_TERMS)


def terms_in(text: Column, urls: Column, terms: tuple[str, ...]) -> Column:
    """Sorted distinct lower-case ``terms`` found in the text or in any non-null link."""
    hits = []
    for term in sorted({t.lower() for t in terms}):
        pattern = term_pattern(term)
        in_text = F.coalesce(text.rlike(pattern), F.lit(False))
        in_links = F.coalesce(F.exists(urls, lambda u: F.coalesce(u.rlike(pattern), F.lit(False))), F.lit(False))
        hits.append(F.when(in_text | in_links, F.lit(term)))
    return F.filter(F.array(*hits), lambda t: t.isNotNull())


def url_scheme(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, _URL_PARTS, 1))


def url_host(url: Column) -> Column:
    """Lower-case host of an absolute link (user info and port removed); '' when absent."""
    authority = F.regexp_extract(url, _URL_PARTS, 2)
    without_user = F.regexp_replace(authority, r"^.*@", "")
    return F.lower(F.regexp_replace(without_user, r":[0-9]*$", ""))


def url_path(url: Column) -> Column:
    return F.regexp_extract(url, _URL_PARTS, 3)


def is_http_link(url: Column) -> Column:
    """True when the link starts with http:// or https:// in any case."""
    return F.coalesce(F.lower(F.substring(url, 1, 8)).startswith("https://")
                      | F.lower(F.substring(url, 1, 7)).startswith("http://"), F.lit(False))


def catalogue_item(url: Column) -> Column:
    """Struct(item_type, item_id, canonical_url) of the catalogue item a link names.

    A link names an item when its scheme is http(s) and its host is the music
    host. A leading ``intl-xx`` path segment is skipped; the next segment is the
    lower-cased item type and the one after it the id, as written. Query,
    fragment and a trailing '/' are ignored. Otherwise every field is null.
    """
    scheme_ok = url_scheme(url).isin("http", "https")
    host_ok = url_host(url) == F.lit(MUSIC_HOST)
    segments = F.split(F.regexp_replace(url_path(url), r"^/", ""), "/")
    skip = F.when(F.coalesce(F.get(segments, 0).startswith("intl-"), F.lit(False)), 1).otherwise(0)
    kind = F.get(segments, skip)
    ident = F.get(segments, skip + 1)
    named = scheme_ok & host_ok & (F.length(kind) > 0) & (F.length(ident) > 0)
    item_type = F.when(named, F.lower(kind))
    item_id = F.when(named, ident)
    canonical = F.when(named, F.concat(F.lit(CATALOGUE_PREFIX), F.lower(kind), F.lit("/"), ident))
    return F.struct(item_type.alias("item_type"), item_id.alias("item_id"), canonical.alias("canonical_url"))


def is_music_link(url: Column) -> Column:
    """A link that shares music: mentions the music host in any case, or uses the short-link host."""
    return F.coalesce(F.lower(url).contains(MUSIC_HOST) | (url_host(url) == F.lit(SHORT_LINK_HOST)), F.lit(False))
