"""Reference SQL (DuckDB) stating independently what some queries return.

Each statement runs over views named after the stored tables (``tweet_feed``,
``link_pages``, ``archived_tweets``). Timestamps are returned as UTC without a
zone. The tests compare the Spark queries with these statements.
"""

# One row per delivered record, with the JSON fields the feed queries read.
_RECORDS = r"""
records AS (
    SELECT DISTINCT feed_partition, feed_offset, timezone('UTC', received_at) AS received_at, value FROM tweet_feed
),
valid AS (
    SELECT *, CASE WHEN json_valid(value) THEN value END AS json_text FROM records
),
objects AS (
    SELECT *, coalesce(json_type(json_text) = 'OBJECT', false) AS is_object,
        CASE WHEN json_type(json_text) = 'OBJECT' THEN json_text END AS doc
    FROM valid
),
posts AS (
    SELECT feed_partition, feed_offset, received_at, value,
        CASE WHEN json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(doc, '$.id') AS BIGINT) END AS tweet_id,
        json_extract_string(doc, '$.created_at') AS created_at,
        json_extract_string(doc, '$.text') AS text,
        json_extract_string(doc, '$.user.screen_name') AS screen_name,
        CASE WHEN json_type(doc, '$.user.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(doc, '$.user.id') AS BIGINT) END AS user_id,
        CASE WHEN json_type(doc, '$.entities.urls') = 'ARRAY'
             THEN list_transform(from_json(json_extract(doc, '$.entities.urls'), '["JSON"]'),
                                 lambda e: json_extract_string(e, '$.expanded_url')) END AS urls
    FROM objects WHERE is_object
),
timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(created_at, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}')
             THEN try_strptime(substr(created_at, 5), '%b %d %H:%M:%S +0000 %Y') END AS created_ts
    FROM posts
)"""

FEED_RECORDS_SQL = """
SELECT DISTINCT feed_partition, feed_offset, value FROM tweet_feed
"""

FEED_QUARANTINE_SQL = "WITH" + _RECORDS + r"""
SELECT feed_partition, feed_offset, received_at,
    CASE WHEN NOT is_object THEN 'not_json'
         WHEN json_exists(doc, '$.delete') THEN 'delete_notice'
         WHEN json_exists(doc, '$.limit') THEN 'limit_notice'
         WHEN json_type(doc, '$.entities.urls') IS DISTINCT FROM 'ARRAY' THEN 'no_urls' END AS reason,
    value
FROM objects
WHERE NOT is_object OR json_exists(doc, '$.delete') OR json_exists(doc, '$.limit')
   OR json_type(doc, '$.entities.urls') IS DISTINCT FROM 'ARRAY'
"""

HAS_URL_FILTER_SQL = "WITH" + _RECORDS + """
SELECT feed_partition, feed_offset, CAST(len(urls) AS INTEGER) AS url_count FROM posts WHERE len(urls) > 0
"""

_TERMS = r"""
terms AS (
    SELECT *,
        list_sort(list_filter(['spotify', 'twitterapi'], lambda t:
            regexp_matches(lower(coalesce(text, '')), '(^|[^a-z0-9])' || t || '($|[^a-z0-9])')
            OR len(list_filter(coalesce(urls, []), lambda u: u IS NOT NULL
                               AND regexp_matches(lower(u), '(^|[^a-z0-9])' || t || '($|[^a-z0-9])'))) > 0)) AS matched_terms,
        coalesce(len(urls) > 0 AND regexp_matches(urls[1], '(^|[^A-Za-z0-9_])open.spotify.com($|[^A-Za-z0-9_])'), false) AS first_link_ok
    FROM posts
)"""

TRACK_TERMS_FILTER_SQL = "WITH" + _RECORDS + "," + _TERMS + """
SELECT feed_partition, feed_offset, matched_terms FROM terms WHERE len(matched_terms) > 0
"""

SPOTIFY_LINK_FILTER_SQL = "WITH" + _RECORDS + "," + _TERMS + """
SELECT feed_partition, feed_offset, urls[1] AS spotify_url FROM terms WHERE first_link_ok
"""

FEED_INGEST_SQL = "WITH" + _RECORDS + "," + _TERMS + """
SELECT feed_partition, feed_offset, value FROM terms WHERE len(matched_terms) > 0 AND first_link_ok
"""

TERM_MATCH_COUNTS_SQL = "WITH" + _RECORDS + "," + _TERMS + """
SELECT term, CAST(received_at AS DATE) AS day, count(*) AS records,
    count(*) FILTER (WHERE first_link_ok) AS with_music_link
FROM (SELECT unnest(matched_terms) AS term, received_at, first_link_ok FROM terms)
GROUP BY term, day
"""

LATE_ARRIVALS_SQL = "WITH" + _RECORDS + """
SELECT feed_partition, feed_offset, tweet_id, created_ts, received_at,
    (epoch_us(received_at) - epoch_us(created_ts)) / 1e6 AS delay_seconds
FROM timed
WHERE created_ts IS NOT NULL AND epoch_us(received_at) - epoch_us(created_ts) > 600000000
"""

DELIVERY_LAG_BY_DAY_SQL = "WITH" + _RECORDS + """,
delays AS (
    SELECT CAST(created_ts AS DATE) AS day, (epoch_us(received_at) - epoch_us(created_ts)) / 1e6 AS delay
    FROM timed WHERE created_ts IS NOT NULL
),
ranked AS (
    SELECT day, delay, row_number() OVER (PARTITION BY day ORDER BY delay) AS rn, count(*) OVER (PARTITION BY day) AS n
    FROM delays
)
SELECT day, max(n) AS records,
    max(delay) FILTER (WHERE rn = (50 * n + 99) // 100) AS p50,
    max(delay) FILTER (WHERE rn = (90 * n + 99) // 100) AS p90,
    max(delay) FILTER (WHERE rn = (99 * n + 99) // 100) AS p99,
    max(delay) AS max_delay
FROM ranked GROUP BY day
"""

DUPLICATE_DELIVERIES_SQL = "WITH" + _RECORDS + """
SELECT tweet_id, count(*) AS records, min(received_at) AS first_received, max(received_at) AS last_received,
    count(DISTINCT value) AS distinct_payloads
FROM posts WHERE tweet_id IS NOT NULL GROUP BY tweet_id HAVING count(*) >= 2
"""

USER_RENAMES_SQL = "WITH" + _RECORDS + """
SELECT user_id, list_sort(list(DISTINCT screen_name)) AS screen_names, count(*) AS records
FROM posts WHERE user_id IS NOT NULL AND screen_name IS NOT NULL
GROUP BY user_id HAVING count(DISTINCT screen_name) >= 2
"""

_ATTEMPTS = """
attempts AS (
    SELECT DISTINCT fetch_id, url, timezone('UTC', fetched_at) AS fetched_at, http_status, html,
        coalesce(http_status = 200 AND html IS NOT NULL, false) AS ok
    FROM link_pages
)"""

LATEST_PAGE_PER_URL_SQL = "WITH" + _ATTEMPTS + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM attempts WHERE ok
),
counts AS (SELECT url, count(*) AS attempts, count(*) FILTER (WHERE NOT ok) AS failures FROM attempts GROUP BY url)
SELECT r.url, r.fetch_id, r.fetched_at, r.html, c.attempts, c.failures
FROM ranked r JOIN counts c USING (url) WHERE r.rn = 1
"""

FETCH_HEALTH_SQL = "WITH" + _ATTEMPTS + """
SELECT CAST(fetched_at AS DATE) AS day,
    CASE WHEN ok THEN 'success' WHEN http_status IS NULL THEN 'no_response' ELSE 'http_error' END AS outcome,
    count(*) AS attempts, count(DISTINCT url) AS urls
FROM attempts GROUP BY ALL
"""

ARCHIVE_DEDUP_SQL = """
WITH lines AS (SELECT timezone('UTC', batch_time) AS batch_time, file_name, value FROM archived_tweets),
firsts AS (SELECT value, min(batch_time) AS first_batch, count(*) AS copies FROM lines GROUP BY value)
SELECT f.value, f.first_batch,
    (SELECT min(l.file_name) FROM lines l WHERE l.value = f.value AND l.batch_time = f.first_batch) AS first_file,
    f.copies
FROM firsts f
"""

ARCHIVE_QUARANTINE_SQL = r"""
WITH valid AS (
    SELECT timezone('UTC', batch_time) AS batch_time, file_name, value,
        CASE WHEN json_valid(value) THEN value END AS json_text
    FROM archived_tweets
),
lines AS (
    SELECT *, CASE WHEN json_type(json_text) = 'OBJECT' THEN json_text END AS doc FROM valid
),
flagged AS (
    SELECT *, CASE WHEN doc IS NULL THEN 'not_json'
                   WHEN json_exists(doc, '$._corrupt_record') THEN 'corrupt_record'
                   WHEN json_type(doc, '$.entities.urls') IS DISTINCT FROM 'ARRAY' THEN 'no_urls' END AS reason
    FROM lines
)
SELECT batch_time, file_name, reason,
    CASE WHEN reason = 'corrupt_record' THEN json_extract_string(doc, '$._corrupt_record') END AS corrupt_text, value
FROM flagged WHERE reason IS NOT NULL
"""

ORACLE_SQL: dict[str, str] = {
    "feed_records": FEED_RECORDS_SQL,
    "feed_quarantine": FEED_QUARANTINE_SQL,
    "has_url_filter": HAS_URL_FILTER_SQL,
    "track_terms_filter": TRACK_TERMS_FILTER_SQL,
    "spotify_link_filter": SPOTIFY_LINK_FILTER_SQL,
    "feed_ingest": FEED_INGEST_SQL,
    "term_match_counts": TERM_MATCH_COUNTS_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "delivery_lag_by_day": DELIVERY_LAG_BY_DAY_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
    "user_renames": USER_RENAMES_SQL,
    "latest_page_per_url": LATEST_PAGE_PER_URL_SQL,
    "fetch_health": FETCH_HEALTH_SQL,
    "archive_dedup": ARCHIVE_DEDUP_SQL,
    "archive_quarantine": ARCHIVE_QUARANTINE_SQL,
}


# ---------------------------------------------------------------- shares
#
# The page and share statements parse HTML with RE2 regular expressions in SQL,
# independently of the Spark expressions. Helpers below build the repeated parts.


def _decode(expr: str) -> str:
    """SQL that decodes the entity references the share fields use, each once ('&amp;' last)."""
    out = expr
    for ref, char in (("&quot;", '"'), ("&#34;", '"'), ("&#39;", "''"), ("&apos;", "''"),
                      ("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&")):
        out = f"replace({out}, '{ref}', '{char}')"
    return out


_ATTR = r"""([^\s"'<>/=]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""".replace("'", "''")
_META = r"""(?i)<meta\s(?:[^>"']|"[^"]*"|'[^']*')*>""".replace("'", "''")
_NOT_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script\s*>|\z)|<style\b.*?(?:</style\s*>|\z)"


def _meta_list(html: str) -> str:
    """SQL for the list of {p: property, c: content} of real meta tags, in document order."""
    names = f"list_transform(regexp_extract_all(t, '{_ATTR}', 1), lambda n: lower(n))"
    value = (f"concat(regexp_extract_all(t, '{_ATTR}', 2)[i], regexp_extract_all(t, '{_ATTR}', 3)[i],"
             f" regexp_extract_all(t, '{_ATTR}', 4)[i])")
    values = f"list_transform(range(1, len(regexp_extract_all(t, '{_ATTR}', 1)) + 1), lambda i: {value})"
    prop = f"{values}[list_position({names}, 'property')]"
    content = f"coalesce({values}[list_position({names}, 'content')], '')"
    tags = f"regexp_extract_all(regexp_replace({html}, '{_NOT_MARKUP}', ' ', 'g'), '{_META}')"
    return (f"list_filter(list_transform({tags}, lambda t: {{'p': lower({_decode(prop)}), 'c': {_decode(content)}}}),"
            f" lambda m: m.p IS NOT NULL)")


def _lookup(meta: str, prop: str) -> str:
    return f"list_filter({meta}, lambda m: m.p = '{prop}')[1].c"


def _clean_label(src: str) -> str:
    out = f"regexp_replace({src}, '(?is)<!--.*?(?:-->|\\z)', '', 'g')"
    out = f"regexp_replace({out}, '(?is)<script\\b.*?(?:</script\\s*>|\\z)', '', 'g')"
    out = f"regexp_replace({out}, '(?is)<style\\b.*?(?:</style\\s*>|\\z)', '', 'g')"
    for tag in ("b", "em", "i", "strong", "u"):
        out = f"regexp_replace({out}, '(?i)<{tag}(?:\\s[^>]*)?>', chr(1) || '{tag}' || chr(2), 'g')"
        out = f"regexp_replace({out}, '(?i)</{tag}\\s*>', chr(1) || '/{tag}' || chr(2), 'g')"
    out = f"regexp_replace({out}, '</?[A-Za-z!?][^>]*>', '', 'g')"
    out = _decode(out)
    for char, ref in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), (" ", "&nbsp;")):
        out = f"replace({out}, '{char}', '{ref}')"
    out = f"replace(replace({out}, chr(1), '<'), chr(2), '>')"
    return f"trim(regexp_replace({out}, '[\\t\\n\\x0B\\f\\r ]+', ' ', 'g'), ' ')"


_PAGES = "WITH" + _ATTEMPTS + f""",
latest AS (
    SELECT url, html FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM attempts WHERE ok) WHERE rn = 1
),
metas AS (SELECT url, {_meta_list("html")} AS meta FROM latest),
page_fields AS (
    SELECT url,
        {_lookup("meta", "og:title")} AS full_title,
        {_lookup("meta", "twitter:title")} AS title,
        {_lookup("meta", "og:description")} AS description,
        {_lookup("meta", "twitter:audio:artist_name")} AS artist,
        {_lookup("meta", "og:type")} AS type,
        {_lookup("meta", "music:release_date")} AS release_date
    FROM metas
),
page_metadata AS (
    SELECT url, full_title, title, description, artist, type,
        CASE WHEN type IN ('music.song', 'music.album') THEN release_date END AS song_release_date,
        CASE WHEN type = 'music.playlist' THEN nullif(regexp_extract(full_title, '([A-Za-z0-9_]+)\\s+on', 1), '') END
            AS playlist_created_by
    FROM page_fields
)"""

PAGE_METADATA_SQL = _PAGES + """
SELECT url, full_title, title, description, artist, type, song_release_date, playlist_created_by FROM page_metadata
"""

META_TAG_LOOKUP_SQL = _PAGES + """
SELECT url, """ + _lookup("meta", "og:title") + """ AS content FROM metas
"""

META_TAGS_ALL_SQL = _PAGES + """
SELECT url, CAST(pos AS INTEGER) AS position, m.p AS property, m.c AS content
FROM (SELECT url, unnest(meta) AS m, unnest(range(1, len(meta) + 1)) AS pos FROM metas)
"""

PAGE_TAG_COVERAGE_SQL = _PAGES + """
SELECT type, count(*) AS pages, count(full_title) AS with_full_title, count(title) AS with_title,
    count(description) AS with_description, count(artist) AS with_artist,
    count(song_release_date) AS with_release_date
FROM page_metadata GROUP BY type
"""

_SHARES = _PAGES + "," + _RECORDS.replace("records AS", "records AS", 1) + "," + _TERMS + f""",
kept AS (
    SELECT t.*, o.doc FROM terms t JOIN objects o USING (feed_partition, feed_offset)
    WHERE len(t.matched_terms) > 0 AND t.first_link_ok
),
tweet AS (
    SELECT feed_partition, feed_offset, received_at, value,
        coalesce(json_type(doc, '$.entities.urls[0].expanded_url') = 'VARCHAR', false) AS first_url_is_text,
        urls[1] AS spotify_url, created_at, screen_name,
        json_extract_string(doc, '$.user.name') AS name,
        json_extract_string(doc, '$.source') AS source
    FROM kept
),
joined AS (
    SELECT t.*, {_clean_label("t.source")} AS sources, p.url IS NOT NULL AS found,
        p.full_title AS p_full_title, p.title AS p_title, p.description AS p_description, p.artist AS p_artist,
        p.type AS p_type, p.song_release_date AS p_song_release_date, p.playlist_created_by AS p_playlist_created_by
    FROM tweet t LEFT JOIN page_metadata p
      ON p.url = t.spotify_url AND t.first_url_is_text AND regexp_matches(lower(t.spotify_url), '^https?://')
),
outcomes AS (
    SELECT *,
        CASE WHEN NOT first_url_is_text THEN 'no_url'
             WHEN NOT regexp_matches(lower(spotify_url), '^https?://') THEN 'bad_url'
             WHEN found AND p_type IS NULL THEN 'no_type'
             WHEN found AND p_type = 'music.playlist' AND p_full_title IS NULL THEN 'no_title'
             WHEN created_at IS NULL OR source IS NULL OR name IS NULL OR screen_name IS NULL THEN 'bad_tweet'
             WHEN NOT found THEN 'fetch_failed' END AS reason
    FROM joined
),
enriched AS (
    SELECT feed_partition, feed_offset,
        CASE WHEN reason IS NULL THEN p_artist END AS artist,
        CASE WHEN reason IS NULL OR reason = 'fetch_failed' THEN created_at END AS created_at,
        CASE WHEN reason IS NULL THEN p_description END AS description,
        CASE WHEN reason IS NULL THEN p_full_title END AS full_title,
        CASE WHEN reason IS NULL OR reason = 'fetch_failed' THEN name END AS name,
        CASE WHEN reason IS NULL THEN p_playlist_created_by END AS playlist_created_by,
        CASE WHEN reason IS NULL OR reason = 'fetch_failed' THEN screen_name END AS screen_name,
        CASE WHEN reason IS NULL THEN p_song_release_date END AS song_release_date,
        CASE WHEN reason IS NULL OR reason = 'fetch_failed' THEN sources END AS sources,
        CASE WHEN reason IS NULL OR reason = 'fetch_failed' THEN spotify_url END AS spotify_url,
        CASE WHEN reason IS NULL THEN p_title END AS title,
        CASE WHEN reason IS NULL THEN p_type END AS type,
        CASE WHEN reason IS NULL THEN 'full' WHEN reason = 'fetch_failed' THEN 'tweet_only' ELSE 'empty' END AS status,
        reason
    FROM outcomes
),
categories AS (
    SELECT CASE type WHEN 'music.song' THEN 'song' WHEN 'music.playlist' THEN 'playlist' ELSE 'album' END AS category, *
    FROM enriched WHERE status = 'full' AND type IN ('music.song', 'music.playlist', 'music.album')
)"""

ENRICH_SHARES_SQL = _SHARES + """
SELECT feed_partition, feed_offset, artist, created_at, description, full_title, name, playlist_created_by,
    screen_name, song_release_date, sources, spotify_url, title, type, status, reason
FROM enriched
"""

TWEET_FIELDS_SQL = "WITH" + _RECORDS + f""",
with_links AS (
    SELECT p.*, json_extract_string(o.doc, '$.user.name') AS name, json_extract_string(o.doc, '$.source') AS source
    FROM posts p JOIN objects o USING (feed_partition, feed_offset) WHERE len(p.urls) > 0
)
SELECT feed_partition, feed_offset, urls[1] AS spotify_url, created_at, screen_name, name,
    {_clean_label("source")} AS sources,
    created_at IS NOT NULL AND source IS NOT NULL AND name IS NOT NULL AND screen_name IS NOT NULL AS complete
FROM with_links
"""

CLEAN_SOURCE_LABELS_SQL = "WITH" + _RECORDS + f""",
labels AS (
    SELECT json_extract_string(o.doc, '$.source') AS source FROM posts p JOIN objects o USING (feed_partition, feed_offset)
)
SELECT source, {_clean_label("source")} AS sources, count(*) AS records FROM labels WHERE source IS NOT NULL GROUP BY source
"""


def _category_table(category: str, dropped: str) -> str:
    cols = [c for c in ("artist", "created_at", "description", "full_title", "name", "playlist_created_by",
                        "screen_name", "song_release_date", "sources", "spotify_url", "title", "type") if c != dropped]
    return _SHARES + f"\nSELECT {', '.join(cols)} FROM categories WHERE category = '{category}'\n"


SONG_SHARES_SQL = _category_table("song", "playlist_created_by")
PLAYLIST_SHARES_SQL = _category_table("playlist", "song_release_date")
ALBUM_SHARES_SQL = _category_table("album", "playlist_created_by")

SHARE_COUNTS_BY_TYPE_SQL = _SHARES + """
SELECT type, count(*) AS shares, count(DISTINCT screen_name) AS users FROM categories GROUP BY type
"""

SHARES_BY_USER_SQL = _SHARES + """
SELECT screen_name, count(*) FILTER (WHERE category = 'song') AS songs, count(*) FILTER (WHERE category = 'album') AS albums,
    count(*) FILTER (WHERE category = 'playlist') AS playlists, count(*) AS total
FROM categories WHERE screen_name IS NOT NULL GROUP BY screen_name
"""

ENRICHMENT_OUTCOMES_SQL = _SHARES + """
SELECT status, reason, type, count(*) AS records, count(DISTINCT screen_name) AS users FROM enriched GROUP BY ALL
"""

CLIENT_SHARE_MIX_SQL = _SHARES + """
SELECT sources, category, count(*) AS shares, count(DISTINCT screen_name) AS users FROM categories GROUP BY ALL
"""

RELEASE_YEAR_SHARES_SQL = _SHARES + """
SELECT CAST(substr(song_release_date, 1, 4) AS INTEGER) AS release_year, type, count(*) AS shares,
    count(DISTINCT screen_name) AS users
FROM categories
WHERE category IN ('song', 'album') AND regexp_full_match(substr(song_release_date, 1, 4), '[0-9]{4}')
GROUP BY ALL
"""

SINK_ROW_COUNTS_SQL = _SHARES + """
SELECT target, rows FROM (
    SELECT count(*) AS raw_json,
        count(*) FILTER (WHERE status = 'full' AND type = 'music.song') AS song,
        count(*) FILTER (WHERE status = 'full' AND type = 'music.playlist') AS playlist,
        count(*) FILTER (WHERE status = 'full' AND type = 'music.album') AS album
    FROM enriched)
CROSS JOIN LATERAL (VALUES ('raw_json', raw_json), ('song_csv', song), ('song_db', song),
    ('playlist_csv', playlist), ('playlist_db', playlist), ('album_csv', album), ('album_db', album)) AS v(target, rows)
"""

DAILY_SHARES_BY_TYPE_SQL = _SHARES + r""",
dated AS (
    SELECT *, CASE WHEN regexp_full_match(created_at, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}')
                   THEN try_strptime(substr(created_at, 5), '%b %d %H:%M:%S +0000 %Y') END AS ts
    FROM categories
)
SELECT CAST(ts AS DATE) AS day, category, count(*) AS shares, count(DISTINCT screen_name) AS users
FROM dated WHERE ts IS NOT NULL GROUP BY ALL
""".replace(_SHARES + r""",
dated""", _SHARES + """,
dated""")

ORACLE_SQL.update({
    "page_metadata": PAGE_METADATA_SQL,
    "meta_tag_lookup": META_TAG_LOOKUP_SQL,
    "meta_tags_all": META_TAGS_ALL_SQL,
    "page_tag_coverage": PAGE_TAG_COVERAGE_SQL,
    "tweet_fields": TWEET_FIELDS_SQL,
    "clean_source_labels": CLEAN_SOURCE_LABELS_SQL,
    "enrich_shares": ENRICH_SHARES_SQL,
    "song_shares": SONG_SHARES_SQL,
    "playlist_shares": PLAYLIST_SHARES_SQL,
    "album_shares": ALBUM_SHARES_SQL,
    "share_counts_by_type": SHARE_COUNTS_BY_TYPE_SQL,
    "shares_by_user": SHARES_BY_USER_SQL,
    "enrichment_outcomes": ENRICHMENT_OUTCOMES_SQL,
    "client_share_mix": CLIENT_SHARE_MIX_SQL,
    "release_year_shares": RELEASE_YEAR_SHARES_SQL,
    "sink_row_counts": SINK_ROW_COUNTS_SQL,
    "daily_shares_by_type": DAILY_SHARES_BY_TYPE_SQL,
})


def _item(url: str) -> str:
    """SQL for the catalogue item (canonical link) a shared link names, or NULL."""
    parts = f"regexp_extract({url}, '^([A-Za-z][A-Za-z0-9+.\\-]*)://([^/?#]*)([^?#]*)', ['scheme', 'auth', 'path'])"
    host = f"lower(regexp_replace(regexp_replace({parts}.auth, '^.*@', ''), ':[0-9]*$', ''))"
    segs = f"string_split(regexp_replace({parts}.path, '^/', ''), '/')"
    skip = f"(CASE WHEN starts_with({segs}[1], 'intl-') THEN 1 ELSE 0 END)"
    kind = f"{segs}[1 + {skip}]"
    ident = f"{segs}[2 + {skip}]"
    named = (f"(lower({parts}.scheme) IN ('http', 'https') AND {host} = 'open.spotify.com'"
             f" AND coalesce(length({kind}), 0) > 0 AND coalesce(length({ident}), 0) > 0)")
    return f"CASE WHEN {named} THEN 'https://open.spotify.com/' || lower({kind}) || '/' || {ident} END"


_CREATED = (r"CASE WHEN regexp_full_match({c}, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
            r" [0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} \+0000 [0-9]{{4}}') "
            r"THEN try_strptime(substr({c}, 5), '%b %d %H:%M:%S +0000 %Y') END")

_ITEMS = _SHARES + f""",
items AS (SELECT *, {_item("spotify_url")} AS canonical_url, {_CREATED.format(c="created_at")} AS ts FROM categories)"""

CANONICAL_LINKS_SQL = _SHARES + f"""
SELECT spotify_url, split_part({_item("spotify_url")}, '/', 4) AS item_type,
    split_part({_item("spotify_url")}, '/', 5) AS item_id, {_item("spotify_url")} AS canonical_url
FROM (SELECT DISTINCT spotify_url FROM tweet)
"""

TOP_SHARED_ITEMS_SQL = _ITEMS + """,
per_item AS (
    SELECT canonical_url, count(*) AS shares, count(DISTINCT screen_name) AS users,
        arg_min(category, (-1 * cnt, category)) AS category
    FROM (SELECT *, count(*) OVER (PARTITION BY canonical_url, category) AS cnt FROM items WHERE canonical_url IS NOT NULL)
    GROUP BY canonical_url
)
SELECT CAST(row_number() OVER (ORDER BY shares DESC, canonical_url) AS INTEGER) AS rank, canonical_url,
    split_part(canonical_url, '/', 4) AS item_type, category, shares, users
FROM per_item ORDER BY shares DESC, canonical_url LIMIT 100
"""

ARTIST_SHARES_SQL = _ITEMS + """
SELECT artist, count(*) AS shares, count(*) FILTER (WHERE category = 'song') AS song_shares,
    count(*) FILTER (WHERE category = 'album') AS album_shares, count(DISTINCT screen_name) AS users,
    count(DISTINCT canonical_url) AS items
FROM items WHERE category IN ('song', 'album') AND artist IS NOT NULL GROUP BY artist
"""

PLAYLIST_CREATOR_SHARES_SQL = _ITEMS + """
SELECT playlist_created_by, count(*) AS shares, count(DISTINCT screen_name) AS users,
    count(DISTINCT canonical_url) AS playlists
FROM items WHERE category = 'playlist' AND playlist_created_by IS NOT NULL GROUP BY playlist_created_by
"""

HOUR_OF_DAY_PROFILE_SQL = _ITEMS + """,
counts AS (SELECT CAST(hour(ts) AS INTEGER) AS hour, category, count(*) AS n FROM items WHERE ts IS NOT NULL GROUP BY ALL),
grid AS (SELECT CAST(h AS INTEGER) AS hour, c AS category FROM range(24) t(h), (VALUES ('song'), ('playlist'), ('album')) v(c))
SELECT g.hour, g.category, coalesce(n, 0) AS shares,
    CASE WHEN sum(coalesce(n, 0)) OVER (PARTITION BY g.category) > 0
         THEN 100.0 * coalesce(n, 0) / sum(coalesce(n, 0)) OVER (PARTITION BY g.category) ELSE 0.0 END AS share_pct
FROM grid g LEFT JOIN counts c USING (hour, category)
"""

ROLLING_7DAY_SHARES_SQL = _ITEMS + """,
daily AS (SELECT CAST(ts AS DATE) AS day, category, count(*) AS n FROM items WHERE ts IS NOT NULL GROUP BY ALL),
days AS (SELECT CAST(d AS DATE) AS day FROM (SELECT min(day) AS lo, max(day) AS hi FROM daily),
         LATERAL (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS d)),
grid AS (SELECT day, c AS category FROM days, (VALUES ('song'), ('playlist'), ('album')) v(c))
SELECT g.day, g.category, coalesce(d.n, 0) AS shares,
    (SELECT coalesce(sum(n), 0) FROM daily w WHERE w.category = g.category AND w.day BETWEEN g.day - 6 AND g.day) AS shares_7d
FROM grid g LEFT JOIN daily d USING (day, category)
"""

NEW_SHARERS_BY_DAY_SQL = _ITEMS + """,
active AS (SELECT CAST(ts AS DATE) AS day, screen_name FROM items WHERE ts IS NOT NULL AND screen_name IS NOT NULL),
firsts AS (SELECT screen_name, min(day) AS day FROM active GROUP BY screen_name),
per_day AS (SELECT day, count(DISTINCT screen_name) AS active_users FROM active GROUP BY day),
new AS (SELECT day, count(*) AS new_users FROM firsts GROUP BY day)
SELECT p.day, p.active_users, coalesce(n.new_users, 0) AS new_users,
    (SELECT count(*) FROM firsts f WHERE f.day <= p.day) AS cumulative_users
FROM per_day p LEFT JOIN new n USING (day)
"""

ITEM_FIRST_SHARERS_SQL = _SHARES + f""",
full_items AS (
    SELECT *, {_item("spotify_url")} AS canonical_url, {_CREATED.format(c="created_at")} AS ts
    FROM enriched WHERE status = 'full' AND type IN ('music.song', 'music.playlist', 'music.album')
)
SELECT canonical_url, arg_min(screen_name, (ts, feed_partition, feed_offset)) AS first_screen_name, min(ts) AS first_created,
    count(*) AS shares, count(DISTINCT screen_name) AS users
FROM full_items WHERE canonical_url IS NOT NULL AND ts IS NOT NULL GROUP BY canonical_url
"""

RETWEET_SHARE_SPLIT_SQL = _SHARES + """,
marked AS (
    SELECT e.*, coalesce(json_type(o.doc, '$.retweeted_status') = 'OBJECT', false) AS retweet
    FROM enriched e JOIN objects o USING (feed_partition, feed_offset)
    WHERE e.status = 'full' AND e.type IN ('music.song', 'music.playlist', 'music.album')
)
SELECT type, count(*) FILTER (WHERE NOT retweet) AS originals, count(*) FILTER (WHERE retweet) AS retweets,
    count(DISTINCT screen_name) FILTER (WHERE NOT retweet) AS original_users
FROM marked GROUP BY type
"""

FETCH_WORKLIST_SQL = _SHARES + """,
per_url AS (SELECT url, count(*) FILTER (WHERE ok) AS successes, count(*) FILTER (WHERE NOT ok) AS failed FROM attempts GROUP BY url)
SELECT t.spotify_url AS url, count(*) AS shares, min(t.received_at) AS first_received,
    coalesce(max(p.failed), 0) AS failed_attempts
FROM tweet t LEFT JOIN per_url p ON p.url = t.spotify_url
WHERE regexp_matches(lower(t.spotify_url), '^https?://') AND coalesce(p.successes, 0) = 0
GROUP BY t.spotify_url
"""

ORACLE_SQL.update({
    "canonical_links": CANONICAL_LINKS_SQL,
    "top_shared_items": TOP_SHARED_ITEMS_SQL,
    "artist_shares": ARTIST_SHARES_SQL,
    "playlist_creator_shares": PLAYLIST_CREATOR_SHARES_SQL,
    "hour_of_day_profile": HOUR_OF_DAY_PROFILE_SQL,
    "rolling_7day_shares": ROLLING_7DAY_SHARES_SQL,
    "new_sharers_by_day": NEW_SHARERS_BY_DAY_SQL,
    "item_first_sharers": ITEM_FIRST_SHARERS_SQL,
    "retweet_share_split": RETWEET_SHARE_SPLIT_SQL,
    "fetch_worklist": FETCH_WORKLIST_SQL,
})


PARSE_TWEETS_SQL = "WITH" + _RECORDS + """
SELECT p.feed_partition, p.feed_offset, p.tweet_id, p.created_at, p.text,
    json_extract_string(o.doc, '$.source') AS source, p.screen_name,
    json_extract_string(o.doc, '$.user.name') AS user_name, p.urls
FROM posts p JOIN objects o USING (feed_partition, feed_offset)
"""

LINK_VARIANTS_PER_ITEM_SQL = _SHARES + f""",
linked AS (
    SELECT t.spotify_url AS link, {_item("t.spotify_url")} AS canonical_url, e.status
    FROM tweet t JOIN enriched e USING (feed_partition, feed_offset)
),
fetched AS (SELECT DISTINCT url FROM attempts WHERE ok)
SELECT canonical_url, count(DISTINCT link) AS variants, count(*) AS shares,
    count(DISTINCT link) FILTER (WHERE link IN (SELECT url FROM fetched)) AS fetched_variants,
    count(*) FILTER (WHERE status = 'full') AS full_shares
FROM linked WHERE canonical_url IS NOT NULL GROUP BY canonical_url
"""

ITEM_SHARE_VELOCITY_SQL = _ITEMS + """,
dated AS (SELECT canonical_url, ts FROM items WHERE canonical_url IS NOT NULL AND ts IS NOT NULL),
starts AS (SELECT canonical_url, min(ts) AS first_share FROM dated GROUP BY canonical_url)
SELECT s.canonical_url, s.first_share,
    count(*) FILTER (WHERE d.ts < s.first_share + INTERVAL 24 HOUR) AS first_day_shares, count(*) AS shares,
    (count(*) FILTER (WHERE d.ts < s.first_share + INTERVAL 24 HOUR)) / count(*) AS first_day_ratio
FROM starts s JOIN dated d USING (canonical_url) GROUP BY s.canonical_url, s.first_share
"""

USER_SHARE_BURSTS_SQL = _ITEMS + """,
dated AS (SELECT screen_name, epoch_us(ts) AS t FROM items WHERE screen_name IS NOT NULL AND ts IS NOT NULL),
windows AS (
    SELECT screen_name, t,
        count(*) OVER (PARTITION BY screen_name ORDER BY t RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS n
    FROM dated
)
SELECT screen_name, count(*) AS shares, max(n) AS max_per_minute,
    make_timestamp(arg_min(t, (-n, t))) AS burst_start
FROM windows GROUP BY screen_name
"""

PAGE_CHANGES_SQL = "WITH" + _ATTEMPTS + f""",
ok_pages AS (SELECT * FROM attempts WHERE ok),
ends AS (
    SELECT url, count(*) AS successes,
        arg_min(html, (fetched_at, fetch_id)) AS first_html, min(fetched_at) AS first_fetched_at,
        arg_max(html, (fetched_at, fetch_id)) AS last_html, max(fetched_at) AS last_fetched_at
    FROM ok_pages GROUP BY url HAVING count(*) >= 2
),
metas AS (SELECT *, {_meta_list("first_html")} AS m1, {_meta_list("last_html")} AS m2 FROM ends),
flags AS (
    SELECT url, successes, first_fetched_at, last_fetched_at,
        {_lookup("m1", "og:title")} IS DISTINCT FROM {_lookup("m2", "og:title")} AS title_changed,
        {_lookup("m1", "og:type")} IS DISTINCT FROM {_lookup("m2", "og:type")} AS type_changed,
        {_lookup("m1", "og:description")} IS DISTINCT FROM {_lookup("m2", "og:description")} AS description_changed
    FROM metas
)
SELECT * FROM flags WHERE title_changed OR type_changed OR description_changed
"""

ORACLE_SQL.update({
    "parse_tweets": PARSE_TWEETS_SQL,
    "link_variants_per_item": LINK_VARIANTS_PER_ITEM_SQL,
    "item_share_velocity": ITEM_SHARE_VELOCITY_SQL,
    "user_share_bursts": USER_SHARE_BURSTS_SQL,
    "page_changes": PAGE_CHANGES_SQL,
})


ARCHIVE_BACKFILL_SQL = _PAGES + f""",
lines AS (
    SELECT value, CASE WHEN json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
                       THEN value END AS doc
    FROM archived_tweets
),
fields AS (
    SELECT doc IS NOT NULL AS is_object,
        coalesce(json_type(doc, '$.entities.urls[0].expanded_url') = 'VARCHAR', false) AS first_url_is_text,
        json_extract_string(doc, '$.entities.urls[0].expanded_url') AS spotify_url,
        json_extract_string(doc, '$.created_at') AS created_at,
        json_extract_string(doc, '$.user.screen_name') AS screen_name,
        json_extract_string(doc, '$.user.name') AS name,
        json_extract_string(doc, '$.source') AS source
    FROM lines
),
joined AS (
    SELECT f.*, {_clean_label("f.source")} AS sources, p.*
    FROM fields f LEFT JOIN page_metadata p
      ON p.url = f.spotify_url AND f.is_object AND f.first_url_is_text AND regexp_matches(lower(f.spotify_url), '^https?://')
),
full_rows AS (
    SELECT * FROM joined
    WHERE is_object AND first_url_is_text AND regexp_matches(lower(spotify_url), '^https?://') AND url IS NOT NULL
      AND type IS NOT NULL AND NOT (type = 'music.playlist' AND full_title IS NULL)
      AND created_at IS NOT NULL AND source IS NOT NULL AND name IS NOT NULL AND screen_name IS NOT NULL
      AND type IN ('music.song', 'music.playlist', 'music.album')
)
SELECT CASE type WHEN 'music.song' THEN 'song' WHEN 'music.playlist' THEN 'playlist' ELSE 'album' END AS category,
    artist, created_at, description, full_title, name, playlist_created_by, screen_name, song_release_date, sources,
    spotify_url, title, type
FROM full_rows
"""

ORACLE_SQL["archive_backfill"] = ARCHIVE_BACKFILL_SQL


ARCHIVE_BATCH_SQL = _SHARES + """
SELECT category, artist, created_at, description, full_title, name, playlist_created_by, screen_name,
    song_release_date, sources, spotify_url, title, type
FROM categories
"""

STREAM_SHARE_TOTALS_SQL = _SHARES + """
SELECT category, count(*) AS shares, count(DISTINCT screen_name) AS users FROM categories GROUP BY category
"""

STREAM_HOURLY_WINDOWS_SQL = _ITEMS + """
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, category,
    count(*) AS shares
FROM items WHERE ts IS NOT NULL GROUP BY ALL
"""

DEDUP_TWEETS_SQL = "WITH" + _RECORDS + """
SELECT tweet_id, arg_min(feed_partition, (received_at, feed_partition, feed_offset)) AS feed_partition,
    arg_min(feed_offset, (received_at, feed_partition, feed_offset)) AS feed_offset, min(received_at) AS received_at,
    count(*) AS deliveries, arg_min(value, (received_at, feed_partition, feed_offset)) AS value
FROM posts WHERE tweet_id IS NOT NULL GROUP BY tweet_id
"""

USER_SESSIONS_SQL = _ITEMS + """,
dated AS (SELECT screen_name, ts, category FROM items WHERE screen_name IS NOT NULL AND ts IS NOT NULL),
marked AS (
    SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY screen_name ORDER BY ts) IS NULL
                     OR ts - lag(ts) OVER (PARTITION BY screen_name ORDER BY ts) > INTERVAL 30 MINUTE
                   THEN 1 ELSE 0 END AS starts
    FROM dated
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY screen_name ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM marked
)
SELECT screen_name, min(ts) AS session_start, max(ts) AS session_end, count(*) AS shares,
    count(*) FILTER (WHERE category = 'song') AS songs, count(*) FILTER (WHERE category = 'playlist') AS playlists,
    count(*) FILTER (WHERE category = 'album') AS albums
FROM numbered GROUP BY screen_name, session
"""

ORACLE_SQL.update({
    "archive_batch": ARCHIVE_BATCH_SQL,
    "archive_stream_restart": ARCHIVE_BATCH_SQL,
    "stream_share_totals": STREAM_SHARE_TOTALS_SQL,
    "stream_hourly_windows": STREAM_HOURLY_WINDOWS_SQL,
    "dedup_tweets": DEDUP_TWEETS_SQL,
    "user_sessions": USER_SESSIONS_SQL,
    "user_sessions_batch": USER_SESSIONS_SQL,
})


def _host(url: str) -> str:
    auth = f"regexp_extract({url}, '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#]*)', 1)"
    return f"lower(regexp_replace(regexp_replace({auth}, '^.*@', ''), ':[0-9]*$', ''))"


def _music(url: str) -> str:
    return f"coalesce(contains(lower({url}), 'open.spotify.com') OR {_host(url)} = 'spoti.fi', false)"


MISSED_MUSIC_LINKS_SQL = "WITH" + _RECORDS + "," + _TERMS + f""",
candidates AS (
    SELECT t.feed_partition, t.feed_offset, t.tweet_id, coalesce(t.urls, []) AS urls,
        coalesce(CASE WHEN json_type(o.doc, '$.extended_tweet.entities.urls') = 'ARRAY'
             THEN list_transform(from_json(json_extract(o.doc, '$.extended_tweet.entities.urls'), '["JSON"]'),
                                 lambda e: json_extract_string(e, '$.expanded_url')) END, []) AS ext
    FROM terms t JOIN objects o USING (feed_partition, feed_offset)
    WHERE NOT t.first_link_ok
),
music AS (
    SELECT *, list_filter(urls, lambda u: {_music("u")}) AS top_music, list_filter(ext, lambda u: {_music("u")}) AS ext_music,
        urls[1] AS first_link
    FROM candidates
),
reasons AS (
    SELECT *, CASE
        WHEN len(top_music) = 0 AND len(ext_music) > 0 THEN 'extended_only'
        WHEN len(top_music) > 0 AND NOT {_music("first_link")} THEN 'not_first'
        WHEN {_music("first_link")} AND contains(lower(first_link), 'open.spotify.com')
             AND NOT contains(first_link, 'open.spotify.com') THEN 'host_case'
        WHEN {_music("first_link")} AND {_host("first_link")} = 'spoti.fi' THEN 'short_link'
        WHEN len(top_music) > 0 THEN 'other' END AS reason
    FROM music
)
SELECT feed_partition, feed_offset, tweet_id, reason,
    CASE WHEN reason = 'extended_only' THEN ext_music[1] ELSE top_music[1] END AS music_url
FROM reasons WHERE reason IS NOT NULL
"""

ORACLE_SQL["missed_music_links"] = MISSED_MUSIC_LINKS_SQL
