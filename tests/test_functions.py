"""Column functions on hand-written cases, including the awkward ones."""

import pytest
from pyspark.sql import functions as F

from tunelink.functions import html as H
from tunelink.functions import links as L
from tunelink.functions import payload as J
from tunelink.functions import times as T
from tunelink.operators.archive import json_table


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_share_link_filter(spark):
    kept = ["https://open.spotify.com/track/1", "https://openXspotifyYcom/a", "https://example.com/?u=open.spotify.com",
            "https://open.spotify.com.example.org/a", "open.spotify.com/track/1"]
    dropped = ["https://OPEN.SPOTIFY.COM/a", "https://reopen.spotify.com/a", "https://open.spotify.community/a",
               "https://spoti.fi/a", None]
    assert one_col(spark, kept + dropped, L.passes_share_filter) == [True] * len(kept) + [False] * len(dropped)


def test_meta_lookup_cases(spark):
    cases = [
        ('<meta content="A" property="og:title"/>', "A"),
        ("<META PROPERTY='OG:TITLE' CONTENT='A'>", "A"),
        ("<meta property=og:title content=A>", "A"),
        ('<meta property="og:title" content="A"><meta property="og:title" content="B">', "A"),
        ('<meta property="og:title"><meta property="og:title" content="B">', ""),
        ('<meta name="og:title" content="A">', None),
        ('<meta property="og:title" content="a > b">', "a > b"),
        ('<meta property="og:title" content="R&amp;B">', "R&B"),
        ('<!-- <meta property="og:title" content="X"> --><meta property="og:title" content="A">', "A"),
        ('<script>"<meta property=og:title content=X>"</script>', None),
        ('<meta\n  property="og:title"\n  content="Say &quot;hi&quot; &amp;lt;3" />', 'Say "hi" &lt;3'),
        ('<style>p{}</style><meta property="og:title" content="&#39;quoted&#39;">', "'quoted'"),
        ('<meta property="og:title" content="A &amp B &#146;&#x41 &#0; &nope; /?a=1&copy=2">', "A & B \u2019A \ufffd &nope; /?a=1&copy=2"),
        ('<!-- unclosed comment <meta property="og:title" content="X">', None),
        (None, None),
    ]
    got = one_col(spark, [c for c, _ in cases], lambda c: H.meta_content(H.meta_properties(c), "og:title"))
    assert got == [want for _, want in cases]


def test_clean_label_cases(spark):
    cases = [
        ('<a href="https://example.com" rel="nofollow">Chirp for iPhone</a>', "Chirp for iPhone"),
        ("web", "web"),
        ('<a href="x"><b class="y">Bot</b> &amp; Co</a>', "<b>Bot</b> &amp; Co"),
        ("A & B", "A &amp; B"),
        ("<script>x()</script>App", "App"),
        ('<a href="x">  Padded\n  label  </a>', "Padded label"),
        ('<a title="x>y">App</a> <b title="p>q">&copy2</b>', "App <b>\u00a92</b>"),
        ("<EM>Loud</EM> 1 < 2", "<em>Loud</em> 1 &lt; 2"),
        (None, None),
    ]
    assert one_col(spark, [c for c, _ in cases], H.clean_label) == [want for _, want in cases]


def test_playlist_creator_cases(spark):
    cases = [("Chill, a playlist by alice on Spotify", "alice"), ("Mix, a playlist by Mary Jane on Spotify", "Jane"),
             ("Songs on Repeat, a playlist by bob on Spotify", "Songs"), ("The only mix, a playlist by bob on Spotify", "The"),
             ("Mix, a playlist by dj.max on Spotify", "max"), ("Mix, a playlist by Müller on Spotify", "ller"),
             ("Mix, a playlist by José on Spotify", None), ("Top Hits", None)]
    assert one_col(spark, [c for c, _ in cases], H.playlist_creator) == [w for _, w in cases]


def test_catalogue_items(spark):
    cases = [
        ("https://open.spotify.com/track/AbC?si=1", "https://open.spotify.com/track/AbC"),
        ("HTTP://Open.Spotify.COM/intl-de/Track/AbC/", "https://open.spotify.com/track/AbC"),
        ("https://open.spotify.com/album/x#frag", "https://open.spotify.com/album/x"),
        ("https://open.spotify.com/track/", None),
        ("https://open.spotify.com.evil.example/track/x", None),
        ("open.spotify.com/track/x", None),
        ("ftp://open.spotify.com/track/x", None),
        ("https://open.spotify.com/intl-fr", None),
    ]
    got = one_col(spark, [c for c, _ in cases], lambda c: L.catalogue_item(c)["canonical_url"])
    assert got == [w for _, w in cases]


def test_tracked_terms(spark):
    df = spark.createDataFrame([
        ("Spotify!", None), ("myspotify and spotifyd", None), ("nothing", ["https://open.spotify.com/x"]),
        ("TwitterAPI test, spotify_", [None]), (None, None)], "text string, urls array<string>")
    got = [r[0] for r in df.select(L.matched_terms(F.col("text"), F.col("urls"))).collect()]
    assert got == [["spotify"], [], ["spotify"], ["spotify", "twitterapi"], []]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_created_at_is_utc(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("Mon Oct 05 23:31:14 +0000 2026",), ("Mon Oct 05 23:31:14 +0100 2026",),
                                    ("Xyz Oct 05 23:31:14 +0000 2026",), ("Mon Feb 30 01:00:00 +0000 2026",)], "s string")
        ts = T.parse_created_at(F.col("s"))
        rows = df.select(F.unix_micros(ts).alias("u"), T.utc_day(ts).alias("d"), T.utc_hour_of_day(ts).alias("h")).collect()
        assert rows[0]["u"] == 1791243074 * 1_000_000
        assert str(rows[0]["d"]) == "2026-10-05" and rows[0]["h"] == 23
        assert [r["u"] for r in rows[1:]] == [None, None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_payload_is_exactly_one_object(spark):
    # Made-up payloads; the broken ones must not pass as objects.
    J.allow_repeated_keys(spark)
    whole, broken = ['{"id":1}', ' {"a":[1,{"b":"]}"}]}\n'], ['{"id":1}]}', '{"id":1}]', '{"a":1},{"b":2}', '{"a":1}}', "[]", "", "{", None]
    assert one_col(spark, whole + broken, lambda v: J.is_json_object(v, J.parse_payload(v))) == [True] * 2 + [False] * len(broken)


def test_table_of_lines_that_are_not_all_objects(spark):
    lines = spark.createDataFrame([('{"a":1}',), ("[]",), ('{"b":"x"}',), ("7",)], "value string")
    table = json_table(lines)
    assert table.columns == ["_line", "a", "b"]
    assert {tuple(r) for r in table.collect()} == {('{"a":1}', 1, None), ("[]", None, None), ('{"b":"x"}', None, "x"), ("7", None, None)}
