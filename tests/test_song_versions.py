"""Versions of a song on a small invented catalogue."""

from tunelink.operators.songs import song_versions

COLUMNS = "canonical_url string, type string, title string, full_title string, artist string, song_release_date string"


def test_song_versions(spark):
    catalog = spark.createDataFrame([
        ("a", "music.song", "Night Bus", None, "The Ox", "1999-05-01"),
        ("b", "music.song", "night  bus - Remastered 2011", None, "The Ox", "2011"),
        ("c", "music.song", "Night Bus (feat. Someone) [Bonus Track]", None, "the ox", None),
        ("d", "music.song", None, "Night Bus, a song by The Ox on Spotify", "The Ox", "1998"),
        ("e", "music.song", "Night Bus - Live", None, "The Ox", "1990"),
        ("f", "music.song", "Night Bus", None, "Other", "1990"),
        ("g", "music.song", "Night Bus", None, None, "1990"), ("h", "music.song", "Night Bus", None, None, "1991"),
        ("i", "music.song", None, None, "The Ox", ""), ("j", "music.album", "Night Bus", None, "The Ox", "1980"),
        ("k", "music.song", "Remaster - Drifting with You", None, "The Ox", ""), ("l", "music.song", "Remaster", None, "The Ox", "")], COLUMNS)
    found = {r.canonical_url: (r.song_url, r.versions) for r in song_versions(catalog).collect()}
    assert found == {**dict.fromkeys("abcd", ("d", 4)), **{x: (x, 1) for x in "efghikl"}}
    assert not song_versions(catalog.limit(0)).collect()
