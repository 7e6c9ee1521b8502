"""Songs that the catalogue lists under several ids, such as a single, its album track and a later re-release."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelink.session import materialize

# Notes on the edition, which leave the recording the same; live takes and remixes are songs of their own.
_EDITION = (r"(?:\d{4} )?(?:digital )?remaster(?:ed)?(?: version)?(?: \d{4})?|(?:single|album|original|mono|stereo) version"
            r"|radio edit|bonus track|deluxe(?: edition)?|(?:feat\.?|ft\.?|featuring|with) [^()\[\]]+")
_NOTE = rf"(?i)\s*(?:[(\[](?:{_EDITION})[)\]]|\s[-–]\s(?:{_EDITION})(?=$|\s[-–(\[]))"
_FULL_TITLE_END = r"(?i),? (?:a )?song by .*$"


def plain_name(name: Column) -> Column:
    """A title or artist without edition notes, case, quotation marks and surplus spaces."""
    bare = F.regexp_replace(F.regexp_replace(name, _NOTE, ""), r"[\"'’‘“”`]", "")
    return F.trim(F.regexp_replace(F.lower(bare), r"\s+", " "))


def song_versions(catalog: DataFrame) -> DataFrame:
    """Each song of the catalogue (see ``pages.item_catalog``) with the listing that stands for all its versions.

    Versions have the same artist and the same title apart from edition notes.
    ``song_url`` is the one released first (unknown dates last, then by link),
    ``versions`` their number. A song without artist or title is its own.
    """
    title = F.coalesce("title", F.regexp_replace("full_title", _FULL_TITLE_END, ""))
    names = {"_title": plain_name(F.col("title")), "_artist": plain_name(F.col("artist"))}
    songs = catalog.where("type = 'music.song'").select("canonical_url", title.alias("title"), "artist", "song_release_date").withColumns(names)
    known = (F.col("_title") != "") & (F.col("_artist") != "")
    songs = materialize(songs.withColumn("_song", F.when(known, F.struct(F.col("_artist").alias("a"), F.col("_title").alias("b")))
                                         .otherwise(F.struct(F.lit("").alias("a"), F.col("canonical_url").alias("b")))))
    first = F.min(F.struct(F.coalesce(F.nullif("song_release_date", F.lit("")), F.lit("~")), "canonical_url"))
    groups = songs.groupBy("_song").agg(first["canonical_url"].alias("song_url"), F.count("*").alias("versions"))
    return songs.join(groups, "_song").select("canonical_url", "song_url", "versions", "title", "artist", "song_release_date")
