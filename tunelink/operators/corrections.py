"""Correcting stored shares once later fetches of their pages are known.

Each day's run stores shares with the pages fetched by the end of that day. A
page that arrives or changes later makes some of them wrong. Only records whose
link was fetched successfully after their day are looked at again.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelink.functions import times as T
from tunelink.operators.feed import RECORD_KEY
from tunelink.operators.pages import PAGE_FIELD_NAMES
from tunelink.operators.shares import category_rows, enrich
from tunelink.schemas import SHARE_COLUMNS

_COMPARED = ("status", "reason", *SHARE_COLUMNS)
_NEVER, _ALWAYS = datetime.date(1000, 1, 1), datetime.date(9999, 12, 31)


def _day_stored() -> Column:
    """The day whose run stored the record; one without a time of arrival was stored before any fetch."""
    return F.coalesce(T.utc_day(F.col("received_at")), F.lit(_NEVER))


def _as_of(records: DataFrame, daily_pages: DataFrame) -> DataFrame:
    """Enrich ``records`` with the pages known at the end of the day that stored each."""
    wanted = records.select(F.col("spotify_url").alias("url"), _day_stored().alias("stored")).distinct()
    newest = F.max(F.struct("fetched_at", "fetch_id", F.struct(*PAGE_FIELD_NAMES).alias("page")))
    known = (wanted.join(daily_pages, "url").where(F.col("day") <= F.col("stored"))
             .groupBy("url", "stored").agg(newest.alias("newest"))
             .select(F.concat_ws(" ", "stored", "url").alias("url"), "newest.page.*"))
    return enrich(records, known, RECORD_KEY, key=F.concat_ws(" ", _day_stored(), "spotify_url"))


def shares_when_stored(records: DataFrame, daily_pages: DataFrame) -> DataFrame:
    """The song, playlist and album rows, with record keys, as each record's own day stored them.

    ``records`` is what ``shares.kept_share_inputs`` returns, ``daily_pages``
    what ``pages.page_metadata_from_log`` does with ``daily=True``.
    """
    return category_rows(_as_of(records, daily_pages), extra=tuple(RECORD_KEY))


def share_corrections(records: DataFrame, daily_pages: DataFrame) -> DataFrame:
    """The current share of every record whose stored one differs, with the status and type that were stored."""
    last = daily_pages.groupBy("url").agg(
        F.max(F.coalesce("day", F.lit(_ALWAYS))).alias("_last_day"),
        F.max(F.struct("fetched_at", "fetch_id", F.struct(*PAGE_FIELD_NAMES).alias("page"))).alias("_newest"))
    late = records.join(last.select(F.col("url").alias("spotify_url"), "_last_day"), "spotify_url").where(F.col("_last_day") > _day_stored())
    late = late.select(*records.columns)
    now = enrich(late, last.select("url", "_newest.page.*"), RECORD_KEY).select(*RECORD_KEY, F.struct(*_COMPARED).alias("now"))
    before = _as_of(late, daily_pages).select(*RECORD_KEY, F.struct(*_COMPARED).alias("before"))
    return (now.join(before, RECORD_KEY).where(~F.col("now").eqNullSafe(F.col("before")))
            .select(*RECORD_KEY, F.col("before.status").alias("previous_status"), F.col("before.type").alias("previous_type"), "now.*"))


def corrected_shares(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """``stored`` with the rows of corrected records replaced; records may enter, leave or change their table."""
    new = category_rows(corrections, extra=tuple(RECORD_KEY))
    return stored.join(corrections.select(*RECORD_KEY), RECORD_KEY, "left_anti").select(*new.columns).unionByName(new)
