"""Post timestamps and UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Post times read like "Mon Oct 05 01:31:14 +0000 2026": English day and month
# names and a fixed +0000 offset.
CREATED_AT_SHAPE = (r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
                    r" \d{2} \d{2}:\d{2}:\d{2} \+0000 \d{4}$")
CREATED_AT_TAIL_FORMAT = "MMM dd HH:mm:ss xx yyyy"


def parse_created_at(created_at: Column) -> Column:
    """The instant a post was created, or null when the text does not read as a post time."""
    tail = F.substring(created_at, 5, 64)
    return F.when(created_at.rlike(CREATED_AT_SHAPE),
                  F.try_to_timestamp(tail, F.lit(CREATED_AT_TAIL_FORMAT)))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_of_day(ts: Column) -> Column:
    """Hour of the UTC day (0-23) of an instant."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def floor_to(ts: Column, micros: int) -> Column:
    """Start of the fixed-length UTC bucket of ``micros`` that holds the instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(micros)) * F.lit(micros))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, fractions kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))
