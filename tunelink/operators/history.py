"""Tables that join the raw archive with the live feed: shares, their weekly charts, accounts, and what to delete.

A post may lie in the feed several times and in the archive as well. It counts
once, as its first record has it: the feed's before the archive's, then in the
order of arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelink.functions import payload as J
from tunelink.functions import times as T
from tunelink.functions.html import clean_label
from tunelink.operators.feed import distinct_records, is_kept_for_topic, with_payload_fields
from tunelink.operators.shares import category_of, with_item
from tunelink.operators.skew import lookup_join
from tunelink.session import materialize

CHART_LENGTH = 100
MOST_BROADCAST = 500_000  # ids


def _with_ids(parsed: DataFrame) -> DataFrame:
    """Add ``tweet_id`` and ``user_id``, which archived lines may hold as text, and ``created_ts``."""
    doc = F.col("_doc")
    return parsed.withColumns({"tweet_id": J.get_id(doc, "$.id"), "user_id": J.get_id(doc, "$.user.id"),
                               "created_ts": T.parse_created_at(F.col("created_at"))})


def week_of(ts: Column) -> Column:
    """The Monday (UTC) of the week that holds the instant."""
    day = F.floor(F.unix_micros(ts) / F.lit(T.MICROS_PER_DAY))
    return F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))


def share_history(feed: DataFrame, archive: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per post that shares music, with the metadata of its item in ``catalog`` (see ``pages.item_catalog``).

    Metadata is looked up by item, so a link that was never fetched gets it from
    the pages of the item's other links. Only archived lines of music posts
    travel whole, as lines of one file are ordered by their text.
    """
    order = {"feed": ["received_at", "feed_partition", "feed_offset"], "archive": ["batch_time", "file_name", "value"]}

    def records(table: DataFrame, origin: str) -> DataFrame:
        parsed = with_payload_fields(table)
        kept = _with_ids(parsed.where(is_kept_for_topic(parsed))).where("tweet_id is not null")
        return kept.select("tweet_id", F.struct(*order[origin]).alias(origin), F.struct(
            F.lit(origin).alias("origin"), "created_ts", "user_id", "screen_name", "source", F.get("urls", F.lit(0)).alias("spotify_url")).alias("share"))

    # Null sorts first: a feed record has no place in the archive.
    both = records(feed, "feed").unionByName(records(archive, "archive"), allowMissingColumns=True)
    first = both.groupBy("tweet_id").agg(F.min(F.struct("archive", "feed", "share")).alias("_first"))
    shares = with_item(first.select("tweet_id", "_first.share.*"))
    items = catalog.select("canonical_url", category_of(F.col("type")).alias("category"), "title", "artist")
    return (lookup_join(shares, items, "canonical_url", ["tweet_id"])
            .select("tweet_id", "origin", "created_ts", "user_id", "screen_name", clean_label("source").alias("sources"),
                    "spotify_url", "canonical_url", "category", "title", "artist"))


def weekly_item_chart(history: DataFrame, length: int = CHART_LENGTH) -> DataFrame:
    """The most shared items of each week, with their positions in earlier charts.

    Shares are counted per user first. Each task then passes on at most
    ``length`` items a week, so no week is ranked whole in one place.
    """
    item = ["canonical_url", "category", "title", "artist"]
    dated = history.where("category is not null and created_ts is not null").select(week_of(F.col("created_ts")).alias("week"), *item, "screen_name")
    counts = (dated.groupBy("week", *item, "screen_name").agg(F.count("*").alias("_shares"))
              .groupBy("week", *item).agg(F.sum("_shares").alias("shares"), F.count("screen_name").alias("users")))
    ranked = F.row_number().over(Window.partitionBy("week").orderBy(F.col("shares").desc(), "canonical_url"))
    chart = counts.withColumn("position", ranked).where(F.col("position") <= length)
    weeks = Window.partitionBy("canonical_url").orderBy("week")
    so_far = weeks.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_week = F.lag("week").over(weeks) == F.date_sub("week", 7)
    return chart.select("week", "position", *item, "shares", "users", F.when(last_week, F.lag("position").over(weeks)).alias("previous_position"),
                        F.min("position").over(so_far).alias("peak_position"), F.count("*").over(so_far).alias("weeks_on_chart"))


def sharer_retention(history: DataFrame) -> DataFrame:
    """How many accounts that first shared music in one week did so again in each later one."""
    active = (history.where("category is not null and created_ts is not null and user_id is not null")
              .select("user_id", week_of(F.col("created_ts")).alias("week")).distinct())
    by_account = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"), F.collect_list("week").alias("weeks"))  # a few dates each
    counts = (by_account.select("cohort_week", F.explode("weeks").alias("week"))
              .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")).agg(F.count("*").alias("active_users")))
    # Everyone is active in the first week, which therefore counts the whole cohort.
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_users", size).withColumn("retention", F.col("active_users") / F.col("cohort_users"))


def account_history(feed: DataFrame, archive: DataFrame) -> DataFrame:
    """The handles and display names of each account, with the time from and until which its posts carry them."""
    names, order = ["screen_name", "user_name"], ["created_ts", "tweet_id", "screen_name", "user_name"]
    needed = ["user_id", *order]
    posts = [_with_ids(with_payload_fields(t.select("value"))).where("is_object").select(*needed).dropna() for t in (feed, archive)]

    def changes(rows: DataFrame, *within: Column | str) -> DataFrame:
        """Rows whose names differ from those of the row before."""
        before = F.lag(F.struct(*names)).over(Window.partitionBy("user_id", *within).orderBy(*order))
        return rows.withColumn("_before", before).where(~F.struct(*names).eqNullSafe(F.col("_before"))).drop("_before")

    # Day by day first: only changes, and the first post of a day, of a busy account meet in one task.
    versions = changes(changes(posts[0].union(posts[1]), T.utc_day(F.col("created_ts"))))
    own = Window.partitionBy("user_id").orderBy(*order)
    return versions.select("user_id", F.row_number().over(own).alias("version"), "screen_name", F.col("user_name").alias("name"),
                           F.col("created_ts").alias("valid_from"), F.lead("created_ts").over(own).alias("valid_to"))


def without_deleted(archive: DataFrame, feed: DataFrame) -> DataFrame:
    """The archived lines that stay when posts named by the feed's delete notices go, and retweets of them too.

    Lines without a readable id stay. Only ids that the archive holds are
    compared with its lines; they are broadcast if they are few, and lines
    without an id are spread if not.
    """
    notices = with_payload_fields(feed.select("value")).where("is_object")
    deleted = notices.select(J.get_id(F.col("_doc"), "$.delete.status.id").alias("id")).where("id is not null").distinct()
    own = {"_own": J.get_id(F.col("_doc"), "$.id"), "_original": J.get_id(F.col("_doc"), "$.retweeted_status.id")}
    lines = with_payload_fields(archive).withColumns(own).select(*archive.columns, *own)
    held = lines.select(F.explode(F.array_distinct(F.array(*own))).alias("id")).distinct()
    gone = materialize(held.join(deleted, "id", "left_semi").select(F.col("id").cast("string").alias("_gone")))
    gone = F.broadcast(gone) if gone.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST else gone
    for column in own:
        key = F.coalesce(F.col(column).cast("string"), F.concat(F.lit("none:"), F.xxhash64("value")))
        lines = lines.join(gone, key == F.col("_gone"), "left_anti")
    return lines.select(*archive.columns)


def hot_links(kept: DataFrame, min_share: float = 0.01) -> DataFrame:
    """The links that take at least ``min_share`` of a day's kept records, by their day of arrival.

    ``kept`` has one row per record with ``received_at`` and ``spotify_url``. At
    most ``1 / min_share`` links a day qualify.
    """
    posts = kept.groupBy(T.utc_day(F.col("received_at")).alias("day"), "spotify_url").agg(F.count("*").alias("posts"))
    days = posts.groupBy("day").agg(F.sum("posts").alias("day_posts"))
    return (posts.join(F.broadcast(days), "day")  # a row for each day
            .withColumn("share", F.col("posts") / F.col("day_posts")).where(F.col("share") >= min_share)
            .select("day", "spotify_url", "posts", "day_posts", "share"))


def kept_links(feed: DataFrame) -> DataFrame:
    """One row per record kept for the share topic: when it arrived, and its first link."""
    parsed = with_payload_fields(feed)
    kept = parsed.where(is_kept_for_topic(parsed))
    return distinct_records(kept.select("feed_partition", "feed_offset", "received_at", F.get("urls", F.lit(0)).alias("spotify_url")))
