"""Share metrics: the project's question (how much is shared, by how many) and its breakdowns.

Counts of distinct users use Spark's distinct aggregation, which first groups
on (group, user) with map-side partial aggregation, so a heavily shared item
or a very active account does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from tunelink.functions import times as T
from tunelink.operators.shares import with_created_ts, with_item
from tunelink.operators.skew import lookup_join
from tunelink.session import materialize
from tunelink.schemas import CATEGORIES

CATEGORY_NAMES = tuple(name for name, _, _ in CATEGORIES)


def _users(col: str = "screen_name"):
    return F.count_distinct(F.col(col))


def share_counts_by_type(rows: DataFrame) -> DataFrame:
    """Per music type: shares (repeats included) and distinct sharers."""
    return rows.groupBy("type").agg(F.count(F.lit(1)).alias("shares"), _users().alias("users"))


def shares_by_user(rows: DataFrame) -> DataFrame:
    """Per handle: songs, albums and playlists shared, and their total."""
    counts = (rows.where(F.col("screen_name").isNotNull()).groupBy("screen_name")
              .agg(F.count_if(F.col("category") == "song").alias("songs"),
                   F.count_if(F.col("category") == "album").alias("albums"),
                   F.count_if(F.col("category") == "playlist").alias("playlists")))
    return counts.withColumn("total", F.col("songs") + F.col("albums") + F.col("playlists"))


def daily_shares_by_type(rows: DataFrame) -> DataFrame:
    """Per UTC day of post time and category: shares and distinct sharers."""
    dated = with_created_ts(rows).where(F.col("created_ts").isNotNull())
    return (dated.groupBy(T.utc_day(F.col("created_ts")).alias("day"), "category")
            .agg(F.count(F.lit(1)).alias("shares"), _users().alias("users")))


def rolling_7day_shares(daily: DataFrame) -> DataFrame:
    """Every day from the first to the last day present, per category, with a 7-day total.

    ``daily`` has one row per (day, category); its size grows with the number of
    days, not with the feed, so the calendar and the window stay small.
    """
    daily = materialize(daily.select("day", "category", "shares"))
    bounds = daily.agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    calendar = bounds.select(F.explode(F.sequence("_lo", "_hi")).alias("day"),
                             F.array(*[F.lit(c) for c in CATEGORY_NAMES]).alias("_cats"))
    grid = calendar.select("day", F.explode("_cats").alias("category"))
    filled = (grid.join(daily.select("day", "category", "shares"), ["day", "category"], "left")
              .withColumn("shares", F.coalesce(F.col("shares"), F.lit(0)).cast("bigint")))
    window = Window.partitionBy("category").orderBy("day").rowsBetween(-6, 0)
    return filled.withColumn("shares_7d", F.sum("shares").over(window).cast("bigint"))


def hour_of_day_profile(rows: DataFrame) -> DataFrame:
    """Shares per UTC hour of day and category (all 72 cells), and each hour's share in %."""
    dated = with_created_ts(rows).where(F.col("created_ts").isNotNull())
    counts = (dated.groupBy(T.utc_hour_of_day(F.col("created_ts")).alias("hour"), "category")
              .agg(F.count(F.lit(1)).alias("shares")))
    spark = rows.sparkSession
    grid = spark.range(24).select(F.col("id").cast("int").alias("hour"),
                                  F.explode(F.array(*[F.lit(c) for c in CATEGORY_NAMES])).alias("category"))
    filled = (grid.join(F.broadcast(counts), ["hour", "category"], "left")
              .withColumn("shares", F.coalesce(F.col("shares"), F.lit(0)).cast("bigint")))
    total = F.sum("shares").over(Window.partitionBy("category"))
    pct = F.when(total > 0, F.col("shares") * F.lit(100.0) / total).otherwise(F.lit(0.0))
    return filled.withColumn("share_pct", pct.cast("double"))


def top_shared_items(rows: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` most shared items (all link variants of an item counted together).

    One aggregation per item gives shares, sharers and a count per category;
    the item's category is the most frequent one (ties to the alphabetically
    first), picked among the three fixed categories inside the same pass.
    """
    items = with_item(rows).where(F.col("canonical_url").isNotNull())
    per_item = items.groupBy("canonical_url").agg(
        F.count(F.lit(1)).alias("shares"), _users().alias("users"), F.first("item_type").alias("item_type"),
        *[F.count_if(F.col("category") == c).alias(f"_n_{c}") for c in CATEGORY_NAMES])
    # Rank categories so that, among equal counts, the alphabetically first one is greatest.
    order = sorted(CATEGORY_NAMES, reverse=True)
    best = F.greatest(*[F.struct(F.col(f"_n_{c}").alias("n"), F.lit(order.index(c)).alias("r"), F.lit(c).alias("c"))
                        for c in CATEGORY_NAMES])
    top = (per_item.withColumn("category", best["c"])
           .orderBy(F.col("shares").desc(), F.col("canonical_url").asc()).limit(limit))
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("shares").desc(), F.col("canonical_url").asc())).cast("int"))
    return ranked.select("rank", "canonical_url", "item_type", "category", "shares", "users")


def artist_shares(rows: DataFrame) -> DataFrame:
    """Per artist of shared songs and albums: shares, per kind, sharers and items."""
    sa = with_item(rows.where(F.col("category").isin("song", "album") & F.col("artist").isNotNull()))
    return sa.groupBy("artist").agg(
        F.count(F.lit(1)).alias("shares"),
        F.count_if(F.col("category") == "song").alias("song_shares"),
        F.count_if(F.col("category") == "album").alias("album_shares"),
        _users().alias("users"),
        F.count_distinct("canonical_url").alias("items"))


def playlist_creator_shares(rows: DataFrame) -> DataFrame:
    """Per playlist creator name: shares, sharers and distinct playlists."""
    pl = with_item(rows.where((F.col("category") == "playlist") & F.col("playlist_created_by").isNotNull()))
    return pl.groupBy("playlist_created_by").agg(
        F.count(F.lit(1)).alias("shares"), _users().alias("users"),
        F.count_distinct("canonical_url").alias("playlists"))


def release_year_shares(rows: DataFrame) -> DataFrame:
    """Per release year and type of shared songs and albums: shares and sharers."""
    year_text = F.substring(F.col("song_release_date"), 1, 4)
    year = F.when(year_text.rlike(r"^[0-9]{4}$"), year_text.cast("int"))
    sa = rows.where(F.col("category").isin("song", "album")).withColumn("release_year", year)
    return (sa.where(F.col("release_year").isNotNull()).groupBy("release_year", "type")
            .agg(F.count(F.lit(1)).alias("shares"), _users().alias("users")))


def client_share_mix(rows: DataFrame) -> DataFrame:
    """Per cleaned client label (null included) and category: shares and sharers."""
    return rows.groupBy("sources", "category").agg(F.count(F.lit(1)).alias("shares"), _users().alias("users"))


def enrichment_outcomes(enriched: DataFrame) -> DataFrame:
    """Per (status, reason, page type): records and distinct sharers."""
    return enriched.groupBy("status", "reason", "type").agg(F.count(F.lit(1)).alias("records"),
                                                             _users().alias("users"))


def retweet_share_split(enriched: DataFrame) -> DataFrame:
    """Per music type: original posts, retweets, and distinct sharers of originals."""
    full = enriched.where((F.col("status") == "full") & F.col("type").isin(*[t for _, t, _ in CATEGORIES]))
    return full.groupBy("type").agg(
        F.count_if(~F.col("is_retweet")).alias("originals"),
        F.count_if(F.col("is_retweet")).alias("retweets"),
        F.count_distinct(F.when(~F.col("is_retweet"), F.col("screen_name"))).alias("original_users"))


SINK_TARGETS = ("raw_json", "song_csv", "song_db", "playlist_csv", "playlist_db", "album_csv", "album_db")


def sink_row_counts(enriched: DataFrame) -> DataFrame:
    """Rows bound for each of the seven archive outputs, in one pass over the batch."""
    full = F.col("status") == "full"
    counts = enriched.agg(
        F.count(F.lit(1)).alias("raw_json"),
        F.count_if(full & (F.col("type") == "music.song")).alias("song"),
        F.count_if(full & (F.col("type") == "music.playlist")).alias("playlist"),
        F.count_if(full & (F.col("type") == "music.album")).alias("album"))
    pairs = ", ".join(f"'{t}', {t.split('_')[0] if t != 'raw_json' else 'raw_json'}" for t in SINK_TARGETS)
    return counts.selectExpr(f"stack({len(SINK_TARGETS)}, {pairs}) as (target, rows)")


def item_first_sharers(enriched: DataFrame) -> DataFrame:
    """Per item: who shared it first (earliest post time, then record order), shares and sharers."""
    full = enriched.where((F.col("status") == "full") & F.col("type").isin(*[t for _, t, _ in CATEGORIES]))
    rows = with_created_ts(with_item(full)).where(F.col("canonical_url").isNotNull() & F.col("created_ts").isNotNull())
    first = F.min(F.struct("created_ts", "feed_partition", "feed_offset", "screen_name"))
    return (rows.groupBy("canonical_url")
            .agg(first.alias("_first"), F.count(F.lit(1)).alias("shares"), _users().alias("users"))
            .select("canonical_url", F.col("_first.screen_name").alias("first_screen_name"),
                    F.col("_first.created_ts").alias("first_created"), "shares", "users"))


def item_share_velocity(rows: DataFrame) -> DataFrame:
    """Per item: first share time, shares within 24 hours of it, all shares and their ratio.

    Shares are first counted per (item, post time), which collapses repeats
    map-side; each item's start is then looked up with a skew-aware join.
    """
    dated = with_created_ts(with_item(rows)).where(F.col("canonical_url").isNotNull() & F.col("created_ts").isNotNull())
    per_instant = materialize(dated.groupBy("canonical_url", "created_ts").agg(F.count(F.lit(1)).alias("_n")))
    starts = per_instant.groupBy("canonical_url").agg(F.min("created_ts").alias("first_share"))
    joined = lookup_join(per_instant, starts, "canonical_url", ["canonical_url", "created_ts"])
    within = F.unix_micros("created_ts") < F.unix_micros("first_share") + F.lit(T.MICROS_PER_DAY)
    out = joined.groupBy("canonical_url", "first_share").agg(
        F.sum(F.when(within, F.col("_n")).otherwise(0)).alias("first_day_shares"), F.sum("_n").alias("shares"))
    return out.select("canonical_url", "first_share", F.col("first_day_shares").cast("bigint"),
                      F.col("shares").cast("bigint"),
                      (F.col("first_day_shares") / F.col("shares")).cast("double").alias("first_day_ratio"))


def new_sharers_by_day(rows: DataFrame) -> DataFrame:
    """Per UTC day: active sharers, first-time sharers and the running total of sharers."""
    dated = with_created_ts(rows).where(F.col("screen_name").isNotNull() & F.col("created_ts").isNotNull())
    user_days = materialize(dated.groupBy("screen_name", T.utc_day(F.col("created_ts")).alias("day"))
                            .agg(F.count(F.lit(1)).alias("_n")))
    first_days = user_days.groupBy("screen_name").agg(F.min("day").alias("day"))
    active = user_days.groupBy("day").agg(F.count(F.lit(1)).alias("active_users"))
    new = first_days.groupBy("day").agg(F.count(F.lit(1)).alias("new_users"))
    per_day = active.join(new, "day", "left").withColumn("new_users", F.coalesce("new_users", F.lit(0)).cast("bigint"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("cumulative_users", F.sum("new_users").over(running).cast("bigint")).select(
        "day", "active_users", "new_users", "cumulative_users")


def link_variants_per_item(enriched: DataFrame, latest_urls: DataFrame) -> DataFrame:
    """Per item: distinct link variants, shares, variants with a stored page, full shares.

    Links are the posts' first links (``link``), whatever the enrichment outcome.
    """
    rows = with_item(enriched.withColumn("spotify_url", F.col("link"))).where(F.col("canonical_url").isNotNull())
    per_link = rows.groupBy("canonical_url", "spotify_url").agg(
        F.count(F.lit(1)).alias("_shares"), F.count_if(F.col("status") == "full").alias("_full"))
    fetched = latest_urls.select(F.col("url").alias("spotify_url"), F.lit(1).alias("_fetched"))
    joined = per_link.join(fetched, "spotify_url", "left")
    return joined.groupBy("canonical_url").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("_shares").cast("bigint").alias("shares"),
        F.count("_fetched").alias("fetched_variants"), F.sum("_full").cast("bigint").alias("full_shares"))


def canonical_links(fields: DataFrame) -> DataFrame:
    """Each distinct shared link with the catalogue item it names (or nulls)."""
    links = fields.select("spotify_url").where(F.col("spotify_url").isNotNull()).distinct()
    return with_item(links).select("spotify_url", "item_type", "item_id", "canonical_url")
