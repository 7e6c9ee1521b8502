"""Items related through the people who share both, for "people who shared this also shared" lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelink.session import materialize

PARTNERS = 100
CANDIDATES = 40


def related_items(rows: DataFrame, per_item: int = 10, partners: int = PARTNERS, candidates: int = CANDIDATES) -> DataFrame:
    """Up to ``per_item`` items most related to each item, as (canonical_url, related_url, score).

    Someone who shared an item and ``n`` others gives each of these ``1 / n``;
    ``score`` is the mean over all who shared the item. ``rows`` needs
    ``screen_name`` and ``canonical_url``; repeats and nulls don't count.

    Work grows with the number of (user, item) pairs, not with the square of a
    busy account's items: an item meets only the ``partners`` most widely shared
    items of each of its users, which are all of them for most users. The best
    ``candidates`` found in this way then get what busy accounts add to them, so
    every score is exact; only the choice may miss an item that is related
    through busy accounts alone.
    """
    shared = materialize(rows.select("screen_name", "canonical_url").dropna().distinct())
    others = shared.groupBy("screen_name").agg((F.count("*") - 1).alias("n")).where("n > 0")
    sharers = shared.groupBy("canonical_url").agg(F.count("*").alias("sharers"))
    widest = F.row_number().over(Window.partitionBy("screen_name").orderBy(F.col("sharers").desc(), "canonical_url"))
    known = materialize(shared.join(others, "screen_name").join(sharers, "canonical_url"))
    # One more than the partners, as an item is no partner of its own.
    wide = materialize(known.withColumn("_place", widest).where(F.col("_place") <= partners + 1)
                       .select("screen_name", F.col("canonical_url").alias("related_url")))

    pair = ["canonical_url", "related_url"]
    met = (known.join(wide, "screen_name").where("canonical_url <> related_url")
           .groupBy(*pair).agg(F.sum(1 / F.col("n")).alias("given"), F.first("sharers").alias("sharers")))
    best = Window.partitionBy("canonical_url").orderBy(F.col("given").desc(), "related_url")
    chosen = materialize(met.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= candidates).drop("_place"))

    busy = known.where(F.col("n") > partners)
    narrow = busy.select("screen_name", F.col("canonical_url").alias("related_url")).join(wide, ["screen_name", "related_url"], "left_anti")
    more = (chosen.select(*pair).join(busy.select("canonical_url", "screen_name", "n"), "canonical_url")
            .join(narrow, ["screen_name", "related_url"]).groupBy(*pair).agg(F.sum(1 / F.col("n")).alias("more")))
    scored = chosen.join(more, pair, "left").select(
        *pair, ((F.col("given") + F.coalesce("more", F.lit(0.0))) / F.col("sharers")).alias("score"))
    top = F.row_number().over(Window.partitionBy("canonical_url").orderBy(F.col("score").desc(), "related_url"))
    return scored.withColumn("_place", top).where(F.col("_place") <= per_item).drop("_place")
