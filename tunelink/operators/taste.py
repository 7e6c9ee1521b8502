"""Taste segments and recommendations learned from who shares what.

Both use Spark ML on features built with DataFrame aggregations; nothing is
collected to the driver but model parameters.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelink.operators.positions import with_position
from tunelink.operators.unseen import best_unseen
from tunelink.session import materialize

HASHED_DIMS = 32


def _hashed_profile(rows: DataFrame, col: str, dims: int) -> DataFrame:
    """Per user, the share of their rows falling in each of ``dims`` hash buckets of ``col``."""
    counts = (rows.where(F.col(col).isNotNull())
              .groupBy("screen_name", F.pmod(F.xxhash64(col), F.lit(dims)).cast("int").alias("_h"))
              .agg(F.count(F.lit(1)).alias("_n")))
    per_user = counts.groupBy("screen_name").agg(F.map_from_entries(F.collect_list(F.struct("_h", "_n"))).alias("_m"),
                                                 F.sum("_n").alias("_tot"))
    vec = F.transform(F.sequence(F.lit(0), F.lit(dims - 1)),
                      lambda i: F.coalesce(F.element_at("_m", i), F.lit(0)) / F.col("_tot"))
    return per_user.select("screen_name", vec.alias(f"_{col}_mix"))


def taste_features(rows: DataFrame) -> DataFrame:
    """Per user: category mix, hashed artist mix and hashed client mix (each sums to 1)."""
    rows = rows.where(F.col("screen_name").isNotNull())
    mix = rows.groupBy("screen_name").agg(
        F.count(F.lit(1)).alias("shares"),
        (F.count_if(F.col("category") == "song") / F.count(F.lit(1))).alias("song_share"),
        (F.count_if(F.col("category") == "album") / F.count(F.lit(1))).alias("album_share"),
        (F.count_if(F.col("category") == "playlist") / F.count(F.lit(1))).alias("playlist_share"))
    zeros = F.array_repeat(F.lit(0.0), HASHED_DIMS)
    feats = (mix.join(_hashed_profile(rows, "artist", HASHED_DIMS), "screen_name", "left")
             .join(_hashed_profile(rows, "sources", HASHED_DIMS), "screen_name", "left"))
    vector = F.concat(F.array("song_share", "album_share", "playlist_share"),
                      F.coalesce("_artist_mix", zeros), F.coalesce("_sources_mix", zeros))
    return feats.select("screen_name", "shares", "song_share", "album_share", "playlist_share",
                        array_to_vector(vector).alias("features"))


def taste_clusters(rows: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Cluster sharers into ``k`` taste segments with k-means over ``taste_features``.

    The rows and the features are stored once, as each is read several times.
    """
    feats = materialize(taste_features(materialize(rows.select("screen_name", "category", "artist", "sources"))))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=30).fit(feats)
    return model.transform(feats).select("screen_name", F.col("cluster").cast("int"), "shares",
                                         "song_share", "album_share", "playlist_share")


def _dense_ids(df: DataFrame, col: str, id_col: str) -> DataFrame:
    """Number the distinct values of ``col`` 0..n-1 without sending them through one task.

    Values are numbered in sorted order, so every recomputation gives the same
    numbers; the table is stored once so that ratings and results agree.
    """
    numbered = with_position(df.select(col).distinct(), [F.col(col)], id_col)
    return materialize(numbered.select(col, (F.col(id_col) - 1).cast("int").alias(id_col)))


def recommend_items(rows: DataFrame, per_user: int = 10, rank: int = 8, max_iter: int = 10,
                    reg: float = 0.1, alpha: float = 1.0, seed: int = 11) -> DataFrame:
    """Up to ``per_user`` items each user has not shared, from implicit-feedback ALS, best first."""
    edges = materialize(rows.where(F.col("screen_name").isNotNull() & F.col("canonical_url").isNotNull())
                        .groupBy("screen_name", "canonical_url").agg(F.count(F.lit(1)).alias("shares")))
    users = _dense_ids(edges, "screen_name", "user_id")
    items = _dense_ids(edges, "canonical_url", "item_id")
    ratings = edges.join(users, "screen_name").join(items, "canonical_url").select(
        "user_id", "item_id", F.col("shares").cast("float").alias("rating"))
    ratings = materialize(ratings)
    model = ALS(rank=rank, maxIter=max_iter, regParam=reg, alpha=alpha, implicitPrefs=True, seed=seed,
                userCol="user_id", itemCol="item_id", ratingCol="rating", coldStartStrategy="drop").fit(ratings)
    unseen = best_unseen(model.userFactors, model.itemFactors, ratings, per_user)
    order = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item_id").asc())
    top = unseen.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= per_user)
    return (top.join(users, "user_id").join(items, "item_id")
            .select("screen_name", "rank", "canonical_url", F.col("score").cast("double")))
