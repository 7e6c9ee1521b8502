"""The user-item co-sharing graph: communities and item centrality.

Both jobs work on the edge list of distinct (user, item) pairs and never
build item-item pairs: a prolific account sharing k items would otherwise
emit k^2 pairs. Iterations are DataFrame joins and aggregations; lineage is
cut with reliable checkpoints in the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelink.operators import components
from tunelink.operators.positions import with_position
from tunelink.session import materialize


def share_edges(rows: DataFrame) -> DataFrame:
    """Distinct (user, item) edges from rows with ``screen_name`` and ``canonical_url``."""
    return (rows.where(F.col("screen_name").isNotNull() & F.col("canonical_url").isNotNull())
            .groupBy(F.col("screen_name").alias("user"), F.col("canonical_url").alias("item"))
            .agg(F.count(F.lit(1)).alias("weight")))


def _cut(df: DataFrame) -> DataFrame:
    return materialize(df)


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every user and item: the least item (binary order) reachable from it.

    Each item is linked with the least item of each of its users, so no item
    pairs are built; the contraction then runs until nothing changes.
    """
    edges = _cut(edges.select("user", "item"))
    least = edges.groupBy("user").agg(F.min("item").alias("least"))
    found = components.connected_components(edges.join(least, "user").select("item", "least"), "item", "least")
    items = _cut(found.select(F.col("node").alias("item"), F.col("component").alias("label")))
    users = least.join(items, F.col("least") == F.col("item")).select("user", "label")
    nodes = (users.select(F.lit("user").alias("node_type"), F.col("user").alias("node"), F.col("label").alias("component"))
             .unionByName(items.select(F.lit("item").alias("node_type"), F.col("item").alias("node"),
                                       F.col("label").alias("component"))))
    sizes = nodes.groupBy("component").agg(F.count_if(F.col("node_type") == "user").alias("component_users"),
                                            F.count_if(F.col("node_type") == "item").alias("component_items"))
    return nodes.join(sizes, "component").select("node_type", "node", "component", "component_users", "component_items")


def item_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6,
              max_iterations: int = 300) -> DataFrame:
    """Stationary random-walk score of items linked by common sharers.

    The walk moves from item a to item b with weight w(a, b) = number of users
    who shared both. With S(u) = sum of x(a) = score(a) / W(a) over u's items,
    the mass reaching b is sum over b's users of S(u) - x(b), so each step is
    two passes over the edge list. Items with W(a) = 0 spread evenly.

    Iteration stops when the L1 change times ``n`` falls below ``tolerance``,
    which bounds every score's relative error near ``tolerance / 0.15``.
    """
    edges = _cut(edges.select("user", "item"))
    user_degree = edges.groupBy("user").agg(F.count(F.lit(1)).alias("_deg"))
    item_info = (edges.join(user_degree, "user").groupBy("item")
                 .agg(F.sum(F.col("_deg") - 1).alias("_W"), F.count(F.lit(1)).alias("_users")))
    item_info = _cut(item_info)
    n = item_info.count()
    if n == 0:
        return item_info.select("item", F.lit(0.0).alias("score"))
    scores = item_info.select("item", "_W", "_users", F.lit(1.0 / n).alias("score"))
    dangling = item_info.where(F.col("_W") == 0).count() / n
    for _ in range(max_iterations):
        x = scores.select("item", "_W", "_users", "score",
                          F.when(F.col("_W") > 0, F.col("score") / F.col("_W")).otherwise(0.0).alias("_x"))
        per_user = edges.join(x.select("item", "_x"), "item").groupBy("user").agg(F.sum("_x").alias("_S"))
        reach = edges.join(per_user, "user").groupBy("item").agg(F.sum("_S").alias("_in"))
        nxt = (x.join(reach, "item", "left")
               .select("item", "_W", "_users", "score",
                       (F.lit((1 - damping) / n) + F.lit(damping) * (
                           F.coalesce(F.col("_in"), F.lit(0.0)) - F.col("_users") * F.col("_x") + F.lit(dangling / n)))
                       .alias("_next")))
        nxt = _cut(nxt)
        stats = nxt.agg(F.sum(F.abs(F.col("_next") - F.col("score"))).alias("_delta"),
                        F.coalesce(F.sum(F.when(F.col("_W") == 0, F.col("_next"))), F.lit(0.0)).alias("_dangling")).first()
        scores = nxt.select("item", "_W", "_users", F.col("_next").alias("score"))
        dangling = stats["_dangling"]
        if stats["_delta"] * n < tolerance:
            return scores.select("item", "score")
    raise RuntimeError(f"scores were still changing after {max_iterations} steps")


def with_positions(scores: DataFrame) -> DataFrame:
    """Number items 1, 2, ... by score descending, then item ascending, without one-task ranking."""
    return with_position(scores.select("item", "score"), [F.col("score").desc(), F.col("item").asc()]).withColumn(
        "position", F.col("position").cast("int"))
