"""Connected components of an edge list of any shape and size.

Components are found by alternating two contractions, after Kiveris et al.,
"Connected Components in MapReduce and Beyond": every node's larger neighbours
are attached to its smallest neighbour, then its smaller ones are. Long chains
shrink geometrically, so few rounds are needed, and no component is ever
gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelink.session import materialize

MAX_ROUNDS = 60


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Return ``node`` and ``component``, the smallest node reachable, for every node of an edge.

    Edges with a null end are ignored; a node linked only with itself is its
    own component. Raises an error if the contraction does not finish, which
    would take a component with a diameter beyond any real graph's.
    """
    pairs = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a is not null and b is not null")
    nodes = pairs.select("a").union(pairs.select("b")).distinct().toDF("node")
    links = materialize(pairs.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                        .distinct())
    before = _fingerprint(links)
    for _ in range(MAX_ROUNDS):
        links = materialize(_attach_smaller(_attach_larger(links)))
        after = _fingerprint(links)
        if after == before:
            return (nodes.join(links, nodes["node"] == links["high"], "left")
                    .select("node", F.coalesce("low", "node").alias("component")))
        before = after
    raise RuntimeError(f"components were not complete after {MAX_ROUNDS} rounds")


def _attach_larger(links: DataFrame) -> DataFrame:
    """Attach every node's larger neighbours to the smallest of the node and its neighbours."""
    smallest = links.groupBy("high").agg(F.min("low").alias("root"))
    return (links.join(smallest.withColumnRenamed("high", "low"), "low", "left")
            .select("high", F.coalesce("root", "low").alias("low")).distinct())


def _attach_smaller(links: DataFrame) -> DataFrame:
    """Attach every node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("root"))
    moved = links.join(smallest, "high").where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return smallest.withColumnRenamed("root", "low").union(moved).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
