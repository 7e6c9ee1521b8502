"""The best-scored items that a user has not had yet, from the factors of a recommendation model.

Every user is compared with every item, in blocks, so a task holds one block of
each however many there are. Items come in the order of their length: a score is
at most the product of both lengths, so most users are done after a few items.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelink.session import ship_package

USERS_IN_BLOCK, ITEMS_IN_BLOCK = 100_000, 500_000
USERS_AT_ONCE, FIRST_ITEMS, ITEMS_AT_ONCE = 1024, 64, 4096
FOUND = pa.schema({"user_id": pa.int32(), "item_id": pa.int32(), "score": pa.float32()})
NOTHING = np.iinfo(np.int64).min
ROUNDING = np.float32(1e-5)  # how far a rounded score may be off, as a part of the product of the lengths


def _ordered_bits(bits: np.ndarray) -> np.ndarray:
    """Turn the bits of floats into integers of the same order, and back."""
    return bits ^ ((bits >> 31) & np.int32(0x7FFFFFFF))


def _ranks(scores: np.ndarray, item_ids: np.ndarray) -> np.ndarray:
    """One integer per score that is greater for a greater score and, in ties, for a smaller item."""
    return (_ordered_bits(scores.view(np.int32)).astype(np.int64) << 32) | (0x7FFFFFFF - item_ids.astype(np.int64))


def _scores(ranks: np.ndarray) -> np.ndarray:
    scores = _ordered_bits((ranks >> 32).astype(np.int32)).view(np.float32)
    return np.where(ranks == NOTHING, np.float32(-np.inf), scores)


def _exact(users: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Scores of pairs, summed in one order, so that equal factors give equal scores."""
    scores = np.zeros(len(users), np.float32)
    for k in range(users.shape[1]):
        scores += users[:, k] * items[:, k]
    return scores


def _with_better(best: np.ndarray, rows: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The greatest of each row of ``best`` and of the further ``ranks`` in that row."""
    n, count = best.shape
    rows, ranks = np.concatenate([np.repeat(np.arange(n), count), rows]), np.concatenate([best.ravel(), ranks])
    ends = np.cumsum(np.bincount(rows, minlength=n))
    return ranks[np.lexsort((ranks, rows))][ends[:, None] - 1 - np.arange(count)]


def _factors(table: pa.Table, id_col: str) -> tuple[np.ndarray, np.ndarray]:
    features = table["features"].combine_chunks()
    return table[id_col].to_numpy(), features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)


def best_of_block(asking: pa.Table, offered: pa.Table, count: int) -> pa.Table:
    """The ``count`` best unseen items of a block for each user of a block.

    ``asking`` holds the users' factors and, in rows without factors, what they have seen.
    """
    is_user = pc.is_valid(asking["features"])
    if not len(offered) or not pc.any(is_user).as_py():
        return FOUND.empty_table()
    user_ids, users = _factors(asking.filter(is_user), "user_id")
    item_ids, items = _factors(offered, "item_id")
    had = asking.filter(pc.invert(is_user))
    by_user, lengths = np.argsort(user_ids), np.linalg.norm(items, axis=1)
    by_length = np.lexsort((item_ids, -lengths))
    user_ids, users, item_ids, items, lengths = user_ids[by_user], users[by_user], item_ids[by_length], items[by_length], lengths[by_length]
    by_item = np.argsort(item_ids)
    had_user = np.searchsorted(user_ids, had["user_id"].to_numpy())
    had_item = by_item[np.searchsorted(item_ids, had["item_id"].to_numpy(), sorter=by_item)]
    order = np.lexsort((had_item, had_user // USERS_AT_ONCE))
    had_user, had_item = had_user[order], had_item[order]
    found = []
    for first in range(0, len(user_ids), USERS_AT_ONCE):
        some = users[first:first + USERS_AT_ONCE]
        reach = np.linalg.norm(some, axis=1) * (1 + ROUNDING)
        a, b = np.searchsorted(had_user // USERS_AT_ONCE, [first // USERS_AT_ONCE, first // USERS_AT_ONCE + 1])
        seen_user, seen_item = had_user[a:b] - first, had_item[a:b]
        best = np.full((len(some), count), NOTHING)
        start, end = 0, FIRST_ITEMS
        while start < len(item_ids):
            least = _scores(best.min(axis=1))
            rows = np.flatnonzero(reach * lengths[start] >= least)
            if not len(rows):
                break
            part = items[start:end]
            scores = some[rows] @ part.T
            c, d = np.searchsorted(seen_item, [start, end])
            place = np.full(len(some), -1)
            place[rows] = np.arange(len(rows))
            at = place[seen_user[c:d]]
            scores[at[at >= 0], seen_item[c:d][at >= 0] - start] = np.nan
            row, column = np.nonzero(scores >= (least[rows] - reach[rows] * lengths[start] * ROUNDING)[:, None])
            if len(row):
                best = _with_better(best, rows[row], _ranks(_exact(some[rows[row]], part[column]), item_ids[start + column]))
            start, end = end, end + min(end, ITEMS_AT_ONCE)
        row, column = np.nonzero(best != NOTHING)
        ranks = best[row, column]
        found.append(pa.table([user_ids[first + row], 0x7FFFFFFF - (ranks & 0xFFFFFFFF), _scores(ranks)], names=FOUND.names).cast(FOUND))
    return pa.concat_tables(found)


def best_unseen(users: DataFrame, items: DataFrame, seen: DataFrame, count: int) -> DataFrame:
    """For each user, at least the ``count`` best items not among ``seen``: ``user_id``, ``item_id`` and ``score``.

    ``users`` and ``items`` hold ``id`` and ``features``, ``seen`` holds ``user_id`` and
    ``item_id``. Each block of items gives its own best, so rank the result.
    """
    spark = users.sparkSession
    ship_package(spark)
    n_users, n_items = users.count(), items.count()
    user_blocks = max(-(-n_users // USERS_IN_BLOCK), min(spark.sparkContext.defaultParallelism, -(-n_users // USERS_AT_ONCE)), 1)
    item_blocks = max(-(-n_items // ITEMS_IN_BLOCK), 1)
    user_block, item_block = F.pmod("user_id", F.lit(user_blocks)).alias("users"), F.pmod("item_id", F.lit(item_blocks)).alias("items")

    def each(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def best(asking: pa.Table, offered: pa.Table) -> pa.Table:
        return best_of_block(asking, offered, count)

    asking = (users.select(F.col("id").alias("user_id"), F.lit(None).cast("int").alias("item_id"), "features")
              .select(user_block, each(item_blocks).alias("items"), "user_id", "item_id", "features")
              .unionByName(seen.select(user_block, item_block, "user_id", "item_id", F.lit(None).cast("array<float>").alias("features"))))
    offered = (items.select(F.col("id").alias("item_id"), "features")
               .select(each(user_blocks).alias("users"), item_block, "item_id", "features"))
    return (asking.groupBy("users", "items").cogroup(offered.groupBy("users", "items"))
            .applyInArrow(best, "user_id INT, item_id INT, score FLOAT"))
