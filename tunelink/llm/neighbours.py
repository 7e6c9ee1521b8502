"""Approximate nearest neighbours through a permutation index.

Vectors near each other see the same landmarks in nearly the same order. Every
vector is therefore represented by the order of its nearest pivots, and posted
in the file of its nearest one. A query reads the files of its own nearest
pivots, ranks what stands there by the footrule distance between the orders,
and compares the original vectors of the best ranked exactly.

Pivots, the files a query reads and its footrule limit are fitted on a sample of
at most ``SAMPLE`` vectors; all vectors are indexed. Files are cut into parts,
as are the queries that read them, so a task holds a bounded number of both
however many vectors crowd around one pivot.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelink.llm.words import prepare_workers, released

SAMPLE = 8192
PIVOTS = 128
PART_VECTORS, PART_QUERIES = 20_000, 10_000
RESULT_SCHEMA = "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE"


@dataclass
class PermutationIndex:
    """What tasks need to place vectors: ``pivots``, the sample's pivot orders, and how many of the sample each file holds.

    ``read`` and ``ranked`` are the shares of all vectors whose files a query
    reads and that are compared exactly, each at least ``least`` of the sample.
    """
    pivots: np.ndarray
    read: float
    ranked: float
    least: int
    orders: np.ndarray | None = None
    held: np.ndarray | None = None

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """The place of every pivot in each vector's order, nearest first."""
        far = (self.pivots ** 2).sum(1) - 2 * vectors @ self.pivots.T
        return np.argsort(np.argsort(far, axis=1, kind="stable"), axis=1).astype(np.int16)

    def fit(self, sample: np.ndarray) -> PermutationIndex:
        self.orders = self.places(sample)
        self.held = np.bincount(self.orders.argmin(1), minlength=len(self.pivots))
        return self

    def files(self, places: np.ndarray) -> list[np.ndarray]:
        """The pivots whose files each query reads, nearest first."""
        order = np.argsort(places, axis=1)
        before = np.cumsum(self.held[order], axis=1) - self.held[order]
        enough = max(self.read * len(self.orders), min(self.least, len(self.orders)))
        return [row[held < enough] for row, held in zip(order, before)]

    def limits(self, places: np.ndarray) -> np.ndarray:
        """The footrule distance up to which each query compares vectors exactly."""
        rank = max(ceil(self.ranked * len(self.orders)), self.least)
        if rank >= len(self.orders):
            return np.full(len(places), np.iinfo(np.int32).max)
        return np.concatenate([np.partition(footrule(places[i: i + 64], self.orders), rank, axis=1)[:, rank]
                               for i in range(0, len(places), 64)])


def footrule(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How far the pivots' places differ in all between each two orders, added up pivot by pivot."""
    total = np.zeros((len(some), len(others)), dtype=np.int32)
    for own, posted in zip(some.T, np.ascontiguousarray(others.T)):
        total += np.abs(posted - own[:, None])
    return total


def _matrix(column: pa.Array, dtype: type = np.float64) -> np.ndarray:
    """A list column without nulls, all of one length, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite numbers, and not all of them zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, asked: Column, k: int = 10, read: float = 0.8, ranked: float = 0.1,
                       least: int = 2000) -> DataFrame:
    """Find the ``k`` nearest vectors of every row for which ``asked`` is true, among all other rows.

    ``vectors`` needs ``vec_id`` and ``embedding``, an array of numbers; other
    columns are only seen by ``asked``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the Euclidean distance in double precision; equal
    distances are ordered by ``vec_id``. Vectors that are null, zero, not
    finite, or of another length than most take no part. A row never finds
    rows with its own id; repeated rows of another id are found each.

    Lower ``read`` and ``ranked`` where vectors form clusters: less is then read
    and compared for the same recall. Tables of up to ``least`` vectors are
    searched whole.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("embedding"),
                          F.coalesce(asked, F.lit(False)).alias("asked")).where(usable(F.col("embedding")))
    sample = [r.embedding for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("embedding").limit(SAMPLE).collect()]
    if not sample:
        return spark.createDataFrame([], RESULT_SCHEMA)
    length = Counter(map(len, sample)).most_common(1)[0][0]
    known = np.array([v for v in sample if len(v) == length])
    first_seen = np.sort(np.unique(known, axis=0, return_index=True)[1])
    index = PermutationIndex(known[first_seen[:PIVOTS]], read, ranked, least).fit(known)
    rows = rows.where(F.size("embedding") == length)

    def posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            places = index.places(_matrix(batch["embedding"]))
            yield pa.record_batch([batch["vec_id"], batch["embedding"], pa.array(list(places), pa.list_(pa.int16())),
                                   pa.array(places.argmin(1).astype(np.int32))], names=["vec_id", "embedding", "places", "file"])

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            places = index.places(_matrix(batch["embedding"]))
            yield pa.record_batch([batch["vec_id"], batch["embedding"], pa.array(list(places), pa.list_(pa.int16())),
                                   pa.array(index.limits(places).astype(np.int32)),
                                   pa.array([f.tolist() for f in index.files(places)], pa.list_(pa.int32()))],
                                  names=["query_id", "embedding", "places", "most", "files"])

    common = "embedding ARRAY<DOUBLE>, places ARRAY<SMALLINT>"
    posts = rows.select("vec_id", "embedding").mapInArrow(posted, f"vec_id BIGINT, {common}, file INT")
    queries = (rows.where("asked").select("vec_id", "embedding")
               .mapInArrow(routed, f"query_id BIGINT, {common}, most INT, files ARRAY<INT>"))

    total, questions = rows.agg(F.count("*"), F.count_if("asked")).first()
    crowd = index.held / len(known) * total  # rows expected in each file
    parts = F.element_at(F.lit([ceil(n / PART_VECTORS) or 1 for n in crowd.tolist()]), F.col("file") + 1)
    turns = ceil(questions / PART_QUERIES) or 1
    cell = ["file", "part", "turn"]
    posts = (posts.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts).cast("int"))
             .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1)))))
    queries = (queries.withColumn("file", F.explode("files")).drop("files")
               .withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
               .withColumn("turn", F.pmod(F.xxhash64("query_id"), F.lit(turns)).cast("int")))

    def compared(asking: pa.Table, there: pa.Table) -> pa.Table:
        return _nearest_in_part(asking, there, k)

    near = (queries.groupBy(*cell).cogroup(posts.groupBy(*cell))
            .applyInArrow(compared, "query_id BIGINT, vec_id BIGINT, score DOUBLE"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _nearest_in_part(asking: pa.Table, there: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest of one part of a file for each query that reads it."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if len(asking) and len(there):
        ids, own = there["vec_id"].to_numpy(), asking["query_id"].to_numpy()
        vectors, wanted = (_matrix(t["embedding"].combine_chunks()) for t in (there, asking))
        places, orders = (_matrix(t["places"].combine_chunks(), np.int16) for t in (there, asking))
        most = asking["most"].to_numpy()
        step = max(1, 1_000_000 // len(there))
        for start in range(0, len(asking), step):
            ranks = footrule(orders[start: start + step], places)
            for i, row in enumerate(ranks, start):
                good = np.flatnonzero((row <= most[i]) & (ids != own[i]))
                apart = np.sqrt(((vectors[good] - wanted[i]) ** 2).sum(1))
                best = np.lexsort((ids[good], apart))[:k]
                found.append((np.full(len(best), own[i]), ids[good[best]], apart[best]))
    query, vec, score = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(vec, pa.int64()), "score": pa.array(score, pa.float64())})
