"""Groups of near-duplicate documents by MinHash signatures and exact similarity.

A document is the set of its five-word shingles. Its signature holds, for each
of many hash functions, some bits of the smallest shingle hash. Two signatures
are close if they agree in most places. Signatures are cut into chunks, and
every chunk is indexed once for each place that may differ in it: by the
pigeonhole principle, all pairs that differ in fewer than twice as many places
as there are chunks share an index key, and so do nearly all pairs a little
beyond. Whatever shares a key is compared on the full shingle sets.

Documents with the same set are one node throughout. Nodes that share a key
are first compared with the most typical of them, which joins most of a group
in one step; then only nodes that are still in different groups are compared,
unless a few bits of each set already show that they differ too much.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelink.llm.small_sides import broadcast_if_small
from tunelink.llm.words import hashed_documents, mix, prepare_workers, released, runs
from tunelink.operators.components import connected_components
from tunelink.session import materialize

SHINGLE_WORDS = 5
CHUNKS, CHUNK_PLACES = 7, 6
PLACE_BITS = 16
GUARANTEED_DISTANCE = 2 * CHUNKS - 1  # places in which signatures may differ and still surely share a key
PARITY_LONGS = 8  # 64 cells each

_SEEDS = mix(np.arange(1, 2 * CHUNKS * CHUNK_PLACES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_XOR, _TIMES = _SEEDS[: len(_SEEDS) // 2], _SEEDS[len(_SEEDS) // 2:] | np.uint64(1)

PRINT_SCHEMA = "doc_id BIGINT, n_shingles BIGINT, set_a BIGINT, set_b BIGINT, keys ARRAY<BIGINT>"


def _shingle_sets(texts: pa.Array) -> Iterator[list[np.ndarray]]:
    """The sorted distinct shingle hashes of each text, for groups of consecutive rows.

    A text with fewer than five words has its whole sequence as one shingle;
    one without words has none.
    """
    for _, words, bounds in hashed_documents(texts, lower=True):
        shingles, edges = runs(words, bounds, SHINGLE_WORDS)
        sets = [np.unique(shingles[a:b]) for a, b in zip(edges[:-1], edges[1:])]
        counts = np.diff(bounds)
        for i in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
            sets[i] = runs(words[bounds[i]: bounds[i + 1]], np.array([0, counts[i]]), counts[i])[0] ^ counts[i].astype(np.uint64)
        yield sets


def _index_keys(sets: list[np.ndarray]) -> np.ndarray:
    """The index keys of non-empty shingle sets, a row for each set."""
    values = np.concatenate(sets)
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1]))
    places = [np.minimum.reduceat((values ^ x) * y, starts) for x, y in zip(_XOR, _TIMES)]
    places = mix(np.stack(places, axis=1)) & np.uint64((1 << PLACE_BITS) - 1)
    keys = []
    for chunk in range(CHUNKS):
        part = places[:, chunk * CHUNK_PLACES: (chunk + 1) * CHUNK_PLACES]
        scattered = mix(part + (_XOR[:CHUNK_PLACES] + np.uint64(chunk << PLACE_BITS)))
        whole = scattered.sum(axis=1, dtype=np.uint64)
        keys += [mix(whole - scattered[:, free] + np.uint64(chunk * CHUNK_PLACES + free)) for free in range(CHUNK_PLACES)]
    return np.stack(keys, axis=1)


def _print_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in released(batches):
        row = 0
        for sets in _shingle_sets(batch["text"]):
            sizes = np.array([len(s) for s in sets])
            full = [s for s in sets if len(s)]
            digests = np.zeros((len(sets), 2), dtype=np.uint64)
            keys = np.zeros((0, 1), dtype=np.uint64)
            if full:
                keys = _index_keys(full)
                digests[sizes > 0] = [(mix(s).sum(dtype=np.uint64), mix(s ^ _XOR[0]).sum(dtype=np.uint64)) for s in full]
            ends = np.concatenate(([0], np.cumsum(np.where(sizes > 0, keys.shape[1], 0)))).astype(np.int32)
            yield pa.record_batch([batch["doc_id"].slice(row, len(sets)), pa.array(sizes.astype(np.int64)),
                                   pa.array(digests[:, 0].astype(np.int64)),
                                   pa.array(digests[:, 1].astype(np.int64)),
                                   pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.astype(np.int64).ravel()))],
                                  names=["doc_id", "n_shingles", "set_a", "set_b", "keys"])
            row += len(sets)


def _parities(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, whether an odd number of its shingles falls into each of many cells, as bits.

    Every cell in which two sets differ holds a shingle that only one of them has.
    """
    cells = 64 * PARITY_LONGS
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    cell = (np.concatenate(sets) % np.uint64(cells)).astype(np.int64)
    odd = np.bincount(owner * cells + cell, minlength=len(sets) * cells) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in released(batches):
        row = 0
        for sets in _shingle_sets(batch["text"]):
            ends = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
            cells = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * PARITY_LONGS)
            yield pa.record_batch([batch["node"].slice(row, len(sets)),
                                   pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).astype(np.int64))),
                                   pa.ListArray.from_arrays(cells, pa.array(_parities(sets)))],
                                  names=["node", "shingles", "parity"])
            row += len(sets)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the node ``pairs`` (a, b) whose full shingle sets are similar enough."""
    pairs = materialize(pairs)
    ends = materialize(pairs.select(F.col("b").alias("end")).distinct())
    right = sets.join(broadcast_if_small(ends), F.col("node") == F.col("end")).select("end", F.col("shingles").alias("of_b"))
    left = sets.join(broadcast_if_small(pairs), F.col("node") == F.col("a")).select("a", "b", F.col("shingles").alias("of_a"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (left.join(right, F.col("b") == F.col("end"))
            .where(100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b"))


def _may_link(x: tuple[str, str], y: tuple[str, str], percent: int) -> Column:
    """Whether two nodes can be similar enough, each given by its number of shingles and of those no other node has."""
    (n_x, own_x), (n_y, own_y) = (tuple(map(F.col, node)) for node in (x, y))
    most = F.least(n_x - own_x, n_y - own_y)
    return 100 * most >= percent * (n_x + n_y - most)


def _differ_little(x: tuple[str, str], y: tuple[str, str], percent: int) -> Column:
    """Whether two nodes can be similar enough, each given by its number of shingles and its parities."""
    (n_x, odd_x), (n_y, odd_y) = (tuple(map(F.col, node)) for node in (x, y))
    apart = sum((F.bit_count(odd_x[i].bitwiseXOR(odd_y[i])) for i in range(PARITY_LONGS)), F.lit(0))
    return (100 + percent) * apart <= (100 - percent) * (n_x + n_y)


def near_duplicate_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked when their shingle sets have an intersection of at
    least ``percent`` hundredths of their union; ``component_id`` is the
    smallest ``doc_id`` that links lead to, and the document of that id is
    ``kept``. Texts are compared with A-Z lower-cased. A document without words
    (or with a null text) is linked with nothing. Needs ``doc_id`` and
    ``text``; other columns are ignored. Rows that share an id are one node. A
    document without an id is never linked, is its own group (null) and stays.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    prints = materialize(docs.mapInArrow(_print_batches, PRINT_SCHEMA))
    named = prints.where("n_shingles > 0 and doc_id is not null")
    nodes = materialize(named.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"),
                                                            F.first("keys").alias("keys")))
    indexed = nodes.select("node", "n", F.explode("keys").alias("key"))
    shared = indexed.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    members = materialize(indexed.join(shared.select("key"), "key"))

    involved = materialize(members.select("node").distinct())
    sets = materialize(docs.join(broadcast_if_small(involved), F.col("doc_id") == F.col("node")).select("node", "text")
                       .mapInArrow(_set_batches, "node BIGINT, shingles ARRAY<BIGINT>, parity ARRAY<BIGINT>"))

    # What a node shares with any other bounds its similarity with each: most texts of a loose group are settled by that.
    own = (sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
           .agg(F.min("node").alias("node"), F.count("*").alias("nodes")).where("nodes = 1").groupBy("node").agg(F.count("*").alias("own")))
    members = materialize(members.select("key", "node", "n").join(own, "node", "left").fillna(0, ["own"])
                          .where(100 * (F.col("n") - F.col("own")) >= percent * F.col("n")))

    # The most typical node of each key comes first: it has the fewest shingles of its own.
    typical = (members.groupBy("key").agg(F.min(F.struct("own", "node", "n")).alias("first"), F.count("*").alias("nodes"))
               .where("nodes > 1").select("key", "first"))
    nearest = (members.join(typical, "key").where("node <> first.node")
               .where(_may_link(("n", "own"), ("first.n", "first.own"), percent))
               .groupBy("node").agg(F.min("first").alias("first")).select(F.col("first.node").alias("a"), F.col("node").alias("b")))
    links = materialize(_linked(nearest, sets, percent))
    groups = connected_components(links)

    grouped = materialize(members.join(groups, "node", "left").select("key", "node", "n", "own", F.coalesce("component", "node").alias("group")))
    mixed = grouped.groupBy("key").agg(F.min("group").alias("least"), F.max("group").alias("other"), F.mode("group").alias("main"))
    rest = materialize(grouped.join(mixed.where("least < other").select("key", "main"), "key"))
    known = rest.groupBy("node").agg(F.collect_list("key").alias("keys")).join(sets.select("node", "parity"), "node")
    rest = rest.join(known, "node")
    apart = rest.where("group <> main").select(F.col("key").alias("_key"),
                                               *(F.col(c).alias(f"x_{c}") for c in ("node", "n", "own", "group", "keys", "parity")))
    pairs = (rest.join(apart, (F.col("key") == F.col("_key")) & (F.col("group") != F.col("x_group"))
                       & _may_link(("n", "own"), ("x_n", "x_own"), percent)
                       & _differ_little(("n", "parity"), ("x_n", "x_parity"), percent)
                       & (F.array_min(F.array_intersect("keys", "x_keys")) == F.col("key")))  # a pair meets once, not at every shared key
             .select(F.least("node", "x_node").alias("a"), F.greatest("node", "x_node").alias("b")).distinct())
    links = links.union(_linked(pairs, sets, percent))

    same_id = named.join(nodes.select("set_a", "set_b", "node"), ["set_a", "set_b"]).select("doc_id", "node")
    components = connected_components(links.union(same_id.where("doc_id <> node")))
    found = F.coalesce("component", "doc_id")
    return (prints.select("doc_id", "n_shingles").join(components, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", found.alias("component_id"),
                    F.coalesce(F.col("doc_id") == found, F.lit(True)).alias("kept")))


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    Only the ids of those that go are joined with the documents. Of several
    rows with one id, one stays; documents without an id all do.
    """
    groups = materialize(near_duplicate_groups(docs, percent))
    gone = groups.where("not kept").select(F.col("doc_id").alias("_gone")).distinct()
    repeated = groups.where("doc_id is not null").groupBy(F.col("doc_id").alias("_repeated")).count().where("count > 1").drop("count")
    kept = docs.join(broadcast_if_small(materialize(gone)), F.col("doc_id") == F.col("_gone"), "left_anti")
    repeated = broadcast_if_small(materialize(repeated))
    several = kept.join(repeated, F.col("doc_id") == F.col("_repeated"), "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, F.col("doc_id") == F.col("_repeated"), "left_anti").unionByName(several)
