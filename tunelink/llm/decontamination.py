"""Finding passages of benchmark items in documents.

Windows as long as an item are cut from a document wherever it shares a run of
shingles with one. Each window gets a SimHash, and an index over blocks of its
bits finds the items that differ in at most two bits of some block: all within
17 bits, and most beyond. The shingles of those, weighted by how often they
occur, then decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelink.llm.small_sides import broadcast_if_small
from tunelink.session import materialize

SHINGLE_WORDS = 5
LEAST_SHARED = 20  # shingles in one alignment that make a window worth comparing, however long the item
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))  # first bit and number of bits
SPACE = r"[\x20\x09-\x0D]+"


def _words(text: str) -> Column:
    """Hashes of the lower-cased words of a text."""
    return F.transform(F.split(F.btrim(F.lower(text), F.lit(" \t\n\v\f\r")), SPACE), lambda word: F.xxhash64(word))


def _shingles(words: str) -> Column:
    """Hashes of all runs of five words; none for shorter texts."""
    runs = F.transform(words, lambda x, i: F.xxhash64(x, *(F.get(words, i + j) for j in range(1, SHINGLE_WORDS))))
    return F.slice(runs, 1, F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(0)))


def _simhash(words: str) -> Column:
    """64 bits, each set if most words' hashes have it set: texts that share most words differ in few."""
    bits = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda bit: F.when(
        F.size(F.filter(words, lambda w: F.getbit(w, bit) == 1)) * 2 > F.size(words), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit))
        .otherwise(0))
    return F.aggregate(bits, F.lit(0).cast("bigint"), lambda total, bit: total.bitwiseOR(bit))


def _blocks(fingerprint: str, wrong_bits: bool) -> Column:
    """Index keys (block, value) of a fingerprint; with ``wrong_bits`` also those that differ in one or two bits."""
    keys = []
    for number, (first, width) in enumerate(BLOCKS):
        value = F.shiftrightunsigned(fingerprint, first).bitwiseAND(F.lit((1 << width) - 1))
        changes = sorted({1 << a ^ 1 << b for a in range(width) for b in range(width)} | {1 << a for a in range(width)}) if wrong_bits else [0]
        keys.append(F.transform(F.lit(changes).cast("array<bigint>"), lambda change: F.struct(
            F.lit(number).alias("block"), value.bitwiseXOR(change).alias("value"))))
    return F.concat(*keys)


def _similarity(a: str, b: str) -> Column:
    """Weighted Jaccard similarity of two shingle lists, a shingle weighing its number of occurrences."""
    def times(shingles: str, one: Column) -> Column:
        return F.size(F.filter(shingles, lambda x: x == one))

    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
    return shared / (F.size(a) + F.size(b) - shared)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, least_similarity: float = 0.8) -> DataFrame:
    """Return a row for each document and benchmark item of which it holds a passage.

    Columns: ``doc_id``, ``item_id``, ``first_word`` (where the passage begins,
    from 0), ``n_words`` and ``similarity``, at least ``least_similarity``; of
    several passages of an item the most similar, then first. ``docs`` needs
    ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other
    columns are ignored. Case doesn't matter. Null and empty texts, and items
    of fewer than five words, match nothing.
    """
    items = materialize(benchmark.where("text is not null").select("item_id", _words("text").alias("words")).distinct()
                        .where(F.size("words") >= SHINGLE_WORDS)
                        .select("item_id", "words", _shingles("words").alias("shingles"), _simhash("words").alias("print")))
    known = broadcast_if_small(materialize(
        items.select(F.size("words").alias("length"), F.posexplode("shingles").alias("place", "shingle")).distinct()))

    document = ["doc_id", "version"]
    texts = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("version"), _words("text").alias("words"))
    # Each inserted or deleted word starts a new alignment, but a similar passage has so few of them that its longest
    # alignment keeps a quarter of the item's shingles or, in long items, more than LEAST_SHARED.
    windows = materialize(
        texts.select(*document, F.posexplode(_shingles("words")).alias("at", "shingle")).join(known, "shingle")
        .groupBy(*document, "length", F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("first_word"))
        .agg(F.count_distinct("at").alias("shared"))
        .where((F.col("shared") >= LEAST_SHARED) | (F.col("shared") * 4 >= F.col("length") - SHINGLE_WORDS + 1)).drop("shared"))

    places = broadcast_if_small(windows.withColumnsRenamed({"doc_id": "_id", "version": "_version"}))
    cut = (texts.join(places, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version")))
           .select("doc_id", "first_word", F.slice("words", F.col("first_word") + 1, F.col("length")).alias("words")))
    cut = materialize(cut.select("doc_id", "first_word", F.size("words").alias("n_words"), _shingles("words").alias("found"),
                                 _simhash("words").alias("window_print")))
    indexed = items.select("item_id", "shingles", "print", F.explode(_blocks("print", True)).alias("key"))
    near = (cut.withColumn("key", F.explode(_blocks("window_print", False))).join(indexed, "key")
            .withColumn("similarity", _similarity("found", "shingles")).where(F.col("similarity") >= least_similarity))
    best = F.max(F.struct("similarity", -F.col("first_word"), "n_words")).alias("best")
    return (near.groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", (-F.col("best.col2")).alias("first_word"), "best.n_words", "best.similarity"))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, least_similarity: float = 0.8) -> DataFrame:
    """The documents that hold no passage of a benchmark item, with all their columns."""
    leaks = find_benchmark_passages(docs, benchmark, least_similarity).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(broadcast_if_small(materialize(leaks)), F.col("doc_id").eqNullSafe(F.col("_leak")), "left_anti")
