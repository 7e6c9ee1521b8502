"""Drawing the documents of a corpus that read most like a target collection.

Texts are turned into n-gram features that are hashed into buckets. A bucket
gains weight by how much more often the target uses it than the corpus does;
a document weighs the sum over its features. Gumbel noise on top of the weight
turns taking the highest scores into drawing without replacement, with
probabilities that follow the weights.

Features come from one scan per length: separators are collapsed to single
spaces, and an overlapped search between word boundaries then yields the span
of every run of words, which is hashed as it stands.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelink.llm.words import prepare_workers, released
from tunelink.operators.positions import with_position
from tunelink.session import run_folder

# Lower-cases letters and turns what is no digit, no letter and not beyond ASCII into spaces.
PLAIN = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)).lower()
FEATURES_SCHEMA = "doc_id BIGINT, n_words BIGINT, n_features BIGINT, buckets BINARY"
SCORE_RANGE = 1 << 32


def run_pattern(length: int) -> regex.Pattern:
    """Finds every run of ``length`` words in a text with single spaces, if searched with overlaps."""
    return regex.compile(rb"(?<![^ ])[^ ]++" + rb"(?: [^ ]++)" * (length - 1))


def feature_buckets(text: str, patterns: list[regex.Pattern], buckets: int) -> tuple[int, np.ndarray]:
    """The number of words of ``text`` and the bucket of each of its features, repeats included."""
    spaced = b" ".join(text.encode().translate(PLAIN).split())
    found = [np.fromiter((crc32(m[0]) for m in pattern.finditer(spaced, overlapped=True)), dtype=np.uint32)
             for pattern in patterns]
    return len(found[0]), np.concatenate(found) % np.uint32(buckets)


def _store_features(texts: DataFrame, folder: str, longest: int, buckets: int) -> DataFrame:
    """Scan all texts once and keep their buckets as little-endian 32-bit numbers."""
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [run_pattern(n) for n in range(1, longest + 1)]
        for batch in released(batches):
            words, found = [], []
            for text in batch["text"]:
                n, own = feature_buckets(text.as_py() or "", patterns, buckets)
                words.append(n)
                found.append(own.astype("<u4").tobytes())
            yield pa.record_batch([batch["doc_id"], pa.array(words, pa.int64()),
                                   pa.array([len(x) // 4 for x in found], pa.int64()), pa.array(found, pa.binary())],
                                  names=["doc_id", "n_words", "n_features", "buckets"])

    texts.mapInArrow(scanned, FEATURES_SCHEMA).write.parquet(folder)
    return texts.sparkSession.read.parquet(folder)


def _bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket; every task sends one row a bucket at most."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in released(batches):
            for own in batch["buckets"]:
                total += np.bincount(np.frombuffer(own.as_buffer(), dtype="<u4"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(buckets)
    rows = features.select("buckets").mapInArrow(counted, "bucket BIGINT, n BIGINT").groupBy("bucket").agg(F.sum("n").alias("n"))
    for bucket, n in rows.collect():  # one row a bucket
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between the target's and the corpus's share of each bucket, each bucket starting at one."""
    n, s, t = float(len(corpus)), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n))))
                     for a, b in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def score_documents(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
                    longest: int = 2, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Score every document by its likeness to ``target`` and rank those that are drawn.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other
    columns are ignored. Returns ``doc_id``, ``n_words``, ``n_features``,
    ``weight``, ``score`` and ``rank``: of the documents with ``least_words`` or
    more, ``percent`` of a hundred are drawn, the highest score first, ties by
    ``doc_id``; the others' rank is null. Features are runs of one to
    ``longest`` words in lower case. Null and empty texts have no features and
    weigh 0. Repeated rows are scored and drawn each on its own; the noise
    depends on ``seed`` and ``doc_id`` alone, a null id counting as empty text.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    folder = run_folder(spark, "resampling")
    own = _store_features(docs.select(F.col("doc_id").cast("bigint"), "text"), f"{folder}/corpus", longest, buckets)
    wanted = _store_features(target.select(F.lit(0).cast("bigint").alias("doc_id"), "text"), f"{folder}/target", longest, buckets)
    gains = bucket_gains(_bucket_counts(own, buckets), _bucket_counts(wanted, buckets))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            weights = [int(gains[np.frombuffer(x.as_buffer(), dtype="<u4")].sum()) for x in batch["buckets"]]
            yield pa.record_batch([*batch.columns[:3], pa.array(weights, pa.int64())],
                                  names=["doc_id", "n_words", "n_features", "weight"])

    drawn_at = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(drawn_at, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((number + 0.5) / float(SCORE_RANGE))))
    scored = (own.mapInArrow(weighed, "doc_id BIGINT, n_words BIGINT, n_features BIGINT, weight BIGINT")
              .withColumn("score", F.col("weight") + noise))
    long_enough = F.coalesce(F.col("n_words") >= least_words, F.lit(False))
    placed = with_position(scored, [long_enough.desc(), F.col("score").desc(), F.col("doc_id"), F.col("n_features"), F.col("weight")],
                           "rank")
    drawn = own.where(long_enough).count() * percent // 100
    return placed.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, **options) -> DataFrame:
    """The drawn documents with all their columns; see ``score_documents``. Rows that share a drawn id all stay."""
    drawn = score_documents(docs, target, percent, **options).where("rank is not null").select(F.col("doc_id").alias("_drawn")).distinct()
    return docs.join(drawn, F.col("doc_id").eqNullSafe(F.col("_drawn")), "left_semi")
