"""Judging documents by their text and by the sites they come from.

A logistic classifier, fitted on labelled documents, gives the evidence of the
text's quality. Toxicity is judged apart from it, as a few words tell it and the
many ordinary ones would outweigh them: those that are much more frequent in
toxic documents than in others. Sites are a hierarchy of hosts and paths. The share of good documents of
each host and of each path is estimated by empirical Bayes: sparse paths lean
on their host, sparse hosts on the whole corpus, as strongly as the measured
spread between them suggests. A site's estimate shifts the odds of its
documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelink.llm.small_sides import broadcast_if_small
from tunelink.llm.words import give_back, hashed_documents, prepare_workers, text_bytes
from tunelink.session import materialize

WORD_SLOTS = 1 << 18
SHAPES, SHAPE_STEPS = 5, 32
SLOTS = WORD_SLOTS + SHAPES * (SHAPE_STEPS + 1)
TRAINING_ROWS = 10_000
LEAST_DOCUMENTS = 5  # in which a slot must be set for the classifier to learn its weight, and toxic ones that hold a toxic word
TOXIC_WORD = 3.0  # least log-ratio of a toxic word's frequencies in toxic and other documents
TOXIC_TEXT = 6.0  # sum of the log-ratios of its distinct toxic words above which a text is toxic: two words, or one strong one

_BYTE_KINDS = np.zeros((3, 256), dtype=np.int64)
_BYTE_KINDS[0, 65:91] = 1  # capitals
_BYTE_KINDS[1, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 1  # marks
_BYTE_KINDS[2, 48:58] = 1  # digits


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the slots that are set for each text: its distinct words, hashed, and steps of what it looks like.

    Shapes are the shares of capitals, marks and digits among its bytes, of
    distinct words, and of words that repeat the one before.
    """
    data, offsets = text_bytes(texts)
    for row, words, bounds in hashed_documents(texts, lower=True):
        for i in range(len(bounds) - 1):
            own = words[bounds[i]: bounds[i + 1]]
            distinct = np.unique(own)
            begin, end = offsets[row + i], offsets[row + i + 1]
            counts = np.bincount(data[begin:end], minlength=256)
            size, n = max(end - begin, 1), max(len(own), 1)
            shares = np.array([*(_BYTE_KINDS @ counts / size), len(distinct) / n, np.count_nonzero(own[1:] == own[:-1]) / n])
            steps = np.ceil(np.minimum(shares, 1) * SHAPE_STEPS).astype(np.int64)
            yield np.concatenate(((distinct % np.uint64(WORD_SLOTS)).astype(np.int64),
                                  WORD_SLOTS + np.arange(SHAPES) * (SHAPE_STEPS + 1) + steps))


def _sums(weights: np.ndarray, slots: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(weights[slots], starts)


def fit(features: list[np.ndarray], good: np.ndarray, steps: int = 120, rate: float = 0.3, penalty: float = 1e-3) -> np.ndarray:
    """Weights of a logistic model with a ridge penalty, the last one its constant; AdaGrad on all rows."""
    known = np.bincount(np.concatenate(features), minlength=SLOTS) >= LEAST_DOCUMENTS
    features = [f[known[f]] for f in features]
    slots = np.concatenate([np.append(f, SLOTS) for f in features])
    lengths = np.array([len(f) + 1 for f in features])
    starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    weights, squares = np.zeros(SLOTS + 1), np.full(SLOTS + 1, 1e-8)
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(_sums(weights, slots, starts), -30, 30))) - good
        gradient = np.bincount(slots, np.repeat(error, lengths), SLOTS + 1) / len(good) + penalty * weights
        squares += gradient ** 2
        weights -= rate * gradient / np.sqrt(squares)
    return weights


def plain_words(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the distinct words of each text without case and punctuation, as sorted 32-bit hashes."""
    for _, words, bounds in hashed_documents(texts, lower=True, marks=False):
        words = (words >> np.uint64(32)).astype(np.uint32)
        for i in range(len(bounds) - 1):
            yield np.unique(words[bounds[i]: bounds[i + 1]])


def toxic_words(words: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that tell toxic documents, sorted, and the log-ratio of each."""
    inside = [w for w, t in zip(words, toxic) if t]
    if not inside:
        return np.zeros(0, dtype=np.uint32), np.zeros(0)
    known, times = np.unique(np.concatenate(inside), return_counts=True)
    known, times = known[times >= LEAST_DOCUMENTS], times[times >= LEAST_DOCUMENTS]
    others = np.zeros(len(known))
    for w, t in zip(words, toxic):
        if not t:
            others += np.isin(known, w, assume_unique=True)
    ratio = np.log((times + 0.5) / (len(inside) + 1)) - np.log((others + 0.5) / (len(words) - len(inside) + 1))
    return known[ratio > TOXIC_WORD], ratio[ratio > TOXIC_WORD]


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Fit the quality classifier and find the toxic words, on at most ``rows`` labelled documents, chosen by a hash of their ids.

    Without labelled documents, every text is taken for good.
    """
    prepare_workers(docs.sparkSession)
    chosen = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg((F.min("quality") > 0).alias("good"), (F.coalesce(F.max("toxic"), F.lit(0)) > 0).alias("toxic"))
              .orderBy(F.xxhash64("doc_id")).limit(rows))
    slots = F.arrow_udf(lambda texts: pa.array([f.astype(np.int32).tobytes() for f in text_features(texts)], type=pa.binary()), "binary")
    words = F.arrow_udf(lambda texts: pa.array([w.tobytes() for w in plain_words(texts)], type=pa.binary()), "binary")
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by ``rows``
              .select(slots("text").alias("slots"), words("text").alias("words"), "good", "toxic").collect())
    if not sample:
        return np.append(np.zeros(SLOTS), 10.0), toxic_words([], np.zeros(0))
    weights = fit([np.frombuffer(r["slots"], dtype=np.int32) for r in sample], np.array([float(r["good"]) for r in sample]))
    return weights, toxic_words([np.frombuffer(r["words"], dtype=np.uint32) for r in sample], np.array([r["toxic"] for r in sample]))


def text_evidence(weights: np.ndarray):
    """A function that gives the classifier's log-odds that a text is good."""
    weights = weights.astype(np.float32)

    def evidence(texts: pa.Array) -> pa.Array:
        found = pa.array([float(weights[f].sum() + weights[-1]) for f in text_features(texts)], type=pa.float64())
        give_back()
        return found

    return F.arrow_udf(evidence, "double")


def is_toxic(known: np.ndarray, ratios: np.ndarray):
    """A function that tells whether a text is toxic, by the words and log-ratios of ``toxic_words``.

    It is declared nondeterministic, which it isn't, so that Spark doesn't move a
    filter on it below the other columns: each task would then keep a second
    Python worker, and send it all texts again.
    """
    def toxic(texts: pa.Array) -> pa.Array:
        found = pa.array([float(ratios[np.isin(known, w, assume_unique=True)].sum()) > TOXIC_TEXT for w in plain_words(texts)], type=pa.bool_())
        give_back()
        return found

    return F.arrow_udf(toxic, "boolean").asNondeterministic() if len(known) else lambda text: F.lit(False)


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def _prior_strength(groups: DataFrame, overall: str) -> float:
    """How many documents the share ``overall`` weighs in each group's estimate, from the spread between groups.

    The spread that sampling alone explains is subtracted; what is left is
    matched with that of a beta distribution.
    """
    middle = F.col(overall) * (1 - F.col(overall))
    spread, noise, level = groups.agg(F.sum(F.col("n") * (F.col("good") / F.col("n") - F.col(overall)) ** 2) / F.sum("n"),
                                      F.sum(middle) / F.sum("n"), F.sum(F.col("n") * middle) / F.sum("n")).first()
    if spread is None or spread - noise <= 0:
        return 1e6
    return min(max(level / (spread - noise) - 1, 1.0), 1e6)


def site_shares(scored: DataFrame) -> DataFrame:
    """Shift in log-odds of every ``host`` and ``path``, from the ``good`` probabilities of all their documents."""
    paths = materialize(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("good").alias("good")))
    total = paths.agg(F.sum("good") / F.sum("n")).first()[0]
    corpus = min(max(total if total is not None else 0.5, 1e-6), 1 - 1e-6)
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).withColumn("corpus", F.lit(corpus))
    strength = _prior_strength(hosts, "corpus")
    hosts = hosts.select(F.col("host").alias("_host"), ((F.col("good") + strength * corpus) / (F.col("n") + strength)).alias("host_share"))
    placed = materialize(paths.join(hosts, F.col("host").eqNullSafe(F.col("_host"))).drop("_host"))
    strength = _prior_strength(placed, "host_share")
    share = (F.col("good") + strength * F.col("host_share")) / (F.col("n") + strength)
    return materialize(placed.select(F.col("host").alias("_host"), F.col("path").alias("_path"), share.alias("site_share"),
                                     (_log_odds(share) - math.log(corpus / (1 - corpus))).alias("shift")))


def judge_documents(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang",
                    training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Add ``text_score``, ``site_share``, ``score`` and ``kept`` to every document.

    ``text_score`` is the text's log-odds of being good, ``site_share`` the
    estimated share of good documents at its site, given by the columns
    ``host`` and ``path`` (null is a site like any other), ``score`` the
    probability from both; documents of at least one half are ``kept`` unless
    they are toxic. Needs
    ``doc_id`` and ``text``; a null text counts as empty. Columns of these four
    names are replaced, others stay. ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``.
    """
    weights, toxic = train(docs, labels, training_rows)
    evidence = text_evidence(weights)
    docs = docs.drop("text_score", "site_share", "score", "kept")
    scored = docs.select(F.col(host).alias("host"), F.col(path).alias("path"), evidence("text").alias("e"))
    limited = F.greatest(F.least(F.col("e"), F.lit(15.0)), F.lit(-15.0))
    sites = broadcast_if_small(site_shares(scored.select("host", "path", (1 / (1 + F.exp(-limited))).alias("good")))).withColumnsRenamed(
        {"shift": "_shift", "site_share": "_site_share"})
    judged = docs.select("*", evidence("text").alias("text_score"), is_toxic(*toxic)("text").alias("_toxic")).join(
        sites, F.col(host).eqNullSafe(F.col("_host")) & F.col(path).eqNullSafe(F.col("_path")))
    odds = F.col("text_score") + F.col("_shift")
    return judged.select(*docs.columns, "text_score", F.col("_site_share").alias("site_share"), (1 / (1 + F.exp(-odds))).alias("score"), ((odds >= 0) & ~F.col("_toxic")).alias("kept"))
