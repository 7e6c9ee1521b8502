"""Removing passages that repeat across documents, wherever they begin.

A passage counts as repeated from ``WINDOW`` words on. Shorter anchors are
hashed only at word positions that a difference cover selects modulo its
period: any two positions have a common shift, smaller than the period, that
brings both to selected positions, so two equal windows always share an anchor
however they are aligned. Only windows around anchors that occur in several
documents are then hashed in full and traced to their first document.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelink.llm.words import hashed_documents, prepare_workers, released, runs

WINDOW = 13
PERIOD, COVER = 7, (0, 1, 3)  # every difference modulo 7 is one between two of these
ANCHOR = WINDOW - PERIOD + 1
WORD = re.compile(rb"[^\x20\x09-\x0D]+")

_SELECTED = np.isin(np.arange(PERIOD), COVER)


# A place is a position among a document's words, below the document's version.
RUN_SCHEMA = "doc_id BIGINT, place BIGINT, hash BIGINT"


def _rows(batch: pa.RecordBatch, row: int, keep: np.ndarray, hashes: np.ndarray, edges: np.ndarray) -> pa.RecordBatch:
    """A row for each run of words that ``keep`` marks, with its document and its place there."""
    at = np.flatnonzero(keep)
    doc = np.searchsorted(edges, at, side="right") - 1
    versions = batch["version"].to_numpy()[row + doc].astype(np.int64)
    return pa.record_batch([batch["doc_id"].take(pa.array(row + doc)), pa.array((versions << 32) + at - edges[doc]),
                            pa.array(hashes[at].astype(np.int64))], names=["doc_id", "place", "hash"])


def _anchor_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in released(batches):
        for row, words, bounds in hashed_documents(batch["text"]):
            anchors, edges = runs(words, bounds, ANCHOR)
            counts = np.diff(edges)
            position = np.arange(len(anchors)) - np.repeat(edges[:-1], counts)
            long_enough = np.repeat(np.diff(bounds) >= WINDOW, counts)
            yield _rows(batch, row, _SELECTED[position % PERIOD] & long_enough, anchors, edges)


def _near(marks: np.ndarray, before: int) -> np.ndarray:
    """Mark every place that has a mark on it or among the ``before`` places after it."""
    upto = np.concatenate(([0], np.cumsum(marks)))
    return upto[np.minimum(np.arange(len(marks)) + before + 1, len(marks))] > upto[:-1]


def _marks(positions: pa.Array, edges: np.ndarray, row: int) -> np.ndarray:
    """The positions listed for each document, as marks on a line of all documents' words."""
    marks = np.zeros(edges[-1], dtype=bool)
    for i in range(len(edges) - 1):
        if positions[row + i].is_valid:
            marks[edges[i] + positions[row + i].values.to_numpy()] = True
    return marks


def _window_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in released(batches):
        for row, words, bounds in hashed_documents(batch["text"]):
            anchored = _near(_marks(batch["positions"], bounds, row), PERIOD - 1)
            windows, edges = runs(words, bounds, WINDOW)
            place = np.arange(len(windows)) + np.repeat(bounds[:-1] - edges[:-1], np.diff(edges))
            yield _rows(batch, row, anchored[place], windows, edges)


def _kept_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in released(batches):
        kept_texts, totals, removed = [], [], []
        for text, copy, positions in zip(*(batch[c].to_pylist() for c in ("text", "copy", "positions"))):
            words = WORD.findall(text.encode()) if text else []
            gone = np.full(len(words), bool(copy) and len(words) >= WINDOW)
            for position in positions or ():
                gone[position: position + WINDOW] = True
            kept_texts.append(b" ".join(w for w, g in zip(words, gone.tolist()) if not g).decode())
            totals.append(len(words))
            removed.append(int(gone.sum()))
        yield pa.record_batch([batch["doc_id"], pa.array(totals, type=pa.int64()), pa.array(removed, type=pa.int64()),
                               pa.array(kept_texts, type=pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` for every document.

    A word is removed if one of the windows of ``WINDOW`` words that hold it
    also begins in a document with a smaller ``doc_id``, as the texts came in.
    Kept words are joined by one space. Words are compared as they are written.
    Needs ``doc_id`` and ``text``; other columns are ignored. A null text has no
    words. Repeated rows of one id don't remove each other's words, and rows
    without an id neither lose words nor cause others to.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.hash("text").alias("version"))  # tells rows apart that share an id
    document = ["doc_id", "version"]
    named = docs.where("doc_id is not null")
    # Whole copies of an earlier document lose all their windows, so they need no search.
    texts = named.where("text is not null").select(*document, F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    copies = (texts.join(texts.groupBy("a", "b").agg(F.min("doc_id").alias("first")), ["a", "b"])
              .where("doc_id > first").select(*document).distinct().withColumn("copy", F.lit(True)))
    known = named.repartition(*document).join(copies, document, "left")  # one shuffle of the texts serves all steps

    anchors = known.where("copy is null").select(*document, "text").mapInArrow(_anchor_batches, RUN_SCHEMA)
    same = Window.partitionBy("hash")
    version = F.shiftright("place", 32).cast("int").alias("version")
    positions = F.collect_list(F.col("place").bitwiseAND(F.lit((1 << 32) - 1)).cast("int")).alias("positions")
    around = (anchors.withColumn("first", F.min("doc_id").over(same)).withColumn("last", F.max("doc_id").over(same))
              .where("first < last").groupBy("doc_id", version).agg(positions))
    windows = (known.where("copy is null").select(*document, "text").join(around, document)
               .mapInArrow(_window_batches, RUN_SCHEMA))
    repeated = (windows.withColumn("first", F.min("doc_id").over(same)).where("first < doc_id")
                .groupBy("doc_id", version).agg(positions))
    cleaned = known.join(repeated, document, "left").select("doc_id", "text", "copy", "positions")
    unnamed = (docs.where("doc_id is null")
               .select("doc_id", "text", F.lit(None).cast("boolean").alias("copy"), F.lit(None).cast("array<int>").alias("positions")))
    return cleaned.union(unnamed).mapInArrow(_kept_batches, "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, kept_text STRING")
