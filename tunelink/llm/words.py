"""Hashing the words of whole Arrow batches at once.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. A batch's text is hashed as one byte array, so the
cost per word stays at a few nanoseconds per byte instead of one Python call.
Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tunelink.session import ship_package

BREAKS = b" \t\n\v\f\r"
GROUP_BYTES = 1 << 20  # documents hashed together; a longer document makes a group of its own

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_WORD_BYTE = np.ones(256, dtype=bool)
_WORD_BYTE[list(BREAKS)] = False
_LETTER_BYTE = np.ones(256, dtype=bool)  # letters and digits, and all parts of characters beyond ASCII
_LETTER_BYTE[[*range(48), *range(58, 65), *range(91, 97), *range(123, 128)]] = False
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}
_trim = getattr(ctypes.pythonapi, "malloc_trim", None)  # not every C library has it


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER_VALUE = _BYTE_VALUE.copy()
_LOWER_VALUE[65:91] = _BYTE_VALUE[97:123]


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept between calls."""
    kept = _powers.get(base)
    if kept is None or len(kept) < n:
        steps = np.full(max(n, GROUP_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        kept = np.multiply.accumulate(steps)
        if n <= GROUP_BYTES + 1:
            _powers[base] = kept
    return kept[:n]


def _hash_words(data: np.ndarray, bounds: np.ndarray, lower: bool, marks: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of ``data``; ``bounds`` are the byte positions where documents begin and end."""
    inside = (_WORD_BYTE if marks else _LETTER_BYTE)[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER_VALUE if lower else _BYTE_VALUE)[data] * _power(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(data) + 1)[starts])
    return hashes, np.searchsorted(starts, bounds)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of UTF-8 bytes, and where each begins, with the end of the last; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, values = texts.buffers()
    if not len(texts) or values is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    return np.frombuffer(values, dtype=np.uint8), offsets


def prepare_workers(spark: SparkSession) -> None:
    """Make this package known to Python workers, and have texts sent to them in small batches unless the session says how.

    Batches of Spark's usual size take hundreds of megabytes of each executor, as both sides hold several copies.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "8m")


def give_back() -> None:
    """Return freed memory that Arrow and the C library keep for reuse: idle Python workers would hold it."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass ``batches`` on, and give back after each what it took."""
    for batch in batches:
        yield batch
        del batch
        give_back()


def hashed_documents(texts: pa.Array, lower: bool = False, marks: bool = True) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, word hashes, word bounds) for groups of consecutive rows of ``texts``.

    Row ``first + i`` of a group has the words ``hashes[bounds[i]:bounds[i + 1]]``;
    a null text has none. Without ``marks``, ASCII punctuation parts words as spaces do.
    """
    data, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        after = max(row + 1, int(np.searchsorted(offsets, offsets[row] + GROUP_BYTES, side="right")) - 1)
        hashes, bounds = _hash_words(data[offsets[row]: offsets[after]], offsets[row: after + 1] - offsets[row], lower, marks)
        yield row, hashes, bounds
        row = after


def runs(hashes: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``length`` consecutive words within one document.

    Returns the runs' hashes, in order, and the bounds of each document's runs.
    """
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    run_bounds = np.concatenate(([0], np.cumsum(counts)))
    if not run_bounds[-1]:
        return np.zeros(0, dtype=np.uint64), run_bounds
    total = np.zeros(len(hashes) - length + 1, dtype=np.uint64)
    for step in range(length):
        total = total * np.uint64(_BASE) + hashes[step: step + len(total)]
    position = np.arange(run_bounds[-1]) + np.repeat(bounds[:-1] - run_bounds[:-1], counts)
    return mix(total[position]), run_bounds
