"""Order MinHash fingerprints: near for texts that a few edits turn into each other.

A text is the sequence of its k-mers, runs of ``K`` words. Repeated k-mers are
told apart by their occurrence number. From all of them, each hash function
selects the two with the smallest hashes and hashes them as a tuple in the order
they have in the text. Moving a passage changes the order and thus the tuples,
which plain MinHash would not notice.

The functions share one hash and count from points of their own on the circle of
its values, so a function's smallest are those that follow its point. All are
found in one sorted list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K = 3
PLACE_BITS = 31  # low bits of a hash that hold a place in the text, which no array can exceed
FUNCTIONS = 16
POINTS = [(i + 1) * 0x9E3779B97F4A7C15 % (1 << 64) - (1 << 63) for i in range(FUNCTIONS)]  # spread evenly
JUMPS = [1 << i for i in reversed(range(PLACE_BITS))]

# Words end at spaces, and before every character of scripts that put none between words.
WORD_END = r" |(?=[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"


def add_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of column ``text`` as ``name``, an array of ``FUNCTIONS`` 32-bit hashes.

    Null and empty texts share one fingerprint, and so do all rows of one text.
    Each step is a projection of its own, so that nothing is computed again
    inside the next one.
    """
    others = rows.columns

    def step(frame: DataFrame, kmers: Column) -> DataFrame:
        return frame.select(*others, kmers.alias("_kmers"))

    rows = step(rows, F.transform(F.split(F.coalesce(text, F.lit("")), WORD_END), lambda word: F.xxhash64(word)))
    words = F.col("_kmers")
    # The hash in the high bits and the place in the low ones: sorting brings the occurrences of a k-mer together, in order.
    rows = step(rows, F.sort_array(F.transform(words, lambda x, i: _with_place(F.xxhash64(x, *(F.get(words, i + j) for j in range(1, K))), i))))
    rows = step(rows, F.sort_array(_numbered(F.col("_kmers"))))
    chosen = F.transform(F.lit(POINTS), lambda point: _tuple_after(F.col("_kmers"), point))
    return rows.select(*others, chosen.alias(name))


def _with_place(value: Column, place: Column) -> Column:
    return F.shiftleft(value, PLACE_BITS).bitwiseOR(place.cast("bigint"))


def _place(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))


def _numbered(kmers: Column) -> Column:
    """Hash the occurrence number into every occurrence of a k-mer but the first; ``kmers`` are sorted."""
    def same(i: Column, j: Column) -> Column:
        return F.shiftright(F.get(kmers, i), PLACE_BITS) == F.shiftright(F.get(kmers, j), PLACE_BITS)

    def occurrence(x: Column, i: Column) -> Column:  # the first one is the first element not below the hash with place 0
        return (i - _count_below(kmers, x.bitwiseAND(F.lit(-1 << PLACE_BITS)))).cast("bigint")

    return F.transform(kmers, lambda x, i: F.when((i == 0) | ~same(i, i - 1), x).otherwise(
        _with_place(F.xxhash64(F.shiftright(x, PLACE_BITS), occurrence(x, i)), _place(x))))


def _count_below(numbers: Column, limit: Column) -> Column:
    """How many of the sorted ``numbers`` are below ``limit``, by binary search."""
    return F.aggregate(F.lit(JUMPS), F.lit(0), lambda n, jump: F.when(F.get(numbers, n + jump - 1) < limit, n + jump).otherwise(n))


def _tuple_after(kmers: Column, point: Column) -> Column:
    """The hash of the two k-mers that follow ``point`` on the circle, in the order of the text."""
    pair = F.transform(F.array(_count_below(kmers, point)), lambda n: F.struct(
        F.get(kmers, n % F.size(kmers)).alias("a"), F.get(kmers, (n + 1) % F.size(kmers)).alias("b")))

    def joined(p: Column) -> Column:
        a, b = (F.shiftright(p[x], PLACE_BITS) for x in "ab")
        return F.when(_place(p["a"]) <= _place(p["b"]), F.xxhash64(a, b)).otherwise(F.xxhash64(b, a)).bitwiseAND(F.lit((1 << 32) - 1))

    return F.get(F.transform(pair, joined), F.lit(0))


def likeness(a: str, b: str) -> Column:
    """The part of the hash functions on which two fingerprints agree, from 0 to 1."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / float(FUNCTIONS)


def as_text(fingerprint: str) -> Column:
    """A fingerprint as hexadecimal digits, eight for each hash function."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 8, "0")), "")
