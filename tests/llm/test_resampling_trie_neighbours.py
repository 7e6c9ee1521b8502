"""Resampling, the conversation trie and neighbour search against direct computations on small invented tables."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunelink.llm.neighbours import nearest_neighbours
from tunelink.llm.prefix_trie import conversation_trie
from tunelink.llm.resampling import resample, score_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _runs(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i: i + n]).encode() for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_scores_equal_a_direct_count(spark, longest):
    draw = random.Random(3)
    words = ["ab", "Ab", "çé", "x1", "don't", "\x00", "--", "🎵", "ß"]
    texts = [" ".join(draw.choices(words, k=draw.randint(0, 60))) for _ in range(80)] + [None, "", "same", "same", "a_b " * 30_000]
    docs = [(i, t, 5.0, "w") for i, t in enumerate(texts)]
    target = [("çé x1 x1 🎵 ab",), (None,), ("x1",)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, score double, weight string").repartition(4)
    wanted = spark.createDataFrame(target, "text string")
    found = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in score_documents(frame, wanted, 30, 10, longest, 97).collect()}

    runs = {i: _runs(t, longest) for i, t, *_ in docs}
    s = Counter(zlib.crc32(x) % 97 for _, own in runs.values() for x in own)
    t = Counter(zlib.crc32(x) % 97 for text, in target for x in _runs(text, longest)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 97) / ((s[b] + 1) * (t.total() + 97)))) for b in range(97)]
    weight = {i: sum(gain[zlib.crc32(x) % 97] for x in own) for i, (_, own) in runs.items()}
    noise = {i: (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32 for i in runs}
    score = {i: w + math.floor(-1000 * math.log(-math.log(noise[i]))) for i, w in weight.items()}
    long = sorted((i for i in runs if runs[i][0] >= 10), key=lambda i: (-score[i], i))
    rank = {i: n for n, i in enumerate(long[: len(long) * 30 // 100], 1)}
    assert found == {i: (len(runs[i][1]), weight[i], score[i], rank.get(i)) for i in runs}

    drawn = resample(frame, wanted, 30, least_words=10, longest=longest, buckets=97)
    assert drawn.columns == frame.columns
    assert {tuple(r) for r in drawn.collect()} == {docs[i] for i in rank}


def test_scores_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, None)], "doc_id long, text string")
    nothing = docs.where("false")
    assert score_documents(nothing, docs).count() == 0
    rows = score_documents(docs, nothing, percent=100, least_words=1).collect()
    assert len(rows) == 4 and sorted(r["rank"] or 0 for r in rows) == [0, 1, 2, 3]


def _trie(conversations):
    """Rows of the trie of {id: tuple of (role, text)}, by listing every beginning."""
    members, children = {}, {}
    for number, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(number)
    for start in members:
        if start:
            children.setdefault(start[:-1], []).append(start)

    def below(start):
        return [start, *(x for child in children.get(start, []) for x in below(child))]

    rows = []
    for start, own in members.items():
        under = below(start)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(start))
        rows.append((min(own), len(start), min(members[start[:-1]]) if start else None, len(own), len(children.get(start, [])),
                     sum(x not in children for x in under), sum((len(members[x]) - 1) * len(x[-1][1]) for x in under if x),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_trie_equals_all_beginnings(spark):
    # Made-up chat turns, few enough that many conversations begin alike, end inside others, or are copies.
    draw = random.Random(5)
    turn = [("user", "hi"), ("assistant", "hello ç"), ("user", ""), ("", "x" * 40)]
    conversations = {i * 400: tuple(draw.choices(turn, k=draw.randint(1, 9))) for i in range(150)}
    conversations |= {100_000 + i: tuple(turn[:2] * 20)[:i] for i in range(1, 41)}  # each one the beginning of the next
    conversations |= {200_000 + i: (turn[3], turn[0]) for i in range(2500)} | {7: (), 8: ()}
    rows = [(c, n if n else None, role or None, text or None, "k") for c, own in conversations.items() for n, (role, text) in enumerate(own)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted((tuple(r) for r in conversation_trie(frame, ids).collect()), key=str) == _trie(conversations)


def test_trie_of_odd_tables(spark):
    frame = spark.createDataFrame([(None, 1, "user", "a"), (3, 1, "user", "b"), (3, 1, "user", "b")],
                                  "conv_id long, turn long, role string, text string")
    assert conversation_trie(frame.where("false")).count() == 0
    assert sorted((tuple(r) for r in conversation_trie(frame).collect()), key=str) == _trie({3: (("user", "b"), ("user", "b"))})


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(20, 16))
    near = centres[draw.integers(0, 20, 4000)] + draw.normal(size=(4000, 16)) * 0.7
    return np.round(np.concatenate([near, np.repeat(near[:1], 1500, axis=0)]), 3)  # a large group of copies


def test_neighbours_against_all_distances(spark, vectors):
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 5, [float("inf")] * 16]
    rows = [(i, v, 1.5) for i, v in enumerate([*vectors.tolist(), *odd])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score double").repartition(4)
    found = {}
    for r in nearest_neighbours(frame, F.col("vec_id") % 100 == 0).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(found) == set(range(0, len(vectors), 100))
    hits = 0
    for query, own in found.items():
        apart = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        best = [int(i) for i in np.lexsort((np.arange(len(vectors)), apart)) if i != query][:10]
        own.sort()
        assert [r for r, *_ in own] == list(range(1, 11)) and own == sorted(own, key=lambda x: (x[2], x[1]))
        assert all(math.isclose(score, apart[i], abs_tol=1e-12) for _, i, score in own)
        hits += len({i for _, i, _ in own} & set(best))
    assert hits >= 0.9 * 10 * len(found)


def test_neighbours_of_small_tables(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 2.0]), (2, [0.0, 2.0]), (None, [1.0, 1.0])], "vec_id long, embedding array<double>")
    ask = F.col("vec_id") == 0
    assert nearest_neighbours(frame.where("false"), ask).count() == 0
    assert [r.vec_id for r in nearest_neighbours(frame.where("vec_id is not null"), ask).orderBy("rank").collect()] == [1, 2]
    assert nearest_neighbours(frame, F.col("vec_id") == 9).count() == 0
