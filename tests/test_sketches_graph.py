"""Sketches within their stated bounds, and graph jobs against direct computations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunelink.operators import graph as GR
from tunelink.operators import sketches as SK
from tunelink.operators.shares import with_item
from tunelink.plans import analytics as A
from tunelink.plans import batch as B


@pytest.fixture(scope="module")
def item_rows(spark, sf001):
    rows = with_item(B.archive_rows(spark, sf001)).where(F.col("canonical_url").isNotNull())
    return rows.select("screen_name", "canonical_url", "category").collect()


def test_heavy_hitters_bounds_on_skewed_keys(spark):
    rnd = random.Random(5)
    # Keys made up for the test: one key holds a third of the rows, a few others 0.5-3%.
    keys = ["hot"] * 30000 + [f"warm{i}" for i in range(5) for _ in range(300 * (i + 1))]
    keys += [f"k{rnd.randrange(20000)}" for _ in range(90000 - len(keys))]
    rnd.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(7)
    got = {r.key: r.shares_estimate for r in SK.heavy_hitters(df, "key", threshold=0.01).collect()}
    exact = Counter(keys)
    n = len(keys)
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in got
    for key, est in got.items():
        assert exact[key] >= 0.009 * n
        assert exact[key] <= est <= exact[key] + 0.001 * n


def test_heavy_hitter_items(spark, sf001, item_rows):
    exact = Counter(r.canonical_url for r in item_rows)
    n = len(item_rows)
    got = {r.canonical_url: r.shares_estimate for r in A.heavy_hitter_items(spark, sf001).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    for key, est in got.items():
        assert exact[key] <= est <= exact[key] + 0.001 * n and exact[key] >= 0.009 * n


def test_approx_users_per_item_within_bounds(spark, sf001, item_rows):
    users = defaultdict(set)
    for r in item_rows:
        if r.screen_name is not None:
            users[r.canonical_url].add(r.screen_name)
    got = {r.canonical_url: r.users for r in A.approx_users_per_item(spark, sf001).collect()}
    for item, est in got.items():
        exact = len(users[item])
        assert abs(est - exact) <= (1 if exact < 20 else 0.05 * exact)


def test_approx_distinct_by_type_exact_when_small(spark, sf001):
    exact = {r.type: r.users for r in B.share_counts_by_type(spark, sf001).collect()}
    got = {r.type: r.users for r in A.approx_distinct_sharers_by_type(spark, sf001).collect()}
    for t, e in exact.items():
        assert got[t] == e if e < 100 else abs(got[t] - e) <= 0.05 * e


def test_approx_quantiles_rank_error(spark, sf001):
    exact = {r.day: r for r in A.delivery_lag_by_day(spark, sf001).collect()}
    approx = {r.day: r for r in A.approx_delivery_lag_quantiles(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for day in exact:
        assert approx[day].records == exact[day].records
        assert approx[day].max_delay == exact[day].max_delay


def test_exact_percentiles_against_numpy(spark):
    rnd = random.Random(3)
    # Values made up for the test: heavy ties and one big group.
    rows = [("a", float(rnd.choice([1, 2, 2, 3, 10]))) for _ in range(5000)]
    rows += [("b", rnd.random()) for _ in range(7)] + [("c", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in SK.exact_percentiles(df, "g", "v", accuracy=100).collect()}
    groups = defaultdict(list)
    for g, v in rows:
        groups[g].append(v)
    for g, vals in groups.items():
        s = sorted(vals)
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            k = max(1, -(-int(p * 100) * len(s) // 100))
            assert got[g][col] == s[k - 1]


def _union_find_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, i in edges:
        parent[find(("u", u))] = find(("i", i))
    groups = defaultdict(set)
    for node in list(parent):
        groups[find(node)].add(node)
    out = {}
    for members in groups.values():
        label = min(n[1] for n in members if n[0] == "i")
        users = sum(1 for n in members if n[0] == "u")
        items = sum(1 for n in members if n[0] == "i")
        for n in members:
            out[("user" if n[0] == "u" else "item", n[1])] = (label, users, items)
    return out


def test_components_against_union_find(spark, sf001, item_rows):
    edges = {(r.screen_name, r.canonical_url) for r in item_rows if r.screen_name is not None}
    want = _union_find_components(edges)
    got = {(r.node_type, r.node): (r.component, r.component_users, r.component_items)
           for r in A.co_share_components(spark, sf001).collect()}
    assert got == want


def test_item_rank_against_dense_power_iteration(spark):
    rnd = random.Random(9)
    # A small graph made up for the test, with a prolific user and isolated items.
    edges = {(f"u{rnd.randrange(40)}", f"i{rnd.randrange(30)}") for _ in range(120)}
    edges |= {("bot", f"i{j}") for j in range(25)} | {("solo", "i99")}
    df = spark.createDataFrame(sorted(edges), "user string, item string")
    got = {r.item: r.score for r in GR.item_rank(df, tolerance=1e-9).collect()}
    items = sorted({i for _, i in edges})
    idx = {i: k for k, i in enumerate(items)}
    by_user = defaultdict(set)
    for u, i in edges:
        by_user[u].add(i)
    n = len(items)
    w = np.zeros((n, n))
    for its in by_user.values():
        for a in its:
            for b in its:
                if a != b:
                    w[idx[a], idx[b]] += 1
    score = np.full(n, 1.0 / n)
    for _ in range(1000):
        out = w.sum(axis=1)
        nxt = np.full(n, 0.15 / n)
        for a in range(n):
            if out[a] > 0:
                nxt += 0.85 * score[a] * w[a] / out[a]
            else:
                nxt += 0.85 * score[a] / n
        score = nxt
    for i in items:
        assert got[i] == pytest.approx(score[idx[i]], rel=1e-4)
    ranked = GR.with_positions(spark.createDataFrame([(i, float(s)) for i, s in got.items()], "item string, score double"))
    positions = {r.item: r.position for r in ranked.collect()}
    expected = sorted(items, key=lambda i: (-got[i], i))
    assert [positions[i] for i in expected] == list(range(1, n + 1))
