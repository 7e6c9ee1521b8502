"""Corrections of stored shares and related items, against plain-Python versions and on small invented tables."""

import random
from collections import Counter, defaultdict
from datetime import datetime, time, timedelta

import pytest

from tests import python_model as RM
from tunelink.operators.related import related_items
from tunelink.plans import analytics as A
from tunelink.plans import batch as B
from tunelink.plans import history as H
from tunelink.operators.shares import with_item
from tunelink.schemas import SHARE_COLUMNS

COMPARED = ("status", "reason", *SHARE_COLUMNS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_share_corrections(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    pages, now, want = RM.read(data_dir, "link_pages"), RM.enriched_feed(data_dir), {}
    by_day = {}
    for key, row in now.items():
        end = row["received_at"] and datetime.combine(row["received_at"].date() + timedelta(days=1), time())
        if end not in by_day:
            known = [p for p in pages if end and p["fetched_at"] and p["fetched_at"].replace(tzinfo=None) < end]
            by_day[end] = {u: RM.page_metadata(p["html"]) for u, p in RM.latest_pages(known).items()}
        before = RM.enrich(RM.as_object(row["value"]), by_day[end])
        if any(before[c] != row[c] for c in COMPARED):
            want[key] = (before["status"], before["type"], *(row[c] for c in COMPARED))
    corrections, tables = H.correct_stored_shares(spark, data_dir)
    found = corrections.collect()
    assert want and len(found) == len(want) and {tuple(r)[:2]: tuple(r)[2:] for r in found} == want
    columns = ["category", *SHARE_COLUMNS]
    assert Counter(map(tuple, tables.select(*columns).collect())) == Counter(tuple(r[c] for c in columns) for r in RM.category_rows(now))


def exact_scores(pairs):
    """Every item's related items with their scores, from (user, item) pairs."""
    items, users = defaultdict(set), defaultdict(set)
    for user, item in pairs:
        if user is not None and item is not None:
            items[user].add(item)
            users[item].add(user)
    scores = defaultdict(Counter)
    for item, own in users.items():
        for user in own:
            for other in items[user] - {item}:
                scores[item][other] += 1 / (len(items[user]) - 1) / len(own)
    return scores


def check_related(found, scores, per_item=10):
    """Every listed score is exact and no list is too short; returns the share of lists that reach 90 % of the best sum."""
    lists = defaultdict(dict)
    for item, other, score in found:
        assert other not in lists[item] and score == pytest.approx(scores[item][other], rel=1e-9)
        lists[item][other] = score
    assert {i: len(x) for i, x in lists.items()} == {i: min(per_item, len(x)) for i, x in scores.items() if x}
    good = [sum(lists[i].values()) >= 0.9 * sum(n for _, n in scores[i].most_common(per_item)) for i in lists]
    return sum(good) / max(len(good), 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_related_items_of_the_feed(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    rows = with_item(B.archive_rows(spark, data_dir)).select("screen_name", "canonical_url").collect()
    assert check_related(A.related_items(spark, data_dir).collect(), exact_scores(rows)) == 1


def test_related_items_of_busy_accounts(spark):
    """Accounts with many more items than are paired at once: scores stay exact, and nearly all lists good."""
    pick = random.Random(5)
    pairs = [(f"u{u}", f"i{int(300 * pick.random() ** 2):03}") for u in range(300) for _ in range(400 if u < 3 else 6)]
    pairs += [(None, "i001"), ("u1", None), ("alone", "single")] + pairs[:50]
    rows = spark.createDataFrame(pairs, "screen_name string, canonical_url string")
    assert check_related(related_items(rows, partners=40, candidates=25).collect(), exact_scores(pairs)) >= 0.95
    assert not related_items(rows.limit(0)).collect()
