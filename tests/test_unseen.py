"""The best unseen items per user equal those of a full comparison, however the blocks are cut."""

import numpy as np
import pytest

from tunelink.operators import unseen as U


@pytest.mark.parametrize("small_blocks", [False, True])
def test_best_unseen_items_equal_a_full_comparison(spark, monkeypatch, small_blocks):
    if small_blocks:
        monkeypatch.setattr(U, "USERS_IN_BLOCK", 40)
        monkeypatch.setattr(U, "ITEMS_IN_BLOCK", 1500)
    # Factors made up for the test: items of very different lengths, many with equal factors, and one user who saw nearly all.
    rnd = np.random.default_rng(3)
    users = rnd.normal(size=(130, 4)).round(1).astype(np.float32)
    items = (rnd.normal(size=(5000, 4)).round(1) * rnd.choice([0.125, 1, 2], size=(5000, 1))).astype(np.float32)
    items[2000:2500] = items[2000]
    seen = {(u, int(i)) for u in range(130) for i in rnd.integers(0, 5000, 40)} | {(7, i) for i in range(5000) if i % 1000}
    factors = [spark.createDataFrame([(k, row.tolist()) for k, row in enumerate(m)], "id int, features array<float>") for m in (users, items)]
    found = U.best_unseen(*factors, spark.createDataFrame(sorted(seen), "user_id int, item_id int"), 6).collect()
    scores = np.zeros((130, 5000), np.float32)
    for k in range(4):
        scores += users[:, k, None] * items[:, k]
    for u in range(130):
        got = sorted((-r.score, r.item_id) for r in found if r.user_id == u)
        assert got[:6] == sorted((-float(scores[u, i]), i) for i in range(5000) if (u, i) not in seen)[:6]
        assert len(got) <= 6 * (4 if small_blocks else 1)
