"""The fit over a grid of blocks against the fit with small item factors."""

import numpy as np
import pytest
from shelfrank.operators.blocks import ItemAxisTooLarge
from shelfrank.plans import modeling


@pytest.fixture(scope="module")
def matrix():
    """Made-up ratings of 30 items by 24 users, in five groups of taste."""
    rng = np.random.default_rng(9)
    taste = rng.random((30, 5)) * (rng.random((30, 5)) < 0.5) @ rng.random((5, 24)) * 4
    return np.round(taste + rng.random((30, 24))) * (rng.random((30, 24)) < 0.7)


def factors(items, users):
    w = {r["item"]: r["w"] for r in items.collect()}
    h = {r["user_id"]: r["h"] for r in users.collect()}
    return np.array([w[k] for k in sorted(w)]), np.array([h[k] for k in sorted(h)]).T


def test_book_fit_over_the_item_budget(spark, small_dir, monkeypatch):
    settings = {"rank": 2, "max_iter": 3}
    want = modeling._fit_rows(spark, small_dir, "book", "nndsvd", **settings)

    def too_large(*_, **__):
        raise ItemAxisTooLarge("no room")

    monkeypatch.setattr(modeling, "shared_fit", too_large)
    found = modeling._fit_rows(spark, small_dir, "book", "nndsvd", **settings)
    key = ["side", "id", "k"]
    both = want.join(found.withColumnRenamed("value", "other"), key, "full")
    assert both.count() == want.count() > 0
    assert both.where("coalesce(abs(value - other) > 1e-5, true)").count() == 0
