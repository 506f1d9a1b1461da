"""Factorization checked against the papers' updates computed densely with NumPy."""

import math
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import dense, numpy_fit
from shelfrank.functions.ratings import seeded_uniform_py
from shelfrank.operators import factorization as fz
from shelfrank.operators import blocks, svd
from shelfrank.operators.blocks import ItemAxis, block_count, item_axis, user_blocks
from shelfrank.operators.svd import leading_triplets


def cells_frame(spark, V, items=None, users=None):
    items = items or [f"item{i:02d}" for i in range(V.shape[0])]
    users = users or list(range(V.shape[1]))
    rows = [(items[i], int(users[j]), float(V[i, j]))
            for i in range(V.shape[0]) for j in range(V.shape[1]) if V[i, j] != 0]
    return spark.createDataFrame(rows, "item string, user_id long, value double")


def factors(fit):
    H = {r.user_id: r.h for r in fit.user_factors().collect()}
    return fit.W, np.array([H[u] for u in sorted(H)]).T


@pytest.fixture(scope="module")
def random_matrix():
    rng = np.random.default_rng(3)
    V = rng.integers(0, 11, size=(12, 9)).astype(float)
    V[rng.random(V.shape) < 0.45] = 0.0
    V[0, :] = 0.0
    V[0, 2] = 0.0
    V[1, :] = 0.0
    V[1, 4] = 0.0
    return V


def seeded_start(V, items, users, r, seed=42):
    low, high = V[V > 0].min(), V[V > 0].max()
    W = np.array([[low + (high - low) * seeded_uniform_py(seed, "W", k, i) for k in range(r)]
                  for i in items])
    H = np.array([[low + (high - low) * seeded_uniform_py(seed, "H", k, u) for u in users]
                  for k in range(r)])
    return W, H


def test_seeded_draw_value():
    assert seeded_uniform_py(42, "W", 0, "Alpha") == pytest.approx(0.8088294134857534, abs=0)


def test_one_step_two_by_two(spark):
    V = np.array([[1.0, 2.0], [3.0, 4.0]])
    cells = cells_frame(spark, V, ["a", "b"], [1, 2])
    W0 = spark.createDataFrame([("a", [1.0]), ("b", [1.0])], "item string, w array<double>")
    H0 = spark.createDataFrame([(1, [1.0]), (2, [1.0])], "user_id long, h array<double>")
    W1, H1, (hd, wd) = fz.step_with_joins(cells, W0, H0, 1)
    assert sorted(r.h[0] for r in H1.collect()) == pytest.approx([2.0, 3.0])
    w = {r.item: r.w[0] for r in W1.collect()}
    assert w["a"] == pytest.approx(8 / 13) and w["b"] == pytest.approx(18 / 13)
    assert hd + wd == pytest.approx(math.sqrt(5) + 5 * math.sqrt(2) / 13)


def test_blocked_fit_matches_dense_updates(spark, random_matrix):
    V = random_matrix
    cells = cells_frame(spark, V)
    # Keep zero-valued cells of item00 and item01: they put both items on the axis.
    zeros = spark.createDataFrame([("item00", 2, 0.0), ("item01", 4, 0.0)],
                                  "item string, user_id long, value double")
    cells = cells.unionByName(zeros)
    items = [f"item{i:02d}" for i in range(V.shape[0])]
    users = list(range(V.shape[1]))
    r = 4
    W0, H0 = seeded_start(V, items, users, r)
    want_W, want_H, trace = numpy_fit(V, W0, H0, 30)
    fit = fz.fit(spark, cells, rank=r, init="random", max_iter=30, save_every=7)
    got_W, got_H = factors(fit)
    assert np.abs(got_W - want_W).max() < 1e-9
    assert np.abs(got_H[:, :] - want_H[:, [users.index(u) for u in users]]).max() < 1e-9
    assert fit.iterations == 30
    assert [d for _, d, _ in fit.trace] == pytest.approx([d for d, _ in trace], rel=1e-9)
    assert [l for _, _, l in fit.trace] == pytest.approx([l for _, l in trace], rel=1e-8)
    assert np.all(got_W >= 0) and np.all(got_H >= 0)
    # An item whose cells are all zero keeps a zero vector.
    assert np.all(got_W[0] == 0) and np.all(got_W[1] == 0)


def test_lockstep_fits_equal_separate_fits(spark, random_matrix):
    V = random_matrix
    cells = cells_frame(spark, V)
    specs = [fz.FitSpec(cells, rank=3, init="random", max_iter=12),
             fz.FitSpec(cells, rank=5, init="nndsvd", max_iter=9)]
    together = fz.fit_many(spark, specs, save_every=5)
    alone = [fz.fit(spark, cells, rank=3, init="random", max_iter=12),
             fz.fit(spark, cells, rank=5, init="nndsvd", max_iter=9)]
    for a, b in zip(together, alone):
        assert a.iterations == b.iterations
        assert np.abs(factors(a)[0] - factors(b)[0]).max() < 1e-9
        assert np.abs(factors(a)[1] - factors(b)[1]).max() < 1e-9


def test_repeated_steps_equal_stored_ones(spark, random_matrix, monkeypatch):
    cells = cells_frame(spark, random_matrix)
    repeated = fz.fit(spark, cells, rank=4, init="random", max_iter=25)
    monkeypatch.setattr(fz, "REPEATED_CELLS", 0)
    stored = fz.fit(spark, cells, rank=4, init="random", max_iter=25)
    assert np.abs(factors(repeated)[0] - factors(stored)[0]).max() < 1e-9
    assert np.abs(factors(repeated)[1] - factors(stored)[1]).max() < 1e-9
    assert np.allclose(repeated.trace, stored.trace, rtol=1e-9)


def test_large_item_factors_do_not_store_users_at_each_step(spark, random_matrix, monkeypatch):
    cells = cells_frame(spark, random_matrix)
    inline = fz.fit(spark, cells, rank=4, init="random", max_iter=25)
    runner, kept = fz._step_runner, []

    def noted(carried, keep):
        kept.append(keep)
        return runner(carried, keep)

    monkeypatch.setattr(fz, "_step_runner", noted)
    monkeypatch.setattr(fz, "INLINE_MODEL_BYTES", 0)
    broadcast = fz.fit(spark, cells, rank=4, init="random", max_iter=25)
    assert len(kept) >= 25 and sum(kept) <= 2
    assert np.abs(factors(inline)[1] - factors(broadcast)[1]).max() < 1e-9
    assert np.allclose(inline.trace, broadcast.trace, rtol=1e-9)


def test_packs_of_single_users_and_added_slices(spark, random_matrix, monkeypatch):
    cells = cells_frame(spark, random_matrix)
    whole = fz.fit(spark, cells, rank=4, init="random", max_iter=12)
    monkeypatch.setattr(fz, "PACK_CELLS", 1)
    monkeypatch.setattr(blocks, "DIRECT_PARTIAL_BYTES", 0)
    parts = fz.fit(spark, cells, rank=4, init="random", max_iter=12)
    assert np.abs(factors(whole)[0] - factors(parts)[0]).max() < 1e-9
    assert np.allclose(whole.trace, parts.trace, rtol=1e-9)


def test_resume_after_stop(spark, random_matrix, tmp_path):
    cells = cells_frame(spark, random_matrix)
    folder = str(tmp_path / "fit")
    with pytest.raises(fz.FitStopped):
        fz.fit(spark, cells, rank=3, init="random", max_iter=25, folder=folder,
               save_every=1, stop_after=10)
    resumed = fz.fit(spark, cells, rank=3, init="random", max_iter=25, folder=folder)
    straight = fz.fit(spark, cells, rank=3, init="random", max_iter=25)
    assert resumed.iterations == straight.iterations == 25
    assert np.abs(factors(resumed)[0] - factors(straight)[0]).max() < 1e-9
    assert len(resumed.trace) == 25


def test_svd_and_nndsvd(spark):
    V = np.array([[34.0, 12.0], [12.0, 41.0]])
    cells = cells_frame(spark, V, ["a", "b"], [1, 2])
    W, H0 = None, None
    facts = fz.matrix_facts(cells)
    axis = item_axis(spark, cells, 4)
    blocks = user_blocks(cells, axis, block_count(facts.cells)).persist()
    trip = leading_triplets(spark, blocks, axis, facts.n, 2)
    assert trip.sigma == pytest.approx([50.0, 25.0])
    W, H0 = fz.nndsvd_factors(trip.sigma, trip.items, trip.users, 2)
    assert W[:, 0] == pytest.approx([4.242641, 5.656854], abs=1e-6)
    assert W[:, 1] == pytest.approx([4.0, 0.0], abs=1e-6)
    H = {r.user_id: r.h for r in H0.collect()}
    assert np.array([H[1], H[2]]).T == pytest.approx(W.T, abs=1e-6)
    fit = fz.fit(spark, cells, rank=2, init="nndsvd", max_iter=5)
    assert fit.W[1, 1] == 0.0


def test_svd_of_a_larger_matrix(spark, random_matrix):
    V = random_matrix
    cells = cells_frame(spark, V)
    facts = fz.matrix_facts(cells)
    axis = item_axis(spark, cells, 8)
    blocks = user_blocks(cells, axis, block_count(facts.cells)).persist()
    trip = leading_triplets(spark, blocks, axis, facts.n, 3, oversample=1, exact_items=0)
    want = np.linalg.svd(V, compute_uv=False)[:3]
    assert trip.sigma == pytest.approx(want, rel=1e-8)
    assert trip.passes > 1


@pytest.mark.parametrize("room", [None, 0])
def test_close_singular_values_need_few_passes(spark, monkeypatch, room):
    """640 items whose singular values fall by one in a hundred; also with a basis that is
    cut back to its best part again and again."""
    rng = np.random.default_rng(12)
    left, right = (np.linalg.qr(rng.standard_normal((n, 300)))[0] for n in (640, 320))
    sigma = 100 * 0.99 ** np.arange(300)
    V = left * sigma @ right.T
    blocks = spark.createDataFrame(
        [(u, list(range(640)), V[:, u].tolist()) for u in range(320)],
        "user_id long, idx array<int>, val array<double>").persist()
    if room is not None:
        monkeypatch.setattr(svd, "ITEM_BUDGET_BYTES", room)
        monkeypatch.setattr(svd, "check_budget", lambda *_: None)
    axis = ItemAxis([f"{i:03d}" for i in range(640)], None)
    trip = leading_triplets(spark, blocks, axis, 320, 15)
    assert trip.sigma == pytest.approx(sigma[:15], rel=1e-10)
    assert np.abs(np.abs(np.sum(trip.items * left[:, :15], axis=0)) - 1).max() < 1e-8
    assert trip.passes < (20 if room is None else 60)


def test_a_basis_short_of_memory_still_needs_few_passes(monkeypatch):
    """Memory for four blocks of directions is used for directions only."""
    rng = np.random.default_rng(12)
    left, right = (np.linalg.qr(rng.standard_normal((n, 300)))[0] for n in (640, 320))
    V = left * (100 * 0.99 ** np.arange(300)) @ right.T
    monkeypatch.setattr(svd, "ITEM_BUDGET_BYTES", 4 * 25 * 640 * 8)
    monkeypatch.setattr(svd, "project", lambda spark, blocks, Q, tasks: V @ (V.T @ Q))
    monkeypatch.setattr(svd, "user_vectors", lambda *_: None)
    trip = leading_triplets(None, mock.MagicMock(), ItemAxis([""] * 640, None), 320, 15)
    assert trip.sigma == pytest.approx(100 * 0.99 ** np.arange(15), rel=1e-10)
    assert trip.passes < 25


def test_exact_svd_takes_one_pass(spark, random_matrix):
    V = random_matrix
    cells = cells_frame(spark, V)
    facts = fz.matrix_facts(cells)
    axis = item_axis(spark, cells, 8)
    blocks = user_blocks(cells, axis, block_count(facts.cells)).persist()
    trip = leading_triplets(spark, blocks, axis, facts.n, 3, oversample=1)
    # The axis holds the items with a nonzero cell; the all-zero rows drop out.
    kept = [i for i in range(V.shape[0]) if f"item{i:02d}" in axis.labels]
    U, S, Vt = np.linalg.svd(V[kept])
    assert trip.passes == 1
    assert trip.sigma == pytest.approx(S[:3], rel=1e-10)
    for c in range(3):
        u = U[:, c] * np.sign(U[np.argmax(np.abs(U[:, c])), c])
        assert trip.items[:, c] == pytest.approx(u, abs=1e-8)


def test_errors(spark):
    cells = cells_frame(spark, np.array([[1.0, 0.0], [0.0, 2.0]]), ["a", "b"], [1, 2])
    with pytest.raises(ValueError):
        fz.fit(spark, cells, rank=3, init="nndsvd", max_iter=1)
    with pytest.raises(ValueError):
        fz.fit(spark, cells, rank=1, init="svd", max_iter=1)
    missing = spark.createDataFrame([("a", 1, None), ("b", 2, float("nan")), ("a", 2, 3.0)],
                                    "item string, user_id long, value double")
    assert fz.matrix_facts(missing).invalid == 2
    with pytest.raises(ValueError):
        fz.fit(spark, missing, rank=1, init="random", max_iter=1)


def test_negative_cell_follows_dense_updates(spark, random_matrix):
    # A '-1' rating is valid and can make a cell negative; the updates apply to it as written.
    V = random_matrix.copy()
    V[2, 0] = -1.0
    cells = cells_frame(spark, V).unionByName(spark.createDataFrame(
        [("item00", 2, 0.0), ("item01", 4, 0.0)], "item string, user_id long, value double"))
    facts = fz.matrix_facts(cells)
    assert facts.negative == 1 and facts.invalid == 0
    items = [f"item{i:02d}" for i in range(V.shape[0])]
    users = list(range(V.shape[1]))
    W0, H0 = seeded_start(V, items, users, 3)
    want_W, want_H, trace = numpy_fit(V, W0, H0, 15)
    fit = fz.fit(spark, cells, rank=3, init="random", max_iter=15)
    got_W, got_H = factors(fit)
    assert np.abs(got_W - want_W).max() < 1e-9
    assert np.abs(got_H - want_H).max() < 1e-9
    assert [l for _, _, l in fit.trace] == pytest.approx([l for _, l in trace], rel=1e-8)


def test_join_form_fit_matches_blocked_fit(spark, random_matrix):
    cells = cells_frame(spark, random_matrix)
    joined = fz.fit_with_joins(spark, cells, rank=3, max_iter=4)
    blocked = fz.fit(spark, cells, rank=3, init="random", max_iter=4)
    w = {r.item: r.w for r in joined.items.collect()}
    W = np.array([w[label] for label in blocked.axis.labels])
    assert np.abs(W - blocked.W).max() < 1e-9
    assert joined.delta == pytest.approx(blocked.delta, rel=1e-9)


def test_users_of_a_batch_are_one_row_between_steps(spark):
    rows = [(fit, user, [0, user % 5 + 1], [1.0, float(user)], [0.5] * (fit + 2))
            for user in range(40) for fit in (0, 1)]
    packs = fz._packed(spark.createDataFrame(rows, fz.STATE_SCHEMA), 2)
    assert packs.count() == 4  # two blocks, two fits
    assert sorted(tuple(row) for row in fz._unpacked(packs).collect()) == sorted(rows)


def test_large_sums_are_added_up_in_tasks(spark, random_matrix, monkeypatch):
    cells = cells_frame(spark, random_matrix)
    direct = fz.fit(spark, cells, rank=4, init="nndsvd", max_iter=6)
    monkeypatch.setattr(blocks, "DIRECT_PARTIAL_BYTES", 0)
    added = fz.fit(spark, cells, rank=4, init="nndsvd", max_iter=6)
    assert np.abs(factors(direct)[0] - factors(added)[0]).max() < 1e-9
    assert np.allclose(direct.trace, added.trace, rtol=1e-9)


def test_item_sums_grow_with_the_cores_not_with_the_cells(spark):
    at_once = max(2, spark.sparkContext.defaultParallelism)
    assert block_count(4_000_000 * at_once) == at_once
    assert block_count(50_000_000 * at_once) == 10 * at_once
