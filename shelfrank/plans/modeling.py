"""Jobs that factorize the rating matrix and report on the fit.

Fits are shared: a fit is stored in a folder named after its settings and a
fingerprint of the matrix content (below the shared folder named by
``spark.checkpoint.dir``). Any job that needs the same fit of the same
matrix resumes that folder, which returns a finished fit at once, so the
book fit is computed once for the factors, the report, the scores and the
recommendations alike. A changed matrix has another fingerprint and gets
its own fit.
"""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import factorization as fz
from shelfrank.operators import grid_fit
from shelfrank.operators import matrix as mx
from shelfrank.operators import validation as val
from shelfrank.operators.blocks import ItemAxisTooLarge, block_count, item_axis, user_blocks
from shelfrank.plans.preparation import rating_matrix
from shelfrank.session import (
    fresh_folder,
    path_exists,
    path_version,
    ship_package,
    work_folder,
)
from shelfrank.sources import tables
from shelfrank.sources.tables import CATALOG, RATINGS, table_path

_MATRICES: dict = {}
_FITS: dict = {}


def matrix(spark: SparkSession, data_dir: str, mode: str,
           min_user_ratings: int = mx.MIN_USER_RATINGS,
           min_item_ratings: int = mx.MIN_ITEM_RATINGS):
    """The mode's rating matrix for the given thresholds (persisted) and its facts.

    It is made once per session for the same files, and anew when they change.
    """
    version = tuple(path_version(spark, table_path(data_dir, t)) for t in (RATINGS, CATALOG))
    key = (spark.sparkContext.applicationId, data_dir, mode, version, min_user_ratings,
           min_item_ratings)
    if key not in _MATRICES:
        ship_package(spark)
        cells = rating_matrix(spark, data_dir, mode, min_user_ratings,
                              min_item_ratings).persist()
        _MATRICES[key] = (cells, fz.matrix_facts(cells))
    return _MATRICES[key]


def fit_key(mode: str, spec: fz.FitSpec, facts: fz.MatrixFacts) -> str:
    fingerprint = facts.fingerprint & 0xFFFFFFFFFFFFFFFF
    return (f"{mode}-{spec.init}-r{spec.rank}-s{spec.seed}-i{spec.max_iter}-t{spec.tol:g}-"
            f"{fingerprint:016x}")


def shared_fits(spark: SparkSession, data_dir: str,
                wanted: list[tuple[str, str, int | None]],
                max_iter: int = fz.DEFAULT_MAX_ITER, tol: float = fz.DEFAULT_TOL,
                min_user_ratings: int = mx.MIN_USER_RATINGS,
                min_item_ratings: int = mx.MIN_ITEM_RATINGS) -> list[fz.FitResult]:
    """Fits for (mode, init, rank) settings, computed together when missing.

    The other settings hold for all of them. Where the rank is None, the mode's
    stored rank is used, or one is drawn and stored.
    """
    named = []
    for mode, init, rank in wanted:
        cells, facts = matrix(spark, data_dir, mode, min_user_ratings, min_item_ratings)
        used = stored_rank(spark, mode, rank_bound(facts)) if rank is None else rank
        named.append((mode, fz.FitSpec(cells, rank=used, init=init, max_iter=max_iter, tol=tol,
                                       facts=facts)))
    return stored_fits(spark, named)


def stored_fits(spark: SparkSession, named: list[tuple[str, fz.FitSpec]]) -> list[fz.FitResult]:
    """The fits of named matrices, each stored by its name, settings and matrix content.

    Those not stored yet are computed together. Every spec must hold its matrix's facts.
    """
    session = spark.sparkContext.applicationId
    keys = [fit_key(name, spec, spec.facts) for name, spec in named]
    todo = {key: spec for key, (_, spec) in sorted(zip(keys, named), key=lambda pair: pair[0])
            if (session, key) not in _FITS}
    if todo:
        for key, spec in todo.items():
            spec.folder = work_folder(spark, "fits", key)
        name = hashlib.sha256("+".join(todo).encode()).hexdigest()
        group = work_folder(spark, "fit-groups", name) if len(todo) > 1 else None
        fitted = fz.fit_many(spark, list(todo.values()), group_folder=group)
        _FITS.update({(session, key): fit for key, fit in zip(todo, fitted, strict=True)})
    return [_FITS[session, key] for key in keys]


def shared_fit(spark: SparkSession, data_dir: str, mode: str, init: str = "nndsvd",
               rank: int | None = fz.DEFAULT_RANK, **settings) -> fz.FitResult:
    return shared_fits(spark, data_dir, [(mode, init, rank)], **settings)[0]


# -- starting points and single steps -----------------------------------------


def random_init_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded uniform starting factors (rank 15, seed 42) of the book matrix."""
    cells, facts = matrix(spark, data_dir, "book")
    if facts.high is None:
        raise ValueError("the random start needs at least one positive cell")
    r, seed = fz.DEFAULT_RANK, fz.DEFAULT_SEED
    axis = item_axis(spark, cells, r)
    W = fz.random_item_factors(axis, r, facts.low, facts.high, seed)
    rows = [("W", axis.labels[i], k, float(W[i, k])) for i in range(axis.size) for k in range(r)]
    items = spark.createDataFrame(rows, fz.FACTOR_ROW_SCHEMA)
    users = (cells.select("user_id").distinct()
             .select(F.lit("H").alias("side"), F.col("user_id").cast("string").alias("id"),
                     F.posexplode(fz.random_user_factors(r, facts.low, facts.high, seed))
                     .alias("k", "value")))
    return items.unionByName(users.select("side", "id", F.col("k").cast("int").alias("k"),
                                          "value"))


def _triplets(spark, data_dir, k, tol=1e-11):
    from shelfrank.operators.svd import leading_triplets
    cells, facts = matrix(spark, data_dir, "book")
    if facts.cells == 0:
        raise ValueError("the rating matrix is empty")
    axis = item_axis(spark, cells, k + 10)
    blocks = user_blocks(cells, axis, block_count(facts.cells)).persist()
    trip = leading_triplets(spark, blocks, axis, facts.n, k, tol=tol)
    return axis, trip, facts


def svd_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 leading singular values and vectors of the book matrix."""
    from shelfrank.operators.svd import triplet_rows
    axis, trip, _ = _triplets(spark, data_dir, 15)
    return triplet_rows(spark, axis, trip)


# Relative residual at which the approximate singular triplets are good enough. A
# squared singular value is off by no more than that, so the value itself by half.
APPROX_RESIDUAL = 0.01


def randomized_svd_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate leading singular values within half a percent of an exact one."""
    _, trip, _ = _triplets(spark, data_dir, 15, tol=APPROX_RESIDUAL)
    return spark.createDataFrame([(k, float(s)) for k, s in enumerate(trip.sigma)],
                                 "k int, sigma double")


def nndsvd_init_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """NNDSVD starting factors (rank 15) of the book matrix."""
    r = fz.DEFAULT_RANK
    axis, trip, facts = _triplets(spark, data_dir, r)
    fz.check_rank(r, facts, "nndsvd")
    W, H0 = fz.nndsvd_factors(trip.sigma, trip.items, trip.users, r)
    rows = [("W", axis.labels[i], k, float(W[i, k])) for i in range(axis.size) for k in range(r)]
    users = H0.select(F.lit("H").alias("side"), F.col("user_id").cast("string").alias("id"),
                      F.posexplode("h").alias("k", "value"))
    return spark.createDataFrame(rows, fz.FACTOR_ROW_SCHEMA).unionByName(
        users.select("side", "id", F.col("k").cast("int").alias("k"), "value"))


def _seeded_step(spark, data_dir):
    """One join-form step from the seeded start of the book matrix."""
    cells, facts = matrix(spark, data_dir, "book")
    if facts.high is None:
        raise ValueError("the random start needs at least one positive cell")
    r, seed = fz.DEFAULT_RANK, fz.DEFAULT_SEED
    start = random_init_books(spark, data_dir)
    W = (start.where(F.col("side") == "W").groupBy(F.col("id").alias("item"))
         .agg(F.sort_array(F.collect_list(F.struct("k", "value"))).alias("e"))
         .select("item", F.col("e.value").alias("w")))
    H = cells.select("user_id").distinct().select(
        "user_id", fz.random_user_factors(r, facts.low, facts.high, seed).alias("h"))
    return fz.step_with_joins(cells, W, H, r)


def nmf_step_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """W' and H' after one multiplicative step from the seeded start."""
    W_new, H_new, _ = _seeded_step(spark, data_dir)
    items = W_new.select(F.lit("W").alias("side"), F.col("item").alias("id"),
                         F.posexplode("w").alias("k", "value"))
    users = H_new.select(F.lit("H").alias("side"), F.col("user_id").cast("string").alias("id"),
                         F.posexplode("h").alias("k", "value"))
    return items.unionByName(users).select("side", "id", F.col("k").cast("int").alias("k"),
                                           "value")


def factor_delta_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factor movement of one step from the seeded start."""
    _, _, (h_delta, w_delta) = _seeded_step(spark, data_dir)
    delta = h_delta + w_delta
    return spark.createDataFrame([(h_delta, w_delta, delta, delta < fz.DEFAULT_TOL)],
                                 "h_delta double, w_delta double, delta double, "
                                 "converged boolean")


# -- fits ---------------------------------------------------------------------


def publish(fit: fz.FitResult) -> None:
    """Write the item factors, user factors and fit report next to the fit."""
    spark = fit.spark
    folder = f"{fit.folder}/model"
    fit.item_factors().write.mode("overwrite").parquet(f"{folder}/item_factors")
    fit.user_factors().write.mode("overwrite").parquet(f"{folder}/user_factors")
    fit.report().write.mode("overwrite").parquet(f"{folder}/report")
    spark.read.parquet(f"{folder}/report")


def _fit_rows(spark, data_dir, mode, init, rank=fz.DEFAULT_RANK, **settings):
    """The fit's factor rows; item factors over the broadcast budget stay in blocks."""
    try:
        fit = shared_fit(spark, data_dir, mode, init, rank, **settings)
    except ItemAxisTooLarge:
        cells, facts = matrix(spark, data_dir, mode)
        rank = stored_rank(spark, mode, rank_bound(facts)) if rank is None else rank
        spec = fz.FitSpec(cells, rank=rank, init=init, **settings)
        folder = work_folder(spark, "grid-fits", fit_key(mode, spec, facts))
        return grid_fit.fit(spark, cells, rank, init, spec.max_iter, spec.tol, spec.seed, facts,
                            folder).factor_rows()
    publish(fit)
    return fit.factor_rows()


def nmf_fit_books(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Factors of the book matrix; ``settings`` are ``max_iter`` and ``tol``."""
    return _fit_rows(spark, data_dir, "book", "nndsvd", **settings)


def nmf_fit_auto_rank_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """The book fit with the stored automatic rank, drawn and stored if there is none."""
    return _fit_rows(spark, data_dir, "book", "nndsvd", rank=None)


def nmf_fit_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_rows(spark, data_dir, "author", "nndsvd")


def nmf_fit_random_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_rows(spark, data_dir, "book", "random")


def nmf_fit_random_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_rows(spark, data_dir, "author", "random")


# The planned interruption of the resume job.
RESUME_STOP_STEP = 10


def nmf_fit_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the book fit after step 10, start it again, and finish from the save.

    Up to the stop, progress is written after every step; the resumed run
    continues from the saved factors and step count and keeps progress at
    the usual interval. Nothing saved is removed.
    """
    cells, facts = matrix(spark, data_dir, "book")
    folder = fresh_folder(spark, "nmf-resume")
    try:
        fz.fit(spark, cells, folder=folder, facts=facts, save_every=1,
               stop_after=RESUME_STOP_STEP)
    except fz.FitStopped:
        pass
    resumed = fz.fit(spark, cells, folder=folder, facts=facts)
    return resumed.factor_rows()


def nmf_reconstruction_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_fit(spark, data_dir, "book", "nndsvd").report()


def nmf_convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_fit(spark, data_dir, "book", "random").trace_frame()


def predicted_scores_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """W H for every item and user of the book matrix."""
    from shelfrank.operators.ranking import all_scores, with_item_labels
    fit = shared_fit(spark, data_dir, "book", "nndsvd")
    return with_item_labels(all_scores(spark, fit.state, fit.W), fit.axis.frame).select(
        "item", "user_id", "score")


# -- automatic rank ------------------------------------------------------------


def rank_bound(facts: fz.MatrixFacts) -> int:
    """The largest rank below m*n/(m+n)."""
    m, n = facts.m, facts.n
    return (m * n - 1) // (m + n) if m + n > 0 else 0


def stored_rank(spark: SparkSession, mode: str, max_rank: int) -> int:
    """The stored automatic rank of a mode; drawn from 1..max_rank and stored if none."""
    path = work_folder(spark, "ranks", mode)
    if path_exists(spark, f"{path}/_SUCCESS"):
        return int(spark.read.parquet(path).first()["rank"])
    if max_rank < 1:
        raise ValueError(f"no rank below m*n/(m+n) exists for the {mode} matrix")
    rank = random.SystemRandom().randint(1, max_rank)
    spark.createDataFrame([(mode, rank)], "mode string, rank long").write.mode(
        "overwrite").parquet(path)
    return int(spark.read.parquet(path).first()["rank"])


def auto_rank_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mode: the automatic-rank bound and the stored (or newly drawn) rank."""
    rows = []
    for mode in ("book", "author"):
        _, facts = matrix(spark, data_dir, mode)
        max_rank = rank_bound(facts)
        rows.append((mode, max_rank, stored_rank(spark, mode, max_rank)))
    return spark.createDataFrame(rows, "mode string, max_rank long, rank long")


# -- warm refit -------------------------------------------------------------------


def refit_from(spark: SparkSession, cells: DataFrame, previous: fz.FitResult,
               max_iter: int = fz.DEFAULT_MAX_ITER, seed: int = fz.DEFAULT_SEED,
               tol: float = fz.DEFAULT_TOL) -> fz.FitResult:
    """Refit a grown matrix starting from a previous fit's factors.

    Items and users already in the previous fit start from their factors; new ones
    start from the seeded uniform draw of the new matrix's range. So do those whose
    factors are all zero, which the updates could never change.
    """
    facts = fz.matrix_facts(cells)
    r = previous.rank
    axis = item_axis(spark, cells, r)
    old = {label: i for i, label in enumerate(previous.axis.labels)}
    fresh = fz.random_item_factors(axis, r, facts.low, facts.high, seed)
    W0 = np.array([previous.W[old[label]] if label in old and previous.W[old[label]].any() else fresh[i]
                   for i, label in enumerate(axis.labels)])
    users = cells.select("user_id").distinct()
    H0 = (users.join(previous.user_factors(), "user_id", "left")
          .select("user_id", F.coalesce(
              F.when(F.exists("h", lambda x: x != 0), F.col("h")), fz.random_user_factors(
              r, facts.low, facts.high, seed)).alias("h")))
    return fz.fit(spark, cells, rank=r, init="random", max_iter=max_iter, seed=seed,
                  tol=tol, facts=facts, start=(W0, H0))


# Factor movement per step below which a refreshed fit is good enough.
REFRESH_TOL = 1e-2


def nmf_refit_after_new_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the book matrix without the newest quarter of arrivals, then refresh it
    with the whole feed, starting from those factors."""
    raw = tables.ratings(spark, data_dir)
    newest = raw.agg(F.max(F.date_trunc("quarter", "received_at"))).first()[0]
    earlier = val.valid_ratings(raw.where(F.col("received_at") < F.lit(newest)))
    old_cells = mx.rating_cells(earlier, tables.catalog(spark, data_dir), "book").persist()
    previous, = stored_fits(spark, [("book-earlier", fz.FitSpec(
        old_cells, init="random", tol=REFRESH_TOL, facts=fz.matrix_facts(old_cells)))])
    cells, _ = matrix(spark, data_dir, "book")
    return refit_from(spark, cells, previous, tol=REFRESH_TOL).factor_rows()
