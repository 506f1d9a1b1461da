"""Leading singular triplets of a rating matrix, from a growing basis.

``V`` (items x users, absent pairs 0) is never formed. One pass over the
user blocks, with an item-side block of directions ``Q`` (m x l) broadcast to
the tasks, computes for every user ``z = Q^T V[:, user]`` and returns the sums
``V V^T Q`` (item-indexed), which Spark adds up across tasks. Rayleigh-Ritz on all
directions so far gives the singular values and item vectors; the user vectors
are a last pass, ``v_k = V^T u_k / s_k``, computed per user and kept distributed.

With ``l >= m`` the basis is the identity and one pass is exact. Otherwise each pass adds
the directions that the last one found to a basis which keeps all earlier ones (a block
Krylov space; Musco and Musco 2015), until the Ritz residuals are below ``tol``. A random
start that only repeats passes needs hundreds of them when singular values are close.
Only the last directions' products with ``V V^T`` reach outside the basis, so no others are
kept. Once the basis is as wide as memory allows, its best part takes its place. A larger
``tol`` gives the approximate variant.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfrank.operators.blocks import (
    ITEM_BUDGET_BYTES, PARTIAL_SCHEMA, ItemAxis, arrow_schema, check_budget, fixed_lists,
    gather_partials, list_parts, partial_batch, scatter_items, segment_sum)

VECTOR_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("v", T.ArrayType(T.DoubleType())),
])

# Singular values below this fraction of the largest are treated as zero.
ZERO_FRACTION = 1e-7
# Item axes up to this size take the identity basis for the exact triplets:
# one pass sums the m x m matrix V V^T, which is cheaper than the many
# passes subspace iteration needs to reach its tolerance.
EXACT_ITEMS = 512
# The basis may hold up to this many blocks of directions, if they fit the item budget.
BASIS_BLOCKS = 16


@dataclass
class Triplets:
    sigma: np.ndarray        # (k,)
    items: np.ndarray        # (m, k) item vectors u_k as columns
    users: DataFrame         # (user_id, v array<double>) user vectors v_k
    passes: int


def _project_runner(bc, m: int, width: int):
    def run(batches):
        Q = bc.value
        Y = np.zeros((m, width))
        for batch in batches:
            if batch.num_rows == 0:
                continue
            offs, idx = list_parts(batch.column(batch.schema.get_field_index("idx")))
            _, val = list_parts(batch.column(batch.schema.get_field_index("val")))
            idx = idx.astype(np.int64)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(offs))
            Z = segment_sum(Q[idx] * val[:, None], offs, width)
            Y += scatter_items(idx, Z[owner] * val[:, None], m)
        yield partial_batch(0, Y.ravel())
    return run


def _vector_runner(bc, width: int):
    def run(batches):
        M = bc.value
        schema = arrow_schema(VECTOR_SCHEMA)
        list_type = schema.field("v").type
        for batch in batches:
            if batch.num_rows == 0:
                continue
            offs, idx = list_parts(batch.column(batch.schema.get_field_index("idx")))
            _, val = list_parts(batch.column(batch.schema.get_field_index("val")))
            Z = segment_sum(M[idx.astype(np.int64)] * val[:, None], offs, width)
            users = batch.column(batch.schema.get_field_index("user_id")).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([users, fixed_lists(Z, list_type)], schema=schema)
    return run


def project(spark: SparkSession, blocks: DataFrame, Q: np.ndarray, tasks: int) -> np.ndarray:
    """One pass: V V^T Q."""
    m, width = Q.shape
    bc = spark.sparkContext.broadcast(Q)
    try:
        partials = blocks.select("idx", "val").mapInArrow(_project_runner(bc, m, width),
                                                           PARTIAL_SCHEMA)
        return gather_partials(partials, {0: m * width}, tasks)[0].reshape(m, width)
    finally:
        bc.unpersist()


def user_vectors(spark: SparkSession, blocks: DataFrame, M: np.ndarray) -> DataFrame:
    """Per user, ``M^T V[:, user]`` as an array (a distributed result)."""
    bc = spark.sparkContext.broadcast(M)
    return blocks.select("user_id", "idx", "val").mapInArrow(
        _vector_runner(bc, M.shape[1]), VECTOR_SCHEMA)


def _new_directions(outside: np.ndarray, basis: np.ndarray, scale: float) -> np.ndarray:
    """Orthonormal columns for what lies outside an orthonormal basis."""
    left, sizes, _ = np.linalg.svd(outside, full_matrices=False)
    kept = left[:, sizes > scale * 1e-13]
    return np.linalg.qr(kept - basis @ (basis.T @ kept))[0]


def leading_triplets(spark: SparkSession, blocks: DataFrame, axis: ItemAxis, n_users: int,
                     k: int, oversample: int = 10, max_passes: int = 100,
                     tol: float = 1e-11,
                     seed: int = 7, exact_items: int = EXACT_ITEMS) -> Triplets:
    """The k leading singular triplets of the matrix held in ``blocks``.

    Missing components (rank below k) come back as zeros. Signs are fixed so
    that each item vector's largest-magnitude entry is positive (ties: the
    first item in binary order). An item axis of at most ``exact_items`` items is
    decomposed exactly in one pass. Otherwise passes go on until every residual is
    below ``tol`` of its squared singular value; it is an error if ``max_passes``
    are not enough.
    """
    m = axis.size
    if k < 1:
        raise ValueError("the number of singular triplets must be at least 1")
    width = min(m, k + oversample)
    if m <= exact_items:
        width = m
    check_budget(m, width + k)
    if width >= m:
        Q = np.eye(m)
    else:
        rng = np.random.default_rng(seed)
        Q, _ = np.linalg.qr(rng.standard_normal((m, width)))
    passes = 0
    tasks = blocks.rdd.getNumPartitions()
    basis, small = np.zeros((m, 0)), np.zeros((0, 0))  # small: V V^T within the basis
    widest = width * max(2, min(BASIS_BLOCKS, ITEM_BUDGET_BYTES // (8 * m * width)))
    while True:
        Y = project(spark, blocks, Q, tasks)
        passes += 1
        known = basis.shape[1]
        basis = np.hstack([basis, Q])
        inside = basis.T @ Y
        small = np.block([[small, inside[:known]], [inside[:known].T, inside[known:]]])
        lam, U = np.linalg.eigh((small + small.T) / 2)
        order = np.argsort(lam)[::-1]
        lam, U = np.clip(lam[order], 0, None), U[:, order]
        if width >= m:
            break
        top = min(k, width)
        outside = Y - basis @ inside
        outside -= basis @ (basis.T @ outside)
        resid = outside @ U[known:, :top]
        scale = np.maximum(lam[:top], lam[0] * 1e-12 if lam[0] > 0 else 1.0)
        worst = float(np.max(np.linalg.norm(resid, axis=0) / scale)) if top else 0.0
        if worst < tol:
            break
        Q = _new_directions(outside, basis, lam[0])
        if not Q.shape[1]:  # the matrix has no other directions
            break
        if passes >= max_passes:
            raise RuntimeError(f"the residual is still {worst:.2g} after {passes} passes")
        if basis.shape[1] + Q.shape[1] > widest:
            best = max(width, widest // 2 // width * width)
            basis, small = basis @ U[:, :best], np.diag(lam[:best])
    top = min(k, width, n_users)
    sigma = np.zeros(k)
    items = np.zeros((m, k))
    sig = np.sqrt(lam[:top])
    vecs = basis @ U[:, :top]
    cutoff = sig[0] * ZERO_FRACTION if top and sig[0] > 0 else 0.0
    for c in range(top):
        if sig[c] <= cutoff or sig[c] == 0:
            continue
        u = vecs[:, c] / np.linalg.norm(vecs[:, c])
        if u[int(np.argmax(np.abs(u)))] < 0:
            u = -u
        sigma[c], items[:, c] = sig[c], u
    scaled = np.where(sigma > 0, items / np.where(sigma > 0, sigma, 1.0), 0.0)
    users = user_vectors(spark, blocks, scaled)
    return Triplets(sigma, items, users, passes)


def triplet_rows(spark: SparkSession, axis: ItemAxis, trip: Triplets) -> DataFrame:
    """Long form (side, id, k, value): 'S' values, 'U' item and 'V' user vectors."""
    k = len(trip.sigma)
    rows = [("S", "", c, float(trip.sigma[c])) for c in range(k)]
    rows += [("U", axis.labels[i], c, float(trip.items[i, c]))
             for i in range(axis.size) for c in range(k)]
    local = spark.createDataFrame(rows, "side string, id string, k int, value double")
    users = trip.users.select(F.lit("V").alias("side"), F.col("user_id").cast("string").alias("id"),
                              F.posexplode("v").alias("k", "value"))
    return local.unionByName(users.select("side", "id", F.col("k").cast("int").alias("k"),
                                          "value"))
