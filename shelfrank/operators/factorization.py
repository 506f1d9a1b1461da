"""Non-negative matrix factorization by multiplicative updates, on Spark.

``V`` is the items x users rating matrix with absent pairs equal to 0, and
the fit minimizes ``||V - W H||_F^2`` over all m*n cells (no mask, no
regularization; Lee and Seung 2001). One step updates the users first and
then the items from the new user factors::

    H' = H * (W^T V) / (W^T W H + 1e-9)
    W' = W * (V H'^T) / (W H' H'^T + 1e-9)

with ``*`` and ``/`` element-wise. Zeros add nothing to the numerators, so a
step costs O(nnz r + (m + n) r^2) instead of O(m n r). The fit stops when
``delta = ||H - H'||_F + ||W - W'||_F < tol`` or after ``max_iter`` steps and
returns the newest factors.

Two forms of the step are provided:

* the blocked form (``fit``): cells stay grouped per user in blocks of a
  persisted RDD, whose jobs start faster than queries, which are planned anew.
  Each step is one Spark job in which every task updates its users'
  factors (the small item factors W and the r x r Gram matrix are broadcast)
  and emits item-indexed partial sums of ``V H'^T`` and ``H' H'^T``. Those are
  added up over all tasks; W' follows from the m x r totals. The
  item axis must pass the broadcast budget check of ``blocks``.
* the join form (``step_with_joins``): both factor tables stay distributed
  and the numerators are joins of the cells with the factors followed by
  grouped sums; only r x r Gram matrices reach the driver. It has no limit
  on either axis and is used for single steps and as the reference the
  blocked form is tested against.

Progress is written as tables below the fit folder every ``save_every``
steps (state, item factors, trace, and a meta row written last), which also
cuts the lineage; a stopped fit resumes from the newest complete save.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from shelfrank.functions.ratings import seeded_uniform
from shelfrank.operators.blocks import (
    PARTIAL_SCHEMA, ItemAxis, add_up, arrow_schema, block_count, fixed_lists, gather_partials,
    item_axis, list_parts, partial_batch, segment_sum, slices, user_blocks)

EPS = 1e-9
NORM_FLOOR = 1e-12
DEFAULT_RANK = 15
DEFAULT_MAX_ITER = 2000
DEFAULT_TOL = 1e-4
DEFAULT_SEED = 42
INITS = ("nndsvd", "random")

STATE_SCHEMA = T.StructType([
    T.StructField("fit", T.IntegerType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("idx", T.ArrayType(T.IntegerType())),
    T.StructField("val", T.ArrayType(T.DoubleType())),
    T.StructField("h", T.ArrayType(T.DoubleType())),
])
# Between steps, users are kept in packs: one row for many users, whose columns hold the bytes
# of whole arrays. Reading lists of numbers again costs more than the step.
PACK_TYPES = {"users": np.int64, "lengths": np.int64, "idx": np.int32, "val": np.float64,
              "h": np.float64}
PACK_SCHEMA = T.StructType([T.StructField("fit", T.IntegerType())] + [
    T.StructField(name, T.BinaryType()) for name in PACK_TYPES])
# Cells of one pack, unless a single user has more; the work on them then stays in the cache.
PACK_CELLS = 50_000
FACTOR_ROW_SCHEMA = "side string, id string, k int, value double"
# Steps between cuts of the lineage (a reliable checkpoint of the state).
LINEAGE_STEPS = 20
# Users' factors are stored again once a task would repeat earlier steps for more cells than this.
REPEATED_CELLS = 250_000

# Item factors of a step up to this many bytes travel inside the task closure;
# larger ones are broadcast (each worker then fetches them once).
INLINE_MODEL_BYTES = 1 << 16


class _Inline:
    """A small value shipped with the tasks, read like a broadcast."""

    def __init__(self, value):
        self.value = value


def _carrier(spark: SparkSession, value: dict, nbytes: int, live: list):
    if nbytes <= INLINE_MODEL_BYTES:
        return _Inline(value)
    bc = spark.sparkContext.broadcast(value)
    live.append(bc)
    return bc


class FitStopped(RuntimeError):
    """Raised when a fit is stopped on purpose after a given number of steps."""


@dataclass
class MatrixFacts:
    m: int
    n: int
    cells: int
    low: float | None
    high: float | None
    square_sum: float
    fingerprint: int
    invalid: int = 0
    negative: int = 0


def matrix_facts(cells: DataFrame) -> MatrixFacts:
    """Shape, value range, a content fingerprint and counts of unusual cells.

    Null or NaN cells are invalid and ``check_rank`` rejects a matrix that
    has any. Negative cells (ratings have no range check, so '-1' is a valid
    rating) are counted but kept: the updates apply to them as written, as
    to any other value, though factors that stay non-negative are then no
    longer guaranteed.
    """
    positive = F.when(F.col("value") > 0, F.col("value"))
    row = cells.agg(
        F.count_distinct("item").alias("m"), F.count_distinct("user_id").alias("n"),
        F.count(F.lit(1)).alias("cells"), F.min(positive).alias("low"),
        F.max(positive).alias("high"), F.sum(F.col("value") * F.col("value")).alias("sq"),
        F.count_if(F.col("value").isNull() | F.isnan("value")).alias("bad"),
        F.count_if(F.col("value") < 0).alias("neg"),
        F.bit_xor(F.xxhash64("item", "user_id", "value")).alias("fp")).first()
    return MatrixFacts(int(row["m"]), int(row["n"]), int(row["cells"]), row["low"],
                       row["high"], float(row["sq"] or 0.0), int(row["fp"] or 0),
                       int(row["bad"] or 0), int(row["neg"] or 0))


def check_rank(rank: int, facts: MatrixFacts, init: str) -> None:
    if init not in INITS:
        raise ValueError(f"unknown initializer {init!r}; expected one of {INITS}")
    if facts.cells == 0:
        raise ValueError("the rating matrix is empty")
    if facts.invalid:
        raise ValueError(f"the matrix has {facts.invalid} null or NaN cells")
    if rank is None or rank < 1:
        raise ValueError(f"rank must be at least 1, got {rank}")
    if init == "nndsvd" and rank > min(facts.m, facts.n):
        raise ValueError(f"NNDSVD needs rank <= min(m, n) = {min(facts.m, facts.n)}, "
                         f"got {rank}")
    if init == "random" and facts.high is None:
        raise ValueError("the random start needs at least one positive cell")


# ----------------------------------------------------------------------
# Starting factors.


def random_item_factors(axis: ItemAxis, rank: int, low: float, high: float,
                        seed: int) -> np.ndarray:
    """W0 entries low + (high - low) * u, with u hashed from (seed, 'W', k, item)."""
    draws = axis.frame.select("idx", F.transform(
        F.sequence(F.lit(0), F.lit(rank - 1)),
        lambda k: F.lit(low) + F.lit(high - low) * seeded_uniform(seed, "W", k, F.col("item"))
    ).alias("w")).toArrow()
    W = np.zeros((axis.size, rank))
    idx = draws.column("idx").to_numpy()
    W[idx] = np.asarray(draws.column("w").combine_chunks().flatten().to_numpy()).reshape(-1, rank)
    return W


def random_user_factors(rank: int, low: float, high: float, seed: int) -> F.Column:
    """H0 column for a frame with ``user_id``: hashed from (seed, 'H', k, user)."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(rank - 1)),
        lambda k: F.lit(low) + F.lit(high - low) * seeded_uniform(seed, "H", k, F.col("user_id")))


def nndsvd_factors(sigma: np.ndarray, items: np.ndarray, users: DataFrame,
                   rank: int) -> tuple[np.ndarray, DataFrame]:
    """NNDSVD start (Boutsidis and Gallopoulos 2008) from singular triplets.

    Component 0 is sqrt(s)|u| and sqrt(s)|v|. Later components keep the
    positive parts when ||u+|| ||v+|| >= ||u-|| ||v-|| and the negative parts
    otherwise, each divided by max(its norm, 1e-12) and scaled by
    sqrt(s * max(p, q)). The item side is small and computed here; the user
    side needs two norms per component (one aggregate) and is then a
    per-user expression.
    """
    v = F.col("v")
    halves = {sign: [F.greatest(sign * v[c], F.lit(0.0)) for c in range(rank)] for sign in (1, -1)}
    squares = users.agg(F.array(*[F.sum(x * x) for sign in (1, -1) for x in halves[sign]])).first()[0]
    user_norms = np.sqrt(np.array([x or 0.0 for x in squares]).reshape(2, rank))
    sides = np.stack([np.maximum(items[:, :rank], 0), np.maximum(-items[:, :rank], 0)])
    item_norms = np.sqrt(np.einsum("sir,sir->sr", sides, sides))
    weights = item_norms * user_norms
    side = np.argmax(weights, axis=0)  # the positive one where both weigh the same
    pick = side, np.arange(rank)
    stretch = np.sqrt(sigma[:rank] * weights[pick])
    W = sides[side, :, np.arange(rank)].T * (stretch / np.maximum(item_norms[pick], NORM_FLOOR))
    scales = stretch / np.maximum(user_norms[pick], NORM_FLOOR)
    # The leading vectors have one sign up to rounding, so they are taken whole.
    W[:, 0] = np.sqrt(sigma[0]) * np.abs(items[:, 0])
    terms = [np.sqrt(sigma[0]).item() * F.abs(v[0])]
    terms += [float(scales[c]) * halves[1 - 2 * int(side[c])][c] for c in range(1, rank)]
    return W, users.select("user_id", F.array(*terms).alias("h"))


# ----------------------------------------------------------------------
# The blocked step, for several fits at once.
#
# State rows carry the id of their fit, so one pass (one Spark job) advances
# every pending fit by one step; the item factors of all of them are
# broadcast together. Each fit still follows exactly its own updates.


def _pack(batches):
    """State rows as packs of at most ``PACK_CELLS`` cells, or of a single user."""
    for batch in batches:
        fits = batch.column("fit").to_numpy()
        for fid in np.unique(fits):
            mine = batch.filter(pa.array(fits == fid))
            group = list_parts(mine.column("idx"))[0][1:] // PACK_CELLS
            cuts = [0, *np.flatnonzero(np.diff(group)) + 1, len(group)]
            for lo, hi in zip(cuts, cuts[1:]):
                part = mine.slice(lo, hi - lo)
                offsets, idx = list_parts(part.column("idx"))
                arrays = (part.column("user_id").to_numpy(), np.diff(offsets), idx,
                          list_parts(part.column("val"))[1], list_parts(part.column("h"))[1])
                yield pa.RecordBatch.from_arrays([pa.array([fid], pa.int32())] + [
                    pa.array([np.asarray(array, dtype).tobytes()], pa.binary())
                    for array, dtype in zip(arrays, PACK_TYPES.values(), strict=True)],
                    schema=arrow_schema(PACK_SCHEMA))


def _arrays(columns) -> list[np.ndarray]:
    """A pack's arrays, in the order of ``PACK_TYPES``, from the bytes of its columns."""
    return [np.frombuffer(data, dtype)
            for data, dtype in zip(columns, PACK_TYPES.values(), strict=True)]


def _unpack(batches):
    schema = arrow_schema(STATE_SCHEMA)
    for batch in batches:
        for fid, *columns in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            users, lengths, idx, val, h = _arrays(columns)
            offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(users), fid), pa.int32()), pa.array(users),
                pa.ListArray.from_arrays(offsets, pa.array(idx), type=schema.field("idx").type),
                pa.ListArray.from_arrays(offsets, pa.array(val), type=schema.field("val").type),
                fixed_lists(h.reshape(len(users), -1), schema.field("h").type)], schema=schema)


def _packed(state: DataFrame, blocks: int) -> RDD:
    return state.repartition(blocks, "user_id").mapInArrow(_pack, PACK_SCHEMA).rdd.map(tuple)


def _unpacked(packs: RDD) -> DataFrame:
    return SparkSession.active().createDataFrame(packs, PACK_SCHEMA, verifySchema=False).mapInArrow(
        _unpack, STATE_SCHEMA)


def _is_pack(row: tuple) -> bool:
    """Tells a pack from a slice of the sums, which is a pair of key and values."""
    return len(row) > 2


def _is_slice(row: tuple) -> bool:
    return len(row) == 2


def _user_sums(columns: np.ndarray, idx: np.ndarray, val: np.ndarray,
               starts: np.ndarray) -> np.ndarray:
    """Per user, the sum of its cells' values times their items' factors.

    ``columns`` is W^T. Every user has a cell. One component at a time keeps the
    intermediate results small.
    """
    return np.stack([np.add.reduceat(column[idx] * val, starts) for column in columns], axis=1)


def _sum_size(m: int, r: int) -> int:
    """Length of a step's sums: V H'^T, both Gram matrices, the movement and the cross term."""
    return m * r + 2 * r * r + 2


def _step_runner(carriers: list, keep: bool):
    """One step of every fit over its users' packs, as slices of the sums over them.

    The carriers hold all item factors since those packs were stored. The steps before the
    last are done again here, which gives the users' factors of today. Only with ``keep``
    do packs with the new factors leave the task.
    """
    def run(packs):
        steps = [{fid: (np.ascontiguousarray(W.T), gram) for fid, (W, gram) in carrier.value.items()}
                 for carrier in carriers]
        sums = {}
        for fid, *columns in packs:
            if fid not in steps[-1]:
                continue
            _, lengths, idx, val, h = _arrays(columns)
            r, m = steps[-1][fid][0].shape
            total = sums.setdefault(fid, np.zeros(_sum_size(m, r)))
            idx, starts = idx.astype(np.intp), np.cumsum(lengths) - lengths
            new = h.reshape(len(lengths), r)
            for factors, gram in (models[fid] for models in steps):
                H = new
                num = _user_sums(factors, idx, val, starts)
                new = H * num / (H @ gram + EPS)
            for k in range(r):
                total[k * m:(k + 1) * m] += np.bincount(
                    idx, weights=np.repeat(new[:, k], lengths) * val, minlength=m)
            total[m * r:] += np.concatenate([
                (new.T @ new).ravel(), (H.T @ H).ravel(),
                [np.sum((H - new) ** 2), np.sum(H * num)]])
            if keep:
                yield fid, *columns[:-1], new.tobytes()
        for fid, total in sums.items():
            yield from slices(fid, total)
    return run


def _loss_runner(bc, r: int):
    def run(batches):
        W = bc.value
        total = np.zeros(r * r + 1)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            offsets, idx = list_parts(batch.column("idx"))
            _, val = list_parts(batch.column("val"))
            H = list_parts(batch.column("h"))[1].reshape(batch.num_rows, r)
            num = segment_sum(W[idx] * val[:, None], offsets, r)
            total += np.append((H.T @ H).ravel(), np.sum(H * num))
        yield partial_batch(0, total)
    return run


def reconstruction_loss(spark: SparkSession, state: DataFrame, W: np.ndarray,
                        square_sum: float) -> float:
    """sum over all m*n cells of (V - W H)^2, absent cells counting as 0.

    Expanded as ||V||^2 - 2 sum_cells v (w . h) + trace((W^T W)(H H^T)), so
    the m*n products are never formed.
    """
    r = W.shape[1]
    bc = spark.sparkContext.broadcast(W)
    try:
        partials = state.select("idx", "val", "h").mapInArrow(_loss_runner(bc, r),
                                                                PARTIAL_SCHEMA)
        sums = gather_partials(partials, {0: r * r + 1}, state.rdd.getNumPartitions())[0]
    finally:
        bc.unpersist()
    gram_h = sums[:-1].reshape(r, r)
    return float(max(square_sum - 2.0 * sums[-1] + np.sum((W.T @ W) * gram_h), 0.0))


# ----------------------------------------------------------------------
# The fit.


@dataclass
class FitResult:
    spark: SparkSession
    axis: ItemAxis
    W: np.ndarray
    state: DataFrame          # (user_id, idx, val, h), read from a written table
    rank: int
    iterations: int
    delta: float
    converged: bool
    loss: float
    facts: MatrixFacts
    trace: list = field(default_factory=list)   # (step, delta, loss)
    folder: str = ""

    def item_factors(self) -> DataFrame:
        rows = [(self.axis.labels[i], [float(x) for x in self.W[i]])
                for i in range(self.axis.size)]
        return self.spark.createDataFrame(rows, "item string, w array<double>")

    def user_factors(self) -> DataFrame:
        return self.state.select("user_id", "h")

    def factor_rows(self) -> DataFrame:
        """Long form (side, id, k, value): 'W' per item, 'H' per user."""
        rows = [("W", self.axis.labels[i], k, float(self.W[i, k]))
                for i in range(self.axis.size) for k in range(self.rank)]
        items = self.spark.createDataFrame(rows, FACTOR_ROW_SCHEMA)
        users = self.state.select(F.lit("H").alias("side"),
                                  F.col("user_id").cast("string").alias("id"),
                                  F.posexplode("h").alias("k", "value"))
        return items.unionByName(users.select("side", "id", F.col("k").cast("int").alias("k"),
                                              "value"))

    def report(self) -> DataFrame:
        return self.spark.createDataFrame(
            [(self.rank, self.iterations, float(self.delta), bool(self.converged),
              float(self.loss))],
            "rank int, iterations int, delta double, converged boolean, loss double")

    def trace_frame(self) -> DataFrame:
        return self.spark.createDataFrame(
            [(int(s), float(d), float(l)) for s, d, l in self.trace],
            "step int, delta double, loss double")


@dataclass
class FitSpec:
    """One factorization to run: the cells and the settings of the fit."""
    cells: DataFrame
    rank: int = DEFAULT_RANK
    init: str = "nndsvd"
    max_iter: int = DEFAULT_MAX_ITER
    tol: float = DEFAULT_TOL
    seed: int = DEFAULT_SEED
    folder: str | None = None
    facts: MatrixFacts | None = None
    start: tuple | None = None


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


# A save is one table: the state rows plus item-factor, trace and meta rows,
# told apart by ``kind`` and by the fit they belong to; the commit marker of
# the write makes it complete.
SAVE_SCHEMA = T.StructType(STATE_SCHEMA.fields + [
    T.StructField("kind", T.StringType()),
    T.StructField("item_idx", T.IntegerType()),
    T.StructField("w", T.ArrayType(T.DoubleType())),
    T.StructField("step", T.IntegerType()),
    T.StructField("delta", T.DoubleType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("meta", T.StringType()),
])


def _save(spark, folder, state, runs, trace_rows):
    """Write the next save of the given runs; ``state`` rows carry their fit id."""
    import json
    names = [f.name for f in SAVE_SCHEMA.fields]
    rows = []
    for run in runs:
        fid = run.fid
        rows += [dict(fit=fid, kind="item", item_idx=i, w=[float(x) for x in run.W[i]])
                 for i in range(run.W.shape[0])]
        rows += [dict(fit=fid, kind="trace", step=int(s), delta=float(d),
                      loss=None if l is None else float(l)) for s, d, l in trace_rows[fid]]
        meta = dict(run.expected, step=run.step, tol=run.spec.tol,
                    delta=None if math.isinf(run.delta) else float(run.delta))
        rows.append(dict(fit=fid, kind="meta", step=int(run.step),
                         meta=json.dumps(meta, sort_keys=True)))
    local = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SAVE_SCHEMA)
    users = state.select("fit", "user_id", "idx", "val", "h", F.lit("state").alias("kind"),
                         *[F.lit(None).cast(f.dataType).alias(f.name)
                           for f in SAVE_SCHEMA.fields[6:]])
    latest = _latest_save(spark, folder, complete=False)
    path = f"{folder}/save-{(latest[0] + 1 if latest else 0):06d}"
    users.unionByName(local).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _latest_save(spark, folder, complete: bool = True):
    """(index, path) of the newest complete save in a folder, or None."""
    from shelfrank.session import child_names, path_exists
    best = None
    for name in child_names(spark, folder):
        if name.startswith("save-") and (not complete or
                                         path_exists(spark, f"{folder}/{name}/_SUCCESS")):
            step = int(name[len("save-"):])
            if best is None or step > best[0]:
                best = (step, f"{folder}/{name}")
    return best


def _load_run(spark, run, table, fid_in_table, folder):
    """Restore a run from a save table: None when the table does not hold it,
    else whether the saved fit is finished."""
    import json
    mine = table.where(F.col("fit") == fid_in_table)
    meta_row = mine.where(F.col("kind") == "meta").select("meta").first()
    if meta_row is None:
        return None
    meta = json.loads(meta_row["meta"])
    for key, value in run.expected.items():
        if meta.get(key) != value:
            raise ValueError(f"the fit folder {folder} holds a fit with "
                             f"{key}={meta.get(key)!r}, not {value!r}")
    m, r = run.axis.size, run.spec.rank
    items = mine.where(F.col("kind") == "item").select("item_idx", "w").toArrow()
    W = np.zeros((m, r))
    W[items.column("item_idx").to_numpy()] = np.asarray(
        items.column("w").combine_chunks().flatten().to_numpy()).reshape(-1, r)
    run.W = W
    run.step = int(meta["step"])
    run.delta = math.inf if meta.get("delta") is None else float(meta["delta"])
    run.state = mine.where(F.col("kind") == "state").select(
        F.lit(run.fid).cast("int").alias("fit"), "user_id", "idx", "val", "h")
    history = _read_or_none(spark, f"{folder}/save-*")
    rows = [] if history is None else (
        history.where((F.col("fit") == fid_in_table) & (F.col("kind") == "trace")
                      & (F.col("step") <= run.step))
        .select("step", "delta", "loss").distinct().collect())
    run.trace = sorted((row.step, row.delta, row.loss) for row in rows)
    run.pending = []
    if run.step > 0 and (not run.trace or run.trace[-1][0] != run.step):
        run.pending = [(run.step, run.delta, None)]
    run.converged = run.delta < run.spec.tol
    return run.converged or run.step >= run.spec.max_iter


@dataclass
class _Run:
    fid: int
    spec: FitSpec
    facts: MatrixFacts
    axis: ItemAxis
    expected: dict
    W: np.ndarray | None = None
    state: DataFrame | None = None
    step: int = 0
    delta: float = math.inf
    converged: bool = False
    trace: list = field(default_factory=list)
    pending: list = field(default_factory=list)
    result: FitResult | None = None

    @property
    def done(self) -> bool:
        return self.converged or self.step >= self.spec.max_iter


def _start_state(spark, run: _Run) -> DataFrame:
    spec, facts, axis, r = run.spec, run.facts, run.axis, run.spec.rank
    blocks = user_blocks(spec.cells, axis, block_count(facts.cells))
    if spec.start is not None:
        W, H0 = spec.start
        state0 = blocks.join(H0.select("user_id", "h"), "user_id")
    elif spec.init == "random":
        W = random_item_factors(axis, r, facts.low, facts.high, spec.seed)
        state0 = blocks.withColumn("h", random_user_factors(r, facts.low, facts.high, spec.seed))
    else:
        from shelfrank.operators.svd import leading_triplets
        persisted = blocks.persist()
        trip = leading_triplets(spark, persisted, axis, facts.n, r)
        W, H0 = nndsvd_factors(trip.sigma, trip.items, trip.users, r)
        state0 = persisted.join(H0, "user_id")
    run.W = W
    return state0.select(F.lit(run.fid).cast("int").alias("fit"), "user_id", "idx", "val", "h")


def _finish(spark, run: _Run, state_rows: DataFrame | None) -> FitResult:
    """Write the final save of a run into its own folder and build its result."""
    state = run.state if state_rows is None else state_rows
    if run.pending:
        loss = reconstruction_loss(spark, state, run.W, run.facts.square_sum)
        run.pending[-1] = (run.pending[-1][0], run.pending[-1][1], loss)
    trace_all = run.trace + run.pending
    if state_rows is not None:
        own = state.select(F.lit(0).cast("int").alias("fit"), "user_id", "idx", "val", "h")
        fid, run.fid = run.fid, 0
        table = _save(spark, run.spec.folder, own, [run], {0: trace_all})
        run.fid = fid
        state = table.where((F.col("kind") == "state")).select("user_id", "idx", "val", "h")
    else:
        state = state.select("user_id", "idx", "val", "h")
    run.trace, run.pending = trace_all, []
    if run.trace:
        loss = run.trace[-1][2]
    else:
        loss = reconstruction_loss(spark, state, run.W, run.facts.square_sum)
    return FitResult(spark, run.axis, run.W, state, run.spec.rank, run.step, run.delta,
                     run.converged, float(loss), run.facts, run.trace, run.spec.folder)


def fit_many(spark: SparkSession, specs: list[FitSpec], group_folder: str | None = None,
             save_every: int = 100, stop_after: int | None = None) -> list[FitResult]:
    """Run several fits in lockstep, one Spark job per step for all of them.

    Each spec's ``folder`` receives its final factors (a fresh folder when
    omitted); a spec whose folder already holds a finished fit is loaded, not
    refitted, and one holding progress resumes from it. Progress of the
    group is written every ``save_every`` steps to ``group_folder`` (the
    single spec's own folder when there is one spec). ``stop_after`` stops
    the call after that many steps, raising ``FitStopped``.
    """
    from shelfrank.session import fresh_folder

    runs: list[_Run] = []
    for fid, spec in enumerate(specs):
        spec.folder = spec.folder or fresh_folder(spark, "nmf")
        facts = spec.facts or matrix_facts(spec.cells)
        spec.facts = facts
        check_rank(spec.rank, facts, spec.init)
        axis = item_axis(spark, spec.cells, spec.rank)
        expected = {"rank": spec.rank, "init": spec.init, "seed": spec.seed,
                    "m": axis.size, "n": facts.n, "cells": facts.cells,
                    "fingerprint": facts.fingerprint, "max_iter": spec.max_iter}
        runs.append(_Run(fid, spec, facts, axis, expected))
    group_folder = group_folder or (specs[0].folder if len(specs) == 1 else
                                    fresh_folder(spark, "nmf-group"))
    states = []
    group = _latest_save(spark, group_folder) if len(specs) > 1 else None
    for run in runs:
        own = _latest_save(spark, run.spec.folder)
        if own is not None:
            finished = _load_run(spark, run, spark.read.parquet(own[1]), 0, run.spec.folder)
            if finished:
                run.result = _finish(spark, run, None)
                continue
            if finished is not None and run.spec.folder == group_folder:
                states.append(run.state)
                continue
        if group is not None:
            finished = _load_run(spark, run, spark.read.parquet(group[1]), run.fid,
                                 group_folder)
            if finished is not None:
                if finished:
                    run.result = _finish(spark, run, run.state)
                else:
                    states.append(run.state)
                continue
        states.append(_start_state(spark, run))
    active = [run for run in runs if run.result is None]
    if not active:
        return [run.result for run in runs]
    state = states[0]
    for extra in states[1:]:
        state = state.unionByName(extra)
    if not any(run.step > 0 for run in active) and _latest_save(spark, group_folder) is None:
        state = _save(spark, group_folder, state, active, {run.fid: [] for run in active})
        state = state.where(F.col("kind") == "state").select("fit", "user_id", "idx", "val", "h")
    state = _packed(state, block_count(sum(run.facts.cells for run in active))).persist()
    by_id = {run.fid: run for run in active}
    tasks = state.getNumPartitions()
    # Packs kept in memory, broadcasts since the lineage was cut, and item factors since
    # the packs were stored.
    held, live, models_since = state, [], []
    steps_here = 0
    while by_id:
        models = {fid: (run.W, run.W.T @ run.W) for fid, run in by_id.items()}
        models_since.append(_carrier(
            spark, models, sum(W.nbytes + G.nbytes for W, G in models.values()), live))
        steps_here += 1
        cells = sum(run.facts.cells for run in by_id.values())
        interrupt = stop_after is not None and steps_here >= stop_after
        save = interrupt or steps_here % max(save_every, 1) == 0
        cut = save or steps_here % LINEAGE_STEPS == 0
        keep = cut or len(models_since) * cells >= REPEATED_CELLS * tasks
        out = state.mapPartitions(_step_runner(models_since, keep))
        if keep:
            out.persist()
            if cut:
                out.checkpoint()
        parts = add_up(out.filter(_is_slice) if keep else out, {
            fid: _sum_size(*run.W.shape) for fid, run in by_id.items()}, tasks)
        finished = []
        for fid, run in by_id.items():
            m, r = run.W.shape
            item_sums = parts[fid][:m * r].reshape(r, m).T
            gram_new, gram_old = parts[fid][m * r:-2].reshape(2, r, r)
            moved, cross = parts[fid][-2:]
            W_new = run.W * item_sums / (run.W @ gram_new + EPS)
            prev_loss = run.facts.square_sum - 2.0 * cross + float(np.sum(models[fid][1] * gram_old))
            if run.pending and run.pending[-1][2] is None:
                run.pending[-1] = (run.pending[-1][0], run.pending[-1][1], max(prev_loss, 0.0))
            run.delta = math.sqrt(moved) + float(
                np.linalg.norm(run.W - W_new))
            run.W = W_new
            run.step += 1
            run.converged = run.delta < run.spec.tol
            run.pending.append((run.step, run.delta, None))
            if run.done:
                finished.append(run)
        if finished and not keep:
            out = state.mapPartitions(_step_runner(models_since, True)).persist()
        elif not keep:
            continue
        used, models_since = models_since, []
        state = out.filter(_is_pack)
        for run in finished:
            run.state = _unpacked(state.filter(lambda pack, fid=run.fid: pack[0] == fid))
            run.result = _finish(spark, run, run.state)
            del by_id[run.fid]
        if by_id and save:
            ready = {}
            for run in by_id.values():
                ready[run.fid], run.pending = run.pending[:-1], run.pending[-1:]
                run.trace.extend(ready[run.fid])
            left = list(by_id)
            _save(spark, group_folder, _unpacked(state.filter(lambda pack: pack[0] in left)),
                  list(by_id.values()), ready)
        held.unpersist()
        held = out
        if cut:
            # The packs' own step still names its broadcasts.
            for old in live:
                if old not in used:
                    old.destroy()
            live = [carrier for carrier in live if carrier in used]
        if interrupt and by_id:
            raise FitStopped(f"fit stopped after {steps_here} steps; progress is in "
                             f"{group_folder}")
    held.unpersist()
    return [run.result for run in runs]


def fit(spark: SparkSession, cells: DataFrame, rank: int = DEFAULT_RANK,
        init: str = "nndsvd", max_iter: int = DEFAULT_MAX_ITER, tol: float = DEFAULT_TOL,
        seed: int = DEFAULT_SEED, folder: str | None = None, save_every: int = 100,
        stop_after: int | None = None, facts: MatrixFacts | None = None,
        start: tuple[np.ndarray, DataFrame] | None = None) -> FitResult:
    """Fit W (items x rank) and H (rank x users) with the blocked step.

    ``folder`` is where progress is written (a fresh folder below the shared
    checkpoint folder when omitted). If it already holds progress of the same
    fit, the fit resumes from the newest save. ``stop_after`` stops this call
    after that many steps (raising ``FitStopped``), for planned interruptions.
    ``start`` gives explicit starting factors (item factors as an m x rank
    array in item-axis order, and a frame of (user_id, h)), for warm starts.
    """
    spec = FitSpec(cells, rank, init, max_iter, tol, seed, folder, facts, start)
    return fit_many(spark, [spec], save_every=save_every, stop_after=stop_after)[0]


# ----------------------------------------------------------------------
# The join form of one step.


def _gram(frame: DataFrame, column: str, r: int) -> np.ndarray:
    """The r x r Gram matrix sum_rows x x^T, as a grouped (k, l) aggregate."""
    pairs = (frame.select(F.posexplode(column).alias("k", "xk"), F.col(column).alias("_x"))
             .select("k", "xk", F.posexplode("_x").alias("l", "xl"))
             .groupBy("k", "l").agg(F.sum(F.col("xk") * F.col("xl")).alias("g")))
    G = np.zeros((r, r))
    for row in pairs.collect():
        G[row["k"], row["l"]] = row["g"] or 0.0
    return G


def _update(own: str, num: str, G: np.ndarray, r: int) -> F.Column:
    """own * num / (own G + eps), element-wise, as array functions."""
    gram = F.array(*[F.array(*[F.lit(float(g)) for g in G[k]]) for k in range(r)])
    x, s = F.col(own), F.col(num)

    def component(k):
        den = F.aggregate(F.zip_with(F.element_at(gram, k + 1), x, lambda g, v: g * v),
                          F.lit(EPS), lambda acc, y: acc + y)
        return F.element_at(x, k + 1) * F.coalesce(F.element_at(s, k + 1), F.lit(0.0)) / den

    return F.transform(F.sequence(F.lit(0), F.lit(r - 1)), component)


def step_with_joins(cells: DataFrame, W: DataFrame, H: DataFrame, r: int):
    """One multiplicative step with both factor tables distributed.

    ``W`` is (item, w array), ``H`` is (user_id, h array). Returns the new
    (W', H') frames and (h_delta, w_delta).
    """
    GW = _gram(W, "w", r)
    wv = cells.join(W, "item").groupBy("user_id").agg(F.array(
        *[F.sum(F.col("value") * F.col("w")[k]) for k in range(r)]).alias("num"))
    H_new = (H.join(wv, "user_id", "left")
             .select("user_id", F.col("h"), _update("h", "num", GW, r).alias("h_new")))
    H_new = H_new.select("user_id", F.col("h_new").alias("h"),
                         F.col("h").alias("h_old")).checkpoint()
    GH = _gram(H_new, "h", r)
    vh = cells.join(H_new.select("user_id", "h"), "user_id").groupBy("item").agg(F.array(
        *[F.sum(F.col("value") * F.col("h")[k]) for k in range(r)]).alias("num"))
    W_new = (W.join(vh, "item", "left")
             .select("item", _update("w", "num", GH, r).alias("w_new"), F.col("w")))
    W_new = W_new.select("item", F.col("w_new").alias("w"), F.col("w").alias("w_old")).checkpoint()

    def moved(frame, new, old):
        diff = F.aggregate(F.zip_with(F.col(new), F.col(old), lambda a, b: (a - b) * (a - b)),
                           F.lit(0.0), lambda acc, x: acc + x)
        return frame.agg(F.sum(diff)).first()[0] or 0.0

    h_delta = math.sqrt(moved(H_new, "h", "h_old"))
    w_delta = math.sqrt(moved(W_new, "w", "w_old"))
    return W_new.select("item", "w"), H_new.select("user_id", "h"), (h_delta, w_delta)


@dataclass
class JoinFitResult:
    """A fit whose item and user factors both stay distributed."""
    items: DataFrame     # (item, w)
    users: DataFrame     # (user_id, h)
    rank: int
    iterations: int
    delta: float
    converged: bool
    trace: list = field(default_factory=list)   # (step, delta)

    def factor_rows(self) -> DataFrame:
        items = self.items.select(F.lit("W").alias("side"), F.col("item").alias("id"),
                                  F.posexplode("w").alias("k", "value"))
        users = self.users.select(F.lit("H").alias("side"),
                                  F.col("user_id").cast("string").alias("id"),
                                  F.posexplode("h").alias("k", "value"))
        return items.unionByName(users).select("side", "id", F.col("k").cast("int").alias("k"),
                                               "value")


def fit_with_joins(spark: SparkSession, cells: DataFrame, rank: int = DEFAULT_RANK,
                   max_iter: int = DEFAULT_MAX_ITER, tol: float = DEFAULT_TOL,
                   seed: int = DEFAULT_SEED, facts: MatrixFacts | None = None
                   ) -> JoinFitResult:
    """The fit from the seeded uniform start with the join form of the step.

    Neither factor table reaches the driver; each step checkpoints both. Every cell
    meets its item's factors in a join, so for large matrices ``grid_fit`` ships less.
    """
    facts = facts or matrix_facts(cells)
    check_rank(rank, facts, "random")
    low, high = facts.low, facts.high
    W = cells.select("item").distinct().select("item", F.transform(
        F.sequence(F.lit(0), F.lit(rank - 1)),
        lambda k: F.lit(low) + F.lit(high - low) * seeded_uniform(seed, "W", k, F.col("item"))
    ).alias("w")).checkpoint()
    H = cells.select("user_id").distinct().select(
        "user_id", random_user_factors(rank, low, high, seed).alias("h")).checkpoint()
    trace, step, delta = [], 0, math.inf
    while step < max_iter and not delta < tol:
        W, H, (h_delta, w_delta) = step_with_joins(cells, W, H, rank)
        step += 1
        delta = h_delta + w_delta
        trace.append((step, delta))
    return JoinFitResult(W, H, rank, step, delta, delta < tol, trace)
