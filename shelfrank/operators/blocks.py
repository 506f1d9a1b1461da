"""User blocks: the rating matrix laid out for iterative linear algebra.

Every pass of the factorization and of the singular value decomposition
reads the whole matrix once. To avoid reshuffling the cells on every pass,
they are grouped once per user into one row ``(user_id, idx, val)``, where
``idx`` are positions on the item axis and ``val`` the cell values, and the
rows are hash-partitioned by user into a fixed number of blocks.

The item axis (the distinct items, in binary order) is small enough to be
held by every task: its size is checked against ``item_budget_bytes``
before anything is broadcast, and a matrix whose item axis is larger must
use the join-based step in ``factorization`` instead. A user's row holds at
most one entry per item, so it is bounded by the same check.

Inside a task the per-user work is vectorized with NumPy over Arrow
batches: gathers of item rows for a user's cells, segment sums, and
``bincount`` scatter-adds into item-indexed partial sums, which are then added
up across tasks slice by slice.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest item-axis matrix (items x columns x 8 bytes) shipped to every task.
ITEM_BUDGET_BYTES = 256 * 1024 * 1024
# Target number of cells per user block.
CELLS_PER_BLOCK = 200_000
# No block is planned to hold more cells than this.
MOST_CELLS = 5_000_000


class ItemAxisTooLarge(ValueError):
    """The item axis does not fit the broadcast budget."""


@dataclass
class ItemAxis:
    labels: list[str]
    frame: DataFrame  # (item string, idx int)

    @property
    def size(self) -> int:
        return len(self.labels)


def check_budget(m: int, width: int, budget: int = ITEM_BUDGET_BYTES) -> None:
    need = m * max(width, 1) * 8
    if need > budget:
        raise ItemAxisTooLarge(
            f"item axis of {m} items x {width} columns needs {need} bytes, "
            f"over the broadcast budget of {budget}")


def item_axis(spark: SparkSession, cells: DataFrame, width: int,
              budget: int = ITEM_BUDGET_BYTES) -> ItemAxis:
    """Distinct items of a matrix, sorted in binary (code point) order.

    The number of items is counted first; only when the axis passes the
    budget check is the list brought to the driver.
    """
    from shelfrank.session import ship_package

    ship_package(spark)
    items = cells.select("item").distinct()
    m = items.count()
    check_budget(m, width, budget)
    labels = sorted(row.item for row in items.collect())
    frame = spark.createDataFrame([(label, i) for i, label in enumerate(labels)],
                                  "item string, idx int")
    return ItemAxis(labels, frame)


def block_count(num_cells: int, cells_per_block: int = CELLS_PER_BLOCK) -> int:
    """Number of user blocks: enough for ``cells_per_block`` cells each, at least 2.

    Each pass adds up one set of item sums per block, so there are no more blocks than
    tasks run at once, unless a block would then hold over ``MOST_CELLS`` cells.
    """
    at_once = SparkSession.active().sparkContext.defaultParallelism
    return max(2, min(math.ceil(num_cells / cells_per_block), at_once),
               math.ceil(num_cells / MOST_CELLS))


def user_blocks(cells: DataFrame, axis: ItemAxis, num_blocks: int) -> DataFrame:
    """One row per user: (user_id, idx array<int>, val array<double>), idx ascending."""
    indexed = cells.join(F.broadcast(axis.frame), "item")
    grouped = (indexed.repartition(num_blocks, "user_id")
               .groupBy("user_id")
               .agg(F.sort_array(F.collect_list(F.struct("idx", "value"))).alias("c")))
    return grouped.select("user_id", F.col("c.idx").alias("idx"),
                          F.col("c.value").alias("val"))


# ----------------------------------------------------------------------
# In-task helpers over Arrow batches of user rows.


def list_parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (starting at 0) and flat values of a list column."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = column.offsets.to_numpy(zero_copy_only=False).astype(np.int64)
    offsets = offsets - offsets[0]
    values = column.flatten().to_numpy(zero_copy_only=False)
    return offsets, values


def segment_sum(rows: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Sum ``rows`` over consecutive segments given by ``offsets``."""
    count = len(offsets) - 1
    out = np.zeros((count, width))
    if rows.shape[0] == 0 or count == 0:
        return out
    lengths = np.diff(offsets)
    if lengths.min() > 0:
        return np.add.reduceat(rows, offsets[:-1], axis=0)
    owner = np.repeat(np.arange(count), lengths)
    np.add.at(out, owner, rows)
    return out


def scatter_items(idx: np.ndarray, weights: np.ndarray, m: int) -> np.ndarray:
    """Item-indexed sums: out[i, k] = sum of weights[c, k] over cells c of item i."""
    width = weights.shape[1]
    out = np.empty((m, width))
    for k in range(width):
        out[:, k] = np.bincount(idx, weights=weights[:, k], minlength=m)
    return out


def fixed_lists(matrix: np.ndarray, list_type: pa.DataType) -> pa.Array:
    """A list<double> column holding the rows of a 2-D array."""
    rows, width = matrix.shape
    offsets = pa.array(np.arange(rows + 1, dtype=np.int32) * width, type=pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), type=pa.float64()),
                                    type=list_type)


def arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(schema)


# Sums over all users leave a task as slices of one flat vector: where the slice starts and
# its bytes. ``fit`` tells apart the vectors of several fits.
PARTIAL_SCHEMA = T.StructType([
    T.StructField("fit", T.IntegerType()),
    T.StructField("start", T.LongType()),
    T.StructField("part", T.BinaryType()),
])
# Numbers in one slice.
SLICE = 1 << 16
# Vectors smaller than this (over all tasks) are added up on the driver directly, which
# saves a shuffle.
DIRECT_PARTIAL_BYTES = 64 * 1024 * 1024


def partial_batch(fit: int, vector: np.ndarray) -> pa.RecordBatch:
    """The slices of a task's sums, without those that are all zero."""
    starts = [lo for lo in range(0, vector.size, SLICE) if vector[lo:lo + SLICE].any()]
    return pa.RecordBatch.from_arrays([
        pa.array([fit] * len(starts), pa.int32()), pa.array(starts, pa.int64()),
        pa.array([vector[lo:lo + SLICE].tobytes() for lo in starts], pa.binary())],
        schema=arrow_schema(PARTIAL_SCHEMA))


def _add_slices(batches):
    sums = {}
    for batch in batches:
        for fit, start, part in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            values = np.frombuffer(part)
            sums[fit, start] = sums[fit, start] + values if (fit, start) in sums else values
    for (fit, start), values in sums.items():
        yield pa.RecordBatch.from_arrays([
            pa.array([fit], pa.int32()), pa.array([start], pa.int64()),
            pa.array([values.tobytes()], pa.binary())], schema=arrow_schema(PARTIAL_SCHEMA))


def gather_partials(partials: DataFrame, sizes: dict[int, int],
                    tasks: int) -> dict[int, np.ndarray]:
    """The sum of all tasks' vectors, per fit; ``sizes`` are their lengths.

    Where ``tasks`` copies of them exceed ``DIRECT_PARTIAL_BYTES``, tasks add up the slices
    first, so the driver receives every slice once.
    """
    if tasks * 8 * sum(sizes.values()) > DIRECT_PARTIAL_BYTES:
        slices = sum(math.ceil(size / SLICE) for size in sizes.values())
        partials = partials.repartition(min(slices, tasks), "fit", "start").mapInArrow(
            _add_slices, PARTIAL_SCHEMA)
    table = partials.toArrow()
    sums = {fit: np.zeros(size) for fit, size in sizes.items()}
    for fit, start, part in zip(*(column.to_pylist() for column in table.columns), strict=True):
        values = np.frombuffer(part)
        sums[fit][start:start + values.size] += values
    return sums


def slices(fit: int, vector: np.ndarray):
    """A task's sums as pairs of (fit, start) and values, without slices that are all zero."""
    for start in range(0, vector.size, SLICE):
        if vector[start:start + SLICE].any():
            yield (fit, start), vector[start:start + SLICE]


def add_up(pairs: RDD, sizes: dict[int, int], tasks: int) -> dict[int, np.ndarray]:
    """``gather_partials`` for sums that tasks return as ``slices``."""
    if tasks * 8 * sum(sizes.values()) > DIRECT_PARTIAL_BYTES:
        count = sum(math.ceil(size / SLICE) for size in sizes.values())
        pairs = pairs.reduceByKey(np.add, min(count, tasks))
    sums = {fit: np.zeros(size) for fit, size in sizes.items()}
    for (fit, start), values in pairs.collect():
        sums[fit][start:start + values.size] += values
    return sums
