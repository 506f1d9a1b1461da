"""Exact top-k search by inner product over an impact-ordered index.

Vectors are lists of whole numbers. A block's components are postings, put into
segments by the power of two of their size, largest first. A query adds up one
segment after another; what is still to come is bounded by the next segment's
size, so each candidate's score lies between two limits. Once all but a few
candidates have provably lost, the search stops and scores the rest exactly.

Queries and candidates meet block by block: a task holds one block of each, of
a fixed size. Vectors that are null, or hold null or non-finite components, take
no part; only vectors with the same number of components are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.session import checkpoint_root, ship_package
from shelfrank.sources.tables import table_path

CANDIDATE_BLOCK = 16_384
QUERY_BLOCK = 4_096
QUERIES_AT_ONCE = 64
FOUND_SCHEMA = "query_row long, query_id long, row long, vec_id long, score long"


def search_block(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, ids: np.ndarray,
                 k: int) -> Iterator[np.ndarray]:
    """For each query, the positions of its k best vectors, ties to smaller ids.

    ``own[i]`` is the position of query i among the vectors, or -1.
    """
    size = np.abs(vectors)
    highest = int(size.max(initial=0)).bit_length()
    segments = []
    rest = np.ones(vectors.shape)
    for level in range(highest - 1, -1, -1):
        inside = (size >= 2**level) & (size < 2 ** (level + 1))
        rest = rest - inside
        segments.append((np.where(inside, vectors, 0).astype(np.float64).T, rest.T, 2**level - 1))
    few = max(8 * k, len(vectors) // 64)
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        asked = queries[at:at + QUERIES_AT_ONCE]
        real, strength = asked.astype(np.float64), np.abs(asked).astype(np.float64)
        known = np.zeros((len(asked), len(vectors)))
        possible = np.ones(known.shape, dtype=bool)
        for postings, missing, most in segments:
            known += real @ postings
            slack = most * (strength @ missing) if most else np.zeros(known.shape)
            # Sums of whole numbers are exact here up to 2^53; above, rounding is allowed for.
            slack += np.abs(known).max() * 2.0**-40 if np.abs(known).max() > 2**52 else 0
            least = known - slack
            mine = own[at:at + len(asked)]
            least[np.flatnonzero(mine >= 0), mine[mine >= 0]] = -np.inf
            if len(vectors) > k:
                bar = np.partition(least, -k, axis=1)[:, -k]
                possible = known + slack >= bar[:, None]
            if possible.sum(axis=1).max() <= few:
                break
        for i, query in enumerate(asked):
            members = np.flatnonzero(possible[i])
            members = members[members != own[at + i]]
            scores = vectors[members] @ query
            best = np.lexsort((ids[members], -scores))[:k]
            yield np.stack([members[best], scores[best]])


def _whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """Valid vectors as whole numbers, each row with a number of its own."""
    parts = F.transform("embedding", lambda x: x.cast("double"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) |
                   (F.abs(x.cast("double")) == float("inf")))
    return (vectors.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & ~bad)
            .select(F.col("vec_id").cast("long"), F.monotonically_increasing_id().alias("row"),
                    F.transform(parts, lambda x: F.floor(x * scale).cast("long")).alias("parts"),
                    F.size("embedding").alias("width")))


def top_k(vectors: DataFrame, is_query, k: int = 5, scale: int = 256) -> DataFrame:
    """The k best other rows for each row where the column ``is_query`` holds."""
    spark = vectors.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    rows = _whole_numbers(vectors, scale).checkpoint()
    asked = rows.where(is_query)
    candidate_blocks = max(1, math.ceil(rows.count() / CANDIDATE_BLOCK))
    query_blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))

    def dealt(frame, own, other, among, copies, role):
        return frame.select("*", F.pmod(F.xxhash64("row"), F.lit(among)).alias(own),
                            F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other),
                            F.lit(role).alias("asked"))

    both = dealt(rows, "candidate_block", "query_block", candidate_blocks, query_blocks, False) \
        .unionByName(dealt(asked, "query_block", "candidate_block", query_blocks,
                           candidate_blocks, True))

    def search(table: pa.Table) -> pa.Table:
        role = table["asked"].to_numpy()
        row, ids = table["row"].to_numpy(), table["vec_id"].to_numpy()
        parts = table["parts"].combine_chunks().flatten().to_numpy().reshape(len(row), -1)
        order = np.argsort(row[~role])
        known = row[~role][order]
        queries, query_rows, query_ids = parts[role], row[role], ids[role]
        vectors, own_ids = parts[~role][order], ids[~role][order]
        found = []
        if len(known) and len(queries):
            at = np.minimum(np.searchsorted(known, query_rows), len(known) - 1)
            own = np.where(known[at] == query_rows, at, -1)
            for i, (best, scores) in enumerate(search_block(queries, vectors, own, own_ids, k)):
                found.append((np.full(len(best), query_rows[i]), np.full(len(best), query_ids[i]),
                              known[best], own_ids[best], scores))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else \
            [np.zeros(0, dtype=np.int64)] * 5
        return pa.table(dict(zip(["query_row", "query_id", "row", "vec_id", "score"], columns,
                                 strict=True)))

    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    return (both.groupBy("width", "candidate_block", "query_block")
            .applyInArrow(search, FOUND_SCHEMA)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all the others."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return top_k(vectors, F.col("vec_id") % 50 == 0)
