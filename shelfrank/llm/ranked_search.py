"""Ranked lexical search: the best documents for each item of a query set.

Documents are indexed in blocks. A block lists, for each term of the queries, the
documents that hold it with the term's impact there; a document's score is the sum of
impact times term weight over the query's terms.

A query takes its terms one at a time, the rarest first. At first each new document gets
an accumulator. Once the terms still to come can't lift a new document to the k-th best
partial score, no more are created, and the others are brought up to their exact scores.
A task carries each query's k-th best score from block to block, so later blocks create
few accumulators.

Terms are the longest runs of letters A-Z and a-z, digits and characters outside ASCII;
only A-Z are taken as a-z. Null and empty texts hold no terms and are never found, nor
are documents without a term of positive weight. Repeated rows of documents are ranked one
by one; query rows with the same id make one query. Ties go to the smaller document id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm import words as wd
from shelfrank.session import fresh_folder, ship_package
from shelfrank.sources.tables import table_path

BLOCK_DOCUMENTS = 1 << 16
BLOCK_POSTINGS = 1 << 21
QUERY_TERMS = 1 << 20
INDEX_SCHEMA = ("doc_ids array<long>, sizes array<long>, terms array<int>, ends array<long>, "
                "places array<int>, times array<int>")

GAPS = np.ones(256, dtype=bool)
for _first, _last in (("0", "9"), ("A", "Z"), ("a", "z")):
    GAPS[ord(_first):ord(_last) + 1] = False
GAPS[128:] = False


def query_terms(queries: DataFrame, id_column: str) -> DataFrame:
    """(query, term) once for each term of each query; terms are 64-bit hashes."""
    ship_package(queries.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in wd.pieces(batch.column(1)):
                words = wd.words_of(piece, fold_case=True, gaps=GAPS)
                rows = np.repeat(np.arange(piece.rows) + piece.first, np.diff(words.bounds))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(words.hashes.view(np.int64))],
                    names=["query", "term"])

    schema = queries.select(F.col(id_column).alias("query")).schema.add("term", "long")
    return queries.select(id_column, "text").mapInArrow(wd.released(run), schema).distinct()


def index_documents(documents: DataFrame, terms: np.ndarray) -> DataFrame:
    """Blocks of documents: ids, numbers of terms, and postings of the given sorted terms.

    The postings of ``terms[i]`` are its documents' places in the block and how often each
    holds it; ``ends`` says where they end. Documents without any term are left out.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(terms)
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, count, postings = shared.value, [], 0, 0

        def block() -> pa.RecordBatch:
            ids, sizes, terms, places, times = map(np.concatenate, zip(*held, strict=True))
            order = np.argsort(terms, kind="stable")
            found, ends = np.unique(terms[order], return_counts=True)
            columns = [ids, sizes, found.astype(np.int32), np.cumsum(ends),
                       places[order].astype(np.int32), times[order].astype(np.int32)]
            return pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c))
                 for c in columns],
                names=["doc_ids", "sizes", "terms", "ends", "places", "times"])

        for batch in batches:
            doc_ids = batch.column(0).to_numpy(zero_copy_only=False)
            for piece in wd.pieces(batch.column(1)):
                words = wd.words_of(piece, fold_case=True, gaps=GAPS)
                sizes = np.diff(words.bounds)
                full = np.flatnonzero(sizes)
                if not len(full):
                    continue
                hashes = words.hashes.view(np.int64)
                term = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[term] == hashes
                row = np.repeat(np.cumsum(sizes > 0) - 1, sizes)[hit]
                keys, times = np.unique(row * len(known) + term[hit], return_counts=True)
                held.append((doc_ids[piece.first + full], sizes[full], keys % len(known),
                             keys // len(known) + count, times))
                count += len(full)
                postings += len(keys)
                if count >= BLOCK_DOCUMENTS or postings >= BLOCK_POSTINGS:
                    yield block()
                    held, count, postings = [], 0, 0
        if held:
            yield block()

    return (documents.where(F.col("doc_id").isNotNull())
            .select(F.col("doc_id").cast("long"), "text").mapInArrow(wd.released(run), INDEX_SCHEMA))


class Best:
    """A query's k best documents so far: scores and ids, best first."""

    def __init__(self, k: int):
        self.k = k
        self.scores, self.ids = np.zeros((2, 0), dtype=np.int64)

    @property
    def bar(self) -> int:
        """The score that a new document must reach."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]


def search_block(lists: list[tuple[int, np.ndarray, np.ndarray]], doc_ids: np.ndarray,
                 best: Best) -> int:
    """Add a block's documents to a query's best; returns how many accumulators it took.

    ``lists`` holds (weight, places, impacts) of the query's terms, the rarest first.
    """
    bounds = [weight * int(impacts.max()) for weight, _, impacts in lists]
    rest = sum(bounds)
    sums, held, creating = np.zeros(len(doc_ids), dtype=np.int64), np.zeros(0, dtype=np.int64), True
    for (weight, places, impacts), bound in zip(lists, bounds, strict=True):
        if creating:
            bar = best.bar
            if len(held) >= best.k:
                partial = sums[held]
                bar = max(bar, int(np.partition(partial, -best.k)[-best.k]))
            creating = rest >= bar
        if creating:
            held = np.union1d(held, places)
            sums[places] += weight * impacts
        elif len(held):
            at = np.minimum(np.searchsorted(places, held), len(places) - 1)
            same = places[at] == held
            sums[held[same]] += weight * impacts[at[same]]
        rest -= bound
    enough = held[sums[held] >= best.bar]
    if len(enough):
        best.add(sums[enough], doc_ids[enough])
    return len(held)


def _search(index: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], total: tuple[int, int],
            k: int) -> DataFrame:
    """(query, doc_id, score) of each task's best documents for each query."""
    shared = index.sparkSession.sparkContext.broadcast(queries)
    documents, all_terms = total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in shared.value]
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, sizes, terms, ends, places, times = (
                    c[row].values.to_numpy().astype(np.int64) for c in batch.columns)
                length = 50 + 50 * sizes * documents // all_terms
                impacts = 1_000_000_000 * times // (1000 * times + 20 * length[places])
                starts = np.concatenate([[0], ends[:-1]])
                for (asked, weights), found in zip(shared.value, best, strict=True):
                    at = np.searchsorted(terms, asked)
                    here = at < len(terms)
                    here[here] = terms[at[here]] == asked[here]
                    spans = zip(weights[here].tolist(), starts[at[here]], ends[at[here]], strict=True)
                    lists = [(w, places[a:b], impacts[a:b]) for w, a, b in spans]
                    if lists:
                        search_block(lists, doc_ids, found)
        for query, found in enumerate(best):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found.ids), query, dtype=np.int32)), pa.array(found.ids),
                 pa.array(found.scores)], names=["number", "doc_id", "score"])

    return index.mapInArrow(wd.released(run), "number int, doc_id long, score long")


def _search_share(documents: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The best documents for a bounded number of queries."""
    spark = documents.sparkSession
    rows = asked.groupBy("query").agg(F.collect_set("term").alias("terms")).orderBy("query").collect()
    terms = np.unique(np.array([t for r in rows for t in r["terms"]], dtype=np.int64))
    if not len(terms):
        terms = np.zeros(1, dtype=np.int64)
    folder = fresh_folder(spark, "postings")
    index_documents(documents, terms).write.parquet(folder)
    index = spark.read.parquet(folder)
    n, size = index.select(F.sum(F.size("doc_ids").cast("long")),
                           F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    n, size = n or 0, size or 1
    holders = np.zeros(len(terms), dtype=np.int64)
    lists = index.select(F.explode(F.arrays_zip("terms", F.transform("ends", lambda end, i: (
        end - F.when(i > 0, F.get("ends", i - 1)).otherwise(0))).alias("found"))).alias("list"))
    for term, found in lists.groupBy("list.terms").agg(F.sum("list.found")).collect():
        holders[term] = found
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(df) + 1)))
                        for df in holders], dtype=np.int64)
    queries = []
    for row in rows:
        own = np.searchsorted(terms, np.array(row["terms"], dtype=np.int64))
        own = own[np.lexsort((own, holders[own]))]
        own = own[weights[own] > 0]
        queries.append((own, weights[own]))
    numbered = spark.createDataFrame([(i, r["query"]) for i, r in enumerate(rows)],
                                     f"number int, query {asked.schema['query'].dataType.simpleString()}")
    order = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
    return (_search(index, queries, (n, size), k).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).join(F.broadcast(numbered), "number")
            .select("query", "rank", "doc_id", "score"))


def ranked_documents(documents: DataFrame, queries: DataFrame, k: int = 50,
                     id_column: str = "item_id") -> DataFrame:
    """(query id, rank, doc_id, score) of the k best documents for each query.

    Queries are searched in shares of about ``QUERY_TERMS`` terms.
    """
    folder = fresh_folder(documents.sparkSession, "query-terms")
    query_terms(queries, id_column).write.parquet(folder)
    asked = documents.sparkSession.read.parquet(folder)
    shares = max(1, math.ceil(asked.count() / QUERY_TERMS))
    share = F.pmod(F.xxhash64("query"), F.lit(shares))
    found = None
    for i in range(shares):
        part = _search_share(documents, asked.where(share == i), k)
        found = part if found is None else found.unionByName(part)
    return found.withColumnRenamed("query", id_column)


def benchmark_matches(spark, data_dir: str) -> DataFrame:
    """The fifty best documents for each benchmark item."""
    return ranked_documents(spark.read.parquet(table_path(data_dir, "documents")),
                            spark.read.parquet(table_path(data_dir, "benchmark")))
