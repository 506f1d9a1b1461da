"""Labelled samples for classifiers, and scoring of every document in tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.session import ship_package


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))), F.lit(folds))


def sample_texts(documents: DataFrame, labels: DataFrame, label: str, per_class: int,
                 max_chars: int) -> tuple[list[str], np.ndarray]:
    """At most ``per_class`` labelled texts of each class, the same ones on every run.

    The ids are chosen by hash from the labels alone, so the join ships a
    bounded list. Texts over ``max_chars`` are not trained on (they are still
    scored whole), which bounds what reaches the driver.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)) \
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("_label"))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("_label") == value).orderBy(*order).limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = (documents.select("doc_id", F.col("text").alias("_text"))
            .where(F.length("_text") <= max_chars)
            .join(F.broadcast(chosen), "doc_id")
            .groupBy("doc_id", "_label").agg(F.min("_text").alias("_text"))
            .orderBy(*order).collect())
    return [r["_text"] for r in rows], np.array([r["_label"] for r in rows], dtype=np.float64)


def score_texts(documents: DataFrame, scorer: Callable[[pa.Array], np.ndarray],
                column: str = "score") -> DataFrame:
    """Add a score of each row's whole text; every input column is kept."""
    ship_package(documents.sparkSession)
    schema = documents.drop(column).schema.add(column, "double")
    position = documents.drop(column).columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(scorer(batch.column(position)), type=pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores],
                                             names=[*batch.schema.names, column])

    return documents.drop(column).mapInArrow(run, schema)
