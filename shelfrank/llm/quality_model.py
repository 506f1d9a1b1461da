"""Document quality: hashed word n-gram logistic regression, trained by FTRL.

Features are words, pairs of words, and the same over word shapes (which kinds
of characters a word mixes), plus repeats of the word before. All are hashed
into one weight table. A text's features are weighed by their share of its
words, so its length does not matter. Training follows the regularised leader
coordinate by coordinate; scoring is a sparse dot product.

Null and empty texts hold no features and get the score of the bias alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm import words as wd
from shelfrank.llm.labelled import fold, sample_texts, score_texts
from shelfrank.sources.tables import table_path

TABLE_BITS = 20
SCALE = 8.0
GOOD_FROM = 0.7

# Character kinds of a word's shape: lower case and non-ASCII, upper case,
# digits; every other character stands for itself.
_KIND = np.arange(256, dtype=np.uint8)
_KIND[ord("a"):ord("z") + 1] = ord("a")
_KIND[128:] = ord("a")
_KIND[ord("A"):ord("Z") + 1] = ord("A")
_KIND[ord("0"):ord("9") + 1] = ord("9")
_KIND_CODES = np.random.Generator(np.random.PCG64(4)).integers(1, 2**63, 256, dtype=np.uint64)


@dataclass
class QualityModel:
    """Weights by table slot; ``informed`` is false if the labels weren't of both classes."""

    weights: np.ndarray
    bias: float
    informed: bool = True

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of good quality for each text."""
        found = []
        for piece in wd.pieces(texts):
            slots, words = slots_of(piece)
            sums = wd.per_row(self.weights[slots].sum(axis=0), words.bounds)
            found.append(sums / np.maximum(np.diff(words.bounds), 1))
        logits = np.concatenate(found) if found else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(logits * SCALE + self.bias, -30, 30)))


def _shapes(piece: wd.Piece, words: wd.Words) -> np.ndarray:
    """A hash of the kinds of characters that take turns in each word."""
    kinds = _KIND[piece.data]
    turns = np.ones(len(kinds), dtype=bool)
    turns[1:] = kinds[1:] != kinds[:-1]
    turns[words.starts] = True
    sums = np.zeros(len(kinds) + 1, dtype=np.uint64)
    np.cumsum(_KIND_CODES[kinds] * turns, out=sums[1:])
    return sums[words.ends] - sums[words.starts]


def slots_of(piece: wd.Piece) -> tuple[np.ndarray, wd.Words]:
    """Table slots of each word's features (one row per kind), and the words."""
    words = wd.words_of(piece)
    shapes = _shapes(piece, words)
    first = np.zeros(len(words.hashes), dtype=bool)
    first[words.bounds[:-1][np.diff(words.bounds) > 0]] = True

    def before(values):
        shifted = np.roll(values, 1)
        shifted[first] = 0
        return shifted

    last = before(words.hashes)
    kinds = [words.hashes, words.hashes * np.uint64(3) + last, shapes,
             shapes * np.uint64(5) + before(shapes),
             (last == words.hashes).astype(np.uint64)]
    slots = np.empty((len(kinds), len(words.hashes)), dtype=np.int64)
    for i, values in enumerate(kinds):
        slots[i] = wd.mix(values + np.uint64(i + 1)) >> np.uint64(64 - TABLE_BITS)
    return slots, words


def train(texts: list[str], labels: np.ndarray, passes: int = 3, alpha: float = 0.5,
          beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> QualityModel:
    """Follow the regularised leader over the examples, a few times over."""
    if len(set(labels.tolist())) < 2:
        share = float(labels.mean()) if len(labels) else 0.5
        return QualityModel(np.zeros(1 << TABLE_BITS), 20.0 * share - 10.0 if len(labels) else 0.0,
                            informed=False)
    examples = []
    for text in texts:
        slots, words = slots_of(next(wd.pieces(pa.array([text]))))
        index, counts = np.unique(slots, return_counts=True)
        examples.append((np.append(index, 1 << TABLE_BITS),
                         np.append(counts * SCALE / max(len(words.hashes), 1), 1.0)))
    total, spread = np.zeros((2, (1 << TABLE_BITS) + 1))
    rng = np.random.Generator(np.random.PCG64(1))

    def leader(index):
        z = total[index]
        shrunk = np.sign(z) * l1 - z
        return np.where(np.abs(z) <= l1, 0.0, shrunk / ((beta + np.sqrt(spread[index])) / alpha + l2))

    for _ in range(passes):
        for k in rng.permutation(len(examples)):
            index, values = examples[k]
            now = leader(index)
            chance = 1 / (1 + np.exp(-np.clip(now @ values, -30, 30)))
            slope = (chance - labels[k]) * values
            grown = spread[index] + slope * slope
            total[index] += slope - (np.sqrt(grown) - np.sqrt(spread[index])) / alpha * now
            spread[index] = grown
    weights = leader(np.arange(len(total)))
    return QualityModel(weights[:-1], float(weights[-1]))


def fit(documents: DataFrame, labels: DataFrame, per_class: int = 2500,
        max_chars: int = 20_000) -> QualityModel:
    """Train on at most ``per_class`` labelled texts of each class, none over ``max_chars``."""
    return train(*sample_texts(documents, labels, "quality", per_class, max_chars))


def score_documents(documents: DataFrame, model: QualityModel,
                    column: str = "score") -> DataFrame:
    """Every document with the probability of good quality in a column of its own."""
    return score_texts(documents, model.score, column)


def quality_scores(spark, data_dir: str) -> DataFrame:
    """Score every document; a quarter of the ids is held out of the training."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    held_out = fold(F.col("doc_id"), 4) == 2
    model = fit(documents, labels.where(~held_out))
    return score_documents(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
