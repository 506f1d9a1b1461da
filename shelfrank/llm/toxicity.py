"""Toxicity: subword-bag embeddings averaged into a linear softmax.

Words are bags of character n-grams that never cross a word, hashed into one
embedding table, so a misspelt word shares most of its vectors with the word it
hides. A word shorter than the shortest n-gram is one n-gram of its own. A passage is the average of its n-gram vectors and feeds a softmax over
two classes; embeddings and softmax are trained together. Words that only repeat
the one before add nothing, and a passage with few n-grams is filled up with
neutral ones, so that no single n-gram decides a text of one repeated word. A document is as toxic
as its worst passage, which keeps one insult visible in a long text: training
also takes each text's worst passage as its example.

Null and empty texts get the score of a passage without n-grams.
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

TABLE_BITS = 17
GRAM_SIZES = (4, 5, 6)
PASSAGE_WORDS = 32
LEAST_GRAMS = 100
_FOLDED = np.random.Generator(np.random.PCG64(3)).integers(1, 2**63, 256, dtype=np.uint64)[wd.LOWER]


@dataclass
class ToxicityModel:
    """The n-gram vectors seen through the softmax: one logit share each."""

    shares: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic, by its worst passage."""
        found = []
        for piece in wd.pieces(texts):
            logits, rows = self.passages(piece)
            worst = np.full(piece.rows, self.bias)
            np.maximum.at(worst, rows, logits)
            found.append(worst)
        logits = np.concatenate(found) if found else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))

    def passages(self, piece: wd.Piece) -> tuple[np.ndarray, np.ndarray]:
        """The logit of every passage of a piece, and its row."""
        words = wd.words_of(piece)
        starts, ends, rows = passage_spans(words)
        sums, counts = np.zeros(len(piece.data) + 1), np.zeros(len(piece.data) + 1)
        for slots, inside in grams_of(piece, words):
            sums[1:len(slots) + 1] += np.where(inside, self.shares[slots], 0)
            counts[1:len(slots) + 1] += inside
        sums, counts = np.cumsum(sums), np.cumsum(counts)
        total = np.maximum(counts[ends] - counts[starts], LEAST_GRAMS)
        return (sums[ends] - sums[starts]) / total + self.bias, rows


def passage_spans(words: wd.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte spans of passages of PASSAGE_WORDS words, half overlapping, and their rows."""
    step = PASSAGE_WORDS // 2
    counts = np.diff(words.bounds)
    of_row = np.where(counts > 0, np.maximum(-(-counts // step) - 1, 1), 0)
    rows = np.repeat(np.arange(len(counts)), of_row)
    nth = np.arange(len(rows)) - np.repeat(np.cumsum(of_row) - of_row, of_row)
    first = words.bounds[rows] + nth * step
    last = np.minimum(first + PASSAGE_WORDS, words.bounds[rows + 1]) - 1
    return words.starts[first], words.ends[last], rows


def grams_of(piece: wd.Piece, words: wd.Words):
    """For each n-gram size: the table slot at every byte, and whether it counts."""
    data, size = piece.data, len(piece.data)
    if size == 0:
        return
    sums = wd.Sums(_FOLDED[data])
    new = np.ones(len(words.hashes), dtype=bool)
    new[1:] = words.hashes[1:] != words.hashes[:-1]
    new[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
    room = np.zeros(size + 1, dtype=np.int64)  # bytes left in the word at each of its bytes
    lengths = (words.ends - words.starts)[new]
    at = np.repeat(words.starts[new] - (np.cumsum(lengths) - lengths), lengths)
    at += np.arange(len(at))
    room[at] = np.repeat(words.ends[new], lengths) - at
    short = np.flatnonzero(new & (words.ends - words.starts < GRAM_SIZES[0]))
    starts = words.starts[short]
    slots, inside = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=bool)
    hashes = wd.mix(sums.windows(starts, words.ends[short]) + np.uint64(1))
    slots[starts] = hashes >> np.uint64(64 - TABLE_BITS)
    inside[starts] = True
    yield slots, inside
    for n in GRAM_SIZES:
        if size >= n:
            slots = (sums.grams(n) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
            yield slots, room[:size - n + 1] >= n


def _bags(text: str) -> list[np.ndarray]:
    """The n-gram slots of each passage of one text."""
    piece = next(wd.pieces(pa.array([text]), limit=1 << 62))
    words = wd.words_of(piece)
    starts, ends, _ = passage_spans(words)
    grams = list(grams_of(piece, words))
    return [np.concatenate([s[a:b][i[a:b]] for s, i in grams]) if grams else
            np.zeros(0, dtype=np.int64) for a, b in zip(starts, ends, strict=True)]


def train(texts: list[str], labels: np.ndarray, width: int = 8, passes: int = 9,
          rate: float = 50.0) -> ToxicityModel:
    """Train embeddings and softmax by stochastic gradient steps.

    The first pass learns from all passages of each text, later ones from the
    passage that the model so far finds worst.
    """
    if len(set(labels.tolist())) < 2:
        share = float(labels.mean()) if len(labels) else 0.5
        return ToxicityModel(np.zeros(1 << TABLE_BITS), 20.0 * share - 10.0 if len(labels) else 0.0)
    rng = np.random.Generator(np.random.PCG64(2))
    vectors = np.zeros((1 << TABLE_BITS, width))
    softmax, bias = rng.normal(0, 0.5, (2, width)), np.zeros(2)
    bags = [_bags(text) for text in texts]
    steps, done = passes * len(bags), 0
    for turn in range(passes):
        shares = vectors @ (softmax[1] - softmax[0])
        for k in rng.permutation(len(bags)):
            done += 1
            own = [b for b in bags[k] if len(b)]
            if not own:
                continue
            if turn == 0:
                bag = np.concatenate(own)
            else:
                bag = own[int(np.argmax([shares[b].sum() / max(len(b), LEAST_GRAMS) for b in own]))]
            size = max(len(bag), LEAST_GRAMS)
            hidden = vectors[bag].sum(axis=0) / size
            odds = softmax @ hidden + bias
            odds = np.exp(odds - odds.max())
            slope = odds / odds.sum()
            slope[int(labels[k])] -= 1
            pace = 1 - done / (steps + 1)
            back = slope @ softmax
            softmax -= 0.5 * pace * np.outer(slope, hidden)
            bias -= 0.1 * pace * slope
            np.subtract.at(vectors, bag, rate * pace * back / size)
    return ToxicityModel(vectors @ (softmax[1] - softmax[0]), float(bias[1] - bias[0]))


def fit(documents: DataFrame, labels: DataFrame, per_class: int = 2000,
        max_chars: int = 20_000) -> ToxicityModel:
    """Train on at most ``per_class`` labelled texts of each class, none over ``max_chars``."""
    return train(*sample_texts(documents, labels, "toxic", per_class, max_chars))


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Every document with its ``score``: the probability of toxicity."""
    return score_texts(documents, model.score)


def toxicity_scores(spark, data_dir: str) -> DataFrame:
    """Score every document; a fifth of the ids is held out of the training."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    held_out = fold(F.col("doc_id"), 5) == 0
    model = fit(documents, labels.where(~held_out))
    return score_documents(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
