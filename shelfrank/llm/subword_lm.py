"""Language model over words: a lattice of vocabulary pieces under counted words.

A word has many segmentations into pieces of an existing vocabulary. Its probability is
the sum over all of them, found by a forward recursion in log space over the lattice of
pieces. A path starts with a piece that opens a word, goes on with inner pieces and stops.
The file's scores give the pieces' first weights; expectation steps over all distinct
training words then set them to how often the model uses each piece.

A training word is also one edge of its lattice as a whole, which carries its count less
a discount. What all discounts leave goes to the paths of pieces, so that unseen words
share it by their spelling. All words' probabilities sum to at most one with the text's end.

A text repeats words of its own. After i words, t of them different, a word that has
occurred c times there has the probability ((c - d) * q + (s + d * t) * p) / (s + i), with
p from the corpus, d = ``DISCOUNT``, s = ``STRENGTH``, the chance q that the text goes on,
and no c - d for a word that is new there.

Texts are the longest runs of characters other than spaces and the control characters
0x09 to 0x0D, with A-Z taken as a-z, then one end. Null texts read as empty: an end alone.
Repeated rows are counted and scored one by one. Without training rows every word's
probability comes from the pieces alone.

Word counts are joined, not broadcast. Only words with at least one of ``COMMON`` tokens
each are sent to the tasks: there can't be more of them than that, and the rest have no
hot keys.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm import words as wd
from shelfrank.llm.labelled import fold
from shelfrank.session import fresh_folder, ship_package
from shelfrank.sources.tables import table_path

PIECE_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁".encode()
PASSES = 2
DISCOUNT = 0.9
STRENGTH = 100.0
PRIOR_WORDS = 100.0
COMMON = 1 << 20
LEAST_LOG = -1e300
ADDED = ("n_tokens", "n_known", "train_tokens", "base_score", "score")


@dataclass
class Lattice:
    """Vocabulary pieces with their natural-log weights.

    ``pieces`` are distinct byte strings; the first ``n_first`` of them open words, without
    their space mark, beginning with the empty one. All single bytes are inner pieces. The last weight is that of the stop.
    """

    pieces: list[bytes]
    n_first: int
    weights: np.ndarray

    def __post_init__(self):
        self.levels = {True: self._levels(range(self.n_first)),
                       False: self._levels(range(self.n_first, len(self.pieces)))}

    def _levels(self, ids: range) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Beginnings of pieces by length: their hashes, the piece that ends there or -1,
        and whether a longer piece goes on."""
        known = {self.pieces[i]: i for i in ids if self.pieces[i]}
        longer = {piece[:n] for piece in known for n in range(1, len(piece))}
        levels = []
        for size in range(1, max(map(len, known), default=0) + 1):
            own = [p for p in known.keys() | longer if len(p) == size]
            flat = np.frombuffer(b"".join(own), dtype=np.uint8)
            ends = np.arange(1, len(own) + 1) * size
            hashes = wd.Sums(wd.codes(flat)).windows(ends - size, ends)
            order = np.argsort(hashes)
            levels.append((hashes[order], np.array([known.get(p, -1) for p in own])[order],
                           np.array([p in longer for p in own])[order]))
        return levels

    def edges(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """All pieces found in words that follow one another in ``data`` without gaps.

        Word i has the nodes starts[i] + 2 * i (before it) and one for each of its places.
        Returns edges (from, to, piece) and how many of them end at each place, in the
        order of that place within the word.
        """
        if len(starts) == 0:
            none = np.zeros(0, dtype=np.int64)
            return (none, none, none), none
        sums = wd.Sums(wd.codes(data))
        lengths = ends - starts
        word = np.repeat(np.arange(len(starts)), lengths)
        nodes = starts + 2 * np.arange(len(starts))
        found = [(nodes, nodes + 1, np.zeros_like(nodes), np.zeros_like(nodes))]
        for opening, levels in self.levels.items():
            at = starts if opening else np.arange(len(data))
            for size, (hashes, ids, longer) in enumerate(levels, start=1):
                at = at[at + size <= ends[word[np.minimum(at, len(data) - 1)]]]
                if not len(at):
                    break
                grams = sums.windows(at, at + size)
                near = np.minimum(np.searchsorted(hashes, grams), len(hashes) - 1)
                hit = hashes[near] == grams
                at, near = at[hit], near[hit]
                whole = ids[near] >= 0
                place, own = at[whole], word[at[whole]]
                found.append((place + 2 * own + (not opening), place + size + 2 * own + 1,
                              ids[near[whole]], place + size - starts[own]))
                at = at[longer[near]]
        source, target, piece, step = (np.concatenate(c) for c in zip(*found, strict=True))
        order = np.argsort(target, kind="stable")
        small = step[order].astype(np.int16 if len(counts := np.bincount(step)) < 1 << 15 else np.int64)
        order = order[np.argsort(small, kind="stable")]
        return (source[order], target[order], piece[order]), counts

    def forward(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """Log weight of all paths to each node, with the edges in the order of their use."""
        (source, target, piece), counts = self.edges(data, starts, ends)
        reached = np.full(len(data) + 2 * len(starts), LEAST_LOG)
        reached[starts + 2 * np.arange(len(starts))] = 0.0
        weights, at = self.weights[piece], 0
        fresh = np.ones(len(target), dtype=bool)
        fresh[1:] = target[1:] != target[:-1]
        for count in counts.tolist():
            if not count:
                continue
            part = slice(at, at + count)
            paths = reached[source[part]] + weights[part]
            first = np.flatnonzero(fresh[part])
            highest = np.maximum.reduceat(paths, first)
            sums = np.add.reduceat(np.exp(paths - np.repeat(highest, np.diff(np.append(first, count)))), first)
            reached[target[part][first]] = highest + np.log(sums)
            at += count
        return reached, (source, target, piece), counts

    def log_chances(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The log probability of each word over all its segmentations."""
        reached = self.forward(data, starts, ends)[0]
        return reached[ends + 2 * np.arange(len(starts)) + 1] + self.weights[-1]

    def expected_uses(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each piece is used in these words, by the chances of their segmentations."""
        reached, (source, target, piece), counts = self.forward(data, starts, ends)
        share = np.zeros_like(reached)
        share[ends + 2 * np.arange(len(starts)) + 1] = 1.0
        chances = np.exp(np.minimum(reached[source] + self.weights[piece] - reached[target], 0.0))
        at = len(piece)
        for count in counts[::-1].tolist():
            part = slice(at - count, at)
            chances[part] *= share[target[part]]
            np.add.at(share, source[part], chances[part])
            at -= count
        uses = np.bincount(piece, weights=chances, minlength=len(self.weights))
        uses[-1] = len(starts)
        return uses

    def learned(self, uses: np.ndarray, prior: np.ndarray) -> Lattice:
        """The same pieces, weighed by their uses and a prior."""
        return Lattice(self.pieces, self.n_first, _shares(uses + prior, self.n_first))


def _shares(values: np.ndarray, n_first: int) -> np.ndarray:
    """Log shares: of the opening pieces among themselves, and of all others with the stop."""
    return np.log(np.concatenate([values[:n_first] / values[:n_first].sum(),
                                  values[n_first:] / values[n_first:].sum()]))


def read_lattice(model: bytes) -> tuple[Lattice, np.ndarray]:
    """The pieces of a vocabulary file, weighed by its scores, and these weights as a prior.

    The file's scores are ranks, below zero, by how early a piece was merged; a piece of rank
    r gets a weight in proportion to 1 / r. Pieces with capitals or inner space marks
    can't occur in words; bytes that the file scores at zero get the lowest weight.
    """
    import sentencepiece

    file = sentencepiece.SentencePieceProcessor(model_proto=model)
    first, inner = {b"": 0.0}, {bytes([i]): 0.0 for i in range(256)}
    for i in range(file.get_piece_size()):
        if file.is_control(i) or file.is_unknown(i) or file.is_byte(i) or file.is_unused(i):
            continue
        piece, rank = file.id_to_piece(i).encode(), -file.get_score(i)
        own = first if piece.startswith(SPACE_MARK) else inner
        piece = piece.removeprefix(SPACE_MARK)
        if SPACE_MARK not in piece and piece == piece.lower():
            own[piece] = max(own.get(piece, 0.0), 1.0 / (rank + 1.0))
    values = np.array([*first.values(), *inner.values(), max(inner.values())])
    values = np.maximum(values, values[values > 0].min())
    weights = _shares(values, len(first))
    return Lattice([*first, *inner], len(first), weights), PRIOR_WORDS * np.exp(weights)


def _flat(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Words of a column, some at a time: place of the first, bytes, and where each is."""
    for piece in wd.pieces(column, limit=1 << 18):
        yield piece.first, piece.data, piece.bounds[:-1], piece.bounds[1:]


def count_words(documents: DataFrame, training: Column) -> DataFrame:
    """(word, times, trained): how often each word occurs in all and in training rows."""
    ship_package(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            used = batch.column(1).to_numpy(zero_copy_only=False)
            for piece in wd.pieces(batch.column(0), limit=1 << 21):
                words = wd.words_of(piece, fold_case=True)
                _, first, which, times = np.unique(words.hashes, return_index=True,
                                                   return_inverse=True, return_counts=True)
                mine = np.repeat(used[piece.first:piece.first + piece.rows], np.diff(words.bounds))
                trained = np.bincount(which[mine], minlength=len(first))
                texts = wd.slices(wd.LOWER[piece.data], words.starts[first], words.ends[first])
                yield pa.RecordBatch.from_arrays(
                    [texts.cast(pa.string()), pa.array(times), pa.array(trained.astype(np.int64))],
                    names=["word", "times", "trained"])

    return (documents.select("text", F.coalesce(training, F.lit(False)).alias("training"))
            .mapInArrow(wd.released(run), "word string, times long, trained long")
            .groupBy("word").agg(F.sum("times").alias("times"), F.sum("trained").alias("trained")))


def learn_pieces(counted: DataFrame, model: bytes, passes: int = PASSES) -> Lattice:
    """Set the pieces' weights by expectation steps over all distinct training words."""
    spark = counted.sparkSession
    lattice, prior = read_lattice(model)
    ship_package(spark)
    words = counted.where("trained > 0").select("word")
    for _ in range(passes):
        shared = spark.sparkContext.broadcast((lattice.pieces, lattice.n_first, lattice.weights))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            lattice = Lattice(*shared.value)
            uses = np.zeros(len(lattice.weights))
            for batch in batches:
                for _, *words in _flat(batch.column(0)):
                    uses += lattice.expected_uses(*words)
            used = np.flatnonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used])],
                                             names=["piece", "uses"])

        uses = np.zeros(len(prior))
        sums = words.mapInArrow(wd.released(run), "piece long, uses double").groupBy("piece")
        for piece, total in sums.agg(F.sum("uses")).collect():  # at most one row for each piece
            uses[piece] = total
        lattice = lattice.learned(uses, prior)
        shared.unpersist()
    return lattice


@dataclass
class Totals:
    """Sums over the training rows: tokens with ends, rows, distinct words, and the discount."""

    tokens: int
    ends: int
    words: int
    discount: float

    @property
    def base_rest(self) -> float:
        return self.tokens + 0.1 * (self.words + bool(self.ends) + 1)

    def log_chance(self, trained: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """log10 probability of words by their counts and the log chances of their pieces."""
        if not self.tokens:
            return (pieces + math.log(0.5)) / math.log(10)
        whole = np.maximum(trained - self.discount, 0.0)
        left = max(self.discount * self.words, 0.5)
        total = self.tokens + left - self.discount * self.words
        with np.errstate(divide="ignore"):
            return np.logaddexp(np.log(whole), math.log(left) + pieces) / math.log(10) - \
                math.log10(total)

    def log_end(self) -> float:
        """log10 probability of the end of a text."""
        return math.log10(self.ends / self.tokens) if self.tokens else math.log10(0.5)


def score_words(counted: DataFrame, lattice: Lattice, totals: Totals) -> DataFrame:
    """Each word with ``log_chance`` and ``log_base``, the smoothed share of its own count."""
    spark = counted.sparkSession
    shared = spark.sparkContext.broadcast((lattice.pieces, lattice.n_first, lattice.weights))
    schema = counted.schema.add("log_chance", "double").add("log_base", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(*shared.value)
        for batch in batches:
            pieces = np.concatenate([lattice.log_chances(*w) for _, *w in _flat(batch.column(0))])
            trained = batch.column(2).to_numpy()
            base = np.log10((trained + 0.1) / totals.base_rest)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(totals.log_chance(trained, pieces)), pa.array(base)],
                names=schema.names)

    return counted.select("word", "times", "trained").where(F.col("times") > 0) \
        .mapInArrow(wd.released(run), schema)


def repeats(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word in its text: the share that its own repeats there give it, and the
    factor of its probability in the corpus."""
    sizes = np.diff(bounds)
    row = np.repeat(np.arange(len(sizes)), sizes)
    keys = wd.mix(hashes + row.astype(np.uint64) * np.uint64(wd.BASE))
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    nth = np.arange(len(keys))
    before = np.empty_like(nth)
    before[order] = nth - np.maximum.accumulate(np.where(new, nth, 0))
    place = nth - bounds[:-1][row]
    different = np.cumsum(before == 0) - (before == 0)
    different -= different[bounds[:-1][row]]
    total = STRENGTH + place
    return (np.where(before > 0, before - DISCOUNT, 0.0) / total,
            (STRENGTH + DISCOUNT * different) / total)


def _document_sums(documents: DataFrame, common: tuple, go_on: float) -> DataFrame:
    """Sums over each document's common words, with a row for each of its other words.

    The row with a document's sums also has its other columns, as ``_0``, ``_1`` and so on,
    and its number behind a space in place of a word; no word starts so.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(common)
    ship_package(spark)
    others = [F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(
        c for c in documents.columns if c != "text")]
    rows = documents.select("text", F.monotonically_increasing_id().alias("row"), *others)
    schema = rows.drop("text").schema.add("word", "string").add("n", "long").add("n_known", "long")
    for name in ("base", "score", "repeated", "factor"):
        schema = schema.add(name, "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, trained, base, chance = shared.value
        for batch in batches:
            for piece in wd.pieces(batch.column(0)):
                words = wd.words_of(piece, fold_case=True)
                at = np.searchsorted(known, words.hashes)
                at[known[np.minimum(at, len(known) - 1)] != words.hashes] = 0
                rare = at == 0
                repeated, factor = repeats(words.hashes, words.bounds)
                repeated *= go_on
                score = np.where(repeated > 0, np.log10(repeated + factor * 10.0 ** chance[at]),
                                 np.log10(factor) + chance[at])
                sums = [wd.per_row(np.where(rare, 0, v), words.bounds)
                        for v in (trained[at], base[at], score)]
                own = batch.slice(piece.first, piece.rows)
                row = np.repeat(np.arange(piece.rows), np.diff(words.bounds))[rare]
                marks = pa.array([f" {n}" for n in own.column(1).to_pylist()], pa.string())
                texts = wd.slices(wd.LOWER[piece.data], words.starts[rare],
                                  words.ends[rare]).cast(pa.string())
                fillings = [pa.nulls(len(row), c.type) for c in own.columns[2:]]
                zero = np.zeros(len(row), dtype=np.int64)
                empty = np.zeros(piece.rows)
                columns = [own.column(1).take(pa.array(np.append(np.arange(piece.rows), row))),
                           *(pa.concat_arrays(c) for c in zip(own.columns[2:], fillings, strict=True)),
                           pa.concat_arrays([marks, texts]),
                           *(pa.array(np.append(*pair)) for pair in (
                               (np.diff(words.bounds) + 1, zero), *((s, zero) for s in sums),
                               (empty, repeated[rare]), (empty, factor[rare])))]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(wd.released(run), schema)


def score_texts(documents: DataFrame, training: Column, model: bytes) -> DataFrame:
    """Score every text by a model of the rows where ``training`` holds.

    Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (by smoothed word counts alone) and ``score``; both are log10
    probabilities. The text itself is left out.
    """
    spark = documents.sparkSession
    folder = fresh_folder(spark, "word-counts")
    count_words(documents, training).write.parquet(folder)
    counted = spark.read.parquet(folder)
    seen = counted.where("trained > 0").agg(
        F.sum("trained"), F.count("*"), F.count_if(F.col("trained") == 1),
        F.count_if(F.col("trained") == 2)).first()
    tokens, words, once, twice = (value or 0 for value in seen)
    ends = documents.where(training).count()
    totals = Totals(tokens + ends, ends, words, max(once, 1) / (max(once, 1) + 2 * max(twice, 1)))
    scored_folder = fresh_folder(spark, "word-chances")
    score_words(counted, learn_pieces(counted, model), totals).write.parquet(scored_folder)
    scored = spark.read.parquet(scored_folder)

    all_words = counted.agg(F.sum("times")).first()[0] or 0
    frequent = F.col("times") * COMMON >= all_words  # at most COMMON words
    table = scored.where(frequent).select("word", "trained", "log_base", "log_chance").toArrow()
    hashes = np.concatenate([np.zeros(1, dtype=np.uint64), *(
        wd.words_of(piece).hashes for piece in wd.pieces(table["word"]))])
    order = np.argsort(hashes)
    common = (hashes[order], np.append(0, table["trained"].to_numpy() > 0)[order],
              np.append(0.0, table["log_base"].to_numpy())[order],
              np.append(0.0, table["log_chance"].to_numpy())[order])

    others = [c for c in documents.columns if c != "text"]
    rare = scored.where(~frequent).select("word", "trained", "log_base", "log_chance")
    chance = F.when(F.col("repeated") > 0, F.log10(
        F.col("repeated") + F.col("factor") * F.pow(F.lit(10.0), "log_chance"))).otherwise(
        F.log10("factor") + F.col("log_chance"))
    sums = _document_sums(documents, common, 1.0 - 10.0 ** totals.log_end()).join(rare, "word", "left").groupBy("row").agg(
        *(F.first(f"_{i}", ignorenulls=True).alias(f"_{i}") for i in range(len(others))),
        F.sum("n").alias("n_tokens"),
        F.sum(F.col("n_known") + F.coalesce((F.col("trained") > 0).cast("long"), F.lit(0))).alias("n_known"),
        F.sum(F.coalesce("log_base", "base")).alias("base"),
        F.sum(F.coalesce(chance, "score")).alias("chance"))
    kept = [F.col(f"_{i}").alias(c) for i, c in enumerate(others) if c not in ADDED]
    end_base = math.log10((ends + 0.1) / totals.base_rest)
    return sums.select(
        *kept, "n_tokens", (F.col("n_known") + (1 if ends else 0)).alias("n_known"),
        F.lit(totals.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + end_base).alias("base_score"),
        (F.col("chance") + totals.log_end()).alias("score"))


def document_scores(spark, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Score all documents by a model of nine tenths of them."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as file:
        model = file.read()
    held_out = fold(F.col("doc_id"), 10) == 0
    documents = spark.read.parquet(table_path(data_dir, "documents")).select(
        "doc_id", held_out.alias("held_out"), "text")
    return score_texts(documents, ~F.col("held_out"), model)
