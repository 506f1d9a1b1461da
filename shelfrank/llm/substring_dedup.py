"""Substring dedup: remove passages whose word sequence occurs more than once.

A window is a fixed number of consecutive words of one document. A word goes if
some window over it has the same words as a window that starts anywhere else.

Windows are counted by super-k-mers. A window's minimiser is the smallest hash
among its short runs of words; equal windows have equal minimisers. Consecutive
windows that share one travel as one packed string to the minimiser's bucket,
where sorting the windows shows exactly which repeat. Most minimisers occur once
in the corpus, so their windows can't repeat: a first pass counts minimisers, and
only the text of the others is sent. Where a minimiser is so common that its
bucket would be no task's fair share, its windows are dealt out one by one, by
128-bit fingerprints, and counted by grouping.

Null and empty texts have no words. Rows are told apart by id and text; repeated
rows repeat each other's windows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm import words as wd
from shelfrank.session import fresh_folder, ship_package
from shelfrank.sources.tables import table_path

WINDOW_WORDS = 35
RUN_WORDS = 12
COMMON = 50_000  # strings in a bucket that one task can hold
NO_ID = -(2**63)  # stands for a null id in keys
_PLACE_BITS = np.uint64(26)
ROW = ["id_key", "text_key"]


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    covered = 1
    while covered * 2 <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    rest = width - covered
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def super_kmers(words: wd.Words, window: int):
    """Runs of windows with one minimiser: (minimiser, first word, windows, places).

    ``places`` counts the positions that the minimiser takes in a run. Two equal
    windows of one run have it at different ones.
    """
    run = min(RUN_WORDS, window)
    hashes = wd.Sums(words.hashes).grams(run)
    none = np.zeros(0, dtype=np.int64)
    if len(words.hashes) < window:
        return none.astype(np.uint64), none, none, none
    places = np.arange(len(hashes), dtype=np.uint64)
    best = _smallest((hashes >> _PLACE_BITS << _PLACE_BITS) | places, window - run + 1)
    place = (best & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    row_end = np.repeat(words.bounds[1:], np.diff(words.bounds))[:len(best)]
    first = np.flatnonzero(np.arange(len(best)) + window <= row_end)
    if not len(first):
        return none.astype(np.uint64), none, none, none
    minimiser, place = hashes[place[first]], place[first]
    new = np.ones(len(first), dtype=bool)
    new[1:] = (minimiser[1:] != minimiser[:-1]) | (np.diff(first) != 1)
    moved = np.ones(len(first), dtype=np.int64)
    moved[1:] = place[1:] != place[:-1]
    at = np.flatnonzero(new)
    return minimiser[at], first[at], np.diff(np.append(at, len(first))), np.add.reduceat(moved, at)


def _minimisers(texts: DataFrame, window: int) -> DataFrame:
    """For each text: its minimisers and how many places each one takes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in wd.pieces(batch.column(2)):
                words = wd.words_of(piece)
                found, first, _, places = super_kmers(words, window)
                bounds = pa.array(np.searchsorted(first, words.bounds).astype(np.int32))
                rows = batch.slice(piece.first, piece.rows)
                yield pa.RecordBatch.from_arrays([
                    rows.column(0), rows.column(1),
                    pa.ListArray.from_arrays(bounds, pa.array(found.view(np.int64))),
                    pa.ListArray.from_arrays(bounds, pa.array(places.astype(np.int32)))],
                    names=[*ROW, "buckets", "places"])

    return texts.mapInArrow(run, "id_key long, text_key long, buckets array<long>, "
                                 "places array<int>")


def _packed(batches: Iterator[pa.RecordBatch], window: int, common: bool):
    """Super-k-mers of the listed buckets; for common ones, windows by fingerprint."""
    for batch in batches:
        listed = batch.column(3)
        for piece in wd.pieces(batch.column(2)):
            wanted = listed.slice(piece.first, piece.rows).flatten().to_numpy()
            words = wd.words_of(piece)
            found, first, count, _ = super_kmers(words, window)
            chosen = np.isin(found.view(np.int64), wanted)
            found, first, count = found[chosen], first[chosen], count[chosen]
            row = np.searchsorted(words.bounds, first, side="right") - 1
            if common:
                each = np.repeat(np.arange(len(first)), count)
                nth = np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
                at, row = first[each] + nth, row[each]
                marks = [wd.Sums(codes).windows(at, at + window).view(np.int64)
                         for codes in (words.hashes, wd.mix(words.hashes ^ np.uint64(0x5851F42D)))]
                columns = [pa.array(m) for m in marks]
                names = ["mark", "check"]
                start = at
            else:
                text, starts, ends = wd.joined(piece, words)
                spans = zip(starts[first].tolist(), ends[first + count + window - 2].tolist(),
                            strict=True)
                columns = [pa.array(found.view(np.int64)),
                           pa.array([text[a:b] for a, b in spans], type=pa.binary())]
                names = ["bucket", "packed"]
                start = first
            rows = batch.slice(piece.first, piece.rows)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(row)), rows.column(1).take(pa.array(row)),
                 pa.array(start - words.bounds[row]), *columns], names=[*ROW, "start", *names])


def repeated_windows(packed: list[bytes], window: int) -> dict[bytes, np.ndarray]:
    """For each distinct packed string of a bucket, which of its windows repeat."""
    times = Counter(packed)
    if min(times.values()) > 1:
        return {text: np.ones(text.count(b" ") + 2 - window, dtype=bool) for text in times}
    windows = {}
    for text in times:
        cuts = [-1, *(i for i, c in enumerate(text) if c == 0x20), len(text)]
        windows[text] = [text[a + 1:b] for a, b in zip(cuts, cuts[window:])]
    in_order = sorted(w for own in windows.values() for w in own)
    again = {a for a, b in pairwise(in_order) if a == b}
    return {text: np.array([times[text] > 1 or w in again for w in own])
            for text, own in windows.items()}


def _counted(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Word spans under repeated windows, from packed strings sorted by bucket."""
    rows = (row for batch in batches
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    out: list[tuple] = []
    for _, bucket in groupby(rows, key=lambda row: row[3]):
        bucket = list(bucket)
        flags = repeated_windows([row[4] for row in bucket], window)
        spans = {text: [(int(a), int(b) + window - 1) for a, b in zip(*wd.spans_of(own))]
                 for text, own in flags.items()}
        out += [(row[0], row[1], row[2] + a, row[2] + b) for row in bucket
                for a, b in spans[row[4]]]
        if len(out) > 50_000:
            yield _span_batch(out)
            out = []
    if out:
        yield _span_batch(out)


def _span_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, type=pa.int64()) for c in zip(*rows, strict=True)],
        names=[*ROW, "first", "last"])


def repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Word spans [first, last) of each text that repeated windows cover."""
    spark = texts.sparkSession
    folder = fresh_folder(spark, "minimisers")
    _minimisers(texts, window).write.parquet(folder)
    listed = spark.read.parquet(folder).select(*ROW, F.explode(F.arrays_zip("buckets", "places"))) \
        .select(*ROW, F.col("col.buckets").alias("bucket"), F.col("col.places").alias("places"))
    # The inverted key makes both sides of the join exchange their rows, which lets
    # adaptive execution split a common minimiser over several tasks.
    repeated = (listed.groupBy("bucket").agg(F.sum("places").alias("times"))
                .where(F.col("times") > 1)
                .select(F.bitwise_not("bucket").alias("key"), (F.col("times") > COMMON).alias("common")))
    wanted = (listed.withColumn("key", F.bitwise_not("bucket")).join(repeated, "key")
              .groupBy(*ROW).agg(
                  F.collect_set(F.when(~F.col("common"), F.col("bucket"))).alias("rare"),
                  F.collect_set(F.when(F.col("common"), F.col("bucket"))).alias("common")))
    chosen = texts.join(wanted, ROW)
    head = "id_key long, text_key long, start long, "
    packed = chosen.where(F.size("rare") > 0).select(*ROW, "text", "rare").mapInArrow(
        lambda batches: _packed(batches, window, common=False),
        head + "bucket long, packed binary")
    spans = (packed.repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(lambda batches: _counted(batches, window),
                         "id_key long, text_key long, first long, last long"))
    single = chosen.where(F.size("common") > 0).select(*ROW, "text", "common").mapInArrow(
        lambda batches: _packed(batches, window, common=True), head + "mark long, check long")
    again = (single.groupBy("mark", "check").count().where(F.col("count") > 1)
             .select(F.bitwise_not("mark").alias("key"), "check"))
    covered = (single.withColumn("key", F.bitwise_not("mark")).join(again, ["key", "check"])
               .select(*ROW, F.col("start").alias("first"), (F.col("start") + window).alias("last")))
    return spans.unionByName(covered)


def _keep(words: wd.Words, spans: list) -> np.ndarray:
    """Which words no span covers; ``spans`` has a list for each row."""
    change = np.zeros(len(words.starts) + 1, dtype=np.int64)
    for row, own in enumerate(spans):
        for span in own or ():
            change[words.bounds[row] + span["first"]] += 1
            change[words.bounds[row] + span["last"]] -= 1
    return np.cumsum(change)[:-1] == 0


def remove_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Each document's kept words: (doc_id, n_words, n_removed, kept)."""
    ship_package(documents.sparkSession)
    texts = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id_key"),
        F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    spans = (repeated_spans(texts, window).groupBy(*ROW)
             .agg(F.collect_set(F.struct("first", "last")).alias("spans")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in wd.pieces(batch.column(1)):
                words = wd.words_of(piece)
                keep = _keep(words, batch.column(2).slice(piece.first, piece.rows).to_pylist())
                kept = wd.Words(words.starts[keep], words.ends[keep], words.hashes[keep],
                                np.append(0, np.cumsum(keep))[words.bounds])
                text, starts, ends = wd.joined(piece, kept)
                text = [text[starts[a]:ends[b - 1]] if b > a else b""
                        for a, b in pairwise(kept.bounds)]
                total, left = np.diff(words.bounds), np.diff(kept.bounds)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(piece.first, piece.rows), pa.array(total),
                    pa.array(total - left), pa.array(text, type=pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "n_removed", "kept"])

    # The same columns of the texts as in the joins before, so that they are dealt once.
    doc_id = F.nullif("id_key", F.lit(NO_ID)).alias("doc_id")
    return (texts.join(spans, ROW, "left").select(doc_id, "text", "spans")
            .mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string"))


def without_repeated_passages(spark, data_dir: str) -> DataFrame:
    """All documents without passages of 35 words and more that repeat, as digests."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return remove_repeats(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
