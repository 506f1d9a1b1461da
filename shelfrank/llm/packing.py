"""Best-fit packing of tokenized documents into sequences of a fixed size.

Documents become token ids closed by id 0; only those longer than a sequence
are cut. How pieces share sequences depends on their lengths alone, and there
are at most as many lengths as tokens in a sequence. So the plan is made from
the count of each length: for every length, longest first, look up one, two or
three other lengths that fill the gap exactly, use that combination as often as
the counts allow, and put what is left over where it fits best. Each piece then
finds its place by its rank among the pieces of its length.

A null text reads as empty (one token, id 0). Repeated rows are packed one by one.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.byte_bpe import byte_bpe
from shelfrank.session import fresh_folder, ship_package
from shelfrank.sources.tables import table_path

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "byte_bpe_50k.json"
SALTS = 64
BATCH_BYTES = 1 << 24
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(documents: DataFrame, tokenizer_dir: str | None = None,
                 capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize every text and cut those over ``capacity`` tokens.

    ``ids`` holds little-endian unsigned 32-bit ids. All pieces of a cut document
    are full but the first.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, TOKENIZER_FILE), encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())
    ship_package(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe(shared.value).encode
        names = ["doc_id", "piece", "start", "length", "ids"]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        rows, held = [], 0

        def flushed():
            columns = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, type=k) for c, k in zip(columns, kinds, strict=True)], names=names)

        for batch in batches:
            for doc_id, text in zip(*batch.columns, strict=True):
                ids = np.array([*encode(text.as_py() or ""), 0], dtype="<u4")
                first = len(ids) % capacity or capacity
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc_id.as_py(), i, start, end - start, ids[start:end].tobytes()))
                held += ids.nbytes
                if held > BATCH_BYTES:
                    yield flushed()
                    rows, held = [], 0
        if rows:
            yield flushed()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECE_SCHEMA)


def _exact_fill(left: np.ndarray, length: int, gap: int, sums: np.ndarray) -> list[int] | None:
    """One to three available lengths that add up to ``gap``, longest first."""
    free = left.copy()
    free[length] -= 1
    if free[gap] > 0:
        return [gap]

    def pair(total: int, most: int) -> list[int] | None:
        large = np.arange(min(total - 1, most), (total - 1) // 2, -1)
        small = total - large
        fits = (free[large] > 0) & (free[small] > (large == small))
        return [int(large[i]), int(small[i])] if len(large) and fits[i := int(fits.argmax())] else None

    if (found := pair(gap, gap)) or not sums[gap]:
        return found
    for a in np.flatnonzero(free[1:gap] > 0)[::-1] + 1:
        free[a] -= 1
        rest = pair(gap - int(a), int(a)) if gap - a > 1 else None
        free[a] += 1
        if rest and (rest.count(int(a)) < free[a]):
            return [int(a), *rest]
    return None


def _triple_sums(left: np.ndarray) -> np.ndarray:
    """Which totals some three available lengths add up to."""
    there = (left > 0).astype(np.float64)
    there[0] = 0
    pairs = (np.convolve(there, there)[:len(left)] > 0.5).astype(np.float64)
    return np.convolve(pairs, there)[:len(left)] > 0.5


def plan_sequences(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how often each is used.

    ``counts[n]`` pieces have length n; the last index is the capacity.
    """
    left, capacity = counts.astype(np.int64).copy(), len(counts) - 1
    plan: list[tuple[list[int], int]] = []

    def use(lengths: list[int]) -> None:
        times = min(int(left[n]) // k for n, k in Counter(lengths).items())
        for n in lengths:
            left[n] -= times
        plan.append((lengths, times))

    if left[capacity]:
        use([capacity])
    sums = _triple_sums(left)
    for length in range(capacity - 1, 0, -1):
        while left[length]:
            found = _exact_fill(left, length, capacity - length, sums)
            if not found:
                if sums[capacity - length]:
                    sums = _triple_sums(left)
                break
            use([length, *found])
    while left.any():
        free, lengths, gap = left.copy(), [], capacity
        while gap and (fitting := np.flatnonzero(free[1:gap + 1])).size:
            longest = int(fitting[-1]) + 1
            fits = min(int(free[longest]), gap // longest)
            lengths += [longest] * fits
            free[longest] -= fits
            gap -= fits * longest
        use(lengths)
    return plan


def _places(plan: list[tuple[list[int], int]]) -> np.ndarray:
    """Rows of (length, first rank, first sequence, offset), sorted."""
    taken: Counter = Counter()
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` in that sequence.

    The pieces are written to the shared folder first: the plan and the places must
    see the same rows, also when tasks run again. Ranks are dealt in
    ``SALTS`` shares of each length, so a very common length is no single task.
    """
    spark = pieces.sparkSession
    folder = fresh_folder(spark, "pieces")
    pieces.withColumn("_share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS))) \
        .write.parquet(folder)
    stored = spark.read.parquet(folder)
    shares = np.zeros((capacity + 1, SALTS), dtype=np.int64)
    for row in stored.groupBy("length", "_share").count().collect():  # at most capacity * SALTS
        shares[row["length"], row["_share"]] = row["count"]
    places = _places(plan_sequences(shares.sum(axis=1)))
    before = np.cumsum(shares, axis=1) - shares
    lookup = spark.sparkContext.broadcast((places, before))
    ship_package(spark)
    ranked = stored.withColumn("_rank", F.row_number().over(
        Window.partitionBy("length", "_share").orderBy("doc_id", "piece", "start")).cast("long"))
    columns = pieces.columns
    schema = pieces.select(*columns).schema.add("sequence_id", "long").add("offset", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, before = lookup.value
        keys = places[:, 0] << 44 | places[:, 1]
        for batch in batches:
            length, share, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy()
                                   for c in ("length", "_share", "_rank"))
            rank = rank - 1 + before[length, share]
            place = places[np.searchsorted(keys, length.astype(np.int64) << 44 | rank, "right") - 1]
            added = [pa.array(place[:, 2] + rank - place[:, 1]), pa.array(place[:, 3])]
            kept = [batch.column(batch.schema.get_field_index(c)) for c in columns]
            yield pa.RecordBatch.from_arrays(kept + added, names=schema.names)

    return ranked.mapInArrow(run, schema)


def packed_documents(spark, data_dir: str) -> DataFrame:
    """Pack all documents; the ids of each piece are returned as their CRC-32."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    pieces = token_pieces(documents).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces)
