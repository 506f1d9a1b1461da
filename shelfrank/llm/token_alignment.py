"""How two tokenizers cut the same text: groups of tokens that cover the same bytes.

Both tokenizers encode a space and the text (special tokens' names are plain text). A
dictionary per side leads from each token's end, in bytes, to its place; the ends that
both dictionaries hold cut the two id lists into groups. Two tokens that end together
are linked. One of two such tokens ends like the other, so the pairs that can ever be
linked follow from the vocabularies alone. They are numbered before any text is read,
and a count of links per pair is never longer than that list.

Neither tokenizer joins white space to what comes before it, except for carriage returns:
the second one has tokens such as ``;`` with the return that ends a line. Texts are
therefore cut before white space that starts with anything else, and the groups of the
short chunks met lately are remembered.

A text has no tokens if it is null or empty, or if the tokens of either side don't give
back its bytes. Repeated rows are aligned and counted one by one.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from shelfrank.llm.byte_bpe import ByteBpe
from shelfrank.llm.words import released
from shelfrank.session import fresh_folder, ship_package
from shelfrank.sources.tables import table_path

FIRST_FILE = "byte_bpe_50k.json"
SECOND_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # what \s means to the first one
CHUNK = re.compile(rf"[{_SPACES}]*[^{_SPACES}]+(?:\r[{_SPACES}]*[^{_SPACES}]*)*|[{_SPACES}]+")
REMEMBERED = 100_000
REMEMBERED_CHARS = 64
BATCH_BYTES = 1 << 22
COUNTS = ("n_a", "n_b", "n_groups")
ADDED = (*COUNTS, "groups", "links")

_LOADED: dict = {}


# A chunk's or text's alignment: token counts of both sides, number of groups, the groups
# as text, and the linked pairs as bytes of 64-bit integers (the first id in the upper half).
Aligned = tuple[int, int, int, str, bytes]
NOTHING: Aligned = 0, 0, 0, "", b""


@dataclass
class Aligner:
    """Both vocabularies of a pair of tokenizers, and the pairs of ids that can end together."""

    first_file: str
    second_file: bytes
    known: dict[str, Aligned] = field(default_factory=dict)
    known_before: dict[str, Aligned] = field(default_factory=dict)

    def __post_init__(self):
        import sentencepiece

        self.first = ByteBpe(self.first_file)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=self.second_file)
        self.a_bytes = self.first.token_bytes
        self.b_bytes = [self._piece_bytes(i) for i in range(self.second.get_piece_size())]
        self.pairs = self._possible_pairs()

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        if self.second.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return piece.replace(SPACE_MARK, " ").encode()

    def _possible_pairs(self) -> np.ndarray:
        """All pairs of which one token's bytes end with the other's, sorted."""
        named: tuple[dict, dict] = ({}, {})
        for ids, tokens in zip(named, (self.a_bytes, self.b_bytes), strict=True):
            for i, token in enumerate(tokens):
                if token:
                    ids.setdefault(token, []).append(i)
        found = array("q")
        for token, own in named[0].items():
            found.extend(a << 32 | b for cut in range(len(token))
                         for b in named[1].get(token[cut:], ()) for a in own)
        for token, own in named[1].items():
            found.extend(a << 32 | b for cut in range(len(token))
                         for a in named[0].get(token[cut:], ()) for b in own)
        return np.unique(np.frombuffer(found, dtype=np.int64))

    def align(self, text: str) -> Aligned | None:
        """The alignment of a space and the text; null if a side loses bytes."""
        chunks = CHUNK.findall(" " + text)
        parts = list(map(self.known.get, chunks))
        if None in parts:
            parts = [part or self._chunk(chunk) for part, chunk in zip(parts, chunks, strict=True)]
            if None in parts:
                return None
        n_a, n_b, n_groups, groups, links = zip(*parts, strict=True)
        return sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), b"".join(links)

    def _chunk(self, chunk: str) -> Aligned | None:
        if chunk in self.known:
            return self.known[chunk]
        found = self.known_before.get(chunk) or self._aligned(chunk)
        if found and len(chunk) <= REMEMBERED_CHARS:
            if len(self.known) >= REMEMBERED:
                self.known_before, self.known = self.known, {}
            self.known[chunk] = found
        return found

    def _aligned(self, chunk: str) -> Aligned | None:
        a = self.first.encode(chunk, special=False)
        # The second tokenizer puts a space in front; other white space follows a space of its own.
        b = self.second.encode(chunk.removeprefix(" ")) if chunk[0] == " " else \
            self.second.encode(chunk)[1:]
        if not b and chunk == " ":
            b = [self.second.piece_to_id(SPACE_MARK)]
        a_parts, b_parts = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if not b"".join(a_parts) == b"".join(b_parts) == chunk.encode():
            return None
        a_ends = dict(zip(accumulate(map(len, a_parts)), range(len(a)), strict=True))
        b_ends = dict(zip(accumulate(map(len, b_parts)), range(len(b)), strict=True))
        a_names, b_names = list(map(str, a)), list(map(str, b))
        groups, links, i, j = [], [], 0, 0
        for end in sorted(a_ends.keys() & b_ends.keys()):
            p, q = a_ends[end], b_ends[end]
            links.append(a[p] << 32 | b[q])
            groups.append((a_names[p] if p == i else ",".join(a_names[i:p + 1])) + "|" +
                          (b_names[q] if q == j else ",".join(b_names[j:q + 1])))
            i, j = p + 1, q + 1
        return len(a), len(b), len(groups), ";".join(groups), array("q", links).tobytes()


def aligner(first_file: str, second_file: bytes) -> Aligner:
    """The aligner of two tokenizer files' contents, loaded once per process."""
    key = hashlib.sha256(second_file).digest(), hash(first_file)
    if key not in _LOADED:
        _LOADED[key] = Aligner(first_file, second_file)
    return _LOADED[key]


def read_files(spark, tokenizer_dir: str | None = None) -> tuple[str, bytes]:
    """Contents of the two tokenizer files in a folder, by default that of TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, FIRST_FILE), encoding="utf-8") as first, \
            open(os.path.join(folder, SECOND_FILE), "rb") as second:
        return first.read(), second.read()


def align_texts(documents: DataFrame, files: tuple[str, bytes]) -> DataFrame:
    """Each row without its text, with its token groups and the pairs linked in it.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: the ids of both sides, group by group.
    ``links`` holds the places of the linked id pairs in ``Aligner.pairs``.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(files)
    ship_package(spark)
    others = [c for c in documents.columns if c != "text" and c not in ADDED]
    schema = documents.select(*others).schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    schema = schema.add("groups", "string").add("links", ArrayType(IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(*shared.value)

        def made(batch: pa.RecordBatch, first: int, rows: list[Aligned]) -> pa.RecordBatch:
            n_a, n_b, n_groups, groups, linked = zip(*rows, strict=True)
            links = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, linked)]) // 8, pa.int32()),
                pa.array(np.searchsorted(own.pairs, np.frombuffer(b"".join(linked), dtype=np.int64)),
                         pa.int32()))
            return pa.RecordBatch.from_arrays(
                [*batch.slice(first, len(rows)).columns[:-1],
                 *(pa.array(c, pa.int64()) for c in (n_a, n_b, n_groups)),
                 pa.array(groups, pa.string()), links], names=schema.names)

        for batch in batches:
            rows, first, held = [], 0, 0
            for i, text in enumerate(batch.column(batch.num_columns - 1)):
                text = text.as_py()
                rows.append((own.align(text) if text else None) or NOTHING)
                held += len(rows[-1][3]) + len(rows[-1][4])
                if held > BATCH_BYTES:
                    yield made(batch, first, rows)
                    rows, first, held = [], i + 1, 0
            if rows:
                yield made(batch, first, rows)

    return documents.select(*others, "text").mapInArrow(released(run), schema)


def count_links(aligned: DataFrame, n_pairs: int) -> np.ndarray:
    """How many links hold each pair; at most ``n_pairs`` sums reach the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_pairs, dtype=np.int64)
        for batch in batches:
            counts += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_pairs)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])],
                                         names=["pair", "n"])

    totals = np.zeros(n_pairs, dtype=np.int64)
    for pair, n in (aligned.select("links").mapInArrow(run, "pair long, n long")
                    .groupBy("pair").agg(F.sum("n")).toLocalIterator()):
        totals[pair] = n
    return totals


def rate_links(aligned: DataFrame, pairs: np.ndarray, counts: np.ndarray) -> DataFrame:
    """Each row without its links, with how many of them are their second token's most
    frequent pair, ties included (``n_best``), and the sum of their counts (``count_sum``)."""
    second = pairs & 0xFFFFFFFF
    highest = np.zeros(int(second.max(initial=0)) + 1, dtype=np.int64)
    np.maximum.at(highest, second, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((counts, counts == highest[second]))
    others = [c for c in aligned.columns if c not in ("links", "n_links", "n_best", "count_sum")]
    schema = aligned.select(*others).schema
    for name in ("n_links", "n_best", "count_sum"):
        schema = schema.add(name, "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = shared.value
        for batch in batches:
            links = batch.column(batch.num_columns - 1)
            sizes = np.diff(links.offsets.to_numpy())
            numbers = links.flatten().to_numpy()
            ends = np.cumsum(sizes)
            sums = [np.concatenate([[0], np.cumsum(values[numbers])]) for values in (best, counts)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sizes.astype(np.int64)),
                 *(pa.array((s[ends] - s[ends - sizes]).astype(np.int64)) for s in sums)],
                names=schema.names)

    return aligned.select(*others, "links").mapInArrow(run, schema)


def aligned_documents(spark, data_dir: str) -> DataFrame:
    """Every document's alignment, its groups as a digest, and how usual its links are."""
    files = read_files(spark)
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    folder = fresh_folder(spark, "aligned")
    align_texts(documents, files).withColumn("groups_sha256", digest).drop("groups") \
        .write.parquet(folder)
    stored = spark.read.parquet(folder)
    pairs = aligner(*files).pairs
    return rate_links(stored, pairs, count_links(stored, len(pairs))).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
