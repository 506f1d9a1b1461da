"""Words of text columns as NumPy arrays, for code that runs inside tasks.

A word is a longest run of bytes other than the space and the control
characters 0x09 to 0x0D. Texts are read straight from the Arrow buffers, a
few hundred kilobytes at a time, so memory follows the longest single text and not
the size of a batch. Words and byte n-grams are named by 64-bit hashes that
come from one running sum over the bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 19

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

# The running sum is sum(code[byte] * BASE^position) modulo 2^64; BASE is odd,
# so it has an inverse, with which a window's hash forgets its position.
BASE = 0x9E3779B97F4A7C15
_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64)
_MIX = np.uint64(0xD6E8FEB86659FD93)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_TABLES: dict = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n > len(_TABLES.get("up", ())):
        size = max(n, PIECE_BYTES + 1)
        _TABLES["up"] = _powers(BASE, size)
        _TABLES["down"] = _powers(pow(BASE, -1, 2**64), size)
    return _TABLES["up"][:n], _TABLES["down"][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, in place where it can."""
    values ^= values >> np.uint64(32)
    values *= _MIX
    values ^= values >> np.uint64(29)
    return values


def codes(data: np.ndarray) -> np.ndarray:
    """The 64-bit codes of bytes; their sums name words as ``words_of`` does."""
    return _CODES[data]


class Sums:
    """Running sums over 64-bit codes, from which any window's hash follows."""

    def __init__(self, codes: np.ndarray):
        up, self._down = _power_tables(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * up[:-1], out=self._sums[1:])

    def windows(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def grams(self, n: int) -> np.ndarray:
        """Hashes of all windows of n codes; none if there are fewer."""
        if len(self._sums) <= n:
            return np.zeros(0, dtype=np.uint64)
        return mix((self._sums[n:] - self._sums[:-n]) * self._down[:len(self._sums) - n])


@dataclass
class Piece:
    """Whole texts of consecutive rows: their bytes and where each one starts."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def pieces(column: pa.Array | pa.ChunkedArray, limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut a text column into pieces of about ``limit`` bytes; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    if len(column) == 0:
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, values = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    values = np.frombuffer(values, dtype=np.uint8) if values else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Piece(row, values[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


@dataclass
class Words:
    """Words of a piece: byte span, hash, and each row's share of them."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def words_of(piece: Piece, fold_case: bool = False, gaps: np.ndarray = SPACE) -> Words:
    """All words of a piece; ``fold_case`` hashes A-Z as a-z, ``gaps`` marks the bytes between."""
    data, size = piece.data, len(piece.data)
    if size == 0:
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros_like(piece.bounds))
    inside = ~gaps[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = piece.bounds[(piece.bounds > 0) & (piece.bounds < size)]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    codes = _CODES[LOWER] if fold_case else _CODES
    at = 0
    while at < len(starts):
        to = max(int(np.searchsorted(ends, starts[at] + PIECE_BYTES, side="right")), at + 1)
        sums = Sums(codes[data[starts[at]:ends[to - 1]]])
        hashes[at:to] = sums.windows(starts[at:to] - starts[at], ends[at:to] - starts[at])
        at = to
    return Words(starts, ends, hashes, np.searchsorted(starts, piece.bounds))


Batches = Iterator[pa.RecordBatch]


def released(run: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """The task function ``run``, giving freed Arrow memory back once it has ended.

    Spark keeps idle Python workers for later tasks. What their memory pools hold would
    otherwise count against the executor while it runs joins and shuffles.
    """
    def task(batches: Batches) -> Batches:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return task


def per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of values by row, where row i holds values[bounds[i]:bounds[i + 1]]."""
    sums = np.zeros(len(values) + 1, dtype=values.dtype)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def joined(piece: Piece, words: Words) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The piece with one space after each word, and the new word starts and ends.

    A slice from one word's start to a later one's end in the same row is those
    words joined by single spaces.
    """
    sizes = words.ends - words.starts
    starts = np.cumsum(sizes + 1) - sizes - 1
    text = np.full(int(sizes.sum()) + len(sizes), 0x20, dtype=np.uint8)
    at = np.arange(int(sizes.sum()))
    within = np.repeat(np.cumsum(sizes) - sizes, sizes)
    text[at - within + np.repeat(starts, sizes)] = piece.data[
        at - within + np.repeat(words.starts, sizes)]
    return text.tobytes(), starts, starts + sizes


def slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of each span as a text column."""
    sizes = ends - starts
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)
    return pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data[at]))


def spans_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]
