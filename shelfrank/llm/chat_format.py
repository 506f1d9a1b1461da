"""Chat formatting: conversations as training text with a loss mask.

A turn reads ``<|im_start|>role``, a new line, its text, ``<|im_end|>`` and a new
line. Texts may hold such markers themselves: every ``<`` followed by backslashes
and ``|`` gets one more backslash, which no marker has, and reading takes it away
again. The loss mask covers the texts of assistant turns.

Turns are ordered by turn number, then role and text where numbers repeat; a null
role or text reads as empty, and rows without a conversation id form one of their
own. The result has one row for each stretch of a conversation that one task held
(usually all of it); joined in the order of ``part`` they are its text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm import words as wd
from shelfrank.session import ship_package

OPEN, MIDDLE, CLOSE = b"<|im_start|>", b"\n", b"<|im_end|>\n"
LEARNED_ROLE = "assistant"
PARTS_SCHEMA = ("conv_id long, part long, n_turns long, formatted string, "
                "loss_starts array<long>, loss_lengths array<long>")


def escape(texts: pa.Array, line_breaks: bool = False) -> pa.Array:
    """Texts without any marker; roles also lose their line breaks."""
    if line_breaks:
        texts = pc.replace_substring(texts, "\\", "\\\\")
        texts = pc.replace_substring(texts, "\n", "\\n")
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text) if "|" in text else text


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some texts and the bounds of each."""
    found = next(wd.pieces(texts, limit=1 << 62))
    return found.data, found.bounds


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[pa.Buffer, np.ndarray, np.ndarray]:
    """Write all turns into one buffer: (buffer, start of each turn, start of each text)."""
    (role_data, role_at), (text_data, text_at) = _bytes_of(roles), _bytes_of(texts)
    turns = len(roles)
    lengths = np.empty((turns, 5), dtype=np.int64)
    lengths[:, 0], lengths[:, 2], lengths[:, 4] = len(OPEN), len(MIDDLE), len(CLOSE)
    lengths[:, 1], lengths[:, 3] = np.diff(role_at), np.diff(text_at)
    ends = np.cumsum(lengths).reshape(turns, 5)
    starts = ends - lengths
    buffer = pa.allocate_buffer(int(ends[-1, -1]))
    out = np.frombuffer(buffer, dtype=np.uint8)
    for column, constant in ((0, OPEN), (2, MIDDLE), (4, CLOSE)):
        out[starts[:, column, None] + np.arange(len(constant))] = np.frombuffer(constant, np.uint8)
    for column, data, bounds in ((1, role_data, role_at), (3, text_data, text_at)):
        shift = np.repeat(starts[:, column] - bounds[:-1], lengths[:, column])
        out[shift + np.arange(len(data))] = data
    return buffer, np.append(starts[:, 0], ends[-1, -1]), starts[:, 3]


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format every conversation of a table of (conv_id, turn, role, text) rows."""
    ship_package(conversations.sparkSession)
    order = ["conv_id", "turn", "role", "text"]
    turns = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId() << 40
        for batch in batches:
            for piece in wd.pieces(batch.column(3)):
                rows = batch.slice(piece.first, piece.rows)
                made = _format_rows(rows, part)
                part += made.num_rows
                yield made

    return (turns.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(run, PARTS_SCHEMA))


def _format_rows(rows: pa.RecordBatch, part: int) -> pa.RecordBatch:
    """One output row for each run of turns of the same conversation."""
    ids = rows.column(0)
    known, missing = pc.fill_null(ids, 0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)
    new = np.ones(len(ids), dtype=bool)
    new[1:] = (known[1:] != known[:-1]) | (missing[1:] != missing[:-1])
    first = np.flatnonzero(new)
    texts = escape(rows.column(3))
    buffer, starts, text_starts = assemble(escape(rows.column(2), line_breaks=True), texts)
    offsets = starts[np.append(first, len(ids))].astype(np.int64)
    formatted = pa.Array.from_buffers(pa.large_string(), len(first), [
        None, pa.py_buffer(offsets.tobytes()), buffer])
    # Characters before each byte: all but the continuation bytes of UTF-8 count.
    chars = np.zeros(len(buffer) + 1, dtype=np.int64)
    np.cumsum((np.frombuffer(buffer, dtype=np.uint8) & 0xC0) != 0x80, out=chars[1:])
    learned = pc.equal(rows.column(2), LEARNED_ROLE).to_numpy(zero_copy_only=False)
    run = np.cumsum(new) - 1
    _, text_at = _bytes_of(texts)
    begins = chars[text_starts] - chars[offsets[run]]
    sizes = chars[text_starts + np.diff(text_at)] - chars[text_starts]
    bounds = np.zeros(len(first) + 1, dtype=np.int32)
    np.cumsum(np.bincount(run[learned], minlength=len(first)), out=bounds[1:])
    return pa.RecordBatch.from_arrays([
        ids.take(pa.array(first)), pa.array(part + np.arange(len(first))),
        pa.array(np.diff(np.append(first, len(ids)))), formatted.cast(pa.string()),
        pa.ListArray.from_arrays(pa.array(bounds), pa.array(begins[learned])),
        pa.ListArray.from_arrays(pa.array(bounds), pa.array(sizes[learned])),
    ], names=["conv_id", "part", "n_turns", "formatted", "loss_starts", "loss_lengths"])


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """The (role, text) turns of formatted text, as they were before formatting."""
    for turn in formatted.split(OPEN.decode())[1:]:
        role, _, text = turn.removesuffix(CLOSE.decode()).partition("\n")
        yield unescape_role(role), unescape(text)


DIGEST_SCHEMA = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                 "loss_sha256 string, formatted_chars long")


def digest_conversations(parts: DataFrame) -> DataFrame:
    """Read formatted conversations back and return one row of digests for each.

    The digests are running ones, so a conversation passes through part by part and
    is never held whole.
    """
    ship_package(parts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                 "formatted_chars"]
        current, state = None, None

        def closed():
            turns, said, loss, learned, chars = state
            return dict(zip(names, (current[0], turns, said.hexdigest(), loss,
                                    learned.hexdigest(), chars), strict=True))

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current != (row["conv_id"],):
                    if state:
                        done.append(closed())
                    current = (row["conv_id"],)
                    state = [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(row["formatted"]):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                for start, length in zip(row["loss_starts"], row["loss_lengths"], strict=True):
                    text = unescape(row["formatted"][start:start + length])
                    state[2] += len(text)
                    state[3].update(text.encode())
                state[4] += len(row["formatted"])
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=arrow)
        if state:
            yield pa.RecordBatch.from_pylist([closed()], schema=arrow)

    arrow = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()),
                       ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                       ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return (parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
            .mapInArrow(run, DIGEST_SCHEMA))
