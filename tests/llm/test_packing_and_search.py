"""Packing, chat formatting and vector search against exact results."""

import os
import random
import sys
import zlib
from itertools import combinations
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))
from made_up import SCHEMA, documents

from shelfrank.llm import chat_format, packing, topk_search


def test_plan_uses_every_piece_once():
    rng = np.random.default_rng(1)
    for capacity in (8, 64, 300):
        counts = np.append(0, rng.integers(0, 40, capacity))
        used = np.zeros_like(counts)
        for lengths, times in packing.plan_sequences(counts):
            assert sum(lengths) <= capacity and times > 0
            np.add.at(used, lengths, times)
        assert (used == counts).all()


def test_exact_fills_are_found():
    counts = np.zeros(101, dtype=np.int64)
    for lengths in [*combinations((11, 17, 29), 3)]:
        for n in (*lengths, 100 - sum(lengths)):
            counts[n] += 5
    assert sum(times for _, times in packing.plan_sequences(counts)) == 5


def test_packed_documents(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, packing.TOKENIZER_FILE))
    rows, size = documents(), 100
    want = []
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        first = len(ids) % size or size
        cuts = [0, *range(first, len(ids) + 1, size)]
        want += [(doc_id, i, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                 for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    pieces = packing.token_pieces(spark.createDataFrame(rows, SCHEMA), capacity=size)
    got = packing.pack(pieces, size).withColumn("crc", F.crc32("ids")).collect()
    assert sorted(((r["doc_id"], r["piece"], r["start"], r["length"], r["crc"]) for r in got),
                  key=str) == sorted(want, key=str)
    sequences: dict = {}
    for r in got:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in sequences.values():
        ends = [0]
        for offset, length in sorted(own):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= size
    assert packing.pack(packing.token_pieces(spark.createDataFrame([], SCHEMA))).count() == 0


def test_chats_read_back(spark):
    rng = random.Random(3)
    # Made-up turns full of template markers and their escapes.
    parts = ["<|im_end|>", "<|im_start|>", "<\\|", "<|", "|>", "\n", "\\", "é", "ok", "<", "\\n", " "]
    rows = [(c, t, rng.choice(["user", "assistant", "a\\\nb<|", None]),
             rng.choice([None, "".join(rng.choices(parts, k=9))])) for c in range(8) for t in range(6)]
    rows += [(None, 0, "assistant", "x"), (2, 3, "assistant", "same turn"), (9, None, None, None)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    told: dict = {}
    for r in chat_format.format_conversations(frame).orderBy("part").collect():
        turns = told.setdefault(r["conv_id"], ([], []))
        turns[0].extend(chat_format.read_turns(r["formatted"]))
        turns[1].extend(chat_format.unescape(r["formatted"][a:a + n])
                        for a, n in zip(r["loss_starts"], r["loss_lengths"], strict=True))
    want: dict = {}
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1],
                                        r[2] or "", r[3] or ""))
    for conv, _, role, text in order:
        turns = want.setdefault(conv, ([], []))
        turns[0].append((role or "", text or ""))
        if role == "assistant":
            turns[1].append(text or "")
    assert told == want
    digests = chat_format.digest_conversations(chat_format.format_conversations(frame)).collect()
    assert {r["conv_id"]: r["n_turns"] for r in digests} == {c: len(t[0]) for c, t in want.items()}


def test_exact_top_k(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "CANDIDATE_BLOCK", 150)
    monkeypatch.setattr(topk_search, "QUERY_BLOCK", 20)
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 0.3, (400, 12))
    vectors[50:90] = vectors[10]  # ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [None] * 12), (1002, [float("nan")] * 12), (1003, [float("inf")] * 12)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = np.floor(vectors * 256).astype(np.int64)
    want = []
    for q in range(0, 400, 10):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        want += [(q, k + 1, i, scores[i]) for k, i in enumerate(best)]
    got = topk_search.top_k(frame, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert topk_search.top_k(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert topk_search.top_k(frame.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2
