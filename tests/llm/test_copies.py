"""Passage, line and near-copy removal against brute force."""

import hashlib
import re
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

sys.path.insert(0, str(Path(__file__).parent))
from made_up import SCHEMA, documents

from shelfrank.llm import line_dedup, substring_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def in_order(rows):
    return sorted((tuple(r) for r in rows), key=str)


@pytest.mark.parametrize("common", [substring_dedup.COMMON, 3])
def test_repeated_passages(spark, monkeypatch, common):
    monkeypatch.setattr(substring_dedup, "COMMON", common)
    rows, window = documents(), 12
    words = [WORD.findall(r[1] or "") for r in rows]
    times = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    want = []
    for row, own in zip(rows, words, strict=True):
        gone = set()
        for i in range(len(own) - window + 1):
            if times[tuple(own[i:i + window])] > 1:
                gone.update(range(i, i + window))
        want.append((row[0], len(own), len(gone),
                     " ".join(w for i, w in enumerate(own) if i not in gone)))
    got = substring_dedup.remove_repeats(spark.createDataFrame(rows, SCHEMA), window).collect()
    assert in_order(got) == in_order(want)


def ngrams(text, n):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < n:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}


def test_repeated_lines(spark):
    rows = documents(seed=3)
    least, texts = 12, sorted({(r[0] if r[0] is not None else -1, r[1]) for r in rows if r[1]
                               is not None}, key=lambda r: r[0])
    lines = [t.split("\n") for _, t in texts]
    gone, length, more = [set() for _ in lines], 1, True
    # Two texts of one id are compared by their hash, so such an id is left out below.
    while more:
        seen, more = set(), False
        for own, dropped in zip(lines, gone, strict=True):
            for i in range(len(own) - length + 1):
                stretch = tuple(own[i:i + length])
                more |= stretch in seen
                if stretch in seen and sum(map(len, stretch)) >= least:
                    dropped.update(range(i, i + length))
                seen.add(stretch)
        length *= 2
    want = {(i, "\n".join(x for k, x in enumerate(own) if k not in dropped))
            for (i, _), own, dropped in zip(texts, lines, gone, strict=True)}
    frame = spark.createDataFrame(rows, SCHEMA)
    got = line_dedup.drop_repeated_lines(frame, least)
    assert {"lang", "id_key", "copy"} <= set(got.columns) and got.count() == len(rows)
    first = {(r["doc_id"] if r["doc_id"] is not None else -1, r["text"]) for r in got.collect()
             if r["text"] is not None}
    assert {r for r in want if r[0] != 5} <= first
    repeats = [r for r in got.collect() if r["doc_id"] == 3]
    assert len(repeats) == 3 and sum(r["n_deleted"] == r["n_lines"] for r in repeats) >= 2


def test_short_repeated_lines(spark):
    texts = ["First text\n\nAll rights reserved.\n}", "Second text\n\nAll rights reserved.\nmore\n}",
             "All rights reserved.", "-" * 40, "-" * 40]
    frame = spark.createDataFrame([(i, t, "en", "", 0) for i, t in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(frame).collect()}
    assert got == {0: texts[0], 1: "Second text\nmore\n}", 2: "", 3: texts[3], 4: ""}


def test_digest_names_words(spark):
    frame = spark.createDataFrame([(1, " a\tb ", "", "", 0)], SCHEMA)
    kept = substring_dedup.remove_repeats(frame).first()["kept"]
    assert hashlib.sha256(kept.encode()).hexdigest() == hashlib.sha256(b"a b").hexdigest()
