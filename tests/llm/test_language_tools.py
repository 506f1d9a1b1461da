"""Token alignment, ranked search and the subword language model against plain versions."""

import hashlib
import math
import os
import random
import re
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))
from made_up import SCHEMA, documents

from shelfrank.llm import byte_bpe, packing, ranked_search, subword_lm, token_alignment

# Made-up texts with odd spaces, control characters and names of special tokens.
ODD_PARTS = [" ", "\n", "\t", "a", "the", "É", "中", "!", "12", "\xa0", " ", "'s", "<s>", "</s>",
             "<|endoftext|>", "\x1c", "​", "  ", "😀", "\x85", "̀", "<0x41>", "Berlin"]

# Made-up texts whose lines end with carriage returns, which some tokens hold.
RETURNS = ["a;\r\nb", "f();\r", "}\r\r\n\r\n \r x)\r", "\r", " \r\n", "x \r\n\ty,\r \n", "one\rtwo\r\n" * 50]


def odd_texts(count: int) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choices(ODD_PARTS, k=rng.randrange(1, 30))) for _ in range(count)]


def test_long_spaces_are_encoded():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    ours, theirs = byte_bpe.byte_bpe(Path(path).read_text()), Tokenizer.from_file(path)
    long = [" " * 2_000_000, "\n" * 2_000_000 + "end <|endoftext|>", "a" * 200_000 + " \t" * 20_000 + "b"]
    for text in long + odd_texts(300):
        assert ours.encode(text) == theirs.encode(text, add_special_tokens=False).ids
    theirs.encode_special_tokens = True
    for text in long + odd_texts(300):
        assert ours.encode(text, special=False) == theirs.encode(text, add_special_tokens=False).ids


def aligned_plainly(text, first, second, a_bytes, b_bytes):
    """Groups and links of one text by comparing all ends."""
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    joined = [b"".join(names[i] for i in ids) for ids, names in ((a, a_bytes), (b, b_bytes))]
    if not text or joined != [(" " + text).encode()] * 2:
        return [], [], "", []
    ends = [[sum(len(names[i]) for i in ids[:n + 1]) for n in range(len(ids))]
            for ids, names in ((a, a_bytes), (b, b_bytes))]
    groups, i, j = [], 0, 0
    links = [(a[p], b[q]) for p, x in enumerate(ends[0]) for q, y in enumerate(ends[1]) if x == y]
    for end in sorted(set(ends[0]) & set(ends[1])):
        p, q = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append(",".join(map(str, a[i:p])) + "|" + ",".join(map(str, b[j:q])))
        i, j = p, q
    return a, b, ";".join(groups), links


def test_aligned_documents(spark, tmp_path):
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, token_alignment.FIRST_FILE))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(folder, token_alignment.SECOND_FILE))
    own = token_alignment.aligner(*token_alignment.read_files(spark))
    rows = [(i, text, 1) for i, text in enumerate(
        [None, "", " ", "  x", "▁ not a space", "one two", "one two", "word " * 700, *RETURNS,
         *odd_texts(300)])]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_a int")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    want = {i: aligned_plainly(text or "", first, second, own.a_bytes, own.b_bytes)
            for i, text, _ in rows}
    counts = Counter(link for *_, links in want.values() for link in links)
    best: dict = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    got = token_alignment.aligned_documents(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    for r in got:
        a, b, groups, links = want[r["doc_id"]]
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        assert tuple(r)[1:] == (len(a), len(b), groups.count("|"), len(links),
                                sum(counts[k] == best[k[1]] for k in links),
                                sum(counts[k] for k in links), digest)
    empty = token_alignment.align_texts(frame.limit(0), token_alignment.read_files(spark))
    assert empty.count() == 0 and token_alignment.count_links(empty, 5).sum() == 0


def ranked_plainly(rows, items, k):
    pattern = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def terms(text):
        return Counter(pattern.findall((text or "").translate(lower)))

    held = [(doc_id, found) for doc_id, text, *_ in rows if (found := terms(text)) and doc_id is not None]
    n, size = len(held), sum(sum(found.values()) for _, found in held)
    holders = Counter(term for _, found in held for term in found)
    asked: dict = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    want = []
    for item, own in asked.items():
        scores = []
        for doc_id, found in held:
            m = 100 - 50 + 50 * sum(found.values()) * n // size
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) *
                        (1_000_000_000 * found[t] // (1000 * found[t] + 20 * m))
                        for t in own if t in found)
            if score > 0:
                scores.append((-score, doc_id))
        want += [(item, i + 1, doc_id, -s) for i, (s, doc_id) in enumerate(sorted(scores)[:k])]
    return sorted(want, key=str)


@pytest.mark.parametrize("block, share", [(1 << 16, 1 << 20), (7, 300)])
def test_ranked_documents(spark, monkeypatch, block, share):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", share)
    monkeypatch.setattr(ranked_search.wd, "PIECE_BYTES", 900)
    rows = documents(count=160)
    items = [(i, rows[i * 9][1]) for i in range(12)] + [
        (3, rows[27][1]), (4, "W1 w2-w3,É"), (50, None), (51, "absent"), (52, "w7 w8 w9 W7")]
    queries = spark.createDataFrame(items, "item_id int, text string")
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = ranked_search.ranked_documents(frame, queries, k=6).collect()
    assert sorted(map(tuple, got), key=str) == ranked_plainly(rows, items, 6)
    assert ranked_search.ranked_documents(frame.limit(0), queries).count() == 0
    assert ranked_search.ranked_documents(frame, queries.limit(0)).count() == 0


def test_few_accumulators():
    rng = np.random.default_rng(4)
    rare, common = np.array([3, 700, 900]), np.arange(5000)
    lists = [(9000, rare, np.array([900_000, 800_000, 700_000])),
             (10, common, rng.integers(1, 900_000, 5000))]
    best = ranked_search.Best(2)
    assert ranked_search.search_block(lists, np.arange(5000), best) == 3
    assert best.ids.tolist() == [3, 700]


def piece_model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], subword_lm.PIECE_FILE).read_bytes()


def test_lattice_sums_all_segmentations():
    lattice, prior = subword_lm.read_lattice(piece_model())
    weights = dict(zip(lattice.pieces[lattice.n_first:], lattice.weights[lattice.n_first:], strict=False))
    opening = dict(zip(lattice.pieces[:lattice.n_first], lattice.weights, strict=False))

    def chance(word: bytes) -> float:
        """The chance of a word by trying every way to cut it."""
        def rest(tail: bytes) -> float:
            if not tail:
                return math.exp(lattice.weights[-1])
            return sum(math.exp(weights[tail[:n]]) * rest(tail[n:])
                       for n in range(1, len(tail) + 1) if tail[:n] in weights)
        return sum(math.exp(opening[word[:n]]) * rest(word[n:])
                   for n in range(len(word) + 1) if word[:n] in opening)

    words = ["a", "the", "other", "worüber", "▁x", "中文", "\x00\x7f", "information"]
    (_, *flat), = subword_lm._flat(pa.array(words))
    assert np.allclose(np.exp(lattice.log_chances(*flat)), [chance(w.encode()) for w in words], rtol=1e-9)
    uses = lattice.expected_uses(*flat)
    sizes = np.array([*map(len, lattice.pieces), 0])
    assert math.isclose(uses @ sizes, sum(len(w.encode()) for w in words))
    assert math.isclose(uses[:lattice.n_first].sum(), len(words)) and uses[-1] == len(words)
    before = lattice.log_chances(*flat).sum()
    assert lattice.learned(uses, prior * 1e-3).log_chances(*flat).sum() > before


@pytest.mark.parametrize("common", [1 << 20, 30])
def test_text_scores(spark, monkeypatch, common):
    monkeypatch.setattr(subword_lm, "COMMON", common)
    rows = documents(count=120)
    rows.append((501, "x" * 30_000 + " tail", "en", "", 0))
    frame = spark.createDataFrame(rows, SCHEMA)
    scored = subword_lm.score_texts(frame.withColumnRenamed("copy", "score"),
                                    F.col("doc_id") % 3 != 0, piece_model()).collect()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = re.compile("[^\\x20\\x09-\\x0D]+")
    texts = [[*split.findall((text or "").translate(lower)), None] for _, text, *_ in rows]
    trained = Counter(t for (doc_id, *_), own in zip(rows, texts, strict=True)
                      if doc_id is not None and doc_id % 3 for t in own)
    total = sum(trained.values())
    want = sorted((str(doc_id), len(own), sum(trained[t] > 0 for t in own), total, round(sum(
        math.log10((trained[t] + 0.1) / (total + 0.1 * (len(trained) + 1))) for t in own), 6))
        for (doc_id, *_), own in zip(rows, texts, strict=True))
    assert sorted((str(r["doc_id"]), r["n_tokens"], r["n_known"], r["train_tokens"],
                   round(r["base_score"], 6)) for r in scored) == want
    assert all(-1e9 < r["score"] < 0 for r in scored)
    by_text = {r["n_tokens"]: r["score"] for r in scored if r["doc_id"] == 501}
    assert by_text[3] < -1000
    assert subword_lm.score_texts(frame.limit(0), F.lit(True), piece_model()).count() == 0
    unseen = subword_lm.score_texts(frame, F.lit(False), piece_model()).collect()
    assert len(unseen) == len(rows) and all(r["n_known"] == 0 and r["score"] < 0 for r in unseen)


def test_all_words_share_one(spark):
    """Words of two letters and the end have at most the whole probability together, also
    after repeats."""
    lattice, _ = subword_lm.read_lattice(piece_model())
    letters = "abcdefghij"
    words = [a + b for a in letters for b in letters] + list(letters)
    (_, *flat), = subword_lm._flat(pa.array(words))
    totals = subword_lm.Totals(tokens=60, ends=10, words=5, discount=0.6)
    trained = np.array([10] * 5 + [0] * (len(words) - 5))
    chances = 10.0 ** totals.log_chance(trained, lattice.log_chances(*flat))
    assert 0.7 < chances.sum() + 10.0 ** totals.log_end() <= 1
    text = np.array([1, 2, 1, 1, 3], dtype=np.uint64)
    total = 0.0
    for word in range(len(words)):
        share, factor = subword_lm.repeats(np.append(text, np.uint64(word)), np.array([0, 6]))
        total += share[-1] * 50 / 60 + factor[-1] * chances[word]
    assert 0.7 < total + 10.0 ** totals.log_end() <= 1
