"""Classifiers by held-out accuracy, language identification and benchmark leaks."""

import random
import re
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa

sys.path.insert(0, str(Path(__file__).parent))
from made_up import SCHEMA, prose
from shelfrank.llm import decontamination, language_id, quality_model, toxicity

# Made-up insults and junk, so that the classes are known.
INSULTS = ["grumblewort", "snotfangle", "blightnose"]


def test_quality_on_held_out_texts():
    rng = random.Random(1)
    texts = [prose(rng, 60) if i % 2 else prose(rng, 60).upper().replace(" ", "!! ")
             for i in range(300)]
    labels = np.arange(300) % 2.0
    model = quality_model.train(texts[:200], labels[:200])
    scores = model.score(pa.array([*texts[200:], None, ""]))
    assert (((scores[:100] >= 0.5) == (labels[200:] == 1)).mean()) > 0.97
    assert scores[100] == scores[101] and 0 <= scores[100] <= 1


def test_toxicity_sees_misspelt_words_in_long_texts():
    rng = random.Random(2)
    texts = []
    for i in range(400):
        words = prose(rng, rng.choice([20, 150, 600])).split(" ")
        if i % 2:
            words[rng.randrange(len(words))] = rng.choice(INSULTS)
        texts.append(" ".join(words))
    labels = np.arange(400) % 2.0
    model = toxicity.train(texts[:300], labels[:300])
    scores = model.score(pa.array(texts[300:]))
    assert ((scores >= 0.5) == (labels[300:] == 1)).mean() > 0.95
    hidden = model.score(pa.array(["w1 w2 grumblew0rt w3", "w1 w2 w3", None]))
    assert hidden[0] > hidden[1] and hidden[2] <= 0.5


def test_short_words_are_scored_alike_anywhere():
    """With a model in which every n-gram is toxic, each short word counts, and a text has
    the same score alone as among others."""
    model = toxicity.ToxicityModel(np.ones(1 << toxicity.TABLE_BITS), 0.0)
    texts = ["damn", "a", "is bad to me", "ass", "", "abcd efgh", "é", None, "damn"]
    together = model.score(pa.array(texts))
    alone = [model.score(pa.array([t], pa.string()))[0] for t in texts]
    assert together.tolist() == alone
    # Made-up words: one n-gram for each short one; "damn" has one, of four bytes.
    grams = [1, 1, 4, 1, 0, 2, 1, 0, 1]
    assert np.allclose(together, [1 / (1 + np.exp(-n / toxicity.LEAST_GRAMS)) for n in grams])


def test_toxicity_does_not_depend_on_the_row_before():
    model = toxicity.ToxicityModel(np.ones(1 << toxicity.TABLE_BITS), 0.0)
    scores = model.score(pa.array(["grumblewort", "grumblewort", "", "grumblewort w1"]))
    assert scores[0] == scores[1] > scores[2]
    assert scores[3] == model.score(pa.array(["grumblewort w1"]))[0] > scores[0]


def test_one_class_or_no_labels():
    for module in (quality_model, toxicity):
        assert module.train([], np.zeros(0)).score(pa.array(["a"]))[0] == 0.5
        assert module.train(["a"], np.ones(1)).score(pa.array(["a"]))[0] > 0.9


def test_scores_keep_all_rows_and_columns(spark):
    frame = spark.createDataFrame([(1, None, "en", "x", 1), (1, None, "en", "x", 1),
                                   (None, "text", None, None, None)], SCHEMA)
    model = quality_model.train([], np.zeros(0))
    got = quality_model.score_documents(frame, model)
    assert got.columns == [*frame.columns, "score"] and got.count() == 3


def test_pages_by_fused_evidence(spark):
    rng = random.Random(4)
    alphabets = {"aa": "abcde", "zz": "vwxyz"}

    def text(lang, words):
        return " ".join("".join(rng.choices(alphabets[lang], k=5)) for _ in range(words))

    known = [(i, text(lang, 50), lang, "", 0) for i, lang in enumerate(["aa", "zz"] * 20)]
    known.append((99, None, "aa", "", 0))
    pages = [(i, f"https://site{i % 4}.example/{i}", f'<html lang="{lang}"><p>{text(lang, 30)}</p>')
             for i in range(40) for lang in [["aa", "zz"][i % 2]]]
    pages += [(100, "https://site1.example/empty", "<html></html>"), (101, None, None),
              (102, "not an address", text("aa", 40))]
    found = language_id.identify(spark.createDataFrame(pages, "page_id long, url string, html string"),
                                 *language_id.fit(spark.createDataFrame(known, SCHEMA)))
    langs = {r["page_id"]: r["lang"] for r in found.collect()}
    assert [langs[i] for i in range(40)] == ["aa", "zz"] * 20
    assert langs[100] == "zz"  # nothing but its host speaks for it
    assert langs[102] == "aa" and langs[101] in alphabets
    nothing = language_id.fit(spark.createDataFrame([], SCHEMA))
    assert language_id.identify(spark.createDataFrame(pages, "page_id long, url string, html string"),
                                *nothing).count() == len(pages)


def test_reparameterised_questions(spark):
    question = ("Anna walks 12 km to the market every morning and Anna carries 3 baskets; "
                "how many baskets reach the market after 12 days?")
    same = question.replace("Anna", "Boris").replace("12", "40").replace("3 ", "8 ")
    mixed = question.replace("Anna walks", "Boris walks").replace("Anna carries", "Carla carries")
    texts = [f"Before it. {question} After it.", f"Some words first {same} and more", mixed,
             "The market opens every morning and people carry baskets home.", None, ""]
    frame = spark.createDataFrame([(i, t, "en", "", 0) for i, t in enumerate(texts)], SCHEMA)
    items = spark.createDataFrame([(7, question), (8, None), (9, ""), (7, question)],
                                  "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.leaks(frame, items).collect()}
    assert set(found) == {0, 1}
    assert found[0]["changed_slots"] == 0 and found[1]["changed_slots"] >= 4
    clean = decontamination.clean_documents(frame, items)
    assert clean.columns == frame.columns and {r["doc_id"] for r in clean.collect()} == {2, 3, 4, 5}
    assert decontamination.leaks(frame, items.limit(0)).count() == 0


def test_copies_in_any_case(spark):
    # Made-up questions: short sentences, one-letter words, and one without plain words.
    texts = ["A fox ran. Then Otto saw a hen. The hen hid. Was Otto near Große Straße?",
             "Otto Lives In Old Rome With Seven Hens"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    copies = [change(f"before it {t} after it") for t in texts
              for change in (str, str.upper, str.lower, str.title)]
    frame = spark.createDataFrame([(i, t, "en", "", 0) for i, t in enumerate(copies)], SCHEMA)
    found = {(r["doc_id"], r["item_id"], r["share"], r["changed_slots"])
             for r in decontamination.leaks(frame, items).collect()}
    assert found == {(i, i // 4, 1.0, 0) for i in range(8)}


def test_copies_with_one_changed_name_or_number(spark):
    # A made-up question that repeats a name and a number.
    question = ("The baker sells 12 loaves before noon and keeps some for later. The baker "
                "then gives 12 more away; how many loaves were baked?")
    texts = [question.replace("later. The", "later. That"), question.replace("gives 12", "gives 15"),
             question.replace("sells 12", "sells 14").replace("gives 12", "gives 15")]
    frame = spark.createDataFrame([(i, t, "en", "", 0) for i, t in enumerate(texts)], SCHEMA)
    items = spark.createDataFrame([(7, question)], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.leaks(frame, items).collect()}
    words = len(question.split())
    assert set(found) == {0, 1}
    assert all(r["changed_slots"] == 1 and r["share"] == (words - 1) / words for r in found.values())


def template_words(text):
    """(plain word, placeholder or None) of each word, by the documented rules."""
    out, number = [], False
    for word in text.split():
        folded = word.strip(decontamination.MARKS).lower().upper()
        kind = None
        if re.fullmatch(r"[^\w]*\d[\d.,:/%]*[^\w]*", word):
            kind = "number"
        elif re.fullmatch(r"[^\w]*[A-Z][a-z'’-]*[^\w]*", word):
            kind = "name"
        unit = number and folded in [u.upper() for u in decontamination.UNITS]
        out.append((folded, "unit" if unit else kind))
        number = kind == "number"
    return out


def holds(text, item):
    """Brute force: (share, changed slots) of an item in a text, comparing all windows."""
    have, asked = template_words(text), template_words(item)
    size, held, changed = min(8, len(asked)), set(), 0
    for distance in range(-len(asked), len(have)):
        pairs = {}
        for at in range(len(asked) - size + 1):
            if not 0 <= at + distance <= len(have) - size:
                continue
            one, two = asked[at:at + size], have[at + distance:at + distance + size]
            # Without a plain word, the longest word itself has to be there.
            plain = any(kind is None for _, kind in one)
            longest = max(range(size), key=lambda i: (len(one[i][0]), -i))
            if all(u == w or (k is not None and k == m) for (u, k), (w, m) in zip(one, two, strict=True)) \
                    and (plain or one[longest][0] == two[longest][0]):
                for i in range(at, at + size):
                    pairs[i] = (*asked[i], have[i + distance][0])
        groups = {}
        for i, (word, kind, given) in pairs.items():
            groups.setdefault((word, kind is not None), []).append((i, given))
        here, agree = set(), bool(groups)
        for (word, _), places in groups.items():
            kept = {i for i, given in places if given == word}
            same = len({given for _, given in places}) == 1
            here |= {i for i, _ in places} if same else kept
            agree &= same or bool(kept)
        if agree:
            held |= here
            changed += sum(word != given for word, _, given in pairs.values())
    return len(held) / len(asked), changed


def test_leaks_equal_brute_force(spark):
    # Made-up questions and texts that copy them in part, with other names and numbers.
    rng = random.Random(8)
    names, common = ["Anna", "Boris", "Carla"], ["the", "of", "walks", "with", "eats", "km", "and"]

    def words(count):
        return [rng.choice([rng.choice(common), rng.choice(common), rng.choice(names),
                            str(rng.randrange(4))]) for _ in range(count)]

    items = [words(n) for n in (5, 9, 14, 20, 30, 30)]
    texts = []
    for i in range(60):
        item = list(items[i % len(items)])
        swap = dict(zip(names, rng.sample(names, 3), strict=True)) if i % 3 else {}
        item = [swap.get(w, w) for w in item]
        for _ in range(i % 4):
            item[rng.randrange(len(item))] = rng.choice(names + common)
        text = " ".join(words(6) + item[:rng.randrange(4, 31)] + words(6))
        texts.append(text.upper() if i % 7 == 0 else text)
    frame = spark.createDataFrame([(i, t, "en", "", 0) for i, t in enumerate(texts)], SCHEMA)
    asked = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    want = {(i, j, *found) for i, t in enumerate(texts) for j, w in enumerate(items)
            if (found := holds(t, " ".join(w)))[0] >= decontamination.LEAST_SHARE}
    got = {tuple(r) for r in decontamination.leaks(frame, asked).collect()}
    assert got == want and len(want) > 20
