"""Rows that the tests make up: random prose with copies, and odd rows."""

import random

SCHEMA = "doc_id long, text string, lang string, id_key string, copy long"


def prose(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    made = [f"w{rng.randrange(vocabulary)}" for _ in range(words)]
    return "".join(w + ("\n" if rng.random() < 0.1 else " ") for w in made).strip()


def documents(seed: int = 1, count: int = 60) -> list[tuple]:
    """Texts with exact copies, near copies, shared passages, and odd rows; the last
    two columns have names that operators use themselves."""
    rng = random.Random(seed)
    passage = prose(rng, 60)
    texts: list = []
    for i in range(count):
        kind = i % 6
        if kind == 1 and texts:
            texts.append(rng.choice(texts))
        elif kind == 2 and texts:
            words = rng.choice(texts).split(" ")
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
        elif kind == 3:
            texts.append(prose(rng, 20) + "\n" + passage + "\n" + prose(rng, 30))
        else:
            texts.append(prose(rng, rng.choice([1, 2, 5, 40, 90, 200])))
    texts += [None, "", " \t\n", "one", "again " * 80, "again " * 80, "Ünï çødé ñ x " * 12]
    rows = [(i, t, "en", "clash", 7) for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[3], (None, texts[0], None, None, None), (5, "another text", "en", "", 0)]
