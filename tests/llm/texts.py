"""Small documents for the tests. All texts are made up."""

from __future__ import annotations

import random

WORDS = ["the", "of", "and", "river", "stone", "Bridge", "light", "Über", "café", "42", "x-ray",
         "gone", "never", "paper,", "house.", "winter", "árbol", "green", "9th", "tower", "sound"]

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

ODD = [None, "", " ", "\n\n", "one", "One two", "\t a  b \n", "###", "日本 語", "a" * 5000,
       "tab\tand\x0bmore\x0cspace\r\n", "nbsp\xa0joined words"]


def prose(rng: random.Random, n: int, vocabulary=WORDS) -> str:
    words = [rng.choice(vocabulary) + rng.choice(["", "", "", str(rng.randrange(40))]) for _ in range(n)]
    return "".join(w + rng.choice([" "] * 12 + ["\n", "  "]) for w in words).strip(" ")


def documents(seed: int = 1, n: int = 60) -> list[tuple]:
    """Prose with exact copies, near copies, shared passages and odd texts."""
    rng = random.Random(seed)
    texts = [prose(rng, rng.randrange(1, 150)) for _ in range(n)]
    passage = prose(rng, 30)
    for i in range(0, n, 7):
        texts[i] = texts[i] + " " + passage + " " + prose(rng, 5)
    texts += [texts[3], texts[3].upper(), texts[5] + " end", texts[5] + " fin", *ODD, *ODD[:3]]
    texts.append(" ".join(prose(rng, 4000).split()))
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    return [(i, t, "en", "made up", None) for i, t in zip(ids, texts)]
