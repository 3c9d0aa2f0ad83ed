import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cataloglab.llm import lm_scoring
from cataloglab.llm.elias_fano import EliasFano, encode
from tests.llm.texts import SCHEMA, documents


def tokens(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        lowered = lowered.replace(c, " ")
    return [w for w in lowered.split(" ") if w] + ["<end>"]


class Plain:
    """The same model with dictionaries and without quantisation."""

    def __init__(self, texts, order=3, least=1):
        rows = [["<s>"] * (order - 1) + tokens(t) for t in texts]
        self.order, self.grams = order, {}
        self.words = Counter(w for r in rows for w in r[order - 1:])
        kept = {(w,) for w, c in self.words.items() if c >= least} | {("<s>",)}
        for n in range(2, order + 1):
            counts = {}
            for r in rows:
                for i in range(order - 1, len(r)):
                    context = tuple(r[i - n + 1:i])
                    if context in kept and context[-2:] != ("<s>", "<s>"):
                        word = r[i] if tuple(r[i - n + 2:i + 1]) in kept else None
                        counts.setdefault(context, Counter())[word] += 1
            self.grams[n] = {c: {w: (k - .75) / sum(s.values()) for w, k in s.items() if w and k >= least}
                             for c, s in counts.items()}
            kept = {(*c, w) for c, s in self.grams[n].items() for w in s}

    def score(self, text):
        row = ["<s>"] * (self.order - 1) + tokens(text)
        n, v = sum(self.words.values()), len(self.words)
        base = total = 0
        for i in range(self.order - 1, len(row)):
            p = (self.words[row[i]] + 1) / (n + v + 1)
            base += math.log10(p)
            for k in range(2, self.order + 1):
                if (s := self.grams[k].get(tuple(row[i - k + 1:i]))) is not None:
                    p = s.get(row[i], 0) + (1 - sum(s.values())) * p
            total += math.log10(p)
        return base, total


def test_sequences_find_what_they_hold():
    rng = np.random.default_rng(1)
    for n in (0, 1, 5, 3000):
        values = np.unique(rng.integers(0, 1 << 44, n).astype(np.uint64))
        held = EliasFano(encode(values, 32))
        assert (held.find(values) == np.arange(len(values))).all()
        others = np.setdiff1d(rng.integers(0, 1 << 45, 500).astype(np.uint64), values)
        assert (held.find(others) == -1).all()
    steps = np.sort(rng.integers(0, 9000, 4000))
    assert (EliasFano(encode(steps, 0)).get(np.arange(4000)) == steps).all()


@pytest.mark.parametrize("options", [{}, {"least": 2}])
def test_scores_equal_a_plain_model(spark, options):
    rows = documents()
    frame = spark.createDataFrame(rows, SCHEMA)
    train = frame.filter("doc_id % 3 > 0")
    model = lm_scoring.train(train, shard_text=3000, **{"min_count": n for n in options.values()})
    plain = Plain([r[1] for r in rows if r[0] % 3], **options)
    assert model.shards > 3 and (model.tokens, model.words) == (sum(plain.words.values()), len(plain.words))
    for row in lm_scoring.score(frame, model).collect():
        own = tokens(row["text"])
        assert (row["n_tokens"], row["n_known"]) == (len(own), sum(plain.words[w] > 0 for w in own))
        base, full = plain.score(row["text"])
        assert math.isclose(row["base_score"], base, rel_tol=1e-9)
        assert math.isclose(row["score"], full, rel_tol=2e-3, abs_tol=1e-3)


def test_held_out_text_is_likelier_than_by_counts_alone(spark):
    rng = random.Random(4)
    follow = {w: rng.sample("abcdefghijklmnop", 3) for w in "abcdefghijklmnop"}

    def walk():
        word, out = "a", []
        for _ in range(60):
            word = rng.choice(follow[word])
            out.append(word)
        return " ".join(out)

    frame = spark.createDataFrame([(walk(),) for _ in range(120)], "text string")
    model = lm_scoring.train(frame)
    held_out = lm_scoring.score(spark.createDataFrame([(walk(),) for _ in range(20)], "text string"), model)
    assert all(r["score"] > 0.6 * r["base_score"] for r in held_out.collect())
    # Probabilities of all words after any context, and of an unseen one, sum to one.
    every = [f"a b {w}" for w in [*"abcdefghijklmnop", "new"]]
    found = lm_scoring.Tokens.of(pa.array([*every, "a b"]))
    last = np.append(found.first[1:] - 2, len(found.codes) - 1)
    last[len(every) - 1] = found.first[-1] - 2
    assert abs(lm_scoring.score_tokens(found, model)[2][last].sum() - 1) < 0.01


def test_passages_seen_once_count(spark):
    model = lm_scoring.train(spark.createDataFrame([("a b c d",), ("e f g h",)], "text string"))
    found = lm_scoring.score(spark.createDataFrame([("a b c d",), ("a f c h",)], "text string"), model, keep=["text"])
    seen, mixed = (r["score"] for r in sorted(found.collect()))
    assert seen > mixed + 1


def test_empty_training(spark):
    model = lm_scoring.train(spark.createDataFrame([], SCHEMA))
    found = lm_scoring.score(spark.createDataFrame([(1, "a b"), (2, None)], "doc_id int, text string"), model)
    assert [(r["n_tokens"], r["n_known"], r["score"]) for r in found.collect()] == [(3, 0, 0.0), (1, 0, 0.0)]
