import re

import numpy as np
import pyarrow as pa
import pytest

from cataloglab.llm import substring_dedup
from cataloglab.llm.fm_index import FMIndex
from cataloglab.llm.substring_dedup import first_documents, remove_repeats
from tests.llm.texts import SCHEMA, documents


def brute_force(rows, window):
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, words in split:
        for k in range(len(words) - window + 1):
            w = tuple(words[k:k + window])
            first[w] = min(first.get(w, i), i)
    for i, words in split:
        gone = {j for k in range(len(words) - window + 1) if first[tuple(words[k:k + window])] < i
                for j in range(k, k + window)}
        yield i, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)


@pytest.mark.parametrize("window,shard_text", [(13, 1 << 25), (13, 3000), (5, 3000)])
def test_removes_what_a_direct_comparison_removes(spark, window, shard_text):
    rows = documents(seed=8)
    want = set(brute_force([r[:2] for r in rows], window))
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA), window=window, shard_text=shard_text).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(rows)
    assert sum(r["n_removed"] > 0 for r in found) > 5


def test_segments_of_crowded_anchors_are_compared_by_window(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "CROWDED", 2)
    held = []

    def first_by_window(distinct, window, real=substring_dedup.first_by_window):
        held.append(distinct.count())
        return real(distinct, window)

    monkeypatch.setattr(substring_dedup, "first_by_window", first_by_window)
    phrase = " ".join(f"p{i}" for i in range(14))
    rows = [(i, f"{' '.join(f'a{i}x{k}' for k in range(9))} {phrase} {' '.join(f'b{i}x{k}' for k in range(9))}")
            for i in range(12)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {tuple(r) for r in found} == set(brute_force(rows, 13))
    assert held[0] >= len(rows)


def test_backward_search_counts_patterns():
    rng = np.random.default_rng(3)
    text = np.append(rng.integers(0, 6, 400), 0)
    index = FMIndex(text, 5)
    for _ in range(200):
        pattern = rng.integers(1, 6, rng.integers(1, 6))
        low, high = np.array([0]), np.array([len(text)])
        for word in pattern[::-1]:
            low, high = index.extend(np.array([word]), low, high)
        n = sum((text[i:i + len(pattern)] == pattern).all() for i in range(len(text) - len(pattern) + 1))
        assert high[0] - low[0] == n


def test_only_windows_that_can_match_are_searched(monkeypatch):
    searched = []

    def extend(self, words, low, high, real=FMIndex.extend):
        searched.append(len(words))
        return real(self, words, low, high)

    monkeypatch.setattr(FMIndex, "extend", extend)
    passage = [f"w{i}" for i in range(6)]
    texts = [" ".join(["a", *passage, "b"]), " ".join(["c", *passage, "d"])]
    found = first_documents(pa.array(texts), np.array([7, 3]), 5)
    assert [f.tolist() for f in found] == [[7, 3, 3, 7], [3, 3, 3, 3]]
    # Of four windows in each text, the first and the last hold a word of that text alone.
    assert max(searched) == 4


def test_null_and_repeated_ids(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    rows = [(None, passage), (4, passage + " x"), (4, "y " + passage), (5, None)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((str(r["doc_id"]), r["n_removed"], r["kept"]) for r in found) == [
        ("4", 20, "x"), ("4", 20, "y"), ("5", 0, ""), ("None", 0, passage)]
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
