import math
import random

import numpy as np
import pytest

from cataloglab.llm import embedding_dedup
from cataloglab.llm.embedding_dedup import bucket_keys, link_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def vectors(seed: int = 1, width: int = 64) -> list[tuple]:
    """Made-up vectors: lone ones, crowds of close ones, chains, copies and odd ones."""
    rng = np.random.default_rng(seed)
    rows = [v for v in rng.normal(size=(150, width))]
    for centre, n, noise in ((0, 90, 0.12), (1, 40, 0.2), (2, 30, 0.3)):
        rows += [rows[centre] + noise * rng.normal(size=width) for _ in range(n)]
    step = rng.normal(size=width)
    rows += [rows[3] + 0.25 * k * step for k in range(1, 8)]
    rows += [rows[4] * 3, rows[5], rows[5], rows[5]]
    out = [(v.astype(np.float32).tolist(), int(rng.integers(0, 2)) if i >= 320 else i % 150 // 75)
           for i, v in enumerate(rows)]
    out += [(None, 0), ([], 0), ([0.0] * width, 0), ([math.nan] * width, 0), ([math.inf] * width, 1),
            ([None] + [1.0] * (width - 1), 1), (rows[6].tolist(), None), (rows[6].tolist()[:32], 0), ([1.0], 0), ([2.0], 0)]
    random.Random(seed).shuffle(out)
    return [(i, v, label) for i, (v, label) in enumerate(out)]


def expected(rows, cosine=0.93):
    whole = {i: (np.array(v, np.float64), label) for i, v, label in rows
             if v and label is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    links = {i: set() for i, *_ in rows}
    for i, (v, label) in whole.items():
        for j, (w, other) in whole.items():
            if i < j and label == other and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= cosine:
                links[i].add(j)
                links[j].add(i)
    out = {}
    for i in sorted(links):
        queue = [i]
        while queue:
            at = queue.pop()
            if at not in out:
                out[at] = (len(links[at]), i, at == i)
                queue += links[at]
    return out


@pytest.mark.parametrize("block", [512, 16])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    rows = vectors()
    found = link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == expected(rows)


def test_pairs_at_the_threshold_share_a_key():
    rng = np.random.default_rng(3)
    for width in (64, 100):
        x, z = rng.normal(size=(2, 3000, width))
        x /= np.linalg.norm(x, axis=1)[:, None]
        z -= (z * x).sum(axis=1)[:, None] * x
        y = 0.93 * x + (1 - 0.93 ** 2) ** 0.5 * z / np.linalg.norm(z, axis=1)[:, None]
        a, b = bucket_keys(x), bucket_keys(y)
        assert np.mean([len(np.intersect1d(p, q)) > 0 for p, q in zip(a, b)]) > 0.99


def test_null_and_repeated_ids_and_empty_tables(spark):
    rows = [(None, [1.0, 0.0], 1), (None, [1.0, 0.01], 1), (7, [1.0, 0.02], 1), (7, [0.0, 1.0], 1), (None, [1.0], 2)]
    found = link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.vec_id), r.n_links, str(r.component_id), r.kept) for r in found) == [
        ("7", 0, "7", True), ("7", 2, "7", True), ("None", 0, "None", True), ("None", 2, "7", False), ("None", 2, "7", False)]
    assert link_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
