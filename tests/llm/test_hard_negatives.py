import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cataloglab.llm.hard_negatives import mine_hard_negatives
from tests.llm.test_embedding_dedup import SCHEMA, vectors


def expected(rows, anchor, positives=5, negatives=5):
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
             if v and label is not None and i is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, v, label in whole:
        if not anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in whole if len(w) == len(v))
        near = [(-s, j) for s, j, other in scored if other == label and j != i][:positives]
        for score, j in near:
            far = [(-s, k) for s, k, other in scored if other != label and 80 * score <= -100 * s <= 100 * score]
            out |= {(i, j, rank, k, score, s) for rank, (s, k) in enumerate(far[:negatives], 1)}
    return out


def crowded(seed=4):
    """Made-up vectors of few whole-number components, so that many scores tie."""
    rng = np.random.default_rng(seed)
    rows = [(i, (rng.integers(-1, 3, 6) / 256).tolist(), int(rng.integers(0, 3))) for i in range(300)]
    rows += [(300 + i, [0.5, 0.5, 0.25, 0.0, 0.0, 0.1], i % 2) for i in range(40)]
    return rows


@pytest.mark.parametrize("make", [vectors, crowded])
@pytest.mark.parametrize("block_bytes", [1 << 25, 4096])
def test_equals_a_sort_of_all_scores(spark, make, block_bytes):
    rows = make()
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = mine_hard_negatives(frame, F.col("vec_id") % 10 == 0, block_bytes=block_bytes).collect()
    want = expected([(i, v and np.array(v, np.float32).astype(float).tolist() if v and None not in v else v, label)
                     for i, v, label in rows], lambda i: i % 10 == 0)
    assert want and len(found) == len(want)
    assert {tuple(r) for r in found} == want


def test_empty_tables_and_rows_that_take_no_part(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
    rows = [(None, [1.0], 1), (1, [1.0], None), (2, None, 1), (3, [], 1), (4, [math.nan], 1), (5, [0.0], 1), (6, [0.0], 1)]
    frame = spark.createDataFrame([*rows, (7, [0.5], 2)], SCHEMA)
    found = mine_hard_negatives(frame, F.lit(True)).collect()
    assert {tuple(r) for r in found} == {(5, 6, 1, 7, 0, 0), (6, 5, 1, 7, 0, 0)}
