import hashlib
from collections import defaultdict

import pytest

from cataloglab.llm.exact_dedup import mark_copies
from tests.llm.texts import SCHEMA, documents


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("per_filter", [1 << 20, 10])
def test_marks_the_same_rows_as_a_plain_grouping(spark, per_filter):
    docs = documents()
    groups = defaultdict(list)
    for doc_id, text, *_ in docs:
        groups[lowered(text)].append(doc_id)
    want = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for i in ids}
    found = mark_copies(spark.createDataFrame(docs, SCHEMA), per_filter=per_filter).collect()
    assert {tuple(r) for r in found} == want
    assert len(found) == len(docs)


def test_repeated_ids_null_ids_and_empty_tables(spark):
    rows = [(1, "Same"), (1, "same"), (None, "SAME"), (None, "other"), (2, "lone")]
    found = mark_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    same = [r for r in found if r["group_size"] == 3]
    assert len(same) == 3 and sum(r["kept"] for r in same) == 1
    assert {r["keep_id"] for r in same} == {1}
    assert sum(r["kept"] for r in found) == 3
    assert mark_copies(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
