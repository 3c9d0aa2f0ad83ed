import re

import pytest

from cataloglab.llm.decontamination import find_contamination
from tests.llm.texts import SCHEMA, documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        pattern = words(item_text)
        n = min(window, len(pattern))
        for i in range(len(pattern) - n + 1 if n else 0):
            for j in range(len(own) - n + 1):
                if own[j:j + n] == pattern[i:i + n]:
                    hit.update(range(j, j + n))
                    if item is not None:
                        found.add(str(item))
    return len(own), sorted(hit), sorted(found)


@pytest.mark.parametrize("pattern_bytes", [1 << 20, 400])
def test_finds_what_a_direct_comparison_finds(spark, pattern_bytes):
    docs = documents()
    texts = [t for _, t, *_ in docs if t and len(t) < 4000]
    items = [(1, " ".join(texts[0].split()[3:25])), (2, texts[5]), (30, "river stone"), (4, None), (5, "!"),
             (6, "the"), (7, " ".join(texts[8].split()[:12]).upper()), (None, texts[9])]
    frame = spark.createDataFrame([(*d, 7) for d in docs], SCHEMA + ", n_hit int")
    found = find_contamination(frame, spark.createDataFrame(items, "item_id bigint, text string"),
                               pattern_bytes=pattern_bytes).collect()
    assert len(found) == len(docs)
    for row in found:
        n, hit, ids = brute_force(row["text"], items, 10)
        assert (row["n_words"], row["hit_words"], row["item_ids"]) == (n, hit, ids)
        assert (row["n_hit"], row["n_items"], row["contaminated"]) == (len(hit), len(ids), bool(hit))


def test_empty_benchmark_and_empty_documents(spark):
    none = spark.createDataFrame([], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, "a b c", "x")], "doc_id bigint, text string, lang string")
    assert [r["contaminated"] for r in find_contamination(docs, none).collect()] == [False]
    assert find_contamination(docs.limit(0), none).collect() == []
