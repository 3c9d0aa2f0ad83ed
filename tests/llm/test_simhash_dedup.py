import os
import random
import re
import uuid

import numpy as np
import xxhash

from cataloglab.llm import golay, simhash_dedup
from cataloglab.llm.components import connected_components
from cataloglab.llm.simhash_dedup import close_pairs, keep_one_copy, near_copies, search_keys
from tests.llm.texts import SCHEMA, documents


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(
        chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    n = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]).encode(), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    """Smallest position reachable from each fingerprint, by comparing all."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= 4:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(prints))]


def test_groups_equal_an_all_pairs_comparison(spark):
    docs = sorted(documents(), key=lambda d: d[0])
    prints = [fingerprint(d[1]) for d in docs]
    want = {(d[0], f"{p:016x}", docs[g][0]) for d, p, g in zip(docs, prints, groups(prints))}
    assert {tuple(r) for r in near_copies(spark.createDataFrame(docs, SCHEMA)).collect()} == want
    kept = keep_one_copy(spark.createDataFrame(docs + docs[:3], SCHEMA)).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted({w[2] for w in want})


def test_crowds_of_close_fingerprints_lose_no_link(spark):
    rng = random.Random(5)
    seeds = [rng.getrandbits(64) for _ in range(8)]
    prints = set(seeds)
    while len(prints) < 900:     # walks of up to four flipped bits from what is there
        p = rng.choice(list(prints))
        for bit in rng.sample(range(64), rng.randrange(1, 6)):
            p ^= 1 << bit
        prints.add(p)
    prints = sorted(prints)
    frame = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "print bigint")
    edges = close_pairs(frame, crowd=40)
    for a, b in edges.collect():
        assert bin((a ^ b) & (2**64 - 1)).count("1") <= 4
    roots = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    want = groups(prints)
    named = {}
    for p, g in zip(prints, want):
        node = int(np.uint64(p).view(np.int64))
        root = roots.get(node, node)
        assert named.setdefault(g, root) == root
    assert len(set(named.values())) == len(named)


def test_each_fingerprint_gets_its_keys_once(spark, scratch, monkeypatch):
    def noted(prints):
        with open(os.path.join(scratch, uuid.uuid4().hex), "w") as f:
            f.write(str(len(prints)))
        return search_keys(prints)

    monkeypatch.setattr(simhash_dedup, "search_keys", noted)
    frame = spark.createDataFrame([(1,), (3,), (1 << 40,), (-1,)], "print bigint")
    assert {(1, 3), (3, 1)} & {tuple(r) for r in close_pairs(frame).collect()}
    assert sum(int(open(os.path.join(scratch, name)).read()) for name in os.listdir(scratch)) == 4


def test_own_codeword_is_near_every_word_one_bit_away():
    words = np.random.default_rng(1).integers(0, 1 << 23, 5000)
    own = golay.nearby(words)[0][:, :1]
    for bit in range(23):
        near, count = golay.nearby(words ^ (1 << bit))
        assert ((near == own) & (np.arange(golay.NEARBY) < count[:, None])).any(axis=1).all()


def test_components_of_long_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(10, 60)]
    star = [(500, i) for i in range(100, 160)]
    frame = spark.createDataFrame(path + star + [(7, 7)], "a bigint, b bigint")
    found = {r["node"]: r["root"] for r in connected_components(frame).collect()}
    assert {found[i] for i in range(11, 61)} == {10}
    assert {found[i] for i in [500, *range(101, 160)]} == {100}


def test_null_ids_and_empty_tables(spark):
    rows = [(None, "same text here now"), (4, "same text here now"), (None, "alone in the world")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(str(r["component_id"]) for r in near_copies(docs).collect()) == ["4", "4", "None"]
    assert len(keep_one_copy(docs).collect()) == 2
    assert near_copies(docs.limit(0)).collect() == []


def test_fingerprints_within_four_bits_share_a_key():
    draw = np.random.default_rng(5)
    prints = draw.integers(0, 1 << 64, 20_000, np.uint64)
    others = prints.copy()
    for _ in range(4):      # a bit flipped twice gives fewer errors
        others ^= np.uint64(1) << draw.integers(0, 64, len(prints)).astype(np.uint64)
    (keys, rows), (other_keys, other_rows) = search_keys(prints), search_keys(others)
    one = set(zip(keys.tolist(), rows.tolist()))
    both = {row for key, row in zip(other_keys.tolist(), other_rows.tolist()) if (key, row) in one}
    assert len(both) == len(prints)
