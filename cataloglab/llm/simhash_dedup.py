"""Near-duplicate documents by SimHash, found through Golay-code fuzzy keys.

A document's fingerprint has 64 bits, each the majority vote of its word
shingles' hashes. Fingerprints that differ in at most four bits are linked,
and linked documents form groups.

Finding the links: the 64 bits are cut into four segments of 16, over which
four errors can fall in three ways. Two segments have none: they are a key as
they are. One has none: then two others have a single error each, and so a
half without errors. Or every segment has one: two of them are decoded to the
indices of nearby Golay codewords, which tolerate it, and the other two give
their clean halves. Every key has 32 or more bits, so that fingerprints rarely
share one by chance. Those that do are compared bit by bit.
"""

from __future__ import annotations

from itertools import chain, combinations, count, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cataloglab.llm import golay
from cataloglab.llm.components import connected_components
from cataloglab.llm.text_blocks import WHITE_SPACE, Words, kept_in_worker, map_texts, quoted
from cataloglab.session import checkpointed, ensure_shipped

SHINGLE = 4
MAX_DISTANCE = 4
SEED = 42
CROWD = 8192       # fingerprints sharing a key that are compared as one group
TASK_PRINTS = 1 << 13      # fingerprints that one task makes keys for, about 12 MB of them


def fingerprints(texts: pa.Array, shingle: int = SHINGLE) -> np.ndarray:
    """The SimHash of each text; zero for a text without words."""
    words = Words(texts, WHITE_SPACE, lower=True)
    counts = words.counts()
    data, hashed = words.data.tobytes(), xxhash.xxh64_intdigest
    out = np.zeros(len(counts), np.uint64)
    shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    if not shingles.any():
        return out
    # Number the shingles: text t's are the words first[t], first[t] + 1, ...
    owner = np.repeat(np.arange(len(counts)), shingles)
    begin = np.cumsum(shingles) - shingles
    start = np.arange(shingles.sum()) - begin[owner] + words.first[owner]
    last = np.minimum(start + shingle - 1, words.first[owner + 1] - 1)
    hashes = np.fromiter((hashed(data[a:b], SEED) for a, b in
                          zip(words.starts[start].tolist(), words.ends[last].tolist())),
                         np.uint64, len(start))
    filled = np.flatnonzero(shingles)
    votes = np.zeros((len(filled), 64), np.int64)
    for bit in range(64):
        set_bits = (hashes >> np.uint64(bit)) & np.uint64(1)
        votes[:, bit] = np.add.reduceat(set_bits.astype(np.int64), begin[filled])
    major = votes * 2 > shingles[filled][:, None]
    out[filled] = (major.astype(np.uint64) << np.arange(64, dtype=np.uint64)).sum(
        axis=1, dtype=np.uint64)
    return out


def search_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (key, position of the fingerprint) pairs; close fingerprints share a key."""
    parts = [(prints >> np.uint64(16 * k)) & np.uint64(0xFFFF) for k in range(4)]
    halves = [(p & np.uint64(0xFF), p >> np.uint64(8)) for p in parts]
    every = np.arange(len(prints))
    keys, rows = [], []

    def add(kind, has, *fields):
        key = np.full(len(has), kind, np.uint64)
        for bits, values in fields:
            key = (key << np.uint64(bits)) | values
        keys.append(key)
        rows.append(has)

    kind = count()
    for a, b in combinations(range(4), 2):
        add(next(kind), every, (16, parts[a]), (16, parts[b]))
    for a in range(4):
        for b, c in combinations([k for k in range(4) if k != a], 2):
            for left, right in product(halves[b], halves[c]):
                add(next(kind), every, (16, parts[a]), (8, left), (8, right))
    # The segment's bits come first in the 23, as an index is made of the first 12.
    near, sizes = zip(*(golay.nearby(p << np.uint64(golay.LENGTH - 16)) for p in parts[:2]))
    near = [n.astype(np.uint64) for n in near]
    for left, right in product(halves[2], halves[3]):
        own = next(kind)
        # The own codeword of one side meets the nearby ones of the other, both ways.
        for x, c in product((0, 1), range(golay.NEARBY)):
            if x == 1 and c == 0:
                continue        # both own codewords: already listed
            has = np.flatnonzero(sizes[x] > c)
            codes = [near[k][has, c if k == x else 0] for k in (0, 1)]
            add(own, has, (12, codes[0]), (12, codes[1]), (8, left[has]), (8, right[has]))
    return np.concatenate(keys), np.concatenate(rows)


def _links(group: np.ndarray, distance: int) -> tuple[list, list]:
    """A forest that joins whatever is close within ``group``, at most one edge each.

    Walks outward from one fingerprint after another; what has been reached is
    not compared again, so a crowd of near-copies costs one pass, not all pairs.
    """
    left = np.arange(len(group))
    a, b = [], []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            x = group[queue.pop()]
            near = np.bitwise_count(group[left] ^ x) <= distance
            if near.any():
                reached = left[near]
                a.extend([int(x)] * len(reached))
                b.extend(group[reached].tolist())
                queue.extend(reached.tolist())
                left = left[~near]
    return a, b


def close_pairs(prints: DataFrame, distance: int = MAX_DISTANCE, crowd: int = CROWD) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct fingerprints within ``distance``.

    The keys are shuffled once, and fingerprints that share one are compared
    where they meet. Keys shared by more than ``crowd`` fingerprints are set
    aside: they are cut into blocks, and every pair of blocks is compared in a
    group of its own.
    """
    def spread(batches):
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for start in range(0, len(own), 1 << 13):
                piece = own[start:start + (1 << 13)]
                keys, rows = search_keys(piece)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(piece[rows].view(np.int64))],
                    names=["key", "print"])

    def meet(batches):
        # Rows come sorted by key; a group may go on in the next batch. ``crowded``
        # is the key of a crowd of which more rows may come.
        rest, crowded = np.zeros((0, 2), np.int64), np.zeros(0, np.int64)
        for batch in chain(batches, (None,)):
            table = rest if batch is None else np.concatenate((rest, _table(batch)))
            if not len(table):
                continue
            starts, sizes = _groups(table[:, :1])
            crowds = (sizes > crowd) | np.isin(table[starts, 0], crowded)
            rest, crowded = table[:0], table[starts[-1:][crowds[-1:]], 0]
            if batch is not None and not crowds[-1]:
                rest = table[starts[-1]:].copy()
                sizes[-1] = 0
            shared = (sizes > 1) & ~crowds
            compared = np.repeat(shared, np.diff(np.append(starts, len(table))))
            a, b = _edges(table[compared, 1], sizes[shared], distance)
            yield _found(np.zeros(len(a), np.int64), a, b)
            if crowds.any():
                left = table[np.repeat(crowds, np.diff(np.append(starts, len(table))))]
                yield _found(left[:, 0], left[:, 1], None)

    def compare(batches):
        # As above, by key and pair of blocks.
        rest = np.zeros((0, 4), np.int64)
        for batch in chain(batches, (None,)):
            table = rest if batch is None else np.concatenate((rest, _table(batch)))
            if not len(table):
                continue
            starts, sizes = _groups(table[:, :3])
            end = len(table) if batch is None else starts[-1]
            rest = table[end:].copy()
            a, b = _edges(table[:end, 3], sizes if batch is None else sizes[:-1], distance)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    ensure_shipped(prints.sparkSession)
    # Each fingerprint grows to some 90 keys, so the tasks are sized by number, not by bytes read.
    dealt = prints.select("print").repartition(prints.count() // TASK_PRINTS + 1, "print")
    keyed = dealt.mapInArrow(spread, "key bigint, print bigint")
    met = checkpointed(keyed.repartition("key").sortWithinPartitions("key")
                       .mapInArrow(meet, "key bigint, a bigint, b bigint"))
    edges = met.filter("b is not null").select("a", "b")
    crowds = met.filter("b is null").select("key", F.col("a").alias("print"))
    if crowds.isEmpty():
        return edges
    counts = checkpointed(crowds.groupBy("key").agg(F.count("*").alias("n")))
    shared = crowds.join(counts, "key").withColumn("of", F.ceil(F.col("n") / crowd).cast("bigint"))
    block = F.pmod(F.xxhash64("print"), F.col("of"))
    # Block x meets each block y: the group is (smaller, larger) of the two.
    placed = (shared.withColumn("block", block)
              .withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("of") - 1)))
              .select("key", F.least("block", "with").alias("low"),
                      F.greatest("block", "with").alias("high"), "print"))
    grouped = (placed.repartition("key", "low", "high")
               .sortWithinPartitions("key", "low", "high", "print"))
    return edges.unionByName(grouped.mapInArrow(compare, "a bigint, b bigint"))


def _table(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([c.to_numpy() for c in batch.columns], axis=1)


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal rows starts, and its size."""
    starts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1))))
    return starts, np.diff(np.append(starts, len(keys)))


def _found(key: np.ndarray, a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
    """Edges, or, without ``b``, the fingerprints that share a crowded key."""
    other = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b)
    return pa.RecordBatch.from_arrays([pa.array(key), pa.array(a), other], names=["key", "a", "b"])


def _edges(prints: np.ndarray, sizes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges within groups of these sizes, which stand one after the other in ``prints``."""
    starts, prints = np.cumsum(sizes) - sizes, prints.copy().view(np.uint64)
    # Groups of two, nearly all of them, are compared at once.
    two = starts[sizes == 2]
    near = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= distance]
    a, b = [prints[near]], [prints[near + 1]]
    for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        x, y = _links(prints[start:start + size], distance)
        a.append(np.array(x, np.uint64))
        b.append(np.array(y, np.uint64))
    return np.concatenate(a).view(np.int64), np.concatenate(b).view(np.int64)


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, distance: int) -> DataFrame:
    """``id``, ``text_hash``, ``print`` and the group's ``root`` for every row."""
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be 0 to {MAX_DISTANCE}")

    def compute(texts):
        # Frees the model or table that an earlier step may have left in this process.
        kept_in_worker("fingerprints", str)
        return [pa.array(fingerprints(texts, shingle).view(np.int64))]

    text = F.col(quoted(text_col))
    narrow = docs.select(F.col(quoted(id_col)).alias("id"), F.xxhash64(text).alias("text_hash"),
                         text.alias("text"))
    rows = checkpointed(map_texts(narrow, "text", [T.StructField("print", T.LongType())],
                                  compute, keep=["id", "text_hash"]))
    prints = rows.select("print").distinct()
    roots = connected_components(close_pairs(checkpointed(prints), distance))
    return rows.join(roots, rows["print"] == roots["node"], "left").select(
        "id", "text_hash", "print", F.coalesce("root", "print").alias("root"))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle: int = SHINGLE, distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: the id, its ``fingerprint`` as 16 hex
    digits, and ``component_id``, the smallest id in its group. A text of
    fewer than ``shingle`` words is one shingle; null, empty and blank texts
    have fingerprint zero and are linked like any other. Repeated rows fall
    into one group. Null ids are grouped but never name a group unless it has
    no other. ``distance`` may be at most 4, which the keys are made for.
    """
    rows = _grouped(docs, id_col, text_col, shingle, distance)
    # Stored, so that the join below shuffles both sides anew and can split a crowded group.
    names = checkpointed(rows.groupBy("root").agg(F.min("id").alias("component_id")))
    return rows.join(names, "root").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id")


def keep_one_copy(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  shingle: int = SHINGLE, distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` without near copies: one row of each group stays.

    It is the row with the smallest id, null ids last; of rows that repeat
    both id and text one stays.
    """
    rows = _grouped(docs, id_col, text_col, shingle, distance)
    first = rows.groupBy("root").agg(
        F.min(F.struct(F.col("id").isNull().alias("unknown"), "id", "text_hash")).alias("first"))
    chosen = first.select(F.col("first.id").alias("id kept"), F.col("first.text_hash").alias("hash kept"))
    hashed = docs.withColumn("hash of text", F.xxhash64(F.col(quoted(text_col))))
    same = (hashed[quoted(id_col)].eqNullSafe(chosen["id kept"])
            & (hashed["hash of text"] == chosen["hash kept"]))
    return (hashed.join(chosen, same, "left_semi").dropDuplicates([id_col, "hash of text"])
            .select(*[F.col(quoted(c)) for c in docs.columns]))
