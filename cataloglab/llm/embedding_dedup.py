"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned by random rotations, each of three rounds of sign flips and
a fast Hadamard transform. The nearest corner of the cross-polytope, that is
the largest coordinate and its sign, is a hash that close vectors tend to
share. Three such hashes make one key of a table, and each of eight tables also
files a vector under its next best corners (multiprobe), so that a pair just at
the threshold is missed about once in a thousand times.

Vectors that share a key are candidates; their cosine decides. Equal vectors
are reduced to one first, keys that gather the same vectors as another are
dropped before any vector moves, and a pair is counted under its first common
key alone. No list of pairs is ever made: a group returns one row per vector,
with its number of links and the neighbour through which it was reached.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cataloglab.llm.components import connected_components
from cataloglab.llm.text_blocks import mixed, quoted
from cataloglab.llm.vectors import matrices, unpacked
from cataloglab.session import checkpointed, ensure_shipped

COSINE = 0.93
TABLES = 8          # independent keys of a vector
HASHES = 3          # corners that make one key
PROBES = 4          # best combinations of corners filed per table
BLOCK = 512         # vectors of a crowded key that are compared as one block
PIECE = 4096        # vectors rotated at a time


def _hadamard(y: np.ndarray) -> None:
    """Fast Hadamard transform of each column, in place."""
    step = 1
    while step < len(y):
        pairs = y.reshape(-1, 2, step, y.shape[1])
        low, high = pairs[:, 0], pairs[:, 1]
        difference = low - high
        low += high
        high[...] = difference
        step *= 2


def _corners(x: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The two nearest corners of each rotated column and how much worse the second is."""
    y = x.copy()
    for turn in range(3):
        flips = mixed(np.arange(len(y), dtype=np.uint64) + np.uint64((3 * seed + turn + 1) << 32))
        y *= np.where(flips & np.uint64(1), np.float32(1), np.float32(-1))[:, None]
        _hadamard(y)
    size, every = np.abs(y), np.arange(y.shape[1])
    found, best = [], []
    for _ in range(2):
        at = size.argmax(axis=0)
        best.append(size[at, every])
        found.append(at.astype(np.uint64) * np.uint64(2) + (y[at, every] < 0))
        size[at, every] = -1
    return found[0], found[1], ((best[0] - best[1]) / np.float32(len(y)) ** 1.5) ** 2


def bucket_keys(unit: np.ndarray) -> np.ndarray:
    """All keys of each row of unit vectors, ``TABLES * PROBES`` of them."""
    width = max(2, 1 << (unit.shape[1] - 1).bit_length())
    x = np.zeros((width, len(unit)), np.float32)
    x[:unit.shape[1]] = unit.T
    choices = np.array(list(product((0, 1), repeat=HASHES)))
    keys = []
    for table in range(TABLES):
        corners = [_corners(x, table * HASHES + k) for k in range(HASHES)]
        worse = sum(np.outer(c[2], choices[:, k]) for k, c in enumerate(corners))
        best = np.argsort(worse, axis=1, kind="stable")[:, :PROBES]
        code = np.full(best.shape, table + 1, np.uint64)
        for k, (first, second, _) in enumerate(corners):
            code = mixed(code) + np.where(choices[best, k] == 0, first[:, None], second[:, None])
        keys.append(mixed(code))
    return np.concatenate(keys, axis=1)


def _forest(linked: np.ndarray) -> np.ndarray:
    """For each vertex the one through which it was first reached, -1 for a start."""
    parent = np.full(len(linked), -1)
    left = np.ones(len(linked), bool)
    for start in np.flatnonzero(linked.any(axis=1)).tolist():
        if not left[start]:
            continue
        left[start] = False
        queue = [start]
        while queue:
            vertex = queue.pop()
            reached = np.flatnonzero(linked[vertex] & left)
            parent[reached] = vertex
            left[reached] = False
            queue.extend(reached.tolist())
    return parent


def _met_before(keys: list[np.ndarray], own: int) -> np.ndarray:
    """Which pairs share a key smaller than ``own``, under which they count already."""
    owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
    flat = np.concatenate(keys)
    smaller = flat < own
    owner, (_, code, sizes) = owner[smaller], np.unique(flat[smaller], return_inverse=True,
                                                        return_counts=True)
    met = np.zeros((len(keys), len(keys)), bool)
    shared = np.flatnonzero(sizes > 1)
    for low in range(0, len(shared), PIECE):
        part = shared[low:low + PIECE]
        place = np.full(len(sizes), -1)
        place[part] = np.arange(len(part))
        has = place[code] >= 0
        files = np.zeros((len(keys), len(part)), np.float32)
        files[owner[has], place[code[has]]] = 1
        met |= files @ files.T > 0
    return met


def _compare(group: pa.Table | pa.RecordBatch, cosine: float) -> tuple[np.ndarray, ...]:
    """Links of the vectors in one group: (node, links, parent), linked vectors only."""
    unit = unpacked(group.column("vector"))
    unit = unit / np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= cosine
    np.fill_diagonal(linked, False)
    block = group.column("block").to_numpy()
    if block[0] != block[-1] or (block != block[0]).any():
        linked &= block[:, None] != block      # pairs within a block have a group of their own
    if linked.any():
        keys = [np.asarray(k) for k in group.column("keys").to_pylist()]
        linked &= ~_met_before(keys, group.column("key")[0].as_py())
    nodes = group.column("node").to_numpy()
    links = linked @ group.column("copies").to_numpy().astype(np.float64)
    parent = _forest(linked)
    some = np.flatnonzero(links)
    return nodes[some], links[some].astype(np.int64), np.where(
        parent[some] < 0, nodes[some], nodes[parent[some]])


def _groups(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal ``by`` from rows that come sorted by them."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table]).combine_chunks()
        marks = np.stack([table.column(c).to_numpy() for c in by])
        cuts = [0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1).tolist()]
        for start, stop in zip(cuts, cuts[1:]):
            yield table.slice(start, stop - start).combine_chunks()
        rest = table.slice(cuts[-1])
    if rest is not None and len(rest):
        yield rest.combine_chunks()


def _prepared(rows: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id``, and for rows that take part their ``kind`` (label and length),
    a 128-bit ``digest`` of the vector, and the vector itself as bytes."""
    vector, label = F.col(quoted(vector_col)), F.col(quoted(label_col))
    source = rows.select(F.col(quoted(id_col)).alias("id"),
                         F.when(label.isNotNull(), F.xxhash64(label, F.size(vector))).alias("kind"), vector.alias("v"))

    def run(batches):
        for batch in batches:
            packed: list = [None] * len(batch)
            for at, found in matrices(batch.column(2)):
                for i, row in zip(at.tolist(), found):
                    if row.any():
                        packed[i] = row.tobytes()
            digest = [None if p is None else hashlib.blake2b(p, digest_size=16).digest() for p in packed]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(digest, pa.binary()), pa.array(packed, pa.binary())],
                names=["id", "kind", "digest", "vector"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, kind bigint, digest binary, vector binary")


def _candidates(classes: DataFrame) -> DataFrame:
    """Each vector once under every key that it shares with others, with all its such keys."""
    def file(batches):
        for batch in batches:
            for start in range(0, len(batch), PIECE):
                part = batch.slice(start, PIECE)
                kinds, sizes = part.column("kind").to_numpy(), np.array([len(v) for v in part.column("vector").to_pylist()])
                for size in np.unique(sizes).tolist():
                    own = np.flatnonzero(sizes == size)
                    x = unpacked(part.column("vector").take(pa.array(own)))
                    keys = bucket_keys(x / np.linalg.norm(x, axis=1)[:, None])
                    keys = mixed(keys ^ kinds[own].view(np.uint64)[:, None])
                    nodes = np.repeat(part.column("node").to_numpy()[own], keys.shape[1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.ravel().view(np.int64)), pa.array(nodes)], names=["key", "node"])

    filed = classes.select("node", "kind", "vector").mapInArrow(file, "key bigint, node bigint")
    # Keys that gather the same vectors as another one find nothing new.
    shared = checkpointed(
        filed.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("x"),
                                 F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y"))
        .filter("n > 1").groupBy("n", "x", "y").agg(F.min("key").alias("key"))
        .select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    # At most TABLES * PROBES keys are gathered for a vector.
    own = checkpointed(filed.join(shared, "key").groupBy("node").agg(
        F.collect_list("key").alias("keys"), F.collect_list(F.struct("key", "blocks")).alias("places")))
    return (classes.join(own, "node").withColumn("place", F.explode("places"))
            .select("node", "copies", "vector", "keys", "place.key", "place.blocks"))


def link_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", cosine: float = COSINE) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``.

    Returns one row per input row: the id, ``n_links`` (other rows linked
    directly, equal vectors included), ``component_id`` (the smallest id that
    links lead to, its own included) and ``kept`` (whether that is its own id).
    No link is below the threshold; about one in a thousand just above it may be
    missed. Vectors of different lengths, rows with a null label, and vectors that
    are null, empty, zero or hold null or non-finite components link with
    nothing. Rows with a null id are linked, but never name a component unless
    it has no other; rows that repeat an id are rows of their own.
    """
    ensure_shipped(rows.sparkSession)
    prepared = checkpointed(_prepared(rows, id_col, vector_col, label_col))
    members = prepared.filter("kind is not null and digest is not null")
    classes = checkpointed(members.groupBy("kind", "digest").agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()))

    # Every two blocks of a crowded key are one group, and so is each block alone.
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = (_candidates(classes).withColumn("block", block)
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("low", F.least("block", "with")).withColumn("high", F.greatest("block", "with"))
              .drop("blocks", "with"))
    by = ["key", "low", "high"]

    def compare(batches):
        for group in _groups(batches, by):
            found = _compare(group, cosine)
            if len(found[0]):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["node", "links", "parent"])

    linked = checkpointed(placed.repartition(*by).sortWithinPartitions(*by)
                          .mapInArrow(compare, "node bigint, links bigint, parent bigint"))
    roots = connected_components(linked.select(F.col("node").alias("a"), F.col("parent").alias("b")))
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    # Only classes with a link or a copy; all other rows stand alone.
    found = checkpointed(
        classes.select("kind", "digest", "node", "copies").join(links, "node", "left")
        .filter("links is not null or copies > 1").join(roots, "node", "left")
        .select("kind", "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                F.coalesce("root", "node").alias("root")))
    grouped = checkpointed(prepared.select("id", "kind", "digest").join(found, ["kind", "digest"], "left")
                           .select("id", "links", "root"))
    names = checkpointed(grouped.filter("root is not null").groupBy("root").agg(F.min("id").alias("first")))
    alone = grouped.filter("root is null").select("id", F.lit(0).cast("bigint").alias("links"), F.col("id").alias("first"))
    return (grouped.filter("root is not null").join(names, "root").select("id", "links", "first").unionByName(alone)
            .select(F.col("id").alias(id_col), F.col("links").alias("n_links"),
                    F.col("first").alias("component_id"), F.col("id").eqNullSafe(F.col("first")).alias("kept")))
