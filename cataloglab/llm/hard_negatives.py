"""Hard negatives for contrastive training, by angular triangle filtering.

For an anchor, the rows of its own label that score highest are its positives.
A hard negative has another label and a score just under a positive's.

Every vector is turned into whole numbers, so scores are exact, and its angles
to a few reference directions are stored with it. Angles obey the triangle
inequality: a row's angle to an anchor lies between the difference and the sum
of their angles to one reference. With the rows of a batch sorted by that
angle, the scores an anchor still looks for become a window of rows; only the
rows in some window are scored, and their exact scores decide.

Anchors are sent out in blocks of bounded size, and every block meets all rows
where they are. A task returns its best few rows per anchor, which a window
function then merges.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cataloglab.llm.text_blocks import quoted
from cataloglab.llm.vectors import matrices, unpacked
from cataloglab.session import checkpointed, ensure_shipped, job_dir

REFERENCES = 16             # reference directions, taken from as many rows
BLOCK_BYTES = 32 << 20      # anchors sent to the executors together
PIECE = 256                 # anchors scored at a time
ROUNDING = 1e-6             # widens every bound by more than angles are rounded
EXACT = float(1 << 53)      # whole numbers up to here are exact in double precision


def _angles(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angle of each row to each reference direction; a right angle for a zero row."""
    length = np.linalg.norm(vectors, axis=1)[:, None] * np.linalg.norm(references, axis=1)
    return np.arccos(np.clip(vectors @ references.T / np.maximum(length, 1e-300), -1, 1))


def _inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers."""
    most = np.abs(a).max() * np.abs(b).max() * a.shape[1]
    if most < EXACT:
        return (a @ b.T).astype(np.int64)
    if most < float(1 << 63):
        return a.astype(np.int64) @ b.astype(np.int64).T
    raise OverflowError("scores do not fit 64 bits; use a smaller scale")


class Best:
    """The highest scores of each slot, ties by the smaller id."""

    def __init__(self, slots: int, size: int):
        self.size = size
        self.least = np.full(slots, np.iinfo(np.int64).min)     # a full slot's last score
        self.slot, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Offer a matrix of scores: rows are slots, columns are ids."""
        allowed = allowed & (scores >= self.least[slots][:, None])
        if scores.shape[1] > self.size:
            # All that reach a slot's k-th score; equal ones are settled by id below.
            open_ = np.where(allowed, scores, np.iinfo(np.int64).min)
            allowed &= scores >= np.partition(open_, -self.size, axis=1)[:, -self.size][:, None]
        row, column = np.nonzero(allowed)
        if not len(row):
            return
        slot = np.concatenate((self.slot, slots[row]))
        score = np.concatenate((self.score, scores[row, column]))
        ids = np.concatenate((self.id, ids[column]))
        order = np.lexsort((ids, -score, slot))
        slot, score, ids = slot[order], score[order], ids[order]
        first = np.concatenate(([0], np.flatnonzero(slot[1:] != slot[:-1]) + 1))
        rank = np.arange(len(slot)) - np.repeat(first, np.diff(np.append(first, len(slot))))
        full = rank == self.size - 1
        self.least[slot[full]] = score[full]
        keep = rank < self.size
        self.slot, self.score, self.id = slot[keep], score[keep], ids[keep]


def _window(anchor_angle, anchor_norm, norms, low, high) -> tuple[np.ndarray, np.ndarray]:
    """Angles to a reference between which rows can score from ``low`` to ``high``.

    A score divided by both norms is a cosine; the norm of the rows is taken
    where it gives the wider interval.
    """
    small, large = np.maximum(anchor_norm, 1e-300) * max(norms.min(), 1e-300), np.maximum(anchor_norm, 1e-300) * norms.max()
    with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
        cos_low = np.where(low > 0, low / large, low / small)
        cos_high = np.where(high > 0, high / small, high / large)
    farthest = np.arccos(np.clip(np.nan_to_num(cos_low, nan=-1.0) - ROUNDING, -1, 1))
    nearest = np.arccos(np.clip(np.nan_to_num(cos_high, nan=1.0) + ROUNDING, -1, 1))
    return (np.maximum(anchor_angle - farthest, nearest - anchor_angle) - ROUNDING,
            anchor_angle + farthest + ROUNDING)


def _prepared(rows: DataFrame, id_col: str, vector_col: str, label: Column, anchor: Column,
              scale: float) -> DataFrame:
    """Rows that take part, with whole-number vectors and their angles to the references."""
    vector, own = F.col(quoted(vector_col)), F.col(quoted(id_col))
    source = rows.select(own.cast("bigint").alias("id"), F.xxhash64(label).alias("kind"),
                         F.coalesce(anchor, F.lit(False)).alias("anchor"), vector.alias("v")).filter(
        own.isNotNull() & label.isNotNull() & (F.size(vector) > 0))
    # A bounded sample: the rows whose hashes are smallest.
    sample = source.select("v").orderBy(F.xxhash64("v", "id"), "id").limit(REFERENCES).toArrow()
    references = {m.shape[1]: np.floor(m * scale) for chunk in sample.column("v").chunks for _, m in matrices(chunk)}

    def run(batches):
        for batch in batches:
            for at, found in matrices(batch.column(3)):
                found = np.floor(found * scale)
                own = references.get(found.shape[1], np.zeros((0, found.shape[1])))
                angles = _angles(found, own)
                part = batch.take(pa.array(at))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], pa.array([v.tobytes() for v in found], pa.binary()),
                     pa.array([a.tobytes() for a in angles], pa.binary())],
                    names=["id", "kind", "anchor", "vector", "angles"])

    return source.mapInArrow(run, "id bigint, kind bigint, anchor boolean, vector binary, angles binary")


class Anchors:
    """One block of anchors of one vector length, as arrays."""

    def __init__(self, rows: pa.Table):
        rows = rows.combine_chunks()
        column = lambda name: rows.column(name).combine_chunks()
        self.id, self.kind = rows.column("id").to_numpy(), rows.column("kind").to_numpy()
        self.vector, self.angles = unpacked(column("vector")), unpacked(column("angles"))
        self.norm = np.linalg.norm(self.vector, axis=1)


def _search(rows: DataFrame, anchors: Anchors, slots: int, size: int,
            bounds: Callable[[np.ndarray, Best], tuple], offer: Callable) -> DataFrame:
    """The best rows of every task for each slot: (slot, id, score).

    ``bounds`` gives the scores that anchors still look for, ``offer`` passes a
    matrix of exact scores on to the slots.
    """
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def run(batches):
        own = shared.value
        best = Best(slots, size)
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column(2).to_pylist()])
            part = batch.filter(pa.array(sizes == own.vector.shape[1] * 8))
            if not len(part):
                continue
            ids, kinds = part.column(0).to_numpy(), part.column(1).to_numpy()
            vectors, angles = unpacked(part.column(2)), np.frombuffer(
                b"".join(part.column(3).to_pylist())).reshape(len(part), -1)
            norms = np.linalg.norm(vectors, axis=1)
            if angles.shape[1]:
                near = angles.argmin(axis=1)
                angle = angles[np.arange(len(near)), near]
            else:       # no reference of this length: every row is in the window
                near, angle = np.zeros(len(part), int), np.zeros(len(part))
            order = np.lexsort((angle, near))
            cuts = np.flatnonzero(np.diff(near[order])) + 1
            for group in np.split(order, cuts):
                for start in range(0, len(own.id), PIECE):
                    some = np.arange(start, min(start + PIECE, len(own.id)))
                    first, last = np.zeros(len(some), int), np.full(len(some), len(group))
                    if angles.shape[1]:
                        low, high = _window(own.angles[some, near[group[0]]], own.norm[some], norms[group],
                                            *bounds(some, best))
                        first, last = np.searchsorted(angle[group], low), np.searchsorted(angle[group], high, "right")
                    open_ = first < last
                    if not open_.any():
                        continue
                    some, inside = some[open_], group[first[open_].min():last[open_].max()]
                    offer(own, some, best, _inner(own.vector[some], vectors[inside]), ids[inside], kinds[inside])
        yield pa.RecordBatch.from_arrays([pa.array(best.slot), pa.array(best.id), pa.array(best.score)],
                                         names=["slot", "id", "score"])

    found = rows.select("id", "kind", "vector", "angles").mapInArrow(run, "slot bigint, id bigint, score bigint")
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)


def _mine_block(rows: DataFrame, anchors: Anchors, positives: int, negatives: int,
                percent: int) -> DataFrame:
    """Hard negatives of one block of anchors."""
    count = len(anchors.id)

    def near_bounds(some, best):
        return best.least[some].astype(np.float64), np.full(len(some), np.inf)

    def offer_near(own, some, best, scores, ids, kinds):
        best.add(some, scores, ids, (own.kind[some][:, None] == kinds) & (own.id[some][:, None] != ids))

    near = _search(rows, anchors, count, positives, near_bounds, offer_near).toArrow()
    slot, rank = near.column("slot").to_numpy(), near.column("rank").to_numpy() - 1
    score = np.full((count, positives), -1, np.int64)       # nothing lies under a negative score
    score[slot, rank] = near.column("score").to_numpy()
    wanted = np.where(score >= 0, score, np.iinfo(np.int64).max).min(axis=1) * (percent / 100)

    def far_bounds(some, best):
        return wanted[some], score[some].max(axis=1).astype(np.float64)

    def offer_far(own, some, best, scores, ids, kinds):
        other = own.kind[some][:, None] != kinds
        for k in range(positives):
            top = score[some, k][:, None]
            inside = other & (scores <= top) & (scores * 100 >= top * percent)
            best.add(some * positives + k, scores, ids, inside)

    far = _search(rows, anchors, count * positives, negatives, far_bounds, offer_far)
    pairs = near.select(["slot", "rank", "id", "score"]).to_pandas()
    pairs["anchor_id"] = anchors.id[pairs["slot"]]
    pairs["slot"] = pairs["slot"] * positives + pairs["rank"] - 1
    named = rows.sparkSession.createDataFrame(
        pairs[["slot", "anchor_id", "id", "score"]].astype("int64"),
        "slot bigint, anchor_id bigint, positive_id bigint, positive_score bigint")
    return far.join(F.broadcast(named), "slot").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))


def mine_hard_negatives(rows: DataFrame, anchor: Column, id_col: str = "vec_id",
                        vector_col: str = "embedding", label: Column | None = None,
                        scale: float = 256.0, positives: int = 5, negatives: int = 5,
                        percent: int = 80, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Hard negatives of every row for which ``anchor`` holds.

    A component x counts as floor(scale * x); a row's score is its inner
    product with the anchor, and higher scores come first, ties by smaller id.
    An anchor's positives are its first rows of the same ``label`` (column
    ``label`` by default) and another id. For each positive, the first rows of
    another label are returned that score at most as high, and at least
    ``percent`` hundredths of it: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id or label, and vectors that are null, empty or hold null
    or non-finite components take no part; vectors of different lengths never
    meet. Rows that repeat an id count as rows of their own. Fewer rows than
    asked for are returned where there are no more, none for an empty table.
    """
    spark = rows.sparkSession
    ensure_shipped(spark)
    label = F.col("label") if label is None else label
    stored = checkpointed(_prepared(rows, id_col, vector_col, label, anchor, scale))
    chosen = stored.filter("anchor").withColumn("width", F.octet_length("vector"))
    target = job_dir(spark, "stage", uuid.uuid4().hex)
    schema = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
              "positive_score bigint, negative_score bigint")
    spark.createDataFrame([], schema).write.parquet(os.path.join(target, "none"))
    # One small row per vector length.
    for width, count in chosen.groupBy("width").count().collect():
        blocks = -(-count * width // block_bytes)
        for block in range(blocks):
            own = chosen.filter((F.col("width") == width) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block))
            table = own.select("id", "kind", "vector", "angles").toArrow()
            if len(table):
                _mine_block(stored, Anchors(table), positives, negatives, percent).write.parquet(
                    os.path.join(target, f"{width}-{block}"))
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(target)
