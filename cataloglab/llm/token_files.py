"""Token files compressed by Re-Pair grammars, with random access.

Documents are encoded in id order and cut into shards of about a million ids.
Within a shard, frequent pairs of neighbouring ids are replaced by new symbols
again and again. A shard stores its rules, the length each new symbol expands
to, and the short remaining sequence; any range of ids is decoded from the
symbols that cover it alone.

The files are Parquet with one row per shard, so Spark writes and reads them
wherever it can, and a lost task leaves no half-written shard behind.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cataloglab.llm.text_blocks import blocks, quoted
from cataloglab.llm.word_bpe import ranges, word_table
from cataloglab.session import checkpointed, ensure_shipped

SHARD_IDS = 1 << 20
MIN_PAIRS = 16          # fewer occurrences of a pair are not worth a rule
MIN_GAIN = 0.002        # stop when a round shortens the sequence by less
_SLOTS = 20             # bits of the lookup table for frequent pairs

SCHEMA = ("range int, shard int, ids array<bigint>, counts array<bigint>, first_symbol bigint, "
          "rules binary, expansions binary, sequence binary")


def compress(ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """First new symbol, rules (n, 2), expansion lengths and the remaining sequence."""
    first = int(ids.max()) + 1 if len(ids) else 0
    sequence, rules = ids.astype(np.int64), np.zeros((0, 2), np.int64)
    while len(sequence) > MIN_PAIRS:
        pairs = sequence[:-1] << 32 | sequence[1:]
        ordered = np.sort(pairs)
        edges = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1], [True])))
        counts = np.diff(edges)
        frequent = counts >= MIN_PAIRS
        chosen = ordered[edges[:-1][frequent]][np.argsort(-counts[frequent], kind="stable")]
        if not len(chosen):
            break
        # The most frequent pair wins a slot; others wait for a later round.
        table = np.full(1 << _SLOTS, len(chosen), np.int64)
        table[_slot(chosen[::-1])] = np.arange(len(chosen))[::-1]
        rank = table[_slot(pairs)]
        rank[np.append(chosen, -1)[rank] != pairs] = len(chosen)
        # Of overlapping pairs the more frequent is replaced, of equal ones the first.
        before = np.concatenate(([len(chosen)], rank[:-1]))
        after = np.concatenate((rank[1:], [len(chosen)]))
        at = np.flatnonzero((rank < len(chosen)) & (rank < before + (before == len(chosen))) & (rank <= after))
        used, symbol = np.unique(rank[at], return_inverse=True)
        if len(at) - 2 * len(used) < MIN_GAIN * len(sequence):
            break
        sequence[at] = first + len(rules) + symbol
        sequence = np.delete(sequence, at + 1)
        rules = np.concatenate((rules, np.stack((chosen[used] >> 32, chosen[used] & 0xFFFFFFFF), axis=1)))
    lengths = np.ones(len(rules), np.int64)
    for k, (a, b) in enumerate(rules.tolist()):
        lengths[k] = ((lengths[a - first] if a >= first else 1) + (lengths[b - first] if b >= first else 1))
    return first, rules, lengths, sequence


def _slot(pairs: np.ndarray) -> np.ndarray:
    mixed = pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - _SLOTS)).astype(np.int64)


class Shard:
    """A stored shard, decoded on demand."""

    def __init__(self, first_symbol: int, rules: bytes, expansions: bytes, sequence: bytes):
        self.first = first_symbol
        self.rules = np.frombuffer(rules, "<u4").reshape(-1, 2)
        self.sequence = np.frombuffer(sequence, "<u4")
        lengths = np.frombuffer(expansions, "<u4").astype(np.int64)
        sizes = np.ones(len(self.sequence), np.int64)
        new = self.sequence >= self.first
        sizes[new] = lengths[self.sequence[new] - self.first]
        self.ends = np.cumsum(sizes)

    def __len__(self) -> int:
        return int(self.ends[-1]) if len(self.ends) else 0

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``, expanding only what covers them."""
        if stop <= start:
            return np.zeros(0, "<u4")
        low = int(np.searchsorted(self.ends, start, side="right"))
        high = int(np.searchsorted(self.ends, stop, side="left")) + 1
        skipped = start - (int(self.ends[low - 1]) if low else 0)
        out = self.sequence[low:high]
        while len(new := np.flatnonzero(out >= self.first)):
            sizes = np.ones(len(out), np.int64)
            sizes[new] = 2
            left = (np.cumsum(sizes) - sizes)[new]
            pairs = self.rules[out[new] - self.first]
            out = np.repeat(out, sizes)
            out[left], out[left + 1] = pairs[:, 0], pairs[:, 1]
        return out[skipped:skipped + stop - start]


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text", shard_ids: int = SHARD_IDS) -> None:
    """Encode whole texts and write them to ``path`` in ascending order of id.

    Every document ends with ``end_id``, so null and empty texts have one id.
    Null ids come first; rows with equal ids are in order of their texts. A
    text longer than a shard gets a shard of its own. An empty table writes
    files without rows. ``path`` must not exist yet.
    """
    spark = docs.sparkSession
    ensure_shipped(spark)
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def pack(batches):
        place, shard = TaskContext.get().partitionId(), 0
        keys, counts, ids, size = [], [], [], 0

        def row():
            flat = np.concatenate(ids)
            first, rules, lengths, sequence = compress(flat)
            return pa.RecordBatch.from_pylist([{
                "range": place, "shard": shard, "ids": keys, "counts": counts, "first_symbol": first,
                "rules": rules.astype("<u4").tobytes(), "expansions": lengths.astype("<u4").tobytes(),
                "sequence": sequence.astype("<u4").tobytes()}], schema=arrow)

        for batch in batches:
            for start, stop in blocks(batch.column(1), 1 << 20):
                texts = batch.column(1).slice(start, stop - start).to_pylist()
                found, lengths = word_table(shared.value).encode(texts)
                ends = np.cumsum(lengths)
                ids.append(np.insert(found, ends, end_id))
                keys += batch.column(0).slice(start, stop - start).to_pylist()
                counts += (lengths + 1).tolist()
                size += len(ids[-1])
                if size >= shard_ids:
                    yield row()
                    keys, counts, ids, size = [], [], [], 0
                    shard += 1
        if keys:
            yield row()

    arrow = pa.schema([("range", pa.int32()), ("shard", pa.int32()), ("ids", pa.list_(pa.int64())),
                       ("counts", pa.list_(pa.int64())), ("first_symbol", pa.int64()), ("rules", pa.binary()),
                       ("expansions", pa.binary()), ("sequence", pa.binary())])
    rows = docs.select(F.col(quoted(id_col)).cast("bigint").alias("id"),
                       F.col(quoted(text_col)).cast("string").alias("text"))
    (rows.repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(pack, SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``id``, ``start`` (ids of all documents before
    it) and ``ids``, packed as little-endian unsigned 32-bit integers."""
    ensure_shipped(spark)
    shards = spark.read.parquet(path)
    sizes = shards.select("range", "shard", F.aggregate("counts", F.lit(0).cast("bigint"),
                                                        lambda a, b: a + b).alias("n"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("range").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("bigint")
    # One row per written file range meets in one task, never one per document.
    offsets = sizes.groupBy("range").agg(F.sum("n").alias("n")).select(
        "range", F.coalesce(F.sum("n").over(earlier), none).alias("before"))
    # Stored, so that its small size is known and the shards need no shuffle to meet it.
    starts = checkpointed(sizes.join(offsets, "range").select(
        "range", "shard", (F.col("before") + F.coalesce(F.sum("n").over(within), none)).alias("start")))

    def unpack(batches):
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row["first_symbol"], row["rules"], row["expansions"], row["sequence"])
                ends = np.cumsum(row["counts"])
                for low in range(0, len(ends), 512):
                    part = ends[low:low + 512]
                    base = int(ends[low - 1]) if low else 0
                    data = shard.read(base, int(part[-1])).astype("<u4").tobytes()
                    cuts = [0, *(4 * (part - base)).tolist()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["ids"][low:low + 512], pa.int64()),
                         pa.array(row["start"] + np.concatenate(([base], part[:-1])), pa.int64()),
                         pa.array([data[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())],
                        names=["id", "start", "ids"])

    return shards.join(starts, ["range", "shard"]).mapInArrow(unpack, "id bigint, start bigint, ids binary")
