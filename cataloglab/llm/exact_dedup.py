"""Exact deduplication with two-pass Bloom filtering.

The first pass reduces every text to its digest and builds Bloom filters of
the hashes that may occur more than once. The second pass tests each digest:
rows that are surely unique pass straight through, and only the possibly
repeated ones are shuffled, compared by full digest and grouped.

A filter covers a slice of the hash space holding about ``per_filter``
documents. More documents make more filters, never larger ones, and filters
are handed out in blocks of bounded size.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cataloglab.llm.text_blocks import map_texts, quoted
from cataloglab.session import checkpointed

PER_FILTER = 1 << 20       # documents per filter
BITS = 1 << 24             # bits per filter: 16 for each document
PROBES = 4                 # bits set by each document
FILTERS_AT_ONCE = 32       # filters sent to the executors together: 64 MB


def text_digest(texts: pa.Array) -> list[pa.Array]:
    """SHA-256 of each text with A-Z lower-cased; a null counts as empty."""
    return [pa.array([hashlib.sha256((t or b"").lower()).digest()
                      for t in texts.cast(pa.binary()).to_pylist()], pa.binary())]


def _probes(digests: np.ndarray) -> np.ndarray:
    """Bit positions of each digest, from bytes that do not choose its slice."""
    return digests[:, 8:8 + 4 * PROBES].copy().view("<u4") % np.uint32(BITS)


def _as_rows(digests: pa.Array) -> np.ndarray:
    data = b"".join(digests.to_pylist())
    return np.frombuffer(data, np.uint8).reshape(-1, 32)


def repeated_bits(digests: DataFrame, slices: int) -> DataFrame:
    """Per slice, the bits that at least two documents set.

    Each task forwards a digest at most twice per batch, which is enough to
    tell that it repeats; a digest shared by many documents stays small.
    """
    def thin(batches):
        for batch in batches:
            values = batch.column(1).to_pylist()
            seen: dict[bytes, int] = {}
            pick = []
            for i, value in enumerate(values):
                seen[value] = n = seen.get(value, 0) + 1
                if n <= 2:
                    pick.append(i)
            yield batch.take(pa.array(pick, pa.int64()))

    def build(table: pa.Table) -> pa.Table:
        at = np.sort(_probes(_as_rows(table.column("digest"))), axis=None)
        bits = np.zeros(BITS, bool)
        bits[at[1:][at[1:] == at[:-1]]] = True
        return pa.table({"slice": table.column("slice")[:1],
                         "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    keyed = digests.select(slice_of(slices).alias("slice"), "digest")
    return (keyed.mapInArrow(thin, keyed.schema).groupBy("slice")
            .applyInArrow(build, "slice bigint, bits binary"))


def slice_of(slices: int):
    """The hash-space slice of a digest, from its first bytes."""
    return F.pmod(F.conv(F.substring(F.hex("digest"), 1, 12), 16, 10).cast("bigint"),
                  F.lit(slices))


def possibly_repeated(rows: DataFrame, per_filter: int = PER_FILTER) -> DataFrame:
    """``rows`` with a column ``suspect``: false means surely unique."""
    spark = rows.sparkSession
    slices = max(1, -(-rows.count() // per_filter))
    filters = checkpointed(repeated_bits(rows, slices))
    schema = T.StructType([*rows.schema.fields, T.StructField("suspect", T.BooleanType())])
    tested = []
    for low in range(0, slices, FILTERS_AT_ONCE):
        high = min(slices, low + FILTERS_AT_ONCE)
        found = filters.filter(F.col("slice").between(low, high - 1)).collect()
        shared = spark.sparkContext.broadcast({r["slice"]: bytes(r["bits"]) for r in found})

        def test(batches, shared=shared):
            tables = {k: np.frombuffer(v, np.uint8) for k, v in shared.value.items()}
            for batch in batches:
                digests = _as_rows(batch.column("digest"))
                at, where = _probes(digests), batch.column("slice of").to_numpy()
                suspect = np.zeros(len(digests), bool)
                for k in np.unique(where):
                    own = where == k
                    byte = tables[k][at[own] >> 3]
                    suspect[own] = ((byte >> (7 - (at[own] & 7)).astype(np.uint8)) & 1).all(axis=1)
                columns = [c for c, n in zip(batch.columns, batch.schema.names) if n != "slice of"]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(suspect)], names=schema.names)

        part = (rows.withColumn("slice of", slice_of(slices))
                .filter(F.col("slice of").between(low, high - 1)))
        tested.append(part.mapInArrow(test, schema))
    out = tested[0]
    for more in tested[1:]:
        out = out.unionByName(more)
    return out


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                per_filter: int = PER_FILTER) -> DataFrame:
    """Mark which of each group of equal texts stays: the one with the largest id.

    Texts are equal when identical after lower-casing A-Z; a null text equals
    an empty one. Returns one row per input row: the id, ``keep_id`` (id of
    the row that stays), ``group_size``, ``kept`` and ``text_sha256``. A null
    id ranks below every other. Of rows that repeat both text and id, exactly
    one stays. An empty table gives an empty result.
    """
    narrow = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).alias("text"))
    digests = map_texts(narrow, "text", [T.StructField("digest", T.BinaryType())],
                        text_digest, keep=["id"])
    rows = checkpointed(digests.withColumn("row", F.monotonically_increasing_id()))
    tested = checkpointed(possibly_repeated(rows, per_filter))
    suspects = tested.filter("suspect")
    # (id is null, id, row) orders null ids first; max() then finds the row that stays.
    order = F.struct(F.col("id").isNotNull().alias("known"), "id", "row")
    # Stored, so that the join shuffles both sides anew and can split a crowded digest.
    groups = checkpointed(suspects.groupBy("digest").agg(F.max(order).alias("last"),
                                                         F.count("*").alias("n")))
    grouped = suspects.join(groups, "digest").select(
        "id", F.col("last.id").alias("keep_id"), F.col("n").alias("group_size"),
        (F.col("row") == F.col("last.row")).alias("kept"), "digest")
    alone = tested.filter("not suspect").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"),
        F.lit(True).alias("kept"), "digest")
    return alone.unionByName(grouped).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept",
        F.lower(F.hex("digest")).alias("text_sha256"))
