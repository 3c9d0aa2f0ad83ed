"""Whole texts as byte arrays: shared ground of the steps that scan words.

A step that needs NumPy sees its texts in blocks of a few megabytes, however
many rows Spark puts into an Arrow batch, so a task's memory does not depend
on the number or length of the documents (one text is never split).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cataloglab.session import ensure_shipped

BLOCK_BYTES = 4 << 20

# Byte classes. White space is the ASCII set: space and \t \n \v \f \r.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Everything that is neither a digit, a lower-case letter nor beyond ASCII.
NOT_ALPHANUMERIC = np.ones(256, bool)
NOT_ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
# Lower-casing of A-Z alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def quoted(name: str) -> str:
    """A column name safe to use in F.col."""
    return "`" + name.replace("`", "``") + "`"


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``max_bytes`` of text each; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield start, stop
        start = stop


def map_texts(docs: DataFrame, text: str, fields: list[T.StructField],
              compute: Callable[[pa.Array], list[pa.Array]],
              keep: list[str] | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add columns computed from whole texts, without a shuffle.

    ``compute`` gets a block of about ``block_bytes`` of texts (nulls included)
    and returns one Arrow array per field. ``keep`` names the columns passed through (all by
    default); one whose name is also a new field's is replaced by the field.
    """
    ensure_shipped(docs.sparkSession)
    new = {f.name.lower() for f in fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    source = docs.select(*[F.col(quoted(c)) for c in kept])
    if text in kept:
        place = kept.index(text)
    else:
        place = len(kept)
        source = docs.select(*[F.col(quoted(c)) for c in kept], F.col(quoted(text)).alias("text to map"))
    schema = T.StructType([*source.schema.fields[:len(kept)], *fields])

    def run(batches):
        for batch in batches:
            for start, stop in blocks(batch.column(place), block_bytes):
                part = batch.slice(start, stop - start)
                columns = [*part.columns[:len(kept)], *compute(part.column(place))]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(run, schema)


_KEPT: list = [None, None]


def kept_in_worker(source, make: Callable):
    """``make(source)``, kept by the worker process from task to task.

    A worker keeps one such object. Another step that runs in the same process
    takes its place, so the tables of earlier steps never pile up.
    """
    if _KEPT[0] is not source and _KEPT[0] != source:
        _KEPT[:] = None, None
        pa.default_memory_pool().release_unused()
        _KEPT[:] = source, make(source)
    return _KEPT[1]


def with_own_names(docs: DataFrame, step: Callable[[DataFrame], DataFrame],
                   condition: str) -> DataFrame:
    """Rows of ``docs`` for which a step's result meets ``condition``.

    The step sees every column as ``in NAME``, so that its own result columns
    never clash with those of ``docs``, which come back unchanged in name.
    """
    result = step(docs.select(*[F.col(quoted(c)).alias(f"in {c}") for c in docs.columns]))
    return result.filter(condition).select(*[F.col(quoted(f"in {c}")).alias(c) for c in docs.columns])


class Words:
    """The words of a block of texts, as byte positions in one array.

    ``data`` holds the texts one after the other with every run of separators
    reduced to one space, so that words ``i`` to ``j`` of a text, joined by
    single spaces, are the bytes ``starts[i]:ends[j]``. ``first`` gives each
    text's first word; text ``t`` has words ``first[t]`` to ``first[t + 1] - 1``.
    A null text has no words.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray, lower: bool):
        # A newline after each text keeps the words of neighbours apart.
        joined = pc.binary_join_element_wise(
            pc.fill_null(texts, "").cast(pa.large_string()),
            pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
        offsets = np.frombuffer(joined.buffers()[1], np.int64)[
            joined.offset:joined.offset + len(joined) + 1]
        raw = np.frombuffer(joined.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        if lower:
            raw = LOWER[raw]
        gap = separators[raw]
        kept = ~gap
        kept[1:] |= ~gap[:-1]
        self.data = np.where(gap, np.uint8(0x20), raw)[kept]
        self.ends = np.flatnonzero(gap[kept])
        self.starts = np.concatenate(([0], self.ends[:-1] + 1)) if len(self.ends) else self.ends
        spaces = np.concatenate(([0], np.cumsum(kept & gap)))
        self.first = spaces[offsets - offsets[0]]

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def sums(self, per_word: np.ndarray) -> np.ndarray:
        """Sum of a per-word value over each text."""
        totals = np.concatenate((np.zeros(1, per_word.dtype if per_word.dtype.kind == "f"
                                          else np.int64), np.cumsum(per_word)))
        return totals[self.first[1:]] - totals[self.first[:-1]]


# Odd multiplier of the word hash and its inverse modulo 2**64.
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, by doubling."""
    out = np.ones(max(n, 1), np.uint64)
    done = 1
    while done < n:
        more = min(done, n - done)
        out[done:done + more] = out[:more] * np.uint64(pow(base, done, 1 << 64))
        done += more
    return out[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    v = values ^ (values >> np.uint64(30))
    v = v * np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v = v * np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same on every machine."""
    n = len(words.data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((words.data.astype(np.uint64) + np.uint64(1)) * _powers(_STEP, n), out=sums[1:])
    own = (sums[words.ends] - sums[words.starts]) * _powers(_BACK, n)[words.starts]
    return mixed(own + (words.ends - words.starts).astype(np.uint64))
