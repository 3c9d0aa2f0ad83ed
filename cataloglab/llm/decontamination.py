"""Benchmark decontamination with Wu-Manber multi-pattern search.

Patterns are windows of consecutive benchmark words. The search slides over a
document's words looking at blocks of two: a shift table says how far the
window may move without missing a pattern, a block that ends some pattern
selects the bucket of patterns with that suffix, and a direct comparison of
the words confirms each occurrence. Most words are skipped, never compared.

Words are runs of digits, letters and characters beyond ASCII, with A-Z
lower-cased; what separates them does not matter.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cataloglab.llm.text_blocks import (NOT_ALPHANUMERIC, Words, kept_in_worker, map_texts, mixed,
                                        quoted, word_hashes)

WINDOW = 10
SHIFT_BITS = 20
LANE = 512                  # words that one cursor walks over
PATTERN_BYTES = 64 << 20    # pattern text sent to the executors at a time

RESULT = [T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
          T.StructField("n_items", T.LongType()),
          T.StructField("item_ids", T.ArrayType(T.StringType())),
          T.StructField("hit_words", T.ArrayType(T.IntegerType())),
          T.StructField("contaminated", T.BooleanType())]


def benchmark_windows(benchmark: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """Distinct windows of the benchmark: words, their number and the items holding them."""
    schema = T.StructType([T.StructField("windows", T.ArrayType(T.StringType())),
                           T.StructField("length", T.IntegerType())])

    def cut(texts: pa.Array) -> list[pa.Array]:
        words = Words(texts, NOT_ALPHANUMERIC, lower=True)
        data, found, lengths = words.data.tobytes(), [], []
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            n = min(window, b - a)
            lengths.append(n)
            found.append([data[words.starts[i]:words.ends[i + n - 1]].decode()
                          for i in range(a, b - n + 1)] if n else [])
        return [pa.array(found, pa.list_(pa.string())), pa.array(lengths, pa.int32())]

    items = benchmark.select(F.col(quoted(item)).cast("string").alias("item"),
                             F.col(quoted(text)).alias("text"))
    return (map_texts(items, "text", schema.fields, cut, keep=["item"])
            .select(F.explode("windows").alias("window"), "length", "item")
            .groupBy("window", "length").agg(F.collect_set("item").alias("items")))


@dataclass
class Patterns:
    """Search tables of patterns that all have ``length`` words."""

    length: int
    texts: list[bytes]
    items: list[list[str]]
    block: int = field(init=False)
    shift: np.ndarray = field(init=False)
    buckets: dict[int, dict[bytes, int]] = field(init=False)

    def __post_init__(self):
        self.block = min(2, self.length)
        words = Words(pa.array([t.decode() for t in self.texts]), NOT_ALPHANUMERIC, lower=False)
        blocks = block_hashes(word_hashes(words), self.block)
        by_end = np.arange(len(self.texts)) * self.length
        # A block absent from every pattern lets the window jump past it.
        self.shift = np.full(1 << SHIFT_BITS, self.length - self.block + 1, np.int64)
        for place in range(self.block - 1, self.length):
            np.minimum.at(self.shift, slot(blocks[by_end + place]), self.length - 1 - place)
        self.buckets = {}
        for k, (text, suffix) in enumerate(zip(self.texts, blocks[by_end + self.length - 1].tolist())):
            self.buckets.setdefault(suffix, {})[text] = k


def block_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each word together with the ``size - 1`` before it."""
    if size == 1 or not len(hashes):
        return hashes
    before = np.concatenate((np.zeros(1, np.uint64), hashes[:-1]))
    return mixed(hashes + np.uint64(3) * before)


def slot(blocks: np.ndarray) -> np.ndarray:
    return (blocks >> np.uint64(64 - SHIFT_BITS)).astype(np.int64)


def occurrences(words: Words, hashes: np.ndarray, patterns: Patterns) -> tuple[list[int], list[int]]:
    """End word and pattern number of every occurrence inside one text.

    One cursor walks each lane of words, all of them in step; a cursor stands
    on the last word of a possible occurrence.
    """
    blocks = block_hashes(hashes, patterns.block)
    slots = slot(blocks)
    at = np.arange(0, len(words), LANE)
    stop = np.minimum(at + LANE, len(words))
    candidates = []
    while len(at):
        jump = patterns.shift[slots[at]]
        candidates.append(at[jump == 0])
        at = at + np.maximum(jump, 1)
        going = at < stop
        at, stop = at[going], stop[going]
    ends = np.sort(np.concatenate(candidates)) if candidates else np.zeros(0, np.int64)
    text = np.searchsorted(words.first, ends, side="right") - 1
    ends = ends[ends - patterns.length + 1 >= words.first[text]]
    data = words.data
    found, numbers = [], []
    for end, suffix, a, b in zip(ends.tolist(), blocks[ends].tolist(),
                                 words.starts[ends - patterns.length + 1].tolist(),
                                 words.ends[ends].tolist()):
        bucket = patterns.buckets.get(suffix)
        if bucket:
            number = bucket.get(data[a:b].tobytes())
            if number is not None:
                found.append(end)
                numbers.append(number)
    return found, numbers


def search(texts: pa.Array, tables: list[Patterns]) -> list[pa.Array]:
    """The result columns for a block of texts."""
    words = Words(texts, NOT_ALPHANUMERIC, lower=True)
    hashes = word_hashes(words)
    edge = np.zeros(len(words) + 1, np.int64)
    items: list[set[str]] = [set() for _ in range(len(texts))]
    for patterns in tables:
        ends, numbers = occurrences(words, hashes, patterns)
        last = np.array(ends, np.int64)
        np.add.at(edge, last - patterns.length + 1, 1)
        np.add.at(edge, last + 1, -1)
        owner = np.searchsorted(words.first, last, side="right") - 1
        for text, number in zip(owner.tolist(), numbers):
            items[text].update(patterns.items[number])
    hit = np.cumsum(edge[:-1]) > 0
    n_hit = words.sums(hit.astype(np.int64))
    places = np.flatnonzero(hit)
    owner = np.searchsorted(words.first, places, side="right") - 1
    hit_lists = pa.ListArray.from_arrays(
        pa.array(np.concatenate(([0], np.cumsum(n_hit))), pa.int32()),
        pa.array(places - words.first[owner], pa.int32()))
    return [pa.array(words.counts(), pa.int64()), pa.array(n_hit, pa.int64()),
            pa.array([len(i) for i in items], pa.int64()),
            pa.array([sorted(i) for i in items], pa.list_(pa.string())),
            hit_lists, pa.array(n_hit > 0)]


def _pattern_blocks(windows: DataFrame, max_bytes: int) -> list[list]:
    """Windows in lists of at most ``max_bytes`` of text, streamed to the driver."""
    out, size = [[]], 0
    for row in windows.toLocalIterator():
        cost = len(row["window"]) + sum(map(len, row["items"]))
        if out[-1] and size + cost > max_bytes:
            out.append([])
            size = 0
        out[-1].append((row["length"], row["window"].encode(), row["items"]))
        size += cost
    return out


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                       item_col: str = "item_id", benchmark_text: str = "text",
                       window: int = WINDOW, pattern_bytes: int = PATTERN_BYTES) -> DataFrame:
    """Mark the words of each document that also occur in benchmark items.

    Every run of ``window`` consecutive item words is searched for in the
    whole of every document; a shorter item is searched for as a whole.
    Adds to each input row ``n_words``, ``n_hit`` (words inside an occurrence),
    ``n_items`` and ``item_ids`` (items found, sorted as strings),
    ``hit_words`` (positions of the hit words) and ``contaminated``. Input
    columns of these names are replaced.

    Null and empty texts have no words and are clean; null or empty items and
    an empty benchmark match nothing. Items with a null id are searched for
    but not named. Repeated rows are each marked alike.

    A benchmark larger than ``pattern_bytes`` is searched for in blocks, one
    after the other; then each block adds what it found to the row.
    """
    spark = docs.sparkSession
    windows = benchmark_windows(benchmark, item_col, benchmark_text, window)
    out = docs
    names = [f.name for f in RESULT]
    for k, block in enumerate(_pattern_blocks(windows, pattern_bytes)):
        shared = spark.sparkContext.broadcast(block)

        def compute(texts, shared=shared):
            return search(texts, _tables(shared))

        if k == 0:
            out = map_texts(out, text_col, RESULT, compute)
            continue
        rest = [F.col(quoted(c)) for c in out.columns if c not in names]
        earlier = out.select(*rest, F.struct(*names).alias("found before"))
        both = map_texts(earlier, text_col, RESULT, compute)
        hits = F.array_union("hit_words", F.col("`found before`.hit_words"))
        items = F.array_sort(F.array_union("item_ids", F.col("`found before`.item_ids")))
        out = both.select(*rest, "n_words", F.size(hits).cast("bigint").alias("n_hit"),
                          F.size(items).cast("bigint").alias("n_items"), items.alias("item_ids"),
                          F.array_sort(hits).alias("hit_words"),
                          (F.size(hits) > 0).alias("contaminated"))
    return out


def _tables(shared) -> list[Patterns]:
    """Search tables of a pattern block, one for each pattern length."""
    def make(patterns):
        by_length: dict[int, list] = {}
        for length, text, items in patterns:
            by_length.setdefault(length, []).append((text, items))
        return [Patterns(n, [t for t, _ in found], [i for _, i in found])
                for n, found in sorted(by_length.items())]

    return kept_in_worker(shared.value, make)
