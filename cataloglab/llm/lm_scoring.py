"""Language-model scores from an Elias-Fano n-gram trie.

Training counts all documents, one n-gram order after the other. A level of
the trie holds the contexts of one order as an Elias-Fano sequence, monotone
pointers to each context's successors, the successors in order, and their
discounted, quantised probabilities. A word is looked up among the successors
of its own context only.

A level is cut into shards by context. Every block of text sends each shard one
sorted run of its n-grams; the shard's task merges the runs as they come and
writes the result to the shared folder. Scoring tasks map the files into memory and never load a
level as a whole. Contexts and n-grams seen fewer than ``min_count`` times are
left out of the higher levels, and their probability goes to shorter contexts;
the first level keeps the exact count of every word.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cataloglab.llm.elias_fano import EliasFano, encode, successor
from cataloglab.llm.text_blocks import WHITE_SPACE, Words, blocks, map_texts, mixed, quoted, word_hashes
from cataloglab.session import ensure_shipped, job_dir

ORDER = 3
MIN_COUNT = 1               # an n-gram seen once still tells a likely passage
DISCOUNT = 0.75
SHARD_TEXT = 16 << 20       # bytes of training text per shard of a level
COUNT_BYTES = 16 << 20      # text counted at a time: repeats within it are summed before the shuffle
HASH_BYTES = 1 << 20        # text cut into words at a time, which takes many times its size
MERGED_ROWS = 1 << 19       # n-grams to wait for, at least, before runs are merged
STEPS = 2048                # quantisation steps per factor of two
START, END, OTHER = np.uint64(0x5354415254), np.uint64(0x454E44), np.uint32(0)
RUN = "shard int, n_contexts int, contexts binary, successors binary, words binary, counts binary"


@dataclass
class Tokens:
    """Token hashes of a block of texts; each text ends with an end token."""

    codes: np.ndarray
    first: np.ndarray       # first token of each text

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        codes, first, size = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
        for start, stop in blocks(texts, HASH_BYTES):
            words = Words(texts.slice(start, stop - start), WHITE_SPACE, lower=True)
            ends = words.first[1:]
            codes.append(np.insert(word_hashes(words), ends, END))
            first.append(size + words.first[:-1] + np.arange(len(ends)))
            size += len(codes[-1])
        return cls(np.concatenate(codes), np.concatenate(first))

    def before(self, values: np.ndarray, start) -> np.ndarray:
        """Each token's predecessor's value, ``start`` for the first of a text."""
        out = np.concatenate((values[:1], values[:-1]))
        out[self.first] = start
        return out

    def contexts(self, order: int) -> np.ndarray:
        """Hash of the ``order - 1`` tokens before each token."""
        context = before = self.before(self.codes, START)
        for _ in range(order - 2):
            before = self.before(before, START)
            context = mixed(context * np.uint64(3) + before)
        return context


@lru_cache(maxsize=4096)
def _mapped(uri: str) -> dict[str, np.ndarray]:
    """Arrays of a level file, memory-mapped. A file that is not on a mounted
    disk is first copied to a temporary one without a name."""
    store, path = fs.FileSystem.from_uri(uri)
    if isinstance(store, fs.LocalFileSystem):
        data = np.memmap(path, np.uint8, "r")
    else:
        with store.open_input_stream(path) as source, tempfile.TemporaryFile() as copy:
            while piece := source.read(1 << 24):
                copy.write(piece)
            copy.flush()
            data = np.memmap(copy, np.uint8, "r")
    size = int(data[:8].view("<u8")[0])
    header = json.loads(data[8:8 + size].tobytes())
    return {name: data[at:at + n].view(kind) for name, kind, at, n in header}


def _write(uri: str, arrays: dict[str, np.ndarray]) -> None:
    """Write arrays to a file, for ``_mapped``. The file gets its name when it
    is complete, so a task that is lost or runs twice does no harm."""
    header, at = [], 1 << 12
    for name, array in arrays.items():
        header.append((name, array.dtype.str, at, array.nbytes))
        at += -(-array.nbytes // 8) * 8
    text = json.dumps(header).encode()
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path.rsplit("/", 1)[0])
    unfinished = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(unfinished) as out:
        out.write((len(text).to_bytes(8, "little") + text).ljust(1 << 12, b" "))
        for array in arrays.values():
            out.write(array.tobytes())
            out.write(b"\0" * (-array.nbytes % 8))
    store.move(unfinished, path)


def _packed(name: str, arrays: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    return {f"{name} {k}": v for k, v in arrays.items()}


def _sequence(arrays: dict[str, np.ndarray], name: str) -> EliasFano:
    return EliasFano({k: arrays[f"{name} {k}"] for k in ("low", "bits", "ranks")})


def _keys(hashes: np.ndarray, count: int) -> np.ndarray:
    """Hashes cut to 32 bits more than it takes to number ``count`` of them."""
    return hashes >> np.uint64(32 - max(1, int(count).bit_length()))


def _quantised(shares: np.ndarray) -> np.ndarray:
    return np.minimum(np.round(-np.log2(np.maximum(shares, 1e-9)) * STEPS), 65535).astype("<u2")


@dataclass
class Model:
    """Where the level files are and the totals: a few numbers to send along."""

    folder: str
    shards: int
    tokens: int = 0         # N: training tokens
    words: int = 0          # V: distinct ones
    levels: int = 0

    def file(self, order: int, shard: int) -> str:
        return f"{self.folder}/{order}/{shard}.level"

    def _each_shard(self, order: int, codes: np.ndarray):
        """The rows that each shard of a level answers for, with its arrays."""
        shard = (codes % np.uint64(self.shards)).astype(np.uint16 if self.shards < 1 << 16 else np.int64)
        # In order within a shard too: neighbouring searches then touch the same memory.
        rows = np.argsort(codes)
        rows = rows[np.argsort(shard[rows], kind="stable")]
        edges = np.searchsorted(shard[rows], np.arange(self.shards + 1))
        for k in np.flatnonzero(np.diff(edges)) if order <= self.levels else ():
            yield rows[edges[k]:edges[k + 1]], _mapped(self.file(order, k))

    def counts(self, codes: np.ndarray) -> np.ndarray:
        """Exact training count of each token."""
        codes, at = np.unique(codes, return_inverse=True)
        out = np.zeros(len(codes), np.int64)
        for rows, arrays in self._each_shard(1, codes):
            found = _sequence(arrays, "words").find(_keys(codes[rows], len(arrays["counts"])))
            out[rows] = np.where(found >= 0, arrays["counts"][found], 0)
        return out[at]

    def successors(self, order: int, contexts: np.ndarray, codes: np.ndarray):
        """Share of each token after its context, and the share left to shorter
        contexts: (0, 1) for an unknown context."""
        share, rest = np.zeros(len(codes)), np.ones(len(codes))
        for rows, arrays in self._each_shard(order, contexts):
            # Each context is looked up once; its rows are neighbours here.
            edges = _edges(contexts[rows])
            node = _sequence(arrays, "contexts").find(_keys(contexts[rows[edges[:-1]]], len(arrays["rest"])))
            known, times = node >= 0, np.diff(edges)
            rows, node, times = rows[np.repeat(known, times)], node[known], times[known]
            pointers = _sequence(arrays, "pointers")
            node, start, stop = (np.repeat(v, times) for v in (node, pointers.get(node), pointers.get(node + 1)))
            place = successor(arrays["codes"], start, stop, codes[rows].astype(np.uint32))
            rest[rows] = 2.0 ** (-arrays["rest"][node].astype(float) / STEPS)
            hit = place >= 0
            share[rows[hit]] = 2.0 ** (-arrays["shares"][place[hit]].astype(float) / STEPS)
        return share, rest

    def known(self, tokens: Tokens, order: int, min_count: int) -> np.ndarray:
        """Whether the ``order`` tokens up to each one are an n-gram of the model."""
        if order == 1:
            return self.counts(tokens.codes) >= min_count
        return self.successors(order, tokens.contexts(order), tokens.codes)[0] > 0


def _summed(context: np.ndarray, word: np.ndarray, n: np.ndarray):
    """The n-grams in order, each once with the sum of its counts."""
    by = np.lexsort((word, context))
    context, word = context[by], word[by]
    first = np.flatnonzero(np.concatenate(([True], (context[1:] != context[:-1]) | (word[1:] != word[:-1]))))
    return context[first], word[first], np.add.reduceat(n[by], first, dtype=np.int64)


def _edges(context: np.ndarray) -> np.ndarray:
    """Where each context starts among n-grams in order, and their number."""
    return np.flatnonzero(np.concatenate(([True], context[1:] != context[:-1], [True])))


def _squeezed(values: np.ndarray) -> bytes:
    """Compressed numbers. Their lowest bytes come first, then the next ones: the
    highest, in sorted or small numbers hardly differ."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unsqueezed(data: bytes, kind, size: int) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, -1).T).view(kind).ravel()


def _count(texts: pa.Array, order: int, model: Model, min_count: int) -> Iterator[dict]:
    """Runs of a block's n-grams that the shorter ones in the model allow for, one for each shard."""
    tokens = Tokens.of(texts)
    if order == 1:
        context, word = tokens.codes, np.zeros(len(tokens.codes), np.uint32)
    else:
        # Every shorter n-gram of these texts is in the model unless rare ones were left out.
        suffix = (model.known(tokens, order - 1, min_count) if min_count > 1
                  else np.ones(len(tokens.codes), bool))
        use = tokens.before(suffix, order == 2)
        context = tokens.contexts(order)[use]
        word = np.where(suffix, tokens.codes.astype(np.uint32), OTHER)[use]
    shard = (context % np.uint64(model.shards)).astype(np.int32)
    by = np.argsort(shard, kind="stable")
    ends = np.searchsorted(shard[by], np.arange(model.shards + 1))
    for k in np.flatnonzero(np.diff(ends)):
        own = by[ends[k]:ends[k + 1]]
        run, words, n = _summed(context[own], word[own], np.ones(len(own), np.uint8))
        edges = _edges(run)
        yield {"shard": int(k), "n_contexts": len(edges) - 1, "contexts": _squeezed(run[edges[:-1]]),
               "successors": _squeezed(np.diff(edges).astype("<u4")), "words": words.tobytes(),
               "counts": _squeezed(n.astype("<u4"))}


def _merged(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All n-grams of a shard's runs. Runs wait until they hold as many n-grams
    as were merged before, so memory follows the number of different ones."""
    kinds = np.uint64, np.uint32, np.int64
    held, waiting, merged = [[np.zeros(0, kind)] for kind in kinds], 0, 0

    def merge():
        parts = [np.concatenate(part) for part in held]
        return [[part] for part in (_summed(*parts) if len(parts[0]) else parts)]

    for batch in batches:
        for row in batch.to_pylist():
            successors = _unsqueezed(row["successors"], "<u4", row["n_contexts"])
            held[0].append(np.repeat(_unsqueezed(row["contexts"], "<u8", row["n_contexts"]), successors))
            held[1].append(np.frombuffer(row["words"], "<u4"))
            held[2].append(_unsqueezed(row["counts"], "<u4", len(held[1][-1])))
            waiting += len(held[1][-1])
            if waiting > max(merged, MERGED_ROWS):
                held = merge()
                waiting, merged = 0, len(held[0][0])
    return tuple(part[0] for part in merge())


def _build(order: int, context: np.ndarray, word: np.ndarray, n: np.ndarray, min_count: int) -> dict:
    """Arrays of one shard of a level from its n-grams in order."""
    if order == 1:
        return _packed("words", encode(_keys(context, len(context)), 32)) | {"counts": n}
    edges = _edges(context)[:-1] if len(context) else np.zeros(0, np.int64)
    context, size = context[edges], len(context)
    total = np.add.reduceat(n, edges, dtype=np.int64) if size else edges
    node = np.repeat(np.arange(len(edges)), np.diff(np.append(edges, size)))
    kept = (n >= min_count) & (word != OTHER)
    node, word = node[kept], word[kept]
    share = (n[kept] - DISCOUNT) / total[node]
    rest = 1 - np.bincount(node, share, len(edges))
    pointers = np.concatenate(([0], np.cumsum(np.bincount(node, minlength=len(edges)))))
    return (_packed("contexts", encode(_keys(context, len(edges)), 32)) | _packed("pointers", encode(pointers, 0))
            | {"rest": _quantised(rest), "codes": word, "shares": _quantised(share)})


@contextmanager
def _shuffles_freed(spark: SparkSession):
    """Queries made and run in here leave no shuffle files behind."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _add_level(texts: DataFrame, model: Model, min_count: int) -> Model:
    """The model with one more order, counted over all texts; the same model
    when no text is long enough for that order."""
    order = model.levels + 1

    def count(batches):
        for batch in batches:
            for start, stop in blocks(batch.column(0), COUNT_BYTES):
                for run in _count(batch.column(0).slice(start, stop - start), order, model, min_count):
                    yield pa.RecordBatch.from_pylist([run], schema=arrow)

    def build(batches):
        ngrams = _merged(batches)
        _write(model.file(order, TaskContext.get().partitionId()), _build(order, *ngrams, min_count))
        yield pa.RecordBatch.from_pydict({"tokens": [int(ngrams[2].sum())], "words": [len(ngrams[2])]})

    arrow = pa.schema([("shard", pa.int32()), ("n_contexts", pa.int32()), *((c, pa.binary()) for c in ("contexts", "successors", "words", "counts"))])
    # Task k gets shard k.
    built = (texts.mapInArrow(count, RUN).repartitionById(model.shards, F.col("shard"))
             .mapInArrow(build, "tokens bigint, words bigint").agg(F.sum("tokens"), F.sum("words")).first())
    if not built[0]:
        return model
    totals = {"tokens": built[0], "words": built[1]} if order == 1 else {}
    return replace(model, levels=order, **totals)


def train(docs: DataFrame, text_col: str = "text", order: int = ORDER, min_count: int = MIN_COUNT,
          shard_text: int = SHARD_TEXT) -> Model:
    """Count the n-grams of all whole texts and write the trie's levels.

    A null text counts as an empty one: it has only an end token. An empty
    table gives a model that knows no word.
    """
    spark = docs.sparkSession
    ensure_shipped(spark)
    texts = docs.select(F.col(quoted(text_col)).cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    model = Model(job_dir(spark, "trie", uuid.uuid4().hex), size // shard_text + 1)
    with _shuffles_freed(spark):
        for _ in range(order):
            model = _add_level(texts, model, min_count)
    return model


RESULT = [T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
          T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType())]


def score_tokens(tokens: Tokens, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Training count, probability by counts alone and by the trie, per token."""
    counts = model.counts(tokens.codes)
    base = (counts + 1) / (model.tokens + model.words + 1)
    chance = base
    for order in range(2, model.levels + 1):
        share, rest = model.successors(order, tokens.contexts(order), tokens.codes)
        chance = share + rest * chance
    return counts, base, chance


def score(docs: DataFrame, model: Model, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add each whole text's log10 probability under the model as ``score``.

    Also ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training) and ``base_score``, the same from smoothed word counts alone.
    Null and empty texts have an end token only. Input columns with these
    names are replaced.
    """
    def compute(texts):
        tokens = Tokens.of(texts)
        counts, base, chance = score_tokens(tokens, model)
        sizes = np.diff(np.append(tokens.first, len(tokens.codes)))
        sums = [np.add.reduceat(v, tokens.first) for v in (counts > 0, np.log10(base), np.log10(chance))]
        return [pa.array(sizes, pa.int64()), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])]

    return map_texts(docs, text_col, RESULT, compute, keep)
