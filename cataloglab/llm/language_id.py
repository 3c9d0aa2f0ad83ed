"""Language identification by words first, character n-grams second.

A word seen in training scores its log frequency in each language. An unseen
word backs off to its character n-grams, the longest length of which any is
known. The language with the highest total over the whole text wins.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterable
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cataloglab.llm.text_blocks import blocks, kept_in_worker, map_texts, quoted
from cataloglab.session import checkpointed, ensure_shipped

MAX_TEXTS = 2_000           # different texts to learn each language from, at most (expected number)
GRAMS = (5, 4, 3, 2, 1)     # n-gram lengths, in the order they are tried
UNKNOWN = "und"
CACHE_WORDS = 200_000
TEXT_BYTES = 1 << 20        # text to identify at a time: its words and their scores take many times its size


def _class_of(*kinds: str) -> str:
    """The characters whose Unicode category starts with one of ``kinds``, as the
    ranges of a regular expression's character class."""
    held = [unicodedata.category(chr(c)).startswith(kinds) for c in range(0x110000)]
    edges = [c for c in range(0x110000) if held[c] != (c > 0 and held[c - 1])] + [0x110000]
    return "".join(f"{re.escape(chr(a))}-{re.escape(chr(b - 1))}" for a, b in zip(edges[::2], edges[1::2]))


# Python's own classes take numbers such as fractions for letters and leave out
# marks. Texts with neither, nearly all of them, are cut by the faster pattern.
_PLAIN = re.compile(r"[^\W\d_]+")
_OTHER = re.compile("[\xb2\xb3\xb9\xbc-\xbe\u0300-\u1fff\u2070-\U0010ffff]")


@cache
def _marked_word() -> re.Pattern:
    """A letter, then letters and the marks that belong to them, such as vowel signs."""
    return re.compile(f"[{_class_of('L')}][{_class_of('L', 'M')}]*")


def words_of(text: str | None) -> list[str]:
    """Runs of letters and their marks, lower-cased."""
    lower = (text or "").lower()
    return (_marked_word() if _OTHER.search(lower) else _PLAIN).findall(lower)


def grams_of(word: str, n: int) -> list[str]:
    """The word's n-grams; ``^`` and ``$`` mark its ends."""
    marked = f"^{word}$" if n > 1 else word
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          max_texts: int = MAX_TEXTS) -> DataFrame:
    """Counts of words (``n`` = 0) and n-grams per language: ``lang, n, gram, count``.

    Learns from the rows with a text and a language, from copies of a text once.
    Of a language with more than ``max_texts`` different texts, about that many
    are taken by a hash of the text; a rarer one is learnt from all it has. This
    bounds the model, and nothing learnt is thrown away.
    """
    ensure_shipped(labelled.sparkSession)
    rows = labelled.select(F.col(quoted(lang_col)).cast("string").alias("lang"),
                           F.col(quoted(text_col)).alias("text")).dropna()
    place = F.shiftrightunsigned(F.xxhash64("text"), 11) / F.lit(float(1 << 53))
    shares = rows.groupBy("lang").agg((F.lit(max_texts) / F.approx_count_distinct(F.xxhash64("text"))).alias("share"))
    rows = rows.join(checkpointed(shares), "lang").where(place < F.col("share")).select("lang", "text").distinct()

    def count(batches):
        # Frees the model or table that an earlier step may have left in this process.
        kept_in_worker("language counts", str)
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for start, stop in blocks(batch.column(1)):
                found: dict[str, Counter] = {}
                for lang, text in zip(langs[start:stop],
                                      batch.column(1).slice(start, stop - start).to_pylist()):
                    found.setdefault(lang, Counter()).update(words_of(text))
                for lang, words in found.items():
                    yield pa.RecordBatch.from_pydict(
                        {"lang": [lang] * len(words), "gram": list(words),
                         "count": pa.array(words.values(), pa.int64())})

    schema = "lang string, gram string, count bigint"
    words = rows.mapInArrow(count, schema).groupBy("lang", "gram").agg(F.sum("count").alias("count"))

    def cut(batches):
        for batch in batches:
            found: Counter = Counter()
            for lang, word, n in zip(*(c.to_pylist() for c in batch.columns)):
                found[lang, 0, word] += n
                for size in GRAMS:
                    for gram in grams_of(word, size):
                        found[lang, size, gram] += n
            langs, sizes, grams = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(sizes, pa.int32()),
                 pa.array(grams, pa.string()), pa.array(found.values(), pa.int64())],
                names=["lang", "n", "gram", "count"])

    return (words.mapInArrow(cut, "lang string, n int, gram string, count bigint")
            .groupBy("lang", "n", "gram").agg(F.sum("count").alias("count")))


def _hashes(texts: Iterable[str], size: int) -> np.ndarray:
    """Python's own 64-bit hashes, which hold within one process."""
    return np.fromiter(map(hash, texts), np.int64, size)


class Model:
    """Log frequencies per language, and the words scored so far.

    Words and n-grams are kept as sorted hashes: as texts, a million of them
    would take a worker process some hundred megabytes.
    """

    def __init__(self, counts: pa.Table):
        self.langs = sorted(counts.column("lang").unique().to_pylist())
        lang = pc.index_in(counts.column("lang"), pa.array(self.langs, pa.string()))
        self.hashes: dict[int, np.ndarray] = {}
        self.scores: dict[int, np.ndarray] = {}
        for n in (0, *GRAMS):
            own = pc.equal(counts.column("n"), n)
            grams = counts.column("gram").filter(own).combine_chunks().dictionary_encode()
            matrix = np.full((len(grams.dictionary), len(self.langs)), 0.5)
            matrix[grams.indices.to_numpy(), lang.filter(own).to_numpy()] += (
                counts.column("count").filter(own).to_numpy())
            pieces = (grams.dictionary.slice(i, 1 << 14).to_pylist() for i in range(0, len(matrix), 1 << 14))
            hashes = _hashes(chain.from_iterable(pieces), len(matrix))
            order = np.argsort(hashes)
            self.hashes[n] = hashes[order]
            matrix /= matrix.sum(axis=0)
            self.scores[n] = np.log(matrix, out=matrix).astype(np.float32)[order]
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.known = np.zeros((0, len(self.langs)))

    def _find(self, n: int, grams: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Which of these grams the model has, and their rows."""
        table, wanted = self.hashes[n], _hashes(grams, len(grams))
        at = np.searchsorted(table, wanted)
        at[at == len(table)] = 0
        has = np.flatnonzero(table[at] == wanted) if len(table) else at[:0]
        return has, at[has]

    def score_words(self, words: list[str]) -> np.ndarray:
        """Log frequency of each word in each language, relative to their mean."""
        out = np.zeros((len(words), len(self.langs)), np.float32)
        left = np.ones(len(words), bool)
        has, at = self._find(0, words)
        out[has], left[has] = self.scores[0][at], False
        for n in GRAMS:
            rest = np.flatnonzero(left)
            grams = [grams_of(words[i], n) for i in rest.tolist()]
            owner = np.repeat(rest, np.fromiter(map(len, grams), np.int64, len(grams)))
            has, at = self._find(n, list(chain.from_iterable(grams)))
            if len(has):
                first = np.flatnonzero(np.diff(owner[has], prepend=-1))
                found = np.diff(np.append(first, len(has))).astype(np.float32)
                means = np.add.reduceat(self.scores[n][at], first) / found[:, None]
                out[owner[has[first]]], left[owner[has[first]]] = means, False
        return out - out.mean(axis=1, keepdims=True) if self.langs else out

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and its share of the posterior probability, per text."""
        if len(self.rows) > CACHE_WORDS:
            self.clear()
        split = [words_of(t) for t in texts]
        new = list(set(chain.from_iterable(split)).difference(self.rows))
        if new:
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            self.known = np.concatenate((self.known, self.score_words(new)))
        counts = np.fromiter(map(len, split), np.int64, len(split))
        row = self.rows.__getitem__
        at = np.fromiter(map(row, chain.from_iterable(split)), np.int64, int(counts.sum()))
        total = np.concatenate((np.zeros((1, len(self.langs))), np.cumsum(self.known[at], axis=0)))
        ends = np.cumsum(counts)
        totals = total[ends] - total[ends - counts]
        if not self.langs:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        weights = np.exp(totals - totals.max(axis=1, keepdims=True))
        best = totals.argmax(axis=1)
        score = weights[np.arange(len(texts)), best] / weights.sum(axis=1)
        return ([self.langs[b] if n else UNKNOWN for b, n in zip(best.tolist(), counts.tolist())],
                np.where(counts > 0, score, 0.0))


def _model(shared) -> Model:
    return kept_in_worker(shared.value, lambda data: Model(pa.ipc.open_stream(data).read_all()))


def identify(docs: DataFrame, model: DataFrame, text_col: str = "text",
             keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) for each whole text.

    A null text and one without a letter are ``und`` with score 0, and so is
    every text when the model is empty. A text of unseen letters alone scores
    all languages alike: 1 over their number. Equal languages resolve to the
    first by name. Input columns named like the results are replaced.
    """
    # The model is bounded by the number of texts each language was learnt from.
    counts, packed = model.select("lang", "n", "gram", "count").toArrow(), pa.BufferOutputStream()
    with pa.ipc.new_stream(packed, counts.schema) as stream:
        stream.write_table(counts)
    shared = docs.sparkSession.sparkContext.broadcast(packed.getvalue().to_pybytes())

    def compute(texts):
        langs, scores = _model(shared).predict(texts.to_pylist())
        return [pa.array(langs, pa.string()), pa.array(scores, pa.float64())]

    return map_texts(docs, text_col, [T.StructField("lang_pred", T.StringType()),
                                      T.StructField("score", T.DoubleType())], compute, keep, TEXT_BYTES)
