"""Which tokens of two tokenizers stand for the same text.

Both tokenizers encode a text to the same bytes. Wherever a token of each ends
at one place, the two tokens are linked, and the text between such places is a
group of tokens that say the same. How often two ids are linked in the whole
corpus tells which id of one vocabulary matches an id of the other.

Most groups hold one token of each side with the same bytes. An array from the
first vocabulary to the second, made once, recognises them; they are counted in
a vector as long as the vocabulary. Only the links of all other groups are
shuffled by pair of ids.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cataloglab.llm.text_blocks import blocks, kept_in_worker, map_texts, quoted
from cataloglab.llm.word_bpe import WordTable, pieces, ranges
from cataloglab.session import checkpointed, ensure_shipped

SPACE = "▁"        # a space within a piece
BLOCK_BYTES = 1 << 19       # text aligned at a time; its tokens take some 200 times as much memory


class PlainWords(WordTable):
    """Words encoded by a byte-level BPE that takes special tokens' strings as plain text."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.data, self.begins, self.sizes = pieces(tokenizer_json)


class PieceWords(WordTable):
    """Words encoded by a SentencePiece BPE model.

    No piece of such a model goes on behind a space, so words that start with
    white space can be encoded one by one.
    """

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.clear()
        size = self.model.get_piece_size()
        self.lone_space = self.model.piece_to_id(SPACE)
        found = []
        for i in range(size):
            piece = self.model.id_to_piece(i)
            found.append(bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else
                         b"" if self.model.is_control(i) else piece.replace(SPACE, " ").encode())
        self.sizes = np.array([len(f) for f in found], np.int64)
        self.begins, self.data = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(found), np.uint8)

    def _ids(self, keys: list[str]) -> list[list[int]]:
        # A key is a word without its one leading space, or any other word and a
        # space behind it. The model itself puts a space before every text.
        words = [k[:-1] if k.endswith(" ") else " " + k for k in keys]
        found = self.model.encode([w[1:] if w[:1] == " " else w for w in words], num_threads=1)
        for i, word in enumerate(words):
            if word == "":
                found[i] = []
            elif word[0] != " " and found[i][:1] == [self.lone_space]:
                found[i] = found[i][1:]
            elif word == " ":
                found[i] = [self.lone_space]
        return found


def _bytes_of(words: WordTable, ids: np.ndarray) -> np.ndarray:
    return words.data[ranges(words.begins[ids], words.sizes[ids])]


class Aligner:
    """Both vocabularies, and for each id of the first the id of the second with the same bytes."""

    def __init__(self, models: tuple[str, bytes]):
        self.a, self.b = PlainWords(models[0]), PieceWords(models[1])
        same = {}
        for words in (self.b, self.a):
            ends = words.begins + words.sizes
            names = [words.data[x:y].tobytes() for x, y in zip(words.begins.tolist(), ends.tolist())]
            if words is self.b:
                same = {name: i for i, name in reversed(list(enumerate(names))) if name}
        self.same = np.array([same.get(name, -1) for name in names])
        digits = [str(i).encode() + b" " for i in range(max(len(self.a.sizes), len(self.b.sizes)))]
        self.digits, self.digit_sizes = np.frombuffer(b"".join(digits), np.uint8), np.array([len(d) for d in digits])
        self.digit_begins = np.cumsum(self.digit_sizes) - self.digit_sizes

    def encode(self, texts: list[str | None]):
        """Ids and their numbers per text on both sides; none where the bytes do not come back."""
        spaced = [" " + t if t else "" for t in texts]
        found = [words.encode(spaced) for words in (self.a, self.b)]
        whole = np.frombuffer("".join(spaced).encode(), np.uint8)
        if all(np.array_equal(_bytes_of(w, ids), whole) for w, (ids, _) in zip((self.a, self.b), found)):
            return found
        if len(texts) == 1:
            return self.encode([None])
        # Some text is changed by a tokenizer: look at each alone.
        each = [self.encode([t]) for t in texts]
        return [tuple(np.concatenate([e[side][k] for e in each]) for k in (0, 1)) for side in (0, 1)]

    def align(self, texts: list[str | None]) -> "Aligned":
        return Aligned(self, *self.encode(texts))


class Aligned:
    """The links of a block of texts."""

    def __init__(self, own: Aligner, a, b):
        (ids_a, self.n_a), (ids_b, self.n_b) = a, b
        ends_a, ends_b = np.cumsum(own.a.sizes[ids_a]), np.cumsum(own.b.sizes[ids_b])
        size = int(ends_a[-1]) + 1 if len(ends_a) else 1
        cut_a, cut_b = np.zeros(size, bool), np.zeros(size, bool)
        cut_a[ends_a], cut_b[ends_b] = True, True
        last_a, last_b = cut_b[ends_a], cut_a[ends_b]       # the tokens that end a group
        self.link_a, self.link_b = ids_a[last_a], ids_b[last_b]
        self.regular = own.same[self.link_a] == self.link_b
        before = np.concatenate(([0], np.cumsum(last_a)))
        first = np.concatenate(([0], np.cumsum(self.n_a)))
        self.first = before[first]          # each text's first link
        self.own, self.last_a, self.last_b, self.ids_a, self.ids_b = own, last_a, last_b, ids_a, ids_b

    def texts_of_links(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.n_a)), np.diff(self.first))

    def groups(self) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
        own, n = self.own, len(self.ids_a) + len(self.ids_b)
        group_a = np.cumsum(self.last_a) - self.last_a
        group_b = np.cumsum(self.last_b) - self.last_b
        # Tokens in the order written: a group's tokens of one side, then of the other.
        sizes_a, sizes_b = (np.bincount(g, minlength=len(self.link_a)) for g in (group_a, group_b))
        at_a = np.arange(len(group_a)) + (np.cumsum(sizes_b) - sizes_b)[group_a]
        at_b = np.arange(len(group_b)) + np.cumsum(sizes_a)[group_b]
        ids, mark = np.zeros(n, np.int64), np.full(n, ord(","), np.uint8)
        ids[at_a], ids[at_b] = self.ids_a, self.ids_b
        mark[at_a[self.last_a]], mark[at_b[self.last_b]] = ord("|"), ord(";")
        sizes = own.digit_sizes[ids]
        text, ends = own.digits[ranges(own.digit_begins[ids], sizes)], np.cumsum(sizes)
        text[ends - 1] = mark
        data, ends = text.tobytes(), np.concatenate(([0], ends))
        bounds = ends[np.concatenate(([0], np.cumsum(self.n_a + self.n_b)))].tolist()
        return [hashlib.sha256(data[x:y - 1]).hexdigest() if y > x else "" for x, y in zip(bounds, bounds[1:])]


def _lists(owner: np.ndarray, values: list[np.ndarray], n: int) -> list[pa.Array]:
    """Values of ``n`` texts, in text order, as list columns."""
    ends = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=n)))).astype(np.int32)
    return [pa.ListArray.from_arrays(pa.array(ends), pa.array(v)) for v in values]


def _tallied(owner: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Equal (owner, a, b) reduced to one, in order of owner, with their number."""
    code = (owner.astype(np.int64) << 40) | (a.astype(np.int64) << 20) | b
    found, times = np.unique(code, return_counts=True)
    mask = (1 << 20) - 1
    return found >> 40, (found >> 20 & mask).astype(np.int32), (found & mask).astype(np.int32), times.astype(np.int32)


def align_tokens(docs: DataFrame, byte_bpe: str, piece_bpe: bytes, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Align both tokenizers' tokens of a space and the text.

    ``byte_bpe`` is the JSON of a byte-level BPE, ``piece_bpe`` a SentencePiece
    BPE model; both may have up to a million ids. Special tokens' strings are plain
    text. Returns one row per input row: the id; ``n_a`` and ``n_b``, the
    tokens of each side; ``n_groups`` and ``n_links``; ``n_best``, the links
    whose ids are linked as often in the corpus as the second id ever is;
    ``count_sum``, how often the linked ids are linked in the corpus, summed
    over the links; and ``groups_sha256``, a digest of the groups.

    Null and empty texts, and texts that a tokenizer changes, have no tokens:
    zeros and an empty digest. Repeated rows and ids count as rows of their own.
    """
    spark = docs.sparkSession
    ensure_shipped(spark)
    shared = spark.sparkContext.broadcast((byte_bpe, piece_bpe))

    def compute(texts):
        parts = [aligned(texts.slice(start, stop - start)) for start, stop in blocks(texts, BLOCK_BYTES)]
        return [pa.concat_arrays(column) for column in zip(*parts)]

    def aligned(texts):
        found = kept_in_worker(shared.value, Aligner).align(texts.to_pylist())
        n, owner, regular = len(texts), found.texts_of_links(), found.regular
        text, a, _, times = _tallied(owner[regular], found.link_a[regular], found.link_b[regular])
        other, left, right, often = _tallied(owner[~regular], found.link_a[~regular], found.link_b[~regular])
        return [pa.array(found.n_a), pa.array(found.n_b), pa.array(np.diff(found.first)), pa.array(found.groups()),
                *_lists(text, [a, times], n), *_lists(other, [left, right, often], n)]

    long, ints = T.LongType(), T.ArrayType(T.IntegerType())
    narrow = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).alias("text"))
    rows = checkpointed(map_texts(narrow, "text", [
        T.StructField("n_a", long), T.StructField("n_b", long), T.StructField("n_links", long),
        T.StructField("groups_sha256", T.StringType()), T.StructField("same", ints), T.StructField("times", ints),
        T.StructField("a", ints), T.StructField("b", ints), T.StructField("often", ints)], compute, keep=["id"])
        .withColumn("row", F.monotonically_increasing_id()))

    maps = Aligner((byte_bpe, piece_bpe))
    regular = _regular_counts(rows, len(maps.same))
    links = rows.select("row", F.explode(F.arrays_zip("a", "b", "often")).alias("x")).select(
        "row", F.shiftleft(F.col("x.a").cast("bigint"), 20).bitwiseOR(F.col("x.b")).alias("pair"), "x.often")
    pairs = checkpointed(links.groupBy("pair").agg(F.sum("often").alias("n")))
    # No longer than the second vocabulary.
    best = np.zeros(len(maps.b.sizes), np.int64)
    known = maps.same >= 0
    np.maximum.at(best, maps.same[known], regular[known])
    top = pairs.groupBy(F.col("pair").bitwiseAND((1 << 20) - 1).alias("b")).agg(F.max("n").alias("n")).toArrow()
    np.maximum.at(best, top.column("b").to_numpy(), top.column("n").to_numpy())
    vectors = spark.sparkContext.broadcast((regular, regular == np.where(known, best[maps.same], -1)))
    highest = spark.createDataFrame(list(enumerate(best.tolist())), "b int, best bigint")
    ranked = checkpointed(pairs.withColumn("b", F.col("pair").bitwiseAND((1 << 20) - 1).cast("int"))
                          .join(F.broadcast(highest), "b")
                          .select("pair", "n", (F.col("n") == F.col("best")).cast("int").alias("top")))
    sums = links.join(ranked, "pair").groupBy("row").agg(
        F.sum(F.col("often") * F.col("n")).alias("n"), F.sum(F.col("often") * F.col("top")).alias("top"))

    def add_regular(batches):
        counts, is_best = vectors.value
        for batch in batches:
            same, times = (batch.column(batch.schema.get_field_index(c)) for c in ("same", "times"))
            ends = np.concatenate(([0], np.cumsum(same.value_lengths().to_numpy())))
            ids, often = same.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
            total = [np.concatenate(([0], np.cumsum(often * x[ids]))) for x in (counts, is_best)]
            kept = [c for c, name in zip(batch.columns, batch.schema.names) if name not in ("same", "times")]
            yield pa.RecordBatch.from_arrays(
                [*kept, *(pa.array(t[ends[1:]] - t[ends[:-1]]) for t in total)], names=schema.names)

    narrow = rows.select("id", "row", "n_a", "n_b", "n_links", "groups_sha256", "same", "times")
    schema = T.StructType([*narrow.schema.fields[:6], T.StructField("own n", long), T.StructField("own top", long)])
    none = F.lit(0).cast("bigint")
    return narrow.mapInArrow(add_regular, schema).join(sums, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links",
        (F.col("own top") + F.coalesce("top", none)).alias("n_best"),
        (F.col("own n") + F.coalesce("n", none)).alias("count_sum"), "groups_sha256")


def _regular_counts(rows: DataFrame, size: int) -> np.ndarray:
    """How often each id of the first vocabulary is linked to the id with the same bytes.

    Every task adds up one vector as long as the vocabulary.
    """
    def count(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), batch.column(1).flatten().to_numpy(),
                                 minlength=size).astype(np.int64)
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], names=["id", "n"])

    found = (rows.select("same", "times").mapInArrow(count, "id bigint, n bigint")
             .groupBy("id").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(size, np.int64)
    out[found.column("id").to_numpy()] = found.column("n").to_numpy()
    return out
