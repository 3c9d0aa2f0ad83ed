"""BPE encoding through tables of distinct words, and decoding through pieces.

Texts are split into words that BPE never merges across. Each distinct word is
encoded once by the tokenizer and kept in a table; the ids of a text are then
joined back by position, from the table's flat id array. Decoding joins each
id to its piece of bytes.

Every worker process holds a table of the words it has met, of bounded size,
so encoding needs no shuffle: a table of all words of a large corpus would
move more data than the texts themselves.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from cataloglab.llm.text_blocks import kept_in_worker, map_texts, quoted
from cataloglab.session import ensure_shipped

TABLE_WORDS = 300_000

# Unicode's White_Space characters: words start where white space follows a word.
SPACES = ("\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
          "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
_WORDS = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")


# Byte-level BPE writes printable Latin-1 bytes as themselves and the others as
# the characters from U+0100 on, in byte order.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARS = {b: chr(0x100 + i) for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def split_words(text: str) -> list[str]:
    """Words of a text as table keys.

    A key is the word without its leading space, or, for a word that does not
    start with exactly one space, the word followed by a space.
    """
    if not any(c + " " in text for c in SPACES):
        keys = text.split(" ")
        keys[0] += " "
        return keys
    return [w + " " for w in _WORDS.findall(text)]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices starts[0], starts[0]+1, ... (lengths[0] of them), starts[1], ..."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


class WordTable:
    """Distinct words and their ids, for one tokenizer."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def _ids(self, keys: list[str]) -> list[list[int]]:
        """Each word's ids. A word of letters, or of letters and one mark, goes
        straight to the BPE model; the tokenizer splits all others first."""
        tokenize, found, rest = self.tokenizer.model.tokenize, [], []
        for key in keys:
            if key.isalpha():
                parts = (" " + key,)
            elif key[-1:] in (".", ",", ";", ":", "!", "?") and key[:-1].isalpha():
                parts = (" " + key[:-1], key[-1])
            else:
                rest.append(len(found))
                found.append(None)
                continue
            found.append([t.id for p in parts for t in tokenize(p.encode().decode("latin-1").translate(BYTE_CHARS))])
        words = [keys[i][:-1] if keys[i].endswith(" ") else " " + keys[i] for i in rest]
        for i, e in zip(rest, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            found[i] = e.ids
        return found

    def _learn(self, keys: list[str]) -> None:
        found = self._ids(keys)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.int32, int(lengths.sum()))
        self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(lengths) - lengths))
        self.lengths = np.concatenate((self.lengths, lengths))
        self.ids = np.concatenate((self.ids, flat))
        self.rows.update(zip(keys, range(len(self.rows), len(self.rows) + len(keys))))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and each text's number of ids."""
        if len(self.rows) > TABLE_WORDS:
            self.clear()
        split = [split_words(t or "") for t in texts]
        new = set(chain.from_iterable(split)).difference(self.rows)
        if new:
            self._learn(list(new))
        row = self.rows.__getitem__
        words = np.fromiter(map(len, split), np.int64, len(split))
        at = np.fromiter(map(row, chain.from_iterable(split)), np.int64, int(words.sum()))
        lengths = self.lengths[at]
        total = np.concatenate(([0], np.cumsum(lengths)))
        ends = np.cumsum(words)
        return self.ids[ranges(self.starts[at], lengths)], total[ends] - total[ends - words]


def word_table(tokenizer_json: str) -> WordTable:
    """This worker process's table; it lasts from task to task."""
    return kept_in_worker(tokenizer_json, WordTable)


@lru_cache(maxsize=1)
def pieces(tokenizer_json: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of every id's piece, one after the other, with starts and lengths."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    byte = {BYTE_CHARS.get(b, chr(b)): b for b in range(256)}
    added = {i: t.content for i, t in tokenizer.get_added_tokens_decoder().items()}
    size = max([*tokenizer.get_vocab().values(), *added]) + 1
    found = [added[i].encode() if i in added else
             bytes(byte[c] for c in tokenizer.id_to_token(i) or "") for i in range(size)]
    lengths = np.array([len(f) for f in found], np.int64)
    return np.frombuffer(b"".join(found), np.uint8), np.cumsum(lengths) - lengths, lengths


def join_pieces(ids: np.ndarray, counts: np.ndarray, tokenizer_json: str) -> pa.Array:
    """Texts from their ids; bytes that are no valid UTF-8 become U+FFFD."""
    data, starts, lengths = pieces(tokenizer_json)
    sizes = lengths[ids]
    text = data[ranges(starts[ids], sizes)].tobytes()
    ends = np.concatenate(([0], np.cumsum(sizes)))[np.concatenate(([0], np.cumsum(counts)))].tolist()
    return pa.array([text[a:b].decode(errors="replace") for a, b in zip(ends, ends[1:])], pa.string())


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, tokenizer_json: str, text_col: str = "text",
                 ids_col: str = "ids", keep: list[str] | None = None,
                 packed: bool = False) -> DataFrame:
    """Add each whole text's token ids as an array column ``ids_col``, or,
    ``packed``, as one binary of little-endian unsigned 32-bit integers.

    The ids equal the tokenizer's own for the whole text, without special
    tokens added, truncation or padding; a special token's string in a text
    becomes that token. Null and empty texts have no ids. An input column
    named ``ids_col`` is replaced. The tokenizer must be byte-level BPE
    without a prefix space.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def compute(texts):
        ids, counts = word_table(shared.value).encode(texts.to_pylist())
        ends = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
        if packed:
            return [pa.Array.from_buffers(pa.binary(), len(counts), [
                None, pa.py_buffer(ends * np.int32(4)), pa.py_buffer(ids.astype("<u4"))])]
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))]

    kind = T.BinaryType() if packed else T.ArrayType(T.IntegerType())
    return map_texts(docs, text_col, [T.StructField(ids_col, kind)], compute, keep)


def decode_ids(rows: DataFrame, tokenizer_json: str, ids_col: str = "ids",
               text_col: str = "decoded") -> DataFrame:
    """Add the text of each row's ids, an array or packed, as ``text_col``,
    replacing a column of that name.

    Null ids give a null text. Special tokens are written out as their strings.
    """
    shared = rows.sparkSession.sparkContext.broadcast(tokenizer_json)
    ensure_shipped(rows.sparkSession)
    kept = [c for c in rows.columns if c.lower() != text_col.lower()]
    source = rows.select(*[quoted(c) for c in kept])
    schema = T.StructType([*source.schema.fields, T.StructField(text_col, T.StringType())])
    place = [c.lower() for c in kept].index(ids_col.lower())

    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                lists = part.column(place)
                if pa.types.is_binary(lists.type):
                    ids = np.frombuffer(b"".join(lists.fill_null(b"").to_pylist()), "<u4")
                    counts = pc.fill_null(pc.binary_length(lists), 0).to_numpy(zero_copy_only=False) // 4
                else:
                    ids = lists.flatten().to_numpy()
                    counts = pc.fill_null(lists.value_lengths(), 0).to_numpy(zero_copy_only=False)
                texts = join_pieces(ids, counts, shared.value)
                if lists.null_count:
                    texts = pa.array([t if ok else None for t, ok in
                                      zip(texts.to_pylist(), lists.is_valid().to_pylist())], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=schema.names)

    return source.mapInArrow(run, schema)
