import os

from tokenizers import Tokenizer

from cataloglab.llm import word_bpe
from tests.llm.texts import SCHEMA, documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_equals_the_tokenizer_and_round_trips(spark):
    rows = [(d[0], d[1], *d[2:]) for d in documents()]
    rows += [(1000 + i, t, None, None, None) for i, t in enumerate([
        "a\t\t  b", "x <|endoftext|>  y", "!\x1c a", "a\xa0 b", "it's  don't 'll", " lead", "trail  ", "tr  \n ",
        "a\x85b ½", "é　 x  ", "​z   q"])]
    tokenizer = Tokenizer.from_file(PATH)
    text = word_bpe.read_tokenizer(PATH)
    encoded = word_bpe.encode_texts(spark.createDataFrame(rows, SCHEMA), text)
    packed = word_bpe.encode_texts(spark.createDataFrame(rows, SCHEMA), text, packed=True)
    assert ([bytes(r["ids"]) for r in packed.collect()]
            == [b"".join(i.to_bytes(4, "little") for i in r["ids"]) for r in encoded.collect()])
    assert all(r["decoded"] == (r["text"] or "") for r in word_bpe.decode_ids(packed, text).collect())
    for row in word_bpe.decode_ids(encoded, text).collect():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False) == (row["text"] or "")


def test_partial_characters_nulls_and_clashing_names(spark):
    text = word_bpe.read_tokenizer(PATH)
    ids = Tokenizer.from_file(PATH).encode("語", add_special_tokens=False).ids
    frame = spark.createDataFrame([(ids[:1], 1), (None, 2), ([], 3)], "ids array<int>, decoded int")
    assert [r["decoded"] for r in word_bpe.decode_ids(frame, text).collect()] == ["�", None, ""]
    assert word_bpe.encode_texts(spark.createDataFrame([], SCHEMA), text).collect() == []
