import os

import numpy as np
from tokenizers import Tokenizer

from cataloglab.llm.token_files import Shard, compress, read_token_files, write_token_files
from cataloglab.llm.word_bpe import read_tokenizer
from tests.llm.texts import SCHEMA, documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def shard(ids):
    first, rules, lengths, sequence = compress(ids)
    return Shard(first, *(a.astype("<u4").tobytes() for a in (rules, lengths, sequence)))


def test_grammar_round_trip_and_random_access():
    rng = np.random.default_rng(2)
    phrase = rng.integers(0, 900, 50)
    for ids in (np.zeros(0, int), np.array([7]), np.full(5000, 3), rng.integers(0, 50000, 3000),
                np.concatenate([np.concatenate((phrase, rng.integers(0, 9, 7))) for _ in range(300)])):
        stored = shard(ids)
        assert len(stored) == len(ids) and (stored.read(0, len(ids)) == ids).all()
        for start in range(0, len(ids), max(1, len(ids) // 40)):
            assert (stored.read(start, min(start + 33, len(ids))) == ids[start:start + 33]).all()
    assert len(stored.sequence) < len(ids) / 10


def test_files_hold_all_documents_in_order_of_id(spark, scratch):
    rows = documents() + [(None, "no id", None, None, None), (3, "again", None, None, None)]
    tokenizer = Tokenizer.from_file(PATH)
    write_token_files(spark.createDataFrame(rows, SCHEMA), read_tokenizer(PATH), f"{scratch}/t", 2, shard_ids=2000)
    start = 0
    found = sorted(read_token_files(spark, f"{scratch}/t").collect(), key=lambda r: r["start"])
    assert len(found) == len(rows)
    for row, (doc_id, text, *_) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)


def test_empty_table(spark, scratch):
    write_token_files(spark.createDataFrame([], SCHEMA), read_tokenizer(PATH), f"{scratch}/t", 2)
    assert read_token_files(spark, f"{scratch}/t").collect() == []
