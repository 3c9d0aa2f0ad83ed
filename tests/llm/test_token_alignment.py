import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cataloglab.llm.token_alignment import Aligner, align_tokens
from cataloglab.llm.word_bpe import BYTE_CHARS, read_tokenizer
from tests.llm.texts import SCHEMA, documents

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def models():
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as f:
        return read_tokenizer(os.path.join(FOLDER, "byte_bpe_50k.json")), f.read()


def tokens(models):
    """Each tokenizer as a function from a text to its (id, bytes) pairs."""
    a = Tokenizer.from_str(models[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=models[1])
    byte = {BYTE_CHARS.get(i, chr(i)): i for i in range(256)}

    def first(text):
        return [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]

    def second(text):
        return [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                for i in b.encode(text)]
    return first, second


# Made-up texts: odd white space, control characters and strings of special tokens.
ODD = ["<s> a</s><|endoftext|> b", "  two  spaces ", "\n lead", "\t\ta　b 　c", "a\r\n b\x00c ▁ d", "é é ﬁ",
       "​ zero ­", " ", "   ", "\n", "x" * 3000, "\U0001f600 \U0001f1e9\U0001f1ea don't", "﻿bom �", "a ▁b▁"]


def test_words_encoded_alone_give_the_ids_of_whole_texts(models):
    own, (first, second) = Aligner(models), tokens(models)
    rng = random.Random(5)
    alphabet = [*"aeinst .,-'19", " ", " ", "\n", "\t", "\xa0", "　", "▁", "é", "中", "\U0001f600", "<s>", " the", "ing"]
    for text in ODD + ["".join(rng.choices(alphabet, k=rng.randrange(1, 40))) for _ in range(3000)]:
        (a, _), (b, _) = own.encode([text])
        want_a, want_b = first(text), second(text)
        if {b"".join(t for _, t in w) for w in (want_a, want_b)} != {(" " + text).encode()}:
            want_a = want_b = []
        assert a.tolist() == [i for i, _ in want_a] and b.tolist() == [i for i, _ in want_b], repr(text)


def test_equals_a_plain_walk_over_both_token_lists(spark, models):
    first, second = tokens(models)
    docs = [(i, t, *rest) for i, (_, t, *rest) in enumerate(documents(n=30) + [(0, t, "", "", 0) for t in ODD])]
    found_of, links_of, counts = {}, {}, Counter()
    for i, text, *_ in docs:
        a, b = (first(text), second(text)) if text else ([], [])
        if {b"".join(t for _, t in w) for w in (a, b)} != {(" " + (text or "")).encode()}:
            a = b = []
        ends = [dict(zip(np.cumsum([len(t) for _, t in w]).tolist(), range(1, len(w) + 1))) for w in (a, b)]
        groups, links, x, y = [], [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            p, q = ends[0][end], ends[1][end]
            groups.append(",".join(str(k) for k, _ in a[x:p]) + "|" + ",".join(str(k) for k, _ in b[y:q]))
            links.append((a[p - 1][0], b[q - 1][0]))
            x, y = p, q
        counts.update(links)
        links_of[i] = links
        found_of[i] = (len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    want = {(i, n_a, n_b, n, n, sum(counts[x] == best[x[1]] for x in links_of[i]), sum(counts[x] for x in links_of[i]), sha)
            for i, (n_a, n_b, n, sha) in found_of.items()}
    found = align_tokens(spark.createDataFrame(docs, SCHEMA).repartition(3), *models).collect()
    assert len(found) == len(docs) and {tuple(r) for r in found} == want


def test_empty_table(spark, models):
    assert align_tokens(spark.createDataFrame([], SCHEMA), *models).collect() == []
