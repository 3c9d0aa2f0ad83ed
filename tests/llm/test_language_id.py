import random
import tracemalloc

import pyarrow as pa

from cataloglab.llm import language_id, text_blocks

# Invented languages: each builds its words from its own syllables.
SYLLABLES = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["sch", "eu", "ung", "ta"], "cc": ["ção", "nh", "ei", "mi"]}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 5))) for _ in range(n))


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(3)
    rows = [(i, text(rng, lang, rng.randrange(3, 40)), lang)
            for i, lang in enumerate(rng.choices(list(SYLLABLES), k=400))]
    train = spark.createDataFrame(rows[:250] + [(9, None, "aa"), (8, "zz", None)], "doc_id int, text string, lang string")
    model = language_id.learn(train)
    odd = [(1000, None), (1001, ""), (1002, "123 !?"), (1003, "日本"), (1004, text(rng, "cc", 30000))]
    test = spark.createDataFrame([(*r, 0) for r in rows[250:]] + [(*o, None, 0) for o in odd],
                                 "doc_id int, text string, lang string, score int")
    found = {r["doc_id"]: r for r in language_id.identify(test, model).collect()}
    right = sum(found[i]["lang_pred"] == lang for i, _, lang in rows[250:])
    assert right >= 0.97 * len(rows[250:])
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert [found[i]["lang_pred"] for i in (1000, 1001, 1002)] == ["und"] * 3
    assert found[1003]["lang_pred"] in SYLLABLES and abs(found[1003]["score"] - 1 / 3) < 1e-9
    assert found[1004]["lang_pred"] == "cc"


def test_words_are_letters_with_their_marks():
    assert language_id.words_of("½ ² ① Ⅻ 42 _ !?\u0301") == []
    assert language_id.words_of("हिन्दी Cafe\u0301s x²") == ["हिन्दी", "cafe\u0301s", "x"]


def test_backs_off_from_words_to_shorter_grams():
    counts = [("a", 0, "haus", 5), ("b", 0, "casa", 5), ("a", 2, "sc", 3), ("b", 2, "sa", 3), ("b", 1, "s", 9), ("a", 1, "x", 1)]
    model = language_id.Model(pa.table(dict(zip(("lang", "n", "gram", "count"), map(list, zip(*counts))))))
    assert model.predict(["haus"])[0] == ["a"]
    assert model.predict(["isch"])[0] == ["a"]       # the bigram decides, not the letter
    assert model.predict(["s"])[0] == ["b"]


def test_a_model_takes_few_bytes_for_each_gram():
    grams = [f"{i:07d}" for i in range(20_000)]      # made-up words
    counts = pa.table({"lang": ["a"] * len(grams), "n": [0] * len(grams), "gram": grams, "count": [1] * len(grams)})
    tracemalloc.start()
    model = language_id.Model(counts)
    size = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert model.predict(["x"])[0] == ["a"] and size < 40 * len(grams)


def test_a_rare_language_is_learnt_from_all_its_texts(spark):
    common = [(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}", "a") for i in range(600)]
    rows = spark.createDataFrame([*common, *[("same text", "c")] * 500, ("x y z", "b")], "text string, lang string")
    words = language_id.learn(rows, max_texts=60).filter("n = 0").groupBy("lang").sum("count").collect()
    found = {r[0]: r[1] for r in words}
    assert found["b"] == 3 and found["c"] == 2 and 20 < found["a"] < 120


def test_an_empty_model_tells_no_language(spark):
    rows = spark.createDataFrame([("x y z w v", "a")] * 3, "text string, lang string")
    none = language_id.learn(rows.limit(0))
    assert [r["lang_pred"] for r in language_id.identify(rows, none).collect()] == ["und"] * 3


def test_identifying_takes_little_memory_at_a_time(spark, monkeypatch):
    rng = random.Random(5)
    model = spark.createDataFrame([("aa", 0, "ka", 2), ("bb", 0, "eu", 1)], "lang string, n int, gram string, count bigint")
    given = {}

    def keep_step(docs, name, fields, compute, keep=None, block_bytes=text_blocks.BLOCK_BYTES):
        given.update(compute=compute, size=block_bytes)
        return docs

    monkeypatch.setattr(language_id, "map_texts", keep_step)
    language_id.identify(spark.createDataFrame([("ka",)], "text string"), model)
    words = text(rng, "aa", 2000)
    block = pa.array([words] * (given["size"] // len(words)))
    tracemalloc.start()
    langs, _ = given["compute"](block)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert langs.to_pylist() == ["aa"] * len(block)
    assert peak < 40 << 20
