import corpus_pipeline
from tests.llm.texts import SCHEMA


def test_documents_without_any_language_label_stay(spark):
    texts = ["the river", "日本", "42 !?", "", None]
    docs = spark.createDataFrame([(i, t, None, "made up", None) for i, t in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == [(0, "the river"), (1, "日本")]
