"""From raw documents to token ids, one stage after the other.

Each stage takes the documents its predecessor kept and returns those that
stay, changed where the stage says so; the last returns their token ids. The
result of every stage is written as Parquet in the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloglab.llm import decontamination, language_id, line_templates, simhash_dedup, word_bpe
from cataloglab.llm.queries import tokenizer_json
from cataloglab.llm.text_blocks import with_own_names
from cataloglab.session import checkpointed
from cataloglab.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, such as those without a letter.

    Without any labelled text there is no language to tell apart; then every
    document with a letter stays.
    """
    model = checkpointed(language_id.learn(docs))
    if model.isEmpty():
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return with_own_names(docs, lambda d: language_id.identify(d, model, "in text"),
                          f"lang_pred <> '{language_id.UNKNOWN}'")


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that recur across documents, and documents with nothing left."""
    return with_own_names(
        docs, lambda d: line_templates.drop_recurring_lines(d, "in doc_id", "in text"),
        "n_dropped = 0 or trim(`in text`) <> ''").withColumn("n_chars", F.length("text").cast("bigint"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return simhash_dedup.keep_one_copy(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return with_own_names(docs, lambda d: decontamination.find_contamination(d, benchmark, "in text"),
                          "not contaminated")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document that is left."""
    ids = word_bpe.encode_texts(docs, tokenizer_json(), keep=["doc_id", "lang", "source"])
    return ids.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_recurring_lines),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, sf_dir))
    return docs
