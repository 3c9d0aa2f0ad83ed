"""The pipeline steps applied to the whole tables of a data folder.

Every function takes ``(spark, data_dir)`` and returns one row per document
(or dialogue part) with compact results: digests stand for texts and id lists.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloglab.llm import (chat_format, decontamination, embedding_dedup, exact_dedup,
                            hard_negatives, language_id, line_templates, lm_scoring,
                            simhash_dedup, substring_dedup, token_alignment, token_files, word_bpe)
from cataloglab.session import job_dir
from cataloglab.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_json() -> str:
    """The tokenizer named by the folder in TOKENIZER_DIR."""
    return word_bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def held_out(folds: int, fold: int):
    """True for the documents that models do not learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from every participant's perspective."""
    return chat_format.rotate_perspectives(_table(spark, data_dir, "conversations"))


def recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that recur across documents."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(docs)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in each document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        "contaminated")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with nearly equal SimHash fingerprints."""
    return simhash_dedup.near_copies(_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal documents and which one of each stays."""
    return exact_dedup.mark_copies(_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of each document's ids and of their decoded text."""
    tokenizer = tokenizer_json()
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = word_bpe.encode_texts(docs, tokenizer, keep=["doc_id"], packed=True)
    return word_bpe.decode_ids(encoded, tokenizer).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of the labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.learn(docs.filter(~held_out(4, 2)))
    found = language_id.identify(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in compressed token files and a checksum of its ids,
    read back from the files."""
    path = job_dir(spark, "token_files", uuid.uuid4().hex)
    token_files.write_token_files(_table(spark, data_dir, "documents"), tokenizer_json(), path, END_OF_DOCUMENT)
    return token_files.read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left in each document without passages of earlier documents."""
    found = substring_dedup.remove_repeats(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learnt from six sevenths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = lm_scoring.train(docs.filter(~held_out(7, 2)))
    found = lm_scoring.score(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known",
                        F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as f:
        piece_bpe = f.read()
    return token_alignment.align_tokens(_table(spark, data_dir, "documents"), tokenizer_json(), piece_bpe)


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between embeddings of one label that point almost the same way."""
    return embedding_dedup.link_vectors(_table(spark, data_dir, "embeddings"))


def hard_negative_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding.

    One label in seven is moved to the next of ten, so that mislabelled
    neighbours, the hardest negatives, occur.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(
        _table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, label=moved)
