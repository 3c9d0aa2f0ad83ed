"""Fixed schemas and readers for the catalog's stored tables.

Every reader passes an explicit schema, so nothing is inferred and a column
that changes type fails at the scan rather than deep inside a job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LISTING_LINES = T.StructType([
    T.StructField("line_key", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("raw", T.BinaryType()),
    T.StructField("received_at", T.TimestampType()),
])

MOVIES_RAW = T.StructType([
    T.StructField("ord", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("release_year", T.IntegerType()),
    T.StructField("additional_info", T.StringType()),
])

EPISODES_RAW = T.StructType([
    T.StructField("ord", T.LongType()),
    T.StructField("episode_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("episode_title", T.StringType()),
    T.StructField("episode_number", T.StringType()),
    T.StructField("release_year", T.IntegerType()),
])

PREPARED_ROWS = T.StructType([
    T.StructField("episode_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("release_year_episode", T.DoubleType()),
    T.StructField("episode_number", T.StringType()),
    T.StructField("release_year_movie", T.DoubleType()),
    T.StructField("season", T.DoubleType()),
    T.StructField("episode", T.DoubleType()),
    T.StructField("movie_age", T.DoubleType()),
    T.StructField("title_freq_enc", T.DoubleType()),
    T.StructField("episode_title_freq_enc", T.DoubleType()),
])

MODEL_TENSORS = T.StructType([
    T.StructField("tensor_key", T.LongType()),
    T.StructField("model_id", T.LongType()),
    T.StructField("saved_at", T.TimestampType()),
    T.StructField("layer", T.IntegerType()),
    T.StructField("tensor", T.StringType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])

SCHEMAS = {
    "listing_lines": LISTING_LINES,
    "movies_raw": MOVIES_RAW,
    "episodes_raw": EPISODES_RAW,
    "prepared_rows": PREPARED_ROWS,
    "model_tensors": MODEL_TENSORS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the catalog tables with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def listing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_lines")


def movies_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies_raw")


def episodes_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "episodes_raw")


def prepared_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prepared_rows")


def model_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_tensors")
