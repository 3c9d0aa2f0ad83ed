"""Report jobs over the stored title and episode tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cataloglab.operators import reports as ops
from cataloglab.sources.tables import episodes_raw, movies_raw


def total_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.total_movies(movies_raw(spark, data_dir))


def total_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.total_episodes(episodes_raw(spark, data_dir))


def episodes_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.episodes_per_movie(movies_raw(spark, data_dir), episodes_raw(spark, data_dir))


def movies_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.movies_by_release_year(movies_raw(spark, data_dir))


def episodes_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.episodes_by_release_year(episodes_raw(spark, data_dir))


def top_movies_with_most_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_movies_with_most_episodes(movies_raw(spark, data_dir),
                                             episodes_raw(spark, data_dir))


def average_episodes_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.average_episodes_per_movie(movies_raw(spark, data_dir),
                                          episodes_raw(spark, data_dir))
