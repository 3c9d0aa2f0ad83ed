"""Cleaning jobs over the stored title and episode tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cataloglab.operators import cleaning as ops
from cataloglab.sources.tables import episodes_raw, movies_raw


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.dedupe_keep_first(episodes_raw(spark, data_dir), "episode_id")


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.drop_missing(episodes_raw(spark, data_dir), ["episode_title", "episode_number"])


def _impute_years(spark: SparkSession, data_dir: str, approx: bool) -> DataFrame:
    movies = movies_raw(spark, data_dir).select("ord", "movie_id", "release_year")
    return ops.median_impute(movies, "release_year", approx=approx)


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    return _impute_years(spark, data_dir, approx=False)


def median_impute_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return _impute_years(spark, data_dir, approx=True)


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.clean_movies(movies_raw(spark, data_dir))


def clean_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.clean_episodes(episodes_raw(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cleaning_audit(movies_raw(spark, data_dir), episodes_raw(spark, data_dir))
