"""Label profiles over the stored prepared feature rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cataloglab.operators import profiling as ops
from cataloglab.sources.tables import prepared_rows


def describe_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.describe(prepared_rows(spark, data_dir), "movie_age")


def describe_target_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.describe(prepared_rows(spark, data_dir), "movie_age", approx=True)


def describe_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.describe_positive(prepared_rows(spark, data_dir))


def zero_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.zero_share(prepared_rows(spark, data_dir))


def distinct_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_preview(prepared_rows(spark, data_dir))


def positive_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.positive_sample(prepared_rows(spark, data_dir))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.histogram(prepared_rows(spark, data_dir))


def histogram_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.histogram(prepared_rows(spark, data_dir), positive_only=True)


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.density_curve(prepared_rows(spark, data_dir))
