"""Validation jobs over the stored title and episode tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cataloglab.operators import quality as ops
from cataloglab.sources.tables import episodes_raw, movies_raw


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.duplicate_rows(movies_raw(spark, data_dir), episodes_raw(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.constraint_violations(movies_raw(spark, data_dir),
                                     episodes_raw(spark, data_dir))


def orphan_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.orphan_episodes(episodes_raw(spark, data_dir), movies_raw(spark, data_dir))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.table_preview(movies_raw(spark, data_dir))


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.load_report(movies_raw(spark, data_dir), episodes_raw(spark, data_dir))
