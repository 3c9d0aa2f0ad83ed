"""Listing parse jobs over the stored listing lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cataloglab.operators import listing as ops
from cataloglab.operators import series
from cataloglab.session import checkpointed
from cataloglab.sources import listing as src
from cataloglab.sources.tables import listing_lines


def _sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sort_lines(listing_lines(spark, data_dir))


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.classify_lines(listing_lines(spark, data_dir))


def encoding_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.encoding_profile(listing_lines(spark, data_dir))


def text_scan_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.decode_lines(listing_lines(spark, data_dir))


def line_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.filter_lines(src.decode_lines(listing_lines(spark, data_dir)))


def title_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.title_extract(_sorted(spark, data_dir))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rejected_lines(_sorted(spark, data_dir))


def dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.dense_ids(_classified(spark, data_dir))


def movies_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.movies_build(_classified(spark, data_dir))


def episodes_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.episodes_build(_classified(spark, data_dir))


def parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_audit(_sorted(spark, data_dir))


def movie_age_tail_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.movie_age_tail_year(_classified(spark, data_dir))


def movies_build_series_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series are numbered among themselves, so their lines need no ids."""
    return ops.movies_build_series_link(checkpointed(_sorted(spark, data_dir)))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.late_arrivals(listing_lines(spark, data_dir))


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.series_profile(checkpointed(_sorted(spark, data_dir)))


def missing_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = checkpointed(_sorted(spark, data_dir))
    return series.missing_episodes(lines, ops.movies_build_series_link(lines))
