"""Feature jobs over the stored title and episode tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cataloglab.operators import features as ops
from cataloglab.operators.cleaning import clean_episodes
from cataloglab.session import checkpointed
from cataloglab.sources.tables import episodes_raw, movies_raw


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned and joined episodes, stored once in the shared folder so the
    jobs built on them read stored rows."""
    return checkpointed(ops.clean_and_join(movies_raw(spark, data_dir),
                                           episodes_raw(spark, data_dir)))


def enrich_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.clean_and_join(movies_raw(spark, data_dir), episodes_raw(spark, data_dir))


def season_episode(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.season_episode(clean_episodes(episodes_raw(spark, data_dir)))


def season_episode_dotted(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.season_episode(clean_episodes(episodes_raw(spark, data_dir)), dotted=True)


def movie_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.movie_age(enrich_join(spark, data_dir))


def negative_age_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.negative_age_audit(enrich_join(spark, data_dir))


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.title_frequencies(_enriched(spark, data_dir))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.scaled_numbers(_enriched(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.feature_table(_enriched(spark, data_dir), stage=False)
