"""Jobs that keep the loaded catalog: rebuild it from the title and episode
files, and add what a new listing brings."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cataloglab.operators.listing import sort_lines
from cataloglab.operators.loading import episode_refusals, movie_refusals, new_rows
from cataloglab.operators.series import merge_series, one_character_apart
from cataloglab.session import checkpointed, output_dir, setting
from cataloglab.sources import catalog
from cataloglab.sources.tables import episodes_raw, listing_lines, movies_raw


def _write_sorted_out(marked: DataFrame, root: str, name: str) -> tuple[str, DataFrame]:
    """Write valid and refused rows in one pass; returns the folder of the
    valid ones and the refused rows with their rules."""
    spark, folder = marked.sparkSession, f"{name}-{uuid.uuid4().hex}"
    target = os.path.join(root, folder)
    valid, refused = "refused=false", "refused=true"
    # Written first, so that both folders exist even when one has no row.
    for part in (valid, refused):
        marked.limit(0).write.parquet(os.path.join(target, part))
    # Each task keeps a file open for either kind. Otherwise it would sort all its
    # rows by kind first, and hold them in memory for that.
    with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "2"):
        marked.withColumn("refused", F.col("rule").isNotNull()).write.mode("append").partitionBy(
            "refused").parquet(target)
    found = spark.read.schema(marked.schema).parquet(os.path.join(target, refused))
    return os.path.join(folder, valid), found


def rebuild_catalog(spark: SparkSession, movies: DataFrame, episodes: DataFrame, root: str) -> DataFrame:
    """Replace both catalog tables under ``root`` with the valid rows given.

    Refused rows are kept aside whole, beside the valid ones; the table
    ``quarantine`` of (table_name, ord, rule) is returned. Titles are written
    first, and an episode whose title is refused is refused too. Both tables
    are published at the end, so a failed run leaves the earlier ones.
    """
    movie_rows, refused_movies = _write_sorted_out(movie_refusals(movies), root, "movies")
    loaded = spark.read.schema(catalog.CATALOG_TABLES["movies"]).parquet(os.path.join(root, movie_rows))
    episode_rows, refused_episodes = _write_sorted_out(episode_refusals(episodes, loaded), root, "episodes")
    target = os.path.join(root, f"quarantine-{uuid.uuid4().hex}")
    refused_movies.select(F.lit("movies").alias("table_name"), "ord", "rule").unionByName(
        refused_episodes.select(F.lit("episodes").alias("table_name"), "ord", "rule")).write.parquet(target)
    catalog.publish(spark, root, [movie_rows], [episode_rows])
    return spark.read.parquet(target)


def catalog_rebuild(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return rebuild_catalog(spark, movies_raw(spark, data_dir), episodes_raw(spark, data_dir),
                           out_dir or output_dir(spark, data_dir, "catalog"))


def refresh_catalog(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Append the series and episodes of new listing lines that the catalog
    under ``root`` lacks; returns the appended episodes. Rows loaded already
    are not touched, and a second run on the same lines appends nothing."""
    movies, episodes = (catalog.scan_table(spark, root, name) for name in ("movies", "episodes"))
    added = [checkpointed(rows) for rows in new_rows(checkpointed(sort_lines(lines)), movies, episodes)]
    if not all(rows.isEmpty() for rows in added):
        catalog.append_rows(spark, root, *added)
    return added[1].drop("ord")


def catalog_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the catalog, then refresh it from the listing."""
    root = out_dir or output_dir(spark, data_dir, "catalog_refresh")
    rebuild_catalog(spark, movies_raw(spark, data_dir), episodes_raw(spark, data_dir), root)
    return refresh_catalog(spark, listing_lines(spark, data_dir), root)


def consolidate_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Merge the titles under ``root`` that are the same series and give their
    episodes to the one kept; a second run changes nothing.

    Both tables are published at the end, so a failed run leaves the earlier
    ones. One row per kept title, with its plain form, the titles merged into
    it and its episodes.
    """
    movies, episodes = merge_series(*(catalog.scan_table(spark, root, name) for name in ("movies", "episodes")))
    movies = checkpointed(movies)
    folders = [catalog.write_rows(movies, root, "movies")], [catalog.write_rows(episodes, root, "episodes")]
    catalog.publish(spark, root, *folders)
    counts = catalog.scan_table(spark, root, "episodes", ["movie_id"]).dropna().groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("episode_count"))
    return movies.join(counts, "movie_id", "left").select(
        "movie_id", "title", "release_year", "additional_info", "merged_movies",
        F.coalesce("episode_count", F.lit(0)).alias("episode_count"), "plain")


def catalog_consolidation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the catalog, then merge its series."""
    root = out_dir or output_dir(spark, data_dir, "catalog_consolidation")
    rebuild_catalog(spark, movies_raw(spark, data_dir), episodes_raw(spark, data_dir), root)
    return consolidate_catalog(spark, root).drop("plain")


def similar_series(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pairs of series of one year, after merging, whose titles differ by one character."""
    root = out_dir or output_dir(spark, data_dir, "similar_series")
    rebuild_catalog(spark, movies_raw(spark, data_dir), episodes_raw(spark, data_dir), root)
    series = checkpointed(consolidate_catalog(spark, root))
    one = series.select("movie_id", "title", "release_year", "episode_count")
    other = series.select(F.col("movie_id").alias("similar_id"), F.col("title").alias("similar_title"),
                          F.col("episode_count").alias("similar_episode_count"))
    return one_character_apart(series).join(one, "movie_id").join(other, "similar_id").select(
        "movie_id", "similar_id", "title", "similar_title", "release_year", "episode_count", "similar_episode_count")
