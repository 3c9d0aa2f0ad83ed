"""Multi-step jobs: the report suite and feature preparation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cataloglab.operators import features, reports
from cataloglab.operators.cleaning import clean_episodes, clean_movies
from cataloglab.session import checkpointed, output_dir, run_concurrently
from cataloglab.sources.csv_files import csv_exists, read_csv, write_csv
from cataloglab.sources.tables import PREPARED_ROWS, episodes_raw, movies_raw

REPORT_NAMES = ("total_movies", "total_episodes", "episodes_per_movie",
                "movies_by_release_year", "episodes_by_release_year",
                "top_movies_with_most_episodes", "average_episodes_per_movie")


def catalog_reports(movies: DataFrame, episodes: DataFrame,
                    stage_counts: bool = True) -> dict[str, DataFrame]:
    """The seven reports, sharing one per-movie episode count, stored once
    when ``stage_counts``."""
    counts = reports.episode_counts(episodes)
    if stage_counts:
        counts = checkpointed(counts)
    return {
        "total_movies": reports.total_movies(movies),
        "total_episodes": reports.total_episodes(episodes),
        "episodes_per_movie": reports.episodes_per_movie(movies, episodes, counts),
        "movies_by_release_year": reports.movies_by_release_year(movies),
        "episodes_by_release_year": reports.episodes_by_release_year(episodes),
        "top_movies_with_most_episodes":
            reports.top_movies_with_most_episodes(movies, episodes, counts=counts),
        "average_episodes_per_movie":
            reports.average_episodes_per_movie(movies, episodes, counts),
    }


def run_reports(spark: SparkSession, movies: DataFrame, episodes: DataFrame,
                out_dir: str, on_error: str = "raise") -> DataFrame:
    """Write each non-empty report as headered CSV under ``out_dir/<name>``.

    An empty report is left out; where an earlier run exported it, a file with
    the header alone takes its place, so no old figures stay. A failing report
    raises, or with ``on_error='skip'`` is left out while the others still run.
    Returns the manifest (report, n_rows).
    """
    if on_error not in ("raise", "skip"):
        raise ValueError("on_error must be 'raise' or 'skip'")
    try:
        all_reports = catalog_reports(movies, episodes)
    except Exception:
        if on_error == "raise":
            raise
        all_reports = catalog_reports(movies, episodes, stage_counts=False)
    def publish(name: str, df: DataFrame):
        """Count and write one report; None when it is empty or, with
        ``on_error='skip'``, when it fails."""
        # Reports are aggregates, far smaller than their inputs; caching one
        # lets the row count and the write share a single computation.
        df = df.persist()
        try:
            n, target = df.count(), os.path.join(out_dir, name)
            if n or csv_exists(spark, target):
                write_csv(df.coalesce(1) if n == 0 or name != "episodes_per_movie" else df, target)
            return (name, n) if n else None
        except Exception:
            if on_error == "raise":
                raise
            return None
        finally:
            df.unpersist()

    # The reports are independent, so their jobs run side by side.
    results = run_concurrently([lambda n=name, d=df: publish(n, d)
                                for name, df in all_reports.items()])
    manifest = [r for r in results if r is not None]
    return spark.createDataFrame(manifest, "report string, n_rows bigint")


def report_suite(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or output_dir(spark, data_dir, "report_suite")
    return run_reports(spark, movies_raw(spark, data_dir), episodes_raw(spark, data_dir),
                       out_dir)


def prepare_features(spark: SparkSession, movies: DataFrame, episodes: DataFrame,
                     out_dir: str) -> DataFrame:
    """Clean both tables, derive and encode features, and write the
    feature table as headered CSV under ``out_dir/features``.

    The cleaned tables are checkpointed once and every later step reads
    them. Returns (stage, rows): input rows, cleaned rows, negative ages
    counted before clamping, and feature rows written.
    """
    cm, ce = run_concurrently([lambda: checkpointed(clean_movies(movies)),
                               lambda: checkpointed(clean_episodes(episodes))])
    enriched = features.enrich_join(ce, cm)
    target = os.path.join(out_dir, "features")
    table = features.feature_table(enriched)
    negative, _ = run_concurrently([
        lambda: features.negative_age_audit(enriched).first().negative_ages,
        lambda: write_csv(table, target)])
    counts = run_concurrently([movies.count, episodes.count, cm.count, ce.count,
                               read_csv(spark, target, table.schema).count])
    rows = [("movies_in", counts[0]), ("episodes_in", counts[1]),
            ("movies_clean", counts[2]), ("episodes_clean", counts[3]),
            ("negative_ages", negative), ("features", counts[4])]
    return spark.createDataFrame(rows, "stage string, rows bigint")


def feature_preparation(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or output_dir(spark, data_dir, "feature_preparation")
    return prepare_features(spark, movies_raw(spark, data_dir), episodes_raw(spark, data_dir),
                            out_dir)


def read_feature_csv(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_csv(spark, os.path.join(out_dir, "features"), PREPARED_ROWS)

