"""Jobs that write: CSV round trips, the all-or-nothing load, listing
tables, the report suite and feature preparation."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from cataloglab.operators import listing
from cataloglab.plans import ingest, suites
from cataloglab.plans.exports import csv_export, run_sql
from cataloglab.sources import catalog
from cataloglab.sources.csv_files import read_csv, write_csv
from cataloglab.sources.tables import EPISODES_RAW, MOVIES_RAW, episodes_raw, movies_raw
from tests.conftest import data_root

# Made-up rows with the text shapes a CSV round trip tends to damage.
ODD_EPISODES = [
    (1, 1, 1, "  padded  ", "1.10", 2001),
    (2, 2, 1, 'say "hi", twice', "S01E02", None),
    (3, 3, None, "NA", "NA", 1999),
    (4, 4, 2, "Noël — 夜の海", "", 2010),
    (5, 5, 2, None, None, None),
    (6, 6, 3, "line\nbreak", "2.3", 2012),
    (7, 7, 3, "", "1.0", 2013),
]


def test_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(ODD_EPISODES, EPISODES_RAW)
    target = os.path.join(scratch, "episodes")
    write_csv(df, target)
    write_csv(df, target)
    back = {r.ord: r for r in read_csv(spark, target, EPISODES_RAW).collect()}
    assert len(back) == len(ODD_EPISODES)
    for row in ODD_EPISODES:
        got = back[row[0]]
        for value, name in zip(row, EPISODES_RAW.names):
            if value == "":
                assert got[name] in ("", None)
            else:
                assert got[name] == value, name


def test_csv_export_job(spark, scratch):
    data_dir = os.path.join(data_root(), "odd")
    back = csv_export(spark, data_dir, out_dir=scratch)
    source = episodes_raw(spark, data_dir)
    assert back.count() == source.count()
    norm = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string"
            else F.col(c) for c, t in source.dtypes]
    assert back.select(norm).exceptAll(source.select(norm)).count() == 0


def test_import_refuses_and_keeps_old_tables(spark, scratch):
    clean_movies = spark.createDataFrame([(1, 1, "A", 2000, "2000"), (2, 2, "B", 2001, "2001")],
                                         MOVIES_RAW)
    clean_eps = spark.createDataFrame([(1, 10, 1, "Pilot", "1.1", 2000),
                                       (2, 11, None, "Loose", "1.2", 2001)], EPISODES_RAW)
    ok = {r.table_name: r for r in ingest.import_tables(spark, clean_movies, clean_eps,
                                                        scratch).collect()}
    assert ok["movies"].loaded and ok["episodes"].loaded
    assert catalog.scan_table(spark, scratch, "movies").count() == 2
    dup_movies = clean_movies.unionByName(
        spark.createDataFrame([(3, 1, "A copy", 1900, "")], MOVIES_RAW))
    bad = {r.table_name: r for r in ingest.import_tables(spark, dup_movies, clean_eps,
                                                         scratch).collect()}
    assert not bad["movies"].loaded and not bad["episodes"].loaded
    assert bad["movies"].duplicate_rows == 2 and bad["episodes"].violations == 0
    assert catalog.scan_table(spark, scratch, "movies").count() == 2
    rerun = ingest.import_tables(spark, clean_movies, clean_eps, scratch).collect()
    assert all(r.loaded for r in rerun)
    assert catalog.scan_table(spark, scratch, "episodes").count() == 2


def test_catalog_import_on_dirty_tables(spark, scratch):
    out = {r.table_name: r for r in ingest.catalog_import(
        spark, os.path.join(data_root(), "odd"), out_dir=scratch).collect()}
    assert not out["movies"].loaded
    assert os.listdir(scratch) == []


def test_listing_to_tables_rerun(spark, scratch):
    data_dir = os.path.join(data_root(), "sf0.001")
    first = dict(ingest.listing_to_tables(spark, data_dir, out_dir=scratch).collect())
    second = dict(ingest.listing_to_tables(spark, data_dir, out_dir=scratch).collect())
    assert first == second
    assert first["episodes"] <= first["movies"]
    movies = spark.read.parquet(os.path.join(scratch, "movies"))
    assert movies.count() == first["movies"]
    assert movies.select("movie_id").distinct().count() == first["movies"]
    csv = read_csv(spark, os.path.join(scratch, "csv", "episodes"),
                   "episode_id bigint, movie_id bigint, episode_title string, "
                   "episode_number string, release_year int")
    parquet = spark.read.parquet(os.path.join(scratch, "episodes"))
    assert csv.exceptAll(parquet).count() == 0 and parquet.exceptAll(csv).count() == 0


def test_report_suite(spark, scratch):
    data_dir = os.path.join(data_root(), "odd")
    manifest = dict(suites.report_suite(spark, data_dir, out_dir=scratch).collect())
    assert set(manifest) == set(suites.REPORT_NAMES)
    assert manifest["total_movies"] == 1 and manifest["top_movies_with_most_episodes"] <= 10
    back = read_csv(spark, os.path.join(scratch, "movies_by_release_year"),
                    "release_year int, movie_count bigint")
    assert back.count() == manifest["movies_by_release_year"]
    empty = spark.createDataFrame([], EPISODES_RAW)
    movies = movies_raw(spark, data_dir)
    partial = dict(suites.run_reports(spark, movies, empty, os.path.join(scratch, "b")).collect())
    assert "top_movies_with_most_episodes" not in partial and "total_episodes" in partial
    # An export that has become empty holds no old figures.
    suites.run_reports(spark, movies, empty, scratch)
    top = read_csv(spark, os.path.join(scratch, "top_movies_with_most_episodes"), "title string, episode_count bigint")
    assert top.count() == 0


def test_feature_preparation(spark, scratch):
    data_dir = os.path.join(data_root(), "odd")
    stages = dict(suites.feature_preparation(spark, data_dir, out_dir=scratch).collect())
    assert stages["features"] == stages["episodes_clean"]
    assert stages["movies_clean"] <= stages["movies_in"]
    table = suites.read_feature_csv(spark, scratch)
    assert table.count() == stages["features"]
    numbers = {r.episode_number for r in table.select("episode_number").collect()}
    assert any(n and n.endswith("0") and "." in n for n in numbers)


def test_sql_with_parameters(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    out = run_sql(spark, movies_raw(spark, data_dir), episodes_raw(spark, data_dir),
                  "SELECT count(*) AS n FROM episodes WHERE release_year >= :y", {"y": 2000})
    want = episodes_raw(spark, data_dir).where("release_year >= 2000").count()
    assert out.first().n == want


def test_series_episodes_use_tail_year(spark):
    from tests.test_fixtures import listing_frame
    classified = listing.classify_lines(listing_frame(spark, "utf-8"))
    series = listing.movies_build_series_link(classified)
    got = {(r.title, r.release_year, r.episode_count) for r in series.collect()}
    assert got == {("Harbor Lights", 2001, 2), ("Café Nord", 1999, 1), ('Say "Hi", Bo', 2012, 0)}
    eps = {r.episode_id: r.release_year
           for r in listing.series_episodes(classified, series).collect()}
    assert eps == {1: 2001, 2: 2003, 3: 1999}


def test_catalog_reset_append_scan(spark, scratch):
    catalog.reset_tables(spark, scratch)
    assert catalog.scan_table(spark, scratch, "movies").count() == 0
    rows = spark.createDataFrame([(1, 1, "A", 2000, "2000")], MOVIES_RAW)
    none = spark.createDataFrame([], EPISODES_RAW)
    catalog.append_rows(spark, scratch, rows, none)
    catalog.append_rows(spark, scratch, rows, none)
    got = catalog.scan_table(spark, scratch, "movies", ["movie_id", "title"])
    assert got.columns == ["movie_id", "title"] and got.count() == 2
    catalog.reset_tables(spark, scratch)
    assert catalog.scan_table(spark, scratch, "movies").count() == 0


def test_reports_skip_failures_when_asked(spark, scratch):
    data_dir = os.path.join(data_root(), "sf0.001")
    movies = movies_raw(spark, data_dir)
    broken = episodes_raw(spark, data_dir).withColumn(
        "movie_id", F.raise_error(F.lit("made-up failure for the test")).cast("bigint"))
    with pytest.raises(Exception):
        suites.run_reports(spark, movies, broken, os.path.join(scratch, "a")).collect()
    kept = dict(suites.run_reports(spark, movies, broken, os.path.join(scratch, "b"),
                                   on_error="skip").collect())
    assert "total_movies" in kept and "episodes_per_movie" not in kept


def test_a_stop_between_the_writes_leaves_the_old_pair(spark, scratch, monkeypatch):
    old = spark.createDataFrame([(1, 1, "A", 2000, "2000")], MOVIES_RAW), spark.createDataFrame(
        [(1, 10, 1, "Pilot", "1.1", 2000)], EPISODES_RAW)
    new = spark.createDataFrame([(1, 2, "B", 2001, "2001")], MOVIES_RAW), spark.createDataFrame(
        [(1, 11, 2, "Start", "1.1", 2001)], EPISODES_RAW)
    ingest.import_tables(spark, *old, scratch)
    write = catalog.write_rows

    def stop_at_episodes(df, root, name):
        if name == "episodes":
            raise KeyboardInterrupt
        return write(df, root, name)

    def loaded():
        return [catalog.scan_table(spark, scratch, name).collect() for name in ("movies", "episodes")]

    with monkeypatch.context() as patch:
        patch.setattr(catalog, "write_rows", stop_at_episodes)
        with pytest.raises(KeyboardInterrupt):
            ingest.import_tables(spark, *new, scratch)
    assert loaded() == [t.collect() for t in old]
    ingest.import_tables(spark, *new, scratch)
    assert loaded() == [t.collect() for t in new]


def test_scoring_rerun_writes_each_row_once(spark, scratch):
    from cataloglab.plans import model
    data_dir = os.path.join(data_root(), "sf0.001")
    first = model.model_scoring_run(spark, data_dir, out_dir=scratch)
    n = first.count()
    again = model.model_scoring_run(spark, data_dir, out_dir=scratch)
    assert again.count() == n == again.select("key").distinct().count()
    assert n == spark.read.parquet(os.path.join(data_dir, "prepared_rows.parquet")).count()


def test_command_line_runs_a_job(spark, scratch, capsys):
    from cataloglab.__main__ import find_job, main
    assert find_job("total_movies") is not None
    out = os.path.join(scratch, "out")
    assert main(["total_movies", os.path.join(data_root(), "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).first().total_movies > 0
