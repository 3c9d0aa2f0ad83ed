"""Rebuilding and refreshing the loaded catalog. All rows are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter

from cataloglab.operators.quality import constraint_violations
from cataloglab.plans import catalog as jobs
from cataloglab.sources import catalog
from cataloglab.sources.tables import (EPISODES_RAW, LISTING_LINES, MOVIES_RAW, episodes_raw, listing_lines,
                                       movies_raw)
from tests.conftest import data_root

MOVIES = [(1, 1, None, 2000, ""), (2, 1, "Late copy", 2000, ""), (3, 2, "Kept", 2001, "2001"),
          (4, 3, "x" * 256, 2001, ""), (5, 4, "", None, None), (6, 2, "Kept", 2001, "2001")]
EPISODES = [(1, 10, 1, "of a refused title", "1.1", 2000), (2, 11, 2, "fine", "1.1", 2001),
            (3, 11, 2, "copy", "1.1", 2001), (4, 12, None, "no parent", "1.2", None),
            (5, 13, 9, "unknown parent", "1.3", 2001), (6, 14, 2, "long", "S01E02 (uncut)", 2001),
            (7, 15, 2, None, None, None)]


def tables(spark, root):
    return {name: sorted(map(tuple, catalog.scan_table(spark, root, name).collect())) for name in ("movies", "episodes")}


def test_refused_rows_name_the_first_rule_they_break(spark, scratch):
    found = jobs.rebuild_catalog(spark, spark.createDataFrame(MOVIES, MOVIES_RAW),
                                 spark.createDataFrame(EPISODES, EPISODES_RAW), scratch)
    assert {tuple(r) for r in found.collect()} == {
        ("movies", 1, "null_title"), ("movies", 2, "duplicate_key"), ("movies", 4, "long_title"),
        ("movies", 6, "duplicate_key"), ("episodes", 1, "missing_parent"), ("episodes", 3, "duplicate_key"),
        ("episodes", 5, "missing_parent"), ("episodes", 6, "long_episode_number")}
    assert tables(spark, scratch) == {"movies": [MOVIES[2], MOVIES[4]], "episodes": [EPISODES[i] for i in (1, 3, 6)]}


def test_rows_are_sorted_out_without_being_sorted(spark, scratch, monkeypatch):
    writers, name, write = [], "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet

    def noted(self, path, *args, **kwargs):
        writers.append(spark.conf.get(name))
        write(self, path, *args, **kwargs)

    before = spark.conf.get(name)
    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    jobs.rebuild_catalog(spark, spark.createDataFrame(MOVIES, MOVIES_RAW),
                         spark.createDataFrame(EPISODES, EPISODES_RAW), scratch)
    assert writers.count("2") == 2 and spark.conf.get(name) == before


def test_no_valid_row_gives_empty_tables(spark, scratch):
    movies = spark.createDataFrame(MOVIES[:1], MOVIES_RAW)
    assert jobs.rebuild_catalog(spark, movies, spark.createDataFrame(EPISODES[:1], EPISODES_RAW), scratch).count() == 2
    assert tables(spark, scratch) == {"movies": [], "episodes": []}
    assert catalog.scan_table(spark, scratch, "movies").schema == MOVIES_RAW


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rebuilt_tables_break_no_rule_and_lose_no_row(spark, scratch, folder):
    data_dir = os.path.join(data_root(), folder)
    refused = jobs.catalog_rebuild(spark, data_dir, scratch)
    movies, episodes = (catalog.scan_table(spark, scratch, n) for n in ("movies", "episodes"))
    assert {r.violations for r in constraint_violations(movies, episodes).collect()} == {0}
    assert (movies.count() + episodes.count() + refused.count()
            == movies_raw(spark, data_dir).count() + episodes_raw(spark, data_dir).count())
    before = tables(spark, scratch)
    jobs.catalog_rebuild(spark, data_dir, scratch)
    assert tables(spark, scratch) == before


def test_a_failed_rebuild_keeps_the_old_tables(spark, scratch, monkeypatch):
    movies, episodes = spark.createDataFrame(MOVIES, MOVIES_RAW), spark.createDataFrame(EPISODES, EPISODES_RAW)
    jobs.rebuild_catalog(spark, movies, episodes, scratch)
    before = tables(spark, scratch)
    monkeypatch.setattr(jobs, "episode_refusals", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        jobs.rebuild_catalog(spark, movies.limit(0), episodes, scratch)
    assert tables(spark, scratch) == before


LISTING = ['"Kept" (2001) {fine (#1.1)}\t2001', '"Kept" (2001) {Second (#1.2)}\t2002', '"Kept" (2003)\t2003-????',
           '"New" (2010) {A (#1.1)}\t2010', '"New" (2010)\t2010-????', '"New" (2010) {A (#1.1)}\t2011',
           '"' + "y" * 256 + '" (2010)\t2010', '"Other" (2010) {A (#12345678.90)}\t2010', 'no title (2010)\t2010']


def test_refresh_appends_what_the_catalog_lacks(spark, scratch):
    jobs.rebuild_catalog(spark, spark.createDataFrame(MOVIES, MOVIES_RAW),
                         spark.createDataFrame(EPISODES, EPISODES_RAW), scratch)
    before = tables(spark, scratch)
    lines = spark.createDataFrame([(i, "a.list", i, text.encode(), None) for i, text in enumerate(LISTING, 1)],
                                  LISTING_LINES).repartition(4)
    found = jobs.refresh_catalog(spark, lines, scratch).collect()
    assert sorted(map(tuple, found)) == [(16, 2, "Second", "1.2", 2001), (17, 6, "A", "1.1", 2010)]
    after = tables(spark, scratch)
    assert [r for r in after["movies"] if r not in before["movies"]] == [
        (6, 5, "Kept", 2003, "2003-????"), (7, 6, "New", 2010, "2010")]
    assert set(before["movies"]) < set(after["movies"]) and set(before["episodes"]) < set(after["episodes"])
    assert jobs.refresh_catalog(spark, lines, scratch).count() == 0
    assert tables(spark, scratch) == after


def test_refresh_on_whole_tables(spark, scratch, sf001):
    found = jobs.catalog_refresh(spark, sf001, scratch)
    episodes = catalog.scan_table(spark, scratch, "episodes")
    assert 0 < found.count() < episodes.count()
    assert episodes.select("episode_id").distinct().count() == episodes.count()
    movies = catalog.scan_table(spark, scratch, "movies")
    assert movies.select("movie_id").distinct().count() == movies.count()
    assert jobs.refresh_catalog(spark, listing_lines(spark, sf001), scratch).count() == 0


def test_refresh_of_an_empty_catalog_starts_at_one(spark, scratch):
    catalog.reset_tables(spark, scratch)
    lines = spark.createDataFrame([(1, "a.list", 1, LISTING[3].encode(), None)], LISTING_LINES)
    assert [tuple(r) for r in jobs.refresh_catalog(spark, lines, scratch).collect()] == [(1, 1, "A", "1.1", 2010)]
