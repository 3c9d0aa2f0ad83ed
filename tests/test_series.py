"""Merged series, similar titles and missing episodes. All rows are made up."""

from __future__ import annotations

import os

import pytest

from cataloglab.operators.listing import movies_build_series_link, sort_lines
from cataloglab.operators.series import missing_episodes, one_character_apart, sharing_a_half
from cataloglab.plans import catalog as jobs
from cataloglab.sources import catalog
from cataloglab.sources.tables import EPISODES_RAW, LISTING_LINES, MOVIES_RAW
from tests.conftest import data_root

MOVIES = [(1, 5, "Café  Straße", 2000, "a"), (2, 3, " café　STRASSE", 2000, "b"), (3, 7, "Café Strasse", 2001, ""),
          (4, 8, "No year", None, ""), (5, 9, "no year", None, ""), (6, 10, " ", 2000, ""), (7, 11, "", 2000, "")]
EPISODES = [(1, 1, 5, "x", "1.1", 2000), (2, 2, 3, "x", "1.1", 2000), (3, 3, None, "y", "1.2", 2000), (4, 4, 8, "z", "1.1", None)]


def tables(spark, root):
    return {name: sorted(map(tuple, catalog.scan_table(spark, root, name).collect())) for name in ("movies", "episodes")}


def test_spellings_of_one_series_merge(spark, scratch):
    jobs.rebuild_catalog(spark, spark.createDataFrame(MOVIES, MOVIES_RAW), spark.createDataFrame(EPISODES, EPISODES_RAW), scratch)
    found = {r.movie_id: (r.title, r.merged_movies, r.episode_count) for r in jobs.consolidate_catalog(spark, scratch).collect()}
    assert found == {3: (MOVIES[1][2], 2, 2), 7: (MOVIES[2][2], 1, 0), 8: ("No year", 1, 1), 9: ("no year", 1, 0),
                     10: (" ", 1, 0), 11: ("", 1, 0)}
    after = tables(spark, scratch)
    assert after == {"movies": sorted(MOVIES[1:]), "episodes": [(1, 1, 3, "x", "1.1", 2000), *EPISODES[1:]]}
    jobs.consolidate_catalog(spark, scratch)
    assert tables(spark, scratch) == after


def test_a_failed_merge_keeps_the_old_tables(spark, scratch, monkeypatch):
    jobs.rebuild_catalog(spark, spark.createDataFrame(MOVIES, MOVIES_RAW), spark.createDataFrame(EPISODES, EPISODES_RAW), scratch)
    before = tables(spark, scratch)
    monkeypatch.setattr(catalog, "publish", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        jobs.consolidate_catalog(spark, scratch)
    assert tables(spark, scratch) == before


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merging_whole_tables_loses_no_episode(spark, scratch, folder):
    data_dir = os.path.join(data_root(), folder)
    jobs.catalog_rebuild(spark, data_dir, os.path.join(scratch, "plain"))
    loaded = {n: catalog.scan_table(spark, os.path.join(scratch, "plain"), n) for n in ("movies", "episodes")}
    found = jobs.catalog_consolidation(spark, data_dir, os.path.join(scratch, "merged")).collect()
    assert sum(r.merged_movies for r in found) == loaded["movies"].count()
    assert sum(r.episode_count for r in found) == loaded["episodes"].where("movie_id is not null").count()


def apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_similar_titles_equal_a_comparison_of_all(spark):
    titles = ["a", "b", "ab", "ba", "aab", "aaab", "abab", "baba", "\U0001f600ab", "éab", "star", "stars", "tsar", "s tar", None]
    rows = [(i, 2000 + i % 2 * (i > 9), t) for i, t in enumerate(titles)] + [(50, None, "ab"), (51, 2001, "ab"), (52, 2001, "a")]
    expected = {(i, j) for i, y, a in rows for j, z, b in rows if i < j and y and y == z and a and b and apart(a, b)}
    found = one_character_apart(spark.createDataFrame(rows, "movie_id bigint, release_year int, plain string")).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_only_titles_that_share_a_half_are_compared(spark):
    rows = [(1, 2000, "harbour"), (2, 2000, "harvest"), (3, 2000, "harbours"), (4, 2001, "harbour"), (5, 2000, "meadows")]
    found = sharing_a_half(spark.createDataFrame(rows, "movie_id bigint, release_year int, plain string")).collect()
    assert {r.movie_id: (sorted(r.replaced), sorted(r.longer), r.shorter) for r in found} == {
        1: ([1], [], True), 2: ([1], [], False), 3: ([], [1], False)}


def test_similar_series_on_whole_tables(spark, sf001, scratch):
    found = jobs.similar_series(spark, sf001, scratch).collect()
    assert len({(r.movie_id, r.similar_id) for r in found}) == len(found)
    assert all(r.movie_id < r.similar_id for r in found)


LISTING = ["A (#1.2)", "(#1.5)", "(#1.5)", "B (#1.9) (#1.3)", "(#1.0)", "(#2.1)", "(#3.0)", "(#4.1000000000000000001)", "no code",
           "(#5.٤)", "(#6.99999999999999999999)", "(#7.1000000000000000000)"]


@pytest.mark.parametrize("block", [1 << 20, 3])
def test_runs_of_missing_episodes(spark, block):
    texts = ['"Show" (2000)\t2000-????', *['"Show" (2000) {%s}\t2000' % t for t in LISTING]]
    lines = sort_lines(spark.createDataFrame([(i, "a.list", i, t.encode(), None) for i, t in enumerate(texts, 1)], LISTING_LINES))
    found = missing_episodes(lines, movies_build_series_link(lines), block).collect()
    big = 10 ** 18
    assert sorted(tuple(r) for r in found) == [
        (1, "Show", 2000, 1, 1, 1, 1), (1, "Show", 2000, 1, 3, 4, 2), (1, "Show", 2000, 1, 6, 8, 3),
        (1, "Show", 2000, 5, 1, 3, 3), (1, "Show", 2000, 7, 1, big - 1, big - 1)]
