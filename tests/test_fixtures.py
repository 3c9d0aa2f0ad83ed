"""Small hand-built tables with known answers: a raw listing written in two
encodings, and dirty title and episode tables with NULLs, repeated keys and
orphans. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from cataloglab.operators import cleaning, listing, profiling, quality, reports
from cataloglab.sources.tables import EPISODES_RAW, LISTING_LINES, MOVIES_RAW

LISTING_TEXT = [
    "CRC: 0x00000000  File: movies.list",
    "MOVIES LIST",
    "===========",
    "",
    '"Harbor Lights" (2001)\t2001-????',
    '"Harbor Lights" (2001) {Pilot (#1.1)}\t2001',
    '"Harbor Lights" (2001) {Low Tide (#1.10)}\t2003',
    '"Harbor Lights" (2001) {(#2.1)}\t2004',
    '"Café Nord" (1999) {Pilot (#1.1)}\t1999',
    '"Café Nord" (1999) {(2000-03-01)}\t2000',
    '"Old Road" (1990)\t1990-1994',
    '"Old Road" (1990) {Lost (#3.2)}\t????',
    '"Twin" (2005/I)\t2005',
    "A Feature Film (2010)\t2010",
    '"No Tail" (2012)\t',
    '"Say "Hi", Bo" (2012)\t2012',
]

MOVIES_A = [
    (1, "Harbor Lights", 2001, "2001-????"), (2, "Harbor Lights", 2001, "2001"),
    (3, "Harbor Lights", 2001, "2003"), (4, "Harbor Lights", 2001, "2004"),
    (5, "Café Nord", 1999, "1999"), (6, "Café Nord", 1999, "2000"),
    (7, 'Say "Hi", Bo', 2012, "2012"),
]
EPISODES_A = [(1, 2, "Pilot", "1.1", 2001), (2, 3, "Low Tide", "1.10", 2001),
              (3, 5, "Pilot", "1.1", 1999)]


def listing_frame(spark, encoding: str, crlf: bool = False):
    t0 = dt.datetime(2026, 1, 1)
    rows = []
    for i, text in enumerate(LISTING_TEXT, start=1):
        raw = text.encode(encoding) + (b"\r" if crlf else b"")
        rows.append((i, f"a_{encoding}.list", i, raw, t0 + dt.timedelta(seconds=i)))
    return spark.createDataFrame(rows, LISTING_LINES)


@pytest.mark.parametrize("encoding,crlf", [("utf-8", False), ("latin-1", False),
                                           ("utf-8", True)])
def test_listing_fixture(spark, encoding, crlf):
    lines = listing_frame(spark, encoding, crlf)
    classified = listing.classify_lines(lines)
    movies = listing.movies_build(classified)
    episodes = listing.episodes_build(classified)
    assert sorted(movies.collect()) == sorted(MOVIES_A)
    assert sorted(episodes.collect()) == sorted(EPISODES_A)
    rejected = listing.rejected_lines(classified).select("line_no").collect()
    assert sorted(r.line_no for r in rejected) == [11, 12, 13, 14, 15]
    audit = listing.parse_audit(classified).first()
    assert (audit.lines, audit.skipped, audit.accepted, audit.rejected, audit.episodes) == (
        16, 4, 7, 5, 3)
    assert reports.total_movies(movies).first()[0] == 7
    assert reports.total_episodes(episodes).first()[0] == 3
    assert reports.average_episodes_per_movie(movies, episodes).first()[0] == pytest.approx(3 / 7)
    per_title = reports.episodes_per_movie(movies, episodes).collect()
    assert [tuple(r) for r in per_title] == [("Harbor Lights", 2), ("Café Nord", 1),
                                             ('Say "Hi", Bo', 0)]
    top = reports.top_movies_with_most_episodes(movies, episodes).collect()
    assert [tuple(r) for r in top] == [("Harbor Lights", 2), ("Café Nord", 1)]
    by_year = reports.movies_by_release_year(movies).collect()
    assert [tuple(r) for r in by_year] == [(1999, 2), (2001, 4), (2012, 1)]
    ages = dict(listing.movie_age_tail_year(classified).collect())
    assert ages == {1: 0.0, 2: 2.0, 3: 0.0}


def test_encoding_profile_classes(spark):
    from cataloglab.sources.listing import encoding_profile
    lines = listing_frame(spark, "utf-8").unionByName(listing_frame(spark, "latin-1"))
    ascii_rows = spark.createDataFrame(
        [(100, "plain.list", 1, b"MOVIES LIST", dt.datetime(2026, 1, 1))], LISTING_LINES)
    got = {r.file_name: (r.encoding, r.non_ascii_lines, r.utf8_share)
           for r in encoding_profile(lines.unionByName(ascii_rows)).collect()}
    assert got == {"a_utf-8.list": ("utf-8", 2, 1.0), "a_latin-1.list": ("latin-1", 2, 0.0),
                   "plain.list": ("ascii", 0, None)}


def test_invalid_utf8_is_replaced(spark):
    from cataloglab.sources.listing import decode_lines
    # Made-up lines: one file mostly valid UTF-8 with one corrupted line.
    rows = [(1, "f.list", 1, "Café".encode(), dt.datetime(2026, 1, 1)),
            (2, "f.list", 2, "Noël".encode(), dt.datetime(2026, 1, 1)),
            (3, "f.list", 3, b"bad \xe2\x82 end\xff", dt.datetime(2026, 1, 1))]
    got = dict(decode_lines(spark.createDataFrame(rows, LISTING_LINES))
               .select("line_key", "value").collect())
    assert got == {1: "Café", 2: "Noël", 3: "bad � end�"}


MOVIES_B = [(1, 1, "A", 2000, "2000"), (2, 1, "A-dup", 1900, "1900"), (3, 2, "B", None, ""),
            (4, 3, None, 1950, "1950"), (5, 4, "A", 2005, "2005")]
EPISODES_B = [(1, 10, 1, "Pilot", "S01E02", 2003), (2, 10, 1, "Again", "S09E09", 2020),
              (3, 11, 2, "Pilot", "1.10", 2001), (4, 12, 4, "End", "S02E10", None),
              (5, 13, 99, "Stray", "s01e01", 2010), (6, 14, 1, None, "1.2", 1980),
              (7, 15, None, "Loose", None, 1990)]


@pytest.fixture
def dirty(spark):
    return (spark.createDataFrame(MOVIES_B, MOVIES_RAW),
            spark.createDataFrame(EPISODES_B, EPISODES_RAW))


def test_validation_fixture(dirty):
    movies, episodes = dirty
    dup = {(r.table_name, r.ord) for r in quality.duplicate_rows(movies, episodes).collect()}
    assert dup == {("movies", 1), ("movies", 2), ("episodes", 1), ("episodes", 2)}
    orphans = sorted((r.movie_id is None, r.movie_id)
                     for r in quality.orphan_episodes(episodes, movies).collect())
    assert orphans == [(False, 99), (True, None)]
    v = {(r.table_name, r.rule): r.violations
         for r in quality.constraint_violations(movies, episodes).collect()}
    assert v[("episodes", "missing_parent")] == 1
    assert v[("movies", "duplicate_key")] == 2 and v[("movies", "null_title")] == 1
    report = quality.load_report(movies, episodes).first()
    assert tuple(report) == (5, 7, 2)


def test_empty_inputs(spark):
    movies = spark.createDataFrame([], MOVIES_RAW)
    episodes = spark.createDataFrame([], EPISODES_RAW)
    assert reports.average_episodes_per_movie(movies, episodes).first()[0] is None
    assert reports.top_movies_with_most_episodes(movies, episodes).count() == 0
    assert cleaning.clean_movies(movies).count() == 0
    labels = spark.createDataFrame([], "movie_age double")
    assert profiling.histogram(labels).count() == 0
    assert profiling.density_curve(labels).count() == 0
    assert profiling.zero_share(labels).first()[0] is None
    d = profiling.describe(labels, "movie_age").first()
    assert d["count"] == 0 and d.mean is None and d.q50 is None


def test_constant_column_histogram(spark):
    labels = spark.createDataFrame([(3.0,), (3.0,), (3.0,)], "movie_age double")
    bins = profiling.histogram(labels).collect()
    assert len(bins) == 50 and sum(b["count"] for b in bins) == 3
    assert bins[0].lower == 2.5 and bins[-1].upper == 3.5
    assert profiling.density_curve(labels).count() == 0


def test_listing_without_episodes(spark):
    rows = [(1, "s.list", 1, b'"Only Series" (2001)\t2001-????', dt.datetime(2026, 1, 1)),
            (2, "s.list", 2, b'"Other" (1999)\t1999', dt.datetime(2026, 1, 1))]
    classified = listing.classify_lines(spark.createDataFrame(rows, LISTING_LINES))
    assert listing.movies_build(classified).count() == 2
    assert listing.episodes_build(classified).count() == 0
    assert {r.episode_count for r in listing.movies_build_series_link(classified).collect()} == {0}
