"""Listing jobs against a line-by-line Python model of the same rules."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cataloglab.operators import listing as ops
from cataloglab.sources import listing as src
from cataloglab.sources.tables import LISTING_LINES, listing_lines
from tests import listing_model
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def listing(request, spark):
    data_dir = os.path.join(data_root(), request.param)
    df = listing_lines(spark, data_dir)
    rows = [r.asDict() for r in df.collect()]
    return df, rows, listing_model.parse(rows)


def test_encoding_profile(listing):
    df, rows, _ = listing
    want = listing_model.encodings(rows)
    got = {r.file_name: (r.encoding, r.lines, r.non_ascii_lines, r.utf8_share)
           for r in src.encoding_profile(df).collect()}
    assert got.keys() == want.keys()
    for f in want:
        assert got[f][:3] == want[f][:3]
        assert (got[f][3] is None) == (want[f][3] is None)
        if want[f][3] is not None:
            assert abs(got[f][3] - want[f][3]) < 1e-12


def test_decode_and_filter(listing):
    df, _, model = listing
    decoded = {r.line_key: r.value for r in src.decode_lines(df).collect()}
    assert decoded == {m["line_key"]: m["value"] for m in model}
    kept = {r.line_key: r.line for r in ops.filter_lines(src.decode_lines(df)).collect()}
    assert kept == {m["line_key"]: m["line"] for m in model if not m["skipped"]}


def test_parse_and_ids(listing):
    df, _, model = listing
    got = {r.line_key: r.asDict() for r in ops.classify_lines(df, block_lines=97).collect()}
    assert len(got) == len(model)
    for m in model:
        g = got[m["line_key"]]
        assert g["skipped"] == m["skipped"], m
        assert g["accepted"] == m["accepted"], m
        assert g["has_episode"] == m["has_episode"], m
        if m["accepted"]:
            for k in ("title", "release_year", "episode_info", "tail", "movie_id"):
                assert g[k] == m[k], (k, m)
        if m["has_episode"]:
            for k in ("episode_title", "episode_number", "episode_id"):
                assert g[k] == m[k], (k, m)
        else:
            assert g["episode_id"] is None


def test_ids_do_not_depend_on_partitioning(spark, listing):
    df, _, _ = listing
    a = ops.dense_ids(ops.classify_lines(df, block_lines=1000)).collect()
    shuffled = spark.createDataFrame(df.repartition(13, F.rand(7)).collect(), LISTING_LINES)
    b = ops.dense_ids(ops.classify_lines(shuffled, block_lines=31)).collect()
    assert sorted(a) == sorted(b)


def test_audit_laws(listing):
    df, _, model = listing
    classified = ops.classify_lines(df)
    audit = ops.parse_audit(classified).collect()
    for r in audit:
        assert r.lines == r.skipped + r.accepted + r.rejected
        assert r.episodes <= r.accepted
    assert sum(r.accepted for r in audit) == ops.movies_build(classified).count()
    assert sum(r.accepted for r in audit) == sum(m["accepted"] for m in model)


def test_series_link(listing):
    df, _, model = listing
    got = ops.movies_build_series_link(ops.classify_lines(df), block_lines=50).collect()
    series = {}
    for m in model:
        if m["accepted"]:
            key = (m["title"], m["release_year"])
            if key not in series:
                series[key] = [len(series) + 1, m["tail"], 0]
            series[key][2] += m["has_episode"]
    want = {(i, t, y, tail, n) for (t, y), (i, tail, n) in series.items()}
    assert {(r.movie_id, r.title, r.release_year, r.additional_info, r.episode_count)
            for r in got} == want


def test_tail_year_age(listing):
    df, _, model = listing
    got = {r.episode_id: r.movie_age
           for r in ops.movie_age_tail_year(ops.classify_lines(df)).collect()}
    want = {m["episode_id"]: float(max(int(m["tail"][:4]) - m["release_year"], 0))
            for m in model if m["has_episode"]}
    assert got == want


def test_late_arrivals_brute_force(listing):
    df, rows, _ = listing
    got = {r.file_name: r for r in src.late_arrivals(df).collect()}
    first = {}
    for r in rows:
        f = r["file_name"]
        first[f] = min(first.get(f, r["received_at"]), r["received_at"])
    for f, r in got.items():
        delays = [(x["received_at"] - first[f]).total_seconds() / 86400
                  for x in rows if x["file_name"] == f]
        assert r.lines == len(delays)
        assert r.late_lines == sum(d > 1.0 for d in delays)
        assert abs(r.max_delay_days - max(delays)) < 1e-9


def test_series_profile_brute_force(listing):
    df, _, model = listing
    got = {(r.title, r.release_year): r for r in ops.series_profile(ops.classify_lines(df)).collect()}
    want = {}
    for m in model:
        if not m["accepted"]:
            continue
        entry = want.setdefault((m["title"], m["release_year"]), [0, set(), []])
        if m["has_episode"]:
            entry[0] += 1
            entry[1].add(int(m["episode_number"].split(".")[0]))
            entry[2].append(int(m["tail"][:4]))
    assert got.keys() == want.keys()
    for key, (n, seasons, years) in want.items():
        r = got[key]
        assert (r.episode_count, r.seasons) == (n, len(seasons))
        assert r.first_episode_year == (min(years) if years else None)
        assert r.last_episode_year == (max(years) if years else None)
        assert r.span_years == (max(years) - key[1] if years else None)
