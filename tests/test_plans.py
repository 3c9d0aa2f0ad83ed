"""Plan shape: no Python in relational jobs, pruned scans, no single-task
window over whole tables, and properties of the numbering and bins."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from cataloglab.operators.profiling import histogram
from cataloglab.plans import cleaning, features, listing, model, profiling, quality, reports
from tests.conftest import data_root

RELATIONAL_JOBS = [reports.total_movies, reports.episodes_per_movie,
                   reports.top_movies_with_most_episodes, reports.average_episodes_per_movie,
                   quality.duplicate_rows, quality.constraint_violations, quality.orphan_episodes,
                   cleaning.clean_movies, cleaning.clean_episodes, features.feature_table,
                   listing.encoding_profile, listing.text_scan_decode, profiling.histogram,
                   profiling.density_curve, profiling.describe_target]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", RELATIONAL_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_relational_jobs(spark, job):
    text = plan_text(job(spark, os.path.join(data_root(), "sf0.001")))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInArrow",
                   "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_scans_read_only_needed_columns(spark):
    df = reports.total_movies(spark, os.path.join(data_root(), "sf0.001"))
    assert "ReadSchema: struct<>" in plan_text(df)
    df = reports.movies_by_release_year(spark, os.path.join(data_root(), "sf0.001"))
    assert "ReadSchema: struct<release_year:int>" in plan_text(df)


@pytest.mark.parametrize("job", [model.train_val_test_split, listing.title_extract,
                                 listing.rejected_lines, listing.text_scan_decode],
                         ids=lambda j: j.__name__)
def test_rows_are_neither_shuffled_nor_numbered(spark, job):
    text = plan_text(job(spark, os.path.join(data_root(), "sf0.001")))
    assert "hashpartitioning" not in text.split("BroadcastExchange")[0]
    assert "Window" not in text


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(-1e3, 1e3, allow_nan=False)),
                min_size=0, max_size=60))
def test_histogram_counts_sum_to_n(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "movie_age double")
    bins = histogram(df).collect()
    present = [v for v in values if v is not None]
    if not present:
        assert bins == []
        return
    assert [b.bin for b in bins] == list(range(1, 51))
    assert sum(b["count"] for b in bins) == len(present)
    for b in bins:
        inside = [v for v in present
                  if b.lower <= v and (v < b.upper or (b.bin == 50 and v <= b.upper))]
        assert b["count"] == len(inside)


def test_scaled_columns_have_unit_deviation(spark):
    df = features.standard_scale(spark, os.path.join(data_root(), "sf0.01"))
    for c in ("release_year_movie", "release_year_episode", "season", "episode"):
        r = df.agg(F.avg(c).alias("m"), F.stddev_pop(c).alias("s")).first()
        assert abs(r.m) < 1e-9
        assert abs(r.s - 1) < 1e-9 or r.s == 0



def test_feature_table_plan_stays_small(spark):
    df = features.feature_table(spark, os.path.join(data_root(), "sf0.001"))
    df.collect()
    text = plan_text(df)
    assert text.count("Scan ") <= 15
    assert text.count("Exchange") <= 20


def test_histogram_repeats_no_subquery(spark):
    df = profiling.histogram(spark, os.path.join(data_root(), "sf0.001"))
    assert df._jdf.queryExecution().executedPlan().toString().count("Subquery subquery") <= 8
