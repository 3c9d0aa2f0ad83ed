"""Choosing, comparing and applying saved models."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from cataloglab.operators.statistics import fit_statistics, read_statistics
from cataloglab.plans import model_versions as jobs
from tests.conftest import data_root


def test_a_tie_chooses_the_small_network():
    assert jobs.choose({"large": 1.0, "small": 1.0}) == "small" == jobs.choose({"large": None, "small": 2.0})
    assert jobs.choose({"large": 0.5, "small": 1.0}) == "large"


def test_statistics_are_fitted_once_and_applied_elsewhere(spark, scratch):
    fit = spark.createDataFrame([(1.0, 5.0, "a"), (3.0, 5.0, "a"), (None, 5.0, "b"), (2.0, 5.0, None)], "x double, y double, t string")
    path = os.path.join(scratch, "statistics")
    fit_statistics(fit, path, scaled=["x", "y"], texts=["t"])
    other = spark.createDataFrame([(2.0, 7.0, "a"), (4.0, 5.0, "A"), (None, 5.0, None)], "x double, y double, t string")
    found = read_statistics(spark, path).apply(other).select("x", "y", "t_freq_enc").collect()
    sd = (2 / 3) ** 0.5
    assert sorted(map(tuple, found), key=str) == sorted([(0.0, 2.0, 0.5), (pytest.approx(2 / sd), 0.0, 0.0), (None, 0.0, None)], key=str)


def test_importance_on_whole_tables(spark, sf001):
    found = jobs.feature_importance(spark, sf001).collect()
    assert len({r.feature for r in found}) == 9 and len({(r.n, r.mse) for r in found}) == 1
