"""Forests shared by clusters, published forecasts that stay as they were, and tables that appear together."""

import datetime as dt
import os

import numpy as np
import pytest
from capcast.models.trees import fit_forest, predict_forest
from capcast.operators.gold import build_gold
from capcast.plans import forecasts
from tests.conftest import data_root

FEEDS = ("demand_daily", "feature_daily", "market_indicators")


@pytest.fixture(scope="module")
def feeds(spark):
    return [spark.read.parquet(os.path.join(data_root(), "sf0.001", f"{t}.parquet")) for t in FEEDS]


def series(cluster, days, level, start=dt.date(2024, 1, 1)):
    """Made-up demand: twice as much on every seventh day, announced by a feature."""
    return [(cluster, start + dt.timedelta(days=i), level * (2.0 if i % 7 == 0 else 1.0), float(i % 7 == 0), level) for i in range(days)]


def test_enough_bins_split_between_all_values():
    x = np.arange(200.0)[:, None]
    y = (x[:, 0] >= 101).astype(float)
    exact = predict_forest(fit_forest(x, y, n_trees=20, max_bins=200), x)
    coarse = predict_forest(fit_forest(x, y, n_trees=20, max_bins=8), x)
    assert np.abs(exact - y).mean() < np.abs(coarse - y).mean() and np.abs(exact - y)[[95, 108]].max() == 0
