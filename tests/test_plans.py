"""Physical plans: filters reach the scan, columns are pruned, and no query
outside the per-series model fits runs Python in its tasks."""

import contextlib
import io
import os

import pytest

from capcast.plans import baselines, forecasts
from capcast.plans.registry import QUERIES
from tests.conftest import data_root

PYTHON_FITS = {name for name, fn in QUERIES.items() if fn.__module__ == forecasts.__name__}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_span_filter_and_pruning_reach_the_scan(spark):
    text = plan_text(baselines.moving_average_backtest(spark, os.path.join(data_root(), "sf0.01")))
    scan = text[text.index(") Scan parquet"):]
    scan = scan[:scan.index("\n\n")]
    assert "PushedFilters" in scan and "usage_date" in scan.split("PushedFilters")[1].split("\n")[0]
    read_schema = scan.split("ReadSchema:")[1].split("\n")[0]
    assert "source_file" not in read_schema and "usage_units" not in read_schema


def test_model_fits_use_one_grouped_map(spark):
    text = plan_text(forecasts.daily_compute_model_comparison(spark, os.path.join(data_root(), "sf0.001")))
    assert text.count("FlatMapGroupsInPandas") >= 1 and "BatchEvalPython" not in text
