"""Regional gold, scores and forecasts, the best-model forecast and gold from landed files."""

import datetime as dt
import math
import os

import pytest

from capcast.models import grouped
from capcast.plans import baselines, forecasts, regional
from tests.conftest import data_root

DEMAND = ("cluster_id long, usage_date date, region string, service string, demand_actual double, usage_units double, "
          "storage_tb double, ingested_at timestamp")
INDICATORS = ("month date, published_at timestamp, cloud_demand_index double, gdp_growth double, inflation double, "
              "competitor_price_index double")


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.01")


def test_region_gold_computes_features_from_earlier_days(spark):
    start, at = dt.date(2023, 1, 1), dt.datetime(2024, 1, 1)
    usage = {d: float(10 + d * d % 7) for d in range(20) if d != 12}   # one day is missing
    rows = [(c, start + dt.timedelta(days=d), region, "compute", 1.0, u / 2, None, at)
            for d, u in usage.items() for c, region in ((1, "north  EAST"), (2, " North East"))]
    months = [(start, at, 5.0, None, 1.0, 2.0), (start, dt.datetime(2023, 1, 1), 4.0, 4.0, 4.0, 4.0)]
    gold = regional.build_region_gold(spark.createDataFrame(rows, DEMAND), spark.createDataFrame(months, INDICATORS)).collect()
    assert len(gold) == len(usage)
    for row in gold:
        d = (row.usage_date - start).days
        before = [u for e, u in usage.items() if e < d]
        same = [u for e, u in usage.items() if e < d and (d - e) % 7 == 0]
        growth = usage[d - 1] / usage[d - 8] - 1 if d - 1 in usage and d - 8 in usage else None
        factor = sum(same) / len(same) / (sum(before) / len(before)) if same else None
        assert (row.region, row.service, row.demand_actual, row.usage_units, row.storage_tb) == ("North East", "Compute", 2.0, usage[d], 0.0)
        assert (row.usage_lag_1, row.usage_lag_7) == (usage.get(d - 1), usage.get(d - 7))
        for found, expected in ((row.week_over_week_growth, growth), (row.seasonality_factor, factor)):
            assert found is None if expected is None else found == pytest.approx(expected)
        assert (row.cloud_demand_index, row.gdp_growth, row.inflation) == (5.0, 0.0, 1.0)


def test_region_forecasts(spark, tables):
    series = baselines.region_series(baselines.read_table(spark, tables, "demand_daily")).toPandas()
    compute = series[series.service == "Compute"].groupby("region")
    out = regional.region_compute_forecast_30d(spark, tables).toPandas()
    assert set(out.region) == set(compute.groups)
    for region, got in out.groupby("region"):
        s = compute.get_group(region)
        assert sorted(got.date) == [s.usage_date.max() + dt.timedelta(days=i) for i in range(1, 31)]
        assert got.forecast_demand_actual.between(s.y.min() - 1e-6, s.y.max() + 1e-6).all()
    storage = regional.region_storage_forecast_12m(spark, tables).toPandas()
    assert set(storage.region) == set(series[series.service == "Storage"].region)
    assert (storage.groupby("region").size() == 12).all() and storage.forecast_storage_tb.map(math.isfinite).all()


def test_region_scores(spark, tables):
    monthly = regional.region_monthly_storage_comparison(spark, tables).toPandas()
    assert (monthly.groupby("region").size() == 5).all() and (monthly.mape < 15).all()
    score = regional.region_tree_scorecard(spark, tables).toPandas()
    assert (score.test_rows == 30).all() and not score.duplicated(["region", "service"]).any()
    for model in ("RF", "XGB"):
        assert (score[f"{model}_Accuracy"] - (100 - score[f"{model}_MAPE"])).abs().max() < 1e-9
        assert score[f"{model}_MAPE"].between(0, 20).all()


def test_best_model_forecast(spark, tables):
    out = forecasts.best_model_forecast_30d(spark, tables).toPandas()
    best = baselines.best_baseline_window(spark, tables).toPandas().set_index("cluster_id").mape
    series = baselines.cluster_series(spark, tables).toPandas().sort_values("usage_date").groupby("cluster_id")
    assert set(out.cluster_id) == set(best.index)
    for cluster, got in out.groupby("cluster_id"):
        assert len(got) == 30 and got.model.nunique() == 1
        assert got.backtest_mape.iloc[0] <= best[cluster] + 1e-9
        if got.model.iloc[0].startswith("MA_"):
            rows = int(got.model.iloc[0][3:])
            assert got.forecast.tolist() == pytest.approx([series.get_group(cluster).y.tail(rows).mean()] * 30)


def test_best_model_passes_over_failures(spark):
    def fails(y, horizon):
        raise ValueError("no fit")

    rows = [(c, dt.date(2024, 1, 1) + dt.timedelta(days=i), y) for c, y, n in ((1, 4.0, 20), (2, 0.0, 20), (3, 4.0, 2)) for i in range(n)]
    frame = spark.createDataFrame(rows, "cluster_id long, usage_date date, y double")
    models = [grouped.Model("A", univariate=fails), grouped.moving_average(7)]
    found = {(r.cluster_id, r.model, r.backtest_mape, r.forecast)
             for r in grouped.best_model_forecast(frame, ["cluster_id"], models, 5).collect()}
    assert found == {(1, "MA_7", 0.0, 4.0), (2, None, None, None), (3, None, None, None)}


def test_published_backtest_sees_no_later_rows(spark):
    def gold(later):
        rows = [(1, dt.date(2023, 11, 1) + dt.timedelta(days=i), "North", "Compute", 10.0 if i < 61 else later, 1.0, 1.0,
                 *[float(i % 7)] * 8) for i in range(75)]
        names = ["cluster_id", "usage_date", "region", "service", "demand_actual", "usage_units", "storage_tb", *forecasts.FEATURES]
        return spark.createDataFrame(rows, names)

    for later, error in ((20.0, 50.0), (0.0, None)):
        row = forecasts.backtest_published(gold(later), dt.date(2023, 12, 1), dt.date(2023, 12, 1)).collect()
        assert [tuple(r) for r in row] == [(1, dt.date(2023, 12, 31), error, error, 14 if later else 0)]
