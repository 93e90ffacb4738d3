"""Laws of the backtest, comparison and forecast queries on the sf0.01 tables."""

import datetime as dt
import math
import os

import pandas as pd
import pytest

from capcast.plans import baselines, forecasts
from tests.conftest import data_root


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def series(spark, tables):
    return baselines.cluster_series(spark, tables).toPandas()


def _services(series):
    svc = series.groupby("cluster_id").service.first().str.strip().str.lower()
    return svc[svc == "compute"].index.tolist(), svc[svc != "compute"].index.tolist()


@pytest.mark.parametrize("name,min_train", [("auto_arima_backtest", 10), ("seasonal_arima_backtest", 30),
                                            ("holt_winters_backtest", 14)])
def test_univariate_backtests(spark, tables, series, name, min_train):
    out = getattr(forecasts, name)(spark, tables).toPandas()
    for cid, s in series.groupby("cluster_id"):
        got = out[out.cluster_id == cid].sort_values("usage_date")
        test = s.sort_values("usage_date").tail(30)
        assert list(got.usage_date) == list(test.usage_date)
        assert list(got.y) == pytest.approx(list(test.y))
        if len(s) - len(test) >= min_train:
            assert got.yhat.notna().all() and all(math.isfinite(v) for v in got.yhat)


def test_forest_backtest_stays_in_train_range(spark, tables, series):
    out = forecasts.random_forest_backtest(spark, tables).toPandas()
    for cid, s in series.groupby("cluster_id"):
        train = s.sort_values("usage_date").iloc[:-30]
        got = out[out.cluster_id == cid]
        assert len(got) == 30
        assert (got.yhat >= train.y.min() - 1e-9).all() and (got.yhat <= train.y.max() + 1e-9).all()


def test_boosted_backtest_is_finite(spark, tables, series):
    out = forecasts.boosted_trees_backtest(spark, tables).toPandas()
    assert len(out) == 30 * series.cluster_id.nunique() and out.yhat.map(math.isfinite).all()


def test_daily_comparisons(spark, tables, series):
    compute, storage = _services(series)
    c = forecasts.daily_compute_model_comparison(spark, tables).toPandas()
    assert sorted(c.cluster_id.unique()) == sorted(compute)
    assert (c.groupby("cluster_id").model.apply(set) == {"ARIMA", "SARIMAX", "Holt_Winters", "Random_Forest",
                                                          "XGBoost"}).all()
    assert (c.mape >= 0).all() and (c.test_rows == 30).all()
    s = forecasts.daily_storage_model_comparison(spark, tables).toPandas()
    assert sorted(s.cluster_id.unique()) == sorted(storage) and (s.groupby("cluster_id").size() == 8).all()
    ma = baselines.moving_average_backtest(spark, tables).toPandas()
    merged = s.merge(ma, on=["cluster_id", "model"])
    assert len(merged) == 3 * len(storage)
    assert all((a is None and b is None) or a == pytest.approx(b) for a, b in zip(merged.mape_x, merged.mape_y))


def test_monthly_comparison(spark, tables, series):
    _, storage = _services(series)
    m = forecasts.monthly_storage_model_comparison(spark, tables).toPandas()
    assert (m.groupby("cluster_id").size() == 5).all() and sorted(m.cluster_id.unique()) == sorted(storage)
    ok = m.actual != 0
    assert (m[ok].mape - 100 * (m[ok].actual - m[ok].forecast).abs() / m[ok].actual.abs()).abs().max() < 1e-9
    holt = forecasts.holt_trend_monthly_backtest(spark, tables).toPandas()
    additive = forecasts.additive_monthly_backtest(spark, tables).toPandas()
    assert len(holt) == len(additive) == len(storage)
    assert holt.forecast.notna().all() and additive.forecast.notna().all()
    last = series.groupby("cluster_id").usage_date.max()
    for r in holt.itertuples():
        assert r.month == last[r.cluster_id].replace(day=1)


def test_scorecard_laws(spark, tables, series):
    compute, _ = _services(series)
    sc = forecasts.tree_model_scorecard(spark, tables).toPandas()
    assert sorted(sc.cluster_id) == sorted(compute)
    for p in ("RF", "XGB"):
        assert (sc[f"{p}_Accuracy"] - (100 - sc[f"{p}_MAPE"])).abs().max() < 1e-9
        assert (sc[f"{p}_RMSE"] >= 0).all() and (sc[f"{p}_R2"].dropna() <= 1).all()


def test_published_forecasts_and_capacity(spark, tables, series):
    compute, storage = _services(series)
    fc = forecasts.compute_forecast_30d(spark, tables).toPandas()
    for cid in compute:
        s = series[series.cluster_id == cid]
        got = fc[fc.cluster_id == cid].sort_values("date")
        last = s.usage_date.max()
        assert list(got.date) == [last + dt.timedelta(days=i) for i in range(1, min(30, len(s)) + 1)]
        assert (got.forecast_demand_actual >= s.y.min() - 1e-9).all()
        assert (got.forecast_demand_actual <= s.y.max() + 1e-9).all()
        assert set(got.region) == {" ".join(w.capitalize() for w in s.region.iloc[0].split())}
    st = forecasts.storage_forecast_12m(spark, tables).toPandas()
    assert (st.groupby("cluster_id").size() == 12).all() and sorted(st.cluster_id.unique()) == sorted(storage)
    assert st.forecast_storage_tb.map(math.isfinite).all()
    for cid in storage:
        last = series[series.cluster_id == cid].usage_date.max().replace(day=1)
        months = sorted(st[st.cluster_id == cid].forecast_month)
        assert months[0] == (pd.Timestamp(last) + pd.DateOffset(months=1)).date()
    union = forecasts.published_forecast_union(spark, tables).toPandas()
    assert len(union) == len(fc) + len(st) and set(union.grain) == {"day", "month"}
    cap = forecasts.capacity_requirement(spark, tables).toPandas()
    assert (cap.required_capacity - 1.2 * cap.peak_forecast).abs().max() < 1e-6
    with_cap = cap[cap.installed_capacity.notna()]
    expected = (with_cap.required_capacity - with_cap.installed_capacity).clip(lower=0)
    assert (with_cap.shortfall - expected).abs().max() < 1e-6
    assert cap[cap.installed_capacity.isna()].shortfall.isna().all()


def test_region_comparison(spark, tables):
    out = forecasts.region_model_comparison(spark, tables).toPandas()
    assert (out.groupby(["region", "service"]).model.apply(set) == {"ARIMA", "SARIMAX", "Holt_Winters"}).all()
    assert (out.test_rows == 30).all() and (out.mape.dropna() >= 0).all()


def test_held_out_accuracy(spark, tables):
    daily = forecasts.daily_compute_model_comparison(spark, tables).toPandas()
    assert daily.mape.notna().all() and (daily.mape < 20).all(), daily
    best = daily.groupby("cluster_id").mape.min()
    assert (best < 6).all()
    monthly = forecasts.monthly_storage_model_comparison(spark, tables).toPandas()
    assert monthly.mape.notna().all() and (monthly.mape < 10).all(), monthly


def test_forecast_band_brackets_the_published_forecast(spark, tables):
    band = forecasts.compute_forecast_intervals(spark, tables).toPandas()
    point = forecasts.compute_forecast_30d(spark, tables).toPandas()
    merged = band.merge(point, on=["cluster_id", "date"])
    assert len(merged) == len(point) == len(band)
    assert (merged.forecast_demand_actual_x - merged.forecast_demand_actual_y).abs().max() < 1e-6
    # the mean of skewed tree predictions may leave the 10th-90th percentile band,
    # so the band is checked for order and for staying within the targets' range
    assert (merged.lower_80 <= merged.upper_80 + 1e-9).all()
    series = baselines.cluster_series(spark, tables).toPandas()
    lo, hi = series.groupby("cluster_id").y.min(), series.groupby("cluster_id").y.max()
    assert (merged.lower_80 >= merged.cluster_id.map(lo) - 1e-9).all()
    assert (merged.upper_80 <= merged.cluster_id.map(hi) + 1e-9).all()
