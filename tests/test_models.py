"""Forecaster properties: planted signals are recovered, forecasts have the
right shape, and held-out targets never leak into the forecasts."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from capcast.models import grouped, trees
from capcast.models.additive import additive_forecast
from capcast.models.arima import _sarima_residuals, auto_arima_forecast, seasonal_arima_forecast
from capcast.models.smoothing import _hw_init, _hw_run, holt_filter, holt_forecast, holt_winters_forecast
from capcast.models.trees import fit_boosted, fit_forest, predict_boosted, predict_forest


def test_holt_recursion_law():
    assert holt_filter([12, 15, 15], 10, 2, 0.5, 0.5) == pytest.approx((15.875, 1.8125))


def test_holt_continues_a_line():
    assert holt_forecast([10.0, 12, 14, 16, 18], 2) == pytest.approx([20.0, 22.0])
    assert holt_forecast([1.0, 2.0], 1) is None


def test_holt_winters_continues_line_and_weekly_pattern():
    t = np.arange(240)
    y = 100 + t + 10 * (t % 7)
    f = holt_winters_forecast(y[:210], 30)
    assert np.max(np.abs(f - y[210:]) / y[210:]) < 0.01
    assert holt_winters_forecast(y[:13], 5) is None


def test_holt_winters_follows_the_plain_recursion():
    y = np.random.default_rng(1).normal(50, 5, 60)
    weights = np.array([[0.3, 0.9], [0.1, 0.0], [0.2, 1.0]])
    errors, levels, trends, seasons = _hw_run(y, 7, *weights)
    for j, (alpha, beta, gamma) in enumerate(weights.T):
        level, trend, season = _hw_init(y, 7)
        total = 0.0
        for t, v in enumerate(y):
            old, s = level, season[t % 7]
            total += (v - old - trend - s) ** 2
            level = alpha * (v - s) + (1 - alpha) * (old + trend)
            trend = beta * (level - old) + (1 - beta) * trend
            season[t % 7] = gamma * (v - level) + (1 - gamma) * s
        assert (errors[j], levels[j], trends[j]) == pytest.approx((total, level, trend))
        assert seasons[:, j] == pytest.approx(season)


@pytest.mark.parametrize("theta, stheta", [(-0.4, -0.6), (0.999, -0.999), (0.0, 0.0)])
def test_seasonal_residuals_follow_the_plain_recursion(theta, stheta):
    w, s, phi, sphi = np.random.default_rng(2).normal(0, 3, 90), 7, 0.5, -0.3
    e = np.zeros(len(w))
    for t in range(s + 1, len(w)):
        e[t] = (w[t] - phi * w[t - 1] - sphi * w[t - s] + phi * sphi * w[t - s - 1]
                - theta * e[t - 1] - stheta * e[t - s] - theta * stheta * e[t - s - 1])
    assert _sarima_residuals(w, s, phi, sphi, theta, stheta) == pytest.approx(e, abs=1e-9)


def test_seasonal_arima_continues_pattern():
    t = np.arange(240)
    y = 100 + t + 10 * (t % 7)
    f = seasonal_arima_forecast(y[:210], 30)
    assert np.max(np.abs(f - y[210:]) / y[210:]) < 0.01
    assert seasonal_arima_forecast(y[:29], 5) is None


def test_auto_arima_decays_to_mean_and_keeps_constants():
    rng = np.random.default_rng(7)
    x = np.zeros(600)
    for i in range(1, 600):
        x[i] = 0.7 * x[i - 1] + rng.normal()
    y = 50 + x
    f = auto_arima_forecast(y, 40)
    assert abs(f[-1] - y.mean()) < abs(y[-1] - y.mean()) + 0.5
    assert abs(f[-1] - 50) < 1.5
    assert auto_arima_forecast(np.full(40, 5.0), 3) == pytest.approx([5.0, 5.0, 5.0])
    assert auto_arima_forecast(np.arange(9.0), 3) is None


def test_additive_continues_line_plus_yearly_sine():
    months = np.arange(60)
    moy = months % 12 + 1
    y = 500 + 10 * months + 50 * np.sin(2 * np.pi * (moy - 1) / 12)
    f = additive_forecast(months[:48], moy[:48], y[:48], months[48:], moy[48:])
    assert np.max(np.abs(f - y[48:]) / y[48:]) < 0.02
    assert additive_forecast(months[:11], moy[:11], y[:11], months[11:12], moy[11:12]) is None


def test_trees_learn_a_step_and_forest_stays_in_range():
    rng = np.random.default_rng(3)
    X = rng.normal(size=(600, 8))
    y = np.where(X[:, 2] > 0.1, 80.0, 10.0)
    Xt = rng.normal(size=(100, 8))
    yt = np.where(Xt[:, 2] > 0.1, 80.0, 10.0)
    r2 = lambda p: 1 - np.sum((yt - p) ** 2) / np.sum((yt - yt.mean()) ** 2)
    forest = predict_forest(fit_forest(X, y, n_trees=50), Xt)
    assert r2(forest) > 0.9 and forest.min() >= y.min() and forest.max() <= y.max()
    boosted = predict_boosted(fit_boosted(X, y, rounds=200, subsample=0.9, colsample=0.9), Xt)
    assert r2(boosted) > 0.9


def test_forest_grows_only_the_branches_that_asked_rows_take(monkeypatch):
    rng = np.random.default_rng(4)
    X, y = rng.normal(size=(300, 4)), rng.normal(size=300)
    forest, nodes, best_splits = fit_forest(X, y, n_trees=10), [], trees._best_splits
    together = predict_forest(forest, X[:20])

    def counted(*args):
        nodes.append(len(args[5]))
        return best_splits(*args)

    monkeypatch.setattr(trees, "_best_splits", counted)
    alone = [predict_forest(forest, X[i:i + 1])[0] for i in range(20)]
    assert alone == pytest.approx(together.tolist(), rel=1e-12)
    assert max(nodes) <= 10


def test_boosted_series_fitted_together_are_forecast_as_alone(spark, monkeypatch):
    rows = [(key, dt.date(2022, 1, 1) + dt.timedelta(days=i), float(10 + i % 7 * (key or 3)), float(i % 7 if key != 2 else 0))
            for key in (1, 2, None, 2 ** 60 + 1) for i in range(60)]
    frame = spark.createDataFrame(rows, "cluster_id long, usage_date date, y double, f double")
    forecast = lambda: {(r.cluster_id, r.usage_date): r.yhat for r in grouped.backtest(
        frame, ["cluster_id"], [grouped.boosted_trees(rounds=20)], 10, features=["f"]).collect()}
    alone = forecast()
    monkeypatch.setattr(grouped, "SLOT_LIMIT_PER_CORE", 0)
    assert grouped.spread_series(frame, ["cluster_id"], 6)[1] == ["_slot"]
    assert forecast() == alone
    assert {key for key, _ in alone} == {1, 2, None, 2 ** 60 + 1}
    assert all((yhat is None) == (key == 2) for (key, _), yhat in alone.items())  # a constant feature leaves nothing to learn


def _series_frame(spark, n_rows: dict, seed: int = 0):
    rng = np.random.default_rng(seed)
    rows = []
    for k, n in n_rows.items():
        for i in range(n):
            y = 1000 + 2 * i + 30 * (i % 7) + rng.normal(0, 5)
            rows.append((k, dt.date(2022, 1, 1) + dt.timedelta(days=i), float(y), float(i % 7), float(i)))
    return spark.createDataFrame(rows, "cluster_id long, usage_date date, y double, f1 double, f2 double")


def test_grouped_backtest_shape_and_isolation(spark):
    frame = _series_frame(spark, {1: 200, 2: 45, 3: 5})
    models = [grouped.auto_arima(), grouped.holt_winters(7), grouped.seasonal_arima(7),
              grouped.random_forest(20, 6), grouped.boosted_trees(30, 3)]
    pred = grouped.backtest(frame, ["cluster_id"], models, 30, features=["f1", "f2"]).toPandas()
    counts = pred.groupby(["cluster_id", "model"]).size()
    assert (counts.loc[1] == 30).all() and (counts.loc[2] == 30).all() and (counts.loc[3] == 5).all()
    one = pred[pred.cluster_id == 1]
    assert one.yhat.notna().all() and np.isfinite(one.yhat).all()
    two = pred[pred.cluster_id == 2].set_index("model").yhat
    assert two.loc["SARIMAX"].isna().all() and two.loc["Holt_Winters"].notna().all()
    assert pred[pred.cluster_id == 3].yhat.isna().all()


def test_test_targets_do_not_move_forecasts(spark):
    frame = _series_frame(spark, {1: 120})
    models = [grouped.auto_arima(), grouped.holt_winters(7), grouped.random_forest(10, 4)]
    a = grouped.backtest(frame, ["cluster_id"], models, 30, features=["f1", "f2"]).toPandas()
    from pyspark.sql import functions as F
    shifted = frame.withColumn("y", F.when(F.col("usage_date") >= F.lit(dt.date(2022, 4, 1)), F.col("y") * 3)
                               .otherwise(F.col("y")))
    b = grouped.backtest(shifted, ["cluster_id"], models, 30, features=["f1", "f2"]).toPandas()
    key = ["model", "usage_date"]
    merged = a.merge(b, on=key)
    assert np.allclose(merged.yhat_x, merged.yhat_y)


def test_replay_forecast_dates_last_rows_forward(spark):
    frame = _series_frame(spark, {1: 50})
    out = grouped.replay_forecast(frame, ["cluster_id"], grouped.random_forest(10, 4), 30, ["f1", "f2"]).toPandas()
    out = out.sort_values("date")
    assert len(out) == 30
    assert out.date.iloc[0] == dt.date(2022, 1, 1) + dt.timedelta(days=50)
    assert out.date.iloc[-1] == dt.date(2022, 1, 1) + dt.timedelta(days=79)


def test_monthly_calendar_forecast_gives_month_starts(spark):
    rows = [(1, (pd.Timestamp("2021-01-01") + pd.DateOffset(months=i)).date(),
             float(500.0 + 10 * i + 50 * np.sin(2 * np.pi * i / 12))) for i in range(48)]
    frame = spark.createDataFrame(rows, "cluster_id long, month date, y double")
    out = grouped.monthly_calendar_forecast(frame, ["cluster_id"], grouped.additive_trend_season(), 12).toPandas()
    assert list(out.sort_values("forecast_month").forecast_month) == [
        (pd.Timestamp("2025-01-01") + pd.DateOffset(months=i)).date() for i in range(12)]
    assert np.isfinite(out.yhat).all()


def test_additive_forecast_short_histories():
    months = np.arange(8)
    y = 100.0 + 3 * months
    f = additive_forecast(months, months % 12 + 1, y, np.arange(8, 20), np.arange(8, 20) % 12 + 1, min_points=1)
    assert f is not None and np.all(np.isfinite(f))
    assert additive_forecast(months[:2], months[:2] + 1, y[:2], [2, 3], [3, 4], min_points=1) == pytest.approx([103.0, 103.0])
    assert additive_forecast(months, months % 12 + 1, y, [8], [9]) is None      # backtest rule: 12 months needed


def test_storage_forecast_for_a_short_cluster(spark):
    rows = [(9, (pd.Timestamp("2024-06-01") + pd.DateOffset(months=i)).date(), float(50 + i)) for i in range(5)]
    frame = spark.createDataFrame(rows, "cluster_id long, month date, y double")
    out = grouped.monthly_calendar_forecast(frame, ["cluster_id"], grouped.additive_trend_season(min_months=1), 12)
    assert out.where("yhat IS NOT NULL").count() == 12


def test_fits_ignore_row_order_and_partitioning(spark):
    frame = _series_frame(spark, {1: 120, 2: 90, 3: 60}, seed=5)
    models = [grouped.auto_arima(), grouped.holt_winters(7), grouped.random_forest(15, 5), grouped.boosted_trees(20, 3)]
    def run(df):
        out = grouped.backtest(df, ["cluster_id"], models, 30, features=["f1", "f2"]).toPandas()
        return out.sort_values(["cluster_id", "model", "usage_date"]).reset_index(drop=True)
    base = run(frame)
    shuffled = run(frame.orderBy(F.rand(11)).repartition(7))
    again = run(frame)
    assert np.allclose(base.yhat, shuffled.yhat, equal_nan=True)
    assert np.array_equal(base.yhat.to_numpy(), again.yhat.to_numpy(), equal_nan=True)
