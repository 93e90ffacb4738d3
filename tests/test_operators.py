"""Hand-checkable cases for the DataFrame operators."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from capcast.functions.columns import canonical_text
from capcast.models.baseline import moving_average_predictions
from capcast.operators import features
from capcast.operators.capacity import capacity_in_force
from capcast.operators.gold import assert_no_conflicts
from capcast.operators.metrics import score
from capcast.operators.series import holdout
from capcast.operators.versions import latest_version

D = dt.date


def test_conflicting_latest_rows_are_refused(spark):
    rows = [(1, 1, 5.0, None), (1, 2, 6.0, None), (1, 2, 6.0, None), (2, 1, None, 1.0)]
    schema = "cluster_id int, ingested_at int, a double, b double"
    assert_no_conflicts(spark.createDataFrame(rows, schema), ["cluster_id"], "ingested_at")
    for other in ((1, 2, 7.0, None), (2, 1, 1.0, None)):
        with pytest.raises(ValueError, match="differ"):
            assert_no_conflicts(spark.createDataFrame([*rows, other], schema), ["cluster_id"], "ingested_at")
    with pytest.raises(ValueError, match="differ"):
        assert_no_conflicts(spark.createDataFrame(rows, schema), ["cluster_id"])


def test_fill_calendar_carries_last_value(spark):
    df = spark.createDataFrame([(1, D(2024, 1, 1), 5.0), (1, D(2024, 1, 3), 7.0)], "k long, usage_date date, y double")
    rows = sorted(features.fill_calendar(df, ["k"], "y").collect(), key=lambda r: r.usage_date)
    assert [(r.y, r.filled) for r in rows] == [(5.0, False), (5.0, True), (7.0, False)]


def test_holdout_counts_rows(spark):
    rows = [(1, D(2024, 1, 1) + dt.timedelta(days=i), float(i)) for i in range(40)]
    rows += [(2, D(2024, 1, 1) + dt.timedelta(days=i), float(i)) for i in range(20)]
    df = spark.createDataFrame(rows, "k long, usage_date date, y double")
    counts = {(r.k, r.split): r["count"] for r in holdout(df, ["k"]).groupBy("k", "split").count().collect()}
    assert counts == {(1, "train"): 10, (1, "test"): 30, (2, "test"): 20}


def test_moving_average_waits_for_full_window(spark):
    df = spark.createDataFrame([(1, D(2024, 1, d), float(d)) for d in range(1, 5)], "k long, usage_date date, y double")
    rows = sorted(features.moving_averages(df, ["k"], "y", (3,)).collect(), key=lambda r: r.usage_date)
    assert [r.ma_3 for r in rows] == [None, None, 2.0, 3.0]


def test_calendar_lags_respect_gaps(spark):
    df = spark.createDataFrame([(1, D(2024, 1, 1), 10.0), (1, D(2024, 1, 2), 20.0), (1, D(2024, 1, 4), 40.0),
                                (1, D(2024, 1, 8), 80.0), (1, D(2024, 1, 9), None)],
                               "k long, usage_date date, u double")
    rows = {r.usage_date.day: r for r in features.lag_features(df, ["k"], "u").collect()}
    assert rows[2].usage_lag_1 == 10.0 and rows[4].usage_lag_1 is None
    assert rows[8].usage_lag_7 == 10.0 and rows[9].usage_lag_7 == 20.0 and rows[9].usage_lag_1 == 80.0
    g = {r.usage_date.day: r.week_over_week_growth for r in features.weekly_growth(df, ["k"], "u").collect()}
    assert g[9] == pytest.approx(80.0 / 10.0 - 1) and g[8] is None


def test_seasonality_factor_uses_only_earlier_days(spark):
    rows = [(1, D(2024, 1, 1) + dt.timedelta(days=i), 10.0 if i % 7 == 0 else 5.0) for i in range(15)]
    df = spark.createDataFrame(rows, "k long, usage_date date, u double")
    out = {r.usage_date: r.seasonality_factor for r in features.seasonality_factor(df, ["k"], "u").collect()}
    assert out[D(2024, 1, 1)] is None
    # day 14 (same weekday as days 0 and 7): earlier same-day mean 10, all-earlier mean (2*10 + 12*5)/14
    assert out[D(2024, 1, 15)] == pytest.approx(10.0 / ((2 * 10 + 12 * 5) / 14))


def test_metrics_hand_values(spark):
    df = spark.createDataFrame([(1, 100.0, 110.0), (1, 200.0, 180.0), (1, 400.0, 400.0)], "k long, y double, yhat double")
    r = score(df, ["k"]).first()
    assert r.mape == pytest.approx(6.666667, abs=1e-6)
    assert r.rmse == pytest.approx(12.909944, abs=1e-6)
    assert r.r2 == pytest.approx(0.989286, abs=1e-6)
    assert r.accuracy == pytest.approx(93.333333, abs=1e-6)
    assert r.mae == pytest.approx(10.0)
    assert r.smape == pytest.approx(6.683375, abs=1e-6)


def test_mape_skips_zero_actuals_and_r2_can_be_negative(spark):
    zero = spark.createDataFrame([(1, 0.0, 5.0), (1, 100.0, 110.0)], "k long, y double, yhat double")
    r = score(zero, ["k"], counts=True).first()
    assert r.mape == pytest.approx(10.0) and r.zero_actuals == 1
    off = spark.createDataFrame([(1, 1.0, 11.0), (1, 2.0, 12.0), (1, 3.0, 13.0)], "k long, y double, yhat double")
    assert score(off, ["k"]).first().r2 == pytest.approx(-149.0)
    flat = spark.createDataFrame([(1, 5.0, 4.0), (1, 5.0, 6.0)], "k long, y double, yhat double")
    assert score(flat, ["k"]).first().r2 is None


def test_moving_average_backtest_flat_forecast(spark):
    rows = [(1, D(2024, 1, 1) + dt.timedelta(days=i), float(i + 1)) for i in range(40)]
    df = spark.createDataFrame(rows, "k long, usage_date date, y double")
    pred = moving_average_predictions(df, ["k"], (7, 14))
    by_model = {}
    for r in pred.collect():
        by_model.setdefault(r.model, set()).add(r.yhat)
    assert by_model == {"MA_7": {7.0}, "MA_14": {None}}
    assert pred.where("model = 'MA_7'").count() == 30


def test_canonical_text(spark):
    df = spark.createDataFrame([(" norvale   EAST\t",), ("Solbrook",), (None,)], "r string")
    assert [r[0] for r in df.select(canonical_text("r")).collect()] == ["Norvale East", "Solbrook", None]


def test_latest_version_picks_greatest_order(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (2, 1, "z")], "k long, t long, v string")
    assert sorted(tuple(r) for r in latest_version(df, ["k"], "t").collect()) == [(1, 3, "c"), (2, 1, "z")]


def test_capacity_in_force_prefers_corrections(spark):
    ts = lambda s: dt.datetime.fromisoformat(s)
    cap = spark.createDataFrame([
        (1, 10, 100.0, ts("2021-12-01 00:00:00"), ts("2021-11-01 00:00:00")),
        (2, 10, 150.0, ts("2022-01-05 00:00:00"), ts("2021-12-20 00:00:00")),
        (3, 10, 160.0, ts("2022-01-05 00:00:00"), ts("2022-01-06 00:00:00")),   # correction of change 2
        (4, 10, None, ts("2022-01-09 00:00:00"), ts("2022-01-01 00:00:00")),
    ], "change_id long, cluster_id long, capacity_units double, effective_from timestamp, recorded_at timestamp")
    days = spark.createDataFrame([(10, D(2021, 11, 30)), (10, D(2022, 1, 4)), (10, D(2022, 1, 5)),
                                  (10, D(2022, 1, 10)), (11, D(2022, 1, 5))], "cluster_id long, usage_date date")
    out = {(r.cluster_id, r.usage_date): (r.change_id, r.capacity_units)
           for r in capacity_in_force(days, cap).collect()}
    assert out[(10, D(2021, 11, 30))] == (None, None)
    assert out[(10, D(2022, 1, 4))] == (1, 100.0)
    assert out[(10, D(2022, 1, 5))] == (3, 160.0)
    assert out[(10, D(2022, 1, 10))] == (4, None)
    assert out[(11, D(2022, 1, 5))] == (None, None)


def test_rolling_zscore_needs_full_history(spark):
    rows = [(1, D(2024, 1, 1) + dt.timedelta(days=i), float(i % 2)) for i in range(29)] + \
           [(1, D(2024, 1, 30), 100.0)]
    df = spark.createDataFrame(rows, "k long, usage_date date, y double")
    out = sorted(features.rolling_zscore(df, ["k"], "y", 28).collect(), key=lambda r: r.usage_date)
    assert all(r.z is None for r in out[:28])
    assert out[29].z > 3 and not math.isnan(out[29].z)


def test_rank_models_orders_by_mape_with_nulls_last(spark):
    from capcast.plans.forecasts import rank_models
    cmp = spark.createDataFrame([(1, "A", 3.0), (1, "B", None), (1, "C", 1.0), (2, "A", 2.0), (2, "B", 2.0),
                                 (2, "C", 9.0)], "cluster_id long, model string, mape double")
    out = {(r.scope, r.cluster_id, r.model): r["rank"] for r in rank_models(cmp, ["cluster_id"]).collect()}
    assert out[("series", 1, "C")] == 1 and out[("series", 1, "A")] == 2 and out[("series", 1, "B")] == 3
    assert out[("series", 2, "A")] == 1 and out[("series", 2, "B")] == 2
    assert out[("overall", None, "B")] == 1 and out[("overall", None, "A")] == 2 and out[("overall", None, "C")] == 3


def test_capacity_plan_shortfall(spark):
    from capcast.plans.forecasts import capacity_plan
    fc = spark.createDataFrame([(1, D(2025, 1, 30), 100.0), (1, D(2025, 1, 31), 150.0), (1, D(2025, 2, 1), 90.0),
                                (2, D(2025, 1, 30), 10.0)], "cluster_id long, date date, forecast_demand_actual double")
    cap = spark.createDataFrame([(7, 1, 200.0, dt.datetime(2025, 1, 31, 5), dt.datetime(2025, 1, 1)),
                                 (8, 1, 100.0, dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 1))],
                                "change_id long, cluster_id long, capacity_units double, effective_from timestamp, "
                                "recorded_at timestamp")
    out = {(r.cluster_id, r.month): r for r in capacity_plan(fc, cap).collect()}
    jan = out[(1, D(2025, 1, 1))]
    assert jan.peak_forecast == 150.0 and jan.required_capacity == pytest.approx(180.0)
    assert jan.installed_capacity == 100.0 and jan.shortfall == pytest.approx(80.0)   # in force on Jan 30
    feb = out[(1, D(2025, 2, 1))]
    assert feb.installed_capacity == 200.0 and feb.shortfall == 0.0
    none = out[(2, D(2025, 1, 1))]
    assert none.installed_capacity is None and none.shortfall is None


def test_runway_first_breach(spark):
    from capcast.plans.forecasts import runway
    fc = spark.createDataFrame([(1, D(2025, 1, 1), 50.0), (1, D(2025, 1, 2), 95.0), (1, D(2025, 1, 3), 99.0),
                                (2, D(2025, 1, 1), 10.0)], "cluster_id long, date date, forecast_demand_actual double")
    cap = spark.createDataFrame([(1, 1, 100.0, dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 1)),
                                 (2, 1, 200.0, dt.datetime(2025, 1, 3), dt.datetime(2024, 12, 1)),
                                 (3, 2, 100.0, dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 1))],
                                "change_id long, cluster_id long, capacity_units double, effective_from timestamp, "
                                "recorded_at timestamp")
    out = {r.cluster_id: r for r in runway(fc, cap).collect()}
    assert out[1].first_breach_date == D(2025, 1, 2) and out[1].breach_days == 1
    assert out[1].peak_utilization == pytest.approx(0.95)
    assert out[2].first_breach_date is None and out[2].breach_days == 0


def test_monthly_frame_can_drop_an_unfinished_last_month(spark):
    from capcast.plans.forecasts import gold_monthly
    rows = [(1, D(2024, 1, 1) + dt.timedelta(days=i), "East", "Storage", 1.0, 1.0, float(i)) for i in range(45)]
    gold = spark.createDataFrame(rows, "cluster_id long, usage_date date, region string, service string, "
                                       "demand_actual double, usage_units double, storage_tb double")
    for c in ("usage_lag_1", "usage_lag_7", "week_over_week_growth", "seasonality_factor", "cloud_demand_index",
              "gdp_growth", "inflation", "competitor_price_index"):
        gold = gold.withColumn(c, F.lit(0.0))
    assert sorted(r.month for r in gold_monthly(gold).collect()) == [D(2024, 1, 1), D(2024, 2, 1)]
    assert [r.month for r in gold_monthly(gold, complete_only=True).collect()] == [D(2024, 1, 1)]
