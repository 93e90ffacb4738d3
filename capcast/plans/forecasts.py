"""Backtests, model comparisons and published forecasts.

Daily series are per cluster: the compute target is demand_actual and the
storage target storage_tb. Monthly series average a storage cluster's days
per calendar month. The univariate models see only train targets; the tree
models are fitted on train rows and shown each test row's true features, as
the published comparison does, so their scores are not like for like.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capcast.functions.columns import is_service
from capcast.models import grouped, pooled
from capcast.models.baseline import WINDOWS, moving_average_predictions
from capcast.operators import gold as gold_ops
from capcast.operators.capacity import capacity_in_force
from capcast.operators.metrics import metric_exprs, mape_expr
from capcast.operators.series import series_tail
from capcast.plans.baselines import cluster_series, region_series
from capcast.plans.reports import gold_frame
from capcast.sources.tables import read_table

KEY = ["cluster_id"]
FEATURES = list(gold_ops.GOLD_FEATURES)
DAILY_HORIZON = 30


def gold_daily(gold: DataFrame, service: str | None = None) -> DataFrame:
    """Gold rows with target `y` and null-filled features, optionally one service."""
    frame = gold_ops.model_frame(gold)
    return frame.where(is_service("service", service)) if service else frame


def gold_monthly(gold: DataFrame, service: str = "storage", complete_only: bool = False) -> DataFrame:
    """Monthly means of the target and features per cluster of one service.

    A partial last month is rolled up like any other; with `complete_only`, a
    trailing month that the series has not reached the end of is left out, so
    it cannot become the test point.
    """
    frame = gold_daily(gold, service)
    if complete_only:
        last = Window.partitionBy("cluster_id")
        frame = (frame.withColumn("_series_end", F.max("usage_date").over(last))
                 .where(F.last_day("usage_date") <= F.col("_series_end")).drop("_series_end"))
    return (frame.groupBy("cluster_id", F.trunc("usage_date", "month").alias("month"))
            .agg(F.avg("y").alias("y"), *[F.avg(c).alias(c) for c in FEATURES],
                 F.first("region").alias("region"), F.first("service").alias("service")))


def daily_frame(spark: SparkSession, tables_dir: str, service: str | None = None) -> DataFrame:
    return gold_daily(gold_frame(spark, tables_dir), service)


def monthly_frame(spark: SparkSession, tables_dir: str, service: str = "storage") -> DataFrame:
    return gold_monthly(gold_frame(spark, tables_dir), service)


def _mape_table(pred: DataFrame, keys: list[str]) -> DataFrame:
    return pred.groupBy(*keys, "model").agg(mape_expr().alias("mape"),
                                            F.count(F.lit(1)).cast("int").alias("test_rows"))


def _daily_models(rf: bool = True, boosted: bool = True) -> list[grouped.Model]:
    models = [grouped.auto_arima(), grouped.seasonal_arima(7), grouped.holt_winters(7)]
    if rf:
        models.append(grouped.random_forest(300, 10, 42))
    if boosted:
        models.append(grouped.boosted_trees(300, 6, 0.05, 0.9, 0.9, 42))
    return models


def compare_daily_compute(gold: DataFrame) -> DataFrame:
    frame = gold_daily(gold, "compute")
    return _mape_table(grouped.backtest(frame, KEY, _daily_models(), DAILY_HORIZON, features=FEATURES), KEY)


def daily_compute_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAPE of ARIMA, seasonal ARIMA, Holt-Winters, forest and boosted trees per compute cluster."""
    return compare_daily_compute(gold_frame(spark, tables_dir))


def daily_storage_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAPE of moving averages and the five fitted models per storage cluster."""
    return compare_daily_storage(gold_frame(spark, tables_dir))


def compare_daily_storage(gold: DataFrame) -> DataFrame:
    frame = gold_daily(gold, "storage")
    fitted = grouped.backtest(frame, KEY, _daily_models(), DAILY_HORIZON, features=FEATURES)
    baseline = moving_average_predictions(frame.select("cluster_id", "usage_date", "y"), KEY)
    both = baseline.select(*fitted.columns).unionByName(fitted)
    return _mape_table(both, KEY)


def monthly_models() -> list[grouped.Model]:
    """ARIMA, Holt's trend, both tree models and trend plus yearly season."""
    return [grouped.auto_arima(), grouped.holt_trend(), grouped.random_forest(300, 10, 42),
            grouped.boosted_trees(300, 5, 0.05, 1.0, 1.0, 42), grouped.additive_trend_season()]


def monthly_storage_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last-month backtest of five models on each storage cluster's monthly means."""
    return compare_monthly_storage(gold_frame(spark, tables_dir))


def compare_monthly_storage(gold: DataFrame) -> DataFrame:
    return monthly_errors(grouped.backtest(gold_monthly(gold, "storage"), KEY, monthly_models(), 1, "month", FEATURES), KEY)


def monthly_errors(pred: DataFrame, keys: list[str]) -> DataFrame:
    """Actual, forecast and MAPE of each series' single test month."""
    mape = F.try_divide(100 * F.abs(F.col("y") - F.col("yhat")), F.when(F.col("y") != 0, F.abs(F.col("y"))))
    return pred.select(*keys, "model", "month", F.col("y").alias("actual"),
                       F.col("yhat").alias("forecast"), mape.alias("mape"))


def _single_model_backtest(spark: SparkSession, tables_dir: str, model: grouped.Model) -> DataFrame:
    pred = grouped.backtest(cluster_series(spark, tables_dir), KEY, [model], DAILY_HORIZON)
    return pred.select("cluster_id", "usage_date", "y", "yhat")


def auto_arima_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Automatic-order ARIMA forecasts of every cluster's 30 test rows."""
    return _single_model_backtest(spark, tables_dir, grouped.auto_arima())


def seasonal_arima_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ARIMA(1,1,1)(1,1,1)_7 forecasts of every cluster's 30 test rows."""
    return _single_model_backtest(spark, tables_dir, grouped.seasonal_arima(7))


def holt_winters_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Additive Holt-Winters (weekly season) forecasts of every cluster's 30 test rows."""
    return _single_model_backtest(spark, tables_dir, grouped.holt_winters(7))


def _tree_backtest(spark: SparkSession, tables_dir: str, model: grouped.Model) -> DataFrame:
    pred = grouped.backtest(daily_frame(spark, tables_dir), KEY, [model], DAILY_HORIZON, features=FEATURES)
    return pred.select("cluster_id", "usage_date", "y", "yhat")


def random_forest_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-cluster forest on the eight gold features, predicting the 30 test rows."""
    return _tree_backtest(spark, tables_dir, grouped.random_forest(300, 10, 42))


def boosted_trees_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-cluster boosted trees on the eight gold features, predicting the 30 test rows."""
    return _tree_backtest(spark, tables_dir, grouped.boosted_trees(300, 6, 0.05, 0.9, 0.9, 42))


def new_cluster_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts of every cluster's 30 test rows as if it were new, by a forest learnt from other clusters."""
    frame = daily_frame(spark, tables_dir).withColumn("is_compute", is_service("service", "compute").cast("double"))
    return pooled.forecast_unseen_series(frame, "cluster_id", [*FEATURES, "is_compute"], ("usage_lag_1", "usage_lag_7"), DAILY_HORIZON)


def _monthly_single(spark: SparkSession, tables_dir: str, model: grouped.Model) -> DataFrame:
    frame = monthly_frame(spark, tables_dir, "storage")
    pred = grouped.backtest(frame, KEY, [model], 1, date_col="month")
    return pred.select("cluster_id", "month", F.col("y").alias("actual"), F.col("yhat").alias("forecast"))


def holt_trend_monthly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holt's additive trend on each storage cluster's monthly means, last month held out."""
    return _monthly_single(spark, tables_dir, grouped.holt_trend())


def additive_monthly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend plus yearly season on each storage cluster's monthly means, last month held out."""
    return _monthly_single(spark, tables_dir, grouped.additive_trend_season())


def tree_model_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAPE, RMSE, R² and accuracy of forest and boosted trees side by side per compute cluster."""
    return scorecard(gold_frame(spark, tables_dir))


def scorecard(gold: DataFrame) -> DataFrame:
    return tree_scores(gold_daily(gold, "compute"), KEY).drop("test_rows")


def tree_scores(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Errors of forest and boosted trees over each series' last 30 rows, side by side.

    Both models are fitted in one grouped map, and one aggregate scores them.
    """
    pred = grouped.backtest(rows, keys, [grouped.random_forest(300, 10, 42),
                                         grouped.boosted_trees(300, 6, 0.05, 0.9, 0.9, 42)],
                            DAILY_HORIZON, features=FEATURES)
    names = {"mape": "MAPE", "rmse": "RMSE", "r2": "R2", "accuracy": "Accuracy"}
    wide = pred.groupBy(*keys).pivot("model", ["Random_Forest", "XGBoost"]).agg(
        *[v.alias(names[k]) for k, v in metric_exprs(tuple(names)).items()], F.count(F.lit(1)).cast("int").alias("rows"))
    return wide.select(*keys, *[F.col(f"{model}_{n}").alias(f"{prefix}_{n}") for model, prefix in
                                (("Random_Forest", "RF"), ("XGBoost", "XGB")) for n in names.values()],
                       F.col("Random_Forest_rows").alias("test_rows"))


def region_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ARIMA, seasonal ARIMA and Holt-Winters MAPE per region and service series."""
    return compare_regions(read_table(spark, tables_dir, "demand_daily"))


def compare_regions(demand: DataFrame) -> DataFrame:
    keys = ["region", "service"]
    series = region_series(demand)
    pred = grouped.backtest(series, keys, _daily_models(rf=False, boosted=False), DAILY_HORIZON)
    return _mape_table(pred, keys)


def compute_forecast_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_compute(gold_frame(spark, tables_dir))


def forecast_compute(gold: DataFrame) -> DataFrame:
    frame = gold_daily(gold, "compute")
    out = grouped.replay_forecast(frame, KEY, grouped.random_forest(300, 10, 42), DAILY_HORIZON,
                                  FEATURES, carry=("region", "service"))
    return out.select("date", "cluster_id", "region", "service", F.col("yhat").alias("forecast_demand_actual"))


def compute_forecast_30d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next 30 days per compute cluster: the forest's predictions for its last 30
    feature rows, dated one to thirty days after its last date."""
    return compute_forecast_frame(spark, tables_dir)


def best_model_forecast_30d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next 30 days of every cluster by the model, moving averages included, that
    forecast its last 30 days best."""
    models = [*[grouped.moving_average(n) for n in WINDOWS], *_daily_models(rf=False, boosted=False)]
    return grouped.best_model_forecast(cluster_series(spark, tables_dir), KEY, models, DAILY_HORIZON)


def published_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How wrong the published compute forecast would have been at twelve month
    ends (December 2023 to November 2024), beside a 7-day moving average."""
    return backtest_published(gold_frame(spark, tables_dir), dt.date(2023, 12, 1), dt.date(2024, 11, 1))


def backtest_published(gold: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Repeat the published forecast at the end of each month, from the rows up to then, and score it."""
    keys = ["cluster_id", "cutoff"]
    rows = gold_daily(gold, "compute")
    months = F.sequence(F.lit(first_month), F.lit(last_month), F.expr("interval 1 month"))
    seen = rows.withColumn("cutoff", F.explode(F.transform(months, F.last_day))).where("usage_date <= cutoff")
    forecast = grouped.replay_forecast(seen, keys, grouped.random_forest(300, 10, 42), DAILY_HORIZON, FEATURES)
    baseline = series_tail(seen.select(*keys, "usage_date", "y"), keys, 7).groupBy(*keys).agg(
        F.when(F.count(F.lit(1)) == 7, F.avg("y")).alias("mean_y"))
    actual = rows.where("y <> 0").select("cluster_id", F.col("usage_date").alias("date"), "y")
    error = lambda guess: 100 * F.avg(F.abs(F.col("y") - F.col(guess)) / F.abs("y"))
    return (forecast.join(actual, ["cluster_id", "date"], "left").join(baseline, keys).groupBy(*keys)
            .agg(error("yhat").alias("published_mape"), error("mean_y").alias("baseline_mape"),
                 F.count("y").cast("int").alias("scored_days")))


def storage_forecast_12m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly storage per storage cluster for the 12 months after its history."""
    return forecast_storage(gold_frame(spark, tables_dir))


def forecast_storage(gold: DataFrame) -> DataFrame:
    frame = gold_monthly(gold, "storage")
    # published forecasts must exist for every cluster: short histories get fewer
    # seasonal terms, or the last value below three months
    out = grouped.monthly_calendar_forecast(frame, KEY, grouped.additive_trend_season(min_months=1), 12,
                                            carry=("region", "service"))
    return out.select("forecast_month", "cluster_id", "region", "service",
                      F.col("yhat").alias("forecast_storage_tb"))


def capacity_requirement(spark: SparkSession, tables_dir: str, headroom: float = 0.2) -> DataFrame:
    """Required capacity per cluster and month from the 30-day compute forecast,
    against the capacity installed on the month's first forecast date."""
    return capacity_plan(compute_forecast_frame(spark, tables_dir),
                         read_table(spark, tables_dir, "cluster_capacity"), headroom)


def capacity_plan(fc: DataFrame, capacity: DataFrame, headroom: float = 0.2) -> DataFrame:
    monthly = fc.groupBy("cluster_id", F.trunc("date", "month").alias("month")).agg(
        F.max("forecast_demand_actual").alias("peak_forecast"), F.min("date").alias("first_date"))
    with_cap = capacity_in_force(monthly, capacity, "first_date")
    required = F.col("peak_forecast") * (1 + headroom)
    return with_cap.select(
        "cluster_id", "month", "peak_forecast", required.alias("required_capacity"),
        F.col("capacity_units").alias("installed_capacity"),
        F.when(F.col("capacity_units").isNotNull(),
               F.greatest(F.lit(0.0), required - F.col("capacity_units"))).alias("shortfall"))


def published_forecast_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both published forecasts in one long table for the dashboard."""
    gold = gold_frame(spark, tables_dir)
    return forecast_union(forecast_compute(gold), forecast_storage(gold))


def forecast_union(compute: DataFrame, storage: DataFrame) -> DataFrame:
    daily = compute.select(
        "cluster_id", "region", "service", F.lit("day").alias("grain"), F.col("date").alias("period_start"),
        F.lit("demand_actual").alias("measure"), F.col("forecast_demand_actual").alias("forecast"))
    monthly = storage.select(
        "cluster_id", "region", "service", F.lit("month").alias("grain"),
        F.col("forecast_month").alias("period_start"), F.lit("storage_tb").alias("measure"),
        F.col("forecast_storage_tb").alias("forecast"))
    return daily.unionByName(monthly)


def rank_models(comparison: DataFrame, keys: list[str]) -> DataFrame:
    """Rank models by MAPE within each series (nulls last, then model name)
    and overall by mean MAPE across series. The overall ranking sorts one row
    per model, a table bounded by the number of models."""
    w = Window.partitionBy(*keys).orderBy(F.col("mape").isNull(), "mape", "model")
    per_series = comparison.select(F.lit("series").alias("scope"), *keys, "model", "mape",
                                   F.row_number().over(w).cast("int").alias("rank"))
    overall = comparison.groupBy("model").agg(F.avg("mape").alias("mape"))
    w_all = Window.orderBy(F.col("mape").isNull(), "mape", "model")
    overall = overall.select(F.lit("overall").alias("scope"), *[F.lit(None).cast(comparison.schema[k].dataType)
                                                                 .alias(k) for k in keys],
                             "model", "mape", F.row_number().over(w_all).cast("int").alias("rank"))
    return per_series.unionByName(overall)


def model_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which model forecasts each compute cluster best over its last 30 days, and
    which is best overall: the daily compute comparison ranked by MAPE."""
    return rank_models(compare_daily_compute(gold_frame(spark, tables_dir)), KEY)


def runway(fc: DataFrame, capacity: DataFrame, limit: float = 0.9) -> DataFrame:
    """Per cluster, the first forecast day whose demand exceeds `limit` of the
    capacity in force that day (null when none does), with the peak
    utilisation over the horizon."""
    daily = capacity_in_force(fc.withColumnRenamed("date", "usage_date"), capacity)
    cap = F.col("capacity_units")
    util = F.try_divide(F.col("forecast_demand_actual"), F.when(cap > 0, cap))
    marked = daily.withColumn("utilization", util)
    return marked.groupBy("cluster_id").agg(
        F.min(F.when(F.col("utilization") > limit, F.col("usage_date"))).alias("first_breach_date"),
        F.max("utilization").alias("peak_utilization"),
        F.min("usage_date").alias("horizon_start"), F.max("usage_date").alias("horizon_end"),
        F.count(F.when(F.col("utilization") > limit, 1)).cast("int").alias("breach_days"))


def capacity_runway(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When does each compute cluster's forecast demand first pass 90% of its
    installed capacity within the published 30-day horizon?"""
    return runway(compute_forecast_frame(spark, tables_dir), read_table(spark, tables_dir, "cluster_capacity"))


def compute_forecast_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published 30-day compute forecast with an 80% band: the 10th and 90th
    percentile of the forest's 300 tree predictions for each day, since
    capacity is planned against the upper side."""
    frame = gold_daily(gold_frame(spark, tables_dir), "compute")
    out = grouped.replay_forecast(frame, KEY, grouped.random_forest_band(300, 10, 42), DAILY_HORIZON,
                                  FEATURES, carry=("region", "service"), band=True)
    return out.select("date", "cluster_id", "region", "service", F.col("yhat").alias("forecast_demand_actual"),
                      F.col("lower").alias("lower_80"), F.col("upper").alias("upper_80"))
