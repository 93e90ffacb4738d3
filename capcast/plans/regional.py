"""Gold table, model scores and published forecasts per region.

A regional series is the daily sum over a region's clusters of one service. Its
features are computed from the series itself, so no feature feed is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capcast.functions.columns import is_service, zero_if_missing
from capcast.models import grouped
from capcast.operators.features import lag_features, seasonality_factor, weekly_growth
from capcast.operators.gold import GOLD_FEATURES, INDICATORS
from capcast.operators.series import MEASURES
from capcast.operators.versions import latest_version
from capcast.plans.baselines import region_daily_frame, region_series
from capcast.plans.forecasts import DAILY_HORIZON, monthly_errors, monthly_models, tree_scores
from capcast.sources.tables import read_table

KEYS = ["region", "service"]


def build_region_gold(demand: DataFrame, indicators: DataFrame) -> DataFrame:
    """One row per region, service and day, with features from earlier days only.

    Indicators are those of the month's latest vintage: missing values there
    are 0, and a month without a vintage leaves them null.
    """
    daily = region_daily_frame(demand).select(*KEYS, "usage_date", *MEASURES)
    daily = lag_features(daily, KEYS, "usage_units")
    daily = seasonality_factor(weekly_growth(daily, KEYS, "usage_units"), KEYS, "usage_units")
    months = latest_version(indicators.select("month", "published_at", *INDICATORS), ["month"], "published_at")
    months = months.select("month", *[zero_if_missing(c).alias(c) for c in INDICATORS])
    return (daily.join(months, F.trunc("usage_date", "month") == months["month"], "left")
            .select(*KEYS, "usage_date", *MEASURES, *GOLD_FEATURES))


def region_gold_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model-ready gold table at the grain of region, service and day."""
    return build_region_gold(read_table(spark, tables_dir, "demand_daily"),
                             read_table(spark, tables_dir, "market_indicators"))


def _model_rows(gold: DataFrame) -> DataFrame:
    """Regional gold rows with the target ``y`` and null features as 0."""
    y = F.when(is_service("service", "compute"), F.col("demand_actual")).otherwise(F.col("storage_tb"))
    return gold.select(*KEYS, "usage_date", y.alias("y"), *[F.coalesce(c, F.lit(0.0)).alias(c) for c in GOLD_FEATURES])


def forecast_region_compute(gold: DataFrame) -> DataFrame:
    rows = _model_rows(gold).where(is_service("service", "compute"))
    out = grouped.replay_forecast(rows, KEYS, grouped.random_forest(300, 10, 42), DAILY_HORIZON, GOLD_FEATURES)
    return out.select("date", "region", "service", F.col("yhat").alias("forecast_demand_actual"))


def region_compute_forecast_30d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next 30 days of compute demand per region: the forest's predictions for the
    region's last 30 feature rows, dated one to thirty days after its last date."""
    return forecast_region_compute(region_gold_build(spark, tables_dir))


def forecast_region_storage(demand: DataFrame) -> DataFrame:
    series = region_series(demand).where(is_service("service", "storage"))
    monthly = series.groupBy(*KEYS, F.trunc("usage_date", "month").alias("month")).agg(F.avg("y").alias("y"))
    out = grouped.monthly_calendar_forecast(monthly, KEYS, grouped.additive_trend_season(min_months=1), 12)
    return out.select("forecast_month", "region", "service", F.col("yhat").alias("forecast_storage_tb"))


def region_storage_forecast_12m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly storage per region for the 12 months after its history."""
    return forecast_region_storage(read_table(spark, tables_dir, "demand_daily"))


def compare_region_storage(gold: DataFrame) -> DataFrame:
    rows = _model_rows(gold).where(is_service("service", "storage"))
    monthly = rows.groupBy("region", F.trunc("usage_date", "month").alias("month")).agg(
        *[F.avg(c).alias(c) for c in ("y", *GOLD_FEATURES)])
    return monthly_errors(grouped.backtest(monthly, ["region"], monthly_models(), 1, "month", GOLD_FEATURES), ["region"])


def region_monthly_storage_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last-month backtest of five models on each region's monthly storage."""
    return compare_region_storage(region_gold_build(spark, tables_dir))


def score_region_trees(gold: DataFrame) -> DataFrame:
    return tree_scores(_model_rows(gold), KEYS)


def region_tree_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of forest and boosted trees on the last 30 days of each region and service."""
    return score_region_trees(region_gold_build(spark, tables_dir))
