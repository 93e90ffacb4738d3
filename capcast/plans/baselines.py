"""Moving-average backtests and the error reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capcast.functions.columns import canonical_text, zero_if_missing
from capcast.models.baseline import moving_average_predictions
from capcast.operators.metrics import ALL_METRICS, mape_expr, score
from capcast.operators.series import MEASURES, kept_demand, target_series
from capcast.sources.tables import read_table


def cluster_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return target_series(read_table(spark, tables_dir, "demand_daily"))


def _ma_summary(pred: DataFrame, keys: list[str]) -> DataFrame:
    return pred.groupBy(*keys, "model").agg(
        F.max("yhat").alias("forecast_value"),
        mape_expr().alias("mape"),
        F.count(F.lit(1)).cast("int").alias("test_rows"),
        F.count(F.when(F.col("y") == 0, 1)).cast("int").alias("zero_actuals"),
    )


def moving_average_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cluster and window (7, 14, 30 rows): the flat forecast made from the
    last n train rows, its MAPE over the 30 test rows, and how many test rows
    had a zero actual (left out of MAPE)."""
    pred = moving_average_predictions(cluster_series(spark, tables_dir), ["cluster_id"])
    return _ma_summary(pred, ["cluster_id"]).select(
        "cluster_id", "model", "forecast_value", "mape", "test_rows", "zero_actuals")


def forecast_error_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAPE, RMSE, R², accuracy, MAE and SMAPE of each moving-average window."""
    pred = moving_average_predictions(cluster_series(spark, tables_dir), ["cluster_id"])
    return score(pred, ["cluster_id", "model"], ALL_METRICS).select(
        "cluster_id", "model", *ALL_METRICS)


def best_baseline_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The moving-average window with the lowest MAPE per cluster (nulls last,
    ties to the shorter window)."""
    summary = moving_average_backtest(spark, tables_dir).withColumn(
        "_n", F.regexp_extract("model", r"(\d+)$", 1).cast("int"))
    rank = F.struct(F.col("mape").isNull(), F.col("mape"), F.col("_n"))
    return summary.groupBy("cluster_id").agg(
        F.min_by("model", rank).alias("best_model"),
        F.min("mape").alias("mape"),
        F.count("mape").cast("int").alias("windows_scored"),
    )


def region_daily_frame(demand: DataFrame) -> DataFrame:
    """Kept cluster rows summed per canonical region, service and day."""
    kept = kept_demand(demand)
    return (kept.select(canonical_text("region").alias("region"),
                        canonical_text("service").alias("service"),
                        "usage_date", *[zero_if_missing(m).alias(m) for m in MEASURES])
            .groupBy("region", "service", "usage_date")
            .agg(*[F.sum(m).alias(m) for m in MEASURES],
                 F.count(F.lit(1)).cast("int").alias("clusters")))


def region_daily_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily demand per region and service: the grain the forecasts are made at."""
    return region_daily_frame(read_table(spark, tables_dir, "demand_daily"))


def region_series(demand: DataFrame) -> DataFrame:
    daily = region_daily_frame(demand)
    y = F.when(F.col("service") == "Compute", F.col("demand_actual")).otherwise(F.col("storage_tb"))
    return daily.select("region", "service", "usage_date", y.alias("y"))


def region_moving_average_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moving-average windows backtested on each region and service series."""
    keys = ["region", "service"]
    pred = moving_average_predictions(region_series(read_table(spark, tables_dir, "demand_daily")), keys)
    return _ma_summary(pred, keys).select(*keys, "model", "forecast_value", "mape")


def accuracy_monitor(spark: SparkSession, tables_dir: str, window: int = 7, span: int = 28,
                     limit: float = 10.0) -> DataFrame:
    """Rolling MAPE of a one-step moving-average forecast, flagged over `limit`."""
    s = cluster_series(spark, tables_dir)
    w = Window.partitionBy("cluster_id").orderBy("usage_date")
    prev = w.rowsBetween(-window, -1)
    forecast = F.when(F.count("y").over(prev) >= window, F.avg("y").over(prev))
    ape = F.when(F.col("y") != 0, F.abs(F.col("y") - F.col("forecast")) / F.abs(F.col("y")))
    rolling = 100 * F.avg("ape").over(w.rowsBetween(1 - span, 0))
    out = (s.withColumn("forecast", forecast).withColumn("ape", ape)
           .withColumn("rolling_mape", rolling))
    return out.select("cluster_id", "usage_date", "y", "forecast", "rolling_mape",
                      F.coalesce(F.col("rolling_mape") > limit, F.lit(False)).alias("flagged"))
