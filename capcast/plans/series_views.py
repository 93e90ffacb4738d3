"""Per-cluster series views: splits, tails, features, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capcast.functions.columns import nan_to_null
from capcast.operators import features
from capcast.operators.series import HORIZON, holdout, kept_demand, series_tail as tail_rows
from capcast.plans.baselines import cluster_series
from capcast.sources.tables import read_table

KEY = ["cluster_id"]


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kept_demand(read_table(spark, tables_dir, "demand_daily"))


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last 30 rows of each cluster are test, earlier rows train."""
    return holdout(cluster_series(spark, tables_dir), KEY).select(
        "cluster_id", "usage_date", "y", F.col("rows_from_end").cast("int"), "split")


def series_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest 30 kept rows of every cluster, newest first."""
    return tail_rows(_kept(spark, tables_dir), KEY).select(
        "cluster_id", "usage_date", F.col("position").cast("int"),
        "demand_actual", "usage_units", "storage_tb")


def moving_average_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 7, 14 and 30 row means of the target."""
    s = features.moving_averages(cluster_series(spark, tables_dir), KEY, "y")
    return s.select("cluster_id", "usage_date", "y", "ma_7", "ma_14", "ma_30")


def _usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _kept(spark, tables_dir).select(
        "cluster_id", "usage_date", nan_to_null("usage_units").alias("usage_units"))


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage one and seven calendar days earlier."""
    out = features.lag_features(_usage(spark, tables_dir), KEY, "usage_units")
    return out.select("cluster_id", "usage_date", "usage_units", "usage_lag_1", "usage_lag_7")


def weekly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-over-week growth of usage from the two days before the current one."""
    out = features.weekly_growth(_usage(spark, tables_dir), KEY, "usage_units")
    return out.select("cluster_id", "usage_date", "week_over_week_growth")


def seasonality_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier same-weekday mean usage over the earlier overall mean."""
    out = features.seasonality_factor(_usage(spark, tables_dir), KEY, "usage_units")
    return out.select("cluster_id", "usage_date", "seasonality_factor")


def series_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """z-score and min-max scaled target using train-row statistics."""
    s = holdout(cluster_series(spark, tables_dir), KEY)
    return features.normalize_with_train(s, KEY, "y").select(
        "cluster_id", "usage_date", "y", "z_score", "min_max")


def calendar_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A row for every calendar day of each cluster, gaps carried forward."""
    s = cluster_series(spark, tables_dir).select("cluster_id", "usage_date", "y")
    return features.fill_calendar(s, KEY, "y")


def demand_anomaly_flags(spark: SparkSession, tables_dir: str, rows: int = 28,
                         threshold: float = 3.0) -> DataFrame:
    """Days more than three standard deviations from the previous 28 rows."""
    s = features.rolling_zscore(cluster_series(spark, tables_dir), KEY, "y", rows)
    return s.select("cluster_id", "usage_date", "y", "z",
                    F.coalesce(F.abs("z") > threshold, F.lit(False)).alias("anomaly"))


def series_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row, duplicate, restatement, gap, null, zero and split counts per cluster."""
    raw = read_table(spark, tables_dir, "demand_daily")
    raw_counts = raw.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("raw_rows"))
    per_day = raw.distinct().groupBy("cluster_id", "usage_date").agg(F.count(F.lit(1)).alias("n"))
    distinct_stats = per_day.groupBy("cluster_id").agg(
        F.sum("n").alias("distinct_rows"), F.count(F.when(F.col("n") > 1, 1)).alias("restated_days"))
    kept = kept_demand(raw)
    y = F.when(F.lower(F.regexp_replace("service", r"^\s+|\s+$", "")) == "compute",
               F.col("demand_actual")).otherwise(F.col("storage_tb"))
    kept_stats = kept.withColumn("_y", y).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("kept_rows"), F.min("usage_date").alias("first_date"),
        F.max("usage_date").alias("last_date"),
        F.count(F.when(F.col("_y").isNull() | F.isnan("_y"), 1)).alias("null_targets"),
        F.count(F.when(F.col("_y") == 0, 1)).alias("zero_targets"))
    out = raw_counts.join(distinct_stats, "cluster_id", "left").join(kept_stats, "cluster_id", "left")
    kept_rows = F.coalesce(F.col("kept_rows"), F.lit(0))
    test_rows = F.least(F.lit(HORIZON).cast("long"), kept_rows)
    return out.select(
        "cluster_id", "raw_rows", (F.col("raw_rows") - F.col("distinct_rows")).alias("duplicate_rows"),
        "restated_days", kept_rows.alias("kept_rows"), "first_date", "last_date",
        (F.datediff("last_date", "first_date") + 1 - kept_rows).cast("long").alias("missing_days"),
        F.coalesce("null_targets", F.lit(0)).alias("null_targets"),
        F.coalesce("zero_targets", F.lit(0)).alias("zero_targets"),
        (kept_rows - test_rows).alias("train_rows"), test_rows.alias("test_rows"))
