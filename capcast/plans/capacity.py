"""Capacity views: the version in force per day and daily utilisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capcast.functions.columns import zero_if_missing
from capcast.operators.capacity import capacity_in_force
from capcast.operators.series import kept_demand
from capcast.sources.tables import read_table


def _with_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = kept_demand(read_table(spark, tables_dir, "demand_daily"))
    rows = kept.select("cluster_id", "usage_date", zero_if_missing("demand_actual").alias("demand_actual"))
    return capacity_in_force(rows, read_table(spark, tables_dir, "cluster_capacity"))


def capacity_asof_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The installed capacity version in force on every kept cluster-day."""
    return _with_capacity(spark, tables_dir).select("cluster_id", "usage_date", "change_id", "capacity_units")


def capacity_utilization_daily(spark: SparkSession, tables_dir: str, limit: float = 0.9) -> DataFrame:
    """Demand over installed capacity, flagged above `limit`."""
    d = _with_capacity(spark, tables_dir)
    cap = F.col("capacity_units")
    util = F.try_divide(F.col("demand_actual"), F.when(cap != 0, cap))
    return d.select("cluster_id", "usage_date", "demand_actual", "capacity_units", util.alias("utilization"),
                    F.coalesce(util > limit, F.lit(False)).alias("over_90"))


def capacity_headroom_monthly(spark: SparkSession, tables_dir: str, limit: float = 0.9) -> DataFrame:
    """How close each cluster ran to its installed capacity in every month:
    the smallest daily headroom (capacity in force minus demand), the peak
    utilisation, and the days above `limit`."""
    d = _with_capacity(spark, tables_dir)
    cap = F.col("capacity_units")
    util = F.try_divide(F.col("demand_actual"), F.when(cap != 0, cap))
    return (d.withColumns({"_headroom": cap - F.col("demand_actual"), "_util": util})
            .groupBy("cluster_id", F.trunc("usage_date", "month").alias("month"))
            .agg(F.min("_headroom").alias("min_headroom"), F.max("_util").alias("peak_utilization"),
                 F.count(F.lit(1)).cast("int").alias("days"),
                 F.count(F.when(F.col("_util") > limit, 1)).cast("int").alias("days_over_90")))
