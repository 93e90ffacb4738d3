"""The tables behind the capacity dashboard, refreshed together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capcast.plans import baselines, capacity, forecasts, reports
from capcast.plans.runs import manifest
from capcast.session import job_folder
from capcast.sources.published import publish
from capcast.sources.tables import read_table, table_path

FEEDS = ("demand_daily", "feature_daily", "market_indicators", "cluster_capacity")


def _capacity_plan(spark: SparkSession, feeds: str) -> DataFrame:
    return forecasts.capacity_plan(read_table(spark, feeds, "compute_forecast"), read_table(spark, feeds, "cluster_capacity"))


def _forecasts(spark: SparkSession, feeds: str) -> DataFrame:
    return forecasts.forecast_union(read_table(spark, feeds, "compute_forecast"), forecasts.forecast_storage(read_table(spark, feeds, "gold")))


TABLES = {
    "demand_weekly": reports.weekly_demand_trend,
    "demand_monthly": reports.monthly_demand_trend,
    "demand_breakdown": reports.demand_breakdown_cube,
    "capacity_daily": capacity.capacity_utilization_daily,
    "capacity_plan": _capacity_plan,
    "forecasts": _forecasts,
    "model_metrics": baselines.forecast_error_metrics,
    "accuracy": baselines.accuracy_monitor,
}


def refresh_dashboard(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Write all dashboard tables as one new version below ``root``; returns their names and sizes.

    The feeds are copied first, so that a delivery during the refresh can't
    reach some tables and miss others. The gold table and the compute forecast,
    which several tables need, are made once and kept beside the feeds. Readers
    open tables with ``capcast.sources.published.published``.
    """
    def write(folder: str) -> None:
        feeds = f"{folder}/feeds"
        for feed in FEEDS:
            read_table(spark, tables_dir, feed).write.mode("overwrite").parquet(table_path(feeds, feed))
        reports.gold_frame(spark, feeds).write.mode("overwrite").parquet(table_path(feeds, "gold"))
        forecasts.forecast_compute(read_table(spark, feeds, "gold")).write.mode("overwrite").parquet(table_path(feeds, "compute_forecast"))
        for name, report in TABLES.items():
            report(spark, feeds).write.mode("overwrite").parquet(f"{folder}/{name}")

    folder = publish(spark, root, write)
    return manifest(spark, {name: f"{folder}/{name}" for name in TABLES})


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh all tables behind the capacity dashboard; returns one row per table with its size."""
    return refresh_dashboard(spark, tables_dir, job_folder(spark, "dashboard", tables_dir))
