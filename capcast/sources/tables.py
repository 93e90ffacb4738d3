"""Read the raw feed tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = (
    "meter_readings", "demand_daily", "feature_daily", "market_indicators",
    "cluster_capacity", "landed_files", "api_responses", "subscriptions",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one feed table. Columns are pruned and filters pushed by Catalyst."""
    return spark.read.parquet(table_path(root, name))
