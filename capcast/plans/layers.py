"""Silver and current-state views of the demand feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capcast.operators.clean import clean_table
from capcast.operators.versions import latest_version
from capcast.sources.tables import read_table


def silver_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The demand feed cleaned into silver: one row per distinct input row, gaps filled."""
    return clean_table(read_table(spark, tables_dir, "demand_daily"))


def demand_merge_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current demand table: per (cluster_id, usage_date) the latest arrival, unchanged."""
    demand = read_table(spark, tables_dir, "demand_daily")
    cur = latest_version(demand, ["cluster_id", "usage_date"], "ingested_at")
    return cur.select("cluster_id", "usage_date", "region", "service", "demand_actual", "usage_units",
                      "storage_tb", "ingested_at", "source_file")
