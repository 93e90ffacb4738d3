"""Meter readings into bronze, each delivered version (reading_id, ingested_at) once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capcast.functions.columns import utc_month
from capcast.operators.versions import distinct_versions
from capcast.session import job_folder
from capcast.sources.tables import read_table
from capcast.streaming.common import committed, run_available, table_stream, write_batch

VERSION = ["reading_id", "ingested_at"]
BRONZE_COLUMNS = ["reading_id", "ingested_at", "subscription_id", "resource_id", "cluster_id", "region",
                  "service", "meter_name", "unit", "reading_start", "quantity"]


def dedup_readings(spark: SparkSession, readings: DataFrame, bronze: str, checkpoint: str) -> None:
    """Append versions not written before. Bronze is partitioned by reading
    month, and a re-delivery carries its version's reading month, so the check
    against earlier batches joins on the month as well and reads only those
    months' partitions (dynamic partition pruning)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = distinct_versions(batch.select(*BRONZE_COLUMNS), VERSION).withColumn(
            "reading_month", utc_month("reading_start"))
        seen = committed(spark, bronze, batch_id)
        if seen is not None:
            keys = ["reading_month", *VERSION]
            fresh = fresh.join(seen.select(*keys), keys, "left_anti")
        write_batch(fresh, bronze, batch_id, ("reading_month",))

    run_available(readings, handle, checkpoint)


def meter_stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze readings after streaming meter_readings: one row per delivered version."""
    root = job_folder(spark, "meter_stream_dedup", tables_dir)
    dedup_readings(spark, table_stream(spark, tables_dir, "meter_readings"), f"{root}/bronze",
                   f"{root}/checkpoint")
    written = committed(spark, f"{root}/bronze")
    rows = read_table(spark, tables_dir, "meter_readings").limit(0) if written is None else written
    return rows.select(*BRONZE_COLUMNS)
