"""Hourly usage totals that accept readings up to 48 hours after their hour ends.

Each micro-batch splits its rows into on-time versions (kept, partitioned by
the UTC day of their hour window) and per-window counts of late rows dropped
(the side output). It then recomputes the totals of only the days it touched
from all on-time versions of those days, and overwrites just those day
partitions of the totals table. A restatement keeps its reading's hour, so a
reading's versions always meet in the same day partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capcast.functions.columns import canonical_text, utc_date, utc_hour
from capcast.operators.readings import quantity_sum
from capcast.session import job_folder
from capcast.sources.tables import read_table
from capcast.streaming.common import committed, run_available, table_stream, write_batch

LATENESS_HOURS = 48
#: What the totals need of a reading; nothing else of it is sorted, shuffled and stored.
KEPT_COLUMNS = ["reading_id", "ingested_at", "window_day", "window_start", "region", "service", "unit", "quantity"]
TOTAL_COLUMNS = ["window_start", "region", "service", "unit", "total_quantity", "readings"]


def _tag_windows(batch: DataFrame, lateness_hours: int) -> DataFrame:
    window = utc_hour("reading_start")
    limit = F.unix_micros(window) + (1 + lateness_hours) * 3_600_000_000
    return batch.withColumns({"window_start": window, "window_day": utc_date(window),
                              "on_time": F.unix_micros("ingested_at") <= limit})


def hourly_totals(on_time: DataFrame) -> DataFrame:
    """Totals per hour window, canonical region and service, and unit, counting
    only each reading's latest on-time version."""
    counted = F.struct("window_day", "window_start", "region", "service", "unit", "quantity")
    # one aggregate for the whole reading: each would carry its own copy of the arrival time
    latest = on_time.groupBy("reading_id").agg(F.max_by(counted, "ingested_at").alias("latest")).select("latest.*")
    return (latest.groupBy("window_day", "window_start", canonical_text("region").alias("region"),
                           canonical_text("service").alias("service"), "unit")
            .agg(quantity_sum(), F.count(F.lit(1)).alias("readings")))


def collect_on_time(spark: SparkSession, readings: DataFrame, root: str, checkpoint: str,
                    lateness_hours: int = LATENESS_HOURS) -> None:
    """Run the stream: keep on-time versions, count late rows, refresh touched days' totals."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = _tag_windows(batch, lateness_hours)
        write_batch(tagged.where("on_time").select(*KEPT_COLUMNS), f"{root}/on_time", batch_id, ("window_day",))
        late = (tagged.where(~F.col("on_time")).groupBy("window_start")
                .agg(F.count(F.lit(1)).alias("late_rows")))
        write_batch(late, f"{root}/late", batch_id)
        # one row per calendar day the batch touches: bounded by the days in the span, not by data volume
        touched = F.broadcast(tagged.where("on_time").select("window_day").distinct())
        versions = committed(spark, f"{root}/on_time")
        if versions is None:  # only late rows so far
            return
        totals = hourly_totals(versions.join(touched, "window_day")).repartition("window_day")
        (totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("window_day").parquet(f"{root}/totals"))

    run_available(readings, handle, checkpoint)


def late_tolerant_hourly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly usage per region and service from the stream of meter readings."""
    root = job_folder(spark, "late_tolerant_hourly_usage", tables_dir)
    collect_on_time(spark, table_stream(spark, tables_dir, "meter_readings"), root, f"{root}/checkpoint")
    totals = committed(spark, f"{root}/totals")
    if totals is None:
        nothing = _tag_windows(read_table(spark, tables_dir, "meter_readings").limit(0), LATENESS_HOURS)
        totals = hourly_totals(nothing.drop("on_time").withColumn("batch", F.lit(0)))
    return totals.select(*TOTAL_COLUMNS)


def late_rows_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The side output of the hourly stream: per hour window, the readings
    dropped for arriving more than 48 hours after the hour ended."""
    root = job_folder(spark, "late_tolerant_hourly_usage", tables_dir)
    collect_on_time(spark, table_stream(spark, tables_dir, "meter_readings"), root, f"{root}/checkpoint")
    late = committed(spark, f"{root}/late")
    return late.groupBy("window_start").agg(F.sum("late_rows").alias("late_rows"))
