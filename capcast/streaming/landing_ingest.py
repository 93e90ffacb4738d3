"""Incremental landing: newly landed demand files into bronze, each path once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capcast.session import job_folder
from capcast.sources import landing
from capcast.streaming.common import committed, run_available, table_stream, write_batch

BRONZE_COLUMNS = ["path", "line_no", "file_id", "landed_at", *landing.FEED_COLUMNS["demand"]]


def ingest_landed_files(spark: SparkSession, files: DataFrame, bronze: str, quarantine: str,
                        checkpoint: str, feed: str = "demand") -> None:
    """Append the lines of newly landed files of `feed` to `bronze`.

    Within a micro-batch each path keeps its earliest delivery; a path that an
    earlier batch delivered is skipped, even if none of its lines could be
    loaded. Every delivery is logged (path, file_id, landed_at) next to
    `bronze`, so `landed_rows` can report each path's earliest delivery even
    when copies arrive out of order. Lines whose field count differs from the header go to `quarantine`.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        mine = batch.where(F.col("feed") == feed)
        write_batch(mine.select("path", "file_id", "landed_at"), f"{bronze}_deliveries", batch_id)
        first = landing.first_deliveries(mine).drop("deliveries", "last_landed_at")
        seen = committed(spark, f"{bronze}_deliveries", batch_id)
        if seen is not None:
            first = first.join(seen.select("path").distinct(), "path", "left_anti")
        rows, bad = landing.raw_feed_rows(first, feed)
        write_batch(rows.select(*BRONZE_COLUMNS), bronze, batch_id)
        write_batch(bad, quarantine, batch_id)

    run_available(files.where(F.col("feed") == feed), handle, checkpoint)


def landed_rows(spark: SparkSession, bronze: str) -> DataFrame:
    """The ingested rows, each carrying its path's earliest delivery (file_id, landed_at)."""
    first = (spark.read.parquet(f"{bronze}_deliveries").groupBy("path")
             .agg(F.min_by(F.struct("file_id", "landed_at"), F.struct("landed_at", "file_id")).alias("_d")))
    rows = spark.read.parquet(bronze).drop("file_id", "landed_at", "batch")
    return (rows.join(first, "path")
            .select(*[F.col(f"_d.{c}").alias(c) if c in ("file_id", "landed_at") else F.col(c)
                      for c in BRONZE_COLUMNS]))


def incremental_landing_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze demand rows after streaming every landed file once, resumable."""
    root = job_folder(spark, "incremental_landing_ingest", tables_dir)
    ingest_landed_files(spark, table_stream(spark, tables_dir, "landed_files"), f"{root}/bronze",
                        f"{root}/quarantine", f"{root}/checkpoint")
    return landed_rows(spark, f"{root}/bronze")
