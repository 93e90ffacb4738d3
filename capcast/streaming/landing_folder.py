"""Stream the CSV files of a landing folder into typed bronze tables, each file once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capcast.operators.clean import type_feed_columns
from capcast.sources import landing
from capcast.streaming.common import committed, run_available, write_batch


def landed_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Whole files below ``folder``: path (from the folder's own name on), feed and content.

    The feed is the name of the first folder inside. A path counts once, however often its file is replaced.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    parent = folder.rstrip("/").rsplit("/", 1)[0].split("://")[-1]
    place = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    path = F.substring_index(place, f"{parent}/", -1)
    return reader.text(folder, wholetext=True, recursiveFileLookup=True).select(path.alias("path"), F.split_part(path, F.lit("/"), F.lit(2)).alias("feed"), F.col("value").alias("content"))


def ingest_landing_folder(files: DataFrame, root: str) -> None:
    """Append all files of the stream that no earlier run has read.

    Below ``root``, ``bronze/<feed>`` gets the loadable lines with typed columns,
    path and line number, ``quarantine`` the others with their text and the first
    reason against them, and ``files`` one row per file with both numbers. Each
    micro-batch has its own folders and replaces them when it is repeated, so a
    restart neither repeats nor loses a file. Files of other feeds are left out.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col("feed").isin(*landing.FEED_COLUMNS))
        lines = landing.with_fields(landing.file_lines(batch)).withColumn("reason", landing.failure_reason())
        for feed, columns in landing.FEED_COLUMNS.items():
            rows = lines.where((F.col("feed") == feed) & F.col("reason").isNull()).select(
                "path", "line_no", *[landing.field_value(c).alias(c) for c in columns])
            write_batch(type_feed_columns(rows, numbers=columns), f"{root}/bronze/{feed}", batch_id)
        write_batch(lines.where("reason is not null").select("path", "line_no", "feed", "reason", "line"), f"{root}/quarantine", batch_id)
        counts = lines.groupBy("path").agg(F.count_if(F.col("reason").isNull()).alias("loaded_rows"), F.count("reason").alias("rejected_rows"))
        write_batch(batch.select("path", "feed").join(counts, "path", "left").na.fill(0), f"{root}/files", batch_id)

    run_available(files, handle, f"{root}/checkpoint")


def file_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per file read so far: path, feed, loaded_rows and rejected_rows."""
    known = committed(spark, f"{root}/files")
    if known is None:
        return spark.createDataFrame([], "path string, feed string, loaded_rows long, rejected_rows long")
    return known.select("path", "feed", "loaded_rows", "rejected_rows")
