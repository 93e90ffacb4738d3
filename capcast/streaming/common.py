"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capcast.sources.tables import table_path


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a Parquet table (a folder of parts, or a single file)."""
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = path if os.path.isdir(path) or "://" in path else path + "*"
    return reader.parquet(source)


def committed(spark: SparkSession, folder: str, before_batch: int | None = None) -> DataFrame | None:
    """Rows written by earlier micro-batches (partition column `batch`), or None."""
    try:
        df = spark.read.parquet(folder)
    except AnalysisException:
        return None
    return df if before_batch is None else df.where(F.col("batch") < before_batch)


def write_batch(df: DataFrame, folder: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Replace the output of one micro-batch (idempotent when the batch is replayed).

    Rows are rebalanced by partition value: small ones share a task and a large
    one is split over several, so the number of files follows the data size.
    """
    if partition_by:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{folder}/batch={batch_id}")


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from `checkpoint`)."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
