"""Current-state tables kept by merging a stream of deliveries.

Each micro-batch is merged into the newest snapshot and written as the
snapshot numbered by the batch id. The checkpoint records committed batches,
so a restart applies no batch twice and skips none, and a replayed batch
overwrites its own snapshot. Since the newer arrival wins and equal arrivals
are identical, replaying the same input leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from capcast.plans.runs import current_snapshot, merge_latest
from capcast.streaming.common import run_available

DEMAND_KEY = ["cluster_id", "usage_date"]
READING_KEY = ["reading_id"]


def merge_stream(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str, keys: Sequence[str],
                 order: str = "ingested_at") -> DataFrame | None:
    """Merge every available micro-batch of `stream` into `table`; returns the current table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_latest(spark, batch, table, list(keys), order, batch_id)

    run_available(stream, handle, checkpoint)
    return current_snapshot(spark, table)


def current_demand(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str) -> DataFrame | None:
    """The demand table keyed by cluster and day, newest arrival per key."""
    return merge_stream(spark, stream, table, checkpoint, DEMAND_KEY)


def current_readings(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str) -> DataFrame | None:
    """The readings table keyed by reading_id, newest delivered version per reading."""
    return merge_stream(spark, stream, table, checkpoint, READING_KEY)
