"""Installed capacity versions of each cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capcast.functions.columns import utc_date
from capcast.operators.joins import asof_fill


def daily_versions(capacity: DataFrame) -> DataFrame:
    """One capacity version per cluster and UTC day of `effective_from`.

    Within a day the version with the latest effective_from wins, then the
    latest recorded_at (a correction), then the largest change_id.
    """
    rank = F.struct("effective_from", "recorded_at", "change_id")
    return (capacity.withColumn("effective_date", utc_date("effective_from"))
            .groupBy("cluster_id", "effective_date")
            .agg(F.max_by(F.struct("change_id", "capacity_units"), rank).alias("version")))


def capacity_in_force(rows: DataFrame, capacity: DataFrame, date_col: str = "usage_date") -> DataFrame:
    """Attach `change_id` and `capacity_units` of the version in force on each row's date."""
    out = asof_fill(rows, daily_versions(capacity), ["cluster_id"], date_col, "effective_date",
                    "version", "_version")
    return out.withColumns({"change_id": F.col("_version.change_id"),
                            "capacity_units": F.col("_version.capacity_units")}).drop("_version")
