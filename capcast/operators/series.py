"""Daily demand series: the kept rows, the target, splits and tails.

A series is one cluster's daily rows inside the planning span. Its length is
bounded by the number of days in the span (1,096 for three years), whatever the
data volume, which is what lets series-wise windows and grouped fits keep a
whole series in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capcast.functions.columns import canonical_text, is_service, zero_if_missing
from capcast.operators.versions import latest_version

SPAN_START = dt.date(2022, 1, 1)
SPAN_END = dt.date(2024, 12, 31)
HORIZON = 30
MEASURES = ("demand_actual", "usage_units", "storage_tb")


def kept_demand(demand: DataFrame, start: dt.date = SPAN_START, end: dt.date = SPAN_END) -> DataFrame:
    """Latest-ingested demand row per (cluster_id, usage_date) within the span.

    The date filter is applied before the aggregate, so it reaches the Parquet
    scan as a pushed filter.
    """
    inside = demand.where(F.col("usage_date").between(F.lit(start), F.lit(end)))
    return latest_version(inside, ["cluster_id", "usage_date"], "ingested_at")


def with_target(df: DataFrame, compute_measure: str = "demand_actual",
                other_measure: str = "storage_tb", name: str = "y") -> DataFrame:
    """Add the modelled target: the compute measure for compute clusters, the
    storage measure otherwise; null or NaN becomes 0."""
    raw = F.when(is_service("service", "compute"), F.col(compute_measure)).otherwise(F.col(other_measure))
    return df.withColumn(name, zero_if_missing(raw))


def target_series(demand: DataFrame, start: dt.date = SPAN_START, end: dt.date = SPAN_END) -> DataFrame:
    """(cluster_id, usage_date, region, service, y) for every kept demand row.

    Only the columns the target needs are carried into the version aggregate,
    so the scan reads no others.
    """
    needed = demand.select("cluster_id", "usage_date", "region", "service", "demand_actual", "storage_tb",
                           "ingested_at")
    return with_target(kept_demand(needed, start, end)).select(
        "cluster_id", "usage_date", "region", "service", "y")


def with_canonical_keys(df: DataFrame, cols: Sequence[str] = ("region", "service")) -> DataFrame:
    return df.withColumns({c: canonical_text(c) for c in cols})


def rows_from_end(df: DataFrame, keys: Sequence[str], date_col: str = "usage_date",
                  name: str = "rows_from_end") -> DataFrame:
    """Position counted from the newest row of each series (1 = newest)."""
    w = Window.partitionBy(*keys).orderBy(F.col(date_col).desc())
    return df.withColumn(name, F.row_number().over(w))


def holdout(df: DataFrame, keys: Sequence[str], horizon: int = HORIZON,
            date_col: str = "usage_date") -> DataFrame:
    """Mark the last `horizon` rows of each series as test, the rest as train.

    Rows, not days, are counted: gaps are not filled.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    out = rows_from_end(df, keys, date_col)
    return out.withColumn("split", F.when(F.col("rows_from_end") <= horizon, "test").otherwise("train"))


def series_tail(df: DataFrame, keys: Sequence[str], n: int = HORIZON,
                date_col: str = "usage_date") -> DataFrame:
    """The newest `n` rows of each series with their position (1 = newest).

    A filter on `row_number` lets Spark plan a per-partition group limit before
    the window's shuffle.
    """
    return rows_from_end(df, keys, date_col, "position").where(F.col("position") <= n)
