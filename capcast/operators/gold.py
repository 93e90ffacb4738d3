"""The model-ready gold table: targets, upstream features and indicators."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capcast.functions.columns import canonical_text, zero_if_missing
from capcast.operators.joins import bounded_broadcast
from capcast.operators.series import MEASURES, SPAN_END, SPAN_START, kept_demand
from capcast.operators.versions import distinct_versions, latest_version

SERIES_FEATURES = ("usage_lag_1", "usage_lag_7", "week_over_week_growth", "seasonality_factor")
INDICATORS = ("cloud_demand_index", "gdp_growth", "inflation", "competitor_price_index")
GOLD_FEATURES = SERIES_FEATURES + INDICATORS


def latest_indicators(indicators: DataFrame) -> DataFrame:
    """Latest vintage per month, with the number of distinct vintages."""
    latest = latest_version(indicators, ["month"], "published_at")
    counts = indicators.groupBy("month").agg(F.count_distinct("published_at").cast("int").alias("vintages"))
    return latest.join(counts, "month")


def build_gold(demand: DataFrame, feature: DataFrame, indicators: DataFrame, start: dt.date = SPAN_START,
               end: dt.date = SPAN_END) -> DataFrame:
    """One row per kept (cluster_id, usage_date) from ``start`` to ``end``.

    Demand and feature rows are both reduced by a hash aggregate on
    (cluster_id, usage_date), so their join needs no further exchange. The
    indicator table has one row per month and is broadcast behind a count.
    """
    kept = kept_demand(demand, start, end)
    kept = kept.select("cluster_id", "usage_date", canonical_text("region").alias("region"),
                       canonical_text("service").alias("service"),
                       *[zero_if_missing(m).alias(m) for m in MEASURES])
    feats = distinct_versions(feature.select("cluster_id", "usage_date", *SERIES_FEATURES),
                              ["cluster_id", "usage_date"]).withColumn("_matched", F.lit(True))
    months = latest_version(indicators.select("month", "published_at", *INDICATORS), ["month"], "published_at")
    months = bounded_broadcast(months.drop("published_at").withColumn("_vintage", F.lit(True)))
    joined = (kept.join(feats, ["cluster_id", "usage_date"], "left")
              .join(months, F.trunc(kept["usage_date"], "month") == months["month"], "left"))
    fill = {c: F.when(F.col("_matched"), F.coalesce(F.col(c), F.lit(0.0))) for c in SERIES_FEATURES}
    fill.update({c: F.when(F.col("_vintage"), F.coalesce(F.col(c), F.lit(0.0))) for c in INDICATORS})
    return joined.withColumns(fill).select(
        "cluster_id", "usage_date", "region", "service", *MEASURES, *GOLD_FEATURES)


def model_frame(gold: DataFrame, features: Sequence[str] = GOLD_FEATURES) -> DataFrame:
    """Gold rows with the target `y` and every feature null-filled with 0."""
    from capcast.functions.columns import is_service
    y = F.when(is_service("service", "compute"), F.col("demand_actual")).otherwise(F.col("storage_tb"))
    return gold.select("cluster_id", "usage_date", "region", "service", y.alias("y"),
                       *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in features])


def assert_no_conflicts(df: DataFrame, keys: Sequence[str], order: str | None = None) -> None:
    """Raise when the latest rows of some key differ; exact copies do no harm.

    One aggregate carries, per key, the largest and the smallest digest among the
    rows with the greatest ``order``. Without an ``order``, all rows count as latest.
    """
    values = [c for c in df.columns if c not in keys]
    digest = F.xxhash64(*values, *[F.isnull(c) for c in values])  # a hash alone skips nulls
    rank = F.col(order) if order else F.lit(0)
    latest = df.groupBy(*keys).agg(F.max(F.struct(rank.alias("rank"), digest.alias("digest"))).alias("high"),
                                   F.max(F.struct(rank.alias("rank"), F.bitwise_not(digest).alias("digest"))).alias("low"))
    found = latest.where(F.col("high.digest") != F.bitwise_not("low.digest")).select(*keys).limit(1).collect()
    if found:
        raise ValueError(f"the latest rows of one key differ: {found[0].asDict()}")

