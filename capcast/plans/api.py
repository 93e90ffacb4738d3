"""Reports over consumption API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capcast.functions.columns import canonical_text, utc_date, utc_hour
from capcast.operators.readings import latest_readings
from capcast.sources.api import api_records, body_digest, with_validity
from capcast.sources.tables import read_table


def api_payload_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per usage record of each distinct valid response body."""
    return api_records(read_table(spark, tables_dir, "api_responses"))


def api_records_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API usage records summed per cluster, meter and UTC hour."""
    rec = api_records(read_table(spark, tables_dir, "api_responses"))
    return rec.groupBy("cluster_id", "meter", utc_hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("quantity").alias("total_quantity"))


def api_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Throttled, unavailable, unparseable and repeated fetches per endpoint and day.

    A refetch is any response whose body an earlier response already carried.
    Instead of flagging rows with a window over each body (a hot body would
    land in one task), the first fetch of every body is found with a combined
    aggregate, and refetches per day are the day's responses minus the first
    fetches that fall on it.
    """
    resp = with_validity(read_table(spark, tables_dir, "api_responses"))
    day = utc_date("requested_at")
    totals = resp.groupBy("endpoint", day.alias("day")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("status_code") == 429, 1)).alias("throttled"),
        F.count(F.when(F.col("status_code") == 503, 1)).alias("unavailable"),
        F.count(F.when((F.col("status_code") == 200) & ~F.col("valid_json"), 1)).alias("invalid_json"))
    first = (read_table(spark, tables_dir, "api_responses")
             .groupBy(body_digest().alias("_digest"))
             .agg(F.min_by(F.struct(F.col("endpoint"), day.alias("day")),
                           F.struct("requested_at", "response_id")).alias("_f"))
             .groupBy(F.col("_f.endpoint").alias("endpoint"), F.col("_f.day").alias("day"))
             .agg(F.count(F.lit(1)).alias("_firsts")))
    out = totals.join(first, ["endpoint", "day"], "left")
    return out.select("endpoint", "day", "responses", "throttled", "unavailable", "invalid_json",
                      (F.col("responses") - F.coalesce("_firsts", F.lit(0))).alias("refetched"))


def consumption_multi_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metered readings and API records in one usage table tagged by source."""
    meter = latest_readings(read_table(spark, tables_dir, "meter_readings")).select(
        F.lit("meter").alias("source"), "subscription_id", "cluster_id", "region", "service",
        "meter_name", F.col("reading_start").alias("ts"), "quantity")
    api = api_records(read_table(spark, tables_dir, "api_responses")).select(
        F.lit("api").alias("source"), "subscription_id", "cluster_id", "region", "service",
        F.col("meter").alias("meter_name"), "ts", "quantity")
    both = meter.unionByName(api)
    return both.withColumns({"region": canonical_text("region"), "service": canonical_text("service")})
