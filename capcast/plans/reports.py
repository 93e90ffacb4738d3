"""Rollups and reports over the demand, feature and indicator feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from capcast.functions.columns import canonical_text, zero_if_missing
from capcast.operators import gold as gold_ops
from capcast.operators.series import kept_demand
from capcast.sources.tables import read_table


def _canonical_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = kept_demand(read_table(spark, tables_dir, "demand_daily"))
    return kept.select(canonical_text("region").alias("region"), canonical_text("service").alias("service"),
                       "cluster_id", "usage_date", zero_if_missing("demand_actual").alias("demand_actual"))


def demand_breakdown_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and mean daily demand by region and service, by each, and overall."""
    d = _canonical_demand(spark, tables_dir)
    cube = d.cube("region", "service").agg(
        F.grouping_id().alias("_g"), F.sum("demand_actual").alias("total_demand"),
        F.avg("demand_actual").alias("mean_demand"), F.count(F.lit(1)).alias("rows"))
    level = (F.when(F.col("_g") == 0, "region_service").when(F.col("_g") == 1, "region")
             .when(F.col("_g") == 2, "service").otherwise("all"))
    return cube.select(level.alias("level"), "region", "service", "total_demand", "mean_demand", "rows")


def _period_trend(spark: SparkSession, tables_dir: str, period: str) -> DataFrame:
    d = _canonical_demand(spark, tables_dir)
    start = F.date_trunc("week" if period == "week" else "month", "usage_date").cast("date")
    name = "week_start" if period == "week" else "month"
    agg = d.groupBy("region", "service", start.alias(name)).agg(
        F.sum("demand_actual").alias("total_demand"),
        F.count_distinct("usage_date").alias("_days"))
    prev_start = F.date_sub(F.col(name), 7) if period == "week" else F.add_months(F.col(name), -1)
    w = Window.partitionBy("region", "service").orderBy(name)
    prev = F.lag(F.struct(F.col(name).alias("at"), F.col("total_demand").alias("total"))).over(w)
    out = agg.withColumn("_prev", prev)
    prior = F.when(F.col("_prev.at") == prev_start, F.col("_prev.total"))
    change = F.try_divide(F.col("total_demand"), F.when(prior != 0, prior)) - 1
    return out.select("region", "service", name, "total_demand",
                      (F.col("total_demand") / F.col("_days")).alias("mean_daily_demand"),
                      change.alias("change"))


def weekly_demand_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly (Monday-start) demand per region and service with week-on-week change."""
    return _period_trend(spark, tables_dir, "week")


def monthly_demand_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly demand per region and service with month-on-month change."""
    return _period_trend(spark, tables_dir, "month")


def demand_yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly demand against the same month a year earlier."""
    d = _canonical_demand(spark, tables_dir)
    m = d.groupBy("region", "service", F.trunc("usage_date", "month").alias("month")).agg(
        F.sum("demand_actual").alias("total_demand"))
    idx = F.year("month") * 12 + F.month("month")
    w = Window.partitionBy("region", "service").orderBy(idx).rangeBetween(-12, -12)
    out = m.withColumn("prior_year_demand", F.first("total_demand").over(w))
    prior = F.col("prior_year_demand")
    return out.select("region", "service", "month", "total_demand", "prior_year_demand",
                      (F.try_divide(F.col("total_demand"), F.when(prior != 0, prior)) - 1).alias("yoy_growth"))


def storage_monthly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, sum, days present and latest date of storage per cluster and month."""
    kept = kept_demand(read_table(spark, tables_dir, "demand_daily"))
    s = kept.select("cluster_id", "usage_date", zero_if_missing("storage_tb").alias("storage_tb"))
    return (s.groupBy("cluster_id", F.year("usage_date").alias("year"), F.month("usage_date").alias("month"))
            .agg(F.avg("storage_tb").alias("storage_tb_monthly_avg"),
                 F.sum("storage_tb").alias("storage_tb_monthly_sum"),
                 F.count(F.lit(1)).cast("int").alias("days"),
                 F.max("usage_date").alias("latest_date"))
            .select("cluster_id", "year", "month", F.make_date("year", "month", F.lit(1)).alias("month_start"),
                    "storage_tb_monthly_avg", "storage_tb_monthly_sum", "days", "latest_date"))


def gold_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_ops.build_gold(read_table(spark, tables_dir, "demand_daily"),
                               read_table(spark, tables_dir, "feature_daily"),
                               read_table(spark, tables_dir, "market_indicators"))


def gold_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model-ready gold table, one row per cluster and day."""
    return gold_frame(spark, tables_dir)


def monthly_feature_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly means of the target and of each gold feature per cluster."""
    frame = gold_ops.model_frame(gold_frame(spark, tables_dir))
    cols = ["y", *gold_ops.GOLD_FEATURES]
    return (frame.groupBy("cluster_id", F.trunc("usage_date", "month").alias("month"))
            .agg(*[F.avg(c).alias(c) for c in cols]))


def indicator_latest_vintage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest vintage of each month's indicators and its revision count."""
    out = gold_ops.latest_indicators(read_table(spark, tables_dir, "market_indicators"))
    return out.select("month", *gold_ops.INDICATORS, "source", "published_at", "vintages")


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, NaNs, blank texts and exact distinct counts for every feed column.

    One aggregate per table computes all columns together; the per-column
    results are then turned into rows with `stack`.
    """
    parts = []
    for table in ("demand_daily", "feature_daily", "market_indicators"):
        df = read_table(spark, tables_dir, table)
        aggs = [F.count(F.lit(1)).alias("_rows")]
        entries = []
        for i, field in enumerate(df.schema.fields):
            c = F.col(field.name)
            is_float = isinstance(field.dataType, (DoubleType, FloatType))
            nans = F.count_if(F.isnan(c)) if is_float else F.lit(0)
            blanks = (F.count_if(F.regexp_replace(c, r"^\s+|\s+$", "") == "")
                      if isinstance(field.dataType, StringType) else F.lit(0))
            aggs += [F.count_if(c.isNull()).alias(f"n{i}"), nans.cast("long").alias(f"a{i}"),
                     blanks.cast("long").alias(f"b{i}"), F.count_distinct(c).alias(f"d{i}")]
            entries.append(f"'{field.name}', n{i}, a{i}, b{i}, d{i}")
        stacked = f"stack({len(entries)}, {', '.join(entries)}) as (column_name, nulls, nans, blanks, distinct_values)"
        parts.append(df.agg(*aggs).select(F.lit(table).alias("table_name"), F.expr(stacked),
                                          F.col("_rows").alias("rows")))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("table_name", "column_name", "rows", "nulls", "nans", "blanks", "distinct_values")


def demand_restatement_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster-days delivered with differing values, first and latest version."""
    raw = read_table(spark, tables_dir, "demand_daily").distinct()
    out = raw.groupBy("cluster_id", "usage_date").agg(
        F.count(F.lit(1)).cast("int").alias("versions"),
        F.min("ingested_at").alias("first_ingested_at"), F.max("ingested_at").alias("last_ingested_at"),
        F.min_by("demand_actual", "ingested_at").alias("first_demand"),
        F.max_by("demand_actual", "ingested_at").alias("last_demand"))
    first = F.col("first_demand")
    change = F.try_divide(F.col("last_demand"), F.when(first != 0, first)) - 1
    return out.where(F.col("versions") > 1).withColumn("relative_change", change)


def region_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw spelling of each region across five feeds, with its canonical form."""
    sources = [("meter_readings", "region"), ("demand_daily", "region"), ("feature_daily", "region"),
               ("cluster_capacity", "region"), ("subscriptions", "home_region")]
    raw = None
    for table, col in sources:
        part = (read_table(spark, tables_dir, table).where(F.col(col).isNotNull())
                .groupBy(F.col(col).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows")))
        raw = part if raw is None else raw.unionByName(part)
    out = raw.groupBy("raw_value").agg(F.sum("rows").alias("rows"))
    canon = canonical_text("raw_value")
    return out.select(canon.alias("canonical"), "raw_value", "rows", (F.col("raw_value") == canon).alias("is_canonical"))


