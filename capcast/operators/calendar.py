"""Calendar helpers: date parts, month starts, the time axis and future dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calendar_parts(df: DataFrame, time_col: str = "date") -> DataFrame:
    """Add integer `year` and `month` of a date or timestamp column."""
    return df.withColumns({"year": F.year(time_col), "month": F.month(time_col)})


def month_start(df: DataFrame, year_col: str = "year", month_col: str = "month", name: str = "month_start") -> DataFrame:
    """The first day of the month from integer year and month columns."""
    return df.withColumn(name, F.make_date(F.col(year_col), F.col(month_col), F.lit(1)))


def parse_time_axis(df: DataFrame, time_col: str = "date", fmt: str | None = None) -> DataFrame:
    """Cast the time column to a date before modelling; unlike the cleaning
    cast, text that does not parse is an error (ANSI `to_date`)."""
    return df.withColumn(time_col, F.to_date(F.col(time_col), fmt) if fmt else F.to_date(F.col(time_col)))


def future_days(df: DataFrame, keys: Sequence[str], n: int = 30, date_col: str = "date") -> DataFrame:
    """The `n` days after each series' last date: (keys..., step, date)."""
    if n < 1:
        raise ValueError("n must be at least 1")
    last = df.groupBy(*keys).agg(F.max(date_col).alias("_last"))
    out = last.select(*keys, "_last", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"))
    return out.select(*keys, "step", F.date_add("_last", F.col("step")).alias(date_col))


def future_months(df: DataFrame, keys: Sequence[str], n: int = 12, date_col: str = "date") -> DataFrame:
    """The `n` month starts after each series' last date: (keys..., step, date)."""
    if n < 1:
        raise ValueError("n must be at least 1")
    last = df.groupBy(*keys).agg(F.trunc(F.max(date_col), "month").alias("_last"))
    out = last.select(*keys, "_last", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"))
    return out.select(*keys, "step", F.add_months("_last", F.col("step")).alias(date_col))
