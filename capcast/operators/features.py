"""Time-series features computed with windows over one series at a time.

Calendar offsets (one day, seven days) use RANGE frames on the day number, so
a missing day yields null instead of silently borrowing a neighbour; row
offsets use ROWS frames. All windows partition by the series key first; where
two windows are needed, the coarser one comes first so the finer one reuses
its hash partitioning and the plan keeps a single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capcast.functions.columns import nan_to_null


def _day(date_col: str):
    return F.unix_date(F.col(date_col))


def calendar_lag(df: DataFrame, keys: Sequence[str], value: str, days: int, name: str,
                 date_col: str = "usage_date") -> DataFrame:
    """Value of the same series exactly `days` calendar days earlier (null if absent)."""
    w = Window.partitionBy(*keys).orderBy(_day(date_col)).rangeBetween(-days, -days)
    return df.withColumn(name, F.first(F.col(value)).over(w))


def lag_features(df: DataFrame, keys: Sequence[str], value: str, lags: Sequence[int] = (1, 7),
                 date_col: str = "usage_date", prefix: str = "usage_lag_") -> DataFrame:
    for n in lags:
        df = calendar_lag(df, keys, value, n, f"{prefix}{n}", date_col)
    return df


def weekly_growth(df: DataFrame, keys: Sequence[str], value: str, shift: int = 1,
                  date_col: str = "usage_date", name: str = "week_over_week_growth") -> DataFrame:
    """u(d - shift) / u(d - shift - 7) - 1; today's value never enters."""
    df = calendar_lag(df, keys, value, shift, "_recent", date_col)
    df = calendar_lag(df, keys, value, shift + 7, "_week_ago", date_col)
    growth = F.try_divide(F.col("_recent"), F.when(F.col("_week_ago") != 0, F.col("_week_ago"))) - 1
    return df.withColumn(name, growth).drop("_recent", "_week_ago")


def seasonality_factor(df: DataFrame, keys: Sequence[str], value: str, date_col: str = "usage_date",
                       name: str = "seasonality_factor") -> DataFrame:
    """Mean of earlier same-weekday values over the mean of all earlier values."""
    earlier = Window.partitionBy(*keys).orderBy(date_col).rowsBetween(Window.unboundedPreceding, -1)
    same_day = (Window.partitionBy(*keys, F.dayofweek(date_col)).orderBy(date_col)
                .rowsBetween(Window.unboundedPreceding, -1))
    u = nan_to_null(value)
    df = df.withColumn("_all", F.avg(u).over(earlier))
    df = df.withColumn("_same", F.avg(u).over(same_day))
    factor = F.try_divide(F.col("_same"), F.when(F.col("_all") != 0, F.col("_all")))
    return df.withColumn(name, factor).drop("_all", "_same")


def moving_averages(df: DataFrame, keys: Sequence[str], value: str, windows: Sequence[int] = (7, 14, 30),
                    date_col: str = "usage_date", prefix: str = "ma_") -> DataFrame:
    """Trailing mean over this row and the n - 1 rows before it; null until full."""
    w = Window.partitionBy(*keys).orderBy(date_col)
    cols = {}
    for n in windows:
        frame = w.rowsBetween(1 - n, 0)
        cols[f"{prefix}{n}"] = F.when(F.count(F.lit(1)).over(frame) >= n, F.avg(value).over(frame))
    return df.withColumns(cols)


def rolling_zscore(df: DataFrame, keys: Sequence[str], value: str, rows: int = 28,
                   date_col: str = "usage_date", name: str = "z") -> DataFrame:
    """(value - mean) / population sd of the `rows` rows before; null if fewer or sd 0."""
    frame = Window.partitionBy(*keys).orderBy(date_col).rowsBetween(-rows, -1)
    sd = F.stddev_pop(value).over(frame)
    z = F.when(F.count(F.lit(1)).over(frame) >= rows,
               F.try_divide(F.col(value) - F.avg(value).over(frame), F.when(sd != 0, sd)))
    return df.withColumn(name, z)


def normalize_with_train(df: DataFrame, keys: Sequence[str], value: str,
                         split_col: str = "split") -> DataFrame:
    """z-score and min-max scaling from the train rows' statistics only."""
    w = Window.partitionBy(*keys)
    train = F.when(F.col(split_col) == "train", F.col(value))
    df = df.withColumns({"_mean": F.avg(train).over(w), "_sd": F.stddev_pop(train).over(w),
                         "_min": F.min(train).over(w), "_max": F.max(train).over(w)})
    z = F.try_divide(F.col(value) - F.col("_mean"), F.when(F.col("_sd") != 0, F.col("_sd")))
    spread = F.col("_max") - F.col("_min")
    mm = F.try_divide(F.col(value) - F.col("_min"), F.when(spread != 0, spread))
    return df.withColumns({"z_score": z, "min_max": mm}).drop("_mean", "_sd", "_min", "_max")


def fill_calendar(df: DataFrame, keys: Sequence[str], value: str, date_col: str = "usage_date",
                  fill: str = "last") -> DataFrame:
    """One row per calendar day from each series' first to last date.

    Each kept row emits itself and the missing days up to the next kept row;
    missing days carry the last value (`fill="last"`), zero (`"zero"`) or null
    (`"null"`), and `filled` marks them. This needs one window and a
    generator, and no join back to a calendar table.
    """
    if fill not in ("last", "zero", "null"):
        raise ValueError("fill must be 'last', 'zero' or 'null'")
    w = Window.partitionBy(*keys).orderBy(date_col)
    df = df.withColumn("_next", F.lead(date_col).over(w))
    upto = F.coalesce(F.date_sub(F.col("_next"), 1), F.col(date_col))
    days = F.sequence(F.col(date_col), upto)
    out = df.select(*keys, F.col(date_col).alias("_own"), value, F.explode(days).alias(date_col))
    filled = F.col(date_col) != F.col("_own")
    carried = {"last": F.col(value), "zero": F.when(filled, F.lit(0.0)).otherwise(F.col(value)),
               "null": F.when(~filled, F.col(value))}[fill]
    return out.select(*keys, date_col, carried.alias(value), filled.alias("filled"))
