"""Small shaping steps around series and results: filters, standard names,
pairing actuals with forecasts, long and wide comparisons, counts, previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from capcast.functions.columns import is_service


def filter_series(df: DataFrame, service: str | None = None, regions: Sequence[str] | None = None,
                  service_col: str = "service", region_col: str = "region") -> DataFrame:
    """Keep one service (trimmed, case ignored) and/or a list of regions."""
    if service is not None:
        df = df.where(is_service(service_col, service))
    if regions is not None:
        df = df.where(F.col(region_col).isin(list(regions)))
    return df


def select_series(df: DataFrame, keys: Sequence[str], time_col: str, target: str) -> DataFrame:
    """(keys..., date, y): the time and target columns under standard names."""
    return df.select(*keys, F.col(time_col).alias("date"), F.col(target).alias("y"))


def actual_vs_predicted(actual: DataFrame, pred: DataFrame, keys: Sequence[str], date_col: str = "date") -> DataFrame:
    """Pair held-out actuals (keys, date, y) with predictions (keys, model, date, yhat)."""
    return pred.join(actual.select(*keys, date_col, "y"), [*keys, date_col], "inner")


def comparison_long(wide: DataFrame, keys: Sequence[str], value: str = "mape") -> DataFrame:
    """Melt a series-by-model table to (keys..., model, value); nulls are kept."""
    models = [c for c in wide.columns if c not in keys]
    return wide.unpivot(list(keys), models, "model", value)


def row_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows per group (or in total)."""
    return df.groupBy(*by).count()


def order_series(df: DataFrame, keys: Sequence[str], date_col: str = "date") -> DataFrame:
    """Rows sorted by series and time, for output only (a global sort)."""
    return df.orderBy(*keys, date_col)


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first `n` rows in a stated order (a top-k, planned as a partial limit per partition)."""
    return df.orderBy(*order_by).limit(n)


def literal_table(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """A small parameter or lookup table from local rows."""
    return spark.createDataFrame(rows, schema)
