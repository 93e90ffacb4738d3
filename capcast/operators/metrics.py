"""Forecast error metrics as one aggregate pass over (keys, model).

Rows need `y` (actual) and `yhat` (forecast). All metrics are plain aggregate
expressions, so they share one partial/final aggregation and one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALL_METRICS = ("mape", "rmse", "r2", "accuracy", "mae", "smape")


def _err() -> Column:
    return F.col("y") - F.col("yhat")


def mape_expr() -> Column:
    """100 * mean |y - yhat| / |y| over rows with y not 0 (null if none)."""
    return 100 * F.avg(F.when(F.col("y") != 0, F.abs(_err()) / F.abs(F.col("y"))))


def metric_exprs(names: Sequence[str] = ALL_METRICS) -> dict[str, Column]:
    e = _err()
    sse = F.sum(e * e)
    sst = F.count(F.col("y")) * F.var_pop(F.col("y"))
    smape_term = (F.when(F.col("yhat").isNull(), F.lit(None).cast("double"))
                  .when(F.abs(F.col("y")) + F.abs(F.col("yhat")) == 0, F.lit(0.0))
                  .otherwise(2 * F.abs(e) / (F.abs(F.col("y")) + F.abs(F.col("yhat")))))
    exprs = {
        "mape": mape_expr(),
        "rmse": F.sqrt(F.avg(e * e)),
        "r2": 1 - F.try_divide(sse, F.when(sst != 0, sst)),
        "accuracy": 100 - mape_expr(),
        "mae": F.avg(F.abs(e)),
        "smape": 100 * F.avg(smape_term),
    }
    return {n: exprs[n] for n in names}


def score(pred: DataFrame, keys: Sequence[str], names: Sequence[str] = ALL_METRICS,
          counts: bool = False) -> DataFrame:
    """One row per `keys` with the requested metrics.

    With `counts`, adds `test_rows` and `zero_actuals` (rows left out of MAPE).
    """
    aggs = [v.alias(k) for k, v in metric_exprs(names).items()]
    if counts:
        aggs += [F.count(F.lit(1)).cast("int").alias("test_rows"),
                 F.count(F.when(F.col("y") == 0, 1)).cast("int").alias("zero_actuals")]
    return pred.groupBy(*keys).agg(*aggs)
