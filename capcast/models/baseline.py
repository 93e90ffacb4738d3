"""Moving-average baseline: the mean of the last n train rows, repeated over
the whole test horizon. Pure DataFrame plan; no Python in the tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capcast.operators.series import HORIZON, holdout

WINDOWS = (7, 14, 30)


def moving_average_predictions(series: DataFrame, keys: Sequence[str], windows: Sequence[int] = WINDOWS,
                               horizon: int = HORIZON, date_col: str = "usage_date") -> DataFrame:
    """Backtest rows (keys, model, date, y, yhat, forecast) for every window.

    `yhat` is null when the series has fewer than n train rows. The forecast
    windows share the partitioning of the split window, so the whole plan has
    a single shuffle on `keys`.
    """
    split = holdout(series, keys, horizon, date_col)
    back = F.col("rows_from_end") - horizon            # 1 = newest train row
    whole = Window.partitionBy(*keys)
    n_train = F.count(F.when(back >= 1, 1)).over(whole)
    means = {f"_ma{n}": F.when(n_train >= n, F.avg(F.when(back.between(1, n), F.col("y"))).over(whole))
             for n in windows}
    forecasts = [F.struct(F.lit(f"MA_{n}").alias("model"), F.col(f"_ma{n}").alias("yhat")) for n in windows]
    return (split.withColumns(means).withColumn("_f", F.explode(F.array(*forecasts)))
            .where(F.col("split") == "test")
            .select(*keys, F.col("_f.model").alias("model"), F.col(date_col), "y",
                    F.col("_f.yhat").alias("yhat")))
