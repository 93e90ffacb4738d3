"""Run per-series forecasters across all series with one grouped map.

Spark partitions the rows by series (see `spread_series`), and each Python
task receives whole series as pandas frames through Arrow, a few at a time
where a model fits several faster together. A series is bounded by the
calendar span, so no group can outgrow a task. Every model of a comparison runs in the same pass, so a comparison costs a single shuffle.
A model that fails or lacks data gives null forecasts for its series only.
Fits are deterministic (fixed seeds), so a task re-run after a lost executor
gives the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from capcast.models import additive, arima, smoothing, trees
from capcast.session import cores

SLOT_LIMIT_PER_CORE = 16   # below this many series per core, place series one per task
SERIES_TOGETHER = 6        # about how many series share a group when their models are fitted together
FIT_ERRORS = (ValueError, FloatingPointError, np.linalg.LinAlgError, ZeroDivisionError, OverflowError)


@dataclass(frozen=True)
class Model:
    """A forecaster, given as one of: `univariate(train_y, horizon)`,
    `regressor(X_train, y_train, X_test, **params)`, or
    `calendar(train_dates, train_y, future_dates, **params)` for models that
    read the calendar position of each point. `together` is a regressor's form
    for several series: it takes lists of X_train, y_train and X_test."""
    name: str
    univariate: Callable | None = None
    regressor: Callable | None = None
    calendar: Callable | None = None
    together: Callable | None = None
    params: dict = field(default_factory=dict)


def _forest(X, y, Xt, **kw):
    return trees.predict_forest(trees.fit_forest(X, y, **kw), Xt)


def _forest_band(X, y, Xt, lower=0.1, upper=0.9, **kw):
    return trees.predict_forest_band(trees.fit_forest(X, y, **kw), Xt, lower, upper)


def random_forest_band(n_trees: int = 300, depth: int = 10, seed: int = 42, lower: float = 0.1,
                       upper: float = 0.9) -> "Model":
    """The forest with a band: mean prediction and the trees' lower and upper quantiles."""
    return Model("Random_Forest", regressor=_forest_band,
                 params=dict(n_trees=n_trees, depth=depth, seed=seed, lower=lower, upper=upper))


def _boosted(X, y, Xt, **kw):
    return trees.predict_boosted(trees.fit_boosted(X, y, **kw), Xt)


def _boosted_together(Xs, ys, Xts, **kw):
    return trees.predict_boosted_together([trees.fit_boosted(X, y, **kw) for X, y in zip(Xs, ys)], Xts)


def _monthly_additive(train_months: pd.Series, y: np.ndarray, future_months: pd.Series, **kw):
    idx = lambda s: (s.dt.year * 12 + s.dt.month).to_numpy()
    return additive.additive_forecast(idx(train_months), train_months.dt.month.to_numpy(), y,
                                      idx(future_months), future_months.dt.month.to_numpy(), **kw)


def moving_average(rows: int) -> Model:
    """The mean of the last `rows` values, repeated; none for shorter series."""
    return Model(f"MA_{rows}", univariate=lambda y, h: np.full(h, y[-rows:].mean()) if len(y) >= rows else None)


def auto_arima() -> Model:
    return Model("ARIMA", univariate=arima.auto_arima_forecast)


def seasonal_arima(period: int = 7) -> Model:
    return Model("SARIMAX", univariate=lambda y, h: arima.seasonal_arima_forecast(y, h, period))


def holt_winters(period: int = 7) -> Model:
    return Model("Holt_Winters", univariate=lambda y, h: smoothing.holt_winters_forecast(y, h, period))


def holt_trend() -> Model:
    return Model("Holt_Winters", univariate=smoothing.holt_forecast)


def random_forest(n_trees: int = 300, depth: int = 10, seed: int = 42, max_bins: int = 32) -> Model:
    """A forest that tries at most ``max_bins`` - 1 split points per feature; with as many bins as distinct values, all of them."""
    return Model("Random_Forest", regressor=_forest, params=dict(n_trees=n_trees, depth=depth, seed=seed, max_bins=max_bins))


def boosted_trees(rounds: int = 300, depth: int = 6, eta: float = 0.05, subsample: float = 0.9,
                  colsample: float = 0.9, seed: int = 42, max_bins: int = 64) -> Model:
    return Model("XGBoost", regressor=_boosted, together=_boosted_together,
                 params=dict(rounds=rounds, depth=depth, eta=eta, subsample=subsample, colsample=colsample, seed=seed, max_bins=max_bins))


def additive_trend_season(min_months: int = 12) -> Model:
    """Trend plus yearly season; with fewer than `min_months` months it gives no forecast."""
    return Model("Prophet", calendar=_monthly_additive, params=dict(min_points=min_months))


def _safe(fn, *args, **kw):
    try:
        out = fn(*args, **kw)
    except FIT_ERRORS:
        return None
    if out is None:
        return None
    out = np.asarray(out, dtype=float)
    return out if np.all(np.isfinite(out)) else None


def _regress(model: Model, Xs: list, ys: list, Xts: list) -> list:
    """The regressor's forecast of each series, None where it fails; one series' failure leaves the others as they are."""
    if model.together is not None and len(Xs) > 1:
        try:
            return [_safe(lambda: out) for out in model.together(Xs, ys, Xts, **model.params)]
        except FIT_ERRORS:
            pass
    return [_safe(model.regressor, X, y, Xt, **model.params) for X, y, Xt in zip(Xs, ys, Xts)]


def _key_fields(df: DataFrame, keys: Sequence[str]) -> list[StructField]:
    return [df.schema[k] for k in keys]


def spread_series(frame: DataFrame, keys: Sequence[str], together: int = 1) -> tuple[DataFrame, list[str]]:
    """Spread whole series over the cores before the grouped map; returns the
    frame and the columns to group by.

    Series rows are few bytes but costly to fit, so adaptive execution would
    otherwise coalesce the grouped map's input into a handful of tasks. With
    many series, hash partitioning over several partitions per core balances
    the fits. With few series (checked by one count over the distinct keys),
    hash collisions would queue several fits in one task, so each series gets
    its own slot from a row number over the distinct keys (a table whose size
    was just checked, hence broadcast) and the rows are range-partitioned on
    the slot, one series per partition. Grouping by (slot, keys) is satisfied
    by that partitioning, so no further exchange is planned. The count reads
    only the key columns of `frame`'s plan (Catalyst prunes the rest), at the
    cost of evaluating that plan once more.

    With `together` above 1, many series are put into groups of about that many.
    Series without a key value keep to groups of their own, as a null would turn
    the other keys of its group into floating-point numbers.
    """
    spark = frame.sparkSession
    slots_total = cores(spark)
    hashed = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * slots_total)
    ids = frame.select(*keys).distinct()
    n_series = ids.count()
    if n_series == 0 or n_series > SLOT_LIMIT_PER_CORE * slots_total:
        if together == 1:
            return frame.repartition(hashed, *keys), list(keys)
        groups = max(1, n_series // together)
        missing = sum((F.isnull(k).cast("long") * 2 ** i for i, k in enumerate(keys)), F.lit(0))
        placed = frame.withColumn("_slot", F.pmod(F.xxhash64(*keys), F.lit(groups)) + missing * groups)
        return placed.repartition(hashed, "_slot"), ["_slot"]
    slots = ids.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                       (F.row_number().over(Window.orderBy(*keys)) - 1).alias("_slot"))
    match = [frame[k].eqNullSafe(slots[f"_k{i}"]) for i, k in enumerate(keys)]
    placed = frame.join(F.broadcast(slots), match).drop(*[f"_k{i}" for i in range(len(keys))])
    return placed.repartitionByRange(n_series, "_slot"), ["_slot", *keys]


def backtest(frame: DataFrame, keys: Sequence[str], models: Sequence[Model], horizon: int,
             date_col: str = "usage_date", features: Sequence[str] = ()) -> DataFrame:
    """Hold out the last `horizon` rows of every series and forecast them.

    `frame` holds keys, `date_col`, `y` and any `features`. Returns
    (keys..., model, date_col, y, yhat), one row per model and test row.
    Univariate models see only train targets; regressors are fitted on train
    rows and shown each test row's features.
    """
    cols = [*keys, date_col, "y", *features]
    schema = StructType([*_key_fields(frame, keys), StructField("model", StringType()),
                         StructField(date_col, DateType()), StructField("y", DoubleType()),
                         StructField("yhat", DoubleType())])
    feats = list(features)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        splits = []
        for _, one in pdf.groupby(list(keys), dropna=False):
            one = one.sort_values(date_col, kind="stable").reset_index(drop=True)
            known = len(one) - min(horizon, len(one))
            splits.append((one.iloc[:known], one.iloc[known:]))
        learnt = [i for i, (train, _) in enumerate(splits) if len(train) > 0]
        parts = []
        for m in models:
            made = {}
            if m.regressor is not None:
                made = dict(zip(learnt, _regress(m, [splits[i][0][feats].to_numpy(dtype=float) for i in learnt],
                                                 [splits[i][0]["y"].to_numpy(dtype=float) for i in learnt],
                                                 [splits[i][1][feats].to_numpy(dtype=float) for i in learnt])))
            for i, (train, test) in enumerate(splits):
                yhat = made.get(i)
                if len(train) > 0 and m.univariate is not None:
                    yhat = _safe(m.univariate, train["y"].to_numpy(dtype=float), len(test))
                elif len(train) > 0 and m.calendar is not None:
                    yhat = _safe(m.calendar, pd.to_datetime(train[date_col]), train["y"].to_numpy(dtype=float),
                                 pd.to_datetime(test[date_col]), **m.params)
                out = test[[*keys, date_col, "y"]].copy()
                out.insert(len(keys), "model", m.name)
                out["yhat"] = yhat if yhat is not None and len(yhat) == len(test) else np.nan
                parts.append(out)
        res = pd.concat(parts, ignore_index=True)
        res["yhat"] = res["yhat"].astype(float)
        res.loc[res["yhat"].isna(), "yhat"] = None
        return res[[*keys, "model", date_col, "y", "yhat"]]

    spread, group = spread_series(frame.select(*cols), keys, SERIES_TOGETHER if any(m.together for m in models) else 1)
    return spread.groupBy(*group).applyInPandas(run, schema)


def replay_forecast(frame: DataFrame, keys: Sequence[str], model: Model, steps: int,
                    features: Sequence[str], carry: Sequence[str] = (), date_col: str = "usage_date",
                    band: bool = False) -> DataFrame:
    """Fit a regressor on every row of a series, predict its last `steps` rows
    and date prediction i (oldest first) `i` days after the series' last date.
    With `band`, the regressor returns (mean, lower, upper) columns and the
    output carries `lower` and `upper` too."""
    extra = [StructField("lower", DoubleType()), StructField("upper", DoubleType())] if band else []
    schema = StructType([*_key_fields(frame, keys), *[frame.schema[c] for c in carry],
                         StructField("date", DateType()), StructField("yhat", DoubleType()), *extra])
    feats = list(features)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(date_col, kind="stable").reset_index(drop=True)
        n = len(pdf)
        k = min(steps, n)
        X = pdf[feats].to_numpy(dtype=float)
        y = pdf["y"].to_numpy(dtype=float)
        yhat = _safe(model.regressor, X, y, X[n - k:], **model.params)
        last = pd.Timestamp(pdf[date_col].iloc[-1])
        out = pd.DataFrame({c: [pdf[c].iloc[-1]] * k for c in [*keys, *carry]})
        out["date"] = [(last + pd.Timedelta(days=i)).date() for i in range(1, k + 1)]
        if band:
            cols = yhat if yhat is not None else np.full((k, 3), np.nan)
            out["yhat"], out["lower"], out["upper"] = cols[:, 0], cols[:, 1], cols[:, 2]
        else:
            out["yhat"] = yhat if yhat is not None else np.nan
        return out

    spread, group = spread_series(frame.select(*keys, *carry, date_col, "y", *feats), keys)
    return spread.groupBy(*group).applyInPandas(run, schema)


def best_model_forecast(frame: DataFrame, keys: Sequence[str], models: Sequence[Model], horizon: int,
                        date_col: str = "usage_date") -> DataFrame:
    """Forecast each series with the univariate model that did best on its last `horizon` rows.

    The model with the lowest MAPE there (ties by name) is fitted again on all
    rows and forecasts the `horizon` days after the last date. A model that
    fails in either fit is passed over. Without any scored model, `model`,
    `backtest_mape` and `forecast` are null.
    """
    schema = StructType([*_key_fields(frame, keys), StructField("date", DateType()), StructField("model", StringType()),
                         StructField("backtest_mape", DoubleType()), StructField("forecast", DoubleType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(date_col, kind="stable")
        y = pdf["y"].to_numpy(dtype=float)
        h = min(horizon, len(y))
        train, test = y[:-h], y[-h:]
        scored = test != 0
        errors = []
        for m in models:
            yhat = _safe(m.univariate, train, h) if len(train) and scored.any() else None
            if yhat is not None:
                errors.append((100 * np.mean(np.abs((test - yhat)[scored] / test[scored])), m.name, m))
        name, mape, ahead = None, np.nan, np.nan
        for error, candidate, m in sorted(errors, key=lambda e: e[:2]):
            fitted = _safe(m.univariate, y, horizon)
            if fitted is not None:
                name, mape, ahead = candidate, error, fitted
                break
        last = pd.Timestamp(pdf[date_col].iloc[-1])
        out = pd.DataFrame({k: [pdf[k].iloc[-1]] * horizon for k in keys})
        out["date"] = [(last + pd.Timedelta(days=i)).date() for i in range(1, horizon + 1)]
        return out.assign(model=name, backtest_mape=mape, forecast=ahead)

    spread, group = spread_series(frame.select(*keys, date_col, "y"), keys)
    return spread.groupBy(*group).applyInPandas(run, schema)


def monthly_calendar_forecast(frame: DataFrame, keys: Sequence[str], model: Model, months: int,
                              carry: Sequence[str] = (), date_col: str = "month") -> DataFrame:
    """Fit a calendar model on all months of a series and forecast the next `months` month starts."""
    schema = StructType([*_key_fields(frame, keys), *[frame.schema[c] for c in carry],
                         StructField("forecast_month", DateType()), StructField("yhat", DoubleType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(date_col, kind="stable").reset_index(drop=True)
        hist = pd.to_datetime(pdf[date_col])
        last = hist.iloc[-1]
        future = pd.Series([last + pd.DateOffset(months=i) for i in range(1, months + 1)])
        yhat = _safe(model.calendar, hist, pdf["y"].to_numpy(dtype=float), future, **model.params)
        out = pd.DataFrame({c: [pdf[c].iloc[-1]] * months for c in [*keys, *carry]})
        out["forecast_month"] = [d.date() for d in future]
        out["yhat"] = yhat if yhat is not None else np.nan
        return out

    spread, group = spread_series(frame.select(*keys, *carry, date_col, "y"), keys)
    return spread.groupBy(*group).applyInPandas(run, schema)
