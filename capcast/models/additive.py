"""Additive trend-and-season model for monthly series.

y = piecewise-linear trend + yearly Fourier terms, after the decomposable
model of Taylor and Letham (2018). The trend has changepoints spread over the
first 80% of the history; a ridge penalty on the slope changes stands in for
the sparse prior, and a light one on the seasonal terms. Season terms use the
month's position in the year, with at most six harmonics (the most twelve
monthly points can carry). One weighted least-squares solve per series.
"""

from __future__ import annotations

import numpy as np

MAX_HARMONICS = 6


def _design(t: np.ndarray, month_of_year: np.ndarray, changepoints: np.ndarray, harmonics: int):
    cols = [np.ones_like(t), t]
    cols += [np.maximum(t - c, 0.0) for c in changepoints]
    pos = (month_of_year - 1) / 12.0
    for k in range(1, harmonics + 1):
        cols.append(np.cos(2 * np.pi * k * pos))
        if k < 6:                       # sin(pi * m) vanishes at every month start
            cols.append(np.sin(2 * np.pi * k * pos))
    return np.column_stack(cols)


def additive_forecast(month_index, month_of_year, y, future_index, future_month_of_year,
                      n_changepoints: int = 10, harmonics: int = MAX_HARMONICS,
                      changepoint_penalty: float = 10.0, season_penalty: float = 0.01,
                      min_points: int = 12) -> np.ndarray | None:
    """Fit on (month_index, y) and predict at `future_index`.

    month_index counts months from any origin; month_of_year is 1..12.
    Returns None with fewer than `min_points` months.
    """
    t_raw = np.asarray(month_index, dtype=float)
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < min_points or n == 0:
        return None
    if n < 3:
        # too short for a trend and a season: carry the last value forward
        return np.full(len(np.asarray(future_index)), y[-1])
    t0, span = t_raw.min(), max(t_raw.max() - t_raw.min(), 1.0)
    t = (t_raw - t0) / span
    scale = max(np.abs(y).max(), 1e-12)
    ys = y / scale
    # a year of points carries all six harmonics; a shorter history carries fewer
    k = min(harmonics, MAX_HARMONICS, max(0, (n - 2) // 2))
    n_cp = int(min(n_changepoints, max(0, int(0.8 * n) - 2)))
    cps = np.linspace(0, 0.8, n_cp + 2)[1:-1] if n_cp > 0 else np.zeros(0)
    X = _design(t, np.asarray(month_of_year, dtype=float), cps, k)
    penalty = np.zeros(X.shape[1])
    penalty[2:2 + len(cps)] = changepoint_penalty
    penalty[2 + len(cps):] = season_penalty
    A = X.T @ X + np.diag(penalty)
    beta = np.linalg.solve(A, X.T @ ys)
    tf = (np.asarray(future_index, dtype=float) - t0) / span
    Xf = _design(tf, np.asarray(future_month_of_year, dtype=float), cps, k)
    out = (Xf @ beta) * scale
    return out if np.all(np.isfinite(out)) else None
