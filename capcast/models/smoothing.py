"""Exponential smoothing of one series: Holt's trend and Holt-Winters.

Smoothing weights are chosen in [0, 1] to minimise the squared one-step
errors on the fitted rows. The recursion runs once for a whole grid of
weights at a time (vectorised over the grid), then twice more on finer grids
around the best point.
"""

from __future__ import annotations

import itertools

import numpy as np


def holt_filter(y, level: float, trend: float, alpha: float, beta: float) -> tuple[float, float]:
    """Run Holt's additive-trend recursion over `y` from a given state."""
    for v in y:
        new_level = alpha * v + (1 - alpha) * (level + trend)
        trend = beta * (new_level - level) + (1 - beta) * trend
        level = new_level
    return level, trend


def _holt_sse(y: np.ndarray, alpha: np.ndarray, beta: np.ndarray):
    level = np.full(alpha.shape, y[0])
    trend = np.full(alpha.shape, y[1] - y[0])
    sse = np.zeros(alpha.shape)
    for v in y[1:]:
        err = v - (level + trend)
        sse += err * err
        new_level = alpha * v + (1 - alpha) * (level + trend)
        trend = beta * (new_level - level) + (1 - beta) * trend
        level = new_level
    return sse, level, trend


def _refine_grid(centers: np.ndarray, width: float, points: int) -> np.ndarray:
    axes = [np.clip(np.linspace(c - width, c + width, points), 0.0, 1.0) for c in centers]
    return np.array(list(itertools.product(*axes))).T


def _search(score, dims: int, coarse: int = 11):
    grid = np.array(list(itertools.product(*[np.linspace(0, 1, coarse)] * dims))).T
    best = None
    for width, points in ((None, None), (0.1, 9), (0.02, 9)):
        if width is not None:
            grid = _refine_grid(best, width, points)
        sse = score(grid)
        i = int(np.nanargmin(np.where(np.isfinite(sse), sse, np.inf)))
        best = grid[:, i]
    return best


def holt_forecast(y, horizon: int = 1) -> np.ndarray | None:
    """Fit Holt's additive trend (start: first value and first difference) and
    forecast `horizon` steps: level + h * trend. None with fewer than 3 points."""
    y = np.asarray(y, dtype=float)
    if len(y) < 3:
        return None
    alpha, beta = _search(lambda g: _holt_sse(y, g[0], g[1])[0], 2, 21)
    _, level, trend = _holt_sse(y, np.array([alpha]), np.array([beta]))
    return level[0] + trend[0] * np.arange(1, horizon + 1)


def _hw_init(y: np.ndarray, m: int):
    first, second = y[:m].mean(), y[m:2 * m].mean()
    slope = (second - first) / m
    level = first - slope * (m + 1) / 2.0          # level one step before the first row
    season = y[:m] - (first + slope * (np.arange(m) - (m - 1) / 2.0))
    return level, slope, season


def _hw_run(y: np.ndarray, m: int, alpha, beta, gamma):
    """The recursion as corrections by each step's error; the state holds one column per set of weights."""
    level0, slope0, season0 = _hw_init(y, m)
    k = alpha.shape[0]
    level = np.full(k, level0)
    trend = np.full(k, slope0)
    season = np.tile(season0[:, None], (1, k))
    sse = np.zeros(k)
    weights = np.array([alpha, alpha * beta, (1 - alpha) * gamma])
    err, steps = np.empty(k), np.empty((3, k))
    to_level, to_trend, to_season = steps
    for t, v in enumerate(y.tolist()):
        s = season[t % m]
        level += trend
        np.subtract(v, level, out=err)
        err -= s
        np.multiply(weights, err, out=steps)
        level += to_level
        trend += to_trend
        s += to_season
        err *= err
        sse += err
    return sse, level, trend, season


def holt_winters_forecast(y, horizon: int, period: int = 7) -> np.ndarray | None:
    """Additive level, trend and season; forecast step h is
    level + h * trend + season of the matching position. None with fewer than
    two full seasons."""
    y = np.asarray(y, dtype=float)
    m = period
    if len(y) < 2 * m:
        return None
    best = _search(lambda g: _hw_run(y, m, g[0], g[1], g[2])[0], 3, 11)
    _, level, trend, season = _hw_run(y, m, *[np.array([b]) for b in best])
    n = len(y)
    steps = np.arange(1, horizon + 1)
    return level[0] + steps * trend[0] + season[(n + steps - 1) % m, 0]
