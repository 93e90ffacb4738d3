"""ARIMA models of one series.

`auto_arima_forecast` picks the differencing order with KPSS tests and the
ARMA orders (p, q <= 5) by AIC. Each candidate is estimated with the
Hannan-Rissanen two-stage regression (a long autoregression supplies
innovations, then one least-squares fit), so the whole order search is a few
dozen small `lstsq` calls. Non-stationary or non-invertible candidates are
skipped.

`seasonal_arima_forecast` fits (1,1,1)(1,1,1)_s by conditional sum of
squares. The inverse moving-average filter is applied as a convolution with
its impulse response, which is exact for zero initial innovations. Fourier
transforms make that convolution cheap for long series.
"""

from __future__ import annotations

import math

import numpy as np

from capcast.models.optimize import nelder_mead

KPSS_CRITICAL_5PCT = 0.463   # level-stationarity KPSS critical value at 5%


def kpss_stat(x: np.ndarray) -> float:
    n = len(x)
    e = x - x.mean()
    s = np.cumsum(e)
    lags = int(math.trunc(4 * (n / 100.0) ** 0.25))
    var = e @ e / n
    for k in range(1, lags + 1):
        w = 1 - k / (lags + 1)
        var += 2 * w * (e[k:] @ e[:-k]) / n
    return float((s @ s) / (n * n * var)) if var > 0 else 0.0


def choose_d(y: np.ndarray, max_d: int = 2) -> int:
    d, x = 0, y
    while d < max_d and len(x) > 10 and np.ptp(x) > 0 and kpss_stat(x) > KPSS_CRITICAL_5PCT:
        x = np.diff(x)
        d += 1
    return d


def _lagged(x: np.ndarray, lags: int, start: int) -> np.ndarray:
    return np.column_stack([x[start - k:len(x) - k] for k in range(1, lags + 1)]) if lags else np.empty((len(x) - start, 0))


def _roots_ok(coef: np.ndarray, sign: float) -> bool:
    if len(coef) == 0 or not np.any(coef):
        return True
    poly = np.r_[1.0, sign * coef]
    roots = np.roots(poly[::-1])
    return bool(np.all(np.abs(roots) > 1.0 + 1e-6))


def _hannan_rissanen(w: np.ndarray, p: int, q: int, const: bool, innov: np.ndarray | None, start: int):
    X = [np.ones(len(w) - start)] if const else []
    if p:
        X.append(_lagged(w, p, start))
    if q:
        X.append(_lagged(innov, q, start))
    if not X:
        return np.zeros(0), w[start:] - 0.0, start
    A = np.column_stack(X)
    b = w[start:]
    coef, *_ = np.linalg.lstsq(A, b, rcond=None)
    return coef, b - A @ coef, start


def _long_ar_innovations(w: np.ndarray, order: int) -> np.ndarray:
    A = np.column_stack([np.ones(len(w) - order), _lagged(w, order, order)])
    coef, *_ = np.linalg.lstsq(A, w[order:], rcond=None)
    e = np.zeros(len(w))
    e[order:] = w[order:] - A @ coef
    return e


def _css_residuals(w: np.ndarray, c: float, phi: np.ndarray, theta: np.ndarray) -> np.ndarray:
    p, q = len(phi), len(theta)
    e = [0.0] * len(w)
    wl = w.tolist()
    phil, thetal = phi.tolist(), theta.tolist()
    for t in range(len(w)):
        v = wl[t] - c
        for i in range(p):
            if t - 1 - i >= 0:
                v -= phil[i] * wl[t - 1 - i]
        for j in range(q):
            if t - 1 - j >= 0:
                v -= thetal[j] * e[t - 1 - j]
        e[t] = v
    return np.array(e)


def _forecast_arma(w: np.ndarray, e: np.ndarray, c: float, phi: np.ndarray, theta: np.ndarray, h: int):
    hist = list(w)
    errs = list(e)
    out = []
    for _ in range(h):
        v = c + sum(phi[i] * hist[-1 - i] for i in range(len(phi)))
        v += sum(theta[j] * errs[-1 - j] for j in range(len(theta)))
        out.append(v)
        hist.append(v)
        errs.append(0.0)
    return np.array(out)


def _undifference(y: np.ndarray, d: int, fw: np.ndarray) -> np.ndarray:
    levels = [y]
    for _ in range(d):
        levels.append(np.diff(levels[-1]))
    out = fw
    for k in range(d, 0, -1):
        out = levels[k - 1][-1] + np.cumsum(out)
    return out


def auto_arima_forecast(y, horizon: int, max_p: int = 5, max_q: int = 5) -> np.ndarray | None:
    """Non-seasonal ARIMA(p, d, q) with automatic orders; None with fewer than 10 points."""
    y = np.asarray(y, dtype=float)
    if len(y) < 10:
        return None
    d = choose_d(y)
    w = np.diff(y, n=d) if d else y
    const = d <= 1
    if np.ptp(w) == 0:
        return _undifference(y, d, np.full(horizon, w[-1] if d == 0 else (w[-1] if const else 0.0)))
    long_order = int(min(max(max_p, max_q) + 5, max(1, len(w) // 4)))
    innov = _long_ar_innovations(w, long_order) if len(w) > long_order + 5 else None
    best = None
    start = max(max_p, max_q)          # one common sample so the AIC values compare
    for p in range(max_p + 1):
        for q in range(max_q + 1 if innov is not None else 1):
            if p + q + 2 >= (len(w) - start) // 2:
                continue
            coef, resid, _ = _hannan_rissanen(w, p, q, const, innov if q else None, start)
            k = int(const)
            phi, theta = coef[k:k + p], coef[k + p:k + p + q]
            if not (_roots_ok(phi, -1.0) and _roots_ok(theta, 1.0)):
                continue
            n_eff = len(resid)
            sigma2 = resid @ resid / n_eff
            if sigma2 <= 0:
                continue
            aic = n_eff * math.log(sigma2) + 2 * (p + q + k + 1)
            if best is None or aic < best[0] - 1e-9:
                best = (aic, p, q, coef)
    if best is None:
        c = w.mean() if const else 0.0
        return _undifference(y, d, np.full(horizon, c))
    _, p, q, coef = best
    k = int(const)
    c0 = coef[0] if const else 0.0
    phi, theta = coef[k:k + p], coef[k + p:k + p + q]
    e = _css_residuals(w, c0, phi, theta)
    fw = _forecast_arma(w, e, c0, phi, theta, horizon)
    out = _undifference(y, d, fw)
    return out if np.all(np.isfinite(out)) else None


def _sarima_parts(params: np.ndarray):
    phi, sphi, theta, stheta = np.tanh(params)
    return phi, sphi, theta, stheta


def _sarima_residuals(w: np.ndarray, s: int, phi, sphi, theta, stheta) -> np.ndarray:
    n = len(w)
    a = w.copy()
    a[1:] -= phi * w[:-1]
    a[s:] -= sphi * w[:-s]
    a[s + 1:] += phi * sphi * w[:-s - 1]
    a[:s + 1] = 0.0
    factors = np.zeros((3, n))
    factors[0] = a
    factors[1] = (-theta) ** np.arange(n)
    factors[2, ::s] = (-stheta) ** np.arange(-(-n // s))
    size = 64 * -(-3 * n // 64)      # room for the whole product, so that its end doesn't wrap around
    return np.fft.irfft(np.prod(np.fft.rfft(factors, size), axis=0), size)[:n]


def seasonal_arima_forecast(y, horizon: int, period: int = 7) -> np.ndarray | None:
    """ARIMA(1,1,1)(1,1,1)_period by conditional sum of squares, no constant."""
    y = np.asarray(y, dtype=float)
    s = period
    if len(y) < 30:
        return None
    w = np.diff(y)
    w = w[s:] - w[:-s]
    if len(w) < 2 * s + 2:
        return None

    def sse(params):
        e = _sarima_residuals(w, s, *_sarima_parts(params))
        v = float(e @ e)
        return v if np.isfinite(v) else 1e300

    x, _ = nelder_mead(sse, np.array([0.1, 0.1, -0.1, -0.1]), step=0.3, max_iter=300)
    phi, sphi, theta, stheta = _sarima_parts(x)
    e = _sarima_residuals(w, s, phi, sphi, theta, stheta)
    wh, eh = list(w), list(e)
    fw = []
    for _ in range(horizon):
        t = len(wh)
        v = phi * wh[t - 1] + sphi * wh[t - s] - phi * sphi * wh[t - s - 1]
        v += theta * eh[t - 1] + stheta * eh[t - s] + theta * stheta * eh[t - s - 1]
        wh.append(v)
        eh.append(0.0)
        fw.append(v)
    yh = list(y)
    out = []
    for v in fw:
        t = len(yh)
        nxt = v + yh[t - 1] + yh[t - s] - yh[t - s - 1]
        yh.append(nxt)
        out.append(nxt)
    out = np.array(out)
    return out if np.all(np.isfinite(out)) else None
