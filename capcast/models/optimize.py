"""A small Nelder-Mead minimiser for the few-parameter fits of one series."""

from __future__ import annotations

import numpy as np


def nelder_mead(f, x0, step: float = 0.2, max_iter: int = 400, tol: float = 1e-10) -> tuple[np.ndarray, float]:
    """Minimise f from x0 with the standard reflection/expansion/contraction moves."""
    x0 = np.asarray(x0, dtype=float)
    k = len(x0)
    simplex = [x0] + [x0 + step * np.eye(k)[i] for i in range(k)]
    values = [f(x) for x in simplex]
    for _ in range(max_iter):
        order = np.argsort(values)
        simplex = [simplex[i] for i in order]
        values = [values[i] for i in order]
        if abs(values[-1] - values[0]) <= tol * (abs(values[0]) + tol):
            break
        centroid = np.mean(simplex[:-1], axis=0)
        worst = simplex[-1]
        xr = centroid + (centroid - worst)
        fr = f(xr)
        if fr < values[0]:
            xe = centroid + 2.0 * (centroid - worst)
            fe = f(xe)
            simplex[-1], values[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < values[-2]:
            simplex[-1], values[-1] = xr, fr
        else:
            xc = centroid + 0.5 * (worst - centroid)
            fc = f(xc)
            if fc < values[-1]:
                simplex[-1], values[-1] = xc, fc
            else:
                best = simplex[0]
                simplex = [best] + [best + 0.5 * (x - best) for x in simplex[1:]]
                values = [values[0]] + [f(x) for x in simplex[1:]]
    i = int(np.argmin(values))
    return simplex[i], float(values[i])
