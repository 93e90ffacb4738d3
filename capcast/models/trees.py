"""Histogram regression trees for one series: a random forest and boosted trees.

Features are cut into at most `max_bins` bins (every distinct value gets its
own bin when there are few). Trees grow level by level: one `bincount` builds
the gradient and weight histograms of every open node and feature at once,
running sums give every split's gain, and the best split per node is the
largest. A series is forecast a few rows at a time, and a tree's answer for a
row depends only on the nodes that the row passes. So a model keeps its
training rows, and trees are grown when rows are asked for, only where those
rows go. The same grower serves both ensembles:

* forest: bootstrap counts as weights, the target as gradient, no
  regularisation, all features (leaf value = weighted mean), several trees at
  once;
* boosting: squared loss with residual gradients, L2 leaf penalty 1 and
  minimum child weight 1, shrinkage `eta`, row and feature sampling. Every
  training row is asked for, as the next round needs its residual.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

TREES_AT_ONCE = 20
#: From this many sums side by side on, adding them up bin by bin is faster than one `cumsum`.
_WIDE = 400


@dataclass
class Binner:
    cuts: list

    @staticmethod
    def fit(X: np.ndarray, max_bins: int) -> "Binner":
        cuts = []
        for j in range(X.shape[1]):
            values = np.unique(X[:, j])
            if len(values) <= max_bins:
                c = (values[:-1] + values[1:]) / 2.0
            else:
                c = np.unique(np.quantile(X[:, j], np.linspace(0, 1, max_bins + 1)[1:-1]))
            cuts.append(c)
        return Binner(cuts)

    def transform(self, X: np.ndarray) -> np.ndarray:
        """Bin numbers, one row per feature."""
        return np.array([np.searchsorted(c, X[:, j], side="right") for j, c in enumerate(self.cuts)], dtype=np.int64)

    @property
    def n_bins(self) -> int:
        return max(len(c) for c in self.cuts) + 1


@dataclass
class Forest:
    X: np.ndarray
    y: np.ndarray
    n_trees: int
    depth: int
    seed: int
    max_bins: int


@dataclass
class Boosted:
    X: np.ndarray
    y: np.ndarray
    rounds: int
    depth: int
    eta: float
    subsample: float
    colsample: float
    seed: int
    lam: float
    min_child_weight: float
    max_bins: int


def _running_sums(x: np.ndarray) -> np.ndarray:
    """Sums over the first axis up to each place, in single precision."""
    if x[:1].size < _WIDE:
        return np.cumsum(x, axis=0)
    for i in range(1, len(x)):
        x[i] += x[i - 1]
    return x


def _best_splits(cells: np.ndarray, row: np.ndarray, node: np.ndarray, grad: np.ndarray, weight: np.ndarray | None,
                 G: np.ndarray, H: np.ndarray, n_bins: int, lam: float, min_weight: float):
    """Feature and bin that split each node best, and whether that gains anything.

    `cells` numbers the pairs of bin and feature, bin by bin.
    """
    F, m = len(cells), len(G)
    cell = np.take(cells, row, axis=1)
    cell *= m
    cell += node
    cell = cell.ravel()

    def histogram(values: np.ndarray | None) -> np.ndarray:
        sums = np.bincount(cell, None if values is None else np.tile(values, F), n_bins * F * m)
        return _running_sums(sums.astype(np.float32).reshape(n_bins, F, m)[:-1])

    GL, HL = histogram(grad), histogram(weight)
    GR, HR = G.astype(np.float32) - GL, H.astype(np.float32) - HL
    light = np.minimum(HL, HR) < min_weight
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = GL * GL / (HL + lam) + GR * GR / (HR + lam)
    np.copyto(gain, -np.inf, where=light)
    per_feature = gain.max(axis=0)
    feature, nodes = np.argmax(per_feature, axis=0), np.arange(m)
    best = per_feature[feature, nodes]
    cut = np.argmax(gain[:, feature, nodes] == best, axis=0)
    whole = G * G / (H + lam)
    return feature, cut, best - whole > 1e-6 * (np.abs(whole) + 1e-12)


def tree_values(bins: np.ndarray, n_bins: int, row: np.ndarray, tree: np.ndarray, grad: np.ndarray, weight: np.ndarray | None,
                asked: np.ndarray, asked_tree: np.ndarray, trees: int, depth: int, lam: float, min_weight: float) -> np.ndarray:
    """Grow `trees` trees and return what tree `asked_tree[i]` says of row `asked[i]`.

    `bins` holds all rows, one column each. Tree `tree[i]` learns from `row[i]`:
    `grad` sums to the leaf numerator, `weight` (1 if None) to its denominator.
    Nodes that no asked row reaches are left out.
    """
    values = np.empty(len(asked))
    cells = bins * len(bins) + np.arange(len(bins))[:, None]
    place = np.arange(len(asked))
    node, at, m = tree, asked_tree, trees
    for level in range(depth + 1):
        G, count = np.bincount(node, grad, m), np.bincount(node, minlength=m)
        H = count.astype(float) if weight is None else np.bincount(node, weight, m)
        values[place] = (G / (H + lam))[at]
        if level == depth:
            break
        # Nodes too light to give two children of min_weight, or holding a single
        # distinct sample (bootstrap copies), stay leaves.
        wanted = (H >= 2 * min_weight) & (count >= 2)
        for children in (False, True):
            if children:
                feature, cut, wanted = _best_splits(cells, row, node, grad, weight, G, H, n_bins, lam, min_weight)
                keep = wanted[at]
                asked, at, place = asked[keep], at[keep], place[keep]
                at = 2 * at + (bins[feature[at], asked] > cut[at])
                node = 2 * node + (bins[feature[node], row] > cut[node])
                wanted = np.zeros(2 * m, dtype=bool)
                wanted[at] = True
            if not wanted.all():
                number = np.cumsum(wanted) - 1
                keep = wanted[node]
                row, node, grad = row[keep], number[node[keep]], grad[keep]
                weight = None if weight is None else weight[keep]
                keep = wanted[at]
                asked, at, place = asked[keep], number[at[keep]], place[keep]
            if not children:
                G, H = G[wanted], H[wanted]
            m = int(wanted.sum())
            if m == 0:
                return values
    return values


def fit_forest(X: np.ndarray, y: np.ndarray, n_trees: int = 300, depth: int = 10, seed: int = 42,
               max_bins: int = 32) -> Forest:
    """Bagged regression trees; predictions are means of leaf means, so they
    always lie within the range of the training targets."""
    return Forest(X, y, n_trees, depth, seed, max_bins)


def _per_tree(model: Forest, X: np.ndarray) -> np.ndarray:
    """Each tree's predictions, one row per tree."""
    rng = np.random.default_rng(model.seed)
    binner = Binner.fit(model.X, model.max_bins)
    bins = binner.transform(np.concatenate([model.X, X]))
    n, k = len(model.X), len(X)
    made = []
    for first in range(0, model.n_trees, TREES_AT_ONCE):
        trees = min(TREES_AT_ONCE, model.n_trees - first)
        drawn = np.array([np.bincount(rng.integers(0, n, n), minlength=n) for _ in range(trees)], dtype=float)
        tree, row = np.nonzero(drawn)
        weight = drawn[tree, row]
        made.append(tree_values(bins, binner.n_bins, row, tree, weight * model.y[row], weight, np.tile(np.arange(n, n + k), trees),
                                np.repeat(np.arange(trees), k), trees, model.depth, 0.0, 1.0).reshape(trees, k))
    return np.concatenate(made)


def predict_forest(model: Forest, X: np.ndarray) -> np.ndarray:
    return np.mean(_per_tree(model, X), axis=0)


def predict_forest_band(model: Forest, X: np.ndarray, lower: float = 0.1, upper: float = 0.9) -> np.ndarray:
    """Mean, lower and upper quantile of the trees' predictions, one row per sample."""
    per_tree = _per_tree(model, X)
    return np.column_stack([per_tree.mean(axis=0), np.quantile(per_tree, lower, axis=0),
                            np.quantile(per_tree, upper, axis=0)])


def fit_boosted(X: np.ndarray, y: np.ndarray, rounds: int = 300, depth: int = 6, eta: float = 0.05,
                subsample: float = 1.0, colsample: float = 1.0, seed: int = 42, lam: float = 1.0,
                min_child_weight: float = 1.0, max_bins: int = 64) -> Boosted:
    """Gradient boosting with squared loss, starting from the training mean."""
    return Boosted(X, y, rounds, depth, eta, subsample, colsample, seed, lam, min_child_weight, max_bins)


def predict_boosted(model: Boosted, X: np.ndarray) -> np.ndarray:
    return predict_boosted_together([model], [X])[0]


def predict_boosted_together(models: Sequence[Boosted], Xs: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Each model's predictions of its own rows.

    Rounds follow one another, and a single series keeps NumPy busy for a few
    microseconds a call. So models of the same settings take each round together,
    one tree each; what one predicts doesn't depend on the others.
    """
    first = models[0]
    binners = [Binner.fit(m.X, m.max_bins) for m in models]
    if any(b.n_bins == 1 and len(m.X) > 1 for b, m in zip(binners, models)):
        raise ValueError("boosting needs a feature with two values or more")
    bins = np.concatenate([b.transform(np.concatenate([m.X, X])) for b, m, X in zip(binners, models, Xs)], axis=1)
    F = len(bins)
    k = max(1, int(round(first.colsample * F)))
    sizes = [len(m.X) + len(X) for m, X in zip(models, Xs)]
    owner, ends = np.repeat(np.arange(len(models)), sizes), np.cumsum(sizes)
    learns = np.zeros((first.rounds, len(owner)), dtype=bool)
    features = np.empty((first.rounds, k, len(models)), dtype=np.int64)
    y, pred = np.zeros(len(owner)), np.empty(len(owner))
    for j, (m, start) in enumerate(zip(models, ends - sizes)):
        rng, n = np.random.default_rng(m.seed), len(m.X)
        y[start:start + n] = m.y
        pred[start:ends[j]] = np.mean(m.y)
        for i in range(m.rounds):
            learns[i, start:start + n] = rng.random(n) < m.subsample if m.subsample < 1.0 else True
            features[i, :, j] = np.sort(rng.choice(F, size=k, replace=False))
    everyone = np.arange(len(owner))
    asked = np.concatenate([np.arange(end - len(X), end) for end, X in zip(ends, Xs)])
    steps = np.empty((first.rounds, len(asked)))
    n_bins = max(b.n_bins for b in binners)
    for i in range(first.rounds):
        rows = np.flatnonzero(learns[i])
        step = first.eta * tree_values(bins[features[i][:, owner], everyone], n_bins, rows, owner[rows], (y - pred)[rows], None, everyone,
                                       owner, len(models), first.depth, first.lam, first.min_child_weight)
        pred += step
        steps[i] = step[asked]
    found = np.split(np.sum(steps, axis=0), np.cumsum([len(X) for X in Xs])[:-1])
    return [float(np.mean(m.y)) + total for m, total in zip(models, found)]
