"""Tree ensembles for comparing settings: histogram trees on a bounded number of rows, one fit a task."""

from __future__ import annotations

import numpy as np

#: Ranges that the values of a feature are dealt to.
BINS = 64
#: Levels of a tree without a limit.
UNLIMITED_DEPTH = 64


def binned(train: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Values by quantile range of the training rows."""
    edges = np.quantile(train, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    return np.column_stack([np.searchsorted(edges[:, f], values[:, f], "left") for f in range(values.shape[1])])


def grow(bins: np.ndarray, value: np.ndarray, weight: np.ndarray, depth: int, least_leaf: int, least_split: int, features: int,
         rng: np.random.Generator) -> np.ndarray:
    """The leaf of every row in a tree that brings rows of like value together.

    Rows of weight 0 do not shape the tree, but reach a leaf too.  Each node chooses among ``features`` random ones.
    """
    rows, leaf = np.arange(len(bins)), np.zeros(len(bins), np.int64)
    node, nodes, leaves = np.zeros(len(bins), np.int64), 1, 0
    while nodes and depth:
        chosen = rng.random((nodes, bins.shape[1])).argsort(1)[:, :features]
        used = np.flatnonzero(weight[rows])
        seen = bins[rows[used, None], chosen[node[used]]]
        cell = ((node[used, None] * features + np.arange(features)) * BINS + seen).ravel()

        def upto(x: np.ndarray | None) -> np.ndarray:
            x = None if x is None else np.repeat(x[rows[used]], features)
            return np.bincount(cell, x, nodes * features * BINS).reshape(nodes, features, BINS).cumsum(2)

        n, w, s = upto(None), upto(weight), upto(weight * value)
        others = w[..., -1:] - w
        allowed = (n >= least_leaf) & (n[..., -1:] - n >= least_leaf) & (n[..., -1:] >= least_split)
        gain = np.where(allowed, s**2 / np.maximum(w, 1e-12) + (s[..., -1:] - s) ** 2 / np.maximum(others, 1e-12), -1.0).reshape(nodes, -1)
        best = gain.argmax(1)
        split = gain[np.arange(nodes), best] > s[:, 0, -1] ** 2 / np.maximum(w[:, 0, -1], 1e-12) + 1e-9
        done = ~split[node]
        leaf[rows[done]] = leaves + (np.cumsum(~split) - 1)[node[done]]
        leaves += int((~split).sum())
        rows, node = rows[~done], node[~done]
        right = bins[rows, chosen[node, best[node] // BINS]] > best[node] % BINS
        node, nodes, depth = 2 * (np.cumsum(split) - 1)[node] + right, 2 * int(split.sum()), depth - 1
    leaf[rows] = leaves + node
    return leaf


def _settings(params: dict, width: int) -> tuple:
    features = {"sqrt": int(width**0.5), "log2": int(np.log2(width))}.get(params.get("max_features"), width)
    return params["max_depth"] or UNLIMITED_DEPTH, params["min_samples_leaf"], params["min_samples_split"], max(1, features)


def forest_scores(bins: np.ndarray, y: np.ndarray, train: np.ndarray, params: dict, seed: int = 42) -> np.ndarray:
    """Mean share of wins in the leaves of each row, over trees grown on resampled training rows."""
    rng, n, score = np.random.default_rng(seed), int(train.sum()), np.zeros(len(y))
    for _ in range(params["n_estimators"]):
        weight = np.zeros(len(y))
        weight[train] = rng.multinomial(n, np.full(n, 1 / n))
        if params.get("class_weight"):
            base = weight if params["class_weight"] == "balanced_subsample" else train
            share = (base * y).sum() / base.sum()
            weight = weight / (2 * np.where(y == 1, max(share, 1e-9), max(1 - share, 1e-9)))
        leaf = grow(bins, y, weight, *_settings(params, bins.shape[1]), rng)
        score += (np.bincount(leaf, weight * y) / np.maximum(np.bincount(leaf, weight), 1e-12))[leaf]
    return score / params["n_estimators"]


def boosting_scores(bins: np.ndarray, y: np.ndarray, train: np.ndarray, params: dict, seed: int = 42) -> np.ndarray:
    """Log odds of each row from trees that each correct what the ones before left over."""
    rng, own = np.random.default_rng(seed), np.flatnonzero(train)
    mean = np.clip(y[own].mean(), 1e-6, 1 - 1e-6)
    score = np.full(len(y), np.log(mean / (1 - mean)))
    for _ in range(params["n_estimators"]):
        weight, p = np.zeros(len(y)), 1 / (1 + np.exp(-score))
        weight[rng.permutation(own)[:max(1, int(len(own) * params["subsample"]))]] = 1
        leaf = grow(bins, y - p, weight, *_settings(params, bins.shape[1]), rng)
        score += params["learning_rate"] * (np.bincount(leaf, weight * (y - p)) / np.maximum(np.bincount(leaf, weight * p * (1 - p)), 1e-9))[leaf]
    return score


def auc(y: np.ndarray, score: np.ndarray) -> float | None:
    """Chance that a winner scores above a loser, ties counting half; None with one outcome only."""
    wins, losses = np.sort(score[y == 1]), np.sort(score[y == 0])
    if not len(wins) or not len(losses):
        return None
    return float((np.searchsorted(losses, wins, "left") + np.searchsorted(losses, wins, "right")).sum() / 2 / len(wins) / len(losses))
