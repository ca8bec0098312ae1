"""A small decision tree over numeric features, fitted on the driver."""

from __future__ import annotations

import numpy as np

# A leaf is its label; an inner node is (feature, threshold, at most, above).
Node = bool | tuple


def fit(rows: np.ndarray, labels: np.ndarray, depth: int = 8, leaf: int = 3) -> Node:
    """Split by the least weighted Gini impurity until leaves are pure, or would
    hold fewer than ``leaf`` rows."""
    share = labels.mean()
    if depth == 0 or share in (0, 1):
        return bool(share >= 0.5)
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= threshold
            if min(low.sum(), (~low).sum()) < leaf:
                continue
            p, q = labels[low].mean(), labels[~low].mean()
            impurity = low.sum() * p * (1 - p) + (~low).sum() * q * (1 - q)
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, feature, float(threshold), low)
    if best is None:
        return bool(share >= 0.5)
    _, feature, threshold, low = best
    return (feature, threshold, fit(rows[low], labels[low], depth - 1, leaf),
            fit(rows[~low], labels[~low], depth - 1, leaf))


def predict(node: Node, row) -> bool:
    """The label of one row of features."""
    while isinstance(node, tuple):
        feature, threshold, low, high = node
        node = low if row[feature] <= threshold else high
    return node
