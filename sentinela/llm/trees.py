"""Gradient-boosted trees, fitted by MLlib and applied in numpy.

MLlib scores rows of a DataFrame; models used inside a task that already holds
its rows in arrays are applied there instead."""

from __future__ import annotations

import re

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame

#: One tree: feature (-1 in a leaf), threshold, children and value of each node.
Tree = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def fit_trees(rows: DataFrame, iterations: int = 15, depth: int = 4) -> list[tuple[float, Tree]]:
    """Weighted trees for ``features`` (vector) and ``label`` (0.0 or 1.0)."""
    model = GBTClassifier(maxIter=iterations, maxDepth=depth, stepSize=0.3, seed=7, maxBins=64).fit(rows)
    found: list[tuple[float, list]] = []
    for line in model.toDebugString.splitlines():
        if tree := re.search(r"Tree \d+ \(weight ([-\d.E]+)\)", line):
            found.append((float(tree[1]), []))
        elif split := re.search(r"If \(feature (\d+) <= ([-\d.E]+)\)", line):
            found[-1][1].append((int(split[1]), float(split[2])))
        elif leaf := re.search(r"Predict: ([-\d.E]+)", line):
            found[-1][1].append((-1, float(leaf[1])))
    return [(weight, _linked(nodes)) for weight, nodes in found]


def _linked(nodes: list[tuple[int, float]]) -> Tree:
    """Find the children of nodes that are listed parent, left side, right side."""
    children = np.zeros((len(nodes), 2), np.int64)

    def end_of(node: int) -> int:
        if nodes[node][0] < 0:
            children[node] = node
            return node + 1
        right = end_of(node + 1)
        children[node] = node + 1, right
        return end_of(right)

    end_of(0)
    feature, value = (np.array(column) for column in zip(*nodes))
    return np.maximum(feature, 0), np.where(feature < 0, np.inf, value), children, value


def margins(trees: list[tuple[float, Tree]], features: np.ndarray) -> np.ndarray:
    """Half the log-odds of label 1 for each row of features."""
    total, rows = np.zeros(len(features)), np.arange(len(features))
    for weight, (feature, threshold, children, value) in trees:
        node = np.zeros(len(features), np.int64)
        while True:
            after = children[node, (features[rows, feature[node]] > threshold[node]).astype(np.int64)]
            if np.array_equal(after, node):
                break
            node = after
        total += weight * value[node]
    return total
