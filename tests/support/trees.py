"""Reference implementation of tree traversal for a fitted shared model."""

import numpy as np


def evaluate_trees(model, x, y):
    """Return the forecasts and the squared error reduction per feature. ``x`` has shape ``(features, rows)``."""
    nodes = {(node.tree, node.id): node for node in model.nodes().collect()}
    residual, gains = y - model.base, np.zeros(len(x))
    for tree_id, weight in enumerate(model.trees.treeWeights):
        residual -= weight * nodes[tree_id, 0].prediction
        stack = [(nodes[tree_id, 0], np.arange(len(y)))]
        while stack:
            node, rows = stack.pop()
            if node.leftChild < 0:
                continue
            feature = node.split.featureIndex
            sse_before = np.sum(residual[rows] ** 2)
            left_mask = x[feature, rows] <= node.split.leftCategoriesOrThreshold[0]
            for child_id, child_rows in (
                (node.leftChild, rows[left_mask]),
                (node.rightChild, rows[~left_mask]),
            ):
                residual[child_rows] -= weight * (
                    nodes[tree_id, child_id].prediction - node.prediction
                )
                stack.append((nodes[tree_id, child_id], child_rows))
            gains[feature] += sse_before - np.sum(residual[rows] ** 2)
    return y - residual, gains
