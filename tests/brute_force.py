"""NumPy reference implementations of the iterative algorithms."""

import numpy as np


def finite_values(values):
    values = np.array(values, dtype=float)
    return values[np.isfinite(values)]


def sigma_clip(values, max_passes=50):
    inliers = values = finite_values(values)
    passes = 0
    while passes < max_passes and len(set(inliers)) > 1:
        within_bounds = np.abs(inliers - inliers.mean()) <= 3 * inliers.std(ddof=1)
        if within_bounds.all():
            break
        inliers = inliers[within_bounds]
        passes = passes + 1
    if not len(inliers):
        return (0, 0, 0, None, None, None, None)
    stddev = inliers.std(ddof=1) if len(inliers) > 1 else None
    return (
        passes,
        len(inliers),
        len(values) - len(inliers),
        inliers.mean(),
        stddev,
        inliers.min(),
        inliers.max(),
    )


def page_rank(edges, damping=0.85):
    nodes = sorted({node for edge in edges for node in edge})
    matrix = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        matrix[nodes.index(target), nodes.index(source)] = 1
    matrix[:, matrix.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * matrix / matrix.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
            ),
        )
    )
