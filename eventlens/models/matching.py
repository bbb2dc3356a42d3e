"""Maximum-weight bipartite matching, used to align the clusters of two fits."""

import numpy as np


def max_weight_matching(weights: np.ndarray) -> np.ndarray:
    """Return each row's column in a maximum-weight matching of a square integer matrix.

    Rows are added one at a time. Each follows the maximum-gain augmenting path to an unmatched
    column, which keeps the partial matching optimal.
    """
    size = len(weights)
    matched_row = np.full(size, -1)
    for row in range(size):
        path_gains = weights[row].copy()
        predecessor = np.full(size, -1)
        while True:
            previous_gains = path_gains.copy()
            for column in np.flatnonzero(matched_row >= 0):
                row_weights = weights[matched_row[column]]
                candidate_gains = path_gains[column] - row_weights[column] + row_weights
                predecessor[candidate_gains > path_gains] = column
                path_gains = np.maximum(path_gains, candidate_gains)
            if np.array_equal(path_gains, previous_gains):
                break
        unmatched_columns = np.flatnonzero(matched_row < 0)
        column = unmatched_columns[path_gains[unmatched_columns].argmax()]
        while predecessor[column] >= 0:
            matched_row[column] = matched_row[predecessor[column]]
            column = predecessor[column]
        matched_row[column] = row
    return np.argsort(matched_row)
