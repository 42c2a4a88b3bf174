"""Sparse logistic regression on binary features, with a quadratic penalty that couples weights."""

from collections.abc import Sequence

import numpy as np

_MAX_SWEEPS = 200
_TOLERANCE = 1e-3
# Number of sweeps over the active set (features with nonzero weights) between two full sweeps.
_FAST_CONVERGENCE_SWEEPS = 9


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit(
    rows_by_feature: Sequence[np.ndarray],
    labels: np.ndarray,
    penalty_matrix: np.ndarray,
    l1: float,
    l2: float,
    pos_weight: float = 1,
) -> tuple[np.ndarray, float]:
    """Fit the weights w and bias that minimise log loss + l1 |w| + l2 w'w / 2 + w'Tw / 2 by coordinate descent.

    ``rows_by_feature[j]`` lists the rows that have feature j. ``penalty_matrix`` is T, which covers only the leading
    features. The loss of each row labelled 1 is multiplied by ``pos_weight``.
    """
    weights = np.zeros(len(rows_by_feature) + 1)
    logits = np.zeros(len(labels))
    bias_index = len(rows_by_feature)
    sample_weights = np.where(labels, pos_weight, 1.0)

    def update_coordinate(feature: int) -> float:
        """Take one Newton step, clipped because the Hessian vanishes where predictions saturate."""
        rows, l1_penalty = (
            (slice(None), 0)
            if feature == bias_index
            else (rows_by_feature[feature], l1)
        )
        probabilities = sigmoid(logits[rows])
        gradient = (
            sample_weights[rows] @ (probabilities - labels[rows])
            + l2 * weights[feature]
        )
        hessian = sample_weights[rows] @ (probabilities * (1 - probabilities)) + l2
        if feature < len(penalty_matrix):
            gradient += penalty_matrix[feature] @ weights[: len(penalty_matrix)]
            hessian += penalty_matrix[feature, feature]
        newton_estimate = weights[feature] - gradient / hessian
        step = (
            np.sign(newton_estimate)
            * max(abs(newton_estimate) - l1_penalty / hessian, 0)
            - weights[feature]
        )
        if step := min(max(step, -1), 1):
            weights[feature] += step
            logits[rows] += step
        return abs(step)

    for _ in range(_FAST_CONVERGENCE_SWEEPS):
        update_coordinate(bias_index)
    for sweep in range(_MAX_SWEEPS):
        is_full_sweep = sweep % (_FAST_CONVERGENCE_SWEEPS + 1) == 0
        features = (
            range(bias_index)
            if is_full_sweep
            else weights[:bias_index].nonzero()[0].tolist()
        )
        if (
            max(map(update_coordinate, [*features, bias_index])) < _TOLERANCE
            and is_full_sweep
        ):
            break
    return weights[:bias_index], float(weights[bias_index])
