"""Logistic regression on binary features with soft labels, for a sample that fits in one task.

The model is fitted by coordinate descent with Newton steps (Yuan et al., 2010), using an
elastic-net penalty to keep the weights sparse. Results are deterministic for a given row order.
"""

import numpy as np

from scorebox.llm.arrays import iter_run_slices
from scorebox.llm.label_model import logistic

_ABSOLUTE_PENALTY, _SQUARED_PENALTY = 0.27, 0.03
_MAX_STEP_SIZE = 1.0
_MAX_SWEEPS = 200
# Between full sweeps, only nonzero weights (the active set) are updated.
_FULL_SWEEP_INTERVAL = 20


def fit_weights(
    row_indices: np.ndarray,
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[float, dict[int, float]]:
    """Fit the model and return the intercept and the nonzero weights, keyed by feature.

    The input is in sparse coordinate format: example ``row_indices[i]`` has ``features[i]``. Each
    example has a target probability and a sample weight, the number of examples it represents.
    """
    order = np.argsort(features, kind="stable")
    features, row_indices = features[order], row_indices[order]
    rows_by_feature = {
        int(features[run.start]): row_indices[run] for run in iter_run_slices(features)
    }
    margins = np.zeros(len(targets))

    def update_coordinate(
        weight: float, rows: np.ndarray | slice, l1_penalty: float, l2_penalty: float
    ) -> float:
        probs = logistic(margins[rows])
        row_weights = sample_weights[rows]
        gradient = (row_weights * (probs - targets[rows])).sum() + l2_penalty * weight
        hessian = (row_weights * probs * (1 - probs)).sum() + _SQUARED_PENALTY
        candidate = weight - gradient / hessian
        shrinkage = l1_penalty / hessian
        candidate -= min(max(candidate, -shrinkage), shrinkage)
        new_weight = min(
            max(candidate, weight - _MAX_STEP_SIZE), weight + _MAX_STEP_SIZE
        )
        margins[rows] += new_weight - weight
        return float(new_weight)

    intercept = 0.0
    weights = dict.fromkeys(rows_by_feature, 0.0)
    for sweep in range(_MAX_SWEEPS):
        intercept = update_coordinate(intercept, slice(None), 0.0, 0.0)
        for feature, weight in weights.items():
            if weight or sweep % _FULL_SWEEP_INTERVAL == 0:
                feature_rows = rows_by_feature[feature]
                weights[feature] = update_coordinate(
                    weight, feature_rows, _ABSOLUTE_PENALTY, _SQUARED_PENALTY
                )
    return intercept, {feature: weight for feature, weight in weights.items() if weight}
