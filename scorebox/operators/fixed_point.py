"""Solve x = step(x) for a vector that is too large for one machine.

Plain fixed-point iteration needs hundreds of Spark jobs on a graph with loosely linked communities.
Anderson acceleration (Walker and Ni, 2011) instead continues from the combination of recent results
that minimises the residual. The vectors stay distributed; only their inner products are collected.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebox.sources.scratch import materialize, saved_and_measured, temporary_folder

Step = Callable[[DataFrame], DataFrame]

_HISTORY_SIZE = 16
_MAX_ITERATIONS = 500
# Restart when an accelerated step's residual norm exceeds this multiple of the best so far.
_MAX_ERROR_GROWTH = 4.0
# Regularisation that keeps the system solvable when recent residuals are linearly dependent.
_RIDGE = 1e-13


@dataclass(frozen=True)
class _History:
    """Recent step ``results`` and their residuals (``errors``) for each node, newest first.

    ``products`` is the Gram matrix of the residuals in use. The arrays have a fixed length, so
    every iteration has the same query plan and Spark reuses its generated code.
    """

    rows: DataFrame
    products: np.ndarray

    @property
    def error(self) -> float:
        return float(np.sqrt(self.products[0, 0]))

    def blend(self) -> DataFrame:
        """Average the results, using the weights that minimise the combined residual."""
        scale = 1 / np.sqrt(np.diag(self.products))
        cosines = self.products * np.outer(scale, scale)
        weights = scale * np.linalg.solve(cosines + _RIDGE * np.eye(len(scale)), scale)
        weights = np.pad(weights / weights.sum(), (0, _HISTORY_SIZE - len(weights)))
        weights_sql = ", ".join(f"{weight!r}D" for weight in weights.tolist())
        terms_sql = f"zip_with(results, array({weights_sql}), (result, weight) -> result * weight)"
        return self.rows.withColumn(
            "value", F.expr(f"reduce({terms_sql}, 0D, (a, b) -> a + b)")
        )

    def newest(self) -> DataFrame:
        return self.rows.select("node", F.col("results")[0].alias("value"))


def fixed_point(
    initial_values: DataFrame, step: Step, tolerance: float = 1e-10
) -> DataFrame:
    """Iterate on (node, value) rows until no value changes by more than ``tolerance``.

    The tolerance is relative for magnitudes above 1. ``step`` must return a row for every node and
    must converge under plain iteration, which is the fallback when acceleration fails. Only the
    result is retained in the scratch folder.
    """
    with temporary_folder(initial_values.sparkSession, "iteration") as folder:
        return materialize(_iterate(initial_values, step, tolerance, folder))


def _iterate(
    initial_values: DataFrame, step: Step, tolerance: float, folder: str
) -> DataFrame:
    estimate = _init_history(materialize(initial_values, folder))
    gram_matrix = np.empty((0, 0))
    best_history = None
    for _ in range(_MAX_ITERATIONS):
        history, max_change = _run_iteration(estimate, step, gram_matrix, folder)
        if max_change <= tolerance:
            return history.newest()
        was_accelerated = len(gram_matrix) > 1
        if (
            was_accelerated
            and not history.error <= _MAX_ERROR_GROWTH * best_history.error
        ):
            estimate = _init_history(best_history.newest())
            gram_matrix = np.empty((0, 0))
            continue
        if not was_accelerated or history.error < best_history.error:
            best_history = history
        estimate = history.blend()
        gram_matrix = history.products
    raise ArithmeticError(
        f"The iteration did not settle within {_MAX_ITERATIONS} steps."
    )


def _init_history(values: DataFrame) -> DataFrame:
    zeros = F.array_repeat(F.lit(0.0), _HISTORY_SIZE)
    return values.withColumns({"results": zeros, "errors": zeros})


def _run_iteration(
    estimate: DataFrame, step: Step, gram_matrix: np.ndarray, folder: str
) -> tuple[_History, float]:
    """Apply one step and compute its residual's Gram matrix entries in the same pass."""
    step_results = step(estimate.select("node", "value")).toDF("node", "result")
    # Force a sort-merge join: early history is mostly zeros, so it looks small enough to broadcast.
    updated_history = estimate.join(step_results.hint("merge"), "node").selectExpr(
        "node",
        f"array_prepend(slice(results, 1, {_HISTORY_SIZE - 1}), result) AS results",
        f"array_prepend(slice(errors, 1, {_HISTORY_SIZE - 1}), result - value) AS errors",
    )
    inner_products_sql = ", ".join(
        f"coalesce(sum(errors[0] * errors[{lag}]), 0)" for lag in range(_HISTORY_SIZE)
    )
    history_df, metrics = saved_and_measured(
        updated_history,
        folder,
        largest_move=F.expr(
            "coalesce(max(abs(errors[0]) / greatest(1, abs(results[0]))), 0)"
        ),
        products=F.expr(f"to_json(array({inner_products_sql}))"),
    )
    updated_gram = np.pad(gram_matrix, (1, 0))[:_HISTORY_SIZE, :_HISTORY_SIZE]
    updated_gram[0, :] = updated_gram[:, 0] = json.loads(metrics["products"])[
        : len(updated_gram)
    ]
    return _History(history_df, updated_gram), metrics["largest_move"]
