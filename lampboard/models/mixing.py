"""Anderson mixing to accelerate a fixed-point iteration whose parameters are stored in a table.

Each row holds a parameter's ``proposal_n`` from ``n`` sweeps ago and the ``step_n`` that produced
it. The next value is a weighted sum of the proposals, with weights that minimise the variance of
the combined step. The weights depend only on the steps' means and covariances, which are aggregated
while a sweep is written.

See Walker and Ni, "Anderson Acceleration for Fixed-Point Iterations" (2011).
"""

from collections import deque
from collections.abc import Callable, Sequence
from itertools import cycle

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col

from lampboard.storage.scratch import IterationState

HISTORY_DEPTH = 4


class AndersonMixing:
    """Combines the last ``depth`` sweeps of an iteration whose solution has zero mean.

    Each proposal is mean-centred, which removes the error along the direction in which plain sweeps
    converge most slowly.
    """

    def __init__(self, depth: int = HISTORY_DEPTH):
        self._depth = depth
        self._means: list[float] = []
        self._covariances = np.empty((0, 0))

    def history(self) -> list[Column]:
        """Return the history columns to carry into the next sweep, each lagged by one more."""
        return [
            col(f"{name}_{lag}").alias(f"{name}_{lag + 1}")
            for name in ("proposal", "step")
            for lag in range(self._remembered)
        ]

    def totals(self) -> dict[str, Column]:
        """Return the aggregate expressions that ``blend`` needs from the next sweep."""
        step = col("step_0")
        lags = range(self._remembered + 1)
        products = {f"product_{lag}": avg(step * col(f"step_{lag}")) for lag in lags}
        return {"mean_step": avg(step), **products}

    def blend(self, metrics: dict) -> Column:
        """Update the history with a sweep's ``metrics`` and return each parameter's next value."""
        n_lags = self._remembered
        means = [metrics["mean_step"], *self._means[:n_lags]]
        new_covariances = [
            metrics[f"product_{lag}"] - means[0] * mean
            for lag, mean in enumerate(means)
        ]
        # Mixing extrapolates and can overshoot, so restart if the step variance did not decrease.
        if n_lags and new_covariances[0] >= self._covariances[0, 0]:
            n_lags = 0
        self._means = means[: n_lags + 1]
        self._covariances = np.pad(self._covariances[:n_lags, :n_lags], (1, 0))
        self._covariances[0] = self._covariances[:, 0] = new_covariances[: n_lags + 1]
        return sum(
            float(weight) * (col(f"proposal_{lag}") - self._means[lag])
            for lag, weight in enumerate(_min_variance_weights(self._covariances))
        )

    @property
    def _remembered(self) -> int:
        return min(len(self._means), self._depth - 1)


class IncrementalSweepState:
    """Saves sweeps like ``IterationState``, but writes each proposal and step only once.

    Each sweep is written to its own table and joined to the tables of earlier sweeps. This is
    worthwhile when the tables from ``state_factory`` can be joined on ``keys`` without a shuffle.
    """

    def __init__(
        self,
        state_factory: Callable[[], IterationState],
        keys: Sequence[str],
        depth: int = HISTORY_DEPTH,
    ):
        self._loops = cycle([state_factory() for _ in range(depth)])
        self._keys = list(keys)
        self._history = [(f"proposal_{lag}", f"step_{lag}") for lag in range(1, depth)]
        self._earlier: deque[DataFrame] = deque(maxlen=depth - 1)

    def save(self, sweep_df: DataFrame, **agg_exprs: Column) -> tuple[DataFrame, dict]:
        """Write a sweep and return it joined to its history, with the values of ``agg_exprs``."""
        current_df = sweep_df.drop(
            *(name for lag_cols in self._history for name in lag_cols)
        )
        saved_df, _ = next(self._loops).save(current_df)
        joined_df = saved_df
        for previous_df, lag_cols in zip(self._earlier, self._history, strict=False):
            joined_df = joined_df.join(
                previous_df.toDF(*self._keys, *lag_cols).hint("shuffle_hash"),
                self._keys,
            )
        self._earlier.appendleft(saved_df.select(*self._keys, "proposal_0", "step_0"))
        metrics_df = joined_df.agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        return joined_df, metrics_df.first().asDict()


def _min_variance_weights(covariances: np.ndarray) -> np.ndarray:
    """Return the weights that sum to one and minimise the variance of the combined step.

    Steps shrink by orders of magnitude, so the system is solved on correlations for stability.
    """
    scale = 1 / np.sqrt(np.diag(covariances).clip(min=1e-60))
    correlations = covariances * np.outer(scale, scale)
    np.fill_diagonal(correlations, 1 + 1e-10)
    weights = scale * np.linalg.solve(correlations, scale)
    return weights / weights.sum()
