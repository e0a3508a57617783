"""One-vs-rest linear SVM, trained until the duality gap is within tolerance.

Each class is a problem with eight parameters, so Newton's method is cheap and needs few passes,
and each pass covers all classes. It minimises a smoothed hinge loss, reducing the smoothing as the
iterates converge. The same aggregates give a feasible point of the dual problem, and therefore a
lower bound on the optimal objective.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from blotterflow.errors import ConvergenceError
from blotterflow.frames import collect_as_ndarray, repartition_if_needed
from blotterflow.kernels.sweeps import HingeSGD
from blotterflow.kernels.totals import hinge_cells
from blotterflow.models.linear import LinearModel
from blotterflow.operators.blocks import cache_blocks, map_blocks
from blotterflow.operators.features import standardize
from blotterflow.operators.statistics import compute_class_moments
from blotterflow.schema import FEATURES

# The solver has stalled if this many consecutive passes close less than this fraction of the gap.
_PATIENCE, _LEAST_PROGRESS = 60, 0.01
_INITIAL_SMOOTHING_WIDTH = 0.5
_WIDTH_SHRINK_FACTOR = 3
_BACKTRACKING_FACTOR = 0.3
_DAMPING = 1e-6


class FittedSVM(NamedTuple):
    """The fitted model, with each class's objective and a dual lower bound on its optimum."""

    model: LinearModel
    objectives: np.ndarray
    floors: np.ndarray


class _NewtonState:
    """Damped Newton solver state for the classes with both positive and negative examples."""

    def __init__(self, priors: np.ndarray, penalty: float):
        self._penalty = penalty
        self._penalties = np.append(np.full(len(FEATURES), penalty), 0)
        self.best, self.objectives = _majority_baseline(priors)
        self.floors = np.zeros(len(priors))
        self.widths = np.full(len(priors), _INITIAL_SMOOTHING_WIDTH)
        self.trial = self.best.copy()
        self.trial[:, -1] += _INITIAL_SMOOTHING_WIDTH * np.log(priors / (1 - priors))
        self._accepted = self.trial
        self._accepted_loss = np.full(len(priors), np.inf)

    def step(
        self,
        hinge: np.ndarray,
        smoothed_hinge: np.ndarray,
        pos_grad: np.ndarray,
        neg_grad: np.ndarray,
        hessians: np.ndarray,
    ) -> None:
        """Choose the next ``trial`` from :func:`_compute_mean_loss_terms` at the current one."""
        l2 = (self._penalties * self.trial**2).sum(axis=1) / 2
        is_best = hinge + l2 < self.objectives
        self.best[is_best], self.objectives[is_best] = (
            self.trial[is_best],
            (hinge + l2)[is_best],
        )
        self.floors = np.fmax(self.floors, self._dual_value(pos_grad, neg_grad))

        loss = smoothed_hinge + l2
        gradients = neg_grad - pos_grad + self._penalties * self.trial
        damped_hessians = hessians + np.diag(self._penalties + _DAMPING)
        newton_steps = -np.linalg.solve(damped_hessians, gradients[:, :, None])[:, :, 0]
        is_accepted = loss <= self._accepted_loss
        backtracked = self._accepted + _BACKTRACKING_FACTOR * (
            self.trial - self._accepted
        )
        self._accepted = np.where(is_accepted[:, None], self.trial, self._accepted)
        self._accepted_loss = np.minimum(loss, self._accepted_loss)
        self.trial = np.where(
            is_accepted[:, None], self.trial + newton_steps, backtracked
        )

        # Shrink the width where Newton has converged and the remaining duality gap is due to
        # smoothing rather than the gradient.
        gaps = self.objectives - self.floors
        has_converged = is_accepted & (
            -(gradients * newton_steps).sum(axis=1) < 1e-3 * loss
        )
        is_oversmoothed = (gradients[:, :-1] ** 2).sum(axis=1) / self._penalty < gaps
        should_shrink = (
            has_converged & is_oversmoothed & (gaps > 1e-3 * self.objectives)
        )
        self.widths = np.where(
            should_shrink, self.widths / _WIDTH_SHRINK_FACTOR, self.widths
        )
        self._accepted_loss[should_shrink] = np.inf

    def _dual_value(self, pos_grad: np.ndarray, neg_grad: np.ndarray) -> np.ndarray:
        """Evaluate the dual objective using the loss derivatives as multipliers.

        The multipliers are rescaled to have equal sums over the positive and negative examples.
        """
        alpha_sum = np.minimum(pos_grad[:, -1], neg_grad[:, -1])
        with np.errstate(divide="ignore", invalid="ignore"):
            direction = pos_grad / pos_grad[:, -1:] - neg_grad / neg_grad[:, -1:]
            curvature = (direction**2).sum(axis=1) / self._penalty
            alpha_sum = np.minimum(alpha_sum, 2 / curvature)
        return 2 * alpha_sum - curvature * alpha_sum**2 / 2


def _majority_baseline(priors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and objectives of always predicting each binary problem's majority."""
    weights = np.zeros((len(priors), len(FEATURES) + 1))
    weights[:, -1] = np.where(priors > 0.5, 1, -1)
    return weights, 2 * np.minimum(priors, 1 - priors)


def _compute_mean_loss_terms(
    blocks: DataFrame, n_rows: int, codes: np.ndarray, search: _NewtonState
) -> tuple[np.ndarray, ...]:
    """Compute the loss terms of each class, averaged over all rows.

    Returns the hinge loss, the smoothed hinge loss, the gradient terms of the positive and the
    negative examples (the loss gradient is the latter minus the former), and the Hessian.
    """
    n_params = len(FEATURES) + 1
    cells_df = map_blocks(
        blocks,
        partial(hinge_cells, codes, search.trial, search.widths),
        "problem int, term int, amount double",
        reads=["label"],
    )
    dims = {"problem": len(codes), "term": 2 + (2 + n_params) * n_params}
    means = (
        collect_as_ndarray(cells_df.groupBy(*dims).sum("amount"), dims)[..., 0] / n_rows
    )
    vectors = means[:, 2:].reshape(len(codes), -1, n_params)
    return means[:, 0], means[:, 1], vectors[:, 0], vectors[:, 1], vectors[:, 2:]


def _run_until_converged(
    search: _NewtonState, compute_terms: Callable, tolerance: float
) -> None:
    """Take Newton steps until the duality gap is within ``tolerance``; raise if progress stalls."""
    target_gap, n_stalled = np.inf, 0
    while search.objectives.sum() > (1 + tolerance) * search.floors.sum():
        search.step(*compute_terms(search))
        gap = search.objectives.sum() - search.floors.sum()
        n_stalled = n_stalled + 1
        if gap < target_gap:
            target_gap = (1 - _LEAST_PROGRESS) * gap
            n_stalled = 0
        elif n_stalled >= _PATIENCE:
            raise ConvergenceError(
                f"the SVM has stalled up to {gap:.3g} above its least objective"
            )


def fit_svm(
    df: DataFrame,
    n_classes: int,
    penalty: float = HingeSGD.penalty,
    tolerance: float = 0.05,
) -> FittedSVM:
    """Minimise mean hinge loss plus ``penalty / 2 * |w|^2`` per class, on standardised features.

    Stops when the dual bound shows the total objective is at most ``1 + tolerance`` times the
    optimum. Raises ``ConvergenceError`` if the solver stalls before that.
    """
    moments = compute_class_moments(df, n_classes)
    priors = moments.counts / max(moments.n_rows, 1)
    weights, objectives = _majority_baseline(priors)
    lower_bounds = np.zeros(n_classes)
    active_codes = np.flatnonzero(objectives)

    if len(active_codes):
        search = _NewtonState(priors[active_codes], penalty)
        with cache_blocks(
            standardize(repartition_if_needed(df.select("label", *FEATURES)), moments)
        ) as blocks:
            _run_until_converged(
                search,
                partial(_compute_mean_loss_terms, blocks, moments.n_rows, active_codes),
                tolerance,
            )
        weights[active_codes], objectives[active_codes] = search.best, search.objectives
        lower_bounds[active_codes] = search.floors

    model = LinearModel(
        np.arange(n_classes), weights[:, :-1], weights[:, -1], moments.as_scale()
    )
    return FittedSVM(model, objectives, lower_bounds)
