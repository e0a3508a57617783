"""Incremental training of the linear classifiers.

The update rules are inherently sequential, so training is distributed by iterative parameter mixing
(McDonald, Hall and Mann, 2010): each shard of a batch is trained for one pass from the current
weights, and the new weights are the mean of the results, weighted by row count.
"""

import logging
from dataclasses import dataclass, replace

import numpy as np

from blotterflow.kernels.sweeps import UpdateRule, ShardTrainer
from blotterflow.models.linear import LinearModel
from blotterflow.models.moments import Moments
from blotterflow.operators.batches import Batch
from blotterflow.operators.blocks import CellTotals
from blotterflow.schema import FEATURES

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LinearLearner:
    """Trains a zero-initialised linear model with ``rule``, making one pass over each batch.

    With ``standardize``, features are scaled using all rows seen so far, including the current
    batch. A stream's first batch may span a single year, so its standard deviations alone would
    scale later batches poorly. If ``fixed_scaling`` is set, those moments are always used instead.
    """

    rule: UpdateRule
    standardize: bool = True
    averaged: bool = True
    fixed_scaling: Moments | None = None

    def starting_point(self, model: LinearModel | None, batch: Batch) -> LinearModel:
        """Return the initial model for every shard of ``batch``."""
        model = model or LinearModel.zero(batch.n_classes, self.fixed_scaling)
        if not self.standardize or self.fixed_scaling is not None:
            return model
        for feature in np.array(FEATURES)[batch.moments.boundless_features()]:
            _log.warning(
                "batch %d: a huge %s scales that feature to 0", batch.batch_id, feature
            )
        if model.scaled_by is None:
            return model.rescaled(batch.moments)
        return replace(
            model, scaled_by=(model.scaled_by + batch.moments.pooled()).as_scale()
        )

    def accumulator(self, model: LinearModel, batch: Batch) -> ShardTrainer:
        weights = np.vstack([model.weights.T, model.intercepts])
        return ShardTrainer(
            self.rule, weights, model.steps, model.scaling(), self.averaged
        )

    def updated(
        self, model: LinearModel, batch: Batch, totals: CellTotals
    ) -> LinearModel:
        steps = model.steps + int(totals.greatest[0])
        means = totals.sums / batch.moments.n_rows
        return replace(
            model, weights=means[:, :-1], intercepts=means[:, -1], steps=steps
        )
