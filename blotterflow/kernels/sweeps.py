"""Single-pass training of a one-vs-rest linear classifier on the shards in a partition.

Weights are stored as a matrix with one row per feature, a last row of intercepts, and one column
per class.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from blotterflow.kernels.blocks import Block, Columns


@dataclass(frozen=True)
class HingeSGD:
    """Stochastic gradient descent on the hinge loss with an L2 penalty (Bottou, 2010)."""

    penalty: float = 1e-4

    def step(
        self, margins: np.ndarray, _squared_norms: np.ndarray, steps: np.ndarray
    ) -> tuple:
        """Return the weight decay factor per shard and the step size per shard and class."""
        learning_rates = 1 / self.penalty / (round(self.penalty**-0.75) + steps)
        return (
            1 - self.penalty * learning_rates,
            (margins <= 1) * learning_rates[:, None],
        )


@dataclass(frozen=True)
class PassiveAggressive:
    """The PA-I update rule, with the step size capped at ``limit`` (Crammer et al., 2006)."""

    limit: float = 1.0

    def step(
        self, margins: np.ndarray, squared_norms: np.ndarray, _steps: np.ndarray
    ) -> tuple:
        """Return None (no weight decay) and the step size per shard and class."""
        safe_norms = np.where(squared_norms > 0, squared_norms, np.inf)[:, None]
        return None, np.minimum(np.maximum(1 - margins, 0) / safe_norms, self.limit)


UpdateRule = HingeSGD | PassiveAggressive


class ShardTrainer:
    """Trains each shard from the same initial weights and sums the results, weighted by row count.

    Rows must be sorted by ``shard`` and then by training order. The shards in a block are trained
    in lockstep, one row each per step. The last shard's state carries over to the next block, so
    memory use is bounded by one block regardless of shard length.

    With ``averaged``, a shard contributes its weights after every row instead of only its final
    weights (Polyak and Juditsky, 1992), so a small batch cannot undo earlier training.
    """

    def __init__(
        self,
        rule: UpdateRule,
        weights: np.ndarray,
        steps: int,
        scaling: tuple[np.ndarray, np.ndarray],
        averaged: bool,
    ):
        self._rule = rule
        self._start = weights
        self._steps = steps
        self._scaling, self._averaged = scaling, averaged
        self._sum = np.zeros_like(weights)
        self._longest, self.n_cells = 0, weights.shape[1]
        self._open_shard = None
        self._open_weights = weights
        self._open_rows = 0

    def add(self, block: Block) -> None:
        shards = block["shard"]
        offsets = np.flatnonzero(np.r_[True, shards[1:] != shards[:-1]])
        lengths = np.diff(offsets, append=len(shards))
        weights = np.repeat(self._start[None], len(offsets), axis=0)
        prior_rows = np.zeros_like(lengths)
        if shards[0] == self._open_shard:
            weights[0], prior_rows[0] = self._open_weights, self._open_rows
            self._open_rows = 0

        order = np.argsort(-lengths, kind="stable")
        weights[order], iterate_sum = self._advance(
            block,
            weights[order],
            offsets[order],
            lengths[order],
            self._steps + prior_rows[order],
        )

        n_rows = prior_rows + lengths
        block_sum = (
            iterate_sum
            if self._averaged
            else np.tensordot(n_rows[:-1], weights[:-1], 1)
        )
        self._sum, self._longest = self.total()[0] + block_sum, max(
            self._longest, int(n_rows.max())
        )
        self._open_shard, self._open_weights, self._open_rows = (
            shards[-1],
            weights[-1],
            n_rows[-1],
        )

    def total(self) -> tuple[np.ndarray, int]:
        """Return the sum of the shards' weights, weighted by row count, and the max shard length."""
        if self._averaged:
            return self._sum, self._longest
        return self._sum + self._open_rows * self._open_weights, self._longest

    def cells(self) -> Iterator[Columns]:
        """Yield the class index, max shard length and weighted sums of weights for each class."""
        weighted_sums, max_shard_length = self.total()
        if max_shard_length:
            yield np.arange(self.n_cells), max_shard_length, *weighted_sums

    def _advance(
        self,
        block: Block,
        weights: np.ndarray,
        offsets: np.ndarray,
        lengths: np.ndarray,
        steps: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train on the block's shards, which must be ordered by descending length.

        Returns the updated weights and, if averaging, the sum of the weights over all steps.
        """
        shift, scale = self._scaling
        inputs = np.ones((len(block["points"]), len(self._start)))
        inputs[:, :-1] = (block["points"] - shift) * scale
        squared_norms = np.einsum("ij,ij->i", inputs[:, :-1], inputs[:, :-1])
        labels = block["label"]
        signs_by_label = 2 * np.eye(self._start.shape[1]) - 1
        iterate_sum = np.zeros_like(self._start)

        for step, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            rows = offsets[:n_active] + step
            active_weights = weights[:n_active]
            points = inputs[rows]
            signs = signs_by_label[labels[rows]]
            margins = signs * (points[:, None, :] @ active_weights)[:, 0]
            decay, step_sizes = self._rule.step(
                margins, squared_norms[rows], steps[:n_active] + step
            )
            if decay is not None:
                active_weights[:, :-1] *= decay[:, None, None]
            shard, label = step_sizes.nonzero()
            active_weights[shard, :, label] += (step_sizes * signs)[
                shard, label, None
            ] * points[shard]
            if self._averaged:
                iterate_sum += active_weights.sum(axis=0)
        return weights, iterate_sum
