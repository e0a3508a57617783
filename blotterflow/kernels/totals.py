"""Per-partition partial aggregates for clustering, evaluation and the SVM solver."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from blotterflow.kernels.blocks import Block, Columns, iter_row_slices
from blotterflow.kernels.scores import Scorer
from blotterflow.kernels.sweeps import ShardTrainer

# Beyond this many widths from the hinge, the smoothed loss equals the hinge in double precision.
_HINGE_SATURATION_CUTOFF = 40


def confusion_cells(
    scorers: Sequence[Scorer], n_classes: int, blocks: Iterable[Block]
) -> Iterator[Columns]:
    """Yield nonzero confusion matrix entries as (model index, label, prediction, count)."""
    for block in blocks:
        for model_idx, scorer in enumerate(scorers):
            counts = np.bincount(
                block["label"] * n_classes + scorer.predict(block["points"])
            )
            nonzero_cells = np.flatnonzero(counts)
            yield model_idx, *np.divmod(nonzero_cells, n_classes), counts[nonzero_cells]


class CentroidAccumulator:
    """Aggregates rows by nearest centroid and label. Unlabelled rows count as label 0."""

    def __init__(self, nearness: Scorer, n_classes: int):
        self._nearness = nearness
        self._n_classes = n_classes
        self.n_cells = len(nearness.codes) * n_classes
        self._counts = self._sums = 0

    def add(self, block: Block) -> None:
        points = block["points"]
        cluster_ids = self._nearness.best(points)
        cell_ids = cluster_ids * self._n_classes + block.get("label", 0)
        value_columns = (-self._nearness.score_of(points, cluster_ids), *points.T)
        self._counts += np.bincount(cell_ids, minlength=self.n_cells)
        self._sums += np.array(
            [np.bincount(cell_ids, values, self.n_cells) for values in value_columns]
        )

    def cells(self) -> Iterator[Columns]:
        """Yield the count, squared distance sum and feature sums per non-empty (centroid, label)."""
        nonzero_cells = np.flatnonzero(self._counts)
        if len(nonzero_cells):
            yield nonzero_cells, self._counts[nonzero_cells], *self._sums[
                :, nonzero_cells
            ]


Accumulator = CentroidAccumulator | ShardTrainer


def accumulated(
    accumulators: Sequence[Accumulator], blocks: Iterable[Block]
) -> Iterator[Columns]:
    """Add every block to all accumulators, then yield their results prefixed by accumulator index."""
    for block in blocks:
        for accumulator in accumulators:
            accumulator.add(block)
    for index, accumulator in enumerate(accumulators):
        yield from ((index, *columns) for columns in accumulator.cells())


def earliest_points(
    size: int, salt: int, nearness: Scorer | None, blocks: Iterable[Block]
) -> Iterator[Columns]:
    """Sample up to ``size`` distinct points per block, yielding their sampling keys and features.

    Each row's sampling key is an exponential variate, derived from ``row_key`` and ``salt``, divided
    by its squared distance to the nearest centroid. Taking the smallest keys gives a sample weighted
    by that distance (Efraimidis and Spirakis, 2006), or a uniform sample if there are no centroids.
    """
    for block in blocks:
        points = block["points"]
        sampling_keys = -np.log(_hash_to_uniform(block["row_key"], salt))
        if nearness is not None:
            distances = -nearness.score_of(points, nearness.best(points))
            is_candidate = distances > 0
            points = points[is_candidate]
            sampling_keys = sampling_keys[is_candidate] / distances[is_candidate]
        sample_indices = _first_distinct_indices(
            points, np.argsort(sampling_keys), size
        )
        yield sampling_keys[sample_indices], *points[sample_indices].T


def _hash_to_uniform(keys: np.ndarray, salt: int) -> np.ndarray:
    """Hash each key to a deterministic uniform value in the open interval (0, 1) with SplitMix64."""
    bits = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(salt)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return (((bits ^ (bits >> 31)) >> 12) + 0.5) / 2.0**52


def _first_distinct_indices(
    points: np.ndarray, order: np.ndarray, size: int
) -> np.ndarray:
    """Return the first ``size`` indices in ``order``, skipping duplicate points."""
    prefix_size = 2 * size
    while True:
        _, first_indices = np.unique(
            points[order[:prefix_size]], axis=0, return_index=True
        )
        if len(first_indices) >= size or prefix_size >= len(order):
            return order[np.sort(first_indices)[:size]]
        prefix_size *= 4


def hinge_cells(
    codes: np.ndarray, weights: np.ndarray, widths: np.ndarray, blocks: Iterable[Block]
) -> Iterator[Columns]:
    """Yield partial sums for a Newton step on the smoothed hinge loss, as (problem, term, value).

    Each entry in ``codes`` defines a one-vs-rest problem, with a row of ``weights`` whose intercept
    comes last. The hinge ``max(0, z)`` is smoothed to ``width * log(1 + exp(z / width))``. The terms
    are the exact loss, the smoothed loss, the slope-weighted input sums of the positive and negative
    examples, and the entries of the Hessian.
    """
    for block in blocks:
        labels = block["label"]
        inputs = np.vstack([block["points"].T, np.ones(len(labels))])
        terms = sum(
            _compute_hinge_terms(
                weights,
                widths[:, None],
                inputs[:, row_slice],
                labels[row_slice] == codes[:, None],
            )
            for row_slice in iter_row_slices(len(labels), len(codes))
        )
        yield *np.indices(terms.shape).reshape(2, -1), terms.ravel()


def _compute_hinge_terms(
    weights: np.ndarray, widths: np.ndarray, inputs: np.ndarray, is_positive: np.ndarray
) -> np.ndarray:
    decision_values = weights @ inputs
    margin_violations = 1 + np.where(is_positive, -decision_values, decision_values)
    exp_terms = np.exp(
        -np.minimum(np.abs(margin_violations) / widths, _HINGE_SATURATION_CUTOFF)
    )
    slopes = np.where(margin_violations > 0, 1, exp_terms) / (1 + exp_terms)
    hinge_loss = np.maximum(margin_violations, 0).sum(axis=1, keepdims=True)
    positive_slopes = slopes * is_positive
    outer_products = (inputs[:, None] * inputs).reshape(len(inputs) ** 2, -1)
    return np.hstack(
        [
            hinge_loss,
            hinge_loss + widths * np.log1p(exp_terms).sum(axis=1, keepdims=True),
            positive_slopes @ inputs.T,
            (slopes - positive_slopes) @ inputs.T,
            (slopes * (1 - slopes)) @ outer_products.T / widths,
        ]
    )
