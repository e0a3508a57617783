"""Vectorized class scoring and prediction."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from blotterflow.kernels.blocks import to_feature_matrix, iter_row_slices

# Well above the relative error of a short dot product, well below any meaningful score difference.
_TIE_TOLERANCE = 1e-12


class Scorer(ABC):
    """Scores a list of candidates and predicts the ``codes`` entry of the highest-scoring one.

    Candidates are ranked with a single matrix product. Rows where rounding error could change the
    argmax are rescored with the direct formula, so ties resolve to the first candidate and
    predictions are deterministic across machines.
    """

    def __init__(self, codes: np.ndarray, coefficients: np.ndarray):
        self.codes = np.asarray(codes, dtype=np.int32)
        self._coefficients = coefficients

    @abstractmethod
    def scores(self, points: np.ndarray, candidates: slice | np.ndarray) -> np.ndarray:
        """Apply the direct formula to a slice of candidates or a column of one index per row."""

    @abstractmethod
    def _terms(self, points: np.ndarray) -> np.ndarray:
        """Return the basis expansion of the features in which the scores are linear."""

    def best(self, points: np.ndarray) -> np.ndarray:
        """Return the index of each row's highest-scoring candidate."""
        best_indices = np.empty(len(points), dtype=np.intp)
        with np.errstate(over="ignore", invalid="ignore"):
            for row_slice in iter_row_slices(len(points), len(self.codes)):
                best_indices[row_slice] = self._best_of_few(points[row_slice])
        return best_indices

    def predict(self, points: np.ndarray) -> np.ndarray:
        return self.codes[self.best(points)]

    def score_of(self, points: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Return each row's score for its corresponding candidate in ``indices``."""
        return self.scores(points, indices[:, None])[:, 0]

    def _best_of_few(self, points: np.ndarray) -> np.ndarray:
        terms = self._terms(points)
        approx_scores = terms @ self._coefficients
        rows = np.arange(len(points))
        best_indices = approx_scores.argmax(axis=1)
        top_scores = approx_scores[rows, best_indices]
        approx_scores[rows, best_indices] = -np.inf
        margin = top_scores - approx_scores[rows, approx_scores.argmax(axis=1)]
        error_bound = _TIE_TOLERANCE * (
            np.abs(terms) @ np.abs(self._coefficients).max(axis=1)
        )
        is_near_tie = ~(margin > error_bound)
        if is_near_tie.any():
            best_indices[is_near_tie] = self.scores(
                points[is_near_tie], slice(None)
            ).argmax(axis=1)
        return best_indices


class LinearScorer(Scorer):
    """Scores ``weights . x + intercept``."""

    def __init__(self, codes: np.ndarray, weights: np.ndarray, intercepts: np.ndarray):
        super().__init__(codes, np.vstack([weights.T, intercepts]))

    def scores(self, points: np.ndarray, candidates: slice | np.ndarray) -> np.ndarray:
        pairs = zip(self._terms(points).T, self._coefficients, strict=True)
        return sum(term[:, None] * weights[candidates] for term, weights in pairs)

    def _terms(self, points: np.ndarray) -> np.ndarray:
        return np.vstack([points.T, np.ones(len(points))]).T


class DistanceScorer(Scorer):
    """Scores ``offset - sum(scale * (x - centre)^2)``.

    This covers both Gaussian log densities and negative squared Euclidean distances.
    """

    def __init__(
        self,
        codes: np.ndarray,
        centres: np.ndarray,
        scales: np.ndarray | None = None,
        offsets: np.ndarray | None = None,
    ):
        self._centres = centres
        self._stretches = np.ones_like(centres) if scales is None else scales
        self._offsets = np.zeros(len(centres)) if offsets is None else offsets
        self._origin = np.median(centres, axis=0)
        shifted = centres - self._origin
        with np.errstate(over="ignore"):
            constants = self._offsets - (self._stretches * shifted**2).sum(axis=1)
            slopes = 2 * self._stretches * shifted
        super().__init__(codes, np.vstack([-self._stretches.T, slopes.T, constants]))

    def scores(self, points: np.ndarray, candidates: slice | np.ndarray) -> np.ndarray:
        per_feature = zip(points.T, self._centres.T, self._stretches.T, strict=True)
        with np.errstate(over="ignore"):
            return self._offsets[candidates] - sum(
                (values[:, None] - centres[candidates]) ** 2 * scales[candidates]
                for values, centres, scales in per_feature
            )

    def _terms(self, points: np.ndarray) -> np.ndarray:
        shifted = (points - self._origin).T
        return np.vstack([shifted**2, shifted, np.ones(len(points))]).T


def predictions(
    scorers: Mapping[str, Scorer | None], with_scores: bool, *features: pa.Array
) -> pa.StructArray:
    """Predict a code per row and scorer; null for a None scorer or a null or non-finite feature."""
    points = to_feature_matrix(features)
    null_mask = ~np.isfinite(points).all(axis=1)
    fields = {}
    for name, scorer in scorers.items():
        codes = pa.nulls(len(points), pa.int32())
        scores = pa.nulls(len(points), pa.float64())
        if scorer is not None:
            best_indices = scorer.best(points)
            codes = pa.array(scorer.codes[best_indices], mask=null_mask)
            if with_scores:
                scores = pa.array(scorer.score_of(points, best_indices), mask=null_mask)
        fields[name] = codes
        if with_scores:
            fields[f"{name}_score"] = scores
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def predictions_by_key(
    scorers: Mapping[str, Mapping[int, Scorer | None]],
    keys: pa.Array,
    *features: pa.Array,
) -> pa.StructArray:
    """Like :func:`predictions`, but select the scorers for each row by its key."""
    points = to_feature_matrix(features)
    encoded_keys = keys.dictionary_encode()
    group_ids = np.where(
        np.isfinite(points).all(axis=1), encoded_keys.indices.fill_null(-1), -1
    )
    codes = np.zeros((len(scorers), len(points)), dtype=np.int32)
    null_mask = np.ones(codes.shape, dtype=bool)
    for group_id, key in enumerate(encoded_keys.dictionary.to_pylist()):
        rows = np.flatnonzero(group_ids == group_id)
        for field_idx, scorers_by_key in enumerate(scorers.values()):
            if scorers_by_key.get(key) is not None:
                codes[field_idx, rows] = scorers_by_key[key].predict(points[rows])
                null_mask[field_idx, rows] = False
    fields = [
        pa.array(values, mask=mask)
        for values, mask in zip(codes, null_mask, strict=True)
    ]
    return pa.StructArray.from_arrays(fields, list(scorers))


def likeliest(scorer: Scorer, n_places: int, *features: pa.Array) -> pa.ListArray:
    """Return each row's top ``n_places`` codes and posteriors, treating scores as log densities."""
    points = to_feature_matrix(features)
    top_k = min(n_places, len(scorer.codes))
    top_indices = np.empty((len(points), top_k), dtype=np.intp)
    posteriors = np.empty(top_indices.shape)
    for row_slice in iter_row_slices(len(points), len(scorer.codes)):
        scores = np.maximum(
            scorer.scores(points[row_slice], slice(None)), np.finfo(float).min
        )
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        rows = np.arange(len(scores))
        normalizer = exp_scores.sum(axis=1)
        for rank in range(top_k):
            top_indices[row_slice, rank] = best_indices = scores.argmax(axis=1)
            posteriors[row_slice, rank] = exp_scores[rows, best_indices] / normalizer
            scores[rows, best_indices] = -np.inf
    entries = pa.StructArray.from_arrays(
        [scorer.codes[top_indices.ravel()], posteriors.ravel()],
        ["class_code", "probability"],
    )
    return pa.ListArray.from_arrays(
        np.arange(len(points) + 1, dtype=np.int32) * top_k, entries
    )
