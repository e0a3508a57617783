"""One-vs-rest linear classifiers."""

from dataclasses import dataclass, replace

import numpy as np

from blotterflow.kernels.scores import LinearScorer, Scorer
from blotterflow.models.moments import Moments
from blotterflow.schema import FEATURES


@dataclass(frozen=True)
class LinearModel:
    """Weights and an intercept per class code, after ``steps`` sequential updates.

    The weights apply to features standardised by ``scaled_by``, or to raw features if it is None.
    """

    codes: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    scaled_by: Moments | None = None
    steps: int = 0

    @classmethod
    def zero(cls, n_classes: int, scaled_by: Moments | None = None) -> "LinearModel":
        weights = np.zeros((n_classes, len(FEATURES)))
        return cls(np.arange(n_classes), weights, np.zeros(n_classes), scaled_by)

    @classmethod
    def constant(cls, scores: np.ndarray) -> "LinearModel":
        """Create an intercept-only classifier that always predicts the argmax of ``scores``."""
        return replace(cls.zero(len(scores)), intercepts=scores.astype(float))

    def scaling(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the shift and factor that transform raw features into this model's inputs."""
        if self.scaled_by is None:
            return np.zeros(len(FEATURES)), np.ones(len(FEATURES))
        return self.scaled_by.scaling()

    def unscaled(self) -> "LinearModel":
        """Return an equivalent classifier with the scaling folded into its coefficients."""
        shift, factor = self.scaling()
        weights = self.weights * factor
        intercepts = self.intercepts - (weights * shift).sum(axis=1)
        return replace(self, weights=weights, intercepts=intercepts, scaled_by=None)

    def rescaled(self, moments: Moments) -> "LinearModel":
        """Convert to the scaling of ``moments``, preserving scores for the rows it summarises."""
        raw_model = self.unscaled()
        pooled = moments.as_scale()
        weights = raw_model.weights * np.sqrt(pooled.variances[0])
        intercepts = raw_model.intercepts + raw_model.weights @ pooled.means[0]
        return replace(self, weights=weights, intercepts=intercepts, scaled_by=pooled)

    def scorer(self) -> Scorer:
        raw_model = self.unscaled()
        return LinearScorer(raw_model.codes, raw_model.weights, raw_model.intercepts)
