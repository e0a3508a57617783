"""Gaussian naive Bayes."""

from dataclasses import dataclass

import numpy as np

from blotterflow.errors import NotFinite
from blotterflow.kernels.scores import DistanceScorer, Scorer
from blotterflow.models.moments import Moments
from blotterflow.schema import FEATURES

VAR_SMOOTHING_RATIO = 1e-4
_MIN_SMOOTHING = 1e-12


@dataclass(frozen=True)
class GaussianBayes:
    """Per-class feature moments. ``smoothing`` is added to each variance at scoring time."""

    codes: np.ndarray
    moments: Moments
    smoothing: np.ndarray

    @classmethod
    def fit(
        cls, moments: Moments, smoothing_ratio: float = VAR_SMOOTHING_RATIO
    ) -> "GaussianBayes":
        """Fit the model, smoothing by a fraction of the largest pooled variance in ``moments``.

        The variance covers all rows seen so far, so the model is independent of batch boundaries.
        Raises ``NotFinite`` if a variance has overflowed, since no class could be scored.
        """
        if overflowed := ", ".join(np.array(FEATURES)[moments.boundless_features()]):
            raise NotFinite(
                f"naive Bayes cannot be fitted: the variance of {overflowed} overflows"
            )
        smoothing = max(
            smoothing_ratio * moments.pooled().variances.max(), _MIN_SMOOTHING
        )
        n_classes = len(moments.counts)
        return cls(np.arange(n_classes), moments, np.full(n_classes, smoothing))

    @property
    def variances(self) -> np.ndarray:
        return self.moments.variances + self.smoothing[:, None]

    def scorer(
        self, uniform_priors: bool = False, ignoring: str | None = None
    ) -> Scorer | None:
        """Return a joint log-likelihood scorer for the classes seen so far, or None if none were.

        Features are independent, so excluding one with ``ignoring`` does not require a refit.
        """
        seen = self.moments.counts > 0
        feature_mask = np.array(FEATURES) != ignoring
        if not seen.any():
            return None
        weights = np.ones(seen.sum()) if uniform_priors else self.moments.counts[seen]
        means = self.moments.means[seen]
        variances = self.variances[seen]
        log_norms = np.log(2 * np.pi * variances[:, feature_mask]).sum(axis=1)
        offsets = np.log(weights / weights.sum()) - log_norms / 2
        return DistanceScorer(
            self.codes[seen], means, feature_mask * 0.5 / variances, offsets
        )
