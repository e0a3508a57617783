"""Counts, means and variances that can be merged without rereading the source rows."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from blotterflow.schema import FEATURES

# Sentinel for any variance that is too large to compute with.
_BOUNDLESS = 1e300


@dataclass(frozen=True)
class Moments:
    """Population moments of the features, with one row per group (usually per class)."""

    counts: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def empty(cls, n_groups: int = 1) -> "Moments":
        shape = (n_groups, len(FEATURES))
        return cls(np.zeros(n_groups, dtype=np.int64), np.zeros(shape), np.zeros(shape))

    @classmethod
    def of_one_group(
        cls, n_rows: int, means: Sequence, variances: Sequence
    ) -> "Moments":
        return cls(np.array([n_rows]), np.array([means]), np.array([variances]))

    @property
    def n_rows(self) -> int:
        return int(self.counts.sum())

    @np.errstate(over="ignore", invalid="ignore")
    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1983)."""
        counts = self.counts + other.counts
        w_self, w_other = (
            operand.counts[:, None] / counts.clip(1)[:, None]
            for operand in (self, other)
        )
        base_means = np.where(w_self > 0, self.means, other.means)
        delta = other.means - base_means
        variances = (
            w_self * self.variances
            + w_other * other.variances
            + w_self * w_other * delta * delta
        )
        return Moments(counts, base_means + w_other * delta, variances)

    @np.errstate(over="ignore", invalid="ignore")
    def pooled(self) -> "Moments":
        """Pool all groups into one. A constant feature gets a variance of exactly 0."""
        if not self.n_rows:
            return Moments.empty()
        non_empty = self.counts > 0
        weights = self.counts[non_empty] / self.n_rows
        means = self.means[non_empty]
        mean = means[0] + weights @ (means - means[0])
        variance = weights @ (self.variances[non_empty] + (means - mean) ** 2)
        return Moments.of_one_group(self.n_rows, mean, variance)

    def boundless_features(self) -> np.ndarray:
        """Return a mask of the features whose variance overflows or is close to overflowing."""
        return ~(self.pooled().variances[0] < _BOUNDLESS)

    def as_scale(self) -> "Moments":
        """Return the pooled moments as finite values that give the same :meth:`scaling`."""
        pooled = self.pooled()
        overflowed = self.boundless_features()
        variances = np.where(overflowed, _BOUNDLESS, pooled.variances)
        return Moments(pooled.counts, np.where(overflowed, 0, pooled.means), variances)

    def scaling(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``shift`` and ``factor`` for standardisation: ``(f - shift) * factor``.

        The factor is 0 for a constant feature. It is also 0 if the variance overflows, since the
        feature's other values are effectively constant relative to its outliers.
        """
        scale = self.as_scale()
        stddevs = np.sqrt(scale.variances[0])
        is_scalable = (stddevs > 0) & ~self.boundless_features()
        return scale.means[0], 1 / np.where(is_scalable, stddevs, np.inf)

    def standardized(self) -> "Moments":
        """Return the moments of the same rows after standardisation."""
        shift, factor = self.scaling()
        return Moments(
            self.counts, (self.means - shift) * factor, self.variances * factor**2
        )
