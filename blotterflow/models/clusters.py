"""K-means model, also usable as a majority-vote classifier."""

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from blotterflow.kernels.scores import DistanceScorer, Scorer


class ClusterStats(NamedTuple):
    """Per-cluster row count, sum of squared distances, feature sums and optional label counts."""

    counts: np.ndarray
    inertia: np.ndarray
    sums: np.ndarray
    votes: np.ndarray | None


@dataclass(frozen=True)
class Clusters:
    """Centroids with their training row counts and, if available, label counts."""

    codes: np.ndarray
    centres: np.ndarray
    counts: np.ndarray
    votes: np.ndarray | None = None

    @classmethod
    def starting_at(cls, centroids: np.ndarray) -> "Clusters":
        return cls(
            np.arange(len(centroids)),
            centroids,
            np.zeros(len(centroids), dtype=np.int64),
        )

    def absorb(self, stats: ClusterStats) -> "Clusters":
        """Apply a mini-batch update: each centroid is its rows' running mean (Sculley, 2010)."""
        counts = self.counts + stats.counts
        means = (self.counts[:, None] * self.centres + stats.sums) / counts.clip(1)[
            :, None
        ]
        centroids = np.where(stats.counts[:, None] > 0, means, self.centres)
        votes = stats.votes if self.votes is None else self.votes + stats.votes
        return Clusters(self.codes, centroids, counts, votes)

    def recentre(self, stats: ClusterStats) -> "Clusters":
        """Apply one Lloyd iteration, recomputing each centroid from ``stats`` alone."""
        return replace(self, counts=np.zeros_like(self.counts), votes=None).absorb(
            stats
        )

    def scorer(self) -> Scorer:
        """Return a scorer of the nearest cluster's index, scored by negative squared distance."""
        return DistanceScorer(self.codes, self.centres)

    def majority_scorer(self) -> Scorer | None:
        """Return a scorer of the nearest cluster's majority label, or None without label counts.

        An empty cluster falls back to the overall majority label.
        """
        if self.votes is None:
            return None
        votes = np.where(
            self.votes.any(axis=1, keepdims=True), self.votes, self.votes.sum(axis=0)
        )
        return DistanceScorer(votes.argmax(axis=1), self.centres)
