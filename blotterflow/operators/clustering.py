"""K-means initialisation, refinement and evaluation over the full dataset."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotterflow.frames import create_local_df, union_all
from blotterflow.kernels.scores import Scorer
from blotterflow.kernels.totals import CentroidAccumulator, earliest_points
from blotterflow.models.clusters import ClusterStats, Clusters
from blotterflow.operators.blocks import CellTotals, accumulate, map_blocks
from blotterflow.operators.scoring import predict
from blotterflow.schema import FEATURES, FEATURES_DDL

_CANDIDATES_PER_CENTRE = 4
_MAX_SAMPLING_ROUNDS = 8
_GREEDY_TRIALS = 16

# Cap on squared distances, so that sums stay finite even for extreme coordinates.
_MAX_DISTANCE = 1e250


def init_centres(
    blocks: DataFrame, cluster_counts: Sequence[int], seed: int = 0
) -> dict[int, np.ndarray]:
    """Choose k initial centroids for each cluster count k, or all distinct rows if there are fewer.

    Uses k-means|| (Bahmani et al., 2012). Each pass samples candidates in proportion to their
    squared distance from the existing ones, until a round no longer halves the cost, which
    indicates that no distant cluster was missed. k-means++ then selects among the candidates,
    weighted by the number of rows assigned to each. The rows must have a unique ``row_key``.
    """
    sample_size = _CANDIDATES_PER_CENTRE * max(cluster_counts)
    first_salt, *salts = np.random.default_rng(seed).integers(
        2**63, size=1 + _MAX_SAMPLING_ROUNDS
    )
    candidates = _sample_points(blocks, sample_size, first_salt)
    if len(candidates) <= min(cluster_counts):
        return dict.fromkeys(cluster_counts, candidates)

    for salt in salts:
        scorer = Clusters.starting_at(candidates).scorer()
        sampled = _sample_points(blocks, sample_size, salt, scorer)
        candidates = np.vstack([candidates, sampled])
        if (
            len(sampled) < sample_size
            or _estimate_remaining_cost_ratio(sampled, scorer) > 0.5
        ):
            break
    [stats] = assign(blocks, [Clusters.starting_at(candidates)])
    return {
        k: _greedy_kmeans_plus_plus(candidates, stats.counts, k, seed)
        for k in cluster_counts
    }


def _sample_points(
    blocks: DataFrame, sample_size: int, salt: int, scorer: Scorer | None = None
) -> np.ndarray:
    """Sample up to ``sample_size`` distinct points. Duplicates increase a point's probability."""
    sampled_rows = (
        map_blocks(
            blocks,
            partial(earliest_points, sample_size, salt, scorer),
            f"wait double, {FEATURES_DDL}",
            reads=["row_key"],
        )
        .groupBy(*FEATURES)
        .agg(F.min("wait").alias("wait"))
        .orderBy("wait", *FEATURES)
        .take(sample_size)
    )
    return np.array([row[:-1] for row in sampled_rows]).reshape(-1, len(FEATURES))


def _estimate_remaining_cost_ratio(sampled: np.ndarray, scorer: Scorer) -> float:
    """Estimate the fraction of cost left after adding ``sampled``, without another pass.

    Points were sampled in proportion to their cost, so each represents an equal share of it. That
    share shrinks by the same ratio as the point's squared distance does when the other sampled
    points become candidates.
    """
    costs = np.minimum(-scorer.score_of(sampled, scorer.best(sampled)), _MAX_DISTANCE)
    pairwise_distances = (
        -Clusters.starting_at(sampled).scorer().scores(sampled, slice(None))
    )
    np.fill_diagonal(pairwise_distances, costs)
    return float((pairwise_distances.min(axis=1) / costs).mean())


def _greedy_kmeans_plus_plus(
    candidates: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007) on a small set of weighted points."""
    if len(candidates) <= k:
        return candidates
    rng = np.random.default_rng(seed)
    scorer = Clusters.starting_at(candidates).scorer()
    selected = []
    distances = np.full(len(candidates), _MAX_DISTANCE)
    sampling_weights = weights
    while len(selected) < k:
        trials = rng.choice(
            len(candidates), _GREEDY_TRIALS, p=sampling_weights / sampling_weights.sum()
        )
        trial_distances = np.minimum(
            distances, -scorer.scores(candidates[trials], slice(None))
        )
        best = (trial_distances @ weights).argmin()
        selected.append(trials[best])
        distances = trial_distances[best]
        sampling_weights = weights * distances
    return candidates[selected]


def assign(
    blocks: DataFrame, models: Sequence[Clusters], n_classes: int | None = None
) -> list[ClusterStats]:
    """Aggregate rows by nearest centroid for all models in a single pass.

    With ``n_classes``, each cluster's rows are also counted by label.
    """
    accumulators = [
        CentroidAccumulator(model.scorer(), n_classes or 1) for model in models
    ]
    totals = accumulate(blocks, accumulators, reads=["label"] if n_classes else [])
    return [to_cluster_stats(cells, n_classes) for cells in totals]


def to_cluster_stats(totals: CellTotals, n_classes: int | None) -> ClusterStats:
    """Convert ``CentroidAccumulator`` totals to cluster stats, with label counts if labelled."""
    votes = totals.counts.reshape(-1, n_classes or 1)
    sums = totals.sums.reshape(*votes.shape, -1).sum(axis=1)
    return ClusterStats(
        votes.sum(axis=1), sums[:, 0], sums[:, 1:], votes if n_classes else None
    )


def run_lloyd_iterations(
    blocks: DataFrame,
    models: Sequence[Clusters],
    max_iter: int,
    tol: float | None = None,
    n_classes: int | None = None,
) -> list[tuple[Clusters, ClusterStats]]:
    """Run up to ``max_iter`` iterations of Lloyd's algorithm, sharing each pass across all models.

    With ``tol``, stop early once no model's inertia falls by more than that fraction.
    Returns each final model with the cluster stats for its final centroids. With
    ``n_classes``, the model also stores per-cluster label counts.
    """
    fits = list(zip(models, assign(blocks, models, n_classes), strict=True))
    for _ in range(max_iter):
        prev_inertia = np.array([stats.inertia.sum() for _, stats in fits])
        models = [model.recentre(stats) for model, stats in fits]
        fits = list(zip(models, assign(blocks, models, n_classes), strict=True))
        inertia = np.array([stats.inertia.sum() for _, stats in fits])
        if tol is not None and (inertia >= (1 - tol) * prev_inertia).all():
            break
    return [
        (replace(model, counts=stats.counts, votes=stats.votes), stats)
        for model, stats in fits
    ]


def profile_clusters(df: DataFrame, model: Clusters) -> DataFrame:
    """Compute each cluster's size, inertia, distinct labels, top label and purity, even if empty."""
    label_stats_df = (
        predict(df, {"cluster_no": model.scorer()}, with_scores=True)
        .groupBy("cluster_no", "label")
        .agg(F.count("*").alias("n"), F.sum(F.abs("cluster_no_score")).alias("squares"))
    )
    all_clusters_df = create_local_df(
        df.sparkSession, zip(model.codes), "cluster_no int"
    )
    return (
        union_all(
            [
                label_stats_df,
                all_clusters_df.selectExpr("*", "0L AS n", "0D AS squares"),
            ]
        )
        .groupBy("cluster_no")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum("squares").alias("inertia"),
            F.count("label").cast("int").alias("n_categories"),
            F.min_by("label", F.struct(F.negative("n"), "label")).alias("top_label"),
            F.try_divide(F.max("n"), F.sum("n")).alias("purity"),
        )
    )
