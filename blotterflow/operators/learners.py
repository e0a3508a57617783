"""Incremental learners that update a model one batch at a time."""

from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from blotterflow.errors import BadSetting
from blotterflow.functions.hashing import seeded_hash
from blotterflow.kernels.sweeps import HingeSGD, PassiveAggressive, UpdateRule
from blotterflow.kernels.totals import CentroidAccumulator
from blotterflow.models.bayes import VAR_SMOOTHING_RATIO, GaussianBayes
from blotterflow.models.clusters import Clusters
from blotterflow.models.snapshot import Model
from blotterflow.operators.batches import Batch, Batches
from blotterflow.operators.blocks import CellTotals, accumulate
from blotterflow.operators.clustering import to_cluster_stats, init_centres
from blotterflow.operators.holdout import HOLDOUT_PERCENT
from blotterflow.operators.mixing import LinearLearner


@dataclass(frozen=True)
class BayesLearner:
    """Updates a Gaussian naive Bayes model by merging in each batch's class moments."""

    smoothing_share: float = VAR_SMOOTHING_RATIO

    def learn(self, model: GaussianBayes | None, batch: Batch) -> GaussianBayes:
        moments = batch.moments if model is None else model.moments + batch.moments
        return GaussianBayes.fit(moments, self.smoothing_share)


@dataclass(frozen=True)
class ClusterLearner:
    """Mini-batch k-means, by default with one cluster per class.

    The model is not initialised until a single batch contains at least k distinct points.
    """

    n_clusters: int | None = None
    seed: int = 0

    def starting_point(self, model: Clusters | None, batch: Batch) -> Clusters | None:
        """Return the current model, or initialise one from ``batch`` if it has enough points."""
        k = self.n_clusters or batch.n_classes
        if model is not None or batch.moments.n_rows < k:
            return model
        centres = init_centres(batch.training, [k], self.seed)[k]
        return Clusters.starting_at(centres) if len(centres) == k else None

    def accumulator(self, model: Clusters, batch: Batch) -> CentroidAccumulator:
        return CentroidAccumulator(model.scorer(), batch.n_classes)

    def updated(self, model: Clusters, batch: Batch, totals: CellTotals) -> Clusters:
        return model.absorb(to_cluster_stats(totals, batch.n_classes))


Learner = BayesLearner | LinearLearner | ClusterLearner


def train_on_batch(
    learners: Mapping[Hashable, Learner],
    models: Mapping[Hashable, Model | None],
    batch: Batch,
) -> dict[Hashable, Model | None]:
    """Update all models. Naive Bayes needs no pass over the rows; the others share one pass."""
    models, initial = {name: models.get(name) for name in learners}, {}
    if not batch.moments.n_rows:
        return models
    for name, learner in learners.items():
        if isinstance(learner, BayesLearner):
            models[name] = learner.learn(models[name], batch)
        elif (model := learner.starting_point(models[name], batch)) is not None:
            initial[name] = model
    accumulators = [
        learners[name].accumulator(model, batch) for name, model in initial.items()
    ]
    cols = ["label", "shard"] if requires_shards(learners) else ["label"]
    for name, totals in zip(
        initial, accumulate(batch.training, accumulators, cols), strict=True
    ):
        models[name] = learners[name].updated(initial[name], batch, totals)
    return models


def requires_shards(learners: Mapping[Hashable, Learner]) -> bool:
    """Return whether any learner processes rows sequentially and so needs sharded batches."""
    return any(isinstance(learner, LinearLearner) for learner in learners.values())


def train_on_batches(
    learners: Mapping[Hashable, Learner],
    batches: Iterable[Batch],
    initial_models: Mapping[Hashable, Model] | None = None,
) -> dict[Hashable, Model | None]:
    """Train on each batch once, in order, and return the models (None if never initialised)."""
    models = dict.fromkeys(learners) | dict(initial_models or {})
    for batch in batches:
        models = train_on_batch(learners, models, batch)
    return models


@dataclass(frozen=True)
class Recipe:
    """Training settings for the four models."""

    seed: int = 0
    holdout_percent: int = HOLDOUT_PERCENT
    smoothing_share: float = VAR_SMOOTHING_RATIO
    sgd_penalty: float = HingeSGD.penalty
    pac_limit: float = PassiveAggressive.limit
    n_clusters: int | None = None
    standardize: bool = True
    averaged: bool = True
    rows_per_shard: int = 250

    def __post_init__(self) -> None:
        if not 0 < self.holdout_percent < 100:
            raise BadSetting("holdout_percent must be between 1 and 99")
        if not 0 < self.sgd_penalty <= 1:
            raise BadSetting("sgd_penalty must be above 0 and at most 1")
        if self.seed < 0 or self.smoothing_share < 0:
            raise BadSetting("seed and smoothing_share must not be negative")
        for name in ("pac_limit", "n_clusters", "rows_per_shard"):
            value = getattr(self, name)
            if value is not None and value <= 0:
                raise BadSetting(f"{name} must be positive")

    def linear_learner(self, rule: UpdateRule) -> LinearLearner:
        return LinearLearner(rule, self.standardize, self.averaged)

    def learners(self, *names: str) -> dict[str, Learner]:
        """Return the learners for the named models, or all four by default."""
        learners = {
            "nb": BayesLearner(self.smoothing_share),
            "sgd": self.linear_learner(HingeSGD(self.sgd_penalty)),
            "pac": self.linear_learner(PassiveAggressive(self.pac_limit)),
            "mbk": ClusterLearner(self.n_clusters, self.seed),
        }
        return {name: learners[name] for name in names or learners}

    def batches(
        self, df: DataFrame, key: Sequence[str], n_classes: int, sharded: bool = True
    ) -> Batches:
        """Return the batches of ``df``, with rows sharded and ordered by a seeded hash of ``key``.

        Sharding requires a shuffle and is only needed for the linear models.
        """
        row_key = seeded_hash(key, self.seed, "order")
        return Batches(df, n_classes, row_key, self.rows_per_shard if sharded else None)
