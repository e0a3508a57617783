"""Tests for executor-side numerical kernels and the models built on them. Spark is not required."""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotterflow.kernels.scores import (
    DistanceScorer,
    LinearScorer,
    likeliest,
    predictions,
)
from blotterflow.kernels.sweeps import HingeSGD, PassiveAggressive, ShardTrainer
from blotterflow.kernels.totals import earliest_points
from blotterflow.models.bayes import GaussianBayes
from blotterflow.models.linear import LinearModel
from blotterflow.models.moments import Moments
from blotterflow.schema import FEATURES
from tests import brute_force

UPDATE_RULES = {"sgd": HingeSGD(), "pac": PassiveAggressive()}
SPLIT_BOUNDARIES = st.sets(st.integers(1, 59), max_size=6).map(
    lambda offsets: [0, *sorted(offsets), 60]
)


def generate_rows(count: int) -> pd.DataFrame:
    rng = np.random.default_rng(0)
    rows = pd.DataFrame(rng.normal(size=(count, len(FEATURES))), columns=FEATURES)
    return rows.assign(label=rng.integers(3, size=count))


def compute_moments(rows: pd.DataFrame, n_classes: int = 4) -> Moments:
    moments = Moments.empty(n_classes)
    for label, group in rows.groupby("label"):
        points = brute_force.to_feature_matrix(group)
        moments.counts[label] = len(points)
        moments.means[label], moments.variances[label] = points.mean(
            axis=0
        ), points.var(axis=0)
    return moments


@given(SPLIT_BOUNDARIES)
@settings(deadline=None, max_examples=30, database=None)
def test_merged_moments_are_independent_of_partitioning(boundaries):
    rows = generate_rows(60).assign(year=lambda df: df.year + 2020)
    partial_moments = (
        compute_moments(rows[start:end]) for start, end in pairwise(boundaries)
    )
    merged = sum(partial_moments, Moments.empty(4))
    expected = compute_moments(rows)
    assert merged.counts.tolist() == expected.counts.tolist()
    assert merged.means == pytest.approx(expected.means, rel=1e-9)
    assert merged.variances == pytest.approx(expected.variances, rel=1e-9)
    assert merged.pooled().variances[0] == pytest.approx(
        brute_force.to_feature_matrix(rows).var(axis=0)
    )


@pytest.mark.parametrize("name", UPDATE_RULES)
@pytest.mark.parametrize("averaged", [False, True])
@given(shard_bounds=SPLIT_BOUNDARIES, block_bounds=SPLIT_BOUNDARIES)
@settings(deadline=None, max_examples=20, database=None)
def test_vectorized_shard_training_matches_sequential_reference(
    name, averaged, shard_bounds, block_bounds
):
    rows = generate_rows(60)
    rows.loc[7, list(FEATURES)] = 0
    initial_weights = np.random.default_rng(1).normal(size=(4, len(FEATURES) + 1))
    columns = {
        "points": brute_force.to_feature_matrix(rows),
        "label": rows.label.to_numpy(),
        "shard": np.searchsorted(shard_bounds, np.arange(60), side="right"),
    }
    trainer = ShardTrainer(UPDATE_RULES[name], initial_weights.T, 5, (0, 1), averaged)
    for start, end in pairwise(block_bounds):
        trainer.add({column: values[start:end] for column, values in columns.items()})

    histories = [
        brute_force.run_epoch(name, rows[a:b], initial_weights, 5)
        for a, b in pairwise(shard_bounds)
    ]
    expected = sum(
        sum(steps) if averaged else len(steps) * steps[-1] for steps in histories
    )
    weighted_sum, max_steps = trainer.total()
    assert weighted_sum.T == pytest.approx(expected, rel=1e-9, abs=1e-9)
    assert max_steps == max(map(len, histories))


def test_naive_bayes_matches_reference_and_never_predicts_unseen_class():
    rows = generate_rows(500)
    predicted = (
        GaussianBayes.fit(compute_moments(rows))
        .scorer()
        .predict(brute_force.to_feature_matrix(rows))
    )
    assert predicted.tolist() == brute_force.bayes_predictions(rows, rows).tolist()
    assert GaussianBayes.fit(Moments.empty(4)).scorer() is None


def test_ties_resolve_to_lowest_class_code_for_large_feature_values():
    midpoint = np.full((1, len(FEATURES)), 2020.1)
    centres = midpoint + np.outer([9.3, 0.5, -0.5, 0.5], np.eye(len(FEATURES))[2])
    assert DistanceScorer([3, 5, 8, 9], centres).predict(midpoint).tolist() == [5]
    equal_weights = np.full((3, len(FEATURES)), 0.1)
    assert LinearScorer([2, 4, 6], equal_weights, np.zeros(3)).predict(
        midpoint
    ).tolist() == [2]


def test_folding_scaling_into_weights_preserves_predictions():
    rows = generate_rows(200).assign(year=2020.0)
    rng = np.random.default_rng(3)
    weights = rng.normal(size=(4, len(FEATURES)))
    intercepts = rng.normal(size=4)
    model = LinearModel(np.arange(4), weights, intercepts, compute_moments(rows))
    scores = (
        brute_force.to_feature_matrix(brute_force.standardized(rows)) @ weights.T
        + intercepts
    )
    assert (
        model.scorer().predict(brute_force.to_feature_matrix(rows))
        == scores.argmax(axis=1)
    ).all()


def test_rescaling_raw_model_preserves_predictions():
    rows = generate_rows(200).assign(year=2020.0)
    rng = np.random.default_rng(4)
    weights = rng.normal(size=(4, len(FEATURES)))
    raw_model = LinearModel(np.arange(4), weights, -2020 * weights[:, -1])
    scaled_model = raw_model.rescaled(compute_moments(rows))
    points = brute_force.to_feature_matrix(rows)
    assert set(raw_model.scorer().predict(points)) == {0, 1, 2, 3}
    assert (
        scaled_model.scorer().predict(points) == raw_model.scorer().predict(points)
    ).all()


def test_posteriors_stay_finite_for_extremely_low_scores():
    scorer = GaussianBayes.fit(compute_moments(generate_rows(50))).scorer()
    for ranking in likeliest(
        scorer, 5, *[pa.array([0.0, 1e9, 1e200])] * len(FEATURES)
    ).to_pylist():
        assert sorted(entry["class_code"] for entry in ranking) == [0, 1, 2]
        assert sum(entry["probability"] for entry in ranking) == pytest.approx(1)


def test_missing_features_and_missing_models_predict_null():
    scorers = {"one": LinearModel.constant(np.array([0, 1])).scorer(), "other": None}
    result = predictions(scorers, False, *[pa.array([1.0, None])] * len(FEATURES))
    assert result.to_pylist() == [
        {"one": 1, "other": None},
        {"one": None, "other": None},
    ]


def test_sampling_is_weighted_by_squared_distance_and_duplicate_count():
    points = np.outer([0, 1, 1, 1, 1, 2, 4], np.eye(len(FEATURES))[0])
    block = {"points": points, "row_key": np.arange(len(points))}
    first_samples = []
    for salt in np.random.default_rng(0).integers(2**63, size=1_000):
        [(_, sampled, *_)] = earliest_points(
            5, salt, DistanceScorer([0], points[:1]), [block]
        )
        assert sorted(sampled) == [1, 2, 4]
        first_samples.append(sampled[0])
    frequencies = np.unique(first_samples, return_counts=True)[1] / len(first_samples)
    assert frequencies == pytest.approx([4 / 24, 4 / 24, 16 / 24], abs=0.05)
