"""Tests for linear classifiers: exact weights for fixed update rules, model quality otherwise."""

import numpy as np
import pytest

from blotterflow.plans import linear
from blotterflow.sinks.model_store import ModelStore
from tests import brute_force, town
from tests.compare import get_saved_batch_ids

BATCH_UPDATE_JOBS = {
    "sgd": linear.sgd_hinge_update,
    "pac": linear.passive_aggressive_update,
}
STREAM_UPDATE_JOBS = {
    "sgd": linear.stream_sgd_hinge,
    "pac": linear.stream_passive_aggressive,
}


def collect_matrix(df) -> np.ndarray:
    rows = np.array(sorted(df.collect()))
    assert rows[:, 0].tolist() == list(range(len(rows)))
    return rows[:, 1:]


def build_design_matrix(rows) -> np.ndarray:
    return np.column_stack([brute_force.to_feature_matrix(rows), np.ones(len(rows))])


@pytest.mark.parametrize("name", BATCH_UPDATE_JOBS)
def test_batch_update_matches_sequential_reference(spark, data_dir, folder, name):
    rows = brute_force.usable(data_dir)
    weights = collect_matrix(BATCH_UPDATE_JOBS[name](spark, data_dir, str(folder)))
    expected = brute_force.train_by_record_id(
        name, rows, brute_force.n_classes(data_dir)
    )
    assert weights == pytest.approx(expected, rel=1e-7, abs=1e-9)

    saved_model = ModelStore(folder / "models", [name]).newest().models[name]
    assert (saved_model.weights == weights[:, :-1]).all()
    assert saved_model.scaled_by.means[0] == pytest.approx(
        brute_force.to_feature_matrix(rows).mean(axis=0)
    )


def test_weights_are_independent_of_partitioning(spark, tmp_path, monkeypatch):
    # Most ids are multiples of 6, so one shard holds most of each batch and spans many blocks.
    rng = np.random.default_rng(5)
    records = [
        town.generate_report(rng)
        | {"record_id": 6 * n + (n % 5 if n % 4 == 0 else 0), "batch_id": n % 3}
        for n in range(7_000)
    ]
    data_dir = town.write_tables(tmp_path, labelled_records=records)
    monkeypatch.setattr("blotterflow.operators.batches.BATCHES_PER_SHUFFLE", 2)
    monkeypatch.setattr("blotterflow.operators.batches.MOST_ROWS_PER_TASK", 1_000)
    monkeypatch.setattr("blotterflow.operators.blocks.BLOCK_ROWS", 300)

    expected = brute_force.train_by_record_id("sgd", brute_force.usable(data_dir), 5)
    weights = collect_matrix(linear.sgd_hinge_update(spark, data_dir))
    assert weights == pytest.approx(expected, rel=1e-7, abs=1e-9)


@pytest.mark.parametrize("name", STREAM_UPDATE_JOBS)
def test_single_streaming_pass_beats_majority_baseline(spark, data_dir, folder, name):
    rows = brute_force.usable(data_dir, "train_lines")
    weights = collect_matrix(STREAM_UPDATE_JOBS[name](spark, data_dir, str(folder)))

    assert len(weights) == brute_force.n_classes(data_dir)
    accuracy = np.mean(
        (build_design_matrix(rows) @ weights.T).argmax(axis=1) == rows.label
    )
    assert accuracy >= 1.5 * brute_force.majority_class_share(rows)
    assert get_saved_batch_ids(ModelStore(folder / "models", [name])) == sorted(
        set(rows.batch_id)
    )


def test_converged_svm_objective_is_within_tolerance_of_gradient_descent(
    spark, data_dir, folder
):
    rows = brute_force.standardized(brute_force.usable(data_dir))
    result = collect_matrix(linear.linear_svm_converge(spark, data_dir, str(folder)))
    inputs = build_design_matrix(rows)
    signs = np.where(np.arange(len(result))[:, None] == rows.label.to_numpy(), 1, -1)

    def compute_objectives(weights):
        losses = np.maximum(0, 1 - signs * (weights @ inputs.T))
        return losses.mean(axis=1) + 0.00005 * (weights[:, :-1] ** 2).sum(axis=1)

    reference_weights = np.zeros((len(result), 8))
    mean_squared_gradients = 1e-12
    for step in range(300):
        gradients = (
            -(signs * (signs * (reference_weights @ inputs.T) < 1))
            @ inputs
            / len(inputs)
        )
        gradients[:, :-1] += 0.0001 * reference_weights[:, :-1]
        mean_squared_gradients = 0.9 * mean_squared_gradients + 0.1 * gradients**2
        reference_weights -= (
            0.1 * 0.985**step * gradients / np.sqrt(mean_squared_gradients)
        )

    assert result[:, -1] == pytest.approx(compute_objectives(result[:, :-1]), abs=1e-9)
    lower_bound = ModelStore(folder / "models", ["sgd"]).newest().notes["floor"]
    assert (
        result[:, -1].sum() / 1.05
        <= lower_bound
        <= compute_objectives(reference_weights).sum()
    )


def test_streaming_training_is_deterministic(spark, sample_dir):
    first, second = (
        collect_matrix(linear.stream_sgd_hinge(spark, sample_dir)) for _ in range(2)
    )
    assert (first == second).all()
