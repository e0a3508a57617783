"""Experiments on the shared holdout. Naive Bayes is checked exactly, other models by accuracy."""

import math

import pytest

from blotterflow.plans import experiments
from blotterflow.schema import FEATURES, MODELS
from blotterflow.sinks.model_store import ModelStore
from tests import brute_force
from tests.compare import assert_same_rows


@pytest.fixture
def sides(data_dir):
    return brute_force.split_by_key(brute_force.usable(data_dir))


@pytest.fixture
def good_accuracy(data_dir):
    """Return the minimum acceptable accuracy, or 0 if the dataset is too small to require one."""
    rows = brute_force.usable(data_dir)
    return 1.5 * brute_force.majority_class_share(rows) if len(rows) >= 5_000 else 0


def test_models_are_ranked_against_majority_class_baseline(
    spark, data_dir, sides, good_accuracy
):
    training, holdout = sides
    results = (
        experiments.model_comparison(spark, data_dir).toPandas().set_index("model_name")
    )

    assert set(results.n_holdout) == {len(holdout)}
    assert results.accuracy["nb"] == brute_force.bayes_accuracy(training, holdout)
    assert (
        results.accuracy["baseline"]
        == (holdout.label == training.label.mode().min()).mean()
    )
    assert (
        results.accuracy[["nb", "sgd", "pac", "mbk"]].min(skipna=False) >= good_accuracy
    )
    assert (results.place == results.accuracy.rank(method="min", ascending=False)).all()


def test_each_holdout_is_evaluated_after_its_batch_and_after_final_batch(
    spark, data_dir, sides, good_accuracy
):
    training, holdout = sides
    results = experiments.model_forgetting(spark, data_dir).toPandas()

    expected = []
    for batch_id, batch_holdout in holdout.groupby("batch_id"):
        initial = brute_force.bayes_accuracy(
            training[training.batch_id <= batch_id], batch_holdout
        )
        final = brute_force.bayes_accuracy(training, batch_holdout)
        expected.append(
            (batch_id, "nb", len(batch_holdout), initial, final, final - initial)
        )
    assert_same_rows(
        results[results.model_name == "nb"].itertuples(index=False), expected
    )
    n_correct = (
        (results.final_accuracy * results.n_holdout).groupby(results.model_name).sum()
    )
    assert n_correct[list(MODELS)].min() >= good_accuracy * len(holdout)


def test_feature_ablation_omits_one_feature_at_a_time(spark, data_dir, sides):
    baseline = brute_force.bayes_accuracy(*sides)
    ablated = {
        feature: brute_force.bayes_accuracy(*sides, omit=feature)
        for feature in FEATURES
    }
    assert_same_rows(
        experiments.feature_ablation(spark, data_dir),
        [
            (feature, len(sides[1]), baseline, accuracy, baseline - accuracy)
            for feature, accuracy in ablated.items()
        ],
    )


def test_compares_raw_and_standardized_features(spark, data_dir, sides, good_accuracy):
    training, holdout = sides
    raw, standard = sorted(experiments.scaling_comparison(spark, data_dir).collect())
    scaled_splits = (brute_force.standardized(split, like=training) for split in sides)

    assert raw[:3] == (
        "raw",
        len(holdout),
        brute_force.bayes_accuracy(training, holdout),
    )
    assert standard[:3] == (
        "standard",
        len(holdout),
        brute_force.bayes_accuracy(*scaled_splits),
    )
    assert min(standard.sgd, standard.pac) >= good_accuracy


def test_hyperparameter_search_saves_best_linear_models(
    spark, data_dir, folder, sides, good_accuracy
):
    _, holdout = sides
    results = sorted(
        experiments.linear_hyperparameter_search(spark, data_dir, str(folder)).collect()
    )
    snapshot = ModelStore(folder / "models", ["sgd", "pac"]).newest()

    assert [row.exponent for row in results] == [-2, -1, 0, -5, -4, -3]
    for name, hyperparameter in (("sgd", "sgd_penalty"), ("pac", "pac_limit")):
        rows = [row for row in results if row.model_name == name]
        best = max(rows, key=lambda row: row.accuracy)
        assert [row for row in rows if row.is_best] == [best]
        assert snapshot.notes[hyperparameter] == 10.0**best.exponent
        predicted = (
            snapshot.models[name]
            .scorer()
            .predict(brute_force.to_feature_matrix(holdout))
        )
        assert (predicted == holdout.label).mean() == best.accuracy >= good_accuracy
