"""Tests for training all four models and scoring with the published snapshots."""

import math
from threading import Event

import numpy as np
import pytest

from blotterflow.errors import BadSetting, NotFinite
from blotterflow.models.default_codes import DEFAULT_VOCABULARIES
from blotterflow.operators.learners import Recipe
from blotterflow.plans import linear, live, training
from blotterflow.schema import MODELS, STREAM_KEY
from blotterflow.sinks.model_store import ModelStore
from blotterflow.sinks.tables import REJECTED
from blotterflow.sources.dataset import Dataset
from blotterflow.streaming.scorer import StreamScorer
from blotterflow.streaming.trainer import StreamTrainer
from tests import brute_force, town
from tests.compare import assert_same_rows, get_saved_batch_ids


def join_features(predictions_df, data_dir):
    """Join predictions to their records' features, asserting a one-to-one match."""
    records = brute_force.usable(data_dir, "score_lines")
    predictions = predictions_df.toPandas()
    joined = records.merge(predictions, on=[*STREAM_KEY, "id"], validate="1:1")
    assert len(joined) == len(records) == len(predictions)
    return joined


def assert_predictions_match_snapshot(snapshot, rows):
    for name, scorer in snapshot.scorers().items():
        if scorer is None:
            assert rows[name].isna().all()
        else:
            codes = scorer.predict(brute_force.to_feature_matrix(rows))
            assert rows[name].tolist() == [
                snapshot.vocabularies.category[code] for code in codes
            ]


def test_every_batch_is_split_evaluated_reported_and_saved(spark, data_dir, folder):
    rows = brute_force.usable(data_dir, "train_lines")
    batch_sizes = rows.groupby("batch_id").size()
    history = (
        training.stream_train(spark, data_dir, str(folder))
        .toPandas()
        .sort_values("batch_id")
    )

    assert history.batch_id.tolist() == batch_sizes.index.tolist()
    assert history.n_holdout.tolist() == [math.ceil(size / 5) for size in batch_sizes]
    assert (history.n_train + history.n_holdout).tolist() == batch_sizes.tolist()
    for name in MODELS:
        evaluated = history.dropna(subset=name)
        pooled_accuracy = np.average(evaluated[name], weights=evaluated.n_holdout)
        assert len(
            rows
        ) < 5_000 or pooled_accuracy >= 1.5 * brute_force.majority_class_share(rows)

    trainer = StreamTrainer(folder, Dataset(spark, data_dir).vocabularies)
    assert get_saved_batch_ids(trainer.store) == history.batch_id.tolist()
    assert trainer.models()["nb"].moments.n_rows == history.n_train.sum()
    preview_counts_df = trainer.intake.previews.read().groupBy("batch_id").count()
    assert_same_rows(
        preview_counts_df,
        brute_force.count_well_formed(data_dir).clip(upper=20).items(),
    )

    reports = training.stream_train_reports(spark, data_dir, str(folder)).toPandas()
    report_sizes = reports.groupby(["batch_id", "model_name"]).size()
    assert set(report_sizes) == {brute_force.n_classes(data_dir) + 3}
    micro_f1 = reports[reports.name == "micro"][["batch_id", "model_name", "f1"]]
    accuracies = history.melt("batch_id", MODELS).dropna()
    assert_same_rows(
        micro_f1.itertuples(index=False), accuracies.itertuples(index=False)
    )
    reject_reasons = set(
        trainer.records.read("reason string", REJECTED).toPandas().reason
    )
    assert {"broken_line", "bad_time", "bad_category"} <= reject_reasons


def test_accuracy_is_null_until_model_has_enough_training_rows(spark, odd_dir):
    holdout_only_batch, single_point_batch, *later_batches = sorted(
        training.stream_train(spark, odd_dir).collect()
    )
    assert holdout_only_batch[1:] == (0, 1, None, None, None, None)
    assert (single_point_batch.nb, single_point_batch.mbk) == (1.0, None)
    assert all(None not in row for row in later_batches)


@pytest.mark.filterwarnings("error::RuntimeWarning")
def test_extreme_coordinates_fail_training_before_commit(spark, folder, tmp_path):
    rng = np.random.default_rng(0)
    outliers = [town.generate_report(rng, x=x) for x in (1e200, 1.7e308, -1.7e308) * 3]
    normal_payload = town.build_envelope([town.generate_report(rng) for _ in range(91)])
    lines = town.lines(
        {0: [normal_payload], 1: [normal_payload, town.build_envelope(outliers)]}
    )
    data_dir = town.write_tables(tmp_path / "data", train_lines=lines)
    with pytest.raises(NotFinite, match="variance of x"):
        training.stream_train(spark, data_dir, str(folder))
    trainer = StreamTrainer(folder, town.VOCABULARIES)
    assert get_saved_batch_ids(trainer.store) == trainer.history.batch_ids() == [0]


@pytest.mark.filterwarnings("error::RuntimeWarning")
@pytest.mark.parametrize(
    "job", [linear.stream_sgd_hinge, linear.stream_passive_aggressive]
)
def test_linear_models_stay_finite_and_accurate_with_extreme_coordinates(
    spark, tmp_path, job
):
    rng = np.random.default_rng(0)
    outliers = [
        town.build_envelope([town.generate_report(rng, x=x)])
        for x in (1e200, 1.7e308, -1.7e308)
    ]
    normal_payload = town.build_envelope(
        [town.generate_report(rng) for _ in range(200)]
    )
    lines = town.lines(
        {
            0: [normal_payload],
            1: [normal_payload, outliers[0]],
            2: [normal_payload, *outliers],
            3: [normal_payload],
        }
    )
    data_dir = town.write_tables(tmp_path, train_lines=lines)
    weights = np.array(sorted(job(spark, data_dir).collect()))[:, 1:]
    assert np.isfinite(weights).all()
    rows = brute_force.usable(data_dir, "train_lines")
    predictions = (
        brute_force.to_feature_matrix(rows) @ weights[:, :-1].T + weights[:, -1]
    ).argmax(axis=1)
    assert (predictions == rows.label).mean() >= 1.5 * brute_force.majority_class_share(
        rows
    )


def test_training_log_has_counts_for_every_batch(spark, odd_dir):
    rows = sorted(training.stream_train_log(spark, odd_dir).collect())
    assert [row[:12] for row in rows] == [
        (0, 0, 0, 0, 0, 0, 0, 0, 0, 1, 1, 0),
        (1, 0, 0, 0, 0, 0, 0, 0, 7, 2, 9, 0),
        (2, 5, 1, 3, 5, 1, 3, 1, 39, 10, 20, 8),
        (4, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        (7, 0, 2, 0, 0, 0, 0, 0, 33, 9, 20, 0),
        (8, 0, 1, 1, 0, 0, 0, 0, 20, 5, 20, 0),
    ]
    assert [row[12:].count(None) for row in rows] == [4, 1, 0, 4, 0, 0]


def test_refresh_updates_all_models_and_evaluates_saved_snapshots(
    spark, data_dir, folder
):
    results = training.snapshot_refresh(spark, data_dir, str(folder)).collect()
    rows = brute_force.usable(data_dir)
    store = ModelStore(folder / "models")
    train_rows, holdout = brute_force.split_by_key(rows)
    old, new = store.load_all(store.versions())

    assert new.models["nb"].moments.n_rows == old.models["nb"].moments.n_rows + len(
        train_rows
    )
    assert new.models["mbk"].counts.sum() == old.models["mbk"].counts.sum() + len(
        train_rows
    )
    assert [row.model_name for row in results] == list(MODELS)
    for name, *metrics in results:
        predictions = (
            s.scorers()[name].predict(brute_force.to_feature_matrix(holdout))
            for s in (old, new)
        )
        assert metrics == [
            len(holdout),
            *((codes == holdout.label).mean() for codes in predictions),
        ]
        if name in ("sgd", "pac") and len(rows) >= 5_000:
            assert metrics[-1] >= 1.5 * brute_force.majority_class_share(rows)


def test_backfill_returns_holdout_and_trains_on_remaining_rows(spark, data_dir, folder):
    rows = brute_force.usable(data_dir)
    predictions = training.table_train(spark, data_dir, str(folder)).toPandas()
    holdout = rows.merge(
        predictions, on=["record_id", "batch_id", "label"], validate="1:1"
    )
    train_rows = rows[~rows.record_id.isin(holdout.record_id)]

    assert len(holdout) == len(predictions)
    expected_holdout_sizes = np.ceil(rows.groupby("batch_id").size() / 5)
    assert (holdout.groupby("batch_id").size() == expected_holdout_sizes).all()
    assert (holdout.nb == brute_force.bayes_predictions(train_rows, holdout)).all()
    for name in MODELS:
        accuracy = (holdout[name] == holdout.label).mean()
        assert len(rows) < 5_000 or accuracy >= 1.5 * brute_force.majority_class_share(
            rows
        )

    assert ModelStore(folder / "models").newest().models["nb"].moments.n_rows == len(
        train_rows
    )
    n_rejects = (
        spark.read.parquet(str(folder / "records")).where("reason IS NOT NULL").count()
    )
    assert n_rejects == len(brute_force.table(data_dir, "labelled_records")) - len(rows)


def test_scorer_requires_only_model_dir(spark, data_dir, folder):
    rows = join_features(
        training.train_then_score(spark, data_dir, str(folder)), data_dir
    )
    snapshot = ModelStore(folder / "models").newest()
    assert_predictions_match_snapshot(snapshot, rows)

    labelled = brute_force.usable(data_dir, "train_lines")
    if len(labelled) >= 5_000:
        codes = brute_force.bayes_predictions(labelled, rows)
        agreement = (
            rows[list(MODELS)]
            .eq(np.take(snapshot.vocabularies.category, codes), 0)
            .mean()
        )
        assert agreement["nb"] >= 0.9
        assert min(agreement["sgd"], agreement["pac"]) >= 1 / 3


def test_concurrent_scorer_reads_complete_snapshots_in_version_order(
    spark, data_dir, folder, monkeypatch
):
    batch_scored = Event()
    new_version_published = Event()

    def synchronized_publish(trainer, snapshot, original_publish=StreamTrainer.publish):
        assert snapshot.version == 1 or batch_scored.wait(120)
        original_publish(trainer, snapshot)
        if snapshot.version > 1:
            new_version_published.set()

    def synchronized_consume(
        scorer, lines, trigger_no, original_consume=StreamScorer.consume
    ):
        original_consume(scorer, lines, trigger_no)
        batch_scored.set()
        assert new_version_published.wait(120)

    monkeypatch.setattr(StreamTrainer, "publish", synchronized_publish)
    monkeypatch.setattr(StreamScorer, "consume", synchronized_consume)
    predictions_df = live.concurrent_train_and_score(spark, data_dir, str(folder)).drop(
        "batch_id"
    )
    rows = join_features(predictions_df, data_dir)
    store = ModelStore(folder / "models")

    assert get_saved_batch_ids(store) == sorted(
        set(brute_force.usable(data_dir, "train_lines").batch_id)
    )
    assert rows.sort_values("batch_id").version_id.is_monotonic_increasing
    assert rows.version_id.nunique() > 1
    for version, scored_rows in rows.groupby("version_id"):
        assert_predictions_match_snapshot(store.load(version), scored_rows)


@pytest.mark.parametrize(
    "setting",
    [{"holdout_percent": 0}, {"sgd_penalty": 0}, {"seed": -1}, {"n_clusters": 0}],
    ids=str,
)
def test_training_config_rejects_invalid_settings(setting):
    with pytest.raises(BadSetting, match=next(iter(setting))):
        Recipe(**setting)


def test_resuming_with_different_vocabularies_raises_invalid_config(
    spark, odd_dir, folder
):
    ModelStore(folder / "models").publish(Dataset(spark, odd_dir).snapshot())
    with pytest.raises(BadSetting, match="other code lists"):
        StreamTrainer(folder, DEFAULT_VOCABULARIES)
