"""Tests for sharing a model directory across backfills, streaming training, updates and scoring."""

import numpy as np
import pytest

from blotterflow.errors import SnapshotNotFoundError, VersionConflictError
from blotterflow.plans.catalog import JOBS
from blotterflow.schema import LABELLED, UNLABELLED
from blotterflow.sinks.model_store import ModelStore
from blotterflow.sinks.paths import SharedPath
from blotterflow.sources.dataset import Dataset
from blotterflow.streaming.trainer import StreamLearner
from tests import brute_force, town


@pytest.fixture(scope="module")
def model_dir(spark, odd_dir, tmp_path_factory) -> str:
    """Return a model directory with the same versions as the stored tables."""
    output_dir = tmp_path_factory.mktemp("published")
    JOBS["model_snapshot_store"](spark, odd_dir, str(output_dir))
    return str(output_dir / "models")


@pytest.fixture(scope="module")
def records_dir(tmp_path_factory) -> str:
    """Return a directory of edge-case records with no vocabularies or model versions."""
    tables = town.edge_case_rows() | {"vocabularies": [], "model_versions": []}
    return town.write_tables(tmp_path_factory.mktemp("records"), **tables)


def test_separately_trained_models_are_merged_into_one_snapshot(spark, odd_dir, folder):
    for name in ("sgd_hinge_update", "passive_aggressive_update"):
        JOBS[name](spark, odd_dir, str(folder))
    predictions_df = JOBS["linear_predict"](
        spark, odd_dir, model_dir=str(folder / "models")
    )
    n_records = len(brute_force.usable(odd_dir, "unlabelled_records"))
    assert predictions_df.dropna(subset=["sgd_code", "pac_code"]).count() == n_records


def test_empty_model_dir_raises_snapshot_not_found(spark, odd_dir, tmp_path):
    with pytest.raises(SnapshotNotFoundError, match="train before scoring"):
        JOBS["prediction_table"](spark, odd_dir, model_dir=str(tmp_path))


def test_stream_resumes_from_backfill_without_skipping_batches(spark, odd_dir, folder):
    store = ModelStore(folder / "models")
    JOBS["table_train"](spark, odd_dir, str(folder))
    n_backfilled = store.newest().models["nb"].moments.n_rows
    history = JOBS["stream_train"](spark, odd_dir, str(folder)).toPandas()

    assert set(history.batch_id) == set(
        brute_force.usable(odd_dir, "train_lines").batch_id
    )
    assert (
        store.newest().models["nb"].moments.n_rows
        == n_backfilled + history.n_train.sum()
    )


def test_model_update_preserves_other_models_and_last_batch_id(spark, odd_dir, folder):
    store = ModelStore(folder / "models")
    store.publish(Dataset(spark, odd_dir).snapshot())
    JOBS["stream_sgd_hinge"](spark, odd_dir, str(folder))
    trained = store.newest()
    JOBS["gaussian_nb_update"](spark, odd_dir, model_dir=str(folder / "models"))
    updated = store.newest()

    assert (updated.version, updated.last_batch_id) == (trained.version + 1, 8)
    assert updated.models["nb"].moments.n_rows > trained.models["nb"].moments.n_rows
    assert (updated.models["sgd"].weights == trained.models["sgd"].weights).all()


def test_second_trainer_on_same_directory_raises_version_conflict(
    spark, odd_dir, folder
):
    lines_df = Dataset(spark, odd_dir).lines(LABELLED).where("batch_id = 2")
    first, second = (StreamLearner(folder, town.VOCABULARIES, ["nb"]) for _ in range(2))
    first.consume(lines_df, trigger_no=0)
    with pytest.raises(VersionConflictError):
        second.consume(lines_df, trigger_no=0)


@pytest.mark.parametrize(
    "name", ["gaussian_nb_update", "minibatch_kmeans_update", "kmeans_refine"]
)
def test_updated_snapshot_can_be_used_for_scoring(spark, odd_dir, folder, name):
    JOBS[name](spark, odd_dir, str(folder))
    predictions_df = JOBS["prediction_table"](
        spark, odd_dir, model_dir=str(folder / "models")
    )
    assert predictions_df.count() == len(
        brute_force.usable(odd_dir, "unlabelled_records")
    )


def test_refined_clusters_map_to_majority_labels(spark, odd_dir, folder):
    JOBS["kmeans_refine"](spark, odd_dir, str(folder))
    model = ModelStore(folder / "models").newest().models["mbk"]
    rows = brute_force.usable(odd_dir)
    assignments, _ = brute_force.find_nearest_centres(
        brute_force.to_feature_matrix(rows), model.centres
    )
    cluster_labels = [
        rows.label[assignments == code] if code in assignments else rows.label
        for code in model.codes
    ]
    assert model.majority_scorer().codes.tolist() == [
        labels.mode()[0] for labels in cluster_labels
    ]


def test_spark_written_snapshot_matches_driver_serialization(spark, odd_dir, model_dir):
    published = ModelStore(SharedPath(spark, model_dir)).newest()
    assert published.to_json() == Dataset(spark, odd_dir).snapshot().to_json()
