"""Tests that snapshot, log and table writes are atomic and idempotent."""

import math
from dataclasses import replace

import pytest

from blotterflow.errors import IncompleteSnapshot, SnapshotNotFoundError, NotFinite
from blotterflow.frames import create_local_df
from blotterflow.plans.catalog import JOBS
from blotterflow.sinks.batch_log import BatchLog
from blotterflow.sinks.model_store import ModelStore
from blotterflow.sinks.paths import resolve_output_folder
from blotterflow.sinks.tables import BatchTable, UpsertTable, VersionedTable
from blotterflow.sources.dataset import Dataset
from tests import town
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def snapshot(spark, odd_dir):
    return Dataset(spark, odd_dir).snapshot()


def test_snapshot_round_trips_exactly(folder, snapshot):
    ModelStore(folder).publish(snapshot)
    loaded = ModelStore(folder).newest()
    assert loaded.vocabularies == town.VOCABULARIES
    assert (loaded.models["sgd"].weights == snapshot.models["sgd"].weights).all()
    assert loaded.to_json() == snapshot.to_json()


def test_newest_returns_highest_committed_version(folder, snapshot):
    for version in (9, 100_000_000_000, 20_000_000_000):
        ModelStore(folder).publish(replace(snapshot, version=version))
    ModelStore(folder).save_unfinished(replace(snapshot, version=100_000_000_001))
    assert ModelStore(folder).newest().version == 100_000_000_000


def test_reader_relists_directory_only_after_version_gap(folder, snapshot, monkeypatch):
    reader = ModelStore(folder)
    writer = ModelStore(folder)
    list_calls = []
    monkeypatch.setattr(
        reader, "versions", lambda: list_calls.append(1) or writer.versions()
    )
    for new_versions, expected_calls in (
        ([1], 1),
        ([2, 3], 1),
        ([], 1),
        ([4, 9], 2),
        ([5, 10], 2),
    ):
        for version in new_versions:
            writer.publish(replace(snapshot, version=version))
        assert (reader.newest().version, len(list_calls)) == (
            writer.versions()[-1],
            expected_calls,
        )


def test_committed_version_is_immutable(folder, snapshot):
    assert ModelStore(folder).publish(snapshot)
    assert not ModelStore(folder).publish(replace(snapshot, notes={"second": True}))
    assert ModelStore(folder).newest().notes == {}


def test_incomplete_snapshot_is_not_committed(folder, snapshot):
    with pytest.raises(IncompleteSnapshot, match="sgd, pac, mbk"):
        ModelStore(folder).publish(
            replace(snapshot, models={"nb": snapshot.models["nb"]})
        )
    with pytest.raises(SnapshotNotFoundError):
        ModelStore(folder).newest()


def test_snapshot_with_non_finite_values_is_not_committed(folder, snapshot):
    valid_model = snapshot.models["sgd"]
    invalid_model = replace(valid_model, intercepts=valid_model.intercepts + math.inf)
    with pytest.raises(NotFinite):
        ModelStore(folder).publish(
            replace(snapshot, models={**snapshot.models, "sgd": invalid_model})
        )
    assert ModelStore(folder).versions() == []


def test_updating_one_model_preserves_others_in_new_version(spark, odd_dir, folder):
    for name in ("model_snapshot_store", "gaussian_nb_update"):
        JOBS[name](spark, odd_dir, str(folder))
    store = ModelStore(folder / "models")
    old, new = store.load(10), store.newest()

    assert store.versions() == [9, 10, 11]
    assert new.models["nb"].moments.n_rows > old.models["nb"].moments.n_rows
    assert (new.models["mbk"].centres == old.models["mbk"].centres).all()


@pytest.mark.parametrize(
    "name", ["prediction_table", "stream_score", "model_snapshot_store"]
)
def test_scoring_without_committed_version_raises_snapshot_not_found(
    spark, tmp_path, name
):
    uncommitted = [
        row | {"is_committed": False} for row in town.saved_models()["model_versions"]
    ]
    with pytest.raises(SnapshotNotFoundError, match="train before scoring"):
        JOBS[name](spark, town.write_tables(tmp_path, model_versions=uncommitted))


def test_failed_write_preserves_existing_data_and_leaves_no_staging_files(
    spark, folder, tmp_path
):
    table = VersionedTable(folder)
    table.replace(spark.range(5))
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="no room"):
        table.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('no room'), id) AS id")
        )
    assert_same_rows(table.read("id bigint"), [(0,), (1,)])
    assert not list(tmp_path.glob("_draft-*/*.parquet"))


def test_rerun_does_not_duplicate_predictions_in_parquet_output(spark, odd_dir, folder):
    for _ in range(2):
        result_df = JOBS["prediction_table"](spark, odd_dir, str(folder))
    stored_df = spark.read.parquet(str(folder / "predictions")).where(
        "outcome = 'accepted'"
    )
    assert_same_rows(stored_df.select(result_df.columns), result_df.collect())


def test_upsert_keeps_highest_ranked_row_across_compactions(spark, folder):
    schema, expected_by_key = "id string, rank int, note string", {}
    table = UpsertTable(folder, schema, "id", ["rank"], writes_per_copy=2)
    for write_no, rank in enumerate([3, 1, 5, 4]):
        rows = [("", rank, f"write {write_no}"), (f"only {write_no}", 0, None)]
        for _ in range(2):
            table.upsert(create_local_df(spark, rows * 2, schema), write_no)
        expected_by_key |= {
            row[0]: max(row, expected_by_key.get(row[0], row)) for row in rows
        }
        assert_same_rows(table.read(), expected_by_key.values())


def test_batch_table_deduplicates_lines_across_triggers(spark, folder):
    table = BatchTable(folder)
    for trigger_no, line_ids in enumerate([[1, 3], [7, 8], [2, 3]]):
        rows = [(line_id, 0, None) for line_id in line_ids * 2]
        validated_df = create_local_df(
            spark, rows, "line_id bigint, batch_id bigint, reason string"
        )
        assert table.append(validated_df, trigger_no) == [0]
    assert_same_rows(table.read("line_id bigint"), zip([1, 2, 3, 7, 8] * 2))


def test_batch_log_keeps_one_entry_per_batch_and_preserves_edge_case_values(folder):
    log = BatchLog(folder, "name string, share double")
    rows = [('a\r"b", c\nd\\', 0.1 + 0.2), (" padded ", 1e-300), (None, None)]
    for entry in ([("first piece", 1.0)], rows, rows):
        log.enter(-4, entry)
    assert log.batch_ids() == [-4]
    assert_same_rows(log.read(), [(-4, *row) for row in rows])


def test_output_folder_defaults_to_spark_checkpoint_dir(spark, settings):
    settings("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    settings("spark.checkpoint.dir", "hdfs://cluster/shared")
    assert str(resolve_output_folder(spark, None)).startswith("hdfs://cluster/shared/")
    assert str(resolve_output_folder(spark, "/chosen")) == "/chosen"
