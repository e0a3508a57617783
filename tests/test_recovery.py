"""Tests that restarts, failures and replays do not change the output of streaming jobs."""

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pytest

from blotterflow.frames import create_local_df
from blotterflow.operators.snapshot_documents import explode_parameters
from blotterflow.plans.catalog import JOBS
from blotterflow.plans.recovery import (
    FailingTrainer,
    InjectedFailure,
    stream_train_restart,
)
from blotterflow.plans.training import stream_train
from blotterflow.schema import LABELLED, UNLABELLED
from blotterflow.sinks.model_store import ModelStore
from blotterflow.sinks.tables import REJECTED
from blotterflow.sources.dataset import Dataset
from blotterflow.streaming.bayes import BayesUpdater, PrequentialBayes
from blotterflow.streaming.monitors import AccuracyMonitor, FeatureMonitor
from blotterflow.streaming.scorer import StreamScorer, make_latest_model_scorer
from blotterflow.streaming.trainer import StreamLearner, StreamTrainer
from blotterflow.threads import background
from tests import brute_force, town
from tests.compare import assert_same_rows, get_saved_batch_ids

STREAM_JOBS = [
    "labelled_record_scan",
    "micro_batch_audit",
    "prediction_upsert",
    "stream_accuracy_history",
    "stream_confusion_matrix",
    "stream_feature_scaler",
    "stream_gaussian_nb",
    "stream_minibatch_kmeans",
    "stream_nb_test_then_train",
    "stream_passive_aggressive",
    "stream_quarantine",
    "stream_score",
    "stream_score_newest_model",
    "stream_sgd_hinge",
    "stream_train",
    "stream_train_log",
    "unlabelled_record_scan",
]


def write_incremental_batches(tmp_path, is_early) -> Iterator[str]:
    """Append edge-case rows matching `is_early`, then the rest, yielding the data path each time."""
    for is_first_load in (True, False):
        tables = {
            table: [
                row
                for index, row in enumerate(rows)
                if is_early(index, row) == is_first_load
            ]
            for table, rows in town.edge_case_rows().items()
            if "batch_id" in rows[0]
        }
        yield town.append_to_tables(tmp_path / "data", **tables)


def every_other_row(place: int, _row: dict) -> bool:
    return place % 2 == 1


@pytest.mark.parametrize(
    ("name", "is_early"),
    [
        *((name, every_other_row) for name in STREAM_JOBS),
        ("stream_nb_test_then_train", lambda place, _: place <= 14),
        ("stream_feature_scaler", lambda place, _: place <= 14),
        ("stream_score_newest_model", lambda place, _: place <= 14),
        ("stream_sgd_hinge", lambda _, row: row["batch_id"] <= 2),
        ("stream_extend_vocabularies", lambda _, row: row["batch_id"] <= 2),
    ],
)
def test_job_resumed_after_append_matches_single_run(
    spark, odd_dir, tmp_path, name, is_early
):
    for data_dir in write_incremental_batches(tmp_path, is_early):
        resumed_df = JOBS[name](spark, data_dir, str(tmp_path / "output"))
    assert_same_rows(resumed_df, JOBS[name](spark, odd_dir).collect())


def test_restarted_trainer_matches_uninterrupted_run(spark, data_dir, folder):
    audit = sorted(
        stream_train_restart(spark, data_dir, str(folder / "killed")).collect()
    )
    history = stream_train(spark, data_dir, str(folder / "unbroken")).collect()
    vocabularies = Dataset(spark, data_dir).vocabularies
    restarted, uninterrupted = (
        StreamTrainer(folder / run, vocabularies) for run in ("killed", "unbroken")
    )

    batch_sizes = brute_force.usable(data_dir, "train_lines").groupby("batch_id").size()
    cumulative_n_train = list(
        accumulate(size - math.ceil(size / 5) for size in batch_sizes)
    )
    n_unclustered = sum(row.n_train for row in history if row.mbk is None)
    assert audit == [
        (batch_id, n, max(n - n_unclustered, 0), line_no)
        for line_no, (batch_id, n) in enumerate(
            zip(batch_sizes.index, cumulative_n_train, strict=True), 1
        )
    ]
    assert_same_rows(restarted.history.read(), history)
    assert_same_rows(
        explode_parameters(restarted.store.file_of(len(audit))),
        explode_parameters(uninterrupted.store.file_of(len(audit))).collect(),
    )


def test_injected_failure_interrupts_snapshot_write(spark, odd_dir, folder, tmp_path):
    trainer = FailingTrainer(folder, town.VOCABULARIES, last_batch_id=2)
    with pytest.raises(InjectedFailure):
        trainer.run(Dataset(spark, odd_dir).line_source(LABELLED))
    assert len(list(tmp_path.glob("models/_draft-*"))) == 1
    assert ModelStore(folder / "models").newest().last_batch_id == 2


@pytest.mark.parametrize(
    "start",
    [
        lambda folder, dataset: BayesUpdater(folder, dataset.vocabularies),
        lambda folder, dataset: PrequentialBayes(folder, dataset.vocabularies),
        lambda folder, dataset: StreamLearner(folder, dataset.vocabularies, ["pac"]),
        lambda folder, dataset: FeatureMonitor(folder, dataset.vocabularies),
        lambda folder, dataset: AccuracyMonitor(folder, dataset.snapshot()),
    ],
    ids=["bayes", "prequential", "learner", "features", "accuracy"],
)
def test_replayed_trigger_is_idempotent(spark, odd_dir, folder, tmp_path, start):
    dataset = Dataset(spark, odd_dir)
    file_contents = []
    for _ in range(2):
        start(folder, dataset).consume(dataset.lines(LABELLED), trigger_no=0)
        file_contents.append(
            {path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()}
        )
    assert file_contents[0]
    assert file_contents[0] == file_contents[1]


def test_redelivered_lines_are_deduplicated_across_triggers(spark, odd_dir, folder):
    dataset = Dataset(spark, odd_dir)
    scorer = StreamScorer(
        folder, make_latest_model_scorer(dataset.saved_models()), preview=False
    )
    for trigger_no in (0, 0, 1):
        scorer.consume(dataset.lines(UNLABELLED).where("batch_id = 7"), trigger_no)
    records = brute_force.usable(odd_dir, "score_lines").query("batch_id == 7")
    expected = records[["line_id", "record_no"]].itertuples(index=False)
    assert_same_rows(scorer.predictions().select("line_id", "record_no"), expected)


def test_batch_with_late_data_is_retrained_after_restart(spark, folder):
    rng = np.random.default_rng(0)
    trainer = StreamTrainer(folder, town.VOCABULARIES)
    lines = [
        (n, 3 + n % 2, town.build_envelope([town.generate_report(rng)] * 5))
        for n in range(3)
    ]
    schema = "line_id bigint, batch_id bigint, payload string"
    trainer.consume(create_local_df(spark, lines[:2], schema), trigger_no=0)
    trainer.stage(create_local_df(spark, lines, schema), trigger_no=1)
    restarted = StreamTrainer(folder, town.VOCABULARIES)
    restarted.settle()

    trained_counts = [
        (s.last_batch_id, s.models["nb"].moments.n_rows)
        for s in restarted.store.lineage()
    ]
    assert trained_counts == [(4, 12), (3, 8)]
    assert_same_rows(
        restarted.history.read().select("batch_id", "n_train"), [(3, 8), (4, 4)]
    )
    assert restarted.records.read("reason string", REJECTED).isEmpty()


def test_staged_batch_is_trained_after_failure_without_redelivery(
    spark, odd_dir, folder
):
    lines_df = Dataset(spark, odd_dir).lines(LABELLED)
    with pytest.raises(InjectedFailure):
        FailingTrainer(folder, town.VOCABULARIES, -1).consume(
            lines_df.where("batch_id = 1"), 0
        )
    restarted = StreamTrainer(folder, town.VOCABULARIES)
    restarted.consume(lines_df.where("batch_id = 4"), restarted.first_trigger_no())
    assert get_saved_batch_ids(restarted.store) == [1]


def test_background_actions_stop_after_first_failure(spark):
    results = []
    with pytest.raises(ZeroDivisionError), background(spark) as submit:
        for divisor in (1, 2, 0, 4):
            submit(lambda x: results.append(1 / x), divisor)
    assert results == [1, 0.5]


def simulate_executor_loss(spark) -> None:
    """Drop all cached blocks and shuffle output to simulate losing the only executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().removeRdd(rdd_id)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def test_training_recovers_from_executor_loss_after_every_batch(spark, odd_dir, folder):
    class ExecutorLossTrainer(StreamTrainer):
        def conclude(self, batch, models):
            simulate_executor_loss(spark)
            super().conclude(batch, models)

    trainer = ExecutorLossTrainer(folder, town.VOCABULARIES)
    trainer.run(Dataset(spark, odd_dir).line_source(LABELLED))
    assert_same_rows(trainer.history.read(), stream_train(spark, odd_dir).collect())
