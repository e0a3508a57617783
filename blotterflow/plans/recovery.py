"""Fault-injection jobs that fail a trainer or scorer halfway through the stream and restart it.

Spark treats the injected failure as a real one. The in-progress trigger is never committed, so
the second run replays all of its lines, including those of batches that already completed.
"""

from bisect import bisect_right
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotterflow.frames import OrderedRows, create_local_df
from blotterflow.models.snapshot import Snapshot
from blotterflow.models.vocabularies import Vocabularies
from blotterflow.operators.ordering import compute_batch_boundaries
from blotterflow.schema import LABELLED, MODELS, UNLABELLED
from blotterflow.sinks.model_store import ModelStore
from blotterflow.sinks.paths import SharedPath, resolve_output_folder
from blotterflow.sources.dataset import Dataset
from blotterflow.streaming.scorer import (
    LineScoringFn,
    StreamScorer,
    make_latest_model_scorer,
)
from blotterflow.streaming.trainer import StreamTrainer


class InjectedFailure(Exception):
    """Raised to abort the first run of a fault-injection job."""


class FailingTrainer(StreamTrainer):
    """Trainer that fails in its first save after ``last_batch_id``, with only one model written."""

    def __init__(
        self, folder: SharedPath, vocabularies: Vocabularies, last_batch_id: int
    ):
        super().__init__(folder, vocabularies)
        self._last_batch_id = last_batch_id

    def stage(self, lines: DataFrame, trigger_no: int) -> None:
        super().stage(lines, trigger_no)
        self.settle()

    def publish(self, snapshot: Snapshot) -> None:
        if snapshot.last_batch_id > self._last_batch_id:
            self.store.save_unfinished(snapshot.only(["nb"]))
            raise InjectedFailure(
                f"the drill stops the trainer in version {snapshot.version}"
            )
        super().publish(snapshot)


class FailingScorer(StreamScorer):
    """Scorer that fails after writing the batches up to and including ``last_batch_id``."""

    def __init__(self, folder: SharedPath, score: LineScoringFn, last_batch_id: int):
        super().__init__(folder, score, preview=False)
        self._last_batch_id = last_batch_id

    def consume(self, lines: DataFrame, trigger_no: int) -> None:
        super().consume(
            lines.where(F.col("batch_id") <= self._last_batch_id), trigger_no
        )
        raise InjectedFailure(
            f"the drill stops the scorer after batch {self._last_batch_id}"
        )


def _find_middle_batch_id(lines: DataFrame) -> int:
    return max(compute_batch_boundaries(lines, n_runs=2), default=0)


def stream_train_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fail the trainer in the middle of a save, restart it, and audit the committed snapshots.

    Each row gives the number of records a snapshot's models were trained on and the number of
    history rows up to its batch. These counts reveal any batch that was lost or processed twice.
    """
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    source = data.line_source(LABELLED)
    middle_batch_id = _find_middle_batch_id(data.lines(LABELLED))
    with suppress(InjectedFailure):
        FailingTrainer(folder, data.vocabularies, middle_batch_id).run(source)

    restarted_trainer = StreamTrainer(folder, data.vocabularies)
    restarted_trainer.run(source)
    return _audit_snapshots(
        ModelStore(folder / "models"), restarted_trainer.history.read()
    )


def _audit_snapshots(store: ModelStore, history_df: DataFrame) -> DataFrame:
    logged_batch_ids = [
        row.batch_id for row in OrderedRows(history_df.select("batch_id"), "batch_id")
    ]
    rows = []
    for snapshot in store.lineage():
        nb_model = snapshot.models["nb"]
        mbk_model = snapshot.models["mbk"]
        nb_rows = nb_model.moments.n_rows if nb_model else 0
        mbk_rows = mbk_model.counts.sum() if mbk_model else 0
        batch_id = snapshot.last_batch_id
        rows.append(
            (batch_id, nb_rows, mbk_rows, bisect_right(logged_batch_ids, batch_id))
        )
    ddl = "batch_id bigint, nb_rows bigint, mbk_rows bigint, history_lines bigint"
    return create_local_df(history_df.sparkSession, rows, ddl)


def stream_score_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Fail the scorer halfway, restart it, and count predictions by batch, model and category."""
    data = Dataset(spark, data_dir, model_dir)
    folder = resolve_output_folder(spark, output_dir)
    source = data.line_source(UNLABELLED)
    middle_batch_id = _find_middle_batch_id(data.lines(UNLABELLED))
    score = make_latest_model_scorer(data.saved_models())
    with suppress(InjectedFailure):
        FailingScorer(folder, score, middle_batch_id).run(source)

    restarted_scorer = StreamScorer(folder, score, preview=False)
    restarted_scorer.run(source)
    unpivoted_df = restarted_scorer.predictions().unpivot(
        "batch_id", list(MODELS), "model_name", "category"
    )
    return unpivoted_df.groupBy(*unpivoted_df.columns).agg(
        F.count("*").alias("n_records")
    )
