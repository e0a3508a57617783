"""Consumers that train on the labelled stream and publish a snapshot after every batch."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from blotterflow.errors import BadSetting
from blotterflow.models.snapshot import Model, Snapshot, as_classifiers
from blotterflow.models.vocabularies import Vocabularies
from blotterflow.operators.batches import Batch, Batches
from blotterflow.operators.envelopes import read_records
from blotterflow.operators.features import featurize_lines
from blotterflow.operators.holdout import mark_exact_holdout
from blotterflow.operators.learners import Recipe, train_on_batch, requires_shards
from blotterflow.operators.scorecards import (
    REPORT_ROW_DDL,
    compute_confusion_matrices,
    build_report_rows,
)
from blotterflow.schema import FEATURES_DDL, LABELLED, MODELS, STREAM_KEY
from blotterflow.sinks.batch_log import BatchLog
from blotterflow.sinks.model_store import ModelStore
from blotterflow.sinks.paths import SharedPath
from blotterflow.sinks.tables import BatchTable
from blotterflow.sources.accuracy_logs import ACCURACIES_DDL
from blotterflow.streaming.intake import IntakeLog, validate_records
from blotterflow.streaming.runner import StagingConsumer
from blotterflow.threads import background, run_in_parallel

RECORDS_DDL = (
    f"batch_id bigint, line_id bigint, record_no int, label int, {FEATURES_DDL}"
)

_log = logging.getLogger(__name__)


class StreamLearner(StagingConsumer):
    """Trains the models in ``names`` on every valid record, resuming from the latest snapshot.

    Lines are parsed once and staged in ``records``. Each snapshot stores its last batch and
    trigger, so the model folder determines which records are still pending. If they belong to a
    batch that was already trained on, the learner rolls back to the snapshot before that batch and
    retrains from there.
    """

    def __init__(
        self,
        folder: SharedPath,
        vocabularies: Vocabularies,
        names: Sequence[str] = MODELS,
        config: Recipe | None = None,
        model_folder: SharedPath | None = None,
    ):
        super().__init__(folder)
        self.vocabularies = vocabularies
        self.recipe = config or Recipe()
        self.store = ModelStore(model_folder or folder / "models", names)
        self.records = BatchTable(folder / "records")
        self._learners = self.recipe.learners(*names)
        self._saved = self.store.newest_or_none()
        if self._saved and self._saved.vocabularies != vocabularies:
            raise BadSetting("the saved models were trained with other code lists")

        self._version = self._saved.version if self._saved else 0
        last_trained_trigger = self._saved.trigger_no if self._saved else -1
        pending_triggers = [
            n for n in self.records.trigger_nos() if n > last_trained_trigger
        ]
        self._trigger_no = max(pending_triggers, default=last_trained_trigger)
        self._waiting = {
            b for b in self.records.batch_ids() if not self._has_learned(b)
        }
        self._waiting.update(*map(self.records.batches_of, pending_triggers))

    def first_trigger_no(self) -> int:
        used_ids = [self._trigger_no, *self.records.batch_ids()]
        if self._saved and self._saved.last_batch_id is not None:
            used_ids.append(self._saved.last_batch_id)
        return max(used_ids) + 1

    def models(self) -> Mapping[str, Model | None]:
        """Return the last saved models. Each is None until it has been trained."""
        return self._saved.models if self._saved else dict.fromkeys(self._learners)

    def stage(self, lines: DataFrame, trigger_no: int) -> None:
        layout = LABELLED.without_free_text()
        featurized = featurize_lines(
            lines.drop("received_at"), self.vocabularies, layout
        )
        self.stage_checked(featurized, trigger_no)

    def stage_checked(self, featurized: DataFrame, trigger_no: int) -> None:
        """Stage featurized records and mark their batches as pending training."""
        is_retry = self._saved is not None and trigger_no <= self._saved.trigger_no
        updated_batch_ids = self.records.append(featurized, trigger_no)
        self._waiting |= {
            b for b in updated_batch_ids if not (is_retry and self._has_learned(b))
        }
        self._trigger_no = max(self._trigger_no, trigger_no)

    def settle(self) -> None:
        if not self._waiting:
            return
        min_batch_id = min(self._waiting)
        if self._has_learned(min_batch_id):
            _log.warning(
                "batch %d has grown, which supersedes all versions from it on",
                min_batch_id,
            )
            self._waiting = {b for b in self.records.batch_ids() if b >= min_batch_id}
        while self._has_learned(min_batch_id):
            self._saved = self.store.parent_of(self._saved)
        self.learn_stored(sorted(self._waiting))
        self._waiting = set()

    def learn_stored(self, batch_ids: list[int]) -> None:
        """Train on the given batches of ``records``."""
        records = self.records.read_batches(RECORDS_DDL, batch_ids)
        n_classes = self.vocabularies.n_classes
        sharded = requires_shards(self._learners)
        self.learn(self.recipe.batches(records, STREAM_KEY, n_classes, sharded))

    def learn(self, batches: Batches) -> None:
        """Train on the batches in order, finalizing each in the background during the next."""
        models = self.models()
        for group in batches.groups():
            with background(self.folder.spark) as submit:
                for batch in group:
                    models = train_on_batch(self._learners, models, batch)
                    submit(self.conclude, batch, models)

    def conclude(self, batch: Batch, models: Mapping[str, Model | None]) -> None:
        """Finalize ``batch`` by publishing a snapshot of the ``models`` trained on it."""
        self.publish(self.next_snapshot(batch.batch_id, models))

    def next_snapshot(
        self, batch_id: int, models: Mapping[str, Model | None]
    ) -> Snapshot:
        """Build the next snapshot version, carrying over models that this learner doesn't train."""
        return Snapshot(
            self._version + 1,
            self.vocabularies,
            {**self.models(), **models},
            notes=asdict(self.recipe),
            last_batch_id=batch_id,
            trigger_no=self._trigger_no,
            parent=self._saved and self._saved.version,
        )

    def publish(self, snapshot: Snapshot) -> None:
        self._saved, self._version = self.store.publish_new(snapshot), snapshot.version

    def _has_learned(self, batch_id: int) -> bool:
        last_batch_id = self._saved and self._saved.last_batch_id
        return last_batch_id is not None and batch_id <= last_batch_id


class StreamTrainer(StreamLearner):
    """Trains all four models and evaluates them after each batch on that batch's holdout set.

    Besides the models and ``records``, which includes rejected records, it stores and logs
    ``history`` (one row of accuracies per batch), ``reports`` (each model's classification report)
    and ``intake`` (a preview of the records and the rejects by reason). A batch with no valid
    records appears only in ``intake``.

    The snapshot is committed last. If the trainer crashes before the commit, it retrains on the
    batch with the same result and finds the other outputs already written.
    """

    def __init__(
        self,
        folder: SharedPath,
        vocabularies: Vocabularies,
        config: Recipe | None = None,
        model_folder: SharedPath | None = None,
    ):
        super().__init__(folder, vocabularies, MODELS, config, model_folder)
        split_sizes_ddl = "n_train bigint, n_holdout bigint"
        self.history = BatchLog(
            folder / "history", f"{split_sizes_ddl}, {ACCURACIES_DDL}"
        )
        self.reports = BatchLog(
            folder / "reports", f"model_name string, {REPORT_ROW_DDL}"
        )
        self.intake = IntakeLog(folder)

    def stage(self, lines: DataFrame, trigger_no: int) -> None:
        records = read_records(
            lines.drop("received_at"), LABELLED, keep_empty_lines=True
        )
        self.stage_records(records, trigger_no)

    def stage_records(self, records: DataFrame, trigger_no: int) -> None:
        """Validate and stage typed records."""
        self.stage_checked(validate_records(records, self.vocabularies), trigger_no)

    def learn_stored(self, batch_ids: list[int]) -> None:
        batches, _ = run_in_parallel(
            self.folder.spark,
            lambda: self.split(self.records.read_batches(RECORDS_DDL, batch_ids)),
            lambda: self.intake.take(self.records, batch_ids),
        )
        self.learn(batches)

    def split(self, records: DataFrame) -> Batches:
        """Split each complete batch of valid records into training and holdout sets."""
        config = self.recipe
        with_holdout = mark_exact_holdout(
            records, STREAM_KEY, config.seed, config.holdout_percent
        )
        return config.batches(with_holdout, STREAM_KEY, self.vocabularies.n_classes)

    def conclude(self, batch: Batch, models: Mapping[str, Model | None]) -> None:
        """Evaluate the updated models on the holdout set, log the metrics and save the models."""
        matrices = compute_confusion_matrices(
            batch.holdout, as_classifiers(models), batch.n_classes
        )
        accuracies = dict.fromkeys(MODELS)
        report_rows = []
        for name, matrix in matrices.items():
            accuracies[name] = int(matrix.trace()) / batch.n_holdout
            report_rows += [
                (name, *row) for row in build_report_rows(matrix, self.vocabularies)
            ]

        split_sizes = (batch.moments.n_rows, batch.n_holdout)
        report = self.reports.enter(batch.batch_id, report_rows)
        self.history.enter(batch.batch_id, [(*split_sizes, *accuracies.values())])
        super().conclude(batch, models)
        _log.info(
            "batch %d: learned %d, held out %d, %s",
            batch.batch_id,
            *split_sizes,
            accuracies,
        )
        _log.info(
            "batch %d: class reports\n%s\n%s",
            batch.batch_id,
            self.reports.header,
            report,
        )
