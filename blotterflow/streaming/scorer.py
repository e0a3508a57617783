"""Consumers that score unlabelled records."""

from collections.abc import Callable, Mapping
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotterflow.frames import OrderedRows, cached
from blotterflow.functions.codes import constant
from blotterflow.operators.envelopes import read_records
from blotterflow.operators.features import (
    featurize,
    featurize_lines,
    filter_rejected,
    filter_valid,
)
from blotterflow.operators.ordering import compute_batch_boundaries
from blotterflow.operators.scoring import (
    decode_categories,
    predict_by_key,
    predict_categories,
)
from blotterflow.schema import FEATURES, FEATURES_DDL, MODELS, UNLABELLED
from blotterflow.sinks.paths import SharedPath
from blotterflow.sinks.tables import (
    ANY_OUTCOME,
    AppendTable,
    BatchOverwriteTable,
    BatchTable,
    UpsertTable,
)
from blotterflow.sources.saved_models import ModelSource, ModelTables
from blotterflow.streaming.previews import PreviewLog
from blotterflow.streaming.runner import Consumer, StagingConsumer
from blotterflow.threads import run_in_parallel

_CATEGORIES_DDL = ", ".join(f"{model} string" for model in MODELS)
PREDICTIONS_DDL = (
    "batch_id bigint, line_id bigint, record_no int, id string,"
    f" version_id bigint, {_CATEGORIES_DDL}"
)

LineScoringFn = Callable[[DataFrame], DataFrame]


def make_latest_model_scorer(models: ModelSource) -> LineScoringFn:
    """Return a function that scores lines with the latest model version at the time of each call.

    Fails fast, before any stream starts, if no version has been committed yet.
    """
    models.newest()

    def score(lines: DataFrame) -> DataFrame:
        snapshot = models.newest()
        featurized = featurize_lines(
            lines.drop("received_at"), snapshot.vocabularies, UNLABELLED
        )
        versioned = featurized.withColumn(
            "version_id", F.lit(snapshot.version).cast("bigint")
        )
        return predict_categories(versioned, snapshot).drop(*FEATURES)

    return score


class StreamScorer(Consumer):
    """Writes each record's four predictions, or its rejection reason, exactly once."""

    def __init__(self, folder: SharedPath, score: LineScoringFn, preview: bool = True):
        super().__init__(folder)
        self._score, self._preview = score, preview
        self.table = BatchTable(folder / "predictions")
        self.previews = PreviewLog(folder / "previews", f"id string, {_CATEGORIES_DDL}")

    def first_trigger_no(self) -> int:
        return max(self.table.batch_ids(), default=-1) + 1

    def consume(self, lines: DataFrame, trigger_no: int) -> None:
        batch_ids = self.table.append(self._score(lines), trigger_no)
        if self._preview and batch_ids:
            self.previews.take(self.table.read_batches(PREDICTIONS_DDL, batch_ids))

    def predictions(self) -> DataFrame:
        return self.table.read(PREDICTIONS_DDL)


class BacklogScorer(StreamScorer):
    """Scores a trigger's batches in a few consecutive chunks, reselecting the models for each.

    This lets a scorer that lags far behind a running trainer pick up new versions as it catches up.
    """

    N_RUNS = 3

    def consume(self, lines: DataFrame, trigger_no: int) -> None:
        for last_batch_id in compute_batch_boundaries(lines, self.N_RUNS):
            super().consume(lines.where(F.col("batch_id") <= last_batch_id), trigger_no)
            lines = lines.where(F.col("batch_id") > last_batch_id)
        super().consume(lines, trigger_no)


class PointInTimeScorer(StagingConsumer):
    """Scores each batch with the highest model version committed as of its last line's arrival.

    A backlog therefore gets the same predictions that a live scorer would have made. A batch that
    predates the first version keeps its records, with null predictions. A batch that receives
    late records is rescored.
    """

    BATCHES_PER_PASS = 64

    _RECORDS_DDL = (
        f"batch_id bigint, line_id bigint, record_no int, id string, {FEATURES_DDL}"
    )

    def __init__(self, folder: SharedPath, models: ModelTables):
        super().__init__(folder)
        self._models = models
        self._progress = folder / "progress"
        self._records = BatchTable(folder / "records")
        self._table = BatchOverwriteTable(folder / "predictions")

    def first_trigger_no(self) -> int:
        return (
            max([*self._records.batch_ids(), *self._records.trigger_nos()], default=-1)
            + 1
        )

    def stage(self, lines: DataFrame, trigger_no: int) -> None:
        records = read_records(lines, UNLABELLED, keep_empty_lines=True)
        self._records.append(
            featurize(records, self._models.vocabularies, UNLABELLED), trigger_no
        )

    def settle(self) -> None:
        last_scored_trigger = max(self._progress.numbers("trigger-"), default=-1)
        pending_triggers = [
            n for n in self._records.trigger_nos() if n > last_scored_trigger
        ]
        if not pending_triggers:
            return
        batch_ids = sorted(
            set().union(*map(self._records.batches_of, pending_triggers))
        )
        arrivals = self._records.read_batches(
            "batch_id bigint, received_at timestamp_ntz", batch_ids, ANY_OUTCOME
        )
        last_arrivals = arrivals.groupBy("batch_id").agg(
            F.max("received_at").alias("at")
        )
        batch_versions = OrderedRows(
            self._models.versions_as_of(last_arrivals), "batch_id"
        )
        for chunk in batched(batch_versions, self.BATCHES_PER_PASS):
            self._table.replace(
                self._scored({row.batch_id: row.version_id for row in chunk})
            )
        self._progress.publish_text(f"trigger-{pending_triggers[-1]}", "")

    def predictions(self) -> DataFrame:
        return self._table.read(PREDICTIONS_DDL)

    def _scored(self, version_by_batch: Mapping[int, int | None]) -> DataFrame:
        snapshots = list(
            self._models.load_all(sorted(set(version_by_batch.values()) - {None}))
        )
        scorers = {
            name: {
                snapshot.version: snapshot.models[name].scorer()
                for snapshot in snapshots
            }
            for name in MODELS
        }
        arrays = (
            constant(ids, "array<bigint>")
            for ids in zip(*version_by_batch.items(), strict=True)
        )
        version_map = F.map_from_arrays(*arrays)
        records = self._records.read_batches(self._RECORDS_DDL, list(version_by_batch))
        versioned = records.withColumn(
            "version_id", F.try_element_at(version_map, "batch_id")
        )
        predicted = predict_by_key(versioned, "version_id", scorers).drop(*FEATURES)
        return decode_categories(predicted, self._models.vocabularies, *MODELS)


class PredictionUpserter(Consumer):
    """Upserts one set of predictions per id from a stream of typed unlabelled records.

    The record with the highest batch id takes precedence, with ties broken by the greatest feature
    values, so the table does not depend on arrival order.
    """

    def __init__(
        self, folder: SharedPath, models: ModelSource, writes_per_copy: int = 16
    ):
        super().__init__(folder)
        models.newest()
        self._models = models
        self.table = UpsertTable(
            folder / "predictions",
            f"id string, batch_id bigint, {FEATURES_DDL}, {_CATEGORIES_DDL}",
            key="id",
            precedence=("batch_id", *FEATURES),
            writes_per_copy=writes_per_copy,
        )
        self.rejects = AppendTable(
            folder / "rejects",
            "id string, batch_id bigint, reason string, raw_text string",
        )

    def first_trigger_no(self) -> int:
        return self.rejects.next_part()

    def consume(self, records: DataFrame, trigger_no: int) -> None:
        snapshot = self._models.newest()
        layout = UNLABELLED.without_free_text()
        featurized = featurize(
            records, snapshot.vocabularies, layout, missing_id=F.isnull("id")
        )
        with cached(featurized, eager=True):
            predicted = predict_categories(filter_valid(featurized), snapshot)
            run_in_parallel(
                records.sparkSession,
                lambda: self.table.upsert(predicted, trigger_no),
                lambda: self.rejects.append(filter_rejected(featurized), trigger_no),
            )

    def predictions(self) -> DataFrame:
        return self.table.read().drop(*FEATURES)
