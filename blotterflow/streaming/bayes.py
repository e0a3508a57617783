"""Consumers that train only naive Bayes, which is fitted from aggregates and needs no sharding."""

from pyspark.sql import DataFrame

from blotterflow.models.bayes import GaussianBayes
from blotterflow.models.moments import Moments
from blotterflow.models.vocabularies import Vocabularies
from blotterflow.operators.features import featurize_valid_lines
from blotterflow.operators.learning_curve import compute_bayes_curve
from blotterflow.operators.statistics import BatchSummaries
from blotterflow.schema import LABELLED
from blotterflow.sinks.batch_log import BatchLog
from blotterflow.sinks.model_store import ModelStore
from blotterflow.sinks.paths import SharedPath
from blotterflow.streaming.runner import Consumer
from blotterflow.streaming.trainer import RECORDS_DDL, StreamLearner


class BayesUpdater(Consumer):
    """Updates naive Bayes incrementally, regardless of how batches are split or ordered.

    Each snapshot records the last trigger and batch it processed, so a replayed trigger skips
    exactly the batches that were already applied.
    """

    def __init__(self, folder: SharedPath, vocabularies: Vocabularies):
        super().__init__(folder)
        self._vocabularies = vocabularies
        self.store = ModelStore(folder / "models", ["nb"])

    def model(self) -> GaussianBayes:
        latest_snapshot = self.store.newest_or_none()
        if latest_snapshot is None:
            return GaussianBayes.fit(Moments.empty(self._vocabularies.n_classes))
        return latest_snapshot.models["nb"]

    def first_trigger_no(self) -> int:
        return self._reached()[0] + 1

    def consume(self, lines_df: DataFrame, trigger_no: int) -> None:
        records_df = featurize_valid_lines(lines_df, self._vocabularies, LABELLED)
        model = self.model()
        committed_offset = self._reached()
        for batch in BatchSummaries(records_df, self._vocabularies.n_classes):
            offset = (trigger_no, batch.batch_id)
            if offset > committed_offset:
                model = GaussianBayes.fit(model.moments + batch.moments)
                self.store.publish_next(
                    self._vocabularies, {"nb": model}, reached=offset
                )

    def _reached(self) -> tuple[int, int]:
        latest_snapshot = self.store.newest_or_none()
        metadata = {} if latest_snapshot is None else latest_snapshot.notes
        return tuple(metadata.get("reached", (-1, 0)))


class PrequentialBayes(StreamLearner):
    """Evaluates naive Bayes on each batch before training on it, so no holdout set is needed."""

    def __init__(self, folder: SharedPath, vocabularies: Vocabularies):
        super().__init__(folder, vocabularies, ["nb"])
        history_ddl = "n_learned bigint, n_records bigint, accuracy double"
        self.history = BatchLog(folder / "history", history_ddl)

    def learn_stored(self, batch_ids: list[int]) -> None:
        n_classes = self.vocabularies.n_classes
        saved_model = self.models()["nb"]
        initial_model = saved_model or GaussianBayes.fit(Moments.empty(n_classes))
        df = self.records.read_batches(RECORDS_DDL, batch_ids)
        for point in compute_bayes_curve(
            BatchSummaries(df, n_classes), df, initial_model, test_first=True
        ):
            self.history.enter(
                point.batch_id, [(point.n_learned, point.n_tested, point.accuracy)]
            )
            self.publish(self.next_snapshot(point.batch_id, {"nb": point.model_after}))
