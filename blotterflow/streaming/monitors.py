"""Streaming consumers that monitor a stream without training on it."""

from bisect import bisect_left

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotterflow.frames import OrderedRows, collect_small
from blotterflow.models.moments import Moments
from blotterflow.models.snapshot import Snapshot
from blotterflow.models.vocabularies import Vocabularies
from blotterflow.operators.code_tables import new_codes, count_terms
from blotterflow.operators.envelopes import BROKEN_LINE, read_records
from blotterflow.operators.features import (
    featurize,
    featurize_valid_records,
    featurize_valid_lines,
)
from blotterflow.operators.metrics import confusion_counts, is_correct
from blotterflow.operators.scoring import decode_categories, predict
from blotterflow.operators.statistics import summarize_features
from blotterflow.schema import CLASSIFIERS, FEATURES, LABELLED, MODELS, Layout
from blotterflow.sinks.batch_log import BatchLog, PartialTotals
from blotterflow.sinks.paths import SharedPath
from blotterflow.sinks.tables import AppendTable, VersionedTable
from blotterflow.sources.accuracy_logs import ACCURACIES_DDL
from blotterflow.sources.lines import Source
from blotterflow.streaming.runner import Consumer, StagingConsumer


class AccuracyMonitor(Consumer):
    """Logs the accuracy of a fixed snapshot's four models on each batch of labelled lines."""

    def __init__(self, folder: SharedPath, snapshot: Snapshot):
        super().__init__(folder)
        self._snapshot = snapshot
        self.history = BatchLog(
            folder / "history", f"n_records bigint, {ACCURACIES_DDL}"
        )
        self._totals = PartialTotals(folder / "totals")

    def first_trigger_no(self) -> int:
        return self._totals.next_number()

    def consume(self, lines: DataFrame, trigger_no: int) -> None:
        records = featurize_valid_lines(lines, self._snapshot.vocabularies, LABELLED)
        scored = predict(records, self._snapshot.scorers(MODELS))
        aggs = (F.count("*"), *(F.count_if(is_correct(model)) for model in MODELS))
        for batch_id, *counts in OrderedRows(
            scored.groupBy("batch_id").agg(*aggs), "batch_id"
        ):
            self._totals.add(batch_id, trigger_no, counts)
            n_records, *n_correct = map(
                sum, zip(*self._totals.of(batch_id), strict=True)
            )
            self.history.enter(
                batch_id, [(n_records, *(n / n_records for n in n_correct))]
            )


class FeatureMonitor(Consumer):
    """Logs cumulative feature statistics after each batch of labelled lines."""

    def __init__(self, folder: SharedPath, vocabularies: Vocabularies):
        super().__init__(folder)
        self._vocabularies = vocabularies
        self._log = BatchLog(
            folder / "statistics",
            "feature string, n_rows bigint, mean double, variance double,"
            " minimum double, maximum double",
        )
        self._totals = PartialTotals(folder / "totals")

    def first_trigger_no(self) -> int:
        return self._totals.next_number()

    def consume(self, lines: DataFrame, trigger_no: int) -> None:
        records = featurize_valid_lines(lines, self._vocabularies, LABELLED)
        min_batch_id = np.inf
        for batch_id, *stats in OrderedRows(
            summarize_features(records, "batch_id"), "batch_id"
        ):
            self._totals.add(batch_id, trigger_no, stats)
            min_batch_id = min(min_batch_id, batch_id)
        self._log_from(min_batch_id)

    def _log_from(self, min_batch_id: float) -> None:
        """Recompute and log the cumulative statistics for batches from ``min_batch_id`` onward."""
        batch_ids = self._totals.batch_ids()
        n_earlier = bisect_left(batch_ids, min_batch_id)
        moments, minima, maxima = Moments.empty(), np.inf, -np.inf
        if n_earlier:
            moments, minima, maxima = self._state_after(batch_ids[n_earlier - 1])
        for batch_id in batch_ids[n_earlier:]:
            for *partial_moments, partial_min, partial_max in self._totals.of(batch_id):
                moments += Moments.of_one_group(*partial_moments)
                minima = np.minimum(minima, partial_min)
                maxima = np.maximum(maxima, partial_max)
            stats = np.vstack(
                [moments.means, moments.variances, minima, maxima]
            ).T.tolist()
            self._log.enter(
                batch_id,
                [
                    (name, moments.n_rows, *row)
                    for name, row in zip(FEATURES, stats, strict=True)
                ],
            )

    def statistics(self) -> DataFrame:
        stats = self._log.read().withColumn("variance", F.sqrt("variance"))
        return stats.withColumnRenamed("variance", "deviation")

    def _state_after(self, batch_id: int) -> tuple[Moments, np.ndarray, np.ndarray]:
        rows = collect_small(self._log.read(batch_id), "the statistics of one batch")
        rows.sort(key=lambda row: FEATURES.index(row.feature))
        means, variances, minima, maxima = np.array([row[-4:] for row in rows]).T
        return Moments.of_one_group(rows[0].n_rows, means, variances), minima, maxima


class ConfusionMonitor(Consumer):
    """Maintains the three classifiers' confusion matrices over a stream of typed labelled records.

    The counts are kept in Spark's state store, with one row per model and pair of classes.
    """

    output_mode = "complete"

    def __init__(self, folder: SharedPath, snapshot: Snapshot):
        super().__init__(folder)
        self._snapshot = snapshot
        self._table = VersionedTable(folder / "confusion")

    def source(self, records: DataFrame) -> Source:
        """Return a source of running confusion counts for a stream of records."""
        featurized = featurize_valid_records(
            records, self._snapshot.vocabularies, LABELLED
        )
        scored = predict(featurized, self._snapshot.scorers(CLASSIFIERS))
        return Source(confusion_counts(scored, CLASSIFIERS))

    def consume(self, counts: DataFrame, trigger_no: int) -> None:
        n_actual = F.sum("n_rows").over(Window.partitionBy("model_name", "label"))
        normalized = counts.withColumn(
            "share", F.col("n_rows") / n_actual
        ).withColumnsRenamed({"label": "actual", "prediction": "predicted"})
        decoded = decode_categories(
            normalized, self._snapshot.vocabularies, "actual", "predicted"
        )
        self._table.replace(decoded)

    def matrix(self) -> DataFrame:
        return self._table.read(
            "model_name string, actual string, predicted string, n_rows bigint, share double"
        )


class IntervalAudit(Consumer):
    """Counts a stream's lines and records in tumbling windows of arrival time.

    Each trigger appends partial counts, which are summed on read. This needs no watermark or
    streaming state, and a line is counted in its window no matter how late it is read.
    """

    # Every line produces exactly one row whose record_no is 0 or -1.
    _COUNTS = {
        "n_lines": "record_no <= 0",
        "n_broken": f"reason = '{BROKEN_LINE}'",
        "n_records": "record_no >= 0",
        "n_usable": "reason IS NULL",
    }

    def __init__(
        self,
        folder: SharedPath,
        vocabularies: Vocabularies,
        layout: Layout,
        interval: str = "3 seconds",
    ):
        super().__init__(folder)
        self._vocabularies = vocabularies
        self._layout = layout.without_free_text()
        self._interval = interval
        counts_ddl = ", ".join(f"{name} bigint" for name in self._COUNTS)
        self._table = AppendTable(
            folder / "counts", f"interval_start timestamp_ntz, {counts_ddl}"
        )

    def first_trigger_no(self) -> int:
        return self._table.next_part()

    def consume(self, lines: DataFrame, trigger_no: int) -> None:
        records = read_records(lines, self._layout, keep_empty_lines=True)
        counts = (
            featurize(records, self._vocabularies, self._layout)
            .groupBy(F.window("received_at", self._interval))
            .agg(
                *(
                    F.count_if(F.expr(cond)).alias(name)
                    for name, cond in self._COUNTS.items()
                )
            )
            .selectExpr("window.start AS interval_start", *self._COUNTS)
        )
        self._table.append(counts, trigger_no)

    def totals(self) -> DataFrame:
        """Return the counts per interval.

        ``is_skipped`` flags intervals that the models skip because they have no valid records.
        """
        sums = (F.sum(name).alias(name) for name in self._COUNTS)
        totals = self._table.read().groupBy("interval_start").agg(*sums)
        return totals.withColumn("is_skipped", F.col("n_usable") == 0)


class VocabularyUpdater(StagingConsumer):
    """Extends a stored code table with the new terms in a stream of typed records.

    A backlog is fully staged before codes are assigned, so they do not depend on how it is split
    across triggers. Published codes are immutable: terms that arrive for an old batch in a later
    run get the next available codes.
    """

    _ORIGINAL_PART = -1

    def __init__(self, folder: SharedPath, initial_codes: DataFrame):
        super().__init__(folder)
        self.table = AppendTable(
            folder / "codes",
            "vocabulary string, term string, code int, first_batch_id bigint",
        )
        self.table.append(
            initial_codes.selectExpr(
                "vocabulary", "term", "code", "bigint(NULL) AS first_batch_id"
            ),
            self._ORIGINAL_PART,
        )
        self._seen = AppendTable(
            folder / "seen", "vocabulary string, term string, first_batch_id bigint"
        )

    def first_trigger_no(self) -> int:
        return self._seen.next_part()

    def stage(self, records: DataFrame, trigger_no: int) -> None:
        self._seen.append(count_terms(records), trigger_no)

    def settle(self) -> None:
        first_part = self.table.next_part()
        last_part = self._seen.next_part() - 1
        if first_part <= last_part:
            with new_codes(
                self._seen.read(f"part >= {first_part}"), self.table.read()
            ) as codes:
                self.table.append(codes, last_part)
