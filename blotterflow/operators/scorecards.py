"""Evaluation results collected to the driver for immediate use, such as model selection or logging.

Spark does the counting. The results are small: one value per class or pair of classes.
"""

from collections.abc import Hashable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotterflow.frames import collect_as_ndarray, collect_small
from blotterflow.kernels.scores import Scorer
from blotterflow.kernels.totals import confusion_cells
from blotterflow.models.vocabularies import Vocabularies
from blotterflow.operators.blocks import map_blocks
from blotterflow.operators.metrics import METRIC_NAMES, is_correct
from blotterflow.operators.scoring import predict

REPORT_ROW_DDL = (
    "class_code int, name string, support bigint, n_predicted bigint,"
    " precision double, recall double, f1 double"
)


@dataclass(frozen=True)
class CorrectCounts:
    """The support and each scorer's number of correct predictions, for every observed label.

    An untrained model has no scorer, so its counts are None.
    """

    support: np.ndarray
    correct: dict[Hashable, np.ndarray | None]

    @property
    def n_rows(self) -> int:
        return int(self.support.sum())

    def n_correct(self, name: Hashable) -> int:
        return int(self.correct[name].sum()) if self._is_tested(name) else 0

    def accuracy(self, name: Hashable) -> float | None:
        return self.n_correct(name) / self.n_rows if self._is_tested(name) else None

    def mean_recall(self, name: Hashable) -> float | None:
        """Return the balanced accuracy, i.e. the mean recall over the observed labels."""
        return (
            float((self.correct[name] / self.support).mean())
            if self._is_tested(name)
            else None
        )

    def place(self, name: Hashable) -> int:
        """Return the scorer's 1-based rank by accuracy. Tied scorers share the better rank."""
        return 1 + sum(
            self.n_correct(other) > self.n_correct(name) for other in self.correct
        )

    def best(self, names: Iterable[Hashable]) -> Hashable:
        """Return the name of the most accurate scorer in ``names``, or the first one on a tie."""
        return max(names, key=self.n_correct)

    def _is_tested(self, name: Hashable) -> bool:
        return self.n_rows > 0 and self.correct[name] is not None


def count_correct(
    df: DataFrame, scorers: Mapping[Hashable, Scorer | None]
) -> CorrectCounts:
    """Count the correct predictions per label for all scorers in a single pass."""
    scorers_by_col = {f"_guess{i}": scorer for i, scorer in enumerate(scorers.values())}
    counts = F.array(
        F.count("*"), *(F.count_if(is_correct(col)) for col in scorers_by_col)
    )
    counts_df = predict(df, scorers_by_col).groupBy("label").agg(counts.alias("counts"))
    label_counts = [
        row.counts
        for row in collect_small(counts_df.orderBy("label"), "the list of classes")
    ]
    support, *correct = (
        np.array(label_counts, dtype=np.int64).reshape(-1, 1 + len(scorers)).T
    )
    pairs = zip(scorers.items(), correct, strict=True)
    return CorrectCounts(
        support, {name: None if scorer is None else n for (name, scorer), n in pairs}
    )


def compute_confusion_matrices(
    blocks: DataFrame, scorers: Mapping[str, Scorer | None], n_classes: int
) -> dict[str, np.ndarray]:
    """Compute a label-by-prediction confusion matrix for each non-None scorer in a single pass."""
    active_scorers = {
        name: scorer for name, scorer in scorers.items() if scorer is not None
    }
    cells_df = map_blocks(
        blocks,
        partial(confusion_cells, list(active_scorers.values()), n_classes),
        "model_no int, label int, prediction int, n_rows bigint",
        reads=["label"],
    )
    dims = {
        "model_no": len(active_scorers),
        "label": n_classes,
        "prediction": n_classes,
    }
    counts = collect_as_ndarray(cells_df.groupBy(*dims).sum("n_rows"), dims)
    return dict(zip(active_scorers, counts[..., 0].astype(np.int64), strict=True))


def build_report_rows(confusion: np.ndarray, vocabularies: Vocabularies) -> list[tuple]:
    """Build per-class and average report rows from a non-empty label-by-prediction matrix.

    This runs on the driver: a streaming trainer already has the matrix, and extra Spark jobs would
    take longer than the batch itself.
    """
    correct = confusion.diagonal()
    support = confusion.sum(axis=1)
    predicted = confusion.sum(axis=0)
    denominators = np.stack([predicted, support, (predicted + support) / 2], axis=1)
    metrics = correct[:, None] / np.where(denominators > 0, denominators, 1)
    n_rows = int(support.sum())
    averages = {
        "micro": np.full(len(METRIC_NAMES), correct.sum() / n_rows),
        "macro": metrics.mean(axis=0),
        "weighted": support @ metrics / n_rows,
    }
    rows = [
        (
            code,
            category,
            int(support[code]),
            int(predicted[code]),
            *metrics[code].tolist(),
        )
        for code, category in enumerate(vocabularies.category)
    ]
    return rows + [
        (None, name, n_rows, n_rows, *avg.tolist()) for name, avg in averages.items()
    ]
