"""Tests for classification reports, using a small hand-computed example."""

from dataclasses import replace

import numpy as np

from blotterflow.frames import create_local_df
from blotterflow.operators.metrics import (
    class_report,
    confusion_counts,
    report_averages,
)
from blotterflow.operators.scorecards import build_report_rows
from tests import town
from tests.compare import assert_same_rows

VOCABULARIES = replace(town.VOCABULARIES, category=("a", "b", "c", "d"))
LABELS_AND_PREDICTIONS = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 0), (2, 1)]

EXPECTED_CLASS_METRICS = [
    (0, "a", 3, 3, 2 / 3, 2 / 3, 2 / 3),
    (1, "b", 2, 3, 1 / 3, 1 / 2, 2 / 5),
    (2, "c", 1, 0, 0.0, 0.0, 0.0),
    (3, "d", 0, 0, 0.0, 0.0, 0.0),
]
EXPECTED_AVERAGES = {
    "micro": (1 / 2, 1 / 2, 1 / 2),
    "macro": (1 / 4, 7 / 24, 4 / 15),
    "weighted": (4 / 9, 1 / 2, 7 / 15),
}


def test_class_report_from_scored_rows(spark):
    scored_df = create_local_df(spark, LABELS_AND_PREDICTIONS, "label int, nb int")
    report_df = class_report(confusion_counts(scored_df, ["nb"]), VOCABULARIES)
    assert_same_rows(report_df, EXPECTED_CLASS_METRICS)
    assert_same_rows(
        report_averages(report_df),
        [(name, *row, 6) for name, row in EXPECTED_AVERAGES.items()],
    )


def test_class_report_from_confusion_matrix():
    confusion = np.zeros((4, 4), dtype=int)
    for cell in LABELS_AND_PREDICTIONS:
        confusion[cell] += 1
    averages = [(None, name, 6, 6, *row) for name, row in EXPECTED_AVERAGES.items()]
    assert_same_rows(
        build_report_rows(confusion, VOCABULARIES), EXPECTED_CLASS_METRICS + averages
    )


def test_null_predictions_count_only_towards_support(spark):
    scored_df = create_local_df(spark, [(0, None), (0, 0)], "label int, nb int")
    report_df = class_report(confusion_counts(scored_df, ["nb"]), VOCABULARIES)
    assert_same_rows(
        report_df.where("support + n_predicted > 0"), [(0, "a", 2, 1, 1.0, 0.5, 2 / 3)]
    )
