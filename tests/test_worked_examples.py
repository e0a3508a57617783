"""Small test cases with hand-computed expected results."""

import math

import numpy as np
import pytest

from blotterflow.errors import ConvergenceError
from blotterflow.operators import svm
from blotterflow.plans.catalog import JOBS
from blotterflow.sinks.model_store import ModelStore
from tests import town
from tests.compare import assert_same_rows

KITE, NOISE, DAMAGE = town.VOCABULARIES.category[:3]


def records(*overrides: dict) -> list[dict]:
    rng = np.random.default_rng(0)
    return [
        town.generate_report(rng, record_id=n, batch_id=0) | fields
        for n, fields in enumerate(overrides)
    ]


def test_category_missing_from_batch_shifts_subsequent_codes(spark, tmp_path):
    batch_categories = [
        (0, DAMAGE),
        (0, KITE),
        (0, KITE),
        (1, KITE),
        (1, NOISE),
        (2, DAMAGE),
    ]
    rows = records(
        *(
            {"batch_id": batch_id, "category": category}
            for batch_id, category in batch_categories
        )
    )
    data_dir = town.write_tables(tmp_path, labelled_records=rows)
    conflicts_df = JOBS["batch_encoding_conflicts"](spark, data_dir)
    assert_same_rows(
        conflicts_df.select(
            "category", "code", "n_batches", "n_rows", "n_codes_of_category"
        ),
        [
            (DAMAGE, 0, 2, 2, 1),
            (KITE, 1, 1, 2, 2),
            (KITE, 0, 1, 1, 2),
            (NOISE, 1, 1, 1, 1),
        ],
    )


def test_calibration_of_two_classes_that_differ_only_in_x(spark, tmp_path):
    # With means 0 and 2 and a variance of 1, the log odds of the second class are 2x - 2.
    shared_params = {
        "version_id": 10,
        "n_rows": 5,
        "variances": [0.5] * 7,
        "smoothing": 0.5,
    }
    bayes_rows = [
        shared_params | {"class_code": n, "means": [0, 0, 2 * n, 20, 0, 0, 2020]}
        for n in (0, 1)
    ]
    samples = [(1.25, NOISE), (0.75, NOISE), (3.0, NOISE)]
    rows = records(*({"x": x, "category": category} for x, category in samples))
    data_dir = town.write_tables(
        tmp_path, labelled_records=rows, saved_bayes=bayes_rows
    )
    assert_same_rows(
        JOBS["nb_calibration"](spark, data_dir),
        [(60, 2, 1 / (1 + math.exp(-0.5)), 0.5), (90, 1, 1 / (1 + math.exp(-4)), 1.0)],
    )


def test_svm_is_not_committed_when_dual_bound_stays_at_zero(
    spark, odd_dir, folder, monkeypatch
):
    monkeypatch.setattr(svm, "_PATIENCE", 2)
    monkeypatch.setattr(svm._NewtonState, "_dual_value", lambda *_: 0.0)
    with pytest.raises(ConvergenceError):
        JOBS["linear_svm_converge"](spark, odd_dir, str(folder))
    assert ModelStore(folder / "models").versions() == []
